import pytest

from tests.conftest import rows_of
from wayfare.operators.cascade import ChangeBlocked, cascade_keys
from wayfare.plans import cascades
from wayfare.schema import ForeignKey

def _travel(spark):
    # A small agency made up for the test.
    t = {
        "continents": spark.createDataFrame([(2, "EUROPE"), (8, "ASIA"), (9, "ICE")],
                                            "cont_id long, cont_name string"),
        "countries": spark.createDataFrame([(1, "ITALY", 2), (10, "TURKEY", 8), (11, "RUSSIA", 8),
                                            (12, "NOWHERE", 9)],
                                           "ctry_id long, ctry_name string, id_cont long"),
        "cities": spark.createDataFrame([(1, "ROME", 1), (8, "ANTALYA", 10), (9, "ISTANBUL", 10),
                                         (10, "MOSCOW", 11), (11, "SANKT PETERSBURG", 11),
                                         (20, "BASE", 12)],
                                        "cit_id long, cit_name string, id_country long"),
        "hotels": spark.createDataFrame([(1, 8), (2, 1)], "hot_id long, hot_loc_id long"),
        "packages": spark.createDataFrame([(1, 9)], "pack_id long, pack_location_id long"),
        "flights": spark.createDataFrame([(1, 1, 10, None), (2, 10, 1, 9)],
                                         "fli_id long, fli_start_point long, fli_end_point long, "
                                         "fli_layover_loc long"),
    }
    return t


def test_delete_reaches_every_level_and_restrictions_block(spark):
    t = _travel(spark)
    removed, new = cascades.delete_cascade(t, spark.createDataFrame([(9,)], "k long"))
    assert rows_of(removed) == [("cities", 20), ("continents", 9), ("countries", 12)]
    assert sorted(r[0] for r in new["cities"].select("cit_id").collect()) == [1, 8, 9, 10, 11]
    blocking = rows_of(cascades.restrict_change(t, spark.createDataFrame([(8,)], "k long")))
    assert blocking == [("flights", "fli_end_point", 1, 10), ("flights", "fli_layover_loc", 2, 9),
                        ("flights", "fli_start_point", 2, 10), ("hotels", "hot_loc_id", 1, 8),
                        ("packages", "pack_location_id", 1, 9)]
    with pytest.raises(ChangeBlocked):
        cascades.delete_cascade(t, spark.createDataFrame([(8,)], "k long"))


def test_rekey_carries_new_ids_and_layovers_restrict(spark):
    t = _travel(spark)
    mapping = spark.createDataFrame([(10, 110), (1, 101)], "old long, new long")
    changes, new = cascades.update_cascade(t, mapping)
    assert rows_of(changes) == [("flights", "fli_end_point", 1, 10, 110),
                                ("flights", "fli_end_point", 2, 1, 101),
                                ("flights", "fli_start_point", 1, 1, 101),
                                ("flights", "fli_start_point", 2, 10, 110),
                                ("hotels", "hot_loc_id", 2, 1, 101)]
    assert rows_of(new["flights"]) == [(1, 101, 110, None), (2, 110, 101, 9)]
    assert sorted(r[0] for r in new["cities"].select("cit_id").collect()) == [8, 9, 11, 20, 101, 110]
    with pytest.raises(ChangeBlocked):
        cascades.update_cascade(t, spark.createDataFrame([(9, 109)], "old long, new long"))


def test_cascades_in_a_circle_end(spark):
    # Made-up buses that cascade to buses: 1 <- 2 <- 3 <- 1, and 5 <- 4.
    rows = spark.createDataFrame([(2, 1), (3, 2), (1, 3), (4, 5), (5, None)], "bus_id long, driver_id long")
    circle = [ForeignKey("buses", "driver_id", "buses", "bus_id", "cascade", "cascade")]
    keys = spark.createDataFrame([(1,)], "bus_id long")
    assert rows_of(cascade_keys({"buses": rows}, "buses", keys, circle)["buses"]) == [(1,), (2,), (3,)]
