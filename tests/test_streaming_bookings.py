import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_set, rows_of
from wayfare.plans import loading, reports
from wayfare.sources.tables import Tables
from wayfare.streaming import bookings as sb


def land(df, folder, staging, files):
    """Write ``df`` as ``files`` Parquet files and move them into ``folder``.

    Rows are spread by a hash of all columns, so rows that share a booking id
    but differ land in different files and arrive in different batches.
    """
    spread = df.withColumn("_f", F.pmod(F.xxhash64(*df.columns), F.lit(files)))
    spread.repartition(files, "_f").drop("_f").write.parquet(staging)
    os.makedirs(folder, exist_ok=True)
    for name in sorted(os.listdir(staging)):
        if name.endswith(".parquet"):
            os.link(os.path.join(staging, name), os.path.join(folder, f"{os.path.basename(staging)}-{name}"))


@pytest.fixture(scope="module")
def odd(spark):
    return Tables(spark, data_set("odd"))


def _two_rounds(odd, tmp_path):
    """Landing folder with the first half of the bookings; a callable lands the rest."""
    folder = str(tmp_path / "landing")
    first = odd.bookings.where(F.col("book_id") % 2 == 0)
    rest = odd.bookings.where(F.col("book_id") % 2 != 0)
    land(first, folder, str(tmp_path / "round1"), 3)
    return folder, lambda: land(rest, folder, str(tmp_path / "round2"), 3)


def test_spend_stream_resumes_without_loss_or_double_counting(spark, tmp_path, odd):
    folder, land_rest = _two_rounds(odd, tmp_path)
    out = str(tmp_path / "out")
    sb.customer_spend_stream(spark, folder, odd.customers, odd.packages, out)
    land_rest()
    got = sb.customer_spend_stream(spark, folder, odd.customers, odd.packages, out)
    assert rows_of(got) == rows_of(reports.customer_spend(odd.bookings, odd.customers, odd.packages))
    again = sb.customer_spend_stream(spark, folder, odd.customers, odd.packages, out)
    assert rows_of(again) == rows_of(got)


def test_reservation_stream_equals_the_report(spark, tmp_path, odd):
    folder, land_rest = _two_rounds(odd, tmp_path)
    out = str(tmp_path / "out")
    sb.package_reservations_stream(spark, folder, odd.packages, odd.cities, out)
    land_rest()
    got = sb.package_reservations_stream(spark, folder, odd.packages, odd.cities, out)
    assert rows_of(got) == rows_of(reports.package_reservations(odd.packages, odd.bookings, odd.cities))


def test_validated_stream_equals_the_batch_load(spark, tmp_path, odd):
    folder, land_rest = _two_rounds(odd, tmp_path)
    out = str(tmp_path / "out")
    sb.load_bookings_stream(spark, folder, odd.customers, odd.packages, out)
    land_rest()
    accepted, quarantined = sb.load_bookings_stream(spark, folder, odd.customers, odd.packages, out)
    valid, bad = loading.load_bookings_checked(odd.bookings, odd.customers, odd.packages)
    assert rows_of(accepted) == rows_of(valid)
    assert rows_of(quarantined) == rows_of(bad.drop("rule"))


def test_registered_jobs_read_the_stored_table(spark):
    root = data_set("sf0.001")
    t = Tables(spark, root)
    assert rows_of(sb.customer_spend_stream_job(spark, root)) == rows_of(
        reports.customer_spend(t.bookings, t.customers, t.packages))
    assert rows_of(sb.package_reservations_stream_job(spark, root)) == rows_of(
        reports.package_reservations(t.packages, t.bookings, t.cities))
    assert rows_of(sb.load_bookings_stream_job(spark, root)) == rows_of(
        loading.load_bookings_checked(t.bookings, t.customers, t.packages)[0])
