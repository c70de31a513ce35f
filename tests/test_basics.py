import pytest

from tests.conftest import assert_matches_sql, data_set, rows_of
from wayfare.plans import basics as B
from wayfare.plans import lists, reports
from wayfare.sources.tables import Tables

SETS = ["sf0.01", "odd"]
WITH_SQL = [
    ("named_view", B.NAMED_VIEW_SQL), ("project_alias", B.PROJECT_ALIAS_SQL),
    ("filter_compare", B.FILTER_COMPARE_SQL), ("filter_null", B.FILTER_NULL_SQL),
    ("filter_collated", B.FILTER_COLLATED_SQL), ("derived_table", B.DERIVED_TABLE_SQL),
    ("join_inner", B.JOIN_INNER_SQL), ("join_comma", B.JOIN_COMMA_SQL),
    ("join_left", B.JOIN_LEFT_SQL), ("join_self_reverse", B.JOIN_SELF_REVERSE_SQL),
    ("join_semi", B.JOIN_SEMI_SQL), ("join_anti", B.JOIN_ANTI_SQL),
    ("scalar_lookup", B.SCALAR_LOOKUP_SQL), ("join_normalized_name", B.JOIN_NORMALIZED_NAME_SQL),
    ("group_count", B.GROUP_COUNT_SQL), ("group_sum", B.GROUP_SUM_SQL),
    ("group_representative", B.GROUP_REPRESENTATIVE_SQL), ("distinct_values", B.DISTINCT_VALUES_SQL),
    ("ordered_string_agg", B.ORDERED_STRING_AGG_SQL), ("sort_by_name", B.SORT_BY_NAME_SQL),
    ("union_distinct", B.UNION_DISTINCT_SQL), ("fn_concat", B.FN_CONCAT_SQL),
    ("fn_concat_ws", B.FN_CONCAT_WS_SQL), ("fn_upper", B.FN_UPPER_SQL), ("fn_trim", B.FN_TRIM_SQL),
    ("fn_date", B.FN_DATE_SQL), ("fn_datediff", B.FN_DATEDIFF_SQL),
    ("fn_arithmetic", B.FN_ARITHMETIC_SQL), ("fn_conditional", B.FN_CONDITIONAL_SQL),
]


@pytest.mark.parametrize("name", SETS)
@pytest.mark.parametrize("query,sql", WITH_SQL)
def test_matches_sql(spark, name, query, sql):
    root = data_set(name)
    assert_matches_sql(getattr(B, f"{query}_job")(spark, root), root, sql)


def test_sort_by_name_order(spark):
    got = [r["cit_name"] for r in B.sort_by_name_job(spark, data_set("odd")).collect()]
    import unicodedata

    def key(s):
        base = "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.combining(c))
        return (base.lower(), s)
    assert got == sorted(got, key=key)


def test_sql_functions_equal_the_reports(spark):
    root = data_set("odd")
    t = Tables(spark, root)
    assert B.sql_scalar_function_job(spark, root).collect()[0][0] == \
        lists.hotel_city_list(t.cities, t.hotels).collect()[0][0]
    assert rows_of(B.sql_table_function_job(spark, root)) == rows_of(
        reports.package_reservations(t.packages, t.bookings, t.cities))
