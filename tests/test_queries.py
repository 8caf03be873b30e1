"""Compare catalog queries with their reference SQL in DuckDB and check their physical plans."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from pilotlight.plans.catalog import all_queries
from pilotlight.plans.cross_check import load_statement, list_statement_files
from tests.compare import assert_matches_reference_sql, get_physical_plan
from tests.odd_tables import write_tables

QUERIES = all_queries()
QUERIES_WITH_REFERENCE_SQL = [
    name for name in QUERIES if name in list_statement_files()
]

# Operators that serialize rows to Python workers or evaluate a Cartesian product.
DISALLOWED_PLAN_OPERATORS = (
    "Python",
    "InPandas",
    "InArrow",
    "CartesianProduct",
    "NestedLoopJoin",
)

# Planning dominates query time on small tables, so run several queries concurrently.
CONCURRENT_QUERIES = 4


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    """Map each query selected for testing to a future of its rows and physical plan."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df.toArrow(), get_physical_plan(result_df)

    selected_tests = (
        item for item in request.session.items if item.originalname == "test_query"
    )
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(CONCURRENT_QUERIES)
    yield {name: pool.submit(run_query, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_REFERENCE_SQL)
def test_query(results, data_dir, name):
    result_table, plan = results[name].result()
    assert_matches_reference_sql(result_table, data_dir, name)
    assert result_table.num_rows, "these tables should give the query something to find"
    assert not [operator for operator in DISALLOWED_PLAN_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name",
    [
        "backlog_catchup_stream",
        "silent_meters_stream",
        "topic_outages",
        "consumption_concentration",
        "topic_export_reconciliation",
        "meter_day_factors",
        "meter_anomaly_scores",
        "load_profile_clusters",
        "alert_level_classifier",
    ],
)
def test_empty_tables_return_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_tables(tmp_path, empty=True)).count() == 0


def test_every_sql_statement_is_used():
    combined_sql = "\n".join(
        load_statement(name) for name in QUERIES_WITH_REFERENCE_SQL
    )
    assert [
        name for name in list_statement_files() if f"{name} AS (" not in combined_sql
    ] == []


def test_daily_readings_use_predicate_pushdown_column_pruning_and_partial_aggregation(
    spark, recorded
):
    plan = get_physical_plan(QUERIES["rolling_week_volume"](spark, recorded))
    assert "EqualTo(nb_jours_gaziers,1)" in plan and "coef_pta" not in plan
    assert "partial_max" in plan and plan.count(") Exchange") == 2
