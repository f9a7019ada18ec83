"""Compare every job that can be expressed in SQL with its DuckDB reference query."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ludolake.analytics import duckdb_sql as analytics_sql
from ludolake.cleaning import duckdb_sql as cleaning_sql
from ludolake.incremental import (
    delivered_changes,
    delivery_run,
    engagement,
    price_history,
    review_partitions,
)
from ludolake.incremental import duckdb_sql as incremental_sql
from ludolake.plans import catalog, silver, staging
from ludolake.plans import duckdb_sql as plans_sql
from ludolake.quality import checks
from ludolake.quality import duckdb_sql as quality_sql
from ludolake.reports import REPORTS
from ludolake.schemas import RAW_TABLES
from ludolake.sources.datasets import ParquetExports
from tests.support import assert_same_rows, collect_records, run_sql

SQL = {
    name.lower(): value
    for module in (cleaning_sql, plans_sql, quality_sql, analytics_sql, incremental_sql)
    for name, value in vars(module).items()
    if name.isupper()
}

# These loads fail on unparseable values, so they cannot run on the dirty data in awkward_store.
STRICT_LOADS = [
    *(getattr(silver, f"silver_{table}") for table in RAW_TABLES),
    silver.silver_layer_build,
    review_partitions.silver_reviews_l_sliced,
]

OTHER_JOBS = [
    staging.csv_delivery_load,
    checks.bronze_duplicate_check,
    checks.bronze_value_checks,
    catalog.parameterized_lookup,
    delivery_run.silver_append_deliveries,
    delivered_changes.reviews_upsert_deliveries,
    price_history.price_history_intervals,
    engagement.engagement_incremental_refresh,
    *(report for name, report in REPORTS.items() if name in SQL),
]


@pytest.mark.parametrize("job", STRICT_LOADS)
def test_load_matches_sql(spark, small_store, job):
    assert_same_rows(job(spark, small_store), run_sql(SQL[job.__name__], small_store))


@pytest.mark.parametrize("table", RAW_TABLES)
def test_cleaning_dirty_rows_matches_sql(spark, awkward_store, table):
    expected = run_sql(SQL[f"silver_{table}"], awkward_store)
    assert expected
    assert_same_rows(ParquetExports(spark, awkward_store).cleaned(table), expected)


@pytest.fixture(scope="module")
def results(spark, request, small_store, awkward_store, empty_store):
    """Yield a future per selected job and dataset. Jobs run concurrently, as one alone underuses Spark."""
    selected_tests = [
        item for item in request.session.items if item.function is test_job_matches_sql
    ]
    with ThreadPoolExecutor(spark.sparkContext.defaultParallelism) as pool:
        yield {
            job: {
                export_dir: pool.submit(
                    lambda job_fn, path: collect_records(job_fn(spark, path)),
                    job,
                    export_dir,
                )
                for export_dir in (small_store, awkward_store, empty_store)
            }
            for job in (test.callspec.params["job"] for test in selected_tests)
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("job", OTHER_JOBS)
def test_job_matches_sql(results, empty_store, job):
    for export_dir, future in results[job].items():
        expected = run_sql(SQL[job.__name__], export_dir)
        assert expected or export_dir == empty_store, export_dir
        assert_same_rows(future.result(), expected)
