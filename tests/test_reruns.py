"""Test that every load job is resumable and idempotent when rerun in the same root directory."""

import pyarrow.dataset as ds
import pytest

from orderloom.catalog import all_queries
from orderloom.sources.tables import CommitLog
from tests.support import assert_same_rows, rows, sql_rows, stopping_at
from tests.test_queries_against_sql import statement

# Maps each job to the table whose commit is interrupted.
JOBS = {
    "raw_layer_load": "/orders",
    "raw_layer_reset_reload": "reset_all/reviews",
    "raw_layer_drift": "/orders",
    "orders_insert_missing": "/orders",
    "orders_upsert_latest": "/orders",
    "payments_insert_missing": "/payments",
    "geolocation_insert_missing": "/geolocation",
    "daily_sales_incremental_refresh": "/orders",
    "stream_raw_load": "/orders",
    "warehouse_full_run": "/clean",
}


def list_written_files(root):
    return {path for path in root.rglob("*.parquet") if "checkpoints" not in path.parts}


@pytest.mark.parametrize("name", JOBS)
def test_interrupted_job_resumes_and_rerun_is_idempotent(
    spark, awkward_dir, tmp_path, name
):
    def run_job():
        return rows(
            all_queries()[name](spark.newSession(), awkward_dir, root=str(tmp_path))
        )

    with stopping_at(JOBS[name]):
        run_job()
    resumed_rows = run_job()
    files = list_written_files(tmp_path)
    assert (
        resumed_rows
        and run_job() == resumed_rows
        and list_written_files(tmp_path) == files
    )
    if statement(name):
        assert_same_rows(resumed_rows, sql_rows(awkward_dir, statement(name)))

    for intake_dir in tmp_path.rglob("*_intake"):
        commit_log = CommitLog(spark, str(intake_dir))
        commit_dirs = map(commit_log.folder, commit_log.changes())
        datasets = [
            ds.dataset(f"{commit_dir}/verdict=rejected") for commit_dir in commit_dirs
        ]
        rejected_ids = ds.dataset(datasets).to_table()["source_row_id"].to_pylist()
        assert len(rejected_ids) == len(set(rejected_ids)) > 0
