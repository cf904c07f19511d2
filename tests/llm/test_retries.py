"""Test that rows and files written by failed task attempts do not affect query results."""

import subprocess
import sys
from pathlib import Path

import pytest

from orderloom.llm import queries
from tests.support import assert_same_rows

QUERIES = [
    "repeated_passages_removed",
    "benchmark_contamination",
    "token_file_round_trip",
    "language_model_scores",
    "near_duplicate_classes",
]


@pytest.fixture(scope="module")
def retried(data_root, tmp_path_factory):
    """Run the queries with injected task failures and return the output directory.

    Uses a subprocess because retry settings are fixed when a Spark session starts.
    """
    output_dir = tmp_path_factory.mktemp("retried")
    command = [
        sys.executable,
        "-m",
        "tests.llm.failing_tasks",
        f"{data_root}/sf0.001",
        output_dir,
    ]
    repo_root = Path(__file__).parents[2]
    process = subprocess.run(
        [*command, *QUERIES], cwd=repo_root, capture_output=True, text=True, timeout=600
    )
    assert process.returncode == 0, process.stderr[-3000:]
    assert "this attempt is lost" in process.stderr
    return output_dir


@pytest.mark.parametrize("name", QUERIES)
def test_task_retries_do_not_change_query_results(spark, data_root, retried, name):
    expected_df = getattr(queries, name)(spark, f"{data_root}/sf0.001")
    assert_same_rows(
        spark.read.parquet(f"{retried}/{name}").collect(), expected_df.collect()
    )
