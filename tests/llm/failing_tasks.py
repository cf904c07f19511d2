"""Run corpus queries with fault injection to exercise task retries.

The first attempt of each mapInArrow task fails after producing its output.

Usage: python -m tests.llm.failing_tasks DATA_DIR OUTPUT_DIR QUERY...
"""

import sys
from unittest.mock import patch

from pyspark import TaskContext
from pyspark.sql.classic.dataframe import DataFrame

from orderloom.llm import queries
from orderloom.session import build_session

_original_map_in_arrow = DataFrame.mapInArrow


def failing_once(rows, work, schema):
    def fail_first_attempt(batches):
        yield from work(batches)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("this attempt is lost")

    return _original_map_in_arrow(rows, fail_first_attempt, schema)


def main(data_dir, output_dir, *query_names):
    settings = {
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": f"{output_dir}/shared",
    }
    spark = build_session("local[3,2]", settings)
    with patch.object(DataFrame, "mapInArrow", failing_once):
        for name in query_names:
            getattr(queries, name)(spark, data_dir).write.parquet(
                f"{output_dir}/{name}"
            )
    spark.stop()


if __name__ == "__main__":
    main(*sys.argv[1:])
