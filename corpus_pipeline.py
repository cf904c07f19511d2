"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage's output is materialized as Parquet in the shared folder and read by the next stage, so
losing an executor only requires recomputing the current stage.
"""

from pyspark.sql import DataFrame, SparkSession

from orderloom.llm import stages
from orderloom.llm.inputs import read_table
from orderloom.sources.folders import materialized

STAGES = [
    ("toxicity", stages.remove_toxic),
    ("near_dedup", stages.remove_near_duplicates),
    ("decontamination", stages.remove_benchmark_leaks),
    ("pii", stages.replace_personal_data),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialized(stage(spark, docs, sf_dir))
    return docs
