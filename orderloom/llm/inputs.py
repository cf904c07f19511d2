"""Read corpus tables from a data folder and handle null and duplicate ids consistently."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in `folder`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Deduplicate (id, value) rows, dropping null ids and keeping the minimum value per id.

    Only the ids are shuffled unless there are duplicates.
    """
    id_col, value_col = df.columns
    df = df.filter(F.col(id_col).isNotNull())
    if df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return df
    return df.groupBy(id_col).agg(F.min(value_col).alias(value_col))


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and `text` and deduplicate them with `deduplicate_by_id`."""
    return deduplicate_by_id(select_id_and_text(docs))


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
