"""Pipeline stages from raw documents to packed training sequences, with production settings.

Each stage takes a Spark session, the previous stage's output, and the data directory containing
the auxiliary tables. All stages except the last preserve their input columns.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import toxicity
from orderloom.llm.decontamination import drop_contaminated
from orderloom.llm.inputs import read_table, tokenizer_file
from orderloom.llm.near_dedup import drop_near_duplicates
from orderloom.llm.packing import split_into_pieces, pack
from orderloom.llm.pseudonyms import pseudonymize_text

END_ID = 2
SEQUENCE_LENGTH = 1024
TOXICITY_THRESHOLD = 0.5

# Spark redacts config values from its logs when the key contains "secret".
PSEUDONYM_KEY_CONF = "spark.orderloom.pseudonym.secret"
_DEMO_KEY = "for trials only"

_log = logging.getLogger(__name__)


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a classifier chain on the `labels` table, predicting junk first and then toxicity."""
    labels = read_table(spark, data_dir, "labels")
    labels = labels.select("doc_id", (1 - F.col("quality")).alias("junk"), "toxic")
    return toxicity.train(
        read_table(spark, data_dir, "documents"), labels, ["junk", "toxic"]
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    if key := spark.conf.get(PSEUDONYM_KEY_CONF, None):
        return key
    _log.warning(
        "%s is not set, so anyone can reverse these pseudonyms", PSEUDONYM_KEY_CONF
    )
    return _DEMO_KEY


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop rows classified as toxic. Non-toxic junk and null or empty texts are kept."""
    return toxicity.drop_toxic(
        docs, train_toxicity_model(spark, data_dir), ["toxic"], TOXICITY_THRESHOLD
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster, plus all rows with no words or a null id."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop rows containing a question from the `benchmark` table. Null or empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Pseudonymize PII in `text`, preserving all rows, text lengths and nulls."""
    return docs.withColumn(
        "text", pseudonymize_text(F.col("text"), get_pseudonym_key(spark))["text"]
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per piece with a checksum of its token ids.

    A null or empty text yields a single end token.
    """
    pieces = split_into_pieces(
        docs, tokenizer_file("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH
    )
    return pack(
        pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_LENGTH
    )
