"""Queries that run each corpus operator on its full input table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderloom.llm import kneser_ney, stages, toxicity
from orderloom.llm.decontamination import find_leaks
from orderloom.llm.html_extraction import extract_main_text
from orderloom.llm.inputs import select_id_and_text, read_table, tokenizer_file
from orderloom.llm.near_dedup import find_duplicate_clusters
from orderloom.llm.neighbours import nearest_neighbours
from orderloom.llm.pseudonyms import pseudonymize
from orderloom.llm.substring_dedup import remove_repeats
from orderloom.llm.token_files import read_token_files, write_token_files
from orderloom.sources.folders import new_run_folder


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 100-byte substrings; return removal counts and a hash of each remaining text."""
    removed_bytes = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeats(read_table(spark, data_dir, "documents"), length=100).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's `toxic` flag and its toxic and junk probabilities."""
    docs = read_table(spark, data_dir, "documents")
    scores = toxicity.score(docs, stages.train_toxicity_model(spark, data_dir))
    is_toxic = F.col("toxic_probability") >= stages.TOXICITY_THRESHOLD
    return scores.select(
        "doc_id", is_toxic.alias("toxic"), "toxic_probability", "junk_probability"
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content as plain text, with its length in code points."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document leaks benchmark questions, how many, and if they are altered."""
    docs = read_table(spark, data_dir, "documents")
    passages = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = passages.groupBy("doc_id").agg(
        F.count("*").alias("n_items"),
        F.max("matched_words").alias("matched_words"),
        F.max("changed_slots").alias("changed_slots"),
    )
    docs_with_stats = (
        select_id_and_text(docs).select("doc_id").join(leak_stats, "doc_id", "left")
    )
    return docs_with_stats.select(
        "doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        *(F.zeroifnull(name).alias(name) for name in leak_stats.columns[1:]),
    )


def token_file_round_trip(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Write the documents as binary token files under `root`, then read and summarize them."""
    root = root or new_run_folder(spark, "token_files")
    docs = read_table(spark, data_dir, "documents")
    write_token_files(docs, root, tokenizer_file("word_bpe_49k.json"), stages.END_ID)
    return read_token_files(spark, root).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into 1,024-token sequences and return the position of each piece."""
    return stages.pack_sequences(
        spark, read_table(spark, data_dir, "documents"), data_dir
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Score all documents with a trigram model trained on 6/7 of them and stored under `root`."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 7).eqNullSafe(2)
    model = kneser_ney.train(
        docs.filter(~is_held_out), root or new_run_folder(spark, "language_model")
    )
    return kneser_ney.score(docs, model).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.total).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 50 == 0), k=5)


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, with `kept` marking its representative."""
    clusters = find_duplicate_clusters(read_table(spark, data_dir, "documents"))
    return clusters.withColumn("kept", F.col("doc_id") == F.col("component_id"))


def pseudonymized_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's pseudonymized text, with the count and kinds of replaced values."""
    docs = select_id_and_text(read_table(spark, data_dir, "documents"))
    pseudonymized_docs = pseudonymize(docs, stages.get_pseudonym_key(spark))
    return pseudonymized_docs.withColumn("n_replaced", F.size("pii_kinds"))
