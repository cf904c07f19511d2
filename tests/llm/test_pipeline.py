import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from orderloom.llm import queries, sql
from orderloom.sources.folders import materialized
from tests.llm.corpus import (
    deduplicate_by_id,
    documents,
    edge_case_rows,
    generate_prose,
)
from tests.support import make_arrow_table, assert_same_rows, sort_rows, rows

# Synthetic toxic text, benchmark question and card number.
TOXIC_DOCS = [
    (n, f"{generate_prose(n, 40)} blorg {generate_prose(n + 900, 40)}")
    for n in range(100, 130)
]
QUESTION = generate_prose(777, 30)
CARD = "4111111111111111"
CLEAN_DOCS = [(n, generate_prose(n, 80)) for n in range(100)]
DUPLICATE_DOCS = [
    (200, generate_prose(1, 80)),
    (201, generate_prose(2, 80) + " and more"),
]
CONTAMINATED_DOCS = [(300, f"{generate_prose(300, 50)} {QUESTION}")]
PII_DOCS = [(400, f"{generate_prose(400, 50)} {CARD}")]
# Retained because its earlier near-duplicate is toxic and is filtered out before deduplication.
NON_TOXIC_NEAR_DUPLICATE = [(500, TOXIC_DOCS[0][1].replace("blorg", "friend"))]
ALL_DOCS = (
    CLEAN_DOCS
    + TOXIC_DOCS
    + DUPLICATE_DOCS
    + CONTAMINATED_DOCS
    + PII_DOCS
    + NON_TOXIC_NEAR_DUPLICATE
    + edge_case_rows()
)


def write_corpus(folder, docs, labels, questions):
    tables = {
        "documents": make_arrow_table("doc_id long, text string", docs),
        "labels": make_arrow_table("doc_id long, quality int, toxic int", labels),
        "benchmark": make_arrow_table("item_id long, text string", questions),
    }
    for name, table in tables.items():
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)


def test_each_stage_transforms_previous_stage_output(spark, tmp_path):
    labels = [(n, 1, 0) for n, _ in CLEAN_DOCS] + [
        (n, None, 1) for n, _ in TOXIC_DOCS[5:]
    ]
    folder = write_corpus(tmp_path, ALL_DOCS, labels, [(1, QUESTION)])
    docs_df, expected_rows = documents(spark, ALL_DOCS), ALL_DOCS
    *filters, (_, pseudonymize), (_, pack) = corpus_pipeline.STAGES
    for (_, stage), dropped_rows in zip(
        filters, [TOXIC_DOCS, DUPLICATE_DOCS, CONTAMINATED_DOCS], strict=True
    ):
        input_dtypes = docs_df.dtypes
        docs_df = materialized(stage(spark, docs_df, folder))
        expected_rows = [row for row in expected_rows if row not in dropped_rows]
        assert docs_df.dtypes == input_dtypes
        assert rows(docs_df, "doc_id", "text") == sort_rows(expected_rows)

    pseudonymized_df = materialized(pseudonymize(spark, docs_df, folder))
    assert (
        pseudonymized_df.dtypes == docs_df.dtypes
        and pseudonymized_df.count() == len(expected_rows)
    )
    ((doc_id, text),) = set(rows(pseudonymized_df, "doc_id", "text")) - set(
        expected_rows
    )
    assert doc_id == 400 and CARD not in text
    assert {
        row.doc_id for row in pack(spark, pseudonymized_df, folder).collect()
    } == deduplicate_by_id(expected_rows).keys()


def test_pipeline_handles_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, [], [], [])).count() == 0


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.repeated_passages_removed, sql.REPEATED_PASSAGES_REMOVED),
        (queries.near_duplicate_classes, sql.NEAR_DUPLICATE_CLASSES),
    ],
    ids=["passages", "classes"],
)
def test_queries_match_reference_sql(spark, data_root, query, statement):
    folder = f"{data_root}/sf0.001"
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'"
        )
        assert_same_rows(
            query(spark, folder).collect(), connection.execute(statement).fetchall()
        )
