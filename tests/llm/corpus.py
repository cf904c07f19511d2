"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

# Column names the operators use internally, added to inputs to test for name collisions.
CLASHING_COLUMNS = (
    """anchor bucket bytes count first fold group ids kept keys length n_shingles
    node offset piece pii_kinds pool position root route row score sequence_id shard spans start
    tile values window""".split()
)

_SYLLABLES = "ka lo mi ren tu sa vel dor né qui ab sto ü fen".split()
_FUNCTION_WORDS = "the of and to in is that with".split()


def generate_prose(seed: int, num_words: int) -> str:
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(_FUNCTION_WORDS)
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        for _ in range(num_words)
    )


def documents(spark: SparkSession, records: Iterable[Sequence]) -> DataFrame:
    """Build a (doc_id, text) DataFrame with three partitions.

    Extra columns check that operators tolerate collisions with their internal column names.
    """
    extra_columns = {name: F.lit("extra") for name in CLASHING_COLUMNS}
    return (
        make_df(spark, "doc_id long, text string", records)
        .repartition(3)
        .withColumns(extra_columns)
    )


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, and null, extreme and duplicate ids."""
    return [
        (9001, None),
        (9002, ""),
        (9003, " \t\n "),
        (9004, generate_prose(9004, 200_000)),
        (9005, generate_prose(9005, 40)),
        (9005, generate_prose(9005, 40)),
        (9006, "b " + generate_prose(9006, 40)),
        (9006, "a " + generate_prose(9007, 40)),
        (None, generate_prose(9008, 40)),
        (None, None),
        (-(2**63), "Straße 東京 🙂\0 x"),
        (2**63 - 1, "y" * 5000),
    ]


def deduplicate_by_id(records: Iterable[Sequence]) -> dict[int, str]:
    """Drop rows with a null id and keep the lexicographically smallest text for each id."""
    texts: dict[int, list[str]] = {}
    for doc_id, text in records:
        if doc_id is not None:
            texts.setdefault(doc_id, []).extend([] if text is None else [text])
    return {doc_id: min(texts[doc_id], default="") for doc_id in sorted(texts)}
