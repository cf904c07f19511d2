import random
from itertools import combinations

import pyarrow as pa
import pytest

from orderloom.llm.near_dedup import (
    SimilarityConfig,
    drop_near_duplicates,
    find_duplicate_clusters,
)
from orderloom.llm.shingles import ShingleSets
from tests.llm.corpus import (
    deduplicate_by_id,
    documents,
    edge_case_rows,
    generate_prose,
)
from tests.support import rows


def make_numbered_words(prefix, start, stop):
    return " ".join(f"{prefix}{n}" for n in range(start, stop))


def brute_force_near_dedup(records):
    shingles = {}
    for doc_id, text in deduplicate_by_id(records).items():
        words = text.encode().lower().split()
        shingles[doc_id] = {
            tuple(words[n : n + 5]) for n in range(max(len(words) - 4, 1)) if words
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and 4 * overlap >= 3 * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            low, high = sorted((roots[a], roots[b]))
            roots = {
                doc_id: low if root == high else root for doc_id, root in roots.items()
            }
    return [(doc_id, len(shingles[doc_id]), roots[doc_id]) for doc_id in shingles]


def test_min_and_max_hashes_estimate_jaccard_similarity():
    pairs = [
        make_numbered_words(f"p{n}w", start, start + 74)
        for n in range(1500)
        for start in (0, 10)
    ]
    signatures = ShingleSets.of(pa.array(pairs), 5).signatures(120)
    matches = signatures[::2] == signatures[1::2]
    assert matches[:, :120].mean() == pytest.approx(0.75, abs=0.005)
    assert matches[:, 120:].mean() == pytest.approx(0.75, abs=0.005)
    assert matches.mean(axis=1).var() < 1.1 * 0.75 * 0.25 / 240
    band_matches = matches.reshape(-1, 48, 5).all(axis=2)
    assert (
        band_matches.mean() == pytest.approx(0.75**5, abs=0.01)
        and band_matches.any(axis=1).all()
    )


def test_thresholds_transitive_matches_short_texts_and_edge_cases(spark):
    records = [
        (1, make_numbered_words("at", 0, 74)),
        (2, make_numbered_words("AT", 10, 84)),
        (3, make_numbered_words("below", 0, 74)),
        (4, make_numbered_words("below", 10, 85)),
        (5, "Two  words"),
        (6, "two\nwords "),
        (7, "two words more"),
        (8, "É"),
        (9, "é"),
        (10, "la " * 5),
        (11, "la " * 50),
        *[
            (100 + n * 7 % 20, make_numbered_words("chain", 8 * n, 8 * n + 100))
            for n in range(20)
        ],
        *edge_case_rows(),
    ]
    docs = documents(spark, records)
    expected = brute_force_near_dedup(records)
    assert rows(find_duplicate_clusters(docs)) == expected
    duplicate_ids = {doc_id for doc_id, _, root in expected if doc_id != root}
    assert duplicate_ids == {2, 6, 11, *range(101, 120)}
    expected_docs = documents(
        spark, [row for row in records if row[0] not in duplicate_ids]
    )
    assert rows(drop_near_duplicates(docs)) == rows(expected_docs)


def test_large_sparse_clusters_match_brute_force_with_small_blocks(spark):
    rng = random.Random(0)
    texts = [generate_prose(1, 150)] * 100
    for _ in range(200):
        words = generate_prose(1, 150).split()
        for position in rng.sample(range(0, 150, 10), rng.randint(1, 7)):
            words[position] = rng.choice(["changed", "changed", str(rng.random())])
        texts.append(" ".join(words))
    texts += [
        f"{generate_prose(2, 100)} {generate_prose(100 + n, 10 + n % 30)}"
        for n in range(100)
    ]
    rng.shuffle(texts)
    actual = find_duplicate_clusters(
        documents(spark, enumerate(texts)), SimilarityConfig(block_shingles=4096)
    )
    assert rows(actual) == brute_force_near_dedup(enumerate(texts))


@pytest.mark.parametrize("values", [[], [(1, None), (2, ""), (3, "")]])
def test_empty_corpus_or_empty_texts_have_no_duplicates(spark, values):
    assert rows(
        find_duplicate_clusters(documents(spark, values))
    ) == brute_force_near_dedup(values)
