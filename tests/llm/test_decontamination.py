import random
import re

import pytest

from orderloom.llm import decontamination
from orderloom.llm.decontamination import drop_contaminated, find_leaks, find_overlaps
from orderloom.llm.inputs import read_table
from orderloom.llm.queries import benchmark_contamination
from tests.llm.corpus import documents, edge_case_rows, generate_prose
from tests.support import make_df, rows

# Synthetic benchmark questions.
TEMPLATE = (
    "{0} walks {3} {5} to the market with {1} and then rides {4} {6} back along the river. "
    "How far has {2} travelled by the evening?"
)
QUESTION = TEMPLATE.format("Tom", "Ann", "Tom", 5, 2, "miles", "miles")
SHORT = "Which river flows through old Tarnow?"
LISTING = "Al has 3 pens. Bo has 4 pens. Cy has 5 pens. Di has 6 pens. How many has Al with Di?"

CASES = {
    "literal": (QUESTION, True),
    "shouted": (QUESTION.upper().replace(" ", "!! "), True),
    "other values": (
        TEMPLATE.format("Léa", "Omar", "Léa", "1,200.5", "nine", "km", "km"),
        True,
    ),
    "other people": (TEMPLATE.format("Léa", "Omar", "Omar", 7, 3, "km", "km"), False),
    "other question": (
        TEMPLATE.format("Léa", "Omar", "Ines", 7, 3, "km", "hours"),
        False,
    ),
    "one word added": (QUESTION.replace("and then", "and only then"), True),
    "thirteen words": (" ".join(QUESTION.split()[4:17]), True),
    "twelve words": (" ".join(QUESTION.split()[4:16]), False),
    "short question": (SHORT.lower(), True),
    "too short to look for": ("Is it true?", False),
    "repeating template": (LISTING.replace("Al", "Ed"), True),
    "twice in a row": (f"{QUESTION} {QUESTION.replace('Tom', 'Max')}", True),
}


@pytest.fixture(scope="module")
def benchmark(spark):
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (None, SHORT),
        (3, "Is it true?"),
        (4, None),
        (5, ""),
    ]
    items_df = make_df(spark, "item_id long, text string", [*items, (6, LISTING)])
    return items_df.selectExpr("*", "1 as doc_id", "2 as window")


@pytest.fixture(scope="module")
def overlaps(spark, benchmark):
    texts = [
        f"{generate_prose(1, 50)} zz {text} zz {generate_prose(2, 50)}"
        for text, _ in CASES.values()
    ]
    actual = find_overlaps(documents(spark, enumerate(texts)), benchmark).collect()
    assert len(actual) == len({row.doc_id for row in actual})
    return {list(CASES)[row.doc_id]: row for row in actual}


@pytest.mark.parametrize("case", CASES)
def test_classifies_leaks(overlaps, case):
    assert (case in overlaps and overlaps[case].is_leak) == CASES[case][1]


def test_reports_changed_slots_and_consistency(overlaps):
    num_words = len(QUESTION.split())
    assert overlaps["literal"][1:] == (1, True, num_words, 1.0, 0)
    assert overlaps["other values"][1:] == (1, True, num_words, 1.0, 7)
    assert overlaps["other question"][1:] == (1, False, num_words, 0.0, 7)


def test_keeps_edge_case_rows_and_drops_leaks_regardless_of_id(spark, benchmark):
    contaminated = [
        (None, QUESTION),
        (9005, QUESTION),
        *[(1, f"{generate_prose(1, 50_000)} {QUESTION}")] * 2,
    ]
    docs = documents(spark, edge_case_rows() + contaminated)
    assert rows(drop_contaminated(docs, benchmark)) == rows(
        documents(spark, edge_case_rows())
    )
    assert rows(find_overlaps(docs, benchmark), "doc_id") == [(1,), (9005,)]


def test_phrase_repeated_in_question_counts_once(spark):
    phrase = "row the boat gently down the wide stream"
    benchmark = make_df(
        spark, "item_id long, text string", [(1, f"{phrase} {phrase} at dawn")]
    )
    actual = find_overlaps(documents(spark, [(1, f"we {phrase} today")]), benchmark)
    assert rows(actual, "is_leak", "matched_words") == [(False, 8)]


def test_pruning_short_matches_preserves_all_leaks(spark, benchmark):
    rng = random.Random(4)

    def random_fragment():
        words = rng.choice([QUESTION, QUESTION, LISTING, SHORT]).split()
        perturbed = (word if rng.random() < 0.9 else "zz" for word in words)
        return f"{' '.join(perturbed)} {generate_prose(rng.random(), rng.choice([0, 3, 30, 45]))}"

    texts = [" ".join(random_fragment() for _ in range(1 + n % 3)) for n in range(400)]
    docs = documents(spark, enumerate([*texts, *(text for text, _ in CASES.values())]))
    overlaps = rows(find_overlaps(docs, benchmark))
    leaks = [row for row in overlaps if row[2]]
    assert 100 < len(leaks) < len(overlaps) - 50
    assert rows(find_leaks(docs, benchmark)) == leaks


def test_common_phrase_does_not_cause_join_explosion(spark, monkeypatch):
    phrase = "which of the following is the best answer to this"
    questions = [(n, f"{phrase} {generate_prose(n, 20)}") for n in range(300)]
    benchmark = make_df(spark, "item_id long, text string", questions)
    texts = [
        f"{phrase} zz {generate_prose(1000 + n, 60)} {phrase} zz" for n in range(300)
    ]
    docs = documents(spark, enumerate([*texts, f"zz {generate_prose(7, 20)}"]))
    candidate_ids = []
    original = decontamination._judged

    def spy(candidates, *args):
        candidate_ids.extend(rows(candidates.select("doc_id").distinct()))
        return original(candidates, *args)

    monkeypatch.setattr(decontamination, "_judged", spy)
    assert rows(find_leaks(docs, benchmark), "doc_id", "item_id") == [(300, 7)]
    assert candidate_ids == [(300,)]


def test_empty_tables(spark, benchmark):
    assert find_overlaps(documents(spark, []), benchmark).count() == 0
    assert (
        drop_contaminated(documents(spark, [(1, QUESTION)]), benchmark.limit(0)).count()
        == 1
    )


def test_sample_corpus_matches_brute_force_ngram_search(spark, data_root):
    def extract_ngrams(text):
        words = re.findall(r"\w+", text.casefold())
        return {tuple(words[start : start + 13]) for start in range(len(words) - 12)}

    folder = f"{data_root}/sf0.01"
    questions = rows(read_table(spark, folder, "benchmark"), "text")
    benchmark_ngrams = set().union(*(extract_ngrams(text) for (text,) in questions))
    texts = rows(read_table(spark, folder, "documents"), "doc_id", "text")
    expected = [
        (doc_id, not benchmark_ngrams.isdisjoint(extract_ngrams(text)))
        for doc_id, text in texts
    ]
    assert any(is_leak for _, is_leak in expected)
    assert (
        rows(benchmark_contamination(spark, folder), "doc_id", "contaminated")
        == expected
    )
