import hashlib
import ipaddress
import re
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from orderloom.llm.feistel import ROUNDS, Cipher
from orderloom.llm.inputs import read_table
from orderloom.llm.pseudonyms import pseudonymize, pseudonymize_text, restore_text
from orderloom.llm.queries import pseudonymized_documents
from tests.llm.corpus import documents, edge_case_rows
from tests.support import evaluate_expression, sort_rows, physical_plan, rows

# The key and all PII values are synthetic test data.
KEY = "test key"
DAY_FIRST_DATES = [
    *(f"{13 + n % 16}/{1 + n % 12:02d}/{1900 + n}" for n in range(0, 200, 3)),
    *"31/12/2099 29/02/1904 29/02/2000 29/02/2096".split(),
]
VALID_PII = {
    "email": ["jo.doe+news@mail3.example.com", "A_B@EXAMPLE.ORG"],
    "secret": ["0123456789abcdef" * 2, "FEDCBA9876" * 4],
    "iban": ["DE89370400440532013000", "GB82 WEST 1234 5698 7654 32"],
    "ipv4": [f"{n}.{255 - n}.{n % 10}.99" for n in range(0, 256, 5)],
    "date": [str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73049, 397)]
    + [
        "2024-02-29",
        "29.02.2024",
        "02/29/2024",
        "2024/02/29",
        "2099-12-31",
        *DAY_FIRST_DATES,
    ],
    "ssn": [f"{area:03d}-01-9999" for area in range(1, 900, 3)],
    "card": [
        "4111111111111111",
        "4111 1111 1111 1111",
        "3782-822463-10005",
        "4111111111111112",
    ],
    "phone": [
        "+1 (136) 555-7479",
        "202-555-0143",
        "(202) 555-0143",
        "+44 20 7946 0958",
    ],
}
INVALID_PII = [
    *"2023-02-29 1899-12-31 2024-13-01 666-12-3456 123-00-4567 256.1.1.1 1.2.3.4.5".split(),
    *"31/04/2020 29/02/1900 29/02/2023 29/02/2104 13/13/2020 25/12/1899 25/12/2100".split(),
    *"DE88370400440532013000 4111111111112 3.1415926535897932 12345 v4.0 +12 a@b".split(),
]


def luhn(number):
    digits = [int(digit) for digit in reversed(number) if digit.isdigit()]
    return (
        sum(digits[::2]) + sum(sum(divmod(2 * digit, 10)) for digit in digits[1::2])
    ) % 10


def shape(text):
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


@pytest.fixture(scope="module")
def replaced(spark):
    """Map each test value to its (pseudonym, detected PII kinds, restored value)."""
    values = [*sum(VALID_PII.values(), []), *INVALID_PII]
    docs_df = documents(spark, enumerate(f"Señor «{value}»." for value in values))
    results = (
        pseudonymize(docs_df, KEY)
        .withColumn("back", restore_text(F.col("text"), KEY))
        .collect()
    )
    return {
        values[row.doc_id]: (row.text[7:-2], row.pii_kinds, row.back[7:-2])
        for row in results
    }


@pytest.mark.parametrize("kind", VALID_PII)
def test_pii_is_replaced_with_reversible_format_preserving_pseudonyms(replaced, kind):
    for value in VALID_PII[kind]:
        pseudonym, kinds, restored = replaced[value]
        assert (shape(pseudonym), kinds, restored) == (shape(value), [kind], value)
        assert pseudonym != value


def test_invalid_values_are_unchanged(replaced):
    assert [replaced[value] for value in INVALID_PII] == [
        (value, [], value) for value in INVALID_PII
    ]


def test_pseudonyms_preserve_validity(replaced):
    pseudonyms = {
        kind: [replaced[value][0] for value in values]
        for kind, values in VALID_PII.items()
    }
    assert (
        [*map(luhn, pseudonyms["card"])]
        == [*map(luhn, VALID_PII["card"])]
        == [0, 0, 0, 1]
    )
    assert all(
        1900 <= date.fromisoformat(value).year <= 2099
        for value in pseudonyms["date"]
        if "-" in value
    )
    assert all(map(ipaddress.IPv4Address, pseudonyms["ipv4"]))
    assert not any(
        re.search("^(000|666|9)|-00-|0000$", ssn) for ssn in pseudonyms["ssn"]
    )
    for iban in pseudonyms["iban"]:
        assert (
            int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97
            == 1
        )


def test_pseudonyms_are_consistent_across_formats(replaced):
    assert (
        replaced["4111 1111 1111 1111"][0].replace(" ", "")
        == replaced["4111111111111111"][0]
    )
    assert replaced["202-555-0143"][0][-8:] == replaced["(202) 555-0143"][0][-8:]
    formats = {
        "2024-02-29": "%Y-%m-%d",
        "29.02.2024": "%d.%m.%Y",
        "02/29/2024": "%m/%d/%Y",
    }
    assert (
        len(
            {
                datetime.strptime(replaced[value][0], fmt)
                for value, fmt in formats.items()
            }
        )
        == 1
    )


def test_day_first_dates_remain_unambiguous(replaced):
    dates = [
        datetime.strptime(replaced[value][0], "%d/%m/%Y") for value in DAY_FIRST_DATES
    ]
    assert len(set(dates)) == len(DAY_FIRST_DATES)
    assert all(dt.day > 12 and 1900 <= dt.year <= 2099 for dt in dates)


def test_detects_pii_with_trailing_text(spark):
    suffixes = {"2024-02-29": "T08:15:00Z", "BE68 5390 0754 7034": " 250 EUR"}
    texts = [*suffixes, *map("".join, suffixes.items())]
    actual = evaluate_expression(
        spark, lambda text: pseudonymize_text(text, KEY)["text"], texts
    )
    assert not set(actual) & set(texts)
    assert actual[2:] == [
        *map("".join, zip(actual[:2], suffixes.values(), strict=True))
    ]


def test_feistel_network_matches_reference_permutation(spark):
    def reference_permute(symbols, radices):
        secret = hashlib.sha256(KEY.encode()).hexdigest()
        for round_index in range(ROUNDS):
            half = ",".join(
                "_" if n % 2 == round_index % 2 else str(s)
                for n, s in enumerate(symbols)
            )
            for n in range(round_index % 2, len(symbols), 2):
                digest = hashlib.sha256(
                    f"{secret}|t|{round_index}|{n}|{half}".encode()
                ).hexdigest()
                symbols[n] = (symbols[n] + int(digest[:14], 16)) % radices[n]
        return symbols

    symbols = F.array(*(F.col("id") % radix for radix in (3, 10, 7)))
    permuted = Cipher.keyed(KEY).permute("t", symbols, F.lit([3, 10, 7]))
    pairs = spark.range(210).select(symbols, permuted).collect()
    assert sorted(ciphertext for _, ciphertext in pairs) == sorted(
        plaintext for plaintext, _ in pairs
    )
    assert all(
        ciphertext == reference_permute(plaintext, [3, 10, 7])
        for plaintext, ciphertext in pairs
    )


def test_different_keys_produce_different_pseudonyms(spark, replaced):
    card = VALID_PII["card"][0]
    (pseudonym,) = evaluate_expression(
        spark, lambda text: pseudonymize_text(text, "other key")["text"], [card]
    )
    assert pseudonym not in (card, replaced[card][0])


def test_handles_edge_case_rows(spark, replaced):
    card = VALID_PII["card"][0]
    result_df = pseudonymize(
        documents(spark, [*edge_case_rows(), (1, f"{card} and " * 2000)]), KEY
    )
    expected = [*edge_case_rows(), (1, f"{replaced[card][0]} and " * 2000)]
    assert rows(result_df, "doc_id", "text") == sort_rows(expected)
    assert pseudonymize(documents(spark, []), KEY).count() == 0


def test_sample_corpus_is_pseudonymized_without_python_udfs_or_shuffles(
    spark, sample_dir
):
    result_df = pseudonymized_documents(spark, sample_dir)
    assert not re.search("Python|Arrow|Exchange", physical_plan(result_df))
    pii_pattern = re.compile(
        r'[\w.]+@[\w.]+\w|\b\d{16}\b|\(\d{3}\) [\d-]{8}|(?:\d+\.){3}\d+|\w{40}(?=")'
    )
    before = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    after = rows(result_df, "doc_id", "text", "n_replaced")
    for (_, original), (_, pseudonymized, count) in zip(before, after, strict=True):
        assert pii_pattern.sub("", original) == pii_pattern.sub("", pseudonymized)
        assert count == len(pii_pattern.findall(original))
        assert not any(
            value in pseudonymized for value in pii_pattern.findall(original)
        )
