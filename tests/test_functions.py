"""Check column expressions against hand-written cases and exact arithmetic."""

import random
import unicodedata
from datetime import date, datetime
from decimal import Decimal
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from orderloom.functions.conversion import convert
from orderloom.functions.decimals import percent, ratio
from orderloom.functions.geo import great_circle_km
from orderloom.functions.labels import (
    matches_label,
    label_key,
    label_key_sql,
    or_unknown,
)
from orderloom.model.spec import BIGINT, DATE, DOUBLE, INT, MONEY, STRING, TIME
from tests.support import evaluate_expression, make_df

CONVERSION_CASES = {
    STRING: {"": None, " a ": " a ", " ": " ", "NULL": "NULL", None: None},
    INT: {
        "01037": 1037,
        " +5 ": 5,
        "-2147483648": -(2**31),
        "2147483648": None,
        "3.0": None,
    },
    BIGINT: {
        "9223372036854775807": 2**63 - 1,
        "1\n": None,
        "\t1": None,
        "１": None,
        " ": None,
    },
    MONEY: {
        "12,345": Decimal("12.35"),
        "-0.005": Decimal("-0.01"),
        "0.004" + "9" * 60: Decimal("0.00"),
        "0" * 60 + "7": Decimal("7.00"),
        "9999999999.994": Decimal("9999999999.99"),
        **dict.fromkeys(["9999999999.995", "1.234,56", "R$ 1", "1e3", ".5", "5.", ""]),
    },
    DOUBLE: {
        "-23,5": -23.5,
        " 7 ": 7.0,
        "9" * 400: None,
        "NaN": None,
        "1e2": None,
        "1d": None,
    },
    TIME: {
        "2024-02-29": datetime(2024, 2, 29),
        " 2024-03-10T02:30:00.4999999 ": datetime(2024, 3, 10, 2, 30),
        "2024-03-10 01:59:59.5": datetime(2024, 3, 10, 2),
        "2023-12-31 23:59:59.500": datetime(2024, 1, 1),
        "1582-10-10 00:00:00": datetime(1582, 10, 10),
        "9999-12-31 23:59:59.4": datetime(9999, 12, 31, 23, 59, 59),
        **dict.fromkeys(
            ["9999-12-31 23:59:59.5", "2023-02-29", "0000-01-01", "2024-1-1", "2024"]
        ),
        **dict.fromkeys(
            ["2024-01-01 24:00:00", "2024-01-01 10:00", "2024-01-01 10:00:00Z"]
        ),
    },
    DATE: {
        "2023-12-31 23:59:59.9": date(2023, 12, 31),
        "2024-01-01 10:00:61": None,
        "x": None,
    },
}


@pytest.mark.parametrize("dtype", CONVERSION_CASES)
def test_convert_parses_only_accepted_formats(spark, dtype):
    cases = CONVERSION_CASES[dtype]
    assert evaluate_expression(spark, lambda text: convert(text, dtype), cases) == list(
        cases.values()
    )


def test_convert_rejects_unsupported_type(spark):
    with pytest.raises(ValueError, match="binary"):
        convert(F.col("text"), "binary")


def test_label_key_ignores_case_accents_and_trailing_spaces_only(spark):
    labels = [
        "São Paulo",
        "SA\u0303O PAULO  ",
        " sao paulo",
        "sao paulo\t",
        "",
        "  ",
        None,
    ]
    keys = ["sao paulo", "sao paulo", " sao paulo", "sao paulo\t", "", "", None]
    assert evaluate_expression(spark, label_key, labels) == keys


def test_composed_and_decomposed_letters_share_a_key(spark):
    letters = [
        letter
        for letter in map(chr, range(0xC0, 0x10000))
        if letter.swapcase() != letter or unicodedata.decomposition(letter)
    ]
    decomposed = [unicodedata.normalize("NFD", letter) for letter in letters]
    assert evaluate_expression(spark, label_key, letters) == evaluate_expression(
        spark, label_key, decomposed
    )


def test_label_key_preserves_non_latin_combining_marks(spark):
    labels = ["काम", "कम", "が", "か", "آ", "ا", "São\nが;", "São\nか;"]
    keys = evaluate_expression(spark, label_key, labels)
    assert len(set(keys)) == len(labels) and keys[-2] == "sao\nか\u3099;"
    assert (
        evaluate_expression(spark, lambda _: F.expr(label_key_sql("text")), labels)
        == keys
    )


def test_matches_label_normalizes_both_operands(spark):
    actual = evaluate_expression(
        spark, lambda text: matches_label(text, "Enviádo"), ["ENVIADO ", "envio", None]
    )
    assert actual == [True, False, None]


def test_or_unknown_replaces_blanks_only_when_enabled(spark):
    labels = [None, "", " ", "toys"]
    assert evaluate_expression(spark, or_unknown, labels) == [
        "unknown",
        "",
        " ",
        "toys",
    ]
    blanks_replaced = evaluate_expression(
        spark, lambda text: or_unknown(text, blank_as_unknown=True), labels
    )
    assert blanks_replaced == ["unknown", "unknown", "unknown", "toys"]


def test_ratio_rounds_exact_quotient_half_away_from_zero(spark):
    rng = random.Random(1)
    just_below_tie = (5 * 10**15 - 1, 10**18)
    pairs = [(201, 200), (-201, 200), (201, -200), just_below_tie]
    pairs += [
        (rng.randint(-9999, 9999), rng.choice([-8, 3, 200, 997])) for _ in range(300)
    ]
    quotients_df = make_df(spark, "a bigint, b bigint", pairs).select(
        ratio(*map(F.col, "ab"), 10, 2)
    )
    for (a, b), (quotient,) in zip(pairs, quotients_df.collect(), strict=True):
        cents = int(abs(Fraction(a, b)) * 100 + Fraction(1, 2))
        assert quotient * 100 == (cents if a * b > 0 else -cents)


def test_percent_is_null_when_undefined_or_on_overflow(spark):
    operands_df = make_df(
        spark, "a bigint, b bigint", [(1, 0), (None, 1), (100, 1), (201, 20000)]
    )
    actual = [
        value
        for (value,) in operands_df.select(percent(F.col("a"), F.col("b"))).collect()
    ]
    assert actual == [None, None, None, Decimal("1.01")]


def test_great_circle_distance(spark):
    endpoints = [
        (0.0, 0.0, 0.0, 90.0),
        (12.0, 10.0, -12.0, -170.0),
        (5.0, 5.0, 5.0, 5.0),
        (None,) * 4,
    ]
    routes_df = make_df(spark, "a double, b double, c double, d double", endpoints)
    actual = [
        km for (km,) in routes_df.select(great_circle_km(*map(F.col, "abcd"))).collect()
    ]
    assert actual == [pytest.approx(10007.543), pytest.approx(20015.087), 0, None]
