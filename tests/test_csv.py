"""Tests for reading CSV records from a table and from files. All records are synthetic."""

import csv
import io
import os
import random
from datetime import datetime
from itertools import product

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st

from orderloom.model.raw import CATEGORY_TRANSLATION, RAW, REVIEWS, SELLERS
from orderloom.plans.staging.importer import import_dataset
from orderloom.session import session_settings
from orderloom.sources.csv_files import (
    LandedDeliveries,
    PlainDeliveries,
    repair_headers,
)
from orderloom.sources.csv_records import filter_data_records, parse_records
from orderloom.sources.inputs import CSV_RECORDS_SCHEMA
from tests import brute_force
from tests.support import assert_same_rows, make_df, sort_rows, rows, write_files

TRANSLATION_COLUMNS = CATEGORY_TRANSLATION.columns

# Every character that is special to some CSV reader, plus one ordinary character.
SPECIAL_CHARS = '",\r\n\\ \t#\x00\ufeffa'

fields = st.text(
    st.sampled_from(SPECIAL_CHARS) | st.characters(codec="utf-8"), max_size=12
)
# A record that starts with one of these is a header, not data.
fields = fields.filter(
    lambda text: text.removeprefix("\ufeff") not in ("column1", "seller_id")
)


def archive(spark, spec, texts):
    arrived_at = datetime(2025, 3, 9, 2, 30)
    records = [
        (i, spec.name, 'a "b",,c.csv', arrived_at, text) for i, text in enumerate(texts)
    ]
    return make_df(spark, CSV_RECORDS_SCHEMA, records)


def as_record(values):
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    return buffer.getvalue().removesuffix("\r\n")


def assert_round_trip(spark, folder, values):
    records_df = archive(spark, SELLERS, map(as_record, values))
    landed = LandedDeliveries(spark, str(folder)).land(records_df, [SELLERS])
    expected = [
        (i, *(text or None for text in texts)) for i, texts in enumerate(values)
    ]
    for parsed_df in (parse_records(records_df, SELLERS), landed.read(SELLERS)):
        assert_same_rows(
            rows(filter_data_records(parsed_df), "record_id", *SELLERS.columns),
            expected,
        )


def test_short_special_character_sequences_round_trip(spark, tmp_path):
    texts = [
        "".join(chars)
        for length in range(5)
        for chars in product(SPECIAL_CHARS, repeat=length)
    ]
    assert_round_trip(spark, tmp_path, [(text,) * 4 for text in texts])


@settings(
    max_examples=5,
    deadline=None,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.tuples(fields, fields, fields, fields), min_size=80, max_size=120))
def test_arbitrary_text_round_trips_through_archive_and_files(
    spark, tmp_path_factory, values
):
    assert_round_trip(spark, tmp_path_factory.mktemp("csv"), values)


def test_long_comment_is_not_truncated(spark, tmp_path):
    comment = 'a "quoted" line,\r\n' * 50_000
    records_df = archive(
        spark, REVIEWS, [as_record(["r", "o", "5", "", comment, "", ""])]
    )
    landed = LandedDeliveries(spark, str(tmp_path)).land(records_df, [REVIEWS])
    for parsed_df in (parse_records(records_df, REVIEWS), landed.read(REVIEWS)):
        assert rows(parsed_df, "kind", "review_comment_message") == [("data", comment)]


def test_malformed_records_are_quarantined_verbatim_without_affecting_valid_records(
    spark, tmp_path
):
    malformed = [
        '"open,x',
        'a"b,x',
        '"a"b,x',
        "a\nb,x",
        "one",
        'a,"b\nc",d',
        "",
        "x," * 30_000,
    ]
    texts = [text for bad_record in malformed for text in (bad_record, "good,fine")]
    records_df = archive(spark, CATEGORY_TRANSLATION, texts).coalesce(1)
    landed = LandedDeliveries(spark, f"{tmp_path}/in").land(
        records_df, [CATEGORY_TRANSLATION]
    )
    staged_df = import_dataset(landed, CATEGORY_TRANSLATION, str(tmp_path), "import")

    assert rows(filter_data_records(staged_df), *TRANSLATION_COLUMNS) == [
        ("good", "fine")
    ] * len(malformed)
    quarantined = rows(
        staged_df.filter("kind = 'malformed'"), "record_id", "malformed_text"
    )
    assert [text for _, text in quarantined] == malformed
    assert rows(staged_df) == rows(parse_records(records_df, CATEGORY_TRANSLATION))
    assert list(tmp_path.glob("category_translation/*/kind=malformed/*.parquet"))


def test_header_detection_ignores_only_leading_bom(spark, tmp_path):
    texts = ["\ufeffseller_id,,,", "seller\ufeff_id,,,", "seller_id\ufeff,,,"]
    records_df = archive(spark, SELLERS, texts)
    landed = LandedDeliveries(spark, f"{tmp_path}/landed").land(records_df, [SELLERS])
    plain = PlainDeliveries(
        spark, write_files(tmp_path, {"sellers/a.csv": "\n".join(texts)})
    )
    for parsed_df in (
        parse_records(records_df, SELLERS),
        landed.read(SELLERS),
        plain.read(SELLERS),
    ):
        assert [kind for _, kind in rows(parsed_df, "record_id", "kind")] == [
            "header",
            "data",
            "data",
        ]


@pytest.mark.parametrize("multi_line", [(), ("category_translation",)])
def test_malformed_record_in_plain_file_affects_only_its_line(
    spark, tmp_path, multi_line
):
    malformed = [
        '"open,x',
        'a"b,x',
        '"a"b,x',
        "one",
        "a,b,c",
        "",
        "x," * 30_000,
        'x,"never closed',
    ]
    lines = [
        line
        for bad_record in malformed
        for line in (bad_record, *['good,"fine\r"'] * 1000)
    ]
    write_files(tmp_path, {"category_translation/week 1/é+.csv": "\r\n".join(lines)})
    parsed_df = PlainDeliveries(spark, str(tmp_path), multi_line).read(
        CATEGORY_TRANSLATION
    )
    valid_rows = rows(filter_data_records(parsed_df), "file_name", *TRANSLATION_COLUMNS)
    assert valid_rows == [("week 1/é+.csv", "good", "fine\r")] * 8000
    quarantined = rows(
        parsed_df.filter("kind = 'malformed'"), "line_number", "malformed_text"
    )
    assert quarantined == [(1001 * i + 1, text) for i, text in enumerate(malformed)]


@pytest.mark.parametrize("multi_line", [(), ("category_translation",)])
def test_multi_split_read_matches_sequential_parse(spark, tmp_path, multi_line):
    rng = random.Random(3)
    tokens = ['"', '"', '""', ",", "\n", "\n", "\r\n", "\r", "a"]
    tokens += ['",a"\n', 'a,"\n', "column1,", "a,b\n"]
    files = {
        f"{i}.csv": "\ufeff" + "".join(rng.choices(tokens, k=9000)) for i in range(2)
    }
    write_files(tmp_path / "category_translation", files)
    deliveries = PlainDeliveries(spark, str(tmp_path), multi_line)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        parsed_df = deliveries.read(CATEGORY_TRANSLATION)
    assert len(parsed_df.inputFiles()) > 20
    assert rows(
        parsed_df, "file_name", "line_number", "kind", *TRANSLATION_COLUMNS
    ) == [
        (name, line_number, kind, *(values or [None, None]))
        for name, content in files.items()
        for line_number, kind, values in brute_force.csv_records(
            content, TRANSLATION_COLUMNS, bool(multi_line)
        )
    ]


@pytest.mark.parametrize("multi_line", [(), ("category_translation",)])
def test_plain_files_yield_same_rows_for_all_header_variants(
    spark, tmp_path, multi_line
):
    body = 'cama,bed\r\n"bebê","baby"\r\npet,\r\n'
    header = ",".join(TRANSLATION_COLUMNS)
    variants = {
        "none.csv": body,
        "proper.csv": f"{header}\n{body}".replace("\r", ""),
        "placeholder.csv": f"column1,column2\r\n{header}\r\n{body}",
        "marked.csv": f'\ufeff"{TRANSLATION_COLUMNS[0]}","{TRANSLATION_COLUMNS[1]}"\r\n{body.rstrip()}',
        "marked_without_header.csv": f"\ufeff{body}",
    }
    write_files(tmp_path / "category_translation", variants)
    parsed_df = PlainDeliveries(spark, str(tmp_path), multi_line).read(
        CATEGORY_TRANSLATION
    )
    pairs = [("cama", "bed"), ("bebê", "baby"), ("pet", None)]
    expected = sort_rows((name, "data", *pair) for name in variants for pair in pairs)
    assert (
        rows(
            parsed_df.filter("kind != 'header'"),
            "file_name",
            "kind",
            *TRANSLATION_COLUMNS,
        )
        == expected
    )


def test_plain_files_preserve_quoted_newlines_and_rank_by_arrival_time(spark, tmp_path):
    write_files(
        tmp_path / "category_translation", {"a.csv": 'x,"1\r\n2"\r\n', "b.csv": "y,3\n"}
    )
    os.utime(tmp_path / "category_translation/a.csv", (0, 86_400))
    os.utime(tmp_path / "category_translation/b.csv", (0, 60))
    parsed_df = PlainDeliveries(spark, str(tmp_path), RAW).read(CATEGORY_TRANSLATION)
    assert [
        row[1:]
        for row in rows(parsed_df, "record_id", "arrived_at", *TRANSLATION_COLUMNS)
    ] == [
        (datetime(1970, 1, 1, 0, 1), "y", "3"),
        (datetime(1970, 1, 2), "x", "1\r\n2"),
    ]


def test_missing_dataset_is_empty_but_missing_deliveries_directory_raises(
    spark, tmp_path
):
    assert PlainDeliveries(spark, str(tmp_path)).read(SELLERS).count() == 0
    with pytest.raises(FileNotFoundError):
        PlainDeliveries(spark, f"{tmp_path}/mistyped").read(SELLERS)


@pytest.mark.parametrize("columns", [("column1", "column2"), TRANSLATION_COLUMNS])
def test_header_repair_renames_only_where_needed(spark, columns):
    imported_df = make_df(
        spark,
        "{} string, {} string".format(*columns),
        [TRANSLATION_COLUMNS, (None, "bed")],
    )
    repaired_df = repair_headers(imported_df, CATEGORY_TRANSLATION)
    assert rows(repaired_df, *TRANSLATION_COLUMNS, "is_header") == [
        (None, "bed", False),
        (*TRANSLATION_COLUMNS, True),
    ]
