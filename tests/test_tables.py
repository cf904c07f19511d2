"""Table writes are atomic and idempotent per tag."""

from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from orderloom.session import run_concurrently, session_settings
from orderloom.sources.folders import (
    is_folder,
    make_folder,
    materialized,
    new_run_folder,
    scratch_space,
    get_shared_folder,
)
from orderloom.sources.tables import APPEND, ConcurrentWriteError, Table
from tests.support import make_df, rows, stopping_at

SCHEMA = "name string, id int"


@pytest.fixture
def things(spark, tmp_path):
    return Table(spark, f"{tmp_path}/things", SCHEMA, key=["id"])


def test_unwritten_table_reads_as_empty(things):
    assert not things.exists()
    assert things.read().dtypes == [("name", "string"), ("id", "int")]
    assert rows(things.read()) == []


def test_commits_apply_in_order_and_support_time_travel(spark, things):
    things.create_if_missing(make_df(spark, SCHEMA, [("a", 1), ("b", 2)]))
    things.create_if_missing(make_df(spark, SCHEMA, [("ignored", 9)]))
    things.upsert(make_df(spark, SCHEMA, [("z", 2), ("c", 3)]), "z-first")
    things.append(make_df(spark, SCHEMA, [("d", 4)]), "second")
    things.upsert(make_df(spark, SCHEMA, [(None, 2), ("e", 4)]), "a-last")
    expected = [(None, 2), ("a", 1), ("c", 3), ("e", 4)]

    assert rows(things.read()) == expected
    assert rows(things.read(before="second")) == [("a", 1), ("c", 3), ("z", 2)]
    things.compact("tidy")
    assert rows(things.read()) == expected
    assert all("-tidy/" in path for path in things.read().inputFiles())


def test_upsert_does_not_rewrite_table_after_many_commits(spark, things):
    things.create_if_missing(make_df(spark, SCHEMA, [("a", 1), ("b", 2)]))
    for n in range(150):
        empty_commit = things.history.begin(APPEND, f"batch-{n}", after=n + 1)
        make_folder(spark, things.history.folder(empty_commit))
        things.history.publish(empty_commit)
    things.upsert(make_df(spark, SCHEMA, [("z", 2)]), "last")
    assert rows(things.rows_of(things.history.changes()[1:])) == [("z", 2)]
    assert rows(things.read()) == [("a", 1), ("z", 2)]
    assert rows(things.read(keys=make_df(spark, SCHEMA, [("", 2), ("", 2)]))) == [
        ("z", 2)
    ]


def test_write_from_stale_version_raises_concurrent_write_error(spark, things):
    version = things.history.version()
    things.append(make_df(spark, SCHEMA, [("first", 1)]), "one", after=version)
    with pytest.raises(ConcurrentWriteError):
        things.append(make_df(spark, SCHEMA, [("second", 1)]), "other", after=version)
    assert rows(things.read()) == [("first", 1)]


def test_missing_commit_marker_does_not_block_later_writes(spark, things):
    with patch("orderloom.sources.tables.create_marker"):
        things.append(make_df(spark, SCHEMA, [("a", 1)]), "one")
    things.append(make_df(spark, SCHEMA, [("b", 2)]), "two")
    assert rows(things.read()) == [("a", 1), ("b", 2)]


def test_scratch_space_deletes_only_folders_created_in_its_scope(spark):
    outer_df = materialized(spark.range(3))
    with scratch_space(spark):
        folder = materialized(outer_df).inputFiles()[0].rsplit("/", 1)[0]
        assert is_folder(spark, folder)
    assert not is_folder(spark, folder) and outer_df.count() == 3


def test_append_is_idempotent_per_tag(spark, things):
    things.append(make_df(spark, SCHEMA, [("a", 1)]), "load")
    assert rows(things.append(make_df(spark, SCHEMA, [("b", 2)]), "load")) == [("a", 1)]
    assert rows(things.read()) == [("a", 1)]


def test_failed_or_interrupted_write_leaves_table_unchanged(spark, things):
    things.create_if_missing(make_df(spark, SCHEMA, [("a", 1)]))
    new_df = make_df(spark, SCHEMA, [("b", 2), ("c", 3)])
    failing_df = new_df.withColumn(
        "name", F.when(F.col("id") == 3, F.raise_error("lost")).otherwise("b")
    )
    with pytest.raises(Exception, match="lost"):
        things.replace(failing_df, "load")
    with stopping_at("things"):
        things.replace(new_df, "load")
    assert rows(things.read()) == [("a", 1)]

    things.replace(new_df, "load")
    assert rows(things.read()) == [("b", 2), ("c", 3)]


def test_rejects_invalid_tag_and_upsert_without_key(spark, things, tmp_path):
    with pytest.raises(ValueError, match="tag"):
        things.append(things.read(), "../elsewhere")
    with pytest.raises(ValueError, match="key"):
        Table(spark, str(tmp_path), SCHEMA).upsert(things.read(), "load")


def test_run_folders_are_unique_and_under_shared_folder(spark):
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second and first.startswith(get_shared_folder(spark))


def test_shared_folder_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_session_settings_are_restored_on_exit(spark):
    preset_key = "spark.sql.shuffle.partitions"
    unset_key = "spark.sql.files.maxRecordsPerFile"
    with session_settings(spark, {preset_key: "3", unset_key: "3"}):
        assert spark.conf.get(preset_key) == spark.conf.get(unset_key) == "3"
    assert (spark.conf.get(preset_key), spark.conf.get(unset_key, None)) == ("8", None)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, lambda n: spark.range(n).count(), [3, 1, 2]) == [
        3,
        1,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: 1 / n, [1, 0])
