"""Tests for table storage and the scratch directory, with a focus on failure recovery."""

from datetime import timedelta
from pathlib import Path
from random import Random
from types import SimpleNamespace

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from shoptrail import settings
from shoptrail.plans.scratch import (
    keeps_only_its_result,
    materialize,
    scratch_scope,
    get_shared_root,
)
from shoptrail.sources import tables
from shoptrail.sources.tables import AppendTable, KeyedTable, VersionedTable
from tests.builders import make_df
from tests.comparison import assert_same_rows

SCHEMA = "key long, value string"


def make_failing_df(spark):
    return spark.range(4).selectExpr(
        "id AS key", "if(id = 3, raise_error('lost'), '') AS value"
    )


def test_named_append_is_idempotent_and_atomic(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path / "table"), SCHEMA)
    assert table.read().collect() == []
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.append(make_failing_df(spark), "first")
    for name in ("first", "first", "second"):
        table.append(make_df(spark, [(1, name)], SCHEMA), name)
    assert_same_rows(table.read(), [(1, "first"), (1, "second")])


def test_append_rejects_path_traversal_in_write_name(spark, tmp_path):
    with pytest.raises(ValueError, match="letters"):
        AppendTable(spark, str(tmp_path), SCHEMA).append(
            make_df(spark, [], SCHEMA), "../up"
        )


def test_readers_are_isolated_from_failed_and_successful_replace(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    table.replace(make_df(spark, [(1, "old")], SCHEMA))
    with pytest.raises((Py4JJavaError, PySparkException)):
        table.replace(make_failing_df(spark))
    snapshot_df = table.read()
    table.replace(make_df(spark, [(2, "new")], SCHEMA))
    assert_same_rows(snapshot_df, [(1, "old")])
    assert_same_rows(table.read(), [(2, "new")])


def test_replace_overwrites_schema_except_for_keyed_tables(spark, tmp_path):
    writer, reader = (VersionedTable(spark, str(tmp_path), SCHEMA) for _ in range(2))
    writer.replace(make_df(spark, [(1, "old")], SCHEMA))
    assert reader.read().columns == ["key", "value"]
    writer.replace(make_df(spark, [(2, 0.5)], "key long, share double"))
    for table in (writer, reader):
        assert [row.asDict() for row in table.read().collect()] == [
            {"key": 2, "share": 0.5}
        ]
    with pytest.raises(ValueError, match="columns"):
        KeyedTable(spark, str(tmp_path / "keyed"), SCHEMA, ["key"]).replace(
            writer.read()
        )


def test_small_upserts_are_compacted_without_rewriting_table(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "_SMALL_CHANGE_SETS", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.replace(
        spark.range(5000).selectExpr("id AS key", "sha1(string(id)) AS value")
    )
    for step in range(9):
        changes_df = make_df(spark, [(step, None), (9, f"v{step}")], SCHEMA).coalesce(1)
        table.upsert(changes_df, delete_where=F.isnull("value"))
    assert table.retire() == []
    assert_same_rows(table.read().where("key < 10"), [(9, "v8")])
    base_dir, *delta_dirs = sorted(path.name for path in tmp_path.iterdir())
    assert base_dir.startswith("0000000001-full") and len(delta_dirs) <= 3


def test_expire_removes_only_versions_written_by_same_instance(spark, tmp_path):
    VersionedTable(spark, str(tmp_path), SCHEMA).replace(
        make_df(spark, [], SCHEMA), "foreign"
    )
    table = VersionedTable(spark, str(tmp_path), SCHEMA)
    for name in ("outdated", "current"):
        table.replace(make_df(spark, [(1, name)], SCHEMA), name)
    table.expire()
    assert table.has_write("outdated")
    table.expire(grace=timedelta(0))
    assert list(map(table.has_write, ["foreign", "outdated", "current"])) == [
        True,
        False,
        True,
    ]


def test_upserts_and_deletes_match_dict_semantics(spark, tmp_path):
    rng = Random(0)
    expected = {key: rng.randbytes(8).hex() for key in [None, *range(1500)]}
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(make_df(spark, expected.items(), SCHEMA))
    target_keys = [None, 0, 1, 2, -1, -2]
    for step in range(6):
        changes = {
            key: rng.choice([None, f"v{step}"]) for key in rng.sample(target_keys, 4)
        }
        table.upsert(
            make_df(spark, changes.items(), SCHEMA), delete_where=F.isnull("value")
        )
        expected = {key: value for key, value in (expected | changes).items() if value}
        assert_same_rows(table.read(), expected.items())
    matched_df = table.read_matching(
        make_df(spark, [(key,) for key in target_keys * 2], "key long")
    )
    assert_same_rows(
        matched_df, [row for row in expected.items() if row[0] in target_keys]
    )
    assert 1 < len(list(tmp_path.glob("*-full-*"))) < 6


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    checkpoint_dir = Path(spark.conf.get(settings.CHECKPOINT_DIR))
    (checkpoint_dir / "foreign").touch()
    unscoped_df = materialize(spark.range(1))
    with scratch_scope(spark):
        files = [
            Path(url.removeprefix("file://"))
            for url in materialize(unscoped_df).inputFiles()
        ]
        assert all(
            file.exists() and file.is_relative_to(checkpoint_dir) for file in files
        )
    assert files and not any(file.exists() for file in files)
    assert unscoped_df.count() == 1 and (checkpoint_dir / "foreign").exists()


def test_decorated_operator_cleans_up_intermediate_tables(spark):
    @keeps_only_its_result
    def double_ids(df):
        return materialize(materialize(df).selectExpr("2 * id AS id"))

    checkpoint_dir = Path(spark.conf.get(settings.CHECKPOINT_DIR))
    initial_markers = set(checkpoint_dir.rglob("_SUCCESS"))
    assert_same_rows(double_ids(spark.range(2)), [(0,), (2,)])
    assert len(set(checkpoint_dir.rglob("_SUCCESS")) - initial_markers) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=settings.CHECKPOINT_DIR):
        get_shared_root(SimpleNamespace(conf={}, sparkContext=context))
