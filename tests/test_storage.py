"""Table storage tests: overwrites, batch replay, failed writes and scratch space."""

import tempfile
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, expr, raise_error, when

from ordermart.storage import scratch
from ordermart.storage.batches import AppendTable, UpsertTable
from ordermart.storage.tables import overwrite_day_partitions, overwrite_table
from tests.tables import to_multiset


@pytest.fixture
def rows(spark):
    return lambda *values: spark.createDataFrame(
        list(values), "k int, v string"
    ).coalesce(1)


def with_failing_column(df):
    return df.withColumn(
        "v", when(col("k") > 0, raise_error("disk full")).otherwise("x")
    )


def test_empty_overwrite_clears_rows_and_preserves_schema(spark, rows, tmp_path):
    path = str(tmp_path / "table")
    overwrite_table(rows((1, "a")), path)
    overwrite_table(rows(), path)
    assert spark.read.parquet(path).columns == ["k", "v"]
    assert spark.read.parquet(path).count() == 0


@pytest.mark.parametrize("folder", ["my table", "100% día+1", "a%20b#c"])
def test_overwrite_rejects_target_containing_input_files(rows, tmp_path, folder):
    path = str(tmp_path / folder)
    stored_df = overwrite_table(rows((1, "a")), path)
    for target in (path, f"file:{path}/", str(tmp_path)):
        with pytest.raises(ValueError, match="computed from it"):
            overwrite_table(stored_df.filter("k > 0"), target)
    sibling_df = overwrite_table(stored_df, f"{path} 2")
    assert (
        to_multiset(sibling_df)
        == to_multiset(overwrite_table(sibling_df, path))
        == to_multiset([(1, "a")])
    )


def test_overwrites_only_requested_day_partitions_even_when_empty(spark, tmp_path):
    days = [date(2024, 1, n) for n in (1, 2, 3, 4)]

    def write_partitions(values, target_days):
        df = spark.createDataFrame(values, "day date, v string")
        return to_multiset(
            overwrite_day_partitions(df, str(tmp_path / "history"), "day", target_days)
        )

    assert write_partitions([], days) == to_multiset([])
    write_partitions([(day, "old") for day in days[:3]], days)
    assert write_partitions(
        [(days[1], "new"), (days[0], "stray")], days[1:]
    ) == to_multiset([(days[0], "old"), (days[1], "new")])


def test_append_table_skips_replayed_batches_and_duplicate_keys(spark, rows, tmp_path):
    table = AppendTable(spark, str(tmp_path))
    assert table.read_before(0) is None
    table.append_unseen(0, rows((1, "a"), (1, "a")), "k")
    assert to_multiset(
        table.append_unseen(1, rows((1, "a"), (2, "b")), "k")
    ) == to_multiset([(2, "b")])
    assert to_multiset(table.append(1, rows((9, "replayed")))) == to_multiset(
        [(2, "b")]
    )
    assert to_multiset(AppendTable(spark, str(tmp_path)).read()) == to_multiset(
        [(1, "a"), (2, "b")]
    )


@pytest.mark.parametrize("fold_every", [1, 2, 50])
def test_upsert_replaces_or_deletes_all_rows_for_a_key(
    spark, rows, tmp_path, fold_every
):
    table = UpsertTable(spark, str(tmp_path), ["k"], fold_every)
    table.upsert(
        1, rows((1, "a"), (1, "b"), (2, "kept"), (2, "kept"), (3, "c"), (None, "d"))
    )
    table.upsert(2, rows((1, "e"), (None, "f")), retire=rows((1, None), (3, None)))
    assert to_multiset(table.read()) == to_multiset(
        [(1, "e"), (2, "kept"), (2, "kept"), (None, "f")]
    )
    table.upsert(3, rows((3, "back")), retire=rows((None, None)))
    table.upsert(4, rows())
    table.upsert(2, rows((1, "replayed")))
    assert to_multiset(table.read()) == to_multiset(
        [(1, "e"), (2, "kept"), (2, "kept"), (3, "back")]
    )
    assert len(table.superseded_folders()) == {1: 3, 2: 3, 50: 0}[fold_every]


def test_buckets_are_compacted_and_read_independently(spark, rows, tmp_path):
    bucket_expr = expr("k DIV 10")
    table = UpsertTable(
        spark, str(tmp_path), ["k"], fold_every=2, bucket_by=bucket_expr
    )
    table.upsert(1, rows((1, "a"), (2, "gone"), (11, "cold"), (-21, "b"), (None, "c")))
    for batch_id in (2, 3, 4):
        table.upsert(
            batch_id, rows((1, f"v{batch_id}")), retire=rows((2, None), (31, None))
        )
    assert to_multiset(table.read()) == to_multiset(
        [(1, "v4"), (11, "cold"), (-21, "b"), (None, "c")]
    )
    assert to_multiset(
        table.read(near=rows((19, None), (35, None), (45, None)))
    ) == to_multiset([(11, "cold")])
    assert table.superseded_folders() == [f"{tmp_path}/batch-{n:012d}" for n in (2, 3)]

    rebucketed = UpsertTable(spark, str(tmp_path), ["k"], bucket_by=expr("k DIV 5"))
    with pytest.raises(ValueError, match="is bucketed by"):
        rebucketed.upsert(5, rows((1, "misfiled")))


def test_failed_batch_leaves_table_readable_and_can_be_retried(spark, rows, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["k"])
    table.upsert(5, rows((1, "a")))
    with pytest.raises(Exception, match="disk full"):
        table.upsert(6, with_failing_column(rows((1, "b"))))
    # Write a truncated commit marker to simulate a crash during the commit.
    (tmp_path / "batch-000000000006" / "_commit.json").write_text('{"batch": 6, "who')
    assert to_multiset(table.read()) == to_multiset([(1, "a")])

    table.upsert(6, rows((1, "b")))
    assert to_multiset(table.read()) == to_multiset([(1, "b")])
    with pytest.raises(ValueError, match="older than"):
        table.upsert(4, rows((1, "stale")))


def test_scope_removes_only_its_own_scratch_tables(spark, rows):
    outer_df = scratch.materialize(rows((1, "a")), "kept")
    with scratch.scratch_scope(spark):
        [scoped_file] = scratch.materialize(outer_df, "dropped").inputFiles()
    assert not Path(scoped_file.removeprefix("file://")).exists()
    assert outer_df.count() == 1


def test_scratch_path_uses_configured_directory(spark):
    root = (
        spark.conf.get(scratch.CHECKPOINT_DIR_CONF, None)
        or f"file:{tempfile.gettempdir()}"
    )
    assert scratch.new_scratch_path(spark, "x").startswith(root)


def test_local_session_without_checkpoint_dir_uses_temp_dir():
    context = SimpleNamespace(master="local[2]", getCheckpointDir=lambda: None)
    root = scratch._get_scratch_root(SimpleNamespace(conf={}, sparkContext=context))
    assert root == f"file:{tempfile.gettempdir()}"


def test_cluster_session_requires_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session, "x")
