"""Test that streaming results match batch results despite reordering, duplicates and crashes."""

import random
import shutil

import pytest

from ordermart import MartPlan, Sources
from ordermart.catalogue import find_queries
from ordermart.definitions import definition
from ordermart.sources.schemas import COLUMNS
from ordermart.storage import batches, files
from ordermart.streaming.alerts import AccountConflictStream
from ordermart.streaming.mart import ValidLineStream
from tests.shop import T
from tests.sql_check import assert_matches_sql
from tests.tables import to_multiset, read_rows, write_rows

# Maps each streamed table to its partition column in tests (None if unpartitioned).
STREAMED_TABLES = {
    "order_line": "logically_deleted",
    "subscriptions": "logically_deleted",
    "price_unit": None,
}


def write_shuffled_feed(location, table, output_dir, add_duplicates):
    rng = random.Random(8)
    rows = read_rows(location, table)
    if add_duplicates:
        rows += rng.sample(rows, len(rows) // 5)
    rng.shuffle(rows)
    for n in range(3):
        write_rows(output_dir / f"{n}.parquet", table, rows[n::3])


@pytest.fixture
def doomed_tables(monkeypatch):
    """Return a mutable set of table paths whose second batch will fail once, just before commit."""
    failing_paths = set()
    original_write_note = files.write_note

    def write_note_or_fail(spark, path, metadata):
        table_path = path.rsplit("/", 2)[0]
        if table_path in failing_paths and metadata["batch"] == 1:
            failing_paths.remove(table_path)
            raise OSError("lost the cluster")
        original_write_note(spark, path, metadata)

    monkeypatch.setattr(files, "write_note", write_note_or_fail)
    return failing_paths


@pytest.fixture(scope="module")
def partitioned(spark, rough, tmp_path_factory):
    """Copy the sources with each streamed table in 20+ files, partitioned per STREAMED_TABLES."""
    source_dir = tmp_path_factory.mktemp("partitioned") / "raw data"
    streamed_files = [f"{table}.parquet" for table in STREAMED_TABLES]
    shutil.copytree(rough, source_dir, ignore=shutil.ignore_patterns(*streamed_files))
    for table in STREAMED_TABLES:
        df = Sources(spark, rough)[table].repartition(20)
        df.write.parquet(
            f"{source_dir}/{table}.parquet", partitionBy=STREAMED_TABLES[table]
        )
    return str(source_dir)


@pytest.fixture(scope="module")
def database(spark, rough):
    """Expose the sources as catalog views that filter out half of the underlying ORC rows."""
    spark.sql("CREATE DATABASE streamed")
    for table, columns in COLUMNS.items():
        df = Sources(spark, rough)[table].selectExpr(
            "*", "explode(array(true, false)) AS shown"
        )
        df.write.saveAsTable(f"streamed.all_{table}", "orc")
        view_sql = f"SELECT {', '.join(columns)} FROM streamed.all_{table} WHERE shown"
        spark.sql(f"CREATE VIEW streamed.{table} AS {view_sql}")
    return "database:streamed"


@pytest.fixture
def check_replay(spark, rough):
    def check(location, name):
        assert_matches_sql(
            find_queries()[name](spark, location), definition(name), rough
        )

    return check


def test_micro_batches_with_late_ids_read_bounded_number_of_files(
    spark, shop, configure, monkeypatch
):
    configure({batches.IDS_PER_BUCKET_CONF: "16"})
    monkeypatch.setattr(batches, "FOLD_EVERY", 2)
    for n in range(56):
        shop.line(n)
    job = ValidLineStream(MartPlan.over(spark, shop.written()))
    file_counts = []
    original_read_before = job.lines.read_before

    def read_and_count_files(batch_id, near):
        existing_df = original_read_before(batch_id, near)
        file_counts.append(len(existing_df.inputFiles()) if existing_df else 0)
        return existing_df

    monkeypatch.setattr(job.lines, "read_before", read_and_count_files)
    lines_df = job.prepare(job.plan.sources["order_line"])
    for batch_id in range(14):
        job.merge(
            lines_df.filter(
                f"order_line_id DIV 4 = {batch_id} OR order_line_id = {batch_id}"
            ),
            batch_id,
        )

    # Each batch reads its own bucket and its late-arriving line's bucket, at most two directories each.
    assert max(file_counts) <= 4 < len(job.lines.read().inputFiles())
    assert to_multiset(job.read().select("order_line_id")) == to_multiset(
        (n,) for n in range(56)
    )
