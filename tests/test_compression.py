"""Tests that tables are written with ZSTD compression regardless of the session default."""

from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq

from ordermart import Sources
from ordermart.jobs.nightly import land_lines
from ordermart.storage.batches import AppendTable
from ordermart.storage.scratch import materialize
from ordermart.storage.tables import overwrite_day_partitions, overwrite_table
from tests.shop import T


def get_codecs(df):
    footers = [
        pq.read_metadata(unquote(urlparse(file).path)) for file in df.inputFiles()
    ]
    return {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    }


def test_overwritten_and_scratch_tables_use_zstd(spark, tmp_path):
    df = spark.range(5).selectExpr("id", f"DATE '{T.date()}' AS day")
    assert get_codecs(materialize(df, "rows")) == {"ZSTD"}
    assert get_codecs(overwrite_table(df, str(tmp_path / "whole"))) == {"ZSTD"}
    assert get_codecs(
        overwrite_day_partitions(df, str(tmp_path / "days"), "day", [T.date()])
    ) == {"ZSTD"}


def test_appended_batches_use_zstd(spark, tmp_path):
    assert get_codecs(AppendTable(spark, str(tmp_path)).append(1, spark.range(5))) == {
        "ZSTD"
    }


def test_landed_lines_use_zstd(spark, shop, tmp_path):
    shop.line(1)
    lines_df = Sources(spark, shop.written())["order_line"]
    assert get_codecs(land_lines(lines_df, str(tmp_path / "landed"))) == {"ZSTD"}


def test_scratch_tables_delta_encode_ascending_ids(spark):
    [file] = materialize(spark.range(0, 100_000, numPartitions=1), "ids").inputFiles()
    id_metadata = pq.read_metadata(unquote(urlparse(file).path)).row_group(0).column(0)
    assert "DELTA_BINARY_PACKED" in id_metadata.encodings
