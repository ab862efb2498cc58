"""Write tables with a full overwrite or a daily partition overwrite."""

from collections.abc import Sequence
from datetime import date
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ordermart.storage import files
from ordermart.storage.scratch import COMPRESSION, new_scratch_path


def _check_target_not_input(df: DataFrame, path: str) -> None:
    """Raise if ``df`` reads from ``path``, since Spark clears the target before computing rows."""
    if files.exists(df.sparkSession, path) and files.reads_from_path(df, path):
        raise ValueError(f"cannot replace {path}: the new rows are computed from it")


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the entire table and return it as read back from storage.

    An empty DataFrame produces an empty table with the schema preserved.
    """
    _check_target_not_input(df, path)
    df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def overwrite_bucketed_table(
    df: DataFrame, path: str, key: str, num_buckets: int
) -> DataFrame:
    """Like ``overwrite_table``, but write one file per bucket to avoid later shuffles on ``key``.

    Spark only supports bucketing for catalog tables, so the path is registered in the current
    database for the duration of the write. Other readers see plain Parquet.
    """
    _check_target_not_input(df, path)
    spark = df.sparkSession
    table_name = f"ordermart_{uuid4().hex}"
    fs, hadoop_path = files.resolve(spark, path)
    writer = df.repartition(num_buckets, key).write.bucketBy(num_buckets, key)
    writer = writer.options(
        path=fs.makeQualified(hadoop_path).toString(), compression=COMPRESSION
    )
    try:
        writer.saveAsTable(table_name, "parquet", "overwrite")
        bucketed_df = spark.table(table_name).toDF(*df.columns)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
    return overwrite_table(df.limit(0), path) if bucketed_df.isEmpty() else bucketed_df


def publish(df: DataFrame, name: str, target: str | None) -> DataFrame:
    """Overwrite table ``name`` under ``target``, falling back to a scratch directory."""
    return overwrite_table(
        df, f"{target or new_scratch_path(df.sparkSession, 'tables')}/{name}"
    )


def overwrite_day_partitions(
    df: DataFrame,
    path: str,
    day_column: str,
    days: Sequence[date],
    arranged: bool = False,
) -> DataFrame:
    """Overwrite the partitions for ``days`` with their rows from ``df`` and return the full table.

    Other partitions are unchanged. Dynamic partition overwrite skips days with no new rows, so
    any requested partition that still has its old files is then overwritten with an empty result.
    Rows are shuffled by day; set ``arranged`` to skip this if each input partition has few days.
    """
    spark = df.sparkSession
    existing_dirs = {f"{day_column}={day}" for day in days} & set(
        files.list_names(spark, path)
    )
    old_files = {
        name: files.find_any_entry(spark, f"{path}/{name}") for name in existing_dirs
    }

    filtered_df = df.filter(col(day_column).isin(list(days)))
    (
        (filtered_df if arranged else filtered_df.hint("rebalance", day_column))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(day_column)
        .parquet(path, compression=COMPRESSION)
    )
    for name, old_file in old_files.items():
        if old_file and files.exists(spark, old_file):
            df.drop(day_column).limit(0).write.mode("overwrite").parquet(
                f"{path}/{name}"
            )
    return spark.read.schema(df.schema).parquet(path).select(df.columns)
