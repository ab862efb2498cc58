"""Ingest the order system's CSV extracts of order lines into a typed table.

An extract is a UTF-8 CSV file with a header and Unix line endings. Quoted fields may contain
doubled quotes and line breaks. An empty field is null and ``""`` is an empty string.
Multiline CSV is not splittable, so a large extract should be delivered as many files.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, to_json, when

from ordermart.functions.times import TEXT_TIME_PATTERN, date_of
from ordermart.operators.joins import prefilter_by_id_ranges
from ordermart.sources.schemas import COLUMNS, get_schema_ddl
from ordermart.storage import files
from ordermart.storage.scratch import COMPRESSION, materialize, scratch_scope

EXTRACT_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
_READ_OPTIONS = {
    **EXTRACT_CSV_OPTIONS,
    "multiLine": "true",
    "enforceSchema": "false",
    "timestampNTZFormat": TEXT_TIME_PATTERN,
    "columnNameOfCorruptRecord": "unreadable_text",
    # By default Spark reads "" as null too. Use a sentinel that never occurs in the data so that
    # only unquoted empty fields are null.
    "nullValue": "\N{NULL}no value\N{NULL}",
}


class IngestResult(NamedTuple):
    """The stored order ``lines`` and the ``quarantine`` table of rejected records."""

    lines: DataFrame
    quarantine: DataFrame


def read_extracts(spark: SparkSession, path: str) -> DataFrame:
    """Read typed records with their source ``file`` and rejection ``reason`` (null if valid).

    The read fails if a file's header does not match the declared schema.
    """
    schema = f"{get_schema_ddl('order_line')}, unreadable_text string"
    reason = (
        when(col("unreadable_text").isNotNull(), "unreadable value")
        .when(col("order_line_id").isNull(), "no order_line_id")
        .when(col("order_id").isNull(), "no order_id")
    )
    records = spark.read.schema(schema).options(**_READ_OPTIONS).csv(path)
    return records.withColumns({"file": col("_metadata.file_name"), "reason": reason})


def _read_with_same_schema(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _deduplicate_and_partition_by_date(
    lines: DataFrame, materialized: DataFrame
) -> DataFrame:
    """Deduplicate lines by id and partition them by date for writing.

    ``materialized`` is a stored superset of ``lines``. Both steps share one shuffle unless a
    line id appears with multiple dates.
    """
    dates_differ = F.min("created_date") != F.max("created_date")
    partly_null = count("created_date").between(1, count("*") - 1)
    flags = materialized.groupBy("order_line_id").agg(
        (dates_differ | partly_null).alias("moved")
    )
    if not flags.filter("moved").isEmpty():
        return lines.dropDuplicates(["order_line_id"]).hint("rebalance", "created_date")
    partition_keys = ["created_date", "order_line_id"]
    return lines.repartitionByRange(*partition_keys).dropDuplicates(partition_keys)


def _append_lines(records: DataFrame, path: str) -> DataFrame:
    accepted = records.filter(col("reason").isNull()).select(
        *COLUMNS["order_line"], date_of("created").alias("created_date")
    )
    lines = accepted
    if files.exists(records.sparkSession, path):
        existing = prefilter_by_id_ranges(
            _read_with_same_schema(lines, path), accepted, "order_line_id"
        )
        lines = lines.join(existing, "order_line_id", "left_anti")
    _deduplicate_and_partition_by_date(lines, accepted).write.parquet(
        path, "append", "created_date", COMPRESSION
    )
    return _read_with_same_schema(lines, path).drop("created_date")


def _append_rejects(records: DataFrame, path: str) -> DataFrame:
    record = coalesce("unreadable_text", to_json(struct(*COLUMNS["order_line"])))
    invalid = records.filter(col("reason").isNotNull())
    rejects = invalid.groupBy(record.alias("record"), "reason").agg(
        F.min("file").alias("file")
    )
    if files.exists(records.sparkSession, path):
        rejects = rejects.join(
            _read_with_same_schema(rejects, path), "record", "left_anti"
        )
    rejects.write.parquet(path, "append")
    return _read_with_same_schema(rejects, path)


def load_extracts(spark: SparkSession, path: str, target: str) -> IngestResult:
    """Append the extracts at ``path`` to the order line and quarantine tables under ``target``.

    Lines are deduplicated and partitioned by creation date. Records already stored or quarantined
    are skipped, so the load is idempotent and safe to retry after a failure.
    """
    with scratch_scope(spark):
        # Parse all columns once: column pruning would hide malformed values in unread columns.
        records = materialize(read_extracts(spark, path), "records")
        return IngestResult(
            lines=_append_lines(records, f"{target}/order_line.parquet"),
            quarantine=_append_rejects(records, f"{target}/order_line_quarantine"),
        )
