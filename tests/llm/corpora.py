"""Helpers for building small test corpora. All text is synthetic, built from made-up syllables."""

import random
import re
import string
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, plus two that require quoting.
CLASHING_NAMES = (
    *(
        "a",
        "anchors",
        "copies",
        "copy",
        "count",
        "doc",
        "draw",
        "found",
        "hash",
        "items",
        "key",
    ),
    *(
        "n_words",
        "place",
        "places",
        "rate",
        "score",
        "size",
        "start",
        "toxic",
        "variant",
        "words",
    ),
    *("_salt", "_slice", "with.dot", "with space"),
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi ne pu ra si to vu ze"
) -> str:
    """Generate words of two to five syllables, deterministically for a given seed."""
    rng = random.Random(seed)
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(2, 5))) for _ in range(n_words)
    )


def table(
    spark: SparkSession, rows: Iterable[tuple], **columns: pa.DataType
) -> DataFrame:
    records = [dict(zip(columns, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(columns))
    ).coalesce(2)


def documents(
    spark: SparkSession, rows: Iterable[tuple], *extra_cols: str
) -> DataFrame:
    """Create a DataFrame with ``doc_id``, ``text`` and the string columns in ``extra_cols``."""
    return table(
        spark,
        rows,
        doc_id=pa.int64(),
        **dict.fromkeys(("text", *extra_cols), pa.string())
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    extra_cols = (
        lit(name).alias(name) for name in CLASHING_NAMES if name not in df.columns
    )
    return df.select("*", *extra_cols)


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with ``sort_rows``."""
    arrow_table = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*(column.to_pylist() for column in arrow_table.columns)))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows in ascending order with nulls first."""
    return sorted(
        rows, key=lambda row: [(value is not None, _sort_key(value)) for value in row]
    )


def _sort_key(value):
    return value if isinstance(value, int | float | str) else repr(value)


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
