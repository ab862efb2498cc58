"""Spark column expressions for document text and IDs."""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    crc32,
    get,
    lit,
    regexp_count,
    transform,
    translate,
    xxhash64,
)

from ordermart.functions.columns import ColumnOrName, as_column

# A word is a sequence of characters other than the six ASCII whitespace characters.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def coalesce_empty(text: ColumnOrName = "text") -> Column:
    """Replace null text with an empty string."""
    return coalesce(text, lit(""))


def ascii_lower(text: ColumnOrName) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def word_count(text: ColumnOrName = "text") -> Column:
    """Return the word count as a bigint, or 0 for null text."""
    return regexp_count(coalesce_empty(text), lit(WORD_PATTERN)).cast("bigint")


def variant(text: ColumnOrName = "text") -> Column:
    """Return a content hash that distinguishes different texts with the same ID."""
    return xxhash64(coalesce_empty(text))


def assign_fold(num_folds: int, key: ColumnOrName = "doc_id") -> Column:
    """Assign a deterministic holdout fold: CRC-32 of the key as a string, modulo ``num_folds``."""
    return crc32(as_column(key).cast("string")) % num_folds


def remove_at_indices(items: Column, indices: Column) -> Column:
    """Remove the array elements at the given zero-based indices in linear time."""
    all_indices = transform(items, lambda _, index: index)
    return transform(
        array_except(all_indices, indices), lambda index: get(items, index)
    )


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` as a bigint and ``text`` as a string."""
    return docs.select(col("doc_id").cast("bigint"), col("text").cast("string"))
