"""Lookup joins beyond a simple equi-join. Multiple matches always produce multiple rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, upper

from ordermart.operators.joins import balanced_join, left_lookup, semi_join
from ordermart.operators.picks import first_per_key, last_per_key

_KEY = "_lookup_key"


def _lookup_by(
    df: DataFrame, join_key: Column, lookup: DataFrame, scatter_by: str | None
) -> DataFrame:
    return left_lookup(df.withColumn(_KEY, join_key), lookup, _KEY, scatter_by).drop(
        _KEY
    )


def lookup_ignoring_case(
    df: DataFrame, column: str, lookup: DataFrame, key: str
) -> DataFrame:
    """Left join the lookup's non-key columns, matching ``column`` to ``key`` case-insensitively."""
    normalized_lookup = lookup.withColumn(_KEY, upper(key)).drop(key)
    return _lookup_by(df, upper(column), normalized_lookup, None)


def lookup_by_first_key(
    df: DataFrame,
    candidates: Sequence[str],
    lookup: DataFrame,
    key: str,
    scatter_by: str | None = None,
) -> DataFrame:
    """Left join the lookup's non-key columns, matching ``key`` to the first non-null candidate.

    If that candidate has no match, the remaining candidates are not tried.
    """
    keyed_lookup = lookup.withColumnRenamed(key, _KEY)
    return _lookup_by(df, coalesce(*candidates), keyed_lookup, scatter_by)


def classify_by_mapping(
    df: DataFrame, mapping: DataFrame, keys: Sequence[str], counts: Column | None = None
) -> DataFrame:
    """Inner join to ``mapping``, optionally filtering it first by the ``counts`` predicate."""
    return df.join(mapping if counts is None else mapping.filter(counts), list(keys))


def semi_join_chain(df: DataFrame, links: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Return the rows that match through a chain of ``(key, table)`` semi joins.

    Filter the last table to the qualifying rows before calling. The joins are applied from that
    table backwards. Duplicates in ``df`` are preserved, and duplicate links never cause fan-out.
    """
    (key, table), *remaining = links
    return semi_join(
        df, semi_join_chain(table, remaining) if remaining else table, [key]
    )


def bridge_join(
    left: DataFrame, bridge: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Join two tables through a many-to-many bridge, returning each pair once per bridge row."""
    return balanced_join(balanced_join(left, bridge, [left_key]), right, [right_key])


def join_top_row(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    order: Sequence[str],
    how: str = "left",
    highest: bool = True,
    scatter_by: str | None = None,
) -> DataFrame:
    """Deduplicate the lookup to the highest (or lowest) ``order`` per key, then join to it."""
    deduplicated_lookup = (last_per_key if highest else first_per_key)(
        lookup, [key], order
    )
    return balanced_join(df, deduplicated_lookup, [key], how, scatter_by)


def get_domain_codes(code_lookup: DataFrame, domain: str) -> DataFrame:
    """Return ``code_value`` and ``code_desc`` for one domain of the shared code table."""
    return code_lookup.filter(col("applies_to") == domain).select(
        "code_value", "code_desc"
    )


def decode(
    df: DataFrame,
    column: str,
    codes: DataFrame,
    into: str,
    match_flag: str | None = None,
) -> DataFrame:
    """Add the description of the code in ``column`` as ``into``.

    ``match_flag`` names an optional column that is true for a known code and null otherwise,
    which distinguishes a code with a null description from an unknown code.
    """
    lookup = codes.select(col("code_value").alias(column), col("code_desc").alias(into))
    if match_flag:
        lookup = lookup.withColumn(match_flag, lit(True))
    return df.join(lookup, column, "left")


def fallback_lookup(
    df: DataFrame,
    lookups: Mapping[str, DataFrame],
    defaults: Mapping[str, object],
    scatter_by: str | None = None,
) -> DataFrame:
    """Join several lookups that provide the same columns and coalesce them in priority order.

    ``lookups`` maps each join key to its lookup table, highest priority first. Columns are
    coalesced independently, so one row may mix lookups; ``defaults`` fills any remaining nulls.
    """
    candidates: dict[str, list[str]] = {}
    for key, lookup in lookups.items():
        aliases = {name: f"_{name}_by_{key}" for name in lookup.columns if name != key}
        df = left_lookup(df, lookup.withColumnsRenamed(aliases), key, scatter_by)
        for name, alias in aliases.items():
            candidates.setdefault(name, []).append(alias)

    coalesced = coalesce_with_defaults(candidates, defaults)
    return df.withColumns(coalesced).drop(
        *(name for names in candidates.values() for name in names)
    )


def coalesce_with_defaults(
    candidates: Mapping[str, Sequence[str]], defaults: Mapping[str, object]
) -> dict[str, Column]:
    """Map each output name to the first non-null of its candidate columns, or else its default."""
    return {
        name: coalesce(*cols, lit(defaults.get(name)))
        for name, cols in candidates.items()
    }
