"""Cluster near-duplicate documents with an exact grouped prefix join on word shingles.

Implements the group join of Bouros, Ge and Mamoulis, "Spatio-Textual Similarity Joins" (2012).
Sets are grouped by size and prefix, groups that share a prefix token become candidate pairs,
overlap bounds prune the candidates, and the members of the remaining pairs are verified.

A *hot* token, such as one shared by a large cluster of near duplicates, would generate a quadratic
number of pairs. Only the connected components are needed, so already connected pairs can be
skipped. Sets containing a hot token are first compared with just two pivots, which connects a
cluster in linear time. A final pass checks all remaining cross-component pairs, so the result is
still exact.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_max,
    bitwise_not,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    posexplode,
    size,
    struct,
    when,
    xxhash64,
)

from ordermart.llm.cluster import (
    salted_join,
    materialize,
    stores_only_result,
    filter_by_ids,
)
from ordermart.llm.columns import select_id_and_text, variant
from ordermart.llm.shingles import ShingleOrder, SimilarityConfig
from ordermart.operators.components import connected_components
from ordermart.operators.joins import balanced_join

# A token is hot if it appears in the prefixes of more than this many sets.
_CROWD = 32


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return the row with the highest text hash for each ``doc_id``, as the struct ``doc``."""
    return (
        docs.select(col("doc_id").cast("bigint"), struct("*").alias("doc"))
        .groupBy("doc_id")
        .agg(max_by("doc", variant("doc.text")).alias("doc"))
    )


def _pair_endpoints(pairs: DataFrame, key: str) -> DataFrame:
    return pairs.select(explode(array("a", "b")).alias(key))


def _join_pair_sets(
    pairs: DataFrame, sets: DataFrame, key: str, column: str
) -> DataFrame:
    """Join each side's ``size`` and ``column`` to materialized pairs, as ``of_a`` and ``of_b``."""

    def join_side(df: DataFrame, sides: str) -> DataFrame:
        side, other_side = sides
        lookup = sets.select(
            col(key).alias(side), struct("size", column).alias(f"of_{side}")
        )
        return salted_join(
            df, lookup, [side], [other_side], loads=pairs.groupBy(side).count()
        )

    return reduce(join_side, ("ab", "ba"), pairs)


def _passes_size_and_position_filters(
    a: Column, b: Column, similarity: SimilarityConfig
) -> Column:
    """Filter two postings by size and position; a similar pair passes at its first shared token."""
    max_overlap = least(a["size"] - a["place"], b["size"] - b["place"])
    return similarity.is_reached(max_overlap, a["size"], b["size"])


def _prefix_filter(
    pairs: DataFrame, sets: DataFrame, key: str, similarity: SimilarityConfig
) -> DataFrame:
    """Prune pairs by overlap bound: beyond the prefix that ends first, only its suffix can match."""
    pairs = materialize(pairs.distinct(), "pairs")
    a, b = col("of_a"), col("of_b")
    earlier = when(array_max(a["prefix"]) <= array_max(b["prefix"]), a).otherwise(b)
    prefix_overlap = size(array_intersect(a["prefix"], b["prefix"]))
    max_overlap = prefix_overlap + earlier["size"] - size(earlier["prefix"])
    joined = _join_pair_sets(
        pairs, filter_by_ids(sets, _pair_endpoints(pairs, key)), key, "prefix"
    )
    return joined.filter(
        similarity.is_reached(max_overlap, a["size"], b["size"])
    ).select("a", "b")


@stores_only_result
def _links(pairs: DataFrame, docs: DataFrame, order: ShingleOrder) -> DataFrame:
    """Verify pairs on their full shingle sets and return edges from ``high`` to ``low`` id."""
    pairs = materialize(pairs, "pairs")
    edge_exprs = ("greatest(a, b) AS high", "least(a, b) AS low")
    if pairs.isEmpty():
        return pairs.selectExpr(*edge_exprs)
    texts = _deduplicate_by_id(
        filter_by_ids(docs, _pair_endpoints(pairs, "doc_id"))
    ).select("doc.*")
    sets = materialize(order.describe(texts, with_shingles=True), "shingles")
    a, b = col("of_a"), col("of_b")
    overlap = size(array_intersect(a["shingles"], b["shingles"]))
    is_similar = order.similarity.is_reached(overlap, a["size"], b["size"])
    return (
        _join_pair_sets(pairs, sets, "doc_id", "shingles")
        .filter(is_similar)
        .selectExpr(*edge_exprs)
    )


@stores_only_result
def _shared_postings(groups: DataFrame) -> DataFrame:
    """Return postings for prefix tokens in multiple sets, with ``place`` and ``is_crowded``."""
    tokens = posexplode("prefix").alias("place", "token")
    postings = groups.select("group", "size", "members", tokens)
    token_counts = postings.groupBy("token").agg(F.sum("members").alias("count"))
    shared_tokens = materialize(token_counts.filter("count > 1"), "tokens")
    hot_flags = shared_tokens.select(
        "token", (col("count") > _CROWD).alias("is_crowded")
    )
    return salted_join(
        postings, hot_flags, ["token"], ["group"], loads=shared_tokens, hash_lookup=True
    )


def _generate_candidate_pairs(
    postings: DataFrame,
    groups: DataFrame,
    members: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Generate candidate member pairs from groups that share a token and pass the filters.

    The smaller set of a similar pair must share a larger fraction of its shingles, so a shorter
    prefix of it is indexed. A group with multiple members is also paired with itself.
    """
    posting = struct("size", "group", "place")
    a = col("a")
    b = col("b")
    indexed = postings.filter(
        _passes_size_and_position_filters(posting, posting, similarity)
    )
    group_pairs = (
        indexed.select("token", "members", posting.alias("a"))
        .join(postings.select("token", posting.alias("b")), "token")
        .filter(
            ((a < b) | ((a == b) & (col("members") > 1)))
            & _passes_size_and_position_filters(a, b, similarity)
        )
        .select(a["group"].alias("a"), b["group"].alias("b"))
    )
    return (
        _prefix_filter(group_pairs, groups, "group", similarity)
        .join(members.selectExpr("`group` AS a", "member AS first"), "a")
        .join(members.selectExpr("`group` AS b", "member AS second"), "b")
        .filter((a != b) | (col("first") < col("second")))
        .select(col("first").alias("a"), col("second").alias("b"))
    )


class _HotTokens:
    """Hot tokens that still span more than one of the ``components`` found so far.

    A token's ``main`` component is the one with the most postings. One pivot comes from that
    component and one from a random component; each is the member with the fewest rarer shingles
    before the token.
    """

    def __init__(
        self,
        hot_postings: DataFrame,
        components: DataFrame,
        similarity: SimilarityConfig,
        seed: int,
    ):
        self._similarity = similarity
        joined = hot_postings.join(
            components.withColumnRenamed("node", "member"), "member", "left"
        )
        self._holders = joined.withColumn("component", coalesce("component", "member"))

        rank = struct("holders", -col("pivot.place"), bitwise_not("component"))
        pivots = max_by("pivot", rank), max_by(
            "pivot", xxhash64("component", lit(seed))
        )
        component_pivot = F.min(struct("place", "size", "member"))
        total = F.sum("holders")
        self._tokens = materialize(
            self._holders.groupBy("token", "component")
            .agg(F.count("*").alias("holders"), component_pivot.alias("pivot"))
            .groupBy("token")
            .agg(
                total.alias("count"),
                ((total - F.max("holders")) * total.cast("double")).alias("pairs"),
                max_by("component", rank).alias("main"),
                array(*pivots).alias("pivots"),
            )
            .filter("pairs > 0"),
            "crowds",
        )
        n_pairs, n_postings = self._tokens.agg(F.sum("pairs"), F.sum("count")).first()
        self.open_pairs = n_pairs or 0
        self.open_postings = n_postings or 0

    def _postings(self, *columns: str) -> DataFrame:
        lookup = self._tokens.select("token", *columns)
        return salted_join(
            self._holders, lookup, ["token"], ["member"], loads=self._tokens
        )

    def pivot_pairs(self) -> DataFrame:
        """Pair each member outside a token's main component with the token's pivots."""
        posting = struct("place", "size", "member")
        pivot = col("pivot")
        endpoints = posting["member"], pivot["member"]
        return (
            self._postings("main", "pivots")
            .filter("component != main")
            .withColumn("pivot", explode("pivots"))
            .filter(
                (endpoints[0] != endpoints[1])
                & _passes_size_and_position_filters(posting, pivot, self._similarity)
            )
            .select(least(*endpoints).alias("a"), greatest(*endpoints).alias("b"))
            .distinct()
        )

    def remaining_pairs(self) -> DataFrame:
        """Return all cross-component pairs that pass the size and position filters.

        The ``lane`` join key isolates the indexed postings of a token's main component so that only
        other components probe them. Pairs within the main component are never generated.
        """
        postings = self._postings("main")
        posting = struct("size", "member", "place", "component")
        is_main = col("component") == col("main")
        both_lanes = lit([False, True])
        indexed = postings.filter(
            _passes_size_and_position_filters(posting, posting, self._similarity)
        ).select("token", posting.alias("a"), is_main.alias("lane"))
        probe_lanes = when(is_main, lit([False])).otherwise(both_lanes)
        probes = postings.select(
            "token", posting.alias("b"), explode(probe_lanes).alias("lane")
        )
        pair_count = least("pairs", lit(2.0**62)).cast("bigint").alias("count")
        key_counts = self._tokens.select(
            "token", pair_count, explode(both_lanes).alias("lane")
        )
        a, b = col("a"), col("b")
        return (
            salted_join(probes, indexed, ["token", "lane"], ["b"], loads=key_counts)
            .filter((a < b) & (a["component"] != b["component"]))
            .filter(_passes_size_and_position_filters(a, b, self._similarity))
            .select(a["member"].alias("a"), b["member"].alias("b"))
        )


def _find_duplicate_components(
    docs: DataFrame, members: DataFrame, order: ShingleOrder
) -> DataFrame:
    """Map each member (``node``) to its ``component``, omitting each component's smallest member."""
    similarity = order.similarity
    groups = members.groupBy("group", "size", "prefix").agg(
        F.count("*").alias("members")
    )
    groups = materialize(groups, "groups")
    postings = _shared_postings(groups)
    candidates = [
        _generate_candidate_pairs(
            postings.filter("NOT is_crowded"), groups, members, similarity
        )
    ]
    hot_postings = postings.filter("is_crowded").select(
        "group", "token", "size", "place"
    )
    if hot_postings.isEmpty():
        return connected_components(_links(candidates[0], docs, order))

    member_postings = materialize(
        balanced_join(members.select("group", "member"), hot_postings, ["group"]),
        "holders",
    )
    components = members.selectExpr("member AS node", "member AS component").limit(0)
    prev_pair_count = None
    for seed in count():
        hot_tokens = _HotTokens(member_postings, components, similarity, seed)
        # Run another pivot pass only if many pairs remain and the last pass at least halved them.
        has_stalled = (
            prev_pair_count is not None and 2 * hot_tokens.open_pairs > prev_pair_count
        )
        is_last_pass = (
            has_stalled or hot_tokens.open_pairs <= _CROWD * hot_tokens.open_postings
        )
        if not is_last_pass:
            candidates.append(hot_tokens.pivot_pairs())
        elif hot_tokens.open_pairs:
            candidates.append(
                _prefix_filter(
                    hot_tokens.remaining_pairs(), members, "member", similarity
                )
            )
        if candidates:
            edges = _links(reduce(DataFrame.union, candidates), docs, order)
            components = (
                components
                if edges.isEmpty()
                else connected_components(edges.union(components))
            )
        if is_last_pass:
            return components
        candidates = []
        prev_pair_count = hot_tokens.open_pairs


@stores_only_result
def near_duplicate_classes(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id in the component).

    Text that is null or has no words has an empty shingle set and matches nothing. Rows are
    deduplicated by id, keeping the text with the highest hash. Rows with a null id are dropped, and
    an empty corpus returns no rows. Shingles are compared by their 64-bit hashes.
    """
    docs = select_id_and_text(docs).filter("doc_id IS NOT NULL")
    order = ShingleOrder(docs, similarity)
    sets = materialize(
        order.describe(docs.withColumn("variant", variant()))
        .groupBy("doc_id")
        .agg(max_by(struct("size", "digest", "prefix"), "variant").alias("set"))
        .select("doc_id", "set.*"),
        "sets",
    )
    # Keep one representative per distinct set. Group hash collisions only add extra candidates.
    members = materialize(
        sets.filter("size > 0")
        .groupBy("digest", "size", "prefix")
        .agg(F.min("doc_id").alias("member"), F.count("*").alias("count"))
        .withColumn("group", xxhash64("size", "prefix")),
        "members",
    )
    component_lookup = (
        members.join(
            _find_duplicate_components(docs, members, order).toDF(
                "member", "component"
            ),
            "member",
            "left",
        )
        .filter("count > 1 OR component IS NOT NULL")
        .select("digest", coalesce("component", "member").alias("component"))
    )
    digests = sets.select(
        "doc_id", "size", expr("IF(size > 0, digest, NULL) AS digest")
    )
    return salted_join(
        digests, component_lookup, ["digest"], ["doc_id"], "left", members
    ).select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("component", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each ``near_duplicate_classes`` component, unchanged.

    Rows are deduplicated by id. Texts with no words form singleton components and are kept, as are
    all rows with a null id.
    """
    canonical_ids = (
        near_duplicate_classes(docs, similarity)
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    deduplicated = (
        _deduplicate_by_id(docs).join(canonical_ids, "doc_id").select("doc.*")
    )
    return deduplicated.union(docs.filter("doc_id IS NULL"))
