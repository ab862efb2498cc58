"""Queries that run each corpus operator on a full table with production settings.

``location`` is a directory or URI containing ``documents.parquet`` and, for the queries that need
them, ``labels.parquet``, ``benchmark.parquet`` and ``embeddings.parquet``. Texts are returned as
digests so that two runs can be compared without storing the corpus twice.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    size,
    trim,
)

from ordermart.llm import mixing
from ordermart.llm.cluster import materialize
from ordermart.llm.columns import assign_fold, word_count
from ordermart.llm.decontamination import find_contamination
from ordermart.llm.jaccard_join import near_duplicate_classes
from ordermart.llm.language_id import fit_language_model, identify_languages
from ordermart.llm.line_dedup import LineDedupConfig, remove_repeated_lines
from ordermart.llm.neighbours import nearest_neighbours
from ordermart.llm.shingles import SimilarityConfig
from ordermart.llm.substring_dedup import remove_repeated_passages
from ordermart.llm.token_counts import count_tokens
from ordermart.llm.token_store import TokenStore, write_token_store
from ordermart.llm.toxicity import fit_and_score
from ordermart.storage.scratch import new_scratch_path

CONTEXT_TOKENS = 1024
END_ID = 2
MIX_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MIX_MAX_RATE = 2


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a corpus table from Parquet."""
    return spark.read.parquet(f"{location.rstrip('/')}/{name}.parquet")


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Score each document's toxicity, training on 80% of the labels and holding out the rest."""
    is_held_out = assign_fold(5) == 0
    train_labels_df = read_table(spark, location, "labels").filter(~is_held_out)
    _, scores_df = fit_and_score(
        read_table(spark, location, "documents"), train_labels_df
    )
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted", "lang_pred"
    )


def document_token_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context window."""
    counts_df = count_tokens(read_table(spark, location, "documents"))
    return counts_df.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Remove 20-word spans seen earlier in the corpus; return counts and a digest per document."""
    deduped_df = remove_repeated_passages(
        read_table(spark, location, "documents"), window=20
    )
    normalized_text = trim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def standard_mix(sources: DataFrame) -> DataFrame:
    """Plan a mix of 1.5x the corpus size, with source weights 5, 2 and 1 assigned round-robin."""
    return mixing.plan_mix(
        mixing.assign_weights_round_robin(sources, MIX_WEIGHTS), MIX_SCALE, MIX_MAX_RATE
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's sampled word count under the standard mix, with its source's target.

    Each input row produces one output row and counts only its own copies, even if its id is
    duplicated or null.
    """
    docs = read_table(spark, location, "documents")
    row_id = monotonically_increasing_id()
    sizes_df = docs.select(
        row_id.alias("row"), "doc_id", "source", word_count().alias("size")
    )
    sizes_df = materialize(sizes_df, "sizes")
    plan_df = standard_mix(mixing.source_sizes(sizes_df, col("size")))
    sampled_words_df = (
        mixing.apply_mix(sizes_df, plan_df)
        .groupBy("row")
        .agg(F.sum("size").alias("taken"))
    )
    return (
        mixing.with_copy_counts(sizes_df, plan_df)
        .select("doc.row", "doc.doc_id", "doc.size", "source_size", "target")
        .join(sampled_words_df, "row", "left")
        .drop("row")
        .fillna({"taken": 0})
    )


def similar_documents(spark: SparkSession, location: str) -> DataFrame:
    """Cluster near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    config = SimilarityConfig(width=4, threshold=Fraction(85, 100))
    return near_duplicate_classes(read_table(spark, location, "documents"), config)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language, training on 75% of documents and holding out the rest."""
    docs = read_table(spark, location, "documents")
    is_held_out = assign_fold(4) == 2
    predictions_df = identify_languages(
        docs, fit_language_model(docs.filter(~is_held_out))
    )
    return predictions_df.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )


def repeated_lines(spark: SparkSession, location: str) -> DataFrame:
    """Deduplicate lines found in three or more documents, keeping them only in the last one.

    Returns line counts and a digest of the remaining text for each document.
    """
    config = LineDedupConfig(min_chars=20, min_docs=3, keep="last")
    deduped_df = remove_repeated_lines(read_table(spark, location, "documents"), config)
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("text", 256).alias("kept_sha256")
    )


def benchmark_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count each document's words covered by benchmark 13-grams and summarize the matched items."""
    docs, benchmark = (
        read_table(spark, location, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("items").cast("bigint").alias("n_items"),
        sha2(array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_neighbours(spark: SparkSession, location: str) -> DataFrame:
    """Search all embeddings for the 20 nearest neighbours of each whose id is a multiple of 20."""
    vectors = read_table(spark, location, "embeddings")
    return nearest_neighbours(vectors, vectors.filter(col("vec_id") % 20 == 0), k=20)


def read_token_records(spark: SparkSession, tokens: TokenStore) -> DataFrame:
    """Fetch every record through the store's index and return its offset, length and checksum."""
    records_df = tokens.fetch(tokens.keys(spark))
    checksum = crc32("token_ids").alias("ids_crc32")
    return records_df.select("doc_id", "start", "n_tokens", checksum, "copy")


def stored_token_ids(
    spark: SparkSession, location: str, path: str | None = None
) -> DataFrame:
    """Write all documents to a token store, by default at a scratch path, and read them back."""
    docs = read_table(spark, location, "documents")
    return read_token_records(
        spark,
        write_token_store(docs, path or new_scratch_path(spark, "tokens"), END_ID),
    )
