"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage consumes the previous stage's output. All but the last preserve the input schema, so
intermediate results can be persisted and the pipeline resumed from any later stage.
"""

from pyspark.sql import DataFrame, SparkSession

from ordermart.llm.cluster import materialize
from ordermart.llm.decontamination import drop_contaminated
from ordermart.llm.jaccard_join import drop_near_duplicates
from ordermart.llm.language_id import fit_language_model, filter_by_language
from ordermart.llm.mixing import apply_mix, source_sizes
from ordermart.llm.queries import END_ID, read_token_records, read_table, standard_mix
from ordermart.llm.token_store import write_token_store
from ordermart.storage.scratch import new_scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep rows whose text is in one of the corpus's labelled languages with probability > 0.5.

    Texts that are null or contain no letters are dropped. A null ``lang`` only excludes a row from
    training; if no row is labelled, all texts with a letter are kept. Duplicate rows are kept or
    dropped together.
    """
    return filter_by_language(docs, fit_language_model(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per cluster, linking at 80% Jaccard similarity of five-word shingles.

    Rows with the same id are deduplicated. Rows with a null id or no words are always kept.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows with at least 5% of their words covered by 13-grams from the benchmark.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to the standard mix weights, emitting each row at most twice.

    Copies keep their ``doc_id``. Null is treated as a separate source, and sources with no words
    are excluded.
    """
    return apply_mix(docs, standard_mix(source_sizes(docs)))


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, path: str | None = None
) -> DataFrame:
    """Write all rows to a token store and return each record's position, length and checksum.

    Rows with the same id are stored as numbered copies, and a null text is encoded as just the end
    id. If ``path`` is omitted, the store is temporary and lasts until the application exits.
    """
    return read_token_records(
        spark,
        write_token_store(docs, path or new_scratch_path(spark, "tokens"), END_ID),
    )


STAGES = [
    ("language_id", identify_language),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("source_mix", mix_sources),
    ("token_store", write_tokens),
]


def run(spark: SparkSession, sf_dir: str, path: str | None = None) -> DataFrame:
    """Apply the stages to the ``documents`` in ``sf_dir`` and write the token store to ``path``.

    Intermediate results are materialized as Parquet. An empty table produces an empty store.
    """
    *transform_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in transform_stages:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return write_stage(spark, docs, sf_dir, path)
