"""What the corpus operators share for running on a cluster: code, stored steps and hot keys."""

import io
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from pathlib import Path

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from ordermart.operators.joins import balanced_join, semi_join
from ordermart.operators.skew import HOT_KEY_THRESHOLD_CONF
from ordermart.storage import files
from ordermart.storage.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"

# Rows here can carry a whole text, so a key counts as hot much sooner than in the sales mart.
DEFAULT_HOT_KEY_ROWS = 5_000

MAX_BROADCAST_IDS = 1_000_000

_shipped_apps: set[str] = set()


def _ship_library(spark: SparkSession) -> None:
    """Send this package to the executors, once, so that it need not be installed on them."""
    context = spark.sparkContext
    package = Path(__file__).resolve().parents[1]
    if context.applicationId in _shipped_apps or not package.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zipped:
        for module in package.rglob("*.py"):
            zipped.writestr(
                module.relative_to(package.parent).as_posix(), module.read_bytes()
            )
    path = files.qualify_path(
        spark, new_scratch_path(spark, "library", lasting=True) + ".zip"
    )
    files.write_bytes(spark, path, archive.getvalue())
    context.addPyFile(path)
    _shipped_apps.add(context.applicationId)


def prepare_workers(spark: SparkSession) -> None:
    """Get a session ready to run this package's Python tasks.

    Both the executor and its worker hold several copies of a batch. Spark's default lets a batch
    of texts grow to 64 MB, so a session that has not chosen a size is given a smaller one.
    """
    _ship_library(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, "4m")


def map_batches(
    rows: DataFrame,
    task: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for a task that uses this package."""
    prepare_workers(rows.sparkSession)
    return rows.mapInArrow(task, schema)


def _write(rows: DataFrame, path: str) -> DataFrame:
    spark = rows.sparkSession
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)
    return spark.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame, label: str) -> DataFrame:
    """Write a step to the shared folder and free its shuffle files.

    Later steps start from the written table, so they survive the loss of any executor, and local
    disks hold the shuffles of one step at a time.
    """
    return _write(rows, new_scratch_path(rows.sparkSession, label))


def stores_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Make an operator store its result and remove the steps that it stored on the way."""

    @wraps(operator)
    def run(rows: DataFrame, *args, **kwargs) -> DataFrame:
        path = new_scratch_path(rows.sparkSession, operator.__name__.strip("_"))
        with scratch_scope(rows.sparkSession):
            return _write(operator(rows, *args, **kwargs), path)

    return run


def filter_by_ids(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose id is in ``ids``, a stored table of that one integer column.

    Up to ``MAX_BROADCAST_IDS`` are broadcast, so the rows are not shuffled; more are joined.
    """
    if ids.count() <= MAX_BROADCAST_IDS:
        return rows.join(broadcast(ids), ids.columns, "left_semi")
    return semi_join(rows, ids, ids.columns)


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    loads: DataFrame | None = None,
    hash_lookup: bool = False,
) -> DataFrame:
    """The rows of an inner, left, semi or anti join, with every hot key split over several tasks.

    ``loads`` has the keys and a ``count`` of the work for each, by default its number of ``rows``.
    A key above ``spark.ordermart.hotGroupRows`` is cut into slices by the hash of ``spread_by``,
    and its lookup rows are repeated for each slice. There are at most as many hot keys as shuffle
    partitions, and twice as many slices, which bounds both the broadcast and the repetition. Rows
    with a null key match nothing and are scattered.

    ``hash_lookup`` spares sorting the rows when the lookup is much smaller and has unique keys.
    """

    def hinted(side: DataFrame) -> DataFrame:
        return side.hint("shuffle_hash") if hash_lookup else side

    spark = rows.sparkSession
    limit = int(spark.conf.get(HOT_KEY_THRESHOLD_CONF, str(DEFAULT_HOT_KEY_ROWS)))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if loads is None:
        loads = rows.groupBy(*on).count()
    key = xxhash64(*on)
    heavy = loads.filter(col("count") > limit).select(key, "count")
    hot = dict(heavy.orderBy(desc("count")).take(partitions))
    if not hot:
        return balanced_join(rows, hinted(lookup), on, how, spread_by[0])

    share = max(limit, -(-sum(hot.values()) // partitions))
    cuts = pa.table(
        {"_hot": list(hot), "_slices": [-(-load // share) for load in hot.values()]}
    )
    slices = coalesce("_slices", lit(1))

    def with_slices(side: DataFrame) -> DataFrame:
        return side.join(
            broadcast(spark.createDataFrame(cuts)), key == col("_hot"), "left"
        )

    draw = xxhash64(*spread_by)
    has_no_key = array_contains(array(*map(isnull, on)), True)
    spread = with_slices(rows).select(
        *rows.columns,
        when(has_no_key, draw).otherwise(pmod(draw, slices)).alias("_slice"),
    )
    repeated = with_slices(lookup).select(
        *lookup.columns, explode(sequence(lit(0), slices - 1)).alias("_slice")
    )
    return spread.join(hinted(repeated), [*on, "_slice"], how).drop("_slice")
