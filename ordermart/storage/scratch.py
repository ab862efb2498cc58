"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table cuts lineage, survives the loss of any executor and, unlike an RDD checkpoint,
still lets later steps prune columns and choose joins by size. Each application works in a folder
that it creates for itself; only that folder is ever removed. A local session that names no shared
folder has it among the machine's temporary files.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ordermart.storage import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Parquet codec for scratch and mart tables; it compresses ids much better than Snappy.
COMPRESSION = "zstd"

_application_folders: dict[tuple[str, str], str] = {}
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _get_scratch_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if root:
        return root
    if sc.master != "local" and not sc.master.startswith("local["):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
        )
    return f"file:{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_scratch_root(spark)
    cache_key = (spark.sparkContext.applicationId, root)
    if cache_key not in _application_folders:
        folder = f"{root.rstrip('/')}/ordermart-{uuid4().hex}"
        fs, hadoop_path = files.resolve(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _application_folders[cache_key] = folder
    return _application_folders[cache_key]


def new_scratch_path(spark: SparkSession, label: str, lasting: bool = False) -> str:
    """Return a unique path, cleaned up when the enclosing ``scratch_scope`` or application ends.

    If ``lasting`` is true, the path is kept until the application ends, regardless of scope.
    """
    scope = None if lasting else _scope_folder.get()
    return f"{scope or _get_application_folder(spark)}/{label}-{uuid4().hex[:12]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch tables created in the block on exit. Required for streaming jobs."""
    folder = new_scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        fs, hadoop_path = files.resolve(spark, folder)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write the DataFrame to scratch storage and read it back, to avoid recomputing it on reuse."""
    path = new_scratch_path(df.sparkSession, label)
    # Only Spark reads these files, so it is safe to use Parquet v2, which delta-encodes ids.
    df.write.option("parquet.writer.version", "v2").parquet(
        path, compression=COMPRESSION
    )
    return df.sparkSession.read.schema(df.schema).parquet(path)
