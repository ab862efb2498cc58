"""Append and upsert tables written in numbered batches, for incremental loads and streaming.

Plain Parquet has no transactions, so each batch is written to its own directory and becomes
visible only once its commit file exists. A failed write therefore leaves the table unchanged, and
a replayed batch is detected by its id. Concurrent writers are not supported.

The cost of a batch should scale with its own size, not the table's. Rows are therefore bucketed by
key range, and a merge reads only the buckets containing its keys: the recent ones, plus one for
each late-arriving key. A bucket that spans ``fold_every`` directories is compacted into one.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, pmod
from pyspark.sql.types import StructType

from ordermart.operators.joins import null_safe_join, split_by_key_bitmap
from ordermart.operators.skew import repartition_unless_skewed
from ordermart.storage import files
from ordermart.storage.scratch import COMPRESSION

IDS_PER_BUCKET_CONF = "spark.ordermart.idsPerBucket"
DEFAULT_IDS_PER_BUCKET = 10_000_000
MAX_BUCKETS = 4096
FOLD_EVERY = 16

_FOLDER_PREFIX = "batch-"
_COMMIT_FILE = "_commit.json"
_BATCH = "_batch"
_BUCKET = "_bucket"
_RETIRED = "_retired"

BucketFolders = dict[int, list[str]]


def bucket_by_id_range(spark: SparkSession, column: str) -> Column:
    """Return an expression that buckets ids into ranges of ``spark.ordermart.idsPerBucket``.

    The setting must not change for an existing table.
    """
    bucket_size = int(spark.conf.get(IDS_PER_BUCKET_CONF, str(DEFAULT_IDS_PER_BUCKET)))
    return expr(f"`{column}` DIV {bucket_size}")


class _Commit(NamedTuple):
    """Table state after a batch. ``folders`` has each bucket's relative paths, oldest first."""

    schema: StructType
    folders: BucketFolders
    bucketing: str


class _BatchStore(ABC):
    """Base class for a table of committed batches, bucketed by the integer ``bucket_by``."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        fold_every: int | None = None,
        bucket_by: Column | None = None,
    ):
        self.spark = spark
        self.path = path
        self.fold_every = fold_every or FOLD_EVERY
        bucket_expr = lit(0) if bucket_by is None else coalesce(bucket_by, lit(0))
        self._bucket = pmod(bucket_expr, lit(MAX_BUCKETS))
        self._committed: set[int] = set()

    def batches(self) -> list[int]:
        """Return the committed batch ids in ascending order."""
        names = files.list_names(self.spark, self.path)
        ids = [
            int(n.removeprefix(_FOLDER_PREFIX))
            for n in names
            if n.startswith(_FOLDER_PREFIX)
        ]
        self._committed.update(filter(self._note, set(ids) - self._committed))
        return [batch for batch in ids if batch in self._committed]

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the latest snapshot, pruned to the buckets of the rows in ``near`` if given."""
        if not (batches := self.batches()):
            raise FileNotFoundError(f"no batch has been committed to {self.path}")
        return self._read(batches[-1], near)

    def read_before(
        self, batch: int, near: DataFrame | None = None
    ) -> DataFrame | None:
        """Read the snapshot preceding ``batch``, or return None if there is no earlier batch."""
        earlier_batches = [batch_id for batch_id in self.batches() if batch_id < batch]
        return self._read(earlier_batches[-1], near) if earlier_batches else None

    def superseded_folders(self) -> list[str]:
        """List directories the latest commit no longer references, for retention jobs to expire."""
        *earlier, latest = self.batches() or [None]
        if not earlier:
            return []
        active = {
            p.split("/")[0]
            for paths in self._state(latest).folders.values()
            for p in paths
        }
        return [
            f"{self.path}/{name}"
            for name in map(_folder_name, earlier)
            if name not in active
        ]

    @abstractmethod
    def _current_rows(self, schema: StructType, folders: BucketFolders) -> DataFrame:
        """Return the current rows from the given bucket directories."""

    def _note(self, batch: int) -> dict | None:
        return files.read_metadata(
            self.spark, f"{self.path}/{_folder_name(batch)}/{_COMMIT_FILE}"
        )

    def _state(self, batch: int) -> _Commit:
        metadata = self._note(batch)
        folders = {int(bucket): paths for bucket, paths in metadata["folders"].items()}
        return _Commit(
            StructType.fromJson(metadata["schema"]), folders, metadata["bucketing"]
        )

    def _check_bucketing(self, commit: _Commit) -> None:
        if commit.bucketing != str(self._bucket):
            raise ValueError(
                f"{self.path} is bucketed by {commit.bucketing}, not {self._bucket}"
            )

    def _scan(self, schema: StructType, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.path}/{path}" for path in paths)
        )

    def _read(self, batch: int, near: DataFrame | None) -> DataFrame:
        commit = self._state(batch)
        folders = commit.folders
        if near is not None and len(folders) > 1:
            self._check_bucketing(commit)
            bucket_ids = {
                bucket for (bucket,) in near.select(self._bucket).distinct().collect()
            }
            folders = {
                bucket: paths
                for bucket, paths in folders.items()
                if bucket in bucket_ids
            }
        return self._current_rows(commit.schema, folders).drop(_BATCH, _RETIRED)

    def _write(self, df: DataFrame, name: str) -> BucketFolders:
        writer = (
            df.withColumn(_BUCKET, self._bucket)
            .write.partitionBy(_BUCKET)
            .mode("overwrite")
        )
        writer = writer.options(
            partitionOverwriteMode="static", compression=COMPRESSION
        )
        writer.parquet(f"{self.path}/{name}")
        return {
            int(entry.removeprefix(f"{_BUCKET}=")): [f"{name}/{entry}"]
            for entry in files.list_names(self.spark, f"{self.path}/{name}")
            if entry.startswith(f"{_BUCKET}=")
        }

    def _commit(self, batch: int, df: DataFrame) -> None:
        batches, folders = self.batches(), {}
        if batches:
            if batch < batches[-1]:
                raise ValueError(
                    f"batch {batch} is older than batch {batches[-1]} of {self.path}"
                )
            self._check_bucketing(previous := self._state(batches[-1]))
            folders = previous.folders

        batch_dir = _folder_name(batch)
        new_folders = self._write(df, batch_dir)
        if to_compact := {
            b: folders.pop(b)
            for b in list(folders)
            if len(folders[b]) >= self.fold_every
        }:
            compacted = self._current_rows(df.schema, to_compact).withColumn(
                _BUCKET, self._bucket
            )
            folders |= self._write(
                compacted.hint("rebalance", _BUCKET), f"{batch_dir}/_folded"
            )
        for bucket, paths in new_folders.items():
            folders[bucket] = folders.get(bucket, []) + paths

        metadata = {"batch": batch, "folders": folders, "schema": df.schema.jsonValue()}
        metadata["bucketing"] = str(self._bucket)
        files.write_note(
            self.spark, f"{self.path}/{batch_dir}/{_COMMIT_FILE}", metadata
        )


def _folder_name(batch: int) -> str:
    return f"{_FOLDER_PREFIX}{batch:012d}"


class AppendTable(_BatchStore):
    """An append-only table with exactly-once batch writes."""

    def append(self, batch: int, df: DataFrame) -> DataFrame:
        """Commit the batch if it is not already committed, and return its stored rows."""
        if batch not in self.batches():
            self._commit(batch, df)
        commit = self._state(batch)
        prefix = f"{_folder_name(batch)}/{_BUCKET}="
        latest_paths = (paths[-1] for paths in commit.folders.values())
        return self._scan(
            commit.schema, [path for path in latest_paths if path.startswith(prefix)]
        )

    def append_unseen(self, batch: int, df: DataFrame, key: str) -> DataFrame:
        """Append the distinct rows whose ``key`` is not in any earlier batch."""
        return self.append(batch, self.unseen(batch, df, key))

    def unseen(self, batch: int, df: DataFrame, key: str) -> DataFrame:
        """Return the distinct rows whose ``key`` is not in any earlier batch.

        ``key`` must determine a row's bucket.
        """
        existing = self.read_before(batch, near=df)
        if existing is None:
            return df.distinct()
        partitioned = repartition_unless_skewed(df, df.select(key))
        return (
            partitioned.distinct().join(existing, key, "left_anti").select(df.columns)
        )

    def _current_rows(self, schema: StructType, folders: BucketFolders) -> DataFrame:
        return self._scan(
            schema, [path for paths in folders.values() for path in paths]
        )


class UpsertTable(_BatchStore):
    """A merge-on-read table in which a batch replaces all rows for the keys it contains.

    A key may have any number of rows, and null is a valid key. Rows for other keys are not
    rewritten: reads resolve each key to the latest batch containing it. ``bucket_by`` may
    reference only key columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        fold_every: int | None = None,
        bucket_by: Column | None = None,
    ):
        super().__init__(spark, path, fold_every, bucket_by)
        self.keys = list(keys)

    def next_batch(self) -> int:
        """Return the id following the last committed batch, starting at 1."""
        return max(self.batches(), default=0) + 1

    def upsert(
        self, batch: int, df: DataFrame, retire: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` by key, and delete the keys that appear only in ``retire``."""
        if batch in (batches := self.batches()):
            return
        changes = df.withColumn(_RETIRED, lit(False))
        if batches and retire is not None:
            tombstones = retire.select(*self.keys, lit(True).alias(_RETIRED))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._commit(batch, changes.withColumn(_BATCH, lit(batch).cast("bigint")))

    def with_stored(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the stored rows that match its keys, in preparation for a merge."""
        if not self.batches():
            return df
        keys = df.select(self.keys).distinct()
        return df.unionByName(
            null_safe_join(self.read(near=df), keys, self.keys, "left_semi")
        )

    def _current_rows(self, schema: StructType, folders: BucketFolders) -> DataFrame:
        df = self._scan(schema, [paths[-1] for paths in folders.values()])
        if older_paths := [path for paths in folders.values() for path in paths[:-1]]:
            older_rows = self._scan(schema, older_paths)
            updated_keys = (
                older_rows.unionByName(df)
                .groupBy(self.keys)
                .agg(
                    F.min(_BATCH).alias("_first_batch"),
                    F.max(_BATCH).alias("_last_batch"),
                )
                .filter("_first_batch < _last_batch")
            )
            maybe_stale, unchanged = split_by_key_bitmap(
                older_rows, updated_keys, self.keys
            )
            latest_versions = (
                null_safe_join(maybe_stale, updated_keys, self.keys, "left")
                .filter(col(_BATCH) == coalesce("_last_batch", _BATCH))
                .drop("_first_batch", "_last_batch")
            )
            df = df.unionByName(unchanged).unionByName(latest_versions)
        return df.filter(~col(_RETIRED))
