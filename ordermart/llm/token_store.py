"""Store a corpus as raw token ids, with constant-time lookup by document key.

A store is a folder containing:

- ``shard-*.bin``: raw little-endian token ids, sorted by ascending ``doc_id`` across shards, so a
  training job can memory-map them directly;
- ``index-*.mph``: a minimal perfect hash function for one hash bucket of keys, followed by one slot
  per key with its fingerprint, shard, offset and length. The index does not hold the keys
  themselves; unknown keys are rejected by the 64-bit fingerprint;
- ``keys-*``: a Parquet table of the keys;
- ``manifest.json``: the list of committed files, written last.

A key is a ``doc_id`` and a one-based ``copy`` number, because a data mix can repeat documents. Each
task attempt writes to a unique file name and only successful attempts are added to the manifest, so
a lost executor can leave an orphaned file but cannot corrupt the store.
"""

import hashlib
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import lru_cache
from itertools import chain, pairwise
from typing import Self
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    floor,
    lit,
    sha2,
    spark_partition_id,
    substring,
    unhex,
)
from tokenizers import Tokenizer

from ordermart.llm.cluster import map_batches, materialize
from ordermart.llm.columns import select_id_and_text, variant
from ordermart.llm.perfect_hash import PerfectHash
from ordermart.llm.pieces import (
    PIECE_SLICE_BYTES,
    PieceCache,
    split_into_pieces,
    read_tokenizer,
)
from ordermart.llm.texts import sizes_to_offsets, split_batches, text_bytes
from ordermart.operators.running import (
    WindowDefinition,
    RowNumber,
    with_running_columns,
)
from ordermart.storage import files
from ordermart.storage.scratch import scratch_scope

MANIFEST = "manifest.json"

_SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("shard", "<u4"), ("offset", "<u8"), ("n_tokens", "<u4")]
)
_LOCATION_FIELDS = _SLOT_DTYPE.names[1:]

# Split a key's SHA-256 digest into disjoint fields so bucket, slot and fingerprint are independent.
_KEY_DIGEST_DTYPE = np.dtype(
    [("bucket", ">u4"), ("spare", "<u4"), ("hash", "<u8", 2), ("fingerprint", "<u8")]
)

_READ_TOKENS = 1 << 20
_ENCODE_BATCH_SIZE = 256


def _key_digest() -> Column:
    return unhex(sha2(concat_ws(":", "copy", "doc_id"), 256))


def _bucket(n_buckets: int) -> Column:
    return conv(F.hex(substring("digest", 1, 4)), 16, 10).cast("bigint") % n_buckets


def _parse_digests(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), _KEY_DIGEST_DTYPE)


def _resolve_path(folder: str, name: str) -> tuple[FileSystem, str]:
    uri = folder if folder.startswith("/") else quote(folder, safe=":/@")
    fs, path = FileSystem.from_uri(uri)
    return fs, f"{path}/{name}"


def _open_output_stream(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_path(folder, name)
    return fs.open_output_stream(path)


def _open(folder: str, name: str) -> pa.NativeFile:
    fs, path = _resolve_path(folder, name)
    return fs.open_input_file(path)


def _split_on_key_change(
    batches: Iterator[pa.RecordBatch], *columns: str
) -> Iterator[pa.RecordBatch]:
    """Split batches wherever the value of any of the given columns changes."""
    for batch in batches:
        key_changed = np.any(
            [np.diff(batch[column].to_numpy()) != 0 for column in columns], axis=0
        )
        boundaries = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
        yield from (
            batch[start:stop] for start, stop in pairwise(boundaries) if start < stop
        )


class _Encoder:
    """Encodes texts with the tokenizers library, caching the result for each distinct piece."""

    def __init__(self, definition: str, dtype: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._dtype = np.dtype(dtype)
        self._memo = PieceCache(self._encode_pieces, pa.binary())
        # The vocabulary uses one character per byte, but stores special tokens verbatim.
        sizes = {
            token_id: len(token)
            for token, token_id in self._tokenizer.get_vocab().items()
        }
        for (
            token_id,
            special_token,
        ) in self._tokenizer.get_added_tokens_decoder().items():
            sizes[token_id] = len(special_token.content.encode())
        self._token_bytes = np.array(
            [sizes.get(token_id, 0) for token_id in range(max(sizes) + 1)]
        )

    def _encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """Batch-encode pieces without offset tracking, then split the ids by piece byte length."""
        encoded = []
        for batch_start in range(0, len(pieces), _ENCODE_BATCH_SIZE):
            batch = pieces[batch_start : batch_start + _ENCODE_BATCH_SIZE]
            [encoding] = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            ids = np.array(encoding.ids, self._dtype)
            piece_offsets = sizes_to_offsets([len(piece.encode()) for piece in batch])
            boundaries = (
                np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), piece_offsets)
                * ids.itemsize
            )
            payload = ids.tobytes()
            encoded += [
                payload[start:stop] for start, stop in pairwise(boundaries.tolist())
            ]
        return encoded

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, with ``end_id`` after each text, and per-text counts."""
        pieces = split_into_pieces(texts)
        data, byte_offsets = text_bytes(self._memo(pieces.distinct).take(pieces.order))
        token_offsets = byte_offsets[pieces.bounds] // self._dtype.itemsize
        return (
            np.insert(data.view(self._dtype), token_offsets[1:], end_id),
            np.diff(token_offsets) + 1,
        )


@lru_cache(maxsize=1)
def _get_encoder(definition: str, dtype: str) -> _Encoder:
    return _Encoder(definition, dtype)


@lru_cache(maxsize=256)
def _load_perfect_hash(folder: str, name: str) -> tuple[PerfectHash, int]:
    """Return an index file's perfect hash function and the byte offset of its first slot."""
    with _open(folder, name) as stream:
        return PerfectHash.read(stream), stream.tell()


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store.

    ``shards`` and ``indexes`` list the file names, with None for an empty shard or bucket.
    ``starts`` holds the global token offset of each shard, followed by the total token count.
    """

    folder: str
    dtype: str
    end_id: int
    shards: list[str | None]
    starts: list[int]
    indexes: list[str | None]
    key_table: str

    @classmethod
    def open(cls, folder: str) -> Self:
        """Open the store at an absolute path or URI. No Spark session is needed."""
        with _open(folder, MANIFEST) as stream:
            return cls(**{**json.loads(stream.read()), "folder": folder})

    def _locate(
        self, bucket: int, digests: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and slots of the digests found in a bucket, using one range read."""
        empty_result = np.empty(0, np.int64), np.empty(0, _SLOT_DTYPE)
        if (name := self.indexes[bucket]) is None:
            return empty_result
        perfect_hash, slots_start = _load_perfect_hash(self.folder, name)
        slot_ids = perfect_hash.numbers(digests["hash"])
        candidates = np.flatnonzero(slot_ids >= 0)
        if not len(candidates):
            return empty_result
        first_slot = slot_ids[candidates].min()
        last_slot = slot_ids.max()
        with _open(self.folder, name) as stream:
            size = (last_slot - first_slot + 1) * _SLOT_DTYPE.itemsize
            position = first_slot * _SLOT_DTYPE.itemsize
            slots = np.frombuffer(
                stream.read_at(size, slots_start + position), _SLOT_DTYPE
            )
        slots = slots[slot_ids[candidates] - first_slot]
        is_stored = slots["fingerprint"] == digests["fingerprint"][candidates]
        return candidates[is_stored], slots[is_stored]

    def _read(self, shard: int, offset: int, n_tokens: int) -> np.ndarray:
        itemsize = np.dtype(self.dtype).itemsize
        with _open(self.folder, self.shards[shard]) as stream:
            payload = stream.read_at(int(n_tokens) * itemsize, int(offset) * itemsize)
        return np.frombuffer(payload, self.dtype, count=n_tokens)

    def get(self, doc_id: int | None, copy: int = 1) -> np.ndarray:
        """Return a document's token ids, including ``end_id``, using two reads.

        Raises ``KeyError`` if the key is not in the store.
        """
        key = f"{copy}" if doc_id is None else f"{copy}:{doc_id}"
        digest = np.frombuffer(hashlib.sha256(key.encode()).digest(), _KEY_DIGEST_DTYPE)
        _, slots = self._locate(int(digest["bucket"][0]) % len(self.indexes), digest)
        if not len(slots):
            raise KeyError((doc_id, copy))
        return self._read(*(slots[0][field] for field in _LOCATION_FIELDS))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.parquet(f"{self.folder}/{self.key_table}").select(
            "doc_id", "copy"
        )

    def fetch(self, keys: DataFrame) -> DataFrame:
        """Look up documents in bulk by ``doc_id`` and an optional ``copy`` column.

        Returns one row per distinct key found: ``doc_id``, ``copy``, ``start`` (the global token
        offset), ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers). Keys are
        repartitioned by index bucket and then by shard range, so lookups combine into large reads.
        """
        broadcast_store = keys.sparkSession.sparkContext.broadcast(self)

        def locate_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in _split_on_key_change(batches, "bucket"):
                bucket = group["bucket"][0].as_py()
                rows, slots = broadcast_store.value._locate(
                    bucket, _parse_digests(group["digest"])
                )
                matches = group.select(["doc_id", "copy"]).take(rows)
                for field in _LOCATION_FIELDS:
                    matches = matches.append_column(
                        field, pa.array(slots[field].astype(np.int64))
                    )
                yield matches

        def read_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for group in _split_on_key_change(batches, "shard", "stretch"):
                shard = group["shard"][0].as_py()
                offsets, sizes = (
                    group["offset"].to_numpy(),
                    group["n_tokens"].to_numpy(),
                )
                relative_offsets = offsets - offsets[0]
                ids = broadcast_store.value._read(
                    shard, offsets[0], relative_offsets[-1] + sizes[-1]
                ).astype("<u4")
                yield pa.record_batch(
                    {
                        "doc_id": group["doc_id"],
                        "copy": group["copy"],
                        "start": offsets + broadcast_store.value.starts[shard],
                        "n_tokens": sizes,
                        "token_ids": [
                            ids[a:b].tobytes()
                            for a, b in zip(relative_offsets, relative_offsets + sizes)
                        ],
                    }
                )

        copy = col("copy") if "copy" in keys.columns else lit(1)
        keys_by_bucket = (
            keys.select(col("doc_id").cast("bigint"), copy.cast("bigint").alias("copy"))
            .filter("copy IS NOT NULL")
            .distinct()
            .withColumn("digest", _key_digest())
            .withColumn("bucket", _bucket(len(self.indexes)))
            .repartition("bucket")
            .sortWithinPartitions("bucket")
        )
        key_schema = "doc_id bigint, copy bigint"
        locations_by_range = (
            map_batches(
                keys_by_bucket,
                locate_keys,
                f"{key_schema}, shard bigint, offset bigint, n_tokens bigint",
            )
            .withColumn("stretch", floor(col("offset") / _READ_TOKENS))
            .repartition("shard", "stretch")
            .sortWithinPartitions("shard", "offset")
        )
        schema = f"{key_schema}, start bigint, n_tokens bigint, token_ids binary"
        return map_batches(locations_by_range, read_tokens, schema)


def _write_shards(
    docs: DataFrame, folder: str, definition: str, dtype: str, end_id: int
) -> DataFrame:
    """Write one shard per ``doc_id`` range partition and return each row's location."""
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = split_batches(batches, PIECE_SLICE_BYTES)
        if (first_batch := next(slices, None)) is None:
            return
        shard = TaskContext.get().partitionId()
        tokens_written = 0
        name = f"shard-{shard:06d}-{uuid4().hex[:12]}.bin"
        with _open_output_stream(folder, name) as stream:
            for batch in chain([first_batch], slices):
                ids, sizes = _get_encoder(broadcast_definition.value, dtype).encode(
                    batch["text"], end_id
                )
                stream.write(ids.tobytes())
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "file": pa.repeat(name, len(batch)),
                        "shard": pa.repeat(shard, len(batch)),
                        "offset": tokens_written + sizes_to_offsets(sizes)[:-1],
                        "n_tokens": sizes,
                    }
                )
                tokens_written += len(ids)

    # Use the source partition id as the last range key to split large groups of identical rows.
    sorted_docs = (
        select_id_and_text(docs)
        .withColumns({"variant": variant(), "origin": spark_partition_id()})
        .repartitionByRange("doc_id", "variant", "origin")
        .sortWithinPartitions("doc_id", "variant")
        .select("doc_id", "text")
    )
    schema = "doc_id bigint, file string, shard bigint, offset bigint, n_tokens bigint"
    return materialize(map_batches(sorted_docs, write_shard, schema), "records")


def _write_indexes(keys: DataFrame, folder: str, n_buckets: int) -> list[str | None]:
    def write_index(bucket_table: pa.Table) -> pa.Table:
        digests = _parse_digests(bucket_table["digest"])
        perfect_hash = PerfectHash.build(digests["hash"])
        slot_ids = perfect_hash.numbers(digests["hash"])
        slots = np.zeros(len(digests), _SLOT_DTYPE)
        slots["fingerprint"][slot_ids] = digests["fingerprint"]
        for field in _LOCATION_FIELDS:
            slots[field][slot_ids] = bucket_table[field].to_numpy()
        bucket_id = bucket_table["bucket"][0].as_py()
        name = f"index-{bucket_id:06d}-{uuid4().hex[:12]}.mph"
        with _open_output_stream(folder, name) as stream:
            stream.write(perfect_hash.to_bytes() + slots.tobytes())
        return pa.table({"bucket": [bucket_id], "file": [name]})

    hashed_keys = keys.select(_key_digest().alias("digest"), *_LOCATION_FIELDS)
    keys_by_bucket = hashed_keys.withColumn("bucket", _bucket(n_buckets)).groupBy(
        "bucket"
    )
    index_files = dict(
        keys_by_bucket.applyInArrow(write_index, "bucket bigint, file string").collect()
    )
    return [index_files.get(bucket) for bucket in range(n_buckets)]


def write_token_store(
    docs: DataFrame,
    path: str,
    end_id: int,
    tokenizer_path: str | None = None,
    keys_per_index: int = 1 << 17,
) -> TokenStore:
    """Tokenize each full ``text``, append ``end_id`` and write a new store at ``path``.

    The folder must not already contain a store. There is one shard per shuffle partition, and token
    ids use 16 bits if they all fit, otherwise 32. Every row is stored; a null or empty text is
    stored as just ``end_id``. Rows with the same ``doc_id`` are stored contiguously, ordered by a
    hash of their text, as copies 1, 2 and so on. A null ``doc_id`` is valid and sorts first. An
    empty corpus produces an empty store.
    """
    spark = docs.sparkSession
    folder = files.qualify_path(spark, path)
    if files.exists(spark, f"{folder}/{MANIFEST}"):
        raise FileExistsError(f"{folder} already holds a token store")
    fs, folder_path = files.resolve(spark, folder)
    fs.mkdirs(folder_path)
    definition = read_tokenizer(tokenizer_path)
    max_token_id = max(end_id, *Tokenizer.from_str(definition).get_vocab().values())
    dtype = "<u2" if max_token_id < 1 << 16 else "<u4"
    key_table = f"keys-{uuid4().hex[:12]}"

    with scratch_scope(spark):
        locations = _write_shards(docs, folder, definition, dtype, end_id)
        shard_totals = (
            locations.groupBy("shard", "file")
            .agg(F.sum("n_tokens"), count("*"))
            .collect()
        )
        copy_window = WindowDefinition(
            ["doc_id"], ["shard", "offset"], {"copy": RowNumber()}
        )
        with_running_columns(locations.drop("file"), copy_window).write.parquet(
            f"{folder}/{key_table}"
        )

    shards = [None] * (1 + max((row["shard"] for row in shard_totals), default=-1))
    sizes, n_keys = [0] * len(shards), 0
    for shard, name, n_tokens, n_rows in shard_totals:
        shards[shard], sizes[shard] = name, n_tokens
        n_keys += n_rows
    keys = spark.read.parquet(f"{folder}/{key_table}")
    indexes = _write_indexes(keys, folder, 1 + n_keys // keys_per_index)
    starts = sizes_to_offsets(sizes).tolist()
    store = TokenStore(folder, dtype, end_id, shards, starts, indexes, key_table)
    files.write_note(spark, f"{folder}/{MANIFEST}", asdict(store))
    return store
