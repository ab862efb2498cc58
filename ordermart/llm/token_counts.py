"""Count byte-pair encoding (BPE) tokens without generating token ids.

Each word starts as a linked list with one symbol per byte. A heap yields the adjacent pair with
the lowest merge rank (leftmost on ties), and each merge adds up to two candidate pairs. The token
count is the number of bytes minus the number of merges, computed in O(n log n) for any word length.
"""

import json
from functools import lru_cache
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, octet_length
from tokenizers.pre_tokenizers import ByteLevel

from ordermart.functions.columns import ColumnOrName
from ordermart.llm.cluster import prepare_workers
from ordermart.llm.columns import coalesce_empty
from ordermart.llm.pieces import (
    PIECE_SLICE_BYTES,
    PieceCache,
    split_into_pieces,
    read_tokenizer,
)
from ordermart.llm.texts import sizes_to_offsets, text_slices

# The pre-tokenization pattern used by byte-level BPE tokenizers.
_PRETOKENIZE_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_BEYOND_LATIN = chr(0x250)

# Vocabularies map printable bytes to themselves and all other bytes to code points from 256 up.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_SYMBOL_OF_BYTE = [
    chr(256 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Return the number of BPE merges applied to a word's symbols."""
    heap = [
        (rank, left)
        for left, rank in enumerate(map(ranks.get, pairwise(symbols)))
        if rank is not None
    ]
    heapify(heap)
    # One None sentinel terminates both ends of the list. Nodes removed by a merge also become None.
    nodes = [*symbols, None]
    next_index = list(range(1, len(nodes) + 1))
    prev_index = list(range(-1, len(symbols)))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((nodes[left], nodes[right])) != rank:
            continue
        merged = nodes[left] = nodes[left] + nodes[right]
        nodes[right] = None
        successor = next_index[left] = next_index[right]
        prev_index[successor] = left
        n_merges += 1
        if (rank := ranks.get((nodes[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, nodes[successor]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class TokenCounter:
    """Counts tokens in texts using a given tokenizer definition."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        self._ranks = {
            tuple(merge.split(" ") if isinstance(merge, str) else merge): rank
            for rank, merge in enumerate(config["model"]["merges"])
        }
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]), key=len
        )
        self._specials = regex.compile(
            "|".join(map(regex.escape, reversed(special_tokens))) or "(?!)"
        )
        self._splitter = ByteLevel(add_prefix_space=False)
        self._memo = PieceCache(
            lambda pieces: list(map(self._count_piece, pieces)), pa.int32()
        )

    def _words(self, text: str) -> list[list[str]]:
        if text.isascii() or max(text) < _BEYOND_LATIN:
            return [
                [_SYMBOL_OF_BYTE[b] for b in word.encode()]
                for word in _PRETOKENIZE_PATTERN.findall(text)
            ]
        # Beyond Latin, letter classification depends on the tokenizers library's Unicode version.
        return [list(word) for word, _ in self._splitter.pre_tokenize_str(text)]

    def _count_piece(self, piece: str) -> int:
        segments = self._specials.split(piece)
        n_tokens = len(segments) - 1
        for segment in segments:
            for symbols in self._words(segment):
                n_tokens += len(symbols) - (
                    len(symbols) > 1 and count_merges(symbols, self._ranks)
                )
        return n_tokens

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        totals = np.zeros(len(texts), dtype=np.int64)
        for row_slice in text_slices(texts, PIECE_SLICE_BYTES):
            pieces = split_into_pieces(texts[row_slice])
            counts = self._memo(pieces.distinct).to_numpy()
            totals[row_slice] = np.diff(
                sizes_to_offsets(counts[pieces.order])[pieces.bounds]
            )
        return totals


@lru_cache(maxsize=1)
def _get_counter(definition: str) -> TokenCounter:
    return TokenCounter(definition)


def token_count(
    spark: SparkSession, text: ColumnOrName = "text", tokenizer_path: str | None = None
) -> Column:
    """Return a bigint column with the token count of each text, or 0 for null.

    No BOS or EOS token is added, and a special token within a text counts as one token. The
    tokenizer file is read on the driver and broadcast.
    """
    prepare_workers(spark)
    broadcast_definition = spark.sparkContext.broadcast(read_tokenizer(tokenizer_path))

    @arrow_udf("bigint")
    def tokens(texts: pa.Array) -> pa.Array:
        return pa.array(_get_counter(broadcast_definition.value).count(texts))

    return tokens(coalesce_empty(text))


def count_tokens(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` per full text, without a shuffle.

    There is one output row per input row, including duplicates and null ids. Both counts are 0 for
    null or empty text.
    """
    return docs.select(
        "doc_id",
        octet_length(coalesce_empty()).cast("bigint").alias("n_bytes"),
        token_count(docs.sparkSession, "text", tokenizer_path).alias("n_tokens"),
    )
