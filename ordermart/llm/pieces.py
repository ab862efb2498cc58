"""Pre-tokenize texts into pieces that a byte-level BPE tokenizer encodes independently.

The tokenizer's split pattern never lets a token span a non-whitespace character and the whitespace
after it, or a letter and the punctuation after it, so texts can be split at those boundaries. A
typical piece is a word with its leading space. Most pieces repeat, so each worker caches results.
"""

import json
import os
from collections.abc import Callable
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers.pre_tokenizers import ByteLevel

from ordermart.llm.texts import is_space, text_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Larger slices deduplicate better, because a smaller fraction of their pieces is distinct.
PIECE_SLICE_BYTES = 1 << 21

_MAX_CACHED_PIECES = 900_000
_MAX_CACHED_PIECE_LENGTH = 40

# Lookup table of the last two UTF-8 bytes of every non-ASCII whitespace character.
_ENDS_WIDE_SPACE = np.zeros((256, 256), dtype=bool)
for _space in filter(str.isspace, map(chr, range(0x80, 0x3001))):
    _ENDS_WIDE_SPACE[tuple(_space.encode()[-2:])] = True

_IS_ALPHANUMERIC = np.array([bytes([byte]).isalnum() for byte in range(256)])


def read_tokenizer(path: str | None = None) -> str:
    """Read the JSON definition of a byte-level BPE tokenizer, by default from ``$TOKENIZER_DIR``.

    Raises ``ValueError`` if its settings prevent pieces from being encoded independently.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    tokenizer_json = tokenizer_path.read_text(encoding="utf-8")
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config.get("pre_tokenizer") or {}
    special_tokens = [token["content"] for token in config["added_tokens"]]
    unsupported = [
        model.get("type") != "BPE" or pre_tokenizer.get("type") != "ByteLevel",
        pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True),
        *map(config.get, ("normalizer", "truncation", "padding")),
        *map(model.get, ("dropout", "continuing_subword_prefix", "end_of_word_suffix")),
        model.get("ignore_merges"),
        any(symbol not in model["vocab"] for symbol in ByteLevel.alphabet()),
        *(
            token["lstrip"] or token["rstrip"] or token["single_word"]
            for token in config["added_tokens"]
        ),
        any(map(str.isspace, "".join(special_tokens))),
        len(split_into_pieces(pa.array(special_tokens, pa.string())).order)
        != len(special_tokens),
    ]
    if any(unsupported):
        raise ValueError(f"{tokenizer_path} is not a plain byte-level BPE tokenizer")
    return tokenizer_json


class Pieces(NamedTuple):
    """Dictionary-encoded pieces of a batch of texts.

    Text ``i`` is the concatenation of ``distinct[j]`` for each ``j`` in
    ``order[bounds[i]:bounds[i + 1]]``.
    """

    distinct: pa.Array
    order: np.ndarray
    bounds: np.ndarray


def split_into_pieces(texts: pa.Array) -> Pieces:
    """Split each text where a word is followed by ASCII whitespace or punctuation from ! to /."""
    data, text_offsets = text_bytes(texts)
    is_whitespace = is_space(data)
    word_ends = np.flatnonzero(is_whitespace[1:] & ~is_whitespace[:-1]) + 1
    is_boundary = np.zeros(len(data) + 1, dtype=bool)
    is_boundary[word_ends] = ~_ENDS_WIDE_SPACE[data[word_ends - 2], data[word_ends - 1]]
    punctuation_idx = np.flatnonzero((data >= ord("!")) & (data <= ord("/")))
    is_boundary[punctuation_idx] = _IS_ALPHANUMERIC[data[punctuation_idx - 1]]
    is_boundary[text_offsets] = True
    piece_offsets = np.flatnonzero(is_boundary)
    buffers = [None, pa.py_buffer(piece_offsets), pa.py_buffer(data)]
    encoded = pa.Array.from_buffers(
        pa.large_binary(), len(piece_offsets) - 1, buffers
    ).dictionary_encode()
    return Pieces(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        np.searchsorted(piece_offsets, text_offsets),
    )


class PieceCache:
    """A bounded cache of ``compute`` results, called with arrays of distinct pieces.

    Pieces and results are stored in Arrow arrays, which use a quarter of the memory of a dict.
    Frequent pieces tend to appear early, so a full cache evicts the newest quarter of its entries.
    """

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        result_type: pa.DataType,
        capacity: int = _MAX_CACHED_PIECES,
    ):
        self._compute = compute
        self._capacity = capacity
        self._pieces = pa.array([], pa.large_binary())
        self._results = pa.array([], result_type)

    def __len__(self) -> int:
        return len(self._pieces)

    def __call__(self, pieces: pa.Array) -> pa.Array:
        positions = pc.index_in(self._pieces, value_set=pieces)
        hit_idx = positions.drop_null().to_numpy()
        miss_idx = np.delete(np.arange(len(pieces)), hit_idx)
        uncached = pieces.take(miss_idx)
        texts = [
            piece.decode(errors="replace")
            for piece in uncached.to_numpy(zero_copy_only=False)
        ]
        computed = pa.array(self._compute(texts), self._results.type)
        results = pa.concat_arrays(
            [self._results.filter(positions.is_valid()), computed]
        )
        self._remember(uncached, computed)
        return results.take(np.argsort(np.concatenate([hit_idx, miss_idx])))

    def _remember(self, pieces: pa.Array, results: pa.Array) -> None:
        is_cacheable = pc.less_equal(pc.binary_length(pieces), _MAX_CACHED_PIECE_LENGTH)
        self._pieces = pa.concat_arrays([self._pieces, pieces.filter(is_cacheable)])
        self._results = pa.concat_arrays([self._results, results.filter(is_cacheable)])
        if len(self) > self._capacity:
            num_retained = 3 * self._capacity // 4
            self._pieces, self._results = (
                self._pieces[:num_retained],
                self._results[:num_retained],
            )
