"""Tokenizer broadcasting and batch text encoding that tokenizes only distinct words."""

from __future__ import annotations

import hashlib
import itertools
import json
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from ringlake.llm.arrays import (
    binary_array,
    list_array,
    flatten_list_array,
    lengths_to_offsets,
    get_binary_buffers,
    row_ranges,
)
from ringlake.llm.worker_memory import kept_for_step
from ringlake.sources.files import Folder

_REMEMBERED_BYTES = 32 * 2**20
_BYTES_PER_CALL = 2**17

# Normalizers and pre-tokenizers that are known to treat the two sides of a chunk boundary independently.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLITTER = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}


def _byte_class(pattern: bytes) -> np.ndarray:
    return np.array(
        [re.fullmatch(pattern, bytes([byte])) is not None for byte in range(256)]
    )


_IS_LETTER = _byte_class(rb"[A-Za-z]")
_IS_PRINTABLE = _byte_class(rb"[!-~]")
# Leading bytes of characters that are neither whitespace nor the start of a special token.
_IS_WORD_START = _byte_class(rb"[!-;=-~\xc3-\xe0\xe4-\xf4]")


@dataclass(frozen=True)
class TokenizerFile:
    """A `tokenizers` JSON file that is read once and broadcast, so executors do not need a local copy."""

    digest: str
    contents: Broadcast = field(compare=False)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> TokenizerFile:
        """Read and broadcast a tokenizer file from a local path or any file system URI that Spark supports."""
        folder, _, name = path.rpartition("/")
        text = (
            Folder(spark, folder).read_text(name)
            if "://" in path
            else Path(path).read_text(encoding="utf-8")
        )
        return cls(
            hashlib.sha256(text.encode()).hexdigest(),
            spark.sparkContext.broadcast(text),
        )

    @classmethod
    def named(
        cls, spark: SparkSession, name: str, folder: str | None = None
    ) -> TokenizerFile:
        """Read the file `name` from `folder`, which defaults to the TOKENIZER_DIR environment variable."""
        return cls.read(spark, f"{folder or os.environ['TOKENIZER_DIR']}/{name}")

    def specification(self) -> dict:
        return json.loads(self.contents.value)

    def load(self) -> Tokenizer:
        """Load the tokenizer without truncation or padding. By default, parallelism is left to Spark."""
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = Tokenizer.from_str(self.contents.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer


class ChunkEncoder:
    """Splits texts into roughly word-sized chunks and encodes each distinct chunk only once.

    No token can span a chunk boundary, so the token ids match those from encoding the whole text. If the
    tokenizer's `spec` does not guarantee this, each text is a single chunk. `encode_chunks` receives uncached
    chunks in sorted order, and its results are stored in a size-limited cache for later texts.
    """

    def __init__(
        self, spec: dict, encode_chunks: Callable[[list[str]], Sequence[Sequence[int]]]
    ) -> None:
        self._may_cut = _is_chunk_safe(spec)
        self._encode_chunks = encode_chunks
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text within them."""
        data, text_offsets = get_binary_buffers(texts)
        chunk_offsets = (
            _chunk_offsets(data, text_offsets)
            if self._may_cut
            else np.unique(text_offsets)
        )
        chunks = binary_array(data, chunk_offsets).dictionary_encode()
        ids, offsets = flatten_list_array(
            self._ids_of(chunks.dictionary).take(chunks.indices)
        )
        return ids, offsets[np.searchsorted(chunk_offsets, text_offsets)]

    def encode_documents(
        self, texts: pa.Array, eos_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Like `encode`, but append `eos_id` to each text and return the token ids as little-endian uint32."""
        ids, offsets = self.encode(texts)
        return np.insert(ids.astype("<u4"), offsets[1:], eos_id), offsets + np.arange(
            len(offsets)
        )

    def _ids_of(self, chunks: pa.Array) -> pa.ListArray:
        hits = pc.index_in(self._known, chunks).fill_null(-1).to_numpy()
        cache_indices = np.full(len(chunks), -1)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        misses = misses[pc.sort_indices(chunks.take(misses)).to_numpy()]
        cache_indices[misses] = len(self._known) + np.arange(len(misses))
        uncached = chunks.take(misses)
        new_ids = [
            self._encode_new(uncached[rows])
            for rows in row_ranges(get_binary_buffers(uncached)[1], _BYTES_PER_CALL)
        ]
        self._known = pa.concat_arrays([self._known, uncached])
        self._known_ids = pa.concat_arrays([self._known_ids, *new_ids])
        ids = self._known_ids.take(cache_indices)
        while (
            len(self._known)
            and self._known.nbytes + self._known_ids.nbytes > _REMEMBERED_BYTES
        ):
            # Evict the newest entries first, since frequent chunks tend to be cached early.
            retained = slice(len(self._known) * 3 // 4)
            self._known, self._known_ids = (
                self._known[retained],
                self._known_ids[retained],
            )
        return ids

    def _encode_new(self, chunks: pa.Array) -> pa.ListArray:
        encoded = self._encode_chunks(
            [chunk.decode(errors="replace") for chunk in chunks.to_numpy(False)]
        )
        ids = np.fromiter(itertools.chain.from_iterable(encoded), np.int32)
        return list_array(ids, lengths_to_offsets(list(map(len, encoded))))


@kept_for_step
def library_encoder(file: TokenizerFile) -> ChunkEncoder:
    """Return a `ChunkEncoder` backed by the `tokenizers` library, cached per process."""
    tokenizer = file.load()

    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                chunks, add_special_tokens=False
            )
        ]

    return ChunkEncoder(file.specification(), encode_chunks)


def flatten_steps(component: dict | None) -> list[dict]:
    """Flatten a normalizer or pre-tokenizer specification into a list of its individual steps."""
    if component is None:
        return []
    if component["type"] != "Sequence":
        return [component]
    return [
        step
        for child in component.get("normalizers", component.get("pretokenizers"))
        for step in flatten_steps(child)
    ]


def _is_chunk_safe(spec: dict) -> bool:
    """Return whether encoding chunks separately is known to give the same token ids as encoding the whole text."""
    *splitters, last_step = flatten_steps(spec["pre_tokenizer"]) or [{"type": None}]
    if last_step["type"] != "ByteLevel" or last_step["add_prefix_space"]:
        return False
    for token in spec["added_tokens"]:
        is_context_sensitive = (
            token["lstrip"] or token["rstrip"] or token["single_word"]
        )
        if is_context_sensitive or not re.fullmatch(r"<[^\s.,]*>", token["content"]):
            return False
    normalizers = flatten_steps(spec["normalizer"])
    if not splitters:
        return last_step.get("use_regex", True) and not normalizers
    return splitters == [_WORD_SPLITTER] and all(
        step in _LOCAL_NORMALIZERS for step in normalizers
    )


def _chunk_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Split before a word's leading space, between a letter and a period or comma, and after a single newline."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[text_offsets] = True
    positions = np.flatnonzero(data[1:-1] <= ord(".")) + 1
    prev_byte = data[positions - 1]
    byte = data[positions]
    precedes_word = _IS_WORD_START[data[positions + 1]] & ~is_boundary[positions + 1]
    is_boundary[positions[(byte == ord(" ")) & precedes_word]] = True
    is_boundary[
        positions[((byte == ord(".")) | (byte == ord(","))) & _IS_LETTER[prev_byte]]
    ] = True
    is_boundary[
        positions[(byte == ord("\n")) & precedes_word & _IS_PRINTABLE[prev_byte]] + 1
    ] = True
    return np.flatnonzero(is_boundary)
