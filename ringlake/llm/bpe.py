"""Byte-pair encoding (BPE) and decoding that matches the output of the `tokenizers` library.

Each task collects the distinct words in its texts and encodes them in a single trie traversal (`bpe_trie`).
The library only runs the tokenizer file's normalizer and pre-tokenizer. No shuffle is required.

Every input row produces one output row, even if its `doc_id` is null or duplicated. Other columns are ignored.
Null text is treated as empty, and special tokens in the text are encoded as their special token ids.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from ringlake.llm.arrays import (
    list_array,
    flatten_list_array,
    lengths_to_offsets,
    row_ranges,
    split_batches,
)
from ringlake.llm.bpe_trie import TrieEncoder
from ringlake.llm.corpus import text_or_empty
from ringlake.llm.tasks import Batches, map_batches
from ringlake.llm.tokenizing import ChunkEncoder, TokenizerFile, flatten_steps
from ringlake.llm.worker_memory import kept_for_step

_IDS_PER_SLICE = 2**20


def encode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return `doc_id` and token `ids` for each text, without adding special tokens, truncating or padding."""
    return map_batches(
        _select_texts(docs),
        _encode_batches,
        "doc_id long, ids array<int>",
        file=tokenizer,
    )


def decode(encoded_df: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Return `doc_id`, `ids` and the decoded `text`. Special tokens are kept; null and unknown ids are skipped."""
    ids = F.array_compact(F.col("ids").cast("array<int>"))
    ids_df = encoded_df.select(
        F.col("doc_id").cast("long").alias("doc_id"), ids.alias("ids")
    )
    return map_batches(
        ids_df,
        _decode_batches,
        "doc_id long, ids array<int>, text string",
        file=tokenizer,
    )


def encode_and_decode(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Encode and decode in a single pass, returning each text as a model would see it."""
    return map_batches(
        _select_texts(docs),
        _encode_and_decode_batches,
        "doc_id long, ids array<int>, text string",
        file=tokenizer,
    )


def _select_texts(docs: DataFrame) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"), text_or_empty().alias("text")
    )


def _encode_batches(batches: Batches, file: TokenizerFile) -> Batches:
    for batch in split_batches(batches):
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": list_array(*trie_encoder(file).encode(batch["text"])),
            }
        )


def _decode_batches(batches: Batches, file: TokenizerFile) -> Batches:
    for batch in batches:
        for row_slice in row_ranges(
            flatten_list_array(batch["ids"])[1], _IDS_PER_SLICE
        ):
            yield batch[row_slice].append_column(
                "text", _detokenize(batch["ids"][row_slice], file)
            )


def _encode_and_decode_batches(batches: Batches, file: TokenizerFile) -> Batches:
    return _decode_batches(_encode_batches(batches, file), file)


@kept_for_step
def trie_encoder(file: TokenizerFile) -> ChunkEncoder:
    """Return an encoder, cached per process, that splits chunks into words and encodes them with a trie."""
    config = file.specification()
    added_tokens = config["added_tokens"]
    if any(
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word", "normalized")
    ):
        raise ValueError("Only added tokens that match literally are supported")
    if "ByteLevel" not in [
        step["type"] for step in flatten_steps(config["pre_tokenizer"])
    ]:
        raise ValueError("Only byte-level tokenizers are supported")
    special_ids = {token["content"]: token["id"] for token in added_tokens}
    special_pattern = re.compile(
        f"({'|'.join(map(re.escape, sorted(special_ids, key=len, reverse=True))) or '(?!)'})"
    )
    model = TrieEncoder(config["model"])
    hf_tokenizer = file.load()
    normalize = (
        hf_tokenizer.normalizer.normalize_str
        if hf_tokenizer.normalizer is not None
        else str
    )
    pre_tokenize = hf_tokenizer.pre_tokenizer.pre_tokenize_str

    def split_chunk(chunk: str) -> list[str | int]:
        """Split a chunk into words and special token ids, preserving their order."""
        pieces: list[str | int] = []
        for part in special_pattern.split(chunk):
            pieces += (
                [special_ids[part]]
                if part in special_ids
                else [word for word, _ in pre_tokenize(normalize(part))]
            )
        return pieces

    def encode_chunks(chunks: list[str]) -> list[list[int]]:
        pieces = [split_chunk(chunk) for chunk in chunks]
        ids_by_piece = model.encode(
            piece for chunk in pieces for piece in chunk if isinstance(piece, str)
        )
        ids_by_piece |= {token_id: [token_id] for token_id in special_ids.values()}
        return [
            [token_id for piece in chunk for token_id in ids_by_piece[piece]]
            for chunk in pieces
        ]

    return ChunkEncoder(config, encode_chunks)


def _detokenize(id_lists: pa.ListArray, file: TokenizerFile) -> pa.Array:
    token_bytes, separator = _spellings(file)
    ids, offsets = flatten_list_array(id_lists)
    tokens = token_bytes.take(np.minimum(ids.view(np.uint32), len(token_bytes) - 1))
    if tokens.null_count:
        tokens, offsets = (
            tokens.drop_null(),
            lengths_to_offsets(tokens.is_valid().to_numpy(False))[offsets],
        )
    joined = pc.binary_join(list_array(tokens, offsets), separator)
    return pa.array(
        [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
    )


@kept_for_step
def _spellings(file: TokenizerFile) -> tuple[pa.Array, bytes]:
    """Return the id-to-bytes lookup table and the token separator. A trailing null covers out-of-range ids."""
    config = file.specification()
    id_to_token = {
        token_id: text for text, token_id in config["model"]["vocab"].items()
    }
    id_to_token |= {token["id"]: token["content"] for token in config["added_tokens"]}
    decoder = config["decoder"]
    if decoder and decoder["type"] != "ByteLevel":
        raise ValueError("Only the byte-level decoder, or none, is supported")
    byte_decoder = _build_byte_decoder() if decoder else {}
    token_bytes: list[bytes | None] = [None] * (max(id_to_token) + 2)
    for token_id, text in id_to_token.items():
        token_bytes[token_id] = (
            bytes(map(byte_decoder.get, text))
            if set(text) <= byte_decoder.keys()
            else text.encode()
        )
    return pa.array(token_bytes, pa.binary()), b"" if decoder else b" "


def _build_byte_decoder() -> dict[str, int]:
    """Map the symbols of the byte-level alphabet to byte values.

    Printable bytes represent themselves. The remaining bytes are assigned, in order, to characters from U+0100.
    """
    alphabet = sorted(ByteLevel.alphabet())
    printable = {symbol: ord(symbol) for symbol in alphabet if ord(symbol) < 256}
    non_printable = (byte for byte in range(256) if chr(byte) not in printable)
    return printable | dict(zip(alphabet[len(printable) :], non_printable))
