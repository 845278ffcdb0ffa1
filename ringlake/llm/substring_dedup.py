"""Word-level substring deduplication: uses recompression to remove long passages found in an earlier document.

Each window is anchored by high-level symbols from its interior (`recompression`), and windows are then grouped by
anchor (`stretches`). If the words around the symbols also match, the duplicate is confirmed immediately.
Otherwise, such as at the ends of a duplicate passage, a second exchange compares the windows individually.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm.arrays import Words, expand_ranges, lengths_to_offsets, split_batches
from ringlake.llm.corpus import (
    deduplicate_by_id,
    texts_by_id,
    total_bytes,
    text_or_empty,
)
from ringlake.llm.exchange import Records
from ringlake.llm.recompression import interior_anchors, window_names
from ringlake.llm.stretches import (
    SPANS_TYPE,
    find_covered_token_ranges,
    remove_byte_ranges,
    extract_stretches,
    classify_stretches,
    span_array,
    with_spans,
)
from ringlake.llm.tasks import Batches, map_batches

# Typical for prose and only used to size the shuffle. One-letter words would make the buckets three times as large.
_BYTES_PER_STRETCH = 14


def remove_repeated_words(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of `window` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against the
    original input. Repeats within a single document and texts shorter than `window` words are kept. Null text is
    treated as empty. See `corpus` for how document ids are handled.

    Returns `doc_id`, `n_words`, `removed` (the maximal word spans, in order) and the remaining `text`, with the
    whitespace between retained words unchanged.
    """
    texts = texts_by_id(docs)
    return _remove_windows(texts, repeated_windows(texts, window), window)


def drop_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Deduplicate `text` as in `remove_repeated_words`, preserving all other columns.

    Documents with all their words removed are dropped. Those with none removed are unchanged, even if null or empty.
    """
    df = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
        F.struct("*").withField("text", F.col("text").isNotNull()).alias("row"),
    )
    cleaned = _remove_windows(df, repeated_windows(df.drop("row"), window), window)
    updated_row = F.col("row").withField(
        "text", F.when(F.col("row.text"), F.col("text"))
    )
    remaining = cleaned.filter(
        "NOT exists(removed, span -> span.end - span.start = n_words)"
    )
    return remaining.select(updated_row.alias("row")).select("row.*")


def repeated_windows(texts: DataFrame, window: int) -> DataFrame:
    """Return the word ranges (`doc_id`, `start`, `end`) where windows that occur in an earlier document start."""
    if window < 1:
        raise ValueError("window must be positive")
    extract_segments = functools.partial(_extract_anchored_segments, window=window)
    ranges = classify_stretches(
        texts, extract_segments, total_bytes(texts) / _BYTES_PER_STRETCH
    )
    contested = ranges.filter("NOT copied")
    num_windows = contested.agg(F.expr("sum(end - start)")).first()[0] or 0
    extract_windows = functools.partial(_extract_single_windows, window=window)
    verified = classify_stretches(
        with_spans(texts, contested, "inner"), extract_windows, num_windows
    )
    return ranges.unionByName(verified).filter("copied").drop("copied", "lot")


def _remove_windows(
    df: DataFrame, duplicate_ranges: DataFrame, window: int
) -> DataFrame:
    """Replace the binary `text` column with `n_words`, `removed` and the cleaned `text`, preserving other columns."""
    template_df = df.drop("text").selectExpr(
        "*", "0L AS n_words", f"CAST(NULL AS {SPANS_TYPE}) AS removed", "X'' AS text"
    )
    cleaned = map_batches(
        with_spans(df, duplicate_ranges, "left"),
        _remove_word_spans,
        template_df.schema,
        window=window,
    )
    return cleaned.withColumn("text", F.col("text").cast("string"))


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, encoded.dictionary.to_numpy(False)), np.uint64
    )
    return hashes[encoded.indices.to_numpy()]


def _extract_anchored_segments(batches: Batches, window: int) -> Iterator[Records]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()
        yield from extract_stretches(
            _hash_words(words.values), words.offsets, doc_ids, window, interior_anchors
        )


def _extract_single_windows(batches: Batches, window: int) -> Iterator[Records]:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        starts, ends, offsets = find_covered_token_ranges(batch["spans"], 1)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        lengths = ends - starts + window - 1
        tokens = _hash_words(
            words.values.take(
                expand_ranges(words.offsets[row_indices] + starts, lengths)
            )
        )
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        yield from extract_stretches(
            tokens,
            lengths_to_offsets(lengths),
            doc_ids,
            window,
            window_names,
            starts,
            max_windows=1,
        )


def _remove_word_spans(batches: Batches, window: int) -> Batches:
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        starts, ends, offsets = find_covered_token_ranges(batch["spans"], window)
        row_indices = np.repeat(np.arange(len(batch)), np.diff(offsets))
        first_words = words.offsets[row_indices] + starts
        last_words = words.offsets[row_indices] + ends - 1
        byte_ends = words.byte_starts + pc.binary_length(words.values).to_numpy()
        # Also remove each span's trailing whitespace, or its leading whitespace if the span ends the text.
        at_text_end = last_words + 1 == words.offsets[row_indices + 1]
        removal_starts = np.where(
            at_text_end & (starts > 0),
            byte_ends[first_words - 1],
            words.byte_starts[first_words],
        )
        removal_ends = np.where(
            at_text_end,
            byte_ends[last_words],
            words.byte_starts.take(last_words + 1, mode="clip"),
        )
        yield (
            batch.drop_columns(["text", "spans"])
            .append_column("n_words", pa.array(np.diff(words.offsets)))
            .append_column("removed", span_array(starts, ends, offsets))
            .append_column(
                "text",
                remove_byte_ranges(
                    batch["text"], removal_starts, removal_ends, offsets
                ),
            )
        )
