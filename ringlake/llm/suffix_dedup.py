"""Byte-level substring deduplication: uses suffix sorting to remove long strings found in an earlier document.

Ranking every suffix would shuffle a hundred times the corpus size, so two kinds are filtered out first without
affecting the result (`stretches`): suffixes whose minimizer occurs in no other document, which are unique, and
duplicate runs of suffixes, which their first occurrence represents. Prefix doubling ranks the rest (`doubling`).

Prefix doubling needs about sixteen bytes of disk per ranked byte. Equal strings have equal minimizers, so the
remaining passages are partitioned by minimizer and ranked one partition at a time.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm.arrays import (
    binary_array,
    expand_ranges,
    hash_pair,
    lengths_to_offsets,
    get_binary_buffers,
    split_batches,
    split_ranges,
)
from ringlake.llm.corpus import texts_by_id, total_bytes
from ringlake.llm.doubling import repeated_prefixes
from ringlake.llm.exchange import BucketSpec, Records
from ringlake.llm.stretches import (
    MAX_SHARDS,
    SPANS_TYPE,
    RollingHash,
    find_covered_token_ranges,
    remove_byte_ranges,
    extract_stretches,
    classify_stretches,
    span_array,
    with_spans,
)
from ringlake.llm.tasks import Batches, run_in_parts, map_batches

_SUFFIXES_PER_PASSAGE = 4096
_PASSAGES = "part long, place long, doc_id long, start long, text binary"
_DISK_PER_RANKED_BYTE = 16
_MIN_PART_BUCKETS = 8
_MAX_PARTS = 128


def remove_repeated_bytes(docs: DataFrame, min_bytes: int = 50) -> DataFrame:
    """Remove every substring of `min_bytes` bytes that also occurs in a document with a smaller id.

    Substrings are matched against the original input, may overlap and never cross document boundaries. Repeats
    within a single document and texts shorter than `min_bytes` are kept. Null text is treated as empty. See
    `corpus` for how document ids are handled.

    Returns `doc_id`, `n_bytes`, `removed` (the maximal spans, in order) and `kept`. The `kept` column is binary
    because a span can end inside a UTF-8 character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = texts_by_id(docs)
    corpus_bytes = total_bytes(texts)
    estimated_count = corpus_bytes * 2 / (_num_minimizer_candidates(min_bytes) + 1)
    ranges = classify_stretches(
        texts,
        functools.partial(_extract_segments, window=min_bytes),
        estimated_count,
        MAX_SHARDS,
    )
    verified = _find_repeated_ranges(
        texts, ranges.filter("NOT copied"), min_bytes, corpus_bytes
    )
    duplicate_ranges = (
        ranges.filter("copied").drop("copied", "lot").unionByName(verified)
    )
    schema = f"doc_id long, n_bytes long, removed {SPANS_TYPE}, kept binary"
    return map_batches(
        with_spans(texts, duplicate_ranges, "left"),
        _remove_byte_spans,
        schema,
        window=min_bytes,
    )


def _find_repeated_ranges(
    texts: DataFrame, contested: DataFrame, window: int, corpus_bytes: int
) -> DataFrame:
    """Return the subranges of `contested` where windows that occur in an earlier document start."""
    shard_stats = (
        contested.groupBy("lot")
        .agg(F.expr(f"sum(end - start + {window - 1}) AS size"))
        .toArrow()
    )
    shard_sizes = np.zeros(MAX_SHARDS, np.int64)
    shard_sizes[shard_stats["lot"].to_numpy()] = shard_stats["size"].to_numpy()
    num_parts = _choose_num_parts(
        BucketSpec.holding(texts.sparkSession, int(shard_sizes.sum())), corpus_bytes
    )
    texts_with_spans = with_spans(texts, contested, "inner", "lot")
    passages = map_batches(
        texts_with_spans,
        _passages,
        _PASSAGES,
        window=window,
        lot_sizes=shard_sizes,
        parts=num_parts,
    )
    return run_in_parts(
        passages, num_parts, lambda part: repeated_prefixes(part, window, place="place")
    )


def _choose_num_parts(buckets: BucketSpec, corpus_bytes: int) -> int:
    """Choose the number of partitions to rank sequentially.

    Each should need one hop and at most `corpus_bytes` of disk, but be large enough to justify the job overhead.
    """
    bucket_budget = corpus_bytes / _DISK_PER_RANKED_BYTE / buckets.records
    # Partitions end on shard boundaries, so leave some headroom within the fan-out.
    buckets_per_part = min(
        max(bucket_budget, buckets.fan_out / 8), buckets.fan_out * 7 / 8
    )
    return min(
        math.ceil(buckets.count / max(buckets_per_part, _MIN_PART_BUCKETS)), _MAX_PARTS
    )


def _num_minimizer_candidates(window: int) -> int:
    """Return the number of candidate substrings from which a window's minimizer is chosen.

    More candidates give fewer stretches, but shorter minimizers that more documents share by chance.
    """
    return 1 + window * 3 // 8


def _minimizers(hashes: RollingHash, window: int) -> np.ndarray:
    """Return each window's minimizer: the smallest hash among its fixed-length substrings."""
    num_candidates = _num_minimizer_candidates(window)
    covered = 1
    min_hashes = hashes.sliding(window - num_candidates + 1)
    while covered < num_candidates:
        step = min(covered, num_candidates - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered += step
    return min_hashes


def _extract_segments(batches: Batches, window: int) -> Iterator[Records]:
    for batch in batches:
        yield from extract_stretches(
            *get_binary_buffers(batch["text"]),
            batch["doc_id"].to_numpy(),
            window,
            _minimizers,
        )


def _passages(
    batches: Batches, window: int, lot_sizes: np.ndarray, parts: int
) -> Batches:
    """Yield the bytes of the windows starting in each span, with a `place` in their shard's global offset range."""
    shard_offsets = lengths_to_offsets(lot_sizes)
    for batch in split_batches(batches):
        data, offsets = get_binary_buffers(batch["text"])
        starts, ends, shard_ids = (
            field.to_numpy() for field in batch["spans"].flatten().flatten()
        )
        doc_starts = np.repeat(offsets[:-1], batch["spans"].value_lengths().to_numpy())
        shard_ids = np.repeat(shard_ids, -((starts - ends) // _SUFFIXES_PER_PASSAGE))
        starts, counts = split_ranges(
            doc_starts + starts, ends - starts, _SUFFIXES_PER_PASSAGE
        )
        row_indices = np.searchsorted(offsets, starts, "right") - 1
        lengths = counts + window - 1
        text = binary_array(
            data[expand_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )
        doc_ids = batch["doc_id"].to_numpy()[row_indices]
        starts = starts - offsets[row_indices]
        positions = (
            shard_offsets[shard_ids]
            + hash_pair(doc_ids.view(np.uint64), starts.view(np.uint64)).view(np.int64)
            % lot_sizes[shard_ids]
        )
        columns = {"place": positions, "doc_id": doc_ids, "start": starts, "text": text}
        yield pa.record_batch(
            {"part": shard_offsets[shard_ids] * parts // shard_offsets[-1], **columns}
        )


def _remove_byte_spans(batches: Batches, window: int) -> Batches:
    for batch in split_batches(batches):
        spans = find_covered_token_ranges(batch["spans"], window)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_bytes": pc.binary_length(batch["text"]).cast(pa.int64()),
                "removed": span_array(*spans),
                "kept": remove_byte_ranges(batch["text"], *spans),
            }
        )
