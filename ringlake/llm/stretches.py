"""Candidate filtering, with no false negatives, for token windows that also occur in an earlier document.

Each window gets an anchor that depends only on its own tokens, so equal windows have equal anchors. A stretch is
a run of consecutive windows with the same anchor. Stretches are shuffled by anchor and classified as:

- copied: a document with a smaller id has an identical stretch, and therefore contains all its windows;
- contested: it is the first occurrence, but different stretches share its anchor and possibly some windows;
- neither: none of its windows occurs in an earlier document.

Only the windows of contested stretches need further comparison, and only against windows with the same anchor.
Stretches are considered identical if they have the same anchor and the same 64-bit hash of their tokens.

Stretches are larger than the source texts, and each hop of an exchange keeps a copy of them on disk. When one hop
is not enough, they are therefore written once and then shuffled in rounds, one anchor range at a time.
"""

from __future__ import annotations

import functools
import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack
from dataclasses import replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm.arrays import (
    changes,
    list_array,
    mix64,
    lengths_to_offsets,
    find_runs,
    split_ranges,
)
from ringlake.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    BucketSpec,
    Exchange,
    Records,
    make_records,
)
from ringlake.llm.tasks import (
    Batches,
    run_in_parts,
    map_batches,
    map_groups,
    store,
    stored,
)

SPANS_TYPE = "array<struct<start: long, end: long>>"
MAX_SHARDS = 2**16

_LOCATION_FIELDS = [
    ("doc_id", "<i8"),
    ("start", "<u4"),
    ("windows", "u1"),
    ("state", "u1"),
]
_CLASSIFICATION_DTYPE = np.dtype([*_LOCATION_FIELDS, ("lot", "<u2")])
_STRETCH_DTYPE = np.dtype([("anchor", "<u8"), ("content", "<u8"), *_LOCATION_FIELDS])
_OPEN, _COPIED, _CONTESTED = range(3)
_WINDOWS_PER_STEP = 2**16
# Number of distinct stretches per anchor that a map task forwards before it classifies them locally.
_CROWD = 16
_MIN_WAVES, _MAX_WAVES = 8, 64
_HASH_BASE = 0x9E3779B97F4A7C15


class RollingHash:
    """Constant-time substring hashes over a sequence of well-mixed 64-bit tokens."""

    def __init__(self, tokens: np.ndarray) -> None:
        self.tokens = tokens
        powers, self._inverse_powers = _hash_base_powers(1 << len(tokens).bit_length())
        self._sums = np.zeros(len(tokens) + 1, np.uint64)
        np.cumsum(tokens * powers[: len(tokens)], out=self._sums[1:])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]

    def sliding(self, width: int) -> np.ndarray:
        """Return the hashes of all substrings of length `width`."""
        sums = self._sums[width:] - self._sums[:-width]
        return sums * self._inverse_powers[: len(sums)]


def extract_stretches(
    tokens: np.ndarray,
    offsets: np.ndarray,
    doc_ids: np.ndarray,
    window: int,
    anchor_fn: Callable[[RollingHash, int], np.ndarray],
    passage_starts: np.ndarray | int = 0,
    max_windows: int = 64,
) -> Iterator[Records]:
    """Yield the stretches of the given passages, whose `tokens` are bytes or well-mixed 64-bit hashes.

    `passage_starts` is each passage's token offset in its document. `anchor_fn` returns the anchor of every window.
    """
    start_limits = offsets[1:] - window + 1
    boundaries = np.union1d(offsets, start_limits)
    shifts = passage_starts - offsets[:-1]
    for chunk_start in range(0, len(tokens) - window + 1, _WINDOWS_PER_STEP):
        chunk = tokens[chunk_start : chunk_start + _WINDOWS_PER_STEP + window - 1]
        hashes = RollingHash(
            _byte_hashes().take(chunk) if chunk.dtype == np.uint8 else chunk
        )
        anchors = anchor_fn(hashes, window)
        is_first = changes(anchors)
        is_first[
            boundaries[
                slice(
                    *np.searchsorted(
                        boundaries, [chunk_start, chunk_start + len(anchors)]
                    )
                )
            ]
            - chunk_start
        ] = True
        starts, counts = split_ranges(*find_runs(is_first), max_windows)
        passage_indices = np.searchsorted(offsets, chunk_start + starts, "right") - 1
        in_bounds = chunk_start + starts < start_limits[passage_indices]
        starts = starts[in_bounds]
        counts = counts[in_bounds]
        passage_indices = passage_indices[in_bounds]
        yield make_records(
            _STRETCH_DTYPE,
            anchor=mix64(anchors[starts]),
            content=hashes.between(starts, starts + counts + window - 1),
            doc_id=doc_ids[passage_indices],
            start=chunk_start + starts + shifts[passage_indices],
            windows=counts,
        )


def classify_stretches(
    rows: DataFrame,
    extract_fn: Callable[[Batches], Iterable[Records]],
    estimated_count: float,
    num_shards: int = 1,
) -> DataFrame:
    """Classify the stretches, roughly `estimated_count` in total, that `extract_fn` finds in the batches of `rows`.

    Returns a materialized DataFrame of maximal ranges of window starts: `doc_id`, `start`, `end`, `copied` (false
    for contested ranges) and `lot`, a shard id below `num_shards` (at most `MAX_SHARDS`). Equal contested windows
    have the same shard id.
    """
    buckets = BucketSpec.holding(rows.sparkSession, estimated_count)
    rounds = _plan_shuffle_rounds(buckets)
    round_buckets = replace(buckets, count=math.ceil(buckets.count / rounds.count))
    by_round = Exchange(
        _STRETCH_DTYPE,
        rounds,
        lambda records: (records["anchor"] >> 32) // round_buckets.count,
    )
    by_anchor = Exchange(
        _STRETCH_DTYPE,
        round_buckets,
        lambda records: (records["anchor"] >> 32) % round_buckets.count,
        _MapSideCombiner(round_buckets),
    )
    by_doc = Exchange(
        _CLASSIFICATION_DTYPE,
        buckets,
        lambda records: buckets.of_hashes(mix64(records["doc_id"].view(np.uint64))),
    )

    def assign_buckets(stretches: Records) -> Records:
        # Within a bucket, 32 bits are enough to distinguish anchors, so the rest need not be shuffled.
        anchors = stretches["anchor"]
        stretches["anchor"] = buckets.of_hashes(anchors) << 32 | anchors & np.uint64(
            2**32 - 1
        )
        return stretches

    def classify_bucket(blocks: pa.Table) -> pa.Table:
        return by_doc.send(
            _build_classifications(by_anchor.receive(blocks), num_shards),
            blocks["bucket"][0].as_py(),
        )

    def build_blocks(exchange: Exchange) -> DataFrame:
        # Map-side classification depends on which rows are processed together, so their order must be deterministic.
        sorted_df = rows.sortWithinPartitions("doc_id")
        return map_batches(
            sorted_df,
            lambda batches: exchange.send_all(map(assign_buckets, extract_fn(batches))),
            SHUFFLE_BLOCK_SCHEMA,
        )

    def classify_blocks(blocks: DataFrame) -> DataFrame:
        return map_groups(
            by_anchor.route(blocks), "bucket", classify_bucket, SHUFFLE_BLOCK_SCHEMA
        )

    def rebucket_by_anchor(blocks: DataFrame) -> DataFrame:
        return map_batches(
            blocks,
            lambda batches: by_anchor.send_all(map(by_round.receive, batches)),
            SHUFFLE_BLOCK_SCHEMA,
        )

    with ExitStack() as stack:
        if rounds.count == 1:
            classified = classify_blocks(build_blocks(by_anchor))
        else:
            blocks = build_blocks(by_round).withColumnRenamed("bucket", "part")
            classified = run_in_parts(
                blocks,
                rounds.count,
                lambda part: stack.enter_context(
                    stored(classify_blocks(rebucket_by_anchor(part)))
                ),
            )
        schema = "doc_id long, start long, end long, copied boolean, lot int"
        return store(
            map_groups(
                by_doc.route(classified),
                "bucket",
                lambda table: _merge_classified_ranges(by_doc.receive(table)),
                schema,
            )
        )


def with_spans(
    texts: DataFrame, ranges: DataFrame, how: str, *extra_fields: str
) -> DataFrame:
    """Join each text to a `spans` array of its rows in `ranges`. The array size is bounded by its token count."""
    spans = ranges.groupBy("doc_id").agg(
        F.collect_list(F.struct("start", "end", *extra_fields)).alias("spans")
    )
    return texts.join(spans, "doc_id", how)


def find_covered_token_ranges(
    spans: pa.ListArray, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the starts, ends and row offsets of the maximal token ranges covered by windows starting in `spans`."""
    flat_spans = spans.flatten()
    row_prefixes = (
        np.repeat(np.arange(len(spans)), spans.value_lengths().fill_null(0).to_numpy())
        << 32
    )
    starts = np.sort(row_prefixes + flat_spans.field("start").to_numpy())
    ends = np.sort(row_prefixes + flat_spans.field("end").to_numpy() + window - 1)
    run_starts, run_lengths = find_runs(
        starts > np.append(-1, ends[:-1])[: len(starts)]
    )
    starts = starts[run_starts]
    ends = ends[run_starts + run_lengths - 1]
    offsets = lengths_to_offsets(np.bincount(starts >> 32, minlength=len(spans)))
    return starts & (2**32 - 1), ends & (2**32 - 1), offsets


def span_array(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.ListArray:
    return list_array(
        pa.StructArray.from_arrays([starts, ends], ["start", "end"]), offsets
    )


def remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> pa.Array:
    """Remove the given byte ranges from each binary text. The ranges must be sorted."""
    starts, ends, offsets = starts.tolist(), ends.tolist(), offsets.tolist()
    cleaned_texts = [
        b"".join(
            text[start:end]
            for start, end in zip([0, *ends[first:last]], [*starts[first:last], None])
        )
        for text, first, last in zip(texts.to_pylist(), offsets, offsets[1:])
    ]
    return pa.array(cleaned_texts, pa.binary())


class _AnchorGroups:
    """Unclassified stretches that share an anchor with another, sorted by anchor, content and document."""

    def __init__(self, stretches: Records) -> None:
        indices = np.flatnonzero(stretches["state"] == _OPEN)
        anchors = stretches["anchor"][indices]
        order = np.argsort(anchors)
        is_first = changes(anchors[order])
        order = order[~(is_first & np.roll(is_first, -1))]
        indices, anchors = indices[order], anchors[order]
        content_hashes = stretches["content"][indices]
        order = np.lexsort((content_hashes, anchors))
        self.places = indices[order]
        self.doc_ids = stretches["doc_id"][indices[order]]
        self._starts, self._sizes = find_runs(changes(anchors))
        self.is_new_content = changes(anchors, content_hashes[order])
        run_starts, run_lengths = find_runs(self.is_new_content)
        self.is_copied = self.doc_ids > np.repeat(
            np.minimum.reduceat(self.doc_ids, run_starts), run_lengths
        )

    def per_anchor(self, reduction: np.ufunc, values: np.ndarray) -> np.ndarray:
        """Aggregate `values` by anchor and return the group's result for each stretch."""
        return np.repeat(
            reduction.reduceat(values, self._starts, dtype=np.int64), self._sizes
        )


class _MapSideCombiner:
    """Classifies stretches before the shuffle where possible, so that a hot anchor does not skew its bucket."""

    def __init__(self, buckets: BucketSpec) -> None:
        self._buckets = buckets

    def __call__(self, stretches: Records) -> Records:
        groups = _AnchorGroups(stretches)
        is_first = ~groups.is_copied
        doc_ids = groups.doc_ids
        limits = np.iinfo(np.int64)
        # Forward the stretches of two documents, which is enough for the reducer to see that the anchor is contested.
        is_overflow = (
            (groups.per_anchor(np.add, groups.is_new_content) > _CROWD)
            & (
                doc_ids
                > groups.per_anchor(np.minimum, np.where(is_first, doc_ids, limits.max))
            )
            & (
                doc_ids
                < groups.per_anchor(np.maximum, np.where(is_first, doc_ids, limits.min))
            )
        )
        # Also forward the last document's stretches, even duplicates, so the reducer sees that the anchor is shared.
        is_copied = groups.is_copied & (
            doc_ids < groups.per_anchor(np.maximum, doc_ids)
        )
        stretches["state"][groups.places[is_overflow]] = _CONTESTED
        stretches["state"][groups.places[is_copied]] = _COPIED
        classified_indices = groups.places[is_overflow | is_copied]
        buckets = self._buckets.of_hashes(
            mix64(stretches["doc_id"][classified_indices].view(np.uint64))
        )
        stretches["anchor"][classified_indices] = buckets << 32 | _get_shard_ids(
            stretches, classified_indices
        )
        stretches["content"][classified_indices] = 0
        return stretches


def _plan_shuffle_rounds(buckets: BucketSpec) -> BucketSpec:
    """Return a single-hop spec with one bucket per round. Within limits, each round also needs only one hop."""
    required_rounds = math.ceil(buckets.count / buckets.fan_out)
    count = (
        1 if required_rounds == 1 else min(max(required_rounds, _MIN_WAVES), _MAX_WAVES)
    )
    return replace(buckets, count=count, fan_out=count)


def _get_shard_ids(stretches: Records, indices: np.ndarray) -> np.ndarray:
    """Return the low bits of the anchors at `indices`. Only contested stretches need a shard id; others get 0."""
    return np.where(
        stretches["state"][indices] == _CONTESTED,
        stretches["anchor"][indices] % MAX_SHARDS,
        0,
    )


def _build_classifications(stretches: Records, num_shards: int = 1) -> Records:
    groups = _AnchorGroups(stretches)
    has_variants = groups.per_anchor(np.add, groups.is_new_content) > 1
    is_shared = groups.per_anchor(np.minimum, groups.doc_ids) < groups.per_anchor(
        np.maximum, groups.doc_ids
    )
    stretches["state"][groups.places[has_variants & is_shared]] = _CONTESTED
    stretches["state"][groups.places[groups.is_copied]] = _COPIED
    classified_indices = np.flatnonzero(stretches["state"] != _OPEN)
    fields = {name: stretches[name][classified_indices] for name, _ in _LOCATION_FIELDS}
    return make_records(
        _CLASSIFICATION_DTYPE,
        **fields,
        lot=_get_shard_ids(stretches, classified_indices) % num_shards,
    )


def _merge_classified_ranges(records: Records) -> pa.Table:
    order = np.lexsort((records["start"], records["doc_id"]))
    doc_ids = records["doc_id"][order]
    states = records["state"][order]
    starts = records["start"][order]
    ends = starts.astype(np.int64) + records["windows"][order]
    shard_ids = records["lot"][order].astype(np.int32)
    run_starts, run_lengths = find_runs(
        changes(doc_ids, states, shard_ids) | (starts != np.roll(ends, 1))
    )
    bounds = {
        "start": starts[run_starts].astype(np.int64),
        "end": ends[run_starts + run_lengths - 1],
    }
    return pa.table(
        {
            "doc_id": doc_ids[run_starts],
            **bounds,
            "copied": states[run_starts] == _COPIED,
            "lot": shard_ids[run_starts],
        }
    )


@functools.cache
def _hash_base_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    return tuple(
        np.cumprod(np.full(count, base, np.uint64))
        for base in (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    )


@functools.cache
def _byte_hashes() -> np.ndarray:
    return mix64(np.arange(1, 257, dtype=np.uint64))
