"""Distributed prefix doubling (Manber and Myers, 1993), with discarding of unique suffixes (Dementiev et al., 2008).

Every position in a passage starts a suffix, which is initially ranked by its leading bytes. Each pass pairs the
rank at every position with the rank at an offset, sorts the pairs across the corpus and reranks them, doubling the
prefix length that a rank represents. Unique prefixes are discarded, along with any position that can then no longer
be part of a repeat. Iteration stops when no positions remain or the prefixes reach the requested length.

Sorting uses Spark for range partitioning, followed by a local sort in each task. Only prefix equality matters
here, so pairs are ordered by hash first. This keeps equal-width ranges balanced regardless of the input text. Ranks
are equal only if their pairs are equal. Each block of passages deduplicates its pairs before the shuffle, so a very
frequent prefix does not cause partition skew.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm.arrays import (
    binary_array,
    changes,
    expand_ranges,
    hash_pair,
    get_binary_buffers,
    find_runs,
)
from ringlake.llm.corpus import total_bytes
from ringlake.llm.exchange import (
    SHUFFLE_BLOCK_SCHEMA,
    BucketSpec,
    Exchange,
    Records,
    make_records,
)
from ringlake.llm.tasks import map_groups, store, stored

# Only the last pass populates `first_doc`, the smallest `doc_id` among the documents containing the prefix.
_OCCURRENCE_FIELDS = [("block", "<u4"), ("first_doc", "<i8"), ("shared", "?")]
_PAIR_DTYPE = np.dtype([("left", "<u8"), ("right", "<u8"), *_OCCURRENCE_FIELDS])
_RANK_DTYPE = np.dtype([("rank", "<u8"), *_OCCURRENCE_FIELDS])
_DISCARDED = 0
_LEADING_BYTES = 7
_PASSAGE_SCHEMA = "block long, doc_id long, start long, ranks binary"
_REPEAT_SCHEMA = "doc_id long, start long, end long"


def repeated_prefixes(
    passages: DataFrame, length: int, place: str = "xxhash64(doc_id, start)"
) -> DataFrame:
    """Find the start positions of `length`-byte substrings that also occur in a passage with a smaller `doc_id`.

    `passages` is a materialized DataFrame of `doc_id`, `start` (the offset in the document) and `text`, which has
    at least `length` bytes and at most a few thousand more. Returns materialized position ranges as `doc_id`,
    `start` and `end`.

    `place` is a SQL partitioning expression. It must distribute the passages uniformly over a range at least as
    large as their total size in bytes. Passages with nearby values share a block, so giving similar passages
    nearby values reduces shuffle volume.
    """
    size_bytes = total_bytes(passages)
    buckets = BucketSpec.holding(passages.sparkSession, size_bytes)
    block_id = F.expr(
        f"pmod(({place}) div {size_bytes // buckets.count + 1}, {buckets.count})"
    )
    ranks_df = passages.select(
        block_id.alias("block"), "doc_id", "start", F.col("text").alias("ranks")
    )
    widths = prefix_lengths(length)
    *earlier_passes, final_pass = (
        _DoublingPass(widths[i:], buckets, is_first=i == 0)
        for i in range(len(widths) - 1)
    )
    with ExitStack() as stack:
        for doubling_pass in earlier_passes:
            ranks_df = stack.enter_context(stored(doubling_pass.run(ranks_df)))
            if ranks_df.isEmpty():
                return passages.sparkSession.createDataFrame([], _REPEAT_SCHEMA)
        return store(final_pass.run(ranks_df))


def prefix_lengths(length: int) -> list[int]:
    """Return the initial prefix length and the length after each pass, e.g. [7, 13, 25, 50]."""
    widths = [(length + 1) // 2, length]
    while widths[0] > _LEADING_BYTES:
        widths.insert(0, (widths[0] + 1) // 2)
    return widths


class _DoublingPass:
    """One pass that extends ranked prefixes from `widths[0]` to `widths[1]` bytes. The final length is `widths[-1]`."""

    def __init__(self, widths: list[int], buckets: BucketSpec, is_first: bool) -> None:
        self._widths = widths
        self._is_first = is_first
        self._is_last = len(widths) == 2
        self._to_ranges = Exchange(
            _PAIR_DTYPE,
            buckets,
            lambda x: buckets.of_hashes(hash_pair(x["left"], x["right"])),
        )
        self._to_blocks = Exchange(_RANK_DTYPE, buckets, lambda ranks: ranks["block"])

    def run(self, passages: DataFrame) -> DataFrame:
        pairs_df = self._to_ranges.route(
            map_groups(passages, "block", self._send_pairs, SHUFFLE_BLOCK_SCHEMA)
        )
        ranks_df = self._to_blocks.route(
            map_groups(pairs_df, "bucket", self._rank_range, SHUFFLE_BLOCK_SCHEMA)
        )
        cogrouped = passages.groupBy("block").cogroup(ranks_df.groupBy("bucket"))
        return cogrouped.applyInArrow(
            lambda left, right: self._rerank(left, right),
            _REPEAT_SCHEMA if self._is_last else _PASSAGE_SCHEMA,
        )

    def _send_pairs(self, passages: pa.Table) -> pa.Table:
        pairs = _Block(passages, self._widths, self._is_first).distinct_pairs(
            with_holders=self._is_last
        )
        return self._to_ranges.send(pairs, passages["block"][0].as_py())

    def _rank_range(self, shuffle_blocks: pa.Table) -> pa.Table:
        pairs = self._to_ranges.receive(shuffle_blocks)
        order, run_starts, counts = _sort_pairs(
            pairs["left"].copy(), pairs["right"].copy()
        )
        bucket_id = shuffle_blocks["bucket"][0].as_py()
        fields = {
            "rank": (bucket_id << 32) + np.arange(1, len(run_starts) + 1),
            "shared": (counts > 1) | pairs["shared"][order[run_starts]],
            "first_doc": np.minimum.reduceat(pairs["first_doc"][order], run_starts),
        }
        fields = {name: np.repeat(values, counts) for name, values in fields.items()}
        return self._to_blocks.send(
            make_records(_RANK_DTYPE, block=pairs["block"][order], **fields), bucket_id
        )

    def _rerank(self, passages: pa.Table, shuffle_blocks: pa.Table) -> pa.Table:
        block = _Block(passages, self._widths, self._is_first)
        rank_records = self._to_blocks.receive(shuffle_blocks)
        # New ranks increase in pair sort order, so sorting by rank aligns them with the block's sorted pairs.
        rank_records = rank_records.take(
            np.repeat(np.argsort(rank_records["rank"].copy()), block.counts)
        )
        return (
            block.repeats(rank_records["first_doc"])
            if self._is_last
            else block.reranked(rank_records)
        )


class _Block:
    """A group of passages and their remaining candidate positions, sorted by rank pair."""

    def __init__(
        self, passages: pa.Table, widths: list[int], is_raw_text: bool
    ) -> None:
        self._passages = passages
        data, offsets = get_binary_buffers(passages["ranks"].combine_chunks())
        ranks = (
            _compute_initial_ranks(data, widths[0]) if is_raw_text else data.view("<u8")
        )
        self._offsets = offsets if is_raw_text else offsets // ranks.itemsize
        shifts = np.diff(widths).tolist()
        positions = _find_positions_to_rank(
            ranks != _DISCARDED, self._offsets, widths[-1], shifts
        )
        left = ranks[positions]
        right = ranks[positions + shifts[0]]
        order, self._firsts, self.counts = _sort_pairs(left, right)
        self._positions = positions[order]
        self._left, self._right = left[order[self._firsts]], right[order[self._firsts]]
        self._rows = np.repeat(
            np.arange(len(passages), dtype=np.int32), np.diff(self._offsets)
        )
        self._docs = passages["doc_id"].to_numpy()[self._rows[self._positions]]

    def distinct_pairs(self, with_holders: bool) -> Records:
        min_doc_ids = (
            np.minimum.reduceat(self._docs, self._firsts) if with_holders else 0
        )
        block_id = self._passages["block"][0].as_py()
        is_shared = self.counts > 1
        return make_records(
            _PAIR_DTYPE,
            left=self._left,
            right=self._right,
            block=block_id,
            first_doc=min_doc_ids,
            shared=is_shared,
        )

    def reranked(self, rank_records: Records) -> pa.Table:
        """Apply the new ranks and return the passages that still contain a repeated prefix."""
        ranks = np.zeros(self._offsets[-1], "<u8")
        ranks[self._positions] = np.where(
            rank_records["shared"], rank_records["rank"], _DISCARDED
        )
        passages = self._passages.drop_columns("ranks").append_column(
            "ranks", binary_array(ranks, self._offsets)
        )
        return passages.filter(
            np.maximum.reduceat(ranks, self._offsets[:-1]) != _DISCARDED
        )

    def repeats(self, min_doc_ids: np.ndarray) -> pa.Table:
        """Return the ranges of positions whose prefix also occurs in a document with a smaller `doc_id`."""
        positions = np.sort(self._positions[self._docs > min_doc_ids])
        run_starts, lengths = find_runs(
            changes(positions - np.arange(len(positions)), self._rows[positions])
        )
        row_indices = self._rows[positions[run_starts]]
        starts = (
            self._passages["start"].to_numpy()[row_indices]
            + positions[run_starts]
            - self._offsets[row_indices]
        )
        return pa.table(
            {
                "doc_id": self._passages["doc_id"].take(row_indices),
                "start": starts,
                "end": starts + lengths,
            }
        )


def _compute_initial_ranks(text: np.ndarray, width: int) -> np.ndarray:
    """Compute initial ranks by packing the `width` bytes at each position into a nonzero integer."""
    padded = np.pad(text, (0, width))
    ranks = np.ones(len(text), np.uint64)
    for offset in range(width):
        ranks <<= 8
        ranks |= padded[offset : offset + len(text)]
    return ranks


def _find_positions_to_rank(
    is_ranked: np.ndarray, offsets: np.ndarray, length: int, shifts: list[int]
) -> np.ndarray:
    """Return the positions to rank next: the components of `length`-byte substrings with no discarded component."""
    is_candidate = is_ranked
    for shift in shifts:
        is_candidate = is_candidate & np.roll(is_candidate, -shift)
    needs_rank = np.zeros_like(is_candidate)
    needs_rank[expand_ranges(offsets[:-1], np.diff(offsets) - length + 1)] = True
    needs_rank &= is_candidate
    for shift in shifts[1:]:
        needs_rank |= np.roll(needs_rank, shift)
    return np.flatnonzero(needs_rank)


def _sort_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the indices that sort by (hash, left, right), and the start and length of each run of equal pairs."""
    hashes = hash_pair(left, right)
    order = np.argsort(hashes)
    is_first = changes(left[order], right[order])
    if (is_first != changes(hashes[order])).any():
        order = np.lexsort((right, left, hashes))
        is_first = changes(left[order], right[order])
    return order, *find_runs(is_first)
