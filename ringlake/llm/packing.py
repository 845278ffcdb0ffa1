"""Pack tokenized documents into training sequences using hierarchical best-fit bin packing.

Chunks are hash-partitioned into groups of bounded size, and one task packs each group with best-fit decreasing.
Nearly full bins are final. Underfull bins are promoted to items of the next level, where bins from several groups
are packed together in the same way, until a single group remains.

A group with too many underfull bins promotes only the emptiest ones, which does not miss any merges. Best fit
leaves no two bins that could be merged, so at most one per group is half empty, and only such a bin can be merged
into another. Each level therefore changes at most two bins per input group. More bins are promoted than all levels
can change, so for every bin that is not promoted, one with at least as much free space passes through the top level
unchanged. As a result, no two underfull output sequences fit into one.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm.arrays import binary_array, expand_ranges, split_batches
from ringlake.llm.corpus import texts_by_id
from ringlake.llm.tasks import Batches, map_batches, map_groups, store
from ringlake.llm.tokenizing import TokenizerFile, library_encoder

_BIN_FILL_THRESHOLD = 0.99
_FAN_IN = 16
# A bin ID encodes the bin's level, its group and its index within the group.
_LEVEL_SHIFT, _GROUP_SHIFT = 58, 26
# A bin ID can address 2**32 groups, which take eight levels to merge.
_MAX_CHANGED_BINS = 8 * 2 * _FAN_IN


def chunk_documents(
    docs: DataFrame, tokenizer: TokenizerFile, capacity: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split it into chunks only if it exceeds `capacity`.

    Every chunk except a document's first has exactly `capacity` tokens. Null or empty text yields one chunk
    containing only `end_id`. See `corpus` for how document IDs are handled. Returns `doc_id`, `piece` (0-based
    chunk index), `start` (offset in the document), `length` and `ids` (little-endian uint32 token IDs).
    """
    schema = "doc_id long, piece int, start long, length long, ids binary"
    return map_batches(
        texts_by_id(docs),
        _chunk_batches,
        schema,
        file=tokenizer,
        capacity=capacity,
        end_id=end_id,
    )


def pack(
    chunks: DataFrame, capacity: int = 2048, group_items: int = 2**16
) -> DataFrame:
    """Assign each (`doc_id`, `piece`, `length`) row a `sequence_id` and an `offset` in that sequence, without gaps.

    Other columns pass through. Each `length` must be between 1 and `capacity`. A task packs about `group_items`
    rows at a time, or about 4,000 bins if that is larger. Ties in length are broken by a hash of `doc_id` and
    `piece`, so the result does not depend on the input partitioning.
    """
    chunks = chunks.drop("sequence_id", "offset")
    items = store(
        chunks.select(
            F.struct("*").alias("row"),
            F.monotonically_increasing_id().alias("item"),
            F.col("length").cast("long").alias("size"),
            F.xxhash64("doc_id", "piece").alias("tie"),
        )
    )
    n_groups = max(1, math.ceil(items.count() / group_items))
    pending = items.select(
        "item", "size", "tie", F.pmod("tie", F.lit(n_groups)).alias("group")
    )
    levels = [_pack_level(pending, 0, capacity, group_items)]
    while n_groups > 1:
        n_groups = math.ceil(n_groups / _FAN_IN)
        underfull = levels[-1].filter("offset = 0 AND moves_up")
        pending = underfull.selectExpr(
            "bin AS item", "fill AS size", "bin AS tie", f"group DIV {_FAN_IN} AS group"
        )
        levels.append(_pack_level(pending, len(levels), capacity, group_items))

    assignments = levels.pop()
    for level in reversed(levels):
        parent_bins = assignments.selectExpr(
            "item AS bin", "bin AS outer_bin", "offset AS shift"
        )
        assignments = level.join(parent_bins, "bin", "left").selectExpr(
            "item",
            "coalesce(outer_bin, bin) AS bin",
            "offset + coalesce(shift, 0) AS offset",
        )
    return items.join(assignments, "item").select(
        "row.*", F.col("bin").alias("sequence_id"), "offset"
    )


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Concatenate packed chunks into sequences: `sequence_id`, `ids`, and the chunks' `doc_ids` and `offsets`."""
    sorted_chunks = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(sorted_chunks.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "parts.doc_id AS doc_ids",
            "parts.offset AS offsets",
        )
    )


def pack_best_fit(sizes: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Assign each item, in order, to the fullest bin it fits in. Returns each item's bin index and offset."""
    bins_by_free_space: dict[int, list[int]] = defaultdict(list)
    # Bit r of the mask is set while some bin has exactly r free slots.
    free_space_mask, n_bins = 0, 0
    bins, offsets = [], []
    for size in sizes:
        if fit_mask := free_space_mask >> size:
            free_space = size + (fit_mask & -fit_mask).bit_length() - 1
            bin_index = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                free_space_mask ^= 1 << free_space
        else:
            free_space = capacity
            bin_index = n_bins
            n_bins = n_bins + 1
        bins.append(bin_index)
        offsets.append(capacity - free_space)
        bins_by_free_space[free_space - size].append(bin_index)
        free_space_mask |= 1 << (free_space - size)
    return np.array(bins, np.int64), np.array(offsets, np.int64)


def _chunk_batches(
    batches: Batches, file: TokenizerFile, capacity: int, end_id: int
) -> Batches:
    for batch in split_batches(batches):
        token_ids, offsets = library_encoder(file).encode_documents(
            batch["text"], end_id
        )
        chunk_counts = -(-np.diff(offsets) // capacity)
        doc_indices = np.repeat(np.arange(len(chunk_counts)), chunk_counts)
        chunk_indices = expand_ranges(np.zeros_like(chunk_counts), chunk_counts)
        boundaries = np.append(
            0,
            offsets[doc_indices + 1]
            - (chunk_counts[doc_indices] - 1 - chunk_indices) * capacity,
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": chunk_indices.astype(np.int32),
                "start": boundaries[:-1] - offsets[doc_indices],
                "length": np.diff(boundaries),
                "ids": binary_array(token_ids, boundaries),
            }
        )


def _pack_level(
    items: DataFrame, level: int, capacity: int, group_items: int
) -> DataFrame:
    schema = "item long, group long, bin long, offset long, fill long, moves_up boolean"
    max_promoted = max(_MAX_CHANGED_BINS + 2, group_items // _FAN_IN)
    return store(
        map_groups(
            items,
            "group",
            _pack_group,
            schema,
            level=level,
            capacity=capacity,
            share=max_promoted,
        )
    )


def _pack_group(items: pa.Table, level: int, capacity: int, share: int) -> pa.Table:
    """Pack one group, promoting only the `share` emptiest underfull bins to bound the next level's group size."""
    items = items.sort_by(
        [("size", "descending"), ("tie", "ascending"), ("item", "ascending")]
    )
    sizes = items["size"].fill_null(0).to_numpy()
    if sizes.min() < 1 or sizes.max() > capacity:
        raise ValueError(f"Every length must lie between 1 and {capacity}")
    bins, offsets = pack_best_fit(sizes.tolist(), capacity)
    bin_loads = np.bincount(bins, sizes).astype(np.int64)
    is_promoted = bin_loads < _BIN_FILL_THRESHOLD * capacity
    is_promoted[np.argsort(bin_loads, kind="stable")[share:]] = False
    base_bin_id = level << _LEVEL_SHIFT | items["group"][0].as_py() << _GROUP_SHIFT
    assignments = {
        "bin": base_bin_id + bins,
        "offset": offsets,
        "fill": bin_loads[bins],
        "moves_up": is_promoted[bins],
    }
    return pa.table({"item": items["item"], "group": items["group"], **assignments})
