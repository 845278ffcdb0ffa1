"""Recompression (Jeż, "Recompression: a simple and powerful technique for word equations", 2016).

Each level replaces runs of a repeated symbol, and then pairs of a left and a right symbol, with new symbols.
A symbol's ID is a hash of what it replaces, and one bit of that ID determines whether it is a left or a right
symbol. IDs are therefore consistent across all tasks of a job, and no dictionary is shuffled between levels.

Identical substrings produce identical symbols, except near their boundaries. To track this, each symbol stores its
context: the range of tokens that determined it. The symbol occurs wherever those tokens occur.
"""

from __future__ import annotations

import itertools
from typing import NamedTuple

import numpy as np

from ringlake.llm.arrays import changes, mix64, hash_pair, find_runs
from ringlake.llm.stretches import RollingHash

# Context bound for a symbol that depends on tokens outside the current input.
_POSITION_SENTINEL = np.int32(2**30)
_LEVEL_BITS = 6
_NO_ANCHOR = np.iinfo(np.uint64).max


class Symbols(NamedTuple):
    """The symbols of one level: IDs (`names`), first token positions (`starts`) and context bounds (`lows`, `highs`)."""

    names: np.ndarray
    starts: np.ndarray
    lows: np.ndarray
    highs: np.ndarray

    @classmethod
    def of_tokens(cls, tokens: np.ndarray) -> Symbols:
        positions = np.arange(len(tokens), dtype=np.int32)
        return cls(tokens, positions, positions, positions + 1)

    def with_runs_named(self) -> Symbols:
        """Compress each run into one symbol. Its context includes both neighbors, which show that the run is maximal."""
        starts, lengths = find_runs(changes(self.names))
        symbol_ids = self.names[starts]
        repeated = np.flatnonzero(lengths > 1)
        symbol_ids[repeated] = hash_pair(
            symbol_ids[repeated], lengths[repeated].astype(np.uint64)
        )
        return Symbols(
            symbol_ids, self.starts[starts], *self.context(starts - 1, starts + lengths)
        )

    def with_pairs_named(self, level: int) -> Symbols:
        """Compress each left-right pair into one symbol.

        Whether paired or not, a left symbol depends on its successor and a right symbol on its predecessor.
        """
        is_left = (self.names >> level & 1).astype(bool)
        starts, lengths = find_runs(np.append(True, ~is_left[:-1] | is_left[1:]))
        symbol_ids = self.names[starts]
        paired = np.flatnonzero(lengths > 1)
        symbol_ids[paired] = hash_pair(
            symbol_ids[paired], self.names[starts[paired] + 1]
        )
        last_indices = starts + is_left[starts]
        return Symbols(
            symbol_ids,
            self.starts[starts],
            *self.context(last_indices - 1, last_indices),
        )

    def context(
        self, first_indices: np.ndarray, last_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the combined context bounds of each symbol range. Ranges may extend one symbol past either end."""
        return (
            np.append(self.lows, -_POSITION_SENTINEL)[first_indices],
            np.append(self.highs, _POSITION_SENTINEL)[last_indices],
        )


def interior_anchors(hashes: RollingHash, window: int) -> np.ndarray:
    """Compute each window's anchor hash from the highest-level symbols whose context lies entirely inside it.

    A single symbol is often too short to be selective, so an anchor is the shortest span of consecutive symbols
    covering more than a third of a window. If there are several, the one with the smallest hash is used. A window
    with none, such as one inside a long run, falls back to a hash of the entire window.
    """
    anchors = np.full(len(hashes.tokens) - window + 1, _NO_ANCHOR)
    symbols = Symbols.of_tokens(hashes.tokens)
    for level in range(2**_LEVEL_BITS - 1):
        symbols = symbols.with_runs_named().with_pairs_named(level)
        span_hashes, first_windows, last_windows = _rows(
            symbols, len(hashes.tokens), window
        )
        if not len(span_hashes):
            break
        span_hashes = span_hashes >> _LEVEL_BITS | np.uint64(
            2**_LEVEL_BITS - 2 - level << 64 - _LEVEL_BITS
        )
        for offset in itertools.count():
            if not len(
                active_spans := np.flatnonzero(first_windows + offset <= last_windows)
            ):
                break
            np.minimum.at(
                anchors, first_windows[active_spans] + offset, span_hashes[active_spans]
            )
    return np.where(anchors == _NO_ANCHOR, window_names(hashes, window), anchors)


def window_names(hashes: RollingHash, window: int) -> np.ndarray:
    """Return a secondary hash of each full window, independent of its hash in `hashes`."""
    return RollingHash(mix64(hashes.tokens)).sliding(window)


def _rows(
    symbols: Symbols, n_tokens: int, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash of each candidate symbol span, and the first and last window it can anchor."""
    token_to_symbol = np.repeat(
        np.arange(len(symbols.names)), np.diff(symbols.starts, append=n_tokens)
    )
    last_indices = token_to_symbol[
        symbols.starts[symbols.starts < n_tokens - window // 3] + window // 3
    ]
    context_starts, context_ends = symbols.context(
        np.arange(len(last_indices)), last_indices
    )
    first_indices = np.flatnonzero(context_ends - window <= context_starts)
    span_hashes = mix64(
        RollingHash(symbols.names).between(
            first_indices, last_indices[first_indices] + 1
        )
    )
    first_windows = np.maximum(context_ends[first_indices] - window, 0).astype(np.int64)
    return (
        span_hashes,
        first_windows,
        np.minimum(context_starts[first_indices], n_tokens - window),
    )
