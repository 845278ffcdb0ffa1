"""Language-agnostic training of a lexicon of toxic words and stems from labelled examples.

Spark counts every term in toxic and non-toxic examples and selects candidate terms. Their weights are then fitted
with a noisy-OR model, in which each occurrence of a term has an independent probability of making its text toxic.
This attributes a toxic label to the terms that best explain it, so benign words that co-occur with them do not
gain weight, even if the text is heavily duplicated.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ringlake.llm.arrays import (
    changes,
    expand_ranges,
    list_array,
    flatten_list_array,
    mix64,
    lengths_to_offsets,
    split_batches,
)
from ringlake.llm.tasks import Batches, map_batches
from ringlake.llm.toxic_features import (
    Lexicon,
    EncodedWords,
    term_numbers,
    extract_terms,
)

# Common English insults. Each gets a pseudocount of one toxic example, a prior that the training data can outweigh.
INSULTS = tuple(
    "asshole bastard bitch dumbass idiot idiots imbecile jerk loser moron scum stupid worthless".split()
)

_MIN_TOXIC_SHARE = 0.25
_MAX_REPEATS = 3
_NUM_ITERATIONS = 60
# Subtracted from each term's expected count to prune terms that get a small weight by chance.
_SPARSITY_PENALTY = 0.5
_MIN_WEIGHT = 0.02
_TEXT_BYTES_PER_BATCH = 2**21


@dataclass(frozen=True)
class TermCountMatrix:
    """A sparse matrix of candidate term counts per example, with each example's label and fold."""

    terms: pa.Array
    examples: np.ndarray
    term_numbers: np.ndarray
    repeats: np.ndarray
    labels: np.ndarray
    folds: np.ndarray

    @classmethod
    def gather(
        cls, examples: DataFrame, max_terms: int, terms_per_example: int
    ) -> TermCountMatrix:
        """Collect each example's top candidate term counts from a bounded DataFrame of `text`, `label` and `fold`."""
        terms = _select_candidate_terms(examples, max_terms)
        schema = "doc_id long, label double, fold long, suspects array<int>, repeats array<byte>"
        occurrences = map_batches(
            examples,
            _count_occurrences,
            schema,
            terms=terms,
            per_example=terms_per_example,
        )
        table = occurrences.toArrow().sort_by("doc_id")
        term_ids, offsets = flatten_list_array(table["suspects"].combine_chunks())
        counts, _ = flatten_list_array(table["repeats"].combine_chunks())
        example_ids = np.repeat(np.arange(len(table)), np.diff(offsets))
        return cls(
            terms,
            example_ids,
            term_ids,
            counts,
            table["label"].to_numpy(),
            table["fold"].to_numpy(),
        )

    def fit(self, without_fold: int | None = None) -> Lexicon:
        """Fit the lexicon weights by expectation maximisation (EM), optionally holding out one fold."""
        is_train = self.folds != without_fold
        mask = is_train[self.examples]
        total_counts = np.bincount(
            self.term_numbers[mask], self.repeats[mask], len(self.terms)
        )
        mask &= (self.labels[self.examples] == 1) & self._is_distinctive(mask)[
            self.term_numbers
        ]
        example_ids = self.examples[mask]
        term_ids = self.term_numbers[mask]
        counts = self.repeats[mask]
        pseudocounts = (np.arange(len(self.terms)) < len(INSULTS)).astype(float)
        weights = np.full(len(self.terms), 0.1)
        leak_prob = 0.01
        for iteration in range(_NUM_ITERATIONS):
            no_trigger_prob = np.exp(
                np.bincount(
                    example_ids, counts * np.log1p(-weights)[term_ids], len(self.labels)
                )
            )
            inv_likelihood = (
                self.labels * is_train / (1 - (1 - leak_prob) * no_trigger_prob)
            )
            expected_counts = weights * np.bincount(
                term_ids, counts * inv_likelihood[example_ids], len(self.terms)
            )
            penalty = _SPARSITY_PENALTY * min(1, 2 * iteration / _NUM_ITERATIONS)
            weights = (np.maximum(expected_counts - penalty, 0) + pseudocounts) / (
                total_counts + pseudocounts + 1
            )
            leak_prob = (leak_prob * inv_likelihood.sum() + 0.5) / (is_train.sum() + 1)
        selected_ids = np.flatnonzero(weights >= _MIN_WEIGHT)
        return Lexicon(self.terms.take(selected_ids), weights[selected_ids])

    def _is_distinctive(self, mask: np.ndarray) -> np.ndarray:
        """Flag the longest of the terms that occur in exactly the same examples, to avoid splitting their weight."""
        example_hashes = (
            mix64(self.examples[mask].astype(np.uint64) + 1) >> 28
        ).astype(float)
        signatures = np.bincount(
            self.term_numbers[mask], example_hashes, len(self.terms)
        )
        order = np.lexsort((-pc.utf8_length(self.terms).to_numpy(), signatures))
        is_representative = np.zeros(len(self.terms), bool)
        is_representative[order] = changes(signatures[order])
        return is_representative


def _select_candidate_terms(examples: DataFrame, max_terms: int) -> pa.Array:
    """Return `INSULTS` followed by the terms most strongly associated with toxic examples."""
    sums = F.sum("toxic").alias("toxic"), F.sum("total").alias("total")
    word_counts = (
        map_batches(examples, _word_counts, "word string, toxic double, total long")
        .groupBy("word")
        .agg(*sums)
    )
    term_counts = (
        map_batches(word_counts, _term_counts, "term string, toxic double, total long")
        .groupBy("term")
        .agg(*sums)
    )
    base_rate = examples.agg(F.avg("label")).first()[0] or 0.0
    candidates = term_counts.filter(
        f"toxic >= 2 AND toxic >= {_MIN_TOXIC_SHARE} * total"
    ).filter(~F.col("term").isin(*INSULTS))
    ranked = candidates.orderBy(
        F.expr(f"({base_rate} * total - toxic) / sqrt(total)"), "term"
    ).limit(max_terms)
    return pa.array([*INSULTS, *(row.term for row in ranked.collect())])


def _word_counts(batches: Batches) -> Batches:
    """Yield each word's document frequency per batch, in toxic examples and overall."""
    for batch in split_batches(batches):
        words, example_ids, word_ids, _ = _bag_of_words(batch)
        toxic_counts = np.bincount(
            word_ids, batch["label"].to_numpy()[example_ids], len(words)
        ).astype(float)
        yield pa.record_batch(
            {
                "word": words,
                "toxic": toxic_counts,
                "total": np.bincount(word_ids, minlength=len(words)),
            }
        )


def _term_counts(batches: Batches) -> Batches:
    for batch in batches:
        for terms in extract_terms(batch["word"]):
            yield batch.set_column(0, "term", terms).drop_null()


def _count_occurrences(batches: Batches, terms: pa.Array, per_example: int) -> Batches:
    for batch in split_batches(batches, _TEXT_BYTES_PER_BATCH):
        words, example_ids, word_ids, word_counts = _bag_of_words(batch)
        term_ids = term_numbers(words, terms)[word_ids]
        rows, cols = np.nonzero(term_ids >= 0)
        pair_keys, inverse = np.unique(
            example_ids[rows] * len(terms) + term_ids[rows, cols], return_inverse=True
        )
        term_counts = np.minimum(
            np.bincount(inverse, word_counts[rows]), _MAX_REPEATS
        ).astype(np.int8)
        n_matched = np.bincount(pair_keys // len(terms), minlength=len(batch))
        n_selected = np.minimum(n_matched, per_example)
        top_indices = expand_ranges(lengths_to_offsets(n_matched)[:-1], n_selected)
        offsets = lengths_to_offsets(n_selected)
        yield (
            batch.select(["doc_id", "label", "fold"])
            .append_column(
                "suspects",
                list_array(
                    (pair_keys[top_indices] % len(terms)).astype(np.int32), offsets
                ),
            )
            .append_column("repeats", list_array(term_counts[top_indices], offsets))
        )


def _bag_of_words(
    batch: pa.RecordBatch,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the batch's normalized vocabulary and sparse word counts as example indices, word indices and counts."""
    words = EncodedWords.of(batch["text"])
    normalized = words.plain.dictionary_encode()
    example_ids = np.repeat(np.arange(len(batch)), np.diff(words.offsets))
    pair_keys, counts = np.unique(
        example_ids << 32 | normalized.indices.to_numpy()[words.codes],
        return_counts=True,
    )
    return normalized.dictionary, pair_keys >> 32, pair_keys & (2**32 - 1), counts
