"""Test byte- and word-level deduplication against a brute-force window index. The random texts are synthetic."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ringlake.llm.arrays import mix64
from ringlake.llm.doubling import prefix_lengths, repeated_prefixes
from ringlake.llm.recompression import Symbols, interior_anchors
from ringlake.llm.stretches import RollingHash
from ringlake.llm.substring_dedup import drop_repeated_passages, remove_repeated_words
from ringlake.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.samples import create_corpus_df, generate_edge_case_rows, texts_of
from tests.support.frames import create_df_from_tuples, collect_sorted_tuples


def _find_repeated_window_starts(sequences, window):
    first_doc_ids = {}
    for doc_id, tokens in sequences.items():
        ngrams = (
            tuple(tokens[start : start + window])
            for start in range(len(tokens) - window + 1)
        )
        yield [
            start
            for start, ngram in enumerate(ngrams)
            if first_doc_ids.setdefault(ngram, doc_id) < doc_id
        ]


def _brute_force_dedup(sequences, window):
    """Yield (doc_id, token count, removed spans, remaining tokens) for each document in ID order."""
    for (doc_id, tokens), starts in zip(
        sequences.items(), _find_repeated_window_starts(sequences, window)
    ):
        keep_mask = np.ones(len(tokens), bool)
        for start in starts:
            keep_mask[start : start + window] = False
        boundaries = np.flatnonzero(
            np.diff(np.concatenate([[True], keep_mask, [True]]))
        ).tolist()
        yield doc_id, len(tokens), list(zip(boundaries[::2], boundaries[1::2])), list(
            itertools.compress(tokens, keep_mask)
        )


def _collect_results(df, tokenize):
    return sorted(
        (doc_id, n, list(map(tuple, spans)), tokenize(text))
        for doc_id, n, spans, text in df.collect()
    )


@pytest.mark.parametrize(
    ("session", "min_bytes"), [("crowded", 50), ("spark", 17), ("spark", 1)]
)
def test_byte_dedup_matches_brute_force_on_edge_cases(request, session, min_bytes):
    result_df = remove_repeated_bytes(
        create_corpus_df(request.getfixturevalue(session), generate_edge_case_rows()),
        min_bytes,
    )
    assert _collect_results(result_df, list) == list(
        _brute_force_dedup(texts_of(generate_edge_case_rows()), min_bytes)
    )


@pytest.mark.parametrize(
    ("session", "window"), [("crowded", 13), ("spark", 50), ("spark", 1)]
)
def test_word_dedup_matches_brute_force_on_edge_cases(request, session, window):
    rows = generate_edge_case_rows(long_words=70_000)
    result_df = remove_repeated_words(
        create_corpus_df(request.getfixturevalue(session), rows), window
    )
    words = {doc_id: text.split() for doc_id, text in texts_of(rows).items()}
    assert _collect_results(result_df, lambda text: text.encode().split()) == list(
        _brute_force_dedup(words, window)
    )


def test_prefix_doubling_alone_finds_all_repeats(crowded):
    rng = random.Random(2)
    texts = {
        doc_id: bytes(rng.choices([0, 255], [9, 1], k=rng.randint(29, 900)))
        for doc_id in range(60)
    }
    rows = [(doc_id, 0, text) for doc_id, text in texts.items()]
    ranges_df = repeated_prefixes(
        create_df_from_tuples(crowded, rows, "doc_id long, start long, text binary"), 29
    )
    actual = [
        (doc_id, position)
        for doc_id, start, end in collect_sorted_tuples(ranges_df)
        for position in range(start, end)
    ]
    assert actual == [
        (doc_id, start)
        for doc_id, starts in enumerate(_find_repeated_window_starts(texts, 29))
        for start in starts
    ]


def test_prefix_lengths_at_most_double_and_end_at_target_length():
    assert prefix_lengths(50) == [7, 13, 25, 50]
    assert prefix_lengths(3) == [2, 3]


def test_corpus_without_repeats_is_unchanged(spark):
    docs_df = create_corpus_df(spark, [(1, "short"), (2, "short"), (3, None)])
    assert collect_sorted_tuples(remove_repeated_bytes(docs_df)) == [
        (1, 5, [], b"short"),
        (2, 5, [], b"short"),
        (3, 0, [], b""),
    ]


def test_passage_dedup_preserves_schema_and_whitespace_and_drops_emptied_documents(
    spark,
):
    texts = [
        "a b c",
        "x\n\ny a\tb c\nz ",
        "a b c  k",
        "k\na b c",
        " a b c ",
        None,
        " ",
        "a b",
    ]
    docs_df = create_corpus_df(spark, enumerate(texts))
    deduped_df = drop_repeated_passages(docs_df, window=3)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_texts = {
        0: "a b c",
        1: "x\n\ny z ",
        2: "k",
        3: "k",
        5: None,
        6: " ",
        7: "a b",
    }
    assert collect_sorted_tuples(deduped_df, "doc_id", "text", "removed") == [
        (*row, "removed") for row in expected_texts.items()
    ]


_TOKENS_STRATEGY = st.lists(st.integers(1, 5), max_size=60)


@settings(max_examples=300, deadline=None, database=None)
@given(
    _TOKENS_STRATEGY, _TOKENS_STRATEGY.filter(len), _TOKENS_STRATEGY, st.integers(1, 30)
)
def test_anchor_depends_only_on_its_window(prefix, middle, suffix, window):
    window = min(window, len(middle))
    hashed_sequences = (
        mix64(np.array(tokens, np.uint64))
        for tokens in (middle, prefix + middle + suffix)
    )
    standalone_anchors, embedded_anchors = (
        interior_anchors(RollingHash(tokens), window) for tokens in hashed_sequences
    )
    assert (
        standalone_anchors.tolist()
        == embedded_anchors[
            len(prefix) : len(prefix) + len(standalone_anchors)
        ].tolist()
    )


def test_recompression_reduces_sequence_to_one_symbol():
    symbols = Symbols.of_tokens(
        mix64(np.array([1] * 500 + [1, 2, 3] * 500 + list(range(500)), np.uint64))
    )
    for level in range(60):
        symbols = symbols.with_runs_named().with_pairs_named(level)
    assert symbols.starts.tolist() == [0]
