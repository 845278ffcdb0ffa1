"""Test encoding, packing and token files against the tokenizers library. The garbled texts are synthetic."""

import itertools
import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers.models import BPE
from tokenizers.pre_tokenizers import ByteLevel

from ringlake.llm import bpe
from ringlake.llm.bpe_trie import TrieEncoder
from ringlake.llm.packing import (
    assemble_sequences,
    pack_best_fit,
    chunk_documents,
    pack,
)
from ringlake.llm.pfor import BLOCK, Shard
from ringlake.llm.token_files import read_token_files, write_token_files
from ringlake.llm.tokenizing import library_encoder
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    create_corpus_df,
    generate_edge_case_rows,
    texts_of,
)
from tests.support.frames import create_df_from_tuples, collect_sorted_tuples


def _ids(tokenizer, texts):
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def _compute_expected_token_bytes(tokenizer_file, rows):
    texts = texts_of(rows)
    ids = _ids(tokenizer_file.load(), (text.decode() for text in texts.values()))
    return {
        doc_id: np.array([*tokens, 0], "<u4").tobytes()
        for doc_id, tokens in zip(texts, ids)
    }


def _get_sequence_lengths(packed_df):
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_tuples(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@pytest.mark.parametrize("tokenizer", ["byte_tokenizer", "word_tokenizer"])
@pytest.mark.parametrize("encoder", [library_encoder, bpe.trie_encoder])
def test_chunked_encoding_matches_reference_on_random_texts(
    request, monkeypatch, tokenizer, encoder
):
    monkeypatch.setattr("ringlake.llm.tokenizing._REMEMBERED_BYTES", 20_000)
    tokenizer_file = request.getfixturevalue(tokenizer)
    rng = random.Random(0)
    fragments = [
        *"".join(EDGE_CASE_TEXTS[2:]),
        *" \n.," * 9,
        "<|endoftext|>",
        "'s",
        "the",
        "ing",
        "aaaa",
        "</w>",
    ]
    reference_tokenizer = tokenizer_file.load()
    for _ in range(3):
        texts = [
            "",
            "a" * 3000,
            *(
                "".join(rng.choices(fragments, k=rng.randint(0, 30)))
                for _ in range(1000)
            ),
        ]
        ids, offsets = encoder(tokenizer_file).encode(pa.array(["skipped", *texts])[1:])
        assert [
            ids[start:end].tolist() for start, end in itertools.pairwise(offsets)
        ] == _ids(reference_tokenizer, texts)


@pytest.mark.parametrize("seed", range(10))
def test_trie_encoder_matches_reference_bpe_with_random_merges(seed):
    rng = random.Random(seed)
    tokens = ["a", "b"]
    merges = []
    while len(merges) < 25:
        if (
            "".join(pair := tuple(rng.choices(tokens, k=2))) not in tokens
            and len("".join(pair)) < 7
        ):
            merges.append(pair)
            tokens.append("".join(pair))
    vocabulary = {
        token: token_id
        for token_id, token in enumerate([*ByteLevel.alphabet(), *tokens[2:]])
    }
    words = [
        "".join(letters)
        for length in range(1, 10)
        for letters in itertools.product("ab", repeat=length)
    ]
    reference_model = BPE(vocabulary, merges)
    expected = {
        word: [token.id for token in reference_model.tokenize(word)] for word in words
    }
    assert (
        TrieEncoder({"type": "BPE", "vocab": vocabulary, "merges": merges}).encode(
            words
        )
        == expected
    )


@pytest.mark.parametrize("tokenizer", ["byte_tokenizer", "word_tokenizer"])
def test_round_trip_matches_reference_on_edge_cases(request, spark, tokenizer):
    tokenizer_file = request.getfixturevalue(tokenizer)
    rows = [*generate_edge_case_rows(), (5000, "onelongword" * 10_000)]
    reference_tokenizer = tokenizer_file.load()
    ids_per_doc = _ids(reference_tokenizer, (text or "" for _, text in rows))
    expected = [
        (doc_id, ids, reference_tokenizer.decode(ids, skip_special_tokens=False))
        for (doc_id, _), ids in zip(rows, ids_per_doc)
    ]
    assert sorted(
        map(
            tuple,
            bpe.encode_and_decode(
                create_corpus_df(spark, rows), tokenizer_file
            ).collect(),
        ),
        key=str,
    ) == sorted(expected, key=str)


def test_decode_restores_text_and_skips_invalid_ids(spark, byte_tokenizer):
    encoded_df = bpe.encode(create_corpus_df(spark, [(1, "Grüße, 😀")]), byte_tokenizer)
    invalid_df = create_df_from_tuples(
        spark,
        [(2, None), (3, [64, None, -1, 10**6, 65])],
        "doc_id long, ids array<int>",
    )
    decoded_df = bpe.decode(encoded_df.union(invalid_df), byte_tokenizer)
    assert collect_sorted_tuples(decoded_df, "doc_id", "text") == [
        (1, "Grüße, 😀"),
        (2, ""),
        (3, "ab"),
    ]


def test_best_fit_selects_fullest_bin_with_enough_capacity():
    assert [array.tolist() for array in pack_best_fit([6, 7, 3, 4, 10], 10)] == [
        [0, 1, 1, 0, 2],
        [0, 0, 7, 6, 0],
    ]


def test_documents_can_be_reconstructed_from_packed_sequences(crowded, byte_tokenizer):
    packed_df = pack(
        chunk_documents(
            create_corpus_df(crowded, generate_edge_case_rows()), byte_tokenizer, 512
        ),
        512,
    ).cache()
    sequences = dict(
        collect_sorted_tuples(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    reconstructed = defaultdict(bytes)
    for (
        doc_id,
        chunk_index,
        start,
        length,
        sequence_id,
        offset,
    ) in collect_sorted_tuples(packed_df.drop("ids")):
        assert 4 * start == len(reconstructed[doc_id]) and (
            chunk_index == 0 or length == 512
        )
        reconstructed[doc_id] += sequences[sequence_id][
            4 * offset : 4 * (offset + length)
        ]
    assert reconstructed == _compute_expected_token_bytes(
        byte_tokenizer, generate_edge_case_rows()
    )
    assert max(_get_sequence_lengths(packed_df)) == 512


def test_underfull_bins_are_merged_across_groups_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(doc_id, 0, rng.randint(1, 9), "x", "x") for doc_id in range(3000)]
    chunks_df = create_df_from_tuples(
        spark,
        rows + rows[:9],
        "doc_id long, piece int, length long, item string, offset string",
    )
    packed_df = pack(chunks_df, capacity=2048, group_items=64)
    lengths = _get_sequence_lengths(packed_df)
    assert (
        sum(lengths) == sum(row[2] for row in rows + rows[:9]) and max(lengths) <= 2048
    )
    assert len(lengths) <= sum(lengths) / 2048 + 2
    assert collect_sorted_tuples(
        pack(chunks_df.repartition(5), capacity=2048, group_items=64)
    ) == collect_sorted_tuples(packed_df)


@pytest.mark.parametrize("group_items", [16, 600])
def test_packing_leaves_no_mergeable_sequences(spark, group_items):
    rng = random.Random(group_items)
    sizes = [rng.randint(1025, 1800) for _ in range(12_000)] + [
        rng.randint(950, 1024) for _ in range(200)
    ]
    rows = [(doc_id, 0, size) for doc_id, size in enumerate(sizes)]
    packed_df = pack(
        create_df_from_tuples(spark, rows, "doc_id long, piece int, length long"),
        2048,
        group_items,
    )
    lengths = sorted(_get_sequence_lengths(packed_df))
    assert sum(lengths) == sum(sizes) and lengths[-1] <= 2048
    assert lengths[0] + lengths[1] > 2048


_TOKEN_IDS_STRATEGY = st.lists(
    st.integers(0, 40) | st.integers(0, 2**32 - 1), min_size=1, max_size=30
)


@settings(max_examples=200, deadline=None, database=None)
@given(
    _TOKEN_IDS_STRATEGY,
    st.integers(1, 70),
    st.sampled_from([0, 0.5, 0.9, 1]),
    st.data(),
)
def test_shard_range_reads_return_original_ids(values, repeats, percentile, data):
    ids = np.repeat(np.array(values, "<u4"), repeats)
    shard = Shard.parse(
        Shard.compress(np.array([7]), np.array([len(ids)]), ids, percentile).to_bytes()
    )
    start, end = sorted(data.draw(st.integers(0, len(ids))) for _ in range(2))
    assert shard.read(0, len(ids)).tolist() == ids.tolist()
    assert shard.read(start, end).tolist() == ids[start:end].tolist()


def test_outliers_do_not_increase_bit_width_and_corrupt_shards_are_rejected():
    ids = np.array(
        [1000 + position % 8 for position in range(BLOCK - 1)] + [50_000], "<u4"
    )
    shard = Shard.compress(np.array([7]), np.array([BLOCK]), ids)
    assert (shard.index["minimum"][0], len(shard.planes), shard.places.tolist()) == (
        1000,
        3,
        [BLOCK - 1],
    )
    for corrupt_bytes in (b"", shard.to_bytes()[1:], shard.to_bytes()[:-1]):
        with pytest.raises(ValueError):
            Shard.parse(corrupt_bytes)


def test_token_files_are_sorted_by_doc_id(spark, byte_tokenizer, target):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    expected = _compute_expected_token_bytes(byte_tokenizer, generate_edge_case_rows())
    offsets = itertools.accumulate(
        (len(ids) // 4 for ids in expected.values()), initial=0
    )
    manifest_df = write_token_files(
        create_corpus_df(session, generate_edge_case_rows()),
        target,
        byte_tokenizer,
        shard_ids=3000,
    )
    assert collect_sorted_tuples(read_token_files(spark, target)) == list(
        zip(expected, offsets, expected.values())
    )

    shards = [
        Shard.parse(path.read_bytes()) for path in sorted(Path(target).glob("*.pfor"))
    ]
    assert manifest_df.count() == len(shards) > 8
    assert [doc_id for shard in shards for doc_id in shard.documents["doc_id"]] == list(
        expected
    )
    with pytest.raises(FileExistsError):
        write_token_files(create_corpus_df(spark, []), target, byte_tokenizer)
