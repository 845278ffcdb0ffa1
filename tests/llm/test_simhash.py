import random

import numpy as np
import pytest
import xxhash

from ringlake.llm.simhash import (
    drop_near_duplicates,
    generate_grid_probes,
    group_fingerprints,
    find_near_duplicate_groups,
)
from tests.llm.samples import (
    create_corpus_df,
    generate_edge_case_rows,
    generate_text,
    texts_of,
)
from tests.support.frames import create_df_from_tuples, collect_sorted_tuples


def _to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def _compute_simhash(text):
    words = text.lower().split()
    shingles = (
        [b" ".join(words[start : start + 3]) for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [xxhash.xxh64(shingle, seed=42).intdigest() for shingle in shingles]
    return _to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def _compute_expected_groups(fingerprints, max_distance):
    group_ids = np.array(list(fingerprints))
    bits = np.array(list(fingerprints.values())).view(np.uint64)
    adjacency = np.bitwise_count(bits[:, None] ^ bits) <= max_distance
    while (
        (
            next_group_ids := np.where(adjacency, group_ids, group_ids[:, None]).min(
                axis=1
            )
        )
        != group_ids
    ).any():
        group_ids = next_group_ids
    return sorted(zip(fingerprints, fingerprints.values(), group_ids.tolist()))


def test_groups_match_brute_force_on_edge_cases(crowded):
    fingerprints = {
        doc_id: _compute_simhash(text)
        for doc_id, text in texts_of(generate_edge_case_rows(long_words=70_000)).items()
    }
    assert collect_sorted_tuples(
        find_near_duplicate_groups(
            create_corpus_df(crowded, generate_edge_case_rows(long_words=70_000))
        )
    ) == _compute_expected_groups(fingerprints, 2)


@pytest.mark.parametrize(("max_distance", "cell_limit"), [(2, 3), (3, 256), (0, 256)])
def test_grouping_handles_transitive_matches_and_dense_cells(
    spark, max_distance, cell_limit
):
    rng = random.Random(max_distance)
    bits = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(6))]
    while len(bits) < 300:
        flip_positions = rng.sample(range(rng.choice([6, 64])), rng.randint(0, 4))
        bits.append(rng.choice(bits) ^ sum(1 << 63 - bit for bit in flip_positions))
    fingerprints = dict(
        zip(rng.sample(range(1000), len(bits)), map(_to_signed_int64, bits))
    )
    fingerprints_df = create_df_from_tuples(
        spark, fingerprints.items(), "doc_id long, fingerprint long"
    )
    assert collect_sorted_tuples(
        group_fingerprints(fingerprints_df, max_distance, cell_limit)
    ) == _compute_expected_groups(fingerprints, max_distance)


def test_dense_cell_probes_as_one_row_and_still_matches_neighbours(crowded):
    rng = random.Random(2)
    # Set one bit per 4-bit segment so that all fingerprints fall into the same cell of the first grid.
    dense_fingerprints = sorted(
        {
            sum(1 << 4 * segment + rng.randrange(4) for segment in range(16))
            for _ in range(1000)
        }
    )
    neighbours = {
        bits ^ 1 << rng.randrange(32) ^ 1 << rng.randrange(32, 64)
        for bits in rng.sample(dense_fingerprints, 20)
    }
    fingerprints = dict(
        enumerate(map(_to_signed_int64, [*neighbours, *dense_fingerprints]))
    )
    fingerprints_df = create_df_from_tuples(
        crowded, fingerprints.items(), "doc_id long, fingerprint long"
    )
    probes_df, dense_members_df = generate_grid_probes(
        fingerprints_df, segments=16, radius=1, cell_limit=32
    )
    assert dense_members_df.count() == len(dense_fingerprints)
    assert max(
        count for _, count in collect_sorted_tuples(probes_df.groupBy("cell").count())
    ) <= 1 + len(neighbours)
    assert collect_sorted_tuples(
        group_fingerprints(fingerprints_df, 2, cell_limit=32)
    ) == _compute_expected_groups(fingerprints, 2)


def test_drop_near_duplicates_keeps_lowest_doc_id_per_group(spark):
    rng = random.Random(1)
    text = generate_text(rng, 3000)
    other_text = generate_text(rng, 3000)
    docs_df = create_corpus_df(spark, [(5, text), (3, f"{text} end"), (4, other_text)])
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "fingerprint") == [
        (3, "fingerprint"),
        (4, "fingerprint"),
    ]
