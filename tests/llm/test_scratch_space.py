"""Test scratch disk usage and cleanup during deduplication. The random texts are synthetic."""

import random
from pathlib import Path
from unittest import mock

import pytest

from ringlake.llm import suffix_dedup
from ringlake.llm.corpus import total_bytes
from ringlake.llm.exchange import BUCKET_RECORDS, FAN_OUT, Exchange
from ringlake.llm.tasks import run_in_parts, store
from ringlake.workspace import CHECKPOINT_DIR
from tests.llm.samples import (
    create_corpus_df,
    apply_random_edits,
    generate_text,
    texts_of,
)
from tests.llm.test_repeats import _brute_force_dedup, _collect_results
from tests.support.frames import values


def _list_scratch_files(spark):
    return {
        path.name
        for path in Path(spark.conf.get(CHECKPOINT_DIR)).rglob("part-*.parquet")
    }


def test_large_corpus_is_ranked_per_partition_and_leaves_only_result_files(spark):
    session = spark.newSession()
    session.conf.set(BUCKET_RECORDS, "2000")
    session.conf.set(FAN_OUT, "12")
    rng = random.Random(3)
    texts, footer = [generate_text(rng, 200) for _ in range(150)], generate_text(
        rng, 12
    )
    texts += [apply_random_edits(rng, text, 3) for text in texts[:25]]
    texts += [
        f"{generate_text(rng, 5)} {footer} {generate_text(rng, 5)}" for _ in range(90)
    ]
    rows = list(enumerate(texts))
    original_route = Exchange.route
    original_repeated_prefixes = suffix_dedup.repeated_prefixes
    hop_counts = []
    input_sizes = []

    def route_spy(exchange, batches):
        if {"content", "left"} & set(exchange.dtype.names):
            hop_counts.append(len(exchange.buckets.strides()))
        return original_route(exchange, batches)

    def repeated_prefixes_spy(passages_df, *args, **kwargs):
        input_sizes.append(total_bytes(passages_df))
        return original_repeated_prefixes(passages_df, *args, **kwargs)

    files_before = _list_scratch_files(session)
    with (
        mock.patch.object(Exchange, "route", route_spy),
        mock.patch.object(suffix_dedup, "repeated_prefixes", repeated_prefixes_spy),
    ):
        result_df = suffix_dedup.remove_repeated_bytes(create_corpus_df(session, rows))

    assert _collect_results(result_df, list) == list(
        _brute_force_dedup(texts_of(rows), 50)
    )
    # Each shuffle hop keeps a copy of the stretch records or rank pairs on disk.
    assert set(hop_counts) == {1}
    assert max(input_sizes) < sum(input_sizes) / 2
    assert _list_scratch_files(session) - files_before == {
        Path(path).name for path in result_df.inputFiles()
    }


def test_partition_files_are_deleted_after_processing(spark):
    files_before = _list_scratch_files(spark)
    partition_files = []

    def process_partition(partition_df):
        partition_files.append({Path(path).name for path in partition_df.inputFiles()})
        assert [files <= _list_scratch_files(spark) for files in partition_files] == [
            False
        ] * (len(partition_files) - 1) + [True]
        return store(partition_df)

    result_df = run_in_parts(
        spark.range(10).selectExpr("id", "id % 2 * 2 AS part"), 3, process_partition
    )
    assert values(result_df, "id") == list(range(10))
    assert len(partition_files) == 2
    assert _list_scratch_files(spark) - files_before == {
        Path(path).name for path in result_df.inputFiles()
    }


def test_partition_files_are_deleted_on_job_failure(spark):
    files_before = _list_scratch_files(spark)
    with pytest.raises(OSError, match="full"):
        run_in_parts(
            spark.range(3).selectExpr("id", "id AS part"),
            3,
            mock.Mock(side_effect=OSError("full")),
        )
    assert _list_scratch_files(spark) == files_before
