"""Snapshot-based change data capture (CDC): diff consecutive dumps of a source that only provides full exports."""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ringlake.concurrency import run_concurrently
from ringlake.functions.measures import differing_fields
from ringlake.functions.times import (
    EPOCH,
    MILLISECOND,
    TICK,
    time_literal,
    units_between,
)
from ringlake.messages.changes import SOURCE_TABLES, SourceTable, union_sources
from ringlake.schemas import BIGINT, DATE, MESSAGE, STRING, TIME, schema
from ringlake.sources.datasets import read_table
from ringlake.sources.layouts import Layout
from ringlake.sources.tables import BatchTable
from ringlake.workspace import create_scratch_dir

# Topic columns plus metadata columns, so messages can be filtered without parsing the payload.
FEED = Layout(
    schema(MESSAGE, row_id=BIGINT, ts_ms=TIME, op=STRING, changed_columns=STRING)
)

_WRITER = "capture"
# Offset layout, from high to low bits: dump index, hash bucket of the key, row number within the bucket.
_DUMP_SHIFT, _HASH_SHIFT = 44, 28


def get_dump_times(dumps: DataFrame) -> list[datetime]:
    """Return the distinct dump timestamps in ascending order. Collects one value per dump, regardless of its size."""
    return sorted(
        row.dumped_at for row in dumps.select("dumped_at").distinct().collect()
    )


def diff_dumps(
    dumps: DataFrame,
    source: SourceTable,
    dump_times: Sequence[datetime],
    baseline: datetime | None = None,
    prior_dump_count: int = 0,
) -> DataFrame:
    """Return change feed rows for the dumps at `dump_times`, starting from the dump at `baseline`.

    Without a baseline, rows in the first dump are snapshot reads (`r`). After that, a new key is a create
    (`c`), a missing key is a delete (`d`), and a key with any changed attribute is an update (`u`). A single
    full outer join on key and dump number compares all consecutive dumps.

    Offsets increase with each dump; `prior_dump_count` is the number of dumps before `dump_times`. Offsets are
    deterministic, so incremental capture produces the same values as capturing all dumps in one batch.
    """
    all_times = [baseline, *dump_times] if baseline else list(dump_times)
    times_array = F.array(*map(time_literal, all_times))
    row_images = dumps.filter(
        F.col("dumped_at").isin(*map(time_literal, all_times))
    ).select(
        F.col(source.key).alias("row_id"),
        F.array_position(times_array, F.col("dumped_at")).cast("int").alias("dump_no"),
        F.struct(*source.schema.names).alias("image"),
    )
    after_images = row_images.filter(
        F.col("dump_no") > len(all_times) - len(dump_times)
    ).withColumnRenamed("image", "after")
    before_images = row_images.filter(F.col("dump_no") < len(all_times)).selectExpr(
        "row_id", "dump_no + 1 AS dump_no", "image AS before"
    )
    op_expr = "CASE WHEN dump_no = 1 THEN 'r' WHEN before IS NULL THEN 'c' WHEN after IS NULL THEN 'd' ELSE 'u' END"
    changes = (
        after_images.join(before_images, ["row_id", "dump_no"], "full")
        .filter("NOT before <=> after")
        .withColumns(
            {
                "op": F.expr(op_expr),
                "ts_ms": F.element_at(times_array, F.col("dump_no")),
            }
        )
    )
    changed_columns = F.when(
        F.col("op") == "u",
        differing_fields(F.col("before"), F.col("after"), source.attributes),
    )
    bucketed_changes = changes.withColumn(
        "lane", F.pmod(F.xxhash64("row_id"), F.lit(2 ** (_DUMP_SHIFT - _HASH_SHIFT)))
    )
    dump_index = F.col("dump_no").cast(BIGINT) + (
        prior_dump_count + len(dump_times) - len(all_times) - 1
    )
    row_number = F.row_number().over(
        Window.partitionBy("dump_no", "lane").orderBy("row_id")
    )
    return bucketed_changes.select(
        (
            F.shiftleft(dump_index, _DUMP_SHIFT)
            + F.shiftleft("lane", _HASH_SHIFT)
            + row_number
        ).alias("msg_offset"),
        F.col("ts_ms").alias("received_at"),
        _build_envelope(source).alias("payload"),
        "row_id",
        "ts_ms",
        "op",
        changed_columns.alias("changed_columns"),
    )


def capture_changes(dumps: DataFrame, source: SourceTable, feed: BatchTable) -> None:
    """Append changes to `feed` from all dumps newer than the last captured dump."""
    dump_times = get_dump_times(dumps)
    step = feed.create().next_step(_WRITER)
    captured_count, high_watermark = json.loads(feed.memo(step.plus(-1)) or "[0, null]")
    baseline = high_watermark and datetime.fromisoformat(high_watermark)
    pending_times = [
        dump_time
        for dump_time in dump_times
        if baseline is None or dump_time > baseline
    ]
    if not pending_times:
        return
    if baseline and baseline not in dump_times:
        raise ValueError(
            f"The {source.name} dump of {baseline} is needed to find what has changed since."
        )
    checkpoint = json.dumps(
        [captured_count + len(pending_times), pending_times[-1].isoformat()]
    )
    feed.append(
        diff_dumps(dumps, source, pending_times, baseline, captured_count),
        step,
        memo=checkpoint,
    )


def capture_feeds(
    feeds_dir: str, spark: SparkSession, data_dir: str
) -> dict[SourceTable, BatchTable]:
    """Update each source table's feed in `feeds_dir` to its latest dump. A feed can be read as a `FileTopic`."""
    feeds = {
        source: BatchTable(spark, f"{feeds_dir}/{source.name}", FEED)
        for source in SOURCE_TABLES
    }
    run_concurrently(
        *(
            partial(
                capture_changes,
                read_table(spark, data_dir, source.dump),
                source,
                feeds[source],
            )
            for source in feeds
        )
    )
    return feeds


def capture_source_changes(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Update each source table's change feed to its latest dump and return all captured changes.

    The feeds contain JSON messages in the format consumers expect, so a source without log-based CDC can
    still be replicated. Updates also list their `changed_columns`. Subsequent runs with the same `target` process
    only newer dumps.
    """
    feeds = capture_feeds(target or create_scratch_dir(spark, "feeds"), spark, data_dir)
    return union_sources(lambda source: feeds[source].read().drop(*MESSAGE.names))


def _build_envelope(source: SourceTable) -> Column:
    """Build the JSON CDC envelope for consumers. `before` is set only for deletes, with only the key populated."""
    key_only_fields = (
        (
            F.col("row_id") if field.name == source.key else F.lit(None).cast(STRING)
        ).alias(field.name)
        for field in source.schema
    )
    envelope = F.struct(
        F.when(F.isnull("after"), F.struct(*key_only_fields)).alias("before"),
        F.when(F.isnotnull("after"), _encode_row_image(F.col("after"), source)).alias(
            "after"
        ),
        "op",
        units_between(time_literal(EPOCH), "ts_ms", MILLISECOND).alias("ts_ms"),
    )
    return F.to_json(envelope, {"ignoreNullFields": "false"})


def _encode_row_image(row_image: Column, source: SourceTable) -> Column:
    """Encode a row image's dates as epoch days and its timestamps as epoch microseconds."""
    encoders = {
        DATE: F.unix_date,
        TIME: lambda timestamp: units_between(time_literal(EPOCH), timestamp, TICK),
    }
    encoded_fields = (
        encoders.get(field.dataType, lambda x: x)(row_image[field.name])
        for field in source.schema
    )
    return F.struct(
        *(value.alias(name) for value, name in zip(encoded_fields, source.schema.names))
    )
