"""Definitions of the four feeds, mapping each topic to its target table and message decoder."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from ringlake.messages.calls import decode_calls
from ringlake.messages.changes import SOURCE_TABLES, SourceTable, decode_row_images
from ringlake.schemas import INPUT_TABLES, REJECTED_MESSAGE


@dataclass(frozen=True)
class Feed:
    """A topic with its target table and decoder.

    `decode` returns one row per message with the table's columns, a `skipped` flag and a rejection `reason`.
    """

    topic: str
    table: str
    decode: Callable[[DataFrame], DataFrame]

    @property
    def quarantine(self) -> str:
        return f"{self.topic}_quarantine"

    def stored_rows(self, decoded: DataFrame) -> DataFrame:
        """Filter out rejected and skipped messages and select the target table's columns."""
        return decoded.filter("reason IS NULL AND NOT skipped").select(
            *INPUT_TABLES[self.table].names
        )

    def accepted(self, messages: DataFrame) -> DataFrame:
        """Decode raw batch or streaming messages into valid table rows, for jobs that read the topic directly."""
        return self.stored_rows(self.decode(messages))


def change_feed(source: SourceTable) -> Feed:
    return Feed(source.topic, source.log, partial(decode_row_images, source=source))


def rejected_messages(decoded: DataFrame) -> DataFrame:
    """Return the messages to quarantine, with their offset, arrival time, rejection reason and raw payload."""
    return decoded.filter("reason IS NOT NULL").select(*REJECTED_MESSAGE.names)


FEEDS = {
    feed.topic: feed
    for feed in (
        Feed("call_topic", "hot_calls", decode_calls),
        *map(change_feed, SOURCE_TABLES),
    )
}
