"""Extract rating messages from the server log stream ``(seq, line)``."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from marquee import tables
from marquee.operators import parsing
from marquee.sources import streams
from marquee.sources.store import Store, Update
from marquee.streaming.runner import (
    DEFAULT_INTERVAL,
    first_deliveries,
    start,
    start_batches,
)

LOGGED_EVENTS = tables.RATING_EVENTS.owned_by("logged")


def forward_payloads(
    log: DataFrame,
    output_dir: str,
    checkpoint_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Append deduplicated rating messages ``(seq, payload)`` to a directory that another stream can read."""
    return start(
        streams.folder_sink(_deduplicate_payloads(log), output_dir),
        checkpoint_dir,
        interval,
    )


def forward_payloads_to_topic(
    log: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Write deduplicated rating messages to a Kafka topic."""
    return start(
        streams.topic_sink(_deduplicate_payloads(log), bootstrap_servers, topic),
        checkpoint_dir,
        interval,
    )


def _deduplicate_payloads(log: DataFrame) -> DataFrame:
    """Deduplicate payloads by ``seq``. Messages can be redelivered at any time, so no watermark expires the state."""
    return parsing.rating_payloads(log).dropDuplicates(["seq"])


def parse_with_quarantine(
    payloads: DataFrame, store: Store, update: Update, quarantine_table: tables.Table
) -> DataFrame:
    """Parse a batch of rating messages into typed events, appending malformed ones to ``quarantine_table``."""
    update.append(
        quarantine_table,
        first_deliveries(parsing.rejected_payloads(payloads), store, quarantine_table),
    )
    return parsing.parse_payloads(payloads)


def store_logged_events(
    log: DataFrame, store: Store, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append each logged rating message once: to ``LOGGED_EVENTS`` if valid, otherwise to ``REJECTED_PAYLOADS``."""

    def process_batch(batch: DataFrame, update: Update) -> None:
        events = parse_with_quarantine(batch, store, update, tables.REJECTED_PAYLOADS)
        update.append(LOGGED_EVENTS, first_deliveries(events, store, LOGGED_EVENTS))

    return start_batches(
        parsing.rating_payloads(log), store, "logged_events", process_batch, interval
    )
