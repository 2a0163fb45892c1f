"""Streaming jobs that write messages from a topic to a table or another topic."""

from pyspark.sql import SparkSession

from kerbline.sinks.tables import Table, TableLayout
from kerbline.sinks.topics import publish
from kerbline.sources.messages import ENVELOPE_SCHEMA, MessageFormat
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings


def run_stream_to_table(
    spark: SparkSession,
    topic: str,
    table_name: str,
    schema: str,
    settings: StreamSettings,
    allow_nulls: bool = False,
) -> StreamJob:
    """Append one row per message to an existing table that matches the DDL string ``schema``.

    A message must be a JSON object with every column in its declared type; extra fields are
    ignored. Dates and timestamps are ISO 8601 strings, and decimals are rounded to their scale.
    With ``allow_nulls`` a column may also be missing or null, but a type mismatch still rejects
    the whole message. The job never creates the table and preserves its existing rows.
    """
    table = Table(spark, table_name, TableLayout(schema))

    def append_batch(batch: MicroBatch) -> None:
        table.append(batch.rows.select(table.schema.names), batch.commit_id)

    job = StreamJob(spark, "stream-to-table", settings)
    return job.ingest(topic, MessageFormat.from_ddl(schema, allow_nulls), append_batch)


def run_relay(
    spark: SparkSession,
    topic: str,
    output_topic: str,
    settings: StreamSettings,
    envelope: str = ENVELOPE_SCHEMA,
) -> StreamJob:
    """Forward every delivery from one topic to another, for example to replay repaired messages."""
    job = StreamJob(spark, "relay", settings)
    messages = job.source(topic, envelope)
    return job.run(
        messages, lambda batch: publish(batch.rows, output_topic, batch.commit_id)
    )
