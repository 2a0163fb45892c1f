"""Topic sink. A topic is a directory of Parquet message envelopes shared by concurrent writers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.sinks.files import append_files

_REQUIRED_MESSAGE_COLUMNS = {
    "message_id": "bigint",
    "event_time": "timestamp",
    "payload": "binary",
}


def publish(messages: DataFrame, topic: str, commit_id: str | None = None) -> None:
    """Append messages to a topic, once per ``commit_id``, and set their ``arrival_time``.

    Extra columns are written as message attributes. Each file appears atomically and exactly once,
    so a streaming consumer never sees duplicates from a retried batch.
    """
    if missing_columns := _REQUIRED_MESSAGE_COLUMNS.items() - set(messages.dtypes):
        raise ValueError(
            f"messages lack the envelope columns {sorted(missing_columns)}"
        )
    append_files(
        messages.withColumn("arrival_time", F.current_timestamp()), topic, commit_id
    )
