"""Alerts for vehicles that are ticketed repeatedly."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbline.functions.clock import DAY, HOUR, STREAM_TIME_COLUMN, to_micros
from kerbline.operators.sequences import throttle, compute_rolling_counts
from kerbline.radar.verdicts import VERDICT_FORMAT, VERDICT_KEY
from kerbline.sinks.tables import Table, TableLayout
from kerbline.streaming.carryover import VersionedState
from kerbline.streaming.job import StreamJob
from kerbline.streaming.outputs import MicroBatch
from kerbline.streaming.settings import StreamSettings

TICKET_ALERTS_TABLE = TableLayout(
    "vehicle_id string, alert_time timestamp, tickets bigint"
)


@dataclass(frozen=True)
class AlertRule:
    """Alert on ``tickets`` or more tickets in a ``within`` window, with a ``pause`` cooldown."""

    tickets: int = 3
    within: timedelta = HOUR
    pause: timedelta = DAY


def run_repeat_ticket_alerts(
    spark: SparkSession,
    topic: str,
    table_name: str,
    settings: StreamSettings,
    rule: AlertRule = AlertRule(),
) -> StreamJob:
    """Append alerts to an existing ``TICKET_ALERTS_TABLE``.

    Tickets are buffered in streaming state until the watermark passes them, so micro-batches
    emit them deduplicated and in event-time order. Only the tickets and alerts that can still
    affect a later alert are carried over to the next batch.
    """
    table = Table(spark, table_name, TICKET_ALERTS_TABLE)
    job = StreamJob(spark, "repeat-ticket-alerts", settings)
    recent_tickets = VersionedState(
        job, "recent-tickets", "vehicle_id string, event_time timestamp"
    )
    recent_alerts = VersionedState(job, "recent-alerts", TICKET_ALERTS_TABLE.schema)

    def process_batch(batch: MicroBatch) -> None:
        ticket_time = F.unix_micros("event_time")
        alert_time = F.unix_micros("alert_time")
        min_time, max_time = batch.rows.agg(
            F.min(ticket_time), F.max(ticket_time)
        ).first()
        tickets = batch.rows.unionByName(recent_tickets.before(batch))
        candidates = _filter_over_threshold(tickets, rule).filter(
            alert_time >= min_time
        )
        candidates = candidates.unionByName(recent_alerts.before(batch))
        alerts = throttle(candidates, ["vehicle_id"], "alert_time", rule.pause)
        table.append(alerts.filter(alert_time >= min_time), batch.commit_id)
        recent_tickets.save(
            batch, tickets.filter(ticket_time > max_time - to_micros(rule.within))
        )
        recent_alerts.save(
            batch, alerts.filter(alert_time > max_time - to_micros(rule.pause))
        )

    ticketed = job.records(topic, VERDICT_FORMAT).filter("is_Ticketed")
    deduplicated = ticketed.groupBy(*VERDICT_KEY, STREAM_TIME_COLUMN).count()
    return job.run(deduplicated.select("vehicle_id", "event_time"), process_batch)


def _filter_over_threshold(tickets: DataFrame, rule: AlertRule) -> DataFrame:
    counts = compute_rolling_counts(tickets, ["vehicle_id"], "event_time", rule.within)
    renamed = counts.withColumnsRenamed({"at": "alert_time", "recent": "tickets"})
    return renamed.filter(F.col("tickets") >= rule.tickets)
