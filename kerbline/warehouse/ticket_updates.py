"""Update plates in the ticket table from manual reviews and late-arriving text detections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbline.functions.clock import utc_week_start
from kerbline.functions.plates import PLATE_PATTERN, normalise_plate, extract_plate
from kerbline.operators.grouping import latest_per_key
from kerbline.operators.joins import join_null_safe
from kerbline.plans.scratch import materialise
from kerbline.plates.reviews import get_latest_reviews
from kerbline.sinks.tables import Table, TableLayout
from kerbline.warehouse.history import deduplicate_tickets

# read_plate preserves the recogniser's output, so every review is compared with the same baseline.
TICKETS_TABLE = TableLayout(
    "verdict_id bigint, radar_id string, vehicle_id string, event_time timestamp, "
    "image_url string, read_plate string, detection_id bigint, review_id bigint, "
    "reviewed_at timestamp, reviewed_plate string, review_status string, license_plate string, "
    "ticket_week date",
    partition_by="ticket_week",
)


def build_initial_tickets(history: DataFrame) -> DataFrame:
    """Build the initial rows of a ``TICKETS_TABLE``: deduplicated tickets, marked as unreviewed."""
    tickets = deduplicate_tickets(
        history,
        "radar_id",
        "vehicle_id",
        "event_time",
        "image_url",
        F.col("license_plate").alias("read_plate"),
    )
    null_columns = {
        "detection_id": F.lit(None).cast("bigint"),
        "review_id": F.lit(None).cast("bigint"),
        "reviewed_at": F.lit(None).cast("timestamp"),
        "reviewed_plate": F.lit(None).cast("string"),
    }
    return _with_review_outcome(
        tickets.withColumns(
            {**null_columns, "ticket_week": utc_week_start("event_time")}
        )
    )


def apply_reviews(reviews: DataFrame, table_name: str) -> None:
    """Update each ticket with the latest review of its photo, unless it already has a newer one.

    The update is idempotent and independent of how the reviews are ordered or batched across calls.
    """
    table = Table(reviews.sparkSession, table_name, TICKETS_TABLE)
    table.recover()
    review_cols = ["reviewed_at", "review_id", "reviewed_plate"]
    latest_reviews = get_latest_reviews(reviews).select(
        "image_url", F.struct(*review_cols).alias("review")
    )
    is_newer = F.col("review_id").isNull() | (F.col("review") > F.struct(*review_cols))
    updates = join_null_safe(table.read(), latest_reviews, ["image_url"]).filter(
        is_newer
    )
    _overwrite_changed_partitions(
        table,
        updates.withColumns({name: F.col("review")[name] for name in review_cols}),
    )


def fill_missing_plates(
    detections: DataFrame, table_name: str, pattern: str = PLATE_PATTERN
) -> None:
    """Fill in each missing plate from the latest text detection for the ticket's photo.

    Tickets that already have a plate (original, filled in or entered by a reviewer) are unchanged.
    """
    table = Table(detections.sparkSession, table_name, TICKETS_TABLE)
    table.recover()
    detected_plates = detections.filter(F.col("texts").isNotNull()).select(
        "image_url",
        "detected_at",
        F.col("detection_id").alias("answer_id"),
        extract_plate("texts", pattern).alias("answer"),
    )
    latest_detections = latest_per_key(
        detected_plates, ["image_url"], ["detected_at", "answer_id"]
    )
    matched = join_null_safe(
        table.read().filter(F.col("license_plate").isNull()),
        latest_detections,
        ["image_url"],
    )
    updates = matched.filter(~F.col("answer_id").eqNullSafe(F.col("detection_id")))
    updated_columns = {
        "detection_id": F.col("answer_id"),
        "read_plate": F.col("answer"),
    }
    _overwrite_changed_partitions(table, updates.withColumns(updated_columns))


def _with_review_outcome(tickets: DataFrame) -> DataFrame:
    """Derive ``review_status`` and the final ``license_plate`` that the ticket is issued to."""
    status = (
        F.when(F.col("review_id").isNull(), "unreviewed")
        .when(F.col("reviewed_plate").isNull(), "illegible")
        .when(F.col("reviewed_plate") == normalise_plate("read_plate"), "confirmed")
        .otherwise("corrected")
    )
    corrected_plate = F.when(
        F.col("review_status") == "corrected", F.col("reviewed_plate")
    )
    return tickets.withColumn("review_status", status).withColumn(
        "license_plate", corrected_plate.otherwise(F.col("read_plate"))
    )


def _overwrite_changed_partitions(table: Table, changed_tickets: DataFrame) -> None:
    """Rewrite the weekly partitions that contain a changed ticket. No-op if nothing changed."""

    def upsert_tickets(existing: DataFrame, updates: DataFrame) -> DataFrame:
        return existing.join(updates, "verdict_id", "left_anti").unionByName(updates)

    table.merge(
        materialise(_with_review_outcome(changed_tickets).select(table.schema.names)),
        upsert_tickets,
    )
