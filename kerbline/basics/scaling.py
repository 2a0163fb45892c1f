"""Two-stage value scaling: a column expression followed by a user-defined batch function."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from kerbline.operators.rows import map_columns
from kerbline.operators.user_code import apply_batch_function

SCALED_SCHEMA = "event_id bigint, scaled double"


def multiply_column(value: Column, factor: float) -> Column:
    return value * factor


def multiply_batch(batch: pa.RecordBatch, factor: float) -> Iterator[pa.RecordBatch]:
    scaled = pc.multiply(batch["value"], factor)
    yield pa.record_batch([batch["event_id"], scaled], ["event_id", "scaled"])


def multiply_present(row: dict, factor: float) -> Iterator[dict]:
    """Multiply one row's value by ``factor``, yielding nothing if the value is null."""
    if row["value"] is not None:
        yield {"event_id": row["event_id"], "scaled": row["value"] * factor}


def apply_scale_factors(
    events: DataFrame,
    first_factor: float = 2,
    second_factor: float = 4,
    second_stage: Callable[..., Iterable[pa.RecordBatch]] = multiply_batch,
) -> DataFrame:
    """Multiply ``value`` by ``first_factor``, then run ``second_stage`` with ``second_factor``."""
    values = events.select("event_id", "value")
    mapped = map_columns(values, ["value"], multiply_column, factor=first_factor)
    return apply_batch_function(
        mapped, second_stage, SCALED_SCHEMA, factor=second_factor
    )
