"""Fan out one streaming query to multiple sinks, computing each micro-batch only once."""

import math
import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from kerbline.plans.scratch import short_lived_scratch
from kerbline.session import scoped_settings

# Coalesce small micro-batches to avoid writing one small file per partition.
_MIN_ROWS_PER_TASK = 25_000

# Spark disables adaptive query execution for stateful streams. The handlers' joins and writes run
# as batch queries and need it to split skewed partitions.
_AQE_CONF = {"spark.sql.adaptive.enabled": "true"}


@dataclass(frozen=True)
class MicroBatch:
    """The cached, non-empty output of one trigger.

    ``commit_id`` is stable across replays and unique across outputs, jobs and checkpoints, so
    sinks can use it as an idempotency key for exactly-once writes.
    """

    rows: DataFrame
    number: int
    commit_id: str


BatchHandler = Callable[[MicroBatch], None]


@dataclass(frozen=True)
class StreamOutput:
    """A stream and its batch handler. Only rows matching ``wanted(row, batch_id)`` are cached."""

    stream: DataFrame
    handle: BatchHandler
    wanted: Callable[[Column, int], Column] = lambda row, batch_id: row.isNotNull()


def build_batch_writer(
    main_output: StreamOutput, side_outputs: Sequence[StreamOutput]
) -> DataStreamWriter:
    """Build a writer that routes each micro-batch's rows to their handlers, main output last."""
    # The main output must come first in the plan: when branches share a shuffle, only the first
    # sees the watermark.
    outputs = {
        f"output_{index}": output
        for index, output in enumerate([main_output, *side_outputs])
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if query_id is None:
            raise RuntimeError(
                "streaming jobs need PySpark's pinned thread mode, its default"
            )
        predicates = (
            output.wanted(F.col(name), batch_id) for name, output in outputs.items()
        )
        cached_df = batch_df.filter(reduce(operator.or_, predicates)).persist()
        try:
            row_counts = cached_df.agg(
                *(F.count(name).alias(name) for name in outputs)
            ).first()
            with scoped_settings(spark, _AQE_CONF), short_lived_scratch():
                for name, output in reversed(outputs.items()):
                    if row_count := row_counts[name]:
                        output_df = cached_df.filter(F.col(name).isNotNull()).select(
                            f"{name}.*"
                        )
                        coalesced_df = output_df.coalesce(
                            math.ceil(row_count / _MIN_ROWS_PER_TASK)
                        )
                        output.handle(
                            MicroBatch(
                                coalesced_df, batch_id, f"{query_id}-{batch_id}-{name}"
                            )
                        )
        finally:
            cached_df.unpersist()

    struct_dfs = (
        output.stream.select(F.struct("*").alias(name))
        for name, output in outputs.items()
    )
    union_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), struct_dfs
    )
    return union_df.writeStream.foreachBatch(process_batch)
