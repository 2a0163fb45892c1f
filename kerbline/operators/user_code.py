"""Run user-defined Python code on executors, transferring rows as Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema

_OUTPUT_BATCH_ROWS = 10_000


class BundleProcessor:
    """Base class for processing bundles (Arrow batches) with optional lifecycle hooks.

    Each task gets its own copy. Failed tasks are retried, so side effects must be idempotent.
    """

    def setup(self) -> None:
        """Called once per task, before the first row."""

    def start_bundle(self) -> None:
        """Called before each bundle."""

    def process(self, bundle: pa.RecordBatch) -> Iterable[pa.RecordBatch]:
        """Transform a bundle into zero or more output batches."""
        raise NotImplementedError

    def finish_bundle(self) -> None:
        """Called after each successfully processed bundle."""

    def teardown(self) -> None:
        """Called when the task ends, even if processing failed."""


def apply_with_lifecycle(
    df: DataFrame, processor: BundleProcessor, schema: str
) -> DataFrame:
    """Apply a processor and its lifecycle hooks, treating each Arrow batch as one bundle."""

    def process_partition(
        bundles: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        processor.setup()
        try:
            for bundle in bundles:
                processor.start_bundle()
                yield from processor.process(bundle)
                processor.finish_bundle()
        finally:
            processor.teardown()

    return df.mapInArrow(process_partition, schema)


def apply_batch_function(
    df: DataFrame, func: Callable[..., Iterable[pa.RecordBatch]], schema: str, **kwargs
) -> DataFrame:
    """Flat-map ``func(batch, **kwargs)`` over Arrow batches, emitting any number of rows."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from func(batch, **kwargs)

    return df.mapInArrow(process_partition, schema)


def apply_row_function(
    df: DataFrame, func: Callable[..., Iterable[Mapping]], schema: str, **kwargs
) -> DataFrame:
    """Flat-map ``func(row, **kwargs)`` over rows, emitting one row per yielded dictionary.

    This is the most convenient but slowest option; prefer ``apply_batch_function`` on large tables.
    """
    output_schema = to_arrow_schema(DataType.fromDDL(schema))

    def process_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        results = (
            result for row in batch.to_pylist() for result in func(row, **kwargs)
        )
        for chunk in batched(results, _OUTPUT_BATCH_ROWS):
            yield pa.RecordBatch.from_pylist(list(chunk), output_schema)

    return apply_batch_function(df, process_batch, schema)
