"""Batch inference on the executors with a user-supplied model."""

from collections.abc import Callable, Iterator, Sequence
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

Model = Callable[[list], Sequence]
"""Takes a batch of inputs and returns one result for each, in order."""

ModelLoader = Callable[[], Model]
"""Runs on an executor to load weights or open a connection. It must be picklable."""

DEFAULT_BATCH_SIZE = 256


def run_inference(
    df: DataFrame,
    load_model: ModelLoader,
    input_col: str,
    output_col: str,
    output_type: DataType,
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Add the model's prediction to each row. Null inputs skip the model and produce null.

    Each task lazily loads the model once and calls its ``close`` method, if it has one, on
    completion. Only the input column is transferred out of the JVM.
    """
    if batch_size < 1:
        raise ValueError("the batch size must be at least 1")
    arrow_type = to_arrow_type(output_type)

    def predict(arrow_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        model = None
        try:
            for arrow_batch in arrow_batches:
                inputs = arrow_batch.to_pylist()
                outputs = [None] * len(inputs)
                non_null_indices = (
                    index for index, value in enumerate(inputs) if value is not None
                )
                for indices in batched(non_null_indices, batch_size):
                    model = load_model() if model is None else model
                    results = list(model([inputs[index] for index in indices]))
                    if len(results) != len(indices):
                        raise ValueError(
                            f"the model returned {len(results)} results for {len(indices)} inputs"
                        )
                    for index, result in zip(indices, results):
                        outputs[index] = result
                yield pa.array(outputs, arrow_type)
        finally:
            if hasattr(model, "close"):
                model.close()

    # Mark the UDF nondeterministic, since Spark may otherwise evaluate it more than once per row.
    predict_udf = F.arrow_udf(predict, output_type).asNondeterministic()
    return df.withColumn(output_col, predict_udf(input_col))
