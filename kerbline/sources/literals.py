"""Create small DataFrames from in-memory values."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_schema


def create_literal_df(spark: SparkSession, records: Iterable, schema: str) -> DataFrame:
    """Create a DataFrame with the given schema from dicts, tuples or, for one column, scalars.

    The rows are embedded in the query plan, so Spark knows their exact size and does not start a
    Python worker.
    """
    struct_type = DataType.fromDDL(schema)

    def to_mapping(record) -> Mapping:
        if isinstance(record, Mapping):
            if unknown_fields := set(record) - set(struct_type.names):
                raise ValueError(
                    f"fields {sorted(unknown_fields)} are not in the schema '{schema}'"
                )
            return record
        values = record if isinstance(record, tuple) else (record,)
        return dict(zip(struct_type.names, values, strict=True))

    arrow_table = pa.Table.from_pylist(
        [to_mapping(record) for record in records], to_arrow_schema(struct_type)
    )
    return spark.createDataFrame(arrow_table, struct_type)
