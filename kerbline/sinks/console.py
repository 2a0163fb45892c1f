"""Console sink for monitoring results."""

from pyspark.sql import DataFrame

DEFAULT_CONSOLE_ROWS = 20


def print_rows(
    df: DataFrame, title: str, max_rows: int | None = DEFAULT_CONSOLE_ROWS
) -> DataFrame:
    """Print the first rows of a batch result or micro-batch and return the DataFrame unchanged.

    If ``max_rows`` is None, all rows are printed, fetched one partition at a time.
    """
    print(title)
    if max_rows is not None:
        df.show(max_rows, truncate=False)
        return df
    print(*df.columns, sep="\t")
    for row in df.select(
        *(df[name].cast("string") for name in df.columns)
    ).toLocalIterator():
        print(*("NULL" if value is None else value for value in row), sep="\t")
    return df
