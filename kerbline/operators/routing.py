"""Split a DataFrame into several disjoint outputs.

Each output is a filter over the input, so cache an expensive input before reading more than one.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class PartitionResult:
    """One DataFrame per category, in category order, plus the rows that match no category."""

    outputs: list[DataFrame]
    rejects: DataFrame


def split_by_tag(
    df: DataFrame, tag: Column, allowed_tags: Sequence[str]
) -> dict[str, DataFrame]:
    """Return one DataFrame per tag. Unknown tags fail the job to avoid silently dropping rows."""
    validated_tag = _assert_allowed_value(tag, allowed_tags)
    return {name: df.filter(validated_tag == name) for name in allowed_tags}


def partition_by_category(
    df: DataFrame, category_col: str, categories: Sequence, strict: bool = False
) -> PartitionResult:
    """Route each row to the output at the index of its value in ``categories``.

    Rows with null or unknown values go to ``rejects``, or fail the job in strict mode.
    """
    if None in categories or len(set(categories)) != len(categories):
        raise ValueError("categories must be distinct and not null")
    value = (
        _assert_allowed_value(F.col(category_col), categories)
        if strict
        else F.col(category_col)
    )
    return PartitionResult(
        outputs=[df.filter(value == category) for category in categories],
        rejects=df.filter(value.isNull() | ~value.isin(*categories)),
    )


def _assert_allowed_value(value: Column, allowed_values: Sequence) -> Column:
    error_message = F.format_string("no output for the value %s", value.cast("string"))
    return F.when(value.isin(*allowed_values), value).otherwise(
        F.raise_error(error_message)
    )
