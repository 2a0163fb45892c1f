"""Unicode normalisation of names, for which Spark has no built-in function."""

import unicodedata
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa

from kerbline.operators.user_code import BundleProcessor

_NAME_CACHE_SIZE = 100_000


class NfcNormalizer(BundleProcessor):
    """Normalises a string column to Unicode NFC, using a per-task LRU cache."""

    def __init__(self, column: str):
        self._column = column

    def setup(self) -> None:
        self._compose = lru_cache(_NAME_CACHE_SIZE)(
            partial(unicodedata.normalize, "NFC")
        )

    def process(self, bundle: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        names = [
            name and self._compose(name) for name in bundle[self._column].to_pylist()
        ]
        column_index = bundle.schema.get_field_index(self._column)
        yield bundle.set_column(
            column_index, self._column, pa.array(names, pa.string())
        )

    def teardown(self) -> None:
        self._compose.cache_clear()
