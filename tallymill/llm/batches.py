"""Helpers for applying vectorised functions to a text column in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Limit slice size because vectorised code uses tens of bytes per input byte. A longer text is still passed whole.
SLICE_BYTES = 2**20


def iter_text_slices(
    texts: pa.Array, slice_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Return consecutive row slices with about ``slice_bytes`` bytes of text each. Texts are never split."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // slice_bytes, prepend=-1)
    ).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    func: Callable[..., pa.Array | list],
    return_type: str,
    text: str,
    *extra_cols: Column | str
) -> Column:
    """Apply ``func`` to slices of the given columns as an Arrow UDF, returning a column of ``return_type``.

    Null texts are passed to ``func`` as empty strings.
    """
    data_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(data_type)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.field(0)):
                yield pa.array(func(*batch[row_slice].flatten()), arrow_type)
            pa.default_memory_pool().release_unused()

    return arrow_udf(process_batches, data_type)(
        struct(coalesce(text, lit("")), *extra_cols)
    )


def flat_map_text_batches(
    df: DataFrame,
    func: Callable[..., Iterable[dict]],
    return_type: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over slices of ``df``. It takes one array per column and yields dictionaries of columns.

    The first column must be the text. Null texts are passed to ``func`` as empty strings.
    """
    schema = DataType.fromDDL(return_type)
    arrow_schema = to_arrow_schema(schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch.column(0), slice_bytes):
                texts, *extra_cols = batch[row_slice].columns
                for columns in func(texts.fill_null(""), *extra_cols):
                    yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_batches, schema)


def to_struct_array(**columns: np.ndarray | pa.Array | list) -> pa.StructArray:
    """Combine equal-length columns into a struct array."""
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
