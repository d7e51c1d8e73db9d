"""Helpers for processing text batches as flat numpy arrays inside Arrow UDFs.

A batch consists of the concatenated values of all rows and an ``offsets`` array of length ``num_rows + 1``. Row ``i``
is ``values[offsets[i]:offsets[i + 1]]``.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from newsloom.llm.columns import with_struct_fields
from newsloom.session import spool

# Values per slice, sized so that a task's working arrays fit in the CPU cache.
SLICE_VALUES = 1 << 18
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


class Spans(NamedTuple):
    """Index ranges into a batch's values. Row ``i`` contains the spans ``offsets[i]:offsets[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def with_computed_columns(
    df: DataFrame,
    source: Column,
    compute: Callable[[pa.Array], Sequence],
    schema: str,
    slice_size: int = SLICE_VALUES,
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to each slice of ``source``.

    Only ``source`` is serialised to Python, so Spark can still prune and filter the other columns.
    """
    struct_type = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(struct_type))

    def compute_struct(values: pa.Array) -> pa.Array:
        columns = [
            (
                column.cast(field.type)
                if isinstance(column, pa.Array)
                else pa.array(column, field.type)
            )
            for column, field in zip(compute(values), arrow_fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=arrow_fields)

    @F.arrow_udf(struct_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            compute_struct(chunk)
            for batch in batches
            for chunk in iter_slices(batch, slice_size)
        )

    # Spark cannot pass an expression containing lambdas to a Python UDF, so project it to a temporary column first.
    name = f"source_{uuid.uuid4().hex}"
    return with_struct_fields(
        df.select("*", source.alias(name)), compute_udf(name), struct_type.names
    ).drop(name)


def spool_in_batches(df: DataFrame, batch_bytes: int) -> DataFrame:
    """Materialise ``df`` using Arrow batches of about ``batch_bytes`` bytes.

    Several copies of each batch are held off-heap, and the default limit is 64 MB per batch. The original session
    setting is restored afterwards.
    """
    conf = df.sparkSession.conf
    original_limit = conf.get(_BATCH_BYTES_CONF)
    conf.set(_BATCH_BYTES_CONF, batch_bytes)
    try:
        return spool(df)
    finally:
        conf.set(_BATCH_BYTES_CONF, original_limit)


def iter_slices(batch: pa.Array, size: int = SLICE_VALUES) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``size`` bytes or list items. Rows are never split, even if oversized."""
    lengths = (
        pc.list_value_length(batch)
        if pa.types.is_list(batch.type)
        else pc.binary_length(batch)
    )
    slice_ids = lengths_to_offsets(lengths.to_numpy() + 1)[:-1] // size
    for start, end in pairwise(
        [0, *(np.flatnonzero(np.diff(slice_ids)) + 1), len(batch)]
    ):
        yield batch.slice(start, end - start)


def flatten_bytes(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and row offsets of a string or binary array, which must not contain nulls."""
    batch = batch.cast(pa.large_binary())
    _, offset_buffer, data = batch.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[
        batch.offset : batch.offset + len(batch) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the items and row offsets of a list array, which must not contain nulls."""
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(
        pc.list_value_length(lists).to_numpy()
    )


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the Unicode code points and row offsets of a string array, which must not contain nulls."""
    utf32_bytes = str(flatten_bytes(texts)[0].data, "utf-8").encode("utf-32-le")
    return np.frombuffer(utf32_bytes, "<u4"), lengths_to_offsets(
        pc.utf8_length(texts).to_numpy()
    )


def as_lists(items: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), items)


def as_binaries(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each row's items into one binary value."""
    byte_offsets = (offsets * data.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def map_characters(
    codepoints: np.ndarray, func: Callable[[str], int], dtype: type
) -> np.ndarray:
    """Map ``func`` over all characters using a lookup table, calling it once per distinct character."""
    distinct = [*range(128), *np.unique(codepoints[codepoints > 127]).tolist()]
    lookup = np.zeros(max(distinct) + 1, dtype)
    lookup[distinct] = [func(chr(codepoint)) for codepoint in distinct]
    return lookup.take(codepoints)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def row_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def reduce_per_row(
    values: np.ndarray, offsets: np.ndarray, ufunc: np.ufunc = np.add
) -> np.ndarray:
    """Reduce each row's values along the last axis, returning zero for empty rows."""
    non_empty = offsets[:-1] < offsets[1:]
    reduced = ufunc.reduceat(values, offsets[:-1][non_empty], axis=-1)
    result = np.zeros((*values.shape[:-1], len(non_empty)), reduced.dtype)
    result[..., non_empty] = reduced
    return result


def runs(mask: np.ndarray, offsets: np.ndarray) -> Spans:
    """Return the maximal runs of true values in ``mask``, split at row boundaries."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[:-1] & mask[1:]
    continues_run[offsets] = False
    starts = np.flatnonzero(mask & ~continues_run[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
        np.searchsorted(starts, offsets),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_spans(values: np.ndarray, spans: Spans) -> np.ndarray:
    """Compute a 64-bit hash of each span's full contents, reading eight bytes at a time."""
    padded = np.concatenate([values.view(np.uint8), np.zeros(8, np.uint8)])
    windows = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
    starts = spans.starts * values.itemsize
    lengths = (spans.ends - spans.starts) * values.itemsize
    counts = (lengths + 7) >> 3
    block_offsets = ranges(0, counts) << 3
    remaining = np.repeat(lengths, counts) - block_offsets
    blocks = windows[np.repeat(starts, counts) + block_offsets] << (
        np.maximum(8 - remaining, 0) << 3
    ).view(np.uint64)
    return reduce_per_row(
        mix64(blocks + remaining.view(np.uint64) * GOLDEN_GAMMA),
        lengths_to_offsets(counts),
    )
