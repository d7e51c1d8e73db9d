"""Column expressions shared by the corpus operators. All of them run in the JVM."""

import string
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# In Java regular expressions, whitespace is U+0009 to U+000D and U+0020.
WORD_PATTERN = r"\S+"


def sanitized_text() -> Column:
    """Return the ``text`` column, replacing nulls with empty strings and invalid UTF-8 sequences with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col("text").cast("string"), F.lit("")))


def split_words(text: Column) -> Column:
    """Split text into matches of :data:`WORD_PATTERN`. Splitting on a space is much faster than regex extraction."""
    return F.array_remove(F.split(F.regexp_replace(text, r"[\t-\r]", " "), " "), "")


def count_words(text: Column) -> Column:
    return F.size(split_words(text)).cast("long")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def in_fold(fold: int, num_folds: int) -> Column:
    """Test whether the CRC-32 of the ``doc_id`` string modulo ``num_folds`` is ``fold``. Null ids are in no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if a lambda in ``body`` reads it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def map_sliding_windows(
    items: Column, width: int, func: Callable[[list[Column], Column], Column]
) -> Column:
    """Apply ``func(window, position)`` to each window of ``width`` items. Shorter arrays give an empty result."""
    first_items = F.slice(items, 1, F.greatest(F.size(items) - (width - 1), F.lit(0)))
    return F.transform(
        first_items,
        lambda x, i: func([x, *(items[i + offset] for offset in range(1, width))], i),
    )


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: Sequence[str]
) -> DataFrame:
    """Add a struct's fields as columns, replacing any existing columns with the same names.

    Spark does not push filters through a generator, so filtering on a field does not recompute the struct.
    """
    return df.drop(*field_names).select(
        "*", F.inline(F.array(struct_col)).alias(*field_names)
    )


def pack(df: DataFrame, **working_cols: Column) -> DataFrame:
    """Nest each row in an ``input`` struct to avoid column name collisions, and add ``working_cols``."""
    return df.select(
        F.struct("*").alias("input"),
        *(column.alias(name) for name, column in working_cols.items()),
    )


def unpack(packed_df: DataFrame, *result_cols: str) -> DataFrame:
    """Restore the input columns and append ``result_cols``, replacing any input columns with the same names."""
    names = packed_df.schema["input"].dataType.names
    flat_df = packed_df.select("input.*", *result_cols).toDF(
        *(f"input_{i}" for i in range(len(names))), *result_cols
    )
    input_cols = [
        F.col(f"input_{i}").alias(name)
        for i, name in enumerate(names)
        if name.lower() not in result_cols
    ]
    return flat_df.select(*input_cols, *result_cols)
