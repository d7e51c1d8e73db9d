"""Small test corpora. All text is synthetic, including the toxic and junk samples."""

import random
import re
import string
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "na", "pu", "ri", "so", "ta", "ve", "wo"],
    "bb": ["sch", "ung", "ei", "pf", "ö", "ber", "tz", "ach", "ie", "ü"],
    "cc": ["ال", "من", "بر", "سي", "كو", "ته", "ر", "ما", "ني", "ق"],
}
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "Two words",
    "two  WORDS\n",
    "no\u00a0break\u2003and İstanbul ÉÉ éé 😀😀 \x00 \x00\x00",
    "12 34 ... !!!",
    "a b c a b c a b c",
    "same line\nsame line\n\n \nsame line\r\nother",
    "z" * 30_000,
    " ".join(f"w{number * number % 1009}" for number in range(20_000)),
]


def generate_prose(
    rng: random.Random, num_words: int = 120, language: str = "aa"
) -> str:
    """Generate sentences of one- to three-syllable words, so that short words repeat often and long ones rarely."""
    sampled_words = [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0]
        for word in sampled_words
    ).strip()


def generate_junk_text(rng: random.Random) -> str:
    words = generate_prose(rng).split()
    return rng.choice(
        [
            " ".join(f"{word}$$$" for word in words),
            " | ".join(words),
            "!! ".join(words).upper(),
        ]
    )


def documents(spark: SparkSession, rows: Iterable[dict | str | None]) -> DataFrame:
    """Build a documents DataFrame from dicts or plain texts. ``doc_id`` defaults to the zero-based row index."""
    records = [
        {"doc_id": index} | (row if isinstance(row, dict) else {"text": row})
        for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(records, DOCUMENTS)).coalesce(2)


def labels(
    spark: SparkSession, column: str, values: Iterable[tuple[int | None, int | None]]
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), column: pa.int32()})
    rows = [{"doc_id": doc_id, column: value} for doc_id, value in values]
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).coalesce(2)


def edge_case_rows() -> list[dict]:
    """Return rows for the edge-case texts, followed by a duplicate row, a duplicate ID and a null ID."""
    rows = [
        {"doc_id": index, "text": text} for index, text in enumerate(EDGE_CASE_TEXTS)
    ]
    return [
        *rows,
        rows[4],
        {"doc_id": 4, "text": "another text"},
        {"doc_id": None, "text": "Two words"},
    ]


def with_conflicting_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Add columns whose names collide with output or intermediate columns, or require quoting."""
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in (*names, "input", "words", "row", "a.b c")
        ),
    )


def assert_rows_preserved(
    result_df: DataFrame, input_df: DataFrame, added_columns: Sequence[str]
) -> list[dict]:
    """Assert that all input rows and their passthrough columns are unchanged, and return the result rows."""
    passthrough_columns = [
        name for name in input_df.columns if name.lower() not in added_columns
    ]
    assert result_df.columns == [*passthrough_columns, *added_columns]
    rows = result_df.toArrow()
    actual, expected = (
        sorted(map(repr, table.select(passthrough_columns).to_pylist()))
        for table in (rows, input_df.toArrow())
    )
    assert actual == expected
    return rows.to_pylist()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
