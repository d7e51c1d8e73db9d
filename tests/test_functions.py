from datetime import datetime

from pyspark.sql import functions as F

from newsloom.functions.text import tokens
from newsloom.functions.times import seconds_between, utc_date
from newsloom.functions.urls import canonical_url
from newsloom.operators.cleaning import clean
from newsloom.operators.dates import with_published_at
from tests.support.frames import collect_dicts, collect_sorted_rows, table

CLEAN_TEXT_CASES = {
    " a b ": ("a b", 2),
    "a  b": ("a  b", 3),
    "a\nb": ("a\nb", 1),
    "\ta\xa0 ": ("\ta\xa0", 1),
    "": ("", 1),
    "   ": ("", 1),
    None: ("No Content", 2),
    " فاز الفريق في الرباط ": ("فاز الفريق في الرباط", 4),
}

TOKENIZE_CASES = {
    "إِلَى الـــقدس، ٢٠٢٥!": ["الى", "القدس", "٢٠٢٥"],
    "ÉCOLE_d'été😀x": ["école", "d", "été", "x"],
    "ـ": [],
    None: None,
}

VALID_DATE_CASES = {
    "5/2/2025": ("dmy", "2025-02-05T00:00Z"),
    "٠٥/١٢/٢٠٢٥": ("dmy", "2025-12-05T00:00Z"),
    "2024-02-29": ("ymd", "2024-02-29T00:00Z"),
    "1582-10-10": ("ymd", "1582-10-10T00:00Z"),
    "2025-02-05T01:15:00+03:30": ("iso", "2025-02-04T21:45Z"),
    "2025-02-05T10:15:59-00:30": ("iso", "2025-02-05T10:45:59Z"),
    "Sun, 05 Feb 2025 10:15:00 GMT": ("rfc", "2025-02-05T10:15Z"),
    "Wed, 31 Dec 2025 22:15:00 -0500": ("rfc", "2026-01-01T03:15Z"),
    "0000000001": ("epoch", "1970-01-01T00:00:01Z"),
    "": ("empty", None),
}
INVALID_DATES = [
    "29/2/2025",
    "5/13/2025",
    "0/2/2025",
    "5/2/25",
    " 5/2/2025",
    "2025-02-05\n",
    "2025-2-5",
    "2025-02-05T10:15:00",
    "2025-02-05T24:00:00Z",
    "2025-02-05T10:15:60Z",
    "2025-02-05T10:15:00+03:60",
    "Wed, 05 FEB 2025 10:15:00 GMT",
    "Wed, 31 Feb 2025 10:15:00 GMT",
    "17385408000",
    "منذ 3 ساعات",
]

URL_CASES = {
    "HTTPS://News.Example/A/%d8%a7//?utm_source=x&&id=%2f#Top?b": "https://news.example/A/%D8%A7?id=%2F",
    "http://a.example/?utm_a=1&": "http://a.example",
    "http://A%2F.example?z=/&UTM_a=1&a=?": "http://a%2f.example?z=/&UTM_a=1&a=?",
    "http://a.example/%%abc%a/%zz": "http://a.example/%%ABc%a/%zz",
}


def apply_column_function(spark, function, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [
        row["result"]
        for row in collect_dicts(df.select(function(F.col("text")).alias("result")))
    ]


def test_cleaning_trims_and_splits_on_spaces_only(spark):
    cleaned = clean(
        table(
            spark,
            "raw_articles",
            [{"content": content} for content in CLEAN_TEXT_CASES],
        )
    )
    assert [
        row[1:]
        for row in collect_sorted_rows(cleaned, "article_id", "content", "word_count")
    ] == list(CLEAN_TEXT_CASES.values())
    assert collect_sorted_rows(clean(cleaned)) == collect_sorted_rows(cleaned)


def test_cleaning_drops_only_null_urls_and_fills_selected_columns(spark):
    rows = [
        {"url": None},
        {"url": " ", "title": None, "date": None, "image": None, "source": None},
    ]
    cleaned = clean(table(spark, "raw_articles", rows))
    assert collect_sorted_rows(cleaned, "url", "title", "date", "image", "source") == [
        ("", "Untitled", None, None, "Unknown")
    ]


def test_tokens_normalize_case_and_arabic_spelling(spark):
    assert apply_column_function(spark, tokens, TOKENIZE_CASES) == list(
        TOKENIZE_CASES.values()
    )


def test_date_parsing(spark, unhelpful):
    cases = VALID_DATE_CASES | dict.fromkeys(INVALID_DATES, ("unparsed", None))
    parsed = with_published_at(
        table(spark, "warehouse_articles", [{"date": date} for date in cases])
    )
    expected = [
        (date, fmt, timestamp and datetime.fromisoformat(timestamp))
        for date, (fmt, timestamp) in cases.items()
    ]
    assert collect_sorted_rows(parsed, "date", "date_form", "published_at") == sorted(
        expected
    )


def test_canonical_urls(spark):
    assert apply_column_function(spark, canonical_url, URL_CASES) == list(
        URL_CASES.values()
    )


def test_time_arithmetic_rounds_down_before_epoch(spark, unhelpful):
    before_epoch = F.timestamp_micros(F.lit(-1))
    epoch = F.timestamp_micros(F.lit(0))
    actual = spark.range(1).select(
        utc_date(before_epoch).cast("string"), seconds_between(epoch, before_epoch)
    )
    assert collect_sorted_rows(actual) == [("1969-12-31", -1)]
