import json

import pyarrow as pa
import pytest
from hypothesis import settings
from hypothesis import strategies as st
from newsloom.functions.avro_schema import RecordSchema, SchemaError
from newsloom.operators.messages import encode
from newsloom.operators.validation import validate
from newsloom.records import RAW_FIELDS
from tests.support.frames import collect_sorted_rows, table
from tests.support.plain_avro import STRINGS, record_schema

ALL_TYPES_SCHEMA = record_schema(
    "text small large flag names maybe sparse",
    {
        "small": "int",
        "large": "long",
        "flag": "boolean",
        "names": STRINGS,
        "maybe": ["null", "string"],
        "sparse": [{"type": "array", "items": ["int", "null"]}, "null"],
    },
)
INTS = st.integers(-(2**31), 2**31 - 1)
RECORDS = st.fixed_dictionaries(
    {
        "text": st.text(),
        "small": INTS,
        "large": st.integers(-(2**63), 2**63 - 1),
        "flag": st.booleans(),
        "names": st.lists(st.text()),
        "maybe": st.none() | st.text(),
        "sparse": st.none() | st.lists(st.none() | INTS),
    }
)


def parse(spec):
    return RecordSchema.parse(json.dumps(spec))


@pytest.mark.parametrize(
    ("topic", "expected"),
    [
        ("news_raw", "00 00000102 0274 00 00 06612062 0275 0273"),
        ("news_processed", "00 00000103 0274 00 00 06612062 0275 0273 04 01"),
        (
            "news_analyzed",
            "00 00000187 0274 00 00 06612062 0275 0273 04 01 0278 02026700 00",
        ),
    ],
)
def test_encoded_messages_match_wire_format(spark, registry, topic, expected):
    article = dict(zip(RAW_FIELDS, ("t", "", "", "a b", "u", "s"), strict=True))
    articles_df = table(
        spark,
        "warehouse_articles",
        [article | {"word_count": 2, "topic": "x", "geolocations": ["g"]}],
    )
    assert collect_sorted_rows(articles_df.select(encode(registry.latest(topic)))) == [
        (bytes.fromhex(expected),)
    ]


@pytest.mark.parametrize(
    "text",
    [
        "{",
        '"string"',
        '{"type": "string"}',
        json.dumps(record_schema("x", {"x": "double"})),
        json.dumps(record_schema("x`y")),
    ],
)
def test_parse_rejects_malformed_or_unsupported_schemas(text):
    with pytest.raises(SchemaError):
        RecordSchema.parse(text)


@pytest.mark.parametrize(
    "spec",
    [
        record_schema("title date content url source"),
        record_schema("title date image content url source lang"),
        record_schema("title date image content url source", {"date": "int"}),
    ],
)
def test_validate_raises_on_incompatible_schema(spark, spec):
    with pytest.raises(SchemaError):
        validate(table(spark, "raw_articles", [{}]), parse(spec), RAW_FIELDS)


def test_validate_fills_missing_field_with_schema_default(spark):
    schema = parse(record_schema("title date image content url source lang", lang="ar"))
    validated_df = validate(
        table(spark, "raw_articles", [{}, {"image": None}]), schema, RAW_FIELDS
    )
    assert collect_sorted_rows(validated_df, "article_id", "lang", "reason") == [
        (1, "ar", None),
        (2, "ar", "invalid_record"),
    ]
