"""Parse feed responses into articles, with no shuffle or Python UDFs.

A response is a JSON array of items, or an object with such an array under ``results``. Feeds use different keys for
the same field, and the first key that is *present* is used even if its value is null or an empty string.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.functions import strict_json
from newsloom.functions.evaluation import once

# The item keys that each article field is read from, in order of preference.
FIELD_KEYS = {
    "title": ("title", "headline"),
    "date": ("date", "pubDate"),
    "image": ("image", "imageUrl"),
    "content": ("content",),
    "url": ("url",),
}
ENVELOPE_KEY = "results"

ITEM_KEY = ("poll_id", "item_pos")

# Sentinel item_pos for a row that describes the whole response.
WHOLE_RESPONSE_POS = -1
NULL_FIELD = "null_field"


def unwrap_items(responses: DataFrame, item_limit: int | None = None) -> DataFrame:
    """Explode responses into one row per item, or a single row if malformed. An empty feed produces no rows.

    Adds ``item_pos``, the ``item`` as a JSON node, its ``entries`` (null unless it is an object) and a malformed
    response's ``reason``, which is ``not_json`` or ``bad_shape``. Only malformed responses keep their ``payload``.
    """
    envelope_items = strict_json.elements(strict_json.member("_envelope", ENVELOPE_KEY))
    reason = f"""
        CASE WHEN _items IS NOT NULL OR array_size(_envelope) = 0 THEN NULL
             WHEN {strict_json.is_valid("payload")} THEN 'bad_shape'
             ELSE 'not_json' END"""
    selected_items = (
        "_items" if item_limit is None else F.slice("_items", 1, item_limit)
    )
    return (
        responses.withColumn("_envelope", once(strict_json.parse_object("payload")))
        .withColumn(
            "_items",
            once(f"coalesce({strict_json.parse_array('payload')}, {envelope_items})"),
        )
        .withColumns(
            {
                "reason": F.expr(reason),
                "payload": F.expr("if(_items IS NULL, payload, NULL)"),
            }
        )
        .select("*", F.posexplode_outer(selected_items).alias("item_pos", "item"))
        .filter("item_pos IS NOT NULL OR reason IS NOT NULL")
        .fillna({"item_pos": WHOLE_RESPONSE_POS})
        .withColumn("entries", once(strict_json.entries("item")))
        .drop("_envelope", "_items")
    )


def validate_items(responses: DataFrame, item_limit: int | None = None) -> DataFrame:
    """Extract each item's article fields, and set a ``reason`` on each item or response that cannot be published.

    An item is rejected as ``not_object``, ``no_title`` or ``null_field`` without affecting the other items.
    Missing fields other than the title default to empty strings, and non-string values are serialized as JSON. The
    ``source`` always comes from the response, not the item. Only rejected rows keep their ``original`` text.
    """
    field_entries = {
        field: F.expr(strict_json.get_entry("entries", *keys))
        for field, keys in FIELD_KEYS.items()
    }
    has_null_field = " OR ".join(
        f"({field} IS NOT NULL AND {field}.value IS NULL)" for field in FIELD_KEYS
    )
    reason = f"""
        CASE WHEN reason IS NOT NULL THEN reason
             WHEN entries IS NULL THEN 'not_object'
             WHEN title IS NULL THEN 'no_title'
             WHEN {has_null_field} THEN '{NULL_FIELD}' END"""
    values = {
        field: F.expr(f"if({field} IS NULL, '', {strict_json.text(f'{field}.value')})")
        for field in FIELD_KEYS
    }
    original = f"""
        CASE WHEN item_pos = {WHOLE_RESPONSE_POS} THEN payload
             WHEN reason IS NOT NULL THEN {strict_json.to_json("item")} END"""
    return (
        unwrap_items(responses, item_limit)
        .withColumns(field_entries)
        .withColumn("reason", once(reason))
        .withColumns(values | {"original": F.expr(original)})
        .drop("payload", "item", "entries")
    )


def normalize_items(responses: DataFrame, item_limit: int | None = None) -> DataFrame:
    """Map every item that has a title key to the article schema. Null values are preserved."""
    has_title = F.col("reason").isNull() | (F.col("reason") == NULL_FIELD)
    return (
        validate_items(responses, item_limit)
        .filter(has_title)
        .drop("reason", "original")
    )


def validate_responses_strictly(
    responses: DataFrame, validated_items: DataFrame, item_limit: int
) -> DataFrame:
    """Accept or reject each response as a whole, failing it on a single invalid item.

    ``validated_items`` is the output of :func:`validate_items` with no limit: a malformed item fails the response at
    any position, whereas a null field only fails it in the items that would be published.
    """
    position = F.col("item_pos")
    reason = F.col("reason")
    is_fatal = (reason != NULL_FIELD) | (reason.isNotNull() & (position < item_limit))
    per_poll = validated_items.groupBy("poll_id").agg(
        F.min(F.when(is_fatal, F.struct(position, reason))).alias("failure"),
        F.count_if(position < item_limit).alias("items"),
    )
    is_accepted = F.col("failure").isNull()
    return (
        responses.select("poll_id", "source")
        .join(per_poll, "poll_id", "left")
        .select(
            "poll_id",
            "source",
            is_accepted.alias("accepted"),
            F.coalesce(F.when(is_accepted, F.col("items")), F.lit(0))
            .cast("int")
            .alias("articles"),
            F.col("failure.item_pos").alias("failed_pos"),
            "failure.reason",
        )
    )
