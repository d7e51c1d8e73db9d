"""Parse model replies into labels.

A reply is ``{"tool_calls": [{"tool_name": ..., "tool_parameters": ...}]}``, where the parameters are a nested
JSON-encoded string. Labels are returned as is, without sorting, deduplication or taxonomy validation.
"""

from pyspark.sql import DataFrame

from newsloom.functions.evaluation import once, with_sequential_columns
from newsloom.functions.strict_json import (
    all_strings,
    elements,
    entries,
    is_string,
    member,
    parse_object,
    text,
)
from newsloom.operators.prompts import TOOL_NAME

OK = "ok"
NO_RESPONSE = "no_response"
FAILURES = (NO_RESPONSE, "bad_response", "no_call", "bad_parameters", "bad_fields")


def parse_replies(replies: DataFrame) -> DataFrame:
    """Parse each ``response``, adding its ``outcome`` and, if that is ``ok``, the three label columns.

    Failure outcomes, in the order checked: ``no_response``; ``bad_response`` (not a list of tool calls with
    string names and parameters); ``no_call`` (no call to the analysis tool); ``bad_parameters`` (the first
    such call's parameters are not a JSON object); ``bad_fields`` (a label is missing or has the wrong type).
    """
    temp_columns = {
        "_reply": parse_object("response"),
        "_calls": f"transform({elements(member('_reply', 'tool_calls'))}, node -> {entries('node')})",
        "_tools": f"transform(_calls, one -> {member('one', 'tool_name')})",
        "_arguments": f"transform(_calls, one -> {member('one', 'tool_parameters')})",
        "_chosen": f"int(array_position(transform(_tools, tool -> {text('tool')}), '{TOOL_NAME}')) - 1",
        "_parameters": text("get(_arguments, _chosen)"),
        "_labels": parse_object("_parameters"),
        "_topic": member("_labels", "topic"),
        "_places": elements(member("_labels", "geolocations")),
        "_entities": elements(member("_labels", "entities")),
    }
    outcome = f"""
        CASE WHEN response IS NULL THEN '{NO_RESPONSE}'
             WHEN NOT ({all_strings("_tools")} AND {all_strings("_arguments")}) THEN 'bad_response'
             WHEN _chosen < 0 THEN 'no_call'
             WHEN _labels IS NULL THEN 'bad_parameters'
             WHEN {is_string("_topic")} AND {all_strings("_places")} AND {all_strings("_entities")} THEN '{OK}'
             ELSE 'bad_fields' END"""
    validated = with_sequential_columns(replies, **temp_columns).withColumn(
        "outcome", once(outcome)
    )
    return with_sequential_columns(
        validated,
        topic=f"if(outcome = '{OK}', {text('_topic')}, NULL)",
        geolocations=f"if(outcome = '{OK}', transform(_places, name -> {text('name')}), NULL)",
        entities=f"if(outcome = '{OK}', transform(_entities, name -> {text('name')}), NULL)",
    ).drop(*temp_columns)
