"""Builders for synthetic model replies and call-log rows."""

import hashlib
import json
from collections.abc import Sequence
from typing import Any

from newsloom.operators.prompts import TOOL_NAME


def make_tool_call(parameters: Any, name: str = TOOL_NAME) -> dict:
    parameters_json = (
        parameters
        if isinstance(parameters, str)
        else json.dumps(parameters, ensure_ascii=False)
    )
    return {"tool_name": name, "tool_parameters": parameters_json}


def make_tool_calls_reply(*tool_calls: Any) -> str:
    return json.dumps({"tool_calls": tool_calls})


def reply(
    topic: str = "sport", geolocations: Sequence = (), entities: Sequence = ()
) -> str:
    return make_tool_calls_reply(
        make_tool_call(
            {"topic": topic, "geolocations": geolocations, "entities": entities}
        )
    )


def make_model_call_row(prompt: str, response: str | None, **columns: Any) -> dict:
    return {
        "prompt_sha256": hashlib.sha256(prompt.encode()).hexdigest(),
        "response": response,
    } | columns
