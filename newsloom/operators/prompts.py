"""Build the language model request for an article's topic, places and entities."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.settings import DEFAULTS, Settings

# Name of the tool call that holds the labels in model replies, including those already logged.
TOOL_NAME = "get_arabic_nlp_analysis"


def model_input(
    content: Column | str = "content", settings: Settings = DEFAULTS
) -> Column:
    """Return the labeller's input: the article content truncated to ``prompt_chars`` code points."""
    return F.substring(content, 1, settings.prompt_chars)


def prompt_sha256(
    content: Column | str = "content", settings: Settings = DEFAULTS
) -> Column:
    """Return the SHA-256 hash of the model input, used as the key for logged calls and replies."""
    return F.sha2(model_input(content, settings), 256)


def system_message(topics: Sequence[str]) -> str:
    """Build the system prompt, which is the same for every article."""
    parameters = json.dumps(
        {"topic": "...", "geolocations": ["..."], "entities": ["..."]}
    )
    reply_template = json.dumps(
        {"tool_calls": [{"tool_name": TOOL_NAME, "tool_parameters": parameters}]}
    )
    return "\n".join(
        [
            f"The user sends an Arabic news article. Label it with one call of the tool {TOOL_NAME}.",
            "The tool has three outputs, and all of them are required:",
            "topic: the one label from the list below that fits the article best, copied exactly.",
            "geolocations: the names of the places in the article, in Arabic, or an empty list.",
            "entities: the people, organisations and other named things in it, in Arabic, or an empty list.",
            "Topic labels:",
            *(f"- {topic}" for topic in topics),
            "Reply with JSON of this shape and nothing else. The parameters are JSON inside a string.",
            reply_template,
        ]
    )


def request_json(
    user_text: Column, topics: Sequence[str], settings: Settings = DEFAULTS
) -> Column:
    """Build the JSON chat request for one input text."""

    def build_message(role: str, content: Column) -> Column:
        return F.struct(F.lit(role).alias("role"), content.alias("content"))

    return F.to_json(
        F.struct(
            F.lit(settings.temperature).alias("temperature"),
            F.lit(settings.max_output_tokens).alias("max_tokens"),
            F.array(
                build_message("system", F.lit(system_message(topics))),
                build_message("user", user_text),
            ).alias("messages"),
        )
    )


def with_request(
    articles: DataFrame, topics: Sequence[str], settings: Settings = DEFAULTS
) -> DataFrame:
    """Add ``user_text``, ``truncated`` and ``request_json`` to cleaned articles. The title is not sent."""
    return articles.withColumn(
        "user_text", model_input("content", settings)
    ).withColumns(
        {
            "truncated": F.octet_length("user_text") < F.octet_length("content"),
            "request_json": request_json(F.col("user_text"), topics, settings),
        }
    )
