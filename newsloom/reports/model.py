"""Reports on language model cost, label consistency, and whether dictionary labelling can replace the model."""

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.times import MINUTE, period_start, utc_date
from newsloom.operators.dictionary import count_name_mentions, with_dictionary_topic
from newsloom.operators.joins import skew_join
from newsloom.operators.names import entity_mentions
from newsloom.operators.polls import THROTTLED_STATUS
from newsloom.operators.replies import OK, parse_replies
from newsloom.operators.taxonomy import with_topic_or_other
from newsloom.session import checkpoint
from newsloom.settings import DEFAULTS, Settings


def daily_usage(calls: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize calls, failures, token usage and peak calls per minute by day and model.

    ``repeat_calls`` counts redundant calls whose prompt had already been answered, on any day and by any model.
    """
    deduped = checkpoint(
        calls.withColumn("answered", F.col("response").isNotNull())
        .drop("response")
        .distinct()
    )
    first_answers = (
        deduped.filter("answered")
        .groupBy("prompt_sha256")
        .agg(F.min("call_id").alias("first_answer"))
    )
    measures = {
        "calls": F.count("*"),
        "unanswered": F.count_if(~F.col("answered")),
        "throttled": F.count_if(F.col("http_status") == THROTTLED_STATUS),
        "at_limit": F.count_if(
            F.col("completion_tokens") >= settings.max_output_tokens
        ),
        "repeat_calls": F.count_if(F.col("call_id") > F.col("first_answer")),
        "prompt_tokens": F.sum(F.zeroifnull("prompt_tokens")),
        "completion_tokens": F.sum(F.zeroifnull("completion_tokens")),
    }
    return (
        skew_join(deduped, first_answers, ["prompt_sha256"], "left")
        .groupBy(period_start("called_at", MINUTE).alias("minute"), "model_name")
        .agg(*(expr.alias(name) for name, expr in measures.items()))
        .groupBy(utc_date("minute").alias("day"), "model_name")
        .agg(
            *(F.sum(name).alias(name) for name in measures),
            F.max("calls").alias("peak_per_minute"),
        )
    )


def label_consistency(calls: DataFrame) -> DataFrame:
    """Return the most frequent topic and the majority-vote entities for each prompt with multiple valid responses.

    Ties between topics are broken by the most recent call.
    """
    valid_calls = parse_replies(calls).filter(F.col("outcome") == OK)
    responses = checkpoint(
        valid_calls.select("call_id", "prompt_sha256", "topic", "entities").distinct()
    )
    prompt_stats = checkpoint(
        responses.groupBy("prompt_sha256", "topic")
        .agg(F.count("*").alias("votes"), F.max("call_id").alias("last_call"))
        .groupBy("prompt_sha256")
        .agg(
            F.sum("votes").alias("answers"),
            F.count("*").alias("topics"),
            F.max_by("topic", F.struct("votes", "last_call")).alias("majority_topic"),
            (F.max("votes") / F.sum("votes")).alias("agreement"),
        )
        .filter(F.col("answers") > 1)
    )
    mentions = entity_mentions(responses, "prompt_sha256")
    stable_entities = (
        skew_join(
            mentions, prompt_stats.select("prompt_sha256", "answers"), ["prompt_sha256"]
        )
        .groupBy("prompt_sha256", "answers", "entity")
        .agg(F.count("*").alias("votes"))
        .filter(2 * F.col("votes") > F.col("answers"))
        .groupBy("prompt_sha256")
        .agg(F.sort_array(F.collect_list("entity")).alias("stable_entities"))
    )
    return prompt_stats.join(stable_entities, "prompt_sha256", "left").withColumn(
        "stable_entities", F.coalesce("stable_entities", F.array())
    )


def topic_agreement(
    articles: DataFrame,
    topic_labels: DataFrame,
    vocabulary: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cross-tabulate stored model topics against dictionary topics, with each cell's row and column share."""
    stored = with_topic_or_other(articles, topic_labels).selectExpr(
        "article_id", "content", "topic AS model_topic"
    )
    shares = {
        f"share_of_{side}": F.col("articles")
        / F.sum("articles").over(Window.partitionBy(f"{side}_topic"))
        for side in ("model", "dictionary")
    }
    return (
        with_dictionary_topic(stored, vocabulary, settings)
        .groupBy("model_topic", F.col("topic").alias("dictionary_topic"))
        .agg(F.count("*").alias("articles"))
        .withColumns(shares)
    )


def truncation_losses(
    articles: DataFrame, gazetteer: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report the characters and names lost to truncation for each cleaned article that exceeds the prompt limit.

    The ``names`` column counts gazetteer names in the full text, and ``missed_names`` lists those that do not
    occur in the truncated text sent to the model.
    """
    cut_chars = F.length("content") - settings.prompt_chars
    oversized = checkpoint(
        articles.select("article_id", "source", "content").filter(cut_chars > 0)
    )
    sent_names = count_name_mentions(oversized, gazetteer, settings).selectExpr(
        "article_id", "kind", "name", "true AS is_sent"
    )
    missed_names = F.array_distinct(
        F.sort_array(F.collect_list(F.when(F.isnull("is_sent"), F.col("name"))))
    )
    name_stats = (
        count_name_mentions(
            oversized, gazetteer, replace(settings, prompt_chars=2**31 - 1)
        )
        .join(sent_names, ["article_id", "kind", "name"], "left")
        .groupBy("article_id")
        .agg(
            F.size(F.collect_set("name")).alias("names"),
            missed_names.alias("missed_names"),
        )
    )
    return oversized.join(name_stats, "article_id", "left").select(
        "article_id",
        "source",
        cut_chars.alias("cut_chars"),
        F.zeroifnull("names").alias("names"),
        F.coalesce("missed_names", F.array()).alias("missed_names"),
    )
