"""Labelling with a language model.

Model calls are slow, expensive and non-deterministic, so they must not be part of a lazy plan that Spark may
recompute. Each distinct prompt is sent once, the reply is persisted, and all downstream steps read the
stored copy.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.operators.joins import skew_join
from newsloom.operators.prompts import model_input, prompt_sha256, request_json
from newsloom.operators.ranking import first_per_group
from newsloom.operators.replies import OK, parse_replies
from newsloom.records import LABEL_FIELDS, STANDARD_TOPICS
from newsloom.session import spool, repartition_if_small
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.model_service import REPLY_COLUMNS, REPLY_SCHEMA, ModelClient
from newsloom.sources.store import Store
from newsloom.sources.tables import AppendTable

REPLIES_TABLE = "model_replies"
FIRST_PASS = "first"


@dataclass(frozen=True)
class ModelLabeller:
    """Fetches replies from ``client`` and caches them in the store.

    ``pass_name`` identifies the labelling pass making the requests. A prompt with a valid reply is never resent.
    A failed prompt is retried only by a pass with a different name, so rerunning an interrupted pass is
    idempotent: every article is routed to the same output as before.
    """

    client: ModelClient
    store: Store
    topics: Sequence[str] = STANDARD_TOPICS
    settings: Settings = DEFAULTS

    def with_replies(
        self, articles: DataFrame, pass_name: str = FIRST_PASS
    ) -> DataFrame:
        """Add ``call_id``, the unparsed ``response`` and ``error`` to cleaned articles."""
        return self._attach(
            articles, *self._replies(articles, pass_name, REPLY_COLUMNS)
        )

    def with_labels(
        self, articles: DataFrame, pass_name: str = FIRST_PASS
    ) -> DataFrame:
        """Add the ``outcome`` and labels of each article's reply, and the invalid reply or error as ``failure``."""
        failure = F.when(F.col("outcome") != OK, F.coalesce("response", "error")).alias(
            "failure"
        )
        columns = ("prompt_sha256", "outcome", *LABEL_FIELDS, failure)
        cached, fetched = self._replies(articles, pass_name, columns)
        return self._attach(
            articles,
            cached,
            spool(parse_replies(repartition_if_small(fetched)).select(*columns)),
        )

    def _attach(
        self, articles: DataFrame, cached: DataFrame, fetched: DataFrame
    ) -> DataFrame:
        replies = fetched.unionByName(cached, allowMissingColumns=True)
        keyed = articles.withColumn(
            "prompt_sha256", prompt_sha256("content", self.settings)
        )
        return skew_join(keyed, replies, ["prompt_sha256"], "left").drop(
            "prompt_sha256"
        )

    def _replies(
        self, articles: DataFrame, pass_name: str, columns: Sequence[Column | str]
    ) -> tuple[DataFrame, DataFrame]:
        """Return one stored reply per distinct prompt, split into cached and newly fetched replies.

        Selecting cached replies requires parsing, so they are returned as parsed ``columns``. New replies are unparsed.
        """
        table = self.store.table(REPLIES_TABLE)
        prompts = articles.select(
            prompt_sha256("content", self.settings).alias("prompt_sha256"),
            model_input("content", self.settings).alias("user_text"),
        ).dropDuplicates(["prompt_sha256"])
        existing_batches = table.batches()
        empty_replies = self.store.spark.createDataFrame([], REPLY_SCHEMA).limit(0)
        cached = empty_replies.select("prompt_sha256")
        if existing_batches:
            cached = spool(
                _settled(
                    table.lookup(spool(prompts.select("prompt_sha256"))),
                    pass_name,
                    columns,
                )
            )

        request = request_json(F.col("user_text"), self.topics, self.settings).alias(
            "request_json"
        )
        cache_misses = prompts.join(cached, "prompt_sha256", "left_anti").select(
            "prompt_sha256", request
        )
        for reply_batch in self.client.answer(cache_misses):
            table.append(reply_batch.withColumn("asked_in", F.lit(pass_name)))
        new_batches = table.batches()[len(existing_batches) :]
        return cached, (
            table.read(new_batches).drop("asked_in") if new_batches else empty_replies
        )


def get_unresolved_rejects(
    quarantine: AppendTable, delivered_keys: DataFrame
) -> DataFrame:
    """Return the latest quarantine entry for each row that has not been recovered by a retry.

    ``delivered_keys`` holds the keys of the job's main output. Writing a row there is what removes it from the
    quarantine, so it is never in both, even if a retry is interrupted.
    """
    keys = delivered_keys.columns
    latest_entries = first_per_group(
        quarantine.history(), keys, [F.desc("batch")]
    ).drop("batch")
    return latest_entries.join(delivered_keys, keys, "left_anti")


def _settled(
    stored_replies: DataFrame, pass_name: str, columns: Sequence[Column | str]
) -> DataFrame:
    """Return ``columns`` of each prompt's reply from this pass, falling back to a valid reply from another pass."""
    is_current_pass = F.col("asked_in") == pass_name
    reusable = (
        parse_replies(stored_replies)
        .filter(is_current_pass | (F.col("outcome") == OK))
        .select(*columns, "asked_in")
    )
    return first_per_group(reusable, ["prompt_sha256"], [is_current_pass.desc()]).drop(
        "asked_in"
    )
