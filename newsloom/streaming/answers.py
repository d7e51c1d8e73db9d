"""Joins the article and model response streams to find articles left unanswered within one run interval."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsloom.functions.times import MICROS_PER_SECOND, floor_div
from newsloom.operators.joins import skew_join
from newsloom.operators.prompts import prompt_sha256
from newsloom.session import collect_bounded
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.store import Store
from newsloom.streaming.runner import run_stream

_MAX_RANGES = 32


class AnswerMatches:
    """Left-joins each article to the answered calls with the same prompt in the run interval after its ingestion.

    Either side may arrive first and arbitrarily late. A stream-stream outer join would need a watermark, so
    both sides are appended to a narrow history table, and each batch is joined to the relevant time ranges of it.
    """

    NAME = "answer_matches"

    def __init__(self, store: Store, settings: Settings = DEFAULTS) -> None:
        self._settings = settings
        self._patience = settings.run_seconds * MICROS_PER_SECOND
        self._progress = store.progress(self.NAME)
        self._history = store.table("prompt_events")
        self.table = store.folded_table(self.NAME, _deduplicate_matches)

    def run(self, articles: DataFrame, calls: DataFrame) -> None:
        text = F.trim("content")
        article_events = articles.filter(
            F.col("url").isNotNull() & (text != "")
        ).select(
            prompt_sha256(text, self._settings).alias("prompt_sha256"),
            F.unix_micros("ingest_ts").alias("micros"),
            "article_id",
        )
        call_events = calls.filter(F.col("response").isNotNull()).select(
            "prompt_sha256", F.unix_micros("called_at").alias("micros"), "call_id"
        )
        events = article_events.unionByName(call_events, allowMissingColumns=True)
        run_stream(events, self._handle, self._progress, self._settings)

    def _handle(self, batch: DataFrame, label: str) -> None:
        self._history.append(batch.distinct(), label)
        new_events = self._history.read_batch(label)
        candidates = self._history.read().filter(self._close_to(new_events))
        new_article_ids = new_events.select("article_id").dropna()
        matches = self._matches(new_events, candidates).unionByName(
            self._matches(candidates, new_events)
        )
        self.table.merge(
            matches.unionByName(new_article_ids, allowMissingColumns=True), label
        )

    def _close_to(self, events: DataFrame) -> str:
        """Build a predicate of time ranges around the events, so one late row does not force a scan of all later days."""
        earliest, latest = (
            bound or 0 for bound in events.agg(F.min("micros"), F.max("micros")).first()
        )
        bucket = floor_div(
            F.col("micros") - earliest, (latest - earliest) // _MAX_RANGES + 1
        ).alias("stretch")
        ranges = collect_bounded(
            events.groupBy(bucket).agg(F.min("micros"), F.max("micros")),
            _MAX_RANGES,
            "ranges",
        )
        max_wait = self._patience
        predicates = (
            f"micros >= {first - max_wait} AND micros <= {last + max_wait}"
            for _, first, last in ranges
        )
        return " OR ".join(predicates) or "false"

    def _matches(self, article_events: DataFrame, call_events: DataFrame) -> DataFrame:
        """Join articles to calls. The period is in the join key so a frequent prompt does not pair distant events."""
        period = floor_div(F.col("micros"), self._patience)
        articles = article_events.dropna(subset="article_id").select(
            "prompt_sha256",
            F.explode(F.array(period, period + 1)).alias("period"),
            "article_id",
            "micros",
        )
        calls = call_events.dropna(subset="call_id").select(
            "prompt_sha256",
            period.alias("period"),
            "call_id",
            F.col("micros").alias("call_micros"),
        )
        wait_micros = F.col("call_micros") - F.col("micros")
        return (
            skew_join(articles, calls, ["prompt_sha256", "period"])
            .filter(wait_micros.between(0, self._patience))
            .select(
                "article_id", "call_id", floor_div(wait_micros, 1000).alias("wait_ms")
            )
        )


def _deduplicate_matches(rows: DataFrame) -> DataFrame:
    """Deduplicate matches, keeping an article's null placeholder row only if it has no match."""
    matches_first = Window.partitionBy("article_id").orderBy(F.col("call_id").isNull())
    return (
        rows.distinct()
        .withColumn("rank", F.rank().over(matches_first))
        .filter(F.col("rank") == 1)
        .drop("rank")
    )
