"""The command line: one subcommand per job. A failure ends the process with an error."""

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from newsloom.definitions import discover_queries
from newsloom.operators.inference import ModelLabeller
from newsloom.operators.taxonomy import topic_names
from newsloom.plans import (
    analyze,
    fetch,
    ingest,
    landed,
    load,
    maintenance,
    process,
    publish,
)
from newsloom.plans.consume import Consumer
from newsloom.plans.end_to_end import NewsFlow
from newsloom.plans.named_warehouse import NamedWarehouse
from newsloom.plans.scheduled import ScheduledRuns
from newsloom.session import build_session
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.daily import TARGET_FILE_BYTES, DailyTable
from newsloom.sources.feed_service import LiveFeeds, RecordedFeeds
from newsloom.sources.inputs import Inputs
from newsloom.sources.json_arrays import write_json_arrays
from newsloom.sources.kafka import forward_to_kafka, read_kafka
from newsloom.sources.model_service import (
    ChatEndpoint,
    LiveModel,
    ModelClient,
    RecordedModel,
)
from newsloom.sources.store import Store
from newsloom.sources.warehouse import DAY_COLUMN, WAREHOUSE_TABLE, register_warehouse
from newsloom.streaming.answers import AnswerMatches
from newsloom.streaming.articles import LatestVersions, NewUrls
from newsloom.streaming.counts import PlaceWindows, TopicWindows
from newsloom.streaming.late_messages import LateMessages
from newsloom.streaming.outages import FeedOutages
from newsloom.streaming.sessions import EntitySpells

FEED_KEY_ENV_VAR = "NEWSLOOM_FEED_KEY"
MODEL_KEY_ENV_VAR = "NEWSLOOM_MODEL_KEY"

# The streaming jobs that `watch` can run, and the input tables that each one follows.
STREAM_JOB_TOPICS = {
    NewUrls: ["raw_articles"],
    LatestVersions: ["raw_articles"],
    AnswerMatches: ["raw_articles", "model_responses"],
    TopicWindows: ["warehouse_articles"],
    PlaceWindows: ["warehouse_articles"],
    EntitySpells: ["warehouse_articles"],
    FeedOutages: ["fetch_attempts"],
    LateMessages: ["topic_messages"],
}


@dataclass(frozen=True)
class Commands:
    """Each public method is a subcommand, and its docstring is the help text."""

    args: argparse.Namespace
    inputs: Inputs
    store: Store
    settings: Settings

    def fetch(self) -> None:
        """Poll every listed feed once and save the responses."""
        if self.args.recorded:
            service = RecordedFeeds(self.inputs.read("feed_responses"))
        else:
            service = LiveFeeds(_get_secret(FEED_KEY_ENV_VAR), self.settings)
        fetch.fetch_feeds(self.inputs.read("feed_manifest"), service, self.store)

    def ingest(self) -> None:
        """Publish the items of saved responses to the raw topic."""
        ingest.ingest(
            self._responses(), self.inputs.registry(), self.store, self.settings
        )
        self._forward(self.settings.raw_topic)

    def ingest_whole(self) -> None:
        """Store the articles of those responses that have no bad item at all."""
        ingest.ingest_strictly(
            self._responses(), self.store, self.settings, self.args.strict
        )

    def process(self) -> None:
        """Clean the raw topic into the processed topic."""
        job = process.process_stream if self.args.stream else process.process
        messages = self._messages(self.settings.raw_topic, self.args.stream)
        job(messages, self.inputs.registry(), self.store, self.settings)
        self._forward(self.settings.processed_topic)

    def analyze(self) -> None:
        """Label the new messages of the processed topic into the analyzed topic."""
        topics = topic_names(self.inputs.read("topic_labels"))
        labeller = ModelLabeller(self._client(), self.store, topics, self.settings)
        analyze.analyze(
            self._messages(self.settings.processed_topic, streaming=True),
            self.inputs.registry(),
            labeller,
        )
        self._forward(self.settings.analyzed_topic)

    def load(self) -> None:
        """Append the new messages of the analyzed topic to the warehouse."""
        messages = self._messages(self.settings.analyzed_topic, streaming=True)
        load.load(messages, self.inputs.registry(), self.store, self.settings)

    def load_named(self) -> None:
        """Append the new messages of the analyzed topic to a catalog table that is partitioned by day."""
        warehouse = self._named(self.args.table_name)
        if self.args.history:
            warehouse.load_history(self._warehouse())
        warehouse.load_topic(
            self._messages(self.settings.analyzed_topic, streaming=False),
            self.inputs.registry(),
        )

    def merge_files(self) -> None:
        """Merge the small files of the store's warehouse, or of a named table, into a few per day."""
        own = DailyTable(self.store.table(WAREHOUSE_TABLE), DAY_COLUMN)
        table = self._named(self.args.named) if self.args.named else own
        print(f"{table.merge_files(self.args.target_bytes)} days merged")

    def run(self) -> None:
        """Take saved responses through all four stages into the warehouse."""
        if self.args.stream:
            self._flow().run_stream(self._stream("feed_responses"))
        else:
            self._flow().run(self._responses())

    def retry(self) -> None:
        """Ask the model again for the articles that `run` or `analyze` quarantined for lack of a valid reply."""
        flow = self._flow()
        if flow.quarantine.exists():
            flow.retry_quarantined()
        if self.store.quarantine(analyze.JOB).exists():
            analyze.retry_quarantined(flow.registry, flow.labeller)

    def backfill(self) -> None:
        """Do or redo a range of scheduled runs and update their ledger."""
        runs = ScheduledRuns(self._flow())
        runs.run(
            self._responses(),
            self.args.first,
            self.args.last,
            self.args.retry_failed_calls,
        )

    def check(self) -> None:
        """Split landed articles into cleaned ones and rejects."""
        landed.split_landed(
            self.inputs.read("raw_articles"), self.store, self.args.strict
        )

    def label_offline(self) -> None:
        """Label landed articles from the term tables and load them."""
        tables = map(
            self.inputs.read,
            ("raw_articles", "topic_labels", "topic_terms", "name_terms"),
        )
        landed.label_offline(*tables, self.store, self.settings)

    def publish(self) -> None:
        """Publish landed articles to the raw topic."""
        publish.publish_raw(
            self.inputs.read("raw_articles"),
            self.inputs.registry(),
            self.store,
            self.settings,
        )
        self._forward(self.settings.raw_topic)

    def republish(self) -> None:
        """Publish the warehouse's articles to the analyzed topic."""
        publish.replay_warehouse(
            self._warehouse(), self.inputs.registry(), self.store, self.settings
        )
        self._forward(self.settings.analyzed_topic)

    def forward(self) -> None:
        """Send a topic's unsent messages to Kafka. Jobs do this when they end; a continuous one needs it alongside."""
        if not self.args.kafka:
            raise SystemExit("name the brokers with --kafka")
        self._forward(self.args.topic)

    def migrate(self) -> None:
        """Rewrite all messages in their topic's latest schema."""
        publish.migrate_topics(
            self.inputs.read("topic_messages"), self.inputs.registry(), self.store
        )

    def consume(self) -> None:
        """Copy the processed messages that the consumer group has not read, and commit its position."""
        topic = self.settings.processed_topic
        consumer = Consumer(
            self.settings.consumer_group,
            topic,
            self.inputs.read("consumer_offsets"),
            self.store,
        )
        consumer.poll(self._messages(topic, streaming=False))

    def upsert(self) -> None:
        """Merge the analyzed topic into the table of each url's current version."""
        current = maintenance.CurrentArticles(self.store)
        current.start_from(self._warehouse())
        messages = self._messages(self.settings.analyzed_topic, streaming=False)
        current.merge_topic(messages, self.inputs.registry(), self.settings)

    def relabel(self) -> None:
        """Repair the topics that are not labels, in a copy of the warehouse."""
        terms = map(self.inputs.read, ("topic_labels", "topic_terms"))
        maintenance.backfill_topics(
            self._warehouse(), *terms, self.store, self.settings
        )

    def export(self) -> None:
        """Write the warehouse as JSON array files, in a folder per day."""
        write_json_arrays(self._warehouse(), self.args.folder)

    def watch(self) -> None:
        """Bring one of the live tables up to date with the input files that have arrived."""
        job = next(each for each in STREAM_JOB_TOPICS if each.NAME == self.args.table)
        static = [self.inputs.read("topic_labels")] if job is TopicWindows else []
        job(*static, self.store, self.settings).run(
            *map(self._stream, STREAM_JOB_TOPICS[job])
        )

    def query(self) -> None:
        """Run a named query with the default settings, save its result and show the first rows."""
        result = discover_queries()[self.args.name](
            self.inputs.spark, self.inputs.folder
        )
        self.store.save_result(self.args.name, result).show()

    def sql(self) -> None:
        """Run a statement on the store's warehouse_articles, or on a named table, and show the first rows."""
        if self.args.named:
            self._named(self.args.named).attach()
        else:
            register_warehouse(self.store.table(WAREHOUSE_TABLE))
        self.store.spark.sql(self.args.statement).show(truncate=False)

    def _responses(self) -> DataFrame:
        return self.inputs.read("feed_responses", spread=True)

    def _warehouse(self) -> DataFrame:
        return self.inputs.read("warehouse_articles")

    def _named(self, name: str) -> NamedWarehouse:
        return NamedWarehouse(name, self.store, self.settings)

    def _flow(self) -> NewsFlow:
        labels = self.inputs.read("topic_labels")
        return NewsFlow(
            self.inputs.registry(), labels, self._client(), self.store, self.settings
        )

    def _client(self) -> ModelClient:
        if self.args.recorded:
            return RecordedModel(self.inputs.read("model_responses"))
        if not (self.settings.model_url and self.settings.model_name):
            raise SystemExit(
                "set model_url and model_name in the settings file, or pass --recorded"
            )
        endpoint = ChatEndpoint(
            self.settings.model_url,
            self.settings.model_name,
            _get_secret(MODEL_KEY_ENV_VAR),
        )
        settings = self.settings
        return LiveModel(
            endpoint,
            settings.seconds_per_call,
            settings.model_lanes,
            settings.model_attempts,
        )

    def _messages(self, topic: str, streaming: bool) -> DataFrame:
        if self.args.kafka:
            return read_kafka(self.inputs.spark, self.args.kafka, topic, streaming)
        if self.args.from_table:
            return (
                self._stream("topic_messages")
                if streaming
                else self.inputs.read("topic_messages")
            )
        log = self.store.log(topic)
        return log.stream(self.settings.max_batch_bytes) if streaming else log.read()

    def _stream(self, name: str) -> DataFrame:
        return self.inputs.stream(name, self.settings.max_batch_bytes)

    def _forward(self, topic: str) -> None:
        if self.args.kafka:
            forward_to_kafka(
                self.store.log(topic),
                self.args.kafka,
                self.store.progress(f"forward_{topic}"),
            )


def build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--store", required=True, help="the folder for all output and saved progress"
    )
    common.add_argument(
        "--inputs",
        help="the folder of input tables (default: the store's tables folder)",
    )
    common.add_argument(
        "--settings", help="a TOML file that overrides the default settings"
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    options = {
        "--item-limit": {"type": int, "help": "how many items of each response count"},
        "--recorded": {
            "action": "store_true",
            "help": "answer from the input tables instead of the live service",
        },
        "--stream": {
            "action": "store_true",
            "help": "read only what has arrived since the last run",
        },
        "--strict": {
            "action": "store_true",
            "help": "end with an error if anything is rejected",
        },
        "--kafka": {
            "metavar": "SERVERS",
            "help": "exchange messages with these Kafka brokers",
        },
        "--from-table": {
            "action": "store_true",
            "help": "read topic_messages instead of the store's own log",
        },
        "--first": {
            "type": _instant,
            "help": "a time in the first run, in ISO format (default zone: UTC)",
        },
        "--last": {"type": _instant, "help": "a time in the last run"},
        "--retry-failed-calls": {
            "action": "store_true",
            "help": "ask the model again where it gave no valid reply",
        },
        "--history": {
            "action": "store_true",
            "help": "first load the warehouse_articles among the inputs",
        },
        "--named": {
            "metavar": "TABLE_NAME",
            "help": "a table that load-named has made in this store",
        },
        "--target-bytes": {
            "type": int,
            "default": TARGET_FILE_BYTES,
            "help": "the file size to aim at",
        },
        "table_name": {"help": "the name by which SQL finds the table"},
        "folder": {"help": "a folder that does not exist yet"},
        "statement": {"help": "a Spark SQL query"},
        "topic": {"help": "a topic of the store"},
        "table": {"choices": [job.NAME for job in STREAM_JOB_TOPICS]},
        "name": {
            "choices": list(discover_queries()),
            "metavar": "NAME",
            "help": "one of: %(choices)s",
        },
    }
    parser = argparse.ArgumentParser(
        prog="newsloom", description="Turns news feeds into labelled article tables."
    )
    parser.set_defaults(item_limit=None)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Callable[[Commands], None], *names: str) -> None:
        name = command.__name__.replace("_", "-")
        text = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=[common], help=text, description=text
        )
        subparser.set_defaults(command=command)
        for option in names:
            subparser.add_argument(option, **options[option])

    add(Commands.fetch, "--recorded")
    add(Commands.run, "--recorded", "--stream", "--item-limit")
    add(Commands.retry, "--recorded")
    add(
        Commands.backfill,
        "--recorded",
        "--first",
        "--last",
        "--retry-failed-calls",
        "--item-limit",
    )
    add(Commands.ingest, "--item-limit", "--kafka")
    add(Commands.process, "--stream", "--kafka", "--from-table")
    add(Commands.analyze, "--recorded", "--kafka", "--from-table")
    add(Commands.load, "--kafka", "--from-table")
    add(Commands.load_named, "table_name", "--history", "--kafka", "--from-table")
    add(Commands.merge_files, "--named", "--target-bytes")
    add(Commands.ingest_whole, "--item-limit", "--strict")
    add(Commands.check, "--strict")
    add(Commands.label_offline)
    add(Commands.publish, "--kafka")
    add(Commands.republish, "--kafka")
    add(Commands.forward, "topic", "--kafka")
    add(Commands.migrate)
    add(Commands.consume, "--kafka", "--from-table")
    add(Commands.upsert, "--kafka", "--from-table")
    add(Commands.relabel)
    add(Commands.export, "folder")
    add(Commands.watch, "table")
    add(Commands.query, "name")
    add(Commands.sql, "statement", "--named")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("newsloom").setLevel(logging.INFO)
    settings = Settings.from_toml(args.settings) if args.settings else DEFAULTS
    if args.item_limit is not None:
        settings = replace(settings, item_limit=args.item_limit)
    spark = build_session(args.master)
    store = Store(spark, args.store)
    args.command(
        Commands(
            args, Inputs(spark, args.inputs or store.path("tables")), store, settings
        )
    )


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _get_secret(variable: str) -> str:
    if not os.environ.get(variable):
        raise SystemExit(f"set the environment variable {variable}, or pass --recorded")
    return os.environ[variable]
