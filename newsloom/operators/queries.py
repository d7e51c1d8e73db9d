"""Individual pipeline steps, each run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.operators import (
    calls,
    dictionary,
    feeds,
    labelling,
    messages,
    polls,
    versions,
)
from newsloom.operators.cleaning import clean
from newsloom.operators.dates import with_published_at
from newsloom.operators.inference import ModelLabeller
from newsloom.operators.prompts import with_request
from newsloom.operators.replies import parse_replies
from newsloom.operators.taxonomy import topic_names, with_in_taxonomy
from newsloom.operators.validation import accepted
from newsloom.records import LABEL_FIELDS, PROCESSED_FIELDS, RAW_FIELDS
from newsloom.settings import DEFAULTS
from newsloom.sources.inputs import Inputs
from newsloom.sources.message_log import POSITION
from newsloom.sources.model_service import RecordedModel
from newsloom.sources.store import Store


def feed_fetch_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome and duration of each logged poll under the three-attempt retry policy."""
    return polls.apply_fetch_policy(Inputs(spark, data_dir).read("fetch_attempts"))


def feed_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize every titled item in the saved responses to the article schema, ignoring the item limit."""
    responses = Inputs(spark, data_dir).read("feed_responses", spread=True)
    return feeds.normalize_items(responses).select(*feeds.ITEM_KEY, *RAW_FIELDS)


def clean_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean raw articles that have a URL: fill nulls with placeholders, trim text and add counts."""
    return clean(Inputs(spark, data_dir).read("raw_articles"))


def message_decode_permissive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the raw topic with its latest schema, ignoring headers. Fields are null where decoding fails."""
    inputs = Inputs(spark, data_dir)
    decoded = messages.decode_permissively(
        inputs.read("topic_messages"), inputs.registry(), DEFAULTS.raw_topic
    )
    flagged = decoded.withColumn("decoded", F.col("record").isNotNull())
    return messages.with_record_fields(flagged, RAW_FIELDS).select(
        *POSITION, "decoded", *RAW_FIELDS
    )


def message_schema_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the processed topic's valid messages from any schema version to the latest one."""
    inputs = Inputs(spark, data_dir)
    decoded = messages.decode_to_latest_schema(
        inputs.read("topic_messages"), inputs.registry(), DEFAULTS.processed_topic
    )
    records = messages.with_record_fields(accepted(decoded), PROCESSED_FIELDS)
    return records.select(*POSITION, "msg_ts", "writer_version", *PROCESSED_FIELDS)


def enrich_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the model request for each raw article, truncating its text to the input limit."""
    inputs = Inputs(spark, data_dir)
    requests = with_request(
        clean(inputs.read("raw_articles")), topic_names(inputs.read("topic_labels"))
    )
    return requests.select("article_id", "user_text", "truncated", "request_json")


def enrich_infer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recorded reply or error for each raw article, replaying the call log in place of the model."""
    inputs = Inputs(spark, data_dir)
    labeller = ModelLabeller(
        RecordedModel(inputs.read("model_responses")), Store.scratch(spark)
    )
    replies = labeller.with_replies(clean(inputs.read("raw_articles")))
    return replies.select("article_id", "call_id", "response", "error")


def model_call_retry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outcome of each logged prompt, allowing up to three attempts for transient failures."""
    return calls.apply_call_policy(Inputs(spark, data_dir).read("model_responses"))


def enrich_parse_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each logged call, with the parsed labels if its reply is valid."""
    inputs = Inputs(spark, data_dir)
    parsed = parse_replies(inputs.read("model_responses", spread=True)).select(
        "call_id", "outcome", *LABEL_FIELDS
    )
    return with_in_taxonomy(parsed.distinct(), inputs.read("topic_labels"))


def enrich_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each raw article the topic with the most term matches."""
    inputs = Inputs(spark, data_dir)
    vocabulary = dictionary.build_topic_vocabulary(
        inputs.read("topic_terms"), inputs.read("topic_labels")
    )
    labelled = dictionary.with_dictionary_topic(
        inputs.read("raw_articles", spread=True), vocabulary
    )
    return labelled.select("article_id", "topic_id", "topic", "hits")


def enrich_geolocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract gazetteer places from each raw article, in order of first mention."""
    inputs = Inputs(spark, data_dir)
    places = dictionary.build_gazetteer(
        inputs.read("name_terms").filter(F.col("kind") == "place")
    )
    labelled = dictionary.with_dictionary_names(
        inputs.read("raw_articles", spread=True), places
    )
    return labelled.select("article_id", "geolocations")


def enrich_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the gazetteer entities in each raw article, with their first token position and mention count."""
    inputs = Inputs(spark, data_dir)
    entities = dictionary.build_gazetteer(
        inputs.read("name_terms").filter(F.col("kind") == "entity")
    )
    mentions = dictionary.count_name_mentions(
        inputs.read("raw_articles", spread=True), entities
    )
    return mentions.select(
        "article_id", F.col("name").alias("full_name"), "first_token", "mentions"
    )


def enrich_skip_analyzed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which raw articles can reuse warehouse labels, and which calls the model for each new prompt."""
    inputs = Inputs(spark, data_dir)
    return labelling.plan_model_calls(
        clean(inputs.read("raw_articles")), inputs.read("warehouse_articles")
    )


def enrich_with_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each raw article from its recorded model reply if valid, falling back to the dictionary."""
    inputs = Inputs(spark, data_dir)
    labels = inputs.read("topic_labels")
    return labelling.label_with_fallback(
        clean(inputs.read("raw_articles")),
        ModelLabeller(
            RecordedModel(inputs.read("model_responses")),
            Store.scratch(spark),
            topic_names(labels),
        ),
        dictionary.build_topic_vocabulary(inputs.read("topic_terms"), labels),
        dictionary.build_gazetteer(inputs.read("name_terms")),
    )


def publication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the format of each warehouse article's free-text date and parse it into a timestamp."""
    articles = Inputs(spark, data_dir).read("warehouse_articles")
    return with_published_at(articles).select("article_id", "date_form", "published_at")


def canonical_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count warehouse articles and URL variants per canonical URL."""
    return versions.count_url_variants(
        Inputs(spark, data_dir).read("warehouse_articles")
    )
