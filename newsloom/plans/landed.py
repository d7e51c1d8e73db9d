"""Jobs for articles written to a landing table without schema validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsloom.operators.cleaning import clean, with_cleaned_fields
from newsloom.operators.dictionary import (
    build_gazetteer,
    build_topic_vocabulary,
    with_dictionary_labels,
)
from newsloom.operators.validation import (
    RejectedRowsError,
    any_null,
    check_required_fields,
)
from newsloom.plans.publish import ARTICLE_KEY
from newsloom.records import ANALYZED_FIELDS
from newsloom.settings import DEFAULTS, Settings
from newsloom.sources.store import Store

CHECK_JOB = "check_landed"
CLEANED_TABLE = "cleaned_articles"
DICTIONARY_JOB = "label_offline"
DICTIONARY_TABLE = "dictionary_articles"

_USABLE_OUTCOMES = ("valid", "repaired")


def split_landed(articles: DataFrame, store: Store, strict: bool = False) -> DataFrame:
    """Clean and store valid or repairable articles, quarantine the rest, and return all validation outcomes.

    With ``strict``, any rejected article raises ``RejectedRowsError`` before anything is written.
    """
    table = store.table(CLEANED_TABLE)
    quarantine = store.quarantine(CHECK_JOB)
    valid_articles, invalid_articles = _split_by_outcome(articles)
    if strict and (failure := invalid_articles.first()):
        raise RejectedRowsError(
            f"article {failure.article_id} lacks {', '.join(failure.raw_violations)}"
        )
    table.append(with_cleaned_fields(table.unseen(valid_articles, ARTICLE_KEY)))
    quarantine.append(quarantine.unseen(invalid_articles, ARTICLE_KEY))
    outcome_columns = ("article_id", "raw_violations", "outcome")
    return (
        table.read()
        .select(*outcome_columns)
        .unionByName(quarantine.read().select(*outcome_columns))
    )


def label_offline(
    articles: DataFrame,
    topic_labels: DataFrame,
    topic_terms: DataFrame,
    name_terms: DataFrame,
    store: Store,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Clean landed articles, label them by dictionary lookup, load them, and return the table's contents.

    A separate warehouse table is used so that dictionary labels are never mistaken for model output.
    """
    table = store.table(DICTIONARY_TABLE)
    quarantine = store.quarantine(DICTIONARY_JOB)
    valid_articles, invalid_articles = _split_by_outcome(articles)
    labelled = with_dictionary_labels(
        clean(table.unseen(valid_articles, ARTICLE_KEY)),
        build_topic_vocabulary(topic_terms, topic_labels),
        build_gazetteer(name_terms),
        settings,
    )
    id_with_null_check = F.when(
        any_null(ANALYZED_FIELDS), F.raise_error("a labelled article lacks a field")
    ).otherwise(F.col("article_id"))
    table.append(
        labelled.select(
            id_with_null_check.alias("article_id"), "ingest_ts", *ANALYZED_FIELDS
        )
    )
    quarantine.append(quarantine.unseen(invalid_articles, ARTICLE_KEY))
    return table.read()


def _split_by_outcome(articles: DataFrame) -> tuple[DataFrame, DataFrame]:
    validated = check_required_fields(articles)
    is_usable = F.col("outcome").isin(*_USABLE_OUTCOMES)
    return validated.filter(is_usable), validated.filter(~is_usable)
