"""Tests that evaluate the trained models on held-out data."""

import random
import re
from collections import Counter, defaultdict
from datetime import timedelta
from unittest.mock import patch

import pytest

from newsloom.functions.text import phrase
from newsloom.learning import classifier, queries
from newsloom.learning.forecast import forecast_week
from newsloom.learning.holdout import first_test_day, split_at_day
from newsloom.learning.tagger import NameTagger, with_is_new
from newsloom.learning.themes import discover_themes, with_dominant_theme
from newsloom.operators.names import listed_names
from newsloom.session import spool
from newsloom.sources.inputs import Inputs
from tests.support.frames import (
    at,
    collect_dicts,
    read_rows,
    collect_sorted_rows,
    table,
)


@pytest.fixture
def sample_dir(data_root):
    return str(data_root / "sf0.01")


def get_last_seven_days(articles):
    last_day = max(row["ingest_ts"] for row in articles).date()
    return [last_day - timedelta(days) for days in range(7)]


def read_topic_labels(data_dir):
    return {row["topic"] for row in read_rows(data_dir, "topic_labels")}


def test_classifier_covers_holdout_set_and_is_consistent_for_identical_texts(
    spark, data_dir
):
    articles = read_rows(data_dir, "warehouse_articles")
    test_days = get_last_seven_days(articles)
    held_out = {
        row["article_id"]: row
        for row in articles
        if row["ingest_ts"].date() in test_days
    }
    predictions = collect_sorted_rows(queries.learn_topic_classifier(spark, data_dir))
    assert [row[:2] for row in predictions] == sorted(
        (key, row["topic"]) for key, row in held_out.items()
    )
    assert {topic for _, _, topic, _ in predictions} <= read_topic_labels(data_dir)
    assert all(0 <= confidence <= 1 for *_, confidence in predictions)
    distinct_predictions = {
        (held_out[key]["content"], topic, confidence)
        for key, _, topic, confidence in predictions
    }
    assert len(distinct_predictions) == len(
        {row["content"] for row in held_out.values()}
    )


@pytest.mark.parametrize(("folder", "minimum"), [("sf0.01", 0.75), ("sf0.1", 0.85)])
def test_classifier_accuracy(spark, data_root, folder, minimum):
    labels = read_topic_labels(data_root / folder)
    predictions = collect_sorted_rows(
        queries.learn_topic_classifier(spark, str(data_root / folder)),
        "stored_topic",
        "predicted_topic",
    )
    is_correct = [
        stored == predicted for stored, predicted in predictions if stored in labels
    ]
    assert sum(is_correct) / len(is_correct) >= minimum


def test_classifier_predicts_a_label_with_empty_training_set(spark):
    labels = table(spark, "topic_labels", [{"topic": "a"}, {"topic": "b"}])
    model = classifier.train(table(spark, "warehouse_articles", []), labels)
    predictions = classifier.predict(
        table(spark, "raw_articles", [{"content": None}, {}]), model
    )
    assert (
        collect_sorted_rows(predictions, "predicted_topic", "confidence")
        == [("b", 0.5)] * 2
    )


def compute_daily_counts(data_dir):
    articles = read_rows(data_dir, "warehouse_articles")
    labels = read_topic_labels(data_dir)
    counts = Counter(
        (row["ingest_ts"].date(), row["topic"] if row["topic"] in labels else "other")
        for row in articles
    )
    return counts, sorted(
        (day, topic)
        for day in get_last_seven_days(articles)
        for topic in labels | {"other"}
    )


def test_forecast_covers_every_day_and_topic(spark, data_dir):
    counts, day_topic_keys = compute_daily_counts(data_dir)
    forecasts = collect_sorted_rows(queries.learn_volume_forecast(spark, data_dir))
    assert [row[:3] for row in forecasts] == [
        (*key, counts[key]) for key in day_topic_keys
    ]
    assert all(0 <= forecast < counts.total() for *_, forecast in forecasts)


def test_forecast_beats_seasonal_naive_baseline(spark, data_root):
    counts, day_topic_keys = compute_daily_counts(data_root / "sf0.1")
    forecasts = collect_sorted_rows(
        queries.learn_volume_forecast(spark, str(data_root / "sf0.1")),
        "actual",
        "forecast",
    )
    naive_error = sum(
        abs(counts[day, topic] - counts[day - timedelta(7), topic])
        for day, topic in day_topic_keys
    )
    assert sum(abs(actual - forecast) for actual, forecast in forecasts) < naive_error


def test_forecast_reproduces_weekly_seasonality_without_test_data_leakage(spark):
    days = [day for day in range(-17, 7) for _ in range(day % 7)]
    rows = [
        {"topic": "a" if day < 0 else "b", "ingest_ts": at(days=day)} for day in days
    ]
    articles = table(spark, "warehouse_articles", rows)
    labels = table(spark, "topic_labels", [{"topic": "a"}, {"topic": "b"}])
    forecasts = collect_sorted_rows(
        forecast_week(articles, labels, first_test_day(articles)),
        "topic",
        "day",
        "forecast",
    )
    assert [forecast for *_, forecast in forecasts] == pytest.approx(
        [*range(7), *[0] * 14]
    )


def test_tagger_precision_and_recall_on_held_out_and_unseen_names(
    spark, sample_dir, store
):
    articles = Inputs(spark, sample_dir).read("warehouse_articles")
    train_df, test_df = split_at_day(articles, first_test_day(articles))
    NameTagger.train(train_df).save(store)
    predicted = set(
        collect_sorted_rows(
            NameTagger.load(store)
            .tag(test_df)
            .select("article_id", "kind", phrase("name"))
        )
    )

    names_in_text = listed_names(test_df, "article_id", "content").filter(
        phrase("content").contains(phrase("name"))
    )
    ground_truth = collect_sorted_rows(
        with_is_new(names_in_text, train_df).select(
            "article_id", "kind", phrase("name"), "is_new"
        )
    )
    expected = {row[:3] for row in ground_truth}
    unseen = {row[:3] for row in ground_truth if row[3]}
    assert len(predicted & expected) / len(predicted) > 0.7
    assert len(predicted & expected) / len(expected) > 0.8
    assert len(predicted & unseen) / len(unseen) > 0.7


def test_tagged_names_appear_in_source_article(spark, data_dir):
    content_by_id = {
        row["article_id"]: row["content"] for row in read_rows(data_dir, "raw_articles")
    }
    tagged = collect_dicts(queries.learn_name_tagger(spark, data_dir))
    assert len(tagged) == len(
        {(row["article_id"], row["kind"], row["name"]) for row in tagged}
    )
    assert all(
        word in content_by_id[row["article_id"]]
        for row in tagged
        for word in row["name"].split(" ")
    )


def test_tagger_scans_full_text_and_separates_adjacent_names(spark):
    towns = ["Akuton", "Beloton", "Cimaton", "Daroton", "Efiston"]
    rows = [
        {
            "content": f"we saw Port {town} Ann Lee Ray go",
            "geolocations": [f"port {town}"],
            "entities": ["Ann Lee Ray", None],
        }
        for town in towns
    ]
    tagger = NameTagger.train(
        table(spark, "warehouse_articles", [*rows, {"content": "", "entities": None}])
    )
    texts = ["we go " * 2000 + "Port Zuliton, Ann Lee Ray", "", None]
    tagged = tagger.tag(
        table(spark, "raw_articles", [{"content": text} for text in texts])
    )
    assert collect_sorted_rows(tagged) == [
        (1, "entity", "Ann Lee Ray", 4002, 1),
        (1, "place", "Port Zuliton", 4000, 1),
    ]


def test_tagger_learns_names_past_prompt_limit_without_treating_unlabelled_names_as_negatives(
    spark,
):
    long_article = {
        "content": "we go " * 1100 + "Quux we go" + " Akuton we go" * 200,
        "entities": ["Quux"],
    }
    short_article = {"content": "we go Akuton we go", "geolocations": ["Akuton"]}
    article_with_negatives = {
        "content": "we go Ann we go quiz quay quip",
        "entities": ["Ann"],
    }
    tagger = NameTagger.train(
        table(
            spark,
            "warehouse_articles",
            [long_article, short_article, article_with_negatives],
        )
    )
    tagged = tagger.tag(
        table(
            spark, "raw_articles", [{"content": "we go Quux we go Akuton we go quiz"}]
        )
    )
    assert collect_sorted_rows(tagged, "kind", "name") == [
        ("entity", "Quux"),
        ("place", "Akuton"),
    ]


def test_tagger_finds_name_containing_high_frequency_word(spark):
    rows = [
        {
            "content": "one of us " * 200 + "Bank of Akuton one",
            "entities": ["Bank of Akuton"],
        }
    ] * 3
    tagger = NameTagger.train(table(spark, "warehouse_articles", rows))
    tagged = tagger.tag(
        table(
            spark, "raw_articles", [{"content": "one of us Bank of Akuton one of us"}]
        )
    )
    assert collect_sorted_rows(tagged, "name") == [("Bank of Akuton",)]


def test_rare_word_theme_in_large_vocabulary_is_found_regardless_of_partitioning(spark):
    common_texts = [
        " ".join(f"w{group}x{word}" for word in range(1000)) for group in range(34)
    ] * 5
    rare_text = " ".join(f"rare{word}" for word in range(300))
    articles = table(
        spark,
        "warehouse_articles",
        [{"content": text} for text in [*common_texts, *[rare_text] * 4]],
    )
    results = []
    for partitioned_df in (articles.coalesce(1), articles.repartition(7)):
        themes, distributions = discover_themes(partitioned_df, count=8, passes=5)
        results.append(
            (collect_sorted_rows(themes), collect_sorted_rows(distributions))
        )
    assert results[0] == results[1]
    assert all(max(distribution) > 0.4 for _, distribution in results[0][1][-4:])


def test_training_pass_does_not_shuffle_articles(spark, capsys):
    def explain_and_spool(df):
        df.explain()
        return spool(df)

    articles = table(spark, "warehouse_articles", [{"content": "one two"}] * 3)
    with patch("newsloom.learning.themes.spool", explain_and_spool):
        discover_themes(articles, count=2, passes=2)
    article_subplans = re.findall(
        r"FlatMapCoGroupsInArrow.*?Scan", capsys.readouterr().out, re.DOTALL
    )
    assert ["Exchange" in subplan for subplan in article_subplans] == [False] * 3


def test_themes_are_independent_of_block_size_with_duplicate_ids_and_out_of_vocabulary_blocks(
    spark,
):
    rows = [
        {"content": text}
        for text in [*["one two", "two three four"] * 3, "once", "twice", "twice", None]
    ]
    rows += [
        {"article_id": 1, "content": "two four"},
        {"article_id": None, "content": "one three"},
    ]
    results = []
    for block_size in (1, 1000):
        with patch.multiple(
            "newsloom.learning.themes",
            _MIN_BLOCK_PAIRS=block_size,
            _MAX_BLOCK_PAIRS=block_size,
        ):
            themes, distributions = discover_themes(
                table(spark, "warehouse_articles", rows), 3, 2, max_share_per_word=1
            )
        results.append(
            (collect_sorted_rows(themes), collect_sorted_rows(distributions))
        )
    assert results[0] == results[1]
    totals = [
        (article_id, round(sum(distribution), 9))
        for article_id, distribution in results[0][1]
    ]
    assert totals == [
        (None, 0),
        (1, 1),
        *((n, 1) for n in range(1, 7)),
        *((n, 0) for n in range(7, 11)),
    ]


def test_synthetic_themes_are_recovered(spark):
    rng = random.Random(4)
    texts = [
        " ".join(f"{'abc'[n % 3]}{word}" for word in rng.sample(range(30), 12)) + " the"
        for n in range(600)
    ]
    articles = table(
        spark,
        "warehouse_articles",
        [{"content": text} for text in [*texts, "", "the unheard-of"]],
    )
    themes, distributions = discover_themes(articles, count=6, max_share_per_word=0.5)
    assignments = collect_sorted_rows(with_dominant_theme(distributions, themes))
    for text, (_, _, theme_words, distribution) in zip(
        texts, assignments, strict=False
    ):
        assert {word[0] for word in theme_words} == {text[0]}
        assert sum(distribution) == pytest.approx(1)
    assert [row[1:] for row in assignments[600:]] == [(None, None, [0.0] * 6)] * 2


def test_texts_without_shared_words_have_no_theme(spark):
    themes, distributions = discover_themes(
        table(spark, "warehouse_articles", [{"content": "one"}, {"content": ""}]),
        count=2,
    )
    assert collect_sorted_rows(with_dominant_theme(distributions, themes)) == [
        (1, None, None, [0.0, 0.0]),
        (2, None, None, [0.0, 0.0]),
    ]


def test_theme_purity_against_topic_labels_beats_majority_baseline(spark, data_root):
    topics = {
        row["article_id"]: row["topic"]
        for row in read_rows(data_root / "sf0.1", "warehouse_articles")
    }
    topic_counts_by_theme = defaultdict(Counter)
    assignments = queries.learn_themes(spark, str(data_root / "sf0.1"))
    for article_id, theme_id in collect_sorted_rows(
        assignments, "article_id", "theme_id"
    ):
        topic_counts_by_theme[theme_id][topics[article_id]] += 1
    assert sum(counts.total() for counts in topic_counts_by_theme.values()) == len(
        topics
    )
    purity = sum(
        max(counts.values()) for counts in topic_counts_by_theme.values()
    ) / len(topics)
    assert purity > 2 * max(Counter(topics.values()).values()) / len(topics)
