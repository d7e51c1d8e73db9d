"""Tests comparing sketch estimates with exact counts computed in plain Python."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from newsloom.sketches import estimates, queries
from newsloom.sketches.related import related_articles
from newsloom.sketches.seen_urls import build_url_bloom_filter, with_maybe_seen
from tests.support.frames import read_rows, collect_sorted_rows, table
from tests.support.plain_graphs import names_of


def test_daily_and_weekly_distinct_url_estimates_are_within_tolerance(spark, data_dir):
    urls_by_source_day = defaultdict(list)
    for row in read_rows(data_dir, "warehouse_articles"):
        if row["url"]:
            urls_by_source_day[row["source"], row["ingest_ts"].date()].append(
                row["url"]
            )
    actual = collect_sorted_rows(queries.approx_distinct_rolling(spark, data_dir))
    assert [row[:3] for row in actual] == sorted(
        (*key, len(urls)) for key, urls in urls_by_source_day.items()
    )
    for source, day, _, *approx_counts in actual:
        for approx_count, window_days in zip(approx_counts, (1, 7), strict=True):
            exact_count = len(
                {
                    url
                    for days_ago in range(window_days)
                    for url in urls_by_source_day.get(
                        (source, day - timedelta(days_ago)), ()
                    )
                }
            )
            assert abs(approx_count - exact_count) <= max(2, 0.05 * exact_count)


def test_url_sketches_stay_small_and_accurate_at_high_cardinality(spark):
    articles_df = spark.range(600_000).selectExpr(
        "'s' AS source",
        "timestamp_seconds(id div 300000 * 86400) AS ingest_ts",
        "string(id % 400000) AS url",
    )
    sketches_df = estimates.daily_url_summaries(articles_df)
    assert all(
        len(sketch) < 20_000
        for (sketch,) in collect_sorted_rows(sketches_df, "summary")
    )
    _, day_urls, week_urls = collect_sorted_rows(
        estimates.rolling_distinct_urls(sketches_df), "day", "day_urls", "week_urls"
    )[-1]
    assert abs(day_urls / 300_000 - 1) < 0.03
    assert abs(week_urls / 400_000 - 1) < 0.03


def test_length_quantiles_are_within_rank_error_bound(spark, data_dir):
    lengths_by_source = defaultdict(list)
    for row in read_rows(data_dir, "warehouse_articles"):
        lengths_by_source[row["source"]].append(
            (row["word_count"], len(row["content"]))
        )
    actual = collect_sorted_rows(queries.approx_length_quantiles(spark, data_dir))
    expected = sorted(
        (source, pct, len(lengths_by_source[source]))
        for source in lengths_by_source
        for pct in (50, 90, 99)
    )
    assert [row[:3] for row in actual] == expected
    for source, pct, count, *approx_quantiles in actual:
        for quantile, values in zip(
            approx_quantiles,
            map(sorted, zip(*lengths_by_source[source], strict=True)),
            strict=True,
        ):
            ranks = range(
                bisect_left(values, quantile) + 1, bisect_right(values, quantile) + 1
            )
            assert any(
                abs(rank - count * pct / 100) <= 0.005 * count + 1 for rank in ranks
            )


def assert_frequent_items_within_bounds(actual, exact_counts):
    total = exact_counts.total()
    assert {name for name, count in exact_counts.items() if count >= 0.002 * total} <= {
        row[0] for row in actual
    }
    for name, mentions, total_mentions in actual:
        assert total_mentions == total
        assert exact_counts[name] >= 0.001 * total
        assert abs(mentions - exact_counts[name]) <= 0.0005 * total


def test_frequent_entities(spark, data_dir):
    exact_counts = Counter(
        name
        for row in read_rows(data_dir, "warehouse_articles")
        for name in names_of(row)
    )
    assert_frequent_items_within_bounds(
        collect_sorted_rows(queries.approx_frequent_entities(spark, data_dir)),
        exact_counts,
    )


def test_frequent_entities_when_cardinality_exceeds_sketch_capacity(spark):
    articles_df = spark.range(400_000).selectExpr(
        "array(string(if(id % 20 = 0, -int(sqrt(id / 800)), id))) AS entities"
    )
    exact_counts = Counter(name for ((name,),) in collect_sorted_rows(articles_df))
    assert_frequent_items_within_bounds(
        collect_sorted_rows(estimates.frequent_entities(articles_df)), exact_counts
    )


@pytest.mark.parametrize(("names", "expected"), [([], []), (["a"], [("a", 1, 1)])])
def test_frequent_entities_with_empty_partitions(spark, unhelpful, names, expected):
    assert (
        collect_sorted_rows(
            estimates.frequent_entities(
                table(spark, "warehouse_articles", [{"entities": names}])
            )
        )
        == expected
    )


def test_seen_urls_has_no_false_negatives_and_few_false_positives(spark, data_dir):
    known_urls = {row["url"] for row in read_rows(data_dir, "warehouse_articles")}
    raw_rows = [
        (row["article_id"], (row["url"] or "").strip(" "))
        for row in read_rows(data_dir, "raw_articles")
    ]
    actual = collect_sorted_rows(queries.approx_seen_urls(spark, data_dir))
    assert [row[:2] for row in actual] == sorted(row for row in raw_rows if row[1])
    assert all(maybe_seen for _, url, maybe_seen in actual if url in known_urls)
    unknown_url_flags = {
        url: maybe_seen for _, url, maybe_seen in actual if url not in known_urls
    }
    assert sum(unknown_url_flags.values()) <= 0.01 * len(unknown_url_flags) + 5


def test_bloom_filter_has_few_false_positives_and_none_when_empty(spark):
    urls_df = spark.range(200_000).withColumn(
        "url", F.concat(F.lit("https://a.example/"), "id")
    )
    flagged_df = with_maybe_seen(
        urls_df, build_url_bloom_filter(urls_df.filter("id < 100000"))
    )
    positive_counts = dict(
        collect_sorted_rows(
            flagged_df.groupBy(F.col("id") < 100_000).agg(F.count_if("maybe_seen"))
        )
    )
    assert positive_counts[True] == 100_000
    assert positive_counts[False] < 400
    assert collect_sorted_rows(
        with_maybe_seen(urls_df.limit(1), build_url_bloom_filter(urls_df.limit(0))),
        "maybe_seen",
    ) == [(False,)]


def test_heavily_duplicated_article_is_paired_only_across_sources(spark, unhelpful):
    duplicate_rows = [{"source": "wire", "entities": ["a", "b", "c"]}] * 3000
    other_source_rows = [
        {"source": "daily", "entities": ["c", "b"], "geolocations": list(names)}
        for names in ("a", "ad", "d")
    ]
    related_df = related_articles(
        table(spark, "warehouse_articles", duplicate_rows + other_source_rows)
    )
    assert collect_sorted_rows(related_df) == [
        (article_id, *match)
        for article_id in range(1, 3001)
        for match in ((3001, 1.0), (3002, 0.75))
    ]


@pytest.mark.parametrize(
    ("common", "source"),
    [("'a', 'b', 'c'", "string(id)"), ("'a', 'b', 'c', 'd', 'e'", "'wire'")],
)
def test_near_duplicates_that_cannot_match_are_pruned_before_comparison(
    spark, common, source
):
    """Without pruning, this input would require five billion pairwise comparisons."""
    articles_df = spark.range(100_000).selectExpr(
        "id AS article_id",
        f"{source} AS source",
        "array(string(id)) AS geolocations",
        f"array({common}) AS entities",
    )
    assert related_articles(articles_df).isEmpty()
