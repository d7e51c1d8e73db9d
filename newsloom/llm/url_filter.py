"""Allow or block pages by URL, using a matching rule or falling back to naive Bayes over the URL's words.

URLs that differ only in digits and punctuation have the same words, and are segmented and scored once. The
dictionary and the classifier weights are DataFrames, so neither has to fit on one machine.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.columns import ascii_lower, pack, unpack
from newsloom.llm.segmentation import build_dictionary, letter_runs, segment
from newsloom.operators.joins import skew_join
from newsloom.session import spool

ALLOW, BLOCK = "allow", "block"
# Seed words from gambling, pharmacy, adult, advertising and piracy hosts, to bootstrap a classifier without labels.
SPAM_WORDS = (
    *("bets", "betting", "casino", "gambling", "jackpot", "poker", "roulette", "slots"),
    *("cialis", "pills", "viagra"),
    *("adult", "escort", "porn", "xxx"),
    *("ads", "adserver", "payday", "popup", "spam"),
    *("keygen", "torrent", "warez"),
)
HOST_MARK, PATH_MARK = "host:", "path:"
_HOST_AND_PATH_PATTERN = r"://([^/?#]*)([^?#]*)"
_HTML_TAG_PATTERN = r"<[^<>]*>"


class Rule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


class UrlClassifier(NamedTuple):
    """A materialized table of ``(token, weight)`` and a prior, which sum to the log odds of blocking."""

    weights: DataFrame
    prior: float


def build_page_dictionary(
    pages: DataFrame, known_words: Sequence[str] = SPAM_WORDS
) -> DataFrame:
    """Return ``(word, count)`` from the text of each page's ``html``, plus one count for each of ``known_words``."""
    seed_words = pages.sparkSession.range(1).select(
        F.explode(F.lit(list(known_words)).cast("array<string>")).alias("word")
    )
    return build_dictionary(
        pages, F.regexp_replace("html", _HTML_TAG_PATTERN, " ")
    ).unionByName(seed_words.groupBy("word").count())


def with_url_tokens(pages: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add ``host``, ``path`` and ``tokens``: the words of both in order, each prefixed with its URL component.

    The host follows the first ``://`` and is ASCII-lowercased; the path ends at ``?`` or ``#``. A null URL or one
    without ``://`` gets an empty host, an empty path and no tokens.
    """
    host, path = (
        F.coalesce(F.regexp_extract("url", _HOST_AND_PATH_PATTERN, group), F.lit(""))
        for group in (1, 2)
    )
    parsed = pack(pages, host=ascii_lower(host), path=path)
    tagged_runs = F.concat(
        _tagged_letter_runs(F.col("host"), HOST_MARK),
        _tagged_letter_runs(F.col("path"), PATH_MARK),
    )
    keyed = parsed.withColumn("names", tagged_runs).withColumn(
        "shape", F.sha2(F.to_json("names"), 256)
    )
    exploded = (
        keyed.select("shape", "names")
        .distinct()
        .select("shape", F.posexplode("names").alias("at", "named"))
    )
    runs = spool(exploded.select("shape", "at", "named.*"))
    prefixed_words = F.transform("words", lambda word: F.concat("mark", word))
    sorted_runs = F.sort_array(
        F.collect_list(F.struct("at", prefixed_words.alias("tokens")))
    )
    tokens = (
        skew_join(runs, segment(runs, dictionary), ["name"])
        .groupBy("shape")
        .agg(F.flatten(sorted_runs["tokens"]).alias("tokens"))
    )
    joined = skew_join(keyed.drop("names"), tokens, ["shape"], "left")
    return unpack(
        joined.withColumn("tokens", F.coalesce("tokens", F.array())),
        "host",
        "path",
        "tokens",
    )


def host_has_word(words: Sequence[str] = SPAM_WORDS) -> Column:
    """Return a weak label for rows with ``tokens``: whether the host contains any of ``words``."""
    return F.arrays_overlap("tokens", F.lit([HOST_MARK + word for word in words]))


def fit_url_classifier(
    tokenized: DataFrame, is_blocked: Column, smoothing: float = 0.5
) -> UrlClassifier:
    """Fit multinomial naive Bayes on the ``tokens`` of all rows where ``is_blocked`` is not null.

    If either class has no examples, the weights are empty and predictions use only the prior.
    """
    examples = spool(
        tokenized.select("tokens", is_blocked.alias("blocked"))
        .dropna()
        .groupBy("tokens", "blocked")
        .count()
    )
    class_counts = [
        F.zeroifnull(F.sum(F.when(F.col("blocked") == label, F.col("count"))))
        for label in (True, False)
    ]
    tokens = examples.select(F.explode("tokens").alias("token"), "blocked", "count")
    counts = spool(
        tokens.groupBy("token")
        .agg(*class_counts)
        .toDF("token", "in_blocked", "in_allowed")
    )
    n_blocked_urls, n_allowed_urls = examples.agg(*class_counts).first()
    smoothed_blocked, smoothed_allowed = (
        F.col(name) + smoothing for name in ("in_blocked", "in_allowed")
    )
    total_blocked, total_allowed = counts.agg(
        F.sum(smoothed_blocked), F.sum(smoothed_allowed)
    ).first()
    weight = F.log(smoothed_blocked / (total_blocked or 1)) - F.log(
        smoothed_allowed / (total_allowed or 1)
    )
    weights = counts.select("token", weight.alias("weight")).filter(
        F.lit(bool(n_blocked_urls and n_allowed_urls))
    )
    return UrlClassifier(weights, math.log((n_blocked_urls + 1) / (n_allowed_urls + 1)))


def with_verdict(
    tokenized: DataFrame, rules: Sequence[Rule], classifier: UrlClassifier
) -> DataFrame:
    """Add ``rule``, ``verdict`` and the classifier's ``block_probability`` to the result of :func:`with_url_tokens`.

    ``rule`` is the host and path of the longest matching rule, or null; block rules take precedence on ties.
    If no rule matches, a URL is blocked when its block probability exceeds 0.5. Unknown tokens are ignored.
    """
    keyed = pack(
        tokenized,
        host=F.col("host"),
        path=F.col("path"),
        wording=F.sha2(F.array_join("tokens", " "), 256),
    )
    tokens = (
        keyed.select("wording", "input.tokens")
        .distinct()
        .select("wording", F.explode("tokens").alias("token"))
    )
    weight_sums = (
        skew_join(tokens, classifier.weights, ["token"])
        .groupBy("wording")
        .agg(F.sum("weight").alias("evidence"))
    )
    log_odds = F.zeroifnull("evidence") + classifier.prior
    classified = (
        skew_join(keyed, weight_sums, ["wording"], "left")
        .withColumn("fitting", _longest_matching_rule(rules))
        .withColumns(
            {
                "rule": F.col("fitting.rule"),
                "verdict": F.coalesce(
                    "fitting.verdict", F.when(log_odds > 0, BLOCK).otherwise(ALLOW)
                ),
                "block_probability": 1 / (1 + F.exp(-log_odds)),
            }
        )
    )
    return unpack(classified, "rule", "verdict", "block_probability")


def _tagged_letter_runs(url_part: Column, prefix: str) -> Column:
    return F.transform(
        letter_runs(url_part),
        lambda run: F.struct(F.lit(prefix).alias("mark"), run.alias("name")),
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    if unknown := {rule.verdict for rule in rules} - {ALLOW, BLOCK}:
        raise ValueError(f"unknown verdicts: {sorted(unknown)}")
    dotted_host = F.concat(F.lit("."), "host")
    rule_matches = [
        F.when(
            dotted_host.endswith(f".{rule.host}") & F.col("path").startswith(rule.path),
            F.struct(
                F.lit(rule.host + rule.path).alias("rule"),
                F.lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(
            rules,
            key=lambda rule: (
                -len(rule.host + rule.path),
                rule.verdict != BLOCK,
                rule.host,
            ),
        )
    ]
    return F.coalesce(
        *rule_matches, F.lit(None).cast("struct<rule string, verdict string>")
    )
