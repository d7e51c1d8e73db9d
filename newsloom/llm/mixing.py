"""Mixing sources to target weights by entropy balancing (Hainmueller, 2012). Built-in functions only.

Of all rates from 0 to ``max_copies`` that give each source its target number of words, the ones closest in relative
entropy to taking every document once are ``min(max_copies, exp(tilt * size))``, with one tilt per source. Long
documents therefore move furthest from a rate of one. The tilts minimise a convex dual; each Newton step takes its
gradient and its diagonal Hessian from one aggregation. Rates are then rounded to whole copies by Pareto order
sampling (Rosén, 1997): documents are rounded up in the order of a hashed priority until the target is met.

A plan is two numbers per source, so applying it is a broadcast join and no text is ever shuffled.
"""

import json
import math
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace
from itertools import cycle

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.llm.columns import count_words, pack, unpack, sanitized_text
from newsloom.operators.running import range_partition_rows, with_running_aggregates
from newsloom.session import collect_bounded, spool

MAX_SOURCES = 100_000
_MAX_NEWTON_STEPS = 100
_TOLERANCE = 1e-6
_HASH_RANGE = 1 << 52
_PLAN_SCHEMA = "array<struct<source string, source_size long, target double, tilt double, cutoff double>>"

Source = str | None


@dataclass(frozen=True)
class SourcePlan:
    """A null ``tilt`` takes nothing, and a null ``cutoff`` rounds no document up."""

    source: Source
    source_size: int
    target: float
    tilt: float | None
    cutoff: float | None = None


@dataclass(frozen=True)
class MixPlan:
    sources: Sequence[SourcePlan]
    max_copies: int
    seed: int


def with_size(docs: DataFrame) -> DataFrame:
    """Add ``size``, the number of words; 0 for a null text. Any other count of tokens can take its place."""
    return docs.drop("size").withColumn("size", count_words(sanitized_text()))


def assign_cyclic_weights(
    docs: DataFrame, pattern: Sequence[float]
) -> dict[Source, float]:
    """Give the sources, in code point order with null last, the weights of ``pattern`` over and over."""
    names = [
        row.source
        for row in collect_bounded(
            docs.select("source").distinct(), MAX_SOURCES, "sources"
        )
    ]
    return dict(
        zip(sorted(names, key=lambda name: (name is None, name)), cycle(pattern))
    )


def plan_mix(
    sized: DataFrame,
    weights: Mapping[Source, float],
    share: float = 1.0,
    max_copies: int = 3,
    seed: int = 0,
) -> MixPlan:
    """Share out ``share`` of all words of ``(doc_id, source, size)`` by the weights, for up to :data:`MAX_SOURCES`.

    Null is a source like any other, and a source without a weight gets nothing. No target exceeds ``max_copies``
    times its source. Each source ends within half a document of its target, where rows that agree in all three
    columns count as one document, since they get the same number of copies.
    """
    rows = spool(
        sized.select(
            "doc_id", *(value.alias(name) for name, value in _source_and_size().items())
        )
    )
    lengths = spool(rows.groupBy("source", "size").agg(F.sum("size").alias("words")))
    sizes = dict(
        collect_bounded(
            lengths.groupBy("source").agg(F.sum("words")), MAX_SOURCES, "sources"
        )
    )
    targets = allocate_capped_targets(
        sizes, weights, share * sum(sizes.values()), max_copies
    )
    plan = MixPlan(
        [SourcePlan(name, sizes[name], targets[name], 0.0) for name in sizes],
        max_copies,
        seed,
    )
    return _compute_cutoffs(rows, _solve_tilts(lengths, plan))


def with_copies(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """Add ``source_size``, ``target``, ``rate``, ``copies`` and ``taken``, the words of those copies.

    An empty document costs nothing and keeps a rate of one. A source that gets nothing, or that the plan does not
    know, has no copies.
    """
    return unpack(
        _with_copy_counts(sized, plan),
        "source_size",
        "target",
        "rate",
        "copies",
        "taken",
    )


def apply_mix_plan(sized: DataFrame, plan: MixPlan) -> DataFrame:
    """Every row as many times as the plan takes it."""
    return unpack(
        _with_copy_counts(sized, plan).select(
            "input", F.explode(F.array_repeat(F.lit(0), F.col("copies")))
        )
    )


def allocate_capped_targets(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    total: float,
    max_copies: int,
) -> dict[Source, float]:
    """Split ``total`` by weight; what a source cannot supply goes to the others, again by weight."""
    if any(weight < 0 for weight in weights.values()):
        raise ValueError("weights must not be negative")
    weighted = [name for name in sizes if weights.get(name)]
    targets = dict.fromkeys(sizes, 0.0)
    weight_left = math.fsum(weights[name] for name in weighted)
    for name in sorted(
        weighted, key=lambda name: (sizes[name] / weights[name], name is None, name)
    ):
        targets[name] = min(
            float(max_copies * sizes[name]),
            total * weights[name] / max(weight_left, weights[name]),
        )
        total = total - targets[name]
        weight_left = weight_left - weights[name]
    return targets


def _solve_tilts(lengths: DataFrame, plan: MixPlan) -> MixPlan:
    """Newton's method for all sources at once. A step that leaves the bracket around its root halves it instead."""
    ceiling = math.log(plan.max_copies)
    solved, unsolved, brackets = [], {}, {}
    for entry in plan.sources:
        if entry.target <= 0:
            solved.append(replace(entry, tilt=None))
        elif entry.target >= plan.max_copies * entry.source_size:
            solved.append(replace(entry, tilt=ceiling + 1))
        else:
            unsolved[entry.source] = entry
            brackets[entry.source] = (
                min(0.0, math.log(entry.target / entry.source_size)) - 1,
                ceiling,
            )
    rate, words = F.col("rate"), F.col("words")
    curvature = F.when(rate < plan.max_copies, rate * words * F.col("size")).otherwise(
        0.0
    )
    for _ in range(_MAX_NEWTON_STEPS):
        if not unsolved:
            return replace(plan, sources=solved)
        rated = _with_sampling_rate(
            lengths, replace(plan, sources=list(unsolved.values()))
        ).dropna(subset="tilt")
        for name, reached, hessian in (
            rated.groupBy("source").agg(F.sum(rate * words), F.sum(curvature)).collect()
        ):
            entry, (low, high) = unsolved[name], brackets[name]
            gradient = reached - entry.target
            if abs(gradient) <= _TOLERANCE * entry.target:
                solved.append(unsolved.pop(name))
                continue
            brackets[name] = low, high = (
                (low, entry.tilt) if gradient > 0 else (entry.tilt, high)
            )
            step = entry.tilt - gradient / hessian if hessian else math.inf
            # Ten digits hide the order in which the sums were added up, so that reruns agree.
            unsolved[name] = replace(
                entry,
                tilt=float(f"{step if low < step < high else (low + high) / 2:.9e}"),
            )
    raise ArithmeticError(f"the rates of {len(unsolved)} sources did not converge")


def _compute_cutoffs(rows: DataFrame, plan: MixPlan) -> MixPlan:
    """The last priority to round up in each source. A large source is summed in slices, never in one task."""
    missing = F.first("target") - F.sum(F.floor("rate") * F.col("size"))
    rated = _with_sampling_rate(rows, plan)
    gaps = rated.groupBy(F.col("source").alias("gap_source")).agg(
        missing.alias("missing")
    )
    candidates = (
        rated.select("source", "size", _rounding_priority(plan.seed).alias("priority"))
        .filter(F.col("priority").isNotNull())
        .groupBy("source", "priority")
        .agg(F.sum("size").alias("words"))
    )
    sliced = range_partition_rows(candidates, ["source"], ["priority"])
    summed = with_running_aggregates(
        sliced, ["source"], ["priority"], {"before": (F.sum, F.col("words"))}
    )
    fitting = summed.join(
        F.broadcast(gaps), F.col("source").eqNullSafe(F.col("gap_source"))
    ).filter(F.coalesce("before", F.lit(0)) + F.col("words") / 2 <= F.col("missing"))
    cutoffs = dict(fitting.groupBy("source").agg(F.max("priority")).collect())
    return replace(
        plan,
        sources=[
            replace(entry, cutoff=cutoffs.get(entry.source)) for entry in plan.sources
        ],
    )


def _with_copy_counts(sized: DataFrame, plan: MixPlan) -> DataFrame:
    rated = _with_sampling_rate(
        pack(sized, doc_id=F.col("doc_id"), **_source_and_size()), plan
    )
    rounded_up = F.coalesce(
        _rounding_priority(plan.seed) <= F.col("cutoff"), F.lit(False)
    )
    copies = (F.floor("rate") + rounded_up.cast("int")).cast("int")
    return rated.withColumn("copies", copies).withColumn(
        "taken", F.col("copies") * F.col("size")
    )


def _with_sampling_rate(rows: DataFrame, plan: MixPlan) -> DataFrame:
    entries = F.from_json(
        F.lit(json.dumps([asdict(entry) for entry in plan.sources])), _PLAN_SCHEMA
    )
    table = (
        rows.sparkSession.range(0, 1, 1, 1)
        .select(F.inline(entries))
        .withColumnRenamed("source", "planned")
    )
    joined = rows.join(
        F.broadcast(table), F.col("source").eqNullSafe(F.col("planned")), "left"
    )
    rate = F.least(F.exp(F.col("tilt") * F.col("size")), F.lit(float(plan.max_copies)))
    return joined.withColumn(
        "rate", F.when(F.col("tilt").isNull(), 0.0).otherwise(rate)
    )


def _rounding_priority(seed: int) -> Column:
    """The log odds of a hashed draw less those of the rate's fraction; null for a whole rate."""
    draw = (
        F.pmod(F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(_HASH_RANGE)) + 0.5
    ) / _HASH_RANGE
    fraction = F.col("rate") - F.floor("rate")
    return F.log(draw) - F.log1p(-draw) - F.log(fraction) + F.log1p(-fraction)


def _source_and_size() -> dict[str, Column]:
    return {
        "source": F.col("source").cast("string"),
        "size": F.coalesce(F.col("size").cast("long"), F.lit(0)),
    }
