"""Training data selection and model settings for corpus filtering and mixing.

Shared by the named queries and the corpus pipeline stages, so each query explains the decisions of its stage.
"""

from pyspark.sql import Column, DataFrame

from newsloom.llm import mixing
from newsloom.llm.columns import in_fold
from newsloom.llm.quality_classifier import fit_quality_classifier, with_quality_score
from newsloom.llm.quality_rules import fit_likelihood_ratios, with_quality_verdict
from newsloom.llm.samples import sample_labelled_docs

MAX_TRUSTED_TEXTS = 30_000
SOURCE_WEIGHTS = (5, 2, 1)


def evaluate_quality_rules(
    docs: DataFrame, labels: DataFrame, max_trusted: int = MAX_TRUSTED_TEXTS
) -> DataFrame:
    """Fit and apply the quality rules.

    The raw corpus is all of ``docs``; the target corpus is up to ``max_trusted`` documents labelled high quality.
    """
    trusted_docs = sample_labelled_docs(
        docs, labels.filter("quality = 1"), "quality", max_trusted
    )
    return with_quality_verdict(docs, fit_likelihood_ratios(docs, trusted_docs))


def is_classifier_holdout() -> Column:
    return in_fold(0, 5)


def score_with_classifier(
    docs: DataFrame, labelled_docs: DataFrame, labels: DataFrame
) -> DataFrame:
    """Train the quality classifier on ``labelled_docs`` with a 20% holdout, then score ``docs``."""
    forest = fit_quality_classifier(
        labelled_docs, labels.filter(~is_classifier_holdout())
    )
    return with_quality_score(docs, forest, threshold=0.3)


def plan_default_mix(doc_sizes: DataFrame) -> mixing.MixPlan:
    """Allocate the corpus word count across sources by cycling :data:`SOURCE_WEIGHTS`, capped at three copies."""
    return mixing.plan_mix(
        doc_sizes,
        mixing.assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS),
        share=1.0,
        max_copies=3,
    )
