"""Named queries that run each corpus operator on a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsloom.functions.text import digest
from newsloom.llm import (
    bpe,
    language_id,
    language_model,
    mixing,
    recipes,
    search,
    simhash,
    toxicity,
    url_filter,
)
from newsloom.llm.batches import spool_in_batches
from newsloom.llm.columns import in_fold, sanitized_text
from newsloom.llm.tables import read_documents, read_table
from newsloom.llm.url_filter import ALLOW, BLOCK, Rule
from newsloom.llm.word_counts import SLICE_BYTES, count_tokens, unigram_scores
from newsloom.operators.joins import skew_join
from newsloom.session import spool, repartition_if_small

URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbours of every 50th embedding by quantized inner product, excluding self-matches."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = spool(
        embeddings.select(
            "vec_id", search.quantize(F.col("embedding"), 256).alias("vector")
        )
    )
    return search.search_top_k(
        search.build_index(vectors), vectors.filter(F.col("vec_id") % 50 == 0), k=5
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a Bloom filter bigram model and an exact unigram baseline."""
    docs = read_documents(spark, data_dir).select(
        "doc_id", in_fold(2, 7).alias("held_out"), "text"
    )
    training_docs = docs.filter(~F.col("held_out"))
    counts = count_tokens(training_docs)
    # Compute the two scores in separate passes so that no task holds both models in memory.
    keyed = docs.withColumn("digest", digest(sanitized_text()))
    baseline = unigram_scores(keyed, counts)
    scored = language_model.with_log_probability(
        keyed, language_model.fit_language_model(training_docs)
    )
    scores = spool_in_batches(
        scored.groupBy("digest").agg(F.max("score").alias("score")), SLICE_BYTES
    )
    train_tokens = F.lit(counts.tokens).cast("long").alias("train_tokens")
    return skew_join(baseline, scores, ["digest"]).select(
        "doc_id", "held_out", "n_tokens", "n_known", train_tokens, "base_score", "score"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and toxic spans, holding out the labels of a third of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 3)
    model = toxicity.fit_from_document_labels(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = toxicity.with_toxicity(repartition_if_small(docs), model, threshold=0.7)
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "spans"
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the per-document copy and word counts needed to reach the target source weights."""
    doc_sizes = spool(
        mixing.with_size(read_documents(spark, data_dir)).select(
            "doc_id", "source", "size"
        )
    )
    doc_copies = mixing.with_copies(doc_sizes, recipes.plan_default_mix(doc_sizes))
    return doc_copies.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "rate", "copies"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, using boosted trees on its text statistics."""
    docs = read_table(spark, data_dir, "documents")
    scored = recipes.score_with_classifier(
        repartition_if_small(docs), docs, read_table(spark, data_dir, "labels")
    )
    return scored.select(
        "doc_id",
        recipes.is_classifier_holdout().alias("held_out"),
        "score",
        "predicted",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's primary language and language mix, training on two thirds of the documents."""
    docs = read_documents(spark, data_dir)
    held_out = in_fold(1, 3)
    predictions = language_id.with_language(
        docs, language_id.fit_language_profiles(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages"
    )


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the SHA-256 digests of its token ids and decoded text."""
    vocabulary = bpe.Vocabulary.load()
    encoded = bpe.with_token_ids(
        read_documents(spark, data_dir), vocabulary, packed=True
    )
    digests = F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return bpe.with_decoded_text(encoded, vocabulary).select(
        "doc_id", "n_tokens", *digests
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark each page as allowed or blocked using :data:`URL_RULES`, falling back to a spam URL classifier."""
    pages = read_table(spark, data_dir, "pages")
    dictionary = url_filter.build_page_dictionary(repartition_if_small(pages))
    tokenized = spool(
        url_filter.with_url_tokens(pages.select("page_id", "url"), dictionary).drop(
            "url"
        )
    )
    classifier = url_filter.fit_url_classifier(tokenized, url_filter.host_has_word())
    verdicts = url_filter.with_verdict(tokenized, URL_RULES, classifier)
    return verdicts.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability", "tokens"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, similarity to documents labelled high quality, and filter flags."""
    docs = read_documents(spark, data_dir).select("doc_id", "text")
    verdicts = recipes.evaluate_quality_rules(
        docs, read_table(spark, data_dir, "labels")
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return verdicts.select("doc_id", *count_columns, "base_failed", "kept", "log_ratio")
