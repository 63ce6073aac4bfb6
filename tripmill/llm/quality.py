"""Score each document's quality from its text and its site, using hierarchical empirical Bayes.

A classifier predicts the probability that each document is high quality. The mean probability of a
site, such as a host or a path on it, is shrunk towards its parent's mean, and a host's towards the
corpus mean. Sites with fewer documents are shrunk more. The prior strength is estimated from the
between-site variance at each level. The site's posterior then replaces the corpus prior in the
document's odds.

Toxic words are a separate filter: they reject a document regardless of its site's quality.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import store, exclude_ids
from tripmill.llm.marker_words import NO_MARKERS, MarkerWords
from tripmill.llm.text_arrays import iter_text_blocks
from tripmill.llm.text_classifier import TextClassifier
from tripmill.llm.urls import url_host, url_path
from tripmill.operators.lookup import join_lookup

MIN_QUALITY = 0.5
MAX_TOXICITY = 0.5

# Bounds on a prior's weight, in documents. The maximum represents zero between-site variance.
MIN_PRIOR_STRENGTH = 1.0
MAX_PRIOR_STRENGTH = 1e15

# Clip site priors to this confidence so that strong evidence in a text can override its site.
MAX_PRIOR_PROBABILITY = 0.99


def host_and_section(url: Column) -> list[Column]:
    """Return the two site levels of a URL: its host and the first directory of its path."""
    return [url_host(url), F.regexp_extract(url_path(url), "^/([^/]*)/", 1)]


def _score_batches(
    classifier: TextClassifier,
    toxic_words: MarkerWords,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        log_odds = pa.array(classifier.log_odds(block["text"]))
        scored = block.drop_columns("text").append_column("log_odds", log_odds)
        yield scored.append_column(
            "toxicity", pa.array(toxic_words.scores(block["text"]))
        )


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _logit(prior: Column) -> Column:
    clipped = F.least(
        F.greatest(prior, F.lit(1 - MAX_PRIOR_PROBABILITY)),
        F.lit(MAX_PRIOR_PROBABILITY),
    )
    return F.log(clipped / (1 - clipped))


def estimate_prior_strength(site_stats: DataFrame) -> float:
    """Estimate the prior weight of a parent's mean, in documents, by the method of moments.

    This is the within-site variance divided by the true variance between sites of the same parent.
    Each input row has a site's ``parent``, its number of ``documents``, and the sum (``total``) and
    sum of squares (``squares``) of their probabilities.
    """
    n_docs = F.col("documents").cast("double")
    total = F.col("total")
    explained = F.sum(total * total / n_docs)
    parent_stats = site_stats.groupBy("parent").agg(
        (F.sum("squares") - explained).alias("within"),
        (F.sum(n_docs) - F.count("*")).alias("within_freedom"),
        (explained - F.sum(total) ** 2 / F.sum(n_docs)).alias("between"),
        (F.count("*") - 1).alias("between_freedom"),
        (F.sum(n_docs) - F.sum(n_docs**2) / F.sum(n_docs)).alias("leverage"),
    )
    sums = parent_stats.agg(
        *(F.sum(name).alias(name) for name in parent_stats.columns[1:])
    ).first()
    if not sums.within_freedom or not sums.between_freedom:
        return MAX_PRIOR_STRENGTH
    within_variance = sums.within / sums.within_freedom
    between_variance = (
        sums.between - sums.between_freedom * within_variance
    ) / sums.leverage
    strength = within_variance / between_variance if between_variance > 0 else math.inf
    return min(max(strength, MIN_PRIOR_STRENGTH), MAX_PRIOR_STRENGTH)


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    site_levels: Sequence[Column],
    id_col: str = "doc_id",
    text_col: str = "text",
    min_quality: float = MIN_QUALITY,
    toxic_words: MarkerWords = NO_MARKERS,
) -> DataFrame:
    """Score each row's quality and toxicity, and flag whether to keep it.

    Returns ``doc_id``, ``text_quality``, ``site_prior``, ``quality``, ``toxicity`` and ``keep``.
    ``site_levels`` are ordered from coarsest to finest, as in :func:`host_and_section`.
    ``text_quality`` is the classifier's probability. ``site_prior`` is a leave-one-out estimate
    from the site's other documents, so a text is never counted twice. ``quality`` combines both.
    ``toxicity`` is the text's score from ``toxic_words``. ``keep`` is true when quality is at least
    ``min_quality`` and toxicity is at most ``MAX_TOXICITY``.

    Texts are never truncated, and null text is treated as empty. A null site is a regular site, and
    ids may be null. Duplicate rows are each scored and counted. Other columns are ignored, and
    empty input returns no rows. Sites are aggregated before the shuffle, so large ones add no skew.
    """
    site_keys, site_hash = {}, F.lit(0)
    for depth, level in enumerate(site_levels, start=1):
        site_hash = site_keys[f"site_{depth}"] = F.xxhash64(
            site_hash, level.isNull(), level
        )
    texts = docs.select(
        F.col(id_col).alias("doc_id"),
        F.coalesce(text_col, F.lit("")).alias("text"),
        *(key.alias(name) for name, key in site_keys.items()),
    )
    schema = f"{texts.drop('text').schema.toDDL()}, log_odds double, toxicity double"
    add_scores = partial(_score_batches, classifier, toxic_words)
    text_scores = store(texts.mapInArrow(add_scores, schema), "evidence")

    text_quality = _sigmoid(F.col("log_odds"))
    corpus_prior = F.lit(text_scores.agg(F.avg(text_quality)).first()[0]).cast("double")
    scored = text_scores.withColumn("site_prior", corpus_prior)
    parent_key = F.lit(0)
    for key in site_keys:
        site_stats = text_scores.groupBy(key).agg(
            F.min(parent_key).alias("parent"),
            F.count("*").alias("documents"),
            F.sum(text_quality).alias("total"),
            F.sum(text_quality**2).alias("squares"),
        )
        site_stats = store(site_stats, "sites")
        parent_key = F.col(key)
        prior_strength = estimate_prior_strength(site_stats)
        smoothed_total = (
            F.col("total") - text_quality + prior_strength * F.col("site_prior")
        )
        scored = (
            join_lookup(scored, site_stats.select(key, "documents", "total"), [key])
            .withColumn(
                "site_prior", smoothed_total / (F.col("documents") - 1 + prior_strength)
            )
            .drop("documents", "total")
        )

    site_adjustment = _logit(F.col("site_prior")) - _logit(corpus_prior)
    quality = _sigmoid(F.col("log_odds") + site_adjustment)
    return scored.select(
        "doc_id",
        text_quality.alias("text_quality"),
        "site_prior",
        quality.alias("quality"),
        "toxicity",
        ((quality >= min_quality) & (F.col("toxicity") <= MAX_TOXICITY)).alias("keep"),
    )


def drop_low_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    site_levels: Sequence[Column],
    id_col: str = "doc_id",
    text_col: str = "text",
    min_quality: float = MIN_QUALITY,
    toxic_words: MarkerWords = NO_MARKERS,
) -> DataFrame:
    """Drop every row whose id is rejected. Other rows, including null ids, are left unchanged."""
    scored = score_quality(
        docs, classifier, site_levels, id_col, text_col, min_quality, toxic_words
    )
    return exclude_ids(docs, scored.filter("NOT keep").select("doc_id"), id_col)
