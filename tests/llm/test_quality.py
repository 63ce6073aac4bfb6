import numpy as np
import pytest
from pyspark.sql import functions as F
from tests.support import make_df
from tripmill.llm.quality import (
    MAX_PRIOR_STRENGTH,
    host_and_section,
    score_quality,
    estimate_prior_strength,
)
from tripmill.llm.queries import read_corpus_table, site_levels
from tripmill.llm.text_classifier import FEATURES, TextClassifier, train_text_classifier

GOOD, BAD, UNCLEAR = "7" * 60, "A" * 60, ""


def make_char_classifier():
    """Build a classifier that scores digits high, uppercase low and empty text as neutral."""
    weights = {"digit": 12.0, "upper_case": -12.0}
    return TextClassifier(np.array([weights.get(name, 0.0) for name in FEATURES]), 0.0)


def make_labels_df(spark, rows):
    return make_df(spark, rows, "doc_id long, quality int")


def test_predicts_held_out_labels(spark, large_tables):
    docs, labels = (
        read_corpus_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    classifier = train_text_classifier(
        docs, labels.filter("doc_id % 2 = 0"), max_examples=1000
    )
    held_out_df = labels.filter("doc_id % 2 = 1").select(
        "doc_id", (F.col("quality") == 1).alias("good")
    )
    scored_df = score_quality(docs, classifier, site_levels()).join(
        held_out_df, "doc_id"
    )
    keep_rates = dict(
        scored_df.groupBy("good").agg(F.avg(F.col("keep").cast("int"))).collect()
    )
    assert keep_rates[True] > 0.99 and keep_rates[False] < 0.03


def test_ambiguous_texts_use_site_prior_and_sparse_sites_shrink_to_parent(spark):
    sections = {
        "good.test/a": [GOOD] * 30,
        "good.test/b": [GOOD] * 27 + [BAD] * 3,
        "good.test/spam": [BAD] * 20,
        "bad.test/a": [BAD] * 30,
        "bad.test/b": [BAD] * 27 + [GOOD] * 3,
        "fine.test/a": [GOOD] * 20,
        "tiny.test/a": [BAD],
    }
    probe_sites = [*sections, "good.test/new", "bad.test/new", "new.test/a"]
    rows = [
        (f"https://{site}/x", text)
        for site, texts in sections.items()
        for text in texts
    ]
    rows += [(f"https://{site}/probe", UNCLEAR) for site in probe_sites]
    docs = make_df(spark, rows, "url string, text string")
    levels = host_and_section(F.col("url"))
    scored_rows = score_quality(
        docs, make_char_classifier(), levels, id_col="url"
    ).collect()

    assert all(
        row.keep == (row.text_quality > 0.5)
        for row in scored_rows
        if row.doc_id.endswith("/x")
    )
    quality = {
        row.doc_id[8:].removesuffix("/probe"): row.quality for row in scored_rows
    }
    assert quality["new.test/a"] == pytest.approx(0.5)
    assert (
        quality["good.test/spam"]
        < 0.5
        < quality["good.test/new"]
        < quality["good.test/a"]
    )
    assert (
        quality["bad.test/a"] < quality["bad.test/new"] < quality["tiny.test/a"] < 0.5
    )


@pytest.mark.parametrize("strength", [5, 50])
def test_recovers_beta_prior_strength(spark, strength):
    rng = np.random.default_rng(strength)
    rows = []
    for parent, mean in enumerate((0.3, 0.7)):
        sizes = rng.integers(1, 200, 1500)
        good_counts = rng.binomial(
            sizes, rng.beta(mean * strength, (1 - mean) * strength, len(sizes))
        )
        rows += [
            (parent, size, float(count), float(count))
            for size, count in zip(sizes, good_counts)
        ]
    sites_df = make_df(
        spark, rows, "parent long, documents long, total double, squares double"
    )
    assert estimate_prior_strength(sites_df) == pytest.approx(strength, rel=0.15)
    assert estimate_prior_strength(sites_df.limit(1)) == MAX_PRIOR_STRENGTH
