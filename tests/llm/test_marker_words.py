import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tripmill.llm.marker_words import train_marker_words
from tripmill.llm.quality import score_quality
from tripmill.llm.queries import read_corpus_table, site_levels
from tripmill.llm.text_classifier import train_text_classifier

# Synthetic insults used as test data.
INSULTS = ("grumbler", "blörk")


def test_drops_toxic_and_keeps_clean_held_out_documents(spark, large_tables):
    docs, labels = (
        read_corpus_table(spark, large_tables, name) for name in ("documents", "labels")
    )
    train_labels = labels.filter("doc_id % 4 != 0")
    classifier = train_text_classifier(docs, train_labels)
    toxic_words = train_marker_words(docs, train_labels)
    held_out_df = labels.filter("doc_id % 4 = 0 AND quality = 1").drop("quality")
    scored_df = score_quality(docs, classifier, site_levels(), toxic_words=toxic_words)
    keep_rates_df = (
        scored_df.join(held_out_df, "doc_id")
        .groupBy("toxic")
        .agg(F.avg(F.col("keep").cast("int")))
    )
    keep_rates = dict(keep_rates_df.collect())
    assert keep_rates[0] > 0.99 and keep_rates[1] < 0.15
