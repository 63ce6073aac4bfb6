"""Build a training mix from raw documents: filter, deduplicate, decontaminate and mix.

Each stage is a function of ``(spark, docs, sf_dir)``. ``docs`` is the output of the previous stage,
and ``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables.
The first four stages only remove rows. Null text is treated as empty, a null source or language
forms its own group, extra columns pass through, and empty input produces empty output. Rows without
an id can be removed only as exact duplicates. See the operators' docstrings for details.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmill.llm.corpus import store
from tripmill.llm.decontamination import drop_contaminated
from tripmill.llm.exact_dedup import drop_exact_duplicates
from tripmill.llm.jaccard_join import drop_near_duplicates
from tripmill.llm.marker_words import train_marker_words
from tripmill.llm.mixing import count_words, mix_sources
from tripmill.llm.quality import drop_low_quality
from tripmill.llm.queries import (
    TRAINING_RECIPE,
    mixing_levels,
    read_corpus_table,
    site_levels,
)
from tripmill.llm.text_classifier import train_text_classifier
from tripmill.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove toxic documents and those classified as low quality from their text and source."""
    labels = read_corpus_table(spark, sf_dir, "labels")
    classifier = train_text_classifier(docs, labels)
    toxic_words = train_marker_words(docs, labels)
    return drop_low_quality(docs, classifier, site_levels(), toxic_words=toxic_words)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest id. Also collapses identical rows."""
    return drop_exact_duplicates(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id per near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that share ten consecutive words with a benchmark item."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to the recipe's weights, adding ``epoch`` and ``order``."""
    return mix_sources(
        docs, mixing_levels(), count_words(F.col("text")), TRAINING_RECIPE
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", remove_exact_copies),
    ("ngram_jaccard_join", remove_near_duplicates),
    ("benchmark_decontamination", decontaminate),
    ("source_mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each output to the shared directory."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "--input", required=True, help="folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="new Parquet folder for the mix"
    )
    args = parser.parse_args()
    run(build_session(), args.input).write.parquet(args.output)


if __name__ == "__main__":
    main()
