"""Logistic regression classifier over language-independent, document-level text features."""

import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import store
from tripmill.llm.text_arrays import (
    SPLIT_AT_WHITESPACE,
    tokenize,
    iter_text_blocks,
    get_text_buffers,
)

MAX_EXAMPLES = 50_000
L2_PENALTY = 1.0
NEWTON_STEPS = 50

# The fraction of bytes in each class is a feature. Any other ASCII byte counts as a symbol.
BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": b" \t",
    "line_break": b"\r\n",
    "punctuation": b".,;:'\"()-?",
}
WORD_FEATURES = ("repeats_last_word", "repeats_word_before_last", "repeats_any_word")
FEATURES = (*BYTE_CLASSES, "symbol", *WORD_FEATURES, "log_word_length", "log_words")

# Smooth features as if plain words were appended, so very short texts don't get extreme values.
PADDING_WORDS = 8
PADDING = b"word " * PADDING_WORDS


def _classify_byte(byte: int) -> int:
    in_class = [byte in class_bytes for class_bytes in BYTE_CLASSES.values()]
    return [*in_class, True].index(True)


BYTE_CLASS_TABLE = bytes(map(_classify_byte, range(256)))


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return a matrix with one row of ``FEATURES`` per text. Texts must be non-null."""
    data, offsets = get_text_buffers(texts)
    n_bytes = np.diff(offsets)
    n_classes = len(BYTE_CLASSES) + 1
    bin_idx = np.repeat(np.arange(len(texts)) * n_classes, n_bytes)
    bin_idx += np.frombuffer(data.tobytes().translate(BYTE_CLASS_TABLE), np.uint8)
    class_counts = np.bincount(bin_idx, minlength=len(texts) * n_classes).reshape(
        -1, n_classes
    )
    class_counts += np.bincount(
        list(PADDING.translate(BYTE_CLASS_TABLE)), minlength=n_classes
    )

    words = tokenize(texts, SPLIT_AT_WHITESPACE)
    text_idx = np.repeat(np.arange(len(texts)), words.counts)
    keys = text_idx << 36 | (words.hashes >> 28).view(np.int64)
    repeat_counts = [
        np.bincount(
            text_idx[lag:][ordered[lag:] == ordered[:-lag]], minlength=len(texts)
        )
        for ordered, lag in ((keys, 1), (keys, 2), (np.sort(keys), 1))
    ]
    return np.column_stack(
        (
            class_counts / (n_bytes + len(PADDING))[:, None],
            *(count / (words.counts + PADDING_WORDS) for count in repeat_counts),
            np.log((n_bytes + len(PADDING)) / (words.counts + PADDING_WORDS)),
            np.log1p(words.counts),
        )
    )


class TextClassifier(NamedTuple):
    weights: np.ndarray
    bias: float

    def log_odds(self, texts: pa.Array) -> np.ndarray:
        return extract_text_features(texts) @ self.weights + self.bias


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> TextClassifier:
    """Fit a logistic regression on standardized features using Newton's method.

    L2 regularization keeps the weights finite when the examples are linearly separable.
    """
    if not len(labels):
        return TextClassifier(np.zeros(len(FEATURES)), 0.0)
    mean = features.mean(axis=0)
    scale = features.std(axis=0) + 0.01
    design = np.column_stack(((features - mean) / scale, np.ones(len(labels))))
    weights = np.zeros(design.shape[1])
    for _ in range(NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * probs * (1 - probs)) @ design + L2_PENALTY * np.eye(
            len(weights)
        )
        step = np.linalg.solve(
            hessian, design.T @ (labels - probs) - L2_PENALTY * weights
        )
        weights += step / max(1, np.abs(step).max())
        if np.abs(step).max() < 1e-8:
            break
    coefficients = weights[:-1] / scale
    return TextClassifier(coefficients, float(weights[-1] - coefficients @ mean))


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches):
        features = pa.array(list(extract_text_features(block["text"])))
        yield block.drop_columns("text").append_column("features", features)


def sample_labelled_docs(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    id_col: str,
    text_col: str,
    size: int,
) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``label`` for the ``size`` labelled ids with lowest hashes.

    ``labels`` contains the id and a 0 or 1 label. Null labels and labels with no matching document
    are ignored, and multiple labels for one id are averaged. Null text is treated as empty.
    """
    texts = docs.select(id_col, F.coalesce(text_col, F.lit(""))).toDF("doc_id", "text")
    sample = (
        labels.select(
            F.col(id_col).alias("doc_id"),
            F.col(label_col).cast("double").alias("label"),
        )
        .dropna()
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    return texts.join(F.broadcast(store(sample, "sample")), "doc_id")


def train_text_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    id_col: str = "doc_id",
    text_col: str = "text",
    max_examples: int = MAX_EXAMPLES,
) -> TextClassifier:
    """Train on up to ``max_examples`` labelled documents selected by :func:`sample_labelled_docs`.

    Examples are deduplicated by id. With no examples, the model always predicts probability 0.5.
    """
    examples = sample_labelled_docs(
        docs, labels, label_col, id_col, text_col, max_examples
    )
    schema = f"{examples.drop('text').schema.toDDL()}, features array<double>"
    featurized = examples.mapInArrow(_featurize_batches, schema).groupBy(
        "doc_id", "label"
    )
    table = (
        featurized.agg(F.max("features").alias("features")).toArrow().sort_by("doc_id")
    )
    features = table["features"].combine_chunks().flatten().to_numpy()
    return _fit_logistic_regression(
        features.reshape(-1, len(FEATURES)), table["label"].to_numpy()
    )
