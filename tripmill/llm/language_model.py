"""Train a hidden Markov model (HMM) with Baum-Welch on all training texts, and score texts with it.

Texts are split on ASCII whitespace, A to Z are lower-cased, and one end token is appended to each.
The most frequent tokens each get their own HMM symbol. All others share one rare-word symbol, whose
probability is divided among them by their exact counts. Every word thus has its own probability,
while the broadcast data has a fixed size and the full word counts stay in a distributed table.

Each text is one sequence regardless of length, and a null or blank text is just the end token.
Duplicate texts are each counted. Documents with a null id are dropped, and duplicate ids resolve to
the maximum text. Other columns are ignored. With no training texts, every token is unknown and
scores 0.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmill.llm.corpus import store, texts_by_id
from tripmill.llm.hidden_markov import HiddenMarkovModel
from tripmill.llm.text_arrays import iter_text_blocks, get_text_buffers
from tripmill.llm.vector_sums import sum_over_partitions

STATES = 8
ITERATIONS = 4
SMOOTHING = 0.1

# Symbols are stored in 16 bits and only short words become symbols, which caps the broadcast size.
MAX_SYMBOL_WORDS = (1 << 16) - 1
MAX_SYMBOL_BYTES = 64

END_TOKEN = ""
TOKEN_BLOCK_BYTES = 4 << 20
SCORE_SCHEMA = "doc_id long, n_tokens long, symbol_base double, symbol_score double, rare_words array<string>"

CountAdder = Callable[[np.ndarray, np.ndarray, HiddenMarkovModel], None]


@dataclass(frozen=True)
class LanguageModel:
    """A trained HMM with its vocabulary and token counts.

    ``word_counts`` covers every training token. ``symbol_counts`` are smoothed, with the rare-word
    symbol last.
    """

    word_counts: DataFrame
    train_tokens: int
    symbol_words: pa.Array
    symbol_counts: np.ndarray
    chain: HiddenMarkovModel


def _tokenize(texts: pa.Array) -> pa.ListArray:
    """Tokenize texts, appending a space so the split ends with an empty string (the end token)."""
    padded = pc.binary_join_element_wise(
        pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
    )
    return pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(padded))


def _tokens_to_symbols(tokens: pa.ListArray, symbol_words: pa.Array) -> np.ndarray:
    return (
        pc.index_in(tokens.values, symbol_words).fill_null(len(symbol_words)).to_numpy()
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, TOKEN_BLOCK_BYTES):
        counts = _tokenize(block["text"]).values.value_counts()
        yield pa.record_batch(counts.flatten(), ["word", "count"])


def _encode(
    symbol_words: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, TOKEN_BLOCK_BYTES):
        tokens = _tokenize(block["text"])
        symbols = _tokens_to_symbols(tokens, symbol_words).astype(np.uint16)
        sequences = np.split(symbols, tokens.offsets.to_numpy()[1:-1])
        yield pa.record_batch(
            {"symbols": [sequence.tobytes() for sequence in sequences]}
        )


def _seed_counts(
    symbols: np.ndarray, offsets: np.ndarray, counts: HiddenMarkovModel
) -> None:
    """Initialise the counts by assigning each text to one state based on its most frequent word.

    States with similar initial values take many iterations to diverge. This initialisation makes
    them roughly correspond to languages or registers from the start.
    """
    rare_symbol = len(counts.emission) - 1
    n_states = len(counts.initial)
    for sequence in np.split(symbols, offsets[1:-1]):
        unique_symbols, frequencies = np.unique(sequence, return_counts=True)
        state = (
            int(
                unique_symbols[np.argmax(frequencies * (unique_symbols != rare_symbol))]
            )
            % n_states
        )
        counts.initial[state] += 1
        counts.transition[state] += 1
        counts.transition[state, state] += len(sequence)
        counts.emission[unique_symbols, state] += frequencies


def _reestimate(
    sequences: DataFrame,
    add_counts: CountAdder,
    n_states: int,
    symbol_counts: np.ndarray,
) -> HiddenMarkovModel:
    """Run one Baum-Welch step: compute counts per partition, then sum and normalise them.

    Each state also gets emission pseudocounts, averaging one per symbol and following the corpus
    distribution, so that a state with little data falls back to the unigram model.
    """
    size = (1 + n_states + len(symbol_counts)) * n_states

    def count_partition(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
        vector = np.zeros(size)
        for batch in batches:
            data, offsets = get_text_buffers(batch["symbols"])
            counts = HiddenMarkovModel.from_vector(vector, n_states)
            add_counts(data.view(np.uint16), offsets // 2, counts)
        return vector

    counts = HiddenMarkovModel.from_vector(
        sum_over_partitions(sequences, count_partition, size), n_states
    )
    initial = counts.initial + 1
    transition = counts.transition + 1
    emission = counts.emission + (symbol_counts / symbol_counts.mean())[:, None]
    return HiddenMarkovModel(
        initial / initial.sum(),
        transition / transition.sum(axis=1, keepdims=True),
        emission / emission.sum(axis=0),
    )


def train_language_model(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    states: int = STATES,
    iterations: int = ITERATIONS,
    symbol_words: int = MAX_SYMBOL_WORDS,
) -> LanguageModel:
    """Count all tokens, then fit the HMM. Vocabulary frequency ties break lexicographically."""
    if states < 1 or not 0 <= symbol_words <= MAX_SYMBOL_WORDS:
        raise ValueError(
            f"states must be at least 1, and symbol_words 0 to {MAX_SYMBOL_WORDS}."
        )
    texts = texts_by_id(docs, id_col, text_col).select("text")
    partial_counts = texts.mapInArrow(_count_words, "word string, count long")
    word_counts = store(
        partial_counts.groupBy("word").agg(F.sum("count").alias("count")), "words"
    )
    n_tokens, n_distinct_words = word_counts.agg(
        F.zeroifnull(F.sum("count")), F.count("*")
    ).first()

    short_words = word_counts.filter(F.octet_length("word") <= MAX_SYMBOL_BYTES)
    top_words = (
        short_words.orderBy(F.desc("count"), "word").limit(symbol_words).toArrow()
    )
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    vocab = top_words["word"].combine_chunks().cast(pa.string())
    vocab_counts = top_words["count"].to_numpy()
    rare_count = (
        n_tokens
        - vocab_counts.sum()
        + SMOOTHING * (n_distinct_words - len(vocab_counts) + 1)
    )
    symbol_counts = np.append(vocab_counts + SMOOTHING, rare_count)

    sequences = store(
        texts.mapInArrow(partial(_encode, vocab), "symbols binary"), "sequences"
    )
    chain = _reestimate(sequences, _seed_counts, states, symbol_counts)
    for _ in range(iterations):
        float32_chain = HiddenMarkovModel(
            *(param.astype(np.float32) for param in chain)
        )
        chain = _reestimate(
            sequences, float32_chain.add_expected_counts, states, symbol_counts
        )
    return LanguageModel(word_counts, n_tokens, vocab, symbol_counts, chain)


def _score_symbols(
    symbol_words: pa.Array,
    log10_shares: np.ndarray,
    chain: HiddenMarkovModel,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in iter_text_blocks(batches, TOKEN_BLOCK_BYTES):
        tokens = _tokenize(block["text"])
        symbols = _tokens_to_symbols(tokens, symbol_words)
        offsets = tokens.offsets.to_numpy().astype(np.int64)
        rare_idx = np.flatnonzero(symbols == len(symbol_words))
        rare_words = pa.ListArray.from_arrays(
            rare_idx.searchsorted(offsets), tokens.values.take(rare_idx)
        )
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"],
                "n_tokens": np.diff(offsets),
                "symbol_base": np.add.reduceat(log10_shares[symbols], offsets[:-1]),
                "symbol_score": chain.log10_likelihoods(symbols, offsets),
                "rare_words": rare_words,
            }
        )


def score_texts(
    docs: DataFrame,
    model: LanguageModel,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score`` and ``score`` per document.

    ``score`` is the exact log10 probability of the text under the model. ``base_score`` is its
    log10 probability under a unigram model that adds ``SMOOTHING`` to every count, including that
    of one unknown word. ``n_known`` counts the tokens seen in training. Only rare words are joined
    with their counts, which avoids join skew from frequent words. Empty input returns no rows.
    """
    log10_shares = np.log10(model.symbol_counts / model.symbol_counts.sum())
    score_batches = partial(
        _score_symbols, model.symbol_words, log10_shares, model.chain
    )
    scored = store(
        texts_by_id(docs, id_col, text_col).mapInArrow(score_batches, SCORE_SCHEMA),
        "scores",
    )
    rare_word_prob = (F.zeroifnull("count") + SMOOTHING) / float(
        model.symbol_counts[-1]
    )
    rare_scores = (
        scored.select("doc_id", F.explode("rare_words").alias("word"))
        .join(model.word_counts.hint("merge"), "word", "left")
        .groupBy("doc_id")
        .agg(F.sum(F.log10(rare_word_prob)), F.count_if(F.isnull("count")))
        .toDF("doc_id", "rare_score", "unknown")
    )
    return scored.join(rare_scores, "doc_id", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("n_tokens") - F.zeroifnull("unknown")).alias("n_known"),
        (F.col("symbol_base") + F.zeroifnull("rare_score")).alias("base_score"),
        (F.col("symbol_score") + F.zeroifnull("rare_score")).alias("score"),
    )
