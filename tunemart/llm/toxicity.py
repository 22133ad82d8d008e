"""Toxicity scoring with two Kneser-Ney language models, trained on toxic and non-toxic texts respectively.

A text's evidence is its log-likelihood ratio under the two models, normalised by word count. Both are
interpolated Kneser-Ney bigram models that back off to the same continuation counts, pooled across classes.
A word gets its own vocabulary symbol if it is frequent or strongly associated with one class. Any other word maps
to its stem if that stem is discriminative, or else to a shared rare-word symbol, to avoid overfitting to noise.
Logistic calibration converts the evidence into a score.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemart.llm.words import (
    TokenizedTexts,
    iter_chunk_slices,
    split_batches,
    sorted_distinct,
)
from tunemart.llm.workers import prepare_workers
from tunemart.session import materialize, materialize_measuring

MAX_EXAMPLES = 250_000
DISCOUNT = 0.75
STEM_LENGTHS = (6, 5, 4)

# Minimum frequency ratio between the classes and minimum G statistic (p = 0.0001) for a word to be discriminative.
MIN_LEAN, MIN_G = 8.0, 15.0

# A word is frequent if its bigram with an equally frequent word has this expected count in the minority class.
MIN_EXPECTED_BIGRAMS = 5

# Evidence beyond this many nats per word is log-scaled, so that outliers don't flatten the calibration curve.
EVIDENCE_SCALE = 0.01

_RARE, _FIRST_SYMBOL = 0, 1
_STEM_MARK = "*"
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)


@dataclass(frozen=True)
class SparseBigramTable:
    """A bigram lookup table whose memory use is linear in the vocabulary size and the number of stored bigrams.

    Bigram (a, b) has the key `a * len(by_first) + b`. Bigrams in the sorted `keys` array have explicit `values`;
    all others fall back to `by_first[a] + by_second[b]`.
    """

    keys: np.ndarray
    values: np.ndarray
    by_first: np.ndarray
    by_second: np.ndarray

    def __getitem__(self, pairs: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
        first, second = pairs
        fallback = self.by_first[first] + self.by_second[second]
        if not len(self.keys):
            return fallback
        keys = first.astype(np.int64) * len(self.by_first) + second
        indices = np.searchsorted(self.keys[:-1], keys)
        return np.where(self.keys[indices] == keys, self.values[indices], fallback)

    def __sub__(self, other: SparseBigramTable) -> SparseBigramTable:
        """Return the element-wise difference. Both tables must have the same keys."""
        by_first = self.by_first - other.by_first
        by_second = self.by_second - other.by_second
        return SparseBigramTable(
            self.keys, self.values - other.values, by_first, by_second
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained toxicity model. `log_ratios[a, b]` is log P(b | a, toxic) - log P(b | a, non-toxic)."""

    symbols: pa.Array
    log_ratios: SparseBigramTable
    slope: float = 1.0
    intercept: float = 0.0

    def score(self, docs: DataFrame, name: str = "score") -> DataFrame:
        """Add or replace a column with the probability that each document is toxic.

        The score depends only on `text`, so identical texts get identical scores. A null text, or one
        without words, gets the calibrated score for zero evidence.
        """
        log_odds = (
            self.slope * _scale_evidence(self.evidence(docs.sparkSession))
            + self.intercept
        )
        return docs.withColumn(name, 1 / (1 + F.exp(-log_odds)))

    def evidence(self, spark: SparkSession) -> Column:
        """Return the per-word log-likelihood ratio of `text`, counting every occurrence of each bigram."""
        prepare_workers(spark)
        broadcast_model = spark.sparkContext.broadcast((self.symbols, self.log_ratios))

        @F.arrow_udf("double")
        def log_ratio_per_word(texts: pa.Array) -> pa.Array:
            symbols, log_ratios = broadcast_model.value
            mean_log_ratios = np.zeros(len(texts))
            for chunk in iter_chunk_slices(texts):
                bigrams = _WordBigrams.of(texts[chunk])
                totals = np.bincount(
                    bigrams.text,
                    log_ratios[bigrams.as_symbols(symbols)],
                    chunk.stop - chunk.start,
                )
                mean_log_ratios[chunk] = totals / np.maximum(bigrams.words.counts, 1)
            return pa.array(mean_log_ratios)

        return log_ratio_per_word("text")


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> ToxicityModel:
    """Train a model on the documents labelled 1 or 0 in `labels` (`doc_id`, `toxic`).

    Up to `max_examples` labelled ids per class are sampled by hash and broadcast to avoid shuffling the corpus.
    The vocabulary includes every qualifying word and stem, and only observed bigrams are stored.

    Null ids and labels are ignored, and an id with conflicting labels is toxic. Texts are deduplicated per class.
    Each word bigram is counted once per example, so that a text of one repeated word cannot dominate a class.
    If either class has no words, every text gets the same score. Other columns are ignored.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    sampled = F.broadcast(_sample_training_examples(labels, max_examples))
    examples = materialize(
        docs.select("doc_id", "text")
        .join(sampled, "doc_id")
        .select("text", "toxic")
        .distinct()
    )
    symbols = _select_vocabulary(examples)

    partial_counts = examples.mapInArrow(
        partial(_count_bigrams, symbols), "cell bigint, pairs bigint"
    )
    counts = partial_counts.groupBy("cell").agg(F.sum("pairs").alias("pairs")).toArrow()
    vocab_size = len(symbols) + _FIRST_SYMBOL
    non_toxic, toxic = sparse_kneser_ney(
        counts["cell"].to_numpy(), counts["pairs"].to_numpy(), vocab_size
    )
    model = ToxicityModel(symbols, toxic - non_toxic)

    # Safe to collect: evidence is a mean of bounded log ratios, so its rounded values have low cardinality.
    histogram = examples.groupBy(
        F.round(_scale_evidence(model.evidence(spark)), 2), F.col("toxic").cast("int")
    ).count()
    slope, intercept = _fit_calibration_curve(np.array(sorted(histogram.collect())))
    return replace(model, slope=slope, intercept=intercept)


def sparse_kneser_ney(
    flat_indices: np.ndarray, counts: np.ndarray, vocab_size: int
) -> list[SparseBigramTable]:
    """Estimate log P(symbol | previous symbol) per class from sparse (class, first symbol, second symbol) counts."""
    classes, bigrams = np.divmod(flat_indices, vocab_size * vocab_size)
    keys, key_indices = np.unique(bigrams, return_inverse=True)
    counts_by_class = np.zeros((2, len(keys)))
    counts_by_class[classes, key_indices] = counts
    first, second = np.divmod(keys, vocab_size)
    pooled = np.bincount(second, minlength=vocab_size) + 1
    tables = []
    for class_counts in counts_by_class:
        continuations = np.bincount(second[class_counts > 0], minlength=vocab_size)
        backoff, _ = _apply_absolute_discounting(
            continuations, np.zeros(vocab_size, int), 1, pooled / pooled.sum()
        )
        probs, backoff_weights = _apply_absolute_discounting(
            class_counts, first, vocab_size, backoff[second]
        )
        tables.append(
            SparseBigramTable(
                keys, np.log(probs), np.log(backoff_weights), np.log(backoff)
            )
        )
    return tables


def kneser_ney(counts: np.ndarray) -> np.ndarray:
    """Return dense P(symbol | class, previous symbol) from dense (class, first symbol, second symbol) counts."""
    tables = sparse_kneser_ney(
        np.flatnonzero(counts), counts[counts != 0], counts.shape[-1]
    )
    return np.exp([table[tuple(np.indices(counts.shape[1:]))] for table in tables])


def _apply_absolute_discounting(
    counts: np.ndarray, context: np.ndarray, n_contexts: int, backoff: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Subtract `DISCOUNT` from each count and redistribute that mass by `backoff`. Unseen contexts back off fully.

    Returns the smoothed probability for each count and the backoff weight for each context.
    """
    totals = np.bincount(context, counts, n_contexts)
    weights = np.where(
        totals > 0, DISCOUNT * np.bincount(context, counts > 0, n_contexts), 1
    ) / np.maximum(totals, 1)
    return (
        np.maximum(counts - DISCOUNT, 0) / np.maximum(totals, 1)[context]
        + weights[context] * backoff,
        weights,
    )


@dataclass(frozen=True)
class _WordBigrams:
    """The word bigrams of a batch of texts. Code -1 marks the start of a text and maps to the rare-word symbol."""

    words: TokenizedTexts
    text: np.ndarray
    first: np.ndarray
    second: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> _WordBigrams:
        words = _tokenize(texts)
        prev_codes = np.roll(words.codes, 1)
        prev_codes[words.starts[:-1][words.counts > 0]] = -1
        return cls(
            words,
            np.repeat(np.arange(len(texts)), words.counts),
            prev_codes,
            words.codes,
        )

    def once_per_text(self) -> _WordBigrams:
        shape = (
            len(self.words.counts),
            len(self.words.distinct) + 1,
            len(self.words.distinct) + 1,
        )
        keys = np.ravel_multi_index((self.text, self.first + 1, self.second), shape)
        text_ids, first, second = np.unravel_index(sorted_distinct(keys), shape)
        return _WordBigrams(self.words, text_ids, first - 1, second)

    def as_symbols(self, symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = self.words.distinct.cast(pa.string())
        stems = [
            pc.utf8_replace_slice(words, length, 2**30, _STEM_MARK)
            for length in STEM_LENGTHS
        ]
        vocab_indices = pc.coalesce(
            *(pc.index_in(form, symbols) for form in [words, *stems])
        )
        symbol_ids = np.append(
            pc.add(vocab_indices, _FIRST_SYMBOL).fill_null(_RARE).to_numpy(), _RARE
        )
        return symbol_ids[self.first], symbol_ids[self.second]


def _tokenize(texts: pa.Array) -> TokenizedTexts:
    """Lowercase the texts and split them on whitespace and ASCII punctuation."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    _, offsets, data = lowered.buffers()
    cleaned = pa.py_buffer(data.to_pybytes().translate(_PUNCTUATION_TO_SPACE))
    return TokenizedTexts.split(
        pa.Array.from_buffers(lowered.type, len(lowered), [None, offsets, cleaned])
    )


def _sample_training_examples(labels: DataFrame, per_class: int) -> DataFrame:
    valid_labels = labels.select("doc_id", F.col("toxic").cast("boolean")).dropna()
    deduped = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    non_toxic, toxic = (
        deduped.filter(F.col("toxic") == label)
        .orderBy(F.xxhash64("doc_id"))
        .limit(per_class)
        for label in (False, True)
    )
    return non_toxic.union(toxic)


def _select_vocabulary(examples: DataFrame) -> pa.Array:
    """Return a sorted vocabulary of frequent words, discriminative words and discriminative stems."""
    metrics = ("uses", "toxic", "ordinary")
    sums = [F.sum(name).alias(name) for name in metrics]
    counts = examples.mapInArrow(
        _count_words, "symbol string, uses bigint, toxic bigint, ordinary bigint"
    )
    words, totals = materialize_measuring(
        counts.groupBy("symbol").agg(*sums), **{m: F.sum(m) for m in metrics}
    )
    if not totals["toxic"] or not totals["ordinary"]:
        return pa.array([], pa.string())
    toxic_share = totals["toxic"] / (totals["toxic"] + totals["ordinary"])
    is_frequent = F.col("uses") >= math.sqrt(
        MIN_EXPECTED_BIGRAMS * totals["uses"] / min(toxic_share, 1 - toxic_share)
    )
    is_discriminative = _g_statistic(toxic_share) >= MIN_G
    stems = F.array(
        *(
            F.concat(F.substring("symbol", 1, length), F.lit(_STEM_MARK))
            for length in STEM_LENGTHS
        )
    )
    stemmed = words.filter(~is_frequent).withColumn(
        "symbol", F.explode(F.array_distinct(stems))
    )
    vocab = words.filter(is_frequent | is_discriminative).union(
        stemmed.groupBy("symbol").agg(*sums).filter(is_discriminative)
    )
    return (
        vocab.select("symbol")
        .toArrow()["symbol"]
        .combine_chunks()
        .cast(pa.string())
        .sort()
    )


def _g_statistic(toxic_share: float) -> Column:
    """Return the G statistic of a symbol's per-class counts, or 0 if its frequency ratio is below `MIN_LEAN`."""
    total = F.col("toxic") + F.col("ordinary")
    rates = {
        "toxic": F.col("toxic") / toxic_share,
        "ordinary": F.col("ordinary") / (1 - toxic_share),
    }
    statistic = sum(
        2 * F.col(name) * F.coalesce(F.log(rate / total), F.lit(0.0))
        for name, rate in rates.items()
    )
    return F.when(
        F.greatest(*rates.values()) >= MIN_LEAN * F.least(*rates.values()), statistic
    ).otherwise(0.0)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield each word's occurrence count and per-class document frequency for every chunk."""
    for batch in split_batches(batches):
        words = _tokenize(batch["text"])
        vocab_size = len(words.distinct)
        text_word_keys = sorted_distinct(
            np.repeat(np.arange(len(batch)), words.counts) * vocab_size + words.codes
        )
        text_ids, word_ids = np.divmod(text_word_keys, max(vocab_size, 1))
        is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)[text_ids]
        codes_by_metric = {
            "uses": words.codes,
            "toxic": word_ids[is_toxic],
            "ordinary": word_ids[~is_toxic],
        }
        columns = {
            name: np.bincount(codes, minlength=vocab_size)
            for name, codes in codes_by_metric.items()
        }
        yield pa.record_batch({"symbol": words.distinct, **columns})


def _count_bigrams(
    symbols: pa.Array, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield bigram counts for every chunk, keyed by flattened (class, first symbol, second symbol) index."""
    vocab_size = len(symbols) + _FIRST_SYMBOL
    for batch in split_batches(batches):
        bigrams = _WordBigrams.of(batch["text"]).once_per_text()
        classes = batch["toxic"].cast(pa.int8()).to_numpy()[bigrams.text]
        flat_indices = np.ravel_multi_index(
            (classes, *bigrams.as_symbols(symbols)), (2, vocab_size, vocab_size)
        )
        unique_indices, counts = np.unique(flat_indices, return_counts=True)
        yield pa.record_batch({"cell": unique_indices, "pairs": counts})


def _scale_evidence(evidence: Column) -> Column:
    return F.asinh(evidence / EVIDENCE_SCALE)


def _fit_calibration_curve(
    histogram: np.ndarray, ridge: float = 1e-3, iterations: int = 200
) -> tuple[float, float]:
    """Fit a logistic regression's slope and intercept to (evidence, label, count) rows using damped Newton steps."""
    evidence, label, count = histogram.reshape(-1, 3).T
    features = np.column_stack([evidence, np.ones_like(evidence)])
    coefficients = np.zeros(2)
    for _ in range(iterations):
        probs = (1 + np.tanh(features @ coefficients / 2)) / 2
        gradient = features.T @ (count * (probs - label)) + ridge * coefficients
        hessian = (
            features.T * (count * probs * (1 - probs))
        ) @ features + ridge * np.eye(2)
        coefficients -= np.linalg.solve(hessian, gradient) / 2
    return float(coefficients[0]), float(coefficients[1])
