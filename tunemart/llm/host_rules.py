"""Document-level quality rules and host-level quality filtering.

Two base rules reject a document outright: it is too short, or it is mostly repeated text. Three soft rules
would give false positives on an individual poem or code listing, so they only count towards the host's failure
rate. That rate is smoothed towards the global rate with a beta prior fitted to the corpus, so a small host is
not rejected for two bad pages, while a large host's rate is dominated by its own documents.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemart.llm.columns import extract_all_matches, evaluate_once, text_or_empty
from tunemart.operators.joins import lookup_join
from tunemart.session import materialize, materialize_measuring

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"

# Lower and upper bounds on the prior strength, as a pseudo-count of documents.
WEAKEST_PRIOR, STRONGEST_PRIOR = 2.0, 1e6


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. The first two define the base rules, and the last applies to hosts."""

    min_words: int = 50
    max_repeat_word_percent: int = 50
    max_symbols_per_word: float = 0.1
    max_duplicate_line_share: float = 0.3
    mean_word_length: tuple[float, float] = (3.0, 10.0)
    max_host_failure_rate: float = 0.5

    def base_failed(self) -> Column:
        """Return whether the counts from `compute_text_statistics` violate a base rule."""
        n_words = F.col("n_words")
        return (n_words < self.min_words) | (
            100 * F.col("n_repeat_words") > self.max_repeat_word_percent * n_words
        )

    def any_failed(self) -> Column:
        """Return whether the counts from `compute_text_statistics` violate any rule."""
        n_words, (min_length, max_length) = F.col("n_words"), self.mean_word_length
        return (
            self.base_failed()
            | (F.col("n_symbols") > self.max_symbols_per_word * n_words)
            | (F.col("n_dup_lines") > self.max_duplicate_line_share * F.col("n_lines"))
            | ~F.col("word_chars").between(min_length * n_words, max_length * n_words)
        )


def extract_host(url: Column | str) -> Column:
    """Return the URL's lowercase host without a leading `www.`, or null if it has no host."""
    return F.regexp_replace(F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^www\.", "")


def evaluate_document_quality(
    docs: DataFrame, host: Column | str = "source", rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return one row per document with its text statistics, document and host results, and a `kept` flag.

    A document is kept unless it is `base_failed` or its host is rejected. Documents without a host are filtered
    by the base rules only, and have a null `host_failure_rate`. Duplicate rows are counted and returned separately.
    Empty input gives an empty result. Columns other than `doc_id`, `text` and the host are ignored.
    """
    failure_flags = {
        "base_failed": rules.base_failed(),
        "any_failed": rules.any_failed(),
    }
    doc_stats = materialize(
        compute_text_statistics(docs, host).withColumns(failure_flags)
    )
    host_quality = evaluate_host_quality(doc_stats, rules.max_host_failure_rate).drop(
        "documents", "failures"
    )
    joined = lookup_join(doc_stats, host_quality, "host").fillna(
        {"host_rejected": False}
    )
    is_kept = ~F.col("base_failed") & ~F.col("host_rejected")
    return joined.select(
        *doc_stats.columns, "host_failure_rate", "host_rejected", is_kept.alias("kept")
    )


def compute_text_statistics(
    docs: DataFrame, host: Column | str = "source"
) -> DataFrame:
    """Return each document's `doc_id`, `host` and full-text counts. All counts are 0 for null or empty text.

    - `n_words`, `word_chars`: words delimited by ASCII whitespace, and their total length in code points.
    - `n_symbols`: characters that match `SYMBOL_PATTERN`.
    - `n_lines`, `n_dup_lines`: non-blank lines, and those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated trigram, including its first occurrence.
    """
    host = F.col(host) if isinstance(host, str) else host
    texts = docs.select("doc_id", host.alias("host"), text_or_empty().alias("text"))
    tokenized = (
        texts.withColumn(
            "lines",
            evaluate_once(
                F.filter(F.split("text", "\n"), lambda line: line.rlike(WORD_PATTERN))
            ),
        )
        .withColumn("words", evaluate_once(extract_all_matches("text", WORD_PATTERN)))
        .withColumn("windows", evaluate_once(_sorted_trigrams(F.col("words"))))
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length(F.concat_ws("", "words")),
        "n_symbols": F.regexp_count("text", F.lit(SYMBOL_PATTERN)),
        "n_lines": F.size("lines"),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_trigram_words(F.col("windows")),
    }
    return tokenized.select(
        "doc_id",
        "host",
        *(count.cast("long").alias(name) for name, count in counts.items()),
    )


def evaluate_host_quality(doc_results: DataFrame, max_failure_rate: float) -> DataFrame:
    """Aggregate `any_failed` by non-null `host` into counts, a smoothed `host_failure_rate` and `host_rejected`."""
    host_counts = (
        doc_results.dropna(subset="host")
        .groupBy("host")
        .agg(
            F.count("*").alias("documents"), F.count_if("any_failed").alias("failures")
        )
    )
    hosts, moments = materialize_measuring(
        host_counts,
        hosts=F.count("*"),
        documents=F.sum("documents"),
        failures=F.sum("failures"),
        squared_sizes=F.sum(F.pow("documents", 2)),
        squared_rates=F.sum(F.pow("failures", 2) / F.col("documents")),
    )
    alpha, beta = _fit_beta_prior(**moments) if moments["hosts"] else (1.0, 1.0)
    rate = (F.col("failures") + alpha) / (F.col("documents") + alpha + beta)
    return hosts.withColumns(
        {"host_failure_rate": rate, "host_rejected": rate > max_failure_rate}
    )


def _fit_beta_prior(
    hosts: int,
    documents: int,
    failures: int,
    squared_sizes: float,
    squared_rates: float,
) -> tuple[float, float]:
    """Fit a beta prior on the hosts' true failure rates by the method of moments (Kleinman, 1973).

    The more overdispersed the observed rates, the weaker the prior. If dispersion cannot be estimated,
    as with a single host or one document per host, the weakest prior is used.
    """
    mean = (failures + 0.5) / (documents + 1)
    overdispersion = (squared_rates - failures**2 / documents) / (
        mean * (1 - mean)
    ) - (hosts - 1)
    max_overdispersion = documents - squared_sizes / documents - (hosts - 1)
    if max_overdispersion < 0.5:
        strength = WEAKEST_PRIOR
    elif overdispersion <= 0:
        strength = STRONGEST_PRIOR
    else:
        strength = min(
            max(max_overdispersion / overdispersion - 1, WEAKEST_PRIOR), STRONGEST_PRIOR
        )
    return mean * strength, (1 - mean) * strength


def _sorted_trigrams(words: Column) -> Column:
    """Return the 64-bit hash and start index of each word trigram, sorted so that equal trigrams are adjacent."""

    def build_trigram(word: Column, start: Column) -> Column:
        return F.struct(
            F.xxhash64(word, words[start + 1], words[start + 2]).alias("run"),
            start.alias("start"),
        )

    return F.sort_array(
        F.transform(
            F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))), build_trigram
        )
    )


def _count_repeated_trigram_words(trigrams: Column) -> Column:
    def is_repeated(trigram: Column, i: Column) -> Column:
        return (trigram["run"] == F.get(trigrams, i - 1)["run"]) | (
            trigram["run"] == F.get(trigrams, i + 1)["run"]
        )

    positions = F.transform(
        F.filter(trigrams, is_repeated)["start"],
        lambda start: F.array(start, start + 1, start + 2),
    )
    return F.size(F.array_distinct(F.flatten(positions)))
