"""Rule-based document quality filtering and host-level blocking.

The raw failure rate is noisy for hosts with few documents, so rates are smoothed with empirical
Bayes: a beta prior is fitted across all hosts, and smaller hosts are shrunk more towards its mean.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    count_if,
    expr,
    lit,
    lower,
    regexp_replace,
    size,
    try_parse_url,
    when,
)

from emberline.llm.texts import map_texts, struct_array
from emberline.llm.words import TokenizedTexts, window_hashes
from emberline.operators.joins import lookup_join
from emberline.workspace import stage

REPEAT_WINDOW = 8

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_capital_words",
    "n_echo_words",
)

# Each rule is a SQL predicate over the metric columns that is true when a document fails.
QUALITY_RULES = {
    "too_short": "n_words < 20",
    "repetitive": "100 * n_repeat_words > 30 * n_words",
    "full_of_symbols": "100 * n_symbols > 25 * n_words",
    "shouting": "100 * n_capital_words > 50 * n_words",
    "stuttering": "100 * n_echo_words > 50 * n_words",
}

_SYMBOL_PATTERN = r"[#*$%&|<>]"

# Prior strength ranges from one document up to this cap, reached if hosts differ only by chance.
_MAX_PRIOR_STRENGTH = 1000.0


class BetaPrior(NamedTuple):
    """Pseudo-counts of failed and passed documents added to each host's observed counts."""

    failed: float
    passed: float


def extract_domain(url: Column | str) -> Column:
    """Return a URL's lowercase host without a leading ``www.`` or ``m.``, or null if it has none."""
    return regexp_replace(lower(try_parse_url(url, lit("HOST"))), r"\A(?:www|m)\.", "")


def compute_text_metrics(text: Column | str = "text") -> Column:
    """Compute quality metrics, splitting words on ASCII whitespace. All are 0 for blank text.

    ``n_dup_lines`` counts non-blank lines that duplicate an earlier line. ``n_repeat_words`` counts
    words covered by an 8-gram that occurs more than once in the text. ``n_echo_words`` counts words
    equal to the previous word, which catches runs too short to produce a repeated 8-gram.
    """
    fields = ", ".join(f"{name}: bigint" for name in METRIC_COLUMNS)
    return map_texts(_compute_metrics_batch, f"struct<{fields}>", text)


def evaluate_documents(
    docs: DataFrame,
    host: Column | str = "source",
    rules: Mapping[str, str] = QUALITY_RULES,
    max_host_rate: float = 0.5,
) -> DataFrame:
    """Return each row's ``doc_id``, ``host``, metrics, ``failed_rules`` and filter results.

    A row is ``kept`` if it passes every rule and its host is not blocked; see
    :func:`evaluate_hosts`. Rows with a null host are evaluated on the rules alone. Duplicate rows
    are each counted and returned.
    """
    failed_rules = array(
        *(when(expr(predicate), name) for name, predicate in rules.items())
    )
    metrics_df = stage(
        docs.select("doc_id", host, compute_text_metrics())
        .toDF("doc_id", "host", "measures")
        .select("doc_id", "host", "measures.*")
        .withColumn("failed_rules", array_compact(failed_rules))
    )
    host_stats = evaluate_hosts(metrics_df, max_host_rate).select(
        "host", "host_rate", "host_blocked"
    )
    return (
        lookup_join(metrics_df, host_stats, ["host"])
        .fillna({"host_blocked": False})
        .withColumn("kept", expr("size(failed_rules) = 0 AND NOT host_blocked"))
    )


def evaluate_hosts(metrics_df: DataFrame, max_host_rate: float = 0.5) -> DataFrame:
    """Count documents and failures per host, blocking hosts whose smoothed rate is too high."""
    host_counts = stage(
        metrics_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            count("*").alias("n_docs"),
            count_if(size("failed_rules") > 0).alias("n_failed"),
        )
    )
    prior = fit_prior(host_counts)
    rate = (col("n_failed") + prior.failed) / (
        col("n_docs") + prior.failed + prior.passed
    )
    return host_counts.withColumns(
        {"host_rate": rate, "host_blocked": rate > max_host_rate}
    )


def fit_prior(host_counts: DataFrame) -> BetaPrior:
    """Fit a beta-binomial model to ``n_failed`` out of ``n_docs`` by the method of moments."""
    n_hosts, mean, variance, sampling_noise = host_counts.selectExpr(
        "count(*)",
        "avg(n_failed / n_docs)",
        "var_samp(n_failed / n_docs)",
        "avg(1 / n_docs)",
    ).first()
    if n_hosts < 2 or sampling_noise == 1 or not 0 < mean < 1:
        return BetaPrior(1.0, 1.0)
    # Only between-host variance in excess of sampling noise is attributed to the prior.
    correlation = (variance / (mean * (1 - mean)) - sampling_noise) / (
        1 - sampling_noise
    )
    strength = 1 / min(max(correlation, 1 / (_MAX_PRIOR_STRENGTH + 1)), 1 / 2) - 1
    return BetaPrior(round(mean * strength, 6), round((1 - mean) * strength, 6))


def _compute_metrics_batch(texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of(texts)
    metrics = {
        "n_words": words.counts(),
        "word_chars": words.totals(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.totals(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN)
        ),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": _count_repeated_words(words),
        "n_capital_words": words.totals(pc.utf8_is_upper(words.vocabulary)),
        "n_echo_words": _count_consecutive_duplicates(words),
    }
    return struct_array(
        **{name: metrics[name].astype(np.int64) for name in METRIC_COLUMNS}
    )


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = TokenizedTexts.from_lists(pc.split_pattern(texts, "\n"))
    has_word = pc.invert(pc.ascii_is_space(lines.vocabulary))
    distinct_lines, _ = lines.distinct()
    return lines.totals(has_word) - distinct_lines.totals(has_word)


def _count_consecutive_duplicates(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(2)
    return words.counts(starts[words.codes[starts] == words.codes[starts + 1]])


def _count_repeated_words(words: TokenizedTexts) -> np.ndarray:
    starts = words.window_starts(REPEAT_WINDOW)
    # Add the row index so that identical n-grams in different texts get different keys.
    keys = (
        window_hashes(words.hashes(), REPEAT_WINDOW) + words.rows.astype(np.uint64)
    )[starts]
    _, ngram_ids, ngram_counts = np.unique(
        keys, return_inverse=True, return_counts=True
    )
    repeated_starts = starts[ngram_counts[ngram_ids] > 1]
    is_covered = np.zeros(len(words.rows), bool)
    for offset in range(REPEAT_WINDOW):
        is_covered[repeated_starts + offset] = True
    return words.counts(is_covered)
