"""Word-based language identification with backoff to progressively shorter character n-grams.

An in-vocabulary word adds its log frequency in each language to the text's score. An
out-of-vocabulary word adds the mean log frequency of its longest known n-grams. See Jauhiainen
et al., "HeLI, a word-based backoff method for language identification" (2016).
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exists, explode, expr, lit, log, sequence

from emberline.llm.texts import (
    Batches,
    list_array,
    map_chunks,
    map_texts,
    struct_array,
    whole_text,
)
from emberline.llm.words import TokenizedTexts, index_in, index_in_large_set
from emberline.operators.joins import LookupTable
from emberline.workspace import stage

UNDETERMINED = "und"

# Features are grouped by order: n for character n-grams, and this value for whole words.
_WHOLE_WORD_ORDER = 0

# A feature missing from a language gets a log frequency this far below the rarest retained one.
_ABSENCE_PENALTY = 1.0

_MIN_FREQUENCY = 1e-6


class FeatureTable(NamedTuple):
    """Sorted features, each listing ``(language, gain)``: log frequency minus the unseen score."""

    features: pa.Array
    gains: pa.ListArray


class LanguageModel(NamedTuple):
    """Sorted language names and one feature table per order."""

    languages: list[str]
    tables: list[FeatureTable]


def fit_language_model(
    docs: DataFrame, max_ngram: int = 4, max_entries: int = 2_000_000
) -> LanguageModel:
    """Fit a model from the word and n-gram counts of all documents with a non-null ``lang``.

    Each language keeps the features whose relative frequency meets a threshold. Frequencies sum to
    1 per language and order, so the threshold is chosen to cap the model size at ``max_entries``.
    Duplicate rows count each time. If no labelled text has letters, the model has no languages.
    """
    labelled_df = docs.filter("lang IS NOT NULL").select(
        "lang", whole_text().alias("text")
    )
    word_counts = stage(
        map_chunks(
            labelled_df, _count_words, "lang string, feature string, uses bigint"
        )
        .groupBy("lang", lit(_WHOLE_WORD_ORDER).alias("order"), "feature")
        .agg(F.sum("uses").alias("uses"))
    )
    counts = word_counts.unionByName(stage(_count_ngrams(word_counts, max_ngram)))
    totals = LookupTable(
        counts.groupBy("lang", "order").agg(F.sum("uses").alias("total")),
        ["lang", "order"],
    )
    threshold = max(totals.table.count() / max_entries, _MIN_FREQUENCY)
    frequency = col("uses") / col("total")
    gain = (log(frequency / threshold) + _ABSENCE_PENALTY).cast("float")
    entries = totals.attach_to(counts, "inner").filter(frequency >= threshold)
    return _build_model(
        entries.select("order", "feature", "lang", gain.alias("gain")), max_ngram
    )


def predict_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Predict a text's language as a struct of ``lang_pred``, ``score`` and ``n_words``.

    The score is the language's posterior probability times the fraction of words the model can
    score, so a text in an unknown script scores 0. Ties are broken by language name, ascending.
    Returns ``und`` with score 0 if the text has no letters or the model has no languages.
    """
    return_type = "struct<lang_pred: string, score: double, n_words: bigint>"
    return map_texts(partial(_predict_batch, model), return_type, text)


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.3
) -> DataFrame:
    """Keep rows whose language score is at least ``min_score``, scoring each row independently.

    A model with no languages cannot score texts, so it drops only those without letters.
    """
    threshold = min_score if model.languages else 0.0
    prediction = array(predict_language(model))
    return docs.filter(
        exists(prediction, lambda x: (x["n_words"] > 0) & (x["score"] >= threshold))
    )


def _count_words(chunks: Batches) -> Batches:
    for chunk in chunks:
        words = TokenizedTexts.of_letters(chunk["text"])
        languages = chunk["lang"].dictionary_encode()
        by_language, counts = words._replace(
            rows=languages.indices.to_numpy().astype(np.int64)[words.rows]
        ).distinct()
        yield pa.record_batch(
            {
                "lang": languages.dictionary.take(by_language.rows),
                "feature": words.vocabulary.take(by_language.codes),
                "uses": counts,
            }
        )


def _count_ngrams(word_counts: DataFrame, max_ngram: int) -> DataFrame:
    """Derive character n-gram counts from word counts. Spaces mark word boundaries."""
    padded_word = "if(order = 1, feature, concat(' ', feature, ' '))"
    ngrams = f"regexp_extract_all({padded_word}, concat('(?=(.{{', order, '}}))'), 1)"
    return (
        word_counts.withColumn("order", explode(sequence(lit(1), lit(max_ngram))))
        .withColumn("feature", explode(expr(ngrams)))
        .groupBy("lang", "order", "feature")
        .agg(F.sum("uses").alias("uses"))
    )


def _build_model(entries: DataFrame, max_ngram: int) -> LanguageModel:
    sorted_entries = entries.toArrow().sort_by(
        [("feature", "ascending"), ("lang", "ascending")]
    )
    languages = sorted_entries["lang"].unique().sort()
    tables = []
    for order in range(max_ngram + 1):
        order_entries = sorted_entries.filter(pc.field("order") == order)
        features, lengths = order_entries["feature"].value_counts().flatten()
        gains = struct_array(
            language=index_in(order_entries["lang"], languages),
            gain=order_entries["gain"].to_numpy(),
        )
        tables.append(FeatureTable(features, list_array(lengths, gains)))
    return LanguageModel(languages.to_pylist(), tables)


def _predict_batch(model: LanguageModel, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts.of_letters(texts)
    n_words = words.counts()
    labels = pa.array([UNDETERMINED] * len(texts))
    scores = np.zeros(len(texts))
    if model.languages:
        gains = _score_words(model, words.vocabulary)
        log_scores = np.array(
            [words.totals(language_gains) for language_gains in gains.T]
        )
        posterior = 1 / np.exp(log_scores - log_scores.max(axis=0)).sum(axis=0)
        scores = posterior * words.totals(gains.any(axis=1)) / np.maximum(n_words, 1)
        top_languages = pa.array(model.languages).take(log_scores.argmax(axis=0))
        labels = pc.if_else(n_words > 0, top_languages, labels)
    return struct_array(lang_pred=labels, score=scores, n_words=n_words)


def _score_words(model: LanguageModel, vocabulary: pa.Array) -> np.ndarray:
    """Score each word in every language, backing off from whole words to the longest n-grams."""
    gains = np.zeros((len(vocabulary), len(model.languages)), np.float32)
    pending = np.arange(len(vocabulary))
    for order in (_WHOLE_WORD_ORDER, *range(len(model.tables) - 1, 0, -1)):
        table = model.tables[order]
        word_idx, feature_idx = _match_features(
            vocabulary.take(pending), table.features, order
        )
        n_matches = np.bincount(word_idx, minlength=len(pending))
        entries = table.gains.take(feature_idx)
        word_idx = word_idx[pc.list_parent_indices(entries)]
        language, gain = map(np.asarray, entries.flatten().flatten())
        np.add.at(
            gains,
            (pending[word_idx], language),
            gain / n_matches[word_idx].astype(np.float32),
        )
        pending = pending[n_matches == 0]
    return gains


def _match_features(
    words: pa.Array, features: pa.Array, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and the index into ``features`` of each match of the given order."""
    if order == _WHOLE_WORD_ORDER:
        indices = index_in_large_set(words, features)
        return np.flatnonzero(indices >= 0), indices[indices >= 0]

    # Features never contain a newline, so an n-gram that spans two words cannot match.
    lines = (
        "".join(f" {word} \n" for word in words.to_numpy(zero_copy_only=False))
        + "\n" * order
    )
    code_points = np.frombuffer(lines.encode("utf-32-le"), "<u4")
    ngrams = sliding_window_view(code_points, order).copy().view(f"<U{order}").ravel()
    sorted_ngrams = features.to_numpy(zero_copy_only=False).astype(f"<U{order}")
    indices = np.searchsorted(sorted_ngrams, ngrams)
    matches = np.flatnonzero(np.append(sorted_ngrams, "")[indices] == ngrams)
    return np.cumsum(code_points == ord("\n"))[matches], indices[matches]
