"""A toxicity classifier trained with positive-unlabelled (PU) learning.

No labelled negatives are required. The loss on non-toxic text is estimated as the loss on
unlabelled text minus the contribution of its toxic fraction. The estimate is constrained to be
non-negative, since a negative value indicates overfitting. See Kiryo et al., "Positive-unlabeled
learning with non-negative risk estimator" (2017).

Features are the densities of words and word prefixes (stems), which generalize across inflections.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    count_if,
    desc,
    expr,
    lit,
    xxhash64,
)

from emberline.llm.texts import (
    Batches,
    list_array,
    map_chunks,
    map_texts,
    struct_array,
    whole_text,
)
from emberline.llm.words import TokenizedTexts, index_in
from emberline.workspace import stage

_STEM_LENGTHS = (3, 4, 5, 6)

# Density is occurrences per this many words. It is also added to each length to smooth short texts.
_DENSITY_WORDS = 100
_MAX_DENSITY = 2.0

# Candidate features need this many toxic texts and this ratio of observed to expected density.
_MIN_TOXIC_TEXTS = 2
_MIN_ENRICHMENT = 1.5

_TRAINING_STEPS = 400
_LEARNING_RATE = 0.3
_L1_PENALTY = 2e-3


class ToxicityModel(NamedTuple):
    """A logistic model with one non-negative weight per feature."""

    features: pa.Array
    weights: np.ndarray
    bias: float


class DensityMatrix(NamedTuple):
    """A sparse text-by-feature matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def weighted_sums(self, weights: np.ndarray) -> np.ndarray:
        """Compute ``X @ weights``, returning one value per text."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def feature_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Compute ``X.T @ row_weights``, returning one value per feature."""
        return np.bincount(
            self.columns, self.values * row_weights[self.rows], self.shape[1]
        )


def fit_toxicity_model(
    docs: DataFrame,
    confirmed_toxic: DataFrame,
    prior: float,
    max_toxic: int = 4_000,
    max_unlabelled: int = 16_000,
    max_features: int = 512,
) -> ToxicityModel:
    """Fit a model with the ``doc_id``s in ``confirmed_toxic`` as positives and ``docs`` as unlabelled.

    ``prior`` is the fraction of all documents that are toxic. Training uses a deterministic sample
    of at most ``max_toxic`` and ``max_unlabelled`` documents with a non-null id, deduplicated by id
    and text. Only the densities of at most ``max_features`` features are collected to the driver.
    If there are no confirmed examples, the model predicts the prior for every text.
    """
    sample = stage(
        _sample_training_set(docs, confirmed_toxic, max_toxic, max_unlabelled)
    )
    features = _select_features(sample, max_features)
    if len(features) == 0:
        return ToxicityModel(features, np.zeros(0), _logit(prior))

    entries_type = "array<struct<column: int, value: float>>"
    examples = sample.select(
        "toxic",
        "unlabelled",
        map_texts(partial(_extract_sparse_entries, features), entries_type, "text"),
        "doc_id",
    )
    toxic, unlabelled, entries, _ = examples.toArrow().sort_by("doc_id").columns
    columns, values = map(np.asarray, pc.list_flatten(entries).flatten())
    rows = np.asarray(pc.list_parent_indices(entries))
    matrix = DensityMatrix(rows, columns, values, (len(entries), len(features)))
    weights, bias = minimize_pu_risk(
        matrix, np.asarray(toxic), np.asarray(unlabelled), prior
    )
    return ToxicityModel(features.filter(weights > 0), weights[weights > 0], bias)


def predict_toxicity(model: ToxicityModel, text: Column | str = "text") -> Column:
    """Return a toxicity score from 0 to 1. Null texts and texts with no features score lowest."""
    return map_texts(partial(_score_batch, model), "double", text)


def minimize_pu_risk(
    matrix: DensityMatrix, is_toxic: np.ndarray, is_unlabelled: np.ndarray, prior: float
) -> tuple[np.ndarray, float]:
    """Fit the weights and bias by projected gradient descent on the non-negative logistic risk."""
    positive_weights = prior * is_toxic / is_toxic.sum()
    negative_weights = is_unlabelled / is_unlabelled.sum() - positive_weights
    penalty = _L1_PENALTY * prior / np.sqrt(is_toxic.sum())

    parameters = np.append(np.zeros(matrix.shape[1]), _logit(prior))
    first_moment = np.zeros_like(parameters)
    second_moment = 0.0
    for step in range(1, _TRAINING_STEPS + 1):
        margins = matrix.weighted_sums(parameters[:-1]) + parameters[-1]
        probabilities = _sigmoid(margins)
        margin_gradients = positive_weights * (probabilities - 1)
        if negative_weights @ np.logaddexp(0, margins) >= 0:
            margin_gradients += negative_weights * probabilities
        else:
            # True risk cannot be negative, so the model has overfitted. Reverse this term's gradient.
            margin_gradients = -negative_weights * probabilities
        gradient = np.append(
            matrix.feature_sums(margin_gradients) + penalty, margin_gradients.sum()
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * np.square(gradient).max()
        parameters -= (
            _LEARNING_RATE
            * first_moment
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters[:-1], float(parameters[-1])


def _sample_training_set(
    docs: DataFrame, confirmed_toxic: DataFrame, max_toxic: int, max_unlabelled: int
) -> DataFrame:
    def sample_ids(df: DataFrame, max_rows: int, flag_col: str) -> DataFrame:
        ids = df.select("doc_id").dropna().distinct()
        return (
            ids.orderBy(xxhash64("doc_id"))
            .limit(max_rows)
            .withColumn(flag_col, lit(True))
        )

    flag_aggs = [
        bool_or(flag_col).alias(flag_col) for flag_col in ("toxic", "unlabelled")
    ]
    sampled_ids = sample_ids(confirmed_toxic, max_toxic, "toxic").unionByName(
        sample_ids(docs, max_unlabelled, "unlabelled"), allowMissingColumns=True
    )
    return (
        docs.select("doc_id", whole_text().alias("text"))
        .join(broadcast(sampled_ids.fillna(False)), "doc_id")
        .groupBy("doc_id")
        .agg(F.min("text").alias("text"), *flag_aggs)
        .groupBy("text")
        .agg(F.min("doc_id").alias("doc_id"), *flag_aggs)
    )


def _select_features(sample: DataFrame, max_features: int) -> pa.Array:
    """Select the features most overrepresented in toxic texts, ranked by Poisson deviance."""
    n_toxic, n_unlabelled = sample.select(
        count_if("toxic"), count_if("unlabelled")
    ).first()
    sums_schema = (
        "feature string, toxic_texts double, in_toxic double, in_unlabelled double"
    )
    expected = (F.sum("in_unlabelled") + 1) * (n_toxic / max(n_unlabelled, 1))
    top_features = (
        map_chunks(sample, _sum_densities, sums_schema)
        .groupBy("feature")
        .agg(
            F.sum("toxic_texts").alias("texts"),
            F.sum("in_toxic").alias("seen"),
            expected.alias("expected"),
        )
        .filter(f"texts >= {_MIN_TOXIC_TEXTS} AND seen >= {_MIN_ENRICHMENT} * expected")
        .withColumn(
            "surprise", expr("round(seen * ln(seen / expected) - seen + expected, 6)")
        )
        .orderBy(desc("surprise"), "feature")
        .limit(max_features)
    )
    return top_features.toArrow()["feature"].combine_chunks()


def _sum_densities(chunks: Batches) -> Batches:
    for chunk in chunks:
        tokens = TokenizedTexts.of_letters(chunk["text"])
        features = _extract_features(tokens.vocabulary).drop_null().unique()
        matrix = _build_density_matrix(tokens, features)
        toxic = np.asarray(chunk["toxic"])
        unlabelled = np.asarray(chunk["unlabelled"])
        sums = {
            "toxic_texts": np.bincount(
                matrix.columns, toxic[matrix.rows], len(features)
            ),
            "in_toxic": matrix.feature_sums(toxic),
            "in_unlabelled": matrix.feature_sums(unlabelled),
        }
        if len(features):
            yield pa.record_batch({"feature": features} | sums)


def _extract_features(vocabulary: pa.Array) -> pa.Array:
    """Return all words followed by their stems of each length. A trailing "." marks a whole word."""
    lengths = pc.utf8_length(vocabulary)
    stems = [
        pc.if_else(pc.less(lengths, n), None, pc.utf8_slice_codeunits(vocabulary, 0, n))
        for n in _STEM_LENGTHS
    ]
    return pa.concat_arrays([pc.binary_join_element_wise(vocabulary, ".", ""), *stems])


def _build_density_matrix(tokens: TokenizedTexts, features: pa.Array) -> DensityMatrix:
    n_variants = len(_STEM_LENGTHS) + 1
    feature_ids = (
        index_in(_extract_features(tokens.vocabulary), features)
        .reshape(n_variants, -1)
        .T
    )
    word_ids, variant_ids = np.nonzero(feature_ids >= 0)
    word_features = TokenizedTexts(
        features, feature_ids[word_ids, variant_ids], word_ids, len(tokens.vocabulary)
    )
    matches, term_counts = tokens.replaced(word_features).distinct()
    values = (
        _DENSITY_WORDS * term_counts / (tokens.counts()[matches.rows] + _DENSITY_WORDS)
    )
    shape = (tokens.n_texts, len(features))
    return DensityMatrix(
        matches.rows, matches.codes, np.minimum(values, _MAX_DENSITY), shape
    )


def _extract_sparse_entries(features: pa.Array, texts: pa.Array) -> pa.Array:
    rows, columns, values, _ = _build_density_matrix(
        TokenizedTexts.of_letters(texts), features
    )
    entries = struct_array(
        column=columns.astype(np.int32), value=values.astype(np.float32)
    )
    return list_array(np.bincount(rows, minlength=len(texts)), entries)


def _score_batch(model: ToxicityModel, texts: pa.Array) -> pa.Array:
    matrix = _build_density_matrix(TokenizedTexts.of_letters(texts), model.features)
    return pa.array(_sigmoid(matrix.weighted_sums(model.weights) + model.bias))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def _logit(probability: float) -> float:
    clipped = np.clip(probability, 1e-6, 1 - 1e-6)
    return float(np.log(clipped / (1 - clipped)))
