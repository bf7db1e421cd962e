"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are invented words."""

from statistics import fmean

import numpy as np
import pytest

from emberline.llm import queries
from emberline.llm.toxicity import (
    DensityMatrix,
    fit_toxicity_model,
    minimize_pu_risk,
    predict_toxicity,
)
from tests.llm.corpus import EDGE_CASE_ROWS, make_df, make_documents, generate_text


def score_toxicity(docs, model):
    return np.array([row[0] for row in docs.select(predict_toxicity(model)).collect()])


def test_detects_unlabelled_toxic_texts_and_unseen_inflections(spark):
    insults = ["zorgle zorgled", "Zorglish! grufx", "grufxy, GRUFX"]
    texts = [
        f"{generate_text(n, 80)} {insults[n % 3] if n % 5 == 0 else ''}"
        for n in range(600)
    ]
    docs = make_df(spark, make_documents(texts))
    model = fit_toxicity_model(
        docs, docs.filter("doc_id % 20 = 0"), prior=0.2, max_unlabelled=500
    )
    assert (score_toxicity(docs, model) >= 0.5).tolist() == [
        n % 5 == 0 for n in range(600)
    ]
    assert (
        score_toxicity(make_df(spark, make_documents(["you zorgling grufxer"])), model)[
            0
        ]
        >= 0.5
    )


def test_negative_class_risk_stays_non_negative():
    # Each text has a unique feature, so the model could memorize the labelled positives.
    n, is_toxic = 200, np.arange(200) < 10
    matrix = DensityMatrix(np.arange(n), np.arange(n), np.ones(n), (n, n))
    weights, bias = minimize_pu_risk(matrix, is_toxic, ~is_toxic, prior=0.3)
    negative_class_loss = np.logaddexp(0, weights + bias)
    assert (
        negative_class_loss[~is_toxic].mean()
        - 0.3 * negative_class_loss[is_toxic].mean()
        > -0.05
    )


def test_edge_case_scores_are_in_range_and_empty_texts_score_lowest(odd_docs):
    scores = score_toxicity(
        odd_docs, fit_toxicity_model(odd_docs, odd_docs.filter("doc_id < 5"), prior=0.3)
    )
    assert len(scores) == len(EDGE_CASE_ROWS) and ((0 <= scores) & (scores <= 1)).all()
    assert scores[0] == scores[1] == scores.min()


def test_predicts_prior_without_positive_examples(odd_docs, no_docs):
    for docs in (odd_docs, no_docs):
        model = fit_toxicity_model(docs, no_docs, prior=0.1)
        assert score_toxicity(odd_docs, model) == pytest.approx(0.1)
    assert len(score_toxicity(no_docs, model)) == 0


def test_held_out_recall_and_false_positive_rate(spark, samples):
    sample_dir = str(samples / "sf0.1")
    labels_df = spark.read.parquet(f"{sample_dir}/labels.parquet")
    held_out_df = queries.toxicity_scores(spark, sample_dir).filter("held_out")
    predictions = held_out_df.join(labels_df, "doc_id").collect()
    assert fmean(row.predicted for row in predictions if row.toxic) > 0.9
    assert fmean(row.predicted for row in predictions if not row.toxic) < 0.01
