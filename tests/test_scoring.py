"""Tests for batch and streaming scoring with pretrained and newly trained models. All texts are synthetic."""

import math

import numpy as np
import pytest
from onnxruntime import InferenceSession
from tokenizers import Tokenizer

from postlens import placement
from postlens.queries import scores, scores_sql, streams_sql
from postlens.sources.tables import (
    POST_CREDIBILITY,
    POST_SENTIMENT,
    POSTS_CLEAN,
    SCORER_WEIGHTS,
)
from postlens.streaming.enrich import score_stream
from tests.helpers import assert_same_rows, collect_by_post_id, collect_records, run_sql


def weight(token, **class_weights):
    return {
        **dict.fromkeys(SCORER_WEIGHTS.columns, 0.0),
        "token": token,
        **class_weights,
    }


WEIGHTS = [
    weight("good", w_positive=1.0, w_real=1.0),
    weight("bad", w_negative=1.0, w_fake=1.0),
    weight("huge", w_positive=5000.0, w_fake=5000.0),
]


def make_posts(**texts):
    return [{"post_id": post_id, "text_raw": text} for post_id, text in texts.items()]


def collect_predictions(write_result):
    rows = collect_by_post_id(write_result.rows)
    return {
        post_id: (row["label"], pytest.approx(row["exact_score"]))
        for post_id, row in rows.items()
    }


def test_scores_match_sql_when_model_exceeds_broadcast_threshold(
    spark, awkward_snapshot, monkeypatch
):
    monkeypatch.setattr(placement, "MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr(placement, "HOT_KEYS", 2)
    expected = run_sql(scores_sql.NEW_SENTIMENT, awkward_snapshot)
    assert_same_rows(scores.sentiment_job(spark, awkward_snapshot).toArrow(), expected)


def test_batched_inference_matches_single_text_inference(spark, medium_snapshot):
    actual = collect_records(scores.pretrained_network_scores(spark, medium_snapshot))
    pending = run_sql(
        f"SELECT kind, post_id FROM ({streams_sql.NEW_SCORES})", medium_snapshot
    ).to_pylist()
    assert sorted((row["kind"], row["post_id"]) for row in actual) == sorted(
        tuple(row.values()) for row in pending
    )
    inputs = {
        row["post_id"]: row
        for row in run_sql(scores_sql.SCORER_INPUTS, medium_snapshot).to_pylist()
    }
    for model in run_sql("FROM scorer_networks", medium_snapshot).to_pylist():
        tokenizer = Tokenizer.from_buffer(model["tokenizer"])
        session = InferenceSession(model["network"])
        for row in (row for row in actual if row["kind"] == model["kind"]):
            *token_ids, eos_token_id = tokenizer.encode(
                inputs[row["post_id"]][f"{row['kind']}_input"]
            ).ids
            token_ids = np.array([[*token_ids[:511], eos_token_id]])
            exp_logits = np.exp(
                session.run(
                    None,
                    {"input_ids": token_ids, "attention_mask": np.ones_like(token_ids)},
                )[0][0]
            )
            score = (
                exp_logits.max() if row["kind"] == "sentiment" else exp_logits[1]
            ) / exp_logits.sum()
            assert row["label"] == model["labels"][exp_logits.argmax()].lower()
            assert row["score"] == pytest.approx(score, abs=1e-5)


def load_held_out_labels(snapshot, table):
    sql = f"""SELECT post_id, label FROM posts_clean JOIN {table} USING (post_id)
        WHERE text_raw <> '' AND created_at >= TIMESTAMPTZ '2024-01-24 00:00:00+00'"""
    return {row["post_id"]: row["label"] for row in run_sql(sql, snapshot).to_pylist()}


@pytest.mark.parametrize("kind", ["medium", "large"])
def test_sentiment_model_meets_held_out_balanced_accuracy_threshold(
    spark, request, kind
):
    snapshot = request.getfixturevalue(f"{kind}_snapshot")
    rows = (
        scores.train_sentiment_model(spark, snapshot)
        .toArrow()
        .to_pandas()
        .set_index("post_id")
    )
    assert rows.actual.to_dict() == load_held_out_labels(snapshot, "post_sentiment")
    assert (rows.actual == rows.predicted).groupby(rows.actual).mean().mean() >= 0.5
    assert rows.score.between(1 / 3, 1).all()


@pytest.mark.parametrize("kind", ["medium", "large"])
def test_credibility_model_meets_held_out_roc_auc_threshold(spark, request, kind):
    snapshot = request.getfixturevalue(f"{kind}_snapshot")
    rows = (
        scores.train_credibility_model(spark, snapshot)
        .toArrow()
        .to_pandas()
        .set_index("post_id")
    )
    real_scores, fake_scores = (
        rows.score[rows.actual == label].to_numpy() for label in ("real", "fake")
    )
    assert rows.actual.to_dict() == load_held_out_labels(snapshot, "post_credibility")
    assert (np.sign(real_scores[:, None] - fake_scores).mean() + 1) / 2 >= 0.7
    assert ((rows.score >= 0.5) == (rows.predicted == "real")).all()
