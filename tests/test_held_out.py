from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.held_out import contradicted_labels, select_penalties
from quarry.plans import comments as C

LABELS = ["toxic", "threat"]


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up comments whose words mostly give the first label away; the second label never occurs."""
    rng = np.random.default_rng(6)
    data = []
    for i in range(150):
        toxic = int(rng.random() < 0.4)
        words = [f"{'bad' if (rng.random() < 0.75) == toxic else 'good'}{'abcdefgh'[rng.integers(8)]}" for _ in range(rng.integers(1, 7))]
        data.append((f"c{i}", " ".join(words), toxic, 0, 0, 0, 0, 0))
    data += data[:9]
    df = spark.createDataFrame(data, C.COMMENT_SCHEMA)
    return C.folded_term_counts(df, 64).persist()


def _probabilities(tf, y, fitting, penalty):
    """Chance of label 1 by Newton's method on TF-IDF features of the fitting rows."""
    if len(set(y[fitting])) == 1:
        return np.full(len(y), float(y[fitting][0]))
    x = np.c_[tf * np.log((fitting.sum() + 1) / ((tf[fitting] > 0).sum(axis=0) + 1)), np.ones(len(tf))]
    ridge = 2 * penalty * np.diag(np.r_[np.ones(tf.shape[1]), 0.0])
    w = np.zeros(x.shape[1])
    for _ in range(60):
        p = 1 / (1 + np.exp(-x[fitting] @ w))
        slope = x[fitting].T @ (p - y[fitting]) / fitting.sum() + ridge @ w
        w -= np.linalg.lstsq(x[fitting].T @ (x[fitting] * (p * (1 - p))[:, None]) / fitting.sum() + ridge, slope, rcond=None)[0]
    return 1 / (1 + np.exp(-x @ w))


def _area(y, p):
    above = p[y == 1][:, None] - p[y == 0][None, :]
    return np.mean((above > 1e-9) + 0.5 * (abs(above) <= 1e-9))


def _arrays(rows):
    found = rows.collect()
    return [r["comment_id"] for r in found], np.array([r["tf"].toArray() for r in found]), np.array([r["toxic"] for r in found]), np.array([r["fold"] for r in found])


def test_contradicted_labels_equal_newtons_method(rows):
    ids, tf, y, fold = _arrays(rows)
    expected = {}
    for k in range(5):
        doubt = abs(y - _probabilities(tf, y, fold != k, 0.005))
        expected |= {ids[i]: doubt[i] for i in np.flatnonzero(fold == k) if doubt[i] > 0.5}
    found = contradicted_labels(rows, LABELS, 5, 0.005, ["comment_id"]).collect()
    assert {(r["comment_id"], r["label"]) for r in found} == {(i, "toxic") for i in expected} and len(found) == len(expected) > 5
    assert {r["comment_id"]: r["doubt"] for r in found} == {i: pytest.approx(d, abs=1e-3) for i, d in expected.items()}


def test_selected_penalties_equal_newtons_method(rows):
    _, tf, y, fold = _arrays(rows)
    penalties = (0.0005, 0.5)
    found = {(r["label"], r["penalty"]): r for r in select_penalties(rows.where("fold < 4"), rows.where("fold = 4"), LABELS, 4, penalties).collect()}
    assert len(found) == 4
    areas = {p: np.mean([_area(y[fold == k], _probabilities(tf, y, (fold < 4) & (fold != k), p)[fold == k]) for k in range(4)]) for p in penalties}
    best = max(areas, key=areas.get)
    for p in penalties:
        r = found["toxic", p]
        assert r["cv_auc"] == pytest.approx(areas[p], abs=2e-3) and r["chosen"] == (p == best)
        held_out = _area(y[fold == 4], _probabilities(tf, y, fold < 4, p)[fold == 4])
        assert r["eval_auc"] == (pytest.approx(held_out, abs=2e-3) if p == best else None)
    one_class = [found["threat", p] for p in penalties]
    assert [(r["cv_auc"], r["eval_auc"], r["chosen"]) for r in one_class] == [(None, None, False), (None, None, True)]
