"""Early-stopping rule of the boosted model on hand-written loss curves."""

import pytest

from incumbency.plans import model
from incumbency.plans.model import fit_boosted, rounds_to_keep


def test_lowest_round_is_kept():
    assert rounds_to_keep([0.7, 0.6, 0.5, 0.55, 0.56], patience=10) == 3


def test_scan_stops_after_patience():
    # a later, lower loss beyond the patience window is not reached
    curve = [0.7, 0.5] + [0.6] * 5 + [0.1]
    assert rounds_to_keep(curve, patience=3) == 2
    assert rounds_to_keep(curve, patience=10) == 8


def test_flat_and_single_curves():
    assert rounds_to_keep([0.5, 0.5, 0.5], patience=1) == 1
    assert rounds_to_keep([0.4], patience=5) == 1


def test_validation_loss_alone_ends_the_fit(spark, monkeypatch):
    # made-up losses: they fall, rest for 100 rounds, and fall again until round 1100
    curve = [2000 - min(i, 200) - max(i - 300, 0) for i in range(1100)] + [5000] * 5000

    class Grown:
        def __init__(self, stages):
            self.rounds, self.stages = stages[-1].getMaxIter(), [self]

        def fit(self, train):
            return self

        def evaluateEachIteration(self, valid):
            return curve[:self.rounds]

    monkeypatch.setattr(model, "Pipeline", Grown)
    monkeypatch.setattr(model, "PipelineModel", lambda stages: stages[-1])
    monkeypatch.setattr(model, "first_trees", lambda grown, count: count)
    rows = spark.createDataFrame([(1.0, 0, False), (2.0, 1, True)], "a double, changed int, is_valid boolean")
    assert fit_boosted(rows, ["a"]) == 1100


def test_an_early_best_round_takes_one_fit(spark, monkeypatch):
    fitted = []

    class Grown:
        def __init__(self, stages):
            self.rounds, self.stages = stages[-1].getMaxIter(), [self]

        def fit(self, train):
            fitted.append(self.rounds)
            return self

        def evaluateEachIteration(self, valid):
            return [abs(i - 6) for i in range(self.rounds)]  # made-up losses, lowest in round 7

    monkeypatch.setattr(model, "Pipeline", Grown)
    monkeypatch.setattr(model, "PipelineModel", lambda stages: stages[-1])
    monkeypatch.setattr(model, "first_trees", lambda grown, count: count)
    rows = spark.createDataFrame([(1.0, 0, False), (2.0, 1, True)], "a double, changed int, is_valid boolean")
    assert fit_boosted(rows, ["a"]) == 7
    assert len(fitted) == 1


def test_scores_fit_only_the_models_asked_for(spark, monkeypatch):
    rows = spark.createDataFrame([("train", 10.0, 0), ("valid", 20.0, 0), ("valid", 80.0, 1), ("test", 50.0, 1)],
                                 "split string, heuristic_score double, changed int")
    run = model.TrainingRun(spark, "")
    run.rows = rows
    monkeypatch.setattr(model, "fit_boosted", None)  # a call would fail
    got = {r.score_rule: r.p_rule_calibrated for r in run.scores("rule").collect()}
    assert got == pytest.approx({0.1: 0, 0.2: 0, 0.8: 1, 0.5: 0.5})
    assert run.scores("rule") is run.scores("rule")
