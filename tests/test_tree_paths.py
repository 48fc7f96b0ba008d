"""Attributions and shortened ensembles of small boosted models over made-up rows."""

from itertools import combinations
from math import log

import numpy as np
import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from incumbency.plans.model import first_trees

NAMES = list("abcd")


@pytest.fixture(scope="module")
def fitted(spark):
    x = np.random.default_rng(5).normal(size=(300, 4)).round(1)
    y = x[:, 0] * x[:, 1] + x[:, 2] > 0
    rows = spark.createDataFrame([(i, *map(float, r), int(c)) for i, (r, c) in enumerate(zip(x, y))],
                                 "id long, a double, b double, c double, d double, changed int").cache()

    def fit(rounds):
        trees = GBTClassifier(featuresCol="x", labelCol="changed", maxIter=rounds, maxDepth=4, stepSize=0.1,
                              subsamplingRate=0.8, minInstancesPerNode=5, seed=1)
        return Pipeline(stages=[VectorAssembler(inputCols=NAMES, outputCol="x"), trees]).fit(rows)
    return rows, fit


def expected_value(node, nodes, x, known):
    """A tree's value where only the ``known`` columns are, by its definition."""
    if node.leftChild < 0:
        return node.prediction
    left, right = nodes[node.leftChild], nodes[node.rightChild]
    column = node.split.featureIndex
    if column in known:
        return expected_value(left if x[column] <= node.split.leftCategoriesOrThreshold[0] else right, nodes, x, known)
    return sum(c.rawCount / node.rawCount * expected_value(c, nodes, x, known) for c in (left, right))


def test_first_trees_equal_a_shorter_fit(fitted, scratch_dir):
    rows, fit = fitted
    long, short = fit(9), fit(4)
    cut = first_trees(long.stages[-1], 4)
    cut.write().save(f"{scratch_dir}/cut")
    cut = type(cut).load(f"{scratch_dir}/cut")
    assert cut.getNumTrees == 4
    given = long.stages[0].transform(rows)
    assert cut.transform(given).select("probability").collect() == short.transform(rows).select("probability").collect()
