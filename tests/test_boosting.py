import random

import numpy as np
from pyspark.sql import functions as F

from tonevol.operators import boosting
from tonevol.operators.boosting import BoostedTrees, fit_boosted_trees, with_probability


def _rows(spark, n=3000):
    rnd = random.Random(5)
    values = [(i, rnd.random(), rnd.random(), rnd.random()) for i in range(n)]
    rows = [(i, a, b if i % 50 else float("nan"), c, int((a > 0.5) != (b > 0.3))) for i, a, b, c in values]
    return spark.createDataFrame(rows, "id int, a double, b double, noise double, y int")


def test_trees_learn_an_interaction_from_rows_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 1000)
    monkeypatch.setattr(boosting, "CHAINED_TREES", 4)
    rows = _rows(spark)
    model = fit_boosted_trees(rows, "y", ["a", "b", "noise"], 10, 3, 0.3, 0.8, 1.0)
    scored = with_probability(rows, model, "p")
    assert scored.columns == [*rows.columns, "p"] and scored.count() == 3000
    assert scored.where((F.col("p") > 0.5).cast("int") == F.col("y")).count() > 2750
    shares = model.importances()
    assert abs(shares.sum() - 1) < 1e-9 and shares[2] < min(shares[:2])
    values = np.array([[0.9, 0.1], [0.9, 0.9], [0.5, 0.5]])
    assert (BoostedTrees.from_json(model.to_json()).probabilities(values) == model.probabilities(values)).all()


def test_tasks_of_a_fit_do_not_grow_with_its_rows(spark, monkeypatch):
    monkeypatch.setattr(boosting, "TASK_ROWS", 10)
    tasks = []
    blocks = boosting._blocks
    monkeypatch.setattr(boosting, "_blocks", lambda data, cuts, n: tasks.append(n) or blocks(data, cuts, n))
    fit_boosted_trees(_rows(spark), "y", ["a"], 1, 1, 0.1)
    assert tasks == [spark.sparkContext.defaultParallelism]


def test_one_tree_splits_at_the_best_place_and_holds_mean_labels(spark):
    rows = spark.createDataFrame([(float(i), int(i >= 12)) for i in range(16)], "x double, y int")
    model = fit_boosted_trees(rows, "y", ["x"], 1, 1, 0.1)
    assert 11 <= model.thresholds[0][0] < 12 and model.leaves == [[-1.0, 1.0]]


def test_a_table_that_fits_in_one_task_is_fitted_in_one_pass(spark):
    rows = _rows(spark)
    spark.sparkContext.setJobGroup("small-fit", "fit of a small table")
    model = fit_boosted_trees(rows, "y", ["a", "b"], 20, 3, 0.3)
    jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("small-fit")
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(model.leaves) == 20 and 0 < len(jobs) < 10


def test_the_same_trees_come_from_one_task_and_from_several(spark, monkeypatch):
    rows, how = _rows(spark), ("y", ["a", "b", "noise"], 3, 3, 0.3)
    whole = fit_boosted_trees(rows, *how)
    monkeypatch.setattr(boosting, "TASK_ROWS", 1000)
    spread = fit_boosted_trees(rows, *how)
    assert whole.split_features == spread.split_features and whole.thresholds == spread.thresholds
    assert np.allclose(whole.leaves, spread.leaves, atol=1e-4)
