"""Forecasters on seeded series with planted signal."""

import numpy as np
import pandas as pd
import pytest
from effcast.operators import search
from effcast.operators.sequence import fit_sequence_model
from effcast.plans import forecasting


def ar_examples(spark, jobs=3, n=400, phi=0.4, n_train=300, seed=1):
    # made-up AR(1) series in [0, 1], one per job
    rng = np.random.default_rng(seed)
    rows = []
    for j in range(jobs):
        y = np.zeros(n)
        y[0] = 0.5
        for t in range(1, n):
            y[t] = 0.5 + phi * (y[t - 1] - 0.5) + rng.normal(scale=0.05)
        lo, hi = y.min(), y.max()
        z = (y - lo) / (hi - lo)
        for t in range(1, n):
            rows.append((j, t * 300, "train" if t < n_train else "test", [float(z[t - 1])], float(z[t]), False,
                         float(y[t - 1]), float(lo), float(hi)))
    return spark.createDataFrame(pd.DataFrame(rows, columns=[
        "job_id", "end_time", "split", "features", "label", "label_imputed", "prev_efficiency", "lo", "hi"]))


def test_forecasting_jobs_run_on_trace(spark, data_root, scratch):
    root = f"{data_root}/sf0.01"
    one = forecasting.train_one_step_forecasters(spark, root, n_train=200, epochs=20,
                                                 out=f"{scratch}/one").toPandas()
    assert len(one) > 0 and (one.n_test > 0).all()
    models = spark.read.parquet(f"{scratch}/one/models").toPandas()
    assert set(models.job_id) == set(one.job_id)
    assert len(forecasting.walk_forward(spark, root, n_train=200, epochs=10).toPandas()) > 0
    mh = forecasting.fit_multi_horizon(spark, root, out=f"{scratch}/mh").toPandas()
    assert set(mh.horizon) == {3, 6, 12}
    seq = forecasting.fit_sequence(spark, root, out=f"{scratch}/seq").toPandas()
    assert len(seq) > 0 and (seq.offset == 0).all()
    losses = spark.read.parquet(f"{scratch}/seq/validation_loss").toPandas().sort_values("epoch")
    assert losses.epoch.tolist() == list(range(9)) and losses.validation_mse.min() < losses.validation_mse.iloc[0]
    assert spark.read.parquet(f"{scratch}/seq/models").count() == 1


def test_search_halves_candidates_and_beats_the_previous_value(spark):
    rows = ar_examples(spark, jobs=2, n=600, n_train=600).toPandas()
    rows["split"] = np.where(rows.end_time < 360 * 300, "train", np.where(rows.end_time < 480 * 300, "validation", "test"))
    lone = rows[rows.job_id == 1].assign(job_id=9, split="train")  # nothing to validate on
    found = search.search(spark.createDataFrame(pd.concat([rows, lone])), n_trials=20, seed=4).toPandas()
    assert sorted(found.job_id.unique()) == [0, 1]
    for job, trials in found.groupby("job_id"):
        assert trials.epochs.value_counts().to_dict() == {5: 10, 10: 5, 20: 3, 30: 2}
        assert (trials.losses.str.len() == trials.epochs).all()
        best = trials[trials.best].iloc[0]
        assert best.validation_loss == trials.validation_loss.min() and trials.test_loss.notna().sum() == 1
        test = rows[(rows.job_id == job) & (rows.split == "test")]
        assert best.test_loss < np.mean((test.label - test.features.str[0]) ** 2)


def sequence_rows(spark, noise):
    # made-up AR(2) series cut into windows of eight values; the second feature never changes
    rng = np.random.default_rng(6)
    y = [0.5, 0.5]
    for _ in range(1500):
        y.append(0.5 + 0.3 * (y[-1] - 0.5) + 0.5 * (y[-2] - 0.5) + rng.normal(scale=noise))
    part = lambda t: "train" if t < 900 else "validation" if t < 1200 else "test"
    return spark.createDataFrame([(part(t), [*y[t - 8:t - 1], 7.0, y[t - 1]], y[t]) for t in range(8, len(y))],
                                 "split string, features array<double>, label double")


def test_sequence_forecaster_beats_the_last_value(spark):
    rows = sequence_rows(spark, noise=0.1)
    model = fit_sequence_model(rows, last=8)
    test = rows.where("split = 'test'").withColumn("yhat", model.predict("features")).toPandas()
    error = lambda guess: np.mean((test.label - guess) ** 2)
    ideal = 0.1 + 0.3 * test.features.str[8] + 0.5 * test.features.str[6]  # the rule that made the series
    assert error(test.yhat) < 1.05 * error(ideal) < 0.8 * error(test.features.str[8])
    assert model.weights[[6, 7, 8]] == pytest.approx([0.5, 0.0, 0.3], abs=0.1)
    assert len(model.losses) == 9 and min(model.losses) < 0.8 * model.losses[0]


def test_sequence_forecaster_without_signal_or_training_windows(spark):
    flat = fit_sequence_model(sequence_rows(spark, noise=0.0), last=8)
    out = sequence_rows(spark, noise=0.0).select(flat.predict("features").alias("yhat")).toPandas()
    assert np.allclose(out.yhat, 0.5)
    assert fit_sequence_model(sequence_rows(spark, noise=0.1).where("split <> 'train'"), last=8) is None
