"""Splits, features and models checked against DuckDB, NumPy and brute force."""

import os

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from streamforge.ml.split import train_test
from streamforge.plans import houses, water
from tests.conftest import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [(houses.ml_split, houses.ML_SPLIT_SQL), (houses.ml_index, houses.ML_INDEX_SQL), (water.ml_fill, water.ML_FILL_SQL)],
    ids=["ml_split", "ml_index", "ml_fill"],
)
def test_against_sql(spark, sf_small, duck_small, odd_dir, duck_odd, job, sql):
    assert_same_rows(job(spark, sf_small), duck_small, sql)
    assert_same_rows(job(spark, odd_dir), duck_odd, sql)


def test_split_ignores_partitioning(spark, sf_small):
    data = houses.houses(spark, sf_small)
    a = {tuple(r) for r in houses.ml_split(spark, sf_small).collect()}
    shuffled = data.repartition(7).select("house_id")
    from streamforge.ml.split import with_split

    b = {tuple(r) for r in with_split(shuffled, "house_id").select("house_id", "bucket", "split").collect()}
    assert a == b


def test_assemble_keeps_order(spark, odd_dir):
    rows = houses.ml_assemble(spark, odd_dir).collect()
    source = {r["house_id"]: r for r in houses.houses(spark, odd_dir).collect()}
    for r in rows:
        assert r["features"] == [float(source[r["house_id"]][c]) for c in houses.NUMERIC]
        assert r["label"] == source[r["house_id"]]["price"]


def _train_matrix(spark, tables_dir):
    train, _ = train_test(houses.houses(spark, tables_dir), houses.KEY)
    pdf = train.select(*houses.NUMERIC, houses.LABEL).toPandas()
    return pdf[houses.NUMERIC].to_numpy(float), pdf[houses.LABEL].to_numpy(float)


def test_ridge_matches_closed_form(spark, sf_small, tmp_path):
    houses.house_price_ridge(spark, sf_small, work_dir=str(tmp_path / "ridge"))
    model = PipelineModel.load(str(tmp_path / "ridge" / "model"))
    x, y = _train_matrix(spark, sf_small)
    xc, yc = x - x.mean(0), y - y.mean()
    # Spark's standardised ridge: penalty (regParam / std(y)) * sum((std(x_j) * w_j)^2) / 2.
    penalty = houses.REG_PARAM / y.std() * np.diag(x.std(0) ** 2)
    w = np.linalg.solve(xc.T @ xc / len(y) + penalty, xc.T @ yc / len(y))
    assert np.allclose(model.stages[-1].coefficients.toArray(), w, rtol=1e-6)


def test_ridge_reports_counts(spark, sf_small):
    row = houses.house_price_ridge(spark, sf_small).first()
    train, test = train_test(houses.houses(spark, sf_small), houses.KEY)
    assert (row["n_train"], row["n_test"]) == (train.count(), test.count())
    assert row["rmse"] > 0


def test_compare_has_five_models(spark, sf_small):
    rows = {r["model"]: r["rmse"] for r in houses.house_price_compare(spark, sf_small).collect()}
    assert set(rows) == {"numeric", "numeric_no_renovation", "categorical", "categorical_no_renovation", "tuned"}
    assert rows["numeric"] == pytest.approx(houses.house_price_ridge(spark, sf_small).first()["rmse"], rel=1e-9)


def test_tuned_setting_is_in_the_grid(spark, sf_small):
    row = houses.house_price_tune(spark, sf_small).first()
    assert row["reg_param"] in houses.GRID_REG_PARAMS
    assert row["elastic_net"] in houses.GRID_ELASTIC_NET
    assert row["rmse"] > 0


def test_fill_medians_are_near_the_middle(spark, sf_small):
    train, _ = train_test(water.samples(spark, sf_small), water.KEY)
    pdf = train.toPandas()
    for r in water.ml_fill_medians(spark, sf_small).collect():
        values = np.sort(pdf[r["column_name"]].dropna().to_numpy())
        rank = np.searchsorted(values, r["fill_value"])
        assert abs(rank - len(values) / 2) <= 0.001 * len(values) + 1


def test_scale_divides_by_training_std(spark, sf_small):
    filled = water.ml_fill(spark, sf_small)
    train, _ = train_test(filled, water.KEY)
    complete = " AND ".join(f"NOT isnan({c})" for c in water.FEATURES)
    std = train.where(complete).select(*[F.stddev_samp(c).alias(c) for c in water.FEATURES]).first()
    scaled = {r["sample_id"]: r["features_sc"] for r in water.ml_scale(spark, sf_small).collect()}
    for r in filled.where(complete).collect():
        expected = [r[c] / std[c] for c in water.FEATURES]
        assert np.allclose(scaled[r["sample_id"]], expected, rtol=1e-9)


def _brute_auc(labels, scores):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


def test_classifier_metrics_match_brute_force(spark, sf_small, tmp_path):
    report = water.water_potability_train(spark, sf_small, work_dir=str(tmp_path / "train")).first()
    model = PipelineModel.load(str(tmp_path / "train" / "model"))
    _, test = train_test(water.samples(spark, sf_small), water.KEY)
    rows = water.scores(model, test).collect()
    labels = [r["label"] for r in rows]
    probs = [r["probability"][1] for r in rows]
    preds = [r["prediction"] for r in rows]
    assert report["auc"] == pytest.approx(_brute_auc(labels, probs), abs=1e-9)
    tpr = np.mean([p == 1.0 for p, y in zip(preds, labels) if y == 1])
    tnr = np.mean([p == 0.0 for p, y in zip(preds, labels) if y == 0])
    assert report["balanced_accuracy"] == pytest.approx((tpr + tnr) / 2, abs=1e-12)
    assert report["n_test"] == len(rows)


def test_batch_scoring_matches_probabilities(spark, sf_small):
    rows = water.water_potability_batch_scoring(spark, sf_small).collect()
    assert rows and all((r["prediction"] == 1.0) == (r["probability_1"] > 0.5) for r in rows)


def _write_csv(df, folder, files):
    (
        df.repartition(files).write.option("header", "true").option("timestampFormat", "yyyy-MM-dd HH:mm:ss")
        .option("timeZone", "UTC").csv(folder)
    )


def test_stream_scores_equal_batch_scores(spark, sf_small, tmp_path):
    work = tmp_path / "house"
    houses.house_price_ridge_categorical(spark, sf_small, work_dir=str(work / "train"))
    model = PipelineModel.load(str(work / "train" / "model"))
    table = houses.houses(spark, sf_small)
    _, test = train_test(table, houses.KEY)
    _write_csv(test, str(work / "incoming"), 3)
    streamed = houses.score_house_stream(
        spark, str(work / "train" / "model"), str(work / "incoming"), table.schema, str(work / "scores"), max_files_per_trigger=1
    )
    batch = {r["house_id"]: r["prediction"] for r in model.transform(test).collect()}
    got = {r["house_id"]: r["prediction"] for r in streamed.collect()}
    assert set(got) == set(batch)
    assert all(got[k] == pytest.approx(batch[k], rel=1e-9) for k in batch)


def test_water_stream_scores_land_in_keyed_table(spark, sf_small, tmp_path):
    work = tmp_path / "water"
    model, _, test = water.train_classifier(spark, sf_small, str(work / "model"))
    _write_csv(test, str(work / "incoming"), 2)
    table = water.samples(spark, sf_small)
    got = water.score_water_stream(spark, str(work / "model"), str(work / "incoming"), table.schema, str(work / "scores"), 1)
    batch = {r["sample_id"]: r["probability"] for r in water.scores(model, test).collect()}
    rows = got.collect()
    assert {r["sample_id"] for r in rows} == set(batch)
    for r in rows:
        assert r["probability"] == pytest.approx(batch[r["sample_id"]], rel=1e-9)
        assert sum(r["probability"]) == pytest.approx(1.0)
        assert r["prediction"] == (1.0 if r["probability"][1] > 0.5 else 0.0)


def test_categorical_ridge_matches_closed_form(spark, sf_small, tmp_path):
    houses.house_price_ridge_categorical(spark, sf_small, work_dir=str(tmp_path / "cat"))
    model = PipelineModel.load(str(tmp_path / "cat" / "model"))
    indices = {r["house_id"]: (r["city_index"], r["country_index"]) for r in houses.ml_index(spark, sf_small).collect()}
    train, _ = train_test(houses.houses(spark, sf_small), houses.KEY)
    pdf = train.select(houses.KEY, *houses.NUMERIC, houses.LABEL).toPandas()
    x = np.column_stack([pdf[houses.NUMERIC].to_numpy(float), np.array([indices[k] for k in pdf[houses.KEY]])])
    y = pdf[houses.LABEL].to_numpy(float)
    xc, yc = x - x.mean(0), y - y.mean()
    penalty = houses.REG_PARAM / y.std() * np.diag(x.std(0) ** 2)
    w = np.linalg.solve(xc.T @ xc / len(y) + penalty, xc.T @ yc / len(y))
    assert np.allclose(model.stages[-1].coefficients.toArray(), w, rtol=1e-6)


def test_one_row_batches_score_like_the_batch(spark, sf_tiny, tmp_path):
    work = tmp_path / "single"
    model, _, test = water.train_classifier(spark, sf_tiny, str(work / "model"))
    rows = test.orderBy(water.KEY).limit(3)
    folder = work / "incoming"
    for i, row in enumerate(rows.collect()):
        spark.createDataFrame([row], rows.schema).coalesce(1).write.option("header", "true").csv(str(folder / f"part{i}"))
    landing = work / "landing"
    landing.mkdir()
    for i in range(3):
        src = next(p for p in (folder / f"part{i}").iterdir() if p.name.endswith(".csv"))
        os.replace(src, landing / f"row{i}.csv")
        os.utime(landing / f"row{i}.csv", (1_000_000 + i, 1_000_000 + i))
    got = water.score_water_stream(spark, str(work / "model"), str(landing), rows.schema, str(work / "scores"), 1)
    expected = {r["sample_id"]: r["probability"] for r in water.scores(model, rows).collect()}
    result = {r["sample_id"]: r["probability"] for r in got.collect()}
    assert result and set(result) == set(expected)
    for k, v in result.items():
        assert v == pytest.approx(expected[k], rel=1e-9)
