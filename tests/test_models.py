"""Model fits checked against independent solutions and their stated laws."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskframe.plans import families, training


@pytest.mark.parametrize("family", list(families.FITS))
def test_saved_models_score_as_before(spark, small_dir, tmp_path, family):
    records = spark.read.parquet(f"{small_dir}/patient_records.parquet")
    train, test = records.where("record_id % 4 != 0"), records.where("record_id % 4 = 0")
    model = families.fit(family, train)
    model.save(spark, str(tmp_path / "model"))
    before = sorted(model.score(test).collect())
    assert len(before) == test.count() and all(0.0 <= r["probability"] <= 1.0 for r in before)
    assert sorted(families.load(spark, str(tmp_path / "model"), family).score(test).collect()) == before


@pytest.mark.parametrize("family", list(families.FITS))
def test_missing_model_is_an_error(spark, tmp_path, family):
    with pytest.raises(FileNotFoundError):
        families.load(spark, str(tmp_path / "absent"), family)


def test_grid_scores_equal_single_fits(spark, small_dir):
    ranked = training.tune_decision_tree(spark, small_dir)
    assert ranked.count() == 288 and ranked.where("rank = 1").count() == 1
    data = training.labelled(spark, small_dir).where("split = 'train'").persist()
    row = ranked.where("max_depth = 3 and class_weight = 'balanced' and criterion = 'entropy' "
                       "and min_samples_leaf = 6 and min_samples_split = 10").first()
    total = 0.0
    for k in range(5):
        tree = families.fit_tree(data.where(F.col("fold") != k), row.asDict())
        pairs = [(r["label"], r["prediction"]) for r in tree.score(data.where(F.col("fold") == k)).collect()]
        hits, wrong = pairs.count((1, 1)), pairs.count((0, 1)) + pairs.count((1, 0))
        total += 2 * hits / (2 * hits + wrong)
    assert abs(row["mean_f1"] - total / 5) < 1e-12
