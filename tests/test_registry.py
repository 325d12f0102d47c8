"""Published models and reports: they outlive new records, and interrupted runs stay out of sight."""

import shutil

import pytest
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.plans import families, registry, training


@pytest.fixture
def folder(small_dir, tmp_path):
    """A copy of the tables, so that what is published for them is this test's own."""
    for name in ("patient_records", "score_requests"):
        shutil.copy(f"{small_dir}/{name}.parquet", tmp_path)
    return str(tmp_path)


def add_record(spark, folder):
    """Adds one record, made up from an existing one."""
    path = f"{folder}/patient_records.parquet"
    records = spark.read.parquet(path)
    new = records.orderBy(spec.KEY).limit(1).withColumn(spec.KEY, F.lit(10 ** 12))
    records.unionByName(new).write.parquet(f"{folder}/longer")
    shutil.move(path, f"{folder}/before.parquet")
    shutil.move(f"{folder}/longer", path)


def test_products_are_switched_one_by_one(spark, folder):
    assert registry.published(spark, folder) == {}
    with pytest.raises(FileNotFoundError):
        registry.find(spark, folder, "a")
    for products in ({"a": "x/1", "b": "x/1"}, {"b": "x/2"}, {"b": "x/2"}):
        registry.publish(spark, folder, products)
    assert registry.published(spark, folder) == {"a": "x/1", "b": "x/2"}
