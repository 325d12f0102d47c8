"""Which saved models and reports are in use.

Every training run writes to a folder of its own.  It is published at its end by one small numbered
file, which names the folder of each product; the file with the highest number counts.  So readers find
models and reports without reading any records, an interrupted run stays invisible, and a product that
a run did not make stays with the run that made it last.
"""

from __future__ import annotations

import json
import uuid

from pyspark.sql import SparkSession

from riskframe.session import dataset_dir


def _folder(spark: SparkSession, data_dir: str):
    """The Hadoop file system and the folder of the numbered files, which need not exist."""
    path = spark._jvm.org.apache.hadoop.fs.Path(dataset_dir(spark, data_dir, "published"))
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def _numbers(files, folder) -> list[int]:
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return sorted(int(name.removesuffix(".json")) for name in names if name[:1].isdigit())


def published(spark: SparkSession, data_dir: str) -> dict[str, str]:
    """The folder of each product in use; empty if nothing was published."""
    files, folder = _folder(spark, data_dir)
    numbers = _numbers(files, folder)
    if not numbers:
        return {}
    return json.loads(spark.read.text(f"{folder.toString()}/{numbers[-1]:08d}.json", wholetext=True).first()[0])


def publish(spark: SparkSession, data_dir: str, products: dict[str, str]) -> None:
    """Puts the given products into use in one step; the others stay as they are."""
    now = published(spark, data_dir)
    if now | products == now:
        return
    files, folder = _folder(spark, data_dir)
    number = ([0] + _numbers(files, folder))[-1] + 1
    new_path = spark._jvm.org.apache.hadoop.fs.Path
    draft = new_path(folder, f"draft-{uuid.uuid4().hex}")
    stream = files.create(draft, False)
    stream.write(bytearray(json.dumps(now | products).encode()))
    stream.close()
    target = new_path(folder, f"{number:08d}.json")
    if files.exists(target) or not files.rename(draft, target):
        raise RuntimeError(f"another run was published at the same time as {target.toString()}")


def find(spark: SparkSession, data_dir: str, product: str) -> str:
    """The folder of a product in use; an error if it was never published."""
    folders = published(spark, data_dir)
    if product not in folders:
        raise FileNotFoundError(f"no published {product} for {data_dir}")
    return folders[product]
