"""Session helpers: where jobs keep durable intermediate data."""

from __future__ import annotations

import atexit
import contextlib
import hashlib
import os
import tempfile
import uuid

from py4j.protocol import Py4JError
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

_OWN_WORK_DIRS: dict[int, str] = {}


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints, saved models and job outputs.

    It is the cluster's ``spark.checkpoint.dir``.  When that is unset and the
    session runs in local mode (tests, a laptop), a private folder is made
    once per session and registered as the checkpoint directory.  On a cluster
    an unset directory is an error, because a machine-local folder would not be
    visible to the executors.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    key = id(spark.sparkContext)
    if key not in _OWN_WORK_DIRS:
        _OWN_WORK_DIRS[key] = tempfile.mkdtemp(prefix="riskframe-")
        spark.sparkContext.setCheckpointDir(_OWN_WORK_DIRS[key])
    return _OWN_WORK_DIRS[key]


# Layout version of saved outputs; raised whenever a saved table or model changes meaning,
# so outputs written by an older layout are never read back.
LAYOUT = "v3"


def dataset_dir(spark: SparkSession, source: str, purpose: str) -> str:
    """A stable folder under the work dir for outputs derived from one input folder."""
    place = source if "://" in source else os.path.abspath(source)
    tag = hashlib.sha1(place.rstrip("/").encode()).hexdigest()[:12]
    return f"{work_dir(spark)}/riskframe/{LAYOUT}/{tag}/{purpose}"


def trained_dir(spark: SparkSession, source: str, purpose: str) -> str:
    """A folder for what was learned from one state of the labelled records.

    Its name holds the row count and a sum of row hashes, so results are only read back for the
    records that they came from.
    """
    records = spark.read.parquet(f"{source.rstrip('/')}/patient_records.parquet")
    # The hash skips nulls, so each column's null marker goes in with it.
    rows = F.xxhash64(*(c for name in sorted(records.columns) for c in (F.col(name), F.col(name).isNull()))).cast("decimal(38,0)")
    state = records.agg(F.count("*"), F.sum(rows)).first()
    return dataset_dir(spark, source, f"{state[0]}-{hashlib.sha1(str(state[1]).encode()).hexdigest()[:12]}/{purpose}")


def read_if_exists(spark: SparkSession, path: str, fmt: str = "parquet"):
    """Read a saved table, or return None when nothing was saved at ``path``.

    A folder that an interrupted write left without any finished file counts as nothing.
    """
    from pyspark.errors import AnalysisException

    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as exc:
        if any(sign in str(exc) for sign in ("PATH_NOT_FOUND", "Path does not exist", "UNABLE_TO_INFER_SCHEMA")):
            return None
        raise


def _remove(spark: SparkSession, path: str) -> None:
    """Delete a scratch table of this run, if the session still runs."""
    with contextlib.suppress(Py4JError, OSError, AttributeError):
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def materialise(df, label: str):
    """Write a DataFrame as Parquet under the shared work folder and read it back.

    This cuts the lineage (a lost executor re-reads the table instead of
    recomputing everything before it) and, unlike checkpointing an uncached
    plan, computes the DataFrame only once.  Each call writes to a new folder, which goes when
    the driver program ends.
    """
    spark = df.sparkSession
    path = f"{work_dir(spark)}/riskframe/scratch/{uuid.uuid4().hex}/{label}"
    df.write.mode("overwrite").parquet(path)
    atexit.register(_remove, spark, path)
    return spark.read.parquet(path)
