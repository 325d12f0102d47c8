"""Model inputs: gap filling, z-scores and one indicator per code level.

``FeatureEncoder.fit`` learns, from the rows it is given, the fill value of
each column, the observed levels of each code and (optionally) the mean and
population standard deviation of each filled numeric feature.  All of these
are bounded by the schema and the code domains, so they are brought to the
driver and applied as literal column expressions: the transform is a narrow
projection with no join and no Python on the executors.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe import spec
from riskframe.functions.values import binary_outcome
from riskframe.operators.cleaning import fill_values


@dataclass
class EncoderModel:
    fills: dict
    levels: dict
    means: dict = field(default_factory=dict)
    sds: dict = field(default_factory=dict)
    scale: bool = False
    numeric: tuple = spec.NUMERIC
    codes: tuple = spec.CODES
    code_type: str = "int"
    key: str = spec.KEY
    label: str = spec.LABEL

    @property
    def features(self) -> tuple[str, ...]:
        return (*self.numeric, *self.codes)

    def names(self) -> list[str]:
        """Ordered names of the encoded inputs: numerics, then '<code>_<level>'."""
        out = list(self.numeric)
        for c in self.codes:
            out += [f"{c}_{lv}" for lv in self.levels[c]]
        return out

    def name_rows(self) -> list[tuple[int, str, str, int | None]]:
        rows = [(i, n, n, None) for i, n in enumerate(self.numeric)]
        i = len(rows)
        for c in self.codes:
            for lv in self.levels[c]:
                rows.append((i, f"{c}_{lv}", c, int(lv)))
                i += 1
        return rows

    def encoded_columns(self, scaled_prefix: str = "", source_prefix: str = ""):
        """(name, Column) pairs of the encoded inputs over the feature columns.

        ``source_prefix`` names the columns read (``<prefix><feature>``), for
        inputs kept beside raw columns of the same names.
        """
        cols = []
        for c in self.numeric:
            x = F.coalesce(F.col(source_prefix + c).cast("double"), F.lit(self.fills[c]))
            if self.scale:
                sd = self.sds[c] if self.sds[c] else 1.0
                x = (x - F.lit(self.means[c])) / F.lit(sd)
            cols.append((scaled_prefix + c, x))
        for c in self.codes:
            v = F.coalesce(F.col(source_prefix + c).cast(self.code_type), F.lit(self.fills[c]))
            for lv in self.levels[c]:
                cols.append((f"{c}_{lv}", (v == F.lit(lv)).cast("double")))
        return cols

    def transform(self, df: DataFrame, keep: tuple[str, ...] = (), vector: str | None = "features") -> DataFrame:
        """Encoded inputs as one vector, or as named double columns if ``vector`` is None."""
        enc = self.encoded_columns()
        cols = [F.col(k) for k in keep]
        if self.label in df.columns:
            cols.append(binary_outcome(F.col(self.label)).alias("label"))
        if vector:  # no names needed, which for text levels could differ in case alone
            return df.select(*cols, array_to_vector(F.array(*[e for _, e in enc])).alias(vector))
        return df.select(*cols, *[e.alias(n) for n, e in enc])

    def to_json(self) -> str:
        d = asdict(self)
        d["levels"] = {k: list(v) for k, v in self.levels.items()}
        return json.dumps(d)

    @staticmethod
    def from_json(text: str) -> "EncoderModel":
        d = json.loads(text)
        d["numeric"] = tuple(d["numeric"])
        d["codes"] = tuple(d["codes"])
        return EncoderModel(**d)

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "encoder string").coalesce(1).write.mode(
            "overwrite").json(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> "EncoderModel":
        row = spark.read.schema("encoder string").json(path).first()
        if row is None:
            raise FileNotFoundError(f"no saved encoder at {path}")
        return EncoderModel.from_json(row["encoder"])


@dataclass
class FeatureEncoder:
    scale: bool = False
    layout: spec.FeatureSpec = spec.DEFAULT_SPEC

    def fit(self, df: DataFrame) -> EncoderModel:
        layout, numeric = self.layout, self.layout.numeric
        fills = fill_values(df, numeric, layout.codes, layout.code_type)
        levels = df.agg(*[F.sort_array(F.collect_set(F.col(c).cast(layout.code_type))).alias(c)
                          for c in layout.codes]).first().asDict() if layout.codes else {}
        means, sds = {}, {}
        if self.scale:
            filled = [F.coalesce(F.col(c).cast("double"), F.lit(fills[c])) for c in numeric]
            stats = df.agg(*[F.avg(x).alias(f"m_{c}") for c, x in zip(numeric, filled)],
                           *[F.stddev_pop(x).alias(f"s_{c}") for c, x in zip(numeric, filled)]
                           ).first()
            means = {c: float(stats[f"m_{c}"]) for c in numeric}
            sds = {c: float(stats[f"s_{c}"]) for c in numeric}
        return EncoderModel(fills=fills, levels=levels, means=means, sds=sds, scale=self.scale,
                            numeric=numeric, codes=layout.codes, code_type=layout.code_type, key=layout.key, label=layout.label)


def class_weights(df: DataFrame, label: str = "label") -> DataFrame:
    """Balanced weights n / (2 * count) per outcome present."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    # At most two rows, so an unpartitioned window over them is bounded.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select(F.col(label).cast("int").alias("label"), "count",
                         (total / (2.0 * F.col("count"))).alias("weight"))
