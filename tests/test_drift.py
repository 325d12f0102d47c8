"""Drift of request values from the labelled records, against a brute-force index."""

import math
from collections import Counter

from pyspark.sql import functions as F

from riskframe import spec
from riskframe.plans import drift


def _psi(reference, current, groups):
    a, b = Counter(reference), Counter(current)
    g = len(groups)
    total = 0.0
    for x in groups:
        p = (a[x] + 0.5) / (len(reference) + 0.5 * g)
        q = (b[x] + 0.5) / (len(current) + 0.5 * g)
        total += (q - p) * math.log(q / p)
    return total


def test_index_equals_brute_force(spark):
    # Made-up values: every feature takes the same ones; the last month has a level that the records lack.
    known = [None, 0, 0, 0, 1, 1, 2, 3, 3, 3, 3, 4, 7]
    months = {"2024-01-01": [0, 1, 2, 3, 9], "2024-02-01": [3], "2024-03-01": [5, 5]}
    columns = ", ".join(f"{c} {'double' if c in spec.NUMERIC else 'int'}" for c in spec.FEATURES)

    def row(v, c):
        return None if v is None else float(v) if c in spec.NUMERIC else v

    reference = spark.createDataFrame([tuple(row(v, c) for c in spec.FEATURES) for v in known], columns)
    current = spark.createDataFrame([(m, *[row(v, c) for c in spec.FEATURES]) for m, vs in months.items() for v in vs],
                                    f"month string, {columns}").withColumn("month", F.to_date("month"))
    got = {(str(r["month"]), r["feature"]): r for r in drift.feature_drift(reference, current).collect()}
    assert len(got) == len(months) * len(spec.FEATURES)

    present = [v for v in known if v is not None]
    cuts = sorted({min(v for v in present if 10 * sum(x <= v for x in present) >= k * len(present)) for k in range(1, 10)})
    levels = sorted(set(present) | {v for vs in months.values() for v in vs})
    for month, values in months.items():
        by_cut = [[sum(v > cut for cut in cuts) for v in side] for side in (present, values)]
        assert math.isclose(got[month, "age"]["psi"], _psi(*by_cut, range(len(cuts) + 1)), rel_tol=1e-9)
        assert math.isclose(got[month, "cp"]["psi"], _psi(present, values, levels), rel_tol=1e-9)
        assert got[month, "cp"]["n"] == len(values)
