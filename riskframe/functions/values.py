"""Column expressions for raw clinical values.

Raw uploads and scoring requests carry every value as typed text.  These
helpers turn such text into typed values with plain Spark SQL expressions, so
parsing stays inside whole-stage code generation and needs no Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from riskframe import spec

# White space as Python's str.strip sees it: Unicode White_Space plus the
# ASCII file, group, record and unit separators.
_SPACE = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
# A decimal number in ASCII digits: optional sign, digits with optional
# fraction (or a bare fraction), optional exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip(c: Column) -> Column:
    """Remove leading and trailing white space, Unicode spaces included."""
    return F.regexp_replace(c, f"^{_SPACE}+|{_SPACE}+$", "")


def is_number_text(trimmed: Column) -> Column:
    return trimmed.rlike(NUMBER_PATTERN)


def is_missing_text(trimmed: Column) -> Column:
    """True when the trimmed text is null, empty or one of the missing-value tokens."""
    return trimmed.isNull() | (trimmed == "") | trimmed.isin(*spec.MISSING_TOKENS)


def parse_double(raw: Column) -> Column:
    """The value of a strict decimal number, else null (missing tokens and junk alike)."""
    t = strip(raw)
    return F.when(is_number_text(t), t.try_cast("double"))


def parse_code(raw: Column) -> Column:
    """A code or label: the number truncated toward zero, null when it does not fit an int."""
    return parse_double(raw).try_cast("int")


def value_state(raw: Column) -> Column:
    """'missing', 'junk' or 'ok' for one raw value."""
    t = strip(raw)
    return (
        F.when(is_missing_text(t), F.lit("missing"))
        .when(is_number_text(t) & t.try_cast("double").isNotNull(), F.lit("ok"))
        .otherwise(F.lit("junk"))
    )


def binary_outcome(target: Column) -> Column:
    """Graded diagnosis to a 0/1 outcome: 1 when above 0."""
    return F.when(target > 0, 1).otherwise(0).cast("int")


def code_label(code: str, c: Column) -> Column:
    """Display label of a code, null when the code is null or not listed."""
    mapping = spec.CODE_LABELS[code]
    pairs = []
    for k, v in mapping.items():
        pairs += [F.lit(k), F.lit(v)]
    return F.try_element_at(F.create_map(*pairs), c)


def risk_level(p: Column) -> Column:
    expr = None
    for lower, name in spec.RISK_TIERS:
        expr = (F.when(p >= lower, F.lit(name)) if expr is None
                else expr.when(p >= lower, F.lit(name)))
    return expr.otherwise(F.lit(spec.LOWEST_TIER))


def risk_category(predicted: Column) -> Column:
    return F.when(predicted == 1, F.lit(spec.CATEGORY_POSITIVE)).otherwise(
        F.lit(spec.CATEGORY_NEGATIVE))


def _one(cond: Column, text: Column) -> Column:
    return F.when(cond, F.array(text)).otherwise(F.array().cast("array<string>"))


def warning_signs(thal: Column, cp: Column, ca: Column, exang: Column,
                  oldpeak: Column, thalach: Column) -> Column:
    """Ordered messages of the six fixed clinical warning-sign rules.

    Built from ``concat`` of conditional one-element arrays and casts, which
    stay inside generated code (no lambda, no Java formatter per row).
    """
    # Rounded half away from zero to one decimal, shown with exactly one decimal.
    oldpeak_text = F.round(oldpeak, 1).cast("decimal(38,1)").cast("string")
    return F.concat(
        _one(thal == 3, F.lit("Reversible defect thalassemia (thal=3)")),
        _one(cp == 3, F.lit("Asymptomatic chest pain type (cp=3)")),
        _one(ca > 0, F.concat(ca.cast("int").cast("string"),
                              F.lit(" major vessel(s) colored by fluoroscopy (ca>0)"))),
        _one(exang == 1, F.lit("Presence of exercise-induced angina (exang=1)")),
        _one(oldpeak >= 2.0, F.concat(F.lit("Elevated ST depression ("), oldpeak_text, F.lit(" mm)"))),
        _one(thalach < 130, F.concat(F.lit("Reduced maximum heart rate achieved ("),
                                     thalach.try_cast("long").cast("string"), F.lit(" bpm)"))),
    )
