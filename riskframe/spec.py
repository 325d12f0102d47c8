"""The feature specification of the clinical screening tables.

Everything that is a fixed fact about the data, rather than a computation,
lives here: column names and roles, the accepted range or code set of each
scoring input, display labels, the missing-value tokens of raw uploads, risk
tier cut-offs and the warning-sign rules.  Jobs take these from one place so
that a table with a different layout only needs a different spec.
"""

from __future__ import annotations

from dataclasses import dataclass

# Continuous clinical measurements, in their canonical order.
NUMERIC = ("age", "trestbps", "chol", "thalach", "oldpeak")
# Yes/no codes.
BINARY = ("sex", "fbs", "exang")
# Codes with more than two levels.
MULTICLASS = ("cp", "restecg", "slope", "ca", "thal")
# All code columns in the order they are encoded for models.
CODES = ("sex", "cp", "fbs", "restecg", "exang", "slope", "ca", "thal")
LABEL = "target"
# The 13 inputs in canonical order; validation reports the first failure in this order.
FEATURES = (
    "age", "sex", "cp", "trestbps", "chol", "fbs", "restecg",
    "thalach", "exang", "oldpeak", "slope", "ca", "thal",
)
CLINICAL = FEATURES + (LABEL,)
KEY = "record_id"


def role_of(column: str) -> str:
    if column in NUMERIC:
        return "numeric"
    if column in BINARY:
        return "binary"
    if column in MULTICLASS:
        return "categorical"
    if column == LABEL:
        return "label"
    return "other"


# Accepted inclusive ranges of the numeric scoring inputs.
NUMERIC_BOUNDS = {
    "age": (18.0, 100.0),
    "trestbps": (80.0, 220.0),
    "chol": (100.0, 600.0),
    "thalach": (60.0, 220.0),
    "oldpeak": (0.0, 8.0),
}

# Accepted code sets of the categorical scoring inputs.
CODE_SETS = {
    "sex": (0, 1),
    "cp": (0, 1, 2, 3),
    "fbs": (0, 1),
    "restecg": (0, 1, 2),
    "exang": (0, 1),
    "slope": (0, 1, 2),
    "ca": (0, 1, 2, 3),
    "thal": (1, 2, 3),
}

# Tokens that raw uploads use for a missing value (compared exactly, after trimming).
MISSING_TOKENS = (
    "?", "NA", "na", "N/A", "n/a", "null", "NULL", "NaN", "nan", "-NaN", "-nan",
    "None", "<NA>", "#N/A", "#NA", "#N/A N/A", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Display labels of the clinical codes.
CODE_LABELS = {
    "sex": {0: "Female (0)", 1: "Male (1)"},
    "cp": {
        0: "Typical Angina (0)", 1: "Atypical Angina (1)",
        2: "Non-Anginal (2)", 3: "Asymptomatic (3)",
    },
    "exang": {0: "No Angina (0)", 1: "Angina Present (1)"},
    "thal": {1: "Normal (1)", 2: "Fixed Defect (2)", 3: "Reversible Defect (3)"},
    "slope": {0: "Upsloping (0)", 1: "Flat (1)", 2: "Downsloping (2)"},
    "restecg": {0: "Normal (0)", 1: "ST-T Abnormality (1)", 2: "LV Hypertrophy (2)"},
}
OUTCOME_LABELS = {0: "No Heart Disease", 1: "Heart Disease Present"}

# Display names of the model quality metrics.
METRIC_LABELS = {
    "accuracy": "Accuracy",
    "precision": "Precision",
    "recall": "Recall (Sensitivity)",
    "f1_score": "F1-Score",
    "roc_auc": "ROC-AUC",
}

# Risk tiers on the disease probability: (lower bound, tier), highest first.
RISK_TIERS = ((0.70, "High Predicted Risk"), (0.40, "Moderate Predicted Risk"))
LOWEST_TIER = "Low Predicted Risk"
CATEGORY_POSITIVE = "Higher Predicted Risk"
CATEGORY_NEGATIVE = "Lower Predicted Risk"
CATEGORY_INVALID = "Validation Failed"
TIER_INVALID = "Unknown"

DISCLAIMER = (
    "This risk estimate comes from a statistical model and is meant for research and "
    "screening support only. It is not a medical diagnosis and does not replace the "
    "judgement of a qualified clinician."
)

# Display names of the model families compared by the training job.
MODEL_NAMES = ("Logistic Regression", "Decision Tree", "Random Forest", "KNN")


@dataclass(frozen=True)
class FeatureSpec:
    """Column roles of a labelled table: its key, its label (above 0 is outcome 1), numerics and codes.

    Codes are whole numbers, or texts that are compared exactly if ``code_type`` is ``string``.
    """

    key: str = KEY
    label: str = LABEL
    numeric: tuple[str, ...] = NUMERIC
    codes: tuple[str, ...] = CODES
    code_type: str = "int"

    @property
    def features(self) -> tuple[str, ...]:
        return self.numeric + self.codes


DEFAULT_SPEC = FeatureSpec()
