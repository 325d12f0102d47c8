"""Language identification in two steps: the language family first, then the language within it.

Families are told apart by one linear support vector machine each, against all others.  Within a
family, one machine per pair of languages decides, and the language that wins most pairs is the
answer.  All machines see the same features: how often each hashed run of three bytes occurs in
the lower-cased letters of the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import free_name, per_batch, slices_by_size, utf8_buffers

UNDETERMINED = "und"

# Families of common languages by ISO 639-1 code; any other code is a family of its own.
FAMILIES = {
    "germanic": ["af", "da", "de", "en", "is", "nl", "no", "sv"],
    "romance": ["ca", "es", "fr", "gl", "it", "pt", "ro"],
    "slavic": ["be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"],
    "uralic": ["et", "fi", "hu"],
    "indo-aryan": ["bn", "gu", "hi", "mr", "ne", "pa", "ur"],
    "semitic": ["am", "ar", "he", "mt"],
    "turkic": ["az", "kk", "tr", "uz"],
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes}

BIN_BITS = 12
_LETTERS = np.array([c if 0x61 <= c <= 0x7A or c >= 0x80 else 0x20 for c in range(256)], np.uint8)


def _trigram_bins(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Bin of each run of three bytes, and where each text's runs begin and end."""
    byte = _LETTERS[data].astype(np.uint32)
    code = (byte[:-2] << 16 | byte[1:-1] << 8 | byte[2:]) * np.uint32(0x9E3779B1) >> np.uint32(32 - BIN_BITS)
    return code, bounds[:-1], np.maximum(bounds[:-1], bounds[1:] - 2)


def _prepared(text: Column) -> Column:
    return F.concat(F.lit(" "), F.lower(text), F.lit(" "))


@dataclass
class LanguageModel:
    """Weights of all machines; each machine has a column of ``weights`` and an offset."""
    families: dict[str, list[str]] = field(default_factory=dict)
    machines: list[tuple[str, str]] = field(default_factory=list)
    weights: np.ndarray = field(default_factory=lambda: np.zeros((1 << BIN_BITS, 0)))
    offsets: np.ndarray = field(default_factory=lambda: np.zeros(0))

    def _winner(self, names: list[str], margin: dict[tuple[str, str], np.ndarray], size: int) -> tuple[np.ndarray, np.ndarray]:
        """Index of the name that wins most pairs, then by the largest sum of margins, and its smallest margin."""
        if len(names) == 1:
            return np.zeros(size, np.int64), np.full(size, np.inf)
        of = np.zeros((len(names), len(names), size))
        for (i, a), (j, b) in combinations(enumerate(names), 2):
            of[i, j], of[j, i] = margin[a, b], -margin[a, b]
        best = ((of > 0).sum(1) + np.tanh(of.sum(1)) / 4).argmax(0)
        against = np.where(np.eye(len(names), dtype=bool)[:, :, None], np.inf, of).min(1)
        return best, np.take_along_axis(against, best[None], 0)[0]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Language of each prepared text, and a score from 0 to 1 for how clearly it won."""
        data, bounds = utf8_buffers(texts)
        margins = np.zeros((len(self.machines), len(texts)))
        for a, b in slices_by_size(bounds, 1_000_000):
            code, begin, end = _trigram_bins(data[bounds[a]:bounds[b] + 2], bounds[a:b + 1] - bounds[a])
            for k in range(len(self.machines)):
                sums = np.concatenate([[0.0], np.cumsum(self.weights[:, k][code])])
                margins[k, a:b] = (sums[end] - sums[begin]) / np.maximum(end - begin, 1) + self.offsets[k]
        margin = dict(zip(self.machines, margins))
        names = list(self.families)
        if len(names) > 2:  # one machine per family, against the rest
            rest = np.array([margin[name, ""] for name in names])
            best, low = rest.argmax(0), rest.max(0)
        else:
            best, low = self._winner(names, margin, len(texts))
        out = np.empty(len(texts), object)
        for k, name in enumerate(names):
            own, lower = self._winner(self.families[name], margin, len(texts))
            out[best == k] = np.array(self.families[name], object)[own[best == k]]
            low = np.where(best == k, np.minimum(low, lower), low)
        return out, 1 / (1 + np.exp(-2 * np.clip(low, -50, 50)))


def fit_machine(points: np.ndarray, label: np.ndarray, cost: float = 1.0, passes: int = 30) -> np.ndarray:
    """Weights of a linear support vector machine with squared hinge loss, the offset last.

    Dual coordinate descent: each step solves for the multiplier of one point exactly.
    """
    points = np.hstack([points, np.ones((len(points), 1), points.dtype)])
    weights, multiplier = np.zeros(points.shape[1]), np.zeros(len(points))
    curve = np.einsum("ij,ij->i", points, points) + 0.5 / cost
    order = np.random.default_rng(0)
    for _ in range(passes):
        for k in order.permutation(len(points)):
            slope = label[k] * (points[k] @ weights) - 1 + multiplier[k] * 0.5 / cost
            step = max(multiplier[k] - slope / curve[k], 0.0) - multiplier[k]
            if step:
                multiplier[k] += step
                weights += step * label[k] * points[k]
    return weights


def train(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang", sample_rows: int = 2_000) -> LanguageModel:
    """Fits the machines on a sample of about ``sample_rows`` rows, as many of each language.

    The bound keeps the sample's features, 16 KB a row, small enough for the driver.  Rows with a
    null language or without letters are left out.  Rows are drawn by a hash of their text, so the
    same rows give the same model.
    """
    rows = (labelled.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
            .where(F.col("lang").isNotNull() & F.col("text").rlike("\\p{L}")))
    counts = {row["lang"]: row["count"] for row in rows.groupBy("lang").count().collect()}
    if not counts:
        return LanguageModel()
    share = F.create_map(*(F.lit(x) for lang, n in counts.items() for x in (lang, sample_rows / len(counts) / n)))
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) < share[F.col("lang")] * 1_000_003

    def features(batch: pa.RecordBatch) -> pa.RecordBatch:
        code, begin, end = _trigram_bins(*utf8_buffers(batch.column(0)))
        shares = [np.bincount(code[a:b], minlength=1 << BIN_BITS) / max(b - a, 1) for a, b in zip(begin, end)]
        return pa.record_batch({"shares": pa.array(shares, pa.list_(pa.float32())), "lang": batch.column(1)})

    sample = (rows.where(drawn).select(_prepared(F.col("text")), "lang")
              .mapInArrow(per_batch(features), "shares array<float>, lang string").toArrow().combine_chunks())
    scale = 100.0  # shares are small; this suits the penalty on weights
    points = sample.column("shares").combine_chunks().flatten().to_numpy().reshape(-1, 1 << BIN_BITS) * np.float32(scale)
    spoken = np.array(sample.column("lang").to_pylist(), object)
    families: dict[str, list[str]] = {}
    for lang in sorted(set(spoken.tolist())):
        families.setdefault(FAMILY_OF.get(lang, lang), []).append(lang)
    names = list(families)
    tasks = [((name, ""), families[name], [x for other in names if other != name for x in families[other]]) for name in names]
    if len(names) <= 2:
        tasks = [((a, b), families[a], families[b]) for a, b in combinations(names, 2)]
    tasks += [((a, b), [a], [b]) for family in families.values() for a, b in combinations(family, 2)]
    fitted = np.zeros((len(tasks), 1 + (1 << BIN_BITS)))
    for k, (_, yes, no) in enumerate(tasks):
        own = np.isin(spoken, yes + no)
        fitted[k] = fit_machine(points[own], np.where(np.isin(spoken[own], yes), 1.0, -1.0))
    return LanguageModel(families, [key for key, _, _ in tasks], fitted[:, :-1].T * scale, fitted[:, -1])


def identify(df: DataFrame, model: LanguageModel, text_col: str = "text", columns: list[str] | None = None) -> DataFrame:
    """``columns`` of ``df``, by default all, then the language of each whole text and its score, from 0 to 1.

    The new columns are called ``lang_pred`` and ``lang_score``, with underscores behind if
    ``df`` has such columns.  A text that is null or has no letter is ``und`` with score 0, and so
    is every text if nothing was there to learn from.
    """
    columns = df.columns if columns is None else columns
    pred, score, prepared = (free_name(df, name) for name in ("lang_pred", "lang_score", "prepared"))
    known = F.coalesce(F.col(text_col).rlike("\\p{L}"), F.lit(False)) & bool(model.families)

    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(len(columns))
        lang, sure = np.full(len(texts), UNDETERMINED, object), np.zeros(len(texts))
        some = np.flatnonzero(texts.is_valid().to_numpy(zero_copy_only=False))
        if len(some):
            lang[some], sure[some] = model.predict(texts.take(pa.array(some)))
        return pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(lang, pa.string()), pa.array(sure)],
                                          names=[*columns, pred, score])

    rows = df.select(*(F.col(f"`{name}`") for name in columns), F.when(known, _prepared(F.col(text_col))).alias(prepared))
    schema = ", ".join(f"`{name}` {kind}" for name, kind in rows.dtypes[:-1])
    return rows.mapInArrow(per_batch(work), f"{schema + ', ' if schema else ''}`{pred}` string, `{score}` double")
