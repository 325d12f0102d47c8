"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_and_text(df: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Only the two columns an operator reads, under fixed names; a null text becomes empty."""
    return df.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def free_name(df: DataFrame, wanted: str) -> str:
    """``wanted``, with underscores appended until no column of ``df`` has that name."""
    taken = {name.lower() for name in df.columns}
    while wanted.lower() in taken:
        wanted += "_"
    return wanted


def per_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch]):
    """The function for ``mapInArrow`` that applies ``work`` to one batch after another."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield work(batch)
    return run


def utf8_buffers(texts: pa.Array, spare: int = 8) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts in a row, with ``spare`` zero bytes behind, and each text's bounds."""
    texts = texts.cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.zeros(int(bounds[-1] - bounds[0]) + spare, np.uint8)
    if len(data) > spare:
        data[:-spare] = np.frombuffer(texts.buffers()[2], np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


def spread_ranges(begins: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Indices begin, begin + 1, ... of every range, one range after another."""
    total = int(sizes.sum())
    before = np.cumsum(sizes) - sizes
    return np.repeat(begins - before, sizes) + np.arange(total)


def slices_by_size(bounds: np.ndarray, most: int) -> Iterator[tuple[int, int]]:
    """Runs of whole texts of about ``most`` bytes; a longer text is a run of its own."""
    at = 0
    while at < len(bounds) - 1:
        to = max(at + 1, int(np.searchsorted(bounds, bounds[at] + most, side="right")) - 1)
        yield at, to
        at = to
