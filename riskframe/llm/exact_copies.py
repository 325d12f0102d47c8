"""Exact copies of texts, found by sorting the texts themselves.

Texts are range-partitioned by their first characters and a hash, with splitters that Spark
samples, and sorted within each partition.  Equal texts are then neighbours, and comparing
neighbours in full tells where a group of copies ends.

A text that makes up more than a thousandth of all rows is cut into slices that are sorted apart.
There are fewer than a thousand such texts, so their totals are counted beforehand and broadcast.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOT_SHARE = 1_000


def mark_copies(df: DataFrame, id_col: str = "doc_id", text_col: str = "text", marks: str = "copies",
                keep_largest: bool = True, normalise: Callable[[Column], Column] | None = None) -> DataFrame:
    """Adds a struct ``marks`` to every row; a column of that name is replaced.

    Its fields are keep_id (the largest, or smallest, id among the rows with an equal text),
    group_size, kept (true for one row of each group, which has that id) and text_sha256.  Texts
    are compared after ``normalise``, by default as they are; null counts as empty.  Null ids come
    last.  Rows that are equal in id and text are told apart, but it is open which of them is kept.
    """
    columns = [name for name in df.columns if name != marks]
    # The text travels once: the row leaves it out unless it differs from what is compared.
    carried = [name for name in columns if normalise or name != text_col]
    text = normalise(F.col(text_col)) if normalise else F.col(text_col)
    rows = df.select(F.struct(F.col(text_col).isNull().alias("absent"), F.struct(F.lit(0), *(F.col(f"`{name}`") for name in carried)).alias("of")).alias("row"),
                     F.col(id_col).alias("id"), F.coalesce(text, F.lit("")).alias("text"))
    rows = rows.withColumn("digest", F.sha2(F.col("text").cast("binary"), 256))
    best = F.max if keep_largest else F.min
    total = df.count()
    hot = (rows.groupBy("digest").agg(F.count("*").alias("rows"), best("id").alias("hot_id"))
           .where(F.col("rows") * HOT_SHARE > total))
    slices = F.ceil(F.col("rows") * HOT_SHARE / total)
    rows = rows.join(F.broadcast(hot), "digest", "left").select(
        "*", F.substring("text", 1, 24).alias("head"), F.xxhash64("text").alias("hash"),
        F.coalesce(F.pmod(F.xxhash64("id"), slices), F.lit(0)).alias("slice"))
    order = F.col("id").desc_nulls_last() if keep_largest else F.col("id").asc_nulls_last()
    # The range partitioning by the first three keys serves this window as it is.
    copies = Window.partitionBy("head", "hash", "slice", "text").orderBy(order)
    group = copies.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    marked = rows.repartitionByRange("head", "hash", "slice").select(
        "row", "id", "text", "digest", "rows", F.when(F.col("rows").isNull(), F.first("id").over(group)).otherwise(F.col("hot_id")).alias("keep_id"),
        F.count("*").over(group).alias("count"), F.row_number().over(copies).alias("place"))
    restored = (F.col("row.of")[name] if name in carried else F.when(~F.col("row.absent"), F.col("text")) for name in columns)
    return marked.select(*(value.alias(name) for value, name in zip(restored, columns)), F.struct(
        "keep_id", F.coalesce("rows", "count").alias("group_size"),
        ((F.col("place") == 1) & F.col("id").eqNullSafe(F.col("keep_id"))).alias("kept"),
        F.col("digest").alias("text_sha256")).alias(marks))
