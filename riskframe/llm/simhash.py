"""Near-duplicate texts by SimHash, searched with a hierarchical index in Gray-code order.

A fingerprint has 64 bits; a bit is set if it is set in more than half of the hashes of a text's
word shingles.  Texts whose fingerprints differ in few bits are linked, and linked texts form
components.

In Gray-code order neighbours differ in few bits, so runs of fingerprints share many bits.  The
index keeps the shared bits of each run in an upper node and only the rest below it.  A search
adds up differences from the top down and leaves a whole run as soon as they exceed the limit.
Ranges of the order are blocks, searched on their own; a small index over the blocks tells which
of them a fingerprint has to visit.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.components import smallest_reachable
from riskframe.llm.frames import id_and_text, per_batch, spread_ranges
from riskframe.session import materialise

BLOCK_ROWS = 16_384
LEAST_BLOCKS = 32  # so that all cores take part in the search at any size


def text_fingerprint(text: str, words: int = 3, seed: int = 42) -> int:
    """SimHash of one text's shingles of ``words`` words; zero if the text has no word.

    Only A to Z are lower-cased.  Words are split at space and the controls 9 to 13.
    """
    found = text.encode().lower().split()
    if not found:
        return 0
    size = min(words, len(found))
    shingles = map(b" ".join, zip(*(found[k:len(found) - size + 1 + k] for k in range(size))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(shingle, seed) for shingle in shingles], "<u8")
    counts = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        counts += np.unpackbits(hashes[at:at + 65_536].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int32)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(df: DataFrame, words: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``fingerprint`` (as a signed long) of every whole text; null counts as empty."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [text_fingerprint(text, words) for text in batch.column(1).to_pylist()]
        return pa.record_batch({"id": batch.column(0), "fingerprint": np.array(found, np.uint64).view(np.int64)})

    rows = id_and_text(df, id_col, text_col)
    return rows.mapInArrow(per_batch(work), f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def gray_rank(code: Column | np.ndarray):
    """Position of a code word in Gray-code order: each bit is the parity of the bits from it up."""
    for k in (1, 2, 4, 8, 16, 32):
        code = code ^ code >> np.uint64(k) if isinstance(code, np.ndarray) else code.bitwiseXOR(F.shiftrightunsigned(code, k))
    return code


class GrayIndex:
    """Tree over entries in Gray-code order; an entry is one code word, or a run of them.

    ``every`` holds the bits set in all words of an entry, ``some`` those set in at least one.
    """

    def __init__(self, every: np.ndarray, some: np.ndarray, fan: int = 8):
        self._fan = fan
        levels = [(every, some)]
        while len(levels[0][0]) > fan:
            at = np.arange(0, len(levels[0][0]), fan)
            levels.insert(0, (np.bitwise_and.reduceat(levels[0][0], at), np.bitwise_or.reduceat(levels[0][1], at)))
        self._levels = []
        above = np.zeros(1, np.uint64)  # bits that the parent nodes have compared already
        for every, some in levels:
            shared = ~(every ^ some)
            parent = np.zeros(len(every), np.int64) if len(above) == 1 else np.arange(len(every)) // fan
            self._levels.append((every, shared & ~above[parent]))
            above = shared

    def search(self, codes: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (position in ``codes``, entry) that may differ, or do, in at most ``most`` bits."""
        query = np.repeat(np.arange(len(codes)), len(self._levels[0][0]))
        node = np.tile(np.arange(len(self._levels[0][0])), len(codes))
        differ = np.zeros(len(query), np.uint8)
        for depth, (value, own) in enumerate(self._levels):
            if depth:
                begin = node * self._fan
                size = np.minimum(begin + self._fan, len(value)) - begin
                query, differ, node = np.repeat(query, size), np.repeat(differ, size), spread_ranges(begin, size)
            differ = differ + np.bitwise_count((codes[query] ^ value[node]) & own[node])
            near = differ <= most
            query, node, differ = query[near], node[near], differ[near]
        return query, node


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node reachable from each of n nodes over the links (a, b)."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        if (root[a] == low).all() and (root[b] == low).all():
            return root
        for side in (root[a], root[b], a, b):
            np.minimum.at(root, side, low)
        while (root[root] != root).any():
            root = root[root]


def _link_block(block: pa.Table, most: int) -> pa.Table:
    """Links between a block's fingerprints, and those of visitors with them, as one star each."""
    codes = block.column("fingerprint").to_numpy().view(np.uint64)
    own = np.flatnonzero(block.column("member").to_numpy(zero_copy_only=False))
    own = own[np.argsort(gray_rank(codes[own]))]
    found: list[tuple[np.ndarray, np.ndarray]] = []
    if len(own):
        index = GrayIndex(codes[own], codes[own])
        for at in range(0, len(codes), 8_192):
            query, node = index.search(codes[at:at + 8_192], most)
            differ = query + at != own[node]
            found.append((query[differ] + at, own[node[differ]]))
    a, b = (np.concatenate([pair[k] for pair in found]) if found else np.empty(0, np.int64) for k in (0, 1))
    root = _roots(len(codes), a, b)
    leaf = np.flatnonzero(root != np.arange(len(codes)))
    return pa.table({"a": codes[leaf].view(np.int64), "b": codes[root[leaf]].view(np.int64)})


def _links(codes: DataFrame, most: int, block_rows: int) -> DataFrame:
    """Links that connect all distinct fingerprints of ``codes`` which differ in few bits."""
    blocks = max(LEAST_BLOCKS, -(-codes.count() // block_rows))
    signed = gray_rank(F.col("fingerprint")).bitwiseXOR(F.lit(-2**63))  # unsigned order
    placed = materialise(codes.select("fingerprint").repartitionByRange(blocks, signed)
                         .withColumn("block", F.spark_partition_id()), "blocks")
    # One row per block, a few bytes for every block_rows fingerprints.
    top = placed.groupBy("block").agg(F.expr("bit_and(fingerprint)"), F.expr("bit_or(fingerprint)")).orderBy("block").collect()
    numbers = np.array([row[0] for row in top], np.int64)
    every, some = (np.array([row[k] for row in top], np.int64).view(np.uint64) for k in (1, 2))

    def visit(batch: pa.RecordBatch) -> pa.RecordBatch:
        codes, home = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        query, entry = GrayIndex(every, some).search(codes.view(np.uint64), most)
        later = numbers[entry] >= home[query]  # of two blocks, the later one looks for their links
        query, block = query[later], numbers[entry[later]]
        return pa.record_batch({"fingerprint": codes[query], "block": block, "member": block == home[query]})

    return (placed.mapInArrow(per_batch(visit), "fingerprint long, block long, member boolean")
            .groupBy("block").applyInArrow(lambda block: _link_block(block, most), "a long, b long"))


def near_duplicates(df: DataFrame, words: int = 3, most: int = 2, id_col: str = "doc_id", text_col: str = "text",
                    block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``id``, ``fingerprint`` and ``component_id`` of every document.

    Documents are linked if their fingerprints differ in at most ``most`` bits.  A component's id
    is its smallest document id; null ids don't count, and a component of them alone has none.
    Equal fingerprints meet in one row before the search, so copies cost no comparisons.
    """
    prints = materialise(fingerprints(df, words, id_col, text_col), "fingerprints")
    codes = materialise(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "codes")
    stars = smallest_reachable(_links(codes, most, block_rows)).select(F.col("a").alias("fingerprint"), F.col("b").alias("root"))
    member = codes.join(stars, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = member.groupBy("root").agg(F.min("first_id").alias("component_id"))
    classes = member.join(smallest, "root").select("fingerprint", "component_id")
    return prints.join(classes, "fingerprint").select("id", "fingerprint", "component_id")
