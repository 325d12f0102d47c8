"""Byte-level BPE encoding and decoding with a two-tier word lookup.

First tier: a minimal perfect hash over the vocabulary answers every word that is a token itself.
Second tier: the bytes of any other word are linked to their neighbours, and a heap gives the pair
of the lowest rank to merge next, until no pair is in the vocabulary.
"""

from __future__ import annotations

import base64
from functools import cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import id_and_text, per_batch, slices_by_size, spread_ranges, utf8_buffers
from riskframe.llm.pretokens import WordCodec, word_hashes


def read_ranks(path: str) -> bytes:
    """The rank file's content; the driver reads it and sends it along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Token bytes to rank, from lines of a base64 token and its rank."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, content.splitlines())}


class PerfectHash:
    """A minimal perfect hash of 64-bit keys: n keys fill slots 0 to n - 1 without a gap.

    Keys fall into buckets.  Large buckets go first, and each stores the first displacement that
    sends all its keys to free slots.  A bucket of one key stores its slot, as -1 - slot.
    """

    def __init__(self, keys: np.ndarray):
        self._slots = len(keys)
        self._buckets = max(1, len(keys) // 2)
        self._shift = np.zeros(self._buckets, np.int64)
        self._keys = np.zeros(self._slots, np.uint64)
        self._index = np.zeros(self._slots, np.int64)
        bucket = (keys % np.uint64(self._buckets)).astype(np.int64)
        order = np.argsort(bucket, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if len(keys) else []
        free = np.ones(self._slots, bool)
        single = []
        for own in sorted(members, key=len, reverse=True):
            if len(own) == 1:
                single.append(int(own[0]))
                continue
            tried, width, fits = 0, 16, np.empty(0, np.int64)
            while not len(fits):
                slots = self._slot(keys[own], np.arange(tried, tried + width, dtype=np.uint64)[:, None])
                ordered = np.sort(slots, axis=1)
                fits = np.flatnonzero(free[slots].all(axis=1) & (ordered[:, 1:] != ordered[:, :-1]).all(axis=1))
                tried, width = tried + width, 256
            shift = tried - len(slots) + int(fits[0])
            self._take(keys, own, slots[fits[0]], bucket[own[0]], shift, free)
        for key, slot in zip(single, np.flatnonzero(free).tolist()):
            self._take(keys, [key], [slot], bucket[key], -1 - slot, free)

    def _take(self, keys, own, slots, bucket, shift, free) -> None:
        self._shift[bucket] = shift
        free[slots] = False
        self._keys[slots] = keys[own]
        self._index[slots] = own

    def _slot(self, keys: np.ndarray, shift: np.ndarray) -> np.ndarray:
        mixed = (keys ^ shift * np.uint64(0x9E3779B97F4A7C15)) * np.uint64(0xC2B2AE3D27D4EB4F)
        return ((mixed ^ mixed >> np.uint64(29)) % np.uint64(self._slots)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key among the keys given at first, or -1."""
        if not self._slots:
            return np.full(len(keys), -1)
        shift = self._shift[(keys % np.uint64(self._buckets)).astype(np.int64)]
        slot = np.where(shift < 0, -1 - shift, self._slot(keys, np.maximum(shift, 0).astype(np.uint64)))
        return np.where(self._keys[slot] == keys, self._index[slot], -1)


def merge_bytes(word: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one word: merges the pair of the lowest rank first, the leftmost of equal ones."""
    n, rank = len(word), ranks.get
    after = list(range(1, n + 2))  # where the part behind a part starts, and the one before it
    before = list(range(-1, n))
    pair = [rank(word[i:i + 2]) for i in range(n - 1)] + [None]  # rank of a part joined with the next
    bits = n.bit_length()
    heap = [r << bits | i for i, r in enumerate(pair) if r is not None]
    heapify(heap)
    low = (1 << bits) - 1
    while heap:
        top = heappop(heap)
        i = top & low
        if pair[i] != top >> bits:  # one of its parts has grown since
            continue
        j = after[i]
        after[i] = end = after[j]
        pair[i] = pair[j] = None
        if end < n:
            before[end] = i
            pair[i] = r = rank(word[i:after[end]])
            if r is not None:
                heappush(heap, r << bits | i)
        if i:
            k = before[i]
            pair[k] = r = rank(word[k:end])
            if r is not None:
                heappush(heap, r << bits | k)
    ids, i = [], 0
    while i < n:
        ids.append(ranks[word[i:after[i]]])
        i = after[i]
    return ids


@cache
def _codec(content: bytes) -> WordCodec:
    """One codec per Python worker and vocabulary, so that what it remembers serves all its tasks."""
    ranks = parse_ranks(content)
    tokens = list(ranks)
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    data = np.frombuffer(b"".join(tokens) + bytes(8), np.uint8)
    table = PerfectHash(word_hashes(data, np.cumsum(sizes) - sizes, sizes))
    whole = [(ranks[token],) for token in tokens]

    def encode_words(words: list[bytes], hashes: np.ndarray | None) -> list:
        if hashes is None:
            return [(ranks[word],) if word in ranks else merge_bytes(word, ranks) for word in words]
        return [whole[k] if k >= 0 and tokens[k] == word else merge_bytes(word, ranks)
                for word, k in zip(words, table.find(hashes).tolist())]

    return WordCodec(encode_words)


@cache
def _token_bytes(content: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All tokens' bytes in a row, and by id where each begins and how long it is."""
    ranks = parse_ranks(content)
    size = np.zeros(max(ranks.values(), default=0) + 1, np.int64)
    size[list(ranks.values())] = [len(token) for token in ranks]
    flat = b"".join(sorted(ranks, key=ranks.get))
    return np.frombuffer(flat, np.uint8), np.cumsum(size) - size, size


def encode_texts(df: DataFrame, ranks: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Token ids of every whole text: ``id``, ``token_ids``.  A null or empty text has no ids."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = _codec(ranks).encode(*utf8_buffers(batch.column(1)))
        return pa.record_batch({"id": batch.column(0),
                                "token_ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids))})

    rows = id_and_text(df, id_col, text_col)
    return rows.mapInArrow(per_batch(work), f"id {rows.schema['id'].dataType.simpleString()}, token_ids array<int>")


def decode_ids(df: DataFrame, ranks: bytes, ids_col: str = "token_ids") -> DataFrame:
    """Adds ``decoded``, the bytes that each list of token ids stands for; a null list gives none."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        flat, begin, size = _token_bytes(ranks)
        lists = batch.column(batch.schema.get_field_index(ids_col)).fill_null([])
        ids = lists.flatten().to_numpy(zero_copy_only=False)
        ends = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))])
        decoded, bounds = [np.empty(0, np.uint8)], [np.zeros(1, np.int64)]
        for a, b in slices_by_size(ends, 250_000):
            part = ids[ends[a]:ends[b]]
            decoded.append(flat[spread_ranges(begin[part], size[part])])
            bounds.append(bounds[-1][-1] + np.concatenate([[0], np.cumsum(size[part])])[ends[a + 1:b + 1] - ends[a]])
        column = pa.Array.from_buffers(pa.large_binary(), len(lists), [
            None, pa.py_buffer(np.concatenate(bounds)), pa.py_buffer(np.concatenate(decoded))])
        return batch.append_column("decoded", column.cast(pa.binary()))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in df.dtypes if name != "decoded")
    return df.drop("decoded").mapInArrow(per_batch(work), f"{schema}, decoded binary")


def encoding_digests(df: DataFrame, ranks: bytes) -> DataFrame:
    """Encodes and decodes ``df`` and returns digests of both, to compare tokenizers by."""
    return decode_ids(encode_texts(df, ranks), ranks).select(
        F.col("id").alias("doc_id"),
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("token_ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
