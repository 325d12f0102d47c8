"""Packing of tokenised documents into training sequences of one length.

Each document's ids, closed by a separator id, are cut into pieces of the sequence length and one
shorter rest.  Pieces are dealt at random into groups, and each group is packed by itself:
first-fit decreasing, where a tournament tree over the sequences' free room finds the first one
that fits.  Groups have a bounded number of pieces at any input size.
"""

from __future__ import annotations

import json
import os
import zlib
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import id_and_text, per_batch, utf8_buffers
from riskframe.llm.pretokens import WordCodec
from riskframe.session import materialise

GROUP_PIECES = 20_000


@cache
def _codec(content: str) -> WordCodec:
    """Word-wise encoder around a byte-level BPE tokenizer.json, one per Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    if (json.loads(content).get("pre_tokenizer") or {}).get("type") != "ByteLevel":
        raise ValueError("only tokenizers with the ByteLevel pre-tokenizer split texts as expected here")
    tokenizer = Tokenizer.from_str(content)
    tokenizer.encode_special_tokens = True  # such strings inside a text are ordinary text

    def encode_words(words: list[bytes], _) -> list[list[int]]:
        return [word.ids for word in tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)]

    return WordCodec(encode_words)


def cut_pieces(df: DataFrame, tokenizer: str, size: int, separator: int = 0,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``size`` ids that together hold each document's ids and its separator.

    ``tokenizer`` is the content of a tokenizer.json.  Columns: ``id``, ``start`` (ids of the
    document before the piece), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned
    32-bit numbers) and ``doc_tokens``.  A null or empty text is one piece, the separator.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids, bounds = _codec(tokenizer).encode(*utf8_buffers(batch.column(1)))
        ids = np.insert(ids, bounds[1:], separator).astype("<u4")
        bounds = bounds + np.arange(len(bounds))
        tokens = np.diff(bounds)
        pieces = -(-tokens // size)
        row = np.repeat(np.arange(len(tokens)), pieces)
        start = (np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)) * size
        length = np.minimum(size, tokens[row] - start)
        content, begin = ids.data.cast("B"), (bounds[row] + start) * 4
        check = [zlib.crc32(content[a:a + 4 * n]) for a, n in zip(begin.tolist(), length.tolist())]
        return pa.record_batch({"id": batch.column(0).take(pa.array(row)), "start": start, "length": length,
                                "ids_crc32": pa.array(check, pa.int64()), "doc_tokens": tokens[row]})

    rows = id_and_text(df, id_col, text_col)
    return rows.mapInArrow(per_batch(work), f"id {rows.schema['id'].dataType.simpleString()}, start long, "
                                            "length long, ids_crc32 long, doc_tokens long")


def first_fit_decreasing(lengths: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of every piece: longest first, each into the first sequence with room."""
    sequence, offset = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    order = np.argsort(-lengths, kind="stable")
    full = int(np.count_nonzero(lengths >= size))
    sequence[order[:full]] = np.arange(full)
    rest = order[full:]
    leaves = 1 << max(0, len(rest) - 1).bit_length()
    room = [size] * (2 * leaves)  # of node n: the most room below it; its children are 2n and 2n + 1
    for piece, length in zip(rest.tolist(), lengths[rest].tolist()):
        node = 1
        while node < leaves:
            node *= 2
            if room[node] < length:
                node += 1
        sequence[piece], offset[piece] = full + node - leaves, size - room[node]
        room[node] -= length
        while node > 1:
            node //= 2
            most = max(room[2 * node], room[2 * node + 1])
            if room[node] == most:
                break
            room[node] = most
    return sequence, offset


def pack_pieces(pieces: DataFrame, size: int, group_pieces: int = GROUP_PIECES) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces.

    ``pieces`` must be a stored table: the random groups then stay the same when a task is rerun.
    """
    groups = max(1, -(-pieces.count() // group_pieces))
    columns = pieces.columns

    def pack(group: pa.Table) -> pa.Table:
        lengths = group.column("length").to_numpy()
        sequence, offset = first_fit_decreasing(lengths, size)
        first = group.column("group")[0].as_py() << 32
        return group.select(columns).append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    schema = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    return (pieces.withColumn("group", F.floor(F.rand(17) * groups))
            .groupBy("group").applyInArrow(pack, f"{schema}, sequence_id long, offset long"))


def pack_documents(df: DataFrame, tokenizer: str, size: int = 1024) -> DataFrame:
    """Packs the documents of ``df``: one row per piece with its place, see ``cut_pieces``."""
    pieces = materialise(cut_pieces(df, tokenizer, size), "pieces")
    return pack_pieces(pieces, size).withColumnRenamed("id", "doc_id")
