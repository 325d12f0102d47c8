"""Token counts under a SentencePiece BPE model, with long texts encoded in overlapping chunks.

BPE joins two neighbouring characters only if some vocabulary piece holds them side by side.  A
place between two characters that no piece holds side by side is therefore a token boundary in
every encoding of every text around it: a stable boundary.  A long text is encoded in chunks that
overlap.  Where two chunks agree on a token boundary that is stable, the count switches from one
to the other, and equals the count of the whole text.  If they agree on none, the chunks are
joined into wider ones until they do.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.frames import id_and_text, per_batch, utf8_buffers

CHUNK, OVERLAP = 4_000, 100


class ChunkedCounter:
    """Counts tokens of texts; ``model`` is the content of a SentencePiece .model file."""

    def __init__(self, model: bytes, chunk: int = CHUNK, overlap: int = OVERLAP):
        import sentencepiece
        from sentencepiece import sentencepiece_model_pb2

        self._processor = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = sentencepiece_model_pb2.ModelProto.FromString(model)
        if spec.trainer_spec.model_type != spec.trainer_spec.BPE or spec.normalizer_spec.precompiled_charsmap \
                or spec.normalizer_spec.remove_extra_whitespaces:
            raise ValueError("stable boundaries are proven for BPE models that leave texts as they are")
        self._chunk, self._overlap = chunk, overlap
        self._lead = int(spec.normalizer_spec.add_dummy_prefix)
        self._joined: set[str] = set()
        self._width = np.zeros(len(spec.pieces), np.int64)  # characters of text that each id stands for
        for k, piece in enumerate(spec.pieces):
            if piece.type == piece.BYTE:
                self._width[k] = not 0x80 <= int(piece.piece[3:5], 16) < 0xC0
            elif piece.type in (piece.NORMAL, piece.USER_DEFINED):
                self._width[k] = len(piece.piece)
                self._joined.update(map("".join, zip(piece.piece, piece.piece[1:])))

    def _stable(self, text: str, at: int) -> bool:
        return at == len(text) or text[at - 1:at + 1].replace(" ", "▁") not in self._joined

    def _ends(self, start: int, ids: np.ndarray) -> np.ndarray:
        """Where in the text each token of a chunk ends."""
        return start - self._lead + np.cumsum(self._width[ids])

    def _encode(self, texts: list[str]) -> list[np.ndarray]:
        return self._processor.encode(texts, num_threads=1, return_type="numpy")

    def _splice(self, text: str, encoded: list[np.ndarray]) -> int:
        """Tokens of a text whose chunks, one every ``self._chunk`` characters, are encoded."""
        total, k, start, done, wider = 0, 0, 0, 0, 1  # done: tokens of the current chunk that count already
        ends = self._ends(0, encoded[0])
        while k + 1 < len(encoded):
            begin = (k + 1) * self._chunk
            after = self._ends(begin, encoded[k + 1])
            here = set(ends[np.searchsorted(ends, begin, "right"):].tolist())
            there = after[np.searchsorted(after, begin, "right"):np.searchsorted(after, ends[-1], "right")]
            cut = next((p for p in there.tolist() if p in here and self._stable(text, p)), None)
            if cut is None:  # take in the next chunks, ever more of them
                k = min(k + wider, len(encoded) - 1)
                wider *= 2
                ends = self._ends(start, self._encode([text[start:(k + 1) * self._chunk + self._overlap]])[0])
                continue
            total += int(np.searchsorted(ends, cut, "right")) - done
            k, start, done, ends, wider = k + 1, begin, int(np.searchsorted(after, cut, "right")), after, 1
        return total + len(ends) - done

    def count(self, texts: list[str]) -> list[int]:
        """Number of tokens of each text."""
        size, overlap = self._chunk, self._overlap
        chunks = [max(1, -(-(len(text) - overlap) // size)) for text in texts]
        encoded = self._encode([text[k * size:(k + 1) * size + overlap] for text, n in zip(texts, chunks) for k in range(n)])
        counts, at = [], 0
        for text, n in zip(texts, chunks):
            counts.append(len(encoded[at]) if n == 1 else self._splice(text, encoded[at:at + n]))
            at += n
        return counts


@cache
def _counter(model: bytes) -> ChunkedCounter:
    """One counter per Python worker and model."""
    return ChunkedCounter(model)


def count_tokens(df: DataFrame, model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_bytes`` and ``n_tokens`` of every whole text; a null or empty text has none.

    A text that repeats within a batch is encoded once.
    """
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = batch.column(1).dictionary_encode()
        counts = np.array(_counter(model).count(texts.dictionary.to_pylist()), np.int64)
        return pa.record_batch({"id": batch.column(0), "n_bytes": np.diff(utf8_buffers(batch.column(1))[1]),
                                "n_tokens": counts[texts.indices.to_numpy()]})

    rows = id_and_text(df, id_col, text_col)
    return rows.mapInArrow(per_batch(work), f"id {rows.schema['id'].dataType.simpleString()}, n_bytes long, n_tokens long")
