"""Tokenizers, token counts and packing, against the libraries and by exact round trips."""

import hashlib
import json
import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from riskframe.llm import byte_bpe, packing, pretokens, token_counts
from riskframe.llm.frames import utf8_buffers

pa = pytest.importorskip("pyarrow")
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Made-up texts with odd white space, quotes and scripts.
ODD = ["", "'", "''s", "it's we've I'll 'd'd", "  's", "a  b \n c  ", "　　a", " ", "x" * 300, "'r", "漢字 ²Ⅷ 😀\x00"]


def _file(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _texts(letters, n, longest):
    chance = random.Random(4)
    return ODD + ["".join(chance.choices(letters, k=chance.randint(0, longest))) for _ in range(n)]


def test_encoding_equals_tiktoken():
    import tiktoken

    ranks = _file("byte_bpe_50k.tiktoken")
    wanted = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})
    texts = _texts("abzsStmdrevl''''  \n\t 　éß漢☃😀12²Ⅷ.,\x1c\x85", 5_000, 30)
    ids, bounds = byte_bpe._codec(ranks).encode(*utf8_buffers(pa.array(texts)))
    for k, text in enumerate(texts):
        assert ids[bounds[k]:bounds[k + 1]].tolist() == wanted.encode_ordinary(text), text


@pytest.mark.parametrize("texts", [["wfauxnleaaaaaabe ecaiouepfscilpxz"], ["wfauxnleaaaaaabe", "ecaiouepfscilpxz", "wfauxnleaaaaaabe"]])
def test_words_that_share_a_hash_keep_their_own_ids(texts):
    """The words are made up so that their hashes are equal."""
    import tiktoken

    data, bounds = utf8_buffers(pa.array(["wfauxnleaaaaaabe", "ecaiouepfscilpxz"]))
    hashes = pretokens.word_hashes(data, bounds[:-1], np.diff(bounds))
    assert hashes[0] == hashes[1]
    ranks = _file("byte_bpe_50k.tiktoken")
    wanted = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=byte_bpe.parse_ranks(ranks), special_tokens={})
    plain = Tokenizer.from_str(_file("byte_bpe_50k.json").decode())
    for part in (texts, texts[::-1]):
        for codec, encode in ((byte_bpe._codec(ranks), wanted.encode_ordinary), (packing._codec(_file("byte_bpe_50k.json").decode()),
                                                                               lambda text: plain.encode(text, add_special_tokens=False).ids)):
            for batch in ([text] for text in part) if len(part) > 1 else (part,):
                ids, ends = codec.encode(*utf8_buffers(pa.array(batch)))
                assert [ids[a:b].tolist() for a, b in zip(ends, ends[1:])] == [encode(text) for text in batch]


def test_perfect_hash_fills_every_slot_and_rejects_strangers():
    keys = np.random.default_rng(1).integers(1, 2**63, 5_000).astype(np.uint64)
    table = byte_bpe.PerfectHash(keys)
    assert table.find(keys).tolist() == list(range(len(keys)))
    assert (table.find(keys + np.uint64(1)) == -1).all()
    assert sorted(table._index.tolist()) == list(range(len(keys)))


def test_decoded_bytes_are_the_text(spark):
    rows = spark.createDataFrame([(k, text) for k, text in enumerate([*ODD, None])], "doc_id long, text string")
    for row in byte_bpe.encoding_digests(rows, _file("byte_bpe_50k.tiktoken")).collect():
        text = [*ODD, ""][row["doc_id"]]
        assert row["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()


@pytest.mark.parametrize("chunk, overlap", [(8, 3), (50, 10), (4_000, 100)])
def test_spliced_counts_equal_whole_counts(chunk, overlap):
    import sentencepiece

    model = _file("piece_bpe_32k.model")
    texts = _texts("abthe   \n\té漢😀▁<=+", 2_000, 120) + ["theing" * 900, "x y" * 2_000]
    whole = sentencepiece.SentencePieceProcessor(model_proto=model).encode(texts)
    assert token_counts.ChunkedCounter(model, chunk, overlap).count(texts) == list(map(len, whole))


def test_pieces_hold_every_id_once_and_sequences_have_no_gap(spark):
    from tokenizers import Tokenizer

    content = _file("byte_bpe_50k.json").decode()
    tokenizer = Tokenizer.from_str(content)
    texts = _texts("the and of \n", 60, 400) + [None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    pieces, places = defaultdict(list), defaultdict(list)
    for row in packing.pack_documents(rows, content, size=64).collect():
        pieces[row["doc_id"]].append(row)
        places[row["sequence_id"]].append((row["offset"], row["length"]))
    assert len(pieces) == len(texts)
    for doc_id, own in pieces.items():
        ids = np.array([*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        at = 0
        for row in sorted(own, key=lambda row: row["start"]):
            assert row["start"] == at and row["doc_tokens"] == len(ids)
            at += row["length"]
            assert row["ids_crc32"] == zlib.crc32(ids[row["start"]:at].tobytes())
        assert at == len(ids)
    for own in places.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64


def test_first_fit_decreasing_equals_a_plain_scan():
    lengths = np.random.default_rng(2).integers(1, 101, 400)
    sequence, offset = packing.first_fit_decreasing(lengths, 100)
    filled = []
    for k in np.argsort(-lengths, kind="stable"):
        place = next((i for i, used in enumerate(filled) if used + lengths[k] <= 100), len(filled))
        if place == len(filled):
            filled.append(0)
        assert (sequence[k], offset[k]) == (place, filled[place])
        filled[place] += lengths[k]


def test_other_pre_tokenizers_are_rejected():
    with pytest.raises(ValueError):
        packing._codec(json.dumps({"pre_tokenizer": {"type": "Whitespace"}}))
