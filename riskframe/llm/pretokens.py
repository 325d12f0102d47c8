"""Pre-tokens of byte-level BPE vocabularies, found and encoded in bulk.

The split pattern of these vocabularies takes, from left to right, an English contraction
('s 't 're 've 'm 'll 'd), a run of letters, of digits or of other signs (each with one space in
front if there is one), or white space, whose last character is left to the next word.
``pretoken_starts`` finds the same cuts with whole-array operations on the UTF-8 bytes.

Words repeat, so ``WordCodec`` encodes each distinct word once and remembers it with its ids.  It
finds words by a 64-bit hash and then compares their bytes.  What it remembers is bounded; when it is
full it starts anew.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from functools import cache

import numpy as np
import xxhash

from riskframe.llm.frames import slices_by_size, spread_ranges

OTHER, LETTER, NUMBER, SPACE = 0, 1, 2, 3

# Code points with Unicode's White_Space property.
WHITE_SPACE = [*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point."""
    kinds = np.fromiter(({"L": LETTER, "N": NUMBER}.get(unicodedata.category(chr(c))[0], OTHER)
                         for c in range(0x110000)), np.uint8, 0x110000)
    kinds[WHITE_SPACE] = SPACE
    return kinds


def pretoken_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Byte positions where pre-tokens start.

    ``data`` holds the UTF-8 bytes of texts in a row and at least four spare bytes; text k lies
    between ``bounds[k]`` and ``bounds[k + 1]``, and no pre-token crosses a bound.
    """
    size = int(bounds[-1])
    kind = np.where(data < 0x80, _kinds()[:256][data], np.uint8(OTHER))
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True

    lead = np.flatnonzero(data >= 0xC0)
    first = data[lead].astype(np.int32)
    width = 2 + (first >= 0xE0) + (first >= 0xF0)
    code = first & (0x7F >> width)
    for k in (1, 2, 3):
        more = width > k
        code[more] = code[more] << 6 | data[lead[more] + k] & 0x3F
    code_kind = _kinds()[code]
    kind[lead] = code_kind
    for k in (1, 2, 3):
        kind[lead[width > k] + k] = code_kind[width > k]

    space = kind == SPACE
    start = np.empty(len(data), bool)
    start[0] = True
    np.not_equal(kind[1:], kind[:-1], out=start[1:])
    start[1:] &= space[1:] | (data[:-1] != 0x20)  # one space belongs to the word behind it
    last = space[1:-1] & space[:-2] & ~space[2:] & ~edge[2:-1]  # last of several, before a word
    start[1:-1] |= last
    wide = code_kind == SPACE
    for k in (1, 2):
        start[lead[wide & (width > k)] + k] = False
    at, to = lead[wide], lead[wide] + width[wide]
    start[at[(at > 0) & space[at - 1] & ~space[to] & ~edge[to]]] = True
    start[np.flatnonzero(edge[:-1])] = True

    quote = np.flatnonzero(data[:size] == 0x27)
    quote = quote[start[quote] & ~edge[quote + 1]]
    one, two = data[quote + 1], data[quote + 2]
    short = np.isin(one, np.frombuffer(b"stmd", np.uint8))
    long = ~edge[quote + 2] & (((one == ord("r")) | (one == ord("v"))) & (two == ord("e"))
                               | (one == ord("l")) & (two == ord("l")))
    start[quote[short | long] + 1] = False
    start[quote[short] + 2] = True
    start[quote[long] + 3] = True
    return np.flatnonzero(start[:size])


def word_hashes(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """64-bit hash of the bytes of each word; ``data`` needs eight spare bytes behind the last."""
    eight = np.ndarray((len(data) - 7,), "<u8", data.data, strides=(1,))
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    out = sizes.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    live: np.ndarray | slice = slice(None)
    for at in range(0, 64, 8):
        left = sizes[live] - at
        mixed = (out[live] ^ eight[starts[live] + at] & masks[np.minimum(left, 8)]) * np.uint64(0xD6E8FEB86659FD93)
        out[live] = mixed ^ mixed >> np.uint64(32)
        live = np.flatnonzero(sizes > at + 8) if at == 0 else live[left > 8]
        if not len(live):
            return out
    for k in live:  # words of more than 64 bytes are rare
        out[k] = xxhash.xxh64_intdigest(data[starts[k]:starts[k] + sizes[k]].tobytes())
    return out


def same_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray,
               other: np.ndarray, other_starts: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Whether each word has the same bytes as its counterpart; both arrays need eight spare bytes at the end."""
    eight, other_eight = (np.ndarray((len(d) - 7,), "<u8", d.data, strides=(1,)) for d in (data, other))
    masks = np.array([(1 << 8 * k) - 1 for k in range(9)], np.uint64)
    same = sizes == other_sizes
    live = np.flatnonzero(same)
    for at in range(0, 64, 8):
        left = sizes[live] - at
        differ = (eight[starts[live] + at] ^ other_eight[other_starts[live] + at]) & masks[np.minimum(left, 8)] != 0
        same[live[differ]] = False
        live = live[~differ & (left > 8)]
        if not len(live):
            return same
    for k in live:
        same[k] = np.array_equal(data[starts[k]:starts[k] + sizes[k]], other[other_starts[k]:other_starts[k] + sizes[k]])
    return same


class WordCodec:
    """Encodes texts word by word, each distinct word once.

    ``encode_words`` gets the distinct words that are not remembered, with their hashes, and
    returns the ids of each.  At most about ``room`` words, or ``ROOM_BYTES`` of them, are remembered.
    Where two words share a hash, the words around them are encoded without any hashes.
    """

    ROOM_BYTES = 50_000_000

    def __init__(self, encode_words: Callable[[list[bytes], np.ndarray | None], Sequence[Sequence[int]]],
                 room: int = 1_000_000):
        self._encode_words = encode_words
        self._room = room
        self._forget()

    def _forget(self) -> None:
        self._known = np.empty(0, np.uint64)
        self._row = np.empty(0, np.int64)
        self._begin = np.empty(0, np.int64)
        self._size = np.empty(0, np.int64)
        self._ids = np.empty(0, np.int32)
        self._text = np.zeros(8, np.uint8)  # the remembered words in a row, and eight spare bytes
        self._text_begin = np.empty(0, np.int64)
        self._text_size = np.empty(0, np.int64)

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        ids = self._encode_words(words, hashes)
        size = np.fromiter(map(len, ids), np.int64, len(ids))
        begin = len(self._ids) + np.cumsum(size) - size
        flat = np.fromiter((i for word in ids for i in word), np.int32, int(size.sum()))
        known = np.concatenate([self._known, hashes])
        row = np.concatenate([self._row, len(self._begin) + np.arange(len(words))])
        order = np.argsort(known, kind="stable")
        self._known, self._row = known[order], row[order]
        self._begin, self._size = np.concatenate([self._begin, begin]), np.concatenate([self._size, size])
        self._ids = np.concatenate([self._ids, flat])
        length = np.fromiter(map(len, words), np.int64, len(words))
        self._text_begin = np.concatenate([self._text_begin, len(self._text) - 8 + np.cumsum(length) - length])
        self._text_size = np.concatenate([self._text_size, length])
        self._text = np.concatenate([self._text[:-8], np.frombuffer(b"".join(words) + bytes(8), np.uint8)])

    def _encode_plainly(self, text: bytes, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all words in a row, and how many each has, with nothing but the words to tell them apart."""
        words = [text[s:s + n] for s, n in zip(starts.tolist(), sizes.tolist())]
        distinct = list(dict.fromkeys(words))
        known = dict(zip(distinct, self._encode_words(distinct, None)))
        found = [known[word] for word in words]
        return np.array([i for ids in found for i in ids], np.int32), np.array(list(map(len, found)), np.int64)

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, and where each text's ids begin and end."""
        ids, counts = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
        for a, b in slices_by_size(bounds, 1_000_000):
            low, high = int(bounds[a]), int(bounds[b])
            part, own = np.append(data[low:high], np.zeros(8, np.uint8)), bounds[a:b + 1] - low
            starts = pretoken_starts(part, own)
            sizes = np.diff(starts, append=high - low)
            hashes, first, word = np.unique(word_hashes(part, starts, sizes), return_index=True, return_inverse=True)
            if len(self._known) > self._room or len(self._text) > self.ROOM_BYTES:
                self._forget()
            at = np.searchsorted(self._known, hashes)
            new = np.ones(len(hashes), bool)
            inside = at < len(self._known)
            new[inside] = self._known[at[inside]] != hashes[inside]
            if new.any():
                text = part.tobytes()
                spans = zip(starts[first[new]].tolist(), sizes[first[new]].tolist())
                self._learn(hashes[new], [text[s:s + n] for s, n in spans])
                at = np.searchsorted(self._known, hashes)
            row = self._row[at][word]
            size = self._size[row]
            if same_words(part, starts, sizes, self._text, self._text_begin[row], self._text_size[row]).all():
                ids.append(self._ids[spread_ranges(self._begin[row], size)])
            else:
                plain, size = self._encode_plainly(part.tobytes(), starts, sizes)
                ids.append(plain)
            ends = np.concatenate([[0], np.cumsum(size)])
            counts.append(np.diff(ends[np.searchsorted(starts, own)]))
        return np.concatenate(ids), np.cumsum(np.concatenate(counts))
