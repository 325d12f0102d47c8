"""Secrets in texts: known forms of keys, and literals assigned to names that suggest a secret.

Known forms are found by pattern.  For the rest, source and configuration syntax is read as pairs
of a name and a literal.  A name assigned from an earlier name takes over that one's literal.  Each
literal is scored by how much the name it reaches suggests a secret, and how random it looks.
"""

from __future__ import annotations

import re
from collections import Counter
from math import log2
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame

from riskframe.llm.frames import id_and_text, per_batch

# Kinds in the order in which spans with the same start are listed.
KINDS = ["assign", "access", "hex", "literal"]

_ASSIGN_HINTS = ["passw", "secret", "token", "api"]
_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")

# Runs are possessive, so that a literal of many megabytes, such as an embedded image, leaves no trail of steps.
_STRING = (r'''"{3}[^"\\]*+(?:(?:\\.|"{1,2}(?!"))[^"\\]*+)*+"{3}|"[^"\\\n]*+(?:\\.[^"\\\n]*+)*+"'''
           r"""|'{3}[^'\\]*+(?:(?:\\.|'{1,2}(?!'))[^'\\]*+)*+'{3}|'[^'\\\n]*+(?:\\.[^'\\\n]*+)*+'""")
_PREFIXED = rf"""(?:[BFLRUbfru@$]{{1,2}}8?)?(?:{_STRING})"""
# A type as written between a name and its value: ``str | None``, ``Optional[str]``, ``&'static str``, ``String?``.
_ONE_TYPE = r"""[&*]{0,2}(?:'\w+[ \t]+)?[A-Za-z_](?:[\w.]|::)*(?:[<\[][^\n=]{0,100}[>\]])?[?!]?(?:\[\w*\]){0,3}"""
_TYPE = rf"(?>{_ONE_TYPE}(?:[ \t]*\|[ \t]*{_ONE_TYPE}){{0,4}})"
# Between name and value.  What looks like a type may also be a bare value, which can hold ``=``, unless
# a string or, after spaces, a name follows.
_SEPARATOR = (rf"""(?:[?!]?[ \t]*:[ \t]*{_TYPE}(?:[ \t]*=[ \t]*(?={_PREFIXED})|[ \t]+=[ \t]+(?=[A-Za-z_]))"""
              r"""|(?:[ \t]+(?:string|\[\]byte)|\[\w*\])[ \t]*=[ \t]*(?=["'])|[ \t]*(?::=|=>|=|:)[ \t]*)""")
_PAIR = re.compile(rf"""(?<![\w.-])([A-Za-z_][\w.-]*)["'\]]{{0,2}}{_SEPARATOR}(?:({_PREFIXED}(?:[ \t]*\+[ \t]*{_PREFIXED})*)|([^\s"',;#(){{}}]+))""")
_LITERAL = re.compile(_STRING)
_NAME = re.compile(r"[A-Za-z_][\w.]*")
# Literals that stand for a value as a whole: ``${NAME}``, ``$NAME``, ``<name>``, ``%(name)s``, ``%NAME%``, ``{{ name }}``, ``****``.
_PLACEHOLDER = re.compile(r"\s*(?:(?:\$?\{[^{}]*\}|\$?\{\{[^{}]*\}\}|\$\([^()]*\)|\$[A-Z_][A-Z0-9_]*|<[^<>]*>|%\(\w+\)[a-z]|%[a-z]|%\w+%)\s*)+|[*.•_xX-]+")
# Bare values that name a variable or a type with arguments.
_REFERENCE = re.compile(r"\$\w|[A-Za-z_][\w.:]*<[A-Z]")
# Paths of plain words, and addresses without a password.
_PLACE = re.compile(r"(?:~|\.{1,2})?(?:/[A-Za-z_.-]+){2,}/?|[A-Za-z][\w+.-]*://[^\s@]*")
# Secrets that stand in a place of their own: between tags, in a setter's call, in an address, in a key file.
_ELEMENT = re.compile(r"<([A-Za-z_][\w.-]*)>([^<>\n]+)</\1>")
_CALL = re.compile(rf"""\bset_?([A-Za-z]\w*)\(\s*({_STRING})\s*\)""")
_ADDRESS = re.compile(r"""\b[A-Za-z][A-Za-z0-9+.-]{0,20}://[^\s:/@"']*:([^\s@/"']+)@""")
_KEY_FILE = re.compile(r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(?:[^-]++|-(?!----))++-----END \1-----")
# A text without any of these assigns nothing.
_SIGNS = ("=", ":", "</", "(\"", "('", "-----BEGIN")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

# How much a part of a name suggests that its value is a secret.
SENSITIVE_PARTS = {"password": 1.0, "passwd": 1.0, "passphrase": 1.0, "pwd": 1.0, "secret": 1.0, "apikey": 1.0,
                   "credential": 0.9, "credentials": 0.9, "token": 0.9, "auth": 0.7, "private": 0.7, "key": 0.7}
# With one of these at its end, a name tells something about a secret, not the secret itself.
ABOUT_SECRETS = {"type", "field", "header", "endpoint", "title", "label", "name", "url", "uri", "path", "file", "placeholder",
                 "hint", "policy", "length", "prefix"}
CLEAR_NAME = 0.9
LEAST_LENGTH = 6
LEAST_SCORE = 0.6
RANDOM_BITS = 40.0


class Span(NamedTuple):
    """Code points start to end (exclusive) of a secret; score from 0 to 1."""
    kind: str
    start: int
    end: int
    score: float


def name_score(name: str) -> float:
    """How much a name such as ``dbPassword`` or ``API_KEY`` suggests a secret."""
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    if not parts or parts[-1] in ABOUT_SECRETS:
        return 0.0
    return max(SENSITIVE_PARTS.get(part, 0.0) for part in parts)


def literal_score(literal: str) -> float:
    """How random a literal looks: its information in bits, over ``RANDOM_BITS``, at most 1.

    Words count nothing.  In a phrase only words with letters and digits count, and the most random one decides.
    """
    words = literal.split()
    if len(words) > 1:
        return max((literal_score(word) for word in words if re.search(r"\d", word) and re.search(r"[^\W\d_]", word)), default=0.0)
    if len(literal) < 8 or literal.isalpha():
        return 0.0
    return _randomness(literal)


def _randomness(literal: str) -> float:
    counts = Counter(literal).values()
    return min(1.0, -sum(n * log2(n / len(literal)) for n in counts) / RANDOM_BITS)


def secret_score(name: str, literal: str, quoted: bool) -> float:
    """How surely a literal that reaches a name is a secret.

    Under a clearly sensitive name every string of some length is one, however plain.  A bare value
    may also be a type or another name, so it has to look random.
    """
    score = name_score(name)
    if not score or _PLACEHOLDER.fullmatch(literal) or _PLACE.fullmatch(literal) or not quoted and _REFERENCE.match(literal):
        return 0.0
    if score < CLEAR_NAME:
        return score * literal_score(literal)
    if quoted:
        return score if len(literal.strip()) >= LEAST_LENGTH else 0.0
    return score * _randomness(literal)


def _inside(text: str, start: int, end: int) -> tuple[int, int]:
    """A string literal without its quotes, of which there may be three on each side."""
    width = 3 if end - start >= 6 and text[start] * 3 == text[start:start + 3] else 1
    return start + width, end - width


def assigned_literals(text: str) -> list[Span]:
    """Literals that reach a name which suggests a secret, directly or by way of other names."""
    constants: dict[str, list[tuple[int, int]]] = {}
    found: dict[tuple[int, int], float] = {}
    for pair in _PAIR.finditer(text):
        name, strings, bare = pair.groups()
        if strings:
            places = [_inside(text, *m.span()) for m in _LITERAL.finditer(text, *pair.span(2))]
        elif _NAME.fullmatch(bare) and bare in constants:
            places = constants[bare]
        else:
            places = [pair.span(3)]
        constants[name] = places
        score = secret_score(name, "".join(text[a:b] for a, b in places), text[places[0][0] - 1] in "\"'")
        if score >= LEAST_SCORE:
            found |= {place: max(score, found.get(place, 0.0)) for place in places if place[0] < place[1]}
    for pattern in (_ELEMENT, _CALL):
        for match in pattern.finditer(text):
            a, b = _inside(text, *match.span(2)) if pattern is _CALL else match.span(2)
            if secret_score(match[1], text[a:b], True) >= LEAST_SCORE:
                found[a, b] = name_score(match[1])
    found |= {match.span(1): 1.0 for match in _ADDRESS.finditer(text) if not _PLACEHOLDER.fullmatch(match[1])}
    found |= {match.span(): 1.0 for match in _KEY_FILE.finditer(text)}
    return [Span("literal", a, b, score) for (a, b), score in found.items()]


def find_secrets(text: str) -> list[Span]:
    """All secrets of one text, by start and then kind.

    Assigned literals that lie within a known form are not listed again.
    """
    spans = []
    lower = text.lower()
    if any(hint in lower for hint in _ASSIGN_HINTS):
        spans += [Span("assign", *m.span(), 1.0) for m in _ASSIGN.finditer(text) if len(m[1]) >= 6]
    if "AKIA" in text:
        spans += [Span("access", *m.span(), 1.0) for m in _ACCESS.finditer(text) if len(m[0]) >= 20]
    spans += [Span("hex", *m.span(), 1.0) for m in _HEX.finditer(text)]
    if any(sign in text for sign in _SIGNS):
        known = sorted((span.start, span.end) for span in spans)
        at = reach = 0
        for span in sorted(assigned_literals(text), key=lambda span: span.start):
            while at < len(known) and known[at][0] <= span.start:
                reach = max(reach, known[at][1])
                at += 1
            if span.end > reach:
                spans.append(span)
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind), span.end))


SPANS_TYPE = "array<struct<kind: string, start: bigint, end: bigint, score: double>>"
_ARROW_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]))


def scan_secrets(df: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``spans`` of every whole text; a null or empty text has none."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        spans = [[span._asdict() for span in find_secrets(text)] for text in batch.column(1).to_pylist()]
        return pa.record_batch({"id": batch.column(0), "spans": pa.array(spans, _ARROW_SPANS)})

    rows = id_and_text(df, id_col, text_col)
    return rows.mapInArrow(per_batch(work), f"id {rows.schema['id'].dataType.simpleString()}, spans {SPANS_TYPE}")


def mask(text: str, sign: str = "[secret]") -> str:
    """The text with each secret, or run of overlapping ones, replaced by ``sign``."""
    parts, done = [], 0
    for span in find_secrets(text):
        if span.start >= done:
            parts += [text[done:span.start], sign]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])


def mask_secrets(df: DataFrame, text_col: str = "text") -> DataFrame:
    """``df`` with the secrets in its texts masked; a null text stays null."""
    def work(batch: pa.RecordBatch) -> pa.RecordBatch:
        masked = [None if text is None else mask(text) for text in batch.column(text_col).to_pylist()]
        return batch.set_column(batch.schema.get_field_index(text_col), text_col, pa.array(masked, pa.string()))

    return df.mapInArrow(per_batch(work), df.schema)
