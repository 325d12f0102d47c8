"""Licence notices in texts, found with a positional index of their rare words.

The index lists, for the two words of each notice that occur in the fewest notices, where in the
notice they stand.  Each such word in a text gives a place where the notice might begin.  Where
both words point to the same place, the notice's key phrase must stand there in full.  The score
tells how much of the whole notice is there, each word weighted by its inverse notice frequency.

Everything runs as column expressions on the text's own row, without a join or a shuffle.
"""

from __future__ import annotations

from collections import Counter
from math import log
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskframe.llm.frames import id_and_text


class Notice(NamedTuple):
    label: str
    key: str  # must stand in the text
    text: str  # holds the key phrase once


# Short phrases that count wherever they stand.
PHRASES = [
    Notice("cc-by", "cc by", "cc by"),
    Notice("gpl", "general public license", "general public license"),
    Notice("reserved", "all rights reserved", "all rights reserved"),
]

# Sentences by which works name their licence.
NOTICES = [
    Notice("apache-2.0", "apache license version 2 0", "licensed under the apache license version 2 0"),
    Notice("agpl-3.0", "gnu affero general public license", "licensed under the gnu affero general public license version 3"),
    Notice("bsd", "redistribution and use in source and binary forms", "redistribution and use in source and binary forms with or without modification are permitted"),
    Notice("cc-by-nc-4.0", "cc by nc 4 0", "licensed under cc by nc 4 0"),
    Notice("cc-by-sa-4.0", "cc by sa 4 0", "licensed under cc by sa 4 0"),
    Notice("cc0-1.0", "creative commons zero", "dedicated to the public domain under creative commons zero"),
    Notice("epl", "eclipse public license", "made available under the terms of the eclipse public license"),
    Notice("gpl-3.0", "gnu general public license version 3", "this work is licensed under the gnu general public license version 3"),
    Notice("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license"),
    Notice("mit", "mit license", "released under the mit license"),
    Notice("mpl", "mozilla public license", "subject to the terms of the mozilla public license"),
    Notice("proprietary", "no part of this work may be reproduced", "no part of this work may be reproduced by any means without permission"),
]

# Licences with versions: label, full names, short name and versions.
_VERSIONED = [
    ("apache", ["apache license", "apache software license"], "apache", ["1.0", "1.1", "2.0"]),
    ("agpl", ["gnu affero general public license"], "agpl", ["3.0"]),
    ("epl", ["eclipse public license"], "epl", ["1.0", "2.0"]),
    ("gpl", ["gnu general public license"], "gpl", ["1.0", "2.0", "3.0"]),
    ("lgpl", ["gnu lesser general public license"], "lgpl", ["2.1", "3.0"]),
    ("mpl", ["mozilla public license"], "mpl", ["1.0", "1.1", "2.0"]),
]
_CC_TERMS = {"by": "attribution", "by sa": "attribution sharealike", "by nc": "attribution noncommercial", "by nd": "attribution noderivatives",
             "by nc sa": "attribution noncommercial sharealike", "by nc nd": "attribution noncommercial noderivatives"}
_OTHER_WORDINGS = {
    "bsd": ["bsd license", "bsd 2 clause", "bsd 3 clause", "2 clause bsd", "3 clause bsd"],
    "cc0-1.0": ["cc0"],
    "lgpl-2.0": ["gnu library general public license", "lgpl 2 0", "lgplv2 0"],
    "mit": ["permission is hereby granted free of charge to any person obtaining a copy"],
}


def _wordings() -> list[Notice]:
    """The usual ways to name a licence and its version; each is a key phrase of its own."""
    found = [(label, phrase) for label, phrases in _OTHER_WORDINGS.items() for phrase in phrases]
    for label, names, short, versions in _VERSIONED:
        for version in versions:
            number = version.replace(".", " ")
            # GNU licences leave out a zero behind the point, except in short names.
            said = number.removesuffix(" 0") if "gpl" in label else number
            phrases = [f"{short} {number}", f"{short} v{said}", f"{short}v{said}", f"{short} version {said}"]
            for name in names:
                phrases += [f"{name} {said}", f"{name} v{said}", f"{name} v {said}", f"{name} version {said}", f"version {said} of the {name}"]
                if "gpl" in label:
                    published = f"{name} as published by the free software foundation"
                    phrases += [f"{published} version {said} of the license", f"{published} either version {said} of the license"]
            found += [(f"{label}-{version}", phrase) for phrase in phrases]
    for short, name in _CC_TERMS.items():
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            number = version.replace(".", " ")
            found += [(f"cc-{short.replace(' ', '-')}-{version}", phrase) for phrase in (f"cc {short} {number}", f"licenses {short} {number}", f"{name} {number}")]
    known = {notice.key for notice in NOTICES}
    return [Notice(label, phrase, phrase) for label, phrase in found if phrase not in known]


NOTICES += _wordings()

# Signs between words; what is left are letters, digits and everything beyond ASCII.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_SPREAD = 1 << 40  # a candidate is one number: notice * _SPREAD + _MARGIN + first word
_MARGIN = 1 << 10


def _index(notices: list[Notice]) -> tuple[dict[str, float], list[dict[str, list[tuple[int, int]]]]]:
    """Weight of each word, and the postings (notice, position) of the rarest and second rarest words."""
    seen = Counter(word for notice in notices for word in set(notice.text.split()))
    weight = {word: log(1 + len(notices) / n) for word, n in seen.items()}
    postings: list[dict[str, list[tuple[int, int]]]] = [{}, {}]
    for k, notice in enumerate(notices):
        key = notice.key.split()
        begin = _key_start(notice)
        # Numbers and very short words are rare in notices but common in texts.
        rare = sorted(range(len(key)), key=lambda i: (key[i].isdigit(), len(key[i]) < 4, -weight[key[i]], -len(key[i]), i))
        for rank, at in enumerate((rare[0], rare[min(1, len(rare) - 1)])):
            postings[rank].setdefault(key[at], []).append((k, begin + at))
    return weight, postings


def _key_start(notice: Notice) -> int:
    """Position of the key phrase's first word in the notice."""
    return f" {notice.text} ".index(f" {notice.key} ") and len(notice.text[:notice.text.index(notice.key)].split())


def _quoted(text: str) -> str:
    """The text as a SQL string; a large table is built much faster from SQL than from columns."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _notice_table(notices: list[Notice], weight: dict[str, float]) -> Column:
    rows = []
    for notice in notices:
        total = sum(map(weight.get, notice.text.split()))
        words = ", ".join(f"named_struct('word', {_quoted(word)}, 'share', {weight[word] / total!r}D)" for word in notice.text.split())
        rows.append(f"named_struct('label', {_quoted(notice.label)}, 'key_start', {_key_start(notice)}, "
                    f"'key', array({', '.join(map(_quoted, notice.key.split()))}), 'words', array({words}))")
    return F.expr(f"array({', '.join(rows)})")


def _candidates(words: Column, postings: dict[str, list[tuple[int, int]]]) -> Column:
    """Places where notices might begin, by the words of one rank."""
    table = F.expr(f"map({', '.join(f'{_quoted(word)}, array({", ".join(f"{k * _SPREAD + _MARGIN - at}L" for k, at in places)})' for word, places in postings.items())})")
    hits = F.transform(words, lambda word, i: F.transform(table[word], lambda place: place + i))
    return F.flatten(F.filter(hits, lambda places: places.isNotNull()))


def find_notices(df: DataFrame, notices: list[Notice] | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``n_words`` and ``matches`` of every whole text; a null text counts as empty.

    ``matches`` lists label, notice (its number), start (the word where its key phrase begins) and
    score of every place where a notice's key phrase stands, without its other words if need be.
    """
    notices = PHRASES + NOTICES if notices is None else notices
    weight, postings = _index(notices)
    table = _notice_table(notices, weight)
    rows = id_and_text(df, id_col, text_col)
    # Texts without any of the rarest words need no look at their words' positions.
    some = F.col("text").rlike(f"(?i)(?<![0-9a-z])(?:{'|'.join(sorted(postings[0]))})(?![0-9a-z])")
    words = rows.select("id", some.alias("some"), F.regexp_extract_all("text", F.lit(WORD), F.lit(0)).alias("words"))
    lowered = words.select("id", F.size("words").cast("long").alias("n_words"), F.when(
        F.col("some"), F.transform("words", lambda word: F.translate(word, _UPPER, _LOWER))).otherwise(F.array().cast("array<string>")).alias("words"))
    places = lowered.withColumn("places", F.array_intersect(*(_candidates(F.col("words"), ranked) for ranked in postings)))

    def look_up(place: Column) -> Column:
        number = F.floor(place / _SPREAD).cast("int")
        return F.struct(number.alias("number"), (place % _SPREAD - _MARGIN).cast("int").alias("begin"), F.get(table, number).alias("of"))

    def match(candidate: Column) -> Column:
        notice, begin = candidate["of"], candidate["begin"]
        there = F.aggregate(F.transform(notice["words"], lambda word, i: F.when(F.get(F.col("words"), begin + i) == word["word"], word["share"]).otherwise(0.0)),
                            F.lit(0.0), lambda a, b: a + b)
        return F.struct(notice["label"].alias("label"), candidate["number"].alias("notice"),
                        (begin + notice["key_start"]).cast("long").alias("start"), F.least(there, F.lit(1.0)).alias("score"))

    def whole(candidate: Column) -> Column:
        notice, start = candidate["of"], candidate["begin"] + candidate["of"]["key_start"]
        return F.slice(F.col("words"), start + 1, F.size(notice["key"])) == notice["key"]

    # A text may start with the rest of a key phrase, which would then begin before its first word.
    inside = F.filter(F.transform("places", look_up), lambda candidate: candidate["begin"] + candidate["of"]["key_start"] >= 0)
    found = F.transform(F.filter(inside, whole), match)
    return places.select("id", "n_words", found.alias("matches"))
