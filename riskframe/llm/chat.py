"""Chat turns as training text, with typed content parts and a loss mask.

A message has parts of text, image, audio or document.  Each kind has its own way of being
written: text is escaped, and anything else leaves a placeholder on a line of its own and a record
of what it refers to and how many tokens it will take up.  A turn reads

    <turn assistant>
    text
    </turn>

Inside texts, a control string such as ``</turn`` gets a backslash in front, on top of any it has.
Control strings of the template never follow a backslash, so reading back is exact.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from urllib.parse import unquote_plus

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Tokens that a unit of each kind expands to: an image patch, a second of sound, a page.
TOKENS_PER_UNIT = {"image": 1, "audio": 25, "document": 600}

_CONTROL = f"</?(?:turn|{'|'.join(TOKENS_PER_UNIT)})"
_ESCAPED = re.compile(rf"\\(\\*{_CONTROL})")
_TURN = re.compile(r"<turn ([^>]*)>\n(.*)\n</turn>\n", re.S)


def text_message(text: Column) -> Column:
    """The parts of a message that is one text; null counts as empty."""
    return F.array(F.struct(F.lit("text").alias("kind"), F.coalesce(text, F.lit("")).alias("text"),
                            F.lit(None).cast("string").alias("ref"), F.lit(0).cast("long").alias("units")))


def _written(part: Column, number: Column) -> Column:
    """How a part stands in the turn, by its kind; an unknown kind is written as its text."""
    written = F.regexp_replace(F.coalesce(part["text"], F.lit("")), rf"(\\*{_CONTROL})", r"\\$1")
    for kind in TOKENS_PER_UNIT:
        written = F.when(part["kind"] == kind, F.concat(F.lit(f"<{kind} "), number + 1, F.lit(">"))).otherwise(written)
    return written


def format_turns(df: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role",
                 parts_col: str = "parts", trained_role: str = "assistant") -> DataFrame:
    """One formatted segment per turn; a conversation is its segments in order of ``turn``.

    ``parts_col`` holds an array of structs kind, text, ref and units.  Columns: conv_id, turn,
    segment, loss (code points start to end, exclusive, of each text to be learned, within the
    segment), attachments (kind, ref, part number and tokens, in order) and attachment_tokens.
    A null role is written as an empty one.
    """
    rows = df.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).alias("turn"), F.coalesce(F.col(role_col), F.lit("")).alias("role"),
                     F.coalesce(F.col(parts_col), F.array()).alias("parts"))
    rows = rows.withColumn("written", F.transform("parts", _written)).withColumn(
        "head", F.concat(F.lit("<turn "), F.url_encode("role"), F.lit(">\n")))

    def span(part: Column, number: Column) -> Column:
        before = F.aggregate(F.slice("written", 1, number), F.char_length("head"), lambda at, text: at + F.char_length(text) + 1)
        text = ~F.coalesce(part["kind"], F.lit("")).isin(list(TOKENS_PER_UNIT))
        return F.when(text, F.struct(before.alias("start"), (before + F.char_length(F.get("written", number))).alias("end")))

    units = F.create_map(*(F.lit(x) for pair in TOKENS_PER_UNIT.items() for x in pair))
    attached = F.transform("parts", lambda part, number: F.when(part["kind"].isin(list(TOKENS_PER_UNIT)), F.struct(
        part["kind"].alias("kind"), part["ref"].alias("ref"), (number + 1).alias("number"),
        (F.coalesce(part["units"], F.lit(0)) * units[part["kind"]]).alias("tokens"))))
    return rows.select(
        "conv_id", "turn",
        F.concat("head", F.array_join("written", "\n"), F.lit("\n</turn>\n")).alias("segment"),
        F.when(F.col("role") == trained_role, F.array_compact(F.transform("parts", span))).otherwise(F.array()).alias("loss"),
        F.array_compact(attached).alias("attachments"),
    ).withColumn("attachment_tokens", F.aggregate("attachments", F.lit(0).cast("long"), lambda total, one: total + one["tokens"]))


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1", text)


def read_segment(segment: str) -> tuple[str, str]:
    """Role and text of one formatted turn, as they were before."""
    role, content = _TURN.fullmatch(segment).groups()
    return unquote_plus(role), unescape(content)


class _Reader:
    """What is read back from one conversation, turn by turn, without holding its texts."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.loss_chars, self.chars = conv_id, 0, 0, 0
        self.content, self.learned = hashlib.sha256(), hashlib.sha256()

    def add(self, segment: str, loss: list[dict]) -> None:
        role, text = read_segment(segment)
        self.turns += 1
        self.chars += len(segment)
        self.content.update(f"{role}\n{text}\n".encode())
        for span in loss:
            learned = unescape(segment[span["start"]:span["end"]])
            self.loss_chars += len(learned)
            self.learned.update(learned.encode())

    def row(self) -> tuple:
        return self.conv_id, self.turns, self.content.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.chars


def read_back(formatted: DataFrame) -> DataFrame:
    """Digests per conversation, read back from its formatted turns, to check them by.

    Turns are sorted and streamed, so that a conversation of any length needs no more memory than
    one batch.  Turns with the same number are taken in order of their text.
    """
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [formatted.schema["conv_id"].dataType.simpleString(), "long", "string", "long", "string", "long"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reader = None
        for batch in batches:
            done = []
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                if reader is None or reader.conv_id != row[0]:
                    if reader:
                        done.append(reader.row())
                    reader = _Reader(row[0])
                reader.add(*row[1:])
            if done:
                yield table(done, batch.schema.field(0).type)
            kind = batch.schema.field(0).type
        if reader:
            yield table([reader.row()], kind)

    def table(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
        types = [kind, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        return pa.RecordBatch.from_arrays([pa.array(column, t) for column, t in zip(zip(*rows), types)], names=names)

    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "segment")
    return ordered.select("conv_id", "segment", "loss").mapInArrow(run, ", ".join(map(" ".join, zip(names, kinds))))
