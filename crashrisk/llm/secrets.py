"""Finds credentials in texts.

One pass of an Aho-Corasick automaton finds the words that credentials start
with or stand beside, and expressions are tried at those places only. Runs of
hexadecimal digits have no such word and are looked for directly. Access tokens
whose last six characters are a checksum of the rest count only if it holds.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "checked")
_ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([A-Za-z0-9]{30})([A-Za-z0-9]{6})(?![A-Za-z0-9])")
_WORDS = {
    "assign": ("password", "passwd", "secret", "token", "apikey", "api_key"),
    "access": ("akia",),
    "checked": ("ghp_", "gho_", "ghu_", "ghs_", "ghr_", "npm_"),
}
#: Digits of the checksum, in order of value.
_BASE62 = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
MARK = "[secret]"


class Secret(NamedTuple):
    """Characters ``start`` to ``end`` (exclusive) of a text; the credential itself begins at ``value``."""

    start: int
    kind: str
    end: int
    value: int


@cache
def _automaton() -> ahocorasick.Automaton:
    words = ahocorasick.Automaton()
    for kind, own in _WORDS.items():
        for word in own:
            words.add_word(word, (kind, len(word)))
    words.make_automaton()
    return words


def checksum(body: str) -> str:
    """CRC-32 of a token's body, as six digits to base 62."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _BASE62[digit] + digits
    return digits


def find_secrets(text: str) -> list[Secret]:
    """All credentials of a text by start, then kind; those of one kind don't overlap."""
    found = [Secret(m.start(), "hex", m.end(), m.start()) for m in _HEX.finditer(text)]
    free = dict.fromkeys(KINDS, 0)
    small = text.encode().lower().decode()  # ASCII letters only, so places stay the same
    for last, (kind, length) in _automaton().iter(small):
        at = last - length + 1
        if at < free[kind]:
            continue
        if kind == "assign":
            if m := _ASSIGN.match(text, at):
                free[kind] = m.end()
                if len(m[2]) >= 6:
                    found.append(Secret(at, kind, m.end(), m.start(2)))
        elif kind == "access":
            if m := _ACCESS.match(text, at):
                free[kind] = m.end()
                if len(m[0]) >= 20:
                    found.append(Secret(at, kind, m.end(), at))
        elif (m := _CHECKED.match(text, at)) and checksum(m[1]) == m[2]:
            free[kind] = m.end()
            found.append(Secret(at, kind, m.end(), at))
    return sorted(found, key=lambda s: (s.start, KINDS.index(s.kind)))


def masked(text: str, secrets: list[Secret]) -> str:
    """The text with every credential replaced by ``MARK``."""
    parts, done = [], 0
    for start, end in sorted((s.value, s.end) for s in secrets):
        if start >= done:
            parts += [text[done:start], MARK]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``secrets``, an array of (kind, start, end) in code points, for every row; null texts count as empty."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [[{"kind": s.kind, "start": s.start, "end": s.end} for s in find_secrets(text or "")] for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, kind)], ["id", "secrets"])

    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(rows, "id long, secrets array<struct<kind:string,start:long,end:long>>").withColumnRenamed("id", id_col)


def mask_secrets(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every credential in ``text_col`` replaced by ``MARK``; other columns, null texts and row count stay."""
    schema, place = docs.schema, docs.columns.index(text_col)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text and masked(text, find_secrets(text)) for text in batch.column(place).to_pylist()]
            yield batch.set_column(place, text_col, pa.array(texts, pa.string()))

    return docs.mapInArrow(rows, schema)
