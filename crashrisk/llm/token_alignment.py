"""Alignment of two tokenizers' tokens over the same texts.

A byte-level BPE vocabulary (A) and a piece vocabulary (B) cut a text at
different places. Where a token of each ends at the same byte, both have read the
same part of the text; these common ends cut the tokens into groups and link the
two tokens that end there. How often two ids are linked in the whole corpus tells
which token of one vocabulary stands for which of the other.

Of two linked tokens one is the end of the other. So there are at most as many
linked id pairs as the vocabularies' tokens have bytes, whatever the corpus.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from crashrisk.workspace import materialize

#: Texts whose tokens are held at once.
TOGETHER = 64
#: How a byte-level vocabulary of this kind cuts texts before it merges bytes.
_PARTS = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def vocabulary_file(name: str, folder: str | None = None) -> bytes:
    """A vocabulary file's content; ``folder`` defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


class Encoder:
    """Tokens of texts with a space in front: ``encode`` gives their ids, ``spelled`` has each id's bytes and ``lengths`` their number."""

    def __init__(self, encode: Callable[[str], list[int]], spelled: list[bytes]) -> None:
        self.encode, self.spelled = encode, spelled
        self.lengths = np.array([len(s) for s in spelled])

    def ids(self, text: str) -> np.ndarray | None:
        """The text's ids, or None if their bytes aren't those of the text."""
        found = self.encode(text)
        return np.array(found, np.int64) if b"".join(map(self.spelled.__getitem__, found)) == b" " + text.encode() else None


def byte_level_encoder(vocabulary: bytes) -> Encoder:
    """For a byte-level BPE vocabulary (JSON) whose ids follow its merges; special tokens' names are plain text."""
    model = json.loads(vocabulary)
    special = {token["content"] for token in model["added_tokens"]}
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]  # bytes written as themselves; the others follow from U+0100
    value = {chr(b): b for b in shown} | {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(value[c] for c in token): i for token, i in model["model"]["vocab"].items() if token not in special}
    merged = [bytes(value[c] for part in (merge.split(" ") if isinstance(merge, str) else merge) for c in part) for merge in model["model"]["merges"]]
    if [ranks[m] for m in merged] != sorted(ranks.values())[256:]:
        raise ValueError("the vocabulary's ids don't follow its merges")
    spelled = [b""] * (max(ranks.values()) + 1)
    for token, i in ranks.items():
        spelled[i] = token
    encoding = tiktoken.Encoding("byte-level", pat_str=_PARTS, mergeable_ranks=ranks, special_tokens={})
    return Encoder(lambda text: encoding.encode_ordinary(" " + text), spelled)


def piece_encoder(model: bytes) -> Encoder:
    """For a piece vocabulary whose model puts a space in front of a text."""
    pieces = SentencePieceProcessor(model_proto=model)
    names = [pieces.id_to_piece(i) for i in range(pieces.get_piece_size())]
    spelled = [bytes([int(n[1:-1], 16)]) if pieces.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return Encoder(pieces.encode, spelled)


def places_in(values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Place in the sorted ``values`` of the first that is not below each of the sorted ``wanted``.

    A galloping search for all at once: from where its rank lets expect it, each
    doubles its steps until the place lies between its bounds, then halves the range.
    """
    fenced = np.concatenate([[np.iinfo(np.int64).min], values, [np.iinfo(np.int64).max]])  # a value's place is one less than here
    low = high = np.arange(len(wanted)) * len(values) // max(len(wanted), 1) + 1
    step = 1
    while (above := fenced[low] >= wanted).any():
        low, step = np.maximum(low - above * step, 0), 2 * step
    step = 1
    while (below := fenced[high] < wanted).any():
        high, step = np.minimum(high + below * step, len(values) + 1), 2 * step
    for _ in range(int((high - low).max(initial=0)).bit_length()):
        middle = (low + high) >> 1
        below = fenced[middle] < wanted
        low, high = np.where(below, middle, low), np.where(below, high, middle)
    return high - 1


def common_ends(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places in two rising lists of the values that both have; the shorter list is looked up in the longer."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    at = places_in(b, a)
    found = np.flatnonzero(np.append(b, -1)[at] == a)
    return found, at[found]


def packed(lists: list[np.ndarray]) -> bytes:
    """Lists of numbers below 2^32 as one compressed value; the numbers' first bytes come first, then their second ones, and so on."""
    flat = np.concatenate([[len(own) for own in lists], *lists]).astype("<u4")
    return pa.compress(flat.view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True) + len(flat).to_bytes(4, "little")


def unpacked(data: bytes, lists: int) -> list[np.ndarray]:
    """The lists that ``packed`` was given."""
    size = int.from_bytes(data[-4:], "little")
    columns = np.frombuffer(pa.decompress(data[:-4], 4 * size, "zstd", asbytes=True), np.uint8).reshape(4, size)
    flat = np.ascontiguousarray(columns.T).view("<u4").ravel().astype(np.int64)
    return np.split(flat[lists:], np.cumsum(flat[:lists])[:-1])


def aligned_tokens(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``tokens`` of each text: its ids by both vocabularies with a space in front, and how many of each are in each group, ``packed``.

    Null and empty texts have no tokens, nor have texts that either vocabulary can't spell.
    """
    sent = docs.sparkSession.sparkContext.broadcast((byte_vocabulary, piece_model))

    def tokens(encoders: tuple[Encoder, Encoder], text: str | None) -> bytes:
        ids = [encoder.ids(text) if text else None for encoder in encoders]
        if ids[0] is None or ids[1] is None:
            return packed([np.zeros(0, np.int64)] * 4)
        places = common_ends(*(np.cumsum(encoder.lengths[own]) for encoder, own in zip(encoders, ids)))
        return packed([*ids, *(np.diff(place, prepend=-1) for place in places)])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = _encoders(sent.value)
        for batch in batches:
            found = [tokens(encoders, text) for text in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found, pa.binary())], ["id", "tokens"])

    picked = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(rows, f"id {picked.schema['id'].dataType.simpleString()}, tokens binary")


_LOADED: dict[tuple[bytes, bytes], tuple[Encoder, Encoder]] = {}


def _encoders(vocabularies: tuple[bytes, bytes]) -> tuple[Encoder, Encoder]:
    if vocabularies not in _LOADED:
        _LOADED[vocabularies] = byte_level_encoder(vocabularies[0]), piece_encoder(vocabularies[1])
    return _LOADED[vocabularies]


_MARKS = ",|;"


@cache
def _written(size: int) -> np.ndarray:
    """The ids below ``size`` as text, with each of the marks behind them."""
    return np.array([[f"{i}{mark}" for i in range(size)] for mark in _MARKS], object)


class Aligned:
    """The tokens and groups of some texts behind each other."""

    def __init__(self, tokens: list[bytes]) -> None:
        lists = [unpacked(data, 4) for data in tokens]
        self.n_a, self.n_b, self.groups, _ = np.array([[len(own) for own in text] for text in lists], np.int64).reshape(-1, 4).T
        self.a, self.b, a_sizes, b_sizes = (np.concatenate(own) for own in zip(*lists))
        self.a_ends, self.b_ends = np.cumsum(a_sizes), np.cumsum(b_sizes)

    def links(self) -> np.ndarray:
        """The two ids at the end of each group as one number, B's in the upper half."""
        return self.b[self.b_ends - 1] << 32 | self.a[self.a_ends - 1]

    def texts(self) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``."""
        ids = np.concatenate([self.a, self.b])
        marks = np.full(len(ids), _MARKS.index(","))
        marks[self.a_ends - 1], marks[len(self.a) + self.b_ends - 1] = map(_MARKS.index, "|;")
        # A token stands behind all tokens of the groups before it, and a B token also behind its own group's A tokens.
        group = [np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0)) for ends in (self.a_ends, self.b_ends)]
        places = np.concatenate([np.arange(len(self.a)) + np.append(0, self.b_ends)[group[0]], np.arange(len(self.b)) + self.a_ends[group[1]]])
        parts = np.empty(len(ids), object)
        parts[places] = _written(1 << int(ids.max(initial=0)).bit_length())[marks, ids]
        ends = np.cumsum(self.n_a + self.n_b)
        return ["".join(parts[i:j])[:-1] for i, j in zip([0, *ends], ends)]


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.Array, Aligned]]:
    for batch in batches:
        for start in range(0, batch.num_rows, TOGETHER):
            part = batch.slice(start, TOGETHER)
            yield part.column(0), Aligned(part.column(1).to_pylist())


def link_counts(aligned: DataFrame) -> DataFrame:
    """``a``, ``b`` and ``n``: how often two ids are linked in all texts."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, texts in _slices(batches):
            pairs, n = np.unique(texts.links(), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(pairs), pa.array(n.astype(np.int64))], ["pair", "n"])

    counted = aligned.mapInArrow(rows, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    return counted.select(F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF)).alias("a"), F.shiftright("pair", 32).alias("b"), "n")


def alignment_report(docs: DataFrame, byte_vocabulary: bytes, piece_model: bytes, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_a``, ``n_b``, ``n_groups``, ``n_links``, ``n_best``, ``count_sum`` and ``groups`` of each text.

    ``count_sum`` adds up how often each of the text's links occurs in the whole
    corpus; ``n_best`` are those whose B token isn't linked more often to another A token.
    ``groups`` lists the ids: ``a1,a2|b1;a3|b2,b3``. Texts without tokens have zeros
    and an empty list. Repeated rows count each time.
    """
    spark: SparkSession = docs.sparkSession
    aligned = materialize(aligned_tokens(docs, byte_vocabulary, piece_model, id_col, text_col))
    counts = materialize(link_counts(aligned))
    best = counts.groupBy("b").agg(F.max("n").alias("most"))
    known = counts.join(best, "b").select((F.shiftleft("b", 32) + F.col("a")).alias("pair"), "n", (F.col("n") == F.col("most")).alias("best")).toArrow()
    known = known.sort_by("pair")  # no larger than the vocabularies allow
    sent = spark.sparkContext.broadcast(tuple(known[c].to_numpy() for c in ("pair", "n", "best")))
    numbers = ["n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, n, best = sent.value
        for ids, texts in _slices(batches):
            at = np.searchsorted(pairs, texts.links())
            ends = np.cumsum(texts.groups)
            sums = (np.append(0, np.cumsum(v[at], dtype=np.int64)) for v in (best, n))
            found = [texts.n_a, texts.n_b, texts.groups, texts.groups, *(s[ends] - s[ends - texts.groups] for s in sums)]
            yield pa.RecordBatch.from_arrays([ids, *map(pa.array, found), pa.array(texts.texts(), pa.string())], ["id", *numbers, "groups"])

    id_type = aligned.schema["id"].dataType.simpleString()
    return aligned.mapInArrow(rows, f"id {id_type}, " + ", ".join(f"{n} long" for n in numbers) + ", groups string").withColumnRenamed("id", id_col)
