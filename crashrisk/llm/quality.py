"""Quality rules for documents: word and repetition counts, then n-gram perplexity.

The language model is a modified Kneser-Ney model of four-character sequences
for each declared language. It has an entry for every sequence of the corpus, so it
grows with the corpus and never lies in one place: Spark counts the sequences and works
out their probabilities as tables. Documents are scored in blocks, each grouped
with the probabilities of its own sequences. A document is
rejected if its perplexity lies outside its language's band: above it lies
text unlike the language, below it lies text that says the same over and over.
Of near-duplicates only one counts for the model and the band, however many there are.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, LongType, StructField, StructType

from crashrisk.llm.near_duplicates import near_duplicate_groups, simhash
from crashrisk.llm.words import WHITE_SPACE, window_hashes, word_bounds, word_hashes
from crashrisk.workspace import materialize

ORDER = 4
CHAR_BITS = 16
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
REPEAT_WINDOW = 8
SHINGLE_WORDS = 3
MAX_DISTANCE = 3
_PIECE = 1 << 21


def _characters() -> np.ndarray:
    """What each 16-bit character counts as: digits as 0, white space and control characters as a space."""
    table = np.arange(1 << CHAR_BITS, dtype=np.uint64)
    table[:33] = ord(" ")
    table[ord("0") : ord("9") + 1] = ord("0")
    return table


CHARACTERS = _characters()


def sequence_keys(text: str) -> Iterator[np.ndarray]:
    """Keys of the four characters that end at each character, in pieces; three spaces stand before the text.

    Characters beyond 16 bits share the keys of others.
    """
    before = np.full(ORDER - 1, ord(" "), np.uint64)
    for at in range(0, len(text), _PIECE):
        codes = np.frombuffer(text[at : at + _PIECE].encode("utf-32-le"), "<u4") & np.uint32((1 << CHAR_BITS) - 1)
        codes = np.concatenate([before, CHARACTERS[codes]])
        keys = np.zeros(len(codes) - ORDER + 1, np.uint64)
        for i in range(ORDER):
            keys = (keys << np.uint64(CHAR_BITS)) | codes[i : i + len(keys)]
        before = codes[-ORDER + 1 :]
        yield keys


def sequence_counts(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Sorted sequence keys of some texts, and how often each occurs."""
    keys, counts = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    waiting: list[np.ndarray] = []
    size = 0
    for piece in chain(*map(sequence_keys, texts), [None]):
        if piece is not None:
            waiting.append(piece)
            size += len(piece)
        if waiting and (piece is None or size >= _PIECE):
            new, times = np.unique(np.concatenate(waiting), return_counts=True)
            keys, at = np.unique(np.concatenate([keys, new]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([counts, times])).astype(np.int64)
            waiting, size = [], 0
    return keys, counts


def _discount(level: DataFrame) -> Column:
    """What Kneser-Ney smoothing takes off a count ``n``, from how many sequences occur once to four times.

    A sequence met once loses all: that one time lies in the text to be judged.
    """
    met = [max(m, 1) for m in level.agg(*(F.count_if(F.col("n") == i) for i in range(1, 5))).first()]
    share = met[0] / (met[0] + 2 * met[1])
    two, more = (min(max(i - (i + 1) * share * met[i] / met[i - 1], 0.0), 0.95 * i) for i in (2, 3))
    return F.when(F.col("n") == 0, 0.0).when(F.col("n") == 1, 1.0).when(F.col("n") == 2, two).otherwise(more)


def sequence_bits(counts: DataFrame) -> DataFrame:
    """``lang``, ``key`` and ``bits``, minus log2 of the last character's probability after the others.

    ``counts`` has one row of ``lang``, ``key`` and ``n`` for each sequence; ``n`` is 0
    for one that only further copies have. The probabilities of shorter sequences,
    which fill in for rare ones, rest on the number of different characters met before them.
    """
    levels = [materialize(counts)]
    for size in range(ORDER - 1, 0, -1):
        shorter = F.col("key").bitwiseAND(F.lit((1 << CHAR_BITS * size) - 1))
        levels.append(materialize(levels[-1].groupBy("lang", shorter.alias("key")).agg(F.count_if(F.col("n") > 0).alias("n"))))
    lower = None
    for size, level in enumerate(reversed(levels), 1):
        context = Window.partitionBy("lang", F.shiftrightunsigned("key", CHAR_BITS) if size > 1 else F.lit(0))
        taken = _discount(level)
        total = F.sum("n").over(context)
        left = F.sum(taken).over(context) / F.greatest(total, F.lit(1))
        left = F.when(F.col("n") == 0, F.greatest(left, 1 / (total + 1))).otherwise(left)  # a sequence never met is possible all the same
        level = level.select("lang", "key", ((F.col("n") - taken) / F.greatest(total, F.lit(1))).alias("own"), left.alias("left"))
        if lower is None:
            level = level.withColumn("below", F.lit(2.0**-CHAR_BITS))
        else:
            level = level.withColumn("rest", F.col("key").bitwiseAND(F.lit((1 << CHAR_BITS * (size - 1)) - 1))).join(lower, ["lang", "rest"])
        lower = level.select("lang", F.col("key").alias("rest"), (F.col("own") + F.col("left") * F.col("below")).alias("below"))
    return lower.select("lang", F.col("rest").alias("key"), (-F.log2("below")).cast("float").alias("bits"))


def text_counts(text: str) -> tuple[int, int, int, int, int]:
    """The ``COUNTS`` of a text.

    Words, characters in words, symbol characters, lines with a word that equal
    an earlier line, and words inside eight-word runs that occur more than once.
    """
    data = text.encode()
    starts, ends = word_bounds(data)
    if not len(starts):
        return 0, 0, sum(map(text.count, SYMBOLS)), 0, 0
    lines = [line for line in data.split(b"\n") if line.strip(WHITE_SPACE)]
    repeated = 0
    if len(starts) > REPEAT_WINDOW:
        windows = window_hashes(word_hashes(data, starts, ends), REPEAT_WINDOW)
        _, of, times = np.unique(windows, return_inverse=True, return_counts=True)
        if len(times) < len(windows):
            edges = np.zeros(len(starts) + 1, np.int64)
            first = np.flatnonzero(times[of] > 1)
            edges[first] += 1
            np.subtract.at(edges, first + REPEAT_WINDOW, 1)
            repeated = int((np.cumsum(edges) > 0).sum())
    word_chars = len(text) - sum(text.count(chr(c)) for c in WHITE_SPACE)
    return len(starts), word_chars, sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)), repeated


def fails_base_rules(n_words, n_repeat_words):
    """Under 20 words, or over 30 % of the words in repeated runs; takes columns or arrays."""
    return (n_words < 20) | (100 * n_repeat_words > 30 * n_words)


def _packed(rows: pa.RecordBatch) -> bytes:
    """Rows as one compressed value."""
    out = pa.BufferOutputStream()
    with pa.ipc.new_stream(out, rows.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=6))) as stream:
        stream.write_batch(rows)
    return out.getvalue().to_pybytes()


def _unpacked(value: pa.BinaryScalar) -> pa.RecordBatch:
    return pa.ipc.open_stream(value.as_buffer()).read_next_batch()


def document_blocks(docs: DataFrame, text_col: str, lang_col: str) -> DataFrame:
    """Documents of one language that lie together, as one row: ``block``, ``lang``, ``content``, their ``prints`` and the counts of their ``sequences``.

    ``block`` is the number of the row's first document; ``prints`` has each document's SimHash and
    whether it fails the base rules. Tasks number their documents, so the result must be written before it is used twice.
    """
    place = docs.columns.index(text_col)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            rows, langs = batch.column(0), np.array(batch.column(1).to_pylist(), object)
            for lang in sorted(set(langs)):
                own = rows.take(pa.array(np.flatnonzero(langs == lang)))
                texts = [text or "" for text in own.field(place).to_pylist()]
                found = np.array([text_counts(text) for text in texts], np.int64)
                keys, counts = sequence_counts(texts)
                content = _packed(pa.RecordBatch.from_arrays([own, *map(pa.array, found.T)], ["row", *COUNTS]))
                sequences = pa.ListArray.from_arrays([0, len(keys)], pa.StructArray.from_arrays([keys.view(np.int64), counts], ["key", "n"]))
                bits = np.array([simhash(text, SHINGLE_WORDS) for text in texts], np.uint64).view(np.int64)
                failed = fails_base_rules(found[:, COUNTS.index("n_words")], found[:, COUNTS.index("n_repeat_words")])
                prints = pa.ListArray.from_arrays([0, len(texts)], pa.StructArray.from_arrays([bits, failed], ["bits", "failed"]))
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([lang]), pa.array([content], pa.binary()), prints, sequences], ["block", "lang", "content", "prints", "sequences"])
                block += len(texts)

    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), F.coalesce(F.col(f"`{lang_col}`").cast("string"), F.lit("")).alias("lang"))
    return rows.mapInArrow(blocks, "block long, lang string, content binary, prints array<struct<bits: long, failed: boolean>>, sequences array<struct<key: long, n: long>>")


def further_copies(blocks: DataFrame) -> DataFrame:
    """``block`` and ``copies``: places of its documents that have a near-duplicate which counts for them.

    One document of each group and language counts, if possible one that passes the base rules.
    """
    docs = blocks.select("block", "lang", F.posexplode("prints").alias("place", "print"))
    docs = docs.select("block", "lang", "place", (F.col("block") + F.col("place")).alias("doc"), "print.*")
    groups = near_duplicate_groups(docs, MAX_DISTANCE, "doc").select("doc", "component_id")
    first = docs.join(groups, "doc").groupBy("lang", "component_id").agg(F.min(F.struct("failed", "doc")).alias("first"))
    return docs.join(first.select("first.doc"), "doc", "left_anti").groupBy("block").agg(F.collect_list("place").alias("copies"))


def copied_sequences(blocks: DataFrame, copies: DataFrame, place: int) -> DataFrame:
    """``lang``, ``key`` and ``n`` of the sequences in each block's further ``copies``, whose text is field ``place`` of a row."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang, content, places in zip(*batch.columns):
                texts = _unpacked(content).column(0).field(place).take(places.values)
                keys, counts = sequence_counts([text or "" for text in texts.to_pylist()])
                yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()] * len(keys), pa.string()), pa.array(keys.view(np.int64)), pa.array(counts)], ["lang", "key", "n"])

    return blocks.join(copies, "block").select("lang", "content", "copies").mapInArrow(rows, "lang string, key long, n long")


def measured(docs: DataFrame, carry: list[str], text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Structs ``row``, the ``carry`` columns, and ``measures``: the ``COUNTS`` and ``bits``, the log2 perplexity of a word; ``lang``; and ``counts``, false for further copies.

    A null text counts as empty; a text without words has 0 bits. Documents
    without a language count as one language.
    """
    docs = docs.select(*(F.col(f"`{c}`") for c in dict.fromkeys([*carry, text_col, lang_col])))
    place, carried = docs.columns.index(text_col), [docs.columns.index(c) for c in carry]
    blocks = materialize(document_blocks(docs, text_col, lang_col))
    copies = materialize(further_copies(blocks))
    found = blocks.select("block", "lang", F.explode("sequences").alias("s"))
    again = copied_sequences(blocks, copies, place).select("lang", "key", -F.col("n"))
    counts = found.select("lang", "s.key", "s.n").union(again).groupBy("lang", "key").agg(F.sum("n").alias("n"))
    known = found.select("block", "lang", F.col("s.key").alias("key")).join(sequence_bits(counts), ["lang", "key"]).select(F.col("block").alias("of_block"), "key", "bits")

    def score(block: pa.Table, known: pa.Table) -> pa.Table:
        keys, bits = known["key"].to_numpy().view(np.uint64), known["bits"].to_numpy()
        order = np.argsort(keys)
        keys, bits = keys[order], bits[order].astype(np.float64)
        rows = _unpacked(block["content"][0])
        row, counts = rows.column(0), rows.columns[1:]
        total = [sum(float(bits[np.searchsorted(keys, k)].sum()) for k in sequence_keys(text.as_py() or "")) for text in row.field(place)]
        words = np.asarray(counts[0])
        of_word = np.where(words > 0, total / np.maximum(words, 1), 0.0)
        kept = pa.StructArray.from_arrays([row.field(c) for c in carried], fields=[row.type.field(c) for c in carried])
        measures = pa.StructArray.from_arrays([*counts, pa.array(of_word)], [*COUNTS, "bits"])
        first = np.ones(len(row), bool)
        first[block["copies"][0].as_py() or []] = False
        return pa.Table.from_arrays([kept, pa.array([block["lang"][0].as_py()] * len(row)), measures, pa.array(first)], ["row", "lang", "measures", "counts"])

    measures = StructType([StructField(c, LongType()) for c in COUNTS] + [StructField("bits", DoubleType())])
    row = StructType([docs.schema[c] for c in carried])
    scored = StructType([StructField("row", row), StructField("lang", blocks.schema["lang"].dataType), StructField("measures", measures), StructField("counts", BooleanType())])
    return blocks.select("block", "lang", "content").join(copies, "block", "left").groupBy("block").cogroup(known.groupBy("of_block")).applyInArrow(score, scored)


def judge_quality(docs: DataFrame, carry: list[str], band_width: float = 8.0, text_col: str = "text", lang_col: str = "lang") -> DataFrame:
    """Structs ``row``, the ``carry`` columns of every document, and ``verdict``: its counts, ``bits``, ``base_failed`` and ``kept``.

    ``base_failed``: under 20 words, or over 30 % of the words in repeated
    eight-word runs. Other documents are kept if their bits a word lie within
    ``band_width`` robust standard deviations (quartile distance / 1.349, 0.2 at least) of their language's median.
    Median and quartiles are taken over one document of each group of near-duplicates. Null and empty texts fail.
    """
    scored = materialize(measured(docs, carry, text_col, lang_col))
    failed = fails_base_rules(F.col("measures.n_words"), F.col("measures.n_repeat_words"))
    quartiles = scored.where(~failed & F.col("counts")).groupBy("lang").agg(F.percentile_approx("measures.bits", [0.25, 0.5, 0.75], 1000).alias("q"))
    reach = F.greatest((F.col("q")[2] - F.col("q")[0]) / 1.349, F.lit(0.2)) * band_width
    bands = quartiles.select(F.col("lang").alias("band_lang"), (F.col("q")[1] - reach).alias("lowest"), (F.col("q")[1] + reach).alias("highest"))
    judged = scored.join(materialize(bands), F.col("lang") == F.col("band_lang"), "left")
    kept = ~failed & F.coalesce(F.col("measures.bits").between(F.col("lowest"), F.col("highest")), F.lit(False))
    return judged.select("row", F.struct("measures.*", failed.alias("base_failed"), kept.alias("kept")).alias("verdict"))
