"""Removes long passages that repeat across documents, with a compacted graph of their words.

The graph is a de Bruijn graph: every run of ``window`` words is an edge, from its first
words to its last. Edges that follow each other in a text and share their least
eight-word key stay together as a segment, named by a hash. Where every occurrence of
a segment is followed by the same next one, and that never comes without it, the
two join into one path; so a copied document becomes one path, however long it is.

A path only suggests that its occurrences are equal. Their words are read at
their source coordinates, and equal digests decide. Where segments with one key
differ, passages begin or end there, and their edges are compared one by one.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashrisk.llm.words import window_hashes, word_bounds, word_hashes
from crashrisk.workspace import materialize

KEY_WORDS = 8
SEGMENT = ["key", "name", "runs"]
SPANS = "id long, copy long, start int, runs int, path long, a long, b long"
_OTHER = np.uint64(0xA5A5A5A55A5A5A5A)


def least_of_each(values: np.ndarray, size: int) -> np.ndarray:
    """The least of every ``size`` consecutive values."""
    width = 1
    while 2 * width <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    return np.minimum(values[: len(values) - size + width], values[size - width :]) if size > width else values


def segments(data: bytes, window: int, name_bits: int) -> tuple[np.ndarray, ...]:
    """Key, name, first run, number of runs, and a hash of the next segment (0 at the end), of each segment of a text."""
    words = word_hashes(data, *word_bounds(data))
    runs = window_hashes(words, window)
    if not len(runs):
        return runs, runs, np.zeros(0, np.int32), np.zeros(0, np.int32), runs
    keys = least_of_each(window_hashes(words, KEY_WORDS), window - KEY_WORDS + 1)
    starts = np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1])
    sizes = np.diff(np.append(starts, len(keys)))
    if sizes.max() >= window:  # a text that repeats one phrase; segments stay so short that first and last run cover them
        parts = -(-sizes // (window - 1))
        place = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
        starts = np.repeat(starts, parts) + place * (window - 1)
        sizes = np.diff(np.append(starts, len(keys)))
    ends = np.stack([runs[starts], runs[starts + sizes - 1]], axis=1).ravel()
    names = window_hashes(ends, 2)[::2] >> np.uint64(64 - name_bits) if name_bits else np.zeros(len(starts), np.uint64)
    whole = np.stack([keys[starts], names, sizes.astype(np.uint64)], axis=1).ravel()
    return keys[starts], names, starts.astype(np.int32), sizes.astype(np.int32), np.append(window_hashes(whole, 3)[::3][1:], np.uint64(0))


def _segments_of(docs: DataFrame, window: int, name_bits: int) -> DataFrame:
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(doc, text.encode()) for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()) if text and doc is not None]
            found = [(doc, zlib.crc32(data), segments(data, window, name_bits)) for doc, data in texts]
            if any(len(s[0]) for _, _, s in found):
                ids, copies = (np.repeat(np.array([f[i] for f in found], np.int64), [len(f[2][0]) for f in found]) for i in range(2))
                key, name, start, runs, following = (np.concatenate([s[i] for _, _, s in found]) for i in range(5))
                columns = [ids, copies, key.view(np.int64), name.view(np.int64), start, runs, following.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["id", "copy", "key", "name", "start", "runs", "following"])

    return docs.mapInArrow(rows, "id long, copy long, key long, name long, start int, runs int, following long")


def _paths(found: DataFrame) -> DataFrame:
    """Paths of segments that repeat or share their key with others: first segment, ``total`` runs, ``owner``, ``repeated`` and ``split``.

    If all occurrences of a segment have the same next one, and both occur equally
    often, they occur only together; then they also meet in the first text that has them.
    """
    first = F.min(F.struct("id", "copy", "start")).alias("first")
    distinct = materialize(found.groupBy(*SEGMENT).agg(first, F.count("*").alias("n"), (F.min("following") == F.max("following")).alias("one_next")))
    split = distinct.groupBy("key").agg(F.min("first.id").alias("a"), F.max("first.id").alias("b")).where("a < b").select("key", F.lit(True).alias("split"))
    nodes = distinct.join(split, "key", "left").where("n > 1 or split").select(*SEGMENT, "first.*", "n", "one_next", F.coalesce("split", F.lit(False)).alias("split"))
    text = Window.partitionBy("id", "copy").orderBy("start")
    before = F.lag(F.struct((F.col("start") + F.col("runs")).alias("end"), "n", "one_next", "split")).over(text)
    goes_on = F.expr("coalesce(before.end = start and before.n = n and before.one_next and not before.split and not split, false)")
    numbered = nodes.withColumn("before", before).withColumn("path", F.sum(F.when(goes_on, 0).otherwise(1)).over(text))
    head = F.min(F.struct("start", *SEGMENT)).alias("head")
    paths = numbered.groupBy("id", "copy", "path").agg(head, F.sum("runs").cast("int").alias("total"), F.max("n").alias("n"), F.max("split").alias("split"))
    return paths.select("head.key", "head.name", "head.runs", "total", F.col("id").alias("owner"), (F.col("n") > 1).alias("repeated"), "split")


def _read_spans(texts: DataFrame, places: DataFrame, window: int) -> DataFrame:
    """Contents (``a``, ``b``) of the spans of runs in ``places``, read from the texts.

    A span that is ``whole`` gives a row with the digest of its words, one that is ``single`` a row with ``runs`` 0 for each run.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[list[np.ndarray]] = []
            for doc, text, at in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = text.encode()
                copy = zlib.crc32(data)
                at = [p for p in at if p["copy"] == copy]
                if whole := [p for p in at if p["whole"]]:
                    words = data.split()
                    digests = b"".join(hashlib.blake2b(b" ".join(words[p["start"] : p["start"] + p["runs"] + window - 1]), digest_size=16).digest() for p in whole)
                    content = np.frombuffer(digests, np.int64).reshape(-1, 2)
                    own = [np.array([p[c] for p in whole], np.int64) for c in ("start", "runs", "path")]
                    out.append([np.full(len(whole), doc), np.full(len(whole), copy), *own, content[:, 0], content[:, 1]])
                if single := [np.arange(p["start"], p["start"] + p["runs"]) for p in at if p["single"]]:
                    hashes, start = word_hashes(data, *word_bounds(data)), np.unique(np.concatenate(single))
                    none = np.zeros(len(start), np.int64)
                    content = [window_hashes(h, window)[start].view(np.int64) for h in (hashes, hashes ^ _OTHER)]
                    out.append([none + doc, none + copy, start, none, none, *content])
            if out:
                columns = [np.concatenate([o[i] for o in out]) for i in range(7)]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int32() if i in (2, 3) else pa.int64()) for i, c in enumerate(columns)], ["id", "copy", "start", "runs", "path", "a", "b"])

    lists = places.groupBy("id").agg(F.collect_list(F.struct("copy", "start", "runs", "path", "whole", "single")).alias("at"))
    return materialize(texts.where("text is not null").join(lists, "id").select("id", "text", "at").mapInArrow(rows, SPANS))


def _without_repeats(docs: DataFrame, window: int) -> DataFrame:
    """Texts without the words of the runs listed in ``repeats`` (copy, start, runs)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out: list[tuple] = []
            for doc, text, repeats in zip(*(batch.column(i).to_pylist() for i in range(3))):
                data = (text or "").encode()
                words = kept = data.split()
                repeats = repeats and [r for r in repeats if r["copy"] == zlib.crc32(data)]
                if repeats:
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, [r["start"] for r in repeats], 1)
                    np.subtract.at(edges, [r["start"] + r["runs"] + window - 1 for r in repeats], 1)
                    kept = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                out.append((doc, len(words), len(words) - len(kept), b" ".join(kept).decode()))
            yield pa.RecordBatch.from_arrays([pa.array([o[i] for o in out], pa.string() if i == 3 else pa.int64()) for i in range(4)], ["id", "n_words", "n_removed", "kept"])

    return docs.mapInArrow(rows, "id long, n_words long, n_removed long, kept string")


def remove_repeated_passages(docs: DataFrame, window: int = 50, id_col: str = "doc_id", text_col: str = "text", name_bits: int = 64) -> DataFrame:
    """``id_col``, ``n_words``, ``n_removed`` and ``kept``: each text without the passages that a smaller id has too.

    A word goes if it lies in ``window`` consecutive words that also occur in a
    document with a smaller id; all are judged on the input. Kept words are
    joined by one space. Null texts have no words; texts shorter than
    ``window`` words and rows with a null id stay whole. Rows that share an id are
    judged each by its own text, and never against each other. An empty table gives an empty result.

    ``name_bits`` is the length of segment names: shorter ones take less room, and more passages are compared run by run.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = materialize(_segments_of(texts, window, name_bits))
    single = (F.col("split") & (F.col("id") == F.col("owner"))).alias("single")
    places = found.join(_paths(found), SEGMENT).select("id", "copy", "start", F.col("total").alias("runs"), F.xxhash64(*SEGMENT).alias("path"), F.col("repeated").alias("whole"), single)
    places = materialize(places.where("whole or single"))
    spans = _read_spans(texts, places, window)
    content = F.struct("a", "b")
    unequal = materialize(spans.where("runs > 0").groupBy("path").agg(F.min(content).alias("low"), F.max(content).alias("high")).where("low != high").select("path"))
    if not unequal.isEmpty():  # different passages under one name
        again = places.join(unequal, "path", "left_semi").withColumn("whole", F.lit(False)).withColumn("single", F.lit(True))
        spans = spans.unionByName(_read_spans(texts, again, window))
    owners = spans.groupBy("runs", "a", "b").agg(F.min("id").alias("owner"), F.max("id").alias("other")).where("owner < other").drop("other")
    repeats = spans.join(owners, ["runs", "a", "b"]).where("id > owner").select("id", F.struct("copy", "start", F.greatest("runs", F.lit(1)).alias("runs")).alias("at"))
    repeats = repeats.groupBy("id").agg(F.collect_list("at").alias("repeats"))
    left = _without_repeats(texts.join(repeats, "id", "left").select("id", "text", "repeats"), window)
    return left.withColumnRenamed("id", id_col)
