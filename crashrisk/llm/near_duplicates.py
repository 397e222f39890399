"""SimHash near-duplicates, found through the anchor points of a covering code.

Each text gets a 64-bit SimHash of its word shingles; two texts are linked when
their fingerprints differ in at most a few bits, and linked texts form groups.

To find the links, the 64 bits are cut into parts so short of errors that one
part of any linked pair differs in at most one bit. On each part the words of a
Hamming code serve as anchors: every bit pattern lies within one bit of exactly
one anchor (covering radius 1). A fingerprint is sent to every anchor within
radius + 1 bits, which brings each linked pair together at the anchor nearest
to either of them. Fingerprints at one anchor are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashrisk.llm.components import connected_components
from crashrisk.workspace import materialize

BITS = 64
#: Most fingerprints of an anchor that one comparison takes; larger anchors are compared block by block.
BLOCK = 8192


def simhash(text: str | None, shingle_words: int, seed: int = 42) -> int:
    """64-bit SimHash of a text: a bit is set if over half the shingle hashes set it.

    ASCII capitals count as small letters. A shingle is ``shingle_words``
    consecutive words joined by one space, repeats included; a shorter text is
    one shingle, and a text without words (or null) has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(seed)), "<u8")
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def simhash_fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Columns ``id_col`` and ``bits`` (the SimHash as a signed 64-bit number), one row per row of ``docs``."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = np.fromiter((simhash(t.as_py(), shingle_words) for t in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints.view(np.int64))], [id_col, "bits"])

    picked = docs.select(F.col(id_col).cast("long").alias(id_col), F.col(text_col).alias("text"))
    return picked.mapInArrow(rows, f"`{id_col}` long, bits long")


def _hamming_parts(max_distance: int) -> tuple[int, int]:
    """Number of parts, and bits of each that the code covers: one part of a linked pair differs in at most one bit."""
    parts = max_distance // 2 + 1
    return parts, 2 ** ((BITS // parts + 1).bit_length() - 1) - 1


def nearby_anchors(values: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the value, and anchor, for every anchor within two bits of a ``length``-bit value.

    Anchors are the words of the Hamming code. With bits numbered from 1, the
    exclusive or of the numbers of a value's set bits names the bit in which it
    departs from its nearest anchor (0: it is one, and has no other so near).
    Turning two bits whose numbers' exclusive or is that number, or that bit
    alone, leads to an anchor.
    """
    number = np.arange(length + 1, dtype=np.uint64)
    turn = np.concatenate([[0], np.uint64(1) << number[:-1]]).astype(np.uint64)
    departs = np.bitwise_xor.reduce(np.where(values[:, None] & turn, number, np.uint64(0)), axis=1)
    exact, off = np.flatnonzero(departs == 0), np.flatnonzero(departs)
    other = number ^ departs[off, None]
    near = (values[off, None] ^ turn[number.astype(int)] ^ turn[other.astype(int)])[number < other]
    return np.concatenate([exact, np.repeat(off, (length + 1) // 2)]), np.concatenate([values[exact], near])


def _anchored(prints: DataFrame, max_distance: int) -> DataFrame:
    """One row per fingerprint and anchor near one of its parts."""
    parts, length = _hamming_parts(max_distance)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1 << 13):
                ids, bits = (np.asarray(batch.slice(at, 1 << 13).column(i)) for i in (0, 1))
                for part in range(parts):
                    cut = (bits.view(np.uint64) >> np.uint64(part * (BITS // parts))) & np.uint64(2**length - 1)
                    row, anchor = nearby_anchors(cut, length)
                    key = anchor * np.uint64(parts) + np.uint64(part)
                    yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), pa.array(ids[row]), pa.array(bits[row])], ["anchor", "id", "bits"])

    return prints.select("id", "bits").mapInArrow(rows, "anchor long, id long, bits long")


def linked_within(ids: np.ndarray, bits: np.ndarray, max_distance: int) -> list[tuple[int, int]]:
    """Links that join the same fingerprints as all close pairs would, at most one per fingerprint."""
    order = np.argsort(ids)
    ids, bits = ids[order], bits[order]
    left, links = np.arange(len(ids)), []
    while len(left):
        root, left, found = left[0], left[1:], [left[0]]
        while found and len(left):
            near = np.bitwise_count(bits[left] ^ bits[found.pop()]) <= max_distance
            if near.any():
                found += (new := left[near]).tolist()
                links += [(int(ids[i]), int(ids[root])) for i in new]
                left = left[~near]
    return links


def _links_at_anchors(max_distance: int):
    """Links among the fingerprints of each anchor; rows arrive sorted by anchor."""

    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = [np.zeros(0, np.int64)] * 4
        for batch in _with_end(batches):
            new = [np.asarray(c) for c in batch.columns] if batch is not None else [k[:0] for k in kept]
            anchor, pair, ids, bits = (np.concatenate(x) for x in zip(kept, new))
            change = np.flatnonzero((anchor[1:] != anchor[:-1]) | (pair[1:] != pair[:-1])) + 1
            bits = bits.view(np.uint64)
            starts = np.concatenate([[0], change, [len(anchor)]]) if batch is None else np.concatenate([[0], change])
            kept = [x[starts[-1] :] for x in (anchor, pair, ids, bits.view(np.int64))]
            sizes, found = np.diff(starts), []
            for size in np.unique(sizes[(sizes > 1) & (sizes <= 16)]):
                rows = starts[:-1][sizes == size][:, None] + np.arange(size)
                for i in range(size - 1):
                    near = np.bitwise_count(bits[rows[:, i + 1 :]] ^ bits[rows[:, i : i + 1]]) <= max_distance
                    at, other = np.nonzero(near)
                    found.append(np.stack([ids[rows[at, i]], ids[rows[at, i + 1 + other]]], axis=1))
            for k in np.flatnonzero(sizes > 16):
                one = slice(starts[k], starts[k + 1])
                found.append(np.array(linked_within(ids[one], bits[one], max_distance), np.int64).reshape(-1, 2))
            if found and len(both := np.unique(np.concatenate(found), axis=0)):
                yield pa.RecordBatch.from_arrays([pa.array(both[:, 0]), pa.array(both[:, 1])], ["a", "b"])

    return links


def _with_end(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    yield from batches
    yield None


def near_duplicate_groups(prints: DataFrame, max_distance: int, id_col: str = "doc_id") -> DataFrame:
    """``prints`` (``id_col``, ``bits``) with ``component_id``, the smallest id linked to a row directly or through others.

    Rows are linked when their 64-bit fingerprints differ in at most
    ``max_distance`` bits. Equal fingerprints are compared once, whatever their
    number, so copies cost nothing. An anchor with more than ``BLOCK`` different
    fingerprints is compared in pairs of blocks by separate tasks. Repeated ids
    keep their rows; a null id gets the smallest other id of its group, or null.
    """
    prints = materialize(prints.select(id_col, "bits"))
    distinct = materialize(prints.groupBy("bits").agg(F.min(id_col).alias("id")))
    anchored = _anchored(distinct.where("id is not null"), max_distance)
    crowded = materialize(anchored.groupBy("anchor").count().where(F.col("count") > BLOCK).select("anchor", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")))
    block, other = F.pmod(F.xxhash64("bits"), F.col("blocks")).cast("int"), F.col("other")
    placed = anchored.join(crowded, "anchor", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    placed = placed.select("anchor", (F.least(block, other) * F.col("blocks") + F.greatest(block, other)).cast("long").alias("pair"), "id", "bits")
    links = placed.repartition("anchor", "pair").sortWithinPartitions("anchor", "pair").mapInArrow(_links_at_anchors(max_distance), "a long, b long")
    groups = connected_components(links)
    of_bits = distinct.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return prints.join(of_bits, "bits").select(id_col, "bits", "component_id")
