"""Packs tokenized documents into training sequences of one length with little padding.

Documents are cut at the sequence length. How the pieces go together is worked
out on the histogram of their lengths alone: from the longest to the shortest,
pieces join the emptiest kind of sequence that has been begun. The resulting
patterns are joined back to the pieces by their rank among those of their length.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashrisk.llm.tokens import shared_encoder
from crashrisk.workspace import materialize

#: Pieces that one task ranks, about.
RANKED = 20_000

Pattern = tuple[int, list[tuple[int, int]]]


def pack_lengths(counts: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns (sequences, [(length, pieces in each sequence), ...]) that hold ``counts`` pieces of each length.

    Longest first; each length goes to the shortest sequences begun, and opens
    new ones only if those are too full. The work depends on the number of
    different lengths, not on the number of pieces.
    """
    begun: list[tuple[int, int, int, list[tuple[int, int]]]] = []
    made = 0
    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left:
            if not begun or begun[0][0] + length > capacity:
                heapq.heappush(begun, (length, made := made + 1, left, [(length, 1)]))
                break
            used, _, sequences, runs = heapq.heappop(begun)
            taken = min(sequences, left)
            if taken < sequences:
                heapq.heappush(begun, (used, made := made + 1, sequences - taken, runs))
            upto = min(begun[0][0], capacity - length) if begun else capacity - length
            pieces = max(1, min((upto - used) // length + 1, left // taken))
            heapq.heappush(begun, (used + pieces * length, made := made + 1, taken, [*runs, (length, pieces)]))
            left -= taken * pieces
    return [(sequences, runs) for _, _, sequences, runs in sorted(begun)]


def token_pieces(docs: DataFrame, vocabulary: str, end_id: int, capacity: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece of at most ``capacity`` ids: ``id_col``, ``start``, ``length``, ``ids_crc32``, ``doc_tokens``.

    Every document ends with ``end_id``, so a null or empty text is one piece of length 1.
    """
    encode = shared_encoder(docs.sparkSession, vocabulary)
    end, names = end_id.to_bytes(4, "little"), ["id", "start", "length", "ids_crc32", "doc_tokens"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = encode()
        for batch in batches:
            out: list[tuple] = []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                data = memoryview((ids(text) if text else b"") + end)
                for at in range(0, len(data), 4 * capacity):
                    piece = data[at : at + 4 * capacity]
                    out.append((doc, at // 4, len(piece) // 4, zlib.crc32(piece), len(data) // 4))
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in out], pa.int64()) for i in range(5)], names)

    picked = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return picked.mapInArrow(rows, ", ".join(f"{n} long" for n in names)).withColumnRenamed("id", id_col)


def pack_pieces(pieces: DataFrame, capacity: int, id_col: str = "doc_id") -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, the place of each in its sequence.

    A length may hold any share of all pieces: its pieces are ranked in hashed
    blocks, each starting after the ones before it. Repeated rows are packed one by one.
    """
    spark = pieces.sparkSession
    pieces = materialize(pieces)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().toLocalIterator()}
    slots, first = [], 0
    filled = dict.fromkeys(counts, 0)
    for sequences, runs in pack_lengths(counts, capacity):
        offset = 0
        for length, each in runs:
            slots.append((length, filled[length], filled[length] + sequences * each, sequences, first, offset))
            filled[length] += sequences * each
            offset += length * each
        first += sequences
    slots_schema = "slot_length long, low long, high long, sequences long, first_sequence long, first_offset long"
    blocks = sum(counts.values()) // RANKED + 1
    placed = pieces.withColumn("block", F.pmod(F.xxhash64(id_col, "start"), F.lit(blocks)))
    sizes = placed.groupBy("length", "block").agg(F.count("*").alias("size"))
    before = Window.partitionBy("length").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "block", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("begin"))
    rank = F.row_number().over(Window.partitionBy("length", "block").orderBy(id_col, "start", "ids_crc32")) - 1
    ranked = placed.join(begins, ["length", "block"]).withColumn("rank", F.col("begin") + rank)
    here = (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("low")) & (F.col("rank") < F.col("high"))
    at = F.col("rank") - F.col("low")
    sequence = F.col("first_sequence") + at % F.col("sequences")
    offset = F.col("first_offset") + F.floor(at / F.col("sequences")) * F.col("length")
    # Patterns are made of at most ``capacity`` lengths, whatever the number of pieces; so their table is small.
    joined = ranked.join(F.broadcast(spark.createDataFrame(slots, slots_schema)), here)
    return joined.select(*pieces.columns, sequence.alias("sequence_id"), offset.alias("offset"))
