"""Web archives (WARC): writing and reading records, and putting captures together.

A record ends with two line ends, so Spark's text files with that separator are
archives, written and read through its own file systems and codecs. A capture is
scattered over records: what was asked, what came back, and remarks about it.
They name each other as concurrent, by which the parts are joined.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_END = "\r\n\r\n"
#: Start of the next record. It holds no start of itself, else Spark could miss it where its read buffer ends.
_NEXT = "\nWARC/1."
_KEPT = "__kept_payload"
_LENGTH = re.compile(r"\s*(\d+)")
RECORD_SCHEMA = "type string, record_id string, uri string, concurrent_to string, refers_to string, payload_bytes long, payload_sha1 string, payload binary, complete boolean"


def mark_revisits(pages: DataFrame, id_col: str, payload_col: str, least_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``payload_sha1`` and ``same_as``: the largest id with an equal payload, if that is another row's.

    Payloads under ``least_bytes`` are never compared. A null payload is empty.
    """
    payload = F.coalesce(F.col(payload_col).cast("binary"), F.lit(b""))
    long = F.octet_length(payload) >= least_bytes
    kept = pages.where(long).groupBy(F.sha1(payload).alias("sha1")).agg(F.max(id_col).alias("id"), F.count("*").alias("n")).where("n > 1")
    kept = kept.select(F.struct("sha1", "id").alias(_KEPT))
    joined = pages.withColumn("payload_sha1", F.sha1(payload)).join(kept, long & (F.col("payload_sha1") == F.col(_KEPT)["sha1"]), "left")
    return joined.withColumn("same_as", F.when(F.col(_KEPT)["id"] != F.col(id_col), F.col(_KEPT)["id"])).drop(_KEPT)


def write_records(records: DataFrame, path: str, compression: str = "gzip") -> None:
    """Writes one archive per partition.

    ``records``: strings ``type``, ``record_id``, ``date``, ``uri``, ``content_type``,
    and possibly null ``concurrent_to``, ``refers_to``, ``payload_sha1``,
    ``http_head`` (an HTTP message's start, without its empty line) and
    ``payload`` (string or binary). Control characters in a ``uri``, which would
    end its line, are written as %0A and the like.
    """

    def line(name: str, value: Column) -> Column:
        return F.concat(F.lit(f"{name}: "), value)

    encoded = reduce(lambda text, i: F.replace(text, F.lit(chr(i)), F.lit(f"%{i:02X}")), [*range(32), 127], F.col("uri"))
    payload = F.coalesce(F.col("payload").cast("string"), F.lit(""))
    block = F.concat(F.coalesce(F.concat("http_head", F.lit(_END)), F.lit("")), payload)
    head = F.concat_ws(
        "\r\n",
        F.lit("WARC/1.1"),
        line("WARC-Type", F.col("type")),
        line("WARC-Record-ID", F.concat(F.lit("<"), "record_id", F.lit(">"))),
        line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.when(F.col("uri").rlike(r"\p{Cntrl}"), encoded).otherwise(F.col("uri"))),
        line("WARC-Concurrent-To", F.concat(F.lit("<"), "concurrent_to", F.lit(">"))),
        line("WARC-Refers-To", F.concat(F.lit("<"), "refers_to", F.lit(">"))),
        F.when(F.col("type") == "revisit", line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "payload_sha1")),
        line("Content-Type", F.col("content_type")),
        line("Content-Length", F.octet_length(block).cast("string")),
    )
    records.select(F.concat(head, F.lit(_END), block).alias("value")).write.text(path, compression=compression, lineSep=_END)


def _head(data: bytes) -> tuple[dict[str, str], bytes]:
    """Named lines of a head (names in small letters), and what follows its empty line."""
    head, _, rest = data.partition(_END.encode())
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}, rest


def _length(fields: dict[str, str]) -> int:
    """The stated length; lengths given twice or with a unit count by their first number, others as 0."""
    found = _LENGTH.match(fields.get("content-length", ""))
    return int(found[1]) if found else 0


def parse_record(data: bytes) -> dict | None:
    """Fields of ``RECORD_SCHEMA`` from a record without its version line's start; None while content is missing."""
    fields, content = _head(data)
    length = _length(fields)
    if len(content) < length:
        return None
    payload = content[:length]
    size, digest = length, None
    if fields.get("content-type", "").startswith("application/http"):
        http, payload = _head(payload)
        size = len(payload)
        if fields.get("warc-type") == "revisit":
            size, digest = _length(http), fields.get("warc-payload-digest", "").removeprefix("sha1:")
    bare = {k: fields[k].strip("<>") for k in ("warc-record-id", "warc-concurrent-to", "warc-refers-to") if k in fields}
    return {
        "type": fields.get("warc-type"),
        "record_id": bare.get("warc-record-id"),
        "uri": fields.get("warc-target-uri"),
        "concurrent_to": bare.get("warc-concurrent-to"),
        "refers_to": bare.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_sha1": digest or hashlib.sha1(payload).hexdigest(),
        "payload": payload,
        "complete": True,
    }


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Records (``RECORD_SCHEMA``) of the archives in a folder, compressed or not.

    ``payload_bytes`` and ``payload_sha1`` are those of the whole payload, for a
    revisit as its record states them. A payload may hold text that looks like the
    start of a record: lengths decide where records end. A record that breaks off
    with its archive is returned with ``complete`` false and without a payload.
    """
    names = [field.split()[0] for field in RECORD_SCHEMA.split(", ")]

    def broken_off(data: bytes) -> dict:
        fields, _ = _head(data)
        return {"type": fields.get("warc-type"), "record_id": fields.get("warc-record-id", "").strip("<>"), "complete": False}

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(n, pa.int64() if n == "payload_bytes" else pa.binary() if n == "payload" else pa.bool_() if n == "complete" else pa.string()) for n in names])
        begun, archive = b"", None
        for batch in batches:
            found = []
            for data, path in zip(*(column.to_pylist() for column in batch.columns)):
                if path != archive:
                    if begun:
                        found.append(broken_off(begun))
                    begun, archive = b"", path
                begun = begun + _NEXT.encode() + data if begun else data
                if not begun.strip():
                    begun = b""
                elif record := parse_record(begun):
                    found.append(record)
                    begun = b""
            yield pa.RecordBatch.from_pylist(found, schema)
        if begun:
            yield pa.RecordBatch.from_pylist([broken_off(begun)], schema)

    return spark.read.text(path, lineSep=_NEXT).select(F.col("value").cast("binary"), F.input_file_name().alias("path")).mapInArrow(rows, RECORD_SCHEMA)


def assemble_captures(records: DataFrame) -> DataFrame:
    """One row per capture: ``capture_id``, ``response`` (a response or revisit record), ``requests`` and ``metadata``.

    Either side may name the other as concurrent, and a remark may name the
    request. The lists hold the records that belong to the response so, and are
    null if there are none. Records that no response belongs to make rows
    without one: those that name the same record share a row, others have their
    own. Repeated responses keep a row each. All columns of ``records`` are carried.
    """
    record = F.struct(*(F.col(f"`{c}`") for c in records.columns))
    is_answer = F.col("type").isin("response", "revisit")
    answers = records.where(is_answer).select(F.col("record_id").alias("capture_id"), record.alias("response"))
    parts = records.where(F.col("type").isin("request", "metadata")).select(record.alias("part"))

    ids = records.where(F.col("type").isin("response", "revisit", "request", "metadata") & F.col("concurrent_to").isNotNull() & F.col("record_id").isNotNull())
    ids = ids.select(F.when(is_answer, F.col("concurrent_to")).otherwise(F.col("record_id")).alias("id"), F.struct(~is_answer, F.when(is_answer, F.col("record_id")).otherwise(F.col("concurrent_to")).alias("to")).alias("link"))
    links = ids.groupBy("id").agg(F.min("link")["to"].alias("to"))  # what an answer says of a part goes before what the part says
    further = links.select(F.col("id").alias("to"), F.col("to").alias("next"))
    links = links.join(further, "to", "left").select("id", F.coalesce("next", "to").alias("capture_id"))
    placed = parts.join(links, F.col("part.record_id") == F.col("id"), "left")
    placed = placed.select(F.coalesce("capture_id", "part.concurrent_to", "part.record_id").alias("capture_id"), "part")

    def of_type(name: str) -> Column:
        return F.when(F.col("part.type") == name, F.col("part"))

    named = placed.where("capture_id is not null").groupBy("capture_id").agg(F.collect_list(of_type("request")).alias("requests"), F.collect_list(of_type("metadata")).alias("metadata"))
    nameless = placed.where("capture_id is null").select("capture_id", *(F.array_compact(F.array(of_type(t))).alias(n) for t, n in (("request", "requests"), ("metadata", "metadata"))))
    captures = answers.join(named, "capture_id", "full_outer")
    return captures.unionByName(nameless, allowMissingColumns=True)
