"""Web archives: write WARC files with an index, then read chosen records
back by byte range."""

from __future__ import annotations

import math
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ontime.workspace import new_folder

INDEX = "page_id long, url string, digest string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, digest string, payload binary"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
ARCHIVE_BYTES = 256 << 20
READ_BYTES = 8 << 20
GAP_BYTES = 64 << 10
TASK_BYTES = 4 << 20  # compressed
SALTS = 16


def spread_join(rows: DataFrame, facts: DataFrame, key: str) -> DataFrame:
    """Left join to at most one fact a key, where one key may hold a large
    part of the rows: they are dealt over ``SALTS`` copies of the fact."""
    salted = rows.withColumn("salt_", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)))
    copies = facts.withColumn("salt_", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
    return salted.join(copies, [key, "salt_"], "left").drop("salt_")


def record(page_id: int | None, url: str | None, digest: str, refers_to: int | None, payload: bytes, date: str) -> bytes:
    """One WARC record as a gzip member, so that it can be read by itself."""
    block = HTTP + (b"" if refers_to is not None else payload)
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", f"WARC-Profile: {PROFILE}"]
    pack = zlib.compressobj(1, wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def parse(raw: bytes) -> dict:
    """The columns of ``RECORD`` from one gzip member."""
    head, _, rest = zlib.decompress(raw, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    number = lambda name: int(n) if (n := fields.get(name, "")[len("<urn:page:") : -1]) else None
    block = rest[: int(fields["Content-Length"])]
    return {
        "page_id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "digest": fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        "payload": block.partition(b"\r\n\r\n")[2],
    }


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 100, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write one record for each row of ``pages`` (page_id, url, html) to WARC
    files under ``folder`` and return their index, stored beside them.

    Of equal payloads of at least ``least_bytes`` bytes the one with the
    smallest page_id is a response (so are rows that repeat that id, and rows
    without an id); the others are revisits of it, without the payload.  A null
    html is an empty payload and a null url gives no target.  Tasks write new
    files and hand their index to Spark, so files of a lost or repeated task
    are in no index.  An empty table gives an empty index.
    """
    html = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"), html.alias("payload"))
    rows = rows.withColumn("digest", F.sha2("payload", 256))
    first = (
        rows.where((F.length("payload") >= least_bytes) & F.col("page_id").isNotNull())
        .groupBy("digest")
        .agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    # Digests that repeat grow with the pages, so they are never broadcast.
    planned = spread_join(rows, first.hint("merge"), "digest").select(
        "page_id", "url", "digest", "payload", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("refers_to")
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        out, name, offset = None, "", 0
        for batch in batches:
            index = []
            for row in batch.to_pylist():
                if out is None:
                    name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                raw = record(**row, date=date)
                out.write(raw)
                index.append({"page_id": row["page_id"], "url": row["url"], "digest": row["digest"], "file": name, "offset": offset, "length": len(raw)})
                offset += len(raw)
                if offset >= ARCHIVE_BYTES:
                    out.close()
                    out = None
            yield pa.RecordBatch.from_pylist(index, schema=INDEX_ARROW)
        if out is not None:
            out.close()

    fs.FileSystem.from_uri(folder)[0].create_dir(fs.FileSystem.from_uri(folder)[1], recursive=True)
    planned.mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


INDEX_ARROW = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("digest", pa.string()), ("file", pa.string()), ("offset", pa.int64()), ("length", pa.int64())]
)
RECORD_ARROW = pa.schema(
    [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("digest", pa.string()), ("payload", pa.binary())]
)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that rows of an index name, one row for each.

    The rows are sorted by file and offset, and neighbours with small gaps
    between them are read as one byte range.  A revisit has no payload.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = fs.FileSystem.from_uri(folder)
        for batch in batches:
            ranges: list[list[dict]] = []
            for row in batch.to_pylist():
                last = ranges[-1] if ranges else None
                if (
                    last
                    and last[0]["file"] == row["file"]
                    and row["offset"] - last[-1]["offset"] - last[-1]["length"] <= GAP_BYTES
                    and row["offset"] + row["length"] - last[0]["offset"] <= READ_BYTES
                ):
                    last.append(row)
                else:
                    ranges.append([row])
            for run in ranges:
                start = run[0]["offset"]
                with system.open_input_file(f"{root}/{run[0]['file']}") as file:
                    raw = file.read_at(run[-1]["offset"] + run[-1]["length"] - start, start)
                records = [parse(raw[r["offset"] - start : r["offset"] - start + r["length"]]) for r in run]
                yield pa.RecordBatch.from_pylist(records, schema=RECORD_ARROW)

    chosen = index.select("file", "offset", "length")
    tasks = math.ceil((chosen.agg(F.sum("length")).first()[0] or 0) / TASK_BYTES) + 1
    return chosen.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)


def archive_folder(pages: DataFrame) -> str:
    """A new folder that all executors share, as a full address."""
    spark = pages.sparkSession
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(new_folder(spark, "warc"))
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(path).toString().replace("file:/", "file:///", 1).replace("file:////", "file:///")


def resolved(records: DataFrame) -> DataFrame:
    """(page_id, payload_bytes, payload_digest, record_type, refers_to), a
    revisit with the size and digest of the payload that it refers to.

    The records are read once, and only revisits look for their response."""
    path = new_folder(records.sparkSession, "record-digests")
    size = F.length("payload").cast("long").alias("payload_bytes")
    records.select("page_id", size, F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to").write.parquet(path)
    own = records.sparkSession.read.parquet(path)
    revisits = own.where("refers_to is not null").drop("payload_bytes", "payload_digest")
    meant = own.where("record_type = 'response' and page_id is not null").select(F.col("page_id").alias("refers_to"), "payload_bytes", "payload_digest")
    # Of rows that repeat a page_id the largest payload is the one meant.
    meant = meant.join(revisits.select("refers_to").distinct(), "refers_to", "left_semi").groupBy("refers_to").agg(
        F.max(F.struct("payload_bytes", "payload_digest")).alias("theirs")
    )
    found = spread_join(revisits, meant, "refers_to").select("page_id", "theirs.*", "record_type", "refers_to")
    return own.where("refers_to is null").unionByName(found)
