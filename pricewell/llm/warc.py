"""Web archives: written with an index, read by byte ranges.

Each task writes one archive of separately compressed records into the shared
folder and returns an index row per record: where it lies, its URL and digest.
The index is stored first; archives of failed attempts aren't in it. Readers
select index rows, sort them by place, and fetch neighbouring records with one
read.
"""

from __future__ import annotations

import re
import uuid
import zlib
from base64 import b32encode
from collections.abc import Iterator
from hashlib import sha1

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewell.session import fresh_dir, materialize
from pricewell.sources.tables import table_path

GAP, READ, SPLIT = 64 << 10, 8 << 20, 64 << 20  # bytes: skipped within a read, of a read, of a task's share
INDEX = "file string, offset long, length long, url string, digest string, page_id long, record_type string"
RECORDS = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, payload binary"

ARROW = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}


def arrow_schema(fields: str) -> pa.Schema:
    return pa.schema([(name, ARROW[kind]) for name, kind in map(str.split, fields.split(", "))])


def opened(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> tuple[bytes, str]:
    """One compressed record, and the payload's digest. A revisit has the headers of its answer alone."""
    digest = b32encode(sha1(payload).digest()).decode()
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    answer = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = answer if refers_to is not None else answer + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {date}",
            f"WARC-Target-URI: {re.sub(r'[\x00-\x20]', lambda m: f'%{ord(m[0]):02X}', url or '')}", f"WARC-Payload-Digest: sha1:{digest}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {name(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}", "", ""]
    pack = zlib.compressobj(3, wbits=31)
    return pack.compress("\r\n".join(head).encode() + block + b"\r\n\r\n") + pack.flush(), digest


def parsed(packed: bytes) -> dict:
    """The fields named by RECORDS of one compressed record. A response with another digest than it names is an error."""
    head, _, block = zlib.decompress(packed, wbits=31).partition(b"\r\n\r\n")
    fields = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
    answer, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda x: int(x[10:-1]) if len(x) > 11 else None
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind = fields["WARC-Type"]
    if kind == "response" and b32encode(sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {"page_id": page(fields["WARC-Record-ID"]), "url": fields["WARC-Target-URI"], "record_type": kind, "refers_to": page(fields.get("WARC-Refers-To", "")),
            "payload_bytes": int(re.search(rb"Content-Length: (\d+)", answer)[1]), "payload_digest": digest, "payload": payload if kind == "response" else None}


def revisits(pages: DataFrame, least: int) -> DataFrame:
    """page_id, sha and refers_to of pages whose payload, of at least ``least`` bytes, a page with a larger page_id has too."""
    payloads = pages.where(F.length("payload") >= least).select("page_id", F.sha1("payload").alias("sha"))
    largest = payloads.groupBy("sha").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1").drop("n")
    return payloads.join(largest, "sha").where("page_id is null or page_id < refers_to").where("refers_to is not null").distinct()


def write_archives(pages: DataFrame, folder: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record for every row of ``pages`` (page_id, url, html) below ``folder``; returns the stored index.

    A null html is an empty payload. Rows that repeat both page_id and payload
    are each written as a response, or each as a revisit.
    """
    pages = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary").alias("payload"))
    known = materialize(revisits(pages, least)).withColumnRenamed("page_id", "of")
    same = (F.sha1("payload") == F.col("sha")) & F.col("page_id").eqNullSafe(F.col("of"))
    rows = pages.join(known, same, "left").select("page_id", "url", "payload", "refers_to")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = arrow_schema(INDEX)
        system, place = opened(folder)
        system.create_dir(place, recursive=True)
        file, offset, out = f"{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or system.open_output_stream(f"{place}/{file}", compression=None)
            index = []
            for page_id, url, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                packed, digest = record(page_id, url, payload, refers_to, date)
                out.write(packed)
                index.append((file, offset, len(packed), url, digest, page_id, "response" if refers_to is None else "revisit"))
                offset += len(packed)
            if index:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*index), schema.types)], schema=schema)
        if out:
            out.close()

    return materialize(rows.mapInArrow(run, INDEX))


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` names, with the columns of RECORDS; a revisit has no payload of its own."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, place = opened(folder)
        name, source = None, None
        for batch in batches:
            ranges: list[list[tuple[int, int]]] = []
            rows = list(zip(*(c.to_pylist() for c in batch.columns)))
            for i, (file, offset, length) in enumerate(rows):
                near = ranges and rows[i - 1][0] == file and offset - sum(rows[i - 1][1:]) <= GAP and offset + length - ranges[-1][0][1] <= READ
                if near:
                    ranges[-1].append((i, offset))
                else:
                    ranges.append([(i, offset)])
            for part in ranges:
                first, last = rows[part[0][0]], rows[part[-1][0]]
                if first[0] != name:
                    name, source = first[0], system.open_input_file(f"{place}/{first[0]}")
                data = source.read_at(last[1] + last[2] - first[1], first[1])
                found = [parsed(data[offset - first[1] : offset - first[1] + rows[i][2]]) for i, offset in part]
                yield pa.RecordBatch.from_pylist(found, schema=arrow_schema(RECORDS))

    dealt = index.select("file", "offset", "length").repartition("file", F.floor(F.col("offset") / SPLIT))
    return dealt.sortWithinPartitions("file", "offset").mapInArrow(run, RECORDS)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page, written to web archives and read back."""
    folder = fresh_dir(spark, "archives")
    index = write_archives(spark.read.parquet(table_path(data_dir, "pages")), folder)
    return read_records(index, folder).drop("payload").select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")
