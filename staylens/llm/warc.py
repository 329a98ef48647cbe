"""Web pages written as WARC archives and read back.

The writer is deterministic: pages are put in the order of their ids and payloads and cut into shards
of about equally many bytes, however their ids are spread and however many rows share one. A file is closed when its compressed
size reaches the limit and the next one begins. Headers and digests are made anew from the
payloads, each record is its own gzip member, and nothing depends on the clock or on the
partitioning, so equal input gives equal files.

Tasks write under temporary names. When all are done the files that finished tasks reported
get their final names, and a manifest that lists them is put in place last. Readers follow the
manifest, so a failed run or a repeated task never shows.

Equal payloads of at least ``min_shared`` bytes are stored once: the page with the largest id
holds the response, the others are revisits that refer to it.

Rules: NULL html is an empty payload, a NULL URL has no target header, and line breaks in URLs
are percent-encoded. Rows that repeat an id are each written. A page without an id never holds the
response for pages that have one.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
from uuid import uuid4

import numpy as np
import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from staylens.session import write_stage

MANIFEST = "manifest.json"
RECORDS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HEADER_BYTES = 500
_DATE = "1970-01-01T00:00:00Z"


def _record(kind: str, fields: list[tuple[str, str]], block: bytes) -> bytes:
    head = "".join(f"{name}: {value}\r\n" for name, value in fields)
    return f"WARC/1.1\r\nWARC-Type: {kind}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"


def _urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """The WARC record of one page: a response, or a revisit without the payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    fields = [("WARC-Record-ID", _urn(page_id)), ("WARC-Date", _DATE), ("WARC-Payload-Digest", f"sha1:{digest}")]
    if url is not None:
        fields.append(("WARC-Target-URI", url.replace("\r", "%0D").replace("\n", "%0A")))
    if refers_to is not None:
        fields += [("WARC-Refers-To", _urn(refers_to)), ("WARC-Profile", _REVISIT)]
    fields.append(("Content-Type", "application/http; msgtype=response"))
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    return _record(*(("response", fields, http.encode() + payload) if refers_to is None else ("revisit", fields, http.encode())))


def _payload() -> Column:
    return F.encode(F.coalesce("html", F.lit("")), "UTF-8")


def revisits(digests: DataFrame, min_shared: int) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload another page holds."""
    digests = digests.where(F.col("bytes") >= min_shared).select("page_id", "digest")
    shared = digests.groupBy("digest").agg(F.max("page_id").alias("refers_to"), F.count(F.lit(1)).alias("pages"))
    shared = write_stage(shared.where("pages > 1").drop("pages"), "shared-payloads")
    others = digests.join(shared, "digest").where("page_id IS NULL OR page_id <> refers_to")
    return others.where("refers_to IS NOT NULL").select("page_id", "digest", "refers_to").distinct()


def _place() -> Column:
    """Text that sorts pages by id, those without one first, and then by payload."""
    # With its sign bit turned over an id sorts as its hexadecimal digits do.
    digits = F.lpad(F.hex(F.col("page_id").bitwiseXOR(F.lit(-(1 << 63)))), 16, "0")
    return F.concat(F.coalesce(digits, F.lit("")), F.substring("digest", 1, 8))


def shard_starts(digests: DataFrame, shard_bytes: int) -> list[str]:
    """The first place of each shard, one for every ``shard_bytes`` of payloads in their order.

    Running totals are exact, so the cuts depend on the pages alone.
    """
    sizes = digests.select(_place().alias("place"), (F.col("bytes") + _HEADER_BYTES).alias("bytes"))
    ranges = write_stage(sizes.repartitionByRange("place").withColumn("range", F.spark_partition_id()), "page-sizes")
    before, offsets = 0, []
    for number, size in sorted(ranges.groupBy("range").agg(F.sum("bytes")).collect()):
        offsets.append((number, before))
        before += size
    offsets = digests.sparkSession.createDataFrame(offsets, "range int, before long")
    total = F.col("before") + F.sum("bytes").over(Window.partitionBy("range").orderBy("place"))
    shards = ranges.join(F.broadcast(offsets), "range").select("place", F.floor(total / shard_bytes).alias("shard"))
    return sorted(r.place for r in shards.groupBy("shard").agg(F.min("place").alias("place")).collect())


def _shard_of(starts: list[str]):
    firsts = np.array(starts, "S24")

    def find(places: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(firsts, places.to_numpy().astype("S24"), side="right") - 1)

    return F.pandas_udf(find, "int")


def _writer(temporary: str, file_bytes: int):
    """Writes sorted pages of one task and reports each closed file."""

    def write(batches):
        system, folder = FileSystem.from_uri(temporary)
        attempt, out, shard, part, records, size = uuid4().hex, None, None, 0, 0, 0

        def closed():
            out.close()
            return pa.RecordBatch.from_pydict(
                {"name": [f"{shard:06d}-{part:04d}.warc.gz"], "written": [f"{attempt}-{shard}-{part}"], "records": [records], "bytes": [size]}
            )

        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("shard", "page_id", "url", "payload", "refers_to"))):
                if out and (row[0] != shard or size >= file_bytes):
                    yield closed()
                    part, out = part + 1, None
                if not out:
                    part = part if row[0] == shard else 0
                    shard, records, size = row[0], 0, 0
                    out = system.open_output_stream(f"{folder}/{attempt}-{shard}-{part}", compression=None)
                member = gzip.compress(page_record(*row[1:]), 6, mtime=0)
                out.write(member)
                records, size = records + 1, size + len(member)
        if out:
            yield closed()

    return write


def write_archives(
    pages: DataFrame,
    target: str,
    min_shared: int = 1000,
    shard_bytes: int = 256 << 20,
    file_bytes: int = 32 << 20,
) -> None:
    """Write page_id, url and html as WARC files under ``target``, a new folder on shared storage."""
    pages = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", "html")
    temporary = f"{target}/_temporary-{uuid4().hex}"
    system, folder = FileSystem.from_uri(target)
    system.create_dir(f"{folder}{temporary[len(target):]}", recursive=True)
    payload = _payload()
    pages = pages.withColumn("digest", F.sha1(payload))
    digests = write_stage(pages.select("page_id", "digest", F.octet_length(payload).alias("bytes")), "payload-digests")
    shared = write_stage(revisits(digests, min_shared), "revisits")
    starts = shard_starts(digests, shard_bytes)
    # The digest is part of the key because rows that repeat an id may differ in their html.
    same = pages["page_id"].eqNullSafe(shared["page_id"]) & (pages["digest"] == shared["digest"])
    dealt = (
        pages.join(shared, same, "left")
        .select(pages["page_id"], pages["digest"], "url", payload.alias("payload"), "refers_to")
        .withColumn("place", _place())
        .withColumn("shard", _shard_of(starts)("place"))
        .repartition(max(len(starts), 1), "shard")
        .sortWithinPartitions("shard", "place", "url", "payload")
    )
    files = write_stage(
        dealt.mapInArrow(_writer(temporary, file_bytes), "name string, written string, records long, bytes long"),
        "archive-files",
    )
    manifest = []
    for file in sorted(files.collect()):
        system.move(f"{folder}{temporary[len(target):]}/{file.written}", f"{folder}/{file.name}")
        manifest.append({"name": file.name, "records": file.records, "bytes": file.bytes})
    with system.open_output_stream(f"{folder}{temporary[len(target):]}/{MANIFEST}", compression=None) as out:
        out.write(json.dumps(manifest, indent=0).encode())
    system.move(f"{folder}{temporary[len(target):]}/{MANIFEST}", f"{folder}/{MANIFEST}")
    system.delete_dir(f"{folder}{temporary[len(target):]}")


def _headers(lines) -> dict[str, str]:
    """Header fields up to the empty line."""
    fields = {}
    for line in lines:
        if line in (b"\r\n", b""):
            break
        name, _, value = line.decode().rstrip("\r\n").partition(": ")
        fields[name.lower()] = value
    return fields


def records_of(stream):
    """(page_id, payload bytes, payload digest, type, refers to) of each record; digests are checked."""
    while stream.readline():
        head = _headers(iter(stream.readline, None))
        block = stream.read(int(head["content-length"]))
        stream.read(4)
        http, _, payload = block.partition(b"\r\n\r\n")
        length = int(_headers(iter([*http.splitlines(True)[1:], b""]))["content-length"])
        digest = base64.b32decode(head["warc-payload-digest"].removeprefix("sha1:"))
        if head["warc-type"] == "response" and (len(payload) != length or hashlib.sha1(payload).digest() != digest):
            raise ValueError(f"record {head['warc-record-id']} doesn't match its digest")
        page, refers = (head.get(n, "").removeprefix("<urn:page:").rstrip(">") for n in ("warc-record-id", "warc-refers-to"))
        yield int(page) if page else None, length, digest.hex(), head["warc-type"], int(refers) if refers else None


def read_archives(spark: SparkSession, target: str, batch_rows: int = 10_000) -> DataFrame:
    """One row per record of the files in the manifest: page_id, payload_bytes, payload_digest, record_type, refers_to."""
    system, folder = FileSystem.from_uri(target)
    with system.open_input_stream(f"{folder}/{MANIFEST}", compression=None) as file:
        names = [x["name"] for x in json.loads(file.read())]
    columns = [c.split()[0] for c in RECORDS.split(", ")]
    types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]

    def read(batches):
        own, root = FileSystem.from_uri(target)
        for batch in batches:
            for name in batch.column(0).to_pylist():
                rows = []
                with own.open_input_stream(f"{root}/{name}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as stream:
                    for record in records_of(stream):
                        rows.append(record)
                        if len(rows) == batch_rows:
                            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)
                            rows = []
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], columns)

    files = spark.createDataFrame([(n,) for n in names], "name string").repartition(max(len(names), 1))
    return files.mapInArrow(read, RECORDS)
