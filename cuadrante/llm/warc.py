"""Web archives with an index of byte ranges.

Each writing task makes one archive and lists every record's place in it, so
that any set of records is later read by a few ranged reads, not by a scan.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadrante.session import scratch_path, ship_package

INDEX = "page_id long, url string, digest string, record_type string, file string, offset long, length long"
# Payloads below this size are stored each time.
LEAST_REVISIT_BYTES = 100
# Records up to this far apart are fetched by one read of up to so many bytes.
GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20


def record(page: int, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One gzip member: a response, or a revisit with its HTTP head alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page}>", f"WARC-Date: {date}",
            "Content-Type: application/http; msgtype=response", f"WARC-Payload-Digest: sha256:{digest}", f"Content-Length: {len(block)}"]
    if url is not None:
        head.append("WARC-Target-URI: " + url.replace("\r", "%0D").replace("\n", "%0A"))
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    pack = zlib.compressobj(1, wbits=31)
    return pack.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n") + pack.flush()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record for each row of ``page_id``, ``url`` and ``html`` to
    archives in ``folder`` and return their index, itself a table there.

    Of equal payloads of at least 100 bytes, the one with the smallest
    ``page_id`` is stored and the others refer to it.  A null ``html`` is an
    empty payload, and rows without a ``page_id`` are left out.  Every other
    row has a record of its own, also where rows repeat an id.  ``folder`` is one that all executors reach by the same
    path or by a URI that pyarrow opens.  A task that runs again writes an
    archive of a new name; the index lists only those of tasks that ended.
    """
    pages = pages.select(F.col("page_id").cast("long"), "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload")).filter("page_id is not null")
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    sizable = pages.filter(F.length("payload") >= LEAST_REVISIT_BYTES).select("page_id", "digest")
    first = sizable.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count("*").alias("n")).filter("n > 1")
    again = sizable.join(first, "digest").filter("page_id > refers_to").select("page_id", "digest", "refers_to").distinct()
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = fs.FileSystem.from_uri(folder)
        store.create_dir(path)
        name, out, at = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            rows = []
            for r in batch.to_pylist():
                out = out or store.open_output_stream(f"{path}/{name}", compression=None)
                data = record(r["page_id"], r["url"], r["payload"], r["digest"], r["refers_to"], date)
                out.write(data)
                kind = "response" if r["refers_to"] is None else "revisit"
                rows.append((r["page_id"], r["url"], r["digest"], kind, f"{folder}/{name}", at, len(data)))
                at += len(data)
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x) if any(v is not None for v in x) else pa.array(x, pa.string()) for x in zip(*rows)],
                                                 ["page_id", "url", "digest", "record_type", "file", "offset", "length"])
        if out:
            out.close()

    ship_package(pages.sparkSession)
    index = pages.join(again, ["page_id", "digest"], "left").select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(run, INDEX)
    index.write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def parse(data: bytes) -> dict:
    """The fields of one record; its payload is checked against its digest."""
    head, _, block = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = int(dict(line.split(": ", 1) for line in http.decode().split("\r\n")[1:])["Content-Length"])
    number = lambda name: int(fields[name].removeprefix("<urn:page:").removesuffix(">"))
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha256:"), fields["WARC-Type"] == "revisit"
    if not revisit and (len(payload) != size or hashlib.sha256(payload).hexdigest() != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": number("WARC-Record-ID"), "url": fields.get("WARC-Target-URI"), "payload_bytes": size, "payload_digest": digest,
            "record_type": fields["WARC-Type"], "refers_to": number("WARC-Refers-To") if revisit else None, "payload": None if revisit else payload}


RECORDS = {"page_id": pa.int64(), "url": pa.string(), "payload_bytes": pa.int64(), "payload_digest": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(), "payload": pa.binary()}


def ranges(rows: list[tuple[int, int]]) -> Iterator[list[tuple[int, int]]]:
    """Records sorted by offset, in runs that one read fetches."""
    run: list[tuple[int, int]] = []
    for offset, length in rows:
        if run and (offset - sum(run[-1]) > GAP_BYTES or offset + length - run[0][0] > READ_BYTES):
            yield run
            run = []
        run.append((offset, length))
    if run:
        yield run


def read_records(index: DataFrame, payload: bool = True) -> DataFrame:
    """Read the records that ``index``, all or some of an archive's index,
    lists.  Tasks get whole stretches of a file, sorted by offset, and fetch
    neighbouring records together.  ``payload`` is null for revisits and left
    out on request."""
    schema = pa.schema({k: v for k, v in RECORDS.items() if payload or k != "payload"})
    # A stretch of 64 MB of an archive goes to one task.  The number of tasks is
    # given, since the index is far smaller than what it makes them read.
    tasks = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    places = index.select("file", "offset", "length").repartition(tasks, "file", F.shiftright("offset", 26)).sortWithinPartitions("file", "offset")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            by_file: dict[str, list[tuple[int, int]]] = {}
            for name, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                by_file.setdefault(name, []).append((offset, length))
            for name, rows in by_file.items():
                store, path = fs.FileSystem.from_uri(name)
                with store.open_input_file(path) as f:
                    for group in ranges(rows):
                        start = group[0][0]
                        data = f.read_at(sum(group[-1]) - start, start)
                        yield pa.RecordBatch.from_pylist([parse(data[o - start:o - start + n]) for o, n in group], schema)

    ship_package(index.sparkSession)
    names = {"int64": "long", "string": "string", "binary": "binary"}
    return places.mapInArrow(run, ", ".join(f"{f.name} {names[str(f.type)]}" for f in schema))


def archived_pages(spark, data_dir: str) -> DataFrame:
    """Archive all pages and read every record back by its index."""
    index = write_archives(spark.read.parquet(f"{data_dir}/pages.parquet"), scratch_path(spark, "archives"))
    return read_records(index, payload=False).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
