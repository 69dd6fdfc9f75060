"""Write pages to WARC archives with an index, and read chosen records back.

Every task writes one ``.warc.gz`` file, each record a gzip member of its own,
and returns an index row per record. The index is what makes a record exist:
a file left behind by a lost or repeated task is named by no row. Reading starts from
the index: the chosen records are sorted by file and place, neighbouring byte
ranges are fetched in one read, and each record is unpacked and checked.

Pages with the same payload are stored once; the others revisit that record.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quire.session import cut_lineage, fresh_path

INDEX = "file string, offset long, length long, page_id long, url string, digest string, record_type string"
RECORD = "page_id long, url string, payload binary, payload_bytes long, payload_digest string, record_type string, refers_to long"

#: Records less than GAP bytes apart are fetched together, up to READ bytes at once.
GAP, READ = 1 << 16, 8 << 20

_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def open_folder(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a shared folder, given as Spark names it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", uri))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A revisit keeps the HTTP header, which states the payload's length, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + payload if refers_to is None else http
    uri = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
            f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    head += [f"WARC-Target-URI: {uri}"] * bool(uri)
    head += [] if refers_to is None else [f"WARC-Profile: {_PROFILE}", f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of a record, with its payload checked against its digest and length."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    block = rest[:int(fields["Content-Length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    kind, refers = fields["WARC-Type"], fields.get("WARC-Refers-To")
    if kind == "response" and (len(payload) != size or base32_sha1(payload) != digest):
        raise ValueError(f"damaged record {fields['WARC-Record-ID']}")
    return {"page_id": int(own) if (own := fields["WARC-Record-ID"][10:-1]) else None, "payload": payload if kind == "response" else None, "payload_bytes": size,
            "payload_digest": digest, "record_type": kind, "refers_to": int(refers[10:-1]) if refers else None}


def base32_sha1(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def write_archives(df: DataFrame, page_id: str, url: str, payload: str, least: int = 0, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write every row as a WARC record to a new folder of the shared work folder; returns the index of all records.

    Of rows with equal payloads of at least ``least`` bytes, that with the largest ``page_id`` is the response
    and the others revisit it. A null payload is empty, a null URL leaves the record without a target. Rows
    repeated under that largest id are each a response. A page without an id revisits another that has one, or is a response.
    """
    spark = df.sparkSession
    folder = fresh_path(spark, "archives")
    text = F.coalesce(F.col(payload), F.lit(""))
    rows = df.select(F.col(page_id).cast("long").alias("page_id"), F.col(url).alias("url"), text.alias("payload"), F.sha1(text.cast("binary")).alias("sha1"))
    first = (rows.filter(F.octet_length("payload") >= least).groupBy("sha1").agg(F.max("page_id").alias("response")))
    rows = rows.join(cut_lineage(first, "responses"), "sha1", "left").drop("sha1")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, path, at = None, "", 0
        for batch in batches:
            index = []
            for r in batch.to_pylist():
                if out is None:
                    store, root = open_folder(folder)
                    store.create_dir(root, recursive=True)
                    name = f"{uuid.uuid4().hex}.warc.gz"
                    out, path = store.open_output_stream(f"{root}/{name}", compression=None), f"{folder}/{name}"
                data = r["payload"].encode("utf-8")
                digest = base32_sha1(data)
                refers = None if r["response"] is None or r["response"] == r["page_id"] else r["response"]
                pack = zlib.compressobj(4, wbits=31)
                member = pack.compress(record_bytes(r["page_id"], r["url"], data, digest, refers, date)) + pack.flush()
                out.write(member)
                index.append({"file": path, "offset": at, "length": len(member), "page_id": r["page_id"], "url": r["url"],
                              "digest": digest, "record_type": "response" if refers is None else "revisit"})
                at += len(member)
            if index:
                yield pa.RecordBatch.from_pylist(index)
        if out is not None:
            out.close()

    return cut_lineage(rows.mapInArrow(write, INDEX), "archive-index")


def joined_ranges(records: Iterator[dict]) -> Iterator[list[dict]]:
    """Records sorted by file and offset, in groups that one read fetches."""
    group: list[dict] = []
    for r in records:
        if group and (r["file"] != group[0]["file"] or r["offset"] - group[-1]["offset"] - group[-1]["length"] > GAP
                      or r["offset"] + r["length"] - group[0]["offset"] > READ):
            yield group
            group = []
        group.append(r)
    if group:
        yield group


def read_records(index: DataFrame) -> DataFrame:
    """Fetch the records that ``index`` names; a revisit's payload is null, its length and digest are the full payload's."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, source = None, None
        for group in joined_ranges(r for batch in batches for r in batch.to_pylist()):
            if group[0]["file"] != opened:
                opened = group[0]["file"]
                folder, _, name = opened.rpartition("/")
                store, root = open_folder(folder)
                source = store.open_input_file(f"{root}/{name}")
            start = group[0]["offset"]
            data = source.read_at(group[-1]["offset"] + group[-1]["length"] - start, start)
            found = [parse_record(zlib.decompress(data[r["offset"] - start:r["offset"] - start + r["length"]], wbits=31)) | {"url": r["url"]} for r in group]
            yield pa.RecordBatch.from_pylist(found, schema=fields)

    fields = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("payload", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64())])
    parts = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    near = index.select("file", "offset", "length", "url").repartition(parts, "file", F.floor(F.col("offset") / READ))
    return near.sortWithinPartitions("file", "offset").mapInArrow(read, RECORD)
