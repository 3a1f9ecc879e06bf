"""Keep web pages in WARC archives with an index, and read chosen records back by byte range.

``write_archive`` makes one archive file per task and one index row per record: where the record
lies, its URL and digest. Each record is a gzip member of its own, so it can be read alone. Of
pages with equal payloads only the one with the largest id is stored; the others become ``revisit``
records that refer to it. The index is written by Spark, so it names the files of successful tasks
only. A task that fails can leave a file behind that no index row refers to.

``read_records`` takes any selection of index rows, sorts them by place and reads neighbours in one
request.

A null payload counts as an empty one. Pages without an id revisit a page with one, if its payload
is equal, and are stored otherwise. Repeated rows are all stored if theirs is the largest id. Columns
of the table other than id, URL and payload are not stored. An empty table gives an empty index.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import re
import uuid
from collections.abc import Iterator
from datetime import datetime, timezone
from itertools import chain

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterlab.llm.joins import saved, small_side

#: A payload that at least one in so many pages has is frequent. There are no more such payloads.
FREQUENT = 1000
#: Records this close in a file are read in one request, of this size at most.
GAP_BYTES, READ_BYTES = 64 << 10, 4 << 20
PART_BYTES = 64 << 20
INDEX = "page_id long, url string, record_type string, payload_digest string, file string, offset long, length long"
RECORD = "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, payload binary"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _arrow(columns: str) -> pa.Schema:
    kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (column.split() for column in columns.split(", "))])


def _digest(sha1: bytes) -> str:
    return base64.b32encode(sha1).decode()


def record(page_id: int | None, url: str | None, payload: bytes | None, digest: str, size: int, refers_to: int | None, date: str) -> bytes:
    """One WARC record. A record without ``payload`` is a revisit of page ``refers_to``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http + (payload or b"")
    fields = {
        "WARC-Type": "revisit" if payload is None else "response",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>" if page_id is None else f"<urn:page:{page_id}>",
        "WARC-Date": date,
        # Control characters and spaces would end the field, or the line.
        "WARC-Target-URI": url and re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": _PROFILE if payload is None else None,
        "WARC-Refers-To": f"<urn:page:{refers_to}>" if payload is None else None,
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    return dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:] if ": " in line)


def _page(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def parsed(data: bytes) -> dict:
    """The contents of one record, with the digest of the payload that it holds or refers to.

    Raises ``ValueError`` if the payload doesn't fit its digest.
    """
    head, rest = data.split(b"\r\n\r\n", 1)
    fields = _fields(head)
    http, payload = rest[: int(fields["Content-Length"])].split(b"\r\n\r\n", 1)
    digest, revisit = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "revisit"
    if not revisit and _digest(hashlib.sha1(payload).digest()) != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": _page(fields["WARC-Record-ID"]), "url": fields.get("WARC-Target-URI"), "record_type": fields["WARC-Type"],
        "refers_to": _page(fields.get("WARC-Refers-To")), "payload_digest": digest,
        "payload_bytes": int(_fields(http)["Content-Length"]), "payload": None if revisit else payload}


def _with_roles(pages: DataFrame, min_bytes: int) -> DataFrame:
    """``page_id, url, payload, sha1, size, refers_to``; a revisit has no payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long").alias("page_id"), "url", payload.alias("payload"))
    rows = rows.select("*", F.sha1("payload").alias("sha1"), F.octet_length("payload").cast("long").alias("size"))
    counts = saved(rows.groupBy("sha1", "size").agg(F.max("page_id").alias("last"), F.count("*").alias("n")).filter("n > 1"))
    total = pages.count()
    repeated = counts.filter(F.col("size") >= min_bytes)
    # Pages with a frequent payload find it in a table of at most FREQUENT rows, and then spread by id.
    often = repeated.filter(F.col("n") * FREQUENT >= total).select("sha1", F.col("last").alias("often"))
    rows = rows.join(F.broadcast(often), "sha1", "left")
    seldom = small_side(repeated.filter(F.col("n") * FREQUENT < total).select(F.col("sha1").alias("match"), "last"))
    match = F.when(F.col("often").isNull(), F.col("sha1")).otherwise(F.xxhash64("page_id", "url").cast("string"))
    rows = rows.withColumn("own", match).join(seldom, F.col("own") == F.col("match"), "left")
    last = F.coalesce("often", "last")
    revisit = last.isNotNull() & F.coalesce(F.col("page_id") < last, F.lit(True))
    return rows.select("page_id", "url", F.when(~revisit, F.col("payload")).alias("payload"), "sha1", "size", F.when(revisit, last).alias("refers_to"))


def write_archive(pages: DataFrame, folder: str, min_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) to the new ``folder`` and return the index.

    Payloads of fewer than ``min_bytes`` bytes are always stored. ``folder`` must be shared by all
    executors. The index is kept in it as a Parquet table, ``index``.
    """
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    schema = _arrow(INDEX)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = next(batches, None)
        if first is None:
            return
        store, root = FileSystem.from_uri(f"{folder}/records")
        store.create_dir(root, recursive=True)
        name, offset = f"{uuid.uuid4().hex}.warc.gz", 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for batch in chain([first], batches):
                rows = []
                for page_id, url, payload, sha1, size, refers_to in zip(*batch.columns, strict=True):
                    digest = _digest(bytes.fromhex(sha1.as_py()))
                    data = gzip.compress(record(page_id.as_py(), url.as_py(), payload.as_py(), digest, size.as_py(), refers_to.as_py(), date), mtime=0)
                    out.write(data)
                    kind = "response" if payload.is_valid else "revisit"
                    rows.append((page_id.as_py(), url.as_py(), kind, digest, f"{folder}/records/{name}", offset, len(data)))
                    offset += len(data)
                yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row, strict=True)) for row in rows], schema)

    _with_roles(pages, min_bytes).mapInArrow(write, INDEX).write.parquet(f"{folder}/index")
    return pages.sparkSession.read.parquet(f"{folder}/index")


def ranges(places: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted places (file, offset, length) in groups to read at once."""
    group = []
    for place in places:
        if group:
            file, offset, length = group[-1]
            near = place[0] == file and place[1] - offset - length <= GAP_BYTES
            if not near or place[1] + place[2] - group[0][1] > READ_BYTES:
                yield group
                group = []
        group.append(place)
    if group:
        yield group


def read_records(index: DataFrame) -> DataFrame:
    """The archived records that ``index`` rows point to. A revisit has a null ``payload``."""
    spark = index.sparkSession
    total = index.agg(F.sum("length")).first()[0] or 0
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // PART_BYTES)
    schema = _arrow(RECORD)
    places = index.select("file", "offset", "length").repartitionByRange(parts, "file", "offset").sortWithinPartitions("file", "offset")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in ranges(list(zip(*[column.to_pylist() for column in batch.columns], strict=True))):
                file, begin, _ = group[0]
                store, path = FileSystem.from_uri(file)
                with store.open_input_file(path) as source:
                    data = source.read_at(group[-1][1] + group[-1][2] - begin, begin)
                found = [parsed(gzip.decompress(data[at - begin : at - begin + length])) for _, at, length in group]
                yield pa.RecordBatch.from_pylist(found, schema)

    return places.mapInArrow(read, RECORD)
