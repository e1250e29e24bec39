"""Web archives (WARC 1.1) written from page tables and read back as record chunks.

Equal payloads are stored once: the page with the smallest id is the response
and the others refer to it.  A record is never held whole on its way through an
archive.  The writer sends the payload in slices; the reader turns a record into
rows of record id and chunk number, each with the digest of all bytes so far, so
the last chunk of a record carries the digest of the payload.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.tables import stored

CHUNK_BYTES = 1 << 20
RECORD_DATE = "2025-01-01T00:00:00Z"
_RECORDS = uuid.UUID("6ba7b811-9dad-11d1-80b4-00c04fd430c8")  # the standard's name space for URLs

CHUNK = ("archive string, record_id string, page_id bigint, url string, record_type string, refers_to bigint, "
         "payload_bytes bigint, stated_digest string, chunk_no bigint, last boolean, data binary, digest string")


def _digest(sha1) -> str:
    return base64.b32encode(sha1.digest()).decode()


def _open(path: str):
    return fs.FileSystem.from_uri(path)


def _written(root: str, chunk_bytes: int):
    def write(batches):
        files, at = _open(root)
        path, archive = f"{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in batch.to_pylist():
                if archive is None:
                    archive = files.open_output_stream(f"{at}/{path}", compression=None)
                payload = memoryview((row["html"] or "").encode())
                sha1 = hashlib.sha1()
                for start in range(0, len(payload), chunk_bytes):
                    sha1.update(payload[start:start + chunk_bytes])
                revisit = row["refers_to"] is not None
                name = f"{path}/{row['page_id']}/{archive.tell()}"
                head = {"WARC-Type": "revisit" if revisit else "response",
                        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(_RECORDS, name)}>", "WARC-Date": RECORD_DATE,
                        "WARC-Target-URI": " ".join((row["url"] or "").split()),
                        "WARC-Payload-Digest": f"sha1:{_digest(sha1)}", "X-Page-ID": row["page_id"],
                        "X-Payload-Length": len(payload)}
                if revisit:
                    head |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                             "X-Refers-To-Page": row["refers_to"]}
                    payload = payload[:0]
                head["Content-Length"] = len(payload)
                lines = "".join(f"{k}: {v}\r\n" for k, v in head.items() if v is not None)
                with gzip.GzipFile(fileobj=archive, mode="wb", compresslevel=4, mtime=0) as member:
                    member.write(f"WARC/1.1\r\n{lines}\r\n".encode())
                    for start in range(0, len(payload), chunk_bytes):
                        member.write(payload[start:start + chunk_bytes])
                    member.write(b"\r\n\r\n")
        if archive is not None:
            archive.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["archive"])
    return write


def write_archives(pages: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as archives below ``folder`` and return their names.

    Every task writes a file of its own, and only files of finished tasks are
    listed, so a task that ran twice leaves no page twice.  ``folder`` is a path
    or address that all executors share.  A null html is an empty payload.
    """
    pages = pages.select(F.col("page_id").cast("bigint").alias("page_id"), "url", "html")
    sha1 = F.sha1(F.coalesce("html", F.lit("")))
    digests = pages.select("page_id", sha1.alias("sha1")).distinct()
    first = digests.groupBy("sha1").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    repeats = digests.join(first, "sha1").where("page_id <> first").select("page_id", "sha1", F.col("first").alias("refers_to"))
    marked = pages.withColumn("sha1", sha1).join(repeats, ["page_id", "sha1"], "left").drop("sha1")
    files, at = _open(folder)
    files.create_dir(at)
    return stored(marked.mapInArrow(_written(folder, chunk_bytes), "archive string"))


def _read(root: str, chunk_bytes: int, keep_data: bool):
    names = [part.split()[0] for part in CHUNK.split(", ")]
    schema = pa.schema(list(zip(names, [pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(),
                                        pa.string(), pa.int64(), pa.bool_(), pa.binary(), pa.string()])))

    def number(value):
        return None if value is None else int(value)

    def read(batches):
        files, at = _open(root)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                with files.open_input_stream(f"{at}/{path}", compression=None) as raw, gzip.GzipFile(fileobj=raw) as archive:
                    while archive.readline():
                        head = {}
                        while (line := archive.readline()) not in (b"\r\n", b""):
                            name, _, value = line.decode().partition(":")
                            head[name] = value.strip()
                        left, chunk_no, sha1 = int(head["Content-Length"]), 0, hashlib.sha1()
                        revisit = head["WARC-Type"] == "revisit"
                        stated = head["WARC-Payload-Digest"].removeprefix("sha1:")
                        while True:
                            data = archive.read(min(left, chunk_bytes))
                            if left and not data:
                                raise EOFError(f"{path} ends inside a record")
                            left -= len(data)
                            sha1.update(data)
                            rows.append((path, head["WARC-Record-ID"], number(head.get("X-Page-ID")), head["WARC-Target-URI"],
                                         head["WARC-Type"], number(head.get("X-Refers-To-Page")), int(head["X-Payload-Length"]),
                                         stated, chunk_no, not left, data if keep_data else None,
                                         stated if revisit else _digest(sha1)))
                            held, chunk_no = held + len(data), chunk_no + 1
                            if held >= 8 * chunk_bytes or len(rows) >= 5000:
                                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], names)
                                rows, held = [], 0
                            if not left:
                                break
                        if archive.read(4) != b"\r\n\r\n":
                            raise ValueError(f"{path}: a record does not end where its length says")
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], names)
    return read


def read_archives(archives: DataFrame, folder: str, chunk_bytes: int = CHUNK_BYTES, keep_data: bool = True) -> DataFrame:
    """The chunk table of the named archives: one row for each record and chunk number.

    ``digest`` covers the payload up to and including the chunk; in the last chunk
    it is the payload's.  An empty payload has one empty chunk, and so has a
    revisit, whose digest is the one it states.  ``keep_data=False`` leaves the
    bytes out after reading them.
    """
    spread = archives.repartition(max(1, archives.count()), "archive")
    return spread.mapInArrow(_read(folder, chunk_bytes, keep_data), CHUNK)


def archive_folder(spark: SparkSession, root: str) -> str:
    """A new folder address below the shared folder ``root``."""
    root = root if "://" in root or root.startswith("file:") else f"file://{root}"
    return f"{root.replace('file:/', 'file:///', 1) if root.startswith('file:/') and not root.startswith('file://') else root}/archives-{uuid.uuid4().hex[:12]}"
