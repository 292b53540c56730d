"""Write pages as WARC archives, normalise monolithic gzip archives, and read them by index.

An archive that was compressed as one stream can only be read from its start.
The normaliser inflates such a stream once, writes every record as a gzip
member of its own and lists the members' places in an index beside the
archive, so that any record can be read alone.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tidemart.session import staged


# Payloads from this size on are stored once; equal ones become revisit records.
REVISIT_BYTES = 1000
DATE = "2025-03-03T00:00:00Z"
READ = "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def record(kind: str, url: str | None, payload: bytes, fields: dict[str, object], date: str = DATE) -> bytes:
    """One WARC record; a revisit holds the HTTP header alone."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if kind == "response" else b"")
    digest = hashlib.sha1(payload).hexdigest()
    header = {"WARC-Type": kind, "WARC-Record-ID": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, json.dumps([url, fields, digest]))}>",
              "WARC-Date": date, "WARC-Target-URI": url and "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
              "WARC-Payload-Digest": f"sha1:{digest}", "WARC-Payload-Length": len(payload), **fields,
              "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    lines = "".join(f"{k}: {v}\r\n" for k, v in header.items() if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode("utf-8", "replace") + block + b"\r\n\r\n"


def records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """The records of an inflated stream, one at a time: header fields and the whole record."""
    while line := stream.readline():
        if not line.strip():
            continue
        lines = [line]
        while (line := stream.readline()).strip():
            lines.append(line)
        header = dict(x.decode().rstrip("\r\n").split(": ", 1) for x in lines[1:])
        block = stream.read(int(header["Content-Length"]))
        yield header, b"".join(lines) + b"\r\n" + block + b"\r\n\r\n"


def normalise(source: BinaryIO, target: BinaryIO, level: int = 6) -> list[tuple[int, int]]:
    """Rewrite an archive with one gzip member per record; returns each member's offset and length."""
    index, offset = [], 0
    with gzip.GzipFile(fileobj=source, mode="rb") as stream:
        for _, whole in records(stream):
            member = gzip.compress(whole, level, mtime=0)
            target.write(member)
            index.append((offset, len(member)))
            offset += len(member)
    return index


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as monolithic archives below ``folder``; returns their paths.

    The payload is the page in UTF-8, empty for null. Among equal payloads of
    ``REVISIT_BYTES`` or more, the rows with the largest page_id are responses
    and the others revisits that refer to it. Each attempt of a task writes
    files of its own and only those of finished tasks are returned.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    latest = pages.where(F.octet_length("html") >= REVISIT_BYTES).groupBy(F.sha1(payload).alias("digest")).agg(
        F.max("page_id").alias("latest"), F.count("*").alias("n")).where("n > 1").drop("n")
    marked = rows.join(latest, "digest", "left").withColumn("refers_to", F.when(F.coalesce(F.col("page_id"), F.lit(-2 ** 63)) != F.col("latest"), F.col("latest")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        name = f"{uuid.uuid4().hex}.warc.gz"
        with system.open_output_stream(f"{root}/{name}", compression=None) as out, gzip.GzipFile(fileobj=out, mode="wb", compresslevel=1, mtime=0) as whole:
            for batch in batches:
                for page, url, content, refers in batch[["page_id", "url", "payload", "refers_to"]].astype(
                        {"page_id": "Int64", "refers_to": "Int64"}).itertuples(index=False):
                    fields = {"Page-Id": None if pd.isna(page) else int(page), "Refers-To-Page-Id": None if pd.isna(refers) else int(refers)}
                    whole.write(record("response" if pd.isna(refers) else "revisit", url, bytes(content), fields))
        yield pd.DataFrame({"path": [f"{folder}/{name}"]})

    return staged(marked.select("page_id", "url", "payload", "refers_to").mapInPandas(write, "path string"), "archives")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Normalise each archive in ``archives`` (path) into ``folder``, with its index beside it.

    Returns one row per record: the new archive's path, the record's offset and length.
    """
    def work(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        system, root = fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        for batch in batches:
            for path in batch["path"]:
                name = f"{uuid.uuid4().hex}.warc.gz"
                origin, place = fs.FileSystem.from_uri(path)
                with origin.open_input_stream(place, compression=None) as source, system.open_output_stream(f"{root}/{name}", compression=None) as target:
                    index = pd.DataFrame(normalise(source, target), columns=["offset", "length"], dtype="int64")
                with system.open_output_stream(f"{root}/{name}.index.csv", compression=None) as beside:
                    beside.write(index.to_csv(index=False).encode())
                yield index.assign(path=f"{folder}/{name}")

    return staged(archives.mapInPandas(work, "offset long, length long, path string"), "archive-index")


def read_records(index: DataFrame) -> DataFrame:
    """The records at the places in ``index`` (path, offset, length), with their
    payload's size and SHA-1; a stored payload that doesn't match them is an error."""
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs
        for batch in batches:
            out = []
            for path, places in batch.groupby("path"):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as archive:
                    for offset, length in zip(places["offset"].tolist(), places["length"].tolist()):
                        archive.seek(offset)
                        whole = gzip.decompress(archive.read(length))
                        head, _, rest = whole.partition(b"\r\n\r\n")
                        header = dict(x.split(": ", 1) for x in head.decode().split("\r\n")[1:])
                        digest, size = header["WARC-Payload-Digest"].removeprefix("sha1:"), int(header["WARC-Payload-Length"])
                        if header["WARC-Type"] == "response":
                            payload = rest.partition(b"\r\n\r\n")[2][:-4]
                            if hashlib.sha1(payload).hexdigest() != digest or len(payload) != size:
                                raise ValueError(f"damaged record at {offset} in {path}")
                        out.append((header.get("Page-Id"), header.get("WARC-Target-URI"), header["WARC-Type"], header.get("Refers-To-Page-Id"), size, digest))
            frame = pd.DataFrame(out, columns=["page_id", "url", "record_type", "refers_to", "payload_bytes", "payload_digest"])
            yield frame.astype({"page_id": "Int64", "refers_to": "Int64"})

    return index.mapInPandas(read, READ)
