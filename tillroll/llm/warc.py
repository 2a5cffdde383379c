"""Web archives (WARC, one gzip member per record) written and read in parallel.

Tasks write their rows to archives of their own and report them in a manifest;
an archive of a lost or repeated task is in no manifest and is never read.
Reading cuts archives into byte ranges.  The task of a range looks for the gzip
magic, accepts a place as a record only if the bytes there decode to a WARC
header, and reads every record that starts inside its range, past its end if
need be.  So no index is needed and one archive can be read by many tasks.

Paths may be on any file system that Arrow opens by its address, as long as
all executors reach it.
"""

from __future__ import annotations

import hashlib
import os
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.hot_keys import join_counted
from tillroll.llm.storage import stored
from tillroll.operators.joins import BROADCAST_LIMIT_ROWS
from tillroll.sources.workspace import job_dir

MAGIC = b"\x1f\x8b\x08"
#: Bytes after which a task starts its next archive.
ARCHIVE_BYTES = 1 << 30
#: Smallest payload of which later copies become revisits.
REVISIT_BYTES = 100
_CHUNK = 1 << 20


def _member(row, date: str) -> bytes:
    """One WARC record as a gzip member: an HTTP response, or a revisit with its headers only."""
    payload = bytes(row.payload)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    revisit = row.first is not None
    head = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <urn:page:{row.id or ''}>",
        f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha256:{row.digest}",
        "Content-Type: application/http; msgtype=response",
    ]
    if row.uri is not None:
        head.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", row.uri))
    if revisit:
        head.append(f"WARC-Refers-To: <urn:page:{row.first}>")
        head.append("WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")
    block = http if revisit else http + payload
    head.append(f"Content-Length: {len(block)}")
    packer = zlib.compressobj(wbits=31)
    return packer.compress("\r\n".join(head).encode("utf-8", "replace") + b"\r\n\r\n" + block + b"\r\n\r\n") + packer.flush()


def write_archives(
    pages: DataFrame, folder: str, date: str = "2024-01-01T00:00:00Z",
    id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
) -> DataFrame:
    """Write one record per row below ``folder``; returns the manifest ``(path, bytes, records)``.

    The payload is the HTML in UTF-8, empty for null.  Of equal payloads of at
    least ``REVISIT_BYTES`` the smallest id is stored whole and the others
    revisit it.  Rows that repeat the smallest id are all stored whole.  Rows
    without an id revisit it too, and are stored whole if no copy has an id.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("uri"), payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    whole = F.min(F.when(F.length("payload") >= REVISIT_BYTES, F.col("id")))
    copies = rows.groupBy("digest").agg(whole.alias("first"), F.count("*").alias("n"))
    copies = stored(copies.where("n > 1"))
    few = copies.count() <= BROADCAST_LIMIT_ROWS
    rows = rows.join(F.broadcast(copies.drop("n")), "digest", "left") if few else join_counted(rows, copies, ["digest"], "left")
    rows = rows.withColumn("first", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first").cast("string")))
    # As text, since pandas turns whole numbers beside a null into floating-point ones.
    rows = rows.withColumn("id", F.col("id").cast("string"))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, at = fs.FileSystem.from_uri(folder)
        system.create_dir(at, recursive=True)
        out, name, size, records, done = None, "", 0, 0, []
        for batch in batches:
            for row in batch.itertuples(index=False):
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = system.open_output_stream(f"{at}/{name}", compression=None)
                member = _member(row, date)
                out.write(member)
                size, records = size + len(member), records + 1
                if size >= ARCHIVE_BYTES:
                    out.close()
                    out = None
                    done.append((f"{folder}/{name}", size, records))
        if out is not None:
            out.close()
            done.append((f"{folder}/{name}", size, records))
        yield pd.DataFrame(done, columns=["path", "bytes", "records"])

    return stored(rows.select("id", "uri", "payload", "digest", "first").mapInPandas(write, "path string, bytes long, records long"))


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _page(urn: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


class _Window:
    """The bytes of a file from ``start`` on, read in chunks and dropped once passed."""

    def __init__(self, file, start: int):
        self.file, self.base, self.data = file, start, b""
        file.seek(start)

    def more(self) -> bool:
        chunk = self.file.read(_CHUNK)
        self.data += chunk
        return bool(chunk)

    def drop(self, to: int) -> None:
        self.data, self.base = self.data[to - self.base :], to


def members(file, start: int, end: int) -> Iterator[bytes]:
    """Decoded gzip members that begin in ``[start, end)`` and hold a WARC record.

    Other members, damaged ones and bytes that only look like the magic are
    passed over.
    """
    window, at = _Window(file, start), start
    while True:
        window.drop(at)
        found = window.data.find(MAGIC)
        while found < 0:
            keep = max(0, len(window.data) - len(MAGIC) + 1)
            if window.base + keep >= end or not window.more():
                return
            found = window.data.find(MAGIC, keep)
        at = window.base + found
        if at >= end:
            return
        unpack, out, used, size = zlib.decompressobj(31), [], found, 0
        try:
            while not unpack.eof:
                if used == len(window.data) and not window.more():
                    raise zlib.error("cut off")
                piece = unpack.decompress(window.data[used : used + _CHUNK])
                used = min(len(window.data), used + _CHUNK) - len(unpack.unused_data)
                out.append(piece)
                size += len(piece)
                if size >= 5 and size - len(piece) < 5 and not b"".join(out).startswith(b"WARC/"):
                    raise zlib.error("not a WARC record")
        except zlib.error:
            at += 1
            continue
        at = window.base + used
        if size >= 5:
            yield b"".join(out)


RECORD = "page_id long, uri string, record_type string, payload_bytes long, payload_digest string, refers_to long, payload binary"


def read_archives(manifest: DataFrame, split_bytes: int = 32 << 20, with_payload: bool = True) -> DataFrame:
    """Records of the archives in ``manifest(path, bytes)``.

    A response's size and digest come from the payload itself; a revisit's from
    its headers, and its payload is null.
    """
    splits = manifest.where("bytes > 0").select(
        "path", F.explode(F.sequence(F.lit(0), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start"))
    parallel = manifest.sparkSession.sparkContext.defaultParallelism
    tasks = max(parallel, int(manifest.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for split in batch.itertuples(index=False):
                system, at = fs.FileSystem.from_uri(split.path)
                rows, held = [], 0
                with system.open_input_file(at) as file:
                    for record in members(file, split.start, split.start + split_bytes):
                        head, _, block = record.partition(b"\r\n\r\n")
                        warc = _fields(head)
                        http, _, payload = block[: int(warc["content-length"])].partition(b"\r\n\r\n")
                        kind = warc["warc-type"]
                        if kind == "revisit":
                            size, digest, payload = int(_fields(http)["content-length"]), warc["warc-payload-digest"].partition(":")[2], None
                        else:
                            size, digest = len(payload), hashlib.sha256(payload).hexdigest()
                        held += len(payload or b"") if with_payload else 0
                        rows.append((_page(warc.get("warc-record-id")), warc.get("warc-target-uri"), kind, size, digest,
                                     _page(warc.get("warc-refers-to")), payload if with_payload else None))
                        if held >= 32 << 20 or len(rows) >= 10_000:
                            yield _frame(rows)
                            rows, held = [], 0
                yield _frame(rows)

    return splits.repartition(tasks).mapInPandas(read, RECORD)


def _frame(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=[c.split()[0] for c in RECORD.split(", ")], dtype=object)
    return out.astype({"page_id": "Int64", "payload_bytes": "Int64", "refers_to": "Int64"})


def archive_round_trip(pages: DataFrame) -> DataFrame:
    """Write ``pages`` as web archives to the shared folder, read them back and describe every record."""
    folder = os.path.join(job_dir(pages.sparkSession, "web_archives"), uuid.uuid4().hex)
    records = read_archives(write_archives(pages, folder), with_payload=False)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
