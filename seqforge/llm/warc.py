"""WARC archives: write crawled pages as one gzip member per record, and read
archives of any size in parallel.

The reader is splittable.  Each task takes a byte range of an archive and looks
for the gzip magic number in it.  A candidate counts once its first bytes decode
to a record header.  From there on the task reads member after member, and owns
those that start inside its range, so every record is read exactly once.

Files are opened through ``pyarrow.fs``, so they may lie in any store that it
reaches (local or mounted folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seqforge.llm.text import read_table, utf8
from seqforge.session import run_dir, staged

SPLIT_BYTES = 32 << 20
MAGIC = b"\x1f\x8b\x08"
_CHUNK = 1 << 20
_PROBE = 4096
_PAGE = "urn:x-page:"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def _store(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path))


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _member(page_id: object, url: str | None, html: bytes, refers_to: object) -> bytes:
    revisit = not pd.isna(refers_to)
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(html)}\r\n\r\n".encode()
    body = http if revisit else http + html
    uri = re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url or "about:blank")
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}",
            f"WARC-Record-ID: <{_PAGE}{'' if pd.isna(page_id) else page_id}>", f"WARC-Target-URI: {uri}",
            "WARC-Date: 1970-01-01T00:00:00Z", f"WARC-Payload-Digest: sha1:{payload_digest(html)}"]
    if revisit:
        head += [f"WARC-Refers-To: <{_PAGE}{refers_to}>", f"WARC-Profile: {_REVISIT_PROFILE}"]
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}", "", ""]
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress("\r\n".join(head).encode() + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0) -> DataFrame:
    """Archive ``pages(page_id, url, html)`` under ``folder``; returns the files as ``path, size``.

    Of pages with equal payloads of at least ``least_revisit`` bytes, the one
    with the smallest page_id is stored; the others are revisits of it. Null
    payloads are empty, null urls become ``about:blank``. A repeated row of a
    stored page is stored again.

    Every task attempt writes a file of its own, and only the files of successful
    attempts are returned, so a lost executor leaves no record missing or doubled.
    """
    rows = pages.select("page_id", "url", utf8(F.col("html")).alias("html")).withColumn("digest", F.sha1("html"))
    stored = (rows.where(F.length("html") >= least_revisit).groupBy("digest")
              .agg(F.min("page_id").alias("stored_id")))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, base = _store(folder)
        store.create_dir(base)
        name, size, out = f"pages-{uuid.uuid4().hex}.warc.gz", 0, None
        for batch in batches:
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            for row in zip(batch["page_id"], batch["url"], batch["html"], batch["refers_to"]):
                size += out.write(_member(*row))
        if out:
            out.close()
            yield pd.DataFrame({"path": [f"{folder}/{name}"], "size": [size]})

    refers_to = F.when(F.col("stored_id") != F.col("page_id"), F.col("stored_id"))
    # Ids travel as text: pandas would turn a long column with nulls into floats.
    joined = (rows.join(stored, "digest", "left")
              .select(F.col("page_id").cast("string").alias("page_id"), "url", "html",
                      refers_to.cast("string").alias("refers_to")))
    return staged(joined.mapInPandas(write, "path string, size long"), "archive-files")


def read_members(stream, start: int, end: int) -> Iterator[bytes]:
    """The decoded gzip members that start at ``start <= position < end`` and hold a WARC record.

    Bytes that belong to no such member, and damaged members, are skipped.
    """
    stream.seek(start)
    at, held = start, stream.read(min(end - start, _CHUNK) + _PROBE)  # held: the bytes from position at on

    def more() -> bool:
        nonlocal held
        added = stream.read(_CHUNK)
        held += added
        return bool(added)

    while at < end:
        found = held.find(MAGIC)
        if found < 0 or at + found >= end:
            skip = max(0, len(held) - len(MAGIC) + 1) if found < 0 else found
            at, held = at + skip, held[skip:]
            if found >= 0 or not more():
                return
            continue
        at, held = at + found, held[found:]
        if len(held) < _PROBE:
            more()
        try:
            if not zlib.decompressobj(31).decompress(held[:_PROBE], 16).startswith(b"WARC/"):
                raise zlib.error("not a record")
            member, used = zlib.decompressobj(31), len(held)
            parts = [member.decompress(held)]
            while not member.eof:
                if not (added := stream.read(_CHUNK)):
                    raise zlib.error("the file ends inside a record")
                held, used = held + added, used + len(added)
                parts.append(member.decompress(added))
        except zlib.error:
            at, held = at + 1, held[1:]
            continue
        at, held = at + used - len(member.unused_data), member.unused_data
        yield b"".join(parts)


def parse_record(record: bytes) -> tuple[dict[str, str], int, bytes]:
    """Header fields (lower-case names), the payload's full length, and the payload; a revisit has none."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in
              (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])}
    body = rest[:int(fields.get("content-length", 0))]
    if not fields.get("content-type", "").startswith("application/http"):
        return fields, len(body), body
    http, _, payload = body.partition(b"\r\n\r\n")
    told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    return fields, int(told[1]) if told and fields.get("warc-type") == "revisit" else len(payload), payload


def read_archives(files: DataFrame, split_bytes: int = SPLIT_BYTES, payloads: bool = True) -> DataFrame:
    """One row per record of ``files(path, size)``: ``record_id, record_type, uri, refers_to,
    payload_bytes, payload_digest`` and, if asked for, ``payload``.

    A revisit has no payload; its length and digest are those of the page it refers to.
    """
    splits = (files.where("size > 0")
              .withColumn("start", F.explode(F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(split_bytes).cast("long"))))
              .select("path", "start", F.least("size", F.col("start") + split_bytes).alias("end"))
              .repartition(files.sparkSession.sparkContext.defaultParallelism * 4, "path", "start"))
    names = ["record_id", "record_type", "uri", "refers_to", "payload_bytes", "payload_digest"] + ["payload"] * payloads

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, start, end in zip(batch["path"], batch["start"], batch["end"]):
                store, name = _store(path)
                rows, held = [], 0
                with store.open_input_file(name) as stream:
                    for record in read_members(stream, int(start), int(end)):
                        fields, length, payload = parse_record(record)
                        kind = fields.get("warc-type")
                        digest = (fields.get("warc-payload-digest", "").removeprefix("sha1:") if kind == "revisit"
                                  else payload_digest(payload))
                        row = (fields.get("warc-record-id", "").strip("<>"), kind, fields.get("warc-target-uri"),
                               fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None, length, digest)
                        rows.append((*row, payload) if payloads else row)
                        held += len(payload) * payloads + 200
                        if held > 16 << 20:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                yield pd.DataFrame(rows, columns=names)

    schema = "record_id string, record_type string, uri string, refers_to string, payload_bytes long, payload_digest string"
    return splits.mapInPandas(read, schema + ", payload binary" * payloads)


def archive_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive the crawled pages, then read the archives back: what each page's record holds."""
    files = write_archives(read_table(spark, base_dir, "pages"), run_dir(spark, "warc"))
    page = F.substring_index(F.col("record_id"), ":", -1).cast("long")
    return read_archives(files, payloads=False).select(
        page.alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.substring_index(F.col("refers_to"), ":", -1).cast("long").alias("refers_to"))
