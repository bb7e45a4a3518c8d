"""Web pages in WARC archives with a two-level capture index.

Pages are sorted by URL, with the host's labels in reverse order, and written
as one compressed record each.  Beside every archive lies its index: sorted
lines with the place of each record, in compressed blocks.  A small directory
holds the first key of every block, so a lookup searches the directory, then
one block, and then reads just the bytes of one record.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import uuid
from bisect import bisect_left
from datetime import datetime, timezone
from functools import lru_cache

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.support import stored
from pitwall.session import checkpoint_dir
from pitwall.sources.tables import read_table

REVISIT_BYTES = 100
"""Shortest payload that is stored once and referred to by its copies."""
BLOCK_CAPTURES = 1_000
DIRECTORY_BLOCKS = 50_000
"""Most blocks an index may have; larger collections get longer blocks."""
KEY_LENGTH = 500
"""Characters of a URL that take part in its sort key; a hash of the whole URL stands beside it in the index."""
ARCHIVE_BYTES = 1_000_000_000

_HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"


def url_key(url: Column) -> Column:
    """Sort key of a URL: host labels in reverse order, then the rest, without the scheme."""
    rest = F.regexp_replace(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(rest, r"^([^/?#]*)", 1))
    tail = F.regexp_extract(rest, r"(?s)^[^/?#]*(.*)", 1)
    return F.left(F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), tail), F.lit(KEY_LENGTH))


def record_urn(page: str) -> str:
    """Record id of a page, made from its own id."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_OID, page)}>"


def warc_record(page: str, url: str | None, payload: bytes, captured: str, refers_to: str | None) -> bytes:
    """One record: a response with the payload, or a revisit that refers to the page with the same payload."""
    block = _HTTP if refers_to is not None else _HTTP + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": record_urn(page),
        "WARC-Date": captured,
        "WARC-Target-URI": None if url is None else "".join(c if c > " " else f"%{ord(c):02X}" for c in url),
        "WARC-Payload-Digest": f"sha256:{hashlib.sha256(payload).hexdigest()}",
        "WARC-Refers-To": None if refers_to is None else record_urn(refers_to),
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.1\r\n" + head.encode("utf-8", "replace") + b"\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields and payload of a record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode("utf-8").split("\r\n")[1:])
    return fields, rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")[2]


def _folder(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if ":/" in path else (fs.LocalFileSystem(), path)


def _write(folder: str, captured: str, block_captures: int):
    """Function that writes sorted pages to new archives and returns the directory rows of their index."""

    def write(frames):
        files, root = _folder(folder)
        archive = index = None
        lines: list[list] = []
        rows: list[tuple] = []

        def close_block():
            if lines:
                block = gzip.compress("\n".join(json.dumps(x) for x in lines).encode(), 6, mtime=0)
                rows.append((lines[0][0], lines[0][1], name, index.tell(), len(block)))
                index.write(block)
                lines.clear()

        for frame in frames:
            for page, key, url, url_hash, html, refers_to, refers_key in frame.itertuples(index=False, name=None):
                if archive is None:
                    name = uuid.uuid4().hex
                    archive = files.open_output_stream(f"{root}/{name}.warc.gz", compression=None)
                    index = files.open_output_stream(f"{root}/{name}.cdx.gz", compression=None)
                payload = html.encode("utf-8", "replace")
                record = gzip.compress(warc_record(page, url, payload, captured, refers_to), 6, mtime=0)
                digest = hashlib.sha256(payload).hexdigest()
                lines.append([key, page, url_hash, digest, archive.tell(), len(record), refers_to, refers_key])
                archive.write(record)
                if len(lines) >= block_captures:
                    close_block()
                if archive.tell() > ARCHIVE_BYTES:
                    close_block()
                    archive.close()
                    index.close()
                    archive = None
        if archive is not None:
            close_block()
            archive.close()
            index.close()
        yield pd.DataFrame(rows, columns=["key", "page", "file", "offset", "length"])

    return write


def write_archives(pages: DataFrame, folder: str, id_column: str = "page_id", url_column: str = "url", html_column: str = "html", captured: datetime | None = None) -> DataFrame:
    """Write every page as a WARC record below ``folder`` and return the directory of the capture index.

    Of pages with equal payloads of at least 100 bytes the one with the
    lowest id is a response, and the others are revisits of it; shorter
    payloads are always responses.  Null texts and ids count as empty.  Every
    row has a record of its own, also where ids, URLs or whole rows repeat.  A
    task that is run again writes new files; only those of its finished run
    are in the directory.
    """
    date = (captured or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    html = F.coalesce(F.col(html_column), F.lit(""))
    made = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"), html.alias("html"), url_key(F.col(url_column)).alias("key"))
    digest = F.when(F.octet_length("html") >= REVISIT_BYTES, F.sha2("html", 256)).otherwise(F.concat(F.lit("page "), F.xxhash64("id", "url")))
    keyed = made.where(F.octet_length("html") >= REVISIT_BYTES).select(F.sha2("html", 256).alias("digest"), "id", "key")
    first = stored(keyed.groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct(F.col("id").isNull(), "id", "key")).alias("first")).where("n > 1"))
    joined = made.withColumn("digest", digest).join(first.select("digest", "first"), "digest", "left")
    other = ~F.col("first.id").eqNullSafe(F.col("id"))
    text = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    blocks = max(BLOCK_CAPTURES, -(-pages.count() // DIRECTORY_BLOCKS))
    ordered = joined.select(
        text("id").alias("page"), "key", "url", F.xxhash64("url").alias("url_hash"), "html",
        F.when(F.col("first").isNotNull() & other, text("first.id")).alias("refers_to"), F.when(F.col("first").isNotNull() & other, F.col("first.key")).alias("refers_key"),
    ).repartitionByRange("key", "page").sortWithinPartitions("key", "page")
    return stored(ordered.mapInPandas(_write(folder, date, blocks), "key string, page string, file string, offset long, length long"))


class CaptureIndex:
    """Finds records by URL key and page id in the archives of one folder."""

    def __init__(self, folder: str, directory: list[tuple]):
        self.files, self.root = _folder(folder)
        self.directory = sorted(directory)
        self.firsts = [row[:2] for row in self.directory]
        self.block = lru_cache(8)(self._block)
        self.payload = lru_cache(8)(self._payload)

    def _bytes(self, name: str, offset: int, length: int) -> bytes:
        with self.files.open_input_file(f"{self.root}/{name}") as file:
            return gzip.decompress(file.read_at(length, offset))

    def _block(self, place: int) -> list[list]:
        _, _, name, offset, length = self.directory[place]
        return [json.loads(line) for line in self._bytes(f"{name}.cdx.gz", offset, length).split(b"\n")]

    def find(self, key: str, page: str):
        """Yield archive name and index line of every capture under a key and page id, in order."""
        place = bisect_left(self.firsts, (key, page))
        lines = self.block(place - 1) if place else []
        for line in lines[bisect_left(lines, [key, page], key=lambda x: x[:2]) :]:
            if line[:2] != [key, page]:
                break
            yield self.directory[place - 1][2], line
        while place < len(self.firsts) and self.firsts[place] == (key, page):
            for line in self.block(place):
                if line[:2] != [key, page]:
                    return
                yield self.directory[place][2], line
            place += 1

    def _payload(self, key: str, page: str, digest: str) -> bytes:
        """Payload with this digest of a page that revisits refer to."""
        name, line = next((name, line) for name, line in self.find(key, page) if line[3] == digest and line[6] is None)
        return self._record(name, line)[1]

    def _record(self, name: str, line: list) -> tuple[dict[str, str], bytes]:
        return parse_record(self._bytes(f"{name}.warc.gz", line[4], line[5]))

    def read(self, key: str, page: str, url_hash: int):
        """Yield record type, full payload, and the id of the page that a revisit refers to, for every capture."""
        found = False
        for name, line in self.find(key, page):
            if line[2] == url_hash:
                found = True
                fields, payload = self._record(name, line)
                if fields["WARC-Type"] == "revisit":
                    payload = self.payload(line[7], line[6], line[3])
                yield fields["WARC-Type"], payload, line[6]
        if not found:
            raise KeyError((key, page))


def read_captures(wanted: DataFrame, folder: str, directory: DataFrame, id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Read the records of the ``wanted`` pages, by id and URL, back through the capture index.

    Returns the id column, ``record_type``, ``refers_to`` and the full
    ``payload``, also for revisits: one row for every record of these pages,
    however often ``wanted`` names them.  A page that was never written is an
    error.  The directory, at most 50,000 short rows and one more for every
    writing task, is sent to the tasks.
    """
    blocks = [tuple(row) for row in directory.collect()]
    shared = wanted.sparkSession.sparkContext.broadcast(blocks)
    kind = wanted.schema[id_column].dataType.simpleString()

    def read(frames):
        index = CaptureIndex(folder, shared.value)
        for frame in frames:
            for start in range(0, len(frame), 256):
                part = frame.iloc[start : start + 256]
                captures = [(page, *record) for key, page, url_hash in part.itertuples(index=False, name=None) for record in index.read(key, page, url_hash)]
                yield pd.DataFrame(captures, columns=["page", "record_type", "payload", "refers_to"])

    asked = wanted.select(
        url_key(F.col(url_column)).alias("key"), F.coalesce(F.col(id_column).cast("string"), F.lit("")).alias("page"), F.xxhash64(url_column).alias("url_hash")
    ).distinct()
    # One task for each index block: the rows asked for are small, but not what they bring back.
    found = asked.repartitionByRange(max(1, len(blocks)), "key", "page").sortWithinPartitions("key", "page").mapInPandas(read, "page string, record_type string, payload binary, refers_to string")
    back = lambda c: F.nullif(F.col(c), F.lit("")).cast(kind)
    return found.select(back("page").alias(id_column), "record_type", back("refers_to").alias("refers_to"), "payload")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the ``pages`` table to WARC archives below the shared checkpoint folder and list what reads back."""
    folder = f"{checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    files, root = _folder(folder)
    files.create_dir(root, recursive=True)
    pages = read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    captures = read_captures(pages, folder, write_archives(pages, folder))
    return captures.select("page_id", F.octet_length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest"), "record_type", "refers_to")
