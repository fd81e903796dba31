"""WARC records in ZIP archives that are read by ranges, without extraction.

An archive is a ZIP file whose members are stored, not compressed: a WARC file with
one gzip member per record, and an index with one line per record. A reader parses
the central directory at the end of the file (ZIP64 where sizes need it), finds the
index, and fetches just the byte ranges of the records it wants. Writing and reading
both run in tasks; archives live in a folder that all executors share.
"""

from __future__ import annotations

import gzip
import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bazaarlens.llm.chunks import reliable

ARCHIVE_BYTES = 64 << 20
RANGE_BYTES = 8 << 20
PIECE_BYTES = 32 << 10
DATA, INDEX = "archive/data.warc.gz", "indexes/index.jsonl"
DATE = "2024-01-01T00:00:00Z"
TAIL = 22 + 65535 + 20
RECORDS = "page_id long, url string, record_type string, payload binary, payload_bytes long, payload_digest string, refers_to long"


def name_records(pages: DataFrame, id_col: str, body: str, least_bytes: int) -> DataFrame:
    """Add ``payload_digest`` and ``refers_to``: the smallest id with the same payload, for the others that have it."""
    data = F.encode(F.coalesce(F.col(body), F.lit("")), "UTF-8")
    rows = pages.withColumns({"payload_digest": F.sha2(data, 256), "payload_bytes": F.octet_length(data).cast("long")})
    firsts = rows.filter(F.col("payload_bytes") >= least_bytes).groupBy("payload_digest").agg(F.min(id_col).alias("first"), F.count(F.lit(1)).alias("n"))
    firsts = reliable(firsts.filter("n > 1").drop("n"))
    joined = rows.join(firsts, "payload_digest", "left")
    revisit = F.col("first").isNotNull() & ~F.col("first").eqNullSafe(F.col(id_col))
    return joined.withColumn("refers_to", F.when(revisit, F.col("first"))).drop("first")


def record(page: dict) -> bytes:
    """One WARC record. A revisit keeps the HTTP header but not the payload."""
    body = b"" if page["refers_to"] is not None else (page["body"] or "").encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n".encode()
    head = {
        "WARC-Type": "response" if page["refers_to"] is None else "revisit",
        "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Date": DATE,
        "WARC-Payload-Digest": f"sha256:{page['payload_digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http) + len(body),
    }
    if page["url"] is not None:
        head["WARC-Target-URI"] = quote(page["url"], safe="!#$&'()*+,/:;=?@[]~")
    if page["page_id"] is not None:
        head["X-Page-Id"] = page["page_id"]
    if page["refers_to"] is not None:
        head["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        head["X-Refers-To-Page-Id"] = page["refers_to"]
    lines = "".join(f"{k}: {v}\r\n" for k, v in head.items())
    return f"WARC/1.1\r\n{lines}\r\n".encode() + http + body + b"\r\n\r\n"


def parse(data: bytes) -> dict:
    """The fields of one record; raises ``ValueError`` where the payload does not match its digest."""
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, body = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    size = next(int(line.split(b":")[1]) for line in http.split(b"\r\n") if line.lower().startswith(b"content-length"))
    digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
    whole = fields["WARC-Type"] == "response"
    if whole and (len(body) != size or hashlib.sha256(body).hexdigest() != digest):
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    number = lambda name: int(fields[name]) if name in fields else None
    url = fields.get("WARC-Target-URI")
    return {
        "page_id": number("X-Page-Id"),
        "url": None if url is None else unquote(url),
        "record_type": fields["WARC-Type"],
        "payload": body if whole else None,
        "payload_bytes": size,
        "payload_digest": digest,
        "refers_to": number("X-Refers-To-Page-Id"),
    }


def members(file, size: int) -> dict[str, tuple[int, int]]:
    """Offset and length of the data of each stored member, from the central directory."""
    at = max(0, size - TAIL)
    file.seek(at)
    tail = file.read(size - at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP directory found")
    count, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        file.seek(struct.unpack("<Q", tail[end - 12 : end - 4])[0])
        count, length, start = struct.unpack("<QQQ", file.read(56)[32:56])
    file.seek(start)
    directory, found, at = file.read(length), {}, 0
    for _ in range(count):
        method = struct.unpack("<H", directory[at + 10 : at + 12])[0]
        packed, full, names, extras, comment = struct.unpack("<IIHHH", directory[at + 20 : at + 34])
        offset = struct.unpack("<I", directory[at + 42 : at + 46])[0]
        name = directory[at + 46 : at + 46 + names].decode()
        extra = directory[at + 46 + names : at + 46 + names + extras]
        while len(extra) >= 4:
            kind, width = struct.unpack("<HH", extra[:4])
            if kind == 1:
                wide = iter(struct.unpack(f"<{width // 8}Q", extra[4 : 4 + width // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                offset = next(wide) if offset == 0xFFFFFFFF else offset
            extra = extra[4 + width :]
        at += 46 + names + extras + comment
        if method == 0:
            file.seek(offset + 26)
            found[name] = (offset + 30 + sum(struct.unpack("<HH", file.read(4))), packed)
    return found


def locate(path: str):
    """File system and path of a URI; local paths are URIs without a scheme."""
    return fs.FileSystem.from_uri(path if "://" in path or path.startswith("/") else path.replace("file:", "", 1))


def write_archives(pages: DataFrame, folder: str, id_col: str = "page_id", url: str = "url", body: str = "html", least_bytes: int = 100) -> DataFrame:
    """Write a WARC record per row into ZIP archives below ``folder``: ``path, records``.

    ``folder`` must be storage that all executors reach. Among rows with equal
    payloads of at least ``least_bytes`` the one with the smallest id is stored
    whole, and the others refer to it; where several share that id, each is stored.
    A null body is an empty payload. Null ids and urls stay null; a null id comes
    after all others. The returned list is complete when this function returns;
    files of failed attempts are not on it. No rows give no archives.
    """
    rows = name_records(pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url).alias("url"), F.col(body).alias("body")), "page_id", "body", least_bytes)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pages = (page for batch in batches for page in batch.to_pylist())
        page = next(pages, None)
        while page is not None:
            path = f"{folder}/{uuid.uuid4().hex}.wacz"
            system, place = locate(path)
            system.create_dir(place.rsplit("/", 1)[0], recursive=True)
            index, at = [], 0
            with system.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(DATA, "w", force_zip64=True) as warc:
                    while page is not None and at < ARCHIVE_BYTES:
                        data = gzip.compress(record(page), 1, mtime=0)
                        warc.write(data)
                        index.append(json.dumps({"offset": at, "length": len(data)}))
                        at += len(data)
                        page = next(pages, None)
                archive.writestr(INDEX, "\n".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [len(index)]}, pa.schema([("path", pa.string()), ("records", pa.int64())]))

    return reliable(rows.mapInArrow(write, "path string, records long"))


def read_archives(paths: DataFrame) -> DataFrame:
    """Every record of the archives named in ``path``, by range reads.

    Returns ``page_id``, ``url``, ``record_type`` (response or revisit),
    ``payload`` (null for revisits), ``payload_bytes``, ``payload_digest`` (of the
    full payload, in both cases) and ``refers_to``.
    """

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column("path").to_pylist():
                system, place = locate(path)
                with system.open_input_file(place) as file:
                    stored = members(file, file.size())
                    file.seek(stored[INDEX][0])
                    index = [json.loads(line) for line in file.read(stored[INDEX][1]).splitlines()]
                ranges: list[list[int]] = []
                for entry in index:
                    if not ranges or ranges[-1][1] + entry["length"] > RANGE_BYTES:
                        ranges.append([stored[DATA][0] + entry["offset"], 0])
                    ranges[-1][1] += entry["length"]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([path] * len(ranges)), pa.array([r[0] for r in ranges], pa.int64()), pa.array([r[1] for r in ranges], pa.int64())],
                    names=["path", "start", "length"],
                )

    def fetch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                system, place = locate(part["path"])
                with system.open_input_file(place) as file:
                    file.seek(part["start"])
                    data = file.read(part["length"])
                found = []
                at = 0
                while at < len(data):
                    member, parts = zlib.decompressobj(31), []
                    while not member.eof:
                        parts.append(member.decompress(data[at : at + PIECE_BYTES]))
                        at += PIECE_BYTES
                    at = min(at, len(data)) - len(member.unused_data)
                    found.append(parse(b"".join(parts)))
                yield pa.RecordBatch.from_pylist(found, schema)

    schema = pa.schema(
        [("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("payload", pa.binary())]
        + [("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("refers_to", pa.int64())]
    )
    planned = reliable(paths.select("path").mapInArrow(plan, "path string, start long, length long"))
    tasks = max(1, min(planned.count(), int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))))
    return planned.repartition(tasks).mapInArrow(fetch, RECORDS)
