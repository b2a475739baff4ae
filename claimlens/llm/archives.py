"""Web archives in ZIP packages: WARC records that are read in place.

A package is a ZIP file with two stored (uncompressed) members: a WARC file of
separately compressed records, and an index with the place of each record.  As
the members are stored, a record can be read with one range request on the
package.  The reader finds the members through the ZIP directory, splits the
records into ranges and reads these in parallel, so one large package keeps
many tasks busy.

Packages lie in any file system that ``pyarrow.fs`` opens by URI.
"""

from __future__ import annotations

import base64
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimlens.session import materialize

WARC_MEMBER, INDEX_MEMBER = "archive/pages.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_TYPE = (
    "record_id string, record_type string, url string, refers_to string, "
    "payload_digest string, payload_bytes bigint, intact boolean, payload binary"
)


# ---------------------------------------------------------------- writing


def with_revisits(captures: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Adds ``digest`` and ``refers_to`` to (id, url, payload).

    Of captures with equal payloads of at least ``min_bytes`` bytes, the one
    with the largest id keeps the payload and the others refer to it; smaller
    payloads refer to nothing.  A null payload is empty; captures without an id
    refer to nothing.
    """
    captures = captures.select("id", "url", F.coalesce("payload", F.lit(b"")).alias("payload"))
    captures = captures.withColumn("digest", F.unhex(F.sha1("payload")))
    large = captures.where(F.octet_length("payload") >= min_bytes)
    groups = large.groupBy("digest").agg(F.max("id").alias("newest"), F.count("*").alias("n"))
    # Stored, so that its size is known: mostly it is small enough to spare the payloads a shuffle.
    repeated = materialize(groups.where("n > 1").drop("n"), "repeated-payloads")
    refers_to = F.when(F.col("id") < F.col("newest"), F.col("newest")).alias("refers_to")
    return captures.join(repeated, "digest", "left").select("id", "url", "payload", "digest", refers_to)


def write_packages(captures: DataFrame, folder: str, date: str, max_bytes: int = 1 << 30) -> DataFrame:
    """Writes (id, url, payload, digest, refers_to) into packages; returns their paths.

    Every task writes packages of its own, a new one after each ``max_bytes`` of
    payload.  A repeated task writes new files, and only those of successful
    tasks are returned.  ``date`` is the capture date, as ``2024-01-31T00:00:00Z``.
    """

    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = pyarrow.fs.FileSystem.from_uri(folder)
        system.create_dir(root, recursive=True)
        rows = (row for batch in batches for row in zip(*batch.columns))
        row = next(rows, None)
        while row:
            name = f"{uuid.uuid4().hex}.wacz"
            with system.open_output_stream(f"{root}/{name}") as file, zipfile.ZipFile(file, "w") as package:
                index, at = [], 0
                with package.open(WARC_MEMBER, "w", force_zip64=True) as member:
                    while row and at < max_bytes:
                        capture = dict(zip(("id", "url", "payload", "digest", "refers_to"), (x.as_py() for x in row)))
                        record = _gzip(warc_record(capture, date))
                        member.write(record)
                        entry = {"url": capture["url"], "offset": at, "length": len(record), "filename": WARC_MEMBER}
                        index.append(json.dumps(entry))
                        at += len(record)
                        row = next(rows, None)
                package.writestr(INDEX_MEMBER, "\n".join(index))
            yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{name}"])], ["path"])

    columns = captures.select("id", "url", "payload", "digest", "refers_to")
    return materialize(columns.mapInArrow(written, "path string"), "packages")


def _gzip(data: bytes) -> bytes:
    press = zlib.compressobj(4, wbits=31)
    return press.compress(data) + press.flush()


def warc_record(capture: dict, date: str) -> bytes:
    """One response or revisit record."""
    revisit = capture["refers_to"] is not None
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:capture:{_line(capture['id'])}>",
        "WARC-Date": date,
        "WARC-Target-URI": _line(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(capture['digest']).decode()}",
        "Content-Type": "application/http;msgtype=response",
    }
    if revisit:
        fields |= {"WARC-Refers-To": f"<urn:capture:{_line(capture['refers_to'])}>", "WARC-Profile": REVISIT_PROFILE}
    payload = capture["payload"]
    block = _head("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)})
    block += b"" if revisit else payload
    return _head("WARC/1.1", fields | {"Content-Length": len(block)}) + block + b"\r\n\r\n"


def _line(value) -> str:
    """A header value on one line; null becomes empty."""
    return "" if value is None else str(value).replace("\r", "%0D").replace("\n", "%0A")


def _head(first: str, fields: dict) -> bytes:
    return "\r\n".join([first, *(f"{name}: {value}" for name, value in fields.items()), "", ""]).encode()


# ---------------------------------------------------------------- reading


def read_packages(
    packages: DataFrame, payloads: bool = True, range_bytes: int = 4 << 20, ranges_per_task: int = 4
) -> DataFrame:
    """All WARC records of the packages in column ``path``.

    ``payload_digest`` and ``payload_bytes`` are those of the full payload,
    also for revisits, which hold none.  ``intact`` says whether a stored
    payload has its digest (null for revisits).  Without ``payloads`` the
    column ``payload`` is null.  A package without an index is read in whole.
    """

    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                system, name = pyarrow.fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    ranges = list(record_ranges(file, range_bytes))
                starts, lengths = zip(*ranges) if ranges else ((), ())
                columns = [pa.array([path] * len(ranges), pa.string()), pa.array(starts, pa.int64()), pa.array(lengths, pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["path", "start", "length"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start, length in zip(*(column.to_pylist() for column in batch.columns)):
                system, name = pyarrow.fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    held, size = [], 0
                    for record in gzip_members(file, start, length):
                        row = parsed_record(record)
                        size += len(record)
                        held.append(row if payloads else row | {"payload": None})
                        if size > range_bytes:
                            yield _records(held)
                            held, size = [], 0
                    if held:
                        yield _records(held)

    found = packages.select("path").mapInArrow(located, "path string, start bigint, length bigint")
    ranges = materialize(found, "record-ranges")
    # The rows are tiny but what they stand for is not, so their number sets the number of tasks.
    tasks = max(1, -(-ranges.count() // ranges_per_task))
    return ranges.repartition(tasks, "path", "start").mapInArrow(read, RECORD_TYPE)


_RECORD_SCHEMA = pa.schema(
    [(name, pa.string()) for name in ("record_id", "record_type", "url", "refers_to", "payload_digest")]
    + [("payload_bytes", pa.int64()), ("intact", pa.bool_()), ("payload", pa.binary())]
)


def _records(rows: list[dict]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, schema=_RECORD_SCHEMA)


def directory(file) -> dict[str, tuple[int, int, int, int]]:
    """(method, compressed size, size, place of its header) of each member, from the ZIP directory.

    Follows the ZIP64 records where a count, size or place needs more than its
    short field.
    """
    size = file.size()
    tail_at = max(0, size - 65577)  # the ZIP64 locator, the end record and the longest comment
    tail = _at(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file: no end record")
    count, length, start = struct.unpack_from("<HII", tail, end + 10)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (wide_end,) = struct.unpack_from("<Q", tail, end - 12)
        count, length, start = struct.unpack_from("<QQQ", _at(file, wide_end, 56), 32)
    entries, at, members = _at(file, start, length), 0, {}
    for _ in range(count):
        if entries[at : at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        (method,) = struct.unpack_from("<H", entries, at + 10)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", entries, at + 20)
        (header,) = struct.unpack_from("<I", entries, at + 42)
        name = entries[at + 46 : at + 46 + name_size].decode("utf-8", "replace")
        extra = entries[at + 46 + name_size : at + 46 + name_size + extra_size]
        full, packed, header = _wide(extra, [full, packed, header])
        members[name] = method, packed, full, header
        at += 46 + name_size + extra_size + comment_size
    return members


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Values whose short field is full stand, in this order, in the ZIP64 extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if value == 0xFFFFFFFF else value for value in values]
        at += 4 + size
    return values


def _at(file, start: int, length: int) -> bytes:
    file.seek(start)
    return file.read(length)


def _data_start(file, header: int) -> int:
    """Where a member's data begin: behind its own header, whose extra field may differ from the directory's."""
    name_size, extra_size = struct.unpack("<HH", _at(file, header + 26, 4))
    return header + 30 + name_size + extra_size


def record_ranges(file, range_bytes: int) -> Iterator[tuple[int, int]]:
    """(start, length) of neighbouring records in the package, about ``range_bytes`` each."""
    members = directory(file)
    indexed: dict[str, set[tuple[int, int]]] = {}  # several indexes may list a record
    for name, (method, packed, _, header) in members.items():
        if name.startswith("indexes/") and ".cdx" in name and packed:
            lines = _at(file, _data_start(file, header), packed)
            if method == 8:
                lines = zlib.decompress(lines, wbits=-15)
            if name.endswith(".gz"):
                lines = b"".join(gzip_members(pa.BufferReader(lines), 0, len(lines)))
            for line in lines.splitlines():
                entry = json.loads(line[line.index(b"{") :])
                target = entry["filename"] if entry["filename"] in members else f"archive/{entry['filename']}"
                indexed.setdefault(target, set()).add((int(entry["offset"]), int(entry["length"])))
    for name, (method, packed, _, header) in members.items():
        if not name.startswith("archive/") or not packed:
            continue
        if method:
            raise ValueError(f"{name} is compressed in its package and can't be read in place")
        begin, open_at, open_to = _data_start(file, header), 0, 0
        for offset, length in sorted(indexed.get(name, [(0, packed)])):
            if offset != open_to or open_to - open_at >= range_bytes:
                if open_to > open_at:
                    yield begin + open_at, open_to - open_at
                open_at = offset
            open_to = offset + length
        yield begin + open_at, open_to - open_at


def gzip_members(file, start: int, length: int, step: int = 1 << 20) -> Iterator[bytes]:
    """The content of each gzip member in a range of the file."""
    file.seek(start)
    rest, unzip, parts = b"", zlib.decompressobj(wbits=31), []
    while rest or length:
        if not rest:
            rest = file.read(min(step, length))
            if not rest:
                raise ValueError("the package ends within a record")
            length -= len(rest)
        parts.append(unzip.decompress(rest))
        rest = unzip.unused_data
        if unzip.eof:
            yield b"".join(parts)
            unzip, parts = zlib.decompressobj(wbits=31), []


def parsed_record(record: bytes) -> dict:
    """One WARC record as a row."""
    import hashlib

    head, _, rest = record.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    revisit = fields["warc-type"] == "revisit"
    own = None if revisit else base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "record_id": fields["warc-record-id"].strip("<>"),
        "record_type": fields["warc-type"],
        "url": fields.get("warc-target-uri"),
        "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
        "payload_digest": digest or own,
        "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
        "intact": None if revisit else digest in ("", own),
        "payload": None if revisit else payload,
    }


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(b":") for line in head.split(b"\r\n")[1:])
    return {name.decode().lower(): value.strip().decode("utf-8", "replace") for name, _, value in lines}


def capture_number(record: str):
    """The number in a record id that ``write_packages`` gave."""
    return F.expr(f"try_cast(substring_index({record}, ':', -1) as bigint)")
