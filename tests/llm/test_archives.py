import base64
import hashlib
import io
import struct
import zipfile
import zlib

import pyarrow as pa
import pytest

from claimlens.llm.archives import WARC_MEMBER, directory, read_packages, record_ranges, with_revisits, write_packages

DATE = "2024-01-31T00:00:00Z"
CAPTURES = [
    (1, "http://a/", b"same"), (2, "http://b/\r\nX: y", b"same"), (3, None, b""), (4, "http://d/", None),
    (5, "http://é/", "é\r\n\r\nx".encode()), (6, "http://f/", b"same"), (7, "http://g/", bytes(300_000)),
    (7, "http://g/", bytes(300_000)), (None, "http://h/", b"same"),
]


def captures(spark, rows=CAPTURES):
    return spark.createDataFrame(rows, "id bigint, url string, payload binary")


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload or b"").digest()).decode()


def test_round_trip(spark, tmp_path):
    packages = write_packages(with_revisits(captures(spark)), f"file://{tmp_path}", DATE, max_bytes=200)
    rows = read_packages(packages, range_bytes=300).collect()
    found = sorted((row.record_id, row.record_type, row.refers_to, row.payload_digest, row.payload_bytes, row.intact) for row in rows)
    expected = []
    for number, _, payload in CAPTURES:
        newest = max((n for n, _, p in CAPTURES if n and (p or b"") == (payload or b"")))
        revisit = number is not None and number < newest
        name = "urn:capture:" + ("" if number is None else str(number))
        refers = f"urn:capture:{newest}" if revisit else None
        expected.append((name, "revisit" if revisit else "response", refers, digest(payload), len(payload or b""), None if revisit else True))
    assert found == sorted(expected)
    assert {row.record_id: row.payload for row in rows if row.payload}["urn:capture:5"] == CAPTURES[4][2]
    assert {row.url for row in rows if row.record_id == "urn:capture:2"} == {"http://b/%0D%0AX: y"}


def test_small_payloads_are_stored_each_time(spark):
    rows = with_revisits(captures(spark), min_bytes=5).collect()
    assert [row.id for row in rows if row.refers_to] == []


def test_empty_table(spark, tmp_path):
    packages = write_packages(with_revisits(captures(spark, [])), f"file://{tmp_path}", DATE)
    assert read_packages(packages).count() == 0


def zip_file(members, **settings):
    held = io.BytesIO()
    with zipfile.ZipFile(held, "w", **settings) as package:
        for name, data in members.items():
            package.writestr(name, data)
        package.comment = b"a comment"
    return held.getvalue()


def test_directory_equals_that_of_the_standard_library():
    data = zip_file({"archive/a.warc.gz": b"x" * 500, "é.txt": b"", "indexes/i.cdx": b"y"})
    with zipfile.ZipFile(io.BytesIO(data)) as package:
        expected = {i.filename: (i.compress_type, i.compress_size, i.file_size, i.header_offset) for i in package.infolist()}
    assert directory(pa.BufferReader(data)) == expected


def test_zip64_directory():
    """A package whose counts, sizes and places stand in ZIP64 records only."""
    name, body = b"archive/a.warc.gz", b"data"
    local = struct.pack("<4s5H3I2H", b"PK\x03\x04", 45, 0, 0, 0, 0, zlib.crc32(body), 4, 4, len(name), 0) + name + body
    extra = struct.pack("<HH3Q", 1, 24, 4, 4, 0)
    full = 0xFFFFFFFF
    entry = struct.pack("<4s6H3I5H2I", b"PK\x01\x02", 45, 45, 0, 0, 0, 0, zlib.crc32(body), full, full, len(name), len(extra), 0, 0, 0, 0, full)
    entry += name + extra
    end = struct.pack("<4sQ2H2I4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 1, 1, len(entry), len(local))
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, len(local) + len(entry), 1)
    last = struct.pack("<4s4H2IH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, full, full, 0)
    file = pa.BufferReader(local + entry + end + locator + last)
    assert directory(file) == {name.decode(): (0, 4, 4, 0)}
    assert [*record_ranges(file, 100)] == [(30 + len(name), 4)]


def test_packages_that_cannot_be_read_in_place_are_refused():
    with pytest.raises(ValueError, match="compressed"):
        [*record_ranges(pa.BufferReader(zip_file({WARC_MEMBER: b"x" * 99}, compression=zipfile.ZIP_DEFLATED)), 10)]
    with pytest.raises(ValueError, match="not a ZIP"):
        directory(pa.BufferReader(b"plain text"))


def test_a_record_of_two_indexes_is_read_once():
    entries = b"".join(
        b'com,a)/ 2020 {"filename": "a.warc.gz", "offset": "%d", "length": "%d"}\n' % place for place in ((0, 40), (40, 60))
    )
    data = zip_file({"archive/a.warc.gz": b"x" * 100, "indexes/one.cdx": entries, "indexes/two.cdxj": entries})
    assert [length for _, length in record_ranges(pa.BufferReader(data), 10)] == [40, 60]


def test_longest_comment_before_a_zip64_directory():
    """The locator stands before the end record, which the longest comment follows."""
    entries = struct.pack("<4sQ2H2I4Q", b"PK\x06\x06", 44, 45, 45, 0, 0, 0, 0, 0, 0)
    locator = struct.pack("<4sIQI", b"PK\x06\x07", 0, 0, 1)
    last = struct.pack("<4s4H2IH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0xFFFF)
    assert directory(pa.BufferReader(entries + b"z" * 70_000 + locator + last + b"c" * 0xFFFF)) == {}
