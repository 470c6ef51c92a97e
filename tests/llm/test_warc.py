"""Legacy archives to WARC and back. Pages and archives are made up for these tests."""

import gzip
import hashlib
import io
import zlib
from base64 import b32encode

import pytest

from riskloom.llm import warc

V1 = b"URL IP-address Archive-date Content-type Archive-length"
V2 = b"URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length"


def _archive(version, records):
    about = b"%d 0 test\n%s\n" % (version, V2 if version == 2 else V1)
    more = b"200 - - 0 x " if version == 2 else b""
    parts = [b"filedesc://x.arc 0.0.0.0 20080102030405 text/plain %s%d\n%s\n" % (more, len(about), about)]
    for url, block in records:
        parts.append(b"%s 192.0.2.7 20080102030405 text/html %s%d\n%s\n" % (url, more, len(block), block))
    return b"".join(parts)


def _page(key, payload):
    head = b"HTTP/1.1 200 OK\r\n" + (b"x-record-key: %d\r\n" % key if key is not None else b"") + b"\r\n"
    return b"http://example.org/a b", head + payload


def test_round_trip(spark, tmp_path):
    tricky = b"WARC/1.1\r\n\r\n\r\nfiledesc://no 1\n\xff\x00\xe9 latin"
    pages = [(1, b"same"), (5, b"same"), (3, b"same"), (2, b""), (4, b""), (6, tricky), (None, b"same"), (7, b"x" * 100_000), (8, b"8"), (8, b"8")]
    archives = [("a.arc", _archive(1, [_page(*p) for p in pages[:4]])), ("b.arc.gz", gzip.compress(_archive(2, [_page(*p) for p in pages[4:7]]))),
                ("c.arc.gz", b"".join(map(gzip.compress, (_archive(2, []), _archive(1, [_page(*p) for p in pages[7:]]))))),
                ("d.arc", _archive(1, [(b"dns:example.org", b"192.0.2.9")])), ("e.arc", b""), ("f.arc", None)]
    out = str(tmp_path / "warc")
    warc.convert_archives(spark.createDataFrame([(p, None if c is None else bytearray(c)) for p, c in archives], "path string, content binary"), out)
    digest = lambda data: b32encode(hashlib.sha1(data).digest()).decode()
    first = {b"same": 5, b"": 4, b"8": 8}
    want = [(k, len(p), digest(p), "response" if first.get(p, k) == k else "revisit", None if first.get(p, k) == k else first[p]) for k, p in pages[:-1]]
    want += [(8, 1, digest(b"8"), "revisit", 8), (None, 9, digest(b"192.0.2.9"), "resource", None)]
    assert sorted(map(str, map(tuple, warc.read_archives(spark, out).collect()))) == sorted(map(str, want))
    kinds = []
    for file in (tmp_path / "warc").glob("*.warc.gz"):
        rest = file.read_bytes()
        while rest:
            member = zlib.decompressobj(31)
            (fields, _), = warc.warc_records(io.BytesIO(member.decompress(rest)))
            kinds.append(fields["WARC-Type"])
            rest = member.unused_data
    assert len(kinds) == len(want)


def test_files_are_limited_by_bytes(spark, tmp_path):
    pages = [(i, b"%d " % i * 20_000) for i in range(40)]
    archives = spark.createDataFrame([("a.arc", bytearray(_archive(1, [_page(*p) for p in pages])))], "path string, content binary")
    out = tmp_path / "warc"
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        warc.convert_archives(archives, str(out), file_bytes=100_000)
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len([*out.glob("*.warc.gz")]) > 8 and warc.read_archives(spark, str(out)).count() == 40


def test_every_record_is_a_gzip_member_of_its_own():
    for size in (0, 5, (1 << 24) - 1, 1 << 24, (1 << 24) + 5):
        member = zlib.decompressobj(31)
        assert len(member.decompress(warc.packed(b"x" * size) + b"\0")) == size
        assert member.eof and member.unused_data in (b"", warc.NO_RECORD)


def test_versions_name_their_fields():
    for version in (1, 2):
        (_, fields, block), = warc.arc_records(_archive(version, [(b"http://example.org/a b", b"body")]))
        assert fields[b"URL"] == b"http://example.org/a b" and fields[b"Archive-date"] == b"20080102030405" and block == b"body"
        assert (fields.get(b"Result-code") == b"200") == (version == 2)


def test_broken_lengths_are_reported():
    whole = _archive(1, [(b"http://example.org/", b"body")])
    for broken in (whole[:-3], whole.replace(b" 4\n", b" four\n"), b"no archive"):
        with pytest.raises(ValueError, match="no ARC record at byte"):
            list(warc.arc_records(broken))
