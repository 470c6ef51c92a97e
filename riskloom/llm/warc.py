"""Legacy ARC archives to WARC.

An ARC file is a run of records, each a header line and as many bytes as the
line declares. The first record names the fields of the header lines, which
differ by version. Each record becomes a WARC record with an identifier,
timestamp, type and digests made from what the line and the content say; of
equal payloads one is stored, and the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import math
import uuid
from collections.abc import Iterator
from datetime import datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riskloom.llm.texts import map_batches, staged
from riskloom.session import list_files

#: Header lines of version 1, until an archive's first record says what it has.
ARC_FIELDS = [b"URL", b"IP-address", b"Archive-date", b"Content-type", b"Archive-length"]
NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:arc-record")
#: HTTP header that carries a record's number in the table it came from.
KEY_HEADER = "X-Record-Key"
NO_RECORD = gzip.compress(b"", mtime=0)
PARSED = {"key": pa.int64(), "id": pa.string(), "digest": pa.string(), "size": pa.int64(), "url": pa.string(), "ip": pa.string(),
          "date": pa.string(), "kind": pa.string(), "mime": pa.string(), "block_digest": pa.string(), "head_digest": pa.string(),
          "head": pa.binary(), "payload": pa.binary()}
IDENTITY = ("key", "id", "digest", "size")


def sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def opened(content: bytes) -> BinaryIO:
    """The content of a file that may be gzipped, as one member or one for each record, to be read in pieces."""
    raw = io.BytesIO(content)
    return gzip.GzipFile(fileobj=raw) if content[:2] == b"\x1f\x8b" else raw


def arc_records(content: bytes) -> Iterator[tuple[int, dict[bytes, bytes], bytes]]:
    """(offset, header fields, content) of every record but those that describe the archive."""
    fields, at = ARC_FIELDS, 0
    while at < len(content):
        if content[at:at + 1] in b"\r\n":
            at += 1
            continue
        end = content.find(b"\n", at)
        line = content[at:end].rstrip(b"\r") if end >= 0 else b""
        about = line.startswith(b"filedesc://")
        # Addresses may have spaces, so fields count from the right.
        values = line.rsplit(b" ", len(fields) - 1) if not about else [line.split(b" ")[0], line.rsplit(b" ", 1)[-1]]
        if not values[-1].isdigit() or not about and len(values) < len(fields) or end + 1 + int(values[-1]) > len(content):
            raise ValueError(f"no ARC record at byte {at}: {line[:200]!r}")
        block = content[end + 1:end + 1 + int(values[-1])]
        if about:
            fields = block.split(b"\n")[1].split()
        else:
            yield at, dict(zip(fields, values)), block
        at = end + 1 + len(block)


def _parsed(path: str, content: bytes, whole: bool) -> Iterator[tuple]:
    for at, fields, block in arc_records(opened(content).read()):
        http = block.startswith(b"HTTP/")
        head, gap, payload = block.partition(b"\r\n\r\n") if http else (b"", b"", block)
        found = [x.split(b":", 1)[1] for x in head.split(b"\r\n") if x.lower().startswith(KEY_HEADER.lower().encode() + b":")]
        identity = (int(found[0]) if found else None, str(uuid.uuid5(NAMESPACE, f"{path} {at}")), sha1(payload), len(payload))
        if whole:
            url, ip, date, mime = (fields[name].decode("utf-8", "replace") for name in ARC_FIELDS[:4])
            stamp = datetime.strptime(date[:14].ljust(14, "0"), "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
            yield (*identity, url, ip, stamp, "response" if http else "resource",
                   "application/http; msgtype=response" if http else mime, sha1(block), sha1(head + gap), head + gap, payload)
        else:
            yield identity


def parse_archives(archives: DataFrame, whole: bool = True) -> DataFrame:
    """The records of ``archives`` (path, content), a row each; without ``whole`` only what identifies them."""
    columns = {name: kind for name, kind in PARSED.items() if whole or name in IDENTITY}

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(*batch.columns):
                if rows := list(_parsed(path.as_py(), content.as_py() or b"", whole)):
                    yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), columns.values())], list(columns))

    names = {pa.int64(): "bigint", pa.string(): "string", pa.binary(): "binary"}
    return map_batches(archives.select("path", "content"), work, T.StructType.fromDDL(
        ", ".join(f"{name} {names[kind]}" for name, kind in columns.items())))


def _warc() -> Column:
    """The WARC record of each row."""
    revisit = F.col("id") != F.col("first.id")
    line = lambda name, value: F.concat(F.lit(f"{name}: "), value.cast("string"), F.lit("\r\n"))
    block = F.when(revisit, F.col("head")).otherwise(F.concat("head", "payload"))
    header = F.concat(
        F.lit("WARC/1.1\r\n"), line("WARC-Type", F.when(revisit, "revisit").otherwise(F.col("kind"))),
        line("WARC-Record-ID", F.format_string("<urn:uuid:%s>", "id")), line("WARC-Date", F.col("date")),
        line("WARC-Target-URI", F.regexp_replace("url", r"\s", "%20")), line("WARC-IP-Address", F.col("ip")),
        line("WARC-Payload-Digest", F.concat(F.lit("sha1:"), "digest")),
        line("WARC-Block-Digest", F.concat(F.lit("sha1:"), F.when(revisit, F.col("head_digest")).otherwise(F.col("block_digest")))),
        # Fields of our own, which other readers skip: the payload's size and the keys of the source table.
        line("Payload-Length", F.col("size")), F.coalesce(line("Record-Key", F.col("key")), F.lit("")),
        F.when(revisit, F.concat(
            line("WARC-Profile", F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest")),
            line("WARC-Refers-To", F.format_string("<urn:uuid:%s>", "first.id")),
            F.coalesce(line("Refers-To-Key", F.col("first.key")), F.lit("")))).otherwise(""),
        line("Content-Type", F.col("mime")), line("Content-Length", F.octet_length(block)), F.lit("\r\n"))
    return F.concat(header.cast("binary"), block, F.lit("\r\n\r\n").cast("binary"))


def packed(record: bytes) -> bytes:
    """The record as a gzip member of its own, without the zero byte at its end.

    A member ends with its record's size, so the last byte is zero below 16 MiB;
    a longer record is followed by an empty member, which ends so too.
    """
    member = gzip.compress(record, mtime=0)
    return (member if member.endswith(b"\0") else member + NO_RECORD)[:-1]


def convert_archives(archives: DataFrame, out: str, file_bytes: int = 64 << 20) -> None:
    """Write the records of ARC ``archives`` (path, content) as ``.warc.gz`` files below the new folder ``out``.

    ``path`` and ``content`` are as Spark's ``binaryFile`` source gives them,
    gzipped or not. Of records with equal payloads, that with the largest key
    (header ``X-Record-Key``; none is smallest) is stored, and the others
    become revisits that refer to it; among equal keys the identifier decides.
    An empty archive has no records; one whose header lines or lengths don't
    hold stops the job, with the place of the fault.

    Each record is a gzip member, so readers can start at any of them. The join
    that finds equal payloads is dealt out by their size, and each of its tasks
    writes one file, so a file holds about ``file_bytes`` of payloads. Where the
    digests are few enough for Spark to broadcast them, payloads aren't shuffled,
    and a file holds what a task read of the archives.
    """
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([packed(r.as_py()) for r in batch.column(0)], pa.binary())], ["member"])

    spark = archives.sparkSession
    first = staged(parse_archives(archives, whole=False).groupBy("digest", "size").agg(
        F.max(F.struct("key", "id")).alias("first"), F.count(F.lit(1)).alias("records")), "payloads")
    total = first.agg(F.sum(F.col("size") * F.col("records"))).first()[0] or 0
    records = parse_archives(archives).join(first, ["digest", "size"]).select(_warc().alias("record"))
    members = map_batches(records, pack, T.StructType.fromDDL("member binary")).select(F.col("member").cast("string"))
    tasks = "spark.sql.shuffle.partitions"
    before = spark.conf.get(tasks)
    spark.conf.set(tasks, str(max(int(before), math.ceil(total / file_bytes))))
    try:
        # The text sink adds the zero byte that every member lacks.
        members.write.option("lineSep", "\0").text(out)
    finally:
        spark.conf.set(tasks, before)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    for path, _, _ in list_files(spark, out):
        if path.endswith(".txt"):
            hadoop(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(hadoop(path), hadoop(path[:-4] + ".warc.gz"))


def warc_records(archive: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """(header fields, block) of every record, read one by one."""
    while version := archive.readline():
        lines = list(iter(lambda: archive.readline().rstrip(b"\r\n"), b""))
        fields = dict(x.decode().split(": ", 1) for x in lines)
        size = int(fields.get("Content-Length", -1))
        block = archive.read(max(size, 0))
        if not version.startswith(b"WARC/") or len(block) != size or archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"no WARC record where one begins with {version[:200]!r}")
        yield fields, block


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """(key, payload_bytes, payload_digest, record_type, refers_to) of every record in the WARC files below ``path``.

    Stored payloads are checked against their digests.
    """
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                rows = []
                for fields, block in warc_records(opened(content.as_py())):
                    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
                    payload = block.partition(b"\r\n\r\n")[2] if fields["WARC-Type"] == "response" else block
                    if fields["WARC-Type"] != "revisit" and sha1(payload) != digest:
                        raise ValueError(f"{fields['WARC-Record-ID']} has another payload than its digest says")
                    numbers = [int(fields[x]) if x in fields else None for x in ("Record-Key", "Payload-Length", "Refers-To-Key")]
                    rows.append((*numbers[:2], digest, fields["WARC-Type"], numbers[2]))
                kinds = (pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)] if rows else
                                                 [pa.array([], kind) for kind in kinds],
                                                 ["key", "payload_bytes", "payload_digest", "record_type", "refers_to"])

    files = spark.read.schema("path string, modificationTime timestamp, length bigint, content binary").format("binaryFile").option(
        "pathGlobFilter", "*.gz").load(path)
    return map_batches(files.select("content"), work, T.StructType.fromDDL(
        "key bigint, payload_bytes bigint, payload_digest string, record_type string, refers_to bigint"))
