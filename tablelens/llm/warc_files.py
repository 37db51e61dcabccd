"""Web archives (WARC, one gzip member per record) that many tasks write and read in parallel.

Writing goes through Spark's own text writer, so archives land on any storage that Spark can write
and a repeated task leaves no half-written file. Payloads that occur more than once are stored
once; the other records refer to the first one.

Reading is split by byte ranges, without an index. A task scans its range for the gzip magic
number, accepts a position if a WARC header can be decoded there, and owns the records that start
inside the range; its last record may end beyond. A payload that itself holds a stored gzip member
with a WARC header could be mistaken for a record at the start of a range.

Nothing is skipped in silence: a record that breaks off or fails its checksum, and bytes that follow a
record without being one, give a row of type "damaged" that says where they are.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablelens.session import job_folder
from tablelens.sources.tables import read_table

MAGIC = b"\x1f\x8b\x08"
WARC = b"WARC/"
READ_BYTES = 1 << 20
RANGE_BYTES = 16 << 20
RANGES_PER_TASK = 8  # fewer while there are idle cores
HEADER_BYTES = 1 << 12  # of a damaged record, packed

#: The text writer ends each value with this byte, which is the last one of a gzip member whose
#: content is shorter than 16 MiB; longer ones get an empty member behind them that ends likewise.
LAST_BYTE = "\x00"

RECORD = "record_id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string, problem string, payload binary"


def _gzip(content: bytes) -> bytes:
    packer = zlib.compressobj(4, zlib.DEFLATED, 31)
    return packer.compress(content) + packer.flush()


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _urn(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def warc_record(record_id: int | None, uri: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record: the HTTP header and, unless it refers to another record, the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: {_urn(record_id)}",
        f"WARC-Target-URI: {quote(uri or '', safe=':/?#[]@!$&()*+,;=%~')}",
        f"WARC-Payload-Digest: sha1:{payload_digest(payload)}",
        "Content-Type: application/http; msgtype=response",
    ]
    if refers_to is not None:
        fields += [f"WARC-Refers-To: {_urn(refers_to)}", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*fields, f"Content-Length: {len(block)}", "", ""]).encode() + block + b"\r\n\r\n"


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        members = []
        for record_id, uri, payload, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
            member = _gzip(warc_record(record_id, uri, payload or b"", refers_to))
            if member[-1:] != LAST_BYTE.encode():
                member += _gzip(b"")
            members.append(member[:-1])
        yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["member"])


def write_archives(records: DataFrame, folder: str) -> None:
    """Write record_id, uri and payload (binary; null is empty) as archives below folder.

    Among equal payloads the record with the smallest id is stored in full and the others refer to
    it. Rows without an id are stored in full, as are repeated rows of the smallest id.
    """
    digests = records.select("record_id", F.sha1(F.coalesce("payload", F.lit(b""))).alias("digest"))
    firsts = digests.groupBy("digest").agg(F.min("record_id").alias("refers_to"))
    revisits = digests.join(firsts, "digest").where(F.col("record_id") > F.col("refers_to")).select("record_id", "refers_to").distinct()
    packed = records.select("record_id", "uri", "payload").join(revisits, "record_id", "left").select("record_id", "uri", "payload", "refers_to")
    members = packed.mapInArrow(_pack, "member binary").select(F.col("member").cast("string"))
    members.write.option("lineSep", LAST_BYTE).text(folder)


def _open(path: str):
    """A file, given a local path or a URI of any storage that Arrow knows."""
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem().open_input_file("/" + unquote(path.removeprefix("file:")).lstrip("/"))
    store, inside = fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))
    return store.open_input_file(inside)


class Member(NamedTuple):
    """A gzip member: where it starts and ends, its content, and what is wrong with it."""

    start: int
    end: int
    content: bytes
    problem: str | None = None


def _header(packed: bytes) -> bytes:
    """What can be unpacked of a damaged member's first bytes, taken one by one."""
    unpacker, parts = zlib.decompressobj(31), []
    try:
        for i in range(min(len(packed), HEADER_BYTES)):
            parts.append(unpacker.decompress(packed[i : i + 1]))
    except zlib.error:
        pass  # the fault that the caller reports
    return b"".join(parts)


def _member_at(file, position: int) -> Member | None:
    """The member that starts there if it is empty or holds a WARC record, perhaps a damaged one."""
    first = file.read_at(READ_BYTES, position)
    try:
        begins = zlib.decompressobj(31).decompress(first, len(WARC))
    except zlib.error:
        return None
    if begins and begins != WARC:
        return None
    unpacker, parts, at = zlib.decompressobj(31), [], position
    while not unpacker.eof:
        packed = file.read_at(READ_BYTES, at)
        at += len(packed)
        try:
            parts.append(unpacker.decompress(packed))
            problem = None if packed else "the file ends inside the record"
        except zlib.error as error:
            problem = str(error)
        if problem:
            return Member(position, at, _header(first), problem) if begins else None
    return Member(position, at - len(unpacker.unused_data), b"".join(parts))


def records_in_range(path: str, start: int, end: int) -> Iterator[Member]:
    """The records whose gzip members start at start <= position < end of the file.

    What follows a record, or stands at the start of the file, must be a record too: if not, it is
    given as damaged, even if it starts at end.
    """
    with _open(path) as file:
        position, size, expected = start, file.size(), start == 0
        while position < size and (expected or position < end):
            if not expected:
                window = file.read_at(min(READ_BYTES, end - position) + len(MAGIC) - 1, position)
                found = window.find(MAGIC)
                if found < 0:
                    position += max(1, len(window) - len(MAGIC) + 1)
                    continue
                position += found
            member = _member_at(file, position)
            if member is None:
                if expected:
                    yield Member(position, position + 1, b"", "no record starts here")
                position, expected = position + 1, False
            elif not member.content:
                position = member.end
            elif position >= end:
                return
            else:
                yield member
                position, expected = (position + 1, False) if member.problem else (member.end, True)


def _fields(path: str, member: Member) -> dict:
    """The record's columns; of a damaged one just the id and address, if they can be read."""
    head, _, block = member.content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode(errors="replace").split("\r\n")[1:] if ": " in line)
    number = lambda urn: int(digits) if urn and (digits := urn.removeprefix("<urn:record:").rstrip(">")).isdigit() else None
    known = {"record_id": number(fields.get("WARC-Record-ID")), "uri": unquote(fields.get("WARC-Target-URI", ""))}
    nothing = dict.fromkeys(("refers_to", "payload_bytes", "payload_digest", "payload"))
    damaged = lambda problem: known | nothing | {"record_type": "damaged", "problem": f"{problem}: byte {member.start} of {path}"}
    if member.problem:
        return damaged(member.problem)
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    digest, whole = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"] == "response"
    if whole and payload_digest(payload) != digest:
        return damaged("the payload doesn't match its digest")
    return known | {
        "record_type": fields["WARC-Type"],
        "refers_to": number(fields.get("WARC-Refers-To")),
        "payload_bytes": int(re.search(rb"Content-Length: (\d+)", http)[1]),
        "payload_digest": digest,
        "problem": None,
        "payload": payload if whole else None,
    }


def read_archives(spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES, payloads: bool = True) -> DataFrame:
    """All records below folder, read in ranges of range_bytes; payload is null for revisits.

    An empty folder of archives gives no rows. The digest of every stored payload is checked. What
    can't be read is kept as record_type "damaged", with the problem and its place.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    schema = RECORD if payloads else RECORD.removesuffix(", payload binary")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def batch(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist(rows, pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in schema.split(", "))]))

        kinds = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
        for path, start in (pair for b in batches for pair in zip(*(c.to_pylist() for c in b.columns))):
            rows, size = [], 0
            for member in records_in_range(path, start, start + range_bytes):
                fields = _fields(path, member)
                size += len(fields["payload"] or b"")
                rows.append(fields if payloads else {k: v for k, v in fields.items() if k != "payload"})
                if size > READ_BYTES:
                    yield batch(rows)
                    rows, size = [], 0
            if rows:
                yield batch(rows)

    count, cores = ranges.count(), spark.sparkContext.defaultParallelism
    tasks = max(1, min(count, 4 * cores), count // RANGES_PER_TASK)
    return ranges.repartitionByRange(tasks, "path", "start").mapInArrow(read, schema)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all web pages, read the archives back and list what each record says of its page."""
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.col("html").cast("binary").alias("payload"))
    folder = job_folder(spark, "archives")
    write_archives(pages, folder)
    read = read_archives(spark, folder, payloads=False)
    return read.select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
