"""Web pages in WARC archives: a writer that stores equal payloads once, and a reader that survives damage.

Each record is a gzip member of its own. A page is a ``response`` record with an
HTTP head and the page's bytes. Pages of 1000 bytes or more with equal bytes are
stored once, with the largest page id; the others are ``revisit`` records that refer
to it and hold the HTTP head alone.

The reader checks each member's checksum, each record's length and each payload's
digest. Where a check fails it looks for the next gzip member or version line that
passes all checks, goes on there, and reports the bytes in between as a gap. Inside a
member it looks for version lines in the inflated bytes, so an archive packed as a single
member loses the damaged record alone. Of a member that fails its own checksum, only
records that match their payload digest are kept.

Defined results: null html is an empty payload; a null page id is written as "none",
never refers to another page's id and reads back as null; rows with the largest id of
their payload are all responses, also when such a row is repeated; an empty table
gives no archive files.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.frames import stored
from claimflow.llm.words import by_bytes
from claimflow.sources.workspace import new_run_folder

REVISIT_BYTES = 1000
FILE_BYTES = 256 << 20
SALTS = 16
_DATE = "1970-01-01T00:00:00Z"  # pages carry no date of capture
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_CHUNK = 1 << 16
_VERSION = re.compile(rb"WARC/1\.\d\r\n")
_START = re.compile(rb"\x1f\x8b\x08|" + _VERSION.pattern)
_FIELDS = (
    "path string, offset bigint, inner_offset bigint, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes bigint, payload binary, gap_bytes bigint, error string"
)


def mark_revisits(pages: DataFrame, page_id: str = "page_id", html: str = "html") -> DataFrame:
    """Add ``payload_digest`` (hex SHA-1) and ``refers_to``, the page that stores the same payload, or null.

    Only digests that occur more than once are joined back, each under several salts,
    so that one very frequent page spreads over many tasks.
    """
    payload = F.coalesce(F.col(html), F.lit("")).cast("binary")
    digest = F.sha1(payload)
    again = (
        pages.filter(F.octet_length(html) >= REVISIT_BYTES)
        .groupBy(digest.alias("payload_digest"))
        .agg(F.max(page_id).alias("_kept"), F.count(F.lit(1)).alias("_n"))
        .filter("_n > 1")
        .select("payload_digest", "_kept", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt"))
    )
    salted = pages.withColumns({"payload_digest": digest, "_salt": F.pmod(F.xxhash64(page_id), F.lit(SALTS)).cast("int")})
    out = salted.join(again, ["payload_digest", "_salt"], "left")
    other = F.col("_kept").isNotNull() & ~F.col("_kept").eqNullSafe(F.col(page_id))
    return out.withColumn("refers_to", F.when(other, F.col("_kept"))).drop("_salt", "_kept")


def _page_urn(page_id) -> str:
    return f"<urn:page:{'none' if page_id is None else page_id}>"


def page_of(urn: str) -> int | None:
    """The page id in a record id; None where it names no page."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def record(page_id, url: str | None, payload: bytes, digest: str, refers_to=None) -> bytes:
    """One page as a gzip member."""
    uri = re.sub(r"[^!-~]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "about:blank")
    sha1 = base64.b32encode(bytes.fromhex(digest)).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {_page_urn(page_id)}", f"WARC-Date: {_DATE}"]
    lines += [f"WARC-Target-URI: {uri}", f"WARC-Payload-Digest: sha1:{sha1}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: {_page_urn(refers_to)}", f"WARC-Profile: {_PROFILE}"]
    head = "\r\n".join([*lines, f"Content-Length: {len(block)}", "", ""]).encode()
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head + block + b"\r\n\r\n") + packer.flush()


def write_warc(pages: DataFrame, folder: str, page_id: str = "page_id", url: str = "url", html: str = "html") -> DataFrame:
    """Write all pages below ``folder``; returns the stored list of files with their records and bytes.

    Files have fresh names and count only once they are in the list, so a lost or
    repeated task does no harm.
    """
    rows = mark_revisits(pages.select(F.col(page_id).alias("page_id"), F.col(url).alias("url"), F.coalesce(F.col(html), F.lit("")).alias("html")))

    def write(batches):
        fs, base = FileSystem.from_uri(folder)
        fs.create_dir(base, recursive=True)
        out, done = None, []
        for batch in by_bytes(batches, "html"):
            for row in batch.to_pylist():
                if out is None:
                    done.append({"path": f"pages-{uuid.uuid4().hex}.warc.gz", "n_records": 0, "n_bytes": 0})
                    out = fs.open_output_stream(f"{base}/{done[-1]['path']}", compression=None)
                done[-1]["n_bytes"] += out.write(record(row["page_id"], row["url"], row["html"].encode(), row["payload_digest"], row["refers_to"]))
                done[-1]["n_records"] += 1
                if done[-1]["n_bytes"] >= FILE_BYTES:
                    out.close()
                    out = None
        if out is not None:
            out.close()
        if done:
            yield pa.RecordBatch.from_pylist(done)

    return stored(rows.mapInArrow(write, "path string, n_records bigint, n_bytes bigint"), "warc-files")


class Damaged(ValueError):
    """Bytes that are no valid record."""


def _inflate(file, at: int, size: int) -> tuple[bytes, int, str | None]:
    """The content of the gzip member at ``at``, where it ends or breaks off, and what is wrong with it, if anything."""
    unpacker, parts, here = zlib.decompressobj(31), [], at
    while not unpacker.eof:
        if here >= size:
            return b"".join(parts), here, "gzip member cut off"
        chunk, before = file.read_at(min(_CHUNK, size - here), here), unpacker.copy()
        try:
            parts.append(unpacker.decompress(chunk))
        except zlib.error:
            for i in range(len(chunk)):  # once more byte by byte, to keep all that comes before the fault
                try:
                    parts.append(before.decompress(chunk[i : i + 1]))
                except zlib.error as e:
                    return b"".join(parts), here + i + 1, str(e)
        here += len(chunk)
    return b"".join(parts), here - len(unpacker.unused_data), None


def parse_record(data: bytes, at: int = 0, proven: bool = False) -> tuple[dict, int]:
    """The record at ``at`` of plain WARC data, fully checked, and where it ends.

    ``proven`` refuses records without a digest of the payload that they hold.
    """
    edge = data.find(b"\r\n\r\n", at)
    if not _VERSION.match(data, at) or edge < 0:
        raise Damaged("no record head")
    lines = data[at:edge].decode("utf-8", "replace").split("\r\n")[1:]
    fields = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    if not fields.get("content-length", "").isdigit():
        raise Damaged("no content length")
    block = data[edge + 4 : (end := edge + 4 + int(fields["content-length"]))]
    if data[end : end + 4] != b"\r\n\r\n":
        raise Damaged("content length doesn't fit")
    head, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    kind, size = fields.get("warc-type", ""), len(payload)
    named, _, sha1 = fields.get("warc-payload-digest", "").partition(":")
    digest = hashlib.sha1(payload).hexdigest()
    if proven and (kind == "revisit" or named.lower() != "sha1"):
        raise Damaged("no payload digest to check")
    if named.lower() == "sha1":
        try:
            stated = base64.b32decode(sha1).hex() if len(sha1) == 32 else sha1.lower()
        except ValueError as e:
            raise Damaged("unreadable payload digest") from e
        if kind != "revisit" and stated != digest:
            raise Damaged("payload digest doesn't fit")
        digest = stated
    if kind == "revisit" and (found := re.search(rb"(?im)^content-length: *(\d+)", head)):
        size = int(found[1])
    row = {"record_type": kind, "record_id": fields.get("warc-record-id"), "target_uri": fields.get("warc-target-uri")}
    row |= {"refers_to": fields.get("warc-refers-to"), "payload_digest": digest, "payload_bytes": size, "payload": payload}
    return row, end + 4


def _recover(data: bytes, fault: str | None) -> Iterator[dict]:
    """The valid records in the content of a gzip member, and a row for each gap between them."""
    at = gap = 0
    why = fault
    while at < len(data):
        try:
            row, end = parse_record(data, at, proven=fault is not None)
        except Damaged as e:
            why = str(e) if at == gap else why
            found = _VERSION.search(data, at + 1)
            at = found.start() if found else len(data)
            continue
        if gap < at:
            yield {"inner_offset": gap, "gap_bytes": at - gap, "record_type": "gap", "error": why}
        yield {"inner_offset": at, "gap_bytes": 0} | row
        at = gap = end
    if gap < at:
        yield {"inner_offset": gap, "gap_bytes": at - gap, "record_type": "gap", "error": why}


def _record_at(file, at: int, size: int) -> tuple[list[dict], int, str | None]:
    """The rows of the member, or of the plain record, that starts at ``at``, where it ends, and its fault, if any."""
    if file.read_at(2, at) == b"\x1f\x8b":
        data, end, fault = _inflate(file, at, size)
        rows = list(_recover(data, fault))
        if all(r["record_type"] == "gap" for r in rows) and (rows or fault):
            raise Damaged(fault or rows[0]["error"])
        return rows, end, fault
    length = _CHUNK
    while True:  # a plain record: read more until its end is there
        data = file.read_at(min(length, size - at), at)
        try:
            row, end = parse_record(data)
            return [{"gap_bytes": 0} | row], at + end, None
        except Damaged:
            if at + length >= size or not data.startswith(b"WARC/1."):
                raise
            length *= 4


def _next_start(file, at: int, size: int) -> int:
    """Where the next gzip member or version line may start, or the end of the file."""
    while at < size:
        data = file.read_at(min(_CHUNK, size - at), at)
        if found := _START.search(data):
            return at + found.start()
        if at + len(data) >= size:
            break
        at += len(data) - 9
    return size


def salvage(file, size: int) -> Iterator[dict]:
    """All valid records of an archive in order, and a row for each gap of damaged bytes between them.

    ``offset`` is a place in the file; ``inner_offset`` one in the content of the gzip member there.
    """
    at = 0
    while at < size:
        try:
            rows, end, fault = _record_at(file, at, size)
            yield from ({"offset": at} | row for row in rows)
            gap = at = end
        except Damaged as e:
            gap, at, fault = at, at + 1, str(e)
        if fault is None:
            continue
        while (at := _next_start(file, at, size)) < size:
            try:
                _record_at(file, at, size)
                break
            except Damaged:
                at += 1
        if gap < at:
            yield {"offset": gap, "gap_bytes": at - gap, "record_type": "gap", "error": fault}


def read_warc(files: DataFrame, folder: str) -> DataFrame:
    """The records of the listed archives, one task to a file; damaged stretches are rows of type ``gap``."""
    schema = files.sparkSession.createDataFrame([], _FIELDS).schema
    names = schema.names

    def read(batches):
        fs, base = FileSystem.from_uri(folder)
        for batch in batches:
            for path in batch.column("path").to_pylist():
                rows, held = [], 0
                with fs.open_input_file(f"{base}/{path}") as file:
                    for row in salvage(file, file.size()):
                        rows.append({"path": path} | row)
                        held += len(row.get("payload") or b"")
                        if held > 4 << 20 or len(rows) > 5000:
                            yield _batch(rows, names)
                            rows, held = [], 0
                if rows:
                    yield _batch(rows, names)

    return files.select("path").repartition(max(files.count(), 1)).mapInArrow(read, schema)


def _batch(rows: list[dict], names: list[str]) -> pa.RecordBatch:
    kinds = {"offset": pa.int64(), "inner_offset": pa.int64(), "payload_bytes": pa.int64(), "gap_bytes": pa.int64(), "payload": pa.binary()}
    return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], kinds.get(n, pa.string())) for n in names], names)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives and return what the archives say of each page."""
    target = f"{new_run_folder(spark, 'warc')}/files"
    files = write_warc(spark.read.parquet(f"{folder.rstrip('/')}/pages.parquet"), target)
    page = lambda c: F.regexp_extract(c, r"^<urn:page:(-?\d+)>$", 1).try_cast("bigint")
    return read_warc(files, target).select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )
