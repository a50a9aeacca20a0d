"""WARC archives: copies, the round trip, and recovery from damage."""

import hashlib
import io
import zlib

import pyarrow as pa
import pytest

from claimflow.llm.warc import page_of, read_warc, record, salvage, write_warc

BIG = "<p>é</p>" * 200


def test_round_trip_stores_copies_once(spark, tmp_path):
    rows = [(1, "http://a/ b", BIG), (5, None, BIG), (3, "u", BIG), (5, "v", BIG), (2, "u", None), (4, "u", ""), (6, "u", "x"), (7, "u", "x"), (None, "u", BIG)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(3)
    folder = str(tmp_path / "files")
    got = read_warc(write_warc(pages, folder), folder).collect()
    assert sorted((str(page_of(r.record_id)), r.payload_bytes, r.record_type, page_of(r.refers_to)) for r in got) == sorted(
        (str(i), len((h or "").encode()), "revisit" if h == BIG and i != 5 else "response", 5 if h == BIG and i != 5 else None) for i, _, h in rows
    )
    assert {bytes(r.payload).decode() for r in got if r.record_type == "response"} == {BIG, "", "x"}
    assert write_warc(pages.limit(0), str(tmp_path / "none")).count() == 0


def test_reader_skips_damage_and_reports_gaps():
    members = [record(i, "u", f"page {i}".encode() * 50, hashlib.sha1(f"page {i}".encode() * 50).hexdigest()) for i in range(5)]
    hurt = bytearray(members[1])
    hurt[len(hurt) // 2] ^= 255  # deliberately corrupted for this test
    plain = zlib.decompress(members[3], 31)
    cut = len(members[4]) // 2
    data = b"".join([members[0], bytes(hurt), b"noise\x1f\x8b\x08noise", members[2], plain, members[4][:cut]])
    rows = list(salvage(pa.PythonFile(io.BytesIO(data), "r"), len(data)))
    assert [page_of(r["record_id"]) if r["record_type"] != "gap" else "gap" for r in rows] == [0, "gap", 2, 3, "gap"]
    assert [(r["offset"], r["gap_bytes"]) for r in rows if r["record_type"] == "gap"] == [
        (len(members[0]), len(hurt) + 13),
        (len(data) - cut, cut),
    ]
    whole = data[:-cut] + members[4][:-9]  # only the checksum is missing
    assert page_of(list(salvage(pa.PythonFile(io.BytesIO(whole), "r"), len(whole)))[-1]["record_id"]) == 4


@pytest.mark.parametrize("where", ["before packing", "after packing", "cut off"])
def test_a_single_member_loses_only_its_damaged_record(where):
    payloads = [f"page {i} ".encode() * 40 for i in range(5)]
    plain = [zlib.decompress(record(i, "u", p, hashlib.sha1(p).hexdigest()), 31) for i, p in enumerate(payloads)]
    packer = zlib.compressobj(0, zlib.DEFLATED, 31)  # stored as it is, so that damage stays in its place
    data = bytearray(b"".join(plain)) if where == "before packing" else bytearray(packer.compress(b"".join(plain)) + packer.flush())
    # deliberately corrupted for this test
    data[data.index(b"page 2 page 2") + 30] ^= 1
    if where == "before packing":
        data = packer.compress(bytes(data)) + packer.flush()
    if where == "cut off":
        data = data[: data.index(b"page 4 page 4")]
    after = record(9, "u", b"", hashlib.sha1(b"").hexdigest()) if where != "cut off" else b""
    rows = list(salvage(pa.PythonFile(io.BytesIO(bytes(data) + after), "r"), len(data) + len(after)))
    kept = [page_of(r["record_id"]) for r in rows if r["record_type"] != "gap"]
    assert kept == ([0, 1, 3] if where == "cut off" else [0, 1, 3, 4, 9])
    inner = [(r["inner_offset"], r["gap_bytes"]) for r in rows if r["record_type"] == "gap" and "inner_offset" in r]
    assert inner[0] == (len(plain[0]) + len(plain[1]), len(plain[2]))
