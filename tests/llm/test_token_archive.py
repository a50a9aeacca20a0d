"""Huffman codes, archive blocks and the archive of tokenized documents."""

import io
import os
import struct
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from claimflow.llm import token_archive
from claimflow.llm.frames import tokenizer_file
from claimflow.llm.huffman import Code, code_lengths


def optimal_cost(counts, max_bits):
    """Cost of the best prefix code of limited length, by trying all sorted lengths."""

    def best(i, room, least):
        if i == len(counts):
            return 0 if room >= 0 else float("inf")
        return min((counts[i] * n + best(i + 1, room - 2 ** (max_bits - n), n) for n in range(least, max_bits + 1) if 2 ** (max_bits - n) <= room), default=float("inf"))

    counts = sorted(counts, reverse=True)
    return best(0, 2**max_bits, 1)


@pytest.mark.parametrize("counts", [[1, 1], [100, 1, 1, 1, 1], [1, 2, 4, 8, 16, 32, 64], [5, 5, 5, 5, 5]])
def test_code_is_optimal_within_the_limit(counts):
    lengths = code_lengths(np.array(counts), 4)
    assert lengths.max() <= 4 and sum(0.5**lengths) <= 1
    assert (lengths * counts).sum() == optimal_cost(counts, 4)


def test_ids_survive_packing():
    ids = np.random.default_rng(1).zipf(1.3, 5000).clip(max=3000).astype(np.uint32)
    code = Code(code_lengths(np.bincount(ids)))
    packed, marks = code.pack(ids)
    assert (code.unpack(packed, marks, len(ids)) == ids).all()
    assert Code(code_lengths(np.array([0, 9]))).unpack(*Code(code_lengths(np.array([0, 9]))).pack(np.ones(3, np.int64)), 3).tolist() == [1, 1, 1]


def test_documents_cross_blocks():
    sizes = np.array([0, 5, 23, 1, 0, 11, 0])
    ids = np.arange(sizes.sum(), dtype=np.uint32) % 7
    lengths = code_lengths(np.bincount(ids))
    blocks = token_archive.make_blocks(Code(lengths), ids, sizes, np.arange(7), np.zeros(7, bool), size=10)
    head = zlib.compress(lengths.tobytes())
    found, total = {}, []
    for doc, _, n, goes_on, part in token_archive.read_blocks(io.BytesIO(token_archive.MAGIC + struct.pack("<I", len(head)) + head + b"".join(blocks))):
        assert goes_on == (len(doc) > 0 and doc[0] in found)
        for d, k in zip(doc.tolist(), n.tolist(), strict=True):
            found[d] = found.get(d, 0) + k
        total.append(part)
    assert list(found.values()) == sizes.tolist() and (np.concatenate(total) == ids).all()


def test_archive_equals_the_library(spark, tmp_path):
    texts = {3: "Hello  world <|endoftext|> ÉCOLE x", 1: None, 2: "", 9: "a b " * 3000, 4: "it's 12345\n\tok", 5: "Hello  world", 6: "DON'T <|ENDOFTEXT|> a.b,c…. x_y!?'s"}
    rows = [*texts.items(), (None, "no id"), (5, "Hello  world")]
    df = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, start string").repartition(3)
    path = tokenizer_file("word_bpe_49k.json")
    manifest = token_archive.write_archive(df, token_archive.WordEncoder(path), str(tmp_path / "files"))
    got = sorted((r.start, r.doc_id, np.frombuffer(r.token_ids, "<u4").tolist()) for r in token_archive.read_archive(manifest, str(tmp_path / "files")).collect())
    library, start, want = Tokenizer.from_file(path), 0, []
    for i, t in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*library.encode(t or "", add_special_tokens=False).ids, token_archive.END_ID]
        want.append((start, i, ids))
        start += len(ids)
    assert got == want


def test_empty_table(spark, tmp_path):
    df = spark.createDataFrame([], "doc_id long, text string")
    manifest = token_archive.write_archive(df, token_archive.WordEncoder(tokenizer_file("word_bpe_49k.json")), str(tmp_path / "files"))
    assert token_archive.read_archive(manifest, str(tmp_path / "files")).count() == 0
    assert not os.path.exists(tmp_path / "files")
