"""Tokenized documents in compressed archive files, in ascending order of document.

Ids are coded by one canonical Huffman code made from their counts over the
whole corpus. An archive is a set of files; each covers a range of documents,
carries the code lengths and consists of blocks that can be decoded on their own:

    file   = "TOKHUF1\n", byte count and zlib data of the code lengths (one byte per id), blocks
    block  = eight 32-bit numbers (documents, ids, checkpoints, bytes of bits, 1 if the first
             document goes on from the block before, crc32 of what follows, 0, 0),
             document ids (int64), null flags (uint8), ids per document (uint32),
             checkpoints (uint32), packed bits

All numbers are little-endian. A task writes a file under a fresh name, and the
file counts only once the task's row is in the stored manifest; a lost or
repeated task leaves at most a file that nobody reads.

Defined results: a null text is empty and holds the end id alone; a null
document id comes first; documents of the same id follow each other, ordered by
their text; an empty table gives an archive of no files.
"""

from __future__ import annotations

import functools
import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.frames import documents, stored, tokenizer_file
from claimflow.llm.huffman import MAX_BITS, Code, code_lengths
from claimflow.llm.spans import SpanCache, gather
from claimflow.llm.words import LOWER, SAME, by_bytes, find_words, text_bytes
from claimflow.sources.workspace import new_run_folder

MAGIC = b"TOKHUF1\n"
HEAD = struct.Struct("<8I")
BLOCK_IDS = 1 << 20
END_ID = 2
# Bytes of words for a tokenizer that drops white space: all but space, tab, line feed and carriage return.
_SOLID = ~np.isin(np.arange(256), [0x20, 0x09, 0x0A, 0x0D])

# Signs that no token joins with an ASCII letter or digit before them; apostrophes and the signs of special tokens are not among them.
_SIGN = np.isin(np.arange(256), list(b'.,!?;:"()[]{}*#$%&+-=/~_'))
_LETTER = np.array([chr(i).isalnum() and i < 128 for i in range(256)])


def word_spans(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words between white space, with the signs after a word cut off."""
    first, end = find_words(raw, offsets, _SOLID)
    cut = np.zeros(len(raw) + 1, bool)
    cut[1 : len(raw)] = _SIGN[raw[1:]] & _LETTER[raw[:-1]]
    cut[offsets] = False
    cut = np.flatnonzero(cut)
    return np.sort(np.concatenate([first, cut]), kind="stable"), np.sort(np.concatenate([end, cut]), kind="stable")


@functools.cache
def _cache(path: str) -> SpanCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)

    def encode(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
        return np.array([len(x) for x in ids]), np.array([i for x in ids for i in x], np.uint32)

    return SpanCache(encode)


@dataclass(frozen=True)
class WordEncoder:
    """Encodes texts by a vocabulary that drops white space and case, and ends each with ``end_id``.

    As no token crosses white space, each distinct word is encoded once.
    """

    path: str
    end_id: int = END_ID

    def _words(self, column: pa.Array) -> tuple[SpanCache, np.ndarray, np.ndarray]:
        """The cache, each word's place in it, and the word offsets of the texts."""
        raw, offsets = text_bytes(column)
        first, end = word_spans(raw, offsets)
        fold = SAME if b"<|" in raw.tobytes() else LOWER  # only special tokens tell capitals from small letters
        cache = _cache(self.path)
        return cache, cache.find(raw, first, end, fold), np.searchsorted(first, offsets)

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of ids of each text, and all ids in a row."""
        cache, place, words = self._words(column)
        size = cache.lengths[place].astype(np.int64)
        upto = np.concatenate([[0], np.cumsum(size)])[words]
        ends = upto[1:] + np.arange(len(upto) - 1)
        out = np.full(len(upto) - 1 + int(upto[-1]), self.end_id, np.uint32)
        own = np.ones(len(out), bool)
        own[ends] = False
        out[own] = gather(cache.flat, cache.starts[place], size)
        return np.diff(upto) + 1, out

    def count(self, column: pa.Array) -> np.ndarray:
        """How often each id occurs in the texts, without writing the ids out."""
        cache, place, words = self._words(column)
        times = np.bincount(place, minlength=1)
        used = np.flatnonzero(times)
        size = cache.lengths[used].astype(np.int64)
        ids = gather(cache.flat, cache.starts[used], size)
        out = np.bincount(ids, np.repeat(times[used], size), self.end_id + 1).astype(np.int64)
        out[self.end_id] += len(words) - 1
        return out


def count_ids(df: DataFrame, encoder: WordEncoder, text: str = "text") -> DataFrame:
    """How often each id occurs in the encoded texts: one row per id, never more than the vocabulary."""

    def count(batches):
        total = np.zeros(0, np.int64)
        for batch in by_bytes(batches, text):
            new = encoder.count(batch.column(text))
            if len(new) > len(total):
                new[: len(total)] += total
                total = new
            else:
                total[: len(new)] += new
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], ["id", "n"])

    return df.select(text).mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n").alias("n"))


def make_blocks(code: Code, ids: np.ndarray, sizes: np.ndarray, doc: np.ndarray, null: np.ndarray, size: int = BLOCK_IDS) -> Iterator[bytes]:
    """The blocks of some documents; one too long for a block goes on in the next."""
    ends = np.cumsum(sizes)
    starts = ends - sizes
    for at in range(0, max(len(ids), 1), size):
        stop = at + size
        a = int(np.searchsorted(starts, at, "left"))
        goes_on = bool(a > 0 and ends[a - 1] > at)
        a -= goes_on
        b = len(sizes) if stop >= len(ids) else int(np.searchsorted(starts, stop, "left"))
        here = np.minimum(ends[a:b], stop) - np.maximum(starts[a:b], at)
        bits, marks = code.pack(ids[at:stop])
        body = b"".join(
            [doc[a:b].astype("<i8").tobytes(), null[a:b].astype(np.uint8).tobytes(), here.astype("<u4").tobytes(), marks.astype("<u4").tobytes(), bits]
        )
        yield HEAD.pack(b - a, len(ids[at:stop]), len(marks), len(bits), goes_on, zlib.crc32(body), 0, 0) + body


def write_archive(df: DataFrame, encoder: WordEncoder, folder: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode all texts into archive files below ``folder``; returns the manifest, one row per file.

    The texts are counted first and encoded again when they are written, which
    costs less than keeping the ids of the whole corpus in between.
    """
    docs = df.select(F.col(doc_id).cast("bigint").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    counts = count_ids(docs, encoder).toPandas()
    by_id = np.zeros(int(counts["id"].max()) + 1 if len(counts) else 1, np.int64)
    by_id[counts["id"]] = counts["n"]
    lengths = code_lengths(by_id)

    def write(batches):
        code, head = Code(lengths), zlib.compress(lengths.tobytes())
        fs, base = FileSystem.from_uri(folder)
        out, path, n_docs, n_ids, n_bytes = None, f"part-{uuid.uuid4().hex}.tok", 0, 0, 0
        for batch in by_bytes(batches, "text"):
            if out is None:
                fs.create_dir(base, recursive=True)
                out = fs.open_output_stream(f"{base}/{path}")
                n_bytes += out.write(MAGIC + struct.pack("<I", len(head)) + head)
            sizes, ids = encoder.encode(batch.column("text"))
            doc = batch.column("doc_id")
            for block in make_blocks(code, ids, sizes, doc.fill_null(0).to_numpy(), doc.is_null().to_numpy(zero_copy_only=False)):
                n_bytes += out.write(block)
            n_docs, n_ids = n_docs + batch.num_rows, n_ids + len(ids)
        if out is not None:
            out.close()
            row = {"part": TaskContext.get().partitionId(), "path": path, "n_docs": n_docs, "n_ids": n_ids, "n_bytes": n_bytes}
            yield pa.RecordBatch.from_pylist([row])

    tie = F.xxhash64("text")
    ordered = docs.repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie, "text")
    files = ordered.mapInArrow(write, "part bigint, path string, n_docs bigint, n_ids bigint, n_bytes bigint")
    return stored(files, "token-archive-manifest")


def read_blocks(stream, max_bits: int = MAX_BITS) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool, np.ndarray]]:
    """Per block: document ids, null flags, ids per document, whether the first goes on, and all ids."""
    if stream.read(len(MAGIC)) != MAGIC:
        raise ValueError("no token archive")
    code = Code(np.frombuffer(zlib.decompress(stream.read(*struct.unpack("<I", stream.read(4)))), np.uint8), max_bits)
    while head := stream.read(HEAD.size):
        n_docs, n_ids, n_marks, n_bits, goes_on, crc, _, _ = HEAD.unpack(head)
        body = stream.read(13 * n_docs + 4 * n_marks + n_bits)
        if zlib.crc32(body) != crc:
            raise ValueError("damaged block in a token archive")
        doc = np.frombuffer(body, "<i8", n_docs)
        null = np.frombuffer(body, np.uint8, n_docs, 8 * n_docs).astype(bool)
        sizes = np.frombuffer(body, "<u4", n_docs, 9 * n_docs).astype(np.int64)
        marks = np.frombuffer(body, "<u4", n_marks, 13 * n_docs)
        yield doc, null, sizes, bool(goes_on), code.unpack(body[13 * n_docs + 4 * n_marks :], marks, n_ids)


def read_archive(manifest: DataFrame, folder: str) -> DataFrame:
    """Per document: ``doc_id``, ``start`` (ids of all documents before it) and packed ``token_ids``.

    The manifest has a row per file, so the running total of ids over the files is
    small; each file is then read by one task, block by block.
    """
    files, start = [], 0
    for row in sorted(manifest.select("part", "path", "n_ids").collect()):
        files.append((row.path, start))
        start += row.n_ids
    spark = manifest.sparkSession
    todo = spark.createDataFrame(files, "path string, start bigint").repartition(max(len(files), 1))

    def rows(doc, null, start, parts):
        return pa.RecordBatch.from_arrays(
            [pa.array(doc, pa.int64(), mask=np.array(null, bool)), pa.array(start, pa.int64()), pa.array(parts, pa.binary())],
            ["doc_id", "start", "token_ids"],
        )

    def read(batches):
        fs, base = FileSystem.from_uri(folder)
        for batch in batches:
            for path, at in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                with fs.open_input_stream(f"{base}/{path}") as stream:
                    held = None  # the last document of a block, which may go on in the next
                    for doc, null, sizes, goes_on, ids in read_blocks(stream):
                        ends = np.cumsum(sizes)
                        packed = [ids[e - n : e].astype("<u4").tobytes() for e, n in zip(ends, sizes, strict=True)]
                        docs, nulls, starts = doc.tolist(), null.tolist(), (at + ends - sizes).tolist()
                        if goes_on:
                            docs[0], nulls[0], starts[0], packed[0] = *held[:3], held[3] + packed[0]
                        elif held:
                            yield rows([held[0]], [held[1]], [held[2]], [held[3]])
                        held = docs.pop(), nulls.pop(), starts.pop(), packed.pop()
                        at += len(ids)
                        yield rows(docs, nulls, starts, packed)
                    if held:
                        yield rows([held[0]], [held[1]], [held[2]], [held[3]])

    return todo.mapInArrow(read, "doc_id bigint, start bigint, token_ids binary")


def archived_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ids of every document and return, from the files, where each stands and its checksum."""
    target = f"{new_run_folder(spark, 'token-archive')}/files"
    manifest = write_archive(documents(spark, folder, "doc_id", "text"), WordEncoder(tokenizer_file("word_bpe_49k.json")), target)
    return read_archive(manifest, target).select(
        "doc_id",
        "start",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )
