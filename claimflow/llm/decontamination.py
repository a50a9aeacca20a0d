"""Finds passages of benchmark items in documents by winnowing.

Texts are words of letters and digits with A-Z folded. An item's windows are its
runs of 10 words, or the whole item where it is shorter. Of every window the
smallest hash among its 5-word grams is its fingerprint; equal windows have equal
fingerprints, so joining the fingerprints of documents with those of the items
misses no shared window. Where a fingerprint meets, the hit is extended to the
whole window and compared in full.

The benchmark is indexed in blocks of a fixed number of windows. Each block is
sent to all tasks and held against all documents; what it finds is added to what
the blocks before it found.

Defined results: null texts and texts without words have no hits, and such items
have no windows; repeated items and repeated documents are each reported; an
empty benchmark leaves every document clean; a column named like a new one gives
way to it.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.frames import documents, extend, extended, stored
from claimflow.llm.words import ALNUM, by_bytes, gram_hashes, mix, word_hashes

WINDOW = 10
GRAM = 5
BLOCK_WINDOWS = 2_000_000
_SIEVE = 1 << 24


def fingerprints(words: np.ndarray, offsets: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Per word the fingerprint of the window that starts there, and whether the window ends inside the text."""
    gram = min(GRAM, window)
    hashes, _ = gram_hashes(words, offsets, gram)
    least = hashes.copy()
    for i in range(1, window - gram + 1):
        least[:-i] = np.minimum(least[:-i], hashes[i:])
    room = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(words))
    return mix(least + np.uint64(window)), room >= window


def windows(words: np.ndarray, offsets: np.ndarray, window: int) -> np.ndarray:
    """Hashes of the full windows that start at each word."""
    return mix(gram_hashes(words, offsets, window)[0] ^ np.uint64(window))


@dataclass
class Index:
    """Windows of some items: fingerprints, and sorted window hashes with the item of each."""

    sizes: list[int]
    marks: np.ndarray
    hashes: np.ndarray
    items: np.ndarray
    names: np.ndarray

    @classmethod
    def of(cls, rows: list[tuple[str, int, bytes, bytes]]) -> Index:
        hashes = np.concatenate([np.frombuffer(r[2], np.uint64) for r in rows])
        items = np.repeat(np.arange(len(rows)), [len(r[2]) // 8 for r in rows])
        order = np.argsort(hashes, kind="stable")
        marks = np.unique(np.concatenate([np.frombuffer(r[3], np.uint64) for r in rows]))
        return cls(sorted({r[1] for r in rows}), marks, hashes[order], items[order], np.array([r[0] for r in rows], object))

    def sieve(self) -> np.ndarray:
        out = np.zeros(_SIEVE, bool)
        out[self.marks & np.uint64(_SIEVE - 1)] = True
        return out

    def find(self, words: np.ndarray, offsets: np.ndarray, sieve: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, size and number of each window of the texts that occurs in an item."""
        found = [(np.zeros(0, np.int64),) * 3]
        for size in self.sizes:
            marks, whole = fingerprints(words, offsets, size)
            at = np.flatnonzero(whole & sieve[marks & np.uint64(_SIEVE - 1)])
            near = np.minimum(np.searchsorted(self.marks, marks[at]), len(self.marks) - 1)
            at = at[self.marks[near] == marks[at]]
            if len(at):
                full = windows(words, offsets, size)[at]
                near = np.minimum(np.searchsorted(self.hashes, full), len(self.hashes) - 1)
                same = self.hashes[near] == full
                found.append((at[same], np.full(same.sum(), size), near[same]))
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def items_of(self, doc: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Distinct pairs of document and item from pairs of document and window number."""
        pairs = np.unique(np.stack([doc, place], 1), axis=0)
        n = np.searchsorted(self.hashes, self.hashes[pairs[:, 1]], "right") - pairs[:, 1]
        ends = np.cumsum(n)
        each = np.repeat(pairs[:, 1] - (ends - n), n) + np.arange(n.sum())
        pairs = np.unique(np.stack([np.repeat(pairs[:, 0], n), self.items[each]], 1), axis=0)
        return pairs[:, 0], pairs[:, 1]


def benchmark_blocks(items: DataFrame, item_id: str, text: str, block: int) -> Iterator[Index]:
    """The benchmark's windows, ``block`` at a time; no more than that is on the driver at once."""

    def index(batches):
        for batch in by_bytes(batches, "text"):
            words, offsets = word_hashes(batch.column("text"), ALNUM)
            out = []
            for name, a, b in zip(batch.column("item").to_pylist(), offsets[:-1], offsets[1:], strict=True):
                if size := min(WINDOW, int(b - a)):
                    own, at = words[a:b], np.array([0, b - a])
                    n = b - a - size + 1
                    marks = np.unique(fingerprints(own, at, size)[0][:n])
                    out.append({"item": name, "size": size, "windows": np.unique(windows(own, at, size)[:n]).tobytes(), "marks": marks.tobytes()})
            if out:
                yield pa.RecordBatch.from_pylist(out)

    rows = items.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("item"), F.col(text).cast("string").alias("text"))
    held, size = [], 0
    for row in rows.mapInArrow(index, "item string, size bigint, windows binary, marks binary").toLocalIterator():
        held.append((row.item, row.size, bytes(row.windows), bytes(row.marks)))
        size += len(row.windows) // 8
        if size >= block:
            yield Index.of(held)
            held, size = [], 0
    if held:
        yield Index.of(held)


def _mark(df: DataFrame, index: Index | None, text: str) -> DataFrame:
    """Add what one block finds to the columns ``hit_words`` and ``hit_items``."""
    shared = df.sparkSession.sparkContext.broadcast(index)

    def mark(batches):
        index = shared.value
        sieve = index.sieve() if index else None
        for batch in by_bytes(batches, text):
            words, offsets = word_hashes(batch.column(text), ALNUM)
            spans = [dict.fromkeys(x or []) for x in batch.column("hit_words").to_pylist()]
            items = [set(x or []) for x in batch.column("hit_items").to_pylist()]
            if index:
                at, size, place = index.find(words, offsets, sieve)
                doc = np.searchsorted(offsets, at, "right") - 1
                delta = np.zeros(len(words) + 1, np.int64)
                np.add.at(delta, at, 1)
                np.add.at(delta, at + size, -1)
                hit = np.flatnonzero(np.cumsum(delta[:-1]))
                owner = np.searchsorted(offsets, hit, "right") - 1
                for d in np.unique(owner):
                    spans[d] |= dict.fromkeys((hit[owner == d] - offsets[d]).tolist())
                for d, i in zip(*index.items_of(doc, place), strict=True):
                    items[d].add(index.names[i])
            new = {
                "n_words": pa.array(np.diff(offsets)),
                "hit_words": pa.array([sorted(s) for s in spans], pa.list_(pa.int64())),
                "hit_items": pa.array([sorted(s) for s in items], pa.list_(pa.string())),
            }
            yield extend(batch, schema, new)

    schema = extended(df, "n_words bigint, hit_words array<bigint>, hit_items array<string>")
    return df.mapInArrow(mark, schema)


def find_benchmark_passages(
    docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id", item_text: str = "text", block: int = BLOCK_WINDOWS
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` (positions of words inside item windows) and ``hit_items`` (item ids as strings).

    Empty arrays mean that a document shares no window with any item.
    """
    out = docs.withColumns({"hit_words": F.lit(None).cast("array<bigint>"), "hit_items": F.lit(None).cast("array<string>")})
    marked = None
    for index in benchmark_blocks(items, item_id, item_text, block):
        marked = _mark(out if marked is None else stored(marked, "decontamination-block"), index, text)
    return _mark(out, None, text) if marked is None else marked


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per document the words that lie in benchmark windows and the items they come from."""
    found = find_benchmark_passages(documents(spark, folder, "doc_id", "text"), spark.read.parquet(f"{folder.rstrip('/')}/benchmark.parquet"))
    return found.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("bigint").alias("n_hit"),
        F.size("hit_items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("hit_items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
