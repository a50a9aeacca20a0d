"""Spelling variants: words that differ by one letter, grouped under the most frequent form.

Near words are found by pivotal grams. The two-letter grams of all words are ranked by
how many words have them, and a word's three rarest grams are its prefix. Out of them
dynamic programming picks the two rarest that don't overlap, its pivots. One edit spoils
at most one pivot, so of two near words one has a pivot in the other's prefix. Pivots
are looked up among prefixes by gram, position and word length, where an edit can have
moved them, and by the part of the word that the edit left; what is found is verified by
its edit distance. Pairs are reduced to each
word's near words, of which there are few, and never gathered by gram.

A word's form is its most frequent near word, if at least twice as frequent. As counts
double along such links, following them ends after a few steps, each a join.

All joins are merge joins: stored words are well compressed, so the size of their file
would have tables of many millions of rows gathered and broadcast by the driver.

Defined results: a null text has no words; a null id counts as an empty one; repeated
rows count each time; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimflow.llm.frames import documents, stored
from claimflow.llm.spans import gather
from claimflow.llm.words import LOWER, by_bytes, find_words, hash_spans, text_bytes

COUNT_BYTES = 16 << 20  # text bytes whose words are counted at a time
LEAST_LETTERS = 5
LEAST_COUNT = 3
SLIP = 97  # one word in so many loses a letter
PREFIX = 3  # a gram length of two times one edit, plus one

_BYTE = np.arange(256)
_LETTER = ((_BYTE >= 0x41) & (_BYTE <= 0x5A)) | ((_BYTE >= 0x61) & (_BYTE <= 0x7A)) | (_BYTE == 0xC3)
_WIDE = 0xC3  # first byte of U+00C0 to U+00FF
_LONG = 64  # bytes from which a word's checksum is taken on its own
_ALL = 0xFFFFFFFF
_CRC = np.array([zlib.crc32(bytes([i]), _ALL) ^ _ALL for i in range(256)], dtype=np.uint32)


def letter_runs(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and end byte of every run of A-Z, a-z and U+00C0 to U+00FF."""
    inside = _LETTER[raw]
    inside[1:] |= raw[:-1] == _WIDE
    return find_words(inside.view(np.uint8), offsets, np.array([False, True]))


def checksums(lowered: np.ndarray, first: np.ndarray, end: np.ndarray, start: np.ndarray) -> np.ndarray:
    """The crc32 of each span, continued from the crc32 ``start``."""
    state, size = start ^ np.uint32(_ALL), end - first
    at = np.flatnonzero(size < _LONG)
    for step in range(_LONG):
        at = at[size[at] > step]
        if not len(at):
            break
        now = state[at]
        state[at] = _CRC[(now ^ lowered[first[at] + step]) & np.uint32(255)] ^ (now >> np.uint32(8))
    out = state ^ np.uint32(_ALL)
    for i in np.flatnonzero(size >= _LONG):
        out[i] = zlib.crc32(lowered[first[i] : end[i]].tobytes(), int(start[i]))
    return out


def _count_batch(batch: pa.RecordBatch) -> list[tuple[pa.Array, pa.Array]]:
    """The words of a batch with their counts: whole ones, then those that lost a letter."""
    raw, offsets = text_bytes(batch.column("text"))
    first, end = letter_runs(raw, offsets)
    lowered = LOWER[raw]
    ids = np.array([zlib.crc32(f"{'' if i is None else i}:".encode()) for i in batch.column("doc_id").to_pylist()], dtype=np.uint32)
    hashed = checksums(lowered, first, end, np.repeat(ids, np.diff(np.searchsorted(first, offsets))))
    slipped = hashed % np.uint32(SLIP) == 0
    whole = np.flatnonzero(~slipped & (end - first >= LEAST_LETTERS))
    _, one, times = np.unique(hash_spans(raw, first[whole], end[whole]), return_index=True, return_counts=True)
    starts, sizes = first[whole[one]], (end - first)[whole[one]]
    letters = gather(lowered, starts, sizes)
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    words = pa.LargeStringArray.from_buffers(len(sizes), pa.py_buffer(ends), pa.py_buffer(letters)).cast(pa.string())
    short = Counter()
    for i in np.flatnonzero(slipped & (end - first > LEAST_LETTERS)):
        text = lowered[first[i] : end[i]].tobytes().decode()
        gone = int(hashed[i]) % len(text)
        short[text[:gone] + text[gone + 1 :]] += 1
    return [(words, pa.array(times)), (pa.array(list(short), pa.string()), pa.array(list(short.values()), pa.int64()))]


def count_words(df: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all words of ``text``; by a checksum of id and word, one in 97 has lost a letter."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", COUNT_BYTES):
            for columns in _count_batch(batch):
                yield pa.RecordBatch.from_arrays(list(columns), ["word", "n"])

    parts = df.select("doc_id", "text").mapInArrow(count, "word string, n bigint").where(F.char_length("word") >= LEAST_LETTERS)
    return parts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_COUNT)


def gram_ranks(words: DataFrame) -> dict[str, int]:
    """All two-letter grams, the rarest first; their number is bounded by the square of the alphabet."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for word in batch.column("word").to_pylist():
                counts.update({word[i : i + 2] for i in range(len(word) - 1)})
        yield pa.RecordBatch.from_arrays([pa.array(list(counts), pa.string()), pa.array(list(counts.values()), pa.int64())], ["gram", "words"])

    grams = words.select("word").mapInArrow(count, "gram string, words bigint").groupBy("gram").agg(F.sum("words").alias("words"))
    return {row["gram"]: rank for rank, row in enumerate(grams.orderBy("words", "gram").collect())}


def rarest_grams(word: str, ranks: dict[str, int]) -> tuple[list[tuple[int, int]], tuple[tuple[int, int], tuple[int, int]]]:
    """The prefix of a word, its rarest grams as (rank, position) with all ties of the last, and the two pivots in it.

    From left to right the best pair is the better of the best one so far and this
    gram with the rarest gram that ends before it.
    """
    grams = [(ranks[word[i : i + 2]], i) for i in range(len(word) - 1)]
    last = heapq.nsmallest(PREFIX, grams)[-1][0]
    prefix = [g for g in grams if g[0] <= last]
    before, previous, best = None, prefix[0], None
    for gram in prefix[1:]:
        apart = [g for g in (before, previous if gram[1] - previous[1] > 1 else None) if g]
        if apart and (best is None or min(apart)[0] + gram[0] < best[0][0] + best[1][0]):
            best = (min(apart), gram)
        before, previous = min(g for g in (before, previous) if g), gram
    return prefix, best


def word_places(word: str, grams: list[tuple[int, int]]) -> list[int]:
    """Where a word meets its near words that share one of these grams.

    An edit beside a gram leaves the gram, all on its other side, and one half of the
    edited side. The length of the shorter word, which is this word's or one less,
    tells both where to halve.
    """
    places = []
    for _, at in grams:
        for side, (kept, edited) in enumerate(((word[: at + 2], word[at + 2 :]), (word[at:], word[:at]))):
            for length in (len(word), len(word) - 1):
                left, seed = length - len(kept), 4 * length + 2 * side
                if left >= 0:
                    half = left // 2
                    places.append(xxh64_intdigest(f"{kept} {edited[:half]}", seed))
                    places.append(xxh64_intdigest(f"{kept} {edited[len(edited) - left + half :]}", seed + 1))
    return places


def _places(words: DataFrame, ranks: dict[str, int], pivots: bool) -> DataFrame:
    """Every word at the places of its pivots, or of its prefix."""

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [word_places(word, rarest_grams(word, ranks)[pivots]) for word in batch.column("word").to_pylist()]
            taken = batch.take(pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found])))
            places = np.fromiter((p for f in found for p in f), np.uint64)
            yield pa.RecordBatch.from_arrays([pa.array(places.view(np.int64)), *taken.columns], ["place", "word", "n"])

    return words.select("word", "n").mapInArrow(place, "place bigint, word string, n bigint")


def near_words(words: DataFrame) -> DataFrame:
    """All pairs of words at edit distance 1, in both directions: word, near, near_n."""
    ranks = gram_ranks(words)
    pivots = _places(words, ranks, pivots=True).withColumnsRenamed({"word": "near", "n": "near_n"})
    met = _places(words, ranks, pivots=False).join(pivots.hint("merge"), "place").where("word <> near AND levenshtein(word, near, 1) = 1")
    pair = lambda word, near, near_n: F.struct(F.col(word).alias("word"), F.col(near).alias("near"), F.col(near_n).alias("near_n"))
    return met.select(F.explode(F.array(pair("word", "near", "near_n"), pair("near", "word", "n"))).alias("p")).select("p.*").distinct()


def last_forms(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where the links from ``word`` to ``form`` end. Every round doubles the steps taken."""
    roots, left = stored(forms.select("word", F.col("form").alias("root")), "roots"), None
    while left != 0:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further.hint("merge"), "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("on")), "roots")
        roots, left = moved.select("word", "root"), moved.where("on").count()
    return roots


def spelling_variants(df: DataFrame) -> DataFrame:
    """Every frequent word of ``text`` with its near words' number, its form and the root that its forms lead to."""
    words = stored(count_words(df), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("minus"), "near"))  # ties go to the smaller word
    near = near_words(words).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    twice = -F.col("best.minus") >= 2 * F.col("n")
    out = words.join(near.hint("merge"), "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(twice, F.col("best.near")).alias("form"),
        F.when(twice, -F.col("best.minus")).alias("form_n"),
    )
    out = stored(out, "forms")
    rooted = out.join(last_forms(out.where("form IS NOT NULL")).hint("merge"), "word", "left")
    return rooted.select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def document_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """The spelling variants in all stored documents."""
    return spelling_variants(documents(spark, folder, "doc_id", "text"))
