"""Near copies by SimHash: fingerprints of word shingles, linked where few bits differ.

A fingerprint has a bit set where more than half of a text's shingle hashes have it.
Links are found by the generalised pigeonhole principle. The 64 bits are grouped into
parts, bits that go together in one part, and each part gets a threshold of its own, so
that two fingerprints within the allowed distance are within the threshold in some part.
Dynamic programming picks the thresholds with the fewest expected comparisons, estimated
on a bounded sample of fingerprints; the sample decides on the cost alone, never on what
is found. Fingerprints meet where they agree on a part but for as many bits as its
threshold allows. There the whole fingerprints are compared, and of all links only as
many are returned as keep the linked ones together. Crowded places are cut into cells
of bounded size that spread over the tasks.

Defined results: null texts and texts without words have fingerprint zero and are copies
of each other; a text of fewer than four words is one shingle; repeated rows are each
returned; a null id is never the smallest of its component unless all are null; an empty
table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from claimflow.llm.components import connected_components
from claimflow.llm.frames import documents, stored
from claimflow.llm.words import LOWER, SOLID, by_bytes, find_words, text_bytes

SHINGLE = 4
SEED = 42
DISTANCE = 4
SAMPLE = 1 << 16  # fingerprints on which comparisons are estimated
CELL = 2048  # fingerprints of one place beyond which it is cut
ROW_COST = 200  # comparisons that take as long as bringing one fingerprint to a place
SHINGLES = 1 << 19  # hashes whose bits are counted at a time


def fingerprints(column: pa.Array) -> np.ndarray:
    """The fingerprint of each text of a string column."""
    raw, offsets = text_bytes(column)
    out = np.zeros(len(offsets) - 1, np.uint64)
    if not len(raw):
        return out
    first, end = find_words(raw, offsets, SOLID)
    starts = np.searchsorted(first, offsets)
    # One space after each word: the words of a shingle stand in a row.
    kept = SOLID[raw]
    kept[end[end < len(raw)]] = True
    text = np.where(SOLID[raw], LOWER[raw], 0x20).astype(np.uint8)[kept].tobytes()
    place = np.concatenate([[0], np.cumsum(kept)])
    first, end = place[first], place[end]
    for doc in np.flatnonzero(np.diff(starts)):
        a, b = int(starts[doc]), int(starts[doc + 1])
        size = min(SHINGLE, b - a)
        counts, n = np.zeros(64, np.int64), b - a - size + 1
        for at in range(a, a + n, SHINGLES):
            stop = min(at + SHINGLES, a + n)
            spans = zip(first[at:stop].tolist(), end[at + size - 1 : stop + size - 1].tolist(), strict=True)
            hashes = np.array([xxh64_intdigest(text[i:j], SEED) for i, j in spans], dtype="<u8")
            counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        out[doc] = np.packbits(2 * counts > n, bitorder="little").view("<u8")[0]
    return out


def _alike(values: np.ndarray) -> float:
    """The share of pairs with equal values."""
    counts = np.unique(values, return_counts=True)[1].astype(float)
    return float((counts * (counts - 1)).sum() / max(1, len(values) * (len(values) - 1)))


def _parts(bits: np.ndarray, number: int) -> list[np.ndarray]:
    """The 64 bits in ``number`` groups of about equal size, each grown by the bit that goes with it most."""
    spread = bits.std(axis=0)
    together = np.abs(np.cov(bits.T)) / np.maximum(np.outer(spread, spread), 1e-9)
    free, parts = list(range(64)), []
    for i in range(number):
        part = [max(free, key=lambda b: together[b, free].sum())]
        free.remove(part[0])
        while len(part) < (64 * (i + 1)) // number - (64 * i) // number:
            part.append(max(free, key=lambda b: together[b, part].sum()))
            free.remove(part[-1])
        parts.append(np.array(part))
    return parts


def places_to_meet(sample: np.ndarray, total: int, distance: int = DISTANCE) -> list[int]:
    """Masks such that two fingerprints within ``distance`` are equal under at least one of them.

    A part with threshold 0 has one mask, with threshold 1 a mask without each of its
    bits; parts may also go unused. Thresholds plus one add up to ``distance`` plus one.
    """
    bits = ((sample[:, None] >> np.arange(64, dtype=np.uint64)) & np.uint64(1)).astype(float)
    best: tuple[float, list[int]] | None = None
    for number in range((distance + 2) // 2, distance + 2):
        plans: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for part in _parts(bits, number):
            whole = sum(1 << int(b) for b in part)
            options = [[], [whole], [whole & ~(1 << int(b)) for b in part]]
            costs = [sum(ROW_COST * total + _alike(sample & np.uint64(m)) * total**2 / 2 for m in masks) for masks in options]
            grown: dict[int, tuple[float, list[int]]] = {}
            for reached, (cost, masks) in plans.items():
                for more, (extra, added) in enumerate(zip(costs, options, strict=True)):
                    now = min(reached + more, distance + 1)
                    if now not in grown or cost + extra < grown[now][0]:
                        grown[now] = (cost + extra, masks + added)
            plans = grown
        if best is None or plans[distance + 1][0] < best[0]:
            best = plans[distance + 1]
    return best[1]


def _roots(parent: np.ndarray, nodes: np.ndarray) -> np.ndarray:
    while np.any(parent[nodes] != nodes):
        nodes = parent[nodes]
    return nodes


def links_within(places: np.ndarray, prints: np.ndarray, distance: int = DISTANCE) -> np.ndarray:
    """For each fingerprint the row of one that it is linked to, directly or through others of its place.

    Rows are sorted by place. Each is compared with the next one, the one after that, and
    so on, as long as the place is the same.
    """
    parent, at, step = np.arange(len(prints)), np.arange(len(prints)), 1
    while len(at):
        at = at[at + step < len(prints)]
        at = at[places[at] == places[at + step]]
        near = at[np.bitwise_count(prints[at] ^ prints[at + step]) <= distance]
        a, b = near, near + step
        while len(a):
            a, b = _roots(parent, a), _roots(parent, b)
            a, b = np.minimum(a, b)[a != b], np.maximum(a, b)[a != b]
            np.minimum.at(parent, b, a)
        step += 1
    return _roots(parent, parent)


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the fingerprints of each place; rows come sorted by place."""

    def linked(places: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        to = links_within(places, prints.view(np.uint64))
        moved = np.flatnonzero(prints != prints[to])
        return pa.RecordBatch.from_arrays([pa.array(prints[moved]), pa.array(prints[to[moved]])], ["a", "b"])

    places, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for batch in batches:
        places = np.concatenate([places, batch.column("place").to_numpy()])
        prints = np.concatenate([prints, batch.column("print").to_numpy()])
        other = np.flatnonzero(places != places[-1]) if len(places) else places
        open_from = int(other[-1]) + 1 if len(other) else 0  # the last place may go on in the next batch
        if open_from:
            yield linked(places[:open_from], prints[:open_from])
            places, prints = places[open_from:], prints[open_from:]
    yield linked(places, prints)


def near_prints(prints: DataFrame, distance: int = DISTANCE) -> DataFrame:
    """Pairs ``a``, ``b`` of the distinct ``print`` that join all fingerprints within ``distance``, directly or in steps."""
    total = prints.count()
    sample = prints.orderBy(F.xxhash64("print")).limit(SAMPLE).toPandas()["print"].to_numpy(np.int64).view(np.uint64)
    if total < 2:
        return prints.select(F.col("print").alias("a"), F.col("print").alias("b")).limit(0)
    masks = np.array(places_to_meet(sample, total, distance), np.uint64).view(np.int64).tolist()
    place = F.transform(F.array(*map(F.lit, masks)), lambda mask, i: F.xxhash64(i, F.col("print").bitwiseAND(mask)))
    met = prints.select("print", F.explode(place).alias("place"))
    crowded = met.groupBy("place").agg(F.ceil(F.count(F.lit(1)) / CELL).alias("blocks")).where("blocks > 1")
    # Every two blocks of a crowded place share a cell.
    block = F.pmod(F.xxhash64("print", F.lit("block")), F.col("blocks"))
    cell = F.transform(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1), lambda other: F.xxhash64("place", F.least(block, other), F.greatest(block, other)))
    cells = met.join(crowded, "place", "left").select("print", F.explode(F.when(F.col("blocks").isNull(), F.array("place")).otherwise(cell)).alias("place"))
    return cells.repartition("place").sortWithinPartitions("place").mapInArrow(_compare, "a bigint, b bigint")


def near_copies(df: DataFrame) -> DataFrame:
    """Every row's ``fingerprint`` and ``component_id``, the smallest id that links lead to."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text"):
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(fingerprints(batch.column("text")).view(np.int64))], ["doc_id", "print"])

    marked = stored(df.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").mapInArrow(mark, "doc_id bigint, print bigint"), "prints")
    prints = stored(marked.groupBy("print").agg(F.min("doc_id").alias("least")), "distinct-prints")
    joined = connected_components(near_prints(prints.select("print")))
    grouped = prints.join(joined.withColumnRenamed("node", "print"), "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = grouped.groupBy("component").agg(F.min("least").alias("component_id"))
    ids = stored(grouped.join(smallest, "component").select("print", "component_id"), "components")
    return marked.join(ids, "print").select("doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All stored documents with their fingerprints and the near copies that they belong to."""
    return near_copies(documents(spark, folder, "doc_id", "text"))
