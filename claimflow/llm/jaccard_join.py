"""Self-join of documents on the Jaccard similarity of their word shingles, by chosen paths.

A document is the set of its five-word shingles. Documents of equal sets are joined
as one class, so that copies cost nothing further. Sets are then split into buckets
on tokens that similar sets are likely to share: a run takes each set's least tokens
under some hash functions of its own, and sets that agree on all of them share a
bucket. Small buckets are compared by brute force on the whole sets. A bucket that is
too large is split again on more tokens, which are looked up only for its sets. As
many runs are made as are needed for a pair at the threshold to meet with the target
recall at each depth; runs share no hash function, so their chances are independent.

Buckets at the last depth are compared whatever their size, in cells of bounded size
that spread over the tasks. A cell returns the number of links of each set and one
edge per set towards the others that it is linked to, never the pairs. A pair that
meets more than once is counted where it meets first.

Defined results: null texts and texts without words have the empty set and are copies
of each other; a text of fewer than five words is one shingle; repeated rows are each
returned; an empty table gives an empty result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.components import connected_components
from claimflow.llm.frames import documents, extend, extended, stored
from claimflow.llm.words import ALNUM, by_bytes, gram_hashes, mix, word_hashes

SHINGLE = 5
SIMILARITY = 0.8
RECALL = 0.9999
DEPTHS = (2, 4, 8)  # sampled tokens that the sets of a bucket share, by depth
BUCKET = 4096  # sets in a bucket beyond which it is split again
CELL = 512  # sets of one side that a task compares at a time


def runs_needed(depth: int, similarity: float = SIMILARITY, recall: float = RECALL) -> int:
    """Runs after which two sets of this similarity have met with at least the target recall."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity**depth))


def sampled_paths(hashes: np.ndarray, offsets: np.ndarray, depth: int, similarity: float = SIMILARITY) -> np.ndarray:
    """For each set and run of this depth a hash of ``depth`` sampled tokens."""
    full = np.flatnonzero(np.diff(offsets))
    out = np.zeros((runs_needed(depth, similarity), len(offsets) - 1), np.uint64)
    for run, path in enumerate(out):
        path += np.uint64((depth << 32) + run)
        for factor in mix((np.uint64((depth << 32) + run * depth) + np.arange(1, depth + 1, dtype=np.uint64))):
            if len(full):
                path[full] = mix(path[full] + np.minimum.reduceat(mix(hashes ^ factor), offsets[full]))
    return np.ascontiguousarray(out.T).view(np.int64)


def _lists(table: np.ndarray) -> pa.Array:
    """Each row of the table as a list."""
    return pa.FixedSizeListArray.from_arrays(pa.array(table.ravel()), table.shape[1]).cast(pa.list_(pa.int64()))


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes of all texts in a row, repeats included, and the offsets of the texts."""
    words, offsets = word_hashes(column, ALNUM)
    n = np.diff(offsets)
    hashes, whole = gram_hashes(words, offsets, SHINGLE)
    for size in range(1, SHINGLE):  # a short text is one shingle
        at = offsets[:-1][n == size]
        hashes[at] = gram_hashes(words, offsets, size)[0][at]
        whole[at] = True
    return hashes[whole], np.concatenate([[0], np.cumsum(whole)])[offsets]


def distinct_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Each text's shingles once, ascending, and the offsets of the texts."""
    hashes, offsets = shingles(column)
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    order = np.lexsort((hashes, doc))
    hashes, doc = hashes[order], doc[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (doc[1:] != doc[:-1])
    return hashes[new], np.searchsorted(doc[new], np.arange(len(offsets)))


def _set_keys(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A hash of each set; 0 for the empty one."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes), dtype=np.uint64)])
    return mix(sums[offsets[1:]] - sums[offsets[:-1]]).view(np.int64)


def with_set_key(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``set_key``, equal for documents of equal shingle sets."""
    schema = extended(df, "set_key bigint")

    def add(batches):
        for batch in by_bytes(batches, text):
            yield extend(batch, schema, {"set_key": pa.array(_set_keys(*distinct_shingles(batch.column(text))))})

    return df.mapInArrow(add, schema)


def _paths(df: DataFrame, similarity: float) -> DataFrame:
    """``doc_id``, ``set_key`` and ``paths``: for each run of the first depth a hash of the sampled tokens."""

    def add(batches):
        for batch in by_bytes(batches, "text"):
            hashes, offsets = distinct_shingles(batch.column("text"))
            paths = _lists(sampled_paths(hashes, offsets, DEPTHS[0], similarity))
            keys = pa.array(_set_keys(hashes, offsets))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), keys, paths], ["doc_id", "set_key", "paths"])

    return df.select("doc_id", "text").mapInArrow(add, "doc_id bigint, set_key bigint, paths array<bigint>")


def _deeper_paths(sets: DataFrame, depth: int, similarity: float) -> DataFrame:
    """Add ``more_paths``: for each run of this depth a hash of the sampled tokens of ``shingles``."""
    schema = extended(sets, "more_paths array<bigint>")

    def add(batches):
        for batch in by_bytes(batches, "shingles"):
            packed = batch.column("shingles").to_pylist()
            hashes = np.frombuffer(b"".join(packed), "<u4").astype(np.uint64)
            offsets = np.concatenate([[0], np.cumsum([len(x) // 4 for x in packed])])
            yield extend(batch, schema, {"more_paths": _lists(sampled_paths(hashes, offsets, depth, similarity))})

    return sets.mapInArrow(add, schema)


def overlaps(a: list[np.ndarray], b: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """Sizes of the intersections of all sets of ``a`` with all of ``b``."""
    tokens = np.concatenate([*a, *b])
    row = np.repeat(np.arange(len(a) + len(b)), [len(s) for s in (*a, *b)])
    _, column, count = np.unique(tokens, return_inverse=True, return_counts=True)
    shared = count > 1
    number = np.cumsum(shared) - 1
    keep = shared[column]
    row, column = row[keep], number[column[keep]]
    out = np.zeros((len(a), len(b)), np.float32)
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    for at in range(0, int(shared.sum()), columns):
        here = slice(*np.searchsorted(column, [at, at + columns]))
        table = np.zeros((len(a) + len(b), min(columns, int(shared.sum()) - at)), np.float32)
        table[row[here], column[here] - at] = 1
        out += table[: len(a)] @ table[len(a) :].T
    return out


def _compare(rows: dict, upto: int, similarity: float) -> pa.RecordBatch | None:
    """Links and edges inside one cell."""
    keys, first = np.unique(np.array(rows["set_key"]), return_index=True)
    if len(keys) < 2:
        return None
    sets = [np.frombuffer(rows["shingles"][i], np.uint32) for i in first]
    paths = np.array([rows["paths"][i][:upto] for i in first]).reshape(len(keys), upto)
    split = np.array([[(rows["too_large"][i] or [])] for i in first], object)
    side = np.array([rows["block"][i] for i in first])
    cell = rows["cell"][first[0]]
    a = np.flatnonzero(side == cell["low"])
    b = a if cell["low"] == cell["high"] else np.flatnonzero(side == cell["high"])
    if not len(a) or not len(b):
        return None
    both = overlaps([sets[i] for i in a], [sets[i] for i in b])
    size = np.array([len(s) for s in sets])
    linked = both >= similarity * (size[a][:, None] + size[b][None, :] - both) - 1e-3
    if a is b:
        np.fill_diagonal(linked, False)
    counted = linked.copy()
    for run in range(upto):  # a pair that met in an earlier bucket was counted there, unless that one was split
        open_ = np.array([run not in x[0] for x in split[a]])
        counted &= ~((paths[a, run][:, None] == paths[b, run][None, :]) & open_[:, None])
    links = np.zeros(len(keys), np.int64)
    np.add.at(links, a, counted.sum(1))
    if a is not b:
        np.add.at(links, b, counted.sum(0))
    least = keys.copy()
    if linked.any():
        right = np.where(linked, keys[b][None, :], np.iinfo(np.int64).max).min(1)
        left = np.where(linked, keys[a][:, None], np.iinfo(np.int64).max).min(0)
        np.minimum.at(least, a, right)
        np.minimum.at(least, b, left)
    # every linked pair must end up connected: point both at the least neighbour of either
    out_a, out_b, out_n = [keys], [least], [links]
    i, j = np.nonzero(linked & (least[a][:, None] != least[b][None, :]))
    if len(i):
        pairs = np.unique(np.stack([least[a[i]], least[b[j]]], 1), axis=0)
        out_a.append(pairs[:, 0]), out_b.append(pairs[:, 1]), out_n.append(np.zeros(len(pairs), np.int64))
    columns = [np.concatenate(x) for x in (out_a, out_b, out_n)]
    some = (columns[0] != columns[1]) | (columns[2] > 0)
    return pa.RecordBatch.from_arrays([pa.array(c[some]) for c in columns], ["set_key", "other", "links"]) if some.any() else None


def _brute_force(members: DataFrame, first: int, similarity: float) -> DataFrame:
    """Compare the sets of each bucket; large buckets are dealt out in cells of two blocks of sets."""
    blocks = F.ceil(F.col("n") / CELL).cast("int")
    mine = F.pmod(F.xxhash64("set_key", "path"), blocks).cast("int")
    dealt = members.withColumn("block", mine).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    cell = F.struct(F.col("path"), F.least("block", "_other").alias("low"), F.greatest("block", "_other").alias("high"))
    dealt = dealt.select(cell.alias("cell"), "run", "block", "set_key", "shingles", "paths", "too_large")

    def compare(batches):
        held, names = None, ["cell", "run", "block", "set_key", "shingles", "paths", "too_large"]
        for batch in batches:
            rows = batch.to_pydict()
            for i, cell in enumerate(rows["cell"]):
                if held and held["cell"][0] != cell:
                    if (out := _compare(held, first + held["run"][0], similarity)) is not None:
                        yield out
                    held = None
                held = held or {n: [] for n in names}
                for n in names:
                    held[n].append(rows[n][i])
        if held and (out := _compare(held, first + held["run"][0], similarity)) is not None:
            yield out

    parts = dealt.repartition("cell").sortWithinPartitions("cell")
    return parts.mapInArrow(compare, "set_key bigint, other bigint, links bigint")


def _sets(df: DataFrame) -> DataFrame:
    """Each document's shingles as packed 32-bit hashes."""

    def pack(batches):
        for batch in by_bytes(batches, "text"):
            hashes, offsets = distinct_shingles(batch.column("text"))
            short = (hashes >> np.uint64(32)).astype("<u4")
            packed = [np.unique(short[a:b]).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
            keys = pa.array(_set_keys(hashes, offsets))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), keys, pa.array(packed, pa.binary())], ["doc_id", "set_key", "shingles"])

    return df.select("doc_id", "text").mapInArrow(pack, "doc_id bigint, set_key bigint, shingles binary")


def similar_sets(df: DataFrame, similarity: float = SIMILARITY, bucket: int = BUCKET) -> tuple[DataFrame, DataFrame]:
    """The documents' ``doc_id`` and ``set_key``, and per linked set its ``component`` and number of ``links``.

    ``df`` has a long ``doc_id`` and a ``text``. Sets without a link are not in the second table.
    """
    docs = stored(_paths(df, similarity), "jaccard-paths")
    owner = F.min(F.coalesce("doc_id", F.lit(-(2**63)))).alias("owner")
    active = docs.groupBy("set_key").agg(owner, F.any_value("paths").alias("paths"))
    active = active.withColumn("too_large", F.array().cast("array<int>"))
    sets = _sets(df).withColumn("owner", F.coalesce("doc_id", F.lit(-(2**63)))).drop("doc_id")
    found, first = None, 0
    for depth, deeper_depth in zip(DEPTHS, (*DEPTHS[1:], None), strict=True):
        runs = runs_needed(depth, similarity)
        here = F.slice("paths", first + 1, runs)
        met = active.select("set_key", "owner", F.posexplode(here).alias("run", "path"))
        sizes = met.groupBy("path").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
        met = stored(met.join(sizes, "path"), "jaccard-buckets")
        large = met.filter(F.lit(deeper_depth is not None) & (F.col("n") > bucket))
        deeper = bool(large.head(1))
        if deeper:  # pairs that share a large bucket are found further down, so it doesn't count as a meeting
            split = large.groupBy("set_key").agg(F.collect_set(F.col("run") + first).alias("_more"))
            active = active.join(split, "set_key", "left").withColumn("split", F.col("_more").isNotNull())
            more = F.concat("too_large", F.coalesce("_more", F.array().cast("array<int>")))
            active = stored(active.withColumn("too_large", more).drop("_more"), "jaccard-active")
        small = met.filter(F.col("n") <= bucket) if deeper else met
        mine = small.groupBy("set_key", "owner").agg(F.collect_list(F.struct("run", "path", "n")).alias("buckets"))
        whole = sets.join(mine, ["set_key", "owner"]).join(active.drop("owner"), "set_key")
        members = whole.select("set_key", "shingles", "paths", "too_large", F.inline("buckets"))
        part = stored(_brute_force(members, first, similarity), "jaccard-links")
        found = part if found is None else found.union(part)
        if not deeper:
            break
        split = sets.join(active.filter("split").drop("split"), ["set_key", "owner"]).dropDuplicates(["set_key", "owner"])
        split = _deeper_paths(split, deeper_depth, similarity).withColumn("paths", F.concat("paths", "more_paths")).drop("more_paths")
        split = stored(split, "jaccard-split-sets")
        sets, active = split.select("set_key", "owner", "shingles"), split.drop("shingles")
        first += runs
    groups = connected_components(found.select(F.col("set_key").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("set_key").agg(F.sum("links").alias("links"))
    nodes = groups.union(groups.select("component", "component")).distinct()
    return docs.select("doc_id", "set_key"), nodes.withColumnRenamed("node", "set_key").join(links, "set_key", "left")


def similarity_classes(df: DataFrame, similarity: float = SIMILARITY, bucket: int = BUCKET) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id``, ``links`` and ``copies``.

    ``class_id`` is the smallest id among all documents that links and copies connect,
    ``links`` the number of different shingle sets at least as similar as the
    threshold, and ``copies`` the number of documents of the same set, itself included.
    """
    docs, linked = similar_sets(df, similarity, bucket)
    sets = docs.groupBy("set_key").agg(F.min("doc_id").alias("least"), F.count(F.lit(1)).alias("copies")).join(linked, "set_key", "left")
    sets = sets.withColumn("component", F.coalesce("component", "set_key"))
    classes = sets.groupBy("component").agg(F.min("least").alias("class_id"))
    sets = sets.join(classes, "component").select("set_key", "class_id", F.coalesce("links", F.lit(0)).cast("bigint").alias("links"), "copies")
    return docs.join(sets, "set_key").select("doc_id", "class_id", "links", "copies")


def one_of_each_class(df: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """The rows of ``df`` without all but one document of each class: the one with the smallest id.

    Only the rows to leave out, and those that are repeated in full, are joined back.
    """
    owner = F.coalesce("doc_id", F.lit(-(2**63)))
    docs, linked = similar_sets(df, similarity)
    rows = docs.groupBy("set_key", owner.alias("_owner")).agg(F.count(F.lit(1)).alias("times"))
    sets = rows.groupBy("set_key").agg(F.min("_owner").alias("least")).join(linked, "set_key", "left")
    sets = sets.select(F.coalesce("component", "set_key").alias("component"), F.struct(F.col("least").alias("_owner"), "set_key").alias("first"))
    kept = sets.groupBy("component").agg(F.min("first").alias("first")).select("first.*", F.lit(True).alias("kept"))
    marked = stored(rows.join(kept, ["set_key", "_owner"], "left").filter("kept is null or times > 1"), "jaccard-marked")
    keyed = with_set_key(df).withColumn("_owner", owner)
    single = keyed.join(marked, ["set_key", "_owner"], "left_anti")
    repeated = keyed.join(marked.filter("kept"), ["set_key", "_owner"], "left_semi").dropDuplicates(["set_key", "_owner"])
    return single.unionByName(repeated).select(df.columns)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Class, links and copies of every document, for Jaccard similarities of 0.8 or more."""
    return similarity_classes(documents(spark, folder, "doc_id", "text"))
