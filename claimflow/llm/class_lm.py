"""Scores texts with a class-based bigram language model trained on the corpus.

Words are runs of characters other than white space, with A-Z folded; every text
ends with an end token, which also stands before its first word. Exchange clustering
assigns words to classes: in each round Spark counts over the whole corpus which classes
stand before each frequent word, then these words leave their classes block by block and
join the class whose words follow the most similar company. All other words, however
many there are, start in a class of their own. They stay a Spark table, in which each
moves to a class that explains its company better by more than it costs to name one.

The probability of a word is that of its class after the class before, times that
of the word within its class, mixed with a plain word frequency. One unit of count in
the class of unmoved rare words is kept for words never seen in training. As both parts
are proportional to the word's count plus one, a text's score is a sum over class pairs
and a sum over word counts.

Defined results: a null or empty text is an end token; repeated rows get equal
scores; without training texts every count is 0; an empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.frames import documents, stored
from claimflow.llm.labels import in_fold
from claimflow.llm.words import SOLID, by_bytes, word_hashes

FREQUENT = 65_535  # words whose classes every task holds; their numbers fit 16 bits, 0 is any other word
CLASSES = 48
ROUNDS = 4
MIX = 0.95  # weight of the class model against plain word frequency
PRIOR = 50.0  # class transitions added in proportion to the frequency of the class
BLOCKS = 256  # parts of the frequent words that change classes one after another
END = np.uint64(0xE4D0F7E87)  # the end token's place among word hashes
_FLUSH = 1 << 19


def text_tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the offsets of the texts."""
    words, offsets = word_hashes(column, SOLID)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def count_words(df: DataFrame) -> DataFrame:
    """``word`` (its hash) and ``n``, over all texts."""

    def merge(parts: list) -> tuple[np.ndarray, np.ndarray]:
        words, at = np.unique(np.concatenate([w for w, _ in parts]), return_inverse=True)
        return words, np.bincount(at, np.concatenate([n for _, n in parts]), len(words)).astype(np.int64)

    def rows(words, n):
        return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], ["word", "n"])

    def count(batches):
        parts, size = [], 0
        for batch in by_bytes(batches, "text"):
            parts.append(np.unique(text_tokens(batch.column("text"))[0], return_counts=True))
            size += len(parts[-1][0])
            if size > 2 * _FLUSH:
                parts = [merge(parts)]
                size = len(parts[0][0])
                if size > _FLUSH:
                    yield rows(*parts[0])
                    parts, size = [], 0
        if parts:
            yield rows(*merge(parts))

    return df.select("text").mapInArrow(count, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Vocabulary:
    """The frequent words by ascending hash with their counts, and the totals over all words."""

    words: np.ndarray
    counts: np.ndarray
    tokens: int
    types: int

    def number(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers from 1 for frequent words, 0 for others."""
        if not len(self.words):
            return np.zeros(len(hashes), np.uint16)
        at = np.minimum(np.searchsorted(self.words, hashes), len(self.words) - 1)
        return np.where(self.words[at] == hashes, at + 1, 0).astype(np.uint16)


def vocabulary(counts: DataFrame, size: int = FREQUENT) -> Vocabulary:
    total = counts.agg(F.sum("n"), F.count(F.lit(1))).first()
    top = counts.orderBy(F.desc("n"), "word").limit(size).toPandas()
    words = top["word"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(words)
    return Vocabulary(words[order], top["n"].to_numpy(np.int64)[order], int(total[0] or 0), int(total[1]))


def encode(df: DataFrame, known: Vocabulary) -> DataFrame:
    """Per document ``n_tokens``, packed 16-bit ``ids``, its other words (``rare``, each once) and ``which`` of them stands at each id 0."""
    shared = df.sparkSession.sparkContext.broadcast(known)

    def add(batches):
        for batch in by_bytes(batches, "text"):
            words, offsets = text_tokens(batch.column("text"))
            ids = shared.value.number(words)
            rare = np.flatnonzero(ids == 0)
            doc = np.searchsorted(offsets, rare, "right") - 1
            order = np.lexsort((words[rare], doc))
            by_doc, hashes = doc[order], words[rare][order]
            new = np.ones(len(doc), bool)
            new[1:] = (by_doc[1:] != by_doc[:-1]) | (hashes[1:] != hashes[:-1])
            starts = np.searchsorted(by_doc[new], np.arange(batch.num_rows + 1))
            which = np.empty(len(rare), np.int64)
            which[order] = np.cumsum(new) - 1
            which -= starts[doc]
            packed = [_pack(ids, "<u2", offsets), _pack(which, "<u4", np.searchsorted(rare, offsets))]
            lists = pa.ListArray.from_arrays(pa.array(starts.astype(np.int32)), pa.array(hashes[new].view(np.int64)))
            columns = [batch.column("doc_id"), batch.column("training"), pa.array(np.diff(offsets)), *packed, lists]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "training", "n_tokens", "ids", "which", "rare"])

    schema = "doc_id bigint, training boolean, n_tokens bigint, ids binary, which binary, rare array<bigint>"
    return df.select("doc_id", "training", "text").mapInArrow(add, schema)


def _pack(values: np.ndarray, kind: str, offsets: np.ndarray) -> pa.Array:
    """The values of each text as bytes."""
    return pa.array([values[a:b].astype(kind).tobytes() for a, b in zip(offsets[:-1], offsets[1:], strict=True)], pa.binary())


def _unpack(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of all texts of a batch, and the offsets of the texts."""
    packed = column.to_pylist()
    size = np.dtype(kind).itemsize
    return np.frombuffer(b"".join(packed), kind).astype(np.int64), np.cumsum([0] + [len(p) // size for p in packed])


def _with_previous(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """The values of all texts, and for each the value before it: at the start of a text that of the end token."""
    values, offsets = _unpack(column, kind)
    before = np.roll(values, 1)
    before[offsets[:-1]] = values[offsets[1:] - 1]
    return values, before


def _rare_words(column: pa.Array, sizes: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """For each id 0 of a batch the place of its word among all rare words of the batch, and where each text's words start.

    ``column`` is ``which``, ``sizes`` the number of rare words of each text.
    """
    which, offsets = _unpack(column, "<u4")
    starts = np.concatenate([[0], np.cumsum(sizes.to_numpy())]).astype(np.int64)
    return which + np.repeat(starts[:-1], np.diff(offsets)), starts


def companies(encoded: DataFrame, classes: np.ndarray) -> np.ndarray:
    """How often each frequent word (row 0: all rare ones) follows each class, over all training texts."""
    shared = encoded.sparkSession.sparkContext.broadcast(classes)
    names = [f"c{i}" for i in range(CLASSES)]

    def count(batches):
        classes = shared.value
        total = np.zeros(len(classes) * CLASSES, np.int64)
        for batch in by_bytes(batches, "ids"):
            ids, before = _with_previous(batch.column("ids"), "<u2")
            total += np.bincount(ids * CLASSES + classes[before], minlength=len(total))
        rows = total.reshape(-1, CLASSES)
        used = np.flatnonzero(rows.any(1))
        for part in np.array_split(used, len(used) // 10_000 + 1):
            yield pa.RecordBatch.from_arrays([pa.array(part), *(pa.array(rows[part, i]) for i in range(CLASSES))], ["word", *names])

    parts = encoded.filter("training").select("ids").mapInArrow(count, "word bigint, " + ", ".join(f"{n} bigint" for n in names))
    out = np.zeros((len(classes), CLASSES), np.int64)
    for batch in parts.groupBy("word").agg(*[F.sum(n).alias(n) for n in names]).toArrow().to_batches():
        out[batch.column("word").to_numpy()] = np.stack([batch.column(n).to_numpy() for n in names], 1)
    return out


def _fit(pairs: np.ndarray) -> np.ndarray:
    """Log of the share that each class before (row) has in the company of each class (column)."""
    return np.log((pairs + 0.1) / (pairs.sum(0) + 0.1 * CLASSES))


def exchange(encoded: DataFrame, known: Vocabulary, rounds: int = ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The class of each frequent word (row 0: class 0, of all others), and the fit of each class to the classes before."""
    rank = np.argsort(np.argsort(-known.counts, kind="stable"), kind="stable")
    classes = np.concatenate([[0], 1 + rank % (CLASSES - 1)]).astype(np.int64)
    for _ in range(rounds):
        seen = companies(encoded, classes)
        pairs = _pairs(seen, classes)
        for block in np.array_split(np.arange(1, len(classes)), BLOCKS):
            pairs -= _pairs(seen[block], classes[block])
            classes[block] = 1 + (seen[block] @ _fit(pairs)[:, 1:]).argmax(1)
            pairs += _pairs(seen[block], classes[block])
    return classes, _fit(_pairs(companies(encoded, classes), classes))


def _pairs(seen: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Counts of each class (column) after each class (row)."""
    out = np.zeros((CLASSES, CLASSES))
    np.add.at(out.T, classes, seen)
    return out


def rare_classes(encoded: DataFrame, classes: np.ndarray, fit: np.ndarray) -> DataFrame:
    """``word``, ``class`` and ``n`` of every training word that is not a frequent one.

    A word leaves class 0 where another class makes its company more likely by more than
    a factor of the number of classes, so single occurrences rarely decide.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(classes)

    def count(batches):
        for batch in by_bytes(batches, "ids"):
            ids, before = _with_previous(batch.column("ids"), "<u2")
            rare = batch.column("rare")
            words = rare.flatten().to_numpy()[_rare_words(batch.column("which"), pc.list_value_length(rare))[0]]
            before = shared.value[before[ids == 0]]
            order = np.lexsort((before, words))
            words, before = words[order], before[order]
            first = np.flatnonzero(np.append(True, (words[1:] != words[:-1]) | (before[1:] != before[:-1]))[: len(words)])
            columns = [words[first], before[first].astype(np.int32), np.diff(np.append(first, len(words)))]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["word", "before", "n"])

    def choose(batches):
        for batch in batches:
            company = batch.column("company")
            word = np.repeat(np.arange(batch.num_rows), pc.list_value_length(company).to_numpy())
            seen = np.zeros((batch.num_rows, CLASSES))
            np.add.at(seen, (word, company.flatten().field("before").to_numpy()), company.flatten().field("n").to_numpy())
            gain = seen @ (fit - fit[:, :1])
            gain[:, 0] = np.log(CLASSES)
            columns = [batch.column("word"), pa.array(gain.argmax(1).astype(np.int32)), pa.array(seen.sum(1).astype(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["word", "class", "n"])

    counts = encoded.filter("training").select("ids", "which", "rare").mapInArrow(count, "word bigint, before int, n bigint")
    company = counts.repartition("word").groupBy("word", "before").agg(F.sum("n").alias("n")).groupBy("word").agg(F.collect_list(F.struct("before", "n")).alias("company"))
    return company.mapInArrow(choose, "word bigint, class int, n bigint")


def classify(encoded: DataFrame, known: Vocabulary, classes: np.ndarray, rare: DataFrame) -> DataFrame:
    """Per document ``n_known``, ``log_sum`` (over the counts of its words plus one) and the packed ``classes`` of its tokens."""
    shared = encoded.sparkSession.sparkContext.broadcast((classes, np.concatenate([[0], known.counts])))
    names = ["doc_id", "training", "n_tokens", "n_known", "log_sum", "classes"]

    def add(batches):
        classes, counts = shared.value
        for batch in by_bytes(batches, "ids"):
            ids, offsets = _unpack(batch.column("ids"), "<u2")
            which, starts = _rare_words(batch.column("which"), batch.column("n_rare"))
            found = batch.column("found")
            words = found.flatten()
            at = words.field("place").to_numpy() + np.repeat(starts[:-1], pc.fill_null(pc.list_value_length(found), 0).to_numpy())
            own = np.zeros((2, starts[-1]), np.int64)
            own[:, at] = words.field("class").to_numpy(), words.field("n").to_numpy()
            kind, n = classes[ids], counts[ids]
            kind[ids == 0], n[ids == 0] = own[:, which]
            sums = [np.add.reduceat(x, offsets[:-1]) for x in ((n > 0).astype(np.int64), np.log10(n + 1))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], *map(pa.array, sums), _pack(kind, "u1", offsets)], names)

    words = encoded.select("row", F.posexplode("rare").alias("place", "word")).join(rare, "word")
    found = words.groupBy("row").agg(F.collect_list(F.struct("place", "class", "n")).alias("found"))
    texts = encoded.select("row", "doc_id", "training", "n_tokens", "ids", "which", F.size("rare").alias("n_rare"))
    rows = texts.join(found, "row", "left").drop("row")
    return rows.mapInArrow(add, "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, log_sum double, classes binary")


def class_pairs(classified: DataFrame) -> np.ndarray:
    """How often each class (column) follows each class (row) in the training texts."""

    def count(batches):
        total = np.zeros(CLASSES * CLASSES, np.int64)
        for batch in by_bytes(batches, "classes"):
            kind, before = _with_previous(batch.column("classes"), "u1")
            total += np.bincount(before * CLASSES + kind, minlength=len(total))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["pair", "n"])

    parts = classified.filter("training").select("classes").mapInArrow(count, "pair bigint, n bigint")
    out = np.zeros(CLASSES * CLASSES)
    for pair, n in parts.groupBy("pair").agg(F.sum("n")).collect():
        out[pair] = n
    return out.reshape(CLASSES, CLASSES)


def class_mass(known: Vocabulary, classes: np.ndarray, rare: DataFrame) -> np.ndarray:
    """The counts plus one of the words of each class, summed up; class 0 has one more for unknown words."""
    mass = np.bincount(classes[1:], known.counts + 1, CLASSES)
    for kind, n in rare.groupBy("class").agg(F.sum(F.col("n") + 1)).collect():
        mass[kind] += n
    mass[0] += 1
    return mass


def pair_scores(pairs: np.ndarray, mass: np.ndarray) -> np.ndarray:
    """log10 of a word's probability after each class, for each class of its own, without its count plus one."""
    share = mass / mass.sum()
    follow = (pairs + PRIOR * share) / (pairs.sum(1, keepdims=True) + PRIOR)
    return np.log10(MIX * follow / np.maximum(mass, 1) + (1 - MIX) / mass.sum())


def score_texts(df: DataFrame, training: Column) -> DataFrame:
    """``doc_id``, ``training``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score`` and ``score``.

    ``base_score`` is the log10 probability by word frequencies with one added to each
    count, ``score`` that by the class model. Perplexity is 10 to the power of minus the
    score per token.
    """
    df = df.select(F.col("doc_id").cast("bigint"), training.alias("training"), F.coalesce("text", F.lit("")).alias("text"))
    known = vocabulary(stored(count_words(df.filter("training")), "word-counts"))
    encoded = stored(encode(df, known).withColumn("row", F.monotonically_increasing_id()), "encoded-texts")
    classes, fit = exchange(encoded, known)
    rare = stored(rare_classes(encoded, classes, fit), "rare-word-classes")
    classified = stored(classify(encoded, known, classes, rare), "classified-texts")
    table = pair_scores(class_pairs(classified), class_mass(known, classes, rare))

    def add(batches):
        for batch in by_bytes(batches, "classes"):
            kind, before = _with_previous(batch.column("classes"), "u1")
            starts = np.cumsum(batch.column("n_tokens").to_numpy()) - batch.column("n_tokens").to_numpy()
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(np.add.reduceat(table[before, kind], starts))], names)

    names = ["doc_id", "training", "n_tokens", "n_known", "log_sum", "pair_sum"]
    scored = classified.mapInArrow(add, "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, log_sum double, pair_sum double")
    return scored.select(
        "doc_id",
        "training",
        "n_tokens",
        "n_known",
        F.lit(known.tokens).cast("bigint").alias("train_tokens"),
        (F.col("log_sum") - F.col("n_tokens") * F.lit(float(np.log10(known.tokens + known.types + 1)))).alias("base_score"),
        (F.col("log_sum") + F.col("pair_sum")).alias("score"),
    )


def scored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document scored by a model of those outside the held-out seventh."""
    scores = score_texts(documents(spark, folder, "doc_id", "text"), ~in_fold(F.col("doc_id"), 7, 2))
    return scores.select("doc_id", (~F.col("training")).alias("held_out"), *scores.columns[2:])
