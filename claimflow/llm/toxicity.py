"""Toxicity scores from a weighted lexicon matched by Aho-Corasick.

Texts are folded first: compatibility forms, look-alike letters of other scripts,
digits and signs that stand for letters, and case. The lexicon holds words and
word beginnings that labelled toxic documents use far more often than others,
each weighted by its log-odds. A text's weight is the sum over all matches, set
against its length; matches inside exception phrases don't count. A logistic curve
fitted on the labelled documents turns both into a probability.

Defined results: null and empty texts match nothing and get the score of a text
without matches; repeated rows get equal scores; without labelled documents of
both kinds the lexicon is empty and every score is the share of toxic labels (0
where there are none); a column named like a new one gives way to it.
"""

from __future__ import annotations

import functools
import re
import unicodedata
from bisect import bisect_left
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.frames import documents, extend, extended, stored
from claimflow.llm.labels import TRAINING_ROWS, in_fold, training_rows
from claimflow.llm.words import ALNUM, by_bytes, gram_hashes, word_hashes

THRESHOLD = 0.5
MIN_LIFT = 4.0  # a term's rate in toxic texts over that in others, above which it speaks for toxicity
MIN_EVIDENCE = 25.0  # log-likelihood ratio below which a term may be toxic by chance
STEM_LENGTHS = range(4, 9)

# Letters of other scripts that look like Latin ones.
LOOK_ALIKES = str.maketrans("авеіјкмнорсѕтухԁԛԝαβεικνορτυχɑɡ", "abeijkmhopcstyxdqwabeiknoptuxag")
# Digits and signs used in place of letters.
SUBSTITUTES = str.maketrans("013457@$", "oieastas")
# Characters that take no room and may hide inside words.
INVISIBLE = dict.fromkeys(map(ord, "­​‌‍⁠﻿"))
FOLDS = LOOK_ALIKES | SUBSTITUTES | INVISIBLE
# Phrases in which a listed word means no harm.
EXCEPTIONS = ("trash can", "trash bin", "trash bag", "clown fish", "circus clown")

_GAPS = re.compile(r"[\W_]+")


def fold(text: str) -> str:
    """The text's words in folded form, each with one space before and after it."""
    return f" {_GAPS.sub(' ', unicodedata.normalize('NFKC', text).lower().translate(FOLDS)).strip()} "


@dataclass
class Lexicon:
    """Weights of terms (a space, then a word or the beginning of one) and the curve from matches to scores."""

    weights: dict[str, float]
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-20.0, 0.0, 0.0)

    def automaton(self):
        import ahocorasick

        out = ahocorasick.Automaton()
        for phrase in self.exceptions:
            out.add_word(fold(phrase), (len(fold(phrase)), None))
        for term, weight in self.weights.items():
            out.add_word(term, (len(term), weight))
        if len(out):
            out.make_automaton()
        return out


def weigh(automaton, folded: str) -> tuple[int, float]:
    """Number and summed weight of the matches outside exception phrases; of matches from one place the longest counts."""
    best, spared = {}, []
    for end, (size, weight) in automaton.iter(folded) if len(automaton) else ():
        if weight is None:
            spared.append((end - size + 1, end))
        else:
            best[end - size + 1] = weight
    if spared:
        best = {at: w for at, w in best.items() if not any(a <= at < b for a, b in spared)}
    return len(best), sum(best.values())


def _features(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / np.maximum(words, 1))], 1)


def fit_curve(x: np.ndarray, y: np.ndarray, ridge: float = 0.1, rounds: int = 50) -> np.ndarray:
    """Logistic regression by Newton steps with a small ridge."""
    beta = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge * np.eye(x.shape[1])
        beta += np.clip(np.linalg.solve(hessian, x.T @ (y - p) - ridge * beta), -2, 2)
    return beta


def distinct_texts(rows: DataFrame) -> DataFrame:
    """``text`` and ``label`` with about one row for texts that are near copies of each other."""

    def sketch(batches):
        for batch in by_bytes(batches, "text"):
            words, offsets = word_hashes(batch.column("text"), ALNUM)
            grams, whole = gram_hashes(words, offsets, 5)
            grams = np.append(np.where(whole, grams, np.uint64(2**64 - 1)), np.uint64(2**64 - 1))
            least = np.minimum.reduceat(grams, offsets[:-1])
            n = np.diff(offsets)
            least[n == 0] = 0
            for size in range(1, 5):  # a short text is compared as a whole
                least[n == size] = gram_hashes(words, offsets, size)[0][offsets[:-1][n == size]]
            yield pa.RecordBatch.from_arrays([batch.column("text"), batch.column("label"), pa.array(least.view(np.int64))], ["text", "label", "sketch"])

    return rows.mapInArrow(sketch, "text string, label int, sketch bigint").dropDuplicates(["label", "sketch"]).drop("sketch")


def term_counts(rows: DataFrame) -> DataFrame:
    """In how many toxic and other texts each word and word beginning occurs."""

    def count(batches):
        found = Counter(), Counter()
        for batch in by_bytes(batches, "text"):
            for text, label in zip(batch.column("text").to_pylist(), batch.column("label").to_pylist(), strict=True):
                words = set(fold(text).split())
                found[label].update({f" {w} " for w in words} | {f" {w[:n]}" for w in words for n in STEM_LENGTHS if len(w) >= n})
        for label in (0, 1):
            terms = list(found[label])
            for at in range(0, len(terms), 50_000):
                part = terms[at : at + 50_000]
                n = [found[label][t] for t in part]
                none = [0] * len(part)
                yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(n if label else none), pa.array(none if label else n)], ["term", "toxic", "other"])

    counts = rows.mapInArrow(count, "term string, toxic bigint, other bigint")
    return counts.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))


def choose_terms(counts, n_toxic: int, n_other: int) -> dict[str, float]:
    """Terms that match what all given ones match, as long as they can be, with their weights.

    The texts of a longer term are among those of its beginning. A beginning gives way
    to a longer term only where the texts that this one misses don't speak for toxicity;
    terms that no chosen one begins are then chosen in the same way.
    """
    rows = {r.term: (r.toxic, r.other) for r in counts}
    names, out = sorted(rows), {}
    for term in sorted(rows, key=lambda t: (len(t.strip()), t)):
        if any(term[:n] in out for n in range(2, len(term) + 1)):
            continue
        toxic, other = rows[term]
        family = names[bisect_left(names, term) : bisect_left(names, term + chr(0x10FFFF))]
        enough = [t for t in family if (toxic - rows[t][0]) * n_other <= MIN_LIFT * (other - rows[t][1]) * n_toxic]
        best = max(enough, key=lambda t: (len(t), t))
        toxic, other = rows[best]
        out[best] = float(np.log((toxic + 0.5) / (n_toxic + 1) * (n_other + 1) / (other + 0.5)))
    return out


def learn_lexicon(rows: DataFrame, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """A lexicon from ``text`` and ``label`` of a bounded number of documents."""
    once = stored(distinct_texts(rows.select("text", "label")), "toxicity-texts")
    n = {r.label: r["count"] for r in once.groupBy("label").count().collect()}
    share = n.get(1, 0) / max(sum(n.values()), 1)
    if len(n) < 2:
        return Lexicon({}, exceptions, (float(np.log((share + 1e-9) / (1 - share + 1e-9))), 0.0, 0.0))
    seen = F.col("toxic") + F.col("other")
    surprise = 2 * (
        F.col("toxic") * F.log(F.greatest("toxic", F.lit(0.5)) / (seen * share))
        + F.col("other") * F.log(F.greatest("other", F.lit(0.5)) / (seen * (1 - share)))
    )
    lifted = F.col("toxic") * n[0] > MIN_LIFT * F.col("other") * n[1]
    strong = term_counts(once).filter(lifted & (surprise > MIN_EVIDENCE))
    lexicon = Lexicon(choose_terms(strong.collect(), n[1], n[0]), exceptions)
    seen = match(rows, lexicon).select("label", "toxic_weight", "n_words").toPandas()
    beta = fit_curve(_features(seen.toxic_weight.to_numpy(), seen.n_words.to_numpy()), seen.label.to_numpy())
    return Lexicon(lexicon.weights, exceptions, tuple(beta.tolist()))


def match(df: DataFrame, lexicon: Lexicon, text: str = "text", keep_text: bool = False) -> DataFrame:
    """Add ``n_words``, ``n_matches``, ``toxic_weight`` and ``score``; the text goes unless it is to be kept."""
    schema = extended(df, "n_words bigint, n_matches bigint, toxic_weight double, score double", drop=[] if keep_text else [text])
    shared = df.sparkSession.sparkContext.broadcast(lexicon)

    def score(batches):
        lexicon = shared.value
        automaton = lexicon.automaton()
        for batch in by_bytes(batches, text):
            folded = [fold(t or "") for t in batch.column(text).to_pylist()]
            words = np.array([t.count(" ") - 1 for t in folded])
            found = np.array([weigh(automaton, t) for t in folded], float)
            p = 1 / (1 + np.exp(-np.clip(_features(found[:, 1], words) @ np.array(lexicon.curve), -30, 30)))
            new = {"n_words": pa.array(words), "n_matches": pa.array(found[:, 0].astype(np.int64)), "toxic_weight": pa.array(found[:, 1]), "score": pa.array(p)}
            yield extend(batch, schema, new)

    return df.mapInArrow(score, schema)


def lexicon_from(spark: SparkSession, folder: str, limit: int = TRAINING_ROWS) -> Lexicon:
    """The lexicon learned from the stored labels, without the held-out fifth of the documents."""
    docs, labels = (spark.read.parquet(f"{folder.rstrip('/')}/{t}.parquet") for t in ("documents", "labels"))
    return learn_lexicon(stored(training_rows(docs, labels, "toxic", limit), "toxicity-training"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The probability that each document is toxic, and whether it is at least one half."""
    scored = match(documents(spark, folder, "doc_id", "text"), lexicon_from(spark, folder))
    return scored.select(
        "doc_id", in_fold(F.col("doc_id"), 5, 0).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "n_matches", "toxic_weight"
    )
