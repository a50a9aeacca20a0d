"""Document fingerprints that follow edits: Order MinHash in DataFrame functions alone.

A text is cut into three-word grams, each numbered by how often the same gram came
before it, so that repeats count. A hash deals the numbered grams to 64 functions and,
within each, to two halves; the smallest hash of each half is kept. The two grams of a
function are put in the order in which the text has them, and that pair is hashed. Two
texts agree on a function only if they share both grams in the same order, so moved and
replaced passages both lower the likeness.

Grams travel as 64-bit numbers: the upper bits are a hash, the lower 29 the position of
the gram, which is more than the words a Spark string can hold. Sorting such an array
groups equal grams in text order, and sorting the numbered grams puts the smallest of
each half first.

Defined results: a null text is an empty one; an empty text has one empty gram, so
that all empty texts are alike; texts shorter than three words have shorter grams;
letters of scripts without spaces count as words; repeated rows and rows without an id
are each returned; an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from claimflow.llm.frames import documents

POSITION_BITS = 29
FUNCTION_SHIFT = 58  # the upper 6 bits name one of 64 functions, the next one the half
_POSITION = (1 << POSITION_BITS) - 1
_NO_SPACES = r"([\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}])"


def _let(value: Column, body) -> Column:
    """``body`` of a value that is computed once."""
    return F.transform(F.array(value), body)[0]


def _packed(hashed: Column, position: Column) -> Column:
    return hashed.bitwiseAND(~((1 << POSITION_BITS) - 1)).bitwiseOR(position)


def _grams(words: Column) -> Column:
    """The hash and position of the three words from each word on, sorted."""
    gram = lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2))
    return F.array_sort(F.transform(words, lambda w, i: _packed(gram(w, i), i.cast("bigint"))))


def _number(grams: Column, steps: Column, gram: Column, at: Column) -> Column:
    """How many equal grams stand before ``at`` in the sorted grams, by steps of falling powers of two."""
    same = lambda back: (at >= back) & (F.shiftright(F.get(grams, at - back), POSITION_BITS) == F.shiftright(gram, POSITION_BITS))
    count = F.aggregate(steps, F.lit(0), lambda n, step: F.when(same(n + step), n + step).otherwise(n))
    return F.when(same(F.lit(1)), count).otherwise(0)


def _smallest(grams: Column) -> Column:
    """The numbered gram of the smallest hash in each half of each function."""
    steps = F.filter(F.array(*[F.lit(1 << i) for i in range(28, -1, -1)]), lambda s: s < F.size(grams))
    hashed = lambda steps: F.transform(
        grams, lambda g, i: _packed(F.xxhash64(F.shiftright(g, POSITION_BITS), _number(grams, steps, g, i)), g.bitwiseAND(_POSITION))
    )
    half = lambda g: F.shiftright(g, FUNCTION_SHIFT - 1)
    first = lambda dealt: F.filter(dealt, lambda g, i: (i == 0) | (half(g) != half(F.get(dealt, i - 1))))
    return _let(F.array_sort(_let(steps, hashed)), first)


def _pairs(smallest: Column) -> Column:
    """A hash for each function of its one or two grams in text order, with the function in the upper bits."""
    function = lambda g: F.shiftright(g, FUNCTION_SHIFT)
    position, hashed = lambda g: g.bitwiseAND(_POSITION), lambda g: F.shiftright(g, POSITION_BITS)

    def pair(g: Column, i: Column) -> Column:
        other = F.get(smallest, i + 1)
        ordered = F.when(position(g) <= position(other), F.xxhash64(hashed(g), hashed(other))).otherwise(F.xxhash64(hashed(other), hashed(g)))
        own = F.when(function(other) == function(g), ordered).otherwise(F.xxhash64(hashed(g)))
        tagged = F.shiftleft(function(g), FUNCTION_SHIFT).bitwiseOR(F.shiftrightunsigned(own, 64 - FUNCTION_SHIFT))
        return F.when((i == 0) | (function(F.get(smallest, i - 1)) != function(g)), tagged)

    return F.filter(F.transform(smallest, pair), lambda p: p.isNotNull())


def order_minhash(text: Column) -> Column:
    """The fingerprint of a text: up to 64 numbers, each naming its function and the hash of its ordered grams."""
    spaced = F.translate(F.regexp_replace(F.coalesce(text, F.lit("")), _NO_SPACES, " $1 "), "\n\r\t", "   ")
    return _let(F.split(spaced, " "), lambda words: _let(_grams(words), lambda grams: _let(_smallest(grams), _pairs)))


def likeness(a: Column, b: Column) -> Column:
    """The share of functions on which two fingerprints agree, of those that either of them has."""
    functions = F.array_distinct(F.transform(F.concat(a, b), lambda p: F.shiftright(p, FUNCTION_SHIFT)))
    return F.size(F.array_intersect(a, b)) / F.size(functions)


def as_text(fingerprint: Column) -> Column:
    return F.array_join(F.transform(fingerprint, lambda p: F.lower(F.hex(p))), "")


def with_next(df: DataFrame, key: str, derived: dict[str, Column]) -> DataFrame:
    """Add the derived columns, and ``next``, a struct of all columns of the row that follows.

    Rows follow each other in descending order of a whole number, the first after the
    last. They are dealt to ranges of the key, so that no task sees them all; only the
    first row of each range is looked up from the range before. Rows of the same key
    follow each other by their columns.
    """
    ranges = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    edges = sorted(set(df.approxQuantile(key, [i / ranges for i in range(1, ranges)], 0.25 / ranges)))
    keyed = df.withColumn("_key", F.coalesce(F.col(key).cast("bigint"), F.lit(-(2**63)))).withColumn("_at", F.col("_key").cast("double"))
    splits = [float("-inf"), *(edges or [0.0]), float("inf")]  # without any key there are no edges
    dealt = Bucketizer(splits=splits, inputCol="_at", outputCol="_range").transform(keyed).drop("_at")
    own = F.struct(*df.columns)
    top = dealt.groupBy("_range").agg(F.max("_key").alias("_key"))  # two numbers for each range
    heads = dealt.join(F.broadcast(top), ["_range", "_key"]).groupBy("_range").agg(F.max(own).alias("_row"))
    heads = heads.select("_range", "_row.*").withColumns(derived).select("_range", F.struct(*df.columns, *derived).alias("_head"))
    down = Window.orderBy(F.desc("_range"))  # over one row for each range
    whole = down.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    heads = heads.select("_range", F.coalesce(F.lead("_head").over(down), F.first("_head").over(whole)).alias("_head"))
    within = Window.partitionBy("_range").orderBy(F.desc("_key"), *[F.desc(c) for c in df.columns])
    out = dealt.withColumns(derived).withColumn("_next", F.lead(F.struct(*df.columns, *derived)).over(within)).join(heads, "_range")
    return out.withColumn("next", F.coalesce("_next", "_head")).drop("_next", "_head", "_range", "_key")


def fingerprint_edits(df: DataFrame) -> DataFrame:
    """Fingerprints of all texts and of their edited forms, whose second half is the beginning of the next document."""
    texts = df.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    size = F.char_length("text")
    half = F.floor(size / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), size - half), F.substring(F.col("next.text"), F.lit(1), half))
    marked = with_next(texts, "doc_id", {"print": order_minhash(F.col("text"))})
    marked = marked.select("doc_id", size.cast("bigint").alias("n_chars"), "print", F.col("next.print").alias("next_print"), edited.alias("edited"))
    marked = marked.withColumn("edited_print", order_minhash(F.col("edited")))
    return marked.select(
        "doc_id",
        "n_chars",
        F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"),
        as_text(F.col("print")).alias("fingerprint"),
        as_text(F.col("edited_print")).alias("edited_fingerprint"),
        likeness(F.col("print"), F.col("edited_print")).alias("near_edited"),
        likeness(F.col("print"), F.col("next_print")).alias("near_next"),
    )


def fingerprinted_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document, compared with an edited form and with the next document."""
    return fingerprint_edits(documents(spark, folder, "doc_id", "text"))
