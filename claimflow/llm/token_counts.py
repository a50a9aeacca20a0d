"""Token counts of whole texts, without keeping any token.

Texts reach the tokenizer in batches of about the same number of bytes. They are
cut at places no token can cross, and a span that recurs is encoded once, so a
text may be of any length and common words cost a lookup.

Defined results: a null text counts as empty and has 0 bytes and 0 tokens; rows
are never merged, so repeated rows each get their counts; an empty table gives
an empty result; a column named like a new one gives way to it.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from claimflow.llm.frames import documents, extend, extended, tokenizer_file
from claimflow.llm.spans import SpanCache, spans_before_blanks
from claimflow.llm.words import by_bytes, text_bytes

TOKEN_LIMIT = 512


@functools.cache
def _counter(path: str) -> SpanCache:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return SpanCache(lambda texts: (np.array([len(e) for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]), None))


def count_tokens(df: DataFrame, tokenizer: str, text: str = "text") -> DataFrame:
    """Replace the text column by ``n_bytes`` and ``n_tokens``.

    ``tokenizer`` is the file of a byte-level BPE for the tokenizers library that
    keeps the space before a word with the word.
    """
    schema = extended(df, "n_bytes bigint, n_tokens bigint", drop=[text])

    def count(batches):
        cache = _counter(tokenizer)
        for batch in by_bytes(batches, text):
            raw, offsets = text_bytes(batch.column(text))
            first, end = spans_before_blanks(raw, offsets)
            total = np.zeros(len(first) + 1, np.int64)
            place = cache.find(raw, first, end)
            np.cumsum(cache.lengths[place], out=total[1:])
            n = np.diff(total[np.searchsorted(first, offsets)])
            yield extend(batch, schema, {"n_bytes": pa.array(np.diff(offsets)), "n_tokens": pa.array(n)})

    return df.mapInArrow(count, schema)


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is longer than a context of 512 tokens."""
    counts = count_tokens(documents(spark, folder, "doc_id", "text"), tokenizer_file("byte_bpe_50k.json"))
    return counts.withColumn("over_limit", counts.n_tokens > TOKEN_LIMIT)
