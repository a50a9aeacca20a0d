"""Byte-level BPE: texts to packed token ids and back to the exact bytes.

Encoding uses the tiktoken library with a local rank file. A long text is cut
before blanks that follow a printed character, where the split pattern never
matches across, and its pieces are encoded one after the other; so memory
follows the piece, not the text, but for the ids themselves.

Defined results: a null text is encoded as an empty one; an empty text has no
ids and decodes to no bytes; special strings inside texts are ordinary text;
repeated rows are each encoded; an empty table gives an empty result; a column
named like a new one gives way to it.
"""

from __future__ import annotations

import base64
import functools
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm.frames import documents, extend, extended, tokenizer_file
from claimflow.llm.words import by_bytes

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_CHARS = 100_000
_SAFE_CUT = re.compile(r"(?<=[!-~])[ \n\t]")


@functools.cache
def encoding(path: str, pattern: str = PATTERN):
    """The tiktoken encoding of a rank file."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("local ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, size: int = PIECE_CHARS) -> Iterator[str]:
    """The text in pieces of ``size`` characters or more, each ending where no token can go on."""
    start = 0
    while len(text) - start > size:
        cut = _SAFE_CUT.search(text, start + size)
        if not cut:
            break
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def encode_texts(df: DataFrame, ranks: str, text: str = "text", ids: str = "token_ids") -> DataFrame:
    """Replace the text by its ids, packed as little-endian unsigned 32-bit integers."""
    schema = extended(df, f"`{ids}` binary", drop=[text])

    def encode(batches):
        encoder = encoding(ranks)
        for batch in by_bytes(batches, text):
            packed = [
                b"".join(np.array(encoder.encode_ordinary(p), "<u4").tobytes() for p in pieces(t or "")) for t in batch.column(text).to_pylist()
            ]
            yield extend(batch, schema, {ids: pa.array(packed, pa.binary())})

    return df.mapInArrow(encode, schema)


def decode_ids(df: DataFrame, ranks: str, ids: str = "token_ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the packed ids stand for; they need not be valid UTF-8. Null ids are none."""
    schema = extended(df, f"`{decoded}` binary")

    def decode(batches):
        decoder = encoding(ranks)
        for batch in by_bytes(batches, ids):
            texts = [decoder.decode_bytes(np.frombuffer(b or b"", "<u4").tolist()) for b in batch.column(ids).to_pylist()]
            yield extend(batch, schema, {decoded: pa.array(texts, pa.binary())})

    return df.mapInArrow(decode, schema)


def encoded_digests(docs: DataFrame, ranks: str) -> DataFrame:
    """Per document the number of tokens and digests of its ids and of what they decode to."""
    tokens = decode_ids(encode_texts(docs.select("doc_id", "text"), ranks), ranks)
    return tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document encoded by the 50k byte-level vocabulary and decoded again."""
    return encoded_digests(documents(spark, folder, "doc_id", "text"), tokenizer_file("byte_bpe_50k.tiktoken"))
