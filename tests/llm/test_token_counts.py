"""Token counts and byte-level BPE against the libraries called on whole texts."""

import numpy as np
from tokenizers import Tokenizer

from claimflow.llm.byte_bpe import decode_ids, encode_texts, encoding, pieces
from claimflow.llm.frames import tokenizer_file
from claimflow.llm.token_counts import count_tokens

TEXTS = [None, "", "it's  two\n\n spaces  <|endoftext|>x ", "　  a b\t\tc 12 34", "naïve été 漢字 ́", "x" * 3000, "word, and " * 30_000, "a", "a"]


def table(spark):
    return spark.createDataFrame([(i, t, 7) for i, t in enumerate(TEXTS)], "doc_id long, text string, N_Tokens int").repartition(3)


def test_counts_equal_the_library(spark):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    got = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(table(spark), path).collect()}
    assert got == {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(TEXTS)}
    assert count_tokens(table(spark).limit(0), path).count() == 0


def test_ids_equal_the_library_and_decode(spark):
    path = tokenizer_file("byte_bpe_50k.tiktoken")
    for row in decode_ids(encode_texts(table(spark), path), path).collect():
        text = TEXTS[row.doc_id] or ""
        assert np.frombuffer(row.token_ids, "<u4").tolist() == encoding(path).encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_pieces_join_to_the_text():
    text = "one two\n\n  three. " * 50
    parts = list(pieces(text, 40))
    assert len(parts) > 5 and "".join(parts) == text
