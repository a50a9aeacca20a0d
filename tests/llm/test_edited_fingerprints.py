"""Every column of the fingerprints of edited texts, against a plain computation of the edits."""

import hashlib

import pytest

from claimflow.llm.order_minhash import fingerprint_edits

SCHEMA = "doc_id bigint, text string"


def plain_edits(rows):
    """For each id the text's length, its edited form and the text that follows."""
    ordered = sorted(((i, t or "") for i, t in rows), key=lambda r: -r[0])
    out = {}
    for (i, text), (_, following) in zip(ordered, ordered[1:] + ordered[:1]):
        half = len(text) // 2
        out[i] = (len(text), text[: len(text) - half] + following[:half], following)
    return out


def test_columns_follow_from_the_plain_edits(spark):
    texts = ["one two three four five six", None, "", "ä" * 9, "word " * 300, "one two three four five six", "x 😀 y 😀 z", "a b c d e f g h i j"]
    rows = [(i * 7 - 9, t) for i, t in enumerate(texts)]
    found = {r["doc_id"]: r for r in fingerprint_edits(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()}
    wanted = plain_edits(rows)
    edited = fingerprint_edits(spark.createDataFrame([(i, e) for i, (_, e, _) in wanted.items()], SCHEMA)).collect()
    prints = {r["doc_id"]: r["fingerprint"] for r in edited}
    plain = dict(rows)
    for i, (n_chars, text, following) in wanted.items():
        row = found[i]
        assert (row["n_chars"], row["edited_sha256"]) == (n_chars, hashlib.sha256(text.encode()).hexdigest())
        assert row["edited_fingerprint"] == prints[i]
        assert (row["near_edited"] == 1.0) == (row["edited_fingerprint"] == row["fingerprint"])
        assert 0.0 <= row["near_next"] <= 1.0
        if (plain[i] or "") == following:
            assert row["near_next"] == 1.0


@pytest.mark.parametrize("rows", [[], [(None, "one two three"), (None, "one two three"), (None, None)], [(5, "alone")]])
def test_tables_without_ranges(spark, rows):
    found = fingerprint_edits(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(str(r["doc_id"]) for r in found) == sorted(str(r[0]) for r in rows)
