"""Fingerprints and their components against a plain computation and a comparison of all pairs."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from claimflow.llm import simhash
from claimflow.llm.simhash import links_within, near_copies, near_prints, places_to_meet

DRAW = random.Random(8)
SCHEMA = "doc_id bigint, text string, print string, component_id int"


def plain_fingerprint(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = re.findall("[^\x20\x09-\x0d]+", lowered)
    size = min(4, len(words))
    hashes = [xxh64_intdigest(" ".join(words[i : i + size]), 42) for i in range(len(words) - size + 1)] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, ids):
    """The smallest id of each print's component, all pairs compared."""
    group = list(range(len(prints)))
    for i in range(len(prints)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 4 and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    least = {g: min((ids[i] for i in range(len(ids)) if group[i] == g and ids[i] is not None), default=None) for g in group}
    return [least[g] for g in group]


def made_up_texts():
    """Made-up texts with near copies, exact copies, short, empty and missing ones."""
    rows = []
    for _ in range(15):
        base = [f"Wörd{DRAW.randrange(900)}" for _ in range(400)]
        for changes in (0, 0, 1, 2, 6):
            text = list(base)
            for i in DRAW.sample(range(400), changes):
                text[i] = "NEW"
            rows.append(DRAW.choice([" ", "\n", " \t "]).join(text))
    rows += [None, "", "  ", "one", "One", "one two three", "one two three four", "a b c d e", " lead and trail "]
    return [(i + 3, t) for i, t in enumerate(rows)] + [(3, rows[0]), (None, "alone by itself"), (None, "one")]


def test_components_equal_comparison_of_all_pairs(spark):
    rows = made_up_texts()
    df = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA).repartition(3)
    prints = [plain_fingerprint(t) for _, t in rows]
    wanted = sorted(((i, f"{p:016x}", c) for (i, _), p, c in zip(rows, prints, components(prints, [r[0] for r in rows]))), key=str)
    assert sorted((tuple(r) for r in near_copies(df).collect()), key=str) == wanted


def test_shingles_of_a_long_text_are_hashed_in_parts(spark, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(simhash, "SHINGLES", 7)
    texts = [" ".join(str(DRAW.random()) for _ in range(n)) for n in (3, 10, 11, 200)]
    assert simhash.fingerprints(pa.array(texts)).tolist() == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("dull", [0, 30])
def test_pairs_within_the_distance_agree_under_a_mask(dull):
    draw = np.random.default_rng(dull)
    prints = draw.integers(0, 2**64, 3000, dtype=np.uint64) >> np.uint64(dull)
    for total in (3000, 10**9):
        masks = places_to_meet(prints, total)
        for _ in range(2000):
            changed = sum(1 << int(b) for b in draw.choice(64, 4, replace=False))
            assert any(changed & m == 0 for m in masks)


def test_crowded_places_keep_all_links(spark):
    """Chains of one-bit steps, in places that are cut into cells."""
    prints = sorted({(1 << 40) * chain ^ sum(1 << b for b in range(k)) ^ noise for chain in (1, 2) for k in range(0, 40, 3) for noise in (0, 1 << 60)} | {DRAW.getrandbits(63) for _ in range(300)})
    df = spark.createDataFrame([(p,) for p in prints], "print bigint")
    cell, simhash.CELL = simhash.CELL, 5
    try:
        edges = [tuple(r) for r in near_prints(df).collect()]
    finally:
        simhash.CELL = cell
    group = {p: p for p in prints}
    for a, b in edges:
        old, new = group[a], group[b]
        group = {p: new if g == old else g for p, g in group.items()}
    wanted = components(prints, prints)
    assert len({(group[p], w) for p, w in zip(prints, wanted)}) == len(set(wanted)) == len(set(group.values()))


def test_links_join_only_equal_places():
    to = links_within(np.array([1, 1, 1, 2, 2]), np.array([0, 15, 255, 255, 254], dtype=np.uint64))
    assert to.tolist() == [0, 0, 0, 3, 3]


@pytest.mark.parametrize("rows, wanted", [([], []), ([(7, None, "x", 1)], [(7, "0" * 16, 7)])])
def test_no_texts(spark, rows, wanted):
    assert [tuple(r) for r in near_copies(spark.createDataFrame(rows, SCHEMA)).collect()] == wanted
