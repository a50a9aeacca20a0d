"""Canonical length-limited Huffman codes over integer ids, packed and unpacked by whole arrays.

Bits fill bytes from the highest bit down. A checkpoint keeps the bit offset of
every ``STRIDE``-th id of a block; decoding follows all checkpoints at once and
looks each code up in a table of all ``max_bits``-bit prefixes.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
STRIDE = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Lengths of an optimal prefix code with no code over ``max_bits``; 0 for ids that never occur.

    Package-merge: the list of each level holds the leaves and the pairs of the
    level below; walking back from the top, the lightest leaves taken at a level
    each grow by a bit. Ties go to the smaller id.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} ids need codes of more than {max_bits} bits")
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    used = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[used].astype(np.float64)
    level, is_leaf = leaves, [np.ones(len(leaves), bool)]
    for _ in range(max_bits - 1):
        pairs = level[: len(level) // 2 * 2].reshape(-1, 2).sum(1)
        weights = np.concatenate([leaves, pairs])
        order = np.argsort(weights, kind="stable")
        level = weights[order]
        is_leaf.append(order < len(leaves))
    take, grown = 2 * len(used) - 2, np.zeros(len(used), np.uint8)
    for flags in reversed(is_leaf):
        n = int(flags[:take].sum())
        grown[:n] += 1
        take = 2 * (take - n)
    lengths[used] = grown
    return lengths


class Code:
    """The canonical code of the given lengths, with its encoding and decoding tables."""

    def __init__(self, lengths: np.ndarray, max_bits: int = MAX_BITS):
        self.lengths, self.max_bits = lengths.astype(np.int64), max_bits
        order = np.lexsort((np.arange(len(lengths)), lengths))
        order = order[lengths[order] > 0]
        room = np.int64(1) << (max_bits - self.lengths[order])
        start = np.cumsum(room) - room
        self.codes = np.zeros(len(lengths), np.uint32)
        self.codes[order] = start >> (max_bits - self.lengths[order])
        self.symbol = np.zeros(1 << max_bits, np.uint32)
        self.bits = np.ones(1 << max_bits, np.uint8)
        self.symbol[: room.sum()] = np.repeat(order, room)
        self.bits[: room.sum()] = np.repeat(self.lengths[order], room)

    def pack(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The packed bits of ``ids`` and the bit offset of every STRIDE-th id."""
        size = self.lengths[ids]
        end = np.cumsum(size)
        at = end - size
        total = int(end[-1]) if len(end) else 0
        window = self.codes[ids].astype(np.uint32) << (32 - size - (at & 7)).astype(np.uint32)
        out = np.zeros(total // 8 + 5, np.float64)
        for i in range(4):
            out += np.bincount((at >> 3) + i, (window >> np.uint32(24 - 8 * i)) & np.uint32(255), len(out))
        return out[: (total + 7) // 8].astype(np.uint8).tobytes(), at[::STRIDE].astype(np.uint32)

    def unpack(self, packed: bytes, checkpoints: np.ndarray, n: int) -> np.ndarray:
        """The ``n`` ids of a block."""
        raw = np.frombuffer(packed + bytes(STRIDE * self.max_bits // 8 + 8), np.uint8).astype(np.uint32)
        word = (raw[:-3] << 24) | (raw[1:-2] << 16) | (raw[2:-1] << 8) | raw[3:]
        at = checkpoints.astype(np.int64)
        out = np.zeros((min(STRIDE, n), len(at)), np.uint32)
        down = np.uint32(32 - self.max_bits)
        for row in out:
            prefix = (word[at >> 3] << (at & 7).astype(np.uint32)) >> down
            row[:] = self.symbol[prefix]
            at += self.bits[prefix]
        return out.T.ravel()[:n]
