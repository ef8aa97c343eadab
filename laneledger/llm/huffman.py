"""Canonical, length-limited Huffman codes for token ids, with the most significant bit first."""

import numpy as np

from laneledger.llm import ragged

# A code must fit in a byte-aligned 32-bit read, which can start up to seven bits before the code.
MAX_CODE_BITS = 25


def compute_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge (Larmore and Hirschberg, 1990).

    An id that never occurs has length 0.
    """
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 2**max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot have codes of at most {max_bits} bits (1 to {MAX_CODE_BITS} work)"
        )
    used_ids = used_ids[np.argsort(counts[used_ids], kind="stable")]
    lengths = np.zeros(len(counts), np.uint8)
    levels, packages = [], counts[:0]
    for _ in range(max_bits):
        weights = np.append(counts[used_ids], packages)
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(used_ids))
        packages = weights[order[0:-1:2]] + weights[order[1::2]]
    selected_count = max(2 * len(used_ids) - 2, len(used_ids))
    for is_leaf in reversed(levels):
        leaf_count = np.count_nonzero(is_leaf[:selected_count])
        lengths[used_ids[:leaf_count]] += 1
        selected_count = 2 * (selected_count - leaf_count)
    return lengths


class HuffmanCode:
    """Canonical Huffman code built from code lengths. Codes are assigned in ascending order of length, then id."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.width = int(lengths.max(initial=1))
        ids = np.argsort(lengths, kind="stable")[np.count_nonzero(lengths == 0) :]
        # Each ``width``-bit pattern starts with one code. The lookup table maps it to that code's id and length.
        pattern_counts = 1 << (self.width - lengths[ids].astype(np.int64))
        self.table = np.resize(
            np.repeat(ids << 5 | lengths[ids], pattern_counts), 1 << self.width
        ).astype(np.uint32)
        self.left_aligned = np.zeros(len(lengths), np.uint64)
        self.left_aligned[ids] = ragged.lengths_to_bounds(pattern_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self.width)

    def encode(self, ids: np.ndarray, interval: int) -> tuple[bytes, np.ndarray]:
        """Encode one block and return its bytes and checkpoints (the bit offset of every ``interval``-th id)."""
        offsets = ragged.lengths_to_bounds(self.lengths.take(ids))
        starts = offsets[:-1]
        # Shift each code within 64 bits starting at its 32-bit word. Codes never overlap, so a sum acts as bitwise OR.
        shifted_codes = self.left_aligned.take(ids) >> (starts & 31).view(np.uint64)
        word_pairs = np.add.reduceat(
            shifted_codes, np.flatnonzero(np.diff(starts >> 5, prepend=-1) > 0)
        )
        words = np.append(word_pairs >> np.uint64(32), np.uint64(0))
        words[1:] |= word_pairs & np.uint64(2**32 - 1)
        return (
            words.astype(">u4").tobytes()[: (offsets[-1] + 7) // 8],
            starts[::interval].copy(),
        )

    def decode(
        self, data: np.ndarray, checkpoints: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts[i]`` ids starting at bit offset ``checkpoints[i]``, vectorized across checkpoints."""
        steps = int(counts.max(initial=0))
        padded = np.append(data, np.zeros(steps * self.width // 8 + 8, np.uint8))
        word_at_byte = np.ndarray(len(padded) - 3, ">u4", padded, strides=1).astype(
            np.uint32
        )
        entries = np.empty((steps, len(checkpoints)), np.uint32)
        offsets = checkpoints.astype(np.int64)
        for step in range(steps):
            lookahead = word_at_byte.take(offsets >> 3) << (offsets & 7).astype(
                np.uint32
            )
            entries[step] = self.table.take(lookahead >> np.uint32(32 - self.width))
            offsets += entries[step] & np.uint32(31)
        return entries.T[np.arange(steps) < counts[:, None]] >> np.uint32(5)
