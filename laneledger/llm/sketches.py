"""Shingle sets, bottom-k sketches, and pairwise set comparison within a tile of bounded size.

A set is a sorted list of 64-bit shingle hashes from a single hash function, so its sketch is just its first
``k`` values. The ``k`` smallest values across two sketches are a random sample of the two sets' union, and the
fraction present in both estimates the Jaccard similarity (Broder, 1997).
"""

import math
from fractions import Fraction
from typing import NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column

from laneledger.llm import ragged
from laneledger.llm.words import (
    WHITE_SPACE,
    hashes,
    shingle_hashes,
    split_words,
    make_translation_table,
)

Counts = TypeVar("Counts", np.ndarray, Column)

WORD_RULE = make_translation_table(WHITE_SPACE, fold_case=True)


class SimilarityConfig(NamedTuple):
    """Texts are linked if the Jaccard similarity of their word shingle sets is at least ``threshold``.

    Sketches introduce no false positives, and their false negative probability is at most ``miss_rate``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    sketch_size: int = 64
    miss_rate: float = 1e-9

    def reached(self, intersection: Counts, union: Counts) -> Counts:
        """Check the threshold using integer arithmetic, so that a pair exactly at the threshold passes."""
        ratio = Fraction(self.threshold).limit_denominator(10_000)
        return intersection * ratio.denominator >= union * ratio.numerator

    def least_agreement(self) -> int:
        """Return the minimum overlap of linked sets in a full union sketch, with probability at least ``1 - miss_rate``."""
        size = self.sketch_size
        match_prob = self.threshold
        cumulative_prob = 0.0
        for overlap in range(size + 1):
            cumulative_prob += (
                math.comb(size, overlap)
                * match_prob**overlap
                * (1 - match_prob) ** (size - overlap)
            )
            if cumulative_prob > self.miss_rate:
                break
        if overlap == 0:
            raise ValueError(
                f"Sketches of {size} values are too small for a threshold of {match_prob}"
            )
        return overlap


def compute_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted distinct shingle hashes and their bounds. A text under ``width`` words is one shingle."""
    words = split_words(texts, WORD_RULE)
    word_hashes = hashes(words.spellings)[words.codes]
    starts = words.bounds[:-1]
    widths = np.minimum(words.counts(), width)
    counts = np.where(widths > 0, words.counts() - widths + 1, 0)
    bounds = ragged.lengths_to_bounds(counts)
    padded_shingles = np.append(
        shingle_hashes(word_hashes, width), np.zeros(width, np.uint64)
    )
    shingles = padded_shingles[ragged.concat_ranges(starts, counts)]
    for short_width in range(1, width):
        selection = widths == short_width
        shingles[bounds[:-1][selection]] = shingle_hashes(
            word_hashes[ragged.concat_ranges(starts[selection], widths[selection])],
            short_width,
        )[::short_width]

    shingles = shingles.view(np.int64)
    for selection in np.split(shingles, bounds[1:-1]):
        selection.sort()
    is_first_occurrence = np.diff(shingles, prepend=0) != 0
    is_first_occurrence[bounds[:-1][counts > 0]] = True
    return (
        shingles[is_first_occurrence],
        ragged.lengths_to_bounds(is_first_occurrence)[bounds],
    )


def sketch_texts(texts: pa.Array, config: SimilarityConfig) -> pa.StructArray:
    """Return each text's shingle set size, a 128-bit fingerprint of the full set, and its sketch."""
    shingles, bounds = compute_shingle_sets(texts, config.shingle_words)
    sketch_sizes = np.minimum(np.diff(bounds), config.sketch_size)
    return pa.record_batch(
        {
            "n_shingles": np.diff(bounds),
            "fingerprint": pa.array(
                map(xxhash.xxh3_128_digest, np.split(shingles, bounds[1:-1])),
                pa.binary(),
            ),
            "sketch": ragged.to_list_array(
                shingles[ragged.concat_ranges(bounds[:-1], sketch_sizes)],
                ragged.lengths_to_bounds(sketch_sizes),
            ),
        }
    ).to_struct_array()


def count_sketch_overlap(
    sketch: np.ndarray, others: np.ndarray, pad_value: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare ``sketch`` with each of ``others``, returning the shared value count and size of each union sketch."""
    merged = np.sort(np.hstack([np.broadcast_to(sketch, others.shape), others]), axis=1)
    is_valid = merged != pad_value
    is_duplicate = np.pad(merged[:, 1:] == merged[:, :-1], ((0, 0), (1, 0))) & is_valid
    ranks = np.cumsum(is_valid & ~is_duplicate, axis=1, dtype=np.int32)
    return (is_duplicate & (ranks <= len(sketch))).sum(axis=1), np.minimum(
        ranks[:, -1], len(sketch)
    )


def link_tile(tile: pa.Table, config: SimilarityConfig) -> pa.Table:
    """Return spanning forest edges (``a``, ``b``) connecting the ``label``s of similar sets on different ``side``s.

    Sets already in the same connected component are not compared, so there are fewer edges than rows. ``shareable``
    is an upper bound on the number of shingles that a set can share with another.
    """
    sets = tile["shingles"].combine_chunks()
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    bounds = ragged.lengths_to_bounds(sizes)
    unique_hashes, shingles = np.unique(sets.flatten().to_numpy(), return_inverse=True)
    sketch_sizes = np.minimum(sizes, config.sketch_size)
    sketches = np.full((len(tile), config.sketch_size), len(unique_hashes), np.int32)
    sketches[np.arange(config.sketch_size) < sketch_sizes[:, None]] = shingles[
        ragged.concat_ranges(bounds[:-1], sketch_sizes)
    ]

    sides, shareable, labels = (
        tile[name].to_numpy().copy() for name in ("side", "shareable", "label")
    )
    min_overlap = config.least_agreement()
    in_current_set = np.zeros(len(unique_hashes), np.int32)
    edges = []
    for row in range(1, len(tile)):
        max_intersection = np.minimum(shareable[:row], shareable[row])
        is_eligible = (sides[:row] != sides[row]) & (labels[:row] != labels[row])
        candidates = np.flatnonzero(
            is_eligible
            & config.reached(
                max_intersection, sizes[:row] + sizes[row] - max_intersection
            )
        )
        if not len(candidates):
            continue
        overlap, sample_sizes = count_sketch_overlap(
            sketches[row], sketches[candidates], len(unique_hashes)
        )
        candidates = candidates[
            (overlap >= min_overlap) | config.reached(overlap, sample_sizes)
        ]

        current_shingles = shingles[bounds[row] : bounds[row + 1]]
        in_current_set[current_shingles] = 1
        candidate_shingles = shingles[
            ragged.concat_ranges(bounds[candidates], sizes[candidates])
        ]
        intersection = ragged.segment_sums(
            in_current_set[candidate_shingles],
            ragged.lengths_to_bounds(sizes[candidates]),
        )
        in_current_set[current_shingles] = 0
        matched_labels = ragged.distinct(
            labels[
                candidates[
                    config.reached(
                        intersection, sizes[candidates] + sizes[row] - intersection
                    )
                ]
            ]
        )
        edges += [(labels[row], label) for label in matched_labels]
        labels[np.isin(labels, matched_labels)] = labels[row]
    return pa.table(dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T)))
