"""Vectorized word splitting with dictionary encoding, so downstream work runs once per distinct word."""

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from laneledger.llm.ragged import lengths_to_bounds, from_binary, to_binary

SPACE = ord(" ")
WHITE_SPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# (shift, multiplier) pairs of the SplitMix64 finalizer.
MIXING_STEPS = ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB), (31, 1))


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words for a batch of texts: text ``i`` has ``spellings[codes[bounds[i]:bounds[i + 1]]]``."""

    spellings: pa.BinaryArray
    codes: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def make_translation_table(separators: bytes, fold_case: bool) -> bytes:
    """Build a byte translation table that maps separators to spaces and, if ``fold_case`` is set, A-Z to a-z."""
    uppercase = string.ascii_uppercase.encode() if fold_case else b""
    return bytes.maketrans(
        separators + uppercase, b" " * len(separators) + uppercase.lower()
    )


def translate_texts(
    texts: pa.Array, translation_table: bytes
) -> tuple[np.ndarray, np.ndarray]:
    """Append a space to each text and return the translated bytes and text bounds. Null is treated as empty."""
    padded = pc.binary_join_element_wise(
        texts.cast(pa.binary()).fill_null(b""), b"", b" "
    )
    data, bounds = from_binary(padded, np.uint8)
    return np.frombuffer(data.tobytes().translate(translation_table), np.uint8), bounds


def find_word_spans(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offsets and lengths of the words in the output of ``translate_texts``."""
    boundaries = np.flatnonzero(np.diff(data != SPACE, prepend=False))
    return boundaries[0::2], boundaries[1::2] - boundaries[0::2]


def split_words(texts: pa.Array, translation_table: bytes) -> TokenizedTexts:
    data, text_bounds = translate_texts(texts, translation_table)
    starts, lengths = find_word_spans(data)
    word_bytes = np.frombuffer(data.tobytes().translate(None, b" "), np.uint8)
    words = to_binary(word_bytes, lengths_to_bounds(lengths)).dictionary_encode()
    return TokenizedTexts(
        words.dictionary, words.indices.to_numpy(), np.searchsorted(starts, text_bounds)
    )


def to_bytes_list(values: pa.BinaryArray) -> list[bytes]:
    return values.to_numpy(zero_copy_only=False).tolist()


def hashes(words: pa.BinaryArray) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_bytes_list(words)), np.uint64, len(words)
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective 64-bit mixing function in which every input bit affects every output bit."""
    values = values.astype(np.uint64)
    for shift, multiplier in MIXING_STEPS:
        values ^= values >> np.uint64(shift)
        values *= np.uint64(multiplier)
    return values


def shingle_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Return a 64-bit hash of each sliding window of ``width`` values, indexed by start position."""
    values = values.astype(np.uint64, copy=False)
    shingle_count = max(len(values) - width + 1, 0)
    hashed = np.full(shingle_count, width, np.uint64)
    for offset in range(width):
        hashed = mix64(hashed + values[offset : offset + shingle_count])
    return hashed
