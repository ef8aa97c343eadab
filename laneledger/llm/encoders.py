"""Encode batches of texts as token ids with the ``tokenizers`` library."""

import re
from array import array
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from laneledger.llm import ragged
from laneledger.llm.words import (
    SPACE,
    WHITE_SPACE,
    to_bytes_list,
    translate_texts,
    find_word_spans,
    make_translation_table,
)

WORD_RULE = make_translation_table(WHITE_SPACE, fold_case=False)

# ASCII and Latin-1 letters, a pattern for UTF-8 words of those letters, and punctuation that ends a word after one.
PLAIN_LETTERS = "".join(
    re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1"))
)
PLAIN_WORD_PATTERN = r"^([A-Za-z]|\xC3[\x80-\x96\x98-\xB6\xB8-\xBF])+$"
TRAILING_PUNCTUATION = '.,;:!?#$%&*)"'

# The word cache has 2 ** SLOT_BITS slots and holds up to REMEMBERED_IDS token ids, 96 MB in total.
SLOT_BITS, REMEMBERED_IDS = 21, 8_000_000

# A word is its own cache key if it fits in 24 bytes with its trailing space. Mask row n keeps n + 1 bytes.
KEY_BYTES = 24
KEY_MASKS = (np.tri(KEY_BYTES, dtype=np.uint8) * 255).view(np.uint64)

# Odd constants for multiplicative hashing, one per eight bytes of a key.
KEY_MULTIPLIERS = np.array(
    [0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64
)


class TextEncoder:
    """Encodes whole texts without special tokens, truncation or padding."""

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()

    def _ids(self, text: bytes) -> list[int]:
        return self.tokenizer.encode(
            text.decode(errors="replace"), add_special_tokens=False
        ).ids

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the bounds of each text."""
        ids = [
            self._ids(text)
            for text in to_bytes_list(texts.cast(pa.binary()).fill_null(b""))
        ]
        return np.concatenate(ids).astype(np.uint32), ragged.lengths_to_bounds(
            [len(text_ids) for text_ids in ids]
        )


class WordCache:
    """Direct-mapped cache of token ids by word, with vectorized lookups. A collision evicts the previous word."""

    def __init__(self):
        # Each slot holds a key, then the offset and count of the word's token ids in ``ids`` (32 bits each).
        self.slots = np.zeros((2**SLOT_BITS, 4), np.uint64)
        self.ids = array("I")

    def encode(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        lengths: np.ndarray,
        encode_misses: Callable[[pa.Array], tuple],
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words at the given spans of ``data`` and the bounds of each word."""
        if len(self.ids) > REMEMBERED_IDS:
            self.slots[:], self.ids = 0, array("I")
        padded = np.append(data, np.zeros(KEY_BYTES, np.uint8))
        keys = (
            np.ndarray(len(data), f"V{KEY_BYTES}", padded, strides=1)[starts]
            .view(np.uint64)
            .reshape(-1, 3)
        )
        keys &= KEY_MASKS.take(lengths, axis=0, mode="clip")
        slot_idx = (keys @ KEY_MULTIPLIERS >> np.uint64(64 - SLOT_BITS)).view(np.int64)
        cached = self.slots.take(slot_idx, axis=0)
        is_miss = lengths >= KEY_BYTES
        for cached_part, key_part in zip(cached.T, keys.T):
            is_miss |= cached_part != key_part
        entries = cached[:, 3].astype(np.int64)
        miss_idx = np.flatnonzero(is_miss)

        word_bytes = data.take(
            ragged.concat_ranges(starts[miss_idx], lengths[miss_idx])
        )
        words = ragged.to_binary(
            word_bytes, ragged.lengths_to_bounds(lengths[miss_idx])
        ).dictionary_encode()
        ids, bounds = encode_misses(words.dictionary)
        entries[miss_idx] = ((len(self.ids) + bounds[:-1]) << 32 | np.diff(bounds))[
            words.indices.to_numpy()
        ]
        self.ids.frombytes(ids.tobytes())
        new_slots = np.column_stack(
            [keys.take(miss_idx, axis=0), entries[miss_idx].view(np.uint64)]
        )
        self.slots.view("V32").put(slot_idx[miss_idx], new_slots.view("V32"))

        counts = entries & 0xFFFFFFFF
        return np.frombuffer(self.ids, np.uint32).take(
            ragged.concat_ranges(entries >> 32, counts)
        ), ragged.lengths_to_bounds(counts)


class CachedWordEncoder(TextEncoder):
    """A 10x faster ``TextEncoder`` for tokenizers that drop whitespace and encode each word independently.

    Produces the same token ids, cached per word. Words made only of ``PLAIN_LETTERS`` are normalized with a
    precomputed per-letter table and passed directly to the tokenizer's model.
    """

    def __init__(self, definition: str):
        super().__init__(definition)
        self.memory = WordCache()
        self.spelling = [
            self._prepared(chr(code)) if chr(code) in PLAIN_LETTERS else " "
            for code in range(256)
        ]
        self.is_mark = bytes(chr(byte) in TRAILING_PUNCTUATION for byte in range(256))
        self.ends_letter = np.zeros((256, 256), bool)
        for *lead_bytes, last_byte in map(str.encode, PLAIN_LETTERS):
            self.ends_letter[lead_bytes or slice(None), last_byte] = True

    def _prepared(self, letter: str) -> str:
        pieces = self.tokenizer.pre_tokenizer.pre_tokenize_str(
            self.tokenizer.normalizer.normalize_str(letter)
        )
        return "".join(piece for piece, _ in pieces)

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        is_plain = pc.match_substring_regex(words, PLAIN_WORD_PATTERN)
        plain_words = (
            b" ".join(to_bytes_list(words.filter(is_plain)))
            .decode()
            .translate(self.spelling)
            .split()
        )
        model_tokens = map(self.tokenizer.model.tokenize, plain_words)
        fallback_ids = map(self._ids, to_bytes_list(words.filter(pc.invert(is_plain))))
        ids, bounds = [], [0]
        for use_model in is_plain.to_numpy(zero_copy_only=False).tolist():
            ids += (
                [token.id for token in next(model_tokens)]
                if use_model
                else next(fallback_ids)
            )
            bounds.append(len(ids))
        return np.array(ids, np.uint32), np.array(bounds)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        data, bounds = translate_texts(texts, WORD_RULE)
        punctuation_idx = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(self.is_mark), bool)
        )
        split_idx = punctuation_idx[
            self.ends_letter[data[punctuation_idx - 2], data[punctuation_idx - 1]]
        ]
        data = np.insert(data, split_idx, SPACE)
        bounds = bounds + np.searchsorted(split_idx, bounds)
        starts, lengths = find_word_spans(data)
        ids, word_bounds = self.memory.encode(data, starts, lengths, self._encode_words)
        return ids, word_bounds[np.searchsorted(starts, bounds)]


def create_encoder(definition: str) -> TextEncoder:
    """Return a ``CachedWordEncoder`` if the tokenizer marks word ends and sample ids match, else a ``TextEncoder``."""
    text_encoder = TextEncoder(definition)
    tokenizer = text_encoder.tokenizer
    required_components = (
        getattr(tokenizer.model, "end_of_word_suffix", None) or None,
        tokenizer.normalizer,
        tokenizer.pre_tokenizer,
    )
    if any(component is None for component in required_components):
        return text_encoder
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    punctuated_words = [
        f"{word}{mark}{mark}x"
        for word in ("a", "É", "It's", "1")
        for mark in TRAILING_PUNCTUATION
    ]
    sample_texts = pa.array(
        [
            space.join([PLAIN_LETTERS, *punctuated_words, *added_tokens, "", "z"])
            for space in WHITE_SPACE.decode()
        ]
    )
    word_encoder = CachedWordEncoder(definition)
    return (
        word_encoder
        if all(
            map(
                np.array_equal,
                word_encoder.encode(sample_texts),
                text_encoder.encode(sample_texts),
            )
        )
        else text_encoder
    )
