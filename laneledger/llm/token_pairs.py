"""Encode texts with both a byte-level BPE and a SentencePiece model, tracking each token's byte length."""

import itertools
import json
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from laneledger.llm import ragged
from laneledger.llm.encoders import WordCache
from laneledger.llm.words import (
    SPACE,
    to_bytes_list,
    translate_texts,
    find_word_spans,
    make_translation_table,
)

SENTENCEPIECE_SPACE = "▁"

# Placeholder for a space where the text must not be split. This byte never occurs in valid UTF-8.
BOUND_SPACE = b"\xff"

# Whether a UTF-8 character might be whitespace, indexed by its leading byte.
MAYBE_WHITESPACE_MASK = np.isin(
    np.arange(256), [*range(SPACE + 1), 0xC2, 0xE1, 0xE2, 0xE3]
)


class Tokens(NamedTuple):
    """Tokens for a batch of texts: text ``i`` has ``ids[bounds[i]:bounds[i + 1]]``, with byte lengths in ``widths``."""

    ids: np.ndarray
    widths: np.ndarray
    bounds: np.ndarray

    def of_texts(self, text_mask: np.ndarray) -> "Tokens":
        """Keep only the tokens of texts selected by ``text_mask``. Other texts remain as empty entries."""
        counts = np.diff(self.bounds)
        token_mask = np.repeat(text_mask, counts)
        return Tokens(
            self.ids[token_mask],
            self.widths[token_mask],
            ragged.lengths_to_bounds(counts * text_mask),
        )


def get_byte_level_token_bytes(tokenizer: Tokenizer) -> pa.BinaryArray:
    """Return each token id's bytes. The vocabulary stores visible bytes as is and maps the rest to U+0100 onwards."""
    remapped_bytes = [
        byte for byte in range(256) if byte == SPACE or not chr(byte).isprintable()
    ]
    byte_decoder = dict(enumerate(remapped_bytes, start=256))
    tokens = (
        tokenizer.id_to_token(token_id) or ""
        for token_id in range(max(tokenizer.get_vocab().values()) + 1)
    )
    return pa.array(
        [
            token.translate(byte_decoder).encode("latin-1", "replace")
            for token in tokens
        ],
        pa.binary(),
    )


def get_sentencepiece_token_bytes(model: SentencePieceProcessor) -> pa.BinaryArray:
    """Return each token id's bytes: the raw byte for a ``<0xHH>`` piece, otherwise its text with spaces restored."""

    def decode_piece(token_id: int) -> bytes:
        piece = model.id_to_piece(token_id)
        return (
            bytes.fromhex(piece[3:5])
            if model.is_byte(token_id)
            else piece.replace(SENTENCEPIECE_SPACE, " ").encode()
        )

    return pa.array(map(decode_piece, range(model.get_piece_size())), pa.binary())


class PairEncoder:
    """Encodes texts with two tokenizers, prepending a space for A (BPE) because B (SentencePiece) adds its own.

    Special token strings are treated as plain text. If neither tokenizer can merge across the start of a word,
    texts are encoded word by word and the results cached. Either way, the ids match encoding the whole text.
    """

    def __init__(self, tokenizer_json_a: str, model_proto_b: bytes):
        self.a = Tokenizer.from_str(tokenizer_json_a)
        self.b = SentencePieceProcessor(model_proto=model_proto_b)
        self.a.encode_special_tokens = True
        self.a.no_truncation()
        self.a.no_padding()
        self.spellings = get_byte_level_token_bytes(
            self.a
        ), get_sentencepiece_token_bytes(self.b)
        pre_tokenizer = json.loads(tokenizer_json_a)["pre_tokenizer"] or {}
        self.by_word = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and self.a.normalizer is None
            and all(
                token.special for token in self.a.get_added_tokens_decoder().values()
            )
            and not any(
                map(re.compile(b"[^ ] ").search, to_bytes_list(self.spellings[1]))
            )
        )
        self.memory = WordCache()

    def _encode_words(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's A ids followed by its B ids, with the lowest bit identifying the tokenizer."""
        texts = [
            word.replace(BOUND_SPACE, b" ").decode(errors="replace")
            for word in to_bytes_list(words)
        ]
        ids_a = (
            self.a.encode(f" {text}", add_special_tokens=False).ids for text in texts
        )
        id_lists = list(
            itertools.chain.from_iterable(
                zip(ids_a, self.b.encode(texts, num_threads=1))
            )
        )
        bounds = ragged.lengths_to_bounds(np.fromiter(map(len, id_lists), np.int64))
        ids = np.fromiter(itertools.chain.from_iterable(id_lists), np.int64)
        return (2 * ids + ragged.parent_indices(bounds) % 2).astype(np.uint32), bounds[
            ::2
        ]

    def encode(self, texts: pa.Array) -> tuple[Tokens, Tokens]:
        """Return the A and B tokens. A text gets none if it is null, empty or fails to round-trip through either."""
        data, bounds = translate_texts(
            texts, make_translation_table(b"", fold_case=False)
        )
        is_space = data == SPACE
        is_split_point = (
            is_space
            & ~np.roll(is_space, 1)
            & ~MAYBE_WHITESPACE_MASK[np.roll(data, -1)]
            & self.by_word
        )
        is_split_point[bounds[1:] - 1] = True
        data = np.where(is_space & ~is_split_point, np.uint8(ord(BOUND_SPACE)), data)
        starts, lengths = find_word_spans(data)
        tagged_ids, word_bounds = self.memory.encode(
            data, starts, lengths, self._encode_words
        )
        text_bounds = word_bounds[np.searchsorted(starts, bounds)]

        expected = pc.binary_join_element_wise(
            b"", texts.cast(pa.binary()).fill_null(b""), b" "
        )
        encodings = []
        is_lossless = np.ones(len(texts), bool)
        for tokenizer_index, token_bytes in enumerate(self.spellings):
            positions = np.flatnonzero(tagged_ids & 1 == tokenizer_index)
            ids = tagged_ids[positions] >> 1
            id_bounds = np.searchsorted(positions, text_bounds)
            decoded, token_bounds = ragged.from_binary(token_bytes.take(ids), np.uint8)
            is_lossless &= np.asarray(
                pc.equal(ragged.to_binary(decoded, token_bounds[id_bounds]), expected)
            )
            encodings.append(Tokens(ids, np.diff(token_bounds), id_bounds))
        return encodings[0].of_texts(is_lossless), encodings[1].of_texts(is_lossless)
