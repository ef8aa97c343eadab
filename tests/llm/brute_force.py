"""Brute-force reference implementations of the corpus operators over lists of (id, text) tuples."""

import functools
import hashlib
import itertools
import math
import re
import string
import struct
import zlib
from collections import Counter, defaultdict
from fractions import Fraction

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from laneledger.llm.tokens import tokenizer_path
from laneledger.llm.words import MIXING_STEPS

ASCII_LOWERCASE_MAP = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def extract_alphanumeric_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWERCASE_MAP)
    )


def windows(words, window_size):
    window_size = min(window_size, len(words))
    return (
        [
            tuple(words[start : start + window_size])
            for start in range(len(words) - window_size + 1)
        ]
        if words
        else []
    )


def compute_subword_buckets(text, num_buckets):
    """Return hash buckets for each word, wrapped in angle brackets, and its character 3- to 5-grams."""

    def mix_hash(value):
        for shift, multiplier in MIXING_STEPS:
            value = (value % 2**64 ^ value % 2**64 >> shift) * multiplier % 2**64
        return value

    hashes = []
    for word in extract_alphanumeric_words(text):
        code_points = list(map(ord, f"<{word.lower()}>"))
        hashes.append(
            sum(mix_hash(code + (pos << 32)) for pos, code in enumerate(code_points))
        )
        ngrams = (
            code_points[start : start + length]
            for length in (3, 4, 5)
            for start in range(len(code_points) - length + 1)
        )
        hashes += (
            functools.reduce(lambda acc, code: mix_hash(acc + code), ngram, 0)
            for ngram in ngrams
        )
    return [value % num_buckets for value in hashes]


def contamination(docs, items, ngram_size=13):
    """Yield each document's id, word count, contaminated word positions and matched item ids."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for ngram in windows(extract_alphanumeric_words(text), ngram_size):
            item_ids_by_ngram[ngram].add(item_id)
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for doc_id, text in docs:
        words = extract_alphanumeric_words(text)
        matched_positions = set()
        matched_item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(
                    tuple(words[start : start + length])
                ):
                    matched_positions.update(range(start, start + length))
                    matched_item_ids |= item_ids
        yield doc_id, len(words), sorted(matched_positions), sorted(
            matched_item_ids - {None}
        )


def evaluate_url_rules(url, rules):
    without_scheme = (url or "").partition("://")[2]
    host = re.split("[/?#]", without_scheme)[0]
    host, path = (
        host.translate(ASCII_LOWERCASE_MAP),
        re.split("[?#]", without_scheme[len(host) :])[0],
    )
    matching_rules = [
        (len(domain + path_prefix), action == "block", domain + path_prefix, action)
        for domain, path_prefix, action in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return host, path, *(max(matching_rules)[2:] if matching_rules else (None, "allow"))


@functools.cache
def tokenizer(name):
    return Tokenizer.from_file(tokenizer_path(name))


def encode_text(text, name="word_bpe_49k.json", eos_id=2):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, eos_id]


def pack_token_ids(token_ids):
    return struct.pack(f"<{len(token_ids)}I", *token_ids)


def checksum(token_ids):
    return zlib.crc32(pack_token_ids(token_ids))


def compute_text_statistics(text):
    """Return (n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words)."""
    text, words = text or "", split_on_whitespace(text)
    lines = [line for line in text.split("\n") if split_on_whitespace(line)]
    ngrams = windows(words, 5) if len(words) >= 5 else []
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + n
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    num_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def deduplicate_lines(docs, window_size=3):
    """Yield each document's id, deduplicated text and removed line indices, in id order."""
    seen = set()
    for doc_id, text in sorted(docs):
        lines, removed_indices = (text or "").split("\n"), set()
        nonblank_indices = [
            i for i, line in enumerate(lines) if split_on_whitespace(line)
        ]
        for indices in (
            windows(nonblank_indices, window_size)
            if len(nonblank_indices) >= window_size
            else []
        ):
            window = tuple(lines[i].strip(" \t\v\f\r") for i in indices)
            if window in seen:
                removed_indices.update(range(indices[0], indices[-1] + 1))
            seen.add(window)
        deduplicated_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        yield doc_id, text and deduplicated_text, sorted(removed_indices)


def near_duplicate_groups(docs, shingle_size, threshold):
    """Group documents into connected components by Jaccard similarity.

    Yield each document's id, distinct shingle count, minimum id in its group, and whether it has that id.
    """
    shingle_sets = [
        set(
            windows(
                split_on_whitespace((text or "").translate(ASCII_LOWERCASE_MAP)),
                shingle_size,
            )
        )
        for _, text in docs
    ]
    groups = [{index} for index in range(len(docs))]
    exact_threshold = Fraction(str(threshold))
    for i, j in itertools.combinations(range(len(docs)), 2):
        min_size, max_size = sorted((len(shingle_sets[i]), len(shingle_sets[j])))
        if (
            min_size
            and min_size >= (threshold - 0.01) * max_size
            and groups[i] is not groups[j]
        ):
            if len(shingle_sets[i] & shingle_sets[j]) >= exact_threshold * len(
                shingle_sets[i] | shingle_sets[j]
            ):
                merged = groups[i] | groups[j]
                for index in merged:
                    groups[index] = merged
    for (doc_id, _), shingles, group in zip(docs, shingle_sets, groups):
        min_id = min(docs[index][0] for index in group)
        yield doc_id, len(shingles), min_id, doc_id == min_id


@functools.cache
def _load_alignment_tokenizers():
    byte_tokenizer = Tokenizer.from_file(tokenizer_path("byte_bpe_50k.json"))
    byte_tokenizer.encode_special_tokens = True
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    char_to_byte = {chr(byte): byte for byte in printable_bytes}
    char_to_byte |= {
        chr(256 + i): byte
        for i, byte in enumerate(sorted(set(range(256)) - set(printable_bytes)))
    }
    return (
        byte_tokenizer,
        char_to_byte,
        SentencePieceProcessor(model_file=tokenizer_path("piece_bpe_32k.model")),
    )


def alignment(text):
    """Return token ids for tokenizers A and B, aligned groups as pairs of id lists, and links as position pairs."""
    byte_tokenizer, char_to_byte, sp_tokenizer = _load_alignment_tokenizers()
    encoding_a = byte_tokenizer.encode(f" {text}", add_special_tokens=False)
    ids_b = sp_tokenizer.encode(text or "")
    bytes_a = [
        bytes(char_to_byte[character] for character in token)
        for token in encoding_a.tokens
    ]
    bytes_b = [
        (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x[0-9A-F]{2}>", piece)
            else piece.replace("▁", " ").encode()
        )
        for piece in map(sp_tokenizer.id_to_piece, ids_b)
    ]
    if not text or not b"".join(bytes_a) == b"".join(bytes_b) == f" {text}".encode():
        return [], [], [], []
    token_positions_by_byte = (
        [pos for pos, token in enumerate(tokens) for _ in token]
        for tokens in (bytes_a, bytes_b)
    )
    ids_a = encoding_a.ids
    links = sorted(set(zip(*token_positions_by_byte)))
    groups = []
    for (prev_a, prev_b), (pos_a, pos_b) in zip([(-1, -1), *links], links):
        if pos_a != prev_a and pos_b != prev_b:
            groups.append(([], []))
        groups[-1][0].extend(ids_a[prev_a + 1 : pos_a + 1])
        groups[-1][1].extend(ids_b[prev_b + 1 : pos_b + 1])
    return ids_a, ids_b, groups, links


def summarize_alignments(docs):
    """Yield each document's id, n_a, n_b, n_groups, n_links, n_best, count_sum and the digest of its groups."""
    alignments = [alignment(text) for _, text in docs]
    pairs_per_doc = [
        [(ids_a[pos_a], ids_b[pos_b]) for pos_a, pos_b in links]
        for ids_a, ids_b, _, links in alignments
    ]
    pair_counts = Counter(pair for pairs in pairs_per_doc for pair in set(pairs))
    max_counts = Counter()
    for (id_a, _), count in pair_counts.items():
        max_counts[id_a] = max(max_counts[id_a], count)
    for (doc_id, _), doc_alignment, pairs in zip(docs, alignments, pairs_per_doc):
        serialized_groups = ";".join(
            "|".join(",".join(map(str, ids)) for ids in group)
            for group in doc_alignment[2]
        )
        n_best = sum(pair_counts[pair] == max_counts[pair[0]] for pair in pairs)
        count_sum = sum(map(pair_counts.get, pairs))
        yield doc_id, *map(
            len, doc_alignment
        ), n_best, count_sum, serialized_groups and hashlib.sha256(
            serialized_groups.encode()
        ).hexdigest()


def best_documents(docs, items, top_k=10):
    """Yield (item id, rank, document id, score) for each item's ``top_k`` documents by BM25 score."""
    doc_term_freqs = [
        (doc_id, Counter(extract_alphanumeric_words(text)))
        for doc_id, text in docs
        if extract_alphanumeric_words(text)
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)

    def compute_bm25(terms, term_freqs):
        length_norm = 8 * (
            25 + 75 * term_freqs.total() * len(doc_term_freqs) // total_terms
        )
        idf_weights = (
            math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in terms
        )
        return sum(
            idf * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term, idf in zip(terms, idf_weights)
        )

    for item_id, text in set(items):
        ranked_docs = sorted(
            (
                -compute_bm25(extract_alphanumeric_words(text), term_freqs),
                doc_id is None,
                doc_id or 0,
            )
            for doc_id, term_freqs in doc_term_freqs
        )
        for rank, (negated_score, is_null_id, doc_id) in enumerate(
            ranked_docs[:top_k], start=1
        ):
            if negated_score:
                yield item_id, rank, None if is_null_id else doc_id, -negated_score
