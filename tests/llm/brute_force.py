"""Brute-force Python reference implementations for testing the distributed operators. Simple rather than fast."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import string
from collections import Counter, defaultdict
from functools import cache
from itertools import combinations, groupby
from pathlib import Path

import regex
import tiktoken
import xxhash

from clicktrail.llm.licence_catalogue import RULES, SENTENCES
from clicktrail.llm.licences import (
    CONJUNCTION_PATTERN,
    NORMALIZATION_RULES,
    SENTENCE_END_PATTERN,
    TRAILING_CLAUSE_PATTERN,
)

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def without_repeats(
    texts: dict[int, str | None], window_size: int
) -> dict[int, tuple[list[tuple[int, int]], bytes]]:
    """Remove substrings seen in earlier documents and return each document's removed byte ranges and remaining bytes."""
    seen, result = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        windows = [
            data[start : start + window_size]
            for start in range(len(data) - window_size + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(window_size)
        }
        spans = [
            list(span)
            for is_duplicate, span in groupby(
                range(len(data)), duplicate_positions.__contains__
            )
            if is_duplicate
        ]
        remaining_bytes = bytes(
            byte for pos, byte in enumerate(data) if pos not in duplicate_positions
        )
        result[doc_id] = [(span[0], span[-1] + 1) for span in spans], remaining_bytes
        seen.update(windows)
    return result


def shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    while unmerged_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in unmerged_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def near_copies(
    texts: dict[int, str | None], shingle_size: int
) -> dict[int, tuple[int, int]]:
    """Return each document's shingle count and connected component at a Jaccard similarity threshold of 80%."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingle_sets.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter()
    for doc_ids, count in Counter(map(tuple, inverted_index.values())).items():
        overlaps.update(dict.fromkeys(combinations(doc_ids, 2), count))
    edges = [
        (a, b)
        for (a, b), overlap in overlaps.items()
        if 100 * overlap >= 80 * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    return {
        doc_id: (len(shingle_sets[doc_id]), label)
        for doc_id, label in components(texts, edges).items()
    }


def find_pii(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(candidate: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_luhn_valid(candidate: str) -> bool:
        weighted_digits = [
            digit * (1 + pos % 2)
            for pos, digit in enumerate(reversed(extract_digits(candidate)))
        ]
        return (
            sum(value - 9 if value > 9 else value for value in weighted_digits) % 10
            == 0
        )

    detectors = {
        "email": (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda candidate: True,
        ),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda candidate: 16 <= len(extract_digits(candidate)) <= 19
            and is_luhn_valid(candidate),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda candidate: 8 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (pii_type, *match.span())
        for pii_type, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def common_subsequence(left, right) -> int:
    row = [0] * (len(right) + 1)
    for left_word in left:
        prev_row, row = row, [0]
        for j, right_word in enumerate(right):
            row.append(
                prev_row[j] + 1
                if left_word == right_word
                else max(row[-1], prev_row[j + 1])
            )
    return row[-1]


def load_tiktoken_encoding(path: Path) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, path.read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        path.stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def simhash(text: str | None, shingle_size: int = 3) -> int:
    """Return the SimHash fingerprint as an unsigned integer."""
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    hashes = [
        xxhash.xxh64(
            " ".join(words[start : start + shingle_size]).encode(), seed=42
        ).intdigest()
        for start in starts
    ]
    bit_columns = zip(*(f"{value:064b}" for value in hashes))
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in bit_columns),
        2,
    )


def close_pairs(fingerprints, max_distance: int) -> set[tuple[int, int]]:
    pairs = combinations(sorted(set(fingerprints)), 2)
    return {(a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance}


def fill_in_middle(
    doc_id: int | None, text: str | None, unit_pattern: str = r"(?s)."
) -> tuple:
    """Return the unit count, FIM format, prefix and middle lengths in code points, and training text."""
    text = text or ""
    units = re.findall(unit_pattern, text)
    digest = hashlib.sha256(
        f"1:{'' if doc_id is None else doc_id}".encode()
    ).hexdigest()
    split_draw_a, split_draw_b, fim_draw, format_draw = (
        int(digest[start : start + 8], 16) for start in range(0, 32, 8)
    )
    if not text or re.search("<[PSM]>", text) or fim_draw % 100 >= 90:
        return len(units), "plain", None, None, text
    low, high = sorted(draw % (len(units) + 1) for draw in (split_draw_a, split_draw_b))
    prefix = "".join(units[:low])
    middle = "".join(units[low:high])
    suffix = "".join(units[high:])
    fim_format, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if format_draw % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return len(units), fim_format, len(prefix), len(middle), f"{context}<M>{middle}"


def tokenize_search_terms(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(ASCII_LOWER)
    )


def top_k_matches(docs: list[tuple], items: dict, k: int = 10) -> list[tuple]:
    """Score every document against every item with BM25 and return each item's top k as (item_id, rank, doc_id, score)."""
    doc_term_freqs = [
        (doc_id, term_freqs)
        for doc_id, text in docs
        if (term_freqs := Counter(tokenize_search_terms(text)))
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    num_docs = len(doc_term_freqs)
    total_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    matches = []

    def compute_bm25(query_terms: set[str], term_freqs: Counter) -> int:
        length_norm = 8 * (10 + 90 * term_freqs.total() * num_docs // total_terms)
        idfs = {
            term: math.floor(
                1000 * math.log((2 * num_docs + 2) / (2 * doc_freqs[term] + 1))
            )
            for term in query_terms
        }
        return sum(
            idf * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + length_norm))
            for term, idf in idfs.items()
        )

    for item_id, text in items.items():
        query_terms = set(tokenize_search_terms(text))
        top_docs = sorted(
            (-compute_bm25(query_terms & term_freqs.keys(), term_freqs), doc_id)
            for doc_id, term_freqs in doc_term_freqs
        )[:k]
        matches += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_docs, 1)
            if neg_score
        ]
    return matches


def heaviest_subsequence(left, weights, right) -> float:
    row = [0.0] * (len(right) + 1)
    for left_word, weight in zip(left, weights):
        prev_row, row = row, [0.0]
        for j, right_word in enumerate(right):
            row.append(
                max(
                    row[-1],
                    prev_row[j + 1],
                    prev_row[j] + weight if left_word == right_word else 0,
                )
            )
    return row[-1]


def _normalise_sentence(sentence: str) -> str:
    for pattern, replacement in NORMALIZATION_RULES:
        sentence = regex.sub(pattern, replacement.replace("$", "\\"), sentence)
    return sentence.strip(" ")


@cache
def _known_sentences() -> dict[str, str]:
    return {
        _normalise_sentence(variant.lower()): sentence_id
        for sentence_id, variants in SENTENCES.items()
        for variant in variants
    }


def _sentence_names(sentence: str) -> list[str]:
    keys, id_lookup = [_normalise_sentence(sentence)], _known_sentences()
    if keys[0] not in id_lookup and keys[0].startswith("under "):
        keys = [
            re.sub(TRAILING_CLAUSE_PATTERN, "", f"under {name}")
            for name in re.split(CONJUNCTION_PATTERN, keys[0][6:])
        ]
    return [id_lookup[key] for key in keys if key in id_lookup]


def licences(text: str | None) -> list[str]:
    """Detect the licences in a text by looking up every sentence and trying every rule at each position."""
    sentence_ids: list[str | None] = []
    for passage in regex.split(SENTENCE_END_PATTERN, (text or "").lower()):
        ids_by_line = [
            _sentence_names(line) for line in passage.strip(" \t\r\n").split("\n")
        ]
        if len(ids_by_line) > 1 and sum(map(len, ids_by_line)) < 2:
            passage_ids = _sentence_names(passage) or _sentence_names(
                re.sub(r"\A\s*+.*\n", "", passage)
            )
            ids_by_line = [passage_ids] if passage_ids else ids_by_line
        sentence_ids += [
            sentence_id
            for line_ids in ids_by_line
            for sentence_id in line_ids or [None]
        ]

    matches = [
        (pos, sentence_id)
        for pos, sentence_id in enumerate(sentence_ids)
        if sentence_id
    ]
    detected_licences = set()
    for rule in RULES:
        for i in range(len(matches)):
            window = matches[i : i + len(rule.sentences)]
            within_gap = all(
                next_pos - prev_pos <= rule.gap + 1
                for (prev_pos, _), (next_pos, _) in zip(window, window[1:])
            )
            if (
                within_gap
                and tuple(sentence_id for _, sentence_id in window) == rule.sentences
            ):
                detected_licences.add(rule.licence)
                start, stop = i, i + len(window)
                while (
                    start
                    and matches[start - 1][1] == rule.preamble
                    and window[0][0] - matches[start - 1][0] < rule.gap + 2
                ):
                    start, window = start - 1, matches[start - 1 : stop]
                matches[start:stop] = [(pos, "used") for pos, _ in window]
    return sorted(detected_licences)


def murmur3(data: bytes, seed: int = 42) -> int:
    """Compute Spark's 32-bit Murmur3 variant, which hashes each trailing byte as a separate sign-extended word."""

    def rotate_left(value: int, bits: int) -> int:
        return (value % 2**32 << bits | value % 2**32 >> 32 - bits) % 2**32

    aligned_len = len(data) // 4 * 4
    blocks = [data[i : i + 4] for i in range(0, aligned_len, 4)] + [
        data[i : i + 1] for i in range(aligned_len, len(data))
    ]
    for block in blocks:
        word = (
            rotate_left(int.from_bytes(block, "little", signed=True) * 0xCC9E2D51, 15)
            * 0x1B873593
        )
        seed = rotate_left(seed ^ word, 13) * 5 + 0xE6546B64
    value = seed % 2**32 ^ len(data)
    for shift, factor in ((16, 0x85EBCA6B), (13, 0xC2B2AE35), (16, 1)):
        value = (value ^ value >> shift) * factor % 2**32
    return value


def block_score(host: str, path: str, weights, intercept: float, ngram_sizes) -> float:
    """Score a URL by logistic regression on hashed character n-grams. The number of weights must be a power of two."""
    hashes = {
        murmur3(text[start : start + n].encode(), murmur3(namespace))
        for namespace, url_part in ((b"host", host), (b"path", path))
        for text in [regex.sub(r"\P{L}+", "-", f"-{url_part.lower()}-")]
        for n in ngram_sizes
        for start in range(len(text) - n + 1)
    }
    margin = intercept + sum(
        weights[murmur3(value.to_bytes(4, "little")) % len(weights)] for value in hashes
    )
    return 1 / (1 + math.exp(-margin))
