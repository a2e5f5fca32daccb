"""A common interface for pretrained tokenizers: token ids with offsets, and boundaries that no token can span."""

from __future__ import annotations

import json
import re
import unicodedata
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple, Protocol

import numpy as np
import tiktoken
from tokenizers import Tokenizer

from clicktrail.llm.byte_pairs import SPLIT_PATTERN

# Whitespace and sentence punctuation. None of these is part of a word or combines with the preceding letter.
_WORD_DELIMITERS = frozenset(" \n\t\r.,;:!?。、，")

# Characters outside the scripts and symbols that all Unicode versions in use classify identically.
_RARE_CHARACTER = re.compile(
    r"[^\x00-\u052f\u2000-\u20bf\u3000-\u30ff\u4e00-\u9fa5\uac00-\ud7a3]"
)

# tiktoken's regex engine overflows its stack on character runs several times this long.
_MAX_RANKED_CHARACTERS = 1 << 16


class Tokens(NamedTuple):
    """Token ids in order, with the character offset at which each token starts."""

    ids: np.ndarray
    starts: np.ndarray


class Encoder(Protocol):
    context: int
    """Characters of context needed on each side of a position to determine whether a token starts there."""

    def encode(self, text: str) -> Tokens: ...

    def never_joins(self, left: str, right: str) -> bool:
        """Return whether the text on each side of the boundary between these characters tokenizes independently."""


@lru_cache(maxsize=4)
def load_encoder(suffix: str, content: bytes) -> Encoder:
    """Build the encoder for a tokenizer file, cached per process."""
    if suffix == ".json":
        return HuggingFaceEncoder(content.decode())
    if suffix == ".model":
        return SentencePieceEncoder(content)
    raise ValueError(f"a tokenizer file ends in .json or .model, not in {suffix!r}")


def _is_word_boundary(left: str, right: str) -> bool:
    return (
        right in _WORD_DELIMITERS and left.isalnum() and not _RARE_CHARACTER.match(left)
    )


class HuggingFaceEncoder:
    """A Hugging Face tokenizer. Its pre-tokenizer splits text into words, and merges never cross those boundaries."""

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        self.context = 1 + max(
            (len(token.content) for token in added_tokens), default=1
        )
        self._ranked = _TiktokenEngine.matching(json.loads(tokenizer_json))

    def encode(self, text: str) -> Tokens:
        if (
            self._ranked
            and len(text) <= _MAX_RANKED_CHARACTERS
            and not _RARE_CHARACTER.search(text)
        ):
            return self._ranked.encode(text)
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        return Tokens(
            np.array(encoding.ids),
            np.array([start for start, _ in encoding.offsets], np.int64),
        )

    def never_joins(self, left: str, right: str) -> bool:
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalizer = self._tokenizer.normalizer
        if pre_tokenizer is None or not _is_word_boundary(left, right):
            return False
        if normalizer is not None:
            left, right = normalizer.normalize_str(left), normalizer.normalize_str(
                right
            )
        boundaries = {
            end for _, (_, end) in pre_tokenizer.pre_tokenize_str(left + right + left)
        }
        return bool(left and right) and len(left) in boundaries


class _TiktokenEngine:
    """Fast path for plain byte-level BPE using tiktoken, which produces the same tokens six times as fast."""

    def __init__(self, ranks: dict[bytes, int], special_tokens: dict[str, int]):
        self._engine = tiktoken.Encoding(
            "ranks",
            pat_str=SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special_tokens,
        )
        self._characters = np.zeros(self._engine.n_vocab, np.int64)
        self._starts_inside = np.zeros(self._engine.n_vocab, np.int64)
        for token, rank in (
            ranks | {content.encode(): rank for content, rank in special_tokens.items()}
        ).items():
            self._characters[rank] = sum(byte & 0xC0 != 0x80 for byte in token)
            self._starts_inside[rank] = token[0] & 0xC0 == 0x80

    @classmethod
    def matching(cls, config: dict) -> _TiktokenEngine | None:
        """Return an engine if the tokenizer uses the standard split, no options and merges in id order, else None."""
        model = config["model"]
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        special_tokens = {token["content"]: token["id"] for token in added_tokens}
        is_plain_bpe = (
            (model.get("type"), pre_tokenizer.get("type"), config["normalizer"])
            == ("BPE", "ByteLevel", None)
            and (pre_tokenizer.get("use_regex"), pre_tokenizer.get("add_prefix_space"))
            == (True, False)
            and not any(
                model.get(key)
                for key in (
                    "dropout",
                    "continuing_subword_prefix",
                    "end_of_word_suffix",
                )
            )
            and not any(
                token[key]
                for token in added_tokens
                for key in ("single_word", "lstrip", "rstrip")
            )
            and not any(
                longer.startswith(shorter)
                for shorter, longer in pairwise(sorted(special_tokens))
            )
        )
        if not is_plain_bpe:
            return None
        vocabulary = {
            token: rank
            for token, rank in model["vocab"].items()
            if token not in special_tokens
        }
        merge_ranks = [
            vocabulary.get("".join(merge).replace(" ", "")) for merge in model["merges"]
        ]
        if merge_ranks != sorted(
            rank for token, rank in vocabulary.items() if len(token) > 1
        ):
            return None
        # The tokenizer file stores printable bytes as themselves and maps the rest to code points starting at 256.
        printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            enumerate(sorted(set(range(256)) - set(printable)), start=256)
        )
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary.items()
        }
        return (
            cls(ranks, special_tokens) if len(ranks) == 256 + len(merge_ranks) else None
        )

    def encode(self, text: str) -> Tokens:
        ids = self._engine.encode_to_numpy(
            text, allowed_special="all", disallowed_special=()
        )
        char_counts = self._characters.take(ids)
        return Tokens(
            ids, np.cumsum(char_counts) - char_counts - self._starts_inside.take(ids)
        )


class SentencePieceEncoder:
    """A SentencePiece model. It has no pre-tokenizer, but can only merge characters that are adjacent in some piece."""

    context = 2

    def __init__(self, model: bytes):
        # Imported lazily because only SentencePiece models need this package.
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (
            self._model.id_to_piece(piece_id)
            for piece_id in range(len(self._model))
            if not self._model.is_byte(piece_id)
        )
        self._neighbours = {pair for piece in pieces for pair in pairwise(piece)}

    def encode(self, text: str) -> Tokens:
        encoding = self._model.encode(text, return_type="offset_mapping")
        return Tokens(
            np.array(encoding["ids"]),
            np.array([start for start, _ in encoding["offsets"]], np.int64),
        )

    def never_joins(self, left: str, right: str) -> bool:
        if not (
            _is_word_boundary(left, right)
            and unicodedata.is_normalized("NFKC", left + right)
        ):
            return False
        normalized = self._model.normalize(left + right + left).removeprefix("▁")
        return (
            len(normalized) == 3
            and (normalized[0], normalized[1]) not in self._neighbours
        )
