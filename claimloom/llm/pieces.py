"""Cached tokenization that encodes each distinct piece of text once, for byte-level tokenizers that pre-tokenize."""

import json
import os
from collections.abc import Callable, Iterable
from pathlib import Path

import numpy as np

from claimloom.llm.arrays import Ragged
from claimloom.llm.tasks import BoundedCache
from claimloom.llm.words import Spans, is_in, is_between, is_space

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# UTF-8 lead bytes of non-ASCII whitespace, such as the no-break space and the ideographic space.
_TWO_BYTE_SPACES = b"\xc2"
_THREE_BYTE_SPACES = b"\xe1\xe2\xe3"


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer JSON file as a string. Defaults to the byte-level tokenizer in ``$TOKENIZER_DIR``."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


def byte_alphabet() -> list[str]:
    """Return each byte's vocabulary character: visible bytes map to themselves, the rest to U+0100 onwards."""
    placeholders = map(chr, range(256, 512))
    return [
        (
            chr(byte)
            if chr(byte).isprintable() and byte != ord(" ")
            else next(placeholders)
        )
        for byte in range(256)
    ]


def split_pieces(texts: Ragged) -> Spans:
    """Split texts at boundaries where the byte-level pre-tokenizer regex always splits, regardless of context.

    These boundaries are the start of a whitespace run and punctuation that follows an ASCII letter.
    """
    data = texts.values
    space_mask = is_space(data)
    after_space = np.roll(space_mask, 1) | np.roll(is_in(data, _TWO_BYTE_SPACES), 2)
    after_space |= np.roll(is_in(data, _THREE_BYTE_SPACES), 3)
    after_letter = np.roll(is_between(data | 32, "a", "z"), 1)
    is_boundary = np.append(
        space_mask & ~after_space | is_in(data, b".,;:!?") & after_letter, True
    )
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return Spans(texts, boundaries[:-1], boundaries[1:])


def is_plain_byte_level_bpe(tokenizer_json: str) -> bool:
    """Return whether a tokenizer is plain byte-level BPE, which yields the same ids per piece as for the whole text."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    added_tokens = config["added_tokens"]
    added_pieces = split_pieces(
        Ragged.from_bytes([token["content"].encode() for token in added_tokens])
    )
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["model"]["type"] == "BPE"
        and config["model"]["vocab"].keys() >= set(byte_alphabet())
        and not any(
            map(
                config["model"].get,
                ["dropout", "continuing_subword_prefix", "end_of_word_suffix"],
            )
        )
        and not any(
            token["single_word"] or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        and len(added_pieces) == len(added_tokens)
    )


class PieceEncoder:
    """Encodes texts by caching ``encode_pieces``, which returns each piece's token ids as little-endian uint32 bytes."""

    def __init__(self, encode_pieces: Callable[[list[bytes]], Iterable[bytes]]):
        self._ids_of = BoundedCache(encode_pieces)

    def __call__(self, texts: Ragged) -> Ragged:
        pieces = split_pieces(texts)
        distinct_pieces, piece_idx = pieces.distinct()
        return (
            Ragged.from_bytes(self._ids_of(distinct_pieces), "<u4")
            .take(piece_idx)
            .merged(pieces.offsets)
        )
