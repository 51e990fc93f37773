"""Byte-level BPE encoding and decoding of documents, using the vocabulary and merges from a tokenizer file.

All operators are row-wise and require no shuffle. Null text is treated as empty and yields no token ids, long
text is not truncated, duplicate rows are preserved, and output columns overwrite existing columns of the same name.
"""

import json
import re
from functools import cache, cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Regex
from tokenizers.normalizers import Replace

from claimloom.llm.arrays import Ragged
from claimloom.llm.pieces import (
    PieceEncoder,
    byte_alphabet,
    read_tokenizer,
    is_plain_byte_level_bpe,
)
from claimloom.llm.tasks import with_computed_columns, get_texts

# Byte-level pre-tokenization pattern: splits on letters, numbers and whitespace. Merges never cross match boundaries.
_SPLIT_PATTERN_TEMPLATE = (
    "'s|'t|'re|'ve|'m|'ll|'d| ?[{L}]+| ?[{N}]+| ?[^{s}{L}{N}]+|[{s}]+(?![^{s}])|[{s}]+"
)
_CHAR_CLASSES = {"L": r"\p{L}", "N": r"\p{N}", "s": r"\s"}
_NO_SYMBOL = -1


@cache
def _compile_split_pattern() -> re.Pattern:
    """Compile the split pattern using the character classes of ``tokenizers``, as they vary by Unicode version."""
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    class_ranges = {}
    for name, char_class in _CHAR_CLASSES.items():
        matched_chars = Replace(Regex(f"[^{char_class}]+"), "").normalize_str(all_chars)
        code_points = np.frombuffer(matched_chars.encode("utf-32-le"), "<u4")
        runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
        class_ranges[name] = "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs)
    return re.compile(_SPLIT_PATTERN_TEMPLATE.format(**class_ranges))


def merge_symbols(
    symbols: list[int], ranks: dict[tuple[int, int], int], merged_ids: list[int]
) -> list[int]:
    """Merge adjacent symbols in O(n log n), lowest rank first, breaking ties by leftmost position.

    Symbols are stored in a doubly linked list. The heap uses lazy deletion: entries invalidated by a merge
    stay in place and are skipped when popped.
    """
    heap = [
        (rank, left)
        for left, pair in enumerate(pairwise(symbols))
        if (rank := ranks.get(pair)) is not None
    ]
    heapify(heap)
    # The trailing sentinel also acts as the predecessor of the first symbol, via index -1.
    symbols = [*symbols, _NO_SYMBOL]
    prev_indices = list(range(-1, len(symbols) - 1))
    next_indices = list(range(1, len(symbols) + 1))
    while heap:
        rank, left = heappop(heap)
        right = next_indices[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged_id = symbols[left] = merged_ids[rank]
        symbols[right] = _NO_SYMBOL
        prev_index = prev_indices[left]
        next_index = next_indices[right]
        next_indices[left], prev_indices[next_index] = next_index, left
        if (rank := ranks.get((symbols[prev_index], merged_id))) is not None:
            heappush(heap, (rank, prev_index))
        if (rank := ranks.get((merged_id, symbols[next_index]))) is not None:
            heappush(heap, (rank, left))
    return [symbol for symbol in symbols if symbol != _NO_SYMBOL]


class BytePairCodec:
    """BPE encoder and decoder for one tokenizer. Special tokens that appear literally in text map to their own ids."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        if model.get("ignore_merges") or not is_plain_byte_level_bpe(tokenizer_json):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        vocab, alphabet = model["vocab"], byte_alphabet()
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self._byte_ids = [vocab[character] for character in alphabet]
        self._ranks = {
            (vocab[left], vocab[right]): rank
            for rank, (left, right) in enumerate(merges)
        }
        self._products = [vocab[left + right] for left, right in merges]
        self._special_ids = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._split = _compile_split_pattern()

        char_to_byte = {character: byte for byte, character in enumerate(alphabet)}
        id_to_bytes = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        id_to_bytes |= {
            token_id: token.encode() for token, token_id in self._special_ids.items()
        }
        self._strings = Ragged.from_bytes(
            [id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)]
        )

    @cached_property
    def encode(self) -> PieceEncoder:
        return PieceEncoder(lambda pieces: map(self._encode_piece, pieces))

    def _encode_piece(self, piece: bytes) -> bytes:
        ids, byte_ids = [], self._byte_ids
        for part in self._special.split(piece.decode()):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            else:
                for word in self._split.findall(part):
                    ids += merge_symbols(
                        [byte_ids[byte] for byte in word.encode()],
                        self._ranks,
                        self._products,
                    )
        return pack(f"<{len(ids)}I", *ids)

    def decode(self, ids: Ragged) -> list[str]:
        ids = ids.where((ids.values >= 0) & (ids.values < len(self._strings)))
        texts = self._strings.take(ids.values).merged(ids.offsets)
        return [text.decode(errors="replace") for text in texts.to_binary().to_pylist()]


def _broadcast_codec(df: DataFrame, tokenizer_path: str | None) -> Broadcast:
    """Broadcast the codec so that workers reuse it, along with its cache of encoded pieces, across tasks."""
    return df.sparkSession.sparkContext.broadcast(
        BytePairCodec(read_tokenizer(tokenizer_path))
    )


def encode(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    packed: bool = False,
    decoded: bool = False,
) -> DataFrame:
    """Tokenize each document, adding ``ids`` and ``n_tokens`` columns.

    ``ids`` is an array or, if ``packed`` is set, a binary value of little-endian unsigned 32-bit integers. If
    ``decoded`` is set, the ids are also decoded back to text in the same pass and added as a ``decoded`` column.
    """
    codec = _broadcast_codec(docs, tokenizer_path)

    def encode_batch(batch: pa.RecordBatch) -> list:
        ids = codec.value.encode(get_texts(batch))
        columns = [ids.to_binary() if packed else ids.to_lists(), ids.lengths]
        return [*columns, codec.value.decode(ids)] if decoded else columns

    schema = f"ids {'binary' if packed else 'array<int>'}, n_tokens long"
    return with_computed_columns(
        docs, f"{schema}, decoded string" if decoded else schema, encode_batch
    )


def decode(df: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Add a ``decoded`` column by concatenating the vocabulary strings for ``ids``, in array or packed format.

    Null and unknown ids are skipped, and invalid UTF-8 bytes become replacement characters.
    """
    codec = _broadcast_codec(df, tokenizer_path)

    def decode_batch(batch: pa.RecordBatch) -> list:
        if pa.types.is_list(batch["ids"].type):
            return [
                codec.value.decode(Ragged.from_lists(batch["ids"], missing=_NO_SYMBOL))
            ]
        packed_ids = Ragged.from_strings(batch["ids"])
        if np.any(packed_ids.offsets % 4):
            raise ValueError("packed ids must have four bytes each")
        return [
            codec.value.decode(
                Ragged(packed_ids.values.view("<u4"), packed_ids.offsets // 4)
            )
        ]

    return with_computed_columns(df, "decoded string", decode_batch, reads=["ids"])
