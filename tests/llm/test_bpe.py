import os
from hashlib import sha256
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from claimloom.llm import bpe
from claimloom.llm.arrays import Ragged
from claimloom.llm.jobs import token_round_trip
from claimloom.llm.pieces import read_tokenizer
from tests.llm.corpus import make_edge_case_rows, with_conflicting_columns
from tests.support import assert_rows_equal

FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85   ​　.,!'é…日²1aZ",
    "  ",
    "'s",
    "'ll",
    "the",
    "<|endoftext|>",
]


@pytest.fixture(scope="module")
def codec() -> bpe.BytePairCodec:
    return bpe.BytePairCodec(read_tokenizer())


def test_merges_lowest_rank_first_and_skips_stale_entries():
    ranks = {(2, 3): 0, (1, 2): 1, (1, 1): 2, (1, 23): 3}
    merged_ids = [23, 12, 11, 123]
    assert bpe.merge_symbols([1, 2, 3], ranks, merged_ids) == [123]
    assert bpe.merge_symbols([1, 1, 1], ranks, merged_ids) == [11, 1]
    assert bpe.merge_symbols([], ranks, merged_ids) == []


@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.characters(codec="utf-8")).map("".join)
    )
)
def test_encode_matches_tokenizers_library(codec, tokenizer, texts):
    ids = codec.encode(Ragged.from_bytes([text.encode() for text in texts]))
    assert ids.to_lists().to_pylist() == [tokenizer.encode(text).ids for text in texts]
    assert codec.decode(ids) == texts


@settings(deadline=None)
@given(st.lists(st.integers(0, 300) | st.integers(0, 60_000) | st.just(50_256)))
def test_decode_matches_tokenizers_library_for_arbitrary_ids(codec, tokenizer, ids):
    decoded = codec.decode(Ragged(np.array(ids, np.int32), np.array([0, len(ids)])))
    assert decoded == [tokenizer.decode(ids, skip_special_tokens=False)]


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip_and_preserve_other_columns(
    odd_docs, tokenizer, packed
):
    decoded_df = bpe.decode(
        bpe.encode(with_conflicting_columns(odd_docs, "IDS", "decoded"), packed=packed)
    )
    expected = [
        (doc_id, len(tokenizer.encode(text or "")), text or "", "a.b")
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal(
        decoded_df.select("doc_id", "n_tokens", "decoded", "`a.b`"), expected
    )
    assert decoded_df.columns == [
        "doc_id",
        "text",
        "_0",
        "_1",
        "a.b",
        "twice",
        "twice",
        "ids",
        "n_tokens",
        "decoded",
    ]


def test_decode_handles_null_ids_and_empty_input(spark, no_docs):
    ids_df = spark.createDataFrame([(None,), ([None, 64, -5],)], "ids array<int>")
    assert_rows_equal(bpe.decode(ids_df).select("decoded"), [("",), ("a",)])
    assert bpe.decode(bpe.encode(no_docs)).isEmpty()


def test_rejects_non_byte_level_tokenizer(no_docs):
    with pytest.raises(ValueError, match="byte-level"):
        bpe.encode(no_docs, str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


def test_job_returns_sha256_of_ids_and_text(spark, sample_dir, tokenizer):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    expected = [
        (
            doc.doc_id,
            len(encoding),
            sha256(np.array(encoding.ids, "<u4")).hexdigest(),
            sha256(doc.text.encode()).hexdigest(),
        )
        for doc, encoding in zip(
            docs, tokenizer.encode_batch([doc.text for doc in docs])
        )
    ]
    assert_rows_equal(token_round_trip(spark, sample_dir), expected)
