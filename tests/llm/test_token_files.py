import os
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from claimloom.llm.arrays import Ragged
from claimloom.llm.jobs import token_export
from claimloom.llm.pfor import HEADER, pack_blocks, unpack_blocks
from claimloom.llm.token_files import TokenFile, to_arrow_uri, read_tokens, write_tokens
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_edge_case_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 2**32 - 1) | st.integers(0, 9), max_size=400),
    st.sampled_from([0, 50, 90, 100]),
)
def test_pack_unpack_round_trip(values, percentile):
    assert (
        unpack_blocks(pack_blocks(np.array(values, "<u4"), percentile))[
            : len(values)
        ].tolist()
        == values
    )


def test_outliers_are_stored_as_exceptions_without_increasing_bit_width():
    values = 1000 + np.arange(128) % 8
    values[[5, 77]] = 50_000
    packed = pack_blocks(values)
    assert packed.values[: HEADER.itemsize].view(HEADER).tolist() == [(1000, 3, 2, 2)]
    assert len(packed.values) == HEADER.itemsize + 3 * 16 + 2 * 3


def test_unpack_raises_on_corrupt_index():
    packed = pack_blocks(np.arange(300))
    with pytest.raises(ValueError, match="index"):
        unpack_blocks(Ragged(packed.values, packed.offsets + [0, 0, 0, 1]))


def test_to_arrow_uri_normalizes_only_s3_schemes():
    assert (
        to_arrow_uri("s3a://corpus/tokens")
        == to_arrow_uri("s3n://corpus/tokens")
        == "s3://corpus/tokens"
    )
    assert all(
        to_arrow_uri(uri) == uri
        for uri in ["hdfs://nodes/s3a://x", "file:/data/s3a", "s3://corpus"]
    )


def test_token_files_contain_all_rows_sorted_by_doc_id(
    spark, odd_docs, tokenizer, tmp_path
):
    output_dir = str(tmp_path / "with space")
    write_tokens(
        with_conflicting_columns(odd_docs, "content", "ids"),
        output_dir,
        end_id=2,
        file_tokens=100,
    )
    rows = read_tokens(spark, output_dir).orderBy("start").collect()
    expected = [
        (doc_id, [*tokenizer.encode(text or "").ids, 2])
        for doc_id, text in make_edge_case_rows()
    ]
    assert_rows_equal([(row.doc_id, row.ids) for row in rows], expected)
    assert rows == sorted(
        rows, key=lambda row: (row.doc_id is not None, row.doc_id or 0)
    )
    assert [row.start for row in rows] == [
        0,
        *accumulate(row.n_tokens for row in rows[:-1]),
    ]


def test_token_file_supports_random_access_reads(spark, tokenizer, tmp_path):
    text = generate_prose(0, 500)
    write_tokens(documents(spark, [(1, text)]), str(tmp_path), end_id=2)
    [path], token_ids = tmp_path.glob("*.pfor"), [*tokenizer.encode(text).ids, 2]
    with pa.OSFile(str(path)) as source:
        token_file = TokenFile(source)
        for start, stop in [
            (0, 0),
            (0, 1),
            (127, 129),
            (128, 256),
            (700, len(token_ids)),
        ]:
            assert token_file.read(start, stop).tolist() == token_ids[start:stop]


def test_orphaned_files_are_ignored_and_overwrite_is_rejected(spark, tmp_path):
    docs_df = documents(spark, [(1, "text")])
    write_tokens(docs_df, str(tmp_path), end_id=2)
    # Simulate a truncated file left behind by a lost executor.
    (tmp_path / "tokens-000000-0000-lost.pfor").write_bytes(b"PFOR")
    assert read_tokens(spark, str(tmp_path)).count() == 1
    with pytest.raises(AnalysisException, match="already exists"):
        write_tokens(docs_df, str(tmp_path), end_id=2)


def test_other_tokenizer_types_encode_unsplit_text(spark, tmp_path):
    path = str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    write_tokens(
        documents(spark, enumerate(EDGE_CASE_TEXTS)),
        str(tmp_path),
        end_id=7,
        tokenizer_path=path,
    )
    encodings = Tokenizer.from_file(path).encode_batch(
        [text or "" for text in EDGE_CASE_TEXTS], add_special_tokens=False
    )
    assert_rows_equal(
        read_tokens(spark, str(tmp_path)).select("doc_id", "ids"),
        enumerate([*e.ids, 7] for e in encodings),
    )


def test_empty_input_writes_no_token_files(spark, no_docs, tmp_path):
    write_tokens(no_docs, str(tmp_path), end_id=2)
    assert read_tokens(spark, str(tmp_path)).isEmpty() and not list(
        tmp_path.glob("*.pfor")
    )


def test_token_export_reports_offset_length_and_checksum_per_document(
    spark, sample_dir, tokenizer
):
    docs = (
        spark.read.parquet(f"{sample_dir}/documents.parquet")
        .orderBy("doc_id")
        .collect()
    )
    token_ids = [
        np.array([*encoding.ids, 2], "<u4")
        for encoding in tokenizer.encode_batch([doc.text for doc in docs])
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = zip(
        (doc.doc_id for doc in docs),
        offsets,
        map(len, token_ids),
        map(zlib.crc32, token_ids),
    )
    assert_rows_equal(token_export(spark, sample_dir), expected)
