import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from claimloom.llm.arrays import Ragged
from claimloom.llm.tasks import (
    BoundedCache,
    with_computed_columns,
    iter_chunks,
    get_texts,
)
from claimloom.llm.training import sample_labelled_documents
from claimloom.llm.words import split_words
from tests.llm.corpus import words
from tests.support import assert_rows_equal


@settings(deadline=None)
@given(st.lists(st.none() | st.text("ab é\n\t\x1c")))
def test_split_words_respects_document_boundaries(texts):
    tokenized = split_words(Ragged.from_strings(pa.array(["skipped", *texts])[1:]))
    assert tokenized.counts.tolist() == [len(words(text)) for text in texts]
    assert tokenized.joined().texts.to_binary().to_pylist() == [
        " ".join(words(text)).encode() for text in texts
    ]


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "\0", "é", "b" * 8, "c" * 15, " "])).map("".join)
    )
)
def test_quick_hashes_are_deterministic_and_distinguish_words(texts):
    hashes = (
        split_words(Ragged.from_bytes([text.encode() for text in texts]))
        .quick_hashes()
        .tolist()
    )
    tokens = [word for text in texts for word in words(text)]
    assert (
        len(set(zip(tokens, hashes, strict=True)))
        == len(set(tokens))
        == len(set(hashes))
    )


def test_iter_chunks_preserves_all_rows():
    batch = pa.record_batch({"text": ["aaaa", None, "b" * 50, "", "cc", "dd"]})
    chunks = list(iter_chunks([batch, batch[:0]], chunk_bytes=4))
    assert len(chunks) > 2 and pa.concat_batches(chunks) == batch


def test_cache_returns_correct_values_and_stays_bounded():
    cache = BoundedCache(lambda keys: [key.upper() for key in keys], capacity=4)
    for start in range(20):
        keys = [b"k%d" % i for i in range(start, start + 3)] + [b"long" * 40]
        assert cache(pa.array(keys)) == [key.upper() for key in keys]
    assert len(cache._known) <= 7


def test_invalid_utf8_bytes_become_replacement_characters(spark):
    # The text intentionally contains an invalid UTF-8 byte.
    malformed_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert_rows_equal(
        with_computed_columns(
            malformed_df, "size long", lambda chunk: [get_texts(chunk).lengths]
        ),
        [("a�b", 5)],
    )


def test_sample_is_bounded_class_balanced_and_reweighted_to_population(spark):
    docs = spark.range(3000).select(
        F.greatest("id", F.lit(1000)).alias("doc_id"), F.lit("t").alias("text")
    )
    labels_df = spark.range(4000).select(
        F.col("id").alias("doc_id"), (F.col("id") % 10 == 0).cast("int").alias("label")
    )
    sample = sample_labelled_documents(docs, labels_df, size=200)
    sampled_labels = [row.label for row in sample.rows.collect()]
    assert 150 < len(sampled_labels) <= 200 and 0.4 < np.mean(sampled_labels) < 0.6
    assert (
        sample.totals == {0: 1800, 1: 200}
        and round(sample.weights(sampled_labels).sum()) == 2000
    )
