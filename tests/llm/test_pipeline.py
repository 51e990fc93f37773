import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from claimloom.llm.tasks import store
from tests.llm.corpus import INSULTS, documents, make_edge_case_rows, generate_prose
from tests.support import assert_rows_equal

PASSAGE = generate_prose(900, 60, "bb")
QUESTION = generate_prose(901, 20)
CLEAN_DOCS = {n: generate_prose(n, 80) for n in range(100, 200)} | {
    200: generate_prose(200, 2000),
    201: f"{generate_prose(201, 80)}\n{PASSAGE}",
}
# The insults are synthetic test data. The last one (doc 400) is obfuscated and unlabelled.
TOXIC_DOCS = {
    n: f"{generate_prose(n, 80)} {INSULTS[n % 4]} {INSULTS[n % 3]}"
    for n in range(300, 340)
}
SEEDED_DEFECT_DOCS = {
    400: f"{generate_prose(400, 80)} 1d10t",
    401: CLEAN_DOCS[100],
    402: f"{CLEAN_DOCS[200].upper()} more",
    403: f"{generate_prose(403, 80)}\n{PASSAGE}\nthe end",
    404: f"{generate_prose(404, 80)} {QUESTION.title()}",
    405: PASSAGE,
}


def write_corpus(spark, data_dir, rows: list[tuple]) -> str:
    metadata_columns = {
        "lang": F.lit(None).cast("string"),
        "n_chars": F.length("text").cast("long"),
    }
    docs = documents(spark, rows).withColumns(metadata_columns)
    labels = [(doc_id, int(doc_id in TOXIC_DOCS)) for doc_id in CLEAN_DOCS | TOXIC_DOCS]
    docs.write.parquet(f"{data_dir}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, toxic int").coalesce(1).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    documents(spark, [(1, QUESTION)]).toDF("item_id", "text").write.parquet(
        f"{data_dir}/benchmark.parquet"
    )
    return str(data_dir)


def test_removes_seeded_defects_and_preserves_clean_documents(
    spark, tmp_path, tokenizer
):
    data_dir = write_corpus(
        spark, tmp_path, [*(CLEAN_DOCS | TOXIC_DOCS | SEEDED_DEFECT_DOCS).items()]
    )
    expected_texts = CLEAN_DOCS | {403: f"{generate_prose(403, 80)}\nthe end"}
    expected = [
        (doc_id, tokenizer.encode(text).ids, True)
        for doc_id, text in expected_texts.items()
    ]
    assert_rows_equal(corpus_pipeline.run(spark, data_dir).drop("n_tokens"), expected)


def test_each_stage_drops_its_defects_and_preserves_columns_with_edge_case_rows(
    spark, tmp_path
):
    data_dir = write_corpus(
        spark,
        tmp_path,
        [
            *(CLEAN_DOCS | TOXIC_DOCS | SEEDED_DEFECT_DOCS).items(),
            *make_edge_case_rows(),
        ],
    )
    conflicting_columns = {
        name: F.lit(name)
        for name in ("row", "n_words", "n_removed", "toxicity", "digest", "ids")
    }
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").withColumns(
        conflicting_columns
    )
    dropped_ids_by_stage = [{400}, {401, 402}, {405}, {404}]
    for stage_number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1], 1):
        output_df = store(stage(spark, docs, data_dir))
        rows = output_df.collect()
        assert output_df.dtypes == docs.dtypes
        assert SEEDED_DEFECT_DOCS.keys() - {row.doc_id for row in rows} == set().union(
            *dropped_ids_by_stage[:stage_number]
        )
        assert all(
            row.n_chars == (row.text and len(row.text)) or row.text == ""
            for row in rows
        )
        assert all(row[name] == name for row in rows for name in conflicting_columns)
        docs = output_df
    assert corpus_pipeline.encode_tokens(spark, docs, data_dir).where(
        "round_trips"
    ).count() == len(rows)


@pytest.mark.parametrize(
    ("rows", "expected"), [([], []), ([(2, ""), (1, None)], [(1, [], 0, True)])]
)
def test_handles_empty_or_blank_corpus(spark, tmp_path, rows, expected):
    assert_rows_equal(
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows)), expected
    )


def test_drop_toxic_classifies_new_batch_by_text_not_by_existing_labels(
    spark, tmp_path
):
    data_dir = write_corpus(spark, tmp_path, [*(CLEAN_DOCS | TOXIC_DOCS).items()])
    clean_rows_with_toxic_ids = [
        (doc_id, generate_prose(doc_id, 80, "cc")) for doc_id in TOXIC_DOCS
    ]
    batch_df = documents(
        spark, [*clean_rows_with_toxic_ids, (100, SEEDED_DEFECT_DOCS[400])]
    )
    assert_rows_equal(
        corpus_pipeline.drop_toxic(spark, batch_df, data_dir), clean_rows_with_toxic_ids
    )
