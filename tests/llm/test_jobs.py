import zlib

from pyspark.sql import functions as F

from claimloom import Tables, cli
from claimloom.llm import jobs
from claimloom.llm.__main__ import build_parser
from claimloom.llm.token_files import read_tokens
from claimloom.llm.training import held_out
from tests.support import assert_rows_equal


def test_job_runs_from_cli(spark, data_root, tmp_path):
    options = ["--output-dir", str(tmp_path), "--end-id", "9"]
    cli.main(["token_export", str(data_root / "sf0.001"), *options], build_parser())
    assert_rows_equal(
        read_tokens(spark, str(tmp_path)).select(F.element_at("ids", -1)).distinct(),
        [(9,)],
    )


def test_training_labels_exclude_only_held_out_fold(spark, sample_dir):
    labels = (
        spark.read.parquet(f"{sample_dir}/labels.parquet")
        .select("doc_id", "toxic")
        .collect()
    )
    expected = [row for row in labels if zlib.crc32(b"%d" % row.doc_id) % 4 != 2]
    assert_rows_equal(
        jobs.training_labels(Tables(spark, sample_dir), "toxic"), expected
    )


def test_held_out_language_labels_do_not_leak_into_training(spark, data_root, tmp_path):
    docs = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    masked_df = docs.withColumn("lang", F.when(held_out(4, 2), F.col("lang")))
    masked_df.write.parquet(str(tmp_path / "documents.parquet"))
    assert_rows_equal(
        jobs.document_languages(spark, str(tmp_path)).select("lang_pred").distinct(),
        [("und",)],
    )
