"""Corpus pipeline: toxicity filtering, near-duplicate and substring deduplication, decontamination and tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the ``documents``, ``labels``
and ``benchmark`` tables, and processes the previous stage's output. All but the last preserve their input columns.

Null texts and texts with no words are treated as duplicates of each other, so one of them reaches the output, with no
token IDs. Repeated rows are also treated as duplicates. Nulls in other columns, very long texts and extra columns pass
through, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import bpe
from claimloom.llm.decontamination import drop_contaminated
from claimloom.llm.jobs import TOXICITY_THRESHOLD, training_labels
from claimloom.llm.simhash import drop_near_duplicates
from claimloom.llm.substrings import remove_repeated_passages
from claimloom.llm.tasks import store
from claimloom.llm.toxicity import ToxicityClassifier
from claimloom.sources.scratch import RollingCheckpoint
from claimloom.sources.tables import Tables


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that a toxicity classifier flags.

    The labels refer to the ``documents`` table, so the model trains on it even if ``docs`` is only a subset or batch.
    """
    tables = Tables(spark, sf_dir)
    model = ToxicityClassifier.fit(
        tables["documents"], training_labels(tables, "toxic")
    )
    return model.drop_toxic(docs, TOXICITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest ID in each cluster of near duplicates."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each passage only in its first document, update ``n_chars`` and drop documents left empty as a result."""
    # Pack the other columns into a struct to avoid name collisions with the two columns the operator adds.
    passthrough = F.struct("*").withField("text", F.lit("")).alias("row")
    deduplicated = remove_repeated_passages(
        docs.select("doc_id", "text", passthrough), window=13
    )
    is_unchanged = F.col("n_removed") == 0
    row = F.col("row").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(is_unchanged, F.col("row.n_chars")).otherwise(F.length("text")),
        )
    return (
        deduplicated.where(is_unchanged | (F.col("n_removed") < F.col("n_words")))
        .select(row.alias("row"))
        .select("row.*")
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop the documents that share a 10-word n-gram with the benchmark."""
    return drop_contaminated(docs, Tables(spark, sf_dir)["benchmark"], window=10)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize into ``doc_id``, ``ids``, ``n_tokens`` and ``round_trips`` (whether the IDs decode back to the text)."""
    encoded = bpe.encode(docs.select("doc_id", "text"), decoded=True)
    round_trips = F.col("decoded") == F.coalesce("text", F.lit(""))
    return encoded.select("doc_id", "ids", "n_tokens", round_trips.alias("round_trips"))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``.

    Each stage's output is checkpointed as Parquet in the shared directory and deleted once the next one is written.
    """
    docs = Tables(spark, sf_dir)["documents"]
    checkpoint = RollingCheckpoint()
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), checkpoint.replace)
    return docs
