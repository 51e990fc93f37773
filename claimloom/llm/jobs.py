"""Jobs that run each corpus operator on the ``documents``, ``labels`` and ``benchmark`` tables in a data directory.

Each job returns one row per document. Large outputs are reported as digests so that runs are cheap to compare.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.llm import bpe
from claimloom.llm.decontamination import mark_contamination
from claimloom.llm.katz import KatzModel
from claimloom.llm.language_id import LanguageIdentifier
from claimloom.llm.quality_model import QualityClassifier
from claimloom.llm.repetition import with_repetition_metrics
from claimloom.llm.simhash import cluster_near_duplicates
from claimloom.llm.substrings import remove_repeated_passages
from claimloom.llm.token_files import read_tokens, write_tokens
from claimloom.llm.toxicity import ToxicityClassifier
from claimloom.llm.training import held_out
from claimloom.sources.scratch import create_scratch_dir
from claimloom.sources.tables import Tables

QUALITY_THRESHOLD = 0.7
TOXICITY_THRESHOLD = 0.3


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return Tables(spark, data_dir)["documents"].select("doc_id", "text", *more)


def _is_held_out(folds: int = 4) -> Column:
    """Flag rows in the held-out fold, which is excluded from training and reserved for evaluation."""
    return held_out(folds, fold=2).alias("held_out")


def training_labels(tables: Tables, label_col: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` (from ``label_col``) from the ``labels`` table, excluding the held-out fold."""
    return (
        tables["labels"]
        .where(~_is_held_out())
        .select("doc_id", F.col(label_col).alias("label"))
    )


def _select_predictions(
    scored: DataFrame, score_col: str, threshold: float
) -> DataFrame:
    predicted = (F.col(score_col) >= threshold).cast("int")
    return scored.select(
        "doc_id",
        _is_held_out(),
        F.col(score_col).alias("score"),
        predicted.alias("predicted"),
    )


def token_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, end_id: int = 2
) -> DataFrame:
    """Write the corpus as packed token files, then read back each document's location in them."""
    export_dir = output_dir or create_scratch_dir(spark)
    write_tokens(_read_documents(spark, data_dir), export_dir, end_id)
    return read_tokens(spark, export_dir, with_ids=False)


def repeated_passages(
    spark: SparkSession, data_dir: str, window: int = 13
) -> DataFrame:
    """Remove passages seen in earlier documents, returning word counts and a digest of the remaining text."""
    deduplicated = remove_repeated_passages(
        _read_documents(spark, data_dir), window, single_spaced=True
    )
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded text."""
    encoded = bpe.encode(_read_documents(spark, data_dir), packed=True, decoded=True)
    digests = [F.sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Train a quality classifier on the labels and score each document, using ``n_chars`` as a metadata feature."""
    docs = _read_documents(spark, data_dir, "n_chars")
    model = QualityClassifier.fit(
        docs, training_labels(Tables(spark, data_dir), "quality"), metadata=["n_chars"]
    )
    return _select_predictions(model.score(docs), "quality", threshold)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a language identifier on the ``lang`` column and predict each document's language from its text alone."""
    docs = _read_documents(spark, data_dir, "lang")
    predictions = LanguageIdentifier.fit(docs.where(~_is_held_out())).identify(
        docs.drop("lang")
    )
    return predictions.select(
        "doc_id", _is_held_out(), "lang_pred", F.col("lang_score").alias("score")
    )


def near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        _read_documents(spark, data_dir), shingle_words, max_distance
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def language_model_scores(
    spark: SparkSession, data_dir: str, order: int = 2
) -> DataFrame:
    """Return each document's log probability under a Katz backoff model trained on six of seven folds."""
    docs = _read_documents(spark, data_dir)
    is_held_out = _is_held_out(folds=7)
    model = KatzModel.fit(docs.where(~is_held_out), order)
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        is_held_out,
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def repetition_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, and whether it passes the filter rules."""
    return with_repetition_metrics(_read_documents(spark, data_dir)).drop(
        "text", "repeated_spans"
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, window: int = 10
) -> DataFrame:
    """Count the contaminated words and matching benchmark items for each document."""
    marked = mark_contamination(
        _read_documents(spark, data_dir), Tables(spark, data_dir)["benchmark"], window
    )
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """Train a toxicity classifier on the labels and score each document after deobfuscating its text."""
    docs = _read_documents(spark, data_dir)
    model = ToxicityClassifier.fit(
        docs, training_labels(Tables(spark, data_dir), "toxic")
    )
    return _select_predictions(model.score(docs), "toxicity", threshold)
