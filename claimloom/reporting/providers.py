"""Provider scorecards and patient transitions between providers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.numbers import total_amount
from claimloom.operators.frames import join_counts, keep_present
from claimloom.operators.graphs import page_rank
from claimloom.operators.sequences import with_ordered_window_columns
from claimloom.operators.skew import join_lookup
from claimloom.reporting.spend import valid_age_or_null
from claimloom.reporting.views import Views
from claimloom.sources.scratch import materialize


def build_scorecard(views: Views) -> DataFrame:
    """Return each provider's claim count, spend, most frequent diagnosis, and the count and mean age of known patients."""
    known_patients = views.patients.select(
        "patient_id", valid_age_or_null().alias("age"), F.lit(True).alias("known")
    )
    provider_metrics = (
        views.claims.groupBy("provider_id", "patient_id")
        .agg(F.count("*").alias("claims"), F.sum("claim_amount").alias("amount"))
        .join(known_patients, "patient_id", "left")
        .groupBy("provider_id")
        .agg(
            F.sum("claims").alias("total_claims"),
            F.count("known").alias("patients"),
            total_amount("amount").alias("total_amount"),
            F.avg("age").alias("average_patient_age"),
        )
    )
    most_frequent_code = F.min_by(
        "diagnosis_code", F.struct(-F.col("count"), "diagnosis_code")
    )
    top_diagnoses = (
        keep_present(views.claims, "diagnosis_code", drop_empty=True)
        .groupBy("provider_id", "diagnosis_code")
        .count()
        .groupBy("provider_id")
        .agg(most_frequent_code.alias("top_diagnosis_code"))
    )
    scorecard = views.providers.join(provider_metrics, "provider_id", "left").join(
        top_diagnoses, "provider_id", "left"
    )
    return scorecard.fillna(0, ["total_claims", "patients"])


def count_provider_transitions(claims: DataFrame, providers: DataFrame) -> DataFrame:
    """Count, as ``weight``, how often a patient's consecutive claims go from provider ``source`` to a different ``target``."""
    dated_claims = keep_present(claims, "patient_id", "claim_date")
    visits = join_lookup(
        dated_claims, providers.select("provider_id"), ["provider_id"], "left_semi"
    ).select(
        "patient_id", "claim_date", "claim_id", F.col("provider_id").alias("target")
    )
    return (
        with_ordered_window_columns(
            visits,
            ["patient_id"],
            ["claim_date", "claim_id"],
            previous={"source": F.col("target")},
        )
        .where(F.col("source") != F.col("target"))
        .groupBy("source", "target")
        .agg(F.count("*").alias("weight"))
    )


def compute_provider_pagerank(
    claims: DataFrame, providers: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return each provider's inbound and outbound transition counts and PageRank ``score`` in the transition graph."""
    edges = materialize(count_provider_transitions(claims, providers))
    weighted_degrees = (
        edges.unpivot("weight", ["source", "target"], "end", "node")
        .groupBy("node")
        .agg(
            F.sum(F.when(F.col("end") == "target", F.col("weight"))).alias("moves_in"),
            F.sum(F.when(F.col("end") == "source", F.col("weight"))).alias("moves_out"),
        )
    )
    scores = page_rank(
        providers.select(F.col("provider_id").alias("node")), edges, iterations, damping
    )
    return join_counts(scores, weighted_degrees, ["node"]).select(
        F.col("node").alias("provider_id"), "moves_in", "moves_out", "score"
    )
