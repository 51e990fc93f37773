"""Cluster patients into segments by their mix of diagnosis categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from claimloom.functions.codes import code_category
from claimloom.operators.frames import keep_present
from claimloom.operators.skew import join_lookup


def _sparse_vector(size: Column, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from columns. A JSON round trip is the only way to do so within the JVM."""
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        size.alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))),
        StructType().add("vector", VectorUDT()),
    )["vector"]


def build_patient_profiles(mentions: DataFrame, icd: DataFrame) -> DataFrame:
    """Return each patient's total ``mentions`` and L2-normalized category counts, as ``mix`` and ``features``."""
    # Categories have three characters, so the unpartitioned window sees at most a few thousand rows.
    categories = (
        keep_present(icd, "code")
        .select(code_category("code").alias("category"))
        .distinct()
    )
    category_index = categories.withColumn(
        "index", F.row_number().over(Window.orderBy("category")) - 1
    )
    counts = (
        keep_present(mentions, "patient_id")
        .groupBy("patient_id", code_category("code").alias("category"))
        .count()
    )
    patients = (
        join_lookup(counts, category_index, ["category"], "inner")
        .groupBy("patient_id")
        .agg(
            F.sum("count").alias("mentions"),
            F.sqrt(F.sum(F.pow("count", 2))).alias("length"),
            F.sort_array(F.collect_list(F.struct("index", "category", "count"))).alias(
                "counts"
            ),
        )
    )
    mix = F.transform(
        "counts",
        lambda entry: entry.withField("weight", entry["count"] / F.col("length")),
    )
    num_categories = categories.agg(F.count("*")).scalar()
    return patients.select("patient_id", "mentions", mix.alias("mix")).withColumn(
        "features",
        _sparse_vector(num_categories, F.col("mix.index"), F.col("mix.weight")),
    )


def with_segment(profiles: DataFrame, num_segments: int, seed: int = 0) -> DataFrame:
    """Add a zero-based k-means ``segment``. Materialize ``profiles`` first, as fitting scans it repeatedly."""
    if profiles.isEmpty():
        return profiles.withColumn("segment", F.lit(0))
    kmeans = KMeans(
        k=num_segments, seed=seed, maxIter=20, tol=0.01, predictionCol="segment"
    )
    return kmeans.fit(profiles).transform(profiles)


def summarize_segments(segmented_profiles: DataFrame) -> DataFrame:
    """Return each segment's ``patients`` count and ``mean_profile``, a map from category to mean weight."""
    segment_sizes = segmented_profiles.groupBy("segment").agg(
        F.count("*").alias("patients")
    )
    mean_weights = F.sort_array(
        F.collect_list(F.struct("category", F.col("total") / F.col("patients")))
    )
    return (
        segmented_profiles.select("segment", F.inline("mix"))
        .groupBy("segment", "category")
        .agg(F.sum("weight").alias("total"))
        .join(segment_sizes, "segment")
        .groupBy("segment", "patients")
        .agg(F.map_from_entries(mean_weights).alias("mean_profile"))
    )
