"""Patient identity resolution: roster reconciliation, duplicate detection and household clustering."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.contact import email_key, phone_key
from claimloom.functions.text import normalize_text, full_name
from claimloom.operators.frames import drop_blank_keys, first_matching_reason
from claimloom.operators.graphs import connected_components
from claimloom.operators.ranking import keep_first_loaded
from claimloom.operators.similarity import find_similar_texts
from claimloom.operators.skew import join_lookup
from claimloom.sources.scratch import materialize

COMPARED_FIELDS = (
    "first_name",
    "last_name",
    "primary_insurance",
    "secondary_insurance",
    "email",
    "zip",
)


def _patients(df: DataFrame) -> DataFrame:
    return keep_first_loaded(drop_blank_keys(df, "mrn"))


def reconcile_rosters(roster: DataFrame, export: DataFrame) -> DataFrame:
    """Report which rosters contain each mrn and which fields differ, ignoring case and surrounding spaces."""

    def prepare_join_side(df: DataFrame, source_name: str) -> DataFrame:
        normalized_fields = F.struct(
            *(normalize_text(field).alias(field) for field in COMPARED_FIELDS)
        )
        return _patients(df).select(
            "mrn",
            F.col("row_id").alias(f"{source_name}_row_id"),
            normalized_fields.alias(source_name),
        )

    differences = [
        F.when(F.col("roster")[name] != F.col("import")[name], name)
        for name in COMPARED_FIELDS
    ]
    status = first_matching_reason(
        {
            "roster_only": F.isnull("import_row_id"),
            "import_only": F.isnull("roster_row_id"),
            "same": F.isnull("differing_fields"),
        },
        "different",
    )
    return (
        prepare_join_side(roster, "roster")
        .join(prepare_join_side(export, "import"), "mrn", "full")
        .withColumn(
            "differing_fields", F.nullif(F.concat_ws(",", *differences), F.lit(""))
        )
        .select(
            "mrn",
            "roster_row_id",
            "import_row_id",
            status.alias("status"),
            "differing_fields",
        )
    )


def find_duplicate_candidates(export: DataFrame, max_edits: int = 2) -> DataFrame:
    """Find mrn pairs with the same birth date and five-digit zip, and a name edit distance of at most ``max_edits``."""
    blocking_keys = ["pat_dob", "zip"]
    patients = materialize(
        drop_blank_keys(
            _patients(export), "first_name", "last_name", *blocking_keys
        ).select(
            "mrn",
            "pat_dob",
            F.substring("zip", 1, 5).alias("zip"),
            full_name(normalize_text("first_name"), normalize_text("last_name")).alias(
                "name"
            ),
        )
    )
    duplicate_names = (
        patients.groupBy(*blocking_keys, "name").count().where(F.col("count") > 1)
    )
    exact_matches = duplicate_names.select(*blocking_keys, "name", "name", F.lit(0))
    name_pairs = materialize(
        find_similar_texts(patients, blocking_keys, "name", max_edits).union(
            exact_matches
        )
    )
    # Match names first and join mrns last, so the joins only fan out to pairs that belong in the result.
    with_mrn_a = join_lookup(
        patients.toDF("mrn_a", *blocking_keys, "text_a"),
        name_pairs,
        [*blocking_keys, "text_a"],
        "inner",
    )
    mrn_pairs = join_lookup(
        with_mrn_a,
        patients.toDF("mrn_b", *blocking_keys, "text_b"),
        [*blocking_keys, "text_b"],
        "inner",
    )
    return mrn_pairs.where(
        (F.col("distance") > 0) | (F.col("mrn_a") < F.col("mrn_b"))
    ).select(
        F.least("mrn_a", "mrn_b").alias("mrn_a"),
        F.greatest("mrn_a", "mrn_b").alias("mrn_b"),
        F.col("distance").alias("name_distance"),
    )


def cluster_by_shared_contacts(
    roster: DataFrame, max_mrns_per_contact: int = 10
) -> DataFrame:
    """Cluster mrns into households, linking them transitively through shared emails and phones.

    Contacts shared by more than ``max_mrns_per_contact`` mrns are ignored as placeholders or front desk contacts.
    """
    valid_df = drop_blank_keys(roster, "mrn")
    contact = F.explode(
        F.array(email_key("email"), phone_key("home_phone"), phone_key("cell_phone"))
    )
    contacts = materialize(
        valid_df.select("mrn", contact.alias("contact")).dropna().distinct()
    )
    shared_contacts = (
        contacts.groupBy("contact")
        .agg(F.count("*").alias("sharers"), F.min("mrn").alias("first_mrn"))
        .where(F.col("sharers").between(2, max_mrns_per_contact))
    )
    # Linking each mrn to the contact's lowest mrn connects the group without generating all pairs.
    edges = (
        join_lookup(contacts, shared_contacts, ["contact"], "inner")
        .select("mrn", "first_mrn")
        .toDF("a", "b")
    )
    components = connected_components(edges).toDF("mrn", "cluster_mrn")
    cluster_sizes = components.groupBy("cluster_mrn").agg(
        F.count("*").alias("cluster_size")
    )
    return (
        valid_df.select("mrn")
        .distinct()
        .join(join_lookup(components, cluster_sizes, ["cluster_mrn"]), "mrn", "left")
        .select(
            "mrn",
            F.coalesce("cluster_mrn", "mrn").alias("cluster_mrn"),
            F.coalesce("cluster_size", F.lit(1)).alias("cluster_size"),
        )
    )
