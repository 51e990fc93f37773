"""The patient, claim and provider views, and the joins between them."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.operators.frames import first_matching_reason, union_by_name
from claimloom.operators.skew import join_children, join_lookup
from claimloom.sources.tables import InputError, Tables


class Field(NamedTuple):
    name: str
    kind: str
    source: str | None = None


# Schema of each view. The first field is the primary key.
VIEW_FIELDS = {
    "patients": (
        Field("patient_id", "bigint"),
        Field("patient_name", "string"),
        Field("age", "int"),
        Field("gender", "string"),
    ),
    "claims": (
        Field("claim_id", "bigint"),
        Field("patient_id", "bigint"),
        Field("provider_id", "bigint"),
        Field("diagnosis_code", "string"),
        Field("procedure_code", "string"),
        Field("claim_amount", "decimal(18,2)", source="amount"),
        Field("claim_date", "date", source="claim_dt"),
    ),
    "providers": (Field("provider_id", "bigint"), Field("provider_name", "string")),
}
PRIMARY_KEYS = {view: fields[0].name for view, fields in VIEW_FIELDS.items()}
DEFAULT_TABLES = {
    "patients": "patients",
    "claims": "billed_claims",
    "providers": "providers",
}

_CLAIM_DETAIL_COLUMNS = (
    "claim_id",
    "diagnosis_code",
    "procedure_code",
    "claim_amount",
    "claim_date",
)


def apply_view_schema(df: DataFrame, view: str) -> DataFrame:
    """Rename and cast a source table's columns to the schema of the ``patients``, ``claims`` or ``providers`` view."""
    return df.select(
        *(
            F.col(field.source or field.name).cast(field.kind).alias(field.name)
            for field in VIEW_FIELDS[view]
        )
    )


def read_view(tables: Tables, view: str) -> DataFrame:
    """Read a single view from its default table. The other views' tables do not need to exist."""
    return apply_view_schema(tables[DEFAULT_TABLES[view]], view)


class Views(NamedTuple):
    patients: DataFrame
    claims: DataFrame
    providers: DataFrame

    @classmethod
    def over(cls, tables: Mapping[str, DataFrame]) -> "Views":
        """Build the views from DataFrames keyed by view name, such as those returned by ``bind_tables``."""
        return cls(
            **{view: apply_view_schema(tables[view], view) for view in VIEW_FIELDS}
        )

    @classmethod
    def read(
        cls, tables: Tables, table_names: Mapping[str, str] = DEFAULT_TABLES
    ) -> "Views":
        """Read the views from an input directory. ``table_names`` maps each view to its source table."""
        return cls.over({view: tables[name] for view, name in table_names.items()})

    def key_report(self) -> DataFrame:
        """Count the rows (``view_rows``) and the null or duplicate primary keys (``bad_keys``) of each non-empty view."""
        keys = union_by_name(
            df.select(
                F.lit(view).alias("view_name"), F.col(PRIMARY_KEYS[view]).alias("key")
            )
            for view, df in self._asdict().items()
        )
        bad_key_count = F.count("*") - F.count_distinct("key")
        return keys.groupBy("view_name").agg(
            F.count("*").alias("view_rows"), bad_key_count.alias("bad_keys")
        )

    def check_keys(self) -> None:
        """Raise ``InputError`` if any primary key is null or duplicated."""
        if violations := sorted(
            self.key_report().where(F.col("bad_keys") > 0).collect()
        ):
            raise InputError(
                "; ".join(
                    f"{view} has {count} null or repeated keys"
                    for view, _, count in violations
                )
            )

    def publish(self) -> "Views":
        """Validate the primary keys, create or replace the temp views, and return them as read from the catalog."""
        self.check_keys()
        for view, df in self._asdict().items():
            df.createOrReplaceTempView(view)
        return Views(*(self.claims.sparkSession.table(view) for view in self._fields))


def check_foreign_keys(views: Views) -> DataFrame:
    """Add the foreign key statuses ``patient_link`` and ``provider_link`` to each claim.

    Each status is ``ok``, ``missing`` (null key) or ``unknown`` (no matching dimension row).
    """
    claims = views.claims
    for name, dimension in (("patient", views.patients), ("provider", views.providers)):
        key = f"{name}_id"
        link_status = first_matching_reason(
            {"missing": F.isnull(key), "ok": F.col("known")}, "unknown"
        )
        known_keys = dimension.select(key, F.lit(True).alias("known"))
        claims = join_lookup(claims, known_keys, [key]).select(
            *claims.columns, link_status.alias(f"{name}_link")
        )
    return claims


def join_patients_to_claims(patients: DataFrame, claims: DataFrame) -> DataFrame:
    """Left join patients to their claims. A patient without claims gets one row with null claim columns."""
    return join_children(
        patients, claims.select("patient_id", *_CLAIM_DETAIL_COLUMNS), "patient_id"
    )


def join_providers_to_claims(providers: DataFrame, claims: DataFrame) -> DataFrame:
    """Left join providers to their claims. A provider without claims gets one row with null claim columns."""
    return join_children(
        providers, claims.select("provider_id", *_CLAIM_DETAIL_COLUMNS), "provider_id"
    )


def join_claims_to_patients(claims: DataFrame, patients: DataFrame) -> DataFrame:
    """Left join claims to patients. Patient details are null if the patient ID is null or unmatched."""
    return join_lookup(claims, patients, ["patient_id"]).select(
        *_CLAIM_DETAIL_COLUMNS, *patients.columns
    )
