"""Run the audit and the dashboard on Spark catalog tables and publish the results as SQL views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.operators.frames import rename_if_present, union_by_name
from claimloom.plans.claims import write_audit_outputs
from claimloom.reporting import dashboard
from claimloom.reporting.views import DEFAULT_TABLES, VIEW_FIELDS, Views
from claimloom.sources.database import bind_tables
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import InputError

# Required columns for each logical table.
NEEDED_COLUMNS = {
    "claims": [
        "claim_id",
        "patient_id",
        "diagnosis_codes",
        "procedure_code",
        "date_service",
        "date_received",
    ],
    "valid_cpt_codes": ["code"],
    "valid_icd_codes": ["code"],
    **{
        DEFAULT_TABLES[view]: [field.source or field.name for field in fields]
        for view, fields in VIEW_FIELDS.items()
    },
}
# Maps warehouse column names to the names this package expects.
_WAREHOUSE_NAMES = {"date": "claim_dt"}


def _read_catalog_tables(
    spark: SparkSession, names: dict[str, str]
) -> dict[str, DataFrame]:
    if missing := [
        f"{name} ({table})"
        for name, table in names.items()
        if not spark.catalog.tableExists(table)
    ]:
        raise InputError(f"the catalog has no table for {', '.join(missing)}")
    tables = {
        name: rename_if_present(df, _WAREHOUSE_NAMES)
        for name, df in bind_tables(spark, names).items()
    }
    for name, required_columns in NEEDED_COLUMNS.items():
        if missing := [
            column
            for column in required_columns
            if column not in map(str.lower, tables[name].columns)
        ]:
            raise InputError(f"table {names[name]} lacks {', '.join(missing)}")
    return {
        name: tables[name].select(required_columns)
        for name, required_columns in NEEDED_COLUMNS.items()
    }


def report_on_named_tables(
    spark: SparkSession,
    database: str,
    output_dir: str,
    names: dict[str, str] | None = None,
) -> DataFrame:
    """Audit the claims and refresh the dashboard from catalog tables, and publish the results as views.

    ``names`` overrides the catalog table name for claims, valid_cpt_codes, valid_icd_codes, billed_claims, patients
    and providers. Results are written to ``output_dir`` and exposed in ``database`` as the ``audit_findings`` view
    and one view per dashboard tile. A rerun replaces each view atomically.
    """
    names = {name: name for name in NEEDED_COLUMNS} | (names or {})
    tables = _read_catalog_tables(spark, names)
    output = OutputFolder(spark, output_dir)
    write_audit_outputs(
        output, tables["claims"], tables["valid_cpt_codes"], tables["valid_icd_codes"]
    )
    views = Views.over({view: tables[name] for view, name in DEFAULT_TABLES.items()})
    tiles = output.publish_all(dashboard.build_dashboard_tables(views))

    def create_view(name: str) -> DataFrame:
        [path] = output.table(name).folders
        escaped_path = path.replace("`", "``")
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM parquet.`{escaped_path}`"
        )
        return spark.table(f"{database}.{name}")

    reports = {
        "audit": create_view("audit_findings").withColumnsRenamed(
            {"finding": "item", "code": "label"}
        ),
        "dashboard": dashboard.union_tiles(map(create_view, tiles)).withColumnRenamed(
            "tile", "item"
        ),
    }
    combined_df = union_by_name(
        df.withColumn("report", F.lit(name)) for name, df in reports.items()
    )
    return combined_df.select("report", "item", "label", "place", "value")
