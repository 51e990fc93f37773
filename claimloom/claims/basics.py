"""Transformations shared by the claims jobs: deduplication, date parsing and code validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimloom.functions.codes import normalize_code, principal_code
from claimloom.functions.dates import parse_date, repair_date
from claimloom.modes import Mode
from claimloom.operators.frames import first_matching_reason
from claimloom.operators.ranking import dedupe_by_key
from claimloom.operators.skew import join_lookup


def current_claims(claims: DataFrame) -> DataFrame:
    """Deduplicate by ``claim_id``, keeping the most recently loaded version of each claim."""
    return dedupe_by_key(claims, ["claim_id"], F.desc("loaded_at"))


def with_principal_diagnosis(claims: DataFrame) -> DataFrame:
    return claims.withColumn(
        "principal_diagnosis_code", principal_code("diagnosis_codes")
    )


def with_dates(claims: DataFrame, repair: bool = False) -> DataFrame:
    """Add ``service_date`` and ``received_date``.

    With ``repair``, a missing or unparseable service date falls back to the unnamed extra column (``column7``).
    """
    service_date = (
        repair_date("date_service", "column7") if repair else parse_date("date_service")
    )
    dates = F.struct(
        service_date.alias("service_date"),
        parse_date("date_received").alias("received_date"),
    )
    # A generator stops predicate pushdown from duplicating the parsing in every downstream filter on these columns.
    return claims.select("*", F.inline(F.array(dates)))


def distinct_codes(codes: DataFrame, column: str) -> DataFrame:
    """Return the distinct codes in a code list, aliased to the join key ``column``."""
    return codes.select(F.col("code").alias(column)).distinct()


def keep_listed(rows: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is in the code list. Duplicate list entries do not duplicate rows."""
    return join_lookup(rows, distinct_codes(codes, column), [column], "left_semi")


def exclude_listed_codes(rows: DataFrame, codes: DataFrame, column: str) -> DataFrame:
    """Keep rows whose ``column`` is null or not in the code list."""
    return join_lookup(rows, distinct_codes(codes, column), [column], "left_anti")


def times_listed(codes: DataFrame, column: str) -> DataFrame:
    return codes.groupBy(F.col("code").alias(column)).agg(
        F.count("*").alias("times_listed")
    )


def join_valid_codes(
    claims: DataFrame, codes: DataFrame, column: str, mode: Mode = Mode.AS_WRITTEN
) -> DataFrame:
    """Return claims with a valid code.

    In ``AS_WRITTEN`` mode, codes must match exactly and a code listed twice duplicates its claims. In
    ``INTENDED`` mode, string codes are normalized first and the join never duplicates claims.
    """
    if Mode(mode) is Mode.INTENDED:
        if dict(claims.dtypes)[column] == "string":
            claims = claims.withColumn(column, normalize_code(column))
        return keep_listed(claims, codes, column)
    matched = join_lookup(claims, times_listed(codes, column), [column], "inner")
    replica_index = F.explode(F.sequence(F.lit(1), "times_listed"))
    return matched.withColumn("listing", replica_index).select(*claims.columns)


def with_code_status(claims: DataFrame, cpt: DataFrame) -> DataFrame:
    """Add ``code_status``, which classifies the procedure code as ``missing``, ``valid`` or ``invalid``."""
    valid_codes = distinct_codes(cpt, "procedure_code").withColumn(
        "_valid", F.lit(True)
    )
    status = first_matching_reason(
        {"missing": F.isnull("procedure_code"), "valid": F.col("_valid")}, "invalid"
    )
    return (
        join_lookup(claims, valid_codes, ["procedure_code"])
        .withColumn("code_status", status)
        .drop("_valid")
    )
