"""Streaming jobs run as scheduled incremental batches: each processes the files added since its last run, then stops.

Input files are read from ``inbox``, which defaults to the input table's directory. To run a job continuously,
start its writer from ``claimloom.streaming`` with a trigger.
"""

from pyspark.sql import DataFrame, SparkSession

from claimloom.rosters.programs import ProgramLists
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import Tables
from claimloom.streaming import claims, enrollment, stays
from claimloom.streaming.feeds import (
    run_available_now,
    read_input_stream,
    state_on_disk,
)


def _read_input_stream(
    tables: Tables, table_name: str, inbox: str | None, options: dict
) -> DataFrame:
    # Use a glob so that the table path can be either a single file or a directory.
    return read_input_stream(
        tables.spark, inbox or tables.path(f"{{{table_name}}}"), table_name, **options
    )


def stream_claims_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    **feed_options,
) -> DataFrame:
    """Update the audit's data quality metrics per load date."""
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    run_available_now(
        claims.monitor_quality(
            _read_input_stream(tables, "claims", inbox, feed_options),
            tables["valid_cpt_codes"],
            output,
        )
    )
    return output.read(claims.DAILY_QUALITY_TABLE)


def stream_top_procedures(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    **feed_options,
) -> DataFrame:
    """Update the five most frequent valid procedures per service month, accounting for claim corrections."""
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    run_available_now(
        claims.rank_procedures(
            _read_input_stream(tables, "claims", inbox, feed_options),
            tables["valid_cpt_codes"],
            output,
        )
    )
    return output.read(claims.TOP_PROCEDURES_TABLE)


def stream_claims_dedupe(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    **feed_options,
) -> DataFrame:
    """Deduplicate incoming rows so that each claim version is written exactly once."""
    output = OutputFolder(spark, output_dir)
    run_available_now(
        claims.append_claim_versions(
            _read_input_stream(Tables(spark, data_dir), "claims", inbox, feed_options),
            output,
        )
    )
    return output.read(claims.CLAIM_VERSIONS_TABLE)


def stream_claims_over_time(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    **feed_options,
) -> DataFrame:
    """Update the dashboard's daily claim totals, including all late-arriving claims."""
    output = OutputFolder(spark, output_dir)
    run_available_now(
        claims.track_daily_totals(
            _read_input_stream(
                Tables(spark, data_dir), "billed_claims", inbox, feed_options
            ),
            output,
        )
    )
    return output.read(claims.DAILY_TOTALS_TABLE)


def stream_snf_transfers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    **feed_options,
) -> DataFrame:
    """Emit one alert per skilled nursing facility (SNF) transfer once both of its claims have arrived."""
    output = OutputFolder(spark, output_dir)
    with state_on_disk(spark):
        run_available_now(
            stays.emit_transfer_alerts(
                _read_input_stream(
                    Tables(spark, data_dir), "stays", inbox, feed_options
                ),
                output,
            )
        )
    return output.read(stays.TRANSFER_ALERTS_TABLE)


def stream_member_readmissions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    **feed_options,
) -> DataFrame:
    """Update admission, transfer and 30-day readmission counts per member."""
    output = OutputFolder(spark, output_dir)
    with state_on_disk(spark):
        for writer in stays.track_member_readmissions(
            _read_input_stream(Tables(spark, data_dir), "stays", inbox, feed_options),
            output,
        ):
            run_available_now(writer)
    return output.read(stays.MEMBER_READMISSIONS_TABLE)


def stream_enrollment_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    inbox: str | None = None,
    **feed_options,
) -> DataFrame:
    """Evaluate care program eligibility for new export rows and return the currently enrolled patients."""
    tables = Tables(spark, data_dir)
    output = OutputFolder(spark, output_dir)
    enrollment_stream = _read_input_stream(
        tables, "enrollment_import", inbox, feed_options
    )
    run_available_now(
        enrollment.track_enrollment_decisions(
            enrollment_stream, tables["exclusions"], ProgramLists.read(tables), output
        )
    )
    return enrollment.read_enrolled_patients(output)
