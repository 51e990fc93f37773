"""Streaming program qualification over enrollment export rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from claimloom.operators.frames import drop_blank_keys
from claimloom.rosters.enrollment import (
    select_decision_columns,
    filter_qualified,
    add_program_qualifications,
)
from claimloom.rosters.programs import ProgramLists
from claimloom.rosters.rules import ENROLLMENT_RULES, RosterRules
from claimloom.rosters.screening import screen_patients
from claimloom.sources.scratch import materialized
from claimloom.sources.stored import OutputFolder
from claimloom.streaming.feeds import for_each_batch

DECISIONS_TABLE = "enrollment_decisions"


def track_enrollment_decisions(
    stream: DataFrame,
    exclusions: DataFrame,
    program_lists: ProgramLists,
    output: OutputFolder,
    rules: RosterRules = ENROLLMENT_RULES,
) -> DataStreamWriter:
    """Maintain one decision per patient in ``DECISIONS_TABLE``, based on the lowest ``row_id`` seen so far.

    That row is kept in streaming state. Rejections are also stored, with both flags null, so that a
    late-arriving first row can overwrite an earlier qualification.
    """
    schema = StructType.fromDDL(
        "mrn string, row_id long, ccm_qualified string, rpm_qualified string"
    )
    decisions = output.table(DECISIONS_TABLE, key=["mrn"]).declare(schema)

    def upsert_decisions(batch_df: DataFrame, batch_id: str) -> None:
        with materialized(batch_df) as patients:
            qualified = add_program_qualifications(
                screen_patients(patients, exclusions, rules), program_lists, rules
            )
            flags = qualified.select("mrn", "ccm_qualified", "rpm_qualified")
            decisions.add(
                patients.select("mrn", "row_id").join(flags, "mrn", "left"), batch_id
            )

    export = drop_blank_keys(select_decision_columns(stream), "mrn")
    first_rows = (
        export.groupBy("mrn").agg(F.min(F.struct("*")).alias("first")).select("first.*")
    )
    return for_each_batch(
        first_rows, output, DECISIONS_TABLE, upsert_decisions, "update"
    )


def read_enrolled_patients(output: OutputFolder) -> DataFrame:
    """Return the patients who qualify according to the stored decisions."""
    return filter_qualified(output.read(DECISIONS_TABLE))
