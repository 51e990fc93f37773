"""Resumable nightly pipeline that runs the five main jobs in order."""

from collections.abc import Callable
from datetime import date
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimloom.plans.claims import AUDIT_INPUTS, claims_audit
from claimloom.plans.enrollment import ENROLLMENT_INPUTS, PROGRAM_START, run_enrollment
from claimloom.plans.reporting import DASHBOARD_INPUTS, dashboard_refresh
from claimloom.plans.rosters import CLEANUP_INPUTS, roster_cleanup
from claimloom.plans.stays import ANALYSIS_INPUTS, snf_stay_analysis
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import Tables


class _Job(NamedTuple):
    name: str
    run: Callable[[SparkSession, str, str], DataFrame]
    inputs: tuple[str, ...]


def _build_jobs(run_date: date) -> list[_Job]:
    """Return the jobs in execution order. Each job's first input is its primary table."""
    return [
        _Job("claims_audit", claims_audit, AUDIT_INPUTS),
        _Job("roster_cleanup", roster_cleanup, CLEANUP_INPUTS),
        _Job(
            "care_enrollment",
            partial(run_enrollment, as_of=run_date),
            ENROLLMENT_INPUTS,
        ),
        _Job("snf_stay_analysis", snf_stay_analysis, ANALYSIS_INPUTS),
        _Job("dashboard_refresh", dashboard_refresh, DASHBOARD_INPUTS),
    ]


def nightly_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date | None = None,
    stop_after: str | None = None,
) -> DataFrame:
    """Run the jobs not yet completed for ``run_date`` (default: today) and return the run log.

    A job is logged only after all its outputs are written, so a restart reruns at most the interrupted
    job. If ``stop_after`` is set, the pipeline stops after the job with that name.
    """
    run_date = run_date or date.today()
    jobs = _build_jobs(run_date)
    job_names = [job.name for job in jobs]
    if stop_after is not None and stop_after not in job_names:
        raise ValueError(f"stop_after must be one of {', '.join(job_names)}")
    tables = Tables(spark, data_dir).require(
        *{name for job in jobs for name in job.inputs}
    )
    output = OutputFolder(spark, output_dir)
    run_log = output.table(f"nightly_runs/{run_date}")
    run_number = (
        run_log.read().agg(F.max("finished_in_run")).first()[0] + 1
        if run_log.exists
        else 1
    )

    for position, job in enumerate(jobs, start=1):
        if job.name not in run_log.batches:
            job.run(spark, data_dir, output.path)
            log_entry = {
                "job": job.name,
                "place": position,
                "finished_in_run": run_number,
            }
            metadata_cols = (
                F.lit(value).alias(name) for name, value in log_entry.items()
            )
            run_log.add(
                tables[job.inputs[0]].agg(
                    *metadata_cols, F.count("*").alias("input_rows")
                ),
                job.name,
            )
        if job.name == stop_after:
            break

    return (
        run_log.read()
        .groupBy("job", "place")
        .agg(
            F.max("finished_in_run").alias("finished_in_run"),
            F.count("*").cast("int").alias("times_completed"),
            F.max("input_rows").alias("input_rows"),
        )
        .orderBy("place")
    )


def nightly_restart_drill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = PROGRAM_START,
) -> DataFrame:
    """Simulate a restart by stopping the nightly run after its second job and resuming from the run log."""
    output_path = OutputFolder(spark, output_dir).path
    nightly_run(spark, data_dir, output_path, run_date, stop_after="roster_cleanup")
    return nightly_run(spark, data_dir, output_path, run_date)
