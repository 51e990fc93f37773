from datetime import date

import pytest

from claimloom import Mode, cli
from claimloom.plans.catalog import JOB_MODULES, STEP_MODULES, discover_jobs


def test_job_parameters_become_typed_options():
    parse = cli.build_parser().parse_args
    assert parse(["run_enrollment", "in", "--as-of", "2025-01-02"]).as_of == date(
        2025, 1, 2
    )
    assert parse(["snf_daily_census", "in", "--year", "2022"]).year == 2022
    assert (
        parse(["step", "discharged_members", "in", "--mode", "intended"]).mode
        is Mode.INTENDED
    )
    assert parse(["load_stay_files", "stays.csv"]).csv_path == "stays.csv"
    with pytest.raises(SystemExit):
        parse(["no_such_job", "in"])


def test_job_names_are_unique():
    modules = JOB_MODULES + STEP_MODULES
    assert len(discover_jobs(modules)) == sum(
        len(discover_jobs([module])) for module in modules
    )


def test_result_is_printed_or_saved(spark, hostile_dir, tmp_path, capsys):
    cli.main(["stays_preview", hostile_dir])
    assert "claim_type" in capsys.readouterr().out
    cli.main(
        [
            "stays_preview",
            hostile_dir,
            "--rows",
            "2",
            "--save",
            str(tmp_path / "preview"),
            "--format",
            "csv",
        ]
    )
    assert spark.read.csv(str(tmp_path / "preview"), header=True).count() == 2


def test_roster_rules_are_configurable(spark, hostile_dir, output):
    cli.main(
        [
            "roster_cleanup",
            hostile_dir,
            "--output-dir",
            output.path,
            "--intended",
            "--email-domain",
            "x.example",
        ]
    )
    roster_df = output.read("cleaned_roster")
    assert roster_df.where("primary_insurance IS NULL").isEmpty()
    assert not roster_df.where("email LIKE '%@x.example'").isEmpty()
