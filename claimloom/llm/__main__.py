"""Command-line interface: ``python -m claimloom.llm JOB DATA_DIR [options]``."""

import argparse

from claimloom import cli
from claimloom.llm import jobs
from claimloom.plans.catalog import discover_jobs


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="claimloom.llm", description="Run one job over a corpus of documents."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs([jobs]).items():
        cli.add_job_parser(subparsers, name, job)
    return parser


if __name__ == "__main__":
    cli.main(parser=build_parser())
