"""Spark jobs for medical claims, facility stays and patient rosters."""

from claimloom.modes import Mode
from claimloom.session import build_session
from claimloom.sources.stored import OutputFolder
from claimloom.sources.tables import Tables

__all__ = ["Mode", "OutputFolder", "Tables", "build_session"]
