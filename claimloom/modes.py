"""The two interpretations of the business rules."""

from enum import StrEnum


class Mode(StrEnum):
    """Which interpretation of a business rule to apply.

    ``AS_WRITTEN`` reproduces the legacy reports, quirks included, so that figures stay comparable.
    ``INTENDED`` applies each rule as the business describes it. The README lists the differences.
    """

    AS_WRITTEN = "as_written"
    INTENDED = "intended"
