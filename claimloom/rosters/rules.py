"""Rule presets for roster cleanup and enrollment, which share the same processing steps."""

from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import functions as F

from claimloom.functions.contact import MissingPredicate
from claimloom.functions.programs import DEVICES
from claimloom.functions.text import is_blank, is_empty
from claimloom.modes import Mode


@dataclass(frozen=True)
class RosterRules:
    """Roster processing settings. Customize a preset with ``dataclasses.replace``, e.g. to set the email domain."""

    primary_prefix: str
    refused_plans: tuple[str, ...]
    ignore_plan_case: bool
    missing_plan: MissingPredicate
    missing_contact: MissingPredicate
    drop_blank_mrns: bool
    email_prefix: str
    email_domain: str = "example.org"
    min_diagnoses: int = 2
    devices: Mapping[str, str] = field(default_factory=DEVICES.copy)
    mode: Mode = Mode.AS_WRITTEN

    @property
    def intended(self) -> bool:
        return Mode(self.mode) is Mode.INTENDED

    def as_intended(self) -> "RosterRules":
        """Return a copy of this preset in ``INTENDED`` mode, which applies every rule as documented."""
        return replace(
            self,
            mode=Mode.INTENDED,
            ignore_plan_case=True,
            missing_plan=is_blank,
            missing_contact=is_blank,
            devices={"Oxygen Saturation": "Pulse Oximeter", **self.devices},
        )


# Each preset defines the required primary plan and the additional plans that disqualify a patient.
CLEANUP_RULES = RosterRules(
    primary_prefix="Medicare",
    refused_plans=("Tricare", "ChampVA", "Medicaid", "BCBS of South Carolina"),
    ignore_plan_case=True,
    missing_plan=F.isnull,
    missing_contact=is_blank,
    drop_blank_mrns=False,
    email_prefix="mockdata",
)
ENROLLMENT_RULES = RosterRules(
    primary_prefix="MEDICARE",
    refused_plans=("TRICARE", "ChampVA", "MEDICAID", "BLUE CROSS BLUE SHIELD SC"),
    ignore_plan_case=False,
    missing_plan=is_empty,
    missing_contact=is_empty,
    drop_blank_mrns=True,
    email_prefix="enroll",
)
