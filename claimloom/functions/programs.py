"""Eligibility rules for chronic care management (CCM) and remote patient monitoring (RPM)."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from claimloom.functions.text import ColumnOrName, as_column

CCM_MIN_CODES = 2
RPM_MIN_CODES = 1
MONITORING_REASON = "Monitoring Physiological Data"

# Maps each data point to its device. The "Oxygen Satuation" misspelling matches the device list.
DEVICES = {
    "Blood Pressure": "Blood Pressure Monitor",
    "Blood Glucose": "Glucose Meter",
    "Oxygen Satuation": "Pulse Oximeter",
}


def _coalesce_with_current(value: Column, current: ColumnOrName | None) -> Column:
    return value if current is None else F.coalesce(value, current)


def ccm_flag(
    matched_codes: ColumnOrName, current: ColumnOrName | None = None
) -> Column:
    """Return ``CCM`` if the array of distinct matched codes has at least ``CCM_MIN_CODES``, otherwise ``current``."""
    return _coalesce_with_current(
        F.when(F.array_size(matched_codes) >= CCM_MIN_CODES, "CCM"), current
    )


def rpm_flag(
    matched_codes: ColumnOrName, current: ColumnOrName | None = None
) -> Column:
    """Return ``RPM`` if the array of matched codes is non-empty, otherwise ``current``."""
    return _coalesce_with_current(
        F.when(F.array_size(matched_codes) >= RPM_MIN_CODES, "RPM"), current
    )


def monitoring_reason(
    flag: ColumnOrName, current: ColumnOrName | None = None
) -> Column:
    """Return the standard monitoring reason for patients flagged ``RPM``, otherwise ``current``."""
    return _coalesce_with_current(
        F.when(as_column(flag) == "RPM", MONITORING_REASON), current
    )


def assign_device(
    data_point: ColumnOrName,
    current: ColumnOrName | None = None,
    devices: Mapping[str, str] = DEVICES,
) -> Column:
    """Look up the device that measures a data point, falling back to ``current``."""
    device_map = F.create_map(
        *(F.lit(text) for pair in devices.items() for text in pair)
    )
    return _coalesce_with_current(
        F.try_element_at(device_map, as_column(data_point)), current
    )
