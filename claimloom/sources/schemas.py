"""Declared schemas of the input tables.

Identifiers, phones and zips are strings to preserve leading zeros. Every column is nullable because
extracts violate their own data dictionaries; ``claims.quality`` reports how often.
"""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_LONG = LongType()
_DATE = DateType()
_TIME = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def _string_columns(*names: str) -> dict[str, DataType]:
    return dict.fromkeys(names, _TEXT)


# Maps the raw headers of the clinic system's export to standard column names.
STANDARD_COLUMN_NAMES = {
    "patient_chart_nbr": "mrn",
    "pat_first_name": "first_name",
    "pat_last_name": "last_name",
    "pat_cv1_plan_name": "primary_insurance",
    "pat_cv2_plan_name": "secondary_insurance",
    "pat_home_phone": "home_phone",
    "pat_home_phone_num": "cell_phone",
    "pat_email": "email",
    "pat_home_addr_line1": "address_line1",
    "pat_home_addr_line2": "address_line2",
    "pat_home_addr_city": "city",
    "pat_home_addr_st": "state",
    "pat_home_addr_zip": "zip",
    "pat_assigned_prov_first_name": "provider_first_name",
    "pat_assigned_prov_last_name": "provider_last_name",
}

# The export's four default diagnoses, then the comma-separated diagnoses of the last visit.
DIAGNOSIS_COLUMNS = (
    "pat_def_diag_1_code",
    "pat_def_diag_2_code",
    "pat_def_diag_3_code",
    "pat_def_diag_4_code",
    "pat_last_vst_diagnosis_codes",
)

TERTIARY_PLAN_COLUMN = "tertiary_insurance"
TERTIARY_FIELD = StructField(TERTIARY_PLAN_COLUMN, _TEXT)

CLAIMS_SCHEMA = _build_schema(
    claim_id=_LONG,
    patient_id=_TEXT,
    diagnosis_codes=_TEXT,
    procedure_code=_LONG,
    date_service=_TEXT,
    date_received=_TEXT,
    column7=_TEXT,
    loaded_at=_TIME,
)
VALID_CPT_CODES_SCHEMA = _build_schema(code=_LONG, short_description=_TEXT)
CODE_LISTS_SCHEMA = _build_schema(code=_TEXT, list_name=_TEXT, data_point=_TEXT)
PATIENT_ROSTER_SCHEMA = _build_schema(
    row_id=_LONG,
    **_string_columns(
        "mrn", "first_name", "last_name", "primary_insurance", "secondary_insurance"
    ),
    **_string_columns(
        "home_phone",
        "cell_phone",
        "email",
        "address_line1",
        "address_line2",
        "city",
        "state",
        "zip",
    ),
    **_string_columns(
        "main_phone", "insurance_id", "secondary_insurance_id", "provider_name"
    ),
)
ENROLLMENT_IMPORT_SCHEMA = _build_schema(
    row_id=_LONG,
    **_string_columns(*STANDARD_COLUMN_NAMES, "pat_dob", *DIAGNOSIS_COLUMNS),
)
EXCLUSIONS_SCHEMA = _build_schema(mrn=_TEXT)
DIAGNOSES_SCHEMA = _build_schema(mrn=_TEXT, code=_TEXT)
STAYS_SCHEMA = _build_schema(
    stay_id=_LONG,
    mbi=_TEXT,
    claim_type=_TEXT,
    from_dt=_DATE,
    thru_dt=_DATE,
    pcp_npi=_TEXT,
    diagnosis_code=_TEXT,
    loaded_at=_TIME,
)
ELIGIBILITY_SCHEMA = _build_schema(mbi=_TEXT, elig_start=_DATE, elig_end=_DATE)
BILLED_CLAIMS_SCHEMA = _build_schema(
    claim_id=_LONG,
    patient_id=_LONG,
    provider_id=_LONG,
    diagnosis_code=_TEXT,
    procedure_code=_TEXT,
    amount=DecimalType(18, 2),
    claim_dt=_DATE,
    loaded_at=_TIME,
)
PATIENTS_SCHEMA = _build_schema(
    patient_id=_LONG, patient_name=_TEXT, age=IntegerType(), gender=_TEXT
)
PROVIDERS_SCHEMA = _build_schema(
    provider_id=_LONG,
    **_string_columns("provider_name", "first_name", "last_name", "email", "signature"),
)

TABLE_SCHEMAS = {
    "claims": CLAIMS_SCHEMA,
    "valid_cpt_codes": VALID_CPT_CODES_SCHEMA,
    "code_lists": CODE_LISTS_SCHEMA,
    "patient_roster": PATIENT_ROSTER_SCHEMA,
    "enrollment_import": ENROLLMENT_IMPORT_SCHEMA,
    "exclusions": EXCLUSIONS_SCHEMA,
    "diagnoses": DIAGNOSES_SCHEMA,
    "stays": STAYS_SCHEMA,
    "eligibility": ELIGIBILITY_SCHEMA,
    "billed_claims": BILLED_CLAIMS_SCHEMA,
    "patients": PATIENTS_SCHEMA,
    "providers": PROVIDERS_SCHEMA,
}

# Optional columns for each table, read only when present.
OPTIONAL_FIELDS = dict.fromkeys(
    ["patient_roster", "enrollment_import"], [TERTIARY_FIELD]
)

# Schema of each delivered code list file.
CODE_FILE_SCHEMAS = {
    "CPT": VALID_CPT_CODES_SCHEMA,
    "ICD": _build_schema(code=_TEXT),
    "CCM": _build_schema(code=_TEXT),
    "RPM": _build_schema(code=_TEXT),
    "DEVICE": _build_schema(code=_TEXT, data_point=_TEXT),
}
