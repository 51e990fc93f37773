"""Synthetic input tables covering the edge cases that real extracts may contain.

Values are drawn from small pools, so ties, overlaps and boundary gaps are common. One skewed key holds a third of
each large table, and every nullable column contains some nulls. All names, phone numbers and emails are fictitious.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from claimloom.sources.schemas import (
    DIAGNOSIS_COLUMNS,
    STANDARD_COLUMN_NAMES,
    TABLE_SCHEMAS,
)
from claimloom.stays.kinds import INPATIENT_CLAIM_TYPE, SNF

_CODES = [
    f"{category}{detail}"
    for category in ("AA1", "BB2", "CC3", "DD4")
    for detail in ("", "0", "05", "9")
]
_MALFORMED_CODES = [
    "",
    " ",
    "aa1",
    "AA1.0",
    " BB2",
    "BB205X",
    "ZZ9",
    "A",
    "É1",
    "AA10,BB20",
    "-",
]
_NAMES = [
    "ann",
    "ANNE",
    "Anna",
    "mARY aNN",
    " ann",
    "éva",
    "ÉVA",
    "Øya",
    "o'hara",
    "",
    " ",
    None,
]
_EDGE_CASE_TEXTS = [
    'say "hi", twice',
    "a\r\nb",
    "ends\n",
    "\\N",
    "back\\",
    " padded ",
    "#1",
    "null",
    '""',
    "",
    None,
]
_DATA_POINTS = [
    "Blood Pressure",
    "Blood Glucose",
    "Oxygen Satuation",
    "Oxygen Saturation",
    "Weight",
    None,
]
_MALFORMED_DATES = [
    "n/a",
    "",
    "2023/31/02",
    "2023/1/13",
    "2023-01-02",
    "2023/1/2 ",
    "2023/1/2\n",
    "0000/1/1",
    None,
]
_PRIMARY_PLANS = ["MEDICARE B"] * 12 + [
    "Medicare",
    "medicare a",
    " MEDICARE",
    "Other",
    "",
    None,
]
_SECONDARY_PLANS = ["Plan G"] * 16 + [
    "TRICARE",
    "tricare",
    "ChampVA",
    "CHAMPVA",
    "x MEDICAID",
    "",
    " ",
    None,
]
_BASE_DATES = [date(2022, 12, 1), date(2023, 11, 15), date(2024, 5, 10)]
_FILES_PER_TABLE = 3


class _TestDataGenerator(random.Random):
    def maybe(self, value, null_rate: float = 0.05):
        return None if self.random() < null_rate else value

    def key(self, cardinality: int) -> int:
        return 0 if self.random() < 1 / 3 else self.randrange(cardinality)

    def mrn(self) -> str | None:
        return self.choice([f"M{self.key(400)}"] * 30 + [None, "", "  ", "m1", "M1 "])

    def code(self) -> str:
        return self.choice(_CODES * 3 + _MALFORMED_CODES)

    def codes(self, separator: str) -> str:
        return separator.join(self.code() for _ in range(self.randrange(5)))

    def day(self) -> date:
        return self.choice(_BASE_DATES) + timedelta(self.randrange(70))

    def moment(self) -> datetime:
        return datetime.combine(self.day(), datetime.min.time()) + timedelta(
            microseconds=self.randrange(10**11)
        )

    def payer_date(self) -> str | None:
        day = self.day()
        return self.choice(
            [f"{day:%Y/%d/%m}", f"{day.year}/{day.day}/{day.month}"] * 20
            + _MALFORMED_DATES
        )

    def phone(self) -> str | None:
        line_number = f"{self.randrange(900):04d}"
        formats = [
            f"(555) 010-{line_number}",
            f"555010{line_number}",
            f"555.010.{line_number} x2",
        ]
        return self.choice([*formats, "(000) 000-0000", "none", "", " ", None])

    def person(self, row_id: int) -> dict:
        email = f"p{self.randrange(500)}@example.com"
        return {
            "row_id": 3 * row_id - 50,
            "mrn": self.mrn(),
            "first_name": self.choice(_NAMES),
            "last_name": self.maybe(
                "".join(self.choices("abé", k=self.randrange(1, 6)))
            ),
            "primary_insurance": self.choice(_PRIMARY_PLANS),
            "secondary_insurance": self.choice(_SECONDARY_PLANS),
            "home_phone": self.phone(),
            "cell_phone": self.phone(),
            "main_phone": self.phone(),
            "email": self.choice(
                [email, f" {email.upper()}", "none@example.org", "x", "", " ", None]
            ),
            "state": self.choice(["XA", "XB", None]),
            "zip": self.choice(["00001"] * 6 + ["00001-1234", "00002", "", None]),
            "pat_dob": self.choice(["1900-01-01"] * 8 + ["1950-05-05", "", None]),
            "provider_name": self.choice(
                [
                    "Pat Lee",
                    "Pat Van Lee",
                    "Sam Roe",
                    "Kim Poe",
                    "Pat",
                    "Pat ",
                    "",
                    None,
                ]
            ),
            "provider_first_name": self.choice(["Pat", "Pat Van", "Sam", "", None]),
            "provider_last_name": self.choice(["Lee", "Van Lee", "Roe", None]),
            **{
                name: self.choice(_EDGE_CASE_TEXTS)
                for name in ("address_line1", "address_line2", "city")
            },
            **{
                name: self.choice(_EDGE_CASE_TEXTS)
                for name in ("insurance_id", "secondary_insurance_id")
            },
            **{
                name: self.maybe(self.choice([self.code(), ""]), 0.02)
                for name in DIAGNOSIS_COLUMNS[:4]
            },
            DIAGNOSIS_COLUMNS[4]: self.maybe(
                self.codes(self.choice([",", ", ", ",,", ";"]))
            ),
        }

    def claim(self) -> dict:
        return {
            "claim_id": self.choice([0, *[self.randrange(2500)] * 4]),
            "patient_id": self.choice([self.mrn(), f"N{self.key(100)}"]),
            "diagnosis_codes": self.maybe(self.codes("^")),
            "procedure_code": self.maybe(self.key(12), 0.2),
            "date_service": self.payer_date(),
            "date_received": self.payer_date(),
            "column7": self.maybe(self.payer_date(), 0.5),
            "loaded_at": self.moment(),
        }

    def stay(self, stay_id: int) -> dict:
        start = self.day()
        return {
            "stay_id": stay_id,
            "mbi": self.maybe(f"Z{self.key(self.choice([40, 600]))}"),
            "claim_type": self.choice(
                [SNF, INPATIENT_CLAIM_TYPE] * 6 + [SNF.upper(), "Hospice", None]
            ),
            "from_dt": self.maybe(start),
            "thru_dt": self.maybe(
                start + timedelta(self.choice([0, 0, 1, 2, 3, 9, 30, 400, -2]))
            ),
            "pcp_npi": self.maybe(f"{self.key(self.choice([3, 40])):010d}"),
            "diagnosis_code": self.maybe(self.code()),
            "loaded_at": self.moment(),
        }

    def period(self) -> dict:
        start = self.day()
        end = self.choice(
            [start + timedelta(self.choice([0, 1, 5, 40, 400, -3]))] * 12
            + [date.max, None]
        )
        return {
            "mbi": self.maybe(f"Z{self.key(60)}"),
            "elig_start": self.maybe(start),
            "elig_end": end,
        }

    def billed_claim(self, claim_id: int) -> dict:
        cents = self.choice([1000, 1000, 5000, 5001, 0, -1000, self.randrange(10**6)])
        return {
            "claim_id": claim_id,
            "patient_id": self.maybe(self.key(450)),
            "provider_id": self.maybe(self.key(34)),
            "diagnosis_code": self.maybe(self.code()),
            "procedure_code": self.maybe(self.choice([str(self.key(150)), "1-Q", ""])),
            "amount": self.maybe(Decimal(cents) / 100),
            "claim_dt": self.maybe(self.day()),
            "loaded_at": self.moment(),
        }

    def patient(self, patient_id: int) -> dict:
        return {
            "patient_id": patient_id,
            "patient_name": self.choice(["Ann ab", "Ab, Ann", "Eva b", "", None]),
            "age": self.choice([0, 17, 18, 64, 65, 74, 75, 84, 85, 119, 120, -1, None]),
            "gender": self.choice(["F", "m", "X", "U", " F", "", None]),
        }

    def provider(self, provider_id: int) -> dict:
        first = self.choice(["Pat", "Pat Van", "Sam", "Al", "Jo"])
        last = self.choice(["Lee", "Van Lee", "Roe"])
        return {
            "provider_id": provider_id,
            "provider_name": self.maybe(f"{first} {last}"),
            "first_name": self.maybe(first),
            "last_name": self.maybe(last),
            "email": self.choice([f"office{provider_id}@example.com", "", None]),
            "signature": self.choice(_EDGE_CASE_TEXTS),
        }

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return (
            rows + self.choices(rows, k=len(rows) // 10) + rows[:1] * (len(rows) // 4)
        )


def generate_adversarial_tables(seed: int = 0) -> dict[str, list[dict]]:
    gen = _TestDataGenerator(seed)
    raw_names = {standard: raw for raw, standard in STANDARD_COLUMN_NAMES.items()}
    list_sizes = {"ICD": 30, "CCM": 14, "RPM": 7, "DEVICE": 30}
    tables = {
        "claims": gen.with_copies([gen.claim() for _ in range(3000)]),
        "valid_cpt_codes": [
            {"code": code, "short_description": "x"}
            for code in (1, 2, 2, 3, 4, 5, 6, 10, 99)
        ],
        "code_lists": [
            {
                "code": gen.maybe(gen.code()),
                "list_name": name,
                "data_point": gen.choice(_DATA_POINTS),
            }
            for name, size in list_sizes.items()
            for _ in range(size)
        ],
        "patient_roster": [gen.person(i) for i in range(700)],
        "enrollment_import": [
            {raw_names.get(name, name): value for name, value in gen.person(i).items()}
            for i in range(900)
        ],
        "exclusions": [
            {"mrn": gen.choice([f"M{i}", "M7", f"N{i}", "  ", None])}
            for i in range(1, 90)
        ],
        "diagnoses": [
            {"mrn": gen.mrn(), "code": gen.maybe(gen.code())} for _ in range(1800)
        ],
        "stays": gen.with_copies([gen.stay(stay_id) for stay_id in range(-5, 2000)]),
        "eligibility": gen.with_copies([gen.period() for _ in range(400)]),
        "billed_claims": [gen.billed_claim(claim_id) for claim_id in range(3000)],
        "patients": [
            gen.patient(patient_id) for patient_id in [*range(400), *range(500, 510)]
        ],
        "providers": [
            gen.provider(provider_id) for provider_id in [*range(30), 50, 51]
        ],
    }
    for rows in tables.values():
        gen.shuffle(rows)
    return tables


def write_tables(directory: Path, tables: dict[str, list[dict]]) -> str:
    """Write an input directory with several Parquet files per table. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        path = directory / f"{name}.parquet"
        path.mkdir(parents=True)
        for part in range(_FILES_PER_TABLE):
            arrow_table = pa.Table.from_pylist(
                tables.get(name, [])[part::_FILES_PER_TABLE], to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, path / f"{part}.parquet")
    return str(directory)
