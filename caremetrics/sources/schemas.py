"""Declared schemas of the nine raw extracts.

Each table lists its columns in declared order with Spark types, the primary key (always the
first column), the declared text lengths used by the domain checks, and the foreign keys.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

ID = T.StringType()
TEXT = T.StringType()
TS = T.TimestampNTZType()
DATE = T.DateType()
MONEY = T.DecimalType(10, 2)
INT = T.IntegerType()

# Length of a UUID in its 8-4-4-4-12 text form.
ID_LENGTH = 36


@dataclass(frozen=True)
class TableSpec:
    name: str
    columns: tuple[tuple[str, T.DataType], ...]
    # Declared maximum length of each text column that is not an id.
    lengths: dict[str, int] = field(default_factory=dict)
    id_columns: tuple[str, ...] = ()
    audit_columns: tuple[str, ...] = ("created_at",)

    @property
    def key(self) -> str:
        return self.columns[0][0]

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, c != self.key) for c, t in self.columns])

    def max_lengths(self) -> dict[str, int]:
        """Declared length of every text column, ids included."""
        out = {c: ID_LENGTH for c in self.id_columns}
        out.update(self.lengths)
        return out

    def money_columns(self) -> list[str]:
        return [c for c, t in self.columns if isinstance(t, T.DecimalType)]


PATIENTS = TableSpec(
    "patients",
    (("patient_id", ID), ("mrn", TEXT), ("first_name", TEXT), ("last_name", TEXT),
     ("date_of_birth", DATE), ("gender", TEXT), ("race", TEXT), ("ethnicity", TEXT),
     ("created_at", TS), ("updated_at", TS)),
    lengths={"mrn": 50, "first_name": 100, "last_name": 100, "gender": 10, "race": 50, "ethnicity": 50},
    id_columns=("patient_id",),
    audit_columns=("created_at", "updated_at"),
)

ENCOUNTERS = TableSpec(
    "encounters",
    (("encounter_id", ID), ("patient_id", ID), ("encounter_type", TEXT), ("admission_date", TS),
     ("discharge_date", TS), ("facility_id", TEXT), ("provider_id", TEXT),
     ("primary_diagnosis_code", TEXT), ("created_at", TS)),
    lengths={"encounter_type": 50, "facility_id": 50, "provider_id": 50, "primary_diagnosis_code": 20},
    id_columns=("encounter_id", "patient_id"),
)

DIAGNOSES = TableSpec(
    "diagnoses",
    (("diagnosis_id", ID), ("encounter_id", ID), ("patient_id", ID), ("diagnosis_code", TEXT),
     ("diagnosis_type", TEXT), ("diagnosis_date", TS), ("created_at", TS)),
    lengths={"diagnosis_code": 20, "diagnosis_type": 20},
    id_columns=("diagnosis_id", "encounter_id", "patient_id"),
)

PROCEDURES = TableSpec(
    "patient_procedures",
    (("procedure_id", ID), ("encounter_id", ID), ("patient_id", ID), ("procedure_code", TEXT),
     ("procedure_date", TS), ("provider_id", TEXT), ("created_at", TS)),
    lengths={"procedure_code": 20, "provider_id": 50},
    id_columns=("procedure_id", "encounter_id", "patient_id"),
)

MEDICATIONS = TableSpec(
    "medications",
    (("medication_id", ID), ("patient_id", ID), ("medication_name", TEXT), ("medication_code", TEXT),
     ("prescription_date", TS), ("provider_id", TEXT), ("dosage", TEXT), ("created_at", TS)),
    lengths={"medication_name": 200, "medication_code": 20, "provider_id": 50, "dosage": 100},
    id_columns=("medication_id", "patient_id"),
)

LAB_RESULTS = TableSpec(
    "lab_results",
    (("lab_result_id", ID), ("patient_id", ID), ("lab_code", TEXT), ("lab_name", TEXT),
     ("result_value", TEXT), ("result_date", TS), ("reference_range", TEXT), ("created_at", TS)),
    lengths={"lab_code": 20, "lab_name": 200, "result_value": 200, "reference_range": 100},
    id_columns=("lab_result_id", "patient_id"),
)

CLAIMS = TableSpec(
    "claims",
    (("claim_id", ID), ("patient_id", ID), ("claim_number", TEXT), ("claim_type", TEXT),
     ("service_date", DATE), ("billing_provider_id", TEXT), ("total_charges", MONEY),
     ("total_paid", MONEY), ("status", TEXT), ("created_at", TS)),
    lengths={"claim_number": 50, "claim_type": 20, "billing_provider_id": 50, "status": 20},
    id_columns=("claim_id", "patient_id"),
)

CLAIM_LINE_ITEMS = TableSpec(
    "claim_line_items",
    (("line_item_id", ID), ("claim_id", ID), ("procedure_code", TEXT), ("diagnosis_code", TEXT),
     ("service_date", DATE), ("units", INT), ("unit_charge", MONEY), ("total_charge", MONEY),
     ("created_at", TS)),
    lengths={"procedure_code": 20, "diagnosis_code": 20},
    id_columns=("line_item_id", "claim_id"),
)

PAYER_ROSTERS = TableSpec(
    "payer_rosters",
    (("roster_id", ID), ("patient_id", ID), ("payer_id", TEXT), ("payer_name", TEXT),
     ("member_id", TEXT), ("effective_date", DATE), ("termination_date", DATE),
     ("plan_type", TEXT), ("created_at", TS)),
    lengths={"payer_id": 50, "payer_name": 200, "member_id": 50, "plan_type": 50},
    id_columns=("roster_id", "patient_id"),
)

# Load order: every parent table comes before the tables that refer to it.
TABLES: tuple[TableSpec, ...] = (
    PATIENTS, ENCOUNTERS, DIAGNOSES, PROCEDURES, MEDICATIONS, LAB_RESULTS, CLAIMS,
    CLAIM_LINE_ITEMS, PAYER_ROSTERS,
)
BY_NAME: dict[str, TableSpec] = {t.name: t for t in TABLES}

# Foreign keys as (child table, child column, parent table, parent column).
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("encounters", "patient_id", "patients", "patient_id"),
    ("diagnoses", "encounter_id", "encounters", "encounter_id"),
    ("diagnoses", "patient_id", "patients", "patient_id"),
    ("patient_procedures", "encounter_id", "encounters", "encounter_id"),
    ("patient_procedures", "patient_id", "patients", "patient_id"),
    ("medications", "patient_id", "patients", "patient_id"),
    ("lab_results", "patient_id", "patients", "patient_id"),
    ("claims", "patient_id", "patients", "patient_id"),
    ("claim_line_items", "claim_id", "claims", "claim_id"),
    ("payer_rosters", "patient_id", "patients", "patient_id"),
)


def spec(name: str) -> TableSpec:
    try:
        return BY_NAME[name]
    except KeyError:
        raise ValueError(f"unknown table {name!r}; expected one of {sorted(BY_NAME)}") from None


def referring_tables() -> dict[str, list[str]]:
    """Parent table -> tables with a foreign key to it, in load order."""
    out: dict[str, list[str]] = {}
    for child, _, parent, _ in FOREIGN_KEYS:
        if child not in out.setdefault(parent, []):
            out[parent].append(child)
    return out
