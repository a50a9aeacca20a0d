"""The insurance-claims schema: field names, types, the claim key and model roles.

This is the only module that knows the claims domain. Operators elsewhere take
keys, columns and rules as arguments.
"""

from __future__ import annotations

from pyspark.sql.types import DateType, DoubleType, IntegerType, StringType, StructField, StructType

# The 37 claim CSV header names, exactly as written in the landed files, in file order.
CSV_HEADERS = [
    "date of birth",
    "policy number",
    "policy bind date",
    "policy state",
    "policy csl",
    "policy deductible",
    "policy annual premium",
    "umbrella limit",
    "insured zip",
    "insured sex",
    "insured education level",
    "insured occupation",
    "insured hobbies",
    "insured relationship",
    "capital-gains",
    "capital-loss",
    "incident date",
    "incident type",
    "collision type",
    "incident severity",
    "authorities contacted",
    "incident state",
    "incident city",
    "incident location",
    "incident hour of the day",
    "number of vehicles involved",
    "property damage",
    "bodily injuries",
    "witnesses",
    "police report available?",
    "total claim amount",
    "injury claim",
    "property claim",
    "vehicle claim",
    "auto make",
    "auto model",
    "auto year",
]


def storage_name(header: str) -> str:
    """Column name safe for columnar storage: space and '-' become '_', '?' is removed."""
    return header.replace(" ", "_").replace("-", "_").replace("?", "")


# The 37 claim fields in file order, with storage-safe names.
FIELDS = [storage_name(h) for h in CSV_HEADERS]

# Calendar dates written day/month/two-digit-year.
DATE_FIELDS = ["date_of_birth", "policy_bind_date", "incident_date"]

# Whole-number fields (identifiers, counts and amounts).
INT_FIELDS = [
    "policy_number",
    "umbrella_limit",
    "insured_zip",
    "capital_gains",
    "capital_loss",
    "incident_hour_of_the_day",
    "number_of_vehicles_involved",
    "bodily_injuries",
    "witnesses",
    "total_claim_amount",
    "injury_claim",
    "property_claim",
    "vehicle_claim",
    "auto_year",
]

# The only fractional field.
DOUBLE_FIELDS = ["policy_annual_premium"]

NUMERIC_FIELDS = [f for f in FIELDS if f in INT_FIELDS or f in DOUBLE_FIELDS]
TEXT_FIELDS = [f for f in FIELDS if f not in DATE_FIELDS and f not in NUMERIC_FIELDS]


def field_type(name: str) -> str:
    if name in DATE_FIELDS:
        return "date"
    if name in INT_FIELDS:
        return "int"
    if name in DOUBLE_FIELDS:
        return "double"
    return "string"


_SPARK_TYPES = {"date": DateType(), "int": IntegerType(), "double": DoubleType(), "string": StringType()}

TYPED_DDL = ", ".join(f"{f} {field_type(f)}" for f in FIELDS)
TYPED_SCHEMA = StructType([StructField(f, _SPARK_TYPES[field_type(f)]) for f in FIELDS])
RAW_SCHEMA = StructType([StructField(f, StringType()) for f in FIELDS])

# The claim key. Three parts are amounts, so amending one of them makes a new claim.
KEY = ["policy_number", "injury_claim", "property_claim", "vehicle_claim"]

# Delivery order of landed rows: a later file supersedes an earlier one.
DELIVERY_ORDER = ["arrived_at", "source_file", "line_no"]

# Derived feature columns appended to the feature table.
FEATURE_COLUMNS = ["incident_weekend_flag", "months_as_customer", "age"]

# Feature table: the claim fields without the three dates, then the derived features.
FEATURE_TABLE_COLUMNS = [f for f in FIELDS if f not in DATE_FIELDS] + FEATURE_COLUMNS

# Non-key features, in feature-table order.
NON_KEY_FEATURES = [c for c in FEATURE_TABLE_COLUMNS if c not in KEY]

LABEL = "fraud_reported"

# Model inputs that are read as numbers and mean-imputed, in pipeline order.
MODEL_NUMERIC = [
    "injury_claim",
    "insured_zip",
    "property_claim",
    "age",
    "incident_hour_of_the_day",
    "months_as_customer",
    "policy_number",
    "policy_annual_premium",
    "auto_year",
    "total_claim_amount",
    "vehicle_claim",
    "capital_loss",
    "capital_gains",
]

# Model inputs that are one-hot encoded, in pipeline order.
MODEL_CATEGORICAL = [
    "policy_state",
    "police_report_available",
    "incident_severity",
    "auto_model",
    "policy_csl",
    "collision_type",
    "insured_education_level",
    "number_of_vehicles_involved",
    "auto_make",
    "insured_occupation",
    "insured_hobbies",
    "witnesses",
    "insured_sex",
    "incident_city",
    "policy_deductible",
    "incident_state",
    "incident_weekend_flag",
    "property_damage",
    "authorities_contacted",
    "umbrella_limit",
    "insured_relationship",
    "incident_type",
    "bodily_injuries",
]

# Free-text model input turned into TF-IDF weights.
MODEL_TEXT = "incident_location"

MODEL_INPUTS = MODEL_NUMERIC + MODEL_CATEGORICAL + [MODEL_TEXT]

# Inputs a scoring request may lack and that are fetched from the feature table.
LOOKUP_FEATURES = ["months_as_customer", "age"]
