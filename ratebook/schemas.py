"""Spark DDL schemas for the published documents and the tables."""

from __future__ import annotations

from functools import cache

from pyspark.sql.types import StructType

# NPIs and TINs are published as strings, integers or floats. VARIANT preserves the original type, whereas
# STRING would convert the number 1234567890.0 to "1.23456789E9".
_TIN = "STRUCT<type: STRING, value: VARIANT>"
PROVIDER_GROUPS = f"ARRAY<STRUCT<npi: ARRAY<VARIANT>, tin: {_TIN}>>"

TOC_DOCUMENT = """
    reporting_entity_name STRING, reporting_entity_type STRING,
    reporting_structure ARRAY<STRUCT<
        reporting_plans: ARRAY<STRUCT<
            plan_name: STRING, plan_id: STRING, plan_id_type: STRING, plan_market_type: STRING>>,
        in_network_files: ARRAY<STRUCT<description: STRING, location: STRING>>,
        allowed_amount_file: STRUCT<description: STRING, location: STRING>>>"""

# A reference's location and a rate's inline provider_groups are VARIANT so a type mismatch cannot invalidate the file.
IN_NETWORK_DOCUMENT = f"""
    reporting_entity_name STRING, reporting_entity_type STRING,
    provider_references ARRAY<STRUCT<
        provider_group_id: BIGINT, provider_groups: {PROVIDER_GROUPS}, location: VARIANT>>,
    in_network ARRAY<STRUCT<
        negotiation_arrangement: STRING, name: STRING, billing_code_type: STRING,
        billing_code_type_version: STRING, billing_code: STRING, description: STRING,
        negotiated_rates: ARRAY<STRUCT<
            provider_references: ARRAY<BIGINT>,
            provider_groups: VARIANT,
            negotiated_prices: ARRAY<STRUCT<
                negotiated_type: STRING, negotiated_rate: DOUBLE, expiration_date: STRING,
                billing_class: STRING, service_code: ARRAY<STRING>,
                billing_code_modifier: ARRAY<STRING>, additional_information: STRING>>>>>>"""

GROUP_DOCUMENT = f"provider_groups {PROVIDER_GROUPS}"

ALLOWED_AMOUNTS_DOCUMENT = f"""
    reporting_entity_name STRING, reporting_entity_type STRING, last_updated_on STRING,
    sourceSystem_plan STRING, version STRING,
    out_of_network ARRAY<STRUCT<
        name: STRING, billing_code_type: STRING, billing_code_type_version: STRING,
        billing_code: STRING, description: STRING,
        allowed_amounts: ARRAY<STRUCT<
            tin: {_TIN}, service_code: ARRAY<STRING>, billing_class: STRING,
            payments: ARRAY<STRUCT<
                allowed_amount: DOUBLE,
                providers: ARRAY<STRUCT<billed_charge: DOUBLE, npi: ARRAY<VARIANT>>>>>>>>>"""

# Schemas of the four target tables, with columns in stored order.
TOC = """
    filename STRING, date DATE, employer STRING, entity_name STRING, entity_type STRING,
    plan_name STRING, plan_id STRING, plan_id_type STRING, plan_market_type STRING,
    description STRING, location STRING"""

PROVIDERS = """
    tin_value STRING, tin_type STRING, npi_lst ARRAY<STRING>, provider_group_id BIGINT, source STRING"""

RATES = """
    negotiation_arrangement STRING, service_code STRING, billing_class STRING, billing_code STRING,
    name STRING, description STRING, billing_code_type STRING, billing_code_type_version STRING,
    billing_code_modifier STRING, negotiated_type STRING, negotiated_rate DOUBLE,
    expiration_date STRING, additional_information STRING, provider_reference BIGINT,
    reporting_entity_name STRING, reporting_entity_type STRING, source STRING"""

AMOUNTS = """
    parent STRING, npi STRING, tin_type STRING, tin_value STRING, billed_charge DOUBLE,
    allowed_amount DOUBLE, service_code STRING, billing_class STRING, billing_code STRING,
    name STRING, description STRING, billing_code_type STRING, billing_code_type_version STRING,
    reporting_entity_name STRING, reporting_entity_type STRING, sourcesystem_plan STRING,
    version STRING, npi_lst ARRAY<STRING>, service_code_lst ARRAY<STRING>, last_updated_on DATE,
    fn STRING, plan_id STRING, plan_id_type STRING, plan_market_type STRING, employer STRING,
    entity_name STRING, entity_type STRING"""

# Control and audit tables.
LEDGER_ENTRIES = "entry_id BIGINT, fn STRING, kind STRING, status STRING, error STRING, logged_at TIMESTAMP"
LEDGER = f"{LEDGER_ENTRIES}, file_name STRING, price_rows BIGINT, provider_rows BIGINT"
DOWNLOADS = """
    kind STRING, file_name STRING, url STRING, status STRING, size_bytes BIGINT, sha256 STRING,
    error STRING"""
REJECTS = "job STRING, file_name STRING, reason STRING, reported_at TIMESTAMP"

# Snapshots of directories and HTTP responses, stored as tables.
MANIFEST_LINES = "manifest_path STRING, modified_at TIMESTAMP, line STRING"
TOC_RESPONSES = "url STRING, published_at TIMESTAMP, body STRING"
HOST_RESPONSES = "remote_name STRING, http_status INT, content BINARY"
COMPRESSED_FILES = (
    "file_name STRING, modified_at TIMESTAMP, size_bytes BIGINT, content BINARY"
)
UNZIPPED_FILES = "file_name STRING, modified_at TIMESTAMP, body STRING"
GROUP_RESPONSES = "url STRING, http_status INT, body STRING"
SCHEMA_FILES = "file_name STRING, body STRING"

# Provider data from sources other than the price files.
SPECIALTIES = "npi STRING, specialty STRING"
CLAIMS = """
    claim_id BIGINT, npi STRING, billing_code_type STRING, billing_code STRING, service_date DATE, paid_amount DOUBLE"""

# Composite key: a billing code is unique only within its code type.
BILLING_CODE_KEY = ["billing_code_type", "billing_code"]
# Composite key: a provider group ID is unique only within its source file.
PROVIDER_GROUP = ["source", "provider_reference"]
PLAN_COLUMNS = [
    "plan_id",
    "plan_id_type",
    "plan_market_type",
    "employer",
    "entity_name",
    "entity_type",
]


@cache
def parsed(schema: str) -> StructType:
    return StructType.fromDDL(schema)


def columns(schema: str) -> list[str]:
    return parsed(schema).fieldNames()
