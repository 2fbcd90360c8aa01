"""Flatten parsed allowed-amount files into out-of-network payment rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions.fields import dashed_date, field_or_default, first_or_null
from ratebook.functions.identifiers import clean_npis, clean_tin
from ratebook.operators.joins import join_lookup


def flatten_allowed_amounts(parts: DataFrame, insurer: str) -> DataFrame:
    """Return one row per element of each payment's ``providers``, without the plan columns.

    ``insurer`` populates the ``parent`` column. Fields are normalized at their own nesting level,
    before further explodes multiply the rows.
    """
    items = parts.select(
        F.lit(insurer).alias("parent"),
        F.col("source").alias("fn"),
        "reporting_entity_name",
        "reporting_entity_type",
        F.col("sourceSystem_plan").alias("sourcesystem_plan"),
        "version",
        dashed_date("last_updated_on").alias("last_updated_on"),
        F.inline("out_of_network"),
    )
    amounts = items.select("*", F.inline("allowed_amounts")).withColumns(
        {
            "tin_type": F.col("tin.type"),
            "tin_value": clean_tin(F.col("tin.value")),
            "service_code_lst": field_or_default(F.array_compact("service_code"), []),
            "service_code": first_or_null("service_code"),
        }
    )
    providers = amounts.select("*", F.inline("payments")).select(
        "*", F.inline("providers")
    )
    with_npis = providers.withColumn("npis", clean_npis("npi")).withColumns(
        {"npi": first_or_null("npis"), "npi_lst": F.array_compact("npis")}
    )
    return with_npis.select(
        *(
            name
            for name in schemas.columns(schemas.AMOUNTS)
            if name not in schemas.PLAN_COLUMNS
        )
    )


def attach_plan_metadata(amounts: DataFrame, plans: DataFrame) -> DataFrame:
    """Left join the plan columns from a lookup with one row per ``fn``. Unmatched files get nulls."""
    return join_lookup(amounts, plans, ["fn"], "left").select(
        *schemas.columns(schemas.AMOUNTS)
    )
