"""From the parts of in-network files to provider and rate rows.

Each step is a chain of generators within one stage. Every level is an inner unnest, so an empty or
absent list gives no rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratebook import schemas
from ratebook.functions.fields import join_codes, list_length
from ratebook.functions.identifiers import tin_fields, truncate_npis
from ratebook.operators.partitioning import repartition_for_explode


def flatten_provider_references(parts: DataFrame) -> DataFrame:
    """Return one row per element of each reference's ``provider_groups``, with its NPIs as an array."""
    return flatten_provider_groups(
        parts.select("source", F.inline("provider_references")),
        "provider_group_id",
        "source",
    )


def flatten_provider_groups(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode ``provider_groups`` into TIN and NPI columns, followed by ``passthrough_cols``."""
    return df.select(*passthrough_cols, F.inline("provider_groups")).select(
        *_provider_columns(), *passthrough_cols
    )


def flatten_in_network_rates(parts: DataFrame, fans_out: bool = False) -> DataFrame:
    """Return one row per price and provider reference of each negotiated rate, without deduplication or validation.

    If ``fans_out`` is set, negotiated rates with a high fan-out are split across tasks.
    """
    return explode_price_provider_pairs(negotiated_rates(parts), fans_out).select(
        *schemas.columns(schemas.RATES)
    )


def negotiated_rates(parts: DataFrame) -> DataFrame:
    """Return one row per negotiated rate, with its nested arrays and its item- and file-level fields."""
    file_cols = "file_name", "source", "reporting_entity_name", "reporting_entity_type"
    items = parts.select(*file_cols, F.inline("in_network"))
    return items.select("*", F.inline("negotiated_rates")).drop("negotiated_rates")


def explode_price_provider_pairs(rates: DataFrame, fans_out: bool = False) -> DataFrame:
    """Explode each negotiated rate into the Cartesian product of its prices and provider references."""
    rates = rates.drop("provider_groups")
    prices = _explode_prices(
        repartition_for_explode(rates, "provider_references", "negotiated_prices")
        if fans_out
        else rates
    )
    return prices.withColumn(
        "provider_reference", F.explode("provider_references")
    ).drop("provider_references")


def flatten_inline_rates(parts: DataFrame) -> DataFrame:
    """Return one row per price and provider group for rates that list providers inline rather than by reference."""
    inline_rates = negotiated_rates(parts).filter(F.isnull("provider_references"))
    typed_rates = inline_rates.withColumn(
        "provider_groups", F.col("provider_groups").try_cast(schemas.PROVIDER_GROUPS)
    )
    repartitioned = repartition_for_explode(
        typed_rates, "provider_groups", "negotiated_prices"
    )
    groups = (
        _explode_prices(repartitioned)
        .select("*", F.inline("provider_groups"))
        .select("*", *_provider_columns())
    )
    return groups.select(
        "source",
        *schemas.BILLING_CODE_KEY,
        "billing_class",
        "service_code",
        "billing_code_modifier",
        "negotiated_type",
        "negotiated_rate",
        "tin_type",
        "tin_value",
        "npi_lst",
    )


def split_records(parts: DataFrame) -> DataFrame:
    """Return one row per element of the two top-level arrays, with the element serialized as JSON."""

    def explode_section(name: str, id_field: str, children_field: str) -> DataFrame:
        elements = parts.select("*", F.posexplode(name).alias("index", "element"))
        return elements.select(
            "source",
            F.lit(name).alias("section"),
            (F.col("position") + F.col("index")).alias("position"),
            "reporting_entity_name",
            F.col("element")[id_field].alias(id_field),
            list_length(F.col("element")[children_field]).alias("children"),
            F.to_json("element").alias("record"),
        )

    references = explode_section(
        "provider_references", "provider_group_id", "provider_groups"
    )
    items = explode_section("in_network", "billing_code", "negotiated_rates")
    return references.unionByName(items, allowMissingColumns=True).select(
        "source",
        "section",
        "position",
        "reporting_entity_name",
        "provider_group_id",
        "billing_code",
        "children",
        "record",
    )


def _explode_prices(rates: DataFrame) -> DataFrame:
    """Return one row per price. Code arrays are concatenated here, once per price rather than once per provider."""
    prices = rates.select("*", F.inline("negotiated_prices")).drop("negotiated_prices")
    return prices.withColumns(
        {name: join_codes(name) for name in ("service_code", "billing_code_modifier")}
    )


def _provider_columns() -> list[Column]:
    return [*tin_fields(F.col("tin")), truncate_npis("npi").alias("npi_lst")]
