"""Queries that repair a dataset's stored tables and build derived tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.plans import maintenance, price_tables, retention
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import (
    stringify_array_columns,
    create_warehouse,
    read_tables,
)

OLDEST_LIVE_MONTH = date(2024, 4, 1)


def upsert_current_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all monthly loads into the table of latest prices per network, TIN and code, and return it."""
    rates, providers = read_tables(spark, data_dir, "stored_rates", "stored_providers")
    return price_tables.upsert_current_rates(
        rates, providers, create_warehouse(spark, data_dir)
    )


UPSERT_CURRENT_RATES_SQL = f"""
    SELECT network, tin_value, {sql.CODE}, arg_max(negotiated_rate, file_date) AS negotiated_rate,
           max(file_date) AS as_of, min(file_date) AS first_seen,
           max(file_date) = max(max(file_date)) OVER (PARTITION BY network) AS is_current
    FROM ({sql.MONTHLY_PRICES}) GROUP BY network, tin_value, {sql.CODE}"""


def rate_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rate history per network, TIN and code, with validity periods (SCD Type 2)."""
    return price_tables.build_rate_history(
        create_warehouse(spark, data_dir, "stored_rates", "stored_providers")
    )


RATE_HISTORY_SQL = f"""
    WITH prices AS (
        SELECT *, dense_rank() OVER (PARTITION BY network ORDER BY file_date) AS turn FROM ({sql.MONTHLY_PRICES})),
    runs AS (
        SELECT network, tin_value, {sql.CODE}, negotiated_rate, run, min(file_date) AS valid_from, max(turn) + 1 AS turn
        FROM (SELECT *, turn - row_number() OVER (
                  PARTITION BY network, tin_value, {sql.CODE}, negotiated_rate ORDER BY turn) AS run FROM prices)
        GROUP BY ALL)
    SELECT network, tin_value, {sql.CODE}, valid_from, valid_to, negotiated_rate
    FROM runs LEFT JOIN (SELECT DISTINCT network, turn, file_date AS valid_to FROM prices) USING (network, turn)"""


def rates_by_provider(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return one row per rate and applicable tax entity."""
    return price_tables.build_rates_by_provider(
        create_warehouse(spark, data_dir, "stored_rates", "stored_providers")
    )


RATES_BY_PROVIDER_SQL = f"""
    SELECT source, provider_reference, tin_type, tin_value, npi_count, {sql.CODE}, billing_class, service_code,
           billing_code_modifier, negotiated_type, negotiated_rate
    FROM stored_rates LEFT JOIN (
        SELECT source, provider_group_id AS provider_reference, tin_type, tin_value,
               coalesce(list_unique(flatten(list(npi_lst))), 0)::BIGINT AS npi_count
        FROM stored_providers GROUP BY ALL) USING (source, provider_reference)"""


def backfill_plan_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill missing plan metadata in stored allowed amounts and return the match result per affected file."""
    return maintenance.backfill_plan_metadata(
        create_warehouse(spark, data_dir, "stored_amounts", "stored_toc")
    )


BACKFILL_PLAN_METADATA_SQL = f"""
    SELECT bare.fn, bare_rows, plans.fn IS NOT NULL AS matched, {sql.PLAN_COLUMNS}
    FROM (SELECT fn, count(*) AS bare_rows FROM stored_amounts
          WHERE coalesce({sql.PLAN_COLUMNS}) IS NULL GROUP BY fn) bare
    LEFT JOIN ({sql.FILE_PLANS}) plans ON bare.fn = plans.fn"""


def deduplicate_stored_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the deduplicated rate rows with their occurrence counts."""
    return maintenance.deduplicate_rates(
        create_warehouse(spark, data_dir, "stored_rates")
    )


DEDUPLICATE_STORED_RATES_SQL = (
    "SELECT *, count(*) AS copies FROM stored_rates GROUP BY ALL"
)


def repair_provider_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the provider rows with normalized TINs and NPI lists, quarantining unrepairable rows."""
    return stringify_array_columns(
        maintenance.repair_provider_identifiers(
            create_warehouse(spark, data_dir, "stored_providers")
        )
    )


REPAIR_PROVIDER_IDENTIFIERS_SQL = rf"""
    SELECT source, provider_group_id, tin_value AS raw_tin, kind AS tin_type,
           CASE WHEN kind = 'ein' AND regexp_full_match(bare, '[0-9]{{7,9}}') THEN lpad(bare, 9, '0')
                WHEN kind = 'npi' AND regexp_full_match(bare, '[0-9]{{10}}') THEN bare END AS tin_value,
           {sql.join_array("kept")} AS npi_lst, coalesce(len(npi_lst) - len(kept), 0) AS dropped_npis
    FROM (SELECT *, lower(trim(tin_type, ' ')) AS kind,
                 regexp_replace(regexp_replace(tin_value, '[ -]', '', 'g'), '\.0$', '') AS bare,
                 list_sort(list_distinct([npi FOR npi IN npi_lst IF {sql.IS_NPI}])) AS kept
          FROM stored_providers)"""


def retire_old_loads(
    spark: SparkSession, data_dir: str, cutoff: date = OLDEST_LIVE_MONTH
) -> DataFrame:
    """Archive loads older than ``cutoff``, except files that are still listed or are the latest for their network."""
    warehouse = create_warehouse(
        spark,
        data_dir,
        "stored_toc",
        "stored_rates",
        "stored_providers",
        "stored_amounts",
    )
    report = retention.retire_old_loads(warehouse, cutoff)
    return report.withColumn("table_name", F.concat(F.lit("stored_"), "table_name"))


RETIRE_OLD_LOADS_SQL = f"""
    WITH files AS (
        SELECT table_name, file_name, count(*) AS n, table_name <> 'stored_toc' AS has_prices,
               {sql.file_date("file_name")} AS file_date, {sql.network("file_name")} AS network
        FROM (SELECT 'stored_toc' AS table_name, filename AS file_name FROM stored_toc
              UNION ALL SELECT 'stored_rates', source FROM stored_rates
              UNION ALL SELECT 'stored_providers', source FROM stored_providers
              UNION ALL SELECT 'stored_amounts', fn FROM stored_amounts)
        GROUP BY table_name, file_name),
    listed AS (
        SELECT source FROM ({sql.LISTINGS}) WHERE coalesce({sql.file_date("filename")} >= '{OLDEST_LIVE_MONTH}', true))
    SELECT table_name, file_name, action,
           if(action = 'retired', 0, n) AS live_rows, if(action = 'retired', n, 0) AS archived_rows
    FROM (SELECT *, CASE WHEN file_date IS NULL THEN 'undated' WHEN file_date >= '{OLDEST_LIVE_MONTH}' THEN 'recent'
                         WHEN has_prices AND file_name IN (FROM listed) THEN 'listed'
                         WHEN has_prices AND network IS NOT NULL
                          AND file_date = max(file_date) OVER (PARTITION BY has_prices, network) THEN 'latest'
                         ELSE 'retired' END AS action
          FROM files)"""
