"""Data quality checks for a dataset's files and stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.names import ALLOWED_AMOUNTS, IN_NETWORK, TOC, file_kind
from ratebook.quality import census, conformance, documents, schema_versions
from ratebook.quality import tables as stored
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import (
    read_files_of_kind,
    create_warehouse,
    table,
    read_tables,
)
from ratebook.sources.files import union_batches


def validate_toc_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validation status of each URL in the latest manifest and count plans and files missing identifiers."""
    return documents.validate_toc_documents(
        *read_tables(spark, data_dir, "manifest_lines", "toc_documents")
    )


VALIDATE_TOC_DOCUMENTS_SQL = f"""
    WITH sound AS (
        SELECT url, count(plans) AS structures, coalesce(sum(len(plans) * len(files)), 0)::BIGINT AS plan_file_rows,
               coalesce(sum(len([p FOR p IN plans IF (p ->> 'plan_id') IS NULL])), 0)::BIGINT AS plans_without_id,
               coalesce(sum(len([f FOR f IN files IF (f ->> 'location') IS NULL])), 0)::BIGINT AS files_without_location
        FROM ({sql.VALID_TOCS}) LEFT JOIN ({sql.TOC_STRUCTURES}) USING (url) GROUP BY url)
    SELECT url, times_listed,
           CASE WHEN structures IS NOT NULL THEN 'sound'
                WHEN url IN (SELECT url FROM toc_documents) THEN 'damaged' ELSE 'missing' END AS status,
           structures, plan_file_rows, plans_without_id, files_without_location
    FROM ({sql.LISTED_URLS}) LEFT JOIN sound USING (url)"""


def validate_in_network_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each in-network file: whether it can be loaded, how far it fans out, and its undefined references."""
    return documents.validate_in_network_documents(
        table(spark, data_dir, "in_network_documents")
    )


VALIDATE_IN_NETWORK_DOCUMENTS_SQL = f"""
    WITH items AS (
        SELECT source, item_number, sum(len(rate -> '$.provider_references[*]')) AS pairs,
               count(*) FILTER (len(rate -> '$.provider_references[*]') = 0) AS unreferenced
        FROM ({sql.negotiated_prices(sql.LOADABLE_IN_NETWORK)}) GROUP BY ALL),
    files AS (
        SELECT source, len(body -> '$.in_network[*]') AS items,
               len(body -> '$.provider_references[*].provider_groups[*]') AS provider_rows,
               list_unique(list_concat(used, defined)) - list_unique(defined) AS undefined
        FROM (SELECT *, body ->> '$.in_network[*].negotiated_rates[*].provider_references[*]' AS used,
                     body ->> '$.provider_references[*].provider_group_id' AS defined
              FROM ({sql.LOADABLE_IN_NETWORK}))),
    ok AS (
        SELECT source, files.items, provider_rows, coalesce(sum(pairs), 0)::BIGINT AS rate_rows,
               coalesce(max(pairs), 0)::BIGINT AS largest_item_rows,
               coalesce(sum(unreferenced), 0)::BIGINT AS unreferenced_prices, undefined::BIGINT AS undefined_references
        FROM files LEFT JOIN items USING (source) GROUP BY ALL)
    SELECT file_name AS source,
           CASE WHEN ok.source IS NOT NULL THEN 'ok'
                WHEN file_name IN (SELECT file_name FROM ({sql.VALID_IN_NETWORK})) THEN 'unsupported'
                ELSE 'damaged' END AS status,
           ok.* EXCLUDE (source)
    FROM in_network_documents LEFT JOIN ok ON file_name = ok.source"""


def check_landing_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the integrity of every landed gzip file and store the list of files to download again."""
    return documents.check_landing_integrity(
        create_warehouse(spark, data_dir, "landing_files")
    )


def json_field_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every key path and JSON type across the three document kinds to detect schema drift."""
    return census.json_field_census(_read_files_by_kind(spark, data_dir))


def validate_published_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all violations of the regulator's schemas in both compressed and decompressed documents."""
    return conformance.validate_published_schemas(_read_all_files(spark, data_dir))


def validate_schema_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every document against each version of the regulator's schemas to show what an upgrade would reject."""
    schemas = schema_versions.read_schemas(table(spark, data_dir, "schema_files"))
    return schema_versions.validate_schema_versions(
        _read_all_files(spark, data_dir), schemas
    )


def _read_all_files(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    files_by_kind = _read_files_by_kind(spark, data_dir)
    compressed_files = table(spark, data_dir, "landing_files").filter(
        file_kind(F.col("file_name")) == IN_NETWORK
    )
    return files_by_kind | {
        IN_NETWORK: union_batches(files_by_kind[IN_NETWORK], compressed_files)
    }


def _read_files_by_kind(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        kind: read_files_of_kind(spark, data_dir, kind)
        for kind in (TOC, IN_NETWORK, ALLOWED_AMOUNTS)
    }


def check_load_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag new in-network files that are far smaller or larger than their network's last stored file."""
    inputs = read_tables(
        spark, data_dir, "in_network_documents", "stored_rates", "stored_providers"
    )
    return documents.check_load_drift(*inputs)


CHECK_LOAD_DRIFT_SQL = f"""
    WITH fresh AS (
        SELECT source, rate_rows, provider_rows FROM ({VALIDATE_IN_NETWORK_DOCUMENTS_SQL}) WHERE status = 'ok'),
    earlier AS (
        SELECT source AS previous_source, count(*) AS previous_rate_rows,
               (SELECT count(*) FROM stored_providers p WHERE p.source = r.source) AS previous_provider_rows
        FROM stored_rates r GROUP BY source)
    SELECT *, CASE WHEN previous_source IS NULL THEN 'first' WHEN 2 * rate_rows < previous_rate_rows THEN 'shrunk'
                   WHEN rate_rows > 2 * previous_rate_rows THEN 'grown' ELSE 'steady' END AS verdict
    FROM fresh LEFT JOIN earlier ON {sql.network("source")} = {sql.network("previous_source")}
         AND {sql.file_date("previous_source")} < {sql.file_date("source")}
    QUALIFY row_number() OVER (
        PARTITION BY source ORDER BY {sql.file_date("previous_source")} DESC, previous_source DESC) = 1"""


def file_load_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile listed files with stored rows and report the pipeline stage each file reached."""
    table_names = (
        "stored_toc",
        "landing_files",
        "in_network_documents",
        "ingest_ledger",
        "stored_rates",
        "stored_amounts",
    )
    return stored.reconcile_file_loads(create_warehouse(spark, data_dir, *table_names))


FILE_LOAD_RECONCILIATION_SQL = f"""
    WITH listed AS (SELECT source FROM ({sql.LISTINGS})),
    loaded AS (SELECT source FROM stored_rates UNION ALL SELECT fn FROM stored_amounts),
    names AS (
        SELECT source AS file_key FROM listed UNION SELECT source FROM loaded UNION {sql.UNZIPPED}
        UNION SELECT {sql.stem("file_name")} FROM landing_files UNION SELECT fn FROM ingest_ledger),
    files AS (
        SELECT file_key, (SELECT count(*) FROM listed WHERE source = file_key) AS toc_rows,
               (SELECT count(*) FROM loaded WHERE source = file_key) AS stored_rows,
               file_key IN (SELECT {sql.stem("file_name")} FROM ({sql.LANDED})) AS landed,
               file_key IN ({sql.UNZIPPED}) AS unzipped, file_key IN ({sql.COMPLETED}) AS completed
        FROM names)
    SELECT *, CASE WHEN stored_rows > 0 AND NOT completed THEN 'unfinished' WHEN toc_rows = 0 THEN 'unlisted'
                   WHEN completed THEN 'loaded' WHEN landed OR unzipped THEN 'waiting'
                   ELSE 'not_downloaded' END AS finding
    FROM files"""


def provider_reference_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rates with dangling provider references and unreferenced provider groups in each file."""
    return stored.check_provider_reference_integrity(
        *read_tables(spark, data_dir, "stored_rates", "stored_providers")
    )


PROVIDER_REFERENCE_INTEGRITY_SQL = """
    SELECT coalesce(r.source, p.source) AS source, count(r.source) AS rate_rows,
           count(r.source) FILTER (provider_reference IS NULL) AS null_reference_rows,
           count(provider_reference) FILTER (p.source IS NULL) AS dangling_rows,
           count(DISTINCT provider_reference) FILTER (p.source IS NULL) AS dangling_ids,
           count(DISTINCT provider_group_id) AS defined_ids,
           count(provider_group_id) FILTER (r.source IS NULL) AS unused_ids
    FROM stored_rates r FULL JOIN (SELECT DISTINCT source, provider_group_id FROM stored_providers) p
         ON r.source = p.source AND provider_reference = provider_group_id
    GROUP BY 1"""


def identifier_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count malformed TINs, malformed NPIs and NPIs with an invalid check digit in each loaded file."""
    return stored.check_identifier_quality(
        *read_tables(spark, data_dir, "stored_providers", "stored_amounts")
    )


IDENTIFIER_QUALITY_SQL = f"""
    WITH pooled AS (
        SELECT 'in_network' AS kind, source AS file_key, tin_type, tin_value, npi_lst FROM stored_providers
        UNION ALL SELECT 'allowed_amounts', fn, tin_type, tin_value, npi_lst FROM stored_amounts),
    checked AS (
        SELECT *, coalesce(len(npi_lst), 0) AS npis,
               coalesce([list_sum([d // 10 + d % 10
                                   FOR d IN [('80840' || npi)[i]::INT * (2 - i % 2) FOR i IN range(1, 16)]])
                         FOR npi IN npi_lst IF {sql.IS_NPI}], []) AS sums
        FROM pooled)
    SELECT kind, file_key, count(*) AS row_count,
           count(*) FILTER (NOT coalesce(regexp_full_match(tin_value,
               CASE WHEN lower(tin_type) = 'npi' THEN '[0-9]{{10}}'
                    ELSE '[0-9]{{2}}-?[0-9]{{7}}' END), false)) AS bad_tin_rows,
           count(*) FILTER (npis = 0) AS rows_without_npi, sum(npis - len(sums))::BIGINT AS malformed_npis,
           sum(len([s FOR s IN sums IF s % 10 <> 0]))::BIGINT AS bad_check_npis,
           sum(len([s FOR s IN sums IF s % 10 = 0]))::BIGINT AS valid_npis
    FROM checked GROUP BY kind, file_key"""


def conflicting_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find services with multiple distinct rates for the same provider group within a file."""
    return stored.find_conflicting_rates(table(spark, data_dir, "stored_rates"))


_AS_SET = sql.join_array(
    "list_sort(list_distinct([c FOR c IN string_split({}, ';') IF c <> '']))"
)
CONFLICTING_RATES_SQL = f"""
    SELECT source, provider_reference, {sql.CODE}, billing_class, negotiated_type,
           {_AS_SET.format("service_code")} AS service_code,
           {_AS_SET.format("billing_code_modifier")} AS billing_code_modifier,
           count(DISTINCT negotiated_rate) AS distinct_rates,
           min(negotiated_rate) AS min_rate, max(negotiated_rate) AS max_rate
    FROM ({sql.DOLLAR_ROWS}) WHERE provider_reference IS NOT NULL GROUP BY ALL HAVING distinct_rates > 1"""


def identical_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group loaded files that contain identical sets of rates."""
    return stored.find_identical_rate_files(table(spark, data_dir, "stored_rates"))


IDENTICAL_RATE_FILES_SQL = f"""
    SELECT source, len(content) AS distinct_rows, min(source) OVER same AS canonical_source,
           count(*) OVER same AS group_size
    FROM (SELECT source, list_sort(list(DISTINCT json_array({sql.CODE}, billing_class, service_code,
                     billing_code_modifier, negotiated_type, negotiated_rate + 0.0, provider_reference)::VARCHAR
                 )) AS content
          FROM stored_rates GROUP BY source)
    WINDOW same AS (PARTITION BY content)"""


def sample_rates_for_audit(
    spark: SparkSession, data_dir: str, rows_per_file: int = 10
) -> DataFrame:
    """Draw a reproducible random sample of distinct rates from each loaded file for manual review."""
    return stored.sample_rates_for_audit(
        table(spark, data_dir, "stored_rates"), rows_per_file
    )
