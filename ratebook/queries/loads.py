"""Queries that download and ingest a dataset's files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.names import ALLOWED_AMOUNTS
from ratebook.plans import downloads, folders, loads, refresh, remote_providers, toc
from ratebook.plans.warehouse import Layout, Warehouse
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import (
    EMPLOYER,
    INSURER,
    STORAGE,
    stringify_array_columns,
    create_warehouse,
    table,
    read_tables,
)
from ratebook.scratch import new_scratch_path
from ratebook.sources.documents import OK
from ratebook.sources.files import union_batches, with_lineage
from ratebook.sources.hosts import RecordedHost


def ingest_toc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest manifest's tables of contents (TOCs) and return one row per plan and price file."""
    warehouse = create_warehouse(spark, data_dir)
    toc.load_toc(
        *read_tables(spark, data_dir, "manifest_lines", "toc_documents"), warehouse
    )
    return warehouse.toc.read()


INGEST_TOC_SQL = f"SELECT * EXCLUDE (url) FROM ({sql.TOC_ROWS}) SEMI JOIN ({sql.LISTED_URLS}) USING (url)"


def merge_republished_toc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the latest TOC files into the stored TOC table and return all rows with their origin."""
    warehouse = create_warehouse(spark, data_dir, "stored_toc")
    return toc.merge_republished_toc(
        *read_tables(spark, data_dir, "manifest_lines", "toc_documents"), warehouse
    )


MERGE_REPUBLISHED_TOC_SQL = f"""
    SELECT *, 'stored' AS origin FROM stored_toc
    WHERE filename NOT IN (
        SELECT {sql.base_name("url")} FROM ({sql.VALID_TOCS}) SEMI JOIN ({sql.LISTED_URLS}) USING (url))
    UNION ALL
    SELECT *, CASE WHEN filename IN (SELECT filename FROM stored_toc) THEN 'replaced' ELSE 'inserted' END
    FROM ({INGEST_TOC_SQL})"""


def reload_catalog_toc(
    spark: SparkSession, data_dir: str, name: str | None = None
) -> DataFrame:
    """Save the stored TOC rows as a catalog table, load the latest TOC files into it, and report the changes.

    If ``name`` is omitted, the table is created in a new, uniquely named schema.
    """
    root = new_scratch_path(spark, "warehouse")
    schema, _, table_name = (name or f"prices_{uuid.uuid4().hex}.toc").rpartition(".")
    if name is None:
        spark.sql(
            f"CREATE SCHEMA {schema} LOCATION {{folder}}", folder=f"{root}/catalog"
        )
    warehouse = Warehouse(
        spark,
        root,
        Layout(
            toc=table_name, catalog_schema=schema or spark.catalog.currentDatabase()
        ),
    )
    writer = table(spark, data_dir, "stored_toc").write.partitionBy("date")
    writer.saveAsTable(warehouse.toc.name, "parquet", path=warehouse.path("toc"))
    return toc.reload_toc(
        *read_tables(spark, data_dir, "manifest_lines", "toc_documents"), warehouse
    )


RELOAD_CATALOG_TOC_SQL = f"""
    WITH final AS MATERIALIZED (SELECT * EXCLUDE (origin) FROM ({MERGE_REPUBLISHED_TOC_SQL})),
    listed AS (SELECT url, {sql.base_name("url")} AS filename FROM ({sql.LISTED_URLS})),
    counts AS (
        SELECT filename, count(*) FILTER (what = 'added') AS rows_added,
               count(*) FILTER (what = 'removed') AS rows_removed, count(*) FILTER (what = 'final') AS row_count
        FROM (SELECT filename, 'added' AS what FROM (FROM final EXCEPT ALL FROM stored_toc)
              UNION ALL SELECT filename, 'removed' FROM (FROM stored_toc EXCEPT ALL FROM final)
              UNION ALL SELECT filename, 'final' FROM final
              UNION ALL SELECT filename, 'listed' FROM listed)
        GROUP BY filename)
    SELECT filename,
           CASE WHEN filename NOT IN (SELECT filename FROM listed) THEN 'kept'
                WHEN filename NOT IN (SELECT filename FROM listed SEMI JOIN ({sql.VALID_TOCS}) USING (url))
                THEN 'rejected'
                WHEN filename NOT IN (SELECT filename FROM stored_toc) THEN 'inserted'
                WHEN rows_added + rows_removed = 0 THEN 'unchanged' ELSE 'replaced' END AS action,
           rows_added, rows_removed, row_count
    FROM counts"""


def resolve_remote_provider_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the in-network files whose provider groups lie in other files; return their provider rows."""

    def read_folder(folder_name: str) -> DataFrame:
        # Prefix with the folder name, since the same file name can appear in both folders.
        qualified_name = F.concat(F.lit(f"{folder_name}/"), "file_name")
        return with_lineage(table(spark, data_dir, folder_name)).withColumn(
            "file_name", qualified_name
        )

    files = union_batches(
        read_folder("in_network_documents"), read_folder("linked_documents")
    )
    group_files = (
        table(spark, data_dir, "provider_group_files")
        .filter(F.col("http_status") == 200)
        .dropDuplicates(["url"])
    )
    warehouse = create_warehouse(spark, data_dir)
    return stringify_array_columns(
        remote_providers.resolve_remote_provider_references(
            files, group_files, warehouse
        )
    )


RESOLVE_REMOTE_PROVIDER_REFERENCES_SQL = f"""
    WITH sound AS MATERIALIZED (
        SELECT 'a' || file_name AS source, body FROM ({sql.VALID_IN_NETWORK})
        UNION ALL SELECT 'b' || file_name, body FROM ({sql.VALID_LINKED_DOCUMENTS})),
    hosted AS MATERIALIZED (SELECT DISTINCT url, body FROM ({sql.VALID_GROUP_FILES}) WHERE http_status = 200),
    links AS MATERIALIZED (
        SELECT source, (reference ->> 'provider_group_id')::BIGINT AS provider_group_id, url AS location,
               coalesce(body::JSON, reference) -> 'provider_groups' AS members
        FROM (SELECT *, CASE WHEN (reference ->> 'provider_groups') IS NULL
                              AND json_type(reference, 'location') = 'VARCHAR' THEN reference ->> 'location' END AS url
              FROM (SELECT source, unnest(body -> '$.provider_references[*]') AS reference FROM sound))
        LEFT JOIN hosted USING (url)),
    loaded AS MATERIALIZED (
        SELECT * FROM sound
        WHERE source IN (SELECT source FROM links GROUP BY source
                         HAVING count(location) > 0 AND bool_and(json_type(members) IS NOT DISTINCT FROM 'ARRAY'))
          AND len([t FOR t IN json_type(body, '$.in_network[*].negotiated_rates[*].provider_references')
                   IF t = 'ARRAY']) = len(json_type(body, '$.in_network[*].negotiated_rates[*]'))),
    used AS (
        SELECT source, provider_group_id, count(*) AS rate_rows, max(negotiated_rate) AS max_rate
        FROM (SELECT source, negotiated_rate, unnest(rate ->> '$.provider_references[*]')::BIGINT AS provider_group_id
              FROM ({sql.negotiated_prices("FROM loaded")}))
        GROUP BY ALL),
    providers AS (
        SELECT source, provider_group_id, location, {sql.PROVIDER_COLUMNS}
        FROM (SELECT *, unnest(members -> '$[*]') AS provider FROM links SEMI JOIN loaded USING (source)))
    SELECT source[2:] AS source, provider_group_id, location, tin_type, tin_value, npi_lst,
           coalesce(rate_rows, 0) AS rate_rows, max_rate
    FROM providers LEFT JOIN used USING (source, provider_group_id)"""


def download_in_network_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the listed in-network files that are not held yet; return one outcome per file."""
    warehouse = create_warehouse(
        spark,
        data_dir,
        "stored_toc",
        "landing_files",
        "in_network_documents",
        "ingest_ledger",
    )
    host = RecordedHost(table(spark, data_dir, "payer_files"))
    return downloads.download_in_network_files(warehouse, host, STORAGE).drop(
        "kind", "error"
    )


def download_allowed_amount_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download the listed allowed-amount files that are not already present and return one outcome per file."""
    warehouse = create_warehouse(
        spark, data_dir, "stored_toc", "landing_files", "ingest_ledger"
    )
    host = RecordedHost(table(spark, data_dir, "payer_files"))
    return downloads.download_allowed_amount_files(warehouse, host, STORAGE).drop(
        "kind", "error"
    )


_DOWNLOAD_OUTCOMES = """
    SELECT file_name, url,
           CASE WHEN len(remote_names) > 1 THEN 'conflict' WHEN content IS NULL THEN 'failed'
                ELSE 'downloaded' END AS status,
           octet_length(content)::BIGINT AS size_bytes, sha256(content) AS sha256
    FROM pending LEFT JOIN (SELECT * FROM payer_files WHERE http_status = 200 AND octet_length(content) > 0)
         ON remote_names = [remote_name]"""
DOWNLOAD_IN_NETWORK_FILES_SQL = (
    f"WITH pending AS ({sql.PENDING_IN_NETWORK}) {_DOWNLOAD_OUTCOMES}"
)
DOWNLOAD_ALLOWED_AMOUNT_FILES_SQL = (
    f"WITH pending AS ({sql.PENDING_ALLOWED_AMOUNTS}) {_DOWNLOAD_OUTCOMES}"
)


def unzip_employer_files(
    spark: SparkSession, data_dir: str, employer: str = EMPLOYER
) -> DataFrame:
    """Decompress one employer's in-network files into a staging folder; return one outcome per file."""
    return folders.unzip_employer_files(
        employer, create_warehouse(spark, data_dir, "stored_toc", "landing_files")
    )


def ingest_provider_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the provider groups of the unzipped in-network files; return the provider table."""
    warehouse = create_warehouse(spark, data_dir, "in_network_documents")
    loads.ingest_provider_references(warehouse.unzipped_files(), warehouse)
    return stringify_array_columns(warehouse.providers.read())


INGEST_PROVIDER_REFERENCES_SQL = sql.PROVIDER_ROWS


def ingest_in_network_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the unzipped in-network files; return the rate table, one row per price and provider group."""
    warehouse = create_warehouse(spark, data_dir, "in_network_documents")
    loads.ingest_in_network(warehouse.unzipped_files(), warehouse)
    return warehouse.rates.read()


INGEST_IN_NETWORK_RATES_SQL = sql.RATE_ROWS


def ingest_allowed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landed out-of-network files with their plan metadata and return the allowed-amount table."""
    warehouse = create_warehouse(spark, data_dir, "landing_files", "stored_toc")
    loads.ingest_allowed_amounts(
        warehouse.landed_files(ALLOWED_AMOUNTS), warehouse, INSURER
    )
    return stringify_array_columns(warehouse.amounts.read())


def archive_allowed_amount_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the readable allowed-amount files and return one outcome per file, including unreadable files."""
    return folders.archive_allowed_amount_files(
        create_warehouse(spark, data_dir, "landing_files")
    )


def ingest_employer_rates(
    spark: SparkSession, data_dir: str, employer: str = EMPLOYER
) -> DataFrame:
    """Load just one employer's landed in-network files; return the rate table."""
    warehouse = create_warehouse(spark, data_dir, "stored_toc", "landing_files")
    loads.ingest_employer_rates(employer, warehouse)
    return warehouse.rates.read()


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monthly refresh of all four tables from the manifest and return one outcome per price file."""
    warehouse = create_warehouse(
        spark, data_dir, "landing_files", "in_network_documents"
    )
    manifest, toc_documents, responses = read_tables(
        spark, data_dir, "manifest_lines", "toc_documents", "payer_files"
    )
    return refresh.monthly_refresh(
        manifest, toc_documents, RecordedHost(responses), warehouse, INSURER, STORAGE
    )


def resume_in_network_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted in-network ingest and return the action taken and final row counts per file."""
    warehouse = create_warehouse(
        spark,
        data_dir,
        "in_network_documents",
        "ingest_ledger",
        "stored_rates",
        "stored_providers",
    )
    files = warehouse.unzipped_files()
    outcomes = loads.ingest_in_network(files, warehouse)
    rate_counts = (
        warehouse.rates.read().groupBy("source").agg(F.count("*").alias("rate_rows"))
    )
    provider_counts = (
        warehouse.providers.read()
        .groupBy("source")
        .agg(F.count("*").alias("provider_rows"))
    )
    return _build_resume_report(
        files, outcomes, union_batches(rate_counts, provider_counts)
    )


RESUME_IN_NETWORK_INGEST_SQL = f"""
    WITH actions AS (
        SELECT file_name AS source,
               CASE WHEN file_name IN ({sql.COMPLETED}) THEN 'skipped'
                    WHEN file_name IN (SELECT source FROM ({sql.LOADABLE_IN_NETWORK})) THEN 'loaded'
                    ELSE 'rejected' END AS action
        FROM in_network_documents),
    all_rows AS (
        SELECT source, true AS is_rate, false AS is_new FROM stored_rates
        UNION ALL SELECT source, false, false FROM stored_providers
        UNION ALL SELECT source, true, true FROM ({sql.RATE_ROWS})
        UNION ALL SELECT source, false, true FROM ({sql.PROVIDER_ROWS})),
    judged AS (
        SELECT source, coalesce(action, 'kept') AS action, is_rate,
               CASE WHEN is_new THEN action = 'loaded' ELSE coalesce(action = 'skipped', true) END AS stays
        FROM all_rows FULL JOIN actions USING (source))
    SELECT source, action, count(*) FILTER (stays AND is_rate) AS rate_rows,
           count(*) FILTER (stays AND NOT is_rate) AS provider_rows
    FROM judged GROUP BY source, action"""


def resume_allowed_amount_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume an interrupted allowed-amount ingest and return the action taken and final totals per file."""
    warehouse = create_warehouse(
        spark,
        data_dir,
        "landing_files",
        "ingest_ledger",
        "stored_amounts",
        "stored_toc",
    )
    files = warehouse.landed_files(ALLOWED_AMOUNTS)
    outcomes = loads.ingest_allowed_amounts(files, warehouse, INSURER)
    allowed_amount = F.col("allowed_amount")
    totals = (
        warehouse.amounts.read()
        .groupBy(F.col("fn").alias("source"))
        .agg(
            F.count("*").alias("row_count"),
            F.count("employer").alias("rows_with_employer"),
            F.sum(F.when(F.abs(allowed_amount) < float("inf"), allowed_amount)).alias(
                "allowed_total"
            ),
        )
    )
    return _build_resume_report(files, outcomes, totals).withColumnRenamed(
        "source", "fn"
    )


def _build_resume_report(
    files: DataFrame, outcomes: DataFrame, totals: DataFrame
) -> DataFrame:
    """Return each source's totals and action: loaded, rejected, skipped (already ingested) or kept (no input file)."""
    attempted = outcomes.select(
        "source",
        F.when(F.col("status") == OK, "loaded").otherwise("rejected").alias("tried"),
    )
    input_sources = with_lineage(files).select(
        "source", F.lit("skipped").alias("offered")
    )
    return (
        union_batches(attempted, input_sources, totals)
        .groupBy("source")
        .agg(
            F.coalesce(F.max("tried"), F.max("offered"), F.lit("kept")).alias("action"),
            *(
                F.zeroifnull(F.sum(column)).alias(column)
                for column in totals.columns
                if column != "source"
            ),
        )
    )


def recover_inline_provider_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the rates that the standard ingest rejects because their providers are listed inline."""
    warehouse = create_warehouse(spark, data_dir, "in_network_documents")
    return stringify_array_columns(
        loads.recover_inline_provider_rates(warehouse.unzipped_files(), warehouse)
    )


RECOVER_INLINE_PROVIDER_RATES_SQL = f"""
    SELECT source, {sql.CODE}, billing_class, service_code, billing_code_modifier, negotiated_type, negotiated_rate,
           tin_type, tin_value, npi_lst
    FROM (SELECT *, {sql.PROVIDER_COLUMNS} FROM (
        SELECT *, unnest(rate -> '$.provider_groups[*]') AS provider
        FROM ({sql.negotiated_prices(f"SELECT file_name AS source, body FROM ({sql.VALID_IN_NETWORK})")})
        WHERE (rate ->> 'provider_references') IS NULL))"""


def split_in_network_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage and return one JSON record per element of each in-network file's top-level lists."""
    warehouse = create_warehouse(spark, data_dir, "in_network_documents")
    return loads.split_in_network_documents(warehouse.unzipped_files(), warehouse)
