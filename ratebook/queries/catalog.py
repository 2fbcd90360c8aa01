"""Reports on the files listed in a dataset's manifests and tables of contents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.analytics import catalog
from ratebook.plans.downloads import get_processed_sources
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import create_warehouse, table, read_tables


def price_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each distinct price-file URL with its decoded names, kind, reference counts and name collisions."""
    return catalog.price_file_catalog(table(spark, data_dir, "stored_toc"))


PRICE_FILE_CATALOG_SQL = f"""
    SELECT *, count(DISTINCT remote_name) OVER (PARTITION BY file_name) > 1 AS name_conflict
    FROM (SELECT location, folder, remote_name, file_name, source AS file_key, kind,
                 count(*) AS toc_rows, count(DISTINCT employer) AS employers
          FROM ({sql.LISTINGS}) GROUP BY ALL)"""


def download_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the listed price files pending download, per kind and publication folder."""
    warehouse = create_warehouse(
        spark,
        data_dir,
        "stored_toc",
        "landing_files",
        "in_network_documents",
        "ingest_ledger",
    )
    return catalog.download_backlog(
        warehouse.toc.read(), warehouse.landed_files(), get_processed_sources(warehouse)
    )


DOWNLOAD_BACKLOG_SQL = f"""
    SELECT kind, folder, count(DISTINCT file_name) AS listed_files,
           count(DISTINCT file_name) FILTER (NOT held) AS pending_files,
           count(DISTINCT file_name) FILTER (NOT held AND present) AS empty_files
    FROM (SELECT *, file_name IN ({sql.LANDED}) OR source IN ({sql.UNZIPPED}) OR source IN ({sql.COMPLETED}) AS held,
                 file_name IN (SELECT file_name FROM landing_files) AS present
          FROM ({sql.LISTINGS}))
    WHERE kind <> 'other' GROUP BY kind, folder"""


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the landing zone by file kind and publication date, without reading file contents."""
    return catalog.landing_inventory(table(spark, data_dir, "landing_files"))


LANDING_INVENTORY_SQL = f"""
    SELECT {sql.FILE_KIND} AS kind, {sql.file_date("file_name")} AS file_date, count(*) AS files,
           count(*) FILTER (size_bytes = 0) AS empty_files, sum(size_bytes)::BIGINT AS total_bytes,
           first(file_name ORDER BY size_bytes DESC, file_name) AS largest_file,
           timezone('UTC', max(modified_at)) AS last_modified
    FROM landing_files GROUP BY ALL"""


def manifest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show which employers were added or dropped between the last two manifests."""
    return catalog.manifest_changes(table(spark, data_dir, "manifest_lines"))


MANIFEST_CHANGES_SQL = f"""
    SELECT string_split({sql.base_name("line")}, '_')[2] AS employer,
           count(DISTINCT line) FILTER (age = 2) AS urls_before, count(DISTINCT line) FILTER (age = 1) AS urls_now,
           CASE WHEN urls_before = 0 THEN 'added' WHEN urls_now = 0 THEN 'dropped' ELSE 'kept' END AS change
    FROM manifest_lines
    JOIN (SELECT *, row_number() OVER (ORDER BY stamp DESC) AS age FROM ({sql.RANKED_MANIFESTS})) USING (manifest_path)
    WHERE age <= 2 AND employer IS NOT NULL GROUP BY employer"""


def one_plan_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show the plan selected for each allowed-amount file, and how many plans and employers reference the file."""
    return catalog.plan_attribution(table(spark, data_dir, "stored_toc"))


ONE_PLAN_PER_FILE_SQL = f"""
    SELECT * FROM ({sql.FILE_PLANS}) JOIN (
        SELECT source AS fn, count(DISTINCT plan_id) AS plan_ids, count(DISTINCT employer) AS employers
        FROM ({sql.LISTINGS}) WHERE description = 'allowed amount file' GROUP BY source) USING (fn)"""


def employer_load_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employer and month: how many of its in-network files are loaded, and how many rates they hold."""
    return catalog.employer_load_coverage(
        *read_tables(spark, data_dir, "stored_toc", "ingest_ledger", "stored_rates")
    )


EMPLOYER_LOAD_COVERAGE_SQL = f"""
    SELECT employer, date, count(*) AS listed_files, count(*) FILTER (done) AS completed_files,
           coalesce(sum(n) FILTER (done), 0)::BIGINT AS rate_rows, min(source) FILTER (NOT done) AS next_file
    FROM (SELECT DISTINCT employer, date, source, source IN ({sql.COMPLETED}) AS done FROM ({sql.LISTINGS})
          WHERE employer IS NOT NULL AND contains(source, '_in-network-rates.json'))
    LEFT JOIN (SELECT source, count(*) AS n FROM stored_rates GROUP BY source) USING (source)
    GROUP BY employer, date"""


def plan_network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the networks added to or removed from each plan between consecutive tables of contents."""
    return catalog.plan_network_changes(table(spark, data_dir, "stored_toc"))


PLAN_NETWORK_CHANGES_SQL = f"""
    WITH listed AS (
        SELECT employer, plan_id, plan_name, date, list(DISTINCT {sql.network("source")}) AS networks
        FROM ({sql.LISTINGS})
        WHERE kind = 'in_network' AND employer IS NOT NULL AND date IS NOT NULL AND contains(source, '_')
        GROUP BY ALL),
    paired AS (
        SELECT *, lag(date) OVER plan AS previous_date, lag(networks) OVER plan AS earlier FROM listed
        WINDOW plan AS (PARTITION BY employer, plan_id, plan_name ORDER BY date))
    SELECT employer, plan_id, plan_name, date, network, previous_date,
           CASE WHEN list_contains(networks, network) THEN 'added' ELSE 'removed' END AS change
    FROM (SELECT *, unnest(list_concat(networks, earlier)) AS network FROM paired)
    WHERE list_contains(networks, network) <> list_contains(earlier, network)"""
