"""Reports on a dataset's providers, networks and employers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.analytics import providers
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import table, read_tables


def npi_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each NPI's tax entities, networks and out-of-network activity."""
    return providers.npi_directory(
        *read_tables(spark, data_dir, "stored_providers", "stored_amounts")
    )


NPI_DIRECTORY_SQL = f"""
    WITH listed AS (
        SELECT unnest(npi_lst) AS npi, tin_value, source, network, file_date FROM ({sql.PUBLISHED_PROVIDERS})
        UNION ALL BY NAME SELECT unnest(npi_lst) AS npi, fn FROM stored_amounts),
    counted AS (SELECT *, count(DISTINCT source) OVER (PARTITION BY npi, tin_value) AS sources FROM listed)
    SELECT npi, count(DISTINCT tin_value) FILTER ({sql.USABLE_TIN}) AS tin_count,
           first(tin_value ORDER BY sources DESC, tin_value) FILTER ({sql.USABLE_TIN}) AS main_tin,
           count(DISTINCT network) AS network_count, min(file_date) AS first_listed, max(file_date) AS last_listed,
           count(DISTINCT fn) AS out_of_network_files
    FROM counted WHERE {sql.IS_NPI} GROUP BY npi"""


def network_provider_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the providers that joined, left or stayed in each network between consecutive files."""
    return providers.network_provider_churn(table(spark, data_dir, "stored_providers"))


NETWORK_PROVIDER_CHURN_SQL = f"""
    WITH rosters AS (
        SELECT network, file_date, list_distinct([npi FOR npi IN flatten(list(npi_lst)) IF {sql.IS_NPI}]) AS roster
        FROM ({sql.PUBLISHED_PROVIDERS}) WHERE network IS NOT NULL AND file_date IS NOT NULL
        GROUP BY network, file_date),
    paired AS (
        SELECT *, lag(file_date) OVER months AS previous_date, lag(roster) OVER months AS earlier FROM rosters
        WINDOW months AS (PARTITION BY network ORDER BY file_date))
    SELECT network, file_date, previous_date, len(roster) - stayed AS npis_joined, len(earlier) - stayed AS npis_left,
           stayed AS npis_stayed
    FROM (SELECT *, len(list_intersect(roster, earlier)) AS stayed FROM paired WHERE previous_date IS NOT NULL)"""


def network_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of networks whose contracted TINs have a Jaccard similarity of at least 0.5."""
    return providers.network_overlap(table(spark, data_dir, "stored_providers"))


NETWORK_OVERLAP_SQL = f"""
    WITH latest AS (
        SELECT DISTINCT network, tin_value FROM ({sql.PUBLISHED_PROVIDERS}) WHERE network IS NOT NULL
        QUALIFY file_date = max(file_date) OVER (PARTITION BY network)),
    members AS (SELECT *, count(*) OVER (PARTITION BY network) AS tins FROM latest WHERE {sql.USABLE_TIN})
    SELECT a.network AS network_a, b.network AS network_b, a.tins AS tins_a, b.tins AS tins_b,
           count(*) AS shared_tins, count(*) / (a.tins + b.tins - count(*)) AS jaccard
    FROM members a JOIN members b ON a.tin_value = b.tin_value AND a.network < b.network
    GROUP BY 1, 2, 3, 4 HAVING jaccard >= 0.5"""


def approx_employer_provider_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct in-network providers per employer and month."""
    return providers.approx_employer_provider_counts(
        *read_tables(spark, data_dir, "stored_toc", "stored_providers")
    )


_LEAST_REACHABLE = """
    edges AS (SELECT DISTINCT x.node AS a, y.node AS b FROM links x JOIN links y USING (link)),
    reach(node, other) AS (
        SELECT DISTINCT node, node FROM links UNION SELECT b, other FROM reach JOIN edges ON node = a AND other < b),
    labels AS (SELECT node, min(other) AS label FROM reach GROUP BY node)"""


def provider_organizations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tax entities into organizations using connected components over shared NPIs."""
    return providers.provider_organizations(table(spark, data_dir, "stored_providers"))


PROVIDER_ORGANIZATIONS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT tin_value AS node, CASE WHEN {sql.IS_NPI} THEN npi END AS link
        FROM (SELECT tin_value, unnest(list_append(npi_lst, '')) AS npi FROM stored_providers WHERE {sql.USABLE_TIN})),
    {_LEAST_REACHABLE}
    SELECT node AS tin_value, label AS organization, organization_tins, organization_npis
    FROM labels JOIN (
        SELECT label, count(DISTINCT node) AS organization_tins, count(DISTINCT link) AS organization_npis
        FROM labels JOIN links USING (node) GROUP BY label) USING (label)"""


def resolve_employers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve employers across name changes using connected components over shared plan IDs."""
    return providers.resolve_employers(table(spark, data_dir, "stored_toc"))


RESOLVE_EMPLOYERS_SQL = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT employer AS node, nullif(plan_id, '') AS link, date FROM stored_toc WHERE employer IS NOT NULL),
    {_LEAST_REACHABLE}
    SELECT node AS employer, label AS employer_group, group_size, latest_name
    FROM labels JOIN (
        SELECT label, count(DISTINCT node) AS group_size,
               first(node ORDER BY date DESC NULLS LAST, node DESC) AS latest_name
        FROM labels JOIN links USING (node) GROUP BY label) USING (label)"""
