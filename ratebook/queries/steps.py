"""Individual load steps exposed as queries, for inspecting each step's output on a full dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions.elements import get_structure_files
from ratebook.functions.names import ALLOWED_AMOUNTS, IN_NETWORK, TOC
from ratebook.operators import (
    allowed_amounts,
    in_network,
    ledger,
    manifests,
    selection,
    toc,
)
from ratebook.plans import loads
from ratebook.plans.downloads import get_processed_sources
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import (
    EMPLOYER,
    INSURER,
    STORAGE,
    read_files_of_kind,
    stringify_array_columns,
    create_warehouse,
    table,
)
from ratebook.sources import files
from ratebook.sources.documents import read_allowed_amounts, read_in_network, read_toc
from ratebook.sources.pieces import is_covered_by_other_chunks


def read_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the stored table of contents to a warehouse and read it back the way file selection jobs do."""
    target = create_warehouse(spark, data_dir).toc
    target.append(table(spark, data_dir, "stored_toc"))
    return target.read()


READ_TABLE_SQL = "SELECT * FROM stored_toc"


def append_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append all published tables of contents to the stored table without replacing existing rows."""
    target = create_warehouse(spark, data_dir, "stored_toc").toc
    target.append(flatten_toc(spark, data_dir))
    return target.read()


APPEND_TABLE_SQL = (
    f"SELECT * FROM stored_toc UNION ALL SELECT * EXCLUDE (url) FROM ({sql.TOC_ROWS})"
)


def latest_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest manifest, which the load jobs use as input."""
    return manifests.get_latest_manifest(table(spark, data_dir, "manifest_lines"))


LATEST_MANIFEST_SQL = f"{sql.RANKED_MANIFESTS} LIMIT 1"


def flatten_toc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten all valid tables of contents, whether or not a manifest lists them."""
    documents = read_toc(read_files_of_kind(spark, data_dir, TOC))
    return toc.flatten_toc(documents.parts(), documents.fans_out)


FLATTEN_TOC_SQL = f"SELECT * EXCLUDE (url) FROM ({sql.TOC_ROWS})"


def structure_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per in-network or allowed-amount file in each reporting structure."""
    parts = (
        read_toc(read_files_of_kind(spark, data_dir, TOC))
        .parts()
        .filter(~is_covered_by_other_chunks("in_network_files"))
    )
    structures = parts.withColumn("structure", F.explode("reporting_structure"))
    return structures.select(
        F.col("file_name").alias("url"),
        F.inline(get_structure_files(F.col("structure"))),
    )


STRUCTURE_FILES_SQL = f"""
    SELECT url, file ->> 'description' AS description, file ->> 'location' AS location
    FROM (SELECT url, unnest(files) AS file FROM ({sql.TOC_STRUCTURES}))"""


def plan_file_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (plan, file) pair within each reporting structure."""
    documents = read_toc(read_files_of_kind(spark, data_dir, TOC))
    structures = documents.parts().select(
        F.col("file_name").alias("url"), F.inline("reporting_structure")
    )
    return toc.explode_plan_file_pairs(structures, documents.fans_out)


PLAN_FILE_PAIRS_SQL = f"""
    SELECT url, plan_name, plan_id, plan_id_type, plan_market_type, description, location FROM ({sql.TOC_ROWS})"""


def distinct_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct URLs listed in the stored table of contents."""
    return selection.get_distinct_locations(table(spark, data_dir, "stored_toc"))


DISTINCT_LOCATIONS_SQL = (
    "SELECT DISTINCT location FROM stored_toc WHERE location IS NOT NULL"
)


def in_network_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listed URLs of gzip in-network files."""
    return selection.filter_in_network_urls(distinct_locations(spark, data_dir)).select(
        "location"
    )


IN_NETWORK_URLS_SQL = (
    f"{DISTINCT_LOCATIONS_SQL} AND contains(location, '_in-network-rates.json.gz')"
)


def allowed_amount_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed URLs of gzipped allowed-amount files."""
    return selection.filter_allowed_amount_urls(
        distinct_locations(spark, data_dir)
    ).select("location")


ALLOWED_AMOUNT_URLS_SQL = (
    f"{DISTINCT_LOCATIONS_SQL} AND contains(location, '_allowed-amounts.json.gz')"
)


def in_network_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """The local names and keys of all listed compressed in-network files."""
    listed_files = selection.with_file_names(distinct_locations(spark, data_dir))
    return (
        selection.filter_in_network_files(listed_files)
        .select("file_name", "source")
        .distinct()
    )


IN_NETWORK_NAMES_SQL = f"""
    SELECT DISTINCT file_name, source FROM ({sql.LISTINGS}) WHERE contains(source, '_in-network-rates.json')"""


def for_employer(
    spark: SparkSession, data_dir: str, employer: str = EMPLOYER
) -> DataFrame:
    """Filter the table of contents by employer."""
    return toc.filter_by_employer(table(spark, data_dir, "stored_toc"), employer)


FOR_EMPLOYER_SQL = f"SELECT * FROM stored_toc WHERE contains(employer, '{EMPLOYER}')"


def employer_files(
    spark: SparkSession, data_dir: str, employer: str = EMPLOYER
) -> DataFrame:
    """The in-network files that one employer's plans use."""
    return selection.get_employer_files(table(spark, data_dir, "stored_toc"), employer)


EMPLOYER_FILES_SQL = f"{IN_NETWORK_NAMES_SQL} AND contains(employer, '{EMPLOYER}')"


def missing_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listed files of any kind that have not been downloaded, decompressed or loaded."""
    warehouse = create_warehouse(
        spark, data_dir, "landing_files", "in_network_documents", "ingest_ledger"
    )
    listed_files = (
        selection.with_file_names(distinct_locations(spark, data_dir))
        .select("file_name", "source")
        .distinct()
    )
    return selection.find_missing_files(
        listed_files, warehouse.landed_files(), get_processed_sources(warehouse)
    ).select("file_name")


MISSING_FILES_SQL = f"""
    SELECT DISTINCT file_name FROM ({sql.LISTINGS})
    WHERE file_name NOT IN ({sql.LANDED}) AND source NOT IN ({sql.UNZIPPED}) AND source NOT IN ({sql.COMPLETED})"""


def pending_in_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending download requests for in-network files."""
    warehouse = create_warehouse(
        spark,
        data_dir,
        "stored_toc",
        "landing_files",
        "in_network_documents",
        "ingest_ledger",
    )
    processed_sources = get_processed_sources(warehouse)
    requests = selection.get_pending_in_network_requests(
        warehouse.toc.read(), warehouse.landed_files(), processed_sources, STORAGE
    )
    return requests.select("url", "file_name")


PENDING_IN_NETWORK_SQL = f"SELECT url, file_name FROM ({sql.PENDING_IN_NETWORK})"


def pending_allowed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending download requests for allowed-amount files."""
    warehouse = create_warehouse(
        spark, data_dir, "stored_toc", "landing_files", "ingest_ledger"
    )
    completed_sources = ledger.get_completed_sources(warehouse.ledger.read())
    requests = selection.get_pending_allowed_amount_requests(
        warehouse.toc.read(), warehouse.landed_files(), completed_sources, STORAGE
    )
    return requests.select("url", "file_name")


PENDING_ALLOWED_AMOUNTS_SQL = (
    f"SELECT url, file_name FROM ({sql.PENDING_ALLOWED_AMOUNTS})"
)


def pending_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many in-network files are still to be fetched."""
    return selection.pending_count(pending_in_network(spark, data_dir))


PENDING_COUNT_SQL = f"SELECT count(*) AS pending_files FROM ({sql.PENDING_IN_NETWORK})"


def with_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ``source`` lineage key for each landed or decompressed file."""
    local_files = files.union_batches(
        table(spark, data_dir, "landing_files"),
        table(spark, data_dir, "in_network_documents"),
    )
    return files.with_lineage(local_files).select("file_name", "source")


WITH_LINEAGE_SQL = f"""
    SELECT file_name, CASE WHEN ends_with(file_name, '.json') THEN file_name ELSE {sql.stem("file_name")} END AS source
    FROM landing_files UNION ALL SELECT file_name, file_name FROM in_network_documents"""


def flatten_provider_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider rows of the unzipped in-network files, without storing them."""
    return stringify_array_columns(
        in_network.flatten_provider_references(_read_in_network_parts(spark, data_dir))
    )


FLATTEN_PROVIDER_REFERENCES_SQL = sql.PROVIDER_ROWS


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The provider rows of the unzipped and of the still packed in-network files together, repeats kept."""
    compressed_files = create_warehouse(spark, data_dir, "landing_files").landed_files(
        IN_NETWORK
    )
    batches = (
        _read_in_network_parts(spark, data_dir),
        read_in_network(compressed_files).parts(),
    )
    return stringify_array_columns(
        files.union_batches(*map(in_network.flatten_provider_references, batches))
    )


def flatten_in_network_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate rows of the unzipped in-network files, without storing them."""
    documents = read_in_network(read_files_of_kind(spark, data_dir, IN_NETWORK))
    return in_network.flatten_in_network_rates(documents.parts(), documents.fans_out)


FLATTEN_IN_NETWORK_RATES_SQL = sql.RATE_ROWS


def price_provider_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every (price, provider reference) pair within each negotiated rate."""
    documents = read_in_network(read_files_of_kind(spark, data_dir, IN_NETWORK))
    pairs = in_network.explode_price_provider_pairs(
        in_network.negotiated_rates(documents.parts()), documents.fans_out
    )
    return pairs.select(
        "source",
        "billing_code",
        "negotiated_type",
        "negotiated_rate",
        "provider_reference",
    )


PRICE_PROVIDER_PAIRS_SQL = f"""
    SELECT source, billing_code, negotiated_type, negotiated_rate, provider_reference FROM ({sql.RATE_ROWS})"""


def allowed_amount_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the table of contents rows that reference a plan's out-of-network allowed-amount file."""
    return toc.filter_allowed_amount_entries(table(spark, data_dir, "stored_toc"))


ALLOWED_AMOUNT_ENTRIES_SQL = (
    "SELECT * FROM stored_toc WHERE description = 'allowed amount file'"
)


def plan_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all candidate plans for each allowed-amount file, before deduplication."""
    return toc.select_plan_metadata(allowed_amount_entries(spark, data_dir))


PLAN_METADATA_SQL = f"""
    SELECT source AS fn, date, filename, {sql.PLAN_COLUMNS}
    FROM ({sql.LISTINGS}) WHERE description = 'allowed amount file'"""


def flatten_allowed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the landed allowed-amount files into payment rows, without plan metadata."""
    parts = read_allowed_amounts(
        read_files_of_kind(spark, data_dir, ALLOWED_AMOUNTS)
    ).parts()
    return stringify_array_columns(
        allowed_amounts.flatten_allowed_amounts(parts, INSURER)
    )


def attach_plan_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the stored payment rows to their file's latest plan in the current table of contents."""
    plans = toc.get_latest_plan_per_file(table(spark, data_dir, "stored_toc"))
    payments = table(spark, data_dir, "stored_amounts").drop(*plans.drop("fn").columns)
    return stringify_array_columns(
        allowed_amounts.attach_plan_metadata(payments, plans)
    )


ATTACH_PLAN_METADATA_SQL = f"""
    SELECT * REPLACE ({sql.join_array("npi_lst")} AS npi_lst, {sql.join_array("service_code_lst")} AS service_code_lst)
    FROM (SELECT * EXCLUDE ({sql.PLAN_COLUMNS}) FROM stored_amounts) LEFT JOIN ({sql.FILE_PLANS}) USING (fn)"""


def bad_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed allowed-amount files that cannot be loaded, with the reason for each."""
    return ledger.bad_files(
        read_allowed_amounts(
            read_files_of_kind(spark, data_dir, ALLOWED_AMOUNTS), keep={}
        ).files
    )


def completed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the landed allowed-amount files that a load would mark as completed."""
    landed_files = read_files_of_kind(spark, data_dir, ALLOWED_AMOUNTS).select(
        "file_name", "size_bytes"
    )
    return ledger.get_completed_files(landed_files, bad_files(spark, data_dir))


def ingest_new_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landed price file not marked as completed in the ledger and return each file's outcome."""
    warehouse = create_warehouse(
        spark, data_dir, "landing_files", "ingest_ledger", "stored_toc"
    )
    return loads.ingest_new_files(warehouse, INSURER)


def _read_in_network_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_in_network(read_files_of_kind(spark, data_dir, IN_NETWORK)).parts()
