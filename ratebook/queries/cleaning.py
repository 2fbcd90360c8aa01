"""Queries that show each cleaning rule's input and output across a dataset, for reviewing a new insurer's files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratebook.functions import fields, identifiers, names, urls
from ratebook.operators.selection import get_distinct_locations
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import (
    STORAGE,
    read_files_of_kind,
    stringify_array_columns,
    table,
)
from ratebook.sources.documents import (
    OK,
    read_allowed_amounts,
    read_in_network,
    read_toc,
)
from ratebook.sources.pieces import is_covered_by_other_chunks

_URLS = "(SELECT DISTINCT line AS url FROM manifest_lines)"
_LOCATIONS = "(SELECT DISTINCT location FROM stored_toc WHERE location IS NOT NULL)"


def url_file_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the file name from each distinct manifest URL."""
    manifest_urls = (
        table(spark, data_dir, "manifest_lines")
        .select(F.col("line").alias("url"))
        .distinct()
    )
    return manifest_urls.withColumn("filename", urls.url_file_name("url"))


URL_FILE_NAME_SQL = f"SELECT url, {sql.base_name('url')} AS filename FROM {_URLS}"


def file_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the publication date from the file name of each manifest URL."""
    return url_file_name(spark, data_dir).withColumn(
        "date", names.file_date("filename")
    )


FILE_DATE_SQL = (
    f"SELECT *, {sql.file_date('filename')} AS date FROM ({URL_FILE_NAME_SQL})"
)


def file_employer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the employer from the file name of each manifest URL."""
    return url_file_name(spark, data_dir).withColumn(
        "employer", names.file_employer("filename")
    )


FILE_EMPLOYER_SQL = (
    f"SELECT *, string_split(filename, '_')[2] AS employer FROM ({URL_FILE_NAME_SQL})"
)


def query_param(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract and decode the folder and file query parameters of each TOC location."""
    return _read_locations(spark, data_dir).withColumns(
        {key: urls.query_param("location", key) for key in ("fd", "fn")}
    )


QUERY_PARAM_SQL = f"""
    SELECT location, {sql.param("location", "fd")} AS fd, {sql.param("location", "fn")} AS fn FROM {_LOCATIONS}"""


def direct_url(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the direct URL to the insurer's storage for each TOC location."""
    url = urls.direct_url(
        F.col("location"), STORAGE.base_url, STORAGE.query, always=True
    )
    return _read_locations(spark, data_dir).withColumn("url", url)


DIRECT_URL_SQL = (
    f"SELECT location, {sql.direct_url('location')} AS url FROM {_LOCATIONS}"
)


def file_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the join key that matches each TOC location to its loaded rows."""
    return _read_locations(spark, data_dir).withColumn(
        "file_key", urls.file_key("location")
    )


FILE_KEY_SQL = (
    f"SELECT location, {sql.file_key('location')} AS file_key FROM {_LOCATIONS}"
)


def ascii_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip non-ASCII characters from each file name on the insurer's host."""
    payer_files = table(spark, data_dir, "payer_files")
    return payer_files.select(
        "remote_name", names.ascii_name("remote_name").alias("ascii_name")
    )


ASCII_NAME_SQL = f"SELECT remote_name, {sql.ascii_only('remote_name')} AS ascii_name FROM payer_files"


def percent_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent-encode each file name on the insurer's host for use in a storage URL."""
    payer_files = table(spark, data_dir, "payer_files")
    return payer_files.select(
        "remote_name", urls.percent_encode("remote_name").alias("encoded")
    )


PERCENT_ENCODE_SQL = f"SELECT remote_name, {sql.percent_encoded('remote_name')} AS encoded FROM payer_files"


def file_stem(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip the last extension from each landed file's name."""
    return table(spark, data_dir, "landing_files").select(
        "file_name", names.file_stem("file_name").alias("stem")
    )


FILE_STEM_SQL = f"SELECT file_name, {sql.stem('file_name')} AS stem FROM landing_files"


def field_or_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reporting entity of each valid table of contents, defaulting missing fields to empty strings."""
    valid_files = read_toc(
        read_files_of_kind(spark, data_dir, names.TOC), keep={}
    ).files.filter(F.col("status") == OK)
    entity_cols = (
        fields.field_or_default(f"reporting_{name}", "").alias(name)
        for name in ("entity_name", "entity_type")
    )
    return valid_files.select(F.col("file_name").alias("url"), *entity_cols)


FIELD_OR_DEFAULT_SQL = f"""
    SELECT url, coalesce(body ->> 'reporting_entity_name', '') AS entity_name,
           coalesce(body ->> 'reporting_entity_type', '') AS entity_type
    FROM ({sql.VALID_TOCS})"""


def truncate_npis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and cleaned NPIs of each in-network provider group."""
    npis = identifiers.truncate_npis("npi").alias("npi_lst")
    return stringify_array_columns(
        _read_provider_groups(spark, data_dir).select(
            "source", F.to_json("npi").alias("published"), npis
        )
    )


def tin_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw TIN and extracted TIN fields of each in-network provider group."""
    tin_cols = identifiers.tin_fields(F.col("tin"))
    return _read_provider_groups(spark, data_dir).select(
        "source", F.to_json("tin").alias("published"), *tin_cols
    )


def clean_tin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized TIN of each out-of-network allowed amount."""
    normalized_tin = identifiers.clean_tin(F.col("tin.value")).alias("tin_value")
    amounts = _read_allowed_amounts(spark, data_dir).filter(
        ~is_covered_by_other_chunks("allowed_amounts")
    )
    return amounts.select("source", F.to_json("tin").alias("published"), normalized_tin)


def clean_npis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized NPIs of each out-of-network provider."""
    payments = _read_allowed_amounts(spark, data_dir).select(
        "source", F.inline("payments")
    )
    providers = payments.select("source", F.inline("providers"))
    npis = identifiers.clean_npis("npi").alias("npi_lst")
    return stringify_array_columns(
        providers.select("source", F.to_json("npi").alias("published"), npis)
    )


def updated_on(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and normalized ``last_updated_on`` date of each valid allowed-amount file."""
    files = read_allowed_amounts(
        read_files_of_kind(spark, data_dir, names.ALLOWED_AMOUNTS), keep={}
    ).files
    raw_date = F.col("last_updated_on")
    return files.filter(F.col("status") == OK).select(
        "source",
        raw_date.alias("published"),
        fields.dashed_date(raw_date).alias("last_updated_on"),
    )


def first_or_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first NPI and place-of-service code of each stored payment."""
    first_value_cols = (
        fields.first_or_null(f"{name}_lst").alias(name)
        for name in ("npi", "service_code")
    )
    return table(spark, data_dir, "stored_amounts").select("fn", *first_value_cols)


FIRST_OR_NULL_SQL = "SELECT fn, npi_lst[1] AS npi, service_code_lst[1] AS service_code FROM stored_amounts"


def join_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each stored payment's place-of-service codes in the format used by the rate table."""
    service_codes = fields.join_codes("service_code_lst").alias("service_code")
    return table(spark, data_dir, "stored_amounts").select("fn", service_codes)


JOIN_CODES_SQL = f"SELECT fn, {sql.join_array('service_code_lst')} AS service_code FROM stored_amounts"


def _read_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_distinct_locations(table(spark, data_dir, "stored_toc"))


def _read_provider_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = read_in_network(
        read_files_of_kind(spark, data_dir, names.IN_NETWORK)
    ).parts()
    return parts.select("source", F.inline("provider_references")).select(
        "source", F.inline("provider_groups")
    )


def _read_allowed_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    parts = read_allowed_amounts(
        read_files_of_kind(spark, data_dir, names.ALLOWED_AMOUNTS)
    ).parts()
    items = parts.select("source", "elsewhere", F.inline("out_of_network"))
    return items.select("source", "elsewhere", F.inline("allowed_amounts"))
