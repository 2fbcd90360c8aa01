"""Data quality checks on the loaded tables. Each aggregates its tables to per-file counts before combining them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratebook.functions.fields import join_codes, split_codes
from ratebook.functions.hashing import row_hash
from ratebook.functions.identifiers import has_valid_check_digit, is_well_formed_tin
from ratebook.functions.names import ALLOWED_AMOUNTS, IN_NETWORK, file_stem
from ratebook.functions.urls import file_key
from ratebook.operators.joins import join_lookup
from ratebook.operators.ledger import COMPLETED
from ratebook.operators.prices import rename_provider_join_keys, filter_dollar_rates
from ratebook.operators.similarity import group_identical_sets
from ratebook.plans.warehouse import Warehouse
from ratebook.schemas import BILLING_CODE_KEY, PROVIDER_GROUP
from ratebook.sources.files import union_batches

# Columns that, together with the billing code, identify what a price applies to.
PRICE_TERMS = [
    "billing_class",
    "negotiated_type",
    "service_code",
    "billing_code_modifier",
]


def reconcile_file_loads(warehouse: Warehouse) -> DataFrame:
    """Reconcile file keys across the TOC, landing zone, ledger and tables; ``finding`` holds the load status."""
    toc_counts = (
        warehouse.toc.read().filter(F.isnotnull("location")).groupBy("location").count()
    )
    file_records = union_batches(
        toc_counts.select(file_key("location"), "count").toDF("file_key", "toc_rows"),
        warehouse.rates.read()
        .groupBy("source")
        .count()
        .toDF("file_key", "stored_rows"),
        warehouse.amounts.read().groupBy("fn").count().toDF("file_key", "stored_rows"),
        warehouse.landed_files()
        .select(file_stem("file_name"), F.col("size_bytes") > 0)
        .toDF("file_key", "landed"),
        warehouse.unzipped_files()
        .select("file_name", F.lit(True))
        .toDF("file_key", "unzipped"),
        warehouse.ledger.read()
        .select("fn", F.col("status") == COMPLETED)
        .toDF("file_key", "completed"),
    )
    files = file_records.groupBy("file_key").agg(
        *(
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("toc_rows", "stored_rows")
        ),
        *(
            (F.count_if(name) > 0).alias(name)
            for name in ("landed", "unzipped", "completed")
        ),
    )
    finding = (
        F.when((F.col("stored_rows") > 0) & ~F.col("completed"), "unfinished")
        .when(F.col("toc_rows") == 0, "unlisted")
        .when(F.col("completed"), "loaded")
        .when(F.col("landed") | F.col("unzipped"), "waiting")
        .otherwise("not_downloaded")
    )
    return files.withColumn("finding", finding)


def check_provider_reference_integrity(
    rates: DataFrame, providers: DataFrame
) -> DataFrame:
    """Count, per file, rates that reference an undefined provider group and groups that no rate references."""
    uses_and_definitions = union_batches(
        rates.select(*PROVIDER_GROUP, F.lit(True).alias("is_use")),
        rename_provider_join_keys(providers).select(
            *PROVIDER_GROUP, F.lit(False).alias("is_use")
        ),
    )
    group_usage = uses_and_definitions.groupBy(*PROVIDER_GROUP).agg(
        F.count_if("is_use").alias("uses"), (~F.every("is_use")).alias("defined")
    )
    has_id = F.isnotnull("provider_reference")
    is_dangling = has_id & ~F.col("defined")
    is_defined = has_id & F.col("defined")
    return group_usage.groupBy("source").agg(
        F.sum("uses").alias("rate_rows"),
        F.sum(F.when(~has_id, F.col("uses")).otherwise(0)).alias("null_reference_rows"),
        F.sum(F.when(is_dangling, F.col("uses")).otherwise(0)).alias("dangling_rows"),
        F.count_if(is_dangling).alias("dangling_ids"),
        F.count_if(is_defined).alias("defined_ids"),
        F.count_if(is_defined & (F.col("uses") == 0)).alias("unused_ids"),
    )


def check_identifier_quality(providers: DataFrame, amounts: DataFrame) -> DataFrame:
    """Count malformed TINs, malformed NPIs, NPI check digit failures and valid NPIs per loaded file."""
    combined = union_batches(
        providers.withColumns({"kind": F.lit(IN_NETWORK), "file_key": F.col("source")}),
        amounts.withColumns({"kind": F.lit(ALLOWED_AMOUNTS), "file_key": F.col("fn")}),
    )
    npis = (
        combined.withColumn(
            "good_tin", is_well_formed_tin(F.col("tin_value"), F.col("tin_type"))
        )
        .select(
            "kind",
            "file_key",
            "good_tin",
            F.posexplode_outer("npi_lst").alias("index", "npi"),
        )
        .withColumn("valid", has_valid_check_digit(F.col("npi")))
    )
    is_first_exploded_row = F.zeroifnull("index") == 0
    return npis.groupBy("kind", "file_key").agg(
        F.count_if(is_first_exploded_row).alias("row_count"),
        F.count_if(is_first_exploded_row & ~F.col("good_tin")).alias("bad_tin_rows"),
        F.count_if(F.isnull("index")).alias("rows_without_npi"),
        F.count_if(F.isnotnull("index") & F.isnull("valid")).alias("malformed_npis"),
        F.count_if(~F.col("valid")).alias("bad_check_npis"),
        F.count_if("valid").alias("valid_npis"),
    )


def find_conflicting_rates(rates: DataFrame) -> DataFrame:
    """Find services with multiple prices for the same file and provider group, comparing code lists as sets.

    Conflicts are rare, so rows are prefiltered by key hash and the distinct count runs only on the candidates.
    """
    normalized_codes = {
        name: join_codes(F.sort_array(split_codes(name)))
        for name in ("service_code", "billing_code_modifier")
    }
    key_cols = [*PROVIDER_GROUP, *BILLING_CODE_KEY, *PRICE_TERMS]
    prices = (
        filter_dollar_rates(rates)
        .filter(F.isnotnull("provider_reference"))
        .withColumns(normalized_codes)
    )
    hashed = prices.select(
        *key_cols, "negotiated_rate", F.xxhash64(*key_cols).alias("hash")
    )
    variation_by_hash = hashed.groupBy("hash").agg(
        (F.min("negotiated_rate") < F.max("negotiated_rate")).alias("varies")
    )
    candidates = join_lookup(
        hashed, variation_by_hash.filter("varies").select("hash"), ["hash"]
    )
    rate_stats = candidates.groupBy(*key_cols).agg(
        F.count_distinct("negotiated_rate").alias("distinct_rates"),
        F.min("negotiated_rate").alias("min_rate"),
        F.max("negotiated_rate").alias("max_rate"),
    )
    return rate_stats.filter(F.col("distinct_rates") > 1)


def find_identical_rate_files(rates: DataFrame) -> DataFrame:
    """Group files with identical price sets, using the name that sorts first as each group's canonical source."""
    price_cols = [
        *BILLING_CODE_KEY,
        *PRICE_TERMS,
        "negotiated_rate",
        "provider_reference",
    ]
    hash_cols = {
        "high": row_hash(price_cols, seed=1),
        "low": row_hash(price_cols, seed=2),
    }
    groups = group_identical_sets(
        rates.withColumns(hash_cols).select("source", *hash_cols).distinct(),
        "source",
        list(hash_cols),
    )
    return groups.toDF("source", "distinct_rows", "canonical_source", "group_size")


def sample_rates_for_audit(
    rates: DataFrame, rows_per_file: int, seed: int = 0
) -> DataFrame:
    """Return a uniform sample of each file's distinct rows, with its distinct row count in ``source_rows``.

    Rows are ranked by a 128-bit hash of their values, so sampling is deterministic. Ranking shuffles only the
    hashes, and each task emits just the lowest ones per file.
    """
    hash_cols = {
        "ticket": row_hash(rates.columns, seed),
        "ticket_end": row_hash(rates.columns, ~seed),
    }
    hashed = rates.withColumns(hash_cols)
    distinct_hashes = hashed.select("source", *hash_cols).distinct()
    rank = F.row_number().over(Window.partitionBy("source").orderBy(*hash_cols))
    sampled_hashes = distinct_hashes.withColumn("place", rank).filter(
        F.col("place") <= rows_per_file
    )
    row_counts = distinct_hashes.groupBy("source").agg(
        F.count("*").alias("source_rows")
    )
    sampled_rates = join_lookup(
        hashed,
        sampled_hashes.join(row_counts, "source").select(*hash_cols, "source_rows"),
        list(hash_cols),
    )
    return sampled_rates.select(*rates.columns, "source_rows").distinct()
