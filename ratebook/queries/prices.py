"""Reports on a dataset's negotiated rates and out-of-network payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebook.analytics import out_of_network, provider_prices, rates
from ratebook.queries import sql_fragments as sql
from ratebook.queries.dataset import EMPLOYER, table, read_tables

EXTRACTED_CODES = (("CPT", "90417"), ("RC", "0731"))


def extract_code_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pull NPI-level prices for chosen billing codes straight from the in-network files."""
    return provider_prices.extract_code_rates(
        table(spark, data_dir, "in_network_documents"), EXTRACTED_CODES
    )


EXTRACT_CODE_RATES_SQL = f"""
    SELECT source, {sql.CODE}, tin_value, left({sql.id_text("id")}, 10) AS npi, min(negotiated_rate) AS min_rate,
           max(negotiated_rate) AS max_rate, count(DISTINCT negotiated_rate) AS distinct_rates
    FROM ({sql.RATE_ROWS}) JOIN (
        SELECT source, provider_group_id AS provider_reference, {sql.id_text("provider -> '$.tin.value'")} AS tin_value,
               unnest(provider -> '$.npi[*]') AS id
        FROM ({sql.PROVIDER_GROUPS})) USING (source, provider_reference)
    WHERE list_contains({[list(code) for code in EXTRACTED_CODES]}, [{sql.CODE}])
      AND negotiated_rate > 0 AND negotiated_type IS DISTINCT FROM 'percentage' AND npi IS NOT NULL
    GROUP BY ALL"""


def employer_npi_prices(
    spark: SparkSession, data_dir: str, employer: str = EMPLOYER
) -> DataFrame:
    """Return the price range per NPI and billing code across one employer's networks."""
    inputs = read_tables(
        spark, data_dir, "stored_toc", "stored_rates", "stored_providers"
    )
    return provider_prices.employer_npi_prices(*inputs, employer)


EMPLOYER_NPI_PRICES_SQL = f"""
    WITH kept AS (
        SELECT source, {sql.network("source")} AS network, {sql.file_date("source")} AS file_date FROM ({sql.LISTINGS})
        WHERE contains(employer, '{EMPLOYER}') AND source IN (SELECT source FROM stored_rates)
          AND network IS NOT NULL AND file_date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY network ORDER BY file_date DESC, source DESC) = 1)
    SELECT npi, {sql.CODE}, min(negotiated_rate) AS min_rate, max(negotiated_rate) AS max_rate,
           count(DISTINCT source) AS source_count
    FROM ({sql.DOLLAR_ROWS}) JOIN kept USING (source)
    JOIN (SELECT source, provider_group_id AS provider_reference, unnest(npi_lst) AS npi FROM stored_providers)
         USING (source, provider_reference)
    WHERE {sql.IS_NPI} GROUP BY ALL"""


def cheapest_providers_per_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the five cheapest tax entities for each billing code and class."""
    return provider_prices.cheapest_providers_per_code(
        *read_tables(spark, data_dir, "stored_rates", "stored_providers")
    )


CHEAPEST_PROVIDERS_PER_CODE_SQL = f"""
    SELECT {sql.CODE}, billing_class, (row_number() OVER (service ORDER BY median_rate, tin_value))::INT AS price_rank,
           tin_value, median_rate, rate_rows, count(*) OVER service AS tin_count
    FROM (SELECT {sql.CODE}, billing_class, tin_value, {sql.exact_quantile("negotiated_rate")} AS median_rate,
                 count(*) AS rate_rows
          FROM ({sql.TIN_ROWS}) GROUP BY ALL)
    WINDOW service AS (PARTITION BY {sql.CODE}, billing_class) QUALIFY price_rank <= 5"""


def provider_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each tax entity's price index relative to market median prices."""
    return provider_prices.provider_price_index(
        *read_tables(spark, data_dir, "stored_rates", "stored_providers")
    )


PROVIDER_PRICE_INDEX_SQL = f"""
    WITH prices AS ({sql.TIN_PRICES})
    SELECT tin_value, count(*) AS code_count, {sql.exact_quantile("price / market")} AS price_index,
           count(*) FILTER (price > market) / count(*) AS share_above
    FROM prices JOIN (SELECT {sql.CODE}, {sql.exact_quantile("price")} AS market FROM prices GROUP BY ALL) USING ({sql.CODE})
    GROUP BY tin_value HAVING count(*) >= 5"""


def rate_statistics_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics of negotiated rates per billing code and class."""
    return rates.rate_statistics_by_code(table(spark, data_dir, "stored_rates"))


RATE_STATISTICS_BY_CODE_SQL = f"""
    SELECT {sql.CODE}, billing_class, count(*) AS rate_rows, count(DISTINCT source) AS source_count,
           min(negotiated_rate) AS min_rate, {sql.exact_quantile("negotiated_rate", 1, 4)} AS p25_rate,
           {sql.exact_quantile("negotiated_rate")} AS median_rate, {sql.exact_quantile("negotiated_rate", 3, 4)} AS p75_rate,
           max(negotiated_rate) AS max_rate, avg(negotiated_rate) AS mean_rate
    FROM ({sql.DOLLAR_ROWS}) GROUP BY ALL"""


def approx_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate monthly rate percentiles per billing code."""
    return rates.approx_rate_percentiles(table(spark, data_dir, "stored_rates"))


def rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rates above eight times or below one eighth of the median for their billing code and class."""
    return rates.rate_outliers(table(spark, data_dir, "stored_rates"))


RATE_OUTLIERS_SQL = f"""
    WITH prices AS (SELECT *, json_array({sql.CODE}, billing_class)::VARCHAR AS service FROM ({sql.DOLLAR_ROWS}))
    SELECT source, provider_reference, {sql.CODE}, billing_class, negotiated_rate, median_rate,
           CASE WHEN negotiated_rate > median_rate THEN 'high' ELSE 'low' END AS direction
    FROM prices JOIN (
        SELECT service, {sql.exact_quantile("negotiated_rate")} AS median_rate FROM prices
        GROUP BY service HAVING count(*) >= 20) USING (service)
    WHERE negotiated_rate > 8 * median_rate OR negotiated_rate < median_rate / 8"""


def frequent_price_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find amounts that occur in at least 0.1% of rate rows, to help identify placeholder prices."""
    return rates.frequent_price_points(table(spark, data_dir, "stored_rates"))


FREQUENT_PRICE_POINTS_SQL = """
    SELECT negotiated_rate, count(*) AS estimated_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM stored_rates WHERE isfinite(negotiated_rate) AND negotiated_type IS DISTINCT FROM 'percentage'
    GROUP BY negotiated_rate QUALIFY 1000 * estimated_rows >= total_rows"""


def rates_by_place_of_service(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each billing code's median rate per place of service with its median office rate."""
    return rates.rates_by_place_of_service(table(spark, data_dir, "stored_rates"))


RATES_BY_PLACE_OF_SERVICE_SQL = f"""
    WITH placed AS (
        SELECT {sql.CODE}, negotiated_rate, unnest(CASE WHEN len(places) > 0 THEN places ELSE [''] END) AS place
        FROM (SELECT *, list_distinct([p FOR p IN string_split(service_code, ';') IF p <> '']) AS places
              FROM ({sql.DOLLAR_ROWS})))
    SELECT *, median_rate / max(median_rate) FILTER (place = '11') OVER (PARTITION BY {sql.CODE}) AS ratio_to_office
    FROM (SELECT {sql.CODE}, place, count(*) AS rate_rows, {sql.exact_quantile("negotiated_rate")} AS median_rate
          FROM placed GROUP BY ALL)"""


def rate_expirations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's rates by status at publication: expired, expiring soon, expiring later or open-ended."""
    return rates.rate_expirations(table(spark, data_dir, "stored_rates"))


RATE_EXPIRATIONS_SQL = f"""
    SELECT source, file_date, count(*) FILTER (expiry IS NULL) AS unreadable,
           count(*) FILTER (expiry = DATE '9999-12-31') AS open_ended, count(*) FILTER (days < 0) AS expired,
           count(*) FILTER (days BETWEEN 0 AND 90) AS expiring, count(*) FILTER (days > 90) AS later,
           min(expiry) FILTER (days >= 0) AS next_expiry
    FROM (SELECT source, {sql.file_date("source")} AS file_date, {sql.dashed_date("expiration_date")} AS expiry,
                 nullif(expiry, DATE '9999-12-31') - file_date AS days
          FROM stored_rates)
    WHERE file_date IS NOT NULL GROUP BY source, file_date"""


def monthly_rate_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prices added, removed, raised or lowered between a network's consecutive files."""
    return rates.monthly_rate_changes(
        *read_tables(spark, data_dir, "stored_rates", "stored_providers")
    )


MONTHLY_RATE_CHANGES_SQL = f"""
    WITH prices AS ({sql.MONTHLY_PRICES}),
    steps AS (
        SELECT *, lag(file_date) OVER (PARTITION BY network ORDER BY file_date) AS previous_date
        FROM (SELECT DISTINCT network, file_date FROM prices) QUALIFY previous_date IS NOT NULL),
    earlier AS (
        SELECT steps.*, tin_value, {sql.CODE}, negotiated_rate AS old_rate
        FROM steps JOIN prices ON steps.network = prices.network AND previous_date = prices.file_date),
    later AS (
        SELECT steps.*, tin_value, {sql.CODE}, negotiated_rate AS new_rate
        FROM steps JOIN prices USING (network, file_date))
    SELECT network, file_date, tin_value, {sql.CODE}, previous_date, old_rate, new_rate,
           CASE WHEN old_rate IS NULL THEN 'added' WHEN new_rate IS NULL THEN 'removed'
                WHEN new_rate > old_rate THEN 'raised' ELSE 'lowered' END AS change
    FROM earlier FULL JOIN later USING (network, file_date, previous_date, tin_value, {sql.CODE})
    WHERE old_rate IS DISTINCT FROM new_rate"""


def billing_code_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the most frequent name and description per billing code across the price tables."""
    return rates.billing_code_dictionary(
        *read_tables(spark, data_dir, "stored_rates", "stored_amounts")
    )


BILLING_CODE_DICTIONARY_SQL = f"""
    WITH pooled AS (
        SELECT {sql.CODE}, is_rate, nullif(trim(name, ' '), '') AS n, nullif(trim(description, ' '), '') AS d
        FROM (SELECT {sql.CODE}, name, description, true AS is_rate FROM stored_rates
              UNION ALL SELECT {sql.CODE}, name, description, false FROM stored_amounts)
        WHERE {sql.HAS_CODE})
    SELECT {sql.CODE}, first(n ORDER BY n_votes DESC, n) AS name, first(d ORDER BY d_votes DESC, d) AS description,
           count(DISTINCT n) AS name_variants, count(*) FILTER (is_rate) AS rate_rows,
           count(*) FILTER (NOT is_rate) AS amount_rows
    FROM (SELECT *, count(n) OVER (PARTITION BY {sql.CODE}, n) AS n_votes,
                 count(d) OVER (PARTITION BY {sql.CODE}, d) AS d_votes FROM pooled)
    GROUP BY {sql.CODE}"""


def rate_summary_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate rates by reporting entity, code type, billing class and negotiated type, with all subtotals."""
    return rates.rate_summary_cube(table(spark, data_dir, "stored_rates"))


_DIMENSIONS = "reporting_entity_name, billing_code_type, billing_class, negotiated_type"
RATE_SUMMARY_CUBE_SQL = f"""
    SELECT grouping({_DIMENSIONS})::INT AS rolled_up, {_DIMENSIONS}, count(*) AS rate_rows,
           count(DISTINCT source) AS source_count, count(price) AS dollar_rows, exp(avg(ln(price))) AS typical_rate
    FROM (SELECT *, CASE WHEN {sql.IS_DOLLAR_ROW} THEN negotiated_rate END AS price FROM stored_rates)
    GROUP BY CUBE ({_DIMENSIONS}) HAVING count(*) > 0"""


def plan_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark each employer plan's negotiated rates against market medians, by month."""
    return rates.plan_price_index(
        *read_tables(spark, data_dir, "stored_toc", "stored_rates")
    )


PLAN_PRICE_INDEX_SQL = f"""
    SELECT employer, plan_id, plan_name, date, count(DISTINCT source) AS source_count, count(*) AS rate_rows,
           exp(avg(ln(negotiated_rate / market))) AS price_index
    FROM ({sql.DOLLAR_ROWS})
    JOIN (SELECT {sql.CODE}, {sql.exact_quantile("negotiated_rate")} AS market FROM ({sql.DOLLAR_ROWS}) GROUP BY ALL)
         USING ({sql.CODE})
    JOIN (SELECT DISTINCT employer, plan_id, plan_name, date, source FROM ({sql.LISTINGS})) USING (source)
    GROUP BY ALL"""


def similar_rate_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all pairs of files with near-duplicate fee schedules, by Jaccard similarity."""
    return rates.similar_rate_files(table(spark, data_dir, "stored_rates"))


SIMILAR_RATE_FILES_SQL = f"""
    WITH schedules AS (
        SELECT *, count(*) OVER (PARTITION BY source) AS size
        FROM (SELECT DISTINCT source, {sql.CODE}, negotiated_rate FROM ({sql.DOLLAR_ROWS})))
    SELECT a.source AS source_a, b.source AS source_b, count(*) AS shared_prices,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM schedules a JOIN schedules b USING ({sql.CODE}, negotiated_rate) WHERE a.source < b.source
    GROUP BY a.source, b.source, a.size, b.size HAVING 9 * count(*) >= 4 * (a.size + b.size)"""


def allowed_amount_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize out-of-network charges and the allowed-to-billed ratio per billing code and reporting entity."""
    return out_of_network.allowed_amount_statistics(
        table(spark, data_dir, "stored_amounts")
    )


ALLOWED_AMOUNT_STATISTICS_SQL = f"""
    SELECT {sql.CODE}, reporting_entity_name, count(*) AS payment_rows,
           count(DISTINCT tin_value) FILTER ({sql.USABLE_TIN}) AS tin_count,
           {sql.exact_quantile("allowed_amount")} AS median_allowed, {sql.exact_quantile("billed_charge")} AS median_billed,
           {sql.exact_quantile("billed_charge", 4, 5)} AS p80_billed, sum(allowed_amount) / sum(billed_charge) AS allowed_share
    FROM ({sql.PAID_ROWS}) GROUP BY ALL"""


def in_versus_out_of_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare negotiated rates with out-of-network allowed and billed amounts for the same service."""
    return out_of_network.in_versus_out_of_network(
        *read_tables(spark, data_dir, "stored_rates", "stored_amounts")
    )


IN_VERSUS_OUT_OF_NETWORK_SQL = f"""
    SELECT coalesce(r.billing_code_type, p.billing_code_type) AS billing_code_type,
           coalesce(r.billing_code, p.billing_code) AS billing_code,
           coalesce(r.billing_class, p.billing_class) AS billing_class,
           coalesce(r.n, 0) AS rate_rows, coalesce(p.n, 0) AS payment_rows,
           median_negotiated, median_allowed, median_billed, median_allowed / median_negotiated AS allowed_to_negotiated
    FROM (SELECT {sql.CODE}, billing_class, count(*) AS n, {sql.exact_quantile("negotiated_rate")} AS median_negotiated
          FROM ({sql.DOLLAR_ROWS}) GROUP BY ALL) r
    FULL JOIN (SELECT {sql.CODE}, billing_class, count(*) AS n, {sql.exact_quantile("allowed_amount")} AS median_allowed,
                      {sql.exact_quantile("billed_charge")} AS median_billed
               FROM ({sql.PAID_ROWS}) GROUP BY ALL) p
         ON r.billing_code_type = p.billing_code_type AND r.billing_code = p.billing_code
         AND r.billing_class IS NOT DISTINCT FROM p.billing_class"""


def balance_billing_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed charges in excess of the allowed amount per employer plan and month."""
    return out_of_network.balance_billing_exposure(
        table(spark, data_dir, "stored_amounts")
    )


BALANCE_BILLING_EXPOSURE_SQL = f"""
    SELECT employer, plan_id, date_trunc('month', last_updated_on)::DATE AS month, count(*) AS payment_rows,
           count(*) FILTER (gap > 0) AS rows_with_gap, sum(billed_charge) AS billed_total, sum(gap) AS gap_total,
           max(gap) AS largest_gap
    FROM (SELECT *, greatest(billed_charge - allowed_amount, 0) AS gap FROM ({sql.PAID_ROWS})) GROUP BY ALL"""


def contracted_providers_paid_out_of_network(
    spark: SparkSession, data_dir: str
) -> DataFrame:
    """Find tax entities paid as out-of-network while listed in one of the same employer's networks."""
    inputs = read_tables(
        spark, data_dir, "stored_amounts", "stored_toc", "stored_providers"
    )
    return out_of_network.contracted_providers_paid_out_of_network(*inputs)


CONTRACTED_PROVIDERS_PAID_OUT_OF_NETWORK_SQL = f"""
    SELECT employer, file_date, tin_value, contracts, count(*) AS payment_rows, sum(billed_charge) AS billed_total,
           sum(allowed_amount) AS allowed_total
    FROM (SELECT *, {sql.file_date("fn")} AS file_date FROM ({sql.PAID_ROWS}) WHERE {sql.USABLE_TIN})
    JOIN (SELECT employer, date AS file_date, tin_value, count(DISTINCT source) AS contracts
          FROM (SELECT DISTINCT employer, date, source FROM ({sql.LISTINGS})) JOIN stored_providers USING (source)
          GROUP BY ALL) USING (employer, file_date, tin_value)
    GROUP BY ALL"""
