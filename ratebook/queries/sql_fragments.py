"""Shared DuckDB expressions and subqueries for the reference SQL."""

from __future__ import annotations

from ratebook.queries.dataset import STORAGE


def base_name(url: str) -> str:
    return f"split_part(string_split({url}, '/')[-1], '?', 1)"


def stem(name: str) -> str:
    return rf"regexp_replace({name}, '(?s)^(.+)\.[^.]+$', '\1')"


def param(url: str, key: str) -> str:
    value = rf"regexp_extract(regexp_extract({url}, '^[^?#]*\?([^#]*)', 1), '(?:^|&){key}=([^&]+)', 1)"
    return f"url_decode(replace(nullif({value}, ''), '+', ' '))"


def remote_name(url: str) -> str:
    return f"coalesce({param(url, 'fn')}, {base_name(url)})"


def ascii_only(text: str) -> str:
    return f"regexp_replace({text}, '[^[:ascii:]]', '', 'g')"


def local_name(url: str) -> str:
    return ascii_only(f"string_split({remote_name(url)}, '/')[-1]")


def file_key(url: str) -> str:
    return stem(local_name(url))


def percent_encoded(text: str) -> str:
    encoded_char = "CASE WHEN contains('?=/:&', c) THEN c ELSE url_encode(c) END"
    return f"array_to_string([{encoded_char} FOR c IN string_split({text}, '')], '')"


def direct_url(url: str) -> str:
    encoded_name = percent_encoded(param(url, "fn"))
    return f"coalesce('{STORAGE.base_url}/' || {param(url, 'fd')} || '/' || {encoded_name} || '?{STORAGE.query}', {url})"


def dashed_date(text: str) -> str:
    return rf"CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d?-\d\d?') THEN try_cast({text} AS DATE) END"


def file_date(name: str) -> str:
    prefix = f"split_part({name}, '_', 1)"
    compact_date = rf"CASE WHEN regexp_full_match({prefix}, '\d{{8}}') THEN try_strptime({prefix}, '%Y%m%d')::DATE END"
    return f"coalesce({dashed_date(prefix)}, {compact_date})"


def network(key: str) -> str:
    return (
        f"CASE WHEN contains({key}, '_') THEN substr({key}, strpos({key}, '_') + 1) END"
    )


def exact_quantile(value: str, numerator: int = 1, denominator: int = 2) -> str:
    """Build an aggregate for the ceil(n * numerator / denominator)-th smallest value (the median by default)."""
    return f"list_sort(list({value}))[({numerator} * count(*) + {denominator - 1}) // {denominator}]"


def id_text(value: str) -> str:
    digits = f"trunc(({value})::DOUBLE)::HUGEINT::VARCHAR"
    return f"CASE json_type({value}) WHEN 'DOUBLE' THEN {digits} ELSE ({value}) ->> '$' END"


def join_array(values: str) -> str:
    return f"coalesce(list_aggregate({values}, 'string_agg', ';'), '')"


def _valid_documents_sql(table: str, types_by_path: dict[str, list[str]]) -> str:
    """Build a query for rows whose body is a JSON object with only the allowed types or null at each path."""
    checks = ["json_type(body) = 'OBJECT'"]
    for path, allowed_types in types_by_path.items():
        type_expr = f"json_type(body, '$.{path}')"
        checks.append(
            f"list_has_all({[*allowed_types, 'NULL']}, {type_expr if '*' in path else f'[{type_expr}]'})"
        )
    return f"SELECT * FROM {table} WHERE CASE WHEN json_valid(body) THEN {' AND '.join(checks)} END"


def _array_path_types(path: str, *element_types: str) -> dict[str, list[str]]:
    return {path: ["ARRAY"]} | (
        {f"{path}[*]": list(element_types)} if element_types else {}
    )


CODE = "billing_code_type, billing_code"
PLAN_COLUMNS = (
    "plan_id, plan_id_type, plan_market_type, employer, entity_name, entity_type"
)
HAS_CODE = "billing_code_type IS NOT NULL AND billing_code IS NOT NULL"
USABLE_TIN = "tin_value NOT IN ('', 'None')"
IS_NPI = "regexp_full_match(npi, '[0-9]{10}')"
IS_DOLLAR_ROW = f"""{HAS_CODE} AND isfinite(negotiated_rate) AND negotiated_rate > 0
    AND negotiated_type IS DISTINCT FROM 'percentage' """
LOCATION_KIND = """CASE WHEN contains(location, '_in-network-rates.json.gz') THEN 'in_network'
    WHEN contains(location, '_allowed-amounts.json.gz') THEN 'allowed_amounts' ELSE 'other' END"""
FILE_KIND = """CASE WHEN ends_with(file_name, 'in-network-rates.json.gz') THEN 'in_network'
    WHEN ends_with(file_name, 'allowed-amounts.json.gz') THEN 'allowed_amounts' ELSE 'other' END"""

COMPLETED = "SELECT fn FROM ingest_ledger WHERE status = 'completed'"
LANDED = "SELECT file_name FROM landing_files WHERE size_bytes > 0"
UNZIPPED = "SELECT file_name FROM in_network_documents"

LISTINGS = f"""
    SELECT *, {LOCATION_KIND} AS kind, {param("location", "fd")} AS folder, {remote_name("location")} AS remote_name,
           {local_name("location")} AS file_name, {file_key("location")} AS source
    FROM stored_toc WHERE location IS NOT NULL"""

FILE_PLANS = f"""
    SELECT source AS fn, {PLAN_COLUMNS} FROM ({LISTINGS}) WHERE description = 'allowed amount file'
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY date DESC NULLS LAST, filename DESC,
        plan_id DESC NULLS LAST, plan_id_type DESC NULLS LAST, plan_market_type DESC NULLS LAST,
        employer DESC NULLS LAST, entity_name DESC NULLS LAST, entity_type DESC NULLS LAST) = 1"""

PENDING_IN_NETWORK = f"""
    SELECT file_name, min({direct_url("location")}) AS url, list(DISTINCT remote_name) AS remote_names
    FROM ({LISTINGS})
    WHERE contains(location, '_in-network-rates.json.gz')
      AND file_name NOT IN ({LANDED}) AND source NOT IN ({UNZIPPED}) AND source NOT IN ({COMPLETED})
    GROUP BY file_name"""

PENDING_ALLOWED_AMOUNTS = f"""
    SELECT file_name, list(DISTINCT remote_name) AS remote_names,
           min(CASE WHEN regexp_matches({param("location", "fn")}, '[^[:ascii:]]') THEN {direct_url("location")}
                    ELSE location END) AS url
    FROM ({LISTINGS})
    WHERE contains(location, '_allowed-amounts.json.gz') AND file_name NOT IN ({LANDED}) AND source NOT IN ({COMPLETED})
    GROUP BY file_name"""

DOLLAR_ROWS = f"SELECT * FROM stored_rates WHERE {IS_DOLLAR_ROW}"

PAID_ROWS = f"""
    SELECT * FROM stored_amounts WHERE {HAS_CODE}
      AND isfinite(billed_charge) AND billed_charge > 0 AND isfinite(allowed_amount) AND allowed_amount > 0"""

PUBLISHED_PROVIDERS = f"""
    SELECT *, {network("source")} AS network, {file_date("source")} AS file_date FROM stored_providers"""

TIN_ROWS = f"""
    SELECT * FROM ({DOLLAR_ROWS}) JOIN (
        SELECT DISTINCT source, provider_group_id AS provider_reference, tin_value, network, file_date
        FROM ({PUBLISHED_PROVIDERS}) WHERE {USABLE_TIN}) USING (source, provider_reference)"""

TIN_PRICES = f"SELECT tin_value, {CODE}, {exact_quantile('negotiated_rate')} AS price FROM ({TIN_ROWS}) GROUP BY ALL"

MONTHLY_PRICES = f"""
    SELECT network, file_date, tin_value, {CODE}, min(negotiated_rate) AS negotiated_rate
    FROM ({TIN_ROWS}) WHERE network IS NOT NULL AND file_date IS NOT NULL GROUP BY ALL"""

RANKED_MANIFESTS = f"""
    SELECT right({stem(base_name("manifest_path"))}, 10) AS stamp, max(manifest_path) AS manifest_path
    FROM manifest_lines GROUP BY 1 ORDER BY stamp DESC"""

LISTED_URLS = f"""
    SELECT line AS url, count(*) AS times_listed FROM manifest_lines
    WHERE manifest_path IN (SELECT manifest_path FROM ({RANKED_MANIFESTS} LIMIT 1)) AND trim(line, ' ') <> ''
    GROUP BY line"""

VALID_TOCS = _valid_documents_sql(
    "toc_documents",
    _array_path_types("reporting_structure", "OBJECT")
    | _array_path_types("reporting_structure[*].reporting_plans", "OBJECT")
    | _array_path_types("reporting_structure[*].in_network_files", "OBJECT")
    | {"reporting_structure[*].allowed_amount_file": ["OBJECT"]},
)

TOC_STRUCTURES = f"""
    SELECT * EXCLUDE (structure), structure -> '$.reporting_plans[*]' AS plans,
           list_concat(structure -> '$.in_network_files[*]',
                       [f FOR f IN [structure -> 'allowed_amount_file'] IF json_type(f) = 'OBJECT']) AS files
    FROM (SELECT url, {base_name("url")} AS filename,
                 coalesce(body ->> 'reporting_entity_name', '') AS entity_name,
                 coalesce(body ->> 'reporting_entity_type', '') AS entity_type,
                 unnest(body -> '$.reporting_structure[*]') AS structure
          FROM ({VALID_TOCS}))"""

TOC_ROWS = f"""
    SELECT url, filename, {file_date("filename")} AS date, string_split(filename, '_')[2] AS employer,
           entity_name, entity_type, plan ->> 'plan_name' AS plan_name, plan ->> 'plan_id' AS plan_id,
           plan ->> 'plan_id_type' AS plan_id_type, plan ->> 'plan_market_type' AS plan_market_type,
           file ->> 'description' AS description, file ->> 'location' AS location
    FROM (SELECT *, unnest(files) AS file FROM (SELECT *, unnest(plans) AS plan FROM ({TOC_STRUCTURES})))"""

_RATES = "in_network[*].negotiated_rates"
_GROUPS = "provider_references[*].provider_groups"
_IN_NETWORK_TYPES = (
    _array_path_types("provider_references", "OBJECT")
    | {"provider_references[*].provider_group_id": ["BIGINT", "UBIGINT"]}
    | _array_path_types(_GROUPS, "OBJECT")
    | _array_path_types(f"{_GROUPS}[*].npi")
    | {f"{_GROUPS}[*].tin": ["OBJECT"]}
    | _array_path_types("in_network", "OBJECT")
    | _array_path_types(_RATES, "OBJECT")
    | _array_path_types(f"{_RATES}[*].provider_references", "BIGINT", "UBIGINT")
    | _array_path_types(f"{_RATES}[*].negotiated_prices", "OBJECT")
    | {
        f"{_RATES}[*].negotiated_prices[*].negotiated_rate": [
            "BIGINT",
            "UBIGINT",
            "DOUBLE",
        ]
    }
    | _array_path_types(f"{_RATES}[*].negotiated_prices[*].service_code")
    | _array_path_types(f"{_RATES}[*].negotiated_prices[*].billing_code_modifier")
)
VALID_IN_NETWORK = _valid_documents_sql("in_network_documents", _IN_NETWORK_TYPES)
VALID_LINKED_DOCUMENTS = _valid_documents_sql("linked_documents", _IN_NETWORK_TYPES)
VALID_GROUP_FILES = _valid_documents_sql(
    "provider_group_files",
    _array_path_types("provider_groups", "OBJECT")
    | _array_path_types("provider_groups[*].npi")
    | {"provider_groups[*].tin": ["OBJECT"]},
)

LOADABLE_IN_NETWORK = f"""
    WITH sound AS MATERIALIZED ({VALID_IN_NETWORK})
    SELECT file_name AS source, body FROM sound
    WHERE len([t FOR t IN json_type(body, '$.{_RATES}[*].provider_references') IF t = 'ARRAY'])
          = len(json_type(body, '$.{_RATES}[*]'))
      AND len([t FOR t IN json_type(body, '$.{_GROUPS}') IF t = 'ARRAY'])
          = len(json_type(body, '$.provider_references[*]'))"""

PROVIDER_GROUPS = f"""
    SELECT source, (reference ->> 'provider_group_id')::BIGINT AS provider_group_id,
           unnest(reference -> '$.provider_groups[*]') AS provider
    FROM (SELECT source, unnest(body -> '$.provider_references[*]') AS reference FROM ({LOADABLE_IN_NETWORK}))"""

PROVIDER_COLUMNS = f"""
    {id_text("provider -> '$.tin.value'")} AS tin_value, provider ->> '$.tin.type' AS tin_type,
    {join_array(f"[left({id_text('npi')}, 10) FOR npi IN json_extract(provider, '$.npi[*]')]")} AS npi_lst"""

PROVIDER_ROWS = (
    f"SELECT {PROVIDER_COLUMNS}, provider_group_id, source FROM ({PROVIDER_GROUPS})"
)


def negotiated_prices(documents_sql: str) -> str:
    """Build a query that flattens documents (``source``, ``body``) to one row per price, keeping ``rate`` as JSON."""
    return f"""
    SELECT * EXCLUDE (price), {join_array("price ->> '$.service_code[*]'")} AS service_code,
           price ->> 'billing_class' AS billing_class,
           {join_array("price ->> '$.billing_code_modifier[*]'")} AS billing_code_modifier,
           price ->> 'negotiated_type' AS negotiated_type, (price ->> 'negotiated_rate')::DOUBLE AS negotiated_rate,
           price ->> 'expiration_date' AS expiration_date, price ->> 'additional_information' AS additional_information
    FROM (SELECT *, unnest(rate -> '$.negotiated_prices[*]') AS price FROM (
        SELECT * EXCLUDE (item), item ->> 'negotiation_arrangement' AS negotiation_arrangement,
               item ->> 'billing_code' AS billing_code, item ->> 'name' AS name, item ->> 'description' AS description,
               item ->> 'billing_code_type' AS billing_code_type,
               item ->> 'billing_code_type_version' AS billing_code_type_version,
               unnest(item -> '$.negotiated_rates[*]') AS rate
        FROM (SELECT source, body ->> 'reporting_entity_name' AS reporting_entity_name,
                     body ->> 'reporting_entity_type' AS reporting_entity_type,
                     unnest(body -> '$.in_network[*]') AS item,
                     generate_subscripts(body -> '$.in_network[*]', 1) AS item_number
              FROM ({documents_sql}))))"""


RATE_ROWS = f"""
    SELECT negotiation_arrangement, service_code, billing_class, billing_code, name, description, billing_code_type,
           billing_code_type_version, billing_code_modifier, negotiated_type, negotiated_rate, expiration_date,
           additional_information, unnest(rate ->> '$.provider_references[*]')::BIGINT AS provider_reference,
           reporting_entity_name, reporting_entity_type, source
    FROM ({negotiated_prices(LOADABLE_IN_NETWORK)})"""
