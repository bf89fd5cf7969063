"""The record rules once more in DuckDB SQL, as the building blocks of the test statements.

Each ``sql`` module states what its package's queries return, in the most direct way and with no
regard for scale. Jobs never run these; the tests compare every query with its statement.
"""


def utc_date(timestamp: str) -> str:
    """The UTC day of an instant, whatever the connection's time zone."""
    return f"(DATE '1970-01-01' + CAST(floor(epoch_us({timestamp}) / 86400000000) AS INTEGER))"


def stamp_date(stamp: str) -> str:
    """The date that a ``yyMMdd`` stamp names, or null."""
    return f"""CASE WHEN regexp_full_match({stamp}, '[0-9]{{6}}')
        THEN CAST(try_strptime('20' || {stamp}, '%Y%m%d') AS DATE) END"""


def json_integer(value: str) -> str:
    """A JSON value if it is an integer of 64 bits."""
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT')
        THEN TRY_CAST(({value}) ->> '$' AS BIGINT) END"""


def json_number(value: str) -> str:
    """A JSON value if it is a number."""
    return f"""CASE WHEN json_type({value}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
        THEN TRY_CAST(({value}) ->> '$' AS DOUBLE) END"""


def json_floor(value: str) -> str:
    """A JSON value, taken down to a whole number, if it is a number."""
    return f"coalesce({json_integer(value)}, TRY_CAST(floor({json_number(value)}) AS BIGINT))"


def _decode_text(text: str) -> str:
    for reference, code in {
        "nbsp": 160,
        "#39": 39,
        "quot": 34,
        "lt": 60,
        "gt": 62,
        "amp": 38,
    }.items():
        text = f"replace({text}, '&{reference};', chr({code}))"
    return text


BASE_NAME_EXPR = "regexp_extract(object_name, '[^/]*$')"

# Good for markup as a browser writes it. Irregular markup is tested against an HTML parser.
PAGES_CTES = rf"""
visible_pages AS (
    SELECT *, regexp_replace(
        html, '(?is)<!--.*?-->|<script\b.*?</script>|<style\b.*?</style>', '', 'g') AS visible
    FROM search_pages),
scanned_pages AS (
    SELECT * EXCLUDE (visible),
        list_transform(
            regexp_extract_all(visible, '<a\s(?:(?:[^>"]|"[^"]*")*?\s)?href="([^"]*)"', 1),
            lambda href: {_decode_text("href")}) AS hrefs,
        list_transform(
            regexp_extract_all(visible, '(?s)<h3\b[^>]*>(.*?)(?:</h3>|$)', 1),
            lambda heading: {_decode_text("regexp_replace(heading, '<[^>]*>', '', 'g')")}) AS headings
    FROM visible_pages),
parsed_pages AS (
    SELECT *,
        [TRY_CAST(regexp_extract(href, '[0-9]+') AS BIGINT) FOR href IN hrefs
            IF starts_with(href, '/en/d')
            AND TRY_CAST(regexp_extract(href, '[0-9]+') AS BIGINT) IS NOT NULL] AS ids,
        [{{'currency': coalesce(
              nullif(regexp_extract(heading, '(CHF|EUR)[\s\x{{A0}}]*[0-9]', 1), ''),
              regexp_extract(heading, 'CHF|EUR')),
          'price': TRY_CAST(regexp_replace(regexp_extract(heading,
              '(?:CHF|EUR)[\s\x{{A0}}]*([0-9]+(?:[,.''’ \x{{A0}}][0-9]{{3}})*)', 1),
              '[^0-9]', '', 'g') AS BIGINT)}}
            FOR heading IN headings IF regexp_matches(heading, 'CHF|EUR')] AS prices,
        list_max([TRY_CAST(regexp_extract(href, 'pn=([0-9]+)', 1) AS INTEGER) FOR href IN hrefs])
            AS last_linked_page,
        {utc_date("modified_at")} AS run_date
    FROM scanned_pages),
sightings AS (
    SELECT run_date, search_date, city, radius, page_no, file_path,
        generate_subscripts(ids, 1) AS pos, unnest(ids) AS id, unnest(prices, recursive := true)
    FROM parsed_pages WHERE len(ids) = len(prices)),
snapshots AS (
    SELECT * FROM sightings
    QUALIFY row_number() OVER (PARTITION BY run_date, id
        ORDER BY city DESC, radius DESC, page_no DESC, file_path DESC, pos DESC) = 1)
"""

DOCUMENTS_CTES = f"""
parsed_objects AS (
    SELECT *, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS document
    FROM raw_documents),
stamped_objects AS (
    SELECT *, document -> 'propertyDetails' AS details,
        {json_integer("details -> 'id'")} AS id,
        CASE WHEN json_type(details -> 'searchDate') = 'VARCHAR'
            THEN details ->> 'searchDate' END AS stamp,
        {stamp_date("stamp")} AS search_date
    FROM parsed_objects),
judged_objects AS (
    SELECT *, CASE
        WHEN NOT ends_with(object_name, '.gz') THEN 'not_gz'
        WHEN json_type(document) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
        WHEN json_type(details) IS DISTINCT FROM 'OBJECT' THEN 'no_details'
        WHEN id IS NULL THEN 'no_id'
        WHEN search_date IS NULL THEN 'bad_date'
        ELSE 'ok' END AS verdict
    FROM stamped_objects),
usable AS (
    SELECT *, details ->> 'searchCity' AS city, details ->> 'searchRadius' AS radius,
        details ->> 'currency' AS currency,
        {json_floor("details -> 'normalizedPrice'")} AS price,
        {json_number("details -> 'surface'")} AS surface,
        row_number() OVER (ORDER BY search_date, city NULLS FIRST, radius NULLS FIRST, object_name)
            AS recency
    FROM judged_objects WHERE verdict = 'ok'),
newest_documents AS (
    SELECT * FROM usable QUALIFY recency = max(recency) OVER (PARTITION BY id)),
daily_documents AS (
    SELECT * FROM usable QUALIFY recency = max(recency) OVER (PARTITION BY id, search_date)),
monthly_documents AS (
    SELECT *, CAST(date_trunc('month', search_date) AS DATE) AS month_start FROM usable
    QUALIFY recency = max(recency) OVER (PARTITION BY id, month_start))
"""

LISTINGS_CTES = """
stored AS (
    SELECT COLUMNS('^propertydetails_(.*)') AS '\\1' FROM property_table),
listings AS (
    SELECT *, searchcity AS city, normalizedprice AS price,
        address_geo_lat AS lat, address_geo_lon AS lon
    FROM stored WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY searchdate DESC, searchcity DESC, searchradius DESC, propertyid DESC) = 1),
offers AS (
    SELECT *, price / surface AS ppm2 FROM listings
    WHERE currency = 'CHF' AND price > 0 AND surface > 0)
"""

STAGED_CTES = """
flat_staged AS (
    SELECT object_name, d.category AS propertydetails_category,
        d.currency AS propertydetails_currency, d.description AS propertydetails_description,
        d.floor AS propertydetails_floor, d.id AS propertydetails_id,
        d.normalizedprice AS propertydetails_normalizedprice,
        d.propertyid AS propertydetails_propertyid, d.rooms AS propertydetails_rooms,
        d.searchcity AS propertydetails_searchcity, d.searchdate AS propertydetails_searchdate,
        d.searchradius AS propertydetails_searchradius, d.surface AS propertydetails_surface,
        d.tags AS propertydetails_tags, d.title AS propertydetails_title,
        d.yearbuilt AS propertydetails_yearbuilt,
        d.address.street AS propertydetails_address_street,
        d.address.zip AS propertydetails_address_zip,
        d.energy.heating AS propertydetails_energy_heating,
        d.energy.label AS propertydetails_energy_label,
        d.address.geo.lat AS propertydetails_address_geo_lat,
        d.address.geo.lon AS propertydetails_address_geo_lon,
        viewdata.viewdataweb.webview.language AS viewdata_viewdataweb_webview_language
    FROM (SELECT *, propertydetails AS d FROM staged_documents)),
newest_staged AS (
    FROM (SELECT object_name, propertydetails AS d FROM staged_documents) WHERE d.id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY d.id ORDER BY d.searchdate DESC NULLS LAST,
        d.searchcity DESC NULLS LAST, d.searchradius DESC NULLS LAST, object_name DESC) = 1)
"""

SCRAPES_CTES = """
daily_records AS (
    SELECT *, last_normalized_price AS price FROM scraped_listings
    QUALIFY row_number() OVER (PARTITION BY id, search_date
        ORDER BY scraped_at DESC, city DESC, radius DESC) = 1),
latest_snapshot AS (
    SELECT * FROM daily_records WHERE search_date = (SELECT max(search_date) FROM daily_records)),
compared AS (
    SELECT s.id, s.city, s.radius, s.price, CASE
        WHEN count(t.propertydetails_id) = 0 THEN 'new'
        WHEN bool_or(t.propertydetails_normalizedprice IS NULL) THEN 'stored_price_null'
        WHEN bool_or(t.propertydetails_normalizedprice IS DISTINCT FROM s.price)
            THEN 'price_changed' END AS change_type
    FROM latest_snapshot s LEFT JOIN property_table t ON t.propertydetails_id = s.id
    GROUP BY s.id, s.city, s.radius, s.price)
"""

REQUESTS_CTES = f"""
attempts AS (
    SELECT * FROM api_responses
    QUALIFY row_number() OVER (PARTITION BY id, search_date, city, radius, attempt
        ORDER BY response_id DESC) = 1),
decisions AS (
    SELECT id, search_date, city, radius, CASE
        WHEN a.status_code < 400 THEN 'ok'
        WHEN a.status_code = 503 AND b.status_code < 400 THEN 'ok_after_retry'
        WHEN a.status_code = 503 THEN 'retry_failed'
        ELSE 'failed' END AS outcome,
        CASE WHEN a.status_code = 503 THEN coalesce(b.response_id, a.response_id)
            ELSE a.response_id END AS response_id
    FROM (SELECT DISTINCT id, search_date, city, radius FROM attempts)
    LEFT JOIN (FROM attempts WHERE attempt = 1) a USING (id, search_date, city, radius)
    LEFT JOIN (FROM attempts WHERE attempt = 2) b USING (id, search_date, city, radius)),
requests AS (
    SELECT d.*, status_code, starts_with(outcome, 'ok') AS fetched,
        CASE WHEN fetched AND json_valid(body) THEN CAST(body AS JSON) -> 'propertyDetails' END
            AS details,
        {json_integer("details -> 'id'")} AS api_id,
        {json_floor("details -> 'normalizedPrice'")} AS api_price
    FROM decisions d LEFT JOIN attempts USING (response_id))
"""
