"""DuckDB reference SQL that produces the expected results for the ingestion and maintenance query tests."""

from listing_lake.records.sql import (
    BASE_NAME_EXPR,
    DOCUMENTS_CTES,
    LISTINGS_CTES,
    PAGES_CTES,
    REQUESTS_CTES,
    SCRAPES_CTES,
    STAGED_CTES,
    json_number,
    stamp_date,
    utc_date,
)

_EXTENTS = f"""{PAGES_CTES},
first_pages AS (
    SELECT * FROM parsed_pages WHERE page_no = 1
    QUALIFY row_number() OVER (PARTITION BY city, radius
        ORDER BY search_date DESC, modified_at DESC, file_path DESC) = 1),
extents AS (
    SELECT base_url, city, radius, search_date AS first_page_date,
        greatest(last_linked_page, 1) AS last_page
    FROM (SELECT DISTINCT * FROM searches) LEFT JOIN first_pages USING (city, radius))
"""

_PAGE_URL = "base_url || city || '?pn=' || page_no || '&r=' || radius || '&map=1'"
_NAME_DATE = stamp_date(f"split_part({BASE_NAME_EXPR}, '_', 2)")

LAST_PAGES = f"""
WITH {_EXTENTS}
SELECT *, base_url || city || '?r=' || radius || '&map=1' AS url FROM extents
"""

PLAN_PAGE_DOWNLOADS = f"""
WITH {_EXTENTS}
SELECT base_url, city, radius, CAST(page_no AS INTEGER) AS page_no, last_page, {_PAGE_URL} AS url,
    '240330_real_estate_data_' || city || '_' || radius || '_km_part_' || page_no || '.html'
        AS file_name
FROM (SELECT *, unnest(generate_series(1, last_page)) AS page_no FROM extents)
"""

RESUME_PAGE_DOWNLOADS = f"""
WITH {PAGES_CTES},
downloads AS (
    SELECT search_date, city, radius, greatest(1, max(page_no), max(last_linked_page)) AS last_page
    FROM parsed_pages GROUP BY ALL),
expected AS (SELECT *, unnest(generate_series(1, last_page)) AS page_no FROM downloads),
saved AS (
    SELECT search_date, city, radius, page_no, max(length(html)) AS longest
    FROM search_pages GROUP BY ALL)
SELECT search_date, city, radius, CAST(page_no AS INTEGER) AS page_no, last_page,
    CASE WHEN longest = 0 THEN 'empty' ELSE 'missing' END AS reason, {_PAGE_URL} AS url
FROM expected
LEFT JOIN saved USING (search_date, city, radius, page_no)
LEFT JOIN (SELECT city, radius, min(base_url) AS base_url FROM searches GROUP BY ALL)
    USING (city, radius)
WHERE coalesce(longest, 0) = 0
"""

EXTRACT_LINKS = f"""
WITH {PAGES_CTES}
SELECT file_path, CAST(generate_subscripts(hrefs, 1) AS INTEGER) AS pos, unnest(hrefs) AS href
FROM parsed_pages
"""

EXTRACT_LISTING_IDS = f"""
WITH {PAGES_CTES}
SELECT file_path, CAST(generate_subscripts(ids, 1) AS INTEGER) AS pos, unnest(ids) AS id
FROM parsed_pages
"""

EXTRACT_PRICES = f"""
WITH {PAGES_CTES}
SELECT file_path, CAST(generate_subscripts(prices, 1) AS INTEGER) AS pos,
    unnest(prices, recursive := true)
FROM parsed_pages
"""

AUDIT_PAGES = f"""
WITH {PAGES_CTES}
SELECT file_path, CAST(len(p.ids) AS INTEGER) AS ids, CAST(len(p.prices) AS INTEGER) AS prices,
    CASE WHEN html = '' THEN 'empty'
        WHEN len(p.ids) + len(p.prices) = 0 THEN 'no_listings'
        WHEN len(p.ids) = len(p.prices) THEN 'ok'
        WHEN len(p.ids) > len(p.prices) THEN 'more_ids' ELSE 'more_prices' END AS verdict,
    last_linked_page
FROM parsed_pages p
"""

DETECT_CHANGES = f"""
WITH {SCRAPES_CTES}
SELECT id, concat(id, '-', price) AS fingerprint, city, radius, price AS last_normalized_price,
    change_type
FROM compared WHERE change_type IS NOT NULL
"""

STORED_FINGERPRINTS = f"""
WITH {SCRAPES_CTES}
SELECT DISTINCT propertydetails_id AS id,
    propertydetails_id || '-' || propertydetails_normalizedprice AS fingerprint
FROM property_table WHERE propertydetails_id IN (SELECT id FROM latest_snapshot)
"""

CHANGED_ID_LISTS = f"""
WITH {SCRAPES_CTES}
SELECT city, radius, count(*) AS listings, count(change_type) AS changed,
    string_agg(id, ', ' ORDER BY id) FILTER (change_type IS NOT NULL) AS changed_ids
FROM compared GROUP BY ALL
"""

REQUEST_BATCHES = f"""
WITH {SCRAPES_CTES}
SELECT id, city, radius, CAST(n // 15 AS INTEGER) AS batch_no, CAST(n % 15 + 1 AS INTEGER) AS slot,
    n // 15 * 60 AS start_second, 'https://api.portal.example/properties/' || id AS url
FROM (SELECT *, row_number() OVER (PARTITION BY city, radius ORDER BY id) - 1 AS n
      FROM compared WHERE change_type IS NOT NULL)
"""

ROUTE_RESPONSES = f"""
WITH {REQUESTS_CTES}
SELECT id, search_date, city, radius, outcome, response_id, status_code FROM requests
"""

RESUME_DETAIL_FETCH = f"""
WITH {SCRAPES_CTES}, {REQUESTS_CTES},
best AS (
    SELECT * FROM requests WHERE search_date >= (SELECT max(search_date) FROM scraped_listings)
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY fetched DESC, search_date DESC, city DESC, radius DESC) = 1)
SELECT id, change_type, coalesce(outcome, 'pending') AS outcome, response_id, api_price,
    coalesce(best.outcome = 'retry_failed', true) AS to_fetch
FROM compared LEFT JOIN best USING (id) WHERE change_type IS NOT NULL
"""

LAND_RAW_ZONE = f"""
SELECT {BASE_NAME_EXPR} AS object_key, object_name AS source_name,
    {utc_date("modified_at")} AS upload_date,
    count(*) OVER (PARTITION BY object_key) AS source_files, body
FROM raw_documents
QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY modified_at DESC, object_name DESC) = 1
"""

REFRESH_STAGING = f"""
SELECT object_name, body FROM raw_documents WHERE split_part({BASE_NAME_EXPR}, '_', 2) = '240201'
"""

LIST_RAW_OBJECTS = f"""
WITH split AS (
    SELECT *, {BASE_NAME_EXPR} AS base_name,
        regexp_extract(base_name, '(?s)^([0-9]+)_([0-9]{{6}})_(.+)_([^_]+)km\\.gz$',
            ['id', 'stamp', 'city', 'radius']) AS parts
    FROM raw_documents),
named AS (
    SELECT *, {stamp_date("parts.stamp")} AS day,
        day IS NOT NULL AND TRY_CAST(parts.id AS BIGINT) IS NOT NULL AS well_formed
    FROM split)
SELECT object_name, base_name, strlen(body) AS size_bytes,
    CASE WHEN well_formed THEN TRY_CAST(parts.id AS BIGINT) END AS id,
    CASE WHEN well_formed THEN day END AS search_date,
    CASE WHEN well_formed THEN parts.city END AS city,
    CASE WHEN well_formed THEN parts.radius END AS radius,
    CAST({utc_date("modified_at")} - search_date AS INTEGER) AS days_late
FROM named
"""

LATE_FILES = f"""
WITH files AS (
    SELECT 'page' AS kind, search_date AS name_date, modified_at FROM search_pages
    UNION ALL SELECT 'document', {_NAME_DATE}, modified_at FROM raw_documents)
SELECT kind, name_date, count(*) AS files, count(*) FILTER (lag > 0) AS late,
    CAST(max(lag) AS INTEGER) AS max_lag_days
FROM (SELECT *, {utc_date("modified_at")} - name_date AS lag FROM files)
WHERE name_date IS NOT NULL GROUP BY ALL
"""

VALIDATE_DOCUMENTS = f"""
WITH {DOCUMENTS_CTES}
SELECT object_name, j.verdict, u.id, u.search_date,
    CASE WHEN u.id IS NOT NULL THEN {json_number("u.details -> 'normalizedPrice'")} IS NOT NULL END
        AS has_price,
    CASE WHEN u.id IS NOT NULL
        THEN CAST(u.details -> 'propertyId' AS VARCHAR) IS NOT DISTINCT FROM '"' || u.id || '"' END
        AS id_matches
FROM judged_objects j LEFT JOIN usable u USING (object_name)
"""

COMPACT_RAW_ZONE = f"""
WITH {DOCUMENTS_CTES}
SELECT search_date, count(*) AS documents, count(DISTINCT id) AS listings,
    CAST(coalesce(sum(price), 0) AS DECIMAL(38, 0)) AS price_sum, min(object_name) AS first_object
FROM usable GROUP BY ALL
"""

FIELDS = """
fields AS (
    SELECT object_name, [key] AS path, document -> ('/' || replace(replace(key, '~', '~0'), '/', '~1'))
        AS value
    FROM (SELECT *, unnest(json_keys(document)) AS key FROM described)
    UNION ALL
    SELECT object_name, list_append(path, key),
        value -> ('/' || replace(replace(key, '~', '~0'), '/', '~1'))
    FROM (SELECT *, unnest(json_keys(value)) AS key FROM fields WHERE json_type(value) = 'OBJECT')),
typed_fields AS (
    SELECT object_name, path, CASE
        WHEN value IS NULL OR json_type(value) = 'NULL' THEN 'null'
        WHEN json_type(value) = 'VARCHAR' THEN 'string'
        WHEN json_type(value) IN ('OBJECT', 'ARRAY', 'BOOLEAN') THEN lower(json_type(value))
        WHEN json_type(value) <> 'DOUBLE' AND TRY_CAST(value ->> '$' AS BIGINT) IS NOT NULL
            THEN 'integer'
        ELSE 'decimal' END AS json_type
    FROM fields)
"""

SCHEMA_DRIFT_REPORT = f"""
WITH RECURSIVE {DOCUMENTS_CTES}, described AS (FROM usable), {FIELDS}
SELECT array_to_string(path, '.') AS field_path, json_type, count(DISTINCT object_name) AS documents,
    min(search_date) AS first_date, max(search_date) AS last_date
FROM typed_fields JOIN usable USING (object_name) GROUP BY ALL
"""

FLATTEN_STAGED_DOCUMENTS = f"WITH {STAGED_CTES} SELECT * FROM flat_staged"

EXPLODE_ARRAYS = """
WITH lists AS (
    SELECT object_name, propertydetails.id AS id, propertydetails.tags AS tags,
        propertydetails.commutetimes.defaultpois.transportations AS stops
    FROM staged_documents),
tags AS (
    SELECT object_name, CAST(generate_subscripts(tags, 1) AS INTEGER) AS tag_pos, unnest(tags) AS tag
    FROM lists),
stops AS (
    SELECT object_name, CAST(generate_subscripts(stops, 1) AS INTEGER) AS stop_pos,
        unnest(stops) AS stop
    FROM lists)
SELECT object_name, id, tag_pos, tag, stop_pos, stop.distance AS stop_distance, stop.name AS stop_name
FROM lists LEFT JOIN tags USING (object_name) LEFT JOIN stops USING (object_name)
"""

_MERGE = f"""{STAGED_CTES},
source AS (SELECT * EXCLUDE (object_name) FROM flat_staged SEMI JOIN newest_staged USING (object_name)),
merged AS (
    SELECT * FROM property_table ANTI JOIN source USING (propertydetails_id)
    UNION ALL BY NAME SELECT * FROM source)
"""

MERGE_INTO_TABLE = f"WITH {_MERGE} SELECT * FROM merged"

FULL_LOAD_TABLE = f"""
WITH {_MERGE} SELECT * FROM property_table WHERE false UNION ALL BY NAME SELECT * FROM source
"""

TABLE_VERSIONS = f"""
WITH {_MERGE},
versions AS (
    SELECT 0 AS version, propertydetails_id AS id, propertydetails_normalizedprice AS price
    FROM property_table
    UNION ALL SELECT 1, propertydetails_id, propertydetails_normalizedprice FROM merged
    UNION ALL SELECT 2, propertydetails_id, propertydetails_normalizedprice FROM merged
    WHERE propertydetails_normalizedprice IS NOT NULL)
SELECT version, count(versions.version) AS table_rows, count(DISTINCT id) AS distinct_ids,
    CAST(coalesce(sum(price), 0) AS DECIMAL(38, 0)) AS price_sum, column_count
FROM (VALUES (0, 21), (1, 23), (2, 23)) AS widths(version, column_count)
LEFT JOIN versions USING (version) GROUP BY ALL
"""

UPDATE_ROWS = f"""
WITH {LISTINGS_CTES}
SELECT id, propertyid, searchdate, searchcity,
    CASE WHEN updated THEN CAST(CAST(normalizedprice AS HUGEINT) * 95 // 100 AS BIGINT)
        ELSE normalizedprice END AS normalizedprice,
    CASE WHEN updated THEN 'CHF' ELSE currency END AS currency, updated
FROM (SELECT *, coalesce(currency = 'EUR' AND normalizedprice > 0, false) AS updated FROM stored)
"""

DELETE_DELISTED = f"""
WITH {LISTINGS_CTES},
recent AS (
    FROM scraped_listings WHERE search_date > (SELECT max(search_date) - 14 FROM scraped_listings))
SELECT id, propertyid, searchdate, searchcity, searchradius, normalizedprice FROM stored s
WHERE id IS NULL OR EXISTS (FROM recent r WHERE r.id = s.id)
    OR NOT EXISTS (FROM recent r WHERE r.city = s.searchcity AND r.radius = s.searchradius)
"""

REPAIR_DUPLICATE_IDS = f"""
WITH {LISTINGS_CTES}
SELECT id, l.propertyid, l.searchdate, l.searchcity, l.searchradius, l.normalizedprice,
    count(*) AS copies,
    bool_or(s.normalizedprice IS DISTINCT FROM l.normalizedprice) AS price_conflict
FROM listings l JOIN stored s USING (id) GROUP BY ALL
"""

PUBLISH_SERVING_TABLE = f"""
WITH {LISTINGS_CTES}
SELECT id, {stamp_date("searchdate")} AS search_date, city, searchradius AS radius, region, tax_rate,
    category, title, price, currency, surface, rooms, floor, yearbuilt AS year_built,
    CASE WHEN price > 0 AND surface > 0 THEN price / surface END AS price_per_m2,
    address_zip AS zip, lat, lon, CAST(to_json(tags) AS VARCHAR) AS tags
FROM listings LEFT JOIN towns USING (city)
"""

FIRST_RUN = f"""{PAGES_CTES}, {REQUESTS_CTES}, {LISTINGS_CTES},
run_pages AS (FROM parsed_pages WHERE run_date = DATE '2024-03-25'),
run_snapshot AS (FROM snapshots WHERE run_date = DATE '2024-03-25'),
run_changes AS (
    SELECT DISTINCT id FROM run_snapshot s LEFT JOIN stored t USING (id)
    WHERE coalesce(t.normalizedprice <> s.price, true)),
run_requests AS (
    FROM requests SEMI JOIN run_changes USING (id) WHERE search_date = DATE '2024-03-25'),
run_documents AS (FROM run_requests WHERE json_type(details) = 'OBJECT'),
run_source AS (
    FROM run_documents WHERE api_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY api_id
        ORDER BY city DESC, radius DESC, id || '_' DESC) = 1),
run_table AS (
    SELECT id, propertyid, normalizedprice, CAST(surface AS DOUBLE) AS surface,
        CAST(NULL AS VARCHAR) AS energy_label, searchdate, searchcity, searchradius, 'kept' AS action
    FROM stored t WHERE NOT EXISTS (FROM run_source s WHERE s.api_id = t.id)
    UNION ALL
    SELECT api_id, CAST(id AS VARCHAR), api_price, {json_number("details -> 'surface'")},
        details ->> '$.energy.label', '240325', city, radius,
        CASE WHEN EXISTS (FROM stored t WHERE t.id = api_id) THEN 'replaced' ELSE 'inserted' END
    FROM run_source)
"""

RUN_COUNTS = f"""
WITH {FIRST_RUN}
SELECT 'pages' AS stage, count(*) AS n FROM run_pages
UNION ALL SELECT 'rejected_pages', count(*) FROM run_pages WHERE len(ids) <> len(prices)
UNION ALL SELECT 'listings', count(*) FROM run_snapshot
UNION ALL SELECT 'changes', count(*) FROM run_changes
UNION ALL SELECT 'requests', count(*) FROM run_requests
UNION ALL SELECT 'documents', count(*) FROM run_documents
UNION ALL SELECT 'merge_rows', count(*) FROM run_source
UNION ALL SELECT 'table_rows', count(*) FROM run_table
"""

TRACE_DAILY_RUN = f"""
WITH {FIRST_RUN},
traced AS (
    SELECT s.id, s.price, (SELECT count(*) FROM run_documents d WHERE d.id = s.id) AS files, CASE
        WHEN count(t.id) = 0 THEN 'new'
        WHEN bool_or(t.normalizedprice IS NULL) THEN 'stored_price_null'
        WHEN bool_or(t.normalizedprice IS DISTINCT FROM s.price) THEN 'price_changed' END AS change_type
    FROM run_snapshot s LEFT JOIN stored t ON t.id = s.id GROUP BY s.id, s.price)
SELECT id, price AS page_price, change_type, files AS raw_files, files AS staged_files, CASE
        WHEN change_type IS NULL THEN 'unchanged'
        WHEN id NOT IN (SELECT id FROM run_requests) THEN 'not_requested'
        WHEN id NOT IN (SELECT id FROM run_requests WHERE fetched) THEN 'request_failed'
        WHEN files = 0 THEN 'bad_body'
        WHEN id NOT IN (SELECT id FROM run_documents WHERE api_id IS NOT NULL) THEN 'no_api_id'
        WHEN id NOT IN (SELECT id FROM run_source) THEN 'superseded'
        WHEN id IN (SELECT id FROM run_source WHERE api_id = id) THEN 'merged'
        ELSE 'merged_as_other' END AS outcome,
    id IN (
        SELECT id FROM run_snapshot s LEFT JOIN run_table t USING (id)
        WHERE coalesce(t.normalizedprice <> s.price, true)) AS request_again
FROM traced
"""

UNDO_FULL_LOAD = f"""
WITH {_MERGE},
versions AS (
    SELECT unnest([0, 2]) AS version, 21 AS column_count, 'bigint' AS floor_type, * FROM property_table
    UNION ALL BY NAME SELECT 1 AS version, 23 AS column_count, 'string' AS floor_type, * FROM source
    UNION ALL BY NAME SELECT 3 AS version, 23 AS column_count, 'string' AS floor_type, * FROM merged)
SELECT version, id, propertyid, searchdate, searchcity, searchradius, normalizedprice, surface, floor,
    energy_label, column_count, floor_type
FROM (SELECT version, column_count, floor_type, COLUMNS('^propertydetails_(.*)') AS '\\1' FROM versions)
"""

TABLE_CHANGE_FEED = f"""
WITH {_MERGE},
restated AS (
    SELECT * EXCLUDE (is_euro) REPLACE (
        if(is_euro, 'CHF', propertydetails_currency) AS propertydetails_currency,
        if(is_euro, CAST(CAST(propertydetails_normalizedprice AS HUGEINT) * 95 // 100 AS BIGINT),
            propertydetails_normalizedprice) AS propertydetails_normalizedprice)
    FROM (SELECT *, propertydetails_currency = 'EUR' AND propertydetails_normalizedprice > 0 AS is_euro FROM merged)),
given AS (SELECT * FROM merged WHERE false UNION ALL BY NAME SELECT * FROM property_table),
states AS (
    SELECT 0 AS number, given AS whole FROM given
    UNION ALL SELECT 1, merged FROM merged
    UNION ALL SELECT 2, restated FROM restated
    UNION ALL SELECT 3, restated FROM restated WHERE propertydetails_normalizedprice IS NOT NULL),
listed AS (
    SELECT number, whole.propertydetails_id AS id, count(*) AS n, max(whole.propertydetails_normalizedprice) AS price,
        list_sort(list(CAST(to_json(whole) AS VARCHAR))) AS content
    FROM states GROUP BY ALL)
SELECT coalesce(b.number, a.number + 1) AS version, coalesce(a.id, b.id) AS id,
    CASE WHEN a.n IS NULL THEN 'inserted' WHEN b.n IS NULL THEN 'deleted' ELSE 'updated' END AS change,
    coalesce(a.n, 0) AS old_rows, coalesce(b.n, 0) AS new_rows, a.price AS old_price, b.price AS new_price
FROM (FROM listed WHERE number < 3) a
FULL JOIN (FROM listed WHERE number > 0) b ON b.number = a.number + 1 AND a.id IS NOT DISTINCT FROM b.id
WHERE a.content IS DISTINCT FROM b.content
"""

RAW_ZONE_COVERAGE = f"""
WITH {DOCUMENTS_CTES},
indexed AS (
    SELECT {BASE_NAME_EXPR} AS object_key, {stamp_date("split_part(object_key, '_', 2)")} AS name_date, *
    FROM stamped_objects)
SELECT name_date, count(*) AS objects, count(DISTINCT object_key) AS current_objects,
    count(DISTINCT (object_key, body)) - current_objects AS rewritten,
    count(*) FILTER (search_date IS NULL) AS undated, count(*) FILTER (search_date <> name_date) AS misnamed,
    min(search_date) AS first_date, max(search_date) AS last_date, max({utc_date("modified_at")}) AS last_upload
FROM indexed GROUP BY name_date
"""

CHANGED_ID_PIECES = f"""
WITH {SCRAPES_CTES}
SELECT city, radius, id >> 16 AS "range", count(*) AS listings, count(change_type) AS changed,
    coalesce(string_agg(id, ', ' ORDER BY id) FILTER (change_type IS NOT NULL), '') AS text
FROM compared GROUP BY ALL
"""
