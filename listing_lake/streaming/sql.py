"""DuckDB reference queries that give the tests each stream's expected output after all input is processed."""

from listing_lake.records.sql import LISTINGS_CTES, SCRAPES_CTES

STREAM_PRICE_CHANGES = f"""
WITH {SCRAPES_CTES}
SELECT id, search_date,
    CASE WHEN row_number() OVER days = 1 THEN 'new' ELSE 'price_changed' END AS change_type,
    lag(price) OVER days AS old_price, price AS new_price, concat(id, '-', price) AS fingerprint
FROM daily_records WINDOW days AS (PARTITION BY id ORDER BY search_date)
QUALIFY change_type = 'new' OR old_price IS DISTINCT FROM price
"""

STREAM_LISTING_SPELLS = """
WITH starts AS (
    SELECT DISTINCT id, search_date AS first_seen FROM scraped_listings s
    WHERE NOT EXISTS (
        FROM scraped_listings e WHERE e.id = s.id AND s.search_date - e.search_date BETWEEN 1 AND 7))
SELECT r.id, first_seen, max(search_date) AS last_seen,
    CAST(count(DISTINCT search_date) AS INTEGER) AS days_seen,
    min(last_normalized_price) AS min_price, max(last_normalized_price) AS max_price
FROM scraped_listings r ASOF JOIN starts s ON r.id = s.id AND r.search_date >= s.first_seen
GROUP BY ALL
"""

STREAM_OFFER_ALERTS = f"""
WITH {LISTINGS_CTES}
SELECT id, last_normalized_price AS price, normalizedprice AS stored_price,
    last_normalized_price / normalizedprice AS price_ratio, min(search_date) AS first_seen
FROM scraped_listings JOIN listings USING (id, currency)
WHERE last_normalized_price > 0
    AND CAST(last_normalized_price AS HUGEINT) * 100 <= CAST(normalizedprice AS HUGEINT) * 95
GROUP BY id, last_normalized_price, normalizedprice
"""

STREAM_API_HEALTH = """
SELECT make_timestamp(CAST(floor(epoch_us(requested_at) / 900000000) - back AS BIGINT) * 900000000)
        AS window_start,
    count(*) AS calls, count(*) FILTER (status_code < 400) AS succeeded,
    count(*) FILTER (status_code = 503) AS unavailable,
    count(*) FILTER (status_code IS NULL) AS timeouts,
    count(*) FILTER (status_code >= 400 AND status_code <> 503) AS other_errors
FROM (SELECT DISTINCT * FROM api_responses), range(4) AS quarters(back) GROUP BY ALL
"""

STREAM_MATCH_RETRIES = """
WITH calls AS (SELECT DISTINCT *, epoch_us(requested_at) AS micros FROM api_responses)
SELECT c.response_id, c.id, r.response_id AS retry_response_id, r.status_code AS retry_status,
    CAST((r.micros - c.micros) // 1000000 AS INTEGER) AS wait_seconds,
    coalesce(r.status_code < 400, false) AS recovered
FROM calls c LEFT JOIN calls r
    ON r.attempt = 2 AND r.id = c.id AND r.search_date = c.search_date AND r.city = c.city
    AND r.radius = c.radius AND r.micros - c.micros BETWEEN 600000000 AND 1800000000
WHERE c.attempt = 1 AND c.status_code = 503
QUALIFY row_number() OVER (PARTITION BY c.response_id ORDER BY r.micros, r.response_id) = 1
"""
