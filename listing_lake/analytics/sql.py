"""DuckDB reference queries that produce the expected report results for tests."""

from listing_lake.records.sql import (
    BASE_NAME_EXPR,
    DOCUMENTS_CTES,
    LISTINGS_CTES,
    SCRAPES_CTES,
    STAGED_CTES,
    json_floor,
    json_integer,
    json_number,
)

_VALID_PLACE = "abs(lat) <= 90 AND abs(lon) <= 180"
_METRES = """CAST(floor(0.5 + 2 * 6371000 * asin(least(1, sqrt(
    pow(sin(radians(b.lat - a.lat) / 2), 2)
    + cos(radians(a.lat)) * cos(radians(b.lat)) * pow(sin(radians(b.lon - a.lon) / 2), 2)
)))) AS INTEGER)"""

_PEERS = f"""{LISTINGS_CTES},
compared AS (
    SELECT *, count(*) OVER peers AS peers, median(ppm2) OVER peers AS peer_ppm2,
        ppm2 / median(ppm2) OVER peers AS price_ratio,
        quantile_cont(ppm2, 0.25) OVER peers AS q1, quantile_cont(ppm2, 0.75) OVER peers AS q3
    FROM offers WINDOW peers AS (PARTITION BY city, category))
"""

_GRID = f"""{LISTINGS_CTES},
gridded AS (
    SELECT CAST(floor(lat * 128) AS INTEGER) AS cell_y, CAST(floor(lon * 128) AS INTEGER) AS cell_x,
        ppm2
    FROM offers WHERE {_VALID_PLACE})
"""

_TRANSIT = f"""{STAGED_CTES},
near AS (
    SELECT d.id AS id, d.searchcity AS city, d.category AS category, d.currency AS currency,
        d.normalizedprice AS price, d.surface AS surface,
        list_min([stop.distance FOR stop IN d.commutetimes.defaultpois.transportations
            IF stop.distance >= 0]) AS distance
    FROM newest_staged)
"""

BEST_VALUE = f"""
WITH {LISTINGS_CTES}
SELECT city, currency,
    CAST(row_number() OVER (PARTITION BY city, currency ORDER BY price / surface, id) AS INTEGER)
        AS value_rank,
    id, price, surface, price / surface AS price_per_m2
FROM listings WHERE price > 0 AND surface > 0 QUALIFY value_rank <= 10
"""

LOCATION_SUMMARY = f"""
WITH {LISTINGS_CTES}
SELECT city, currency, count(*) AS listings, count(price) AS priced, min(price) AS min_price,
    median(CAST(price AS DOUBLE)) AS median_price, max(price) AS max_price
FROM listings GROUP BY ALL
"""

MARKET_ROLLUP = f"""
WITH {LISTINGS_CTES}
SELECT CAST(3 - grouping(region) - grouping(city) - grouping(category) AS INTEGER) AS depth,
    region, city, category, count(*) AS offers, avg(price) AS mean_price,
    median(ppm2) AS median_ppm2
FROM offers LEFT JOIN towns USING (city) GROUP BY ROLLUP (region, city, category)
HAVING count(*) > 0
"""

UNDERVALUED_LISTINGS = f"""
WITH {_PEERS}
SELECT id, city, category, ppm2, peer_ppm2, peers, price_ratio FROM compared
WHERE category IS NOT NULL AND peers >= 5 AND price_ratio < 0.85 AND id IN (
    SELECT id FROM scraped_listings
    WHERE search_date = (SELECT max(search_date) FROM scraped_listings))
"""

TAG_PREMIUMS = f"""
WITH {_PEERS},
tagged AS (
    SELECT DISTINCT id, city, price_ratio, lower(trim(unnest(tags), ' ')) AS tag FROM compared)
SELECT tag, count(*) AS offers, count(DISTINCT city) AS cities, median(price_ratio) AS median_ratio
FROM tagged WHERE tag <> '' GROUP BY ALL
"""

PRICE_CORRELATIONS = f"""
WITH {LISTINGS_CTES},
pairs AS (
    SELECT category, ppm2, unnest(['surface', 'rooms', 'floor', 'yearbuilt']) AS feature,
        unnest(CAST([surface, rooms, floor, yearbuilt] AS DOUBLE[])) AS x
    FROM offers WHERE category IS NOT NULL),
ranked AS (
    SELECT *,
        rank() OVER (PARTITION BY category, feature ORDER BY x)
            + (count(*) OVER (PARTITION BY category, feature, x) - 1) / 2 AS x_rank,
        rank() OVER (PARTITION BY category, feature ORDER BY ppm2)
            + (count(*) OVER (PARTITION BY category, feature, ppm2) - 1) / 2 AS y_rank
    FROM pairs WHERE isfinite(x))
SELECT category, feature, count(*) AS offers,
    CASE WHEN min(x) < max(x) AND min(ppm2) < max(ppm2) THEN corr(x, ln(ppm2)) END AS pearson,
    CASE WHEN min(x) < max(x) AND min(ppm2) < max(ppm2) THEN corr(x_rank, y_rank) END AS spearman
FROM ranked GROUP BY category, feature HAVING count(*) >= 3
"""

TAX_AND_PRICE = f"""
WITH {LISTINGS_CTES},
levels AS (
    SELECT city, region, CAST(floor(tax_rate / 10) * 10 AS INTEGER) AS tax_band, count(*) AS offers,
        median(ppm2) AS level
    FROM offers JOIN towns USING (city) WHERE tax_rate BETWEEN 0 AND 1000 GROUP BY ALL)
SELECT region, tax_band, count(*) AS towns, CAST(sum(offers) AS BIGINT) AS offers,
    median(level) AS median_level
FROM levels GROUP BY region, tax_band
"""

TRANSIT_PROXIMITY = f"""
WITH {_TRANSIT}
SELECT city, currency,
    CASE WHEN distance < 250 THEN 'under_250m' WHEN distance < 500 THEN 'under_500m'
        WHEN distance < 1000 THEN 'under_1km' WHEN distance >= 1000 THEN 'beyond_1km'
        ELSE 'unknown' END AS band,
    count(*) AS listings, median(CAST(price AS DOUBLE)) AS median_price
FROM near GROUP BY ALL
"""

PARETO_OFFERS = f"""
WITH {_TRANSIT},
candidates AS (
    SELECT id, city, category, price, surface, distance FROM near
    WHERE currency = 'CHF' AND price > 0 AND surface > 0 AND isfinite(surface) AND distance >= 0)
FROM candidates a WHERE NOT EXISTS (
    FROM candidates b
    WHERE b.city IS NOT DISTINCT FROM a.city AND b.category IS NOT DISTINCT FROM a.category
        AND b.price <= a.price AND b.distance <= a.distance AND b.surface >= a.surface
        AND (b.price < a.price OR b.distance < a.distance OR b.surface > a.surface))
"""

COMPARABLE_LISTINGS = f"""
WITH {LISTINGS_CTES},
placed AS (SELECT id, category, lat, lon, ppm2 FROM offers WHERE {_VALID_PLACE}),
pairs AS (
    SELECT a.id, b.id AS other_id, {_METRES} AS distance_m, b.ppm2 AS other_ppm2
    FROM placed a JOIN placed b
        ON a.category = b.category AND a.id <> b.id AND abs(a.lat - b.lat) < 0.02)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY distance_m, other_id) AS INTEGER)
        AS near_rank,
    other_id, distance_m, other_ppm2
FROM pairs WHERE distance_m <= 2000 QUALIFY near_rank <= 5
"""

NEAREST_AMENITIES = f"""
WITH {LISTINGS_CTES}
SELECT id, kind, nearest.amenity_id AS amenity_id, nearest.metres AS distance_m
FROM (
    SELECT a.id, b.kind, min({{'metres': {_METRES}, 'amenity_id': b.amenity_id}}) AS nearest
    FROM (FROM listings WHERE {_VALID_PLACE}) a,
        (FROM amenities WHERE kind IS NOT NULL AND {_VALID_PLACE}) b
    GROUP BY a.id, b.kind)
"""

PRICE_MAP = f"""
WITH {_GRID},
cells AS (
    SELECT cell_y, cell_x, count(*) AS offers, median(ppm2) AS median_ppm2 FROM gridded GROUP BY ALL)
SELECT c.*, count(*) AS area_offers, avg(ppm2) AS area_ppm2
FROM cells c JOIN gridded g
    ON g.cell_y BETWEEN c.cell_y - 1 AND c.cell_y + 1 AND g.cell_x BETWEEN c.cell_x - 1 AND c.cell_x + 1
GROUP BY ALL
"""

PRICE_HOTSPOTS = f"""
WITH RECURSIVE {_GRID},
dear AS (
    SELECT cell_y, cell_x, count(*) AS offers FROM gridded GROUP BY ALL
    HAVING count(*) >= 2
        AND 2 * count(*) FILTER (ppm2 > (SELECT median(ppm2) FROM gridded)) > count(*)),
reached(cell_y, cell_x, y, x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM dear
    UNION
    SELECT r.cell_y, r.cell_x, d.cell_y, d.cell_x
    FROM reached r JOIN dear d
        ON d.cell_y BETWEEN r.y - 1 AND r.y + 1 AND d.cell_x BETWEEN r.x - 1 AND r.x + 1)
SELECT cell_y, cell_x, offers, min([y, x])[1] AS hotspot_y, min([y, x])[2] AS hotspot_x,
    count(*) AS hotspot_cells
FROM reached JOIN dear USING (cell_y, cell_x) GROUP BY cell_y, cell_x, offers
"""

_AS_OF = f"""{DOCUMENTS_CTES}
SELECT id, search_date, city, radius, price, currency, surface, object_name,
    count(*) OVER (PARTITION BY id) AS versions
FROM usable WHERE search_date <= DATE '2024-01-15'
QUALIFY recency = max(recency) OVER (PARTITION BY id)
"""

TABLE_AS_OF = f"WITH {_AS_OF}"

LAKE_AS_OF = f"""
WITH raw_documents AS (
    FROM raw_documents
    QUALIFY row_number() OVER (PARTITION BY {BASE_NAME_EXPR} ORDER BY modified_at DESC, object_name DESC) = 1),
{_AS_OF}"""

TABLE_DIFF = f"""
WITH {DOCUMENTS_CTES},
earlier AS (
    FROM usable WHERE search_date <= DATE '2023-12-31'
    QUALIFY recency = max(recency) OVER (PARTITION BY id)),
later AS (
    FROM usable WHERE search_date <= DATE '2024-02-29'
    QUALIFY recency = max(recency) OVER (PARTITION BY id))
SELECT b.id,
    CASE WHEN a.id IS NULL THEN 'added' WHEN a.price IS DISTINCT FROM b.price THEN 'repriced'
        ELSE 'refreshed' END AS change,
    a.price AS old_price, b.price AS new_price, b.search_date AS new_date
FROM later b LEFT JOIN earlier a ON a.id = b.id WHERE a.recency IS DISTINCT FROM b.recency
"""

PRICE_HISTORY = f"""
WITH {DOCUMENTS_CTES},
starts AS (
    SELECT id, price, search_date FROM daily_documents
    WINDOW days AS (PARTITION BY id ORDER BY search_date)
    QUALIFY row_number() OVER days = 1 OR price IS DISTINCT FROM lag(price) OVER days)
SELECT id, CAST(row_number() OVER periods AS INTEGER) AS period_no, price,
    lag(price) OVER periods AS previous_price, search_date AS valid_from,
    lead(search_date) OVER periods AS valid_to
FROM starts WINDOW periods AS (PARTITION BY id ORDER BY search_date)
"""

MONTHLY_PRICE_TREND = f"""
WITH {DOCUMENTS_CTES},
months AS (
    SELECT city, month_start, count(*) AS listings, median(price / surface) AS median_ppm2
    FROM monthly_documents
    WHERE currency = 'CHF' AND city IS NOT NULL AND price > 0 AND surface > 0 GROUP BY ALL)
SELECT m.*, m.median_ppm2 / p.median_ppm2 AS ratio_to_previous
FROM months m LEFT JOIN months p
    ON p.city = m.city AND p.month_start + INTERVAL 1 MONTH = m.month_start
"""

PRICE_CUTS = f"""
WITH {SCRAPES_CTES},
steps AS (
    SELECT id, search_date, price, lag(price) OVER (PARTITION BY id ORDER BY search_date) AS before
    FROM daily_records WHERE price > 0)
SELECT id, CAST(count(*) FILTER (price < before) AS INTEGER) AS cuts,
    CAST(count(*) FILTER (price > before) AS INTEGER) AS raises,
    first(price ORDER BY search_date) AS first_price, last(price ORDER BY search_date) AS last_price,
    last_price / first_price AS price_ratio,
    max(search_date) FILTER (price < before) AS last_cut_date
FROM steps GROUP BY id HAVING cuts > 0
"""

DAILY_MARKET_FLOW = """
WITH shown AS (
    SELECT city, search_date, id, last_normalized_price AS price,
        dense_rank() OVER (PARTITION BY city ORDER BY search_date) AS day_no
    FROM scraped_listings
    QUALIFY row_number() OVER (PARTITION BY city, search_date, id
        ORDER BY scraped_at DESC, radius DESC) = 1),
before AS (SELECT city, id, price, day_no + 1 AS day_no FROM shown)
SELECT city, max(search_date) AS search_date, count(s.id) AS active,
    count(*) FILTER (b.id IS NULL) AS appeared, count(*) FILTER (s.id IS NULL) AS gone,
    count(*) FILTER (s.id = b.id AND s.price IS DISTINCT FROM b.price) AS repriced
FROM shown s FULL JOIN before b USING (city, day_no, id)
GROUP BY city, day_no HAVING count(s.id) > 0
"""

LISTING_SURVIVAL = """
WITH lives AS (
    SELECT min(city) AS city,
        CAST(max(search_date) - min(search_date) + 1 AS INTEGER) AS duration_days,
        (SELECT max(search_date) FROM scraped_listings) - max(search_date) > 7 AS has_ended
    FROM scraped_listings GROUP BY id
    HAVING min(search_date) > (SELECT min(search_date) FROM scraped_listings)),
steps AS (
    SELECT city, duration_days,
        (SELECT count(*) FROM lives o WHERE o.city = l.city AND o.duration_days >= l.duration_days)
            AS at_risk,
        count(*) FILTER (has_ended) AS ended, count(*) FILTER (NOT has_ended) AS censored
    FROM lives l GROUP BY city, duration_days)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY city ORDER BY duration_days) AS survival
FROM steps
"""

REQUEST_SAVINGS = f"""
WITH {SCRAPES_CTES}
SELECT search_date, count(*) AS listings,
    count(*) FILTER (coalesce(before <> price, true)) AS requests,
    (listings - requests) / listings AS saved_share, (requests + 14) // 15 AS fetch_minutes
FROM (SELECT *, lag(price) OVER (PARTITION BY id ORDER BY search_date) AS before FROM daily_records)
GROUP BY search_date
"""

RATE_LIMIT_AUDIT = """
WITH calls AS (
    SELECT *, count(*) OVER (PARTITION BY city, radius ORDER BY epoch_us(requested_at)
        RANGE BETWEEN 59999999 PRECEDING AND CURRENT ROW) AS load
    FROM (SELECT DISTINCT * FROM api_responses))
SELECT city, radius, count(*) AS calls, max(load) AS peak_load,
    count(*) FILTER (load > 15) AS calls_over_limit,
    count(*) FILTER (status_code = 503) AS unavailable
FROM calls GROUP BY ALL
"""

SEARCH_OVERLAP = """
WITH members AS (
    SELECT *, count(*) OVER (PARTITION BY city, radius) AS listings
    FROM (SELECT DISTINCT city, radius, id FROM scraped_listings))
SELECT a.city AS city_a, a.radius AS radius_a, b.city AS city_b, b.radius AS radius_b,
    a.listings AS listings_a, b.listings AS listings_b, count(*) AS shared,
    count(*) / (a.listings + b.listings - count(*)) AS jaccard
FROM members a JOIN members b ON a.id = b.id AND [a.city, a.radius] < [b.city, b.radius]
GROUP BY a.city, a.radius, b.city, b.radius, a.listings, b.listings
"""

PRICE_OUTLIERS = f"""
WITH {_PEERS}
SELECT id, city, category, ppm2, q1, q3,
    CASE WHEN ppm2 < q1 - 3 * (q3 - q1) OR ppm2 < q1 / 10 THEN 'low'
        WHEN ppm2 > q3 + 3 * (q3 - q1) THEN 'high' END AS side
FROM compared WHERE peers >= 8 AND side IS NOT NULL
"""

RECONCILE_TABLE_WITH_RAW = f"""
WITH {LISTINGS_CTES}, {DOCUMENTS_CTES}
SELECT id,
    CASE WHEN l.id IS NULL THEN 'not_stored' WHEN d.id IS NULL THEN 'not_in_raw'
        WHEN searchdate < stamp THEN 'behind' WHEN searchdate > stamp THEN 'ahead'
        WHEN l.price IS DISTINCT FROM d.price THEN 'price_differs' ELSE 'in_sync' END AS status,
    searchdate AS stored_date, stamp AS raw_date, l.price AS stored_price, d.price AS raw_price
FROM listings l FULL JOIN newest_documents d USING (id)
"""

PAGE_API_PRICE_GAPS = f"""
WITH {DOCUMENTS_CTES}, {SCRAPES_CTES}
SELECT object_name, d.id, d.search_date, s.search_date AS seen_date, s.price AS page_price,
    d.price AS api_price, d.price - s.price AS gap
FROM usable d JOIN daily_records s ON d.id = s.id AND d.search_date - s.search_date BETWEEN 0 AND 7
QUALIFY s.search_date = max(s.search_date) OVER (PARTITION BY object_name)
    AND coalesce(d.price <> s.price, true)
"""

INCOMPLETE_SCRAPES = """
WITH runs AS (SELECT city, radius, search_date, count(DISTINCT id) AS n FROM scraped_listings GROUP BY ALL),
spans AS (
    SELECT city, radius, min(search_date) AS first, (SELECT max(search_date) FROM runs) AS last
    FROM runs GROUP BY city, radius),
days AS (SELECT city, radius, first + CAST(unnest(range(last - first + 1)) AS INTEGER) AS day FROM spans),
compared AS (
    SELECT d.city, d.radius, day, list_sort(list(b.n ORDER BY b.search_date DESC)[1:7]) AS recent
    FROM days d JOIN runs b ON b.city = d.city AND b.radius = d.radius AND b.search_date < day GROUP BY ALL)
SELECT d.city, d.radius, day AS search_date,
    CASE WHEN r.n IS NULL THEN 'missed' ELSE 'dip' END AS problem,
    coalesce(r.n, 0) AS listings, recent[len(recent) // 2 + 1] AS expected
FROM compared d LEFT JOIN runs r ON r.city = d.city AND r.radius = d.radius AND day = r.search_date
WHERE 2 * listings < expected
"""

WASTED_CALLS = f"""
WITH calls AS (
    SELECT *, CASE WHEN status_code < 400 AND json_valid(body)
            THEN CAST(body AS JSON) -> 'propertyDetails' END AS details,
        {json_integer("details -> 'id'")} AS api_id, {json_floor("details -> 'normalizedPrice'")} AS price
    FROM (SELECT DISTINCT * FROM api_responses)),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY id, api_id, price ORDER BY search_date) AS nth FROM calls)
SELECT search_date, count(*) AS calls, count(*) FILTER (api_id = id AND nth = 1) AS useful,
    count(*) FILTER (api_id = id AND nth > 1) AS repeats, count(*) FILTER (api_id <> id) AS other_listing,
    count(*) FILTER (status_code < 400 AND api_id IS NULL) AS unusable,
    count(*) FILTER (status_code = 503) AS overloaded,
    count(*) FILTER (status_code >= 400 AND status_code <> 503) AS errors,
    count(*) FILTER (status_code IS NULL) AS timeouts, (count(*) - useful) / 15 AS wasted_minutes
FROM numbered GROUP BY search_date
"""

_PROPERTY_GROUPS = f"""{DOCUMENTS_CTES},
photos AS (
    SELECT *, count(*) OVER (PARTITION BY url) AS uses
    FROM (SELECT DISTINCT id, unnest(details ->> '$.images[*].url') AS url FROM newest_documents)),
addresses AS (
    SELECT id, details ->> '$.address.zip' AS zip, surface,
        nullif(lower(trim(details ->> '$.address.street', ' ')), '') AS street,
        {json_number("details -> 'rooms'")} AS rooms
    FROM newest_documents),
links AS (
    SELECT a.id AS one, b.id AS other FROM photos a JOIN photos b USING (url) WHERE a.uses <= 20
    UNION
    SELECT a.id, b.id FROM addresses a JOIN addresses b USING (zip, street, rooms, surface)),
reached(id, member) AS (
    SELECT id, id FROM newest_documents
    UNION SELECT id, other FROM reached JOIN links ON one = member),
groups AS (SELECT id, min(member) AS group_id, count(*) AS group_size FROM reached GROUP BY id)
"""

SAME_PROPERTY_GROUPS = f"WITH RECURSIVE {_PROPERTY_GROUPS} FROM groups"

RELISTED_PROPERTIES = f"""
WITH RECURSIVE {_PROPERTY_GROUPS},
firsts AS (FROM usable QUALIFY recency = min(recency) OVER (PARTITION BY id))
SELECT id, search_date AS listed_on, price, first(id) OVER listed AS original_id,
    first(price) OVER listed AS original_price,
    CAST(search_date - first(search_date) OVER listed AS INTEGER) AS days_earlier
FROM firsts JOIN groups USING (id) WINDOW listed AS (PARTITION BY group_id ORDER BY search_date, id)
QUALIFY days_earlier > 0
"""
