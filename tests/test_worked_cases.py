"""Test reports on small synthetic datasets against hand-computed or brute-force expected results."""

import math
import random
import statistics
from datetime import date, timedelta

import pytest

from listing_lake.analytics import (
    activity,
    catchments,
    crawling,
    duplicates,
    field_changes,
    history,
    market,
    quality,
    spatial,
)
from listing_lake.plans import changes, downloads, flattening, zones
from listing_lake.sources import storage
from listing_lake.streaming import api, listings
from tests.made_up import (
    make_document,
    make_utc_timestamp,
    make_page_row,
    read_table_schema,
    write_table,
)
from tests.support import assert_rows_equal

FIRST_DAY = date(2024, 3, 1)


def day(day_number: int) -> date:
    return FIRST_DAY + timedelta(days=day_number - 1)


@pytest.fixture
def tables(tiny, tmp_path):
    def write_tables(**rows_by_table) -> str:
        for name, rows in rows_by_table.items():
            write_table(tmp_path, name, rows, read_table_schema(tiny, name))
        return str(tmp_path)

    return write_tables


def make_scrape_record(
    listing: int, day_number: int, price: int | None = 100, city: str = "zug"
) -> dict:
    run_metadata = {
        "search_date": day(day_number),
        "city": city,
        "radius": "10",
        "scraped_at": make_utc_timestamp(day(day_number)),
    }
    return {
        "id": listing,
        "last_normalized_price": price,
        "currency": "CHF",
        **run_metadata,
    }


def make_stored_property(
    listing: int | None, price: int | None, city: str = "zug", **fields
) -> dict:
    search_metadata = {
        "propertyid": str(listing),
        "searchcity": city,
        "searchradius": "10",
        "searchdate": "240101",
    }
    row = {
        "id": listing,
        "normalizedprice": price,
        "currency": "CHF",
        **search_metadata,
        **fields,
    }
    return {f"propertydetails_{name}": value for name, value in row.items()}


def make_offer(
    listing: int,
    price_per_m2: int,
    city: str = "zug",
    category: str | None = "flat",
    **fields,
) -> dict:
    return make_stored_property(
        listing, price_per_m2, city, surface=1, category=category, **fields
    )


def make_api_response(
    response_id: int,
    offset_seconds: float,
    status: int | None = 200,
    attempt: int = 1,
    listing: int = 1,
) -> dict:
    request_metadata = {
        "search_date": FIRST_DAY,
        "city": "zug",
        "radius": "10",
        "requested_at": make_utc_timestamp(FIRST_DAY, offset_seconds),
    }
    return {
        "response_id": response_id,
        "id": listing,
        "attempt": attempt,
        "status_code": status,
        **request_metadata,
    }


def objects(*bodies: str) -> list[dict]:
    return [
        {
            "object_name": f"{n}.gz",
            "modified_at": make_utc_timestamp(FIRST_DAY),
            "body": body,
        }
        for n, body in enumerate(bodies)
    ]


def test_incomplete_scrapes(spark, tables):
    daily_counts_by_city = {
        "stopped": [10, 10, 10, 10, 0, 0],
        "dips today": [10, 10, 10, 10, 10, 4],
        "dips twice": [10, 10, 10, 1, 2, 10],
        "exactly half": [10, 10, 10, 5, 10, 10],
        "started late": [0, 0, 0, 3, 0, 3],
    }
    records = [
        make_scrape_record(listing, day_number, city=city)
        for city, counts in daily_counts_by_city.items()
        for day_number, count in enumerate(counts, 1)
        for listing in [*range(count)] * 2
    ]
    incomplete_df = quality.incomplete_scrapes(
        spark, tables(scraped_listings=records)
    ).drop("radius")
    assert_rows_equal(
        incomplete_df,
        [
            ("stopped", day(5), "missed", 0, 10),
            ("stopped", day(6), "missed", 0, 10),
            ("dips today", day(6), "dip", 4, 10),
            ("dips twice", day(4), "dip", 1, 10),
            ("dips twice", day(5), "dip", 2, 10),
            ("started late", day(5), "missed", 0, 3),
        ],
    )


def test_field_change_log(spark, tables):
    old_fields = {
        "rooms": 3,
        "floor": 3,
        "tags": [{"a": 1, "b": 2}, None],
        "a/b~": {"c": True},
        "gone": "x",
        "flag": 1,
    }
    new_fields = {
        "rooms": 3.0,
        "floor": "3",
        "tags": [{"b": 2.0, "a": 1}, None],
        "a/b~": "x",
        "gone": None,
        "flag": True,
    }
    bodies = (
        make_document(1, 10, "240301", **old_fields),
        make_document(1, 99, "240305", "aarau", ignored="an older document of the day"),
        make_document(1, 10.0, "240305", "zurich", **new_fields),
        make_document(1, None, "240309", **new_fields | {"empty": {}}),
        make_document(2, 10, "240301"),
        "{",
    )
    assert_rows_equal(
        field_changes.field_change_log(spark, tables(raw_documents=objects(*bodies))),
        [
            (1, day(5), "/propertyDetails/floor", day(1), "altered", "3", '"3"', False),
            (1, day(5), "/propertyDetails/flag", day(1), "altered", "1", "true", False),
            (1, day(5), "/propertyDetails/gone", day(1), "removed", '"x"', None, False),
            (
                1,
                day(5),
                "/propertyDetails/a~1b~0/c",
                day(1),
                "removed",
                "true",
                None,
                False,
            ),
            (1, day(5), "/propertyDetails/a~1b~0", day(1), "added", None, '"x"', False),
            (
                1,
                day(9),
                "/propertyDetails/normalizedPrice",
                day(5),
                "removed",
                "10",
                None,
                True,
            ),
        ],
    )


def test_field_change_log_compares_numbers_by_exact_value(spark, tables):
    literals_by_field = {
        "same": ("[100, 0.50, -0, 1e400, 0.001]", "[1E+2, 5e-1, 0.0, 10e399, 1e-3]"),
        "close": ("0.1", "0.10000000000000000001"),
        "huge": ("1e400", "2.5e400"),
    }
    bodies = [
        make_document(1, 10, search_date)[:-2]
        + "".join(
            f', "{name}": {literals[version]}'
            for name, literals in literals_by_field.items()
        )
        + "}}"
        for version, search_date in enumerate(("240301", "240302"))
    ]
    change_log_df = field_changes.field_change_log(
        spark, tables(raw_documents=objects(*bodies))
    )
    assert_rows_equal(
        change_log_df.select("old_value", "new_value"),
        [literals_by_field["close"], ("1e400", "25e399")],
    )


def test_last_pages(spark, tables):
    searches = [
        {"base_url": "https://portal.example/", "city": city, "radius": "10"}
        for city in ("zug", "baar") * 2
    ]
    pages = [
        make_page_row(day(1), 1, '<a href="?pn=9">9</a>'),
        make_page_row(
            day(2),
            1,
            '<a href="?pn=4">4</a><a href="?pn=12">12</a><a href="?pn=">next</a>',
        ),
        make_page_row(day(3), 2, '<a href="?pn=30">30</a>'),
    ]
    last_pages_df = downloads.last_pages(
        spark, tables(searches=searches, search_pages=pages)
    ).drop("base_url", "radius")
    format_url = "https://portal.example/{}?r=10&map=1".format
    assert_rows_equal(
        last_pages_df,
        [("zug", day(2), 12, format_url("zug")), ("baar", None, 1, format_url("baar"))],
    )


def test_wasted_calls(spark, tables):
    bodies = [
        make_document(1, 100),
        make_document(1, 100),
        make_document(1, 90),
        make_document(2, 100),
        "{",
    ]
    responses = [
        make_api_response(n, n) | {"body": body} for n, body in enumerate(bodies)
    ]
    responses += [
        responses[0],
        make_api_response(5, 5, 503),
        make_api_response(6, 6, 404),
        make_api_response(7, 7, None),
    ]
    responses.append(
        make_api_response(8, 8) | {"body": bodies[0], "search_date": day(2)}
    )
    wasted_df = crawling.wasted_calls(spark, tables(api_responses=responses))
    assert_rows_equal(
        wasted_df.select(wasted_df.columns[:9]),
        [(day(1), 8, 2, 1, 1, 1, 1, 1, 1), (day(2), 1, 0, 1, 0, 0, 0, 0, 0)],
    )


def test_relisted_properties(spark, tables):
    image_fields = {"images": [{"url": "a.jpg"}]}
    size_fields = {"rooms": 3, "surface": 80}
    bodies = (
        make_document(5, 900, "240301", **image_fields),
        make_document(5, 850, "240304", **image_fields),
        make_document(6, 910, "240301", **image_fields),
        make_document(
            2,
            800,
            "240311",
            **image_fields,
            **size_fields,
            address={"zip": "6300", "street": "Weg 1"},
        ),
        make_document(
            3, 700, "240321", **size_fields, address={"zip": "6300", "street": " WEG 1"}
        ),
        make_document(
            4, 700, "240321", **size_fields, address={"zip": "6300", "street": "Weg 2"}
        ),
    )
    relisted_df = duplicates.relisted_properties(
        spark, tables(raw_documents=objects(*bodies))
    )
    assert_rows_equal(
        relisted_df, [(2, day(11), 800, 5, 900, 10), (3, day(21), 700, 5, 900, 20)]
    )


def test_stream_api_health_uses_one_hour_sliding_windows(spark, tables):
    responses = [
        make_api_response(1, 3600),
        make_api_response(1, 3600),
        make_api_response(2, 4499, 503),
        make_api_response(3, 4500, None),
        make_api_response(4, 4501, 404),
    ]
    early_counts = (2, 1, 1, 0, 0)
    total_counts = (4, 1, 1, 1, 1)
    late_counts = (2, 0, 0, 1, 1)
    expected = zip(
        (900, 1800, 2700, 3600, 4500),
        (early_counts, total_counts, total_counts, total_counts, late_counts),
        strict=True,
    )
    health_df = api.stream_api_health(spark, tables(api_responses=responses))
    assert_rows_equal(
        health_df,
        [(make_utc_timestamp(FIRST_DAY, start), *counts) for start, counts in expected],
    )


def haversine_metres(a, b) -> int:
    (lat, lon), (other_lat, other_lon) = map(math.radians, a), map(math.radians, b)
    haversine = (
        math.sin((other_lat - lat) / 2) ** 2
        + math.cos(lat) * math.cos(other_lat) * math.sin((other_lon - lon) / 2) ** 2
    )
    return round(2 * 6_371_000 * math.asin(math.sqrt(min(haversine, 1))))


def test_market_within_radius(spark, tables):
    rng = random.Random(1)
    coords_by_city = {
        "zug": (47.1, 8.5),
        "baar": (47.15, 8.5),
        "pole": (89.9, 0),
        "date line": (0, 179.9),
        "beyond": (0, -179.9),
    }
    properties = [
        (
            city,
            (lat + rng.uniform(-0.1, 0.1), lon + rng.uniform(-0.1, 0.1)),
            rng.choice([None, 0, 100, 700, 900]),
        )
        for city, (lat, lon) in coords_by_city.items()
        for _ in range(40)
    ] + [
        ("single", (10.0, 10.0), None),
        ("single", (10.0, 10.0), None),
        ("single", (10.009, 10.0), None),
    ]
    property_rows = [
        make_stored_property(
            n, price, city, surface=10, address_geo_lat=lat, address_geo_lon=lon
        )
        for n, (city, (lat, lon), price) in enumerate(properties)
    ] + [
        make_stored_property(None, 5, address_geo_lat=47.1, address_geo_lon=8.5),
        make_stored_property(999, 5, "nowhere"),
    ]
    metres_by_radius = {
        "0": 0,
        "1.001": 1001,
        "1.0009": 1000,
        "7": 7000,
        "030": 30_000,
        "9" * 30: math.inf,
    }
    cities = [*coords_by_city, "single"]
    searches = [
        {"base_url": "x", "city": city, "radius": radius}
        for city in [*cities, "zug", "nowhere"]
        for radius in [*metres_by_radius, "5.", "-1", "1e1", "٣"]
    ]
    expected = []
    for city in cities:
        centre = [
            statistics.median(
                coords[axis]
                for listing_city, coords, _ in properties
                if listing_city == city
            )
            for axis in (0, 1)
        ]
        for radius, max_metres in metres_by_radius.items():
            within_radius = [
                (listing_city, price)
                for listing_city, coords, price in properties
                if haversine_metres(coords, centre) <= max_metres
            ]
            prices_per_m2 = [price / 10 for _, price in within_radius if price]
            other_city_count = sum(
                listing_city != city for listing_city, _ in within_radius
            )
            expected.append(
                (
                    city,
                    radius,
                    *centre,
                    len(within_radius),
                    other_city_count,
                    statistics.median(prices_per_m2) if prices_per_m2 else None,
                )
            )
    assert_rows_equal(
        catchments.market_within_radius(
            spark, tables(searches=searches, property_table=property_rows)
        ),
        expected,
    )


def test_dense_catchments_are_exact_without_materializing_catchment_listing_pairs(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(catchments, "LISTINGS_PER_BLOCK", 700, raising=False)
    monkeypatch.setattr(catchments, "CIRCLES_PER_BLOCK", 25, raising=False)
    rng = random.Random(2)
    save_results = []
    original_save = storage.save
    monkeypatch.setattr(
        storage,
        "save",
        lambda *args, **kwargs: save_results.append(original_save(*args, **kwargs))
        or save_results[-1],
    )
    properties = [
        (
            f"town {n % 10}",
            (47 + rng.uniform(0, 0.1), 8 + rng.uniform(0, 0.1)),
            rng.randrange(10 ** (n % 6)),
        )
        for n in range(2000)
    ]
    property_rows = [
        make_offer(n, price, city, address_geo_lat=lat, address_geo_lon=lon)
        for n, (city, (lat, lon), price) in enumerate(properties)
    ]
    searches = [
        {"base_url": "x", "city": f"town {n}", "radius": str(km)}
        for n in range(10)
        for km in range(1, 8)
    ]
    expected = []
    for _, city, radius in map(dict.values, searches):
        centre = [
            statistics.median(
                coords[axis]
                for listing_city, coords, _ in properties
                if listing_city == city
            )
            for axis in (0, 1)
        ]
        within_radius = [
            (listing_city, price)
            for listing_city, coords, price in properties
            if haversine_metres(coords, centre) <= 1000 * int(radius)
        ]
        median = float(statistics.median(price for _, price in within_radius if price))
        expected.append(
            (
                city,
                radius,
                *centre,
                len(within_radius),
                sum(listing_city != city for listing_city, _ in within_radius),
                median,
            )
        )
    assert_rows_equal(
        catchments.market_within_radius(
            spark, tables(searches=searches, property_table=property_rows)
        ),
        expected,
    )
    assert max(result.count for result in save_results) <= len(properties)


def test_changed_ids_and_stored_fingerprints(spark, tables):
    records = [
        make_scrape_record(9, 2),
        make_scrape_record(10, 2),
        make_scrape_record(1, 2),
        make_scrape_record(2, 2),
        make_scrape_record(3, 2),
        make_scrape_record(4, 2, city="baar"),
        make_scrape_record(5, 1),
    ]
    property_rows = [
        make_stored_property(1, 100),
        make_stored_property(1, 100),
        make_stored_property(2, 100),
        make_stored_property(2, 90),
        make_stored_property(3, None),
        make_stored_property(4, 100),
        make_stored_property(5, 1),
    ]
    data_dir = tables(
        scraped_listings=records,
        property_table=[*property_rows, make_stored_property(None, 100)],
    )
    assert_rows_equal(
        changes.changed_id_lists(spark, data_dir),
        [("zug", "10", 5, 4, "2, 3, 9, 10"), ("baar", "10", 1, 0, None)],
    )
    assert_rows_equal(
        changes.stored_fingerprints(spark, data_dir),
        [(1, "1-100"), (2, "2-100"), (2, "2-90"), (3, None), (4, "4-100")],
    )


def test_late_files(spark, tables):
    pages = [
        make_page_row(day(1), 1, "x"),
        make_page_row(day(1), 2, "x") | {"modified_at": make_utc_timestamp(day(2))},
    ]
    delays_by_name = {
        "7_240301_zug_10km.gz": 86_399,
        "old/8_240301_zug_10km.gz": 3 * 86_400,
        "notes.txt": 0,
    }
    raw_objects = [
        {
            "object_name": name,
            "modified_at": make_utc_timestamp(day(1), delay_seconds),
            "body": "é",
        }
        for name, delay_seconds in delays_by_name.items()
    ]
    data_dir = tables(search_pages=pages, raw_documents=raw_objects)
    assert_rows_equal(
        zones.late_files(spark, data_dir),
        [("page", day(1), 2, 1, 1), ("document", day(1), 2, 1, 3)],
    )
    objects_df = zones.list_raw_objects(spark, data_dir).select(
        "base_name", "size_bytes", "days_late"
    )
    assert_rows_equal(
        objects_df,
        [
            ("7_240301_zug_10km.gz", 2, 0),
            ("8_240301_zug_10km.gz", 2, 3),
            ("notes.txt", 2, None),
        ],
    )


def test_table_as_of_and_table_diff(spark, tables):
    bodies = (
        *(
            make_document(1, price, search_date)
            for price, search_date in ((10, "240301"), (20, "240302"), (30, "240304"))
        ),
        *(
            make_document(2, price, "240302", city)
            for price, city in ((5, "zug"), (6, "baar"))
        ),
        make_document(2, 5, "240303"),
        make_document(3, None, "240303"),
        make_document(4, 1, "240301"),
        make_document(5, 1, "240399"),
    )
    data_dir = tables(raw_documents=objects(*bodies))
    assert_rows_equal(
        history.table_as_of(spark, data_dir, day(2)).select("id", "price", "versions"),
        [(1, 20, 2), (2, 5, 2), (4, 1, 1)],
    )
    diff_df = history.table_diff(spark, data_dir, day(2), day(4))
    assert_rows_equal(
        diff_df.select(diff_df.columns[:2]),
        [(1, "repriced"), (2, "refreshed"), (3, "added")],
    )


def test_location_summary(spark, tables):
    property_rows = [
        make_stored_property(1, 0),
        make_stored_property(2, 10),
        make_stored_property(2, 10),
        make_stored_property(3, 15),
        make_stored_property(4, 40),
        make_stored_property(5, None),
    ]
    property_rows += [
        make_stored_property(4, 999, searchdate="230101"),
        make_stored_property(None, 7),
        make_stored_property(6, None, currency=None),
    ]
    assert_rows_equal(
        market.location_summary(spark, tables(property_table=property_rows)),
        [("zug", "CHF", 5, 4, 0, 12.5, 40), ("zug", None, 1, 0, None, None, None)],
    )


def test_market_rollup_and_tax_and_price(spark, tables):
    property_rows = [
        make_offer(1, 10),
        make_offer(2, 30),
        make_offer(3, 80, category=None),
        make_offer(4, 100, "baar"),
        make_offer(5, 0),
    ]
    property_rows += [make_offer(6, 60, "unknown"), make_offer(7, 5, currency="EUR")]
    towns = [
        {"city": "zug", "region": "ZG", "tax_rate": 50.0},
        {"city": "baar", "region": "ZG", "tax_rate": 59.9},
    ]
    data_dir = tables(property_table=property_rows, towns=towns)
    assert_rows_equal(
        market.market_rollup(spark, data_dir),
        [
            (3, "ZG", "zug", "flat", 2, 20.0, 20.0),
            (3, "ZG", "zug", None, 1, 80.0, 80.0),
            (3, "ZG", "baar", "flat", 1, 100.0, 100.0),
            (3, None, "unknown", "flat", 1, 60.0, 60.0),
            (2, "ZG", "zug", None, 3, 40.0, 30.0),
            (2, "ZG", "baar", None, 1, 100.0, 100.0),
            (2, None, "unknown", None, 1, 60.0, 60.0),
            (1, "ZG", None, None, 4, 55.0, 55.0),
            (1, None, None, None, 1, 60.0, 60.0),
            (0, None, None, None, 5, 56.0, 60.0),
        ],
    )
    assert_rows_equal(market.tax_and_price(spark, data_dir), [("ZG", 50, 2, 4, 65.0)])


def test_undervalued_listings_and_tag_premiums(spark, tables):
    property_rows = [
        make_offer(1, 50, tags=["View ", "view", None, ""]),
        make_offer(2, 84),
        make_offer(3, 100, tags=["view"]),
    ]
    property_rows += [
        make_offer(4, 110),
        make_offer(5, 200, tags=["vue", "vué"]),
        make_offer(6, 1, "baar", tags=["view"]),
        make_offer(7, 3, "baar"),
    ]
    data_dir = tables(
        property_table=property_rows,
        scraped_listings=[
            make_scrape_record(1, 1),
            make_scrape_record(2, 2),
            make_scrape_record(2, 2),
            make_scrape_record(6, 2),
        ],
    )
    assert_rows_equal(
        market.undervalued_listings(spark, data_dir),
        [(2, "zug", "flat", 84.0, 100.0, 5, 0.84)],
    )
    assert_rows_equal(
        market.tag_premiums(spark, data_dir),
        [("view", 3, 2, 0.5), ("vue", 1, 1, 2.0), ("vué", 1, 1, 2.0)],
    )


def test_price_correlations(spark, tables):
    features = [(1.0, 1, 2000), (2.0, 1, 1990), (3.0, 2, None)]
    property_rows = [
        make_offer(n, 10**n, rooms=rooms, floor=floor, yearbuilt=year)
        for n, (rooms, floor, year) in enumerate(features)
    ]
    corr_with_ties = math.sqrt(3) / 2
    assert_rows_equal(
        market.price_correlations(spark, tables(property_table=property_rows)),
        [
            ("flat", "rooms", 3, 1.0, 1.0),
            ("flat", "floor", 3, corr_with_ties, corr_with_ties),
            ("flat", "surface", 3, None, None),
        ],
    )


def test_price_outliers(spark, tables):
    # Q1 is 100 and Q3 is 110, so the outlier bounds are 70 and 140. Baar is below the minimum sample size.
    prices = [69, 71, 100, 100, 105, 110, 110, 139, 141]
    property_rows = [
        *(make_offer(n, price) for n, price in enumerate(prices)),
        *(make_offer(20 + n, 10**n, "baar") for n in range(7)),
    ]
    assert_rows_equal(
        quality.price_outliers(spark, tables(property_table=property_rows)),
        [
            (0, "zug", "flat", 69.0, 100.0, 110.0, "low"),
            (8, "zug", "flat", 141.0, 100.0, 110.0, "high"),
        ],
    )


def test_price_map_and_hotspots(spark, tables):
    prices_by_cell = {
        (-1, -1): [90, 110],
        (0, 0): [70, 80],
        (0, 1): [200],
        (5, 5): [1, 2, 3, 4, 5, 300],
    }
    property_rows = [
        make_offer(
            price,
            price,
            address_geo_lat=(y + 0.5) / 128,
            address_geo_lon=(x + 0.5) / 128,
        )
        for (y, x), prices in prices_by_cell.items()
        for price in prices
    ]
    data_dir = tables(
        property_table=[
            *property_rows,
            make_offer(999, 999, address_geo_lat=91.0, address_geo_lon=0.0),
        ]
    )
    assert_rows_equal(
        spatial.price_map(spark, data_dir),
        [
            (-1, -1, 2, 100.0, 4, 87.5),
            (0, 0, 2, 75.0, 5, 110.0),
            (0, 1, 1, 200.0, 3, 350 / 3),
            (5, 5, 6, 3.5, 6, 52.5),
        ],
    )
    # The overall median is 70, so only half of the listings in cell (0, 0) are priced above it.
    assert_rows_equal(spatial.price_hotspots(spark, data_dir), [(-1, -1, 2, -1, -1, 1)])


def test_monthly_price_trend(spark, tables):
    common_fields = {"currency": "CHF", "surface": 2}
    prices = [
        (1, 100, "240101"),
        (1, 20, "240131"),
        (2, 60, "240115"),
        (1, 60, "240201"),
        (2, 8, "240202"),
    ]
    prices += [(2, None, "240203"), (1, 90, "240401")]
    data_dir = tables(
        raw_documents=objects(
            *(make_document(*fields, **common_fields) for fields in prices)
        )
    )
    assert_rows_equal(
        history.monthly_price_trend(spark, data_dir),
        [
            ("zug", date(2024, 1, 1), 2, 20.0, None),
            ("zug", date(2024, 2, 1), 1, 30.0, 1.5),
            ("zug", date(2024, 4, 1), 1, 45.0, None),
        ],
    )


def test_market_flow_and_request_savings(spark, tables):
    records = [
        make_scrape_record(1, 1),
        make_scrape_record(2, 1, None),
        make_scrape_record(3, 1),
        make_scrape_record(1, 4, 90),
        make_scrape_record(2, 4, None),
        make_scrape_record(2, 4, None),
        make_scrape_record(4, 4),
    ]
    data_dir = tables(
        scraped_listings=[
            *records,
            make_scrape_record(3, 5),
            make_scrape_record(3, 5, city="baar"),
        ]
    )
    assert_rows_equal(
        activity.daily_market_flow(spark, data_dir),
        [
            ("zug", day(1), 3, 3, 0, 0),
            ("zug", day(4), 3, 1, 1, 1),
            ("zug", day(5), 1, 1, 3, 0),
            ("baar", day(5), 1, 1, 0, 0),
        ],
    )
    assert_rows_equal(
        crawling.request_savings(spark, data_dir),
        [(day(1), 3, 3, 0.0, 1), (day(4), 3, 3, 0.0, 1), (day(5), 1, 0, 1.0, 0)],
    )


def test_listing_survival(spark, tables):
    spans_by_listing = {1: (1, 20), 2: (2, 3), 3: (11, 12), 4: (12, 13), 5: (2, 6)}
    records = [
        make_scrape_record(listing, day_number)
        for listing, span in spans_by_listing.items()
        for day_number in span
    ]
    assert_rows_equal(
        activity.listing_survival(spark, tables(scraped_listings=records)),
        [("zug", 2, 4, 2, 1, 0.5), ("zug", 5, 1, 1, 0, 0.0)],
    )


def test_rate_limit_audit(spark, tables):
    # A burst of 15 calls is allowed. Another call just inside the 60-second window exceeds the limit; one at 60 s does not.
    responses = [
        *(make_api_response(n, 0) for n in range(15)),
        make_api_response(0, 0),
        make_api_response(15, 59.999999, 503),
        make_api_response(16, 60, None),
    ]
    assert_rows_equal(
        crawling.rate_limit_audit(spark, tables(api_responses=responses)),
        [("zug", "10", 17, 16, 1, 1)],
    )


def test_reconciles_table_and_page_prices_with_raw_documents(spark, tables):
    fields_by_listing = {
        1: (100, "240308"),
        2: (7, "240309"),
        3: (None, "240101"),
        4: (5, "240101"),
        5: (5, "231231"),
    }
    data_dir = tables(
        raw_documents=objects(
            *(
                make_document(listing, *fields)
                for listing, fields in fields_by_listing.items()
            )
        ),
        property_table=[
            make_stored_property(2, 7),
            make_stored_property(3, None),
            make_stored_property(4, 6),
            make_stored_property(5, 5),
            make_stored_property(6, 1),
            make_stored_property(None, 1),
        ],
        scraped_listings=[
            make_scrape_record(1, 1, 90),
            make_scrape_record(1, 9, 100),
            make_scrape_record(2, 1, 90),
        ],
    )
    statuses = [
        "not_stored",
        "behind",
        "in_sync",
        "price_differs",
        "ahead",
        "not_in_raw",
    ]
    assert_rows_equal(
        quality.reconcile_table_with_raw(spark, data_dir).select("id", "status"),
        enumerate(statuses, 1),
    )
    assert_rows_equal(
        quality.page_api_price_gaps(spark, data_dir),
        [("0.gz", 1, day(8), day(1), 90, 100, 10)],
    )


def test_same_property_groups(spark, tables):
    def make_listing_document(listing: int, street: str, *image_urls: str) -> str:
        address = {"zip": "6300", "street": street}
        return make_document(
            listing,
            1,
            address=address,
            rooms=3,
            surface=80,
            images=[{"url": url} for url in image_urls],
        )

    bodies = [
        make_listing_document(1, "", "a"),
        make_listing_document(2, " Main St", "a"),
        make_listing_document(3, "main st "),
        make_listing_document(4, ""),
    ]
    bodies += [
        *(make_listing_document(100 + n, "", "placeholder") for n in range(21)),
        *(make_listing_document(200 + n, "", "tour") for n in range(20)),
    ]
    expected = [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]
    expected += [
        *((100 + n, 100 + n, 1) for n in range(21)),
        *((200 + n, 200, 20) for n in range(20)),
    ]
    assert_rows_equal(
        duplicates.same_property_groups(spark, tables(raw_documents=objects(*bodies))),
        expected,
    )


def test_schema_drift_report(spark, tables):
    promos_by_date = {
        "240301": {},
        "240302": None,
        "240303": {"days": [{"n": 1}]},
        "240304": 1.0,
        "unusable": "x",
    }
    data_dir = tables(
        raw_documents=objects(
            *(
                make_document(1, 1, search_date, promo=promo)
                for search_date, promo in promos_by_date.items()
            )
        )
    )
    assert_rows_equal(
        flattening.schema_drift_report(spark, data_dir).filter(
            "field_path LIKE '%promo%'"
        ),
        [
            ("propertyDetails.promo", "object", 2, day(1), day(3)),
            ("propertyDetails.promo", "null", 1, day(2), day(2)),
            ("propertyDetails.promo", "decimal", 1, day(4), day(4)),
            ("propertyDetails.promo.days", "array", 1, day(3), day(3)),
        ],
    )


def test_stream_price_changes_listing_spells_and_offer_alerts(spark, tables):
    records = [
        make_scrape_record(1, 1, 96),
        make_scrape_record(1, 8, 95),
        make_scrape_record(1, 9, 95),
        make_scrape_record(1, 17, None),
        make_scrape_record(1, 18, None),
        make_scrape_record(1, 9, 95),
    ]
    data_dir = tables(
        scraped_listings=records, property_table=[make_stored_property(1, 100)]
    )
    assert_rows_equal(
        listings.stream_price_changes(spark, data_dir),
        [
            (1, day(1), "new", None, 96, "1-96"),
            (1, day(8), "price_changed", 96, 95, "1-95"),
            (1, day(17), "price_changed", 95, None, "1-"),
        ],
    )
    expected_sessions = [
        (1, day(1), day(9), 3, 95, 96),
        (1, day(17), day(18), 2, None, None),
    ]
    assert_rows_equal(
        listings.stream_listing_spells(spark, data_dir), expected_sessions
    )
    assert_rows_equal(
        listings.stream_offer_alerts(spark, data_dir), [(1, 95, 100, 0.95, day(8))]
    )


def test_stream_match_retries(spark, tables):
    responses = [
        make_api_response(1, 0, 503),
        make_api_response(2, 599, attempt=2),
        make_api_response(4, 600, attempt=2),
        make_api_response(3, 600, 500, attempt=2),
    ]
    responses += [
        make_api_response(5, 0, 503, listing=2),
        make_api_response(6, 1800, attempt=2, listing=2),
        make_api_response(1, 0, 503),
    ]
    responses += [
        make_api_response(7, 0, 503, listing=3),
        make_api_response(8, 1800.5, attempt=2, listing=3),
    ]
    assert_rows_equal(
        api.stream_match_retries(spark, tables(api_responses=responses)),
        [
            (1, 1, 3, 500, 600, False),
            (5, 2, 6, 200, 1800, True),
            (7, 3, None, None, None, False),
        ],
    )
