"""Small synthetic test datasets. No page, document or price comes from real data.

Nulls, duplicates, ties, extreme values and malformed bodies are concentrated on a few ids, cities
and dates, so these edge cases are exercised far more often than in real data.
"""

import json
import os
import random
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

CITIES = ["zug", "zug", "zug", "Zug", "st_gallen_2", "bülach", "biel/bienne"]
RADII = ["5", "10", "2.5"]
IDS = [*range(1, 70), 7_000_001, 2_402_010_013, 2**40, 2**62]
PRICES = [
    None,
    0,
    1,
    -5,
    95_000,
    100_000,
    100_000,
    250_000,
    600_000,
    990_000,
    2_501_205_000,
]
COORDINATES = [
    *(
        (47.1 + i / 900, 8.5 + j / 700)
        for i in range(0, 14, 2)
        for j in range(0, 14, 3)
    ),
    *[(47.1, 8.5)] * 8,
    *[(89.999, 10.0), (89.999, -170.0), (90.0, 0.0), (-90.0, 0.0), (-0.001, -0.001)],
    *[(10.0, 179.999), (10.0, 180.0), (10.0, -180.0), (10.0, -179.999)] * 2,
    *[(91.0, 0.0), (float("nan"), 8.5), (None, 8.5), (47.1, None)],
]
TAG_LISTS = [
    None,
    [],
    [None],
    ["view"],
    ["View ", "view", ""],
    ["lift", "garden", None],
    ["Rénové"],
]
CATEGORIES = ["flat", "flat", "flat", "house", None]
RUN_DAY = date(2024, 3, 25)


def write_table(folder: Path, name: str, rows: list[dict], schema: pa.Schema) -> None:
    """Write rows as a Parquet table in the dataset folder."""
    pq.write_table(pa.Table.from_pylist(rows, schema), folder / f"{name}.parquet")


def make_utc_timestamp(day: date, seconds: float = 0) -> datetime:
    """Return the timestamp ``seconds`` after midnight UTC on ``day``."""
    return datetime(day.year, day.month, day.day, tzinfo=UTC) + timedelta(
        seconds=seconds
    )


def make_listing_card(listing_id: int, heading: str) -> str:
    """Return the HTML for one listing card on a search results page."""
    return f'<a class="card" href="/en/d/flat-buy/{listing_id}"><h3><b>3 rooms, </b>{heading}</h3></a>'


def make_page_row(
    day: date, page_no: int, html: str, city: str = "zug", folder: str = "html"
) -> dict:
    """Build a search page row with ``modified_at`` set to noon UTC on its search date."""
    return {
        "file_path": f"{folder}/{day:%y%m%d}_real_estate_data_{city}_10_km_part_{page_no}.html",
        "search_date": day,
        "city": city,
        "radius": "10",
        "page_no": page_no,
        "modified_at": make_utc_timestamp(day, 43_200),
        "html": html,
    }


def save_page(folder: Path, row: dict) -> None:
    """Write a page to its own file, as the downloader would, and set its modification time."""
    path = folder / row["file_path"]
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(row["html"].encode())
    os.utime(path, (row["modified_at"].timestamp(),) * 2)


def make_document(
    listing_id, price, search_date: str = "240101", city: str = "zug", **fields
) -> str:
    """Build a JSON property details document that includes search metadata."""
    metadata = {"propertyId": str(listing_id), "searchCity": city, "searchRadius": "10"}
    details = {
        "id": listing_id,
        "normalizedPrice": price,
        **metadata,
        "searchDate": search_date,
        **fields,
    }
    return json.dumps({"propertyDetails": details})


def _deduplicate(rows: list[dict], *key_columns: str) -> list[dict]:
    return list(
        {tuple(row[name] for name in key_columns): row for row in rows}.values()
    )


def _generate_searches(pick) -> list[dict]:
    urls = ["https://a.example/buy/", "https://b.example/%s/"]
    return [
        {"base_url": pick(urls), "city": pick(CITIES), "radius": pick(RADII)}
        for _ in range(14)
    ]


def _generate_pages(pick) -> list[dict]:
    headings = [
        "CHF 100,000.—",
        "CHF&nbsp;250&nbsp;000",
        "EUR 95&#39;000.50",
        "CHF on request",
    ]
    headings += ["CHF 600’000.–", "EUR or CHF 990 000", "CHF 99999999999999999999"]
    extras = [
        "",
        "",
        "",
        "<h3>Loans from CHF 5</h3>",
        '<a href="/en/d/x/9">',
        '<a href="/en/downloads">',
    ]
    extras += [
        '<!-- <a href="/en/d/1"> -->',
        "<script>'<h3>CHF 1</h3>'</script>",
        '<a href="">',
    ]
    extras += [
        '<a href="?pn=4&amp;pn=9">',
        '<a href="?pn=&amp;pn=3">',
        '<a href="?pn=99999999999">',
    ]
    rows = []
    for index in range(150):
        day = RUN_DAY + timedelta(days=pick([0, 0, 0, 1, 3]))
        cards = "".join(
            make_listing_card(pick(IDS), pick(headings))
            for _ in range(pick([0, 1, 3, 6]))
        )
        html = cards + pick(extras) + pick(extras)
        row = make_page_row(
            day,
            pick([0, 1, 1, 2, 3, 10]),
            html,
            pick(CITIES),
            pick(["html", "html/retry"]),
        )
        row["modified_at"] = make_utc_timestamp(
            day, pick([0, 0, 5000, 86_399.999999, 86_400])
        )
        if index % 3 == 0:
            row |= {"radius": pick(RADII), "file_path": f"elsewhere/{index}"}
        rows.append(row)
    return _deduplicate(rows, "file_path")


def _generate_scrape_records(pick) -> list[dict]:
    rows = []
    for _ in range(900):
        day = date(2024, 3, 24) - timedelta(
            days=pick([0, 0, 1, 2, 3, 7, 8, 9, 13, 14, 21, 22, 30, 44])
        )
        listing_id = pick(IDS)
        if (listing_id + day.day // 9) % 3:
            rows.append(
                {
                    "id": listing_id,
                    "search_date": day,
                    "city": pick(CITIES),
                    "radius": pick(RADII),
                    "last_normalized_price": pick(PRICES),
                    "currency": pick(["CHF", "CHF", "EUR"]),
                    "scraped_at": make_utc_timestamp(
                        day, pick([3600, 3600, 7200, 400_000])
                    ),
                }
            )
    rows = _deduplicate(rows, "id", "search_date", "city", "radius", "scraped_at")
    return rows + rows[::9]


def _generate_details(pick, listing_id: int) -> dict:
    lat, lon = pick([point for point in COORDINATES if point[0] == point[0]])
    address = {
        "street": pick([" Weg 1", "WEG 1", "", None]),
        "zip": "6300",
        "geo": {"lat": lat, "lon": lon},
    }
    details = {
        "id": pick(
            [listing_id] * 12 + [pick(IDS), None, str(listing_id), 7.0, 2**63, -3]
        ),
        "normalizedPrice": pick(
            [*PRICES, 100_000, 120_000, 100_000.0, 99_999.9, -0.5, "100", 1e30]
        ),
        "currency": pick(["CHF", "CHF", "CHF", "EUR", None]),
        "category": pick(CATEGORIES),
        "surface": pick([None, 0, 50, 50.0, 80.5, "80"]),
        "rooms": pick([None, 2, 2.0, 3.5]),
        "floor": pick([None, 3, "3", "ground", ""]),
        "highlighted": pick([True, False, None, "true"]),
        "tags": pick(TAG_LISTS),
        "address": pick([None, {}, *[address] * 4]),
        "images": [
            pick([None, {"url": None}, {"url": f"{pick(range(300))}.jpg"}]),
            {"url": "none.jpg"},
        ],
        "energy": pick([None, {"label": "A"}, {"label": None}]),
        "promo": pick(["top", {}, {"level": 1}, None]),
        "a.b c": pick(
            [1, {"x`y": {"d3": {"d4": {"d5": {"d6": {"d7": [1.5, "é😀"]}}}}}}]
        ),
        "deep": {"d2": {"d3": {"d4": {"d5": {"d6": {"d7": pick([1, 2.0, 10**25])}}}}}},
        "lists": pick([[], [{}], [{"k": 1}, {"k": "x"}], [[1], 2]]),
        "OBJECT<": pick([None, "", 4]),
    }
    return {name: value for name, value in details.items() if pick(range(12))}


def _generate_response_body(pick, details: dict) -> str:
    payload = {"viewData": None, "propertyDetails": details}
    text = json.dumps(
        pick([payload, dict(reversed(payload.items()))]), indent=pick([None, None, 1])
    )
    malformed_bodies = [
        "",
        text[:-9],
        f"{text} x",
        f"{text},{text}",
        f"[{text}]",
        "null",
        "<html>",
        "{}",
    ]
    malformed_bodies += ['{"propertyDetails": null}', '{"propertyDetails": {}}']
    return pick([text] * 60 + malformed_bodies)


def _generate_responses(pick) -> list[dict]:
    rows = []
    for index in range(700):
        day = RUN_DAY + timedelta(days=pick([-2, 0, 0, 0, 1, 3]))
        listing_id = pick(IDS[:40] + IDS[-4:])
        details = _generate_details(pick, listing_id) | pick(
            [{}, {}, {}, {"searchCity": 1, "propertyId": None}]
        )
        rows.append(
            {
                "response_id": index * 7919 % 1000,
                "id": listing_id,
                "search_date": day,
                "city": pick(["zug"] * 6 + CITIES[-2:]),
                "radius": pick(["10"] * 6 + RADII),
                "attempt": pick([1, 1, 1, 2, 2, 3]),
                "requested_at": make_utc_timestamp(
                    day, pick([0, 1e-6, 30, 59.999999, 60, 600, 630, 1800, 1830.5])
                ),
                "status_code": pick(
                    [200, 200, 200, 204, 399, 400, 503, 503, 503, None]
                ),
                "body": pick([_generate_response_body(pick, details)] * 20 + [None]),
            }
        )
    return rows + rows[::11]


def _generate_raw_documents(pick) -> list[dict]:
    search_dates = [
        "231130",
        "231231",
        "240101",
        "240115",
        "240116",
        "240131",
        "240201",
        "240229",
        "240301",
    ]
    search_dates += ["240310", "240317", "240324", "230901", "231015"]
    rows = []
    for _ in range(520):
        listing_id = pick(IDS)
        search_date = pick(search_dates)
        city = pick(CITIES)
        radius = pick(RADII)
        metadata = {
            "propertyId": pick([str(listing_id)] * 5 + [listing_id, None]),
            "searchCity": pick([city] * 9 + [None]),
            "searchRadius": pick([radius] * 9 + [None]),
            "searchDate": pick(
                [search_date] * 25 + ["240230", "24011", "240101\n", 240101, None]
            ),
        }
        name = f"{listing_id}_{search_date}_{city}_{radius}km.gz"
        edge_case_names = [
            f"backup/{name}",
            f"{name}.tmp",
            name.upper(),
            f"240201_x/{listing_id}.gz",
        ]
        edge_case_names += [
            f"{10**19}_{search_date}_a_5km.gz",
            f"1_240230_{city}_5km.gz",
            f"2_{search_date}__5km.gz",
        ]
        rows.append(
            {
                "object_name": pick([name] * 20 + edge_case_names),
                "modified_at": make_utc_timestamp(
                    date(2024, 2, 1), pick([-1e-6, 0, 0, 1e-6, 90_000, 9e6])
                ),
                "body": _generate_response_body(
                    pick, _generate_details(pick, listing_id) | metadata
                ),
            }
        )
    return _deduplicate(rows, "object_name")


def _generate_staged_documents(pick) -> list[dict]:
    rows = []
    for index in range(260):
        stops = [
            pick(
                [
                    None,
                    {"distance": pick([None, -1, 0, 249, 250, 500, 999, 1000, 2**40])},
                ]
            )
        ] * 2
        stops[0] = {"distance": pick([None, 300, 301, 640, 1500]), "name": "bus"}
        details = {
            "id": pick([None, *range(40, 200)]),
            "category": pick(CATEGORIES),
            "currency": pick(["CHF"] * 6 + ["EUR", None]),
            "normalizedprice": pick(PRICES),
            "surface": pick(
                [None, 0.0, 50.0, 50.0, 80.5, 120.0, float("nan"), float("inf")]
            ),
            "floor": pick([None, "3", "ground"]),
            "tags": pick(TAG_LISTS),
            "searchcity": pick(["zug"] * 4 + ["bülach", None]),
            "searchdate": pick(["240324", "240324", "230101", None]),
            "searchradius": pick([*RADII, None]),
            "energy": pick([None, {"label": "A"}]),
            "address": pick([None, {"zip": "6300", "geo": {"lat": 47.1}}]),
            "commutetimes": pick(
                [None, {}] + [{"defaultpois": {"transportations": stops}}] * 9
            ),
        }
        rows.append(
            {
                "object_name": f"{index}.gz",
                "propertydetails": pick([details] * 15 + [None]),
            }
        )
    return rows


def _generate_stored_properties(pick) -> list[dict]:
    rows = []
    for _ in range(420):
        listing_id, (lat, lon) = pick([None, -3, *IDS[10:], *range(100, 400)]), pick(
            COORDINATES
        )
        values = {
            "id": listing_id,
            "normalizedprice": pick([*PRICES, *PRICES[4:], 101, 2**62 + 19]),
            "currency": pick(["CHF"] * 7 + ["EUR", "eur", None]),
            "category": pick(CATEGORIES),
            "title": pick([None, "", "null", 'A "flat"']),
            "surface": pick([None, 0, -1, 50, 50, 80, 80, 100, 120, 333]),
            "rooms": pick([None, 0.0, -0.0, 2.0, 3.5, 3.5, float("nan"), float("inf")]),
            "floor": pick([None, 2]),
            "yearbuilt": pick([None, 1900, 1990, 1990, 2020]),
            "tags": pick([*TAG_LISTS, ["a, b"], ["a", "b"], ["null"]]),
            "highlighted": pick([None, True, False]),
            "propertyid": str(listing_id),
            "searchcity": pick(CITIES),
            "searchradius": pick([*RADII, "99"]),
            "searchdate": pick(
                ["231231", "240115", "240201", "240324", "240230", "n/a"]
            ),
            "address_geo_lat": lat,
            "address_geo_lon": lon,
        }
        rows.append(
            {f"propertydetails_{name}": value for name, value in values.items()}
        )
    key_fields = ("propertyid", "searchcity", "searchradius", "searchdate")
    rows = _deduplicate(rows, *(f"propertydetails_{name}" for name in key_fields))
    return rows + rows[::7] + rows[::21]


def _generate_towns(_) -> list[dict]:
    towns = [("zug", "north", 60.0), ("Zug", "north", 69.9), ("bülach", None, 1000.0)]
    towns += [("st_gallen_2", "east", float("nan")), ("nowhere", "east", 80.0)]
    return [
        dict(zip(("city", "region", "tax_rate"), town, strict=True)) for town in towns
    ]


def _generate_amenities(pick) -> list[dict]:
    rows = [{"amenity_id": -1, "kind": "ski_resort", "lat": -47.1, "lon": -171.0}]
    for index in range(60):
        lat, lon = pick(COORDINATES)
        kind = pick(["school", "School", "hiking", "", None])
        rows.append(
            {"amenity_id": index * 37 % 101, "kind": kind, "lat": lat, "lon": lon}
        )
    return rows


TABLE_GENERATORS = {
    "searches": _generate_searches,
    "search_pages": _generate_pages,
    "scraped_listings": _generate_scrape_records,
    "api_responses": _generate_responses,
    "raw_documents": _generate_raw_documents,
    "staged_documents": _generate_staged_documents,
    "property_table": _generate_stored_properties,
    "towns": _generate_towns,
    "amenities": _generate_amenities,
}


def read_table_schema(reference_dir: str, name: str) -> pa.Schema:
    """Read a table's schema from the dataset in ``reference_dir``."""
    return pq.ParquetDataset(Path(reference_dir, f"{name}.parquet")).schema


def write_dataset(folder: Path, reference_dir: str, seed: int | None) -> str:
    """Write every table using the schemas in ``reference_dir``. If ``seed`` is None, write empty tables."""
    pick = random.Random(seed).choice
    for name, generate_rows in TABLE_GENERATORS.items():
        write_table(
            folder,
            name,
            [] if seed is None else generate_rows(pick),
            read_table_schema(reference_dir, name),
        )
    return str(folder)
