"""Tests comparing approximate queries and models with exact results, reference fits and held-out listings."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pyarrow.parquet as pq
import pytest

from listing_lake.analytics import activity, spatial
from listing_lake.models import influences, movements, segments, shortlist, valuation
from listing_lake.records.sql import DOCUMENTS_CTES, LISTINGS_CTES
from listing_lake.sources.literals import create_local_df
from tests.made_up import (
    make_document,
    make_utc_timestamp,
    read_table_schema,
    write_table,
)
from tests.support import (
    assert_rows_equal,
    collect_dicts,
    table_rows,
    collect_sorted_tuples,
)


def query_offers(data_dir: str, condition: str) -> list[dict]:
    return table_rows(
        data_dir,
        f"WITH {LISTINGS_CTES} FROM offers WHERE {condition} ORDER BY price, id",
    )


def write_dataset_with_documents(folder, schema_dir: str, bodies: list[str]) -> str:
    modified_at = make_utc_timestamp(date(2024, 1, 1))
    rows = [
        {"object_name": f"{n}.gz", "modified_at": modified_at, "body": body}
        for n, body in enumerate(bodies)
    ]
    write_table(
        folder, "raw_documents", rows, read_table_schema(schema_dir, "raw_documents")
    )
    return str(folder)


def test_approx_price_quantiles_have_rank_error_within_one_percent(spark, dataset):
    groups = defaultdict(list)
    prices_sql = "FROM scraped_listings WHERE last_normalized_price IS NOT NULL ORDER BY last_normalized_price"
    for row in table_rows(dataset, prices_sql):
        week_start = row["search_date"] - timedelta(days=row["search_date"].weekday())
        groups[row["city"], row["currency"], week_start].append(
            row["last_normalized_price"]
        )
    result = collect_sorted_tuples(activity.approx_price_quantiles(spark, dataset))
    assert Counter(row[:4] for row in result) == {
        (*key, len(prices)): 1 for key, prices in groups.items()
    }
    for *key, size, p10, p50, p90 in result:
        for quantile, price in ((0.1, p10), (0.5, p50), (0.9, p90)):
            lower_rank = bisect_left(groups[tuple(key)], price)
            upper_rank = bisect_right(groups[tuple(key)], price)
            assert lower_rank < upper_rank
            assert lower_rank <= (quantile + 0.01) * size + 1
            assert upper_rank >= (quantile - 0.01) * size - 1


def test_approx_active_listings_are_within_five_percent_of_exact_count(spark, dataset):
    exact_counts = table_rows(
        dataset,
        """WITH placed AS (FROM scraped_listings LEFT JOIN towns USING (city))
           SELECT d.*, count(*) AS records, count(DISTINCT id) AS listings
           FROM (SELECT DISTINCT region, search_date FROM placed) d JOIN placed p
             ON p.region IS NOT DISTINCT FROM d.region AND d.search_date - p.search_date BETWEEN 0 AND 6
           GROUP BY ALL""",
    )
    result = {
        row[:3]: row[3]
        for row in collect_sorted_tuples(
            activity.approx_active_listings(spark, dataset)
        )
    }
    assert len(result) == len(exact_counts)
    for row in exact_counts:
        estimate = result[row["region"], row["search_date"], row["records"]]
        assert estimate == pytest.approx(row["listings"], rel=0.05, abs=2)


def test_approx_similar_listings_match_exact_nearest_neighbours(spark, dataset):
    offers = query_offers(dataset, "isfinite(rooms) AND yearbuilt IS NOT NULL")
    points = {
        o["id"]: np.array(
            [
                math.log(o["price"]),
                math.log(o["surface"]),
                o["rooms"] / 4,
                o["yearbuilt"] / 50,
            ]
        )
        for o in offers
    }
    all_points = np.array(list(points.values()))
    neighbours = defaultdict(dict)
    for listing_id, rank, other_id, distance in collect_sorted_tuples(
        spatial.approx_similar_listings(spark, dataset)
    ):
        assert other_id != listing_id
        assert distance == pytest.approx(
            np.linalg.norm(points[listing_id] - points[other_id])
        )
        neighbours[listing_id][other_id] = rank, distance
    for listing_id, point in points.items():
        expected_distances = np.sort(np.linalg.norm(all_points - point, axis=1))[1:6]
        ranks, distances = zip(*sorted(neighbours[listing_id].values()), strict=True)
        assert ranks == (1, 2, 3, 4, 5)
        assert distances == pytest.approx(expected_distances)


@pytest.mark.parametrize("name", ["sample", "awkward"])
def test_hedonic_model_matches_least_squares_fit_with_city_dummies(
    spark, request, name
):
    data_dir = request.getfixturevalue(name)
    homes = query_offers(
        data_dir,
        "category IN ('flat', 'house') AND price >= 10000 AND yearbuilt IS NOT NULL",
    )
    features = np.array(
        [
            [
                math.log(h["surface"]),
                (2024 - h["yearbuilt"]) / 10,
                h["category"] == "house",
            ]
            + [tag in (h["tags"] or []) for tag in ("view", "garden", "lift")]
            for h in homes
        ]
    )
    city_indices = np.unique([h["city"] for h in homes], return_inverse=True)[1]
    city_dummies = np.eye(city_indices.max() + 1)[city_indices]
    target = np.log([float(h["price"]) for h in homes])

    def compute_rss(design_matrix, y):
        return np.sum((design_matrix @ np.linalg.lstsq(design_matrix, y)[0] - y) ** 2)

    fitted = {
        row["term"]: row
        for row in collect_dicts(valuation.hedonic_price_model(spark, data_dir))
    }
    term_names = ("ln_surface", "age_decades", "house", "view", "garden", "lift")
    residuals = target - features @ [fitted[term]["coefficient"] for term in term_names]
    expected_rss = compute_rss(np.hstack([features, city_dummies]), target)
    assert compute_rss(city_dummies, residuals) == pytest.approx(
        expected_rss, rel=1e-10
    )
    assert {row["offers"] for row in fitted.values()} == {len(homes)}


def test_price_estimates_beat_median_baseline_without_target_leakage(
    spark, sample, tmp_path
):
    estimates = {
        row["id"]: row
        for row in collect_dicts(valuation.estimate_prices(spark, sample))
    }
    median_ppm2 = np.median(
        [offer["ppm2"] for offer in query_offers(sample, "id % 5 <> 0")]
    )
    held_out = query_offers(sample, "id % 5 = 0")
    assert {i for i, row in estimates.items() if row["subset"] == "held_out"} == {
        o["id"] for o in held_out
    }
    model_error = np.median(
        [abs(estimates[o["id"]]["estimate"] / o["price"] - 1) for o in held_out]
    )
    baseline_error = np.median([abs(median_ppm2 / o["ppm2"] - 1) for o in held_out])
    assert model_error < 0.6 * baseline_error

    table = pq.read_table(f"{sample}/property_table.parquet")
    rows = table.to_pylist()
    for row in rows:
        if (row["propertydetails_id"] or 0) % 5 == 0 and row[
            "propertydetails_normalizedprice"
        ]:
            row["propertydetails_normalizedprice"] *= 3
    write_table(tmp_path, "property_table", rows, table.schema)
    perturbed_df = valuation.estimate_prices(spark, str(tmp_path)).select(
        "id", "estimate"
    )
    assert_rows_equal(
        perturbed_df, [(i, row["estimate"]) for i, row in estimates.items()]
    )


def test_price_estimates_are_robust_to_outliers(spark, tiny, tmp_path):
    # Synthetic prices depend only on city and view, except for placeholders and extra-digit typos.
    def compute_true_price(listing_id: int) -> float:
        return (
            100
            * (6000, 9000, 12_000)[listing_id % 3]
            * (1.2 if listing_id % 7 < 3 else 1)
        )

    rows = []
    for listing_id in range(600):
        bad_prices = {11: 1, 12: int(compute_true_price(listing_id)) * 10, 13: None}
        home = {
            "id": listing_id,
            "normalizedprice": bad_prices.get(
                listing_id % 50, int(compute_true_price(listing_id))
            ),
        }
        home |= {"currency": "CHF", "surface": 100, "searchcity": "abc"[listing_id % 3]}
        home |= {"tags": [" View", None] if listing_id % 7 < 3 else None}
        rows.append({f"propertydetails_{name}": value for name, value in home.items()})
    write_table(
        tmp_path, "property_table", rows, read_table_schema(tiny, "property_table")
    )
    estimates = collect_dicts(valuation.estimate_prices(spark, str(tmp_path)))
    assert Counter(row["subset"] for row in estimates) == {
        "held_out": 120,
        "unpriced": 12,
    }
    assert all(
        row["estimate"] == pytest.approx(compute_true_price(row["id"]), rel=0.01)
        for row in estimates
    )


@pytest.mark.parametrize("name", ["awkward", "empty"])
def test_models_return_finite_results_on_edge_case_datasets(spark, request, name):
    data_dir = request.getfixturevalue(name)
    expected_ids_sql = f"""WITH {LISTINGS_CTES} SELECT id FROM listings
        WHERE currency = 'CHF' AND surface > 0 AND (id % 5 = 0 OR coalesce(price, 0) <= 0)"""
    estimates = collect_dicts(valuation.estimate_prices(spark, data_dir))
    assert sorted(row["id"] for row in estimates) == sorted(
        row["id"] for row in table_rows(data_dir, expected_ids_sql)
    )
    assert all(0 < row["estimate"] < math.inf for row in estimates)

    labels_sql = f"""WITH {DOCUMENTS_CTES}
        SELECT id, EXISTS (FROM daily_documents l WHERE l.id = f.id AND l.price > 0
            AND l.price < f.price AND l.search_date - f.search_date BETWEEN 1 AND 60)
        FROM (FROM daily_documents QUALIFY recency = min(recency) OVER (PARTITION BY id)) f
        WHERE id % 5 = 0 AND price > 0 AND search_date + 60 <= (SELECT max(search_date) FROM usable)"""
    predictions_df = movements.predict_price_cuts(spark, data_dir)
    assert_rows_equal(
        predictions_df.drop("score"),
        [row.values() for row in table_rows(data_dir, labels_sql)],
    )
    assert all(0 <= row["score"] <= 1 for row in collect_dicts(predictions_df))
    assert all(
        math.isfinite(row["effect"])
        for row in collect_dicts(influences.price_drivers(spark, data_dir))
    )
    assert all(
        0 < row["discount"] <= 0.5
        for row in collect_dicts(shortlist.attractive_offers(spark, data_dir))
    )
    assert segments.market_segments(spark, data_dir).count() == len(
        query_offers(data_dir, "price >= 10000")
    )


def test_price_cut_predictions_beat_random_baseline(spark, large):
    scored_df = movements.predict_price_cuts(spark, large)
    positive_scores, negative_scores = (
        np.array(
            [
                row["score"]
                for row in collect_dicts(scored_df)
                if row["was_cut"] == label
            ]
        )
        for label in (True, False)
    )
    auc = np.mean(
        (positive_scores[:, None] > negative_scores)
        + (positive_scores[:, None] == negative_scores) / 2
    )
    assert auc > 0.62
    assert movements.compute_roc_auc(scored_df, "score", "was_cut") == pytest.approx(
        auc
    )


def test_price_cut_scores_increase_with_overpricing_without_label_leakage(
    spark, tiny, tmp_path
):
    # Synthetic histories of identical flats; the more expensive half gets a price cut a month later.
    def score_listings(folder, held_out_are_cut: bool) -> list[tuple]:
        bodies = [
            make_document(-1, None, "240601"),
            "{",
            make_document(-2, 0, "240101"),
        ]
        for listing_id in range(200):
            price = 900_000 + listing_id * 1000
            flat_fields = {"surface": 100, "category": "flat"}
            is_cut = listing_id >= 100 and (held_out_are_cut or listing_id % 5 != 0)
            bodies.append(make_document(listing_id, price, "240101", **flat_fields))
            bodies.append(
                make_document(listing_id, price - is_cut, "240201", **flat_fields)
            )
        folder.mkdir()
        return sorted(
            collect_sorted_tuples(
                movements.predict_price_cuts(
                    spark, write_dataset_with_documents(folder, tiny, bodies)
                )
            )
        )

    ids, labels, scores = zip(*score_listings(tmp_path / "cut", True), strict=True)
    assert ids == tuple(range(0, 200, 5))
    assert labels == (False,) * 20 + (True,) * 20
    assert max(scores[:20]) < min(scores[20:])
    assert [
        row[2] for row in score_listings(tmp_path / "kept", False)
    ] == pytest.approx(scores)


def test_roc_auc_gives_ties_half_weight(spark):
    scored_df = create_local_df(
        spark, [(0.5, True), (0.5, False), (0.1, False)], "score double, cut boolean"
    )
    assert movements.compute_roc_auc(scored_df, "score", "cut") == 0.75
    assert movements.compute_roc_auc(scored_df.filter("cut"), "score", "cut") is None


def test_price_index_uses_only_repeat_listings(spark, tiny, tmp_path):
    # Synthetic histories: a 10% increase, a typo, and two months that no price pair connects to the rest.
    histories = {
        1: {"240101": 50, "240131": 100, "240201": 110},
        2: {"240210": 1000, "240301": 500},
        3: {"240101": 7, "240301": 700},
        4: {"240601": 10, "240701": 20},
    }
    bodies = [
        make_document(listing_id, price, search_date, currency="CHF")
        for listing_id, prices_by_date in histories.items()
        for search_date, price in prices_by_date.items()
    ]
    expected = [(1, 100.0, 1), (2, 110.0, 2), (3, 55.0, 1), (6, None, 1), (7, None, 1)]
    index_df = movements.repeat_price_index(
        spark, write_dataset_with_documents(tmp_path, tiny, bodies)
    )
    assert_rows_equal(
        index_df, [(date(2024, month, 1), *rest) for month, *rest in expected]
    )


def test_price_index_matches_reference_least_squares_fit(spark, dataset):
    pairs = table_rows(
        dataset,
        f"""WITH {DOCUMENTS_CTES}
            SELECT lag(month_start) OVER months AS earlier, month_start,
                price / lag(price) OVER months AS ratio
            FROM monthly_documents WHERE currency = 'CHF' AND price > 0
            WINDOW months AS (PARTITION BY id ORDER BY month_start) QUALIFY ratio BETWEEN 0.5 AND 2""",
    )
    pair_counts = Counter(
        pair[column] for pair in pairs for column in ("earlier", "month_start")
    )
    months = sorted(pair_counts)
    design_matrix = np.array(
        [
            [(m == p["month_start"]) - (m == p["earlier"]) for m in months[1:]]
            for p in pairs
        ]
    )
    log_levels = (
        [0, *np.linalg.lstsq(design_matrix, np.log([p["ratio"] for p in pairs]))[0]]
        if pairs
        else []
    )
    edges, connected_months = [
        {pair["earlier"], pair["month_start"]} for pair in pairs
    ], set(months[:1])
    for _ in months:
        connected_months = connected_months.union(
            *(edge for edge in edges if edge & connected_months)
        )
    expected = [
        (
            month,
            100 * math.exp(log_level) if month in connected_months else None,
            pair_counts[month],
        )
        for month, log_level in zip(months, log_levels, strict=True)
    ]
    assert_rows_equal(movements.repeat_price_index(spark, dataset), expected)


def test_price_drivers_recover_injected_effect(spark, awkward, tmp_path):
    # Synthetic histories: prices of listings with a pool drop by 10%; the rest change only by random noise.
    rng, bodies = np.random.default_rng(0), []
    for listing_id in range(600):
        home = {
            "currency": "CHF",
            "category": "flat",
            "surface": int(rng.integers(50, 150)),
        }
        home["tags"] = ["pool"] if rng.random() < 0.4 else []
        last_price = int(1e6 * (0.9 if home["tags"] else 1) * rng.normal(1, 0.01))
        bodies.append(make_document(listing_id, 10**6, "240101", **home))
        bodies.append(make_document(listing_id, last_price, "240301", **home))
    for name in ("towns", "amenities"):
        pq.write_table(
            pq.read_table(f"{awkward}/{name}.parquet"), tmp_path / f"{name}.parquet"
        )
    report = collect_dicts(
        influences.price_drivers(
            spark, write_dataset_with_documents(tmp_path, awkward, bodies)
        )
    )
    (top_driver,) = [row for row in report if row["rank"] == 1]
    assert top_driver["term"] == "tag=pool"
    assert top_driver["effect"] == pytest.approx(math.log(0.9), abs=0.01)
    assert top_driver["held_out_share"] > 0.9


def test_price_drivers_include_rare_tags_amenity_kinds_and_quarters(
    spark, tiny, tmp_path
):
    # Synthetic histories in which the rarest of 60 tags, the last of 16 quarters and the distance to
    # the last of 10 amenity kinds each affect the price.
    rng, bodies = np.random.default_rng(0), []
    locations = rng.uniform(-1, 1, (10, 2))
    for listing_id in range(3000):
        tag = 59 if listing_id % 100 == 1 else int(rng.integers(59))
        quarter = 15 if listing_id % 25 == 2 else int(rng.integers(15))
        lat, lon = rng.uniform(-1, 1, 2).tolist()
        home = {
            "currency": "CHF",
            "surface": 100,
            "tags": [f"t{tag}"],
            "address": {"geo": {"lat": lat, "lon": lon}},
        }
        log_change = (
            -0.2 * (tag == 59)
            + 0.1 * (quarter == 15)
            + 0.05 * math.log(math.dist(locations[9], (lat, lon)))
        )
        month = f"{20 + quarter // 4}{1 + 3 * (quarter % 4):02}"
        bodies.append(make_document(listing_id, 10**6, f"{month}01", **home))
        bodies.append(
            make_document(
                listing_id, int(1e6 * math.exp(log_change)), f"{month}20", **home
            )
        )
    amenities = [
        {"amenity_id": n, "kind": f"k{n}", "lat": lat, "lon": lon}
        for n, (lat, lon) in enumerate(locations)
    ]
    for name, rows in {"amenities": amenities, "towns": []}.items():
        write_table(tmp_path, name, rows, read_table_schema(tiny, name))
    report = collect_dicts(
        influences.price_drivers(
            spark, write_dataset_with_documents(tmp_path, tiny, bodies)
        )
    )
    effects = {row["term"]: row["effect"] for row in report}
    assert effects["tag=t59"] == pytest.approx(-0.2, abs=0.04)
    assert effects["quarter=2023Q4"] == pytest.approx(0.1, abs=0.02)
    assert effects["ln_metres_to_k9"] == pytest.approx(0.05, abs=0.01)


def test_price_model_uses_rarest_tag_as_feature(spark):
    # Synthetic flats at CHF 10,000 per square metre, with a 50% premium for the rarest tag.
    tags = [59] * 10 + [tag for tag in range(59) for _ in range(12)]
    rows = [
        (n, "zug", "flat", 3.0, 2000, [f"t{tag}"], 100.0, 10**6 + 500_000 * (tag == 59))
        for n, tag in enumerate(tags)
    ]
    listings_df = spark.createDataFrame(
        rows, ["id", *valuation.MODEL_INPUTS, "surface", "price"]
    )
    estimates = collect_dicts(
        valuation.fit_price_model(listings_df).estimate(listings_df)
    )
    assert all(
        row["estimate"] == pytest.approx(row["price"], rel=0.05) for row in estimates
    )


def test_shortlist_finds_underpriced_offers(spark, tiny, tmp_path):
    # Synthetic market in which every flat is priced at CHF 10,000 per square metre.
    flat_fields = {"currency": "CHF", "category": "flat", "searchcity": "zug"}
    market_rows = [
        flat_fields | {"id": n, "surface": 50 + n, "normalizedprice": (50 + n) * 10_000}
        for n in range(40)
    ]
    candidates = {
        1: (800_000, 500),
        2: (700_000, 501),
        3: (100_000, 10),
        4: (1_100_000, 10),
        5: (900_000, 0),
    }
    staged_rows = [
        flat_fields
        | {"id": listing_id, "surface": 100.0, "normalizedprice": price}
        | {
            "commutetimes": {
                "defaultpois": {"transportations": [{"distance": stop_distance_m}]}
            }
        }
        | ({"address": {"geo": {"lat": 47.0, "lon": 8.0}}} if listing_id == 1 else {})
        for listing_id, (price, stop_distance_m) in candidates.items()
    ]
    tables = {
        "property_table": [
            {f"propertydetails_{k}": v for k, v in row.items()} for row in market_rows
        ],
        "staged_documents": [
            {"object_name": f"{row['id']}.gz", "propertydetails": row}
            for row in staged_rows
        ],
        "towns": [{"city": "zug", "tax_rate": 60.0}],
        "amenities": [{"amenity_id": 1, "kind": "school", "lat": 47.001, "lon": 8.0}],
    }
    for name, rows in tables.items():
        write_table(tmp_path, name, rows, read_table_schema(tiny, name))
    shortlist_df = shortlist.attractive_offers(spark, str(tmp_path))
    assert_rows_equal(
        shortlist_df.select("rank", "id", "discount", "stop_m", "school_m", "tax_rate"),
        [(1, 1, 0.2, 500, 111, 60.0), (2, 5, 0.1, 0, None, 60.0)],
    )


def test_segments_are_compact_and_ordered_by_price(spark, sample):
    offers = query_offers(sample, "price >= 10000")
    points = np.log([[offer["price"], offer["surface"]] for offer in offers])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    segment_by_id = dict(collect_sorted_tuples(segments.market_segments(spark, sample)))
    labels = np.array([segment_by_id.pop(offer["id"]) for offer in offers]) - 1
    centroids = np.array(
        [points[labels == segment].mean(axis=0) for segment in range(6)]
    )
    squared_distances = np.square(points[:, None] - centroids).sum(axis=2)
    price_only_inertia = sum(
        np.square(bucket - bucket.mean(axis=0)).sum()
        for bucket in np.array_split(points, 6)
    )

    assert not segment_by_id
    assert list(centroids[:, 0]) == sorted(centroids[:, 0])
    assert np.mean(squared_distances.argmin(axis=1) == labels) > 0.98
    assert (
        squared_distances[np.arange(len(labels)), labels].sum()
        < 0.5 * price_only_inertia
    )


def test_identical_offers_form_single_segment(spark, tiny, tmp_path):
    offer = {"currency": "CHF", "normalizedprice": 333_333, "surface": 77}
    rows = [
        {f"propertydetails_{k}": v for k, v in (offer | {"id": n}).items()}
        for n in range(7)
    ]
    write_table(
        tmp_path, "property_table", rows, read_table_schema(tiny, "property_table")
    )
    assert_rows_equal(
        segments.market_segments(spark, str(tmp_path)), [(n, 1) for n in range(7)]
    )
