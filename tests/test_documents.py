"""Tests for JSON validation, enrichment and flattening. All bodies are synthetic, many intentionally malformed."""

import gzip
import json
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import count

from listing_lake.operators.flatten import ColumnNameCollisionError, flatten_structs
from listing_lake.plans import fetching, flattening, loading
from listing_lake.records.documents import judge_documents, known
from listing_lake.records.properties import select_short_names
from listing_lake.records.responses import RESPONSE_SCHEMA
from listing_lake.sources.literals import create_local_df
from tests.made_up import make_document, make_utc_timestamp
from tests.support import assert_rows_equal, collect_dicts, table_rows

DAY = date(2024, 3, 25)


def make_objects_df(spark, bodies):
    rows = [(f"{index}.gz", body) for index, body in enumerate(bodies)]
    return create_local_df(spark, rows, "object_name string, body string")


def write_files(folder: Path, bodies: dict[str, str]) -> str:
    for name, body in bodies.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(gzip.compress(body.encode()))
    return str(folder)


def test_only_strict_json_is_accepted(spark):
    valid_body = make_document(1, 5)
    cases = {
        f" \n{valid_body}\r\n": "ok",
        valid_body.replace('"id"', '"note": 1, "note": 2, "id"'): "ok",
        f"{valid_body}{valid_body}": "not_json",
        f"{valid_body}, 1": "not_json",
        f"{valid_body}]": "not_json",
        valid_body.replace('"', "'"): "not_json",
        valid_body.replace("5", "NaN"): "not_json",
        valid_body.replace("5", "05"): "not_json",
        valid_body.replace("}}", ",}}"): "not_json",
        valid_body.replace("zug", "z\tg"): "not_json",
        valid_body.replace("propertyDetails", "propertydetails"): "no_details",
        '{"propertyDetails": "{}"}': "no_details",
        valid_body.replace('"id": 1', '"id": 1.0'): "no_id",
        valid_body.replace('"id": 1', '"id": 1e0'): "no_id",
        valid_body.replace('"id": 1', '"id": true'): "no_id",
        valid_body.replace('"240101"', "240101"): "bad_date",
    }
    validated_df = judge_documents(make_objects_df(spark, cases))
    assert dict(validated_df.select("body", "verdict").collect()) == cases


def test_prices_are_floored_to_integers(spark):
    raw_prices = [
        "1250000.0",
        "1.25E7",
        "99.99999999999999999",
        "-0.5",
        "-7",
        str(2**63 - 1),
        "1e30",
        '"5"',
    ]
    bodies = [
        make_document(index, "PRICE").replace('"PRICE"', text)
        for index, text in enumerate(raw_prices)
    ]
    prices_df = judge_documents(make_objects_df(spark, bodies)).select(
        "id", known("normalizedPrice")
    )
    assert_rows_equal(
        prices_df, enumerate([1_250_000, 12_500_000, 99, -1, -7, 2**63 - 1, None, None])
    )


def build_expected_documents(responses: list[dict]) -> dict[str, dict]:
    attempts_by_request = {}
    for row in sorted(responses, key=lambda row: row["response_id"]):
        request_key = row["id"], row["search_date"], row["city"], row["radius"]
        attempts_by_request.setdefault(request_key, {})[row["attempt"]] = row
    documents = {}
    for (listing_id, day, city, radius), attempts in attempts_by_request.items():
        response = attempts.get(
            2 if attempts.get(1, {}).get("status_code") == 503 else 1
        )
        try:
            body = (
                json.loads(response["body"]) if response["status_code"] < 400 else None
            )
            body["propertyDetails"].update(
                propertyId=str(listing_id),
                searchCity=city,
                searchRadius=radius,
                searchDate=f"{day:%y%m%d}",
            )
        except (TypeError, ValueError, KeyError, AttributeError):
            continue
        documents[f"{listing_id}_{day:%y%m%d}_{city}_{radius}km.gz"] = body
    return documents


def test_cached_documents_are_enriched_with_search_metadata(spark, dataset):
    expected = build_expected_documents(table_rows(dataset, "FROM api_responses"))
    cached_rows = collect_dicts(fetching.cache_details(spark, dataset))
    assert len(cached_rows) == len(expected)
    for row in cached_rows:
        assert "\n" not in row["document"]
        assert json.loads(row["document"]) == expected[row["object_name"]]
        api_id = expected[row["object_name"]]["propertyDetails"].get("id")
        assert row["api_id"] == (
            api_id if type(api_id) is int and api_id < 2**63 else None
        )


def test_caching_preserves_raw_json_and_reports_failed_and_rejected_responses(
    spark, lake
):
    raw_body = (
        '{"propertyDetails": {"id": 1, "rooms": 2.0, "cut": "\\ud83d", "big": 1E400}}'
    )
    responses = [
        (200, raw_body),
        (200, "<html>"),
        (404, "{}"),
        (200, '{"propertyDetails": {\n}}'),
    ]
    rows = [
        (n, n, DAY, "zug", "10", 1, make_utc_timestamp(DAY), *response)
        for n, response in enumerate(responses)
    ]
    counts = fetching.cache_documents(
        create_local_df(spark, rows, RESPONSE_SCHEMA), lake, DAY
    )

    assert counts == {
        "requests": 4,
        "documents": 2,
        "failed_requests": 1,
        "rejected_bodies": 1,
    }
    files = Path(lake.output_path("documents", DAY)).glob("*.gz")
    lines = sorted(
        line
        for file in files
        for line in gzip.decompress(file.read_bytes()).splitlines()
    )
    assert lines[0].decode().endswith(raw_body[21:])
    assert len(json.loads(lines[1])["propertyDetails"]) == 4
    quarantined_df = spark.read.parquet(lake.quarantine_path("responses", DAY))
    assert_rows_equal(
        quarantined_df.select("id", "defect", "body"), [(1, "not_json", "<html>")]
    )
    failed_df = spark.read.parquet(lake.output_path("failed_requests", DAY))
    assert_rows_equal(failed_df.select("id", "status_code"), [(2, 404)])


def test_flattening_is_breadth_first_and_preserves_special_characters_in_names(spark):
    nested_df = spark.sql(
        """SELECT named_struct('b', named_struct('c.d', 1), 'e', array(named_struct('f', 2))) AS a,
                  3 AS `g``h`, CAST(NULL AS struct<j: int, Bulky: int>) AS i"""
    )
    flat_df = flatten_structs(nested_df, drop=["i_bulky", "absent"])
    assert flat_df.columns == ["g`h", "a_e", "i_j", "a_b_c.d"]
    assert_rows_equal(flat_df, [(3, [{"f": 2}], None, 1)])
    assert flatten_structs(flat_df).schema == flat_df.schema


def test_flattening_raises_on_column_name_collision(spark, lake, tmp_path):
    with pytest.raises(ColumnNameCollisionError, match=r"A_b, a\.b"):
        flatten_structs(spark.sql("SELECT named_struct('b', 1) AS a, 2 AS A_b"))
    folder = write_files(
        tmp_path / "in", {"1.gz": '{"a": {"id": 1}}', "2.gz": '{"a": {"ID": 1}}'}
    )
    with pytest.raises(ColumnNameCollisionError):
        flattening.flatten_folder(folder, lake, DAY)


def test_flatten_folder_infers_schema_from_all_documents(lake, tmp_path):
    bodies = {
        "1.gz": '{"A": {"n": 1, "x": 1, "mixed": {"k": 1}, "none": null, "void": {}, "t": ""}}',
        "deep/2.gz": '{"A": {"n": 2,\n "x": 1.0, "mixed": "top", "list": [{}], "t": 4}, "ok": true}',
        "3.gz": '{"propertyDetails": {"images": [1]}}',
        "cut.gz": '{"A": {"lost": ',
        "4.gz.tmp": '{"ignored": 1}',
    }
    flat_df = flattening.flatten_folder(write_files(tmp_path / "in", bodies), lake, DAY)
    expected_columns = [
        ("ok", "boolean", 1),
        ("A_n", "bigint", 2),
        ("A_x", "double", 2),
    ]
    expected_columns += [
        ("A_mixed", "string", 2),
        ("A_list", "array", 1),
        ("A_t", "string", 2),
    ]
    assert_rows_equal(
        flattening.describe_flat_table(flat_df),
        [(*column, 3) for column in expected_columns],
    )
    assert_rows_equal(flat_df.select("A_mixed"), [('{"k":1}',), ("top",), (None,)])
    quarantined_df = lake.spark.read.parquet(lake.quarantine_path("json", DAY))
    assert_rows_equal(quarantined_df, [("cut.gz", "not_json", bodies["cut.gz"])])


def test_flatten_folder_without_valid_documents_has_no_columns(lake, tmp_path):
    flat_df = flattening.flatten_folder(
        write_files(tmp_path / "in", {"1.gz": "[]"}), lake, DAY
    )
    assert flattening.describe_flat_table(flat_df).count() == 0


def test_rebuild_keeps_latest_document_per_listing(lake, tmp_path):
    bodies = {
        "a.gz": make_document(1, 100, "240101", floor=3, highlighted=True),
        "backup/b.gz": make_document(
            1, 90.5, "240220", surface="large", extra={"new": 1}
        ),
        "c.gz": make_document(
            2, None, "240101", floor=3, images=[{"url": "x"}], address="unknown"
        ),
        "d.gz": make_document(2, 5, "240230"),
    }
    folder = write_files(tmp_path / "raw", bodies)
    for _ in range(2):
        loading.rebuild(lake, folder)
        table_df = lake.properties.read()
        actual_df = select_short_names(
            table_df,
            "id",
            "price",
            "surface",
            "floor",
            "highlighted",
            "extra_new",
            "zip",
        )
        assert_rows_equal(
            actual_df,
            [
                (1, 90, None, None, None, 1, None),
                (2, None, None, "3", None, None, None),
            ],
        )
    assert "propertydetails_images" not in table_df.columns
    quarantined_df = lake.spark.read.parquet(
        lake.quarantine_path("documents", "rebuild")
    )
    assert_rows_equal(
        quarantined_df.select("object_name", "verdict"), [("d.gz", "bad_date")]
    )


def test_schema_evolution_preserves_all_values(spark, dataset):
    report = {
        row["column_name"]: row
        for row in collect_dicts(flattening.evolve_schema(spark, dataset))
    }
    changes = {
        name: row["change"] for name, row in report.items() if row["change"] != "same"
    }
    assert changes == {
        "propertydetails_surface": "retyped",
        "propertydetails_floor": "retyped",
        "propertydetails_highlighted": "removed",
        "propertydetails_energy_label": "added",
        "propertydetails_energy_heating": "added",
    }
    floor = report["propertydetails_floor"]
    assert floor.items() >= {"stored_type": "bigint", "source_type": "string"}.items()
    assert floor["merged_type"] == "string"
    assert report["propertydetails_surface"]["merged_type"] == "double"

    input_dfs = [
        spark.read.parquet(f"{dataset}/property_table.parquet"),
        flattening.flat_staged(
            spark.read.parquet(f"{dataset}/staged_documents.parquet")
        ),
    ]
    non_null_counts = [
        collect_dicts(df.agg(*(count(name).alias(name) for name in df.columns)))[0]
        for df in input_dfs
    ]
    for name, row in report.items():
        assert row["non_null"] == sum(counts.get(name, 0) for counts in non_null_counts)
