"""End-to-end CLI tests on a single lake, from the initial run through reporting. All input is synthetic."""

import json

import pytest

from listing_lake import cli
from listing_lake.records.responses import RESPONSE_SCHEMA
from listing_lake.sources.lake import Lake
from listing_lake.sources.literals import create_local_df
from tests.made_up import make_listing_card, make_page_row, save_page
from tests.support import assert_rows_equal
from tests.test_daily import MONDAY, TUESDAY, make_response_row


def test_every_command_has_help(capsys):
    for name in cli.COMMANDS:
        with pytest.raises(SystemExit) as exc_info:
            cli.main([name, "--help"])
        assert exc_info.value.code == 0
        assert name in capsys.readouterr().out


def test_lake_lifecycle_end_to_end(spark, tiny, tmp_path, capsys):
    details = {"currency": "CHF", "surface": 50}
    details["commuteTimes"] = {"defaultPois": {"transportations": [{"distance": 300}]}}
    prices = {MONDAY: 500, TUESDAY: 400}
    response_rows = [
        make_response_row(day.day, 1, day, 200, normalizedPrice=price, **details)
        for day, price in prices.items()
    ]
    create_local_df(spark, response_rows, RESPONSE_SCHEMA).write.parquet(
        f"{tmp_path}/log"
    )
    for day, price in prices.items():
        save_page(
            tmp_path / "pages",
            make_page_row(
                day, 1, make_listing_card(1, f"CHF {price}") + '<a href="?pn=2">'
            ),
        )
    lake = Lake(spark, f"{tmp_path}/lake")
    paths = {
        "lake": lake.root,
        "pages": f"{tmp_path}/pages",
        "responses": f"{tmp_path}/log",
    }
    paths |= {"searches": f"{tiny}/searches.parquet", "towns": f"{tiny}/towns.parquet"}

    def run_cli(command, *args):
        path_options = [
            f"--{option}={paths[option]}"
            for option in cli.COMMANDS[command][1]
            if option in paths
        ]
        cli.main([command, *path_options, *map(str, args)])
        stdout = capsys.readouterr().out
        return json.loads(stdout) if stdout.startswith("{") else stdout

    def run_report(name):
        run_cli("report", name, "--data", lake.root, "--output", tmp_path / name)
        return spark.read.parquet(f"{tmp_path}/{name}")

    run_cli("plan-downloads", "--date", MONDAY)
    run_cli("missing-pages")
    assert_rows_equal(
        spark.read.parquet(lake.output_path("missing_pages")).select("page_no"),
        [(2,), (2,)],
    )
    assert run_cli("plan-requests", "--date", MONDAY)["scheduled"] == 1
    run_cli("open-requests", "--date", MONDAY)
    assert run_cli("run", "--date", MONDAY)["inserted"] == 1
    assert "merged" in run_cli("trace", "--date", MONDAY)
    assert run_cli("backfill")[str(TUESDAY)]["replaced"] == 1

    assert_rows_equal(run_report("best_value").select("id", "price_per_m2"), [(1, 8.0)])
    assert_rows_equal(run_report("price_history").select("price"), [(500,), (400,)])
    assert_rows_equal(
        run_report("price_cuts").select("id", "last_cut_date"), [(1, TUESDAY)]
    )
    assert_rows_equal(run_report("transit_proximity").select("band"), [("under_500m",)])

    assert run_cli("stage", "--date", MONDAY) == {"staged": 1}
    assert run_cli("merge")["replaced"] == 1
    run_cli("full-load", "--table", "cli_space.homes")
    assert (
        spark.table("cli_space.homes").first()["propertydetails_normalizedprice"] == 500
    )
    assert run_cli("undo-full-load") == {"version": 5}
    assert run_cli("restore", "--version", 1) == {"version": 6}
    assert (
        spark.read.parquet(run_cli("fix-path")["path"]).first()[
            "propertydetails_normalizedprice"
        ]
        == 400
    )
    assert run_cli("pack", "--day", MONDAY) == {"packed": 1}
    assert str(MONDAY) in run_cli("coverage") and str(TUESDAY) in run_cli("inventory")
    assert "updated" in run_cli("changes", "--version", 1)
    assert run_cli("rebuild") == {"version": 7}
    run_cli("restate", "--currency", "CHF", "EUR", "--rate", "1.05")
    run_cli("repair")
    assert run_cli("delete-delisted", "--data", lake.root) == {"deleted": 0}
    assert "420" in run_cli("versions")
    run_cli("publish")

    assert run_cli("upload", "--files", lake.raw.pack_folder) == {"landed": 0}
    run_cli("compact", "--files", lake.raw.folder)
    assert "240326" in run_cli("list", "--files", paths["pages"])
    run_cli("stream-documents")
    run_cli("stream-pages", "--currencies", "EUR")
    assert (
        spark.read.parquet(f"{lake.quarantine_path('streamed_pages')}/*").count() == 2
    )
    run_cli("stream-records", "--data", tiny)
    run_cli("stream-responses", "--data", tiny)
    assert (
        len(list((tmp_path / "lake" / "streams").glob("*/checkpoint/commits/0"))) == 7
    )
