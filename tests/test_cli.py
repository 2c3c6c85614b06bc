"""Tests for the command-line interface."""

import pytest

from rooftree import cli
from rooftree.functions.markup import CardLayout, Selector
from rooftree.operators.selection import Selection
from rooftree.plans import dashboard
from tests.compare import assert_rows_equal


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "start_session", lambda master: spark)
    return cli.main


def test_every_job_prints_help(capsys):
    parser = cli.build_parser()
    for name, job in cli.discover_jobs().items():
        with pytest.raises(SystemExit) as exc_info:
            parser.parse_args([name, "--help"])
        assert (
            exc_info.value.code == 0
            and job.__doc__.split()[0] in capsys.readouterr().out
        )


def test_parses_json_option_into_card_layout():
    layout_json = (
        '{"card": {"tag": "li"}, "fields": {"link": {"tag": "a", "read": "href"}}}'
    )
    options = cli.build_parser().parse_args(
        ["extract_cards_any_site", "tables", "--layout", layout_json]
    )
    assert options.layout == CardLayout(
        Selector("li"), {"link": Selector("a", read="href")}
    )


def test_prints_result_to_stdout(run, small_dir, capsys):
    run(["top_cities", small_dir, "--k", "2"])
    stdout = capsys.readouterr().out
    assert "city_rank" in stdout and "\n|2 " in stdout and "\n|3 " not in stdout


def test_saves_result_as_parquet(spark, run, small_dir, tmp_path):
    output_path = str(tmp_path / "result")
    selection_json = '{"states": ["ZE"], "price_range": [0, 500000]}'
    run(
        [
            "--save",
            output_path,
            "filter_listings",
            small_dir,
            "--selection",
            selection_json,
        ]
    )
    expected_df = dashboard.filter_listings(
        spark, small_dir, Selection(["ZE"], price_range=(0, 500_000))
    )
    assert_rows_equal(spark.read.parquet(output_path), expected_df)
