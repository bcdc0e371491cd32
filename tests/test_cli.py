"""End-to-end tests that run CLI commands against a shared data lake."""

from __future__ import annotations

import pytest

from forecourt import cli
from forecourt.queries.index import all_queries
from forecourt.schemas import FEED, STAGED_FILES
from tests.support import record, write_parquet


@pytest.fixture
def forecourt(spark, tmp_path):
    """Return a CLI runner that turns keyword arguments into path options under ``tmp_path``."""

    def run(command, *args, **paths):
        options = [f"--{option}={tmp_path / name}" for option, name in paths.items()]
        cli.main([command, *options, *args])

    return run


@pytest.fixture
def rows_in(spark, tmp_path):
    return lambda name: spark.read.parquet(str(tmp_path / name)).count()


def test_end_to_end_from_synthetic_sales_to_report(
    spark, forecourt, rows_in, tmp_path, capsys
):
    (tmp_path / "bronze").mkdir()
    layer_paths = {"bronze": "bronze", "silver": "silver/sales", "gold": "gold/models"}
    forecourt("generate", "--count=40", "--seed=1", staging="staging")
    forecourt("upload", staging="staging", bronze="bronze")
    forecourt("run", **layer_paths)
    initial_count = rows_in("silver/sales")
    forecourt("report", silver="silver", gold="gold")
    assert 30 < initial_count <= 40 and "EUR " in capsys.readouterr().out

    forecourt("generate", "--count=40", "--seed=2", staging="staging")
    forecourt("refresh", staging="staging", output="report", **layer_paths)
    kpi_row = spark.read.parquet(str(tmp_path / "report/kpi")).first()
    assert kpi_row.cars_sold == rows_in("silver/sales") > initial_count + 30

    forecourt("compact", bronze="bronze", target="packed.parquet")
    forecourt("manifest", bronze="packed.parquet", output="listed")
    forecourt("quarantine-files", bronze="packed.parquet", target="quarantine")
    forecourt("clean", "--keep-unknown-fields", bronze="packed.parquet", silver="again")
    forecourt("stream-clean", bronze="bronze", silver="streamed", checkpoint="cleaning")
    forecourt("stream-series", silver="streamed", series="series", checkpoint="summing")
    forecourt(
        "repair",
        "--layouts",
        f"{tmp_path}/again",
        f"{tmp_path}/streamed",
        target="repaired",
    )
    forecourt("export", "--records-per-file=1", silver="repaired", target="export")
    assert (rows_in("listed/manifest"), rows_in("quarantine")) == (80, 0)
    assert rows_in("series") == rows_in("report/daily_revenue")
    assert len(list(tmp_path.glob("export/*.json"))) == kpi_row.cars_sold


def test_feed_commands_write_expected_row_counts(forecourt, rows_in, tmp_path):
    (tmp_path / "bronze").mkdir()
    payload = (
        '{"sale_id": "first", "vin_number": "V1", "model_name": "Beta", "price": 1}'
    )
    staged_rows = [{"file_name": "a.json", "upload_run": 1, "payload": payload}]
    write_parquet(tmp_path / "staged.parquet", staged_rows, STAGED_FILES)
    write_parquet(
        tmp_path / "feed", [record("V1"), record("V2"), record("V3", "0")], FEED
    )

    forecourt(
        "stream-upload", staging="staged.parquet", bronze="bronze", checkpoint="c1"
    )
    forecourt("clean", bronze="bronze", silver="silver")
    forecourt("aggregate", silver="silver", gold="gold")
    forecourt("publish", gold="gold")
    forecourt(
        "stream-alerts", feed="feed", silver="silver", target="alerts", checkpoint="c2"
    )
    forecourt("stream-gold", feed="feed", gold="live", checkpoint="c3")
    forecourt("stream-quality", feed="feed", target="hours", checkpoint="c4")
    forecourt("stream-episodes", feed="feed", target="episodes", checkpoint="c5")
    forecourt("quarantine-records", feed="feed", target="rejected")
    forecourt("backfill", feed="feed", silver="silver", series="series")
    forecourt("merge", feed="feed", silver="silver", gold="gold")
    forecourt("episodes", source="episodes", output="shown")
    forecourt("history", feed="feed", target="history")
    forecourt("archive", feed="feed", target="split")
    forecourt("drift", silver="silver", gold="gold", output="shown")

    single_row_tables = "alerts", "live", "hours", "rejected", "series", "gold"
    assert {name: rows_in(name) for name in single_row_tables} == dict.fromkeys(
        single_row_tables, 1
    )
    assert rows_in("silver") == rows_in("shown/episodes") == rows_in("history") == 2
    assert (
        rows_in("split/active"),
        rows_in("split/archive"),
        rows_in("shown/drift"),
    ) == (3, 0, 1)


def test_named_queries(forecourt, rows_in, awkward_dir):
    forecourt(
        "query", "--name=field_profile", f"--data-dir={awkward_dir}", output="results"
    )
    assert rows_in("results/field_profile") == 8
    with pytest.raises(SystemExit):
        forecourt("query", "--name=unknown", f"--data-dir={awkward_dir}")


def test_help_describes_every_query(capsys):
    with pytest.raises(SystemExit):
        cli.main(["query", "--help"])
    help_text = capsys.readouterr().out
    assert all(f"\n{name}\n    " in help_text for name in all_queries())
