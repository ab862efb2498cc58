"""End-to-end tests for each CLI command: arguments, written output and exit code."""

import shutil

import pytest

from ordermart import MartPlan, Rules, cli
from ordermart.definitions import definition, expand_sql_references
from ordermart.sources.schemas import COLUMNS
from ordermart.storage.batches import UpsertTable
from ordermart.streaming.mart import SalesMartStream
from tests.shop import collect_sorted_rows
from tests.sql_check import assert_matches_sql

LEAP_DAY = definition("daily_mart_run")


@pytest.fixture(autouse=True)
def use_test_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def run_for_leap_day(rough, target):
    common_args = ["--sources", rough, "--target", target, "--day", "2024-02-29"]
    return lambda command, *extra_args: cli.main([command, *common_args, *extra_args])


def test_stage(spark, rough, target, run_for_leap_day):
    assert run_for_leap_day("stage") == 0
    assert_matches_sql(spark.read.parquet(f"{target}/repaired_lines"), LEAP_DAY, rough)


def test_backfill(spark, rough, target, run_for_leap_day):
    assert run_for_leap_day("backfill") == 0
    assert_matches_sql(
        spark.read.parquet(f"{target}/run_date=2024-02-29"), LEAP_DAY, rough
    )


def test_publish(spark, rough, target, run_for_leap_day, tmp_path):
    assert run_for_leap_day("publish", "--staging", str(tmp_path / "staging")) == 0
    published_df = (
        UpsertTable(spark, target, ["order_line_id"]).read().select("order_line_id")
    )
    expected_sql = expand_sql_references(
        "SELECT DISTINCT order_line_id FROM $daily_mart_run"
    )
    assert_matches_sql(published_df, expected_sql, rough)


def test_republish_includes_late_lines_unless_resuming(spark, shop, target):
    def publish(*extra_args):
        path_args = [
            "--sources",
            shop.written(),
            "--staging",
            f"{target}-staging",
            "--target",
            target,
        ]
        assert (
            cli.main(["publish", *path_args, "--day", "2024-03-05", *extra_args]) == 0
        )
        return collect_sorted_rows(
            UpsertTable(spark, target, ["order_line_id"]).read(), "order_line_id"
        )

    shop.line(1)
    assert publish() == [(1,)]
    shop.line(2)
    assert publish("--resume") == [(1,)]
    assert publish() == [(1,), (2,)]


def test_rule_overrides_apply_to_jobs_and_queries(spark, shop, target):
    shop.line(1)
    shop.line(2, product=3)
    shop.line(3, product=3, line_type="DISCOUNT")
    common_args = [
        "--sources",
        shop.written(),
        "--rule",
        "excluded_product_types=tv,Broadband",
    ]
    commands = {
        "repaired_lines": ["stage", "--day", "2024-03-05", "--target", target],
        "query": ["query", "base_lines", "--output", f"{target}/query"],
        "history": [
            "catch-up",
            "--first-day",
            "2024-03-05",
            "--now",
            "2024-03-06T06:00",
        ],
    }
    commands["history"] += ["--target", f"{target}/history"]
    for table, command in commands.items():
        assert cli.main([*command, *common_args]) == 0
        assert collect_sorted_rows(
            spark.read.parquet(f"{target}/{table}"), "order_line_id"
        ) == [(2,)]


def test_rule_overrides_are_parsed_by_type():
    settings = ["unit_grace_seconds=10", "exempt_actions=", "preferred_category=A=B"]
    expected = Rules(unit_grace_seconds=10, exempt_actions=(), preferred_category="A=B")
    assert Rules.parse(settings) == expected
    for invalid_setting in ("grace=10", "exempt_actions", "ancestor_hops=many"):
        with pytest.raises(ValueError):
            Rules.parse([invalid_setting])


def test_follow(spark, rough, target, run_for_leap_day, tmp_path):
    feed = tmp_path / "feed"
    feed.mkdir()
    shutil.copy(f"{rough}/order_line.parquet", feed)
    assert run_for_leap_day("follow", "--feed", str(feed)) == 0
    assert_matches_sql(
        SalesMartStream(MartPlan.over(spark, rough), target).read(), LEAP_DAY, rough
    )


def test_land(spark, target, tmp_path):
    columns = list(COLUMNS["order_line"])
    extract = tmp_path / "extract.csv"
    extract.write_text(f"{','.join(columns)}\n7,1{',' * (len(columns) - 2)}\n")
    assert cli.main(["land", "--extracts", str(extract), "--target", target]) == 0
    assert spark.read.parquet(f"{target}/order_line.parquet").first().order_line_id == 7


def test_query_and_list(spark, rough, target, capsys):
    assert (
        cli.main(["query", "late_line_report", "--sources", rough, "--output", target])
        == 0
    )
    assert_matches_sql(
        spark.read.parquet(target), definition("late_line_report"), rough
    )
    assert (
        cli.main(["query", "period_lines", "--sources", rough, "--day", "2024-02-29"])
        == 0
    )
    assert "2024-02-29" in capsys.readouterr().out
    assert cli.main(["list"]) == 0
    assert "late_line_report" in capsys.readouterr().out


def test_failures_return_exit_code_one(rough, target, caplog):
    stage_args = ["stage", "--target", target]
    assert (
        cli.main(
            [
                *stage_args,
                "--sources",
                rough,
                "--between",
                "01-Jan-2024 00:00:00",
                "never",
            ]
        )
        == 1
    )
    assert (
        cli.main([*stage_args, "--sources", f"{rough}/nowhere", "--day", "2024-02-29"])
        == 1
    )
    assert cli.main(["query", "no_such_report", "--sources", rough]) == 1
    assert (
        cli.main(["query", "service_roots", "--sources", rough, "--day", "2024-02-29"])
        == 1
    )
    assert "service_roots takes no period" in caplog.text
