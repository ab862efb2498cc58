"""Tests for daily jobs: partition pruning, progress tracking and restatement."""

from datetime import date, datetime
from pathlib import Path

import pytest

from ordermart import MartPlan, Period, Sources
from ordermart.jobs.history import late_line_restatement, restate
from ordermart.jobs.nightly import NightlyHistory, land_lines
from ordermart.jobs.staging import stage_day
from ordermart.storage import files
from tests.shop import DAY, DELETED, SECOND, T, collect_sorted_rows

DAYS = [date(2024, 3, n) for n in range(5, 10)]


@pytest.fixture
def landed(spark, shop, tmp_path):
    """Return a plan over date-partitioned lines: one per day for five days, plus one undated."""
    for n in range(len(DAYS)):
        shop.line(n, created=T + n * DAY)
    shop.line(9, created=None)
    plan = MartPlan.over(spark, shop.written())
    return plan.for_lines(
        land_lines(plan.sources["order_line"], str(tmp_path / "landed"))
    )


def corrupt_other_partitions(folder: Path, *days_to_keep: date) -> None:
    """Corrupt the files in all partitions except `days_to_keep`, so that reading them fails."""
    for file in folder.glob("landed/*/*.parquet"):
        if not file.parent.name.endswith(tuple(map(str, days_to_keep))):
            file.write_bytes(b"?" * file.stat().st_size)


def test_stage_day_reads_only_one_partition(landed, tmp_path):
    corrupt_other_partitions(tmp_path, DAYS[2])
    run = stage_day(landed, DAYS[2], str(tmp_path / "staging"))
    assert collect_sorted_rows(run.tables["repaired_lines"], "order_line_id") == [(2,)]


def test_restatement_reads_only_affected_partitions(spark, landed, tmp_path):
    corrupt_other_partitions(tmp_path, DAYS[1], DAYS[3])
    late_lines_df = landed.sources.lines_created(landed.period, [DAYS[1], DAYS[3]])
    assert restate(landed, late_lines_df, str(tmp_path / "history")) == [
        DAYS[1],
        DAYS[3],
    ]
    history_df = spark.read.parquet(str(tmp_path / "history"))
    assert collect_sorted_rows(history_df, "run_date", "order_line_id") == [
        (DAYS[1], 1),
        (DAYS[3], 3),
    ]


def test_catch_up_reads_only_due_days_and_recovers_from_crash(
    spark, landed, tmp_path, monkeypatch
):
    def open_history():
        return NightlyHistory(
            spark, str(tmp_path / "history"), first_day=date(2024, 3, 4)
        )

    def crash(*_):
        raise OSError("lost the cluster")

    assert open_history().catch_up(landed, datetime(2024, 3, 6)) == [
        date(2024, 3, 4),
        DAYS[0],
    ]
    assert open_history().catch_up(landed, datetime(2024, 3, 6, 23)) == []
    corrupt_other_partitions(tmp_path, *DAYS[1:4])
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="lost the cluster"
    ):
        patch.setattr(files, "write_note", crash)
        open_history().catch_up(landed, datetime(2024, 3, 8))
    assert (
        open_history().last_finished() == DAYS[0] and open_history().read().count() == 1
    )

    assert open_history().catch_up(landed, datetime(2024, 3, 9)) == DAYS[1:4]
    assert collect_sorted_rows(
        open_history().read(), "run_date", "order_line_id", "staged_on"
    ) == [
        (DAYS[0], 0, DAYS[1]),
        *[(DAYS[n], n, DAYS[4]) for n in (1, 2, 3)],
    ]


def test_late_lines_trigger_restatement_even_when_invalid(spark, shop):
    built_at = datetime(2024, 3, 15)
    shop.line(1, copies=2)
    shop.line(2, loaded_at=built_at)
    shop.line(3, created=T + DAY, loaded_at=built_at - SECOND)
    shop.line(4, created=T + 2 * DAY, loaded_at=built_at, **DELETED)
    shop.line(5, created=T + 3 * DAY, loaded_at=built_at + DAY)
    shop.line(6, created=T + 9 * DAY, loaded_at=built_at)
    period = Period.of_days(DAYS[0], DAYS[-1])
    assert collect_sorted_rows(
        late_line_restatement(spark, shop.written(), period, built_at)
    ) == [
        (DAYS[0], True, 2, 3),
        (DAYS[1], False, 1, 1),
        (DAYS[2], True, 0, 0),
        (DAYS[3], True, 0, 1),
        (DAYS[4], False, 0, 0),
    ]


def test_date_partitioned_lines_have_declared_columns(spark, shop, landed):
    unpartitioned = Sources(spark, str(shop.folder))
    assert collect_sorted_rows(landed.sources["order_line"]) == collect_sorted_rows(
        unpartitioned["order_line"]
    )
    assert collect_sorted_rows(landed.source_lines()) == collect_sorted_rows(
        unpartitioned.lines_created(landed.period)
    )
