"""Run the mart's jobs from a shell or a scheduler. The exit code is 0 on success, else 1."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from datetime import UTC, date, datetime

from ordermart.catalogue import find_queries
from ordermart.jobs.facts import publish_facts
from ordermart.jobs.history import rebuild_days
from ordermart.jobs.nightly import NightlyHistory
from ordermart.jobs.staging import run_staging
from ordermart.period import Period
from ordermart.plans.mart import MartPlan
from ordermart.rules import Rules
from ordermart.session import build_session
from ordermart.sources.extracts import load_extracts
from ordermart.storage.tables import overwrite_table
from ordermart.streaming.feeds import read_feed
from ordermart.streaming.mart import SalesMartStream

log = logging.getLogger("ordermart")


def _parse_period(options: argparse.Namespace) -> Period | None:
    if options.between:
        return Period.parse(*options.between)
    days = options.days or options.day
    return Period.of_days(*map(date.fromisoformat, days)) if days else None


def _build_plan(options: argparse.Namespace) -> MartPlan:
    period = _parse_period(options)
    rules = Rules.parse(options.rule)
    return MartPlan.over(build_session(), options.sources, period, rules)


def _stage(options: argparse.Namespace) -> None:
    """Replace the six staging tables for a period."""
    run = run_staging(_build_plan(options), options.target, resume=options.resume)
    log.info("staging finished, reusing %d tables", len(run.reused))


def _publish(options: argparse.Namespace) -> None:
    """Stage a period and merge it into the sales fact table."""
    plan = _build_plan(options)
    staged = run_staging(plan, options.staging, resume=options.resume).tables[
        "repaired_lines"
    ]
    publish_facts(staged, plan.source_lines(), options.target)


def _backfill(options: argparse.Namespace) -> None:
    """Rebuild the days of a period in the daily history."""
    plan = _build_plan(options)
    rebuild_days(plan, plan.period.days(), options.target)


def _catch_up(options: argparse.Namespace) -> None:
    """Add every day that has come due to the daily history."""
    plan = MartPlan.over(
        build_session(), options.sources, rules=Rules.parse(options.rule)
    )
    history = NightlyHistory(plan.sources.spark, options.target, options.first_day)
    log.info(
        "staged %d days", len(history.catch_up(plan, options.now or datetime.now(UTC)))
    )


def _follow(options: argparse.Namespace) -> None:
    """Keep a finished mart current from order-line files as they land in a folder."""
    plan = _build_plan(options)
    feed = read_feed(
        plan.sources.spark, "order_line", options.feed, options.files_per_batch
    )
    SalesMartStream(plan, options.target).start(
        feed, every=options.every
    ).awaitTermination()


def _land(options: argparse.Namespace) -> None:
    """Load text extracts of order lines into a typed table."""
    load_extracts(build_session(), options.extracts, options.target)


def _query(options: argparse.Namespace) -> None:
    """Run one of the listed queries and show or store its result."""
    query = find_queries().get(options.name)
    if query is None:
        raise ValueError(f"there is no query {options.name}; see the list command")
    chosen = {
        "period": _parse_period(options),
        "rules": options.rule and Rules.parse(options.rule),
    }
    settings = {name: value for name, value in chosen.items() if value}
    if unknown := settings.keys() - inspect.signature(query).parameters.keys():
        raise ValueError(f"{options.name} takes no {' or '.join(sorted(unknown))}")
    result = query(build_session(), options.sources, **settings)
    if options.output:
        overwrite_table(result, options.output)
    else:
        result.show(truncate=40)


def _list(options: argparse.Namespace) -> None:
    """List the queries."""
    for name, query in find_queries().items():
        print(f"{name:34}{inspect.getdoc(query).splitlines()[0]}")


def _add_source_args(command: argparse.ArgumentParser) -> None:
    command.add_argument(
        "--sources", required=True, help="a folder of tables, or database:NAME"
    )
    command.add_argument(
        "--rule",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a business value in place of its default, such as excluded_actions=MO,MISC",
    )


def _add_period_args(command: argparse.ArgumentParser, required: bool) -> None:
    period = command.add_mutually_exclusive_group(required=required)
    period.add_argument("--day", nargs=1, help="one day, such as 2024-02-29")
    period.add_argument(
        "--days", nargs=2, metavar=("FIRST", "LAST"), help="a range of days"
    )
    period.add_argument(
        "--between",
        nargs=2,
        metavar=("LOWER", "UPPER"),
        help="times like '01-Jan-2024 00:00:00'",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ordermart", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(run) -> argparse.ArgumentParser:
        command = commands.add_parser(
            run.__name__[1:].replace("_", "-"), help=run.__doc__
        )
        command.set_defaults(run=run)
        return command

    stage = add(_stage)
    publish = add(_publish)
    backfill = add(_backfill)
    follow = add(_follow)
    catch_up = add(_catch_up)
    land = add(_land)
    query = add(_query)
    add(_list)

    for command in (stage, publish, backfill, follow, catch_up, query):
        _add_source_args(command)
    for command in (stage, publish, backfill, follow, query):
        _add_period_args(command, required=command is not query)
    for command in (stage, publish, backfill, follow, catch_up, land):
        command.add_argument("--target", required=True, help="the folder to write to")
    for command in (stage, publish):
        command.add_argument(
            "--resume", action="store_true", help="keep what a failed run staged"
        )
    catch_up.add_argument("--first-day", required=True, type=date.fromisoformat)
    catch_up.add_argument(
        "--now", type=datetime.fromisoformat, help="by default the time in UTC"
    )
    publish.add_argument(
        "--staging", required=True, help="the folder of the staging tables"
    )
    follow.add_argument(
        "--feed", required=True, help="the folder in which Parquet files land"
    )
    follow.add_argument(
        "--every", help="keep running, as in '5 minutes'; else stop when caught up"
    )
    follow.add_argument("--files-per-batch", type=int)
    land.add_argument(
        "--extracts", required=True, help="the extract files or their folder"
    )
    query.add_argument("name")
    query.add_argument("--output", help="a Parquet table to replace with the result")
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command and return the exit code."""
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.run(options)
    except Exception:
        log.exception("the job failed")
        return 1
    return 0
