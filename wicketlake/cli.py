"""Command-line interface for scheduled and manual runs. Exits with 1 if a quality gate fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wicketlake.ingest import validate
from wicketlake.ingest import queries as ingest_jobs
from wicketlake.ingest.load import RawStore
from wicketlake.insights import queries as insight_jobs
from wicketlake.models import queries as model_jobs
from wicketlake.models.registry import Models
from wicketlake.plans import queries as plan_jobs
from wicketlake.plans.build import count_mart_rows, open_models
from wicketlake.plans.refresh import RefreshSettings, inputs, refresh, open_run_log
from wicketlake.quality import suite
from wicketlake.quality import queries as quality_jobs
from wicketlake.quality.expectations import Severity
from wicketlake.quality.freshness import Freshness
from wicketlake.reports import matches, measures, overview, players, seasons, teams
from wicketlake.reports import queries as report_jobs
from wicketlake.reports.slicers import Slicers
from wicketlake.session import build_session
from wicketlake.sources import downloads
from wicketlake.sources.tables import INGESTION_METADATA_TABLE, RAW_TABLES, SCHEMAS
from wicketlake.storage.warehouse import Layer, Warehouse
from wicketlake.streaming import queries as stream_jobs

JOBS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (
        ingest_jobs,
        model_jobs,
        quality_jobs,
        report_jobs,
        plan_jobs,
        stream_jobs,
        insight_jobs,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

REPORTS: dict[str, Callable[[Models, Slicers], DataFrame]] = {
    "executive": measures.executive,
    "coverage": overview.coverage,
    "page-cards": overview.page_cards,
    "standings": teams.standings,
    "top-teams": teams.top_teams,
    "wins-by-season": teams.wins_by_season,
    "head-to-head": teams.head_to_head,
    "head-to-head-matrix": teams.head_to_head_matrix,
    "home-away": teams.home_away_records,
    "team-cards": teams.team_cards,
    "league-tables": teams.league_tables,
    "leaderboard": players.leaderboard,
    "top-players": players.top_players,
    "players-by-team": players.totals_by_team,
    "player-comparison": players.comparison,
    "matchups": players.matchups,
    "careers": players.career_progress,
    "results": matches.results,
    "match-cards": matches.cards,
    "venues-and-tosses": matches.venue_and_toss_counts,
    "highest-scoring": matches.highest_scoring,
    "toss-shares": matches.toss_shares,
    "margins": matches.margin_histogram,
    "balls": matches.drill_through,
    "scorecards": matches.scorecards,
    "partnerships": matches.partnerships,
    "over-run-rates": matches.over_run_rates,
    "season-trends": seasons.trends,
    "champions": seasons.champions,
    "season-performers": seasons.performers,
    "season-headlines": seasons.headlines,
    "season-cards": seasons.cards,
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("wicketlake").setLevel(logging.INFO)
    passed = options.command(
        SparkSession.getActiveSession() or build_session(), options
    )
    return 0 if passed else 1


def _refresh(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Publish, validate and load a folder of downloads, then rebuild and test the marts."""
    settings = RefreshSettings(
        freshness=Freshness(options.as_of),
        severities=dict.fromkeys(options.warn_only, Severity.WARN),
        time_limit=options.time_limit,
        stage_time_limits={
            stage: _minutes(limit) for stage, limit in options.stage_time_limit
        },
        all_column_tests=options.all_column_tests,
    )
    files = downloads.from_folder(spark, options.downloads, options.expect)
    result = refresh(
        _open_warehouse(spark, options),
        files,
        _read_team_renames(spark, options),
        settings,
    )
    result.tests.report.show(truncate=False)
    if result.column_tests:
        result.column_tests.report.filter("failures > 0").show(truncate=False)
    count_mart_rows(result.models).show(truncate=False)
    return result.succeeded


def _validate(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Check a folder of downloads without loading it, and list the files with errors."""
    files = downloads.from_folder(spark, options.downloads, options.expect)
    gate = validate.report(_open_warehouse(spark, options), validate.check_files(files))
    _write_or_show(gate.report.filter("errors <> ''"), options)
    return gate.passed


def _audit(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run every declared column test on a built warehouse, and list those that fail."""
    gate = suite.run_column_tests(
        _open_warehouse(spark, options), _load_models(spark, options)
    )
    _write_or_show(gate.report.filter("failures > 0"), options)
    return gate.passed


def _report(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a dashboard report against a built warehouse."""
    _write_or_show(
        REPORTS[options.report](_load_models(spark, options), _build_slicers(options)),
        options,
    )
    return True


def _measures(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compute all measures from a built warehouse, grouped by the given fields."""
    models = _load_models(spark, options)
    _write_or_show(
        measures.compute_measures(models, options.by, _build_slicers(options)), options
    )
    return True


def _run(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Run a job directly on a folder of input tables."""
    _write_or_show(JOBS[options.job](spark, options.tables), options)
    return True


def _compact(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Compact the per-load folders of each raw table and of the ingestion metadata table."""
    store = RawStore(spark, _open_warehouse(spark, options).folder(Layer.RAW))
    for table in (*RAW_TABLES.values(), INGESTION_METADATA_TABLE):
        store.compact(table, options.skip)
    return True


def _unlock(spark: SparkSession, options: argparse.Namespace) -> bool:
    """Release the lock of a refresh whose process was killed."""
    open_run_log(_open_warehouse(spark, options)).abandon()
    return True


def _build_parser() -> argparse.ArgumentParser:
    warehouse_args = argparse.ArgumentParser(add_help=False)
    warehouse_args.add_argument(
        "--warehouse", required=True, help="root folder of the warehouse"
    )
    warehouse_args.add_argument(
        "--name", default=Warehouse.name, help="prefix of its catalog databases"
    )
    warehouse_args.add_argument(
        "--team-renames", help="Parquet table of old_name and new_name"
    )

    download_args = argparse.ArgumentParser(add_help=False)
    download_args.add_argument(
        "--downloads", required=True, help="folder of ZIP, JSON and CSV files"
    )
    download_args.add_argument(
        "--expect", nargs="*", default=[], help="files that must be in it"
    )

    slicer_args = argparse.ArgumentParser(add_help=False)
    for slicer in fields(Slicers):
        arg_type = int if slicer.type == int | None else str
        slicer_args.add_argument(f"--{slicer.name.replace('_', '-')}", type=arg_type)

    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output", help="write all rows to this new Parquet folder"
    )
    output_args.add_argument(
        "--rows", type=int, default=50, help="how many rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="wicketlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    def add_command(name: str, command: Callable, *parents) -> argparse.ArgumentParser:
        summary = command.__doc__
        subparser = subparsers.add_parser(
            name, parents=parents, help=summary, description=summary
        )
        subparser.set_defaults(command=command)
        return subparser

    refresh_parser = add_command("refresh", _refresh, warehouse_args, download_args)
    refresh_parser.add_argument(
        "--as-of", type=datetime.fromisoformat, default=datetime.now(UTC)
    )
    refresh_parser.add_argument("--warn-only", nargs="*", default=[], metavar="TEST")
    refresh_parser.add_argument(
        "--all-column-tests", action="store_true", help="gate on all of them"
    )
    refresh_parser.add_argument("--time-limit", type=_minutes, metavar="MINUTES")
    refresh_parser.add_argument(
        "--stage-time-limit",
        nargs=2,
        action="append",
        default=[],
        metavar=("STAGE", "MINUTES"),
    )
    add_command("validate", _validate, warehouse_args, download_args, output_args)
    add_command("audit", _audit, warehouse_args, output_args)
    add_command(
        "report", _report, warehouse_args, slicer_args, output_args
    ).add_argument("report", choices=REPORTS)
    measures_parser = add_command(
        "measures", _measures, warehouse_args, slicer_args, output_args
    )
    measures_parser.add_argument("--by", nargs="*", default=[], choices=measures.FIELDS)
    run_parser = add_command("run", _run, output_args)
    run_parser.add_argument("job", choices=JOBS)
    run_parser.add_argument(
        "--tables", required=True, help="folder of <table>.parquet inputs"
    )
    compact_parser = add_command("compact", _compact, warehouse_args)
    compact_parser.add_argument(
        "--skip", type=int, default=0, help="oldest folders to leave alone"
    )
    add_command("unlock", _unlock, warehouse_args)
    return parser


def _minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def _open_warehouse(spark: SparkSession, options: argparse.Namespace) -> Warehouse:
    return Warehouse(spark, options.warehouse, options.name)


def _read_team_renames(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    if options.team_renames is None:
        return spark.createDataFrame([], SCHEMAS["team_renames"])
    return spark.read.schema(SCHEMAS["team_renames"]).parquet(options.team_renames)


def _load_models(spark: SparkSession, options: argparse.Namespace) -> Models:
    warehouse = _open_warehouse(spark, options)
    store = RawStore(spark, warehouse.folder(Layer.RAW))
    return open_models(warehouse, inputs(store, _read_team_renames(spark, options)))


def _build_slicers(options: argparse.Namespace) -> Slicers:
    return Slicers(
        **{slicer.name: getattr(options, slicer.name) for slicer in fields(Slicers)}
    )


def _write_or_show(df: DataFrame, options: argparse.Namespace) -> None:
    if options.output:
        df.write.parquet(options.output)
    else:
        df.show(options.rows, truncate=60)
