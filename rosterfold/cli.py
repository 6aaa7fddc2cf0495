"""Run a job on a warehouse. Prints one JSON line with the outcome, and exits with 1 on an error."""

import json
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from rosterfold import schemas
from rosterfold.plans import (
    golden,
    load,
    maintenance,
    match_model,
    members,
    merge,
    workflows,
)
from rosterfold.plans.purge import purge_contacts
from rosterfold.queries.catalog import QUERIES
from rosterfold.runtime.session import get_session
from rosterfold.sources import csv, directory
from rosterfold.sources.views import register_views
from rosterfold.sources.warehouse import Warehouse, read_parquet
from rosterfold.streaming import jobs
from rosterfold.streaming.arrivals import read_arrivals

Command = Callable[[Warehouse, Namespace], dict]

_TABLES = {table.name: table for table in schemas.CORE_TABLES}
_STREAMS = {
    "members": (schemas.ROSTERS, jobs.stream_members),
    "merge": (schemas.MEMBERS, jobs.stream_merge),
    "rosters-to-golden": (schemas.ROSTERS, jobs.stream_rosters_to_golden),
    "daily-intake": (schemas.ROSTERS, jobs.stream_daily_intake),
    "contact-lookups": (schemas.LOOKUP_REQUESTS, jobs.stream_contact_lookups),
}


def _collect_rows(rows: DataFrame, limit: int) -> list[dict]:
    return rows.limit(limit).toArrow().to_pylist()


def _format_log_entry(result: merge.MergeResult) -> dict:
    return {"log_entry": _collect_rows(result.log_entry, 1)[0]}


def _format_result(result: DataFrame, args: Namespace) -> dict:
    if args.output:
        result.write.parquet(args.output)
        return {"output": args.output}
    return {"rows": _collect_rows(result, args.show)}


def _init(warehouse: Warehouse, args: Namespace) -> dict:
    """Create the core tables, empty or on top of existing Parquet data."""
    given = vars(args)
    warehouse.attach(
        {table: given[name] for name, table in _TABLES.items() if given[name]}
    )
    load.create_tables(warehouse)
    return {"root": warehouse.root}


def _bootstrap(warehouse: Warehouse, args: Namespace) -> dict:
    """Set up a new warehouse from roster and agent CSV files, and run both stages."""
    deliveries = (
        csv.read_records(warehouse.spark, path) for path in (args.rosters, args.agents)
    )
    return _format_log_entry(workflows.bootstrap(warehouse, *deliveries, args.run_time))


def _load(warehouse: Warehouse, args: Namespace) -> dict:
    """Add CSV files to the rosters or the agents."""
    records = csv.read_records(warehouse.spark, args.path)
    delivery = load.load_csv(
        warehouse, _TABLES[args.table], records, args.run_time, args.strict
    )
    return {
        "accepted": delivery.accepted.count(),
        "rejected": delivery.rejected.count(),
    }


def _refresh_agents(warehouse: Warehouse, args: Namespace) -> dict:
    """Upsert agent CSV files, keeping the newer version of each agent."""
    records = csv.read_records(warehouse.spark, args.path)
    outcomes = load.refresh_agents(warehouse, records, args.run_time, args.strict)
    return dict(outcomes.groupBy("outcome").count().collect())


def _build_members(warehouse: Warehouse, args: Namespace) -> dict:
    """Stage 1: add the people on the rosters to the members."""
    added = members.build_members(warehouse, args.run_time, per_team=args.per_team)
    return {"added": added.count()}


def _rehash_members(warehouse: Warehouse, args: Namespace) -> dict:
    """Move members taken over from another system to order-independent fingerprints."""
    return {"changed": members.rehash_members(warehouse).count()}


def _merge(warehouse: Warehouse, args: Namespace) -> dict:
    """Stage 2: merge the best pending member of each name and team into golden."""
    if args.until_idle:
        return {"runs": merge.merge_until_idle(warehouse, args.run_time).count()}
    return _format_log_entry(merge.merge_batch(warehouse, args.run_time))


def _drain(warehouse: Warehouse, args: Namespace) -> dict:
    """Merge all pending members in one run."""
    return _format_log_entry(
        merge.drain_backlog(warehouse, args.run_time, lineage=args.lineage)
    )


def _resolve(warehouse: Warehouse, args: Namespace) -> dict:
    """Run stage 1, then one merge."""
    return _format_log_entry(workflows.resolve(warehouse, args.run_time))


def _import_golden(warehouse: Warehouse, args: Namespace) -> dict:
    """Upsert Parquet records that were scored elsewhere."""
    imports = read_parquet(warehouse.spark, schemas.GOLDEN_IMPORTS, [args.path])
    return {"written": golden.import_records(warehouse, imports, args.run_time).count()}


def _apply_edits(warehouse: Warehouse, args: Namespace) -> dict:
    """Apply manual edits, given as Parquet, to golden."""
    edits = read_parquet(warehouse.spark, schemas.GOLDEN_EDITS, [args.path])
    return {"written": golden.apply_edits(warehouse, edits, args.run_time).count()}


def _consolidate(warehouse: Warehouse, args: Namespace) -> dict:
    """Rebuild the table in which duplicate golden records are folded together."""
    return {"records": golden.consolidate_golden(warehouse, args.run_time).count()}


def _split_fused(warehouse: Warehouse, args: Namespace) -> dict:
    """Rebuild the table in which golden records that have fused namesakes are split."""
    return {
        "split_records": golden.split_fused_records(warehouse)
        .where("part_no = 2")
        .count()
    }


def _build_profiles(warehouse: Warehouse, args: Namespace) -> dict:
    """Rebuild the outreach profiles of the golden records."""
    return {"profiles": golden.build_profiles(warehouse).count()}


def _assign_roles(warehouse: Warehouse, args: Namespace) -> dict:
    """Rebuild the golden records' standard roles from the job titles labelled so far."""
    return dict(
        golden.assign_roles(warehouse, args.run_time).groupBy("basis").count().collect()
    )


def _purge(warehouse: Warehouse, args: Namespace) -> dict:
    """Remove the emails and phones of opt-out requests, given as Parquet, from the core tables."""
    requests = read_parquet(warehouse.spark, schemas.LOOKUP_REQUESTS, [args.path])
    report = purge_contacts(warehouse, requests, args.run_time)
    return dict(report.groupBy("table_name").sum("removed_values").collect())


def _export_directory(warehouse: Warehouse, args: Namespace) -> dict:
    """Publish each team's people as paged JSON documents."""
    pages = directory.build_directory_pages(warehouse.read(schemas.GOLDEN))
    return {"output": directory.write_directory(pages, args.path)}


def _train_model(warehouse: Warehouse, args: Namespace) -> dict:
    """Train and save the match model, and test it on the labels from a cut-off time on."""
    scored = match_model.train_model(warehouse, args.cutoff)
    error = "avg(pow(match_probability - int(same_person), 2)) AS mean_squared_error"
    return scored.selectExpr("count(*) AS held_out_pairs", error).first().asDict()


def _match_with_model(warehouse: Warehouse, args: Namespace) -> dict:
    """Show each pending member's likeliest agent by the saved model."""
    return _format_result(match_model.match_with_saved_model(warehouse), args)


def _compact(warehouse: Warehouse, args: Namespace) -> dict:
    """Rewrite the tables that runs have spread over several folders."""
    return {"compacted": maintenance.compact(warehouse)}


def _stream(warehouse: Warehouse, args: Namespace) -> dict:
    """Run a job over the Parquet files that land in a folder."""
    table, start = _STREAMS[args.job]
    arrivals = read_arrivals(warehouse.spark, table, args.path, args.files_per_batch)
    start(warehouse, arrivals, every=args.every).awaitTermination()
    return {}


def _query(warehouse: Warehouse, args: Namespace) -> dict:
    """Run a named report or trial run, which leaves the warehouse unchanged."""
    return _format_result(QUERIES[args.name](warehouse.spark, warehouse.root), args)


def _sql(warehouse: Warehouse, args: Namespace) -> dict:
    """Run a Spark SQL query over the warehouse's tables."""
    register_views(warehouse)
    return _format_result(warehouse.spark.sql(args.statement), args)


def _instant(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="rosterfold", description=__doc__)
    parser.add_argument("warehouse", help="root folder of the tables")
    parser.add_argument(
        "--run-time", type=_instant, default=merge.now(), help="default: now"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(command: Command, *positionals: str, **flags: str) -> ArgumentParser:
        name = command.__name__.strip("_").replace("_", "-")
        sub = commands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        sub.set_defaults(command=command)
        for positional in positionals:
            sub.add_argument(positional)
        for flag, text in flags.items():
            sub.add_argument(
                f"--{flag.replace('_', '-')}", action="store_true", help=text
            )
        return sub

    strict = "fail, and write nothing, if any record is rejected"
    init = add(_init)
    for name in _TABLES:
        init.add_argument(f"--{name.replace('_', '-')}", metavar="PARQUET")
    add(_bootstrap, "rosters", "agents")
    loading = add(_load, strict=strict)
    loading.add_argument("table", choices=("rosters", "agents"))
    loading.add_argument("path")
    add(_refresh_agents, "path", strict=strict)
    add(_build_members, per_team="let each team keep its own copy of a person")
    add(_rehash_members)
    add(_merge, until_idle="repeat until nothing is pending")
    add(_drain, lineage="note each record's members and agents in its metadata")
    add(_resolve)
    add(_import_golden, "path")
    add(_apply_edits, "path")
    add(_consolidate)
    add(_split_fused)
    add(_build_profiles)
    add(_assign_roles)
    add(_purge, "path")
    add(_export_directory, "path")
    add(_train_model).add_argument("cutoff", type=_instant)
    add(_compact)
    stream = add(_stream)
    stream.add_argument("job", choices=_STREAMS)
    stream.add_argument("path")
    stream.add_argument(
        "--every", help='keep running at an interval such as "5 minutes"'
    )
    stream.add_argument("--files-per-batch", type=int)
    query = add(_query)
    query.add_argument("name", choices=QUERIES, metavar="name", help=", ".join(QUERIES))
    for reader in (query, add(_sql, "statement"), add(_match_with_model)):
        reader.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        reader.add_argument(
            "--show", type=int, default=20, help="rows to print otherwise"
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run the command line and return its exit code."""
    args = _build_parser().parse_args(argv)
    connect = Warehouse if args.command in (_init, _bootstrap) else Warehouse.open
    try:
        outcome = {
            "status": "ok",
            **args.command(connect(get_session(), args.warehouse), args),
        }
    except Exception as error:
        logging.getLogger(__name__).exception("the job failed")
        outcome = {"status": "error", "error": f"{type(error).__name__}: {error}"}
    print(json.dumps(outcome, default=str))
    return 0 if outcome["status"] == "ok" else 1
