"""Command-line interface for running the lake's jobs and queries on user-supplied directories."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from pinglake.functions.geo import DEFAULT_PRECISION
from pinglake.functions.times import seconds_between
from pinglake.operators.validation import build_requests_from_listing
from pinglake.plans.corrections import IncrementalHeatmap, upsert
from pinglake.plans.curate import curate
from pinglake.plans.erasure import erase_devices
from pinglake.plans.evolution import EvolvingTable
from pinglake.plans.extract import extract_accepted_archives
from pinglake.plans.ingest import Zones, ingest, replay_quarantine
from pinglake.plans.layout import lookup_pings
from pinglake.plans.maintenance import compact, list_data_files, repair_duplicate_loads
from pinglake.plans.policy_history import PolicyHistory
from pinglake.plans.resubmissions import build_attempts, resubmit
from pinglake.plans.trail import SealedTrail, append_to_trail
from pinglake.queries.catalog import discover_queries
from pinglake.session import build_session
from pinglake.sources.curated import CuratedTable
from pinglake.sources.lines import read_lines
from pinglake.sources.tables import SCHEMAS
from pinglake.streaming.landing import ManifestArrivalTracker, ingest_on_arrival
from pinglake.streaming.pings import DeduplicatingCurator, HotWindows, LiveHeatmap
from pinglake.streaming.progress import StreamConfig
from pinglake.streaming.security import (
    FailureBursts,
    AlertSink,
    SecretStates,
    ViolationCounts,
)

# Maps each streaming job name to its class and input schema name.
_STREAMS = {
    "curate": (DeduplicatingCurator, "pings"),
    "heatmap": (LiveHeatmap, "pings"),
    "hot-windows": (HotWindows, "pings"),
    "manifest-wait": (ManifestArrivalTracker, "landing_objects"),
    "pages": (AlertSink, "access_log"),
    "violations": (ViolationCounts, "access_log"),
    "failure-bursts": (FailureBursts, "access_log"),
    "secret-states": (SecretStates, "rotation_log"),
}


def _table(spark: SparkSession, path: str, schema_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[schema_name]).parquet(path)


def _zones(args: argparse.Namespace) -> Zones:
    return Zones(
        args.landing, args.quarantine, args.curated, args.staging_root, args.control
    )


def _load_ingest_requests(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.requests:
        return _table(spark, args.requests, "ingest_requests")
    return build_requests_from_listing(_zones(args).landed(spark), args.bucket)


def _show_ledger_summary(ledger_df: DataFrame) -> None:
    ledger_df.groupBy("status", "cause").count().orderBy("status", "cause").show(
        100, truncate=False
    )


def _write_or_show(result_df: DataFrame, args: argparse.Namespace) -> None:
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Validate new archives, copy rejected ones to quarantine, and extract and curate the rest."""
    _show_ledger_summary(
        ingest(_zones(args), _load_ingest_requests(spark, args), args.precision)
    )


def _resubmit(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new feeds, and revalidate failed ones that have a newer request, archive or manifest."""
    zones = _zones(args)
    _show_ledger_summary(
        resubmit(
            zones,
            build_attempts(_load_ingest_requests(spark, args), zones.landed(spark)),
            args.precision,
        )
    )


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Release quarantined feeds whose manifest arrived late, so the next ingestion run loads them."""
    zones = _zones(args)
    manifests_df = zones.landed(spark).selectExpr(
        "object_key AS manifest_key", "modified_at"
    )
    late_df = (
        zones.ledger(spark)
        .read()
        .join(manifests_df, "manifest_key")
        .filter("modified_at > requested_at")
    )
    delay_expr = f"{seconds_between('requested_at', 'modified_at')} AS manifest_delay_s"
    _show_ledger_summary(
        replay_quarantine(zones, late_df.selectExpr("object_key", delay_expr))
    )


def _watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest archives as they arrive in the landing zone."""
    zones = _zones(args)
    stream_config = StreamConfig(zones.control_path("checkpoint"), args.interval)
    ingest_on_arrival(
        spark, zones, stream_config, args.precision, bucket=args.bucket
    ).awaitTermination()


def _unpack(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract the archives that match their manifests, without curating them."""
    _, report_df = extract_accepted_archives(spark, args.landing, args.staging_root)
    print(f"{report_df.count()} archives unpacked")


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a directory of JSON Lines files to the curated table, and overwrite its heatmap."""
    if args.typed_fields:
        EvolvingTable(CuratedTable(spark, args.curated)).curate(
            read_lines(spark, args.source), args.precision
        )
    else:
        curate(spark, args.source, args.curated, args.precision)


def _lookup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Look up curated pings by intersection using the index, and show the first rows or write the full result."""
    _write_or_show(
        lookup_pings(CuratedTable(spark, args.curated), args.intersections), args
    )


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete all pings for the given devices from the curated table and its heatmap."""
    erased_df = erase_devices(
        CuratedTable(spark, args.curated), args.devices, args.precision
    )
    print(
        f"{erased_df.selectExpr('nvl(sum(erased_count), 0)').first()[0]} pings erased"
    )


def _upsert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Upsert a batch of pings into the curated table by ID, and optionally update an incremental heatmap."""
    pings_df = _table(spark, args.pings, "pings")
    upsert(CuratedTable(spark, args.curated), pings_df, args.precision, args.load_id)
    if args.heatmap:
        IncrementalHeatmap(spark, args.heatmap, args.precision).merge(
            pings_df, args.load_id
        )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Compact the curated table's small files."""
    table = CuratedTable(spark, args.curated)
    print(
        f"{compact(table).count()} files before, {list_data_files(table).count()} after"
    )


def _repair(spark: SparkSession, args: argparse.Namespace) -> None:
    """Deduplicate feeds that were loaded more than once."""
    feeds_df = repair_duplicate_loads(
        CuratedTable(spark, args.curated), args.feed_column
    )
    print(f"{feeds_df.filter('repaired').count()} feeds repaired")


def _trail(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append the sensitive calls in an access log batch to the audit trail."""
    append_to_trail(_table(spark, args.log, "access_log"), args.trail)


def _seal(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append an access log batch to the audit trail, and seal its calls by extending the hash chain."""
    SealedTrail(spark, args.trail, args.seals).extend(
        _table(spark, args.log, "access_log"), args.date
    )


def _verify(spark: SparkSession, args: argparse.Namespace) -> None:
    """Verify the audit trail against its seals, and fail if any call is modified, missing or unsealed."""
    mismatches_df = (
        SealedTrail(spark, args.trail, args.seals)
        .verify()
        .filter("status != 'intact'")
        .orderBy("hour_start")
    )
    if count := mismatches_df.count():
        mismatches_df.show(truncate=False)
        raise SystemExit(f"{count} hours of the trail do not match their seals")
    print("The trail is intact")


def _policy_history(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge policy snapshots into each key's policy history."""
    snapshots_df = _table(spark, args.snapshots, "policy_snapshots")
    rules_df = _table(spark, args.rules, "policy_rules")
    PolicyHistory(spark, args.history).merge(snapshots_df, rules_df)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in a directory."""
    job_class, schema_name = _STREAMS[args.job]
    if (job_class is ViolationCounts) != bool(args.rules):
        raise SystemExit("--rules is needed by the violations job, and by no other")
    options = {"rules": _table(spark, args.rules, "policy_rules")} if args.rules else {}
    stream_df = spark.readStream.schema(SCHEMAS[schema_name]).parquet(args.input)
    job_class(spark, args.output, **options).start(
        stream_df, StreamConfig(args.checkpoint, args.interval)
    ).awaitTermination()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a query on a directory of input tables, and show the first rows or write the full result."""
    _write_or_show(discover_queries()[args.name](spark, args.data_dir), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="pinglake", description="Spark jobs for a lake of GPS feeds."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for path_option in path_options:
            subparser.add_argument(f"--{path_option}", required=True, metavar="FOLDER")
        return subparser

    zones = ("landing", "quarantine", "curated")
    ingest_parser = add_command("ingest", _ingest, *zones)
    resubmit_parser = add_command("resubmit", _resubmit, *zones)
    for subparser in (ingest_parser, resubmit_parser):
        subparser.add_argument(
            "--requests",
            metavar="TABLE",
            help="table of requests (default: every landed archive)",
        )
    watch_parser = add_command("watch", _watch, *zones)
    for subparser in (
        ingest_parser,
        resubmit_parser,
        watch_parser,
        add_command("replay", _replay, *zones),
    ):
        subparser.add_argument(
            "--staging-root",
            metavar="FOLDER",
            help="where staging/ lies (default: in landing)",
        )
        subparser.add_argument(
            "--control",
            metavar="FOLDER",
            help="ledger and alerts (default: <curated>_control)",
        )
        subparser.add_argument(
            "--bucket", default="landing", help="the landing folder's name in alerts"
        )
    add_command("unpack", _unpack, "landing", "staging-root")

    curate_parser = add_command("curate", _curate, "source", "curated")
    upsert_parser = add_command("upsert", _upsert, "pings", "curated")
    upsert_parser.add_argument("--heatmap", metavar="FOLDER")
    upsert_parser.add_argument(
        "--load-id",
        help="names the delivery, so that it counts once (default: a digest of its rows)",
    )
    curate_parser.add_argument(
        "--typed-fields",
        action="store_true",
        help="store undeclared fields as columns, not as JSON",
    )
    erase_parser = add_command("erase", _erase, "curated")
    erase_parser.add_argument("devices", type=int, nargs="+", metavar="DEVICE_ID")
    for subparser in (
        ingest_parser,
        resubmit_parser,
        watch_parser,
        curate_parser,
        upsert_parser,
        erase_parser,
    ):
        subparser.add_argument(
            "--precision",
            type=int,
            default=DEFAULT_PRECISION,
            help="decimals kept of a coordinate",
        )

    add_command("compact", _compact, "curated")
    repair_parser = add_command("repair", _repair, "curated")
    repair_parser.add_argument(
        "--feed-column",
        default="source_key",
        help="the column that tells which feed a row came in",
    )

    lookup_parser = add_command("lookup", _lookup, "curated")
    lookup_parser.add_argument("intersections", nargs="+", metavar="INTERSECTION_ID")

    add_command("trail", _trail, "log", "trail")
    seal_parser = add_command("seal", _seal, "log", "trail", "seals")
    seal_parser.add_argument(
        "--date",
        type=date.fromisoformat,
        help="the delivery's date, which its links record",
    )
    add_command("verify", _verify, "trail", "seals")
    add_command("policy-history", _policy_history, "snapshots", "rules", "history")

    stream_parser = add_command("stream", _stream, "input", "output", "checkpoint")
    stream_parser.add_argument("job", choices=_STREAMS)
    stream_parser.add_argument(
        "--rules", metavar="TABLE", help="the access rules, for the violations job"
    )
    for subparser in (watch_parser, stream_parser):
        subparser.add_argument(
            "--interval",
            help="such as '1 minute' (default: take what has arrived, then stop)",
        )

    query_parser = add_command("query", _query, "data-dir")
    query_parser.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="see the list command",
    )
    for subparser in (query_parser, lookup_parser):
        subparser.add_argument(
            "--output", metavar="FOLDER", help="a new folder for the result as Parquet"
        )
    subparsers.add_parser("list", help="List the queries and what they do.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:26}{inspect.getdoc(query)}")
    else:
        args.run(SparkSession.getActiveSession() or build_session(), args)
