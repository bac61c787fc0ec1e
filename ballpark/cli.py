"""The command line: ``python -m ballpark COMMAND``, or the same arguments after ``spark-submit``."""

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from ballpark.errors import BallparkError, SnapshotDamaged
from ballpark.operators.history import Seasons
from ballpark.operators.reconcile import OVERLAP_POLICIES
from ballpark.operators.run_log import row_drift
from ballpark.plans.audit import verify
from ballpark.plans.build import build_snapshot
from ballpark.plans.compaction import compact_months
from ballpark.plans.load import plan_windows
from ballpark.plans.options import (
    ENTITIES,
    GRAINS,
    BuildOptions,
    History,
    Outputs,
    Sample,
)
from ballpark.plans.publish import build_and_publish, publish
from ballpark.plans.quarantine import quarantine
from ballpark.plans.report import standard_report
from ballpark.queries.catalog import QUERIES
from ballpark.schemas import MONTH_KEY
from ballpark.session import create_session
from ballpark.sources import files
from ballpark.sources.downloads import parse_download_files, rejected_lines
from ballpark.sources.landed import FEED_FORMATS, Sources
from ballpark.sources.parquet import CODECS, PARTITION_MODES, Layout
from ballpark.sources.snapshots import Snapshot, SnapshotStore
from ballpark.streaming.jobs import JOBS
from ballpark.streaming.runner import BATCH_BYTES, read_landing_stream

Arguments = argparse.Namespace


def main(argv: Sequence[str] | None = None) -> int:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s %(message)s")
    logging.getLogger("ballpark").setLevel(logging.INFO)
    try:
        arguments.run(arguments)
    except (BallparkError, AnalysisException) as error:
        print(f"ballpark: {error}", file=sys.stderr)
        return 2
    return 0


def _build(arguments: Arguments) -> None:
    """Build or refresh a snapshot, and print its manifest."""
    options = _options(arguments)
    store = _store(arguments)
    if arguments.publish_to:
        snapshot = build_and_publish(
            _sources(arguments),
            store,
            _create_publish_store(arguments),
            options,
            arguments.upload,
        )
    else:
        snapshot = build_snapshot(_sources(arguments), store, options)
    print(json.dumps(snapshot.manifest, indent=2))


def _plan(arguments: Arguments) -> None:
    """Show the months that the same build would load."""
    options = _options(arguments)
    store = (
        _create_publish_store(arguments) if arguments.publish_to else _store(arguments)
    )
    _write_or_show(
        plan_windows(_sources(arguments), options, store.find_whole()).orderBy(
            *MONTH_KEY
        ),
        arguments,
    )


def _validate(arguments: Arguments) -> None:
    """Split the feed into passing and quarantined rows, and count the quarantined ones by reason."""
    sources = _sources(arguments)
    verdicts = quarantine(sources.feed, files.join(arguments.to, "pitches"))
    if sources.feed_format == "csv":
        lines = parse_download_files(sources.spark, sources.path("pitch_feed"))
        rejected_lines(lines).write.parquet(files.join(arguments.to, "rejected_lines"))
    _write_or_show(
        verdicts.quarantined.groupBy("reasons").count().orderBy("reasons"), arguments
    )


def _publish(arguments: Arguments) -> None:
    """Send a snapshot to another store."""
    snapshot = _open_snapshot(arguments)
    publish(
        snapshot, SnapshotStore(snapshot.store.spark, arguments.to, arguments.prefix)
    )


def _restore(arguments: Arguments) -> None:
    """Make an earlier snapshot, or a trial, the latest."""
    snapshot = _open_snapshot(arguments)
    snapshot.store.point_at(snapshot)


def _runs(arguments: Arguments) -> None:
    """List the finished runs with their stored pitches, flagging those that shrank."""
    _write_or_show(
        row_drift(_store(arguments).run_log()).orderBy("snapshot_id"), arguments
    )


def _verify(arguments: Arguments) -> None:
    """Check a snapshot's stored tables against its manifest and against each other."""
    snapshot = _open_snapshot(arguments)
    broken = [
        f"{row.table_name} {row.rule}"
        for row in verify(snapshot).filter("violations > 0").collect()
    ]
    if broken:
        raise SnapshotDamaged(f"Snapshot {snapshot.id} fails: {', '.join(broken)}")
    print(f"Snapshot {snapshot.id} is sound")


def _merge(arguments: Arguments) -> None:
    """Merge the small files of a pitch table that is stored by season and month."""
    merged = compact_months(create_session(), arguments.table, arguments.compression)
    print(f"Merged the files of {len(merged)} months")


def _report(arguments: Arguments) -> None:
    """Print the standard report of a snapshot."""
    _write_or_show(
        standard_report(_open_snapshot(arguments), arguments.team).orderBy(
            "section", "position"
        ),
        arguments,
    )


def _sql(arguments: Arguments) -> None:
    """Run Spark SQL over a snapshot's tables."""
    snapshot = _open_snapshot(arguments)
    snapshot.register_views()
    _write_or_show(snapshot.store.spark.sql(arguments.statement), arguments)


def _query(arguments: Arguments) -> None:
    """Run a ready-made query over a folder of source tables."""
    _write_or_show(QUERIES[arguments.name](create_session(), arguments.data), arguments)


def _queries(arguments: Arguments) -> None:
    """List the ready-made queries."""
    for name, query in QUERIES.items():
        print(f"{name:31}{query.__doc__}")


def _stream(arguments: Arguments) -> None:
    """Keep a table current from a folder in which pitches land."""
    landed = read_landing_stream(
        create_session(), arguments.landing, arguments.max_bytes
    )
    JOBS[arguments.job].start(
        landed, arguments.folder, arguments.every
    ).awaitTermination()


def _options(arguments: Arguments) -> BuildOptions:
    sample = Sample(
        arguments.sample_rows, arguments.sample_windows, arguments.sample_seed
    )
    history = History(
        Seasons(*arguments.history_seasons), arguments.overlap, arguments.overlap_policy
    )
    return BuildOptions(
        start_season=arguments.start_season,
        end_season=arguments.end_season,
        as_of=arguments.as_of,
        feed_start_season=arguments.feed_start_season,
        incremental=not arguments.full,
        require_existing_snapshot=arguments.require_snapshot,
        trailer_months=arguments.trailer_months,
        reload_months=tuple(arguments.reload_months),
        reload_changed=arguments.reload_changed,
        whole_feed=arguments.whole_feed,
        start_date=arguments.start_date,
        end_date=arguments.end_date,
        sample=sample if arguments.sample else None,
        history=history if arguments.history else None,
        layout=Layout(arguments.compression, arguments.partition_mode),
        outputs=Outputs(
            arguments.detail,
            arguments.aggregates,
            tuple(arguments.entities),
            tuple(arguments.grains),
        ),
    )


def _sources(arguments: Arguments) -> Sources:
    spark = create_session()
    paths = Sources.in_folder(spark, arguments.data).paths if arguments.data else {}
    return Sources(spark, {**paths, **dict(arguments.source)}, arguments.feed_format)


def _store(arguments: Arguments) -> SnapshotStore:
    return SnapshotStore(create_session(), arguments.store, arguments.prefix)


def _create_publish_store(arguments: Arguments) -> SnapshotStore:
    return SnapshotStore(create_session(), arguments.publish_to, arguments.prefix)


def _open_snapshot(arguments: Arguments) -> Snapshot:
    store = _store(arguments)
    return store.open(arguments.snapshot) if arguments.snapshot else store.latest()


def _write_or_show(result: DataFrame, arguments: Arguments) -> None:
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="ballpark", description="Build, refresh and query baseball snapshots."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable[[Arguments], None], *groups: Callable
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__.lstrip("_"), help=run.__doc__, description=run.__doc__
        )
        added.set_defaults(run=run)
        for add_group in groups:
            add_group(added)
        return added

    build = command(
        _build, _add_store, _add_bucket, _add_sources, _add_months, _add_contents
    )
    build.add_argument(
        "--no-upload",
        dest="upload",
        action="store_false",
        help="only read from --publish-to",
    )
    command(
        _plan,
        _add_store,
        _add_bucket,
        _add_sources,
        _add_months,
        _add_contents,
        _add_output,
    )
    command(_validate, _add_sources, _add_output).add_argument(
        "--to", required=True, metavar="URI"
    )
    command(_publish, _add_store, _add_snapshot).add_argument(
        "--to", required=True, metavar="URI"
    )
    command(_restore, _add_store).add_argument(
        "snapshot", help="the id of a finished snapshot"
    )
    command(_runs, _add_store, _add_output)
    command(_verify, _add_store, _add_snapshot)
    command(_report, _add_store, _add_snapshot, _add_output).add_argument(
        "--team", required=True, help="a team code"
    )
    command(_sql, _add_store, _add_snapshot, _add_output).add_argument("statement")
    command(_queries)

    merge = command(_merge)
    merge.add_argument(
        "--table",
        required=True,
        metavar="URI",
        help="folder of season=/month= partitions",
    )
    merge.add_argument(
        "--compression", default=Layout.compression, help=", ".join(CODECS)
    )

    query = command(_query, _add_output)
    query.add_argument("name", choices=QUERIES, metavar="NAME")
    query.add_argument(
        "--data", required=True, metavar="URI", help="folder of <table>.parquet sources"
    )

    stream = command(_stream)
    stream.add_argument("job", choices=JOBS)
    stream.add_argument(
        "--landing",
        required=True,
        metavar="URI",
        help="folder in which Parquet files land",
    )
    stream.add_argument(
        "--folder",
        required=True,
        metavar="URI",
        help="where the table and its checkpoint are kept",
    )
    stream.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep running, such as '5 minutes'; else catch up and stop",
    )
    stream.add_argument(
        "--max-bytes",
        type=int,
        default=BATCH_BYTES,
        help="the most bytes of files in one batch",
    )
    return parser


def _add_store(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--store", required=True, metavar="URI", help="root folder of the snapshots"
    )
    parser.add_argument(
        "--prefix", default=SnapshotStore.prefix, help="name of the dataset"
    )


def _add_bucket(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--publish-to",
        metavar="URI",
        help="a second store to continue from and to publish to",
    )


def _add_snapshot(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--snapshot", metavar="ID", help="an earlier snapshot instead of the latest"
    )


def _add_output(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--output",
        metavar="URI",
        help="write the whole result as Parquet instead of printing",
    )
    parser.add_argument("--rows", type=int, default=200, help="how many rows to print")


def _add_sources(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("sources").add_argument
    add("--data", metavar="URI", help="folder of <table>.parquet sources")
    add(
        "--source",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "URI"),
        help="where one table lies",
    )
    add("--feed-format", choices=FEED_FORMATS, default=Sources.feed_format)


def _add_months(parser: argparse.ArgumentParser) -> None:
    defaults = BuildOptions()
    add = parser.add_argument_group("what to load").add_argument
    add("--start-season", type=int, default=defaults.start_season)
    add("--end-season", type=int, help="default: the year of --as-of")
    add("--as-of", default=defaults.as_of, metavar="DATE", help="default: today")
    add("--feed-start-season", type=int, default=defaults.feed_start_season)
    add(
        "--full",
        action="store_true",
        help="load every month, even if there is an earlier snapshot",
    )
    add(
        "--require-snapshot",
        action="store_true",
        help="fail if there is no earlier snapshot to refresh",
    )
    add(
        "--trailer-months",
        type=int,
        default=defaults.trailer_months,
        help="months reloaded for late corrections",
    )
    add(
        "--reload-months",
        nargs="+",
        default=(),
        metavar="YYYY-MM",
        help="further months to backfill or repair",
    )
    add(
        "--reload-changed",
        action="store_true",
        help="also reload months in which the feed differs from the snapshot",
    )
    add(
        "--whole-feed",
        action="store_true",
        help="in a full build, load landed pitches of any month",
    )
    add("--start-date", metavar="DATE", help="with --end-date: load exactly these days")
    add("--end-date", metavar="DATE")
    add("--sample", action="store_true", help="make this a trial build")
    add("--sample-rows", type=int, default=Sample.max_rows, help="rows drawn per month")
    add(
        "--sample-windows",
        type=int,
        default=Sample.max_windows,
        help="months taken if no dates are given",
    )
    add("--sample-seed", type=int, default=Sample.seed)


def _add_contents(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("what to write").add_argument
    add(
        "--history",
        action="store_true",
        help="add the season history to the metric tables",
    )
    add(
        "--history-seasons",
        nargs=2,
        type=int,
        default=Seasons(),
        metavar=("FIRST", "LAST"),
    )
    add(
        "--overlap",
        action="store_true",
        help="let the history reach into the feed's seasons",
    )
    add("--overlap-policy", default=History.policy, help=", ".join(OVERLAP_POLICIES))
    add(
        "--no-detail",
        dest="detail",
        action="store_false",
        help="leave out the facts and dimensions",
    )
    add(
        "--no-aggregates",
        dest="aggregates",
        action="store_false",
        help="leave out the metric tables",
    )
    add("--entities", nargs="+", choices=ENTITIES, default=ENTITIES)
    add("--grains", nargs="+", choices=GRAINS, default=GRAINS)
    add("--compression", default=Layout.compression, help=", ".join(CODECS))
    add(
        "--partition-mode",
        default=Layout.partition_mode,
        help=", ".join(PARTITION_MODES),
    )
