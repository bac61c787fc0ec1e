"""Helpers for building small test tables and comparing results."""

import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date, datetime
from pathlib import Path
from threading import Event

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from ballpark import schemas
from ballpark.operators.joins import HOT_KEY_SAMPLE_SETTING
from ballpark.queries import definitions

# Force small tables through the large-input code paths: no broadcast joins, salted hot keys and many partitions.
LARGE_INPUT_SETTINGS = {
    HOT_KEY_SAMPLE_SETTING: "1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

SOURCE_SCHEMAS = {
    "pitch_feed": schemas.LANDED_PITCHES,
    "pitch_refetch": schemas.LANDED_PITCHES,
    "pitch_downloads": schemas.DOWNLOADS,
    "hist_batting": schemas.HISTORY_BATTING,
    "hist_managers": schemas.HISTORY_MANAGERS,
    "hist_people": schemas.HISTORY_PEOPLE,
    "id_mapping": {"line_no": "bigint", "playerid": "string", "key_mlbam": "string"},
    "run_manifests": schemas.RUN_MANIFESTS,
}

_ARROW_TYPES = {
    "tinyint": pa.int8(),
    "smallint": pa.int16(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "float": pa.float32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_pitch(game=1, turn=1, number=1, day="2019-04-02", **values) -> dict:
    """Build a valid landed pitch record, delivered in the month of ``day`` unless overridden by ``values``."""
    game_date = date.fromisoformat(day)
    return {
        "game_pk": game,
        "at_bat_number": turn,
        "pitch_number": number,
        "game_date": day,
        "inning": 1,
        "inning_topbot": "Top",
        "outs_when_up": 0,
        "balls": 0,
        "strikes": 0,
        "batter": 100,
        "pitcher": 900,
        "player_name": "Made, Up",
        "stand": "R",
        "home_team": "HOM",
        "away_team": "AWY",
        "pitch_type": "FF",
        "release_speed": "90.0",
        "window_start": game_date.replace(day=1),
        "fetched_at": datetime(game_date.year, game_date.month, game_date.day, 23),
        **values,
    }


def make_arrow_table(schema: schemas.Schema, rows) -> pa.Table:
    records = [row if isinstance(row, dict) else dict(zip(schema, row)) for row in rows]
    return pa.Table.from_pylist(
        records,
        pa.schema({name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}),
    )


def make_df(spark, rows, **schema):
    """Create a DataFrame from tuples or dicts, with each column's SQL type passed as a keyword argument."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schemas.to_ddl(schema))


def make_landed_df(spark, rows):
    return make_df(spark, rows, **schemas.LANDED_PITCHES)


def write_sources(folder: Path, **tables) -> str:
    """Write all source tables to ``folder`` and return its path. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SOURCE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_source(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql_definition(folder: str, name: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the source tables in ``folder``."""
    with duckdb.connect() as connection:
        for table in SOURCE_SCHEMAS:
            path = Path(folder) / f"{table}.parquet"
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(definitions.statement(name)))


def sorted_rows(result, *columns) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as sorted tuples, nulls last."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def assert_same_rows(actual, expected) -> None:
    """Assert that columns, types and rows match, ignoring row order. Doubles are compared with a small tolerance."""
    actual, expected = (
        result if isinstance(result, pa.Table) else result.toArrow()
        for result in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    sort_columns = sorted(
        actual.column_names, key=lambda name: actual[name].type == pa.float64()
    )
    for actual_row, expected_row in zip(
        sorted_rows(actual, *sort_columns), sorted_rows(expected, *sort_columns)
    ):
        assert actual_row == expected_row or all(
            map(_close, actual_row, expected_row)
        ), dict(zip(sort_columns, zip(actual_row, expected_row)))


def _close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-11, abs_tol=1e-12)
    return found == wanted


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values: dict[str, str]):
    previous_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def losing_executors(spark, pause: float = 0.02):
    """Simulate repeated executor loss by dropping shuffle output and cached partitions.

    Spark aborts a stage after four consecutive failures, so each shuffle's output is dropped only once.
    """
    context = spark.sparkContext._jsc.sc()
    stop_event = Event()
    output_tracker = context.env().mapOutputTracker()
    block_manager_master = context.env().blockManager().master()
    lost_shuffle_ids = set()
    baseline_shuffle_id = context.newShuffleId()

    def inject_failures():
        while not stop_event.wait(pause):
            for rdd_id in list(spark.sparkContext._jsc.getPersistentRDDs()):
                block_manager_master.removeRdd(rdd_id, True)
            for shuffle_id in (
                set(
                    map(
                        int,
                        output_tracker.shuffleStatuses().keys().mkString(" ").split(),
                    )
                )
                - lost_shuffle_ids
            ):
                status = (
                    output_tracker.shuffleStatuses().get(shuffle_id)
                    if shuffle_id > baseline_shuffle_id
                    else None
                )
                if (
                    status
                    and status.isDefined()
                    and status.get().numAvailableMapOutputs()
                ):
                    status.get().removeOutputsOnExecutor(context.env().executorId())
                    output_tracker.incrementEpoch()
                    lost_shuffle_ids.add(shuffle_id)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
    future.result()
    assert lost_shuffle_ids, "the job ended before anything was lost"


def edit_distance(source: str, target: str) -> int:
    costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, start=1):
        previous_costs, costs = costs, [row]
        for column, target_char in enumerate(target):
            costs.append(
                min(
                    previous_costs[column] + (source_char != target_char),
                    previous_costs[column + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]
