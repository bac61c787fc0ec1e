"""Readers for the raw inputs: the pitch feed, season history, ID crosswalk and run manifests."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ballpark import schemas
from ballpark.errors import InvalidOptionsError, MissingColumnsError
from ballpark.functions.coercion import coerce_sql
from ballpark.sources import files
from ballpark.sources.downloads import accepted_lines, parse_download_files
from ballpark.sources.parquet import empty_table

TABLES = (
    "pitch_feed",
    "pitch_refetch",
    "pitch_downloads",
    "hist_batting",
    "hist_managers",
    "hist_people",
    "id_mapping",
    "run_manifests",
    "pitch_releases",
)
FEED_FORMATS = ("landed", "parquet", "csv")

# Accepted crosswalk column names for the feed's player ID, in order of preference.
CROSSWALK_TARGETS = ("batter", "mlbam_id", "mlbamid", "key_mlbam")

# Column aliases for doubles and triples in history files.
_HISTORY_ALIASES = {"2b": "h2", "3b": "h3"}


@dataclass(frozen=True)
class Sources:
    """Paths to the raw source tables, each of which is read lazily on first access.

    ``feed_format`` is ``landed`` for Parquet with the standard landing schema, ``parquet`` for Parquet
    with any other schema, or ``csv`` for downloads in ``window_start=yyyy-MM-dd`` partition directories.
    History tables and the crosswalk are read as CSV if their path ends in ``.csv``, otherwise as Parquet.
    """

    spark: SparkSession
    paths: Mapping[str, str]
    feed_format: str = "landed"

    def __post_init__(self) -> None:
        if self.feed_format not in FEED_FORMATS:
            raise InvalidOptionsError(
                f"Unknown feed format {self.feed_format!r}; choose from {FEED_FORMATS}"
            )
        if unknown := sorted(set(self.paths) - set(TABLES)):
            raise InvalidOptionsError(
                f"Unknown source tables {unknown}; choose from {TABLES}"
            )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> Sources:
        """Create sources for tables stored as ``<table>.parquet`` in a single directory."""
        return cls(
            spark, {table: files.join(folder, f"{table}.parquet") for table in TABLES}
        )

    def refetched(self) -> Sources:
        """Return a copy that reads the feed from ``pitch_refetch``, the later download."""
        return replace(
            self, paths={**self.paths, "pitch_feed": self.path("pitch_refetch")}
        )

    @cached_property
    def feed(self) -> DataFrame:
        """Raw pitches, each with the ``window_start`` of the monthly download it came from."""
        path = self.path("pitch_feed")
        if self.feed_format == "csv":
            return accepted_lines(parse_download_files(self.spark, path))
        if self.feed_format == "parquet":
            return _with_window(self.spark.read.parquet(path, mergeSchema=True))
        return self._read_declared("pitch_feed", schemas.LANDED_PITCHES)

    @cached_property
    def releases(self) -> DataFrame:
        """Release measurements for pitchers not in the feed, in the landed pitch schema. The table is optional."""
        if "pitch_releases" not in self.paths or not files.exists(
            self.spark, self.path("pitch_releases")
        ):
            return empty_table(self.spark, schemas.LANDED_PITCHES)
        return self._read_declared("pitch_releases", schemas.LANDED_PITCHES)

    @cached_property
    def downloads(self) -> DataFrame:
        return self._read_declared("pitch_downloads", schemas.DOWNLOADS)

    @cached_property
    def manifests(self) -> DataFrame:
        return self._read_declared("run_manifests", schemas.RUN_MANIFESTS)

    @cached_property
    def batting(self) -> DataFrame:
        return self._read_checked(
            "hist_batting",
            schemas.HISTORY_BATTING,
            optional=("stint", "hbp", "sh", "sf"),
        )

    @cached_property
    def managers(self) -> DataFrame:
        return self._read_checked("hist_managers", schemas.HISTORY_MANAGERS)

    @cached_property
    def people(self) -> DataFrame:
        return self._read_checked(
            "hist_people", schemas.HISTORY_PEOPLE, optional=("birthyear",)
        )

    @cached_property
    def crosswalk(self) -> DataFrame:
        """Crosswalk rows with ``line_no``, ``playerid`` and the raw ``target``; empty if no path is configured."""
        if "id_mapping" not in self.paths:
            return self.spark.sql(
                "SELECT 0L AS line_no, '' AS playerid, '' AS target WHERE false"
            )
        return conform_crosswalk(self._read_found("id_mapping"))

    def path(self, table: str) -> str:
        if table not in self.paths:
            raise InvalidOptionsError(f"This job needs a path for {table}")
        return self.paths[table]

    def _read_declared(self, table: str, schema: schemas.Schema) -> DataFrame:
        return self.spark.read.schema(schemas.to_ddl(schema)).parquet(self.path(table))

    def _read_found(self, table: str) -> DataFrame:
        path = self.path(table)
        if path.lower().removesuffix(".gz").endswith(".csv"):
            return self.spark.read.csv(path, header=True, escape='"')
        return self.spark.read.parquet(path)

    def _read_checked(
        self, table: str, schema: schemas.Schema, optional: Collection[str] = ()
    ) -> DataFrame:
        # Passing the schema to the reader would silently fill missing columns with nulls.
        return conform(self._read_found(table), schema, table, optional)


def conform(
    df: DataFrame,
    schema: schemas.Schema,
    table_name: str,
    optional: Collection[str] = (),
) -> DataFrame:
    """Select and cast a history table's columns to match ``schema``, raising if required columns are missing."""
    source_fields = {
        _HISTORY_ALIASES.get(column.lower(), column.lower()): (column, dtype)
        for column, dtype in df.dtypes
    }
    if missing := [
        column
        for column in schema
        if column not in source_fields and column not in optional
    ]:
        raise MissingColumnsError(
            f"{table_name} lacks the required columns: {', '.join(missing)}"
        )

    def cast_column_sql(column: str, target_type: str) -> str:
        if column not in source_fields:
            return f"CAST(NULL AS {target_type})"
        source_name, source_type = source_fields[column]
        return coerce_sql(f"`{source_name}`", source_type, target_type)

    return df.selectExpr(
        *(
            f"{cast_column_sql(column, dtype)} AS {column}"
            for column, dtype in schema.items()
        )
    )


def conform_crosswalk(df: DataFrame) -> DataFrame:
    """Select the crosswalk's source and target ID columns, generating ``line_no`` in file order if it is missing."""
    if "line_no" not in map(str.lower, df.columns):
        # A split has fewer lines than bytes, so its byte offset plus the row index increases through the file.
        file_order_sql = "_metadata.file_block_start + monotonically_increasing_id() % shiftleft(1L, 33) + 1"
        df = df.selectExpr("*", f"{file_order_sql} AS line_no")
    df = df.toDF(*map(str.lower, df.columns))
    dtypes = dict(df.dtypes)
    if "playerid" not in dtypes:
        raise MissingColumnsError("id_mapping lacks the required column playerid")
    column = next((name for name in CROSSWALK_TARGETS if name in dtypes), None)
    if column is None:
        raise MissingColumnsError(
            f"id_mapping needs one of the target columns: {', '.join(CROSSWALK_TARGETS)}"
        )
    target_sql = f"string({column})"
    if dtypes[column] in ("float", "double"):
        target_sql = f"coalesce(string({coerce_sql(column, dtypes[column], 'bigint')}), string(nanvl({column}, NULL)))"
    line_no_sql = coerce_sql("line_no", dtypes["line_no"], "bigint")
    return df.selectExpr(
        f"{line_no_sql} AS line_no",
        "string(playerid) AS playerid",
        f"{target_sql} AS target",
    )


def _with_window(raw_df: DataFrame) -> DataFrame:
    """Derive ``window_start`` from the month of ``game_date`` if the column is missing."""
    dtypes = dict(raw_df.dtypes)
    if "window_start" in dtypes:
        return raw_df
    if "game_date" not in dtypes:
        raise MissingColumnsError(
            "pitch_feed needs window_start or game_date to place pitches in a month"
        )
    game_date_sql = coerce_sql("game_date", dtypes["game_date"], "date")
    return raw_df.selectExpr("*", f"trunc({game_date_sql}, 'month') AS window_start")
