"""Parsing of downloaded CSV files whose headers differ from file to file.

Spark's CSV reader applies one schema to all files, but downloads vary in which columns they have
and in what order. This module resolves each file's header once and parses its lines without moving
them, so a single job can read any number of column layouts.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, monotonically_increasing_id

from ballpark.functions.batting import batting_team_sql
from ballpark.operators.joins import Lookup
from ballpark.schemas import MONTH_KEY, PITCHES

_LINEAGE_COLUMNS = ("download_id", "window_start")
_TEAM_SIDE_COLUMNS = ("inning_topbot", "away_team", "home_team")
_COLUMNS = (
    *(column for column in PITCHES if column not in MONTH_KEY),
    *_TEAM_SIDE_COLUMNS,
)


def parse_downloads(downloads: DataFrame) -> DataFrame:
    """Parse each non-empty data line into a raw pitch of strings, with null for empty fields and missing columns.

    Malformed lines have null values, with the reason in ``fault`` and the original text in ``line``.
    """
    body_sql = r"replace(IF(startswith(body, '\uFEFF'), substring(body, 2), body) || '\n', '\r\n', '\n')"
    bodies = downloads.selectExpr(
        *_LINEAGE_COLUMNS, rf"array_remove(split({body_sql}, '\n'), '') AS lines"
    )
    line_sql = "explode(slice(lines, 2, size(lines))) AS line"
    return _parse_lines(
        _with_header_positions(bodies, "get(lines, 0)").selectExpr(
            *_LINEAGE_COLUMNS, "width", "positions", line_sql
        )
    )


def parse_download_files(spark: SparkSession, folder: str) -> DataFrame:
    """``parse_downloads`` for the files under ``folder/window_start=yyyy-MM-dd/``; the id is a hash of the path.

    Files are read by lines, so a large one is split over many tasks. A line that repeats its file's header is skipped.
    """
    lines = (
        spark.read.schema("value string, window_start date")
        .text(folder, lineSep="\n")
        .selectExpr(
            "xxhash64(_metadata.file_path) AS download_id",
            "window_start",
            "_metadata.file_block_start = 0 AS in_first_split",
            r"regexp_replace(value, r'\A\uFEFF|\r\z', '') AS line",
        )
        .filter("line <> ''")
    )
    headers = (
        lines.filter("in_first_split")
        .withColumn("place", monotonically_increasing_id())
        .groupBy("download_id")
        .agg(expr("min_by(line, place) AS first_line"))
    )
    header_lookup = Lookup.of(headers)
    header_lookup = replace(
        header_lookup,
        table=_with_header_positions(header_lookup.table, "first_line").drop("header"),
    )
    return _parse_lines(
        header_lookup.join_to(lines, ["download_id"]).filter("line <> first_line")
    )


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("fault IS NULL").drop("fault", "line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.filter("fault IS NOT NULL").select(
        *_LINEAGE_COLUMNS, "fault", "line"
    )


def _with_header_positions(files_df: DataFrame, header_sql: str) -> DataFrame:
    """Add each header's field count (``width``) and the indexes of the known columns in it (``positions``)."""
    column_literals = ", ".join(f"'{column}'" for column in _COLUMNS)
    return files_df.selectExpr("*", f"{_fields(header_sql)} AS header").selectExpr(
        "*",
        "size(header) AS width",
        f"transform(array({column_literals}), name -> int(array_position(header, name)) - 1) AS positions",
    )


def _parse_lines(lines: DataFrame) -> DataFrame:
    fault_sql = """CASE WHEN fields IS NULL THEN 'unclosed_quote'
                    WHEN width IS NULL THEN 'broken_header'
                    WHEN size(fields) < width THEN 'too_few_fields'
                    WHEN size(fields) > width THEN 'too_many_fields' END AS fault"""
    cell_sql = "IF(fault IS NULL AND get(fields, at) <> '', get(fields, at), NULL)"
    # Wrapping the split in explode() evaluates it once per line instead of inlining it into each downstream filter.
    split_df = lines.selectExpr(
        "*", f"explode(array({_fields('line')})) AS fields"
    ).selectExpr("*", fault_sql)
    aligned_df = split_df.selectExpr(
        *_LINEAGE_COLUMNS,
        "fault",
        "IF(fault IS NULL, NULL, line) AS line",
        f"positions[{_COLUMNS.index('batting_team')}] >= 0 AS has_batting_team",
        f"transform(positions, at -> {cell_sql}) AS cells",
    )
    column_exprs = {column: f"cells[{index}]" for index, column in enumerate(_COLUMNS)}
    derived_team_sql = batting_team_sql(
        *(column_exprs[column] for column in _TEAM_SIDE_COLUMNS)
    )
    column_exprs["batting_team"] = (
        f"IF(has_batting_team, {column_exprs['batting_team']}, {derived_team_sql})"
    )
    return aligned_df.selectExpr(
        *_LINEAGE_COLUMNS,
        "fault",
        "line",
        *(f"{sql} AS {name}" for name, sql in column_exprs.items()),
    )


def _fields(line_sql: str) -> str:
    """Return SQL that splits a CSV line into unquoted fields, or yields null if a quote is unclosed.

    Splitting on quote characters gives alternating unquoted and quoted parts. Only commas in unquoted parts
    are delimiters, and an empty unquoted part between two quoted parts is an escaped (doubled) quote.
    """
    unquote_sql = r"""CASE WHEN place % 2 = 1 THEN part
                        WHEN part = '' AND place BETWEEN 1 AND size(parts) - 2 THEN '"'
                        ELSE replace(part, ',', '\n') END"""
    fields_sql = (
        rf"split(concat_ws('', transform(parts, (part, place) -> {unquote_sql})), '\n')"
    )
    return f"""transform(array(split({line_sql}, '"')), parts -> IF(size(parts) % 2 = 1, {fields_sql}, NULL))[0]"""
