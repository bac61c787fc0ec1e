"""Batter analytics: splits, matchups, rolling stats, streaks, name history and batted-ball profiles."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.functions.batting import (
    BOX_SCORE_COLUMNS,
    OUTCOME_COUNT_COLUMNS,
    SLASH_LINE_COLUMNS,
    count_outcomes,
    outcome_predicate_sql,
    build_rate_exprs,
)
from ballpark.operators.batting import count_appearances
from ballpark.operators.joins import Lookup
from ballpark.operators.ranking import first_per_key
from ballpark.operators.runs import consecutive_runs
from ballpark.schemas import PITCH_KEY

SPLIT_COLUMNS = ("stand", "pitch_type", "inning", "outs_when_up")
HARD_HIT_MPH = 95

# Home plate in (``hc_x``, ``hc_y``) coordinates; ``hc_y`` decreases toward center field.
HOME_PLATE_COORDS = (125.0, 200.0)


def batting_splits(pitches: DataFrame) -> DataFrame:
    """Compute each batter's season splits by stance, pitch type, inning and outs, plus an 'all' total row."""
    stack_args = ", ".join(
        [*(f"'{column}', string({column})" for column in SPLIT_COLUMNS), "'all', 'all'"]
    )
    group_keys = ("batter", "season", "split", "split_value")
    return (
        pitches.filter("batter IS NOT NULL AND events IS NOT NULL")
        .selectExpr(
            "batter",
            "season",
            "events",
            f"stack({len(SPLIT_COLUMNS) + 1}, {stack_args}) AS (split, split_value)",
        )
        .groupBy(*group_keys)
        .agg(expr("count(*) AS outcomes"), *count_outcomes())
        .selectExpr(
            *group_keys,
            "outcomes",
            *BOX_SCORE_COLUMNS,
            *build_rate_exprs(SLASH_LINE_COLUMNS),
        )
    )


def compute_matchups(pitches: DataFrame) -> DataFrame:
    """Compute all-time stats for each batter-pitcher pair, with the batter's overall OPS for comparison."""
    batter_ops = (
        pitches.filter("batter IS NOT NULL")
        .groupBy("batter")
        .agg(*count_outcomes())
        .selectExpr("batter", *build_rate_exprs(["ops"], "batter_"))
    )
    matchups = (
        pitches.filter("batter IS NOT NULL AND pitcher IS NOT NULL")
        .groupBy("batter", "pitcher")
        .agg(
            expr("count(*) AS pitches"),
            count_appearances("batter"),
            *count_outcomes(),
            expr("max(game_date) AS last_met"),
        )
    )
    output_columns = (
        "batter",
        "pitcher",
        "pitches",
        "plate_appearances",
        *BOX_SCORE_COLUMNS,
        *build_rate_exprs(["ops"]),
        "batter_ops",
        "last_met",
    )
    return (
        Lookup.of(batter_ops).join_to(matchups, ["batter"]).selectExpr(*output_columns)
    )


def compute_rolling_batting_stats(pitches: DataFrame, days: int = 30) -> DataFrame:
    """Compute each batter's stats over a trailing window of ``days`` days, ending on each date played.

    Pitches are pre-aggregated by day, so a batter's window partition holds at most one row per date.
    """
    rolling_window = f"OVER (PARTITION BY batter ORDER BY unix_date(game_date) RANGE {days - 1} PRECEDING)"
    return (
        pitches.filter(
            "batter IS NOT NULL AND events IS NOT NULL AND game_date IS NOT NULL"
        )
        .groupBy("batter", "game_date")
        .agg(*count_outcomes())
        .selectExpr(
            "batter",
            "game_date",
            f"count(*) {rolling_window} AS days_played",
            *(
                f"sum({column}) {rolling_window} AS {column}"
                for column in OUTCOME_COUNT_COLUMNS
            ),
        )
        .selectExpr(
            "batter",
            "game_date",
            "days_played",
            "at_bats",
            "hits",
            "home_runs",
            "walks",
            *build_rate_exprs(SLASH_LINE_COLUMNS),
        )
    )


def find_longest_hitting_streaks(pitches: DataFrame) -> DataFrame:
    """Return each batter's longest hitting streak, or the earliest on a tie. Games without an at-bat are ignored."""
    batter_games = (
        pitches.filter(outcome_predicate_sql("at_bats"))
        .filter("batter IS NOT NULL AND game_pk IS NOT NULL AND game_date IS NOT NULL")
        .groupBy("batter", "game_pk")
        .agg(
            expr("min(game_date) AS game_date"),
            expr(f"bool_or({outcome_predicate_sql('hits')}) AS has_hit"),
        )
    )
    streaks = consecutive_runs(
        batter_games, "batter", ["game_date", "game_pk"], "has_hit"
    ).filter("has_hit")
    longest_streaks = first_per_key(streaks, ["batter"], ["length DESC", "run"])
    return longest_streaks.selectExpr(
        "batter", "length AS games", "opened AS start_date", "closed AS end_date"
    )


def build_name_history(deduped_pitches: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of batter names. Expects input deduplicated by pitch key."""
    named_pitches = deduped_pitches.filter(
        "batter IS NOT NULL AND player_name IS NOT NULL AND game_date IS NOT NULL"
    )
    name_versions = consecutive_runs(
        named_pitches, "batter", ["game_date", *PITCH_KEY], "player_name"
    )
    end_dates = name_versions.selectExpr(
        "batter", "run - 1 AS run", "opened AS valid_to"
    )
    return name_versions.join(end_dates, ["batter", "run"], "left").selectExpr(
        "batter",
        "int(run) AS version",
        "player_name",
        "opened AS valid_from",
        "valid_to",
        "length AS pitches",
    )


def contact_quality(pitches: DataFrame) -> DataFrame:
    """Compute launch speed, launch angle and batted-ball rates per batter and season.

    The median is exact. It is derived from cumulative counts of the distinct launch speeds, whose
    cardinality stays low regardless of the number of batted balls.
    """
    speed_histogram = (
        pitches.filter(
            "batter IS NOT NULL AND bb_type IS NOT NULL AND launch_speed IS NOT NULL"
        )
        .groupBy("batter", "season", "launch_speed")
        .agg(
            expr("count(*) AS balls"),
            expr("count_if(bb_type = 'ground_ball') AS ground_balls"),
            expr("count(launch_angle) AS angles"),
            expr("sum(launch_angle) AS angle_sum"),
        )
        .selectExpr(
            "*",
            "sum(balls) OVER (PARTITION BY batter, season ORDER BY launch_speed) AS up_to",
            "sum(balls) OVER (PARTITION BY batter, season) AS total",
        )
    )
    is_median_bin = "total BETWEEN 2 * (up_to - balls) AND 2 * up_to"
    return speed_histogram.groupBy("batter", "season").agg(
        expr("sum(balls) AS batted_balls"),
        expr("sum(balls * double(launch_speed)) / sum(balls) AS avg_launch_speed"),
        expr(
            f"avg(launch_speed) FILTER (WHERE {is_median_bin}) AS median_launch_speed"
        ),
        expr("max(launch_speed) AS max_launch_speed"),
        expr("try_divide(sum(angle_sum), sum(angles)) AS avg_launch_angle"),
        expr(
            f"sum(IF(launch_speed >= {HARD_HIT_MPH}, balls, 0)) / sum(balls) AS hard_hit_rate"
        ),
        expr("sum(ground_balls) / sum(balls) AS ground_ball_rate"),
    )


def location_heatmap(pitches: DataFrame) -> DataFrame:
    """Aggregate pitches and outcomes by quarter-foot cell at the plate, clamping outliers to the edge cells."""
    group_keys = ("stand", "pitch_type", "cell_x", "cell_z")
    return (
        pitches.filter("plate_x IS NOT NULL AND plate_z IS NOT NULL")
        .selectExpr(
            "*",
            "int(floor(least(greatest(4D * plate_x, -12), 11))) AS cell_x",
            "int(floor(least(greatest(4D * plate_z, 0), 23))) AS cell_z",
        )
        .groupBy(*group_keys)
        .agg(expr("count(*) AS pitches"), *count_outcomes())
        .selectExpr(
            *group_keys, "pitches", "at_bats", "hits", *build_rate_exprs(["avg", "slg"])
        )
    )


def spray_directions(
    deduped_pitches: DataFrame,
    home_plate: tuple[float, float] = HOME_PLATE_COORDS,
    center_degrees: float = 15,
) -> DataFrame:
    """Compute the share of balls hit to left, center and right field per batter, season, stance and batted-ball type.

    Center field extends ``center_degrees`` to either side. Balls behind the plate are assigned to left or right
    field by their x offset.
    """
    dx_sql = f"hc_x - {home_plate[0]}D"
    dy_sql = f"{home_plate[1]}D - hc_y"
    is_center = f"abs(degrees(atan2({dx_sql}, {dy_sql}))) <= {center_degrees}D"
    group_keys = ("batter", "season", "stand", "bb_type")
    return (
        deduped_pitches.dropna(subset=["batter", "bb_type", "hc_x", "hc_y"])
        .groupBy(
            *group_keys,
            expr(
                f"IF({is_center}, 'center', IF({dx_sql} < 0, 'left', 'right')) AS field"
            ),
        )
        .agg(
            expr("count(*) AS batted_balls"),
            expr(f"count_if({outcome_predicate_sql('hits')}) AS hits"),
        )
        .selectExpr(
            "*",
            f"batted_balls / sum(batted_balls) OVER (PARTITION BY {', '.join(group_keys)}) AS share",
        )
    )
