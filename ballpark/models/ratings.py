"""Batter and pitcher ratings adjusted for opponent strength."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ballpark.functions.batting import outcome_predicate_sql
from ballpark.operators.joins import Lookup
from ballpark.sources.scratch import checkpoint_with_metrics

_PERSON_KEY = ["is_batter", "person_id"]
_STATE_COLUMNS = ("outcomes", "reached", "effect", "residual", "direction")


def fit_matchup_ratings(
    pitches: DataFrame, penalty: float = 200.0, tolerance: float = 1e-9
) -> DataFrame:
    """Jointly fit each batter's and pitcher's effect on on-base rate using ridge regression.

    The normal equations are solved with the preconditioned conjugate gradient method. Matchups and effects
    stay distributed: each iteration scans the matchups once and collects only scalar aggregates to the driver.
    The fit converges when every effect is within ``tolerance`` of its optimum with all others held fixed.
    """
    matchups, metrics = checkpoint_with_metrics(
        pitches.filter(
            "batter IS NOT NULL AND pitcher IS NOT NULL AND events IS NOT NULL"
        )
        .groupBy("batter", "pitcher")
        .agg(
            expr("count(*) AS outcomes"),
            expr(
                f"count_if({outcome_predicate_sql('hits')} OR {outcome_predicate_sql('walks')}) AS reached"
            ),
        ),
        mean="coalesce(sum(reached) / sum(outcomes), 0D)",
    )
    league_mean = f"{metrics['mean']!r}D"
    diagonal = f"(outcomes + {float(penalty)!r}D)"
    directed_matchups = matchups.selectExpr(
        "stack(2, true, batter, pitcher, false, pitcher, batter) AS (is_batter, person_id, opponent)",
        "outcomes",
        "reached",
    )
    state = Lookup.of(
        directed_matchups.groupBy(*_PERSON_KEY)
        .agg(expr("sum(outcomes) AS outcomes"), expr("sum(reached) AS reached"))
        .selectExpr(
            "*",
            "0D AS effect",
            f"reached - {league_mean} * outcomes AS residual",
            f"residual / {diagonal} AS direction",
        )
    )

    while True:
        state = Lookup.of(
            _with_response(state, directed_matchups, diagonal),
            error=f"max(abs(residual) / {diagonal})",
            residual_size=f"sum(residual * residual / {diagonal})",
            response_size=f"sum(response * response / {diagonal})",
            overlap=f"sum(residual * response / {diagonal})",
            curvature="sum(direction * response)",
        )
        if (state.measures["error"] or 0.0) <= tolerance:
            break
        state = _conjugate_gradient_step(state, diagonal)

    return state.table.selectExpr(
        "IF(is_batter, 'batter', 'pitcher') AS role",
        "person_id",
        "outcomes",
        "reached / outcomes AS raw_rate",
        f"{league_mean} + effect AS adjusted_rate",
    )


def _with_response(
    state: Lookup, directed_matchups: DataFrame, diagonal: str
) -> DataFrame:
    """Add ``response``, the product of the normal-equations matrix and the ``direction`` vector."""
    off_diagonal_terms = (
        state.narrowed(*_PERSON_KEY, "direction")
        .join_to(directed_matchups, _PERSON_KEY)
        .selectExpr(
            "NOT is_batter AS is_batter",
            "opponent AS person_id",
            "outcomes * direction AS response",
        )
    )
    return (
        state.table.selectExpr("*", f"{diagonal} * direction AS response")
        .unionByName(off_diagonal_terms, allowMissingColumns=True)
        .groupBy(*_PERSON_KEY)
        .agg(
            *(
                expr(f"sum({column}) AS {column}")
                for column in (*_STATE_COLUMNS, "response")
            )
        )
    )


def _conjugate_gradient_step(state: Lookup, diagonal: str) -> Lookup:
    """Take the optimal step along the search direction and compute the next conjugate direction."""
    metrics = state.measures
    alpha = metrics["residual_size"] / metrics["curvature"]
    beta = (
        1
        - alpha
        * (2 * metrics["overlap"] - alpha * metrics["response_size"])
        / metrics["residual_size"]
    )
    residual = f"(residual - {alpha!r}D * response)"
    return state.narrowed(
        *_PERSON_KEY,
        "outcomes",
        "reached",
        f"effect + {alpha!r}D * direction AS effect",
        f"{residual} AS residual",
        f"{residual} / {diagonal} + {beta!r}D * direction AS direction",
    )
