"""Tests that check models and estimates against brute-force references or for accuracy on held-out data."""

from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import expr

from ballpark.analytics import sketches
from ballpark.functions.batting import HIT_EVENTS, NON_AT_BAT_EVENTS, WALK_EVENTS
from ballpark.models import change_points, contact, pitch_shapes, projection, ratings
from ballpark.operators.history import batting_lines, player_season_counts
from ballpark.operators.normalize import normalize
from ballpark.queries import analysis, models, presets
from ballpark.schemas import PITCH_KEY, PITCHES
from ballpark.sources.landed import Sources
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_df,
    make_pitch,
    sorted_rows,
    write_sources,
)

KEY_COLUMNS = list(PITCH_KEY)


@pytest.fixture(scope="module")
def pitches(data_dir) -> pd.DataFrame:
    return run_sql_definition(data_dir, "normalize_pitches").to_pandas()


@pytest.fixture(scope="module")
def current(data_dir) -> pd.DataFrame:
    return run_sql_definition(data_dir, "current_pitches").to_pandas()


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def sorted_keys(df: pd.DataFrame) -> list[tuple]:
    return sorted(df[KEY_COLUMNS].itertuples(index=False, name=None))


def root_mean_square(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def reference_ratings(pitches: pd.DataFrame) -> dict:
    matchups = pitches.dropna(subset=["batter", "pitcher", "events"])
    reached_base = matchups.events.isin(HIT_EVENTS + WALK_EVENTS).to_numpy(float)
    player_keys = sorted(
        {
            (role, int(person_id))
            for role in ("batter", "pitcher")
            for person_id in matchups[role]
        }
    )
    index_by_key = {key: index for index, key in enumerate(player_keys)}
    role_indices = [
        np.array([index_by_key[role, int(person_id)] for person_id in matchups[role]])
        for role in ("batter", "pitcher")
    ]
    normal_matrix = 200.0 * np.eye(len(player_keys))
    rhs = np.zeros(len(player_keys))
    for row_indices in role_indices:
        np.add.at(rhs, row_indices, reached_base - reached_base.mean())
        for col_indices in role_indices:
            np.add.at(normal_matrix, (row_indices, col_indices), 1)
    return dict(
        zip(player_keys, reached_base.mean() + np.linalg.solve(normal_matrix, rhs))
    )


def test_ratings_match_exact_ridge_regression(spark, data_dir, pitches):
    result = {
        (role, person_id): rate
        for role, person_id, rate in sorted_rows(
            models.matchup_ratings(spark, data_dir),
            "role",
            "person_id",
            "adjusted_rate",
        )
    }
    assert result == pytest.approx(reference_ratings(pitches), abs=1e-8)


def test_ratings_converge_with_disconnected_leagues_and_skewed_batter(
    spark, as_if_large
):
    rows = (
        [(1, 1, "single")] * 3_000
        + [(1, 2, "field_out")] * 2_000
        + [(2, 2, "walk")] * 5
        + [(3, 3, "")] * 4_000
    )
    rows += [(None, 1, "single"), (1, None, "single"), (4, 4, None)]
    pitches = make_df(spark, rows, batter="bigint", pitcher="bigint", events="string")
    result = {
        (role, person_id): rate
        for role, person_id, rate in sorted_rows(
            ratings.fit_matchup_ratings(pitches), "role", "person_id", "adjusted_rate"
        )
    }
    assert result == pytest.approx(reference_ratings(table(pitches)), abs=1e-8)


def test_ops_confidence_intervals_match_bootstrap(spark, data_dir, pitches):
    result = table(models.ops_confidence_intervals(spark, data_dir)).set_index(
        ["batter", "season"]
    )
    rng = np.random.default_rng(1)
    within_tolerance = []
    for key, events in (
        pitches.dropna(subset=["batter", "events"]).groupby(["batter", "season"]).events
    ):
        if len(events) < 10:
            continue
        event_counts = events.value_counts()
        samples = rng.multinomial(len(events), event_counts / len(events), size=10_000)
        at_bats, walks, hits = (
            samples @ mask
            for mask in (
                ~event_counts.index.isin(NON_AT_BAT_EVENTS),
                event_counts.index.isin(WALK_EVENTS),
                event_counts.index.isin(HIT_EVENTS),
            )
        )
        total_bases = samples @ [
            HIT_EVENTS.index(event) + 1 if event in HIT_EVENTS else 0
            for event in event_counts.index
        ]
        low, high = np.quantile(
            (hits + walks) / np.maximum(at_bats + walks, 1)
            + total_bases / np.maximum(at_bats, 1),
            [0.05, 0.95],
        )
        row = result.loc[key]
        within_tolerance.append(
            max(abs(row.ops_low - low), abs(row.ops_high - high)) <= (high - low) / 5
        )
    assert len(within_tolerance) == len(result)
    assert np.mean(within_tolerance) > 0.98
    assert (result.ops_low >= 0).all() and (result.ops_low <= result.ops_high).all()


def test_pitch_type_model_is_accurate_on_held_out_season(spark, data_dir, current):
    eligible = current.dropna(subset=list(pitch_shapes.FLIGHT_COLUMNS))
    result = table(models.pitch_type_model(spark, data_dir))
    assert sorted_keys(result) == sorted_keys(
        eligible[eligible.season == eligible.season.max()]
    )
    labelled = result.dropna(subset=["pitch_type"])
    assert (labelled.pitch_type == labelled.predicted_type).mean() > 0.95


def test_saved_pitch_type_model_reproduces_predictions_without_label_leakage(
    spark, tiny_dir, tmp_path
):
    pitches = presets.read_latest_pitches(spark, tiny_dir)
    relabelled = pitches.selectExpr(
        "* EXCEPT (pitch_type)", "IF(season = 2019, 'new', pitch_type) AS pitch_type"
    )
    predictions = pitch_shapes.label_latest_season(
        relabelled, str(tmp_path / "model")
    ).drop("pitch_type")
    reloaded_predictions = pitch_shapes.predict_pitch_types(
        PipelineModel.load(str(tmp_path / "model")), pitches.where("season = 2019")
    )
    assert_same_rows(reloaded_predictions.select(*predictions.columns), predictions)
    assert predictions.where("predicted_type = 'new'").isEmpty()


def assert_compact_clusters(pitches: pd.DataFrame, assignments: pd.DataFrame) -> None:
    eligible = pitches.dropna(subset=list(pitch_shapes.FLIGHT_COLUMNS))
    assert sorted_keys(assignments) == sorted_keys(eligible)
    clustered = eligible.merge(assignments, on=KEY_COLUMNS)
    features = clustered[["release_speed", "release_spin_rate", "pfx_z"]].assign(
        run=clustered.pfx_x.where(clustered.release_pos_x >= 0, -clustered.pfx_x)
    )
    features = features.astype(float)
    features = (features - features.mean()) / features.std()
    centroids = features.groupby(clustered.cluster).mean()
    squared_distances = np.square(
        features.to_numpy()[:, None] - centroids.to_numpy()
    ).sum(axis=2)
    assert list(centroids.index) == [1, 2, 3, 4, 5, 6, 7]
    assert centroids.release_speed.is_monotonic_decreasing
    assert np.mean(squared_distances.argmin(axis=1) + 1 == clustered.cluster) > 0.99
    assert (
        squared_distances[np.arange(len(clustered)), clustered.cluster - 1].sum()
        < 0.2 * np.square(features.to_numpy()).sum()
    )


def test_pitch_clusters_are_compact_and_ordered_by_speed(spark, data_dir, current):
    assert_compact_clusters(
        current, table(models.pitch_shape_clusters(spark, data_dir))
    )


@pytest.mark.parametrize("damage", ["many wild readings", "one absurd pitch"])
def test_pitch_clusters_stay_compact_with_outliers(spark, current, damage):
    rng = np.random.default_rng(0)
    pitches = current.dropna(subset=list(pitch_shapes.FLIGHT_COLUMNS))[
        [*KEY_COLUMNS, *pitch_shapes.FLIGHT_COLUMNS]
    ].reset_index(drop=True)
    # Inject synthetic outliers to simulate severe tracking errors.
    if damage == "one absurd pitch":
        pitches.loc[0, ["release_speed", "release_spin_rate", "pfx_x", "pfx_z"]] = 1e9
    else:
        pitches.loc[:99, "release_speed"] = rng.uniform(400, 900, 100).astype(
            np.float32
        )
        pitches.loc[100:199, "release_spin_rate"] = rng.uniform(
            20_000, 40_000, 100
        ).astype(np.float32)
    assert_compact_clusters(
        pitches,
        table(
            pitch_shapes.cluster_pitch_shapes(spark.createDataFrame(pa.table(pitches)))
        ),
    )


def test_hit_probabilities_beat_base_rate_on_held_out_season(spark, data_dir, current):
    batted_balls = current.dropna(
        subset=["events", "bb_type", "launch_speed", "launch_angle"]
    )
    is_latest = batted_balls.season == batted_balls.season.max()
    result = table(models.expected_hits_model(spark, data_dir))
    base_rate = batted_balls[~is_latest].events.isin(HIT_EVENTS).mean()
    assert sorted_keys(result) == sorted_keys(batted_balls[is_latest])
    assert result.hit_probability.between(0, 1).all()
    assert np.mean((result.hit_probability - result.is_hit) ** 2) < 0.85 * np.mean(
        (base_rate - result.is_hit) ** 2
    )
    assert result.hit_probability.mean() == pytest.approx(
        result.is_hit.mean(), abs=0.04
    )


def test_imputed_distances_are_accurate_on_held_out_season(spark, data_dir, current):
    batted_balls = current.dropna(subset=["bb_type", "launch_speed", "launch_angle"])
    result = table(models.hit_distance_imputation(spark, data_dir))
    assert sorted_keys(result) == sorted_keys(
        batted_balls[
            (batted_balls.season == batted_balls.season.max())
            | batted_balls.hit_distance_sc.isna()
        ]
    )
    assert (result.predicted_distance >= 0).all()
    labelled = result.dropna()
    assert (
        root_mean_square(labelled.predicted_distance - labelled.hit_distance_sc)
        < 0.2 * labelled.hit_distance_sc.std()
    )


def test_saved_contact_surface_scores_out_of_range_inputs(spark, tmp_path):
    schema = {"launch_speed": "float", "launch_angle": "float", "is_hit": "int"}
    train_df = make_df(spark, [(100, 20, 1), (60, -30, 0)] * 50, **schema)
    contact.ContactSurface.fit(train_df, "is_hit").save(str(tmp_path / "m"))
    model = contact.ContactSurface.load(spark, str(tmp_path / "m"))
    scored_df = model.score(
        make_df(spark, [(60, -30), (100, 20), (3e38, -3e38)], **schema)
    )
    assert [
        row[1] for row in sorted_rows(scored_df, "launch_speed", "expected")
    ] == pytest.approx([0, 1, 0.5], abs=0.01)


def test_models_are_robust_to_training_outliers(spark, data_dir, tmp_path):
    outlier_condition = "season < 2019 AND at_bat_number = 7 AND pitch_number = 1"
    outlier_columns = {
        name: expr(f"IF({outlier_condition}, 1e30F, {name})")
        for name in ("release_speed", "pfx_z", "hit_distance_sc")
    }
    pitches = presets.read_latest_pitches(spark, data_dir).withColumns(outlier_columns)
    type_predictions = table(
        pitch_shapes.label_latest_season(pitches, str(tmp_path / "model"))
    ).dropna()
    assert (
        type_predictions.pitch_type == type_predictions.predicted_type
    ).mean() > 0.95
    imputed = table(contact.impute_distances(pitches)).dropna()
    assert (
        root_mean_square(imputed.predicted_distance - imputed.hit_distance_sc)
        < 0.2 * imputed.hit_distance_sc.std()
    )


def test_models_predict_null_without_a_training_season(spark, tiny_dir, tmp_path):
    single_season_df = presets.read_latest_pitches(spark, tiny_dir).where(
        "season = 2019"
    )
    results = {
        "predicted_type": pitch_shapes.label_latest_season(
            single_season_df, str(tmp_path / "types")
        ),
        "hit_probability": contact.predict_hit_probability(
            single_season_df, str(tmp_path / "hits")
        ),
        "predicted_distance": contact.impute_distances(single_season_df),
    }
    for column, result in results.items():
        assert set(sorted_rows(result, column)) == {(None,)}


def test_identical_pitches_get_one_cluster_and_one_type(spark, tmp_path):
    flight_features = dict.fromkeys(pitch_shapes.FLIGHT_COLUMNS, 1.5)
    pitches = make_df(
        spark,
        [
            {"game_pk": n, "season": 2018 + n % 2, "pitch_type": "", **flight_features}
            for n in range(6)
        ],
        **PITCHES,
    )
    assert set(sorted_rows(pitch_shapes.cluster_pitch_shapes(pitches), "cluster")) == {
        (1,)
    }
    assert (
        sorted_rows(
            pitch_shapes.label_latest_season(pitches, str(tmp_path / "m")),
            "predicted_type",
        )
        == [("",)] * 3
    )


def test_projection_beats_last_season_baseline(spark, data_dir):
    seasons = run_sql_definition(data_dir, "hist_player_seasons").to_pandas()
    qualified_seasons = seasons.query("plate_appearances >= 200")[
        ["playerid", "season", "ops"]
    ]
    next_seasons = qualified_seasons.assign(season=qualified_seasons.season - 1).rename(
        columns={"ops": "next_ops"}
    )
    expected = (
        qualified_seasons.merge(next_seasons, how="left")
        .query("season >= 2000")
        .sort_values(["playerid", "season"], ignore_index=True)
    )
    result = table(models.next_season_projection(spark, data_dir)).sort_values(
        ["playerid", "season"], ignore_index=True
    )
    pd.testing.assert_frame_equal(result.drop(columns="projected_ops"), expected)
    labelled = result.dropna()
    assert root_mean_square(
        labelled.projected_ops - labelled.next_ops
    ) < 0.92 * root_mean_square(labelled.ops - labelled.next_ops)


def test_projection_does_not_leak_future_seasons(spark, data_dir):
    seasons = player_season_counts(
        batting_lines(Sources.in_folder(spark, data_dir).batting)
    )
    full_df, truncated_df = (
        projection.project_ops(df).drop("next_ops")
        for df in (seasons, seasons.where("season <= 2000"))
    )
    assert_same_rows(truncated_df, full_df.where("season = 2000"))
    assert set(
        sorted_rows(
            projection.project_ops(seasons.where("season >= 2000")), "projected_ops"
        )
    ) == {(None,)}


def test_only_sustained_shifts_are_flagged_as_change_points(spark):
    rng = np.random.default_rng(3)
    start_date = date(2019, 4, 1)
    speed_loss_by_pitcher = {
        1: lambda outing: 3.0 * (outing >= 12),
        2: lambda outing: 0.0,
        3: lambda outing: 3.0 * (12 <= outing < 16),
        4: lambda outing: 0.0,
    }
    rows = []
    for pitcher, speed_loss in speed_loss_by_pitcher.items():
        for outing in range(30):
            num_curveballs = 18 if pitcher == 4 and outing >= 15 else 4
            for pitch_index in range(20):
                speed = (
                    (78 if pitch_index < num_curveballs else 94)
                    - speed_loss(outing)
                    + rng.normal(0, 0.8)
                )
                is_outlier = pitcher == 2 and outing > 20 and pitch_index == 19
                rows.append(
                    {
                        "pitcher": pitcher,
                        "game_pk": outing,
                        "game_date": start_date + timedelta(days=5 * outing),
                        "pitch_type": "CU" if pitch_index < num_curveballs else "FF",
                        "release_speed": 0.0 if is_outlier else speed,
                    }
                )
    change_points_df = change_points.detect_change_points(
        make_df(spark, rows, **PITCHES)
    )
    result = table(change_points_df.where("measure = 'release_speed'")).set_index(
        "pitcher"
    )
    assert result.is_change.to_dict() == {1: True, 2: False, 3: False, 4: False}
    assert result.change_date[1] == start_date + timedelta(days=60)
    assert result["shift"][1] == pytest.approx(-3, abs=0.2)


def test_change_points_need_four_valid_outings_per_segment_and_can_split_a_day(
    spark, tmp_path
):
    speeds = [90, 91, 90, 91, 85, 86, 85, 86]
    rows = [
        make_pitch(n, day=f"2019-04-{n // 2 + 1:02d}", release_speed=str(speed))
        for n, speed in enumerate(speeds, 1)
    ]
    rows += [
        make_pitch(9, pitch_type=None),
        make_pitch(10, game_date=None),
        make_pitch(None),
        make_pitch(11, release_speed=None),
    ]
    rows += [make_pitch(n, pitcher=901, day=f"2019-05-{n:02d}") for n in range(1, 10)]
    rows += [
        make_pitch(n, pitcher=pitcher) for n in range(7) for pitcher in (902, 902, None)
    ]
    assert sorted_rows(
        models.pitcher_change_points(spark, write_sources(tmp_path, pitch_feed=rows))
    ) == [
        (900, "release_speed", 8, 4, date(2019, 4, 3), -5, pytest.approx(2 / 52), True),
        (901, "release_speed", 9, 4, date(2019, 5, 5), 0, 1, False),
    ]


def test_change_points_match_exhaustive_search(spark, data_dir):
    sources = Sources.in_folder(spark, data_dir)
    outing_key = ["pitcher", "game_date", "game_pk"]
    all_pitches = table(normalize(sources.feed.union(sources.releases)))
    readings = (
        all_pitches.melt([*outing_key, "pitch_type"], change_points.SIGNALS, "measure")
        .dropna()
        .astype({"value": float})
    )
    readings["value"] -= readings.groupby(
        ["pitcher", "measure", "pitch_type"]
    ).value.transform("median")
    outings = readings.groupby(["measure", *outing_key]).value.median().reset_index()
    series_by_key = {
        key: series
        for key, series in outings.groupby(["pitcher", "measure"])
        if len(series) >= 8
    }

    result = models.pitcher_change_points(spark, data_dir).collect()
    assert (
        sorted((row.pitcher, row.measure) for row in result)
        == sorted(series_by_key)
        != []
    )
    for row in result:
        series = series_by_key[row.pitcher, row.measure]
        values, n, split_index = (
            series.value.to_numpy(),
            len(series),
            row.outings_before,
        )
        sse_by_split = {
            k: k * values[:k].var() + (n - k) * values[k:].var()
            for k in range(4, n - 3)
        }
        error_ratio = (
            min(sse_by_split.values()) / (n * values.var()) if np.ptp(values) else 1
        )
        assert sse_by_split[split_index] == pytest.approx(min(sse_by_split.values()))
        assert (row.outings, row.change_date, row.is_change) == (
            n,
            series.game_date.iloc[split_index],
            error_ratio < (n - 2) / (n + 14),
        )
        assert (row["shift"], row.error_ratio) == pytest.approx(
            (values[split_index:].mean() - values[:split_index].mean(), error_ratio)
        )


def test_approx_distinct_counts_are_within_three_percent(spark, data_dir, pitches):
    result = table(analysis.approx_distinct_rollup(spark, data_dir))
    assert result.level.value_counts().to_dict() == {
        "month": pitches.groupby(["season", "month"]).ngroups,
        "season": pitches.season.nunique(),
        "all": 1,
    }
    for row in result.itertuples():
        group = pitches if row.level == "all" else pitches[pitches.season == row.season]
        group = group[group.month == row.month] if row.level == "month" else group
        assert row.pitches == len(group)
        for name, columns in sketches.DISTINCT_COUNT_KEYS.items():
            assert getattr(row, name) == pytest.approx(
                len(group[list(columns)].dropna().drop_duplicates()), rel=0.03, abs=1
            )


def test_approx_distinct_counts_ignore_duplicates_and_row_order(spark, data_dir):
    pitches = presets.pitches(spark, data_dir).selectExpr(
        "* EXCEPT (season, month)", "2019S AS season", "'04' AS month"
    )
    baseline_rollup, duplicated_rollup = (
        sketches.roll_up_sketches(sketches.build_monthly_sketches(df))
        for df in (pitches, pitches.union(pitches).repartition(5))
    )
    assert_same_rows(duplicated_rollup.drop("pitches"), baseline_rollup.drop("pitches"))


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, pitches
):
    result = table(analysis.approx_measure_quantiles(spark, data_dir)).fillna(
        {"pitch_type": "none"}
    )
    filled_pitches = pitches.fillna({"pitch_type": "none"})
    readings = filled_pitches.melt(
        ["season", "pitch_type"], list(result.measure.unique()), "measure"
    ).dropna()
    groups = readings.groupby(["season", "pitch_type", "measure"]).value
    assert len(result) == groups.ngroups
    for row in result.itertuples():
        group = groups.get_group((row.season, row.pitch_type, row.measure))
        assert row.n == len(group)
        for quantile, value in ((0.05, row.p05), (0.5, row.p50), (0.95, row.p95)):
            assert (group == value).any()
            assert (group < value).sum() <= (quantile + 0.002) * row.n + 1
            assert (group <= value).sum() >= (quantile - 0.002) * row.n - 1
