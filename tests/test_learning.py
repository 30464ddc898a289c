"""Compare the models with simple baselines on held-out data and check for data leakage."""

import datetime as dt
from collections import Counter, defaultdict

import numpy as np
import pytest

from matchlytics.functions.dates import start_of_day_epoch
from matchlytics.learning.churn import predict_churn
from matchlytics.learning.forecasts import forecast_map_matches
from matchlytics.learning.logistic import fit_probability
from matchlytics.learning.recommendations import recommend_maps
from matchlytics.learning.segments import segment_players
from matchlytics.learning.winners import predict_match_winner
from matchlytics.operators.matches import explode_matches_by_player
from matchlytics.plans.model import Model
from matchlytics.schemas import SESSIONS
from tests.comparison import assert_same_rows
from tests.events import DAY, T0, day, make_df, make_maps_df, match, make_matches_df

CUTOFF_DATE = dt.date(2026, 4, 6)
CUTOFF_TS = start_of_day_epoch(CUTOFF_DATE)


@pytest.fixture(scope="module")
def model(spark, data_root):
    return Model.load(spark, str(data_root / "sf0.1")).storing("sessions", "matches")


def compute_auc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_churn_beats_recency_baseline_without_data_leakage(model):
    predictions_df = predict_churn(model.pings, CUTOFF_DATE)
    pdf = predictions_df.toPandas().set_index("user_id")
    pings = (
        model.pings.where(f"ts >= {CUTOFF_TS - 14 * DAY}")
        .select("user_id", "ts")
        .toPandas()
    )
    last_seen = pings[pings.ts < CUTOFF_TS].groupby("user_id").ts.max()
    retained_users = set(
        pings[pings.ts.between(CUTOFF_TS, CUTOFF_TS + 7 * DAY - 1)].user_id
    )

    assert dict(pdf.churned) == {
        user: user not in retained_users for user in last_seen.index
    }
    recency_auc = compute_auc(-last_seen[pdf.index], pdf.churned)
    assert compute_auc(pdf.churn_probability, pdf.churned) > recency_auc
    assert ((pdf.churn_probability - pdf.churned) ** 2).mean() < pdf.churned.var(ddof=0)
    history_only_df = predict_churn(
        model.pings.where(f"ts < {CUTOFF_TS}").repartition(3), CUTOFF_DATE
    )
    assert_same_rows(history_only_df.drop("churned"), predictions_df.drop("churned"))


def test_churn_falls_back_to_recency_without_training_data(spark):
    pings = spark.createDataFrame(
        [("gone", CUTOFF_TS - 6 * DAY), ("here", CUTOFF_TS - 1)], ["user_id", "ts"]
    )
    probabilities = dict(predict_churn(pings, CUTOFF_DATE).drop("churned").collect())
    assert 0 < probabilities["here"] < probabilities["gone"] < 1


def test_more_training_examples_move_fit_further_from_prior(spark):
    def fit_and_predict(num_examples):
        training_df = spark.range(num_examples).selectExpr("1D AS x", "false AS label")
        probability = fit_probability(training_df, "label", {"x": 1.0}, intercept=False)
        return spark.sql("SELECT 1D AS x").select(probability).first()[0]

    probabilities = [fit_and_predict(num_examples) for num_examples in (0, 1, 9, 11)]
    assert probabilities[0] == pytest.approx(1 / (1 + np.exp(-1)), abs=0.01)
    assert all(
        current < previous
        for previous, current in zip(probabilities, probabilities[1:])
    )


def test_old_activity_counts_towards_tenure(spark):
    retained = [
        (f"old {n}", CUTOFF_TS - age * DAY)
        for n in range(9)
        for age in (90, 29, 22, 15, 8, 1)
    ]
    churned = [
        (f"new {n}", CUTOFF_TS - age * DAY) for n in range(9) for age in (29, 22, 15)
    ]
    same_recency = [
        ("veteran", CUTOFF_TS - 90 * DAY),
        ("regular", CUTOFF_TS - 40 * DAY),
    ]
    same_recency += [("veteran", CUTOFF_TS - DAY), ("regular", CUTOFF_TS - DAY)]
    pings = spark.createDataFrame(retained + churned + same_recency, ["user_id", "ts"])
    probabilities = dict(predict_churn(pings, CUTOFF_DATE).drop("churned").collect())
    assert probabilities["veteran"] < probabilities["regular"]


def test_winner_predictions_beat_random_baseline_without_label_leakage(model):
    predictions_df = predict_match_winner(model.matches, CUTOFF_DATE)
    pdf = predictions_df.toPandas()
    assert (
        len(pdf)
        == model.matches.where(
            f"start_time >= {CUTOFF_TS} AND outcome IN (0, 1)"
        ).count()
    )
    assert ((pdf.a_win_probability - pdf.a_won) ** 2).mean() < 0.22
    flipped_df = model.matches.selectExpr(
        "* EXCEPT (outcome)",
        f"if(finish_time < {CUTOFF_TS}, outcome, 1 - outcome) AS outcome",
    )
    assert_same_rows(
        predict_match_winner(flipped_df, CUTOFF_DATE).drop("a_won"),
        predictions_df.drop("a_won"),
    )


def test_unseen_players_have_equal_win_probability(spark):
    matches = make_matches_df(spark, [match("a", "b", second=CUTOFF_TS - T0)])
    assert predict_match_winner(matches, CUTOFF_DATE).first().a_win_probability == 0.5


def test_segments_are_compact_and_independent_of_partitioning(model):
    segments = segment_players(model.sessions, model.user_matches)
    pdf = segments.toPandas().sort_values(["total_playtime", "user_id"])
    log_features = np.log1p(
        pdf[["session_cnt", "total_playtime", "match_cnt"]].to_numpy(float)
    )
    features = np.column_stack([log_features, pdf.win_ratio])
    features = (features - features.mean(axis=0)) / features.std(axis=0)

    def compute_squared_distances(labels):
        centroids = np.array(
            [features[labels == label].mean(axis=0) for label in range(5)]
        )
        return ((features[:, None] - centroids) ** 2).sum(axis=2)

    def compute_inertia(labels):
        return compute_squared_distances(labels)[np.arange(len(labels)), labels].sum()

    labels = pdf.segment.to_numpy()
    assert set(labels) == set(range(5))
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() > 0.98
    assert compute_inertia(labels) < compute_inertia(
        np.arange(len(pdf)) * 5 // len(pdf)
    )
    assert_same_rows(
        segment_players(model.sessions.repartition(3), model.user_matches), segments
    )


def test_identical_players_share_one_segment(spark):
    sessions = make_df(spark, [(user, "iOS", 0, 60, 60) for user in "abc"], SESSIONS)
    segments = segment_players(
        sessions, explode_matches_by_player(make_matches_df(spark, []))
    )
    assert_same_rows(segments, [(user, 1, 60, 0, 0.0, 0) for user in "abc"])


def test_recommendations_are_unplayed_and_comparable_to_popularity_baseline(model):
    catalog = {row.map_id for row in model.maps.collect()}
    played, holdout = defaultdict(set), set()
    plays = model.user_matches.selectExpr(
        "user_id", "map_id", f"finish_time < {CUTOFF_TS}"
    ).distinct()
    for user, map_id, before_cutoff in plays.collect():
        if not before_cutoff:
            holdout.add((user, map_id))
        elif map_id in catalog:
            played[user].add(map_id)
    player_counts = Counter(map_id for maps in played.values() for map_id in maps)
    popular_maps = sorted(catalog, key=lambda map_id: (-player_counts[map_id], map_id))
    baseline = [
        (u, m)
        for u in played
        for m in [m for m in popular_maps if m not in played[u]][:3]
    ]

    recs = sorted(recommend_maps(model.user_matches, model.maps, CUTOFF_DATE).collect())
    assert Counter(rec.user_id for rec in recs) == Counter(user for user, _ in baseline)
    assert all(rec.map_id in catalog - played[rec.user_id] for rec in recs)
    assert all(b.place == 1 or b.score <= a.score for a, b in zip(recs, recs[1:]))
    hits = holdout & {(rec.user_id, rec.map_id) for rec in recs}
    assert len(hits) >= 0.95 * len(holdout.intersection(baseline))


def test_forecasts_beat_seasonal_naive_baseline_without_data_leakage(model):
    forecasts = forecast_map_matches(model.matches, model.maps, CUTOFF_DATE)
    match_counts = {
        (m, d): n
        for m, d, n in model.matches.groupBy("map_id", "date").count().collect()
    }
    rows = forecasts.collect()
    week = dt.timedelta(weeks=1)
    assert len(rows) == 7 * model.maps.select("map_id").distinct().count()
    assert all(
        row.match_cnt == match_counts.get((row.map_id, row.date), 0) for row in rows
    )
    baseline_error = sum(
        abs(r.match_cnt - match_counts.get((r.map_id, r.date - week), 0)) for r in rows
    )
    assert sum(abs(row.match_cnt - row.forecast_cnt) for row in rows) < baseline_error
    history_only_df = forecast_map_matches(
        model.matches.where(f"date < '{CUTOFF_DATE}'"), model.maps, CUTOFF_DATE
    )
    assert_same_rows(history_only_df.drop("match_cnt"), forecasts.drop("match_cnt"))


def test_forecast_is_constant_for_constant_series_and_zero_for_unplayed_map(spark):
    daily_matches = make_matches_df(
        spark, [match("a", "b", second=n * DAY) for n in range(-9, 5)]
    )
    forecasts = forecast_map_matches(
        daily_matches, make_maps_df(spark).where("map_id < 'm3'"), CUTOFF_DATE, days=1
    )
    assert_same_rows(forecasts, [("m1", day(5), 0, 1.0), ("m2", day(5), 0, 0.0)])


def test_map_with_only_old_matches_has_nonzero_forecast(spark):
    rows = [
        match("a", "b", second=-30 * DAY, map_id="m2"),
        match("a", "b", second=-2 * DAY),
    ]
    forecasts = forecast_map_matches(
        make_matches_df(spark, rows), make_maps_df(spark), CUTOFF_DATE, days=1
    )
    forecast_by_map = dict(forecasts.select("map_id", "forecast_cnt").collect())
    assert forecast_by_map["m1"] > forecast_by_map["m2"] > forecast_by_map["m3"] == 0
