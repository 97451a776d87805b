"""Whole jobs on the shared tables: trained models, reports and approximate profiles."""

import pytest

from helpers import duck
from sessionlens.jobs import approx, diagnostics, explore, features, models
from sessionlens.operators.approx import APPROX_DISTINCT_COUNTS_SQL, HEAVY_HITTER_COUNTERS
from sessionlens.schema import feature_columns
from sessionlens.sql import TRAIN


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def submission(spark, folder):
    """The predictions that the whole job wrote; it leaves a trained model for the jobs below."""
    return {r["user_session"]: r["session_value"] for r in models.end_to_end_submission(spark, folder).collect()}


def test_every_session_to_score_gets_the_saved_models_value(spark, folder, submission):
    sessions = {r[0] for r in features.test_feature_matrix(spark, folder).select("user_session").collect()}
    assert submission.keys() == sessions
    for job in (models.predict_session_value, models.score_test_sessions):
        assert {r["user_session"]: r["session_value"] for r in job(spark, folder).collect()} == pytest.approx(submission)
    assert models.current_predictions(spark, f"{folder}/test_events.parquet")


def test_a_reloaded_predictor_changes_no_value(spark, folder, submission):
    rows = models.save_and_reload_predictor(spark, folder).collect()
    assert len(rows) == len(submission) and all(r["before"] == r["after"] for r in rows)


def test_the_leaderboard_ranks_the_errors_of_all_folds(spark, folder, submission):
    board = models.model_leaderboard(spark, folder).orderBy("rank").collect()
    assert [r["rank"] for r in board] == list(range(1, len(board) + 1))
    assert [r["cv_mse"] for r in board] == sorted(r["cv_mse"] for r in board)
    errors, sizes = {}, {}
    for r in models.train_regressors_cv(spark, folder).collect():
        errors[r["model"]] = errors.get(r["model"], 0) + r["mse"] * r["rows"]
        sizes[r["model"]] = sizes.get(r["model"], 0) + r["rows"]
    assert len(set(sizes.values())) == 1 and len(errors) == len(board) - 1
    for r in board:
        if r["model"] in errors:
            assert r["cv_mse"] == pytest.approx(errors[r["model"]] / sizes[r["model"]])


def test_csv_logs_become_a_submission_that_a_reloaded_ensemble_repeats(spark, folder, tmp_dir):
    for name in ("train_events", "test_events"):
        log = spark.read.parquet(f"{folder}/{name}.parquet").orderBy("event_seq").drop("event_seq")
        log.write.options(header=True, escape='"').csv(f"{tmp_dir}/{name}")
    paths = f"{tmp_dir}/train_events", f"{tmp_dir}/test_events"
    first = {r["user_session"]: r["session_value"] for r in models.csv_to_ensemble_submission(spark, *paths).collect()}
    again = {r["user_session"]: r["session_value"] for r in models.csv_to_ensemble_submission(spark, *paths, reuse=True).collect()}
    assert first == again
    assert first.keys() == {r[0] for r in features.test_feature_matrix(spark, folder).select("user_session").collect()}


def test_reports_hold_the_rows_of_their_parts(spark, folder):
    report = {(r["section"], r["item"], r["metric"]): r["value"] for r in explore.exploration_report(spark, folder).collect()}
    for r in explore.calendar_distribution(spark, folder).collect():
        assert report["calendar", f"{r['part']}|{r['value']}", "events"] == r["events"]
    for r in explore.above_average_type_categories(spark, folder).collect():
        item = f"{r['event_type']}|{r['category_id']}"
        assert report["above_average_event_type_category_id", item, "session_value"] == pytest.approx(r["session_value"])
    found = {(r["section"], r["item"], r["metric"]): r["value"] for r in diagnostics.feature_diagnostics_report(spark, folder).collect()}
    assert {item for section, item, _ in found if section == "variance_inflation"} >= set(feature_columns())
    for r in diagnostics.feature_correlation_matrix(spark, folder).collect():
        assert found["correlation", f"{r['col_a']}|{r['col_b']}", "corr"] == pytest.approx(r["corr"])


def test_approximate_profiles_stay_within_their_bounds(spark, folder):
    con = duck(folder)
    exact = dict(con.execute(APPROX_DISTINCT_COUNTS_SQL).fetchall())
    found = {r["column_name"]: r["distinct_estimate"] for r in approx.approx_distinct_counts(spark, folder).collect()}
    assert found == pytest.approx(exact, rel=0.05)
    events = dict(con.execute(f"SELECT product_id, count(*) FROM ({TRAIN}) WHERE product_id IS NOT NULL GROUP BY 1").fetchall())
    slack = sum(events.values()) / (HEAVY_HITTER_COUNTERS + 1)
    top = approx.approx_top_products(spark, folder).orderBy("rank").collect()
    for r, count in zip(top, sorted(events.values(), reverse=True), strict=False):
        assert events[r["product_id"]] - slack <= r["events_estimate"] <= events[r["product_id"]]
        assert events[r["product_id"]] >= count - slack
    values = [v for (v,) in con.execute(f"SELECT session_value FROM ({TRAIN}) WHERE session_value IS NOT NULL ORDER BY 1").fetchall()]
    row = approx.approx_session_value_quartiles(spark, folder).first()
    for share, value in ((0.25, row["q1"]), (0.5, row["median"]), (0.75, row["q3"])):
        around = [values[min(max(int(len(values) * (share + d)), 0), len(values) - 1)] for d in (-0.001, 0.001)]
        assert around[0] <= value <= around[1]
