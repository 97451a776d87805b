"""Model jobs: train and select, stack, rank, explain, save, score, submit.

Training writes one artefact folder per labelled log (keyed by the log's
location and file stamps) holding the out-of-fold predictions, the candidate
scores, all candidates with their feature order and fill values, their weights in
the ensemble, the event type list, and the labelled log's product conversion
table.  Jobs that only need a model reuse a finished folder instead of training again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlens.functions.ratios import restore_target
from sessionlens.jobs.common import stored_log, table_path, test_events, train_events
from sessionlens.jobs.features import point_in_time_training_table, stored_conversion
from sessionlens.jobs.features import stored_training_table as training_table_job
from sessionlens.operators.products import product_statistics
from sessionlens.plans import features, models, returns
from sessionlens.plans.features import LABEL
from sessionlens.schema import FEATURE_EVENT_TYPES, feature_columns
from sessionlens.sources.events import read_events_csv, read_predictions_csv, write_predictions_csv, write_table
from sessionlens.storage import artefact_dir, current, discarding, new_version, publish, read_json, run_dir, set_current, stored

FEATURES = feature_columns()


def model_dir(spark: SparkSession, data_dir: str) -> str:
    return artefact_dir(spark, "session_value_model", table_path(data_dir, "train_events"), settings=",".join(FEATURES))


def search_and_fit(table: DataFrame, out_dir: str, time_limit: float = models.DEFAULT_TIME_LIMIT,
                   seed: int = models.DEFAULT_SEED) -> tuple[models.SearchResult, list[tuple[str, float]], str]:
    """Cross-validated search; the candidates' errors, and the name of the best one."""
    search = models.cross_validate(table, FEATURES, LABEL, out_dir, time_limit=time_limit, seed=seed)
    scores = [(r["model"], float(r["cv_mse"])) for r in models.cv_mse(search.oof).collect()]
    return search, scores, models.select_model(scores)


def train_and_save(spark: SparkSession, data_dir: str, reuse: bool = True,
                   time_limit: float = models.DEFAULT_TIME_LIMIT) -> str:
    """Train, select and save the session-value models; return their folder.

    With ``reuse`` the last finished models of the same labelled log are loaded
    instead and the search is skipped.  A search that was stopped is never reused.
    """
    versions = model_dir(spark, data_dir)
    if reuse and (finished := current(spark, versions)):
        return finished
    return _train(versions, training_table_job(spark, data_dir), stored_conversion(spark, data_dir), time_limit)[0]


def _train(versions: str, table: DataFrame, conv: DataFrame, time_limit: float) -> tuple[str, models.Ensemble]:
    """Search, weigh and save models with the conversion table that scoring needs, as a new version.

    Returns its folder and the models as trained.
    """
    spark, out = table.sparkSession, new_version(versions)
    write_table(conv, f"{out}/conversion")
    search, scores, selected = search_and_fit(table, f"{out}/search", time_limit)
    weights, error = models.stack_weights(search.oof, sorted(search.candidates))
    extra = {"event_types": list(FEATURE_EVENT_TYPES), "selected": selected, "cv_mse": error}
    trained = models.Ensemble(weights, search.candidates, extra)
    trained.save(spark, f"{out}/models")
    cands = spark.createDataFrame(
        [(m, s, m == selected) for m, s in scores], "model string, cv_mse double, selected boolean"
    )
    write_table(cands, f"{out}/candidates")
    set_current(spark, versions, out)
    return out, trained


def load_ensemble(spark: SparkSession, folder: str) -> models.Ensemble:
    return models.Ensemble.load(spark, f"{folder}/models")


def about_models(spark: SparkSession, folder: str) -> dict:
    """Event types, the selected candidate, and the ensemble's weights and error."""
    about = read_json(spark, f"{folder}/models/ensemble")
    return {**about["extra"], "weights": dict(about["weights"])}


def load_predictor(spark: SparkSession, folder: str) -> models.Predictor:
    """The selected candidate."""
    return models.Predictor.load(spark, f"{folder}/models/{about_models(spark, folder)['selected']}")


def score_features(spark: SparkSession, folder: str, test_ev: DataFrame) -> DataFrame:
    """Scoring features of a typed log from the stored conversion table and type list."""
    conv = spark.read.parquet(f"{folder}/conversion")
    return features.session_features(test_ev, conv, about_models(spark, folder)["event_types"])


def predict_values(pred: models.Predictor | models.Ensemble, feats: DataFrame) -> DataFrame:
    """``user_session, session_value`` on the money scale: e^p − 1, no clipping."""
    return pred.predict(feats).select(KEY_COL, restore_target(F.col("prediction")).alias("session_value"))


KEY_COL = models.KEY


def train_session_value_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train anew; candidates with their out-of-fold MSE, the selected one flagged."""
    return spark.read.parquet(f"{train_and_save(spark, data_dir, reuse=False)}/candidates")


def train_regressors_cv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out MSE of every candidate on every fold."""
    oof = spark.read.parquet(f"{train_and_save(spark, data_dir)}/search/oof")
    return oof.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg((F.col("prediction") - F.col("label")) ** 2).alias("mse"),
    )


def stack_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weights of the candidates in the ensemble, and everyone's out-of-fold error."""
    folder = train_and_save(spark, data_dir)
    about = about_models(spark, folder)
    errors = {r["model"]: r["cv_mse"] for r in spark.read.parquet(f"{folder}/candidates").collect()}
    rows = [(name, weight, errors[name]) for name, weight in about["weights"].items()]
    return spark.createDataFrame([*rows, (models.ENSEMBLE, None, about["cv_mse"])], "model string, weight double, cv_mse double")


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Candidates and the ensemble ranked by out-of-fold MSE, best first."""
    scores = [(r["model"], r["cv_mse"]) for r in stack_models(spark, data_dir).collect()]
    ranked = sorted(scores, key=lambda r: (r[1], r[0]))
    return spark.createDataFrame([(m, s, i + 1) for i, (m, s) in enumerate(ranked)],
                                 "model string, cv_mse double, rank int")


def prediction_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted and actual session values by tenth of the selected model's out-of-fold predictions."""
    folder = train_and_save(spark, data_dir)
    oof = spark.read.parquet(f"{folder}/search/oof")
    return models.calibration(oof.filter(F.col("model") == about_models(spark, folder)["selected"]))


def permutation_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = train_and_save(spark, data_dir)
    return models.permutation_importance(load_predictor(spark, folder), training_table_job(spark, data_dir),
                                         LABEL)


def save_and_reload_predictor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions of the model as trained in this run, and of its saved copy reloaded in a new session.

    Where a finished search names the best candidate already, only that one is trained.
    """
    versions, table = model_dir(spark, data_dir), training_table_job(spark, data_dir)
    folder = current(spark, versions)
    if folder is None:
        folder, found = _train(versions, table, stored_conversion(spark, data_dir), models.DEFAULT_TIME_LIMIT)
        about = about_models(spark, folder)
        trained = found.members[about["selected"]]
    else:
        about = about_models(spark, folder)
        trained = models.fit_candidate(about["selected"], table.filter(F.col(LABEL).isNotNull()), FEATURES, LABEL)
    copy = run_dir(spark, "predictor_copy")
    models.Ensemble({trained.name: 1.0}, {trained.name: trained}, about).save(spark, f"{copy}/models")
    write_table(spark.read.parquet(f"{folder}/conversion"), f"{copy}/conversion")
    log = test_events(spark, data_dir)
    before = predict_values(trained, score_features(spark, folder, log)).withColumnRenamed("session_value", "before")
    fresh = spark.newSession()
    after = predict_values(load_predictor(fresh, copy), score_features(spark, copy, log)).withColumnRenamed("session_value", "after")
    return before.join(after, KEY_COL, "inner")


def predict_session_value(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = train_and_save(spark, data_dir)
    feats = score_features(spark, folder, test_events(spark, data_dir))
    return predict_values(load_predictor(spark, folder), feats)


def _write_predictions(predicted: DataFrame, *inputs: str) -> DataFrame:
    """Write the prediction CSV as the current one for these inputs, and return its rows."""
    spark = predicted.sparkSession
    folder = artefact_dir(spark, "predictions", *inputs)
    out = new_version(folder)
    write_predictions_csv(predicted, out)
    set_current(spark, folder, out)
    return read_predictions_csv(spark, out)


def current_predictions(spark: SparkSession, *inputs: str) -> str | None:
    """Folder of the last prediction CSV written for these input files."""
    return current(spark, artefact_dir(spark, "predictions", *inputs))


def score_test_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the log with the stored model and write the prediction CSV folder."""
    folder = train_and_save(spark, data_dir)
    feats = score_features(spark, folder, test_events(spark, data_dir))
    return _write_predictions(predict_values(load_predictor(spark, folder), feats), table_path(data_dir, "test_events"))


def end_to_end_submission(spark: SparkSession, data_dir: str, reuse: bool = False) -> DataFrame:
    """Raw logs in, prediction CSV out: load, validate, featurise, train, score.

    Told to ``reuse``, it loads the last finished model of the same log and trains only if there is none.
    """
    train_path, test_path = table_path(data_dir, "train_events"), table_path(data_dir, "test_events")
    table = training_table_job(spark, data_dir)
    publish(table.drop(LABEL), artefact_dir(spark, "train_features", train_path))
    folder = train_and_save(spark, data_dir, reuse)
    feats = publish(score_features(spark, folder, test_events(spark, data_dir)), artefact_dir(spark, "test_features", test_path, train_path))
    return _write_predictions(predict_values(load_predictor(spark, folder), feats), test_path)


def csv_to_ensemble_submission(spark: SparkSession, train_csv: str, test_csv: str, reuse: bool = False,
                               time_limit: float = models.DEFAULT_TIME_LIMIT) -> DataFrame:
    """Two CSV click logs in, the ensemble's prediction CSV out.

    Trains and saves the ensemble.  Told to ``reuse``, it loads the last one
    trained on the same file instead and trains only if there is none.
    """
    versions = artefact_dir(spark, "session_value_model", train_csv, settings=",".join(FEATURES))
    folder = current(spark, versions) if reuse else None
    if folder is None:
        with discarding():
            log = stored_log(read_events_csv(spark, train_csv, labelled=True), "train", train_csv)
        with discarding():
            lookup = stored(product_statistics(log), "product-statistics")
            table = stored(features.training_table(log, lookup=lookup.drop("product_views", "product_buys")), "training-table")
            folder, _ = _train(versions, table, lookup.drop("product_popularity"), time_limit)
    with discarding():
        log = stored_log(read_events_csv(spark, test_csv, labelled=False), "test", test_csv)
    with discarding():
        return _write_predictions(predict_values(load_ensemble(spark, folder), score_features(spark, folder, log)), test_csv)


def _fit_and_score(fit_rows: DataFrame, hold_rows: DataFrame, out: str) -> DataFrame:
    """Search and fit on ``fit_rows``; mean squared error on ``hold_rows`` next to the mean's."""
    search, _, selected = search_and_fit(fit_rows, f"{out}/search")
    fit = fit_rows.agg(F.count(F.lit(1)).alias("n"), F.avg(LABEL).alias("mean")).collect()[0]
    return search.candidates[selected].predict(hold_rows).agg(
        F.lit(int(fit["n"])).alias("train_rows"),
        F.count(F.lit(1)).alias("holdout_rows"),
        F.avg((F.col("prediction") - F.col(LABEL)) ** 2).alias("model_mse"),
        F.avg((F.lit(float(fit["mean"])) - F.col(LABEL)) ** 2).alias("mean_mse"),
    )


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train with the same search on four fifths; compare with the mean on the rest."""
    table = training_table_job(spark, data_dir).filter(F.col(LABEL).isNotNull())
    held = F.pmod(F.xxhash64(F.col(KEY_COL), F.lit("holdout")), F.lit(5)) == 0
    out = run_dir(spark, "holdout")
    return _fit_and_score(table.filter(~held), table.filter(held), out)


def holdout_by_time(spark: SparkSession, data_dir: str, share: float = 0.2) -> DataFrame:
    """Fit on sessions that start before a cutoff day, score the ones that start on or after it.

    This is the split a deployed model faces: it is trained on the log so far and
    scores sessions from later days, each with the history known at its start.
    The cutoff holds out the latest days with at most ``share`` of the labelled
    sessions (at least one day).
    """
    table = point_in_time_training_table(spark, data_dir).filter(F.col(LABEL).isNotNull())
    dated = table.withColumn("session_date", F.to_date("session_start"))
    cutoff = models.latest_days_cutoff(dated, "session_date", share)
    before = F.col("session_date") < F.lit(cutoff)
    scored = _fit_and_score(dated.filter(before), dated.filter(~before), run_dir(spark, "holdout_by_time"))
    return scored.select(F.lit(cutoff).alias("cutoff_date"), "*")


def returns_dir(spark: SparkSession, data_dir: str) -> str:
    return artefact_dir(spark, "returns_model", table_path(data_dir, "train_events"), table_path(data_dir, "test_events"))


def returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who of the labelled log's users is in the later log, next to the chance predicted without knowing it.

    A model fit on all users is saved for later logs; see :func:`chances_to_return`.
    """
    behaviour = returns.user_behaviour(train_events(spark, data_dir))
    model, held_out = returns.learn_returns(returns.with_returned(behaviour, test_events(spark, data_dir)))
    versions = returns_dir(spark, data_dir)
    out = new_version(versions)
    model.save(spark, out)
    set_current(spark, versions, out)
    return held_out


def chances_to_return(spark: SparkSession, data_dir: str, log: DataFrame) -> DataFrame:
    """The chance that each user of a typed ``log`` comes back after it, by the last saved model."""
    folder = current(spark, returns_dir(spark, data_dir))
    if folder is None:
        raise ValueError("no saved model of returning users; run returning_users first")
    chances = returns.return_chances(models.Predictor.load(spark, folder), returns.user_behaviour(log))
    return chances.select(returns.USER, "probability")
