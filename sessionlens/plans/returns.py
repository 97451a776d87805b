"""Which visitors of a log come back after it: behaviour, model and held-out predictions."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens import sql
from sessionlens.operators.users import user_profiles, with_purchase_rate
from sessionlens.plans.models import DEFAULT_FOLDS, DEFAULT_SEED, ROWS_PER_FIT_TASK, Predictor, fold_of
from sessionlens.storage import stored

USER = "user_id"
RETURNED = "returned"
BEHAVIOUR = [
    "user_total_sessions", "user_total_events", "user_total_views", "user_total_add_carts", "user_total_buys",
    "user_unique_products_interacted", "purchase_rate", "days_since_first", "days_since_last", "events_in_last_week",
]
WEEK = 7 * 86_400


def user_behaviour(ev: DataFrame) -> DataFrame:
    """What each user did in a log, and how long before the log's end."""
    end = ev.agg(F.unix_timestamp(F.max("event_time"))).first()[0] or 0
    age = F.lit(end) - F.unix_timestamp("event_time")
    recency = ev.filter("user_id is not null").groupBy(USER).agg(
        (F.max(age) / 86_400).alias("days_since_first"),
        (F.min(age) / 86_400).alias("days_since_last"),
        F.count_if(age < WEEK).alias("events_in_last_week"),
    )
    return with_purchase_rate(user_profiles(ev)).join(recency, USER).select(USER, *BEHAVIOUR)


def with_returned(users: DataFrame, later: DataFrame) -> DataFrame:
    """Whether each user has a row in the ``later`` log."""
    seen = later.filter("user_id is not null").select(USER).distinct().withColumn(RETURNED, F.lit(True))
    return users.join(seen, USER, "left").withColumn(RETURNED, F.coalesce(RETURNED, F.lit(False)))


def fit_returns(users: DataFrame, seed: int = DEFAULT_SEED) -> Predictor:
    """A forest that predicts the chance of ``returned`` from behaviour.

    Its leaves hold shares of users, so predictions lie between 0 and 1.  Rows are
    put in a fixed order, and sums of zeros and ones are exact in any order, so
    equal input gives an equal forest.
    """
    fill = dict.fromkeys(BEHAVIOUR, 0.0)
    n = users.count()
    if n == 0:
        return Predictor("returns", BEHAVIOUR, fill, constant=0.5)
    rows = users.select(USER, *BEHAVIOUR, F.col(RETURNED).cast("double").alias("label"))
    rows = rows.repartition(max(8, n // ROWS_PER_FIT_TASK), USER).sortWithinPartitions(USER)
    forest = RandomForestRegressor(
        featuresCol="features", labelCol="label", numTrees=40, maxDepth=6, minInstancesPerNode=25, featureSubsetStrategy="onethird", seed=seed
    )
    model = Pipeline(stages=[VectorAssembler(inputCols=BEHAVIOUR, outputCol="features"), forest]).fit(rows)
    return Predictor("returns", BEHAVIOUR, fill, model=model)


def return_chances(model: Predictor, users: DataFrame) -> DataFrame:
    """Each user's chance to come back, by a fitted or reloaded model."""
    return model.predict(users, "probability")


def learn_returns(users: DataFrame, folds: int = DEFAULT_FOLDS) -> tuple[Predictor, DataFrame]:
    """A model fit on all users, and each user's chance by a model fit on the other folds.

    ``users`` has :func:`user_behaviour` and ``returned``.  Folds are fixed by a
    hash of the user, so whether someone returned never changes their own chance.
    """
    users = stored(users.withColumn("_fold", fold_of(USER, folds)), "user-behaviour")
    with ThreadPoolExecutor(max_workers=3) as pool:
        final, *others = pool.map(fit_returns, [users, *[users.filter(F.col("_fold") != fold) for fold in range(folds)]])
    held_out = None
    for fold, model in enumerate(others):
        part = return_chances(model, users.filter(F.col("_fold") == fold)).select(USER, RETURNED, "probability")
        held_out = part if held_out is None else held_out.unionAll(part)
    return final, held_out


RETURNED_SQL = f"""
SELECT DISTINCT user_id, user_id IN (SELECT user_id FROM ({sql.TEST}) WHERE user_id IS NOT NULL) AS returned
FROM ({sql.TRAIN}) WHERE user_id IS NOT NULL
"""
