"""Related products in wide sessions, and predictions of who comes back."""

import pytest
from pyspark.sql import functions as F

from helpers import assert_same, duck
from sessionlens.jobs import common, models
from sessionlens.plans import returns


@pytest.fixture(scope="module")
def clean(data_root):
    return f"{data_root}/sf0.01"


def test_chances_to_return_beat_the_share_of_users_who_did(spark, clean):
    got = models.returning_users(spark, clean).toPandas()
    assert_same(got[["user_id", "returned"]], duck(clean).execute(returns.RETURNED_SQL).df())
    assert got.probability.between(0, 1).all()
    assert ((got.probability - got.returned) ** 2).mean() < ((got.returned.mean() - got.returned) ** 2).mean()
    later = models.chances_to_return(spark, clean, common.test_events(spark, clean))
    assert later.filter("probability between 0 and 1").count() == later.count() > 0


def test_own_return_never_changes_own_chance(spark, clean):
    users = returns.user_behaviour(common.train_events(spark, clean))
    users = returns.with_returned(users, common.test_events(spark, clean))
    first = returns.fold_of(returns.USER) == 0
    flipped = users.withColumn("returned", F.when(first, ~F.col("returned")).otherwise(F.col("returned")))
    plain, other = (returns.learn_returns(t)[1].filter(first).select("user_id", "probability") for t in (users, flipped))
    assert plain.count() > 0 and plain.exceptAll(other).count() == 0


def test_chances_without_anyone_to_learn_from(spark):
    row = ["u", *[1.0] * len(returns.BEHAVIOUR), True]
    schema = "user_id string, " + ", ".join(f"{c} double" for c in returns.BEHAVIOUR) + ", returned boolean"
    assert returns.learn_returns(spark.createDataFrame([row], schema))[1].first().probability == 0.5
    assert returns.learn_returns(spark.createDataFrame([], schema))[1].count() == 0
