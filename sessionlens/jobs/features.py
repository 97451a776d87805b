"""Feature jobs: users, products, sessions and the session feature matrix."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sessionlens.jobs.common import table_path, test_events, train_events
from sessionlens.operators import carts, products, related, sessions, users
from sessionlens.plans import drift, features, history
from sessionlens.schema import feature_columns
from sessionlens.storage import artefact_dir, current, publish


def product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.product_popularity(train_events(spark, data_dir))


def product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversion table of the labelled log, stored for scoring and read back."""
    return stored_conversion(spark, data_dir, again=True)


def stored_products(spark: SparkSession, data_dir: str, again: bool = False) -> DataFrame:
    """Product statistics of the labelled log, computed once per set of input files.

    Scoring reads this table instead of recomputing rates, so the rates a
    test row sees never depend on the log being scored.
    """
    path = artefact_dir(spark, "product_statistics", table_path(data_dir, "train_events"))
    version = None if again else current(spark, path)
    return spark.read.parquet(version) if version else publish(products.product_statistics(train_events(spark, data_dir)), path)


def stored_conversion(spark: SparkSession, data_dir: str, again: bool = False) -> DataFrame:
    """Views, buys and conversion rate per product of the labelled log, from its stored statistics."""
    return stored_products(spark, data_dir, again).drop("product_popularity")


def _lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return stored_products(spark, data_dir).select("product_id", "product_popularity", "product_conv_rate")


def events_with_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return products.with_product_popularity(train_events(spark, data_dir)).select(
        "event_seq", "user_session", "product_id", "product_popularity"
    )


def events_with_product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    conv = stored_conversion(spark, data_dir)
    return products.with_product_conversion(test_events(spark, data_dir), conv).select(
        "event_seq", "user_session", "product_id", "product_conv_rate"
    )


def session_product_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_product_popularity(train_events(spark, data_dir))


def session_product_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_product_conversion(train_events(spark, data_dir))


def user_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_profiles(train_events(spark, data_dir))


def user_event_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_event_type_counts(train_events(spark, data_dir))


def user_session_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_session_lists(train_events(spark, data_dir))


def repeat_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.repeat_users(train_events(spark, data_dir))


def session_owner(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_owner(train_events(spark, data_dir))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(train_events(spark, data_dir))


def session_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_event_counts(train_events(spark, data_dir))


def session_funnel_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_funnel_rates(train_events(spark, data_dir))


def session_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_targets(train_events(spark, data_dir))


def sessions_with_user_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.sessions_with_user_features(train_events(spark, data_dir))


def train_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature table of the labelled log, written keyed by session.

    The conversion table it used is stored too, for scoring.
    """
    feats = features.session_features(train_events(spark, data_dir), lookup=_lookup(spark, data_dir))
    path = artefact_dir(spark, "train_features", table_path(data_dir, "train_events"))
    return publish(feats, path)


def test_feature_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring features: the log's own statistics, the stored train conversion rates."""
    conv = stored_conversion(spark, data_dir)
    feats = features.session_features(test_events(spark, data_dir), conv)
    path = artefact_dir(spark, "test_features", table_path(data_dir, "test_events"),
                        table_path(data_dir, "train_events"))
    return publish(feats, path)


def _training_dir(spark: SparkSession, data_dir: str) -> str:
    return artefact_dir(spark, "training_table", table_path(data_dir, "train_events"), settings=",".join(feature_columns()))


def training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train features plus the log-scaled label, written for diagnostics and training."""
    table = features.training_table(train_events(spark, data_dir), lookup=_lookup(spark, data_dir))
    return publish(table, _training_dir(spark, data_dir))


def stored_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written training table of this labelled log, built first if missing.

    Diagnostics and model jobs read the table the training-table job wrote
    for the same input files, rather than rolling the log up again.
    """
    version = current(spark, _training_dir(spark, data_dir))
    return spark.read.parquet(version) if version else training_table(spark, data_dir)


def point_in_time_training_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training table with only the history known when each session began."""
    table = history.point_in_time_features(train_events(spark, data_dir))
    return publish(table, artefact_dir(spark, "point_in_time_table", table_path(data_dir, "train_events")))


def train_test_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each feature of the sessions to score has moved from the labelled ones."""
    return drift.feature_drift(train_feature_matrix(spark, data_dir), test_feature_matrix(spark, data_dir), feature_columns())


def open_carts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in baskets over both logs."""
    return carts.open_carts(train_events(spark, data_dir), test_events(spark, data_dir))


def related_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """What visitors also looked at, per product, over both logs."""
    return related.related_products(train_events(spark, data_dir), test_events(spark, data_dir))
