"""Stored artefacts stay right when inputs change, jobs repeat or a training run stops."""

import pytest
from pyspark.sql import functions as F

from sessionlens.jobs import features, models
from sessionlens.jobs.common import train_events
from sessionlens.plans.diagnostics import correlation_matrix, variance_inflation
from sessionlens.sources.events import read_events_csv, read_predictions_csv, write_predictions_csv
from sessionlens.storage import discard, discarding, path_exists, stored


def copy_log(spark, data_root, folder, share):
    for name in ("train_events", "test_events"):
        log = spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet")
        log.filter(F.pmod(F.xxhash64("user_session"), F.lit(10)) < share).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def test_a_replaced_log_gives_new_results_and_old_frames_still_work(spark, data_root, tmp_dir):
    folder = f"file://{tmp_dir}"
    copy_log(spark, data_root, folder, 3)
    first = features.stored_training_table(spark, folder)
    few, conversion = first.count(), features.product_conversion(spark, folder)
    products = conversion.count()
    features.train_feature_matrix(spark, folder)
    assert conversion.count() == products
    copy_log(spark, data_root, folder, 9)
    assert features.stored_training_table(spark, folder).count() > few == first.count()


def test_a_log_is_typed_without_sorting_it(spark, data_root, tmp_dir):
    copy_log(spark, data_root, tmp_dir, 10)
    # Files in folders by value would make each task sort all its rows before writing.
    assert not any("valid=" in file for file in train_events(spark, tmp_dir).inputFiles())


def test_a_stopped_training_run_is_never_reused(spark, data_root, tmp_dir, monkeypatch):
    copy_log(spark, data_root, tmp_dir, 10)
    stop = lambda *args, **kwargs: (_ for _ in ()).throw(KeyboardInterrupt)
    with monkeypatch.context() as patch:
        patch.setattr(models, "search_and_fit", stop)
        with pytest.raises(KeyboardInterrupt):
            models.train_and_save(spark, tmp_dir)
    assert models.current(spark, models.model_dir(spark, tmp_dir)) is None


def test_constant_columns_have_no_correlation_or_inflation(spark):
    rows = [(0.1, float(i), float(i * i % 7), float(i % 3)) for i in range(1000)]
    frame = spark.createDataFrame(rows, "same double, x double, y double, label double").repartition(5)
    found = {(r["col_a"], r["col_b"]): r["corr"] for r in correlation_matrix(frame, ["same", "x", "y"]).collect()}
    assert found["same", "same"] is None and found["same", "x"] is None and found["x", "x"] == 1.0
    vif = {r["feature"]: r["vif"] for r in variance_inflation(frame, ["same", "x", "y"], "label").collect()}
    assert vif["same"] is None and vif["const"] == float("inf")


def test_csv_columns_are_found_by_name(spark, tmp_dir):
    header = "user_session,category_id,product_id,event_time,event_type,user_id,session_value\n"
    with open(f"{tmp_dir}/log.csv", "w") as file:
        file.write(header + "S1,C1,P1,2025-06-01 10:00:00+00:00,BUY,U1,2.5\nS2,C2,P2,2025-06-01 11:00:00+00:00,VIEW,U2,\n")
    rows = read_events_csv(spark, f"{tmp_dir}/log.csv").orderBy("event_seq").collect()
    assert [(r["product_id"], r["category_id"], r["session_value"]) for r in rows] == [("P1", "C1", 2.5), ("P2", "C2", None)]
    assert rows[0]["event_seq"] < rows[1]["event_seq"]


def test_predictions_with_line_breaks_in_keys_survive(spark, tmp_dir):
    rows = [("a\nb", 1.5), ("c,\"d\"", 0.1), (" e ", 3.0)]
    write_predictions_csv(spark.createDataFrame(rows, "user_session string, session_value double"), f"{tmp_dir}/out")
    assert sorted(map(tuple, read_predictions_csv(spark, f"{tmp_dir}/out").collect())) == sorted(rows)


def test_only_tables_of_this_run_are_discarded(spark, tmp_dir):
    spark.range(5).write.parquet(f"{tmp_dir}/input")
    given = spark.read.parquet(f"{tmp_dir}/input")
    table = stored(given.selectExpr("id * 2 AS id"), "doubled")
    after = stored(table.filter("id > 2"), "filtered")
    folder = table.inputFiles()[0].rsplit("/", 1)[0]
    assert path_exists(spark, folder)
    discard(given, table, table.filter("id > 4"))
    assert not path_exists(spark, folder)
    assert given.count() == 5 and after.count() == 3


def test_tables_of_a_block_are_deleted_when_it_ends(spark):
    with discarding():
        table = stored(spark.range(5), "numbers")
        folder = table.inputFiles()[0].rsplit("/", 1)[0]
        assert table.count() == 5
    assert not path_exists(spark, folder)
