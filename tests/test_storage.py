"""Tests for input readers and for job output after successful, failed and repeated runs."""

import csv
import re
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tests import samples
from tests.comparison import assert_same_rows, collect_rows, run_sql
from tests.samples import CSV_HEADER, make_event, make_input_df
from tripfunnel import scratch
from tripfunnel.plans.features import jobs as feature_jobs
from tripfunnel.plans.geography import jobs as geography_jobs
from tripfunnel.plans.profiles.jobs import feature_column_profile, feature_drift
from tripfunnel.schema import SchemaError
from tripfunnel.sources.artifacts import CountryLookup
from tripfunnel.sources.tables import read_table
from tripfunnel.sources.versions import VersionedStore

CSV_LINE_TEMPLATE = "2017-04-24 10:00:00,search,{},2017-05-10,,AAA,BBB,1,0"


def write_csv(path, header, rows):
    with open(path, "w", newline="", encoding="utf-8") as file:
        csv.writer(file, lineterminator="\n").writerows([header, *rows])


def write_landing_file(landing_dir, file_id, text):
    (landing_dir / f"file_id={file_id}").mkdir(parents=True)
    (landing_dir / f"file_id={file_id}" / "export.csv").write_bytes(text.encode())


def test_interrupted_publish_keeps_previous_version(spark, tmp_path):
    store = VersionedStore.at(spark, tmp_path)
    store.store("rows", spark.range(3))
    with pytest.raises(KeyboardInterrupt), store.publish() as version:
        version.write("rows", spark.range(50))
        raise KeyboardInterrupt
    assert store.latest().read("rows", {"id": "bigint"}).count() == 3
    store.store("rows", spark.range(4))
    assert [version.number for version in store.versions()] == [0, 1]
    assert store.read_appended("rows", {"id": "bigint"}).count() == 7


def test_cluster_requires_checkpoint_dir(spark):
    assert scratch.get_checkpoint_dir(spark) == spark.conf.get("spark.checkpoint.dir")
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


def test_read_table_reports_all_schema_errors_and_missing_input(spark, tmp_path):
    log_df = make_input_df(spark, "travel_log", [make_event(1)])
    invalid_df = log_df.withColumn("user_id", log_df.user_id.cast("string")).drop(
        "origin"
    )
    invalid_df.write.parquet(f"{tmp_path}/travel_log.parquet")
    with pytest.raises(
        SchemaError, match="user_id is string, expected bigint; origin is missing"
    ):
        read_table(spark, str(tmp_path), "travel_log")
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path), "score_log")


def test_csv_and_parquet_inputs_produce_same_features(spark, small_data, tmp_path):
    for name in ("travel_log", "airport_points", "country_cache"):
        table = pq.read_table(f"{small_data}/{name}.parquet")
        header = table.column_names[::-1]
        rows = [[row[column] for column in header] for row in table.to_pylist()]
        if name != "travel_log":
            header, rows = ["", *header], [
                [index, *row] for index, row in enumerate(rows)
            ]
        write_csv(tmp_path / f"{name}.csv", header, rows)
    features_df = feature_jobs.feature_generation_job(spark, str(tmp_path), save=False)
    assert_same_rows(
        features_df, run_sql("feature_generation_job", small_data), tolerance=2e-8
    )


def test_csv_log_without_seq_is_numbered_in_file_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "2000")
    (tmp_path / "travel_log.csv").write_text(
        "\n".join([CSV_HEADER, *map(CSV_LINE_TEMPLATE.format, range(1, 301))])
    )
    log_df = read_table(session, str(tmp_path), "travel_log")
    assert sorted(log_df.select("seq", "user_id").collect()) == [
        (n, n) for n in range(1, 301)
    ]


def test_csv_columns_are_resolved_per_file_header(spark, tmp_path):
    for name in ("airport_points", "country_cache"):
        (table_dir := tmp_path / f"{name}.csv").mkdir()
        write_csv(
            table_dir / "a.csv",
            ["", "iata_code", "lat", "lon", "countries"],
            [[0, "A", 10, 20, "X"]],
        )
        write_csv(
            table_dir / "b.csv",
            ["", "countries", "iata_code", "lon", "lat"],
            [[0, "Y", "B", 20, 10]],
        )
        df = read_table(spark, str(tmp_path), name).select("iata_code", "lat", "lon")
        assert sorted(df.collect()) == [("A", 10, 20), ("B", 10, 20)]
        write_csv(table_dir / "c.csv", ["iata_code", "lat", "countries"], [])
        with pytest.raises(SchemaError, match="c.csv: the header lacks lon"):
            read_table(spark, str(tmp_path), name)


def test_malformed_csv_rows_are_quarantined(spark, odd_data, tmp_path):
    # These malformed lines are synthetic.
    bad_lines = {
        CSV_LINE_TEMPLATE.format(2).replace(",1,0", ",two,0"): "bad_num_adults",
        "a,b": "wrong_field_count",
    }
    (tmp_path / "log.csv").write_text(
        "\n".join([CSV_HEADER, CSV_LINE_TEMPLATE.format(1), *bad_lines])
    )
    (tmp_path / "points.csv").write_text("iata_code,lat,lon\nAAA,n/a,3\nBBB,1,2")
    paths = {
        "travel_log": f"{tmp_path}/log.csv",
        "airport_points": f"{tmp_path}/points.csv",
    }
    job_args = spark, {"data_dir": odd_data, **paths}, str(tmp_path)
    assert feature_jobs.feature_generation_job(*job_args).select(
        "user_id"
    ).collect() == [(1,)]
    assert geography_jobs.airport_dimension(*job_args).select(
        "iata_code"
    ).collect() == [("BBB",)]
    rejected_lines, [rejected_point] = (
        collect_rows(pq.read_table(next(tmp_path.glob(f"{name}/*/quarantine"))))
        for name in ("features", "airport_dimension")
    )
    assert {row["line"]: row["reason"] for row in rejected_lines} == bad_lines
    assert rejected_point["iata_code"] == "AAA" and rejected_point["reason"]


def test_dry_run_refreshes_countries_without_saving_features(spark, odd_data, tmp_path):
    features_df = feature_jobs.feature_generation_job(
        spark,
        odd_data,
        str(tmp_path),
        save=False,
        row_limit=200,
        refresh_countries=True,
    )
    country_columns = ["countries_origin", "countries_destination"]
    expected = run_sql("feature_preview", odd_data).drop_columns(
        ["row_no", *country_columns]
    )
    assert_same_rows(features_df.drop(*country_columns), expected, tolerance=2e-8)
    assert features_df.filter("lat_origin = 50 AND countries_origin = -1").isEmpty()
    assert [path.name for path in tmp_path.iterdir()] == ["country_lookup"]


def test_country_cache_update_is_idempotent_and_writes_plain_csv(
    spark, odd_data, tmp_path
):
    first_df = geography_jobs.top_up_country_cache(spark, odd_data, str(tmp_path))
    second_df = geography_jobs.top_up_country_cache(spark, odd_data, str(tmp_path))
    assert_same_rows(second_df.drop("outcome"), first_df.drop("outcome"))
    assert second_df.filter("outcome = 'inserted'").isEmpty()
    version = CountryLookup.latest(VersionedStore.at(spark, tmp_path)).version
    files = tmp_path.glob(f"country_lookup/{version.name}/country_cache.csv/*.csv")
    rows = [
        row
        for file in files
        for row in csv.DictReader(file.read_text("utf-8").splitlines())
    ]
    assert list(rows[0]) == ["iata_code", "lat", "lon", "countries"]
    assert {"NA", 'Côte d\'Or, "Old"'} <= {row["countries"] for row in rows}


def test_extend_vocabulary_preserves_ids_and_is_idempotent(spark, tmp_path):
    events = [make_event(1, origin="MMM", destination="ZZZ")]
    for name, rows in (
        ("a", events),
        ("b", [*events, make_event(2)]),
        ("c", [*events, make_event(2)]),
    ):
        data_dir = samples.write_data_dir(tmp_path / name, travel_log=rows)
        vocabulary_df = feature_jobs.extend_airport_vocabulary(
            spark, data_dir, f"{tmp_path}/results"
        )
    term_ids = dict(vocabulary_df.select("term", "term_id").collect())
    assert term_ids == {"MMM": 0, "ZZZ": 1, "AAA": 2, "BBB": 3}
    assert (
        len(
            VersionedStore.at(
                spark, f"{tmp_path}/results/airport_vocabulary"
            ).versions()
        )
        == 2
    )


def test_disk_persistence_frees_shuffle_files_and_survives_block_loss(spark):
    block_manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager()
    [local_dir] = (
        Path(directory.getPath())
        for directory in block_manager.diskBlockManager().localDirs()
    )
    files_before = set(local_dir.rglob("shuffle_*"))
    rdd_ids_before = set(spark._jsc.getPersistentRDDs())
    df = spark.range(3000).selectExpr("id % 1000 AS key").groupBy("key").count()
    df = df.repartition(3, "key", "count").sortWithinPartitions("key")
    with scratch.kept_on_disk(df) as persisted_df:
        expected = persisted_df.collect()
        new_shuffle_files = set(local_dir.rglob("shuffle_*.data")) - files_before
        assert sum(file.stat().st_size for file in new_shuffle_files) < 1000
        [rdd_id] = set(spark._jsc.getPersistentRDDs()) - rdd_ids_before
        block_manager.master().removeRdd(rdd_id, True)
        assert persisted_df.collect() == expected and len(expected) == 1000
