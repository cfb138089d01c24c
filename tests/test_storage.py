from types import SimpleNamespace

import pytest

from tallygrove.session import run_concurrently, unless_set
from tallygrove.sources.storage import materialize, get_shared_folder, new_work_folder
from tallygrove.sources.tables import repartition_if_needed


def make_fake_cluster_session(settings):
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=lambda folder: None,
    )
    return SimpleNamespace(conf=settings, sparkContext=context)


def test_work_folders_are_unique_and_under_configured_checkpoint_dir():
    session = make_fake_cluster_session({"spark.checkpoint.dir": "hdfs:///scratch/"})
    assert new_work_folder(session, "mart").startswith("hdfs:///scratch/mart-")
    assert new_work_folder(session, "mart") != new_work_folder(session, "mart")


def test_cluster_never_falls_back_to_local_folder():
    with pytest.raises(RuntimeError, match="Set spark.checkpoint.dir"):
        get_shared_folder(make_fake_cluster_session({}))


def test_materialized_dataframe_is_unaffected_by_source_overwrite(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "t"))
    materialized_df = materialize(spark.read.parquet(str(tmp_path / "t")))
    spark.range(1).write.mode("overwrite").parquet(str(tmp_path / "t"))
    assert materialized_df.count() == 5


def test_repartitions_only_when_most_cores_would_be_idle(spark):
    cores = spark.sparkContext.defaultParallelism
    balanced_df = spark.range(100 * cores, numPartitions=cores)
    skewed_df = balanced_df.filter("id < 100")
    assert repartition_if_needed(balanced_df) is balanced_df
    assert (repartition_if_needed(skewed_df) is not skewed_df) == (cores > 2)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(
        spark, lambda row_count: spark.range(row_count).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda divisor: 1 / divisor, [1, 0])


def test_temporary_defaults_do_not_override_session_config(spark):
    with unless_set(
        spark,
        {"spark.sql.shuffle.partitions": "3", "spark.sql.files.maxRecordsPerFile": "5"},
    ):
        assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
        assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "5"
    assert spark.conf.get("spark.sql.files.maxRecordsPerFile") == "0"
