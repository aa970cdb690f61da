import pytest
from pyspark.sql import functions as F
from tablework.sources.run_log import log_runs, read_run_log
from tablework.sources.versions import publish_parquet, read_published
from tests.support import collect_dicts

SCHEMA = "k int, v string"


def inject_failure(df):
    return df.withColumn("v", F.raise_error(F.lit("stopped")).cast("string"))


def test_publish_replaces_previous_version_only_on_success(spark, frame, tmp_path):
    root = str(tmp_path / "out")
    with pytest.raises(FileNotFoundError, match="published table"):
        read_published(spark, root)
    publish_parquet(frame([(1, "old")], SCHEMA), root, partition_by=["k"])
    with pytest.raises(Exception, match="stopped"):
        publish_parquet(inject_failure(frame([(2, "lost")], SCHEMA)), root)
    assert collect_dicts(read_published(spark, root)) == [{"k": 1, "v": "old"}]
    publish_parquet(frame([(3, "new")], SCHEMA), root, partition_by=["k"])
    assert collect_dicts(read_published(spark, root)) == [{"k": 3, "v": "new"}]


def test_run_log_supports_append_upsert_and_schema_evolution(spark, frame, tmp_path):
    root = str(tmp_path)
    log_runs(frame([("a", 1), ("b", 2)], "model string, old int"), root)
    log_runs(frame([("b", 0.5)], "model string, new double"), root)
    log_runs(frame([("a", 0.25)], "model string, new double"), root, replace_by="model")
    assert [tuple(row) for row in read_run_log(spark, root).collect()] == [
        ("b", 2, None),
        ("b", None, 0.5),
        ("a", None, 0.25),
    ]
