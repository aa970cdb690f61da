"""Fixtures shared by all tests."""

import logging
import os
from pathlib import Path

import pytest

from tablework.session import build_session
from tablework.sources.tables import create_local_dataframe


@pytest.fixture(scope="session")
def spark():
    """Create a local SparkSession with a non-UTC time zone to catch time-zone-dependent results."""
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/St_Johns",
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tablework tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(data_folder) -> str:
    """Return the path to the sample tables, preferring the variant with extra nulls and duplicates if available."""
    edge_case_folder = data_folder / "odd"
    return str(
        edge_case_folder if edge_case_folder.is_dir() else data_folder / "sf0.01"
    )


@pytest.fixture(scope="session")
def frame(spark):
    """Return a function that builds a DataFrame from tuples and a schema."""
    return lambda rows, schema: create_local_dataframe(spark, rows, schema)


@pytest.fixture
def configure(spark):
    """Yield a function that overrides session settings for the duration of one test."""
    original_settings = {}

    def override_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        spark.conf.set(name, value)


@pytest.fixture
def as_if_large(configure):
    """Exercise large-data code paths on small inputs: many partitions, small Arrow batches, no automatic broadcast."""
    configure(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
        }
    )


@pytest.fixture
def land(spark, frame, tmp_path):
    """Return a function that appends rows to a landing folder as one file and streams it, one file per micro-batch."""

    def append_file(rows, schema: str):
        frame(rows, schema).coalesce(1).write.mode("append").parquet(
            str(tmp_path / "landing")
        )
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", 1)
            .parquet(str(tmp_path / "landing"))
        )

    return append_file


@pytest.fixture
def reports(caplog):
    """Capture job logs at INFO level and above."""
    caplog.set_level(logging.INFO, "tablework")
    return caplog


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def lose_executor(spark):
    """Return a function that simulates executor loss by dropping cached blocks and shuffle outputs."""
    jsc = spark.sparkContext._jsc

    def simulate_executor_loss() -> None:
        spark_env = jsc.env()
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs().keySet().toArray():
            spark_env.blockManager().master().removeRdd(rdd_id, True)

    return simulate_executor_loss


@pytest.fixture
def splits_a_hot_key(spark, configure, plan_of):
    """Return a function that checks whether a query triggers AQE skew join handling at a 20 kB threshold."""
    size_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    configure(
        {f"spark.sql.adaptive.{key}": "20k" for key in size_keys}
        | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    configure(
        {
            "spark.sql.shuffle.partitions": "40",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_recent_executions() -> list:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList().takeRight(30)
        return [executions.apply(index) for index in range(executions.size())]

    def uses_skew_join(build_query) -> bool:
        previous_ids = {
            execution.executionId() for execution in get_recent_executions()
        }
        result_df = build_query()
        result_df.toArrow()
        plans = [
            run.physicalPlanDescription()
            for run in get_recent_executions()
            if run.executionId() not in previous_ids
        ]
        return any("skew=true" in plan for plan in [*plans, plan_of(result_df)])

    return uses_skew_join
