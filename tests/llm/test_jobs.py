"""Tests for the corpus CLI commands."""

import json

import pytest

from tablework.cli import main
from tablework.llm.jobs import JOBS
from tablework.sources.tables import load_table
from tablework.sources.versions import read_published
from tests.support import collect_tuples


@pytest.fixture
def run(spark):
    return lambda *args: main(list(map(str, args)), spark, JOBS, "tablework.llm")


@pytest.mark.parametrize("job", JOBS)
def test_missing_paths_exit_with_usage_error(run, capsys, job):
    with pytest.raises(SystemExit):
        run(job)
    assert f"usage: tablework.llm {job}" in capsys.readouterr().err


def test_mix_encode_shard_decode_round_trip_for_single_language(
    run, spark, data_folder, tmp_path
):
    tables_path = str(data_folder / "sf0.001")
    (tmp_path / "weights.json").write_text(
        json.dumps({"lang": {"en": 0, "fr": 0, "es": 0}, "source": {}})
    )
    run(
        "mix",
        f"{tables_path}/documents.parquet",
        tmp_path / "weights.json",
        "--result",
        tmp_path / "mixed",
    )
    run("encode", tmp_path / "mixed", "--samples", 1, "--result", tmp_path / "encoded")
    run("shard", tmp_path / "encoded", 3, tmp_path / "shards")
    run("decode", tmp_path / "shards", "--result", tmp_path / "decoded")
    german_df = load_table(spark, tables_path, "documents").filter("lang = 'de'")
    assert collect_tuples(
        read_published(spark, f"{tmp_path}/decoded").select(german_df.columns)
    ) == collect_tuples(german_df)
