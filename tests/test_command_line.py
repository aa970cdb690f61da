import numpy as np
import pytest

from tablework.cli import JOBS, main
from tablework.sources.versions import read_published
from tests.support import collect_tuples


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args], spark)


@pytest.mark.parametrize("job", JOBS)
def test_missing_paths_exit_with_usage_error(run, capsys, job):
    with pytest.raises(SystemExit) as exc_info:
        run(job)
    assert (
        exc_info.value.code == 2
        and f"usage: tablework {job}" in capsys.readouterr().err
    )


def test_matrix_generate_and_multiply_end_to_end(run, tmp_path, reports):
    run("matrix-generate", 30, tmp_path / "pairs", "--seed", 7)
    pair_dir = tmp_path / "pairs/v0000001/1"
    run("matrix-multiply", pair_dir / "a", pair_dir / "b", 30, tmp_path / "out")
    matrix_dirs = (pair_dir / "a", pair_dir / "b", tmp_path / "out/v0000001/1/product")
    a, b, product = (
        np.fromfile(next(matrix_dir.iterdir())).reshape(30, 30)
        for matrix_dir in matrix_dirs
    )
    np.testing.assert_allclose(product, a @ b)
    assert "Reading took" in reports.text


def test_weather_extracts_are_published_and_stored(run, spark, tmp_path):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.csv").write_text(
        "city,date,t,r,p,h,s\nOslo,2024-01-01 00:00:00+00:00,1.5,0,0,80,990\n"
    )
    run(
        "weather-publish",
        tmp_path / "in",
        tmp_path / "topic",
        tmp_path / "sent",
        "--interval-seconds",
        0,
    )
    run(
        "weather-store",
        tmp_path / "topic",
        tmp_path,
        tmp_path / "read",
        "--interval-seconds",
        0,
    )
    run(
        "table-show",
        tmp_path / "weather_realtime",
        "--where",
        "city = 'Oslo'",
        "--result",
        tmp_path / "out",
    )
    assert collect_tuples(
        read_published(spark, f"{tmp_path}/out").select("city", "pressure")
    ) == [("Oslo", 990.0)]


def test_scoring_requires_trained_model(run, tables, tmp_path, capsys):
    members_path = f"{tables}/gym_members.parquet"
    with pytest.raises(SystemExit) as exc_info:
        run("calories-score", members_path, tmp_path)
    assert exc_info.value.code == 1 and "no trained model" in capsys.readouterr().err
    run("calories-linear", members_path, tmp_path)
    run("calories-score", members_path, tmp_path)
    assert "residual" in capsys.readouterr().out


def test_histograms_accept_arbitrary_csv(run, spark, tmp_path):
    (tmp_path / "shop.csv").write_text(
        "id,Income (k$),Gender\n1,10,f\n2,20,m\n3,40,m\n"
    )
    run(
        "table-histograms",
        tmp_path / "shop.csv",
        "--bins",
        2,
        "--ignore",
        "id",
        "--result",
        tmp_path / "out",
    )
    counts = collect_tuples(
        read_published(spark, f"{tmp_path}/out").select(
            "column_name", "bin_no", "value_count"
        )
    )
    assert counts == [
        ("Gender", 0, 1),
        ("Gender", 1, 2),
        ("Income_k$", 0, 2),
        ("Income_k$", 1, 1),
    ]
