import numpy as np
import pytest

from tablework.plans.gym import queries, reports, sql
from tablework.sources.csv_files import write_csv
from tests.support import assert_matches_sql, collect_dicts, run_sql


def test_profile_csv_normalises_column_names(spark, tables, tmp_path):
    column_mapping = {
        "weight_kg": "weight (kg)",
        "workout_frequency": "workout/frequency",
    }
    write_csv(
        queries.load_members(spark, tables).withColumnsRenamed(column_mapping),
        f"{tmp_path}/csv",
    )
    assert_matches_sql(
        reports.profile_csv(spark, f"{tmp_path}/csv"), sql.COLUMN_PROFILE, tables
    )


def test_statistics_are_written_to_single_csv_file(spark, tables, tmp_path):
    reports.publish_statistics(queries.load_members(spark, tables), str(tmp_path))
    (report_path,) = tmp_path.glob("*/*.csv")
    header, *lines = report_path.read_text().splitlines()
    assert header.startswith("column_name,value_count,mean") and len(lines) == 15


def test_preprocessing_logs_imputed_and_capped_counts(spark, tables, caplog):
    caplog.set_level("INFO", "tablework")
    preprocessed = (
        queries.preprocess(spark, tables).toPandas().set_index("member_id").sort_index()
    )
    raw = (
        run_sql("SELECT * FROM gym_members ORDER BY member_id", tables)
        .to_pandas()
        .set_index("member_id")
    )
    numeric = raw.select_dtypes("number")
    capped_count = (
        (numeric.notna() & (numeric != preprocessed[numeric.columns])).sum().sum()
    )
    assert (
        f"Filled {raw.isna().sum().sum()} missing values and capped {capped_count} outliers."
        in caplog.text
    )


def test_random_sample_preserves_member_values_and_adds_jitter(spark, tables):
    members_by_id = {
        row["member_id"]: row
        for row in collect_dicts(queries.load_members(spark, tables))
    }
    sample = collect_dicts(queries.random_sample(spark, tables))
    jitter = [row.pop("jitter") for row in sample]
    assert (
        len(set(jitter)) == 100 and -1 <= min(jitter) < -0.8 and 0.8 < max(jitter) < 1
    )
    assert all(row.items() <= members_by_id[row["member_id"]].items() for row in sample)


def test_density_curve_matches_gaussian_kde(spark, tables):
    ages = queries.load_members(spark, tables).toPandas().age.dropna().to_numpy()
    bandwidth = ages.std(ddof=1) * len(ages) ** -0.2
    offsets = (np.linspace(ages.min(), ages.max(), 200)[:, None] - ages) / bandwidth
    expected = np.exp(-(offsets**2) / 2).mean(axis=1) / (bandwidth * np.sqrt(2 * np.pi))
    curve = collect_dicts(
        queries.density_curves(spark, tables).where("column_name = 'age'"), "point_no"
    )
    assert [row["density"] for row in curve] == pytest.approx(expected)
