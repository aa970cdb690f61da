import pytest
from pyspark.sql import functions as F

from tablework.plans.crops import countries, merge, queries, sql
from tablework.sources.csv_files import read_csv, write_csv
from tablework.sources.tables import load_table
from tablework.sources.versions import get_latest_version
from tests.support import assert_matches_sql, collect_dicts, collect_tuples


def test_merged_csv_exports_match_sql_outer_join(spark, tables, tmp_path):
    paths = [f"{tmp_path}/{metric}" for metric in merge.METRICS]
    for metric, path in zip(merge.METRICS, paths):
        write_csv(
            load_table(spark, tables, "crop_stats")
            .filter(F.col("metric") == metric)
            .drop("metric"),
            path,
        )
    assert_matches_sql(
        merge.merge_export_files(spark, *paths, f"{tmp_path}/merged"),
        sql.MERGED_EXPORTS,
        tables,
    )


def test_overrides_have_lowest_precedence_and_unmapped_areas_are_reported(
    spark, frame, tmp_path
):
    lookups_df = frame(
        [
            ("country_code", "007", "AAA"),
            ("country_name", "éire", "BBB"),
            ("country_name", "gone", None),
            ("area_override", "ÉIRE", "XXX"),
            ("area_override", "Gone", "CCC"),
            ("area_override", "Eire", None),
        ],
        "list_name string, entry_key string, entry_value string",
    )
    areas = ["\t7 ", "0070", "Eire", "Gone", "ÉIRE"]
    crop_stats_df = frame(
        [(1, area, "rye", 2000, 2.0, "t", "yield") for area in areas],
        f"{merge.EXPORT_SCHEMA}, metric string",
    )
    resolved = [
        row[1:3]
        for row in collect_tuples(countries.resolve_areas(crop_stats_df, lookups_df))
    ]
    assert resolved == [
        ("AAA", "code"),
        (None, "unmapped"),
        (None, "unmapped"),
        ("CCC", "override"),
        ("BBB", "name"),
    ]

    assert (
        countries.country_year_totals(crop_stats_df, lookups_df, str(tmp_path)).count()
        == 3
    )
    unmapped_df = read_csv(
        spark, get_latest_version(spark, str(tmp_path)), "area string, row_count int"
    )
    assert collect_tuples(unmapped_df) == [("0070", 1), ("Eire", 1)]


def test_heat_map_pivots_yearly_totals_and_fills_missing_with_zero(spark, tables):
    totals = {
        (row["crop_group"], str(row["crop_year"])): row
        for row in collect_dicts(queries.group_year_totals(spark, tables))
    }
    heat_map = collect_dicts(queries.group_heat_map(spark, tables))
    assert len(heat_map) == len(merge.METRICS) * len({group for group, _ in totals})
    for row in heat_map:
        metric, group = row.pop("metric"), row.pop("crop_group")
        assert row == pytest.approx(
            {year: totals.get((group, year), {}).get(metric, 0) for _, year in totals}
        )
