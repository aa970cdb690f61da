import math

import pytest

from tablework.cli import main
from tablework.plans.crops import sql as crops_sql
from tablework.plans.ledger import sql as ledger_sql
from tablework.plans.reports import queries
from tablework.plans.weather import sql as weather_sql
from tablework.plans.xray import sql as xray_sql
from tablework.sources.versions import read_published
from tests.support import assert_matches_sql, collect_dicts, collect_tuples

REPORTS = {
    "crop_group_year_totals": (crops_sql.GROUP_YEAR_TOTALS, "production"),
    "crop_item_ranking": (crops_sql.ITEM_RANKING, "total"),
    "ledger_top_categories": (ledger_sql.TOP_CATEGORIES, "total_amount"),
    "ledger_user_statements": (ledger_sql.USER_STATEMENTS, "amount"),
    "weather_dashboard_panels": (weather_sql.DASHBOARD_PANELS, "value_count"),
    "weather_recent_readings": (weather_sql.RECENT_READINGS, "temperature"),
    "xray_classification_report": (xray_sql.CLASSIFICATION_REPORT, "f1"),
    "xray_label_evaluation": (xray_sql.LABEL_EVALUATION, "auc"),
}


def test_exported_reports_match_sql(spark, tables, tmp_path, monkeypatch):
    monkeypatch.setattr(queries, "scratch_folder", lambda *_: str(tmp_path))
    control_totals = collect_tuples(queries.stored_reports_export(spark, tables))
    assert [name for name, _, _ in control_totals] == list(REPORTS)
    for (name, row_count, total), (query, column) in zip(
        control_totals, REPORTS.values()
    ):
        report_df = read_published(spark, f"{tmp_path}/reports/{name}")
        assert_matches_sql(report_df, query, tables)
        values = [row[column] or 0 for row in collect_dicts(report_df)]
        assert (row_count, total) == (
            len(values),
            pytest.approx(sum(filter(math.isfinite, values))),
        )


def test_classification_report_uses_cli_threshold(spark, tables, tmp_path):
    input_paths = [f"{tables}/xray_entries.parquet", f"{tables}/xray_files.parquet"]
    main(
        ["xray-classify", *input_paths, "--threshold", "0", "--result", str(tmp_path)],
        spark,
    )
    assert (
        read_published(spark, str(tmp_path))
        .filter("row_name = 'micro avg'")
        .first()
        .recall
        == 1
    )
