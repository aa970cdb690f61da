"""DuckDB reference SQL for the crop queries. Expects views named after the source tables."""

from tablework.plans.crops.merge import METRICS

_KEY = "district_id, area, item, crop_year"
_UNPIVOT_CLAUSE = (
    "UNPIVOT INCLUDE NULLS (amount FOR metric IN (area_harvested, production, yield))"
)


def _export_sql(metric: str) -> str:
    return f"""(SELECT DISTINCT {_KEY}, CASE WHEN isfinite(amount) THEN amount END AS {metric},
                       unit AS unit_{metric} FROM crop_stats WHERE metric = '{metric}')"""


def _lookup_sql(list_name: str, key_expr: str) -> str:
    return f"(SELECT entry_value FROM lookup_entries WHERE list_name = '{list_name}' AND entry_key = {key_expr})"


def _ranking_sql(totals_sql: str, key_col: str) -> str:
    return f"""
    SELECT *, 100 * total / nullif(sum(total) OVER (PARTITION BY metric), 0) AS percentage,
           (row_number() OVER (PARTITION BY metric ORDER BY round(total, 2) DESC, {key_col}))::INT AS place
    FROM ({totals_sql})"""


MERGED_EXPORTS = f"""
    SELECT * FROM {_export_sql("area_harvested")} a
    FULL JOIN {_export_sql("production")} p USING ({_KEY})
    FULL JOIN {_export_sql("yield")} y USING ({_KEY})
    WHERE coalesce(area_harvested, production, yield) IS NOT NULL"""

_WITH_CROP_GROUP = f"""
    SELECT m.*, entry_value AS crop_group FROM ({MERGED_EXPORTS}) m
    JOIN lookup_entries ON list_name = 'crop_group' AND entry_key = item AND entry_value IS NOT NULL"""

MERGE_PROFILE = " UNION ALL ".join(f"""
    SELECT '{metric}' AS metric, count(*) AS merged_rows, count({metric}) AS value_count,
           count(DISTINCT item) FILTER ({metric} IS NOT NULL) AS item_count,
           count(DISTINCT area) FILTER ({metric} IS NOT NULL) AS area_count,
           min(crop_year) FILTER ({metric} IS NOT NULL) AS first_year,
           max(crop_year) FILTER ({metric} IS NOT NULL) AS last_year,
           coalesce(list_sort(list_distinct(list(unit_{metric}))), []) AS units
    FROM ({MERGED_EXPORTS})""" for metric in METRICS)

ITEM_RANKING = _ranking_sql(
    f"""SELECT metric, item, coalesce(sum(amount), 0) AS total
        FROM ({MERGED_EXPORTS}) {_UNPIVOT_CLAUSE} GROUP BY ALL""",
    "item",
)

GROUP_SHARES = _ranking_sql(
    f"""SELECT metric, crop_group, sum(amount) AS total
        FROM ({_WITH_CROP_GROUP}) {_UNPIVOT_CLAUSE} GROUP BY ALL HAVING total > 0""",
    "crop_group",
)

_TOTALS_AND_UNITS = ", ".join(
    f"""coalesce(sum({metric}), 0) AS {metric},
        any_value(unit_{metric} ORDER BY district_id, area, item) AS unit_{metric}"""
    for metric in METRICS
)

GROUP_YEAR_TOTALS = f"SELECT crop_group, crop_year, {_TOTALS_AND_UNITS} FROM ({_WITH_CROP_GROUP}) GROUP BY ALL"

GROUP_YEAR_YIELDS = f"""
    SELECT crop_group, crop_year, sum(area_harvested) AS hectares, sum(production) AS tonnes,
           1000 * tonnes / nullif(hectares, 0) AS kg_per_hectare
    FROM ({_WITH_CROP_GROUP}) WHERE area_harvested IS NOT NULL AND production IS NOT NULL
    GROUP BY crop_group, crop_year"""

GROUP_HEAT_MAP_SHADES = f"""
    SELECT *, CASE WHEN total > 0 THEN ln(total / scale_low) / nullif(ln(scale_high / scale_low), 0) END AS shade
    FROM (SELECT metric, crop_group, crop_year, amount AS total,
                 min(amount) FILTER (amount > 0) OVER (PARTITION BY metric) AS scale_low,
                 max(amount) FILTER (amount > 0) OVER (PARTITION BY metric) AS scale_high
          FROM ({GROUP_YEAR_TOTALS}) {_UNPIVOT_CLAUSE})"""

AREA_CODE_RESOLUTION = rf"""
    WITH areas AS (
        SELECT area, regexp_replace(area, '^[\s\pZ]+|[\s\pZ]+$', '', 'g') AS bare, count(*) AS row_count
        FROM crop_stats GROUP BY area),
    tried AS (
        SELECT *, regexp_full_match(bare, '[0-9]+') AS is_code,
               CASE WHEN regexp_full_match(bare, '[0-9]+')
                    THEN {_lookup_sql("country_code", "repeat('0', 3 - length(bare)) || bare")}
                    ELSE {_lookup_sql("country_name", "lower(bare)")} END AS found,
               {_lookup_sql("area_override", "area")} AS manual
        FROM areas)
    SELECT area, coalesce(found, manual) AS iso_code,
           CASE WHEN found IS NOT NULL THEN if(is_code, 'code', 'name')
                WHEN manual IS NOT NULL THEN 'override' ELSE 'unmapped' END AS resolved_by,
           row_count
    FROM tried"""

COUNTRY_YEAR_TOTALS = f"""
    SELECT metric, area, crop_year, iso_code, sum(amount) AS total, count(*) AS value_count
    FROM (SELECT * FROM ({MERGED_EXPORTS}) {_UNPIVOT_CLAUSE}) JOIN ({AREA_CODE_RESOLUTION}) USING (area)
    WHERE amount IS NOT NULL AND iso_code IS NOT NULL GROUP BY ALL"""

YIELD_WEIGHTED_HISTOGRAM = f"""
    WITH bins(bin_no, low, high) AS (VALUES
        (0, 0, 1000), (1, 1000, 3000), (2, 3000, 5000), (3, 5000, 10000), (4, 10000, 24000))
    SELECT *, weight / nullif((upper_edge - lower_edge) * sum(weight) OVER (), 0) AS density
    FROM (SELECT bin_no, low::DOUBLE AS lower_edge, high::DOUBLE AS upper_edge,
                 count(area_harvested) AS row_count, coalesce(sum(area_harvested), 0) AS weight
          FROM bins LEFT JOIN ({MERGED_EXPORTS})
            ON yield >= low AND (yield < high OR (bin_no = 4 AND yield = high))
          GROUP BY ALL)"""
