"""DuckDB equivalents of the member queries, run against views named after the source tables."""

from tablework.plans.gym.members import ATTRIBUTES, CATEGORICAL, NUMERIC


def _label_encoding_sql(name: str) -> str:
    return f"CASE WHEN {name} IS NOT NULL THEN dense_rank() OVER (ORDER BY {name} NULLS LAST) - 1 END::INT AS {name}"


def _unpivot_sql(source: str, columns: tuple[str, ...]) -> str:
    cast_columns = ", ".join(f"{name}::DOUBLE" for name in columns)
    return f"""
    SELECT * FROM (SELECT member_id, unnest({list(columns)}) AS column_name, unnest([{cast_columns}]) AS value
                   FROM ({source})) WHERE isfinite(value)"""


_ENCODED_COLUMNS = ", ".join(map(_label_encoding_sql, CATEGORICAL))
_ALL_VALUES = _unpivot_sql(
    f"SELECT * REPLACE ({_ENCODED_COLUMNS}) FROM gym_members", ATTRIBUTES
)
_NUMERIC_VALUES = _unpivot_sql("SELECT * FROM gym_members", NUMERIC)
_QUARTILES = """quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS median,
           quantile_cont(value, 0.75) AS q3"""

BINNED_VALUES = f"""
    SELECT *, least(floor(30 * (value - lo) / (hi - lo) + 1e-9), 29)::INT AS bin_no
    FROM ({_NUMERIC_VALUES})
    JOIN (SELECT column_name, if(min(value) = max(value), 0.5, 0) AS margin,
                 min(value) - margin AS lo, max(value) + margin AS hi, count(*) AS n
          FROM ({_NUMERIC_VALUES}) GROUP BY column_name) USING (column_name)"""

COLUMN_PROFILE = " UNION ALL ".join(f"""
    SELECT '{name}' AS column_name,
           if(count(v) > 0 AND count(v) = count(try_cast(v AS DOUBLE)), 'number', 'text') AS kind,
           count(*) AS row_count, count(*) - count(v) AS missing_count, count(v) AS present_count,
           count(DISTINCT v) AS distinct_count
    FROM (SELECT nullif(nullif(regexp_replace({name}::VARCHAR, '^-0.0$', '0.0'), ''), 'nan') AS v
          FROM gym_members)""" for name in ("member_id", *ATTRIBUTES))

DESCRIPTIVE_STATISTICS = f"""
    SELECT column_name, count(value) AS value_count, avg(value) AS mean, stddev_samp(value) AS std,
           min(value) AS min_value, {_QUARTILES}, max(value) AS max_value
    FROM unnest({list(ATTRIBUTES)}) c(column_name) LEFT JOIN ({_ALL_VALUES}) USING (column_name)
    GROUP BY column_name"""

CORRELATION_MATRIX = f"""
    WITH v AS ({_ALL_VALUES}),
    found AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pair_count,
               CASE WHEN min(a.value) < max(a.value) AND min(b.value) < max(b.value)
                    THEN corr(a.value, b.value) END AS correlation
        FROM v a JOIN v b USING (member_id) GROUP BY ALL)
    SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
    FROM (SELECT * FROM unnest({list(ATTRIBUTES)}) a(column_a), unnest({list(ATTRIBUTES)}) b(column_b))
    LEFT JOIN found USING (column_a, column_b)"""

CATEGORY_COUNTS = """
    SELECT column_name, category, count(*) AS member_count,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM gym_members UNPIVOT (category FOR column_name IN (gender, workout_type))
    GROUP BY column_name, category"""

FEATURE_HISTOGRAMS = f"""
    WITH binned AS ({BINNED_VALUES}),
    bins AS (SELECT DISTINCT column_name, lo, (hi - lo) / 30 AS width, n FROM binned),
    counts AS (SELECT column_name, bin_no, count(*) AS found FROM binned GROUP BY ALL)
    SELECT column_name, bin_no, lo + bin_no * width AS lower_edge, lower_edge + width AS upper_edge,
           coalesce(found, 0) AS value_count, value_count / (width * n) AS density,
           sum(value_count) OVER (PARTITION BY column_name ORDER BY bin_no) / n AS cumulative_share
    FROM (SELECT *, unnest(range(30))::INT AS bin_no FROM bins) LEFT JOIN counts USING (column_name, bin_no)"""

PAIR_GRID_COUNTS = f"""
    WITH binned AS ({BINNED_VALUES})
    SELECT a.column_name AS column_a, b.column_name AS column_b, a.bin_no AS bin_a, b.bin_no AS bin_b,
           count(*) AS member_count
    FROM binned a JOIN binned b ON a.member_id = b.member_id AND a.column_name < b.column_name GROUP BY ALL"""

BOX_PLOT_SUMMARY = f"""
    WITH v AS (SELECT workout_type, column_name, value FROM ({_NUMERIC_VALUES}) JOIN gym_members USING (member_id)),
    boxes AS (SELECT workout_type, column_name, {_QUARTILES} FROM v GROUP BY ALL)
    SELECT workout_type, column_name, count(*) AS value_count, q1, median, q3,
           min(value) FILTER (inside) AS whisker_low, max(value) FILTER (inside) AS whisker_high,
           count(*) FILTER (NOT inside) AS outlier_count
    FROM (SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) - 1e-9 AND q3 + 1.5 * (q3 - q1) + 1e-9 AS inside
          FROM v JOIN boxes USING (workout_type, column_name))
    GROUP BY ALL"""

_IMPUTED_COLUMNS = ", ".join(
    [
        f"if(isfinite({name}::DOUBLE), {name}, avg({name}) FILTER (isfinite({name}::DOUBLE)) OVER ()) AS {name}"
        for name in NUMERIC
    ]
    + [
        f"""coalesce({name}, (SELECT {name} FROM gym_members WHERE {name} IS NOT NULL
                              GROUP BY ALL ORDER BY count(*) DESC, {name} LIMIT 1)) AS {name}"""
        for name in CATEGORICAL
    ]
)
_CAPPED_COLUMNS = ", ".join(
    f"""least(greatest({name}, (SELECT 2.5 * quantile_cont({name}, 0.25) - 1.5 * quantile_cont({name}, 0.75) FROM f)),
              (SELECT 2.5 * quantile_cont({name}, 0.75) - 1.5 * quantile_cont({name}, 0.25) FROM f)) AS {name}"""
    for name in NUMERIC
)

PREPARED_MEMBERS = f"""
    WITH f AS MATERIALIZED (SELECT * REPLACE ({_IMPUTED_COLUMNS}) FROM gym_members)
    SELECT * REPLACE ({_CAPPED_COLUMNS}, {_ENCODED_COLUMNS}) FROM f"""
