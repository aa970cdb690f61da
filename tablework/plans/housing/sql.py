"""DuckDB SQL for the housing queries. Expects views named after the source tables."""

from tablework.plans.housing.prices import CATEGORICAL, NUMERIC

_NUMERIC_COLUMNS = ("price", *NUMERIC)
_UNPIVOTED_VALUES = f"""
    SELECT listing_id, column_name, value::DOUBLE AS value
    FROM house_listings UNPIVOT (value FOR column_name IN ({", ".join(_NUMERIC_COLUMNS)}))"""
_LEVELS = ", ".join(
    f"list_sort(list(DISTINCT {name}))[2:] AS {name}_levels" for name in CATEGORICAL
)
_INDICATORS = " || ".join(
    f"[(level = {name})::DOUBLE FOR level IN {name}_levels]" for name in CATEGORICAL
)

ONE_HOT_FEATURES = f"""
    WITH complete AS (SELECT * FROM house_listings WHERE COLUMNS(* EXCLUDE (x, y)) IS NOT NULL)
    SELECT listing_id, price, [{", ".join(NUMERIC)}]::DOUBLE[] || {_INDICATORS} AS features
    FROM complete, (SELECT {_LEVELS} FROM complete)"""

NEIGHBOUR_PRICES = f"""
    WITH cells AS (
        SELECT listing_id, price, generate_subscripts(features, 1) AS position, unnest(features) AS value
        FROM ({ONE_HOT_FEATURES})),
    scales AS (
        SELECT position, coalesce(nullif(stddev_pop(value) FILTER (listing_id % 5 <> 0), 0), 1) AS scale
        FROM cells GROUP BY position),
    scaled AS MATERIALIZED (
        SELECT listing_id, price, list(value / scale ORDER BY position) AS vector
        FROM cells JOIN scales USING (position) GROUP BY ALL)
    SELECT listing_id, price, avg(near_price) AS prediction
    FROM (SELECT q.listing_id, q.price, p.price AS near_price
          FROM scaled q LEFT JOIN scaled p ON p.listing_id % 5 <> 0 WHERE q.listing_id % 5 = 0
          QUALIFY row_number() OVER (PARTITION BY q.listing_id
                                     ORDER BY round(list_distance(q.vector, p.vector), 9), p.listing_id) <= 5)
    GROUP BY ALL"""

CATEGORY_COUNTS = f"""
    SELECT column_name, category, count(*) AS listing_count,
           count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share
    FROM house_listings UNPIVOT (category FOR column_name IN ({", ".join(CATEGORICAL)}))
    GROUP BY column_name, category"""

COLUMN_PROFILE = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS column_name, if(count(v) > 0 AND {name not in CATEGORICAL}, 'number', 'text') AS kind,
           count(*) AS row_count, count(*) - count(v) AS missing_count, count(v) AS present_count,
           count(DISTINCT v) AS distinct_count
    FROM (SELECT nullif(nullif(regexp_replace({name}::VARCHAR, '^-0.0$', '0.0'), ''), 'nan') AS v
          FROM house_listings)"""
    for name in ("listing_id", *_NUMERIC_COLUMNS, *CATEGORICAL, "x", "y")
)

CORRELATION_MATRIX = f"""
    WITH v AS ({_UNPIVOTED_VALUES}),
    found AS (
        SELECT a.column_name AS column_a, b.column_name AS column_b, count(*) AS pair_count,
               nullif(corr(a.value, b.value), 'nan') AS correlation
        FROM v a JOIN v b USING (listing_id) GROUP BY ALL)
    SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
    FROM (SELECT * FROM unnest({list(_NUMERIC_COLUMNS)}) a(column_a), unnest({list(_NUMERIC_COLUMNS)}) b(column_b))
    LEFT JOIN found USING (column_a, column_b)"""

ORDERED_CATEGORY_CODES = """
    SELECT listing_id, furnishingstatus,
           CASE furnishingstatus WHEN 'unfurnished' THEN 0 WHEN 'semi-furnished' THEN 1
                WHEN 'furnished' THEN 2 END AS status_code
    FROM house_listings"""

DENSITY_CURVES = f"""
    WITH v AS ({_UNPIVOTED_VALUES}),
    grid AS (
        SELECT column_name, unnest(range(200))::INT AS point_no, min(value) AS lo, max(value) AS hi,
               stddev_samp(value) * pow(count(*), -0.2) AS h
        FROM v GROUP BY column_name HAVING lo < hi)
    SELECT column_name, point_no, grid_value, if(height < 1e-12, 0, height / h) AS density
    FROM (SELECT column_name, point_no, grid_value, h,
                 avg(exp(-pow((grid_value - value) / h, 2) / 2)) / sqrt(2 * pi()) AS height
          FROM (SELECT *, lo + point_no * (hi - lo) / 199 AS grid_value FROM grid) JOIN v USING (column_name)
          GROUP BY ALL)"""

NEAREST_SITE = """
    SELECT *, count(*) OVER (PARTITION BY site) AS site_listings
    FROM (SELECT listing_id, entry_key AS site, sqrt(pow(l.x - s.x, 2) + pow(l.y - s.y, 2)) AS distance
          FROM house_listings l, lookup_entries s
          WHERE list_name = 'site' AND isfinite(l.x) AND isfinite(l.y) AND isfinite(s.x) AND isfinite(s.y)
          QUALIFY row_number() OVER (PARTITION BY listing_id ORDER BY distance, entry_key) = 1)"""
