"""DuckDB SQL equivalents of the retail queries, run against views named after the source tables."""

from itertools import product

from tablework.plans.retail.customers import FEATURES

CUSTOMER_TOTALS = """
    WITH lines AS (
        SELECT * FROM lineitem JOIN orders ON l_orderkey = o_orderkey JOIN supplier ON l_suppkey = s_suppkey
        JOIN nation ON s_nationkey = n_nationkey WHERE o_custkey IS NOT NULL AND n_name IS NOT NULL),
    codes AS (
        SELECT DISTINCT n_name AS country, (dense_rank() OVER (ORDER BY n_name) - 1)::INT AS country_code
        FROM lines)
    SELECT * FROM (
        SELECT o_custkey AS customer_id, coalesce(sum(l_quantity) FILTER (isfinite(l_quantity)), 0) AS quantity,
               coalesce(sum(l_extendedprice) FILTER (isfinite(l_extendedprice)), 0) AS total_price,
               first(n_name ORDER BY o_orderdate NULLS LAST, l_orderkey, l_linenumber NULLS LAST, n_name)
                   AS country
        FROM lines GROUP BY o_custkey)
    JOIN codes USING (country)"""

FEATURE_CORRELATION = f"WITH totals AS MATERIALIZED ({CUSTOMER_TOTALS})" + " UNION ALL ".join(
    f"""
    SELECT '{a}' AS column_a, '{b}' AS column_b, count(*) AS pair_count,
           nullif(corr({a}, {b}), 'nan') AS correlation FROM totals"""
    for a, b in product(FEATURES, FEATURES)
)
