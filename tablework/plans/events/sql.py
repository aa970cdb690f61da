"""DuckDB equivalents of the event queries, run against views named after the source tables."""

SERIES_WINDOW_FEATURES = """
    SELECT *, lag(value) OVER series AS prev_value, coalesce(value - lag(value) OVER series, 0) AS value_change,
           avg(value) OVER recent AS moving_avg, sum(value) OVER recent AS moving_sum
    FROM (SELECT row_number() OVER (ORDER BY ts, event_id, value) AS row_no, event_id, ts, value
          FROM events WHERE ts IS NOT NULL AND isfinite(value))
    WINDOW series AS (ORDER BY row_no), recent AS (ORDER BY row_no ROWS 3 PRECEDING)"""
