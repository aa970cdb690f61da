"""DuckDB queries for the weather outputs, run against views named after the source tables."""

_PARSED = r"""
    SELECT city,
           CASE WHEN regexp_full_match(date_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d[+-]\d\d:\d\d')
                THEN try_cast(date_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC' END AS timestamp,
           CASE WHEN NOT isnan(temperature_2m) THEN temperature_2m END AS t,
           CASE WHEN NOT isnan(rain) THEN rain ELSE 0 END AS r,
           CASE WHEN NOT isnan(precipitation) THEN precipitation ELSE 0 END AS p,
           relative_humidity_2m AS h, surface_pressure AS s
    FROM weather_history"""

_READINGS_WITH_OUTCOME = f"""
    SELECT *, CASE
        WHEN timestamp IS NULL THEN 'bad_timestamp'
        WHEN t IS NULL THEN 'no_temperature'
        WHEN row_number() OVER (PARTITION BY city, timestamp ORDER BY t NULLS LAST, r, p) > 1 THEN 'repeated'
        WHEN t > -30 AND t < 40 AND r >= 0 AND r < 200 AND p >= 0 AND p < 200 THEN 'kept'
        ELSE 'out_of_range' END AS outcome
    FROM ({_PARSED})"""

# Valid, deduplicated readings, with the measures cast to exact decimals.
READINGS = f"""
    SELECT city, timestamp,
           round(t::VARCHAR::DECIMAL(38, 20), 2) AS temperature_2m,
           round(r::VARCHAR::DECIMAL(38, 20), 2) AS rain,
           round(p::VARCHAR::DECIMAL(38, 20), 2) AS precipitation,
           year(timestamp)::INT AS year, month(timestamp)::INT AS month,
           day(timestamp)::INT AS day, hour(timestamp)::INT AS hour,
           (r > 0 OR p > 0)::INT AS is_rain
    FROM ({_READINGS_WITH_OUTCOME}) WHERE outcome = 'kept'"""


def _exact_mean(expr: str, decimals: int) -> str:
    scaled = f"(abs(sum({expr})) * {2 * 10**decimals})::HUGEINT"
    return f"sign(sum({expr})) * (({scaled} + count(*)) // (2 * count(*))) / {10**decimals}"


_TEMPERATURE_STATS = f"""{_exact_mean("temperature_2m", 2)} AS avg_temperature,
    min(temperature_2m)::DOUBLE AS min_temperature, max(temperature_2m)::DOUBLE AS max_temperature"""
_STDDEV_AND_RAIN_STATS = f"""round(stddev_samp(temperature_2m) + 1e-11, 2) AS stddev_temperature,
    sum(rain)::DOUBLE AS total_rain_mm, {_exact_mean("rain", 4)} AS avg_rain_per_hour"""
_HOUR_COUNTS = "sum(is_rain)::BIGINT AS rainy_hours, count(*) AS total_hours"
_RAIN_PERCENTAGE = _exact_mean("100 * is_rain", 2)

CURATED_READINGS = f"""
    SELECT city, timestamp, temperature_2m::DOUBLE AS temperature_2m, rain::DOUBLE AS rain,
           precipitation::DOUBLE AS precipitation, year, month, day, hour, is_rain,
           (lag(r.temperature_2m) OVER series)::DOUBLE AS temp_prev_hour,
           coalesce(r.temperature_2m - lag(r.temperature_2m) OVER series, 0)::DOUBLE AS temp_change,
           avg(r.temperature_2m) OVER recent AS temp_3h_avg,
           (sum(r.rain) OVER recent)::DOUBLE AS rain_3h_sum
    FROM ({READINGS}) r
    WINDOW series AS (PARTITION BY city ORDER BY timestamp),
           recent AS (PARTITION BY city ORDER BY timestamp ROWS 3 PRECEDING)"""

INGEST_AUDIT = f"""
    SELECT city, outcome, count(*) AS row_count,
           100 * count(*) / sum(count(*)) OVER (PARTITION BY city) AS percentage
    FROM ({_READINGS_WITH_OUTCOME}) GROUP BY city, outcome"""

HOURLY_EXPORT = f"""
    WITH readings AS (SELECT *, date_trunc('hour', timestamp) AS hour_start FROM ({READINGS})),
    spine AS (
        SELECT city, unnest(generate_series(min(hour_start), max(hour_start), INTERVAL 1 HOUR)) AS hour_start
        FROM readings GROUP BY city)
    SELECT city, hour_start, strftime(hour_start, '%Y-%m-%d %H:%M:%S+00:00') AS date_text,
           count(timestamp) AS readings, arg_min(temperature_2m, timestamp)::DOUBLE AS temperature_2m,
           arg_min(rain, timestamp)::DOUBLE AS rain,
           arg_min(precipitation, timestamp)::DOUBLE AS precipitation
    FROM spine LEFT JOIN readings USING (city, hour_start) GROUP BY city, hour_start"""

MONTHLY_TRENDS = f"""
    SELECT city, year, month, {_TEMPERATURE_STATS}, {_STDDEV_AND_RAIN_STATS}, max(rain)::DOUBLE AS max_rain_per_hour,
           sum(precipitation)::DOUBLE AS total_precipitation_mm, {_HOUR_COUNTS}, {_RAIN_PERCENTAGE} AS rain_percentage
    FROM ({READINGS}) GROUP BY city, year, month"""

SEASONAL_TRENDS = f"""
    SELECT city, year, ['Winter', 'Spring', 'Summer', 'Fall', 'Winter'][month // 3 + 1] AS season,
           {_TEMPERATURE_STATS}, sum(rain)::DOUBLE AS total_rain_mm, {_HOUR_COUNTS}, {_RAIN_PERCENTAGE} AS rain_percentage
    FROM ({READINGS}) GROUP BY city, year, season"""

HOURLY_PATTERNS = f"""
    SELECT city, hour AS hour_of_day, {_exact_mean("temperature_2m", 2)} AS avg_temperature,
           {_exact_mean("rain", 4)} AS avg_rain, {_exact_mean("precipitation", 4)} AS avg_precipitation,
           {_HOUR_COUNTS}, {_RAIN_PERCENTAGE} AS rain_probability
    FROM ({READINGS}) GROUP BY city, hour"""

WEEKDAY_PATTERNS = f"""
    SELECT city, dayofweek(timestamp)::INT + 1 AS day_of_week, dayname(timestamp) AS day_name,
           {_exact_mean("temperature_2m", 2)} AS avg_temperature, {_exact_mean("rain", 4)} AS avg_rain,
           {_HOUR_COUNTS}, {_RAIN_PERCENTAGE} AS rain_probability
    FROM ({READINGS}) GROUP BY city, day_of_week, day_name"""

TEMPERATURE_EXTREMES = f"""
    SELECT city, year, month, min(temperature_2m)::DOUBLE AS coldest_temp,
           max(temperature_2m)::DOUBLE AS hottest_temp,
           (max(temperature_2m) - min(temperature_2m))::DOUBLE AS temp_range
    FROM ({READINGS}) GROUP BY city, year, month"""

OVERALL_SUMMARY = f"""
    SELECT 1::BIGINT AS id, min(timestamp) AS start_date, max(timestamp) AS end_date, {_TEMPERATURE_STATS},
           {_STDDEV_AND_RAIN_STATS}, max(rain)::DOUBLE AS max_rain_hour,
           count(*) FILTER (is_rain = 1) AS total_rainy_hours, count(*) AS total_hours,
           {_RAIN_PERCENTAGE} AS rain_percentage
    FROM ({READINGS})"""

_HOUR_SUMS = (
    "coalesce(sum(total_hours), 0)::BIGINT, coalesce(sum(rainy_hours), 0)::BIGINT"
)

TREND_TABLE_SIZES = f"""
    SELECT 'overall_summary' AS table_name, 1::BIGINT AS row_count, total_hours,
           total_rainy_hours AS rainy_hours FROM ({OVERALL_SUMMARY})
    UNION ALL SELECT 'monthly_trends', count(*), {_HOUR_SUMS} FROM ({MONTHLY_TRENDS})
    UNION ALL SELECT 'seasonal_trends', count(*), {_HOUR_SUMS} FROM ({SEASONAL_TRENDS})
    UNION ALL SELECT 'hourly_patterns', count(*), {_HOUR_SUMS} FROM ({HOURLY_PATTERNS})
    UNION ALL SELECT 'dow_patterns', count(*), {_HOUR_SUMS} FROM ({WEEKDAY_PATTERNS})
    UNION ALL SELECT 'temp_extremes', count(*), NULL, NULL FROM ({TEMPERATURE_EXTREMES})"""

RAIN_INTENSITY_BANDS = f"""
    WITH readings AS ({READINGS}),
    bands(band, lower_bound, upper_bound) AS (VALUES
        ('No Rain', 0, 0.1), ('Light Rain', 0.1, 2.5), ('Moderate Rain', 2.5, 10), ('Heavy Rain', 10, 1000))
    SELECT city, band, lower_bound::DOUBLE AS lower_bound, count(*) FILTER (inside) AS hours,
           coalesce(sum(rain) FILTER (inside), 0)::DOUBLE AS total_rain_mm,
           100 * count(*) FILTER (inside) / count(*) AS percentage
    FROM (SELECT *, rain >= lower_bound AND rain < upper_bound AS inside FROM readings, bands) b
    GROUP BY city, band, b.lower_bound"""

TEMPERATURE_BIN_COUNT_RULES = f"""
    WITH temperatures AS (
        SELECT city, temperature_2m::DOUBLE AS t, t - avg(t) OVER (PARTITION BY city) AS d FROM ({READINGS})),
    shape AS (
        SELECT city, count(*)::DOUBLE AS n, max(t) - min(t) AS span, stddev_pop(t) AS s,
               avg(d * d * d) / nullif(pow(s, 3), 0) AS g,
               quantile_cont(t, 0.75) - quantile_cont(t, 0.25) AS iqr
        FROM temperatures GROUP BY city),
    wanted AS (
        SELECT city, span, log2(n) + 1 AS sturges, span / nullif(2 * iqr * pow(n, -1 / 3), 0) AS fd,
               unnest(['sqrt', 'sturges', 'rice', 'scott', 'fd', 'doane', 'auto']) AS rule,
               unnest([sqrt(n), sturges, 2 * cbrt(n), span / nullif(s * cbrt(24 * sqrt(pi()) / n), 0), fd,
                       CASE WHEN n > 2
                            THEN sturges + log2(1 + abs(g) / sqrt(6 * (n - 2) / ((n + 1) * (n + 3)))) END,
                       greatest(fd, sturges)]) AS number
        FROM shape)
    SELECT city, rule, coalesce(CASE WHEN span > 0 THEN ceil(number - 1e-9) END, 1)::BIGINT AS bin_count,
           span / bin_count AS bin_width
    FROM wanted"""

TEMPERATURE_EMPIRICAL_CDF = f"""
    SELECT DISTINCT city, r.temperature_2m::DOUBLE AS temperature_2m,
           count(*) OVER (PARTITION BY city, r.temperature_2m) AS reading_count,
           count(*) OVER ascending AS cumulative_count, cume_dist() OVER ascending AS cdf
    FROM ({READINGS}) r WINDOW ascending AS (PARTITION BY city ORDER BY r.temperature_2m)"""

TEMPERATURE_NICE_STEP_BINS = f"""
    WITH readings AS ({READINGS}),
    span AS (SELECT max(temperature_2m) - min(temperature_2m) AS span FROM readings),
    steps AS (
        SELECT 'fixed' AS binning, 0.1::DOUBLE AS step
        UNION ALL
        SELECT 'nice', coalesce(min(digit * power) FILTER (span > 0 AND 20 * digit * power >= span), 1)
        FROM span, unnest([1, 2, 5]) d(digit), unnest([0.0001, 0.001, 0.01, 0.1, 1, 10]) p(power))
    SELECT binning, floor(temperature_2m::DOUBLE / step + 1e-9)::INT AS bin_no, step,
           bin_no * step AS lower_edge, count(*) AS reading_count
    FROM readings, steps GROUP BY ALL"""

PUBLISHED_READINGS = f"""
    SELECT city, timestamp, if(isfinite(t), t, NULL) AS temperature, if(isfinite(h), h, NULL) AS humidity,
           if(isfinite(s), s, NULL) AS pressure
    FROM ({_PARSED}) WHERE timestamp IS NOT NULL"""


def _json_number(field: str) -> str:
    path = f"payload, '$.{field}'"
    return f"""CASE WHEN json_type({path}) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                    THEN json_extract({path})::DOUBLE END AS {field}"""


REALTIME_READINGS = rf"""
    WITH objects AS MATERIALIZED (SELECT * FROM weather_messages WHERE json_valid(payload)),
    decoded AS (
        SELECT city, json_extract_string(payload, '$.timestamp') AS time_text,
               try_cast(time_text AS TIMESTAMP) AS timestamp,
               {_json_number("temperature")}, {_json_number("humidity")}, {_json_number("pressure")},
               msg_offset
        FROM objects)
    SELECT * EXCLUDE (time_text) FROM decoded
    WHERE city IS NOT NULL AND timestamp IS NOT NULL
      AND regexp_full_match(time_text, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d{{1,6}})?')
    QUALIFY msg_offset = max(msg_offset) OVER (PARTITION BY city, timestamp)"""

DASHBOARD_PANELS = f"""
    SELECT city, measure, count(value) AS value_count, avg(value) AS mean_value, min(value) AS min_value,
           max(value) AS max_value, first(value ORDER BY timestamp DESC) AS latest_value,
           first(value ORDER BY timestamp DESC) FILTER (value IS NOT NULL) AS current_value,
           max(timestamp) FILTER (value IS NOT NULL) AS current_at
    FROM ({REALTIME_READINGS})
    UNPIVOT INCLUDE NULLS (value FOR measure IN (temperature, humidity, pressure))
    GROUP BY city, measure"""

RECENT_READINGS = f"""
    SELECT city, (row_number() OVER (PARTITION BY city ORDER BY timestamp DESC))::INT AS recency,
           timestamp, temperature, humidity, pressure
    FROM ({REALTIME_READINGS}) QUALIFY recency <= 100"""
