"""DuckDB equivalents of the experience queries, run against views named after the source tables."""

from tablework.plans.experience.importance import CANDIDATE_FEATURES
from tablework.plans.gym.sql import BINNED_VALUES

MUTUAL_INFORMATION = f"""
    WITH categories AS (
        SELECT member_id, column_name AS feature, bin_no::VARCHAR AS category FROM ({BINNED_VALUES})
        UNION ALL
        SELECT member_id, feature, category
        FROM gym_members UNPIVOT (category FOR feature IN (gender, workout_type))),
    cells AS (
        SELECT feature, count(*) AS n, sum(n) OVER (PARTITION BY feature) AS total,
               sum(n) OVER (PARTITION BY feature, category) AS in_category,
               sum(n) OVER (PARTITION BY feature, experience_level) AS in_level
        FROM categories JOIN gym_members USING (member_id) WHERE experience_level IS NOT NULL
        GROUP BY feature, category, experience_level)
    SELECT feature, coalesce(sum(n), 0)::BIGINT AS member_count,
           coalesce(sum(n / total * ln(n * total / (in_category * in_level))), 0) AS mutual_information,
           (row_number() OVER (ORDER BY round(mutual_information, 9) DESC, feature))::INT AS place
    FROM unnest({list(CANDIDATE_FEATURES)}) f(feature) LEFT JOIN cells USING (feature) GROUP BY feature"""
