"""DuckDB SQL for the X-ray queries. Expects views with the same names as the source tables."""

from tablework.plans.xray.manifest import FINDINGS

_FINDINGS = f"unnest({list(FINDINGS)}) f(finding)"

_LABELED_SCORES = rf"""
    WITH lists AS MATERIALIZED (
        SELECT file_bytes FROM xray_files WHERE regexp_full_match(file_path, 'source/[^/]+/test_list\.txt'))
    SELECT image_index, finding, score, coalesce(contains(finding_labels, finding), false) AS truth
    FROM (SELECT *, unnest({list(FINDINGS)}) AS finding, unnest(scores) AS score FROM xray_entries
          WHERE image_index IN (SELECT unnest(string_split(decode(file_bytes), chr(10))) FROM lists)
            AND len(scores) = 14 AND len(list_filter(scores, lambda s: isfinite(s))) = 14)"""

LABEL_EVALUATION = f"""
    WITH ranked AS (
        SELECT *, count(*) FILTER (truth) OVER at_least / count(*) OVER at_least AS precision,
               count(*) FILTER (NOT truth) OVER (PARTITION BY finding ORDER BY score)
                   - count(*) FILTER (NOT truth) OVER (PARTITION BY finding, score) / 2 AS wins
        FROM ({_LABELED_SCORES}) WINDOW at_least AS (PARTITION BY finding ORDER BY score DESC))
    SELECT *, coalesce(avg(auc) OVER (), 0) AS mean_auc
    FROM (SELECT finding, count(score) AS image_count, count(*) FILTER (truth) AS positives,
                 positives / nullif(image_count, 0) AS prevalence,
                 avg(wins) FILTER (truth) / nullif(image_count - positives, 0) AS auc,
                 avg(precision) FILTER (truth) AS average_precision
          FROM {_FINDINGS} LEFT JOIN ranked USING (finding) GROUP BY finding)"""

_METRICS = """
    coalesce(count(*) FILTER (truth AND score >= 0.5) / nullif(count(*) FILTER (score >= 0.5), 0), 0) AS p,
    coalesce(count(*) FILTER (truth AND score >= 0.5) / nullif(count(*) FILTER (truth), 0), 0) AS r,
    coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (truth) AS n"""

CLASSIFICATION_REPORT = f"""
    WITH judged AS ({_LABELED_SCORES}),
    findings AS (SELECT finding, {_METRICS} FROM {_FINDINGS} LEFT JOIN judged USING (finding) GROUP BY finding),
    images AS (SELECT {_METRICS} FROM judged GROUP BY image_index),
    report AS (
        SELECT * FROM findings
        UNION ALL SELECT 'micro avg', {_METRICS} FROM judged
        UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM findings
        UNION ALL SELECT 'weighted avg', sum(p * n) / sum(n), sum(r * n) / sum(n), sum(f * n) / sum(n), sum(n)
                  FROM findings WHERE n > 0
        UNION ALL SELECT 'samples avg', avg(p), avg(r), avg(f), sum(n) FROM images)
    SELECT finding AS row_name, coalesce(p, 0) AS precision, coalesce(r, 0) AS recall, coalesce(f, 0) AS f1,
           coalesce(n, 0)::BIGINT AS support
    FROM report"""
