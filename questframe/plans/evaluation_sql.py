"""DuckDB reference SQL for the model evaluation queries."""

_CLASSIFICATION_CTES = """
cases AS (SELECT * FROM prediction_log WHERE actual_class IS NOT NULL AND predicted_class IS NOT NULL),
labels AS (SELECT DISTINCT model_name, unnest([actual_class, predicted_class]) AS label FROM cases)"""


def _ratio_or_zero(numerator: str, denominator: str) -> str:
    return (
        f"CASE WHEN {denominator} = 0 THEN 0 ELSE ({numerator}) / ({denominator}) END"
    )


CONFUSION_MATRIX = f"""
WITH {_CLASSIFICATION_CTES}
SELECT model_name, a.label AS actual_class, p.label AS predicted_class,
       count(*) FILTER (cases.actual_class = a.label AND cases.predicted_class = p.label) AS cases
FROM labels a JOIN labels p USING (model_name) JOIN cases USING (model_name) GROUP BY 1, 2, 3"""

CLASSIFICATION_REPORT = f"""
WITH {_CLASSIFICATION_CTES},
counts AS (
    SELECT model_name, label, count(*) FILTER (actual_class = label) AS support,
           count(*) FILTER (predicted_class = label) AS claims,
           count(*) FILTER (actual_class = label AND predicted_class = label) AS hits,
           avg((actual_class = predicted_class)::INT) AS accuracy
    FROM labels JOIN cases USING (model_name) GROUP BY ALL),
classes AS (
    SELECT model_name, 'class' AS row_kind, label, {_ratio_or_zero("hits", "claims")} AS precision,
           {_ratio_or_zero("hits", "support")} AS recall, {_ratio_or_zero("2 * precision * recall", "precision + recall")} AS f1,
           support, accuracy
    FROM counts)
FROM classes
UNION ALL SELECT model_name, 'macro', '', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name
UNION ALL SELECT model_name, 'weighted', '', weighted_avg(precision, support), weighted_avg(recall, support),
                 weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY model_name"""

CLASSIFICATION_SCORES = f"""
WITH cases AS (
    SELECT model_name, actual_flag AS y, flag_score AS p,
           rank() OVER (PARTITION BY model_name ORDER BY p)
               + (count(*) OVER (PARTITION BY model_name, p) - 1) / 2 AS place
    FROM prediction_log WHERE y IN (0, 1) AND isfinite(p) AND p BETWEEN 0 AND 1),
counts AS (
    SELECT model_name, count(*) AS cases, count(*) FILTER (y = 1 AND p > 0.5) AS tp,
           count(*) FILTER (y = 0 AND p > 0.5) AS fp, count(*) FILTER (y = 1 AND p <= 0.5) AS fn,
           count(*) FILTER (y = 0 AND p <= 0.5) AS tn, sum(place) FILTER (y = 1) AS places,
           avg(ln(greatest(CASE WHEN y = 1 THEN p ELSE 1 - p END, 1e-15))) AS neg_log_loss,
           -avg((p - y) ** 2) AS neg_brier_score
    FROM cases GROUP BY model_name),
tags AS (
    SELECT model_name, avg({_ratio_or_zero("2 * len(list_intersect(a, b))", "len(a) + len(b)")}) AS f1_samples
    FROM (SELECT model_name, list_distinct(actual_tags) AS a, list_distinct(predicted_tags) AS b FROM prediction_log)
    GROUP BY model_name)
SELECT model_name, coalesce(cases, 0) AS n, (tp + tn) / cases AS accuracy, {_ratio_or_zero("tp", "tp + fp")} AS precision,
       {_ratio_or_zero("tp", "tp + fn")} AS recall, {_ratio_or_zero("2 * tp", "2 * tp + fp + fn")} AS f1,
       {_ratio_or_zero("tp", "tp + fp + fn")} AS jaccard,
       (f1 * (tp + fn) + {_ratio_or_zero("2 * tn", "2 * tn + fp + fn")} * (tn + fp)) / cases AS f1_weighted,
       neg_log_loss, neg_brier_score,
       (places - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (tn + fp), 0) AS roc_auc, f1_samples
FROM tags LEFT JOIN counts USING (model_name)"""

CLUSTERING_SCORES = """
WITH cells AS (
    SELECT model_name, actual_class, cluster_no, count(*) AS size FROM prediction_log
    WHERE actual_class IS NOT NULL AND cluster_no IS NOT NULL GROUP BY ALL),
classes AS (SELECT model_name, actual_class, sum(size)::BIGINT AS a,
                   (sum(a) OVER (PARTITION BY model_name))::BIGINT AS n
            FROM cells GROUP BY 1, 2),
clusters AS (SELECT model_name, cluster_no, sum(size)::BIGINT AS b, (sum(b) OVER (PARTITION BY model_name))::BIGINT AS n
             FROM cells GROUP BY 1, 2),
by_class AS (SELECT model_name, sum(a / n * ln(n / a)) AS ha, sum(a * (a - 1) / 2) AS pa FROM classes GROUP BY 1),
by_cluster AS (SELECT model_name, sum(b / n * ln(n / b)) AS hb, sum(b * (b - 1) / 2) AS pb FROM clusters GROUP BY 1),
joint AS (
    SELECT model_name, n, sum(size / n * ln(n * size / (a * b))) AS mi, sum(size * (size - 1) / 2) AS shared
    FROM cells JOIN classes USING (model_name, actual_class) JOIN clusters USING (model_name, cluster_no, n)
    GROUP BY ALL),
chance AS (
    SELECT model_name, sum(k / n * ln(n * k / (a * b)) * exp(
        lgamma(a + 1) + lgamma(b + 1) + lgamma(n - a + 1) + lgamma(n - b + 1) - lgamma(n + 1) - lgamma(k + 1)
        - lgamma(a - k + 1) - lgamma(b - k + 1) - lgamma(n - a - b + k + 1))) AS expected
    FROM (SELECT *, unnest(generate_series(greatest(1, a + b - n), least(a, b))) AS k
          FROM classes JOIN clusters USING (model_name, n))
    GROUP BY 1)
SELECT model_name, n, mi AS mutual_info, mi / nullif((ha + hb) / 2, 0) AS normalized_mutual_info,
       CASE WHEN (ha + hb) / 2 - expected > 1e-12 THEN (mi - expected) / ((ha + hb) / 2 - expected) END
           AS adjusted_mutual_info,
       mi / nullif(ha, 0) AS homogeneity, mi / nullif(hb, 0) AS completeness,
       2 * homogeneity * completeness / nullif(homogeneity + completeness, 0) AS v_measure,
       (shared * n * (n - 1) / 2 - pa * pb) / nullif((pa + pb) * n * (n - 1) / 4 - pa * pb, 0) AS adjusted_rand,
       shared / nullif(sqrt(pa * pb), 0) AS fowlkes_mallows
FROM joint JOIN by_class USING (model_name) JOIN by_cluster USING (model_name) JOIN chance USING (model_name)"""

REGRESSION_SCORES = """
SELECT model_name, count(*) AS n, CASE WHEN min(y) < max(y) THEN 1 - var_pop(e) / var_pop(y) END AS explained_variance,
       CASE WHEN min(y) < max(y) THEN 1 - avg(e * e) / var_pop(y) END AS r2, max(abs(e)) AS max_error,
       -avg(abs(e)) AS neg_mean_absolute_error, -avg(e * e) AS neg_mean_squared_error,
       -sqrt(avg(e * e)) AS neg_root_mean_squared_error, -median(abs(e)) AS neg_median_absolute_error,
       CASE WHEN min(y) >= 0 AND min(p) > 0
            THEN -2 * avg(CASE WHEN y > 0 AND p > 0 THEN y * ln(y / p) ELSE 0 END - y + p) END
           AS neg_mean_poisson_deviance,
       CASE WHEN min(y) > 0 AND min(p) > 0
            THEN -2 * avg(CASE WHEN y > 0 AND p > 0 THEN ln(p / y) + y / p - 1 END) END AS neg_mean_gamma_deviance
FROM (SELECT model_name, actual_hours AS y, predicted_hours AS p, y - p AS e FROM prediction_log
      WHERE isfinite(y) AND isfinite(p))
GROUP BY model_name"""
