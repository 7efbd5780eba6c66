"""DuckDB reference queries for the jobs in `evaluation` that compute exact results."""

from wearline.plans.preparation_sql import SPLIT_BY_TIME
from wearline.plans.scoring_sql import RECORD_SCORES

_SCORES = f"""
scores AS MATERIALIZED (
    SELECT model_name, record_id, proba, fail_next_14d AS y
    FROM ({RECORD_SCORES}) JOIN scoring_records USING (record_id) WHERE fail_next_14d IN (0, 1)),
served AS (FROM scores WHERE model_name = 'baseline')
"""

_CLASS_SIZES = "count(*) FILTER (y = 1) AS n_pos, count(*) FILTER (y = 0) AS n_neg"

CONFUSION_COUNTS = """count(*) FILTER (y = 0 AND NOT flagged) AS tn, count(*) FILTER (y = 0 AND flagged) AS fp,
    count(*) FILTER (y = 1 AND NOT flagged) AS fn, count(*) FILTER (y = 1 AND flagged) AS tp"""


def auc_sql(table: str, group_col: str) -> str:
    """Build a query for ROC AUC per group, using the mean rank of the positives (Mann-Whitney U)."""
    return f"""
    SELECT {group_col}, {_CLASS_SIZES}, (avg(midrank) FILTER (y = 1) - (n_pos + 1) / 2) / nullif(n_neg, 0) AS auc
    FROM (SELECT *, rank() OVER (PARTITION BY {group_col} ORDER BY proba)
                    + (count(*) OVER (PARTITION BY {group_col}, proba) - 1) / 2 AS midrank FROM {table})
    GROUP BY {group_col}
    """


def _best_thresholds_sql(table: str, group_col: str, n_bins: int) -> str:
    return f"""
    SELECT {group_col}, {n_bins} AS n_bins, threshold, {CONFUSION_COUNTS},
           tp / greatest(tp + fn, 1) AS tpr, fp / greatest(fp + tn, 1) AS fpr, tpr - fpr AS ks
    FROM (SELECT *, proba >= threshold - 1e-12 AS flagged
          FROM {table}
          JOIN (SELECT DISTINCT {group_col},
              unnest(quantile_cont(proba, [k / {n_bins} FOR k IN range({n_bins} + 1)])) AS threshold
                FROM {table} GROUP BY {group_col}) USING ({group_col}))
    GROUP BY {group_col}, threshold
    QUALIFY row_number() OVER (PARTITION BY {group_col} ORDER BY round(ks, 13) DESC, threshold) = 1
    """


AREA_UNDER_ROC = f"WITH {_SCORES} {auc_sql('saved_models LEFT JOIN scores USING (model_name)', 'model_name')}"

CLASS_SEPARATION = f"""
WITH {_SCORES}
SELECT model_name, {_CLASS_SIZES},
       if(max(proba) - min(proba) <= 1e-8 + 1e-5 * min(proba), 0, coalesce(max(abs(gap)), 0)) AS ks
FROM saved_models
LEFT JOIN (SELECT *, sum(y) OVER upwards / nullif(sum(y) OVER whole, 0)
                     - sum(1 - y) OVER upwards / nullif(sum(1 - y) OVER whole, 0) AS gap
           FROM scores WINDOW whole AS (PARTITION BY model_name), upwards AS (PARTITION BY model_name ORDER BY proba))
    USING (model_name)
GROUP BY model_name
"""

AVERAGE_PRECISION = f"""
WITH {_SCORES}
SELECT model_name, count(*) FILTER (y = 1) AS n_pos, coalesce(avg(share) FILTER (y = 1), 0) AS ap
FROM saved_models
LEFT JOIN (SELECT *, avg(y) OVER (PARTITION BY model_name ORDER BY proba DESC) AS share FROM scores) USING (model_name)
GROUP BY model_name
"""

ROC_POINTS = f"""
WITH {_SCORES}
SELECT *, tp / nullif(max(tp) OVER (), 0) AS tpr, fp / nullif(max(fp) OVER (), 0) AS fpr
FROM (SELECT DISTINCT dense_rank() OVER downwards AS point, proba AS threshold,
             (sum(y) OVER downwards)::BIGINT AS tp, (sum(1 - y) OVER downwards)::BIGINT AS fp
      FROM served WINDOW downwards AS (ORDER BY proba DESC)
      UNION ALL SELECT 0, NULL, 0, 0)
"""

KS_POINTS = f"""
WITH {_SCORES}
SELECT DISTINCT dense_rank() OVER upwards AS point, proba,
       sum(y) OVER upwards / greatest(sum(y) OVER (), 1) AS cum_pos,
       sum(1 - y) OVER upwards / greatest(sum(1 - y) OVER (), 1) AS cum_neg
FROM served WINDOW upwards AS (ORDER BY proba)
"""

BEST_THRESHOLDS = f"""
WITH {_SCORES}
SELECT model_name, n_bins, threshold, ks, tpr, fpr
FROM (({_best_thresholds_sql("scores", "model_name", 200)}) UNION ALL ({_best_thresholds_sql("scores", "model_name", 400)}))
"""

CONFUSION_METRICS = f"""
WITH {_SCORES}
SELECT model_name, {CONFUSION_COUNTS}, tp / greatest(tp + fp, 1) AS precision, tp / greatest(tp + fn, 1) AS recall,
       2 * tp / greatest(2 * tp + fp + fn, 1) AS f1
FROM saved_models LEFT JOIN (SELECT *, proba >= 0.393 AS flagged FROM scores) USING (model_name)
GROUP BY model_name
"""

PER_CLASS_REPORT = f"""
WITH {_SCORES},
predicted AS (SELECT y, (proba >= 0.393)::INT AS pred FROM served),
per_class AS (
    SELECT class::VARCHAR AS entry, p AS precision, r AS recall, coalesce(2 * p * r / nullif(p + r, 0), 0) AS f1,
           support
    FROM (SELECT class, coalesce((SELECT avg((y = pred)::INT) FROM predicted WHERE pred = class), 0) AS p,
                 coalesce((SELECT avg((y = pred)::INT) FROM predicted WHERE y = class), 0) AS r,
                 (SELECT count(*) FROM predicted WHERE y = class) AS support
          FROM (VALUES (0), (1)) AS classes(class)))
FROM per_class
UNION ALL SELECT 'accuracy', NULL, NULL, coalesce(avg((y = pred)::INT), 0), count(*) FROM predicted
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT FROM per_class
UNION ALL SELECT 'weighted avg', sum(COLUMNS('precision|recall|f1') * support) / greatest(sum(support), 1),
                 sum(support)::BIGINT FROM per_class
"""

METRICS_BY_PERIOD = f"""
WITH {_SCORES},
periods AS MATERIALIZED (SELECT split, proba, y FROM served JOIN ({SPLIT_BY_TIME}) USING (record_id)),
measured AS (
    SELECT *, split = 'train' AS train, split = 'test' AS test
    FROM ({auc_sql("periods", "split")}) JOIN ({_best_thresholds_sql("periods", "split", 200)}) USING (split))
SELECT coalesce(max(n_pos + n_neg) FILTER (train), 0) AS n_train,
       coalesce(max(n_pos + n_neg) FILTER (test), 0) AS n_test,
       (SELECT count(*)::INT FROM model_features WHERE model_name = 'baseline') AS n_features,
       max(auc) FILTER (train) AS auc_train, max(auc) FILTER (test) AS auc_test,
       max(ks) FILTER (train) AS ks_train, max(ks) FILTER (test) AS ks_test,
       max(threshold) FILTER (train) AS thr_ks_train, max(threshold) FILTER (test) AS thr_ks_test,
       coalesce(max(tp / greatest(tp + fp, 1)) FILTER (test), 0) AS precision_test,
       coalesce(max(tpr) FILTER (test), 0) AS recall_test,
       coalesce(max(2 * tp / greatest(2 * tp + fp + fn, 1)) FILTER (test), 0) AS f1_test,
       coalesce(max(COLUMNS('^(tn|fp|fn|tp)$')) FILTER (test), 0)
FROM measured
"""
