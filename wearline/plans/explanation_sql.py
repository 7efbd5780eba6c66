"""DuckDB reference queries for the jobs in `explanation`."""

from wearline.plans.scoring_sql import STANDARDISED_RECORDS

_SHAP_VALUES = f"""
SELECT record_id, idx, feature, z AS feature_value, coef * (z - background) AS shap_value,
       intercept + sum(coef * background) OVER (PARTITION BY record_id) AS base_value, coef
FROM (SELECT *, coalesce(avg(z) FILTER (fail_next_14d IN (0, 1)) OVER (PARTITION BY feature), 0) AS background
      FROM ({STANDARDISED_RECORDS}) JOIN scoring_records USING (record_id) WHERE model_name = 'baseline')
JOIN saved_models USING (model_name)
"""

ATTRIBUTIONS = f"SELECT record_id, feature, feature_value, shap_value, base_value FROM ({_SHAP_VALUES})"

HIGHEST_RISK_ATTRIBUTIONS = f"""
WITH explained AS MATERIALIZED ({_SHAP_VALUES})
SELECT record_id, idx, feature, feature_value, shap_value,
       row_number() OVER (ORDER BY abs(shap_value) DESC, idx DESC)::INT AS abs_rank
FROM explained
WHERE record_id = (SELECT record_id FROM explained GROUP BY record_id
                   ORDER BY sum(coef * feature_value ORDER BY idx) DESC, record_id LIMIT 1)
"""

MEAN_ATTRIBUTIONS = f"""
SELECT feature, avg(shap_value) AS mean_shap, avg(if(shap_value < 0, 0, shap_value)) AS mean_pos_shap,
       avg(if(shap_value > 0, 0, shap_value)) AS mean_neg_shap, avg((shap_value > 0)::INT) AS frac_positive,
       avg(abs(shap_value)) AS mean_abs_shap,
       row_number() OVER (ORDER BY round(abs(avg(shap_value)), 9) DESC, idx)::INT AS effect_rank
FROM (SELECT idx, feature FROM model_features WHERE model_name = 'baseline')
LEFT JOIN ({_SHAP_VALUES}) USING (idx, feature)
GROUP BY idx, feature
"""
