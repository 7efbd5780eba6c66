"""DuckDB reference queries for the jobs in `pipelines`."""

from wearline.plans.scoring_sql import RECORD_SCORES

PREDICTIONS_BY_MODEL = f"SELECT record_id, model_name, proba, (proba >= 0.393)::INT AS pred FROM ({RECORD_SCORES})"
