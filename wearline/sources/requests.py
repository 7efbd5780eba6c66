"""JSON scoring requests: ``{"threshold": 0.5, "records": [{"volt_mean_14d": 181.2, ...}, ...]}``.

The threshold and every feature are optional, numbers may come as strings, and unknown members are
ignored. Spark's JSON parser takes no number of over 1,000 digits and no nesting deeper than 1,000, so such
a body is 'bad_json'. All steps work alike on a table and on a stream.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from wearline.errors import SettingError
from wearline.functions.sql import array, literal, quoted
from wearline.functions.text import matches_type_pattern
from wearline.operators.columns import aggregate
from wearline.operators.model import DEFAULT_THRESHOLD, RiskModel, predict, with_message
from wearline.schema import SENSOR_FEATURES

REQUEST_ID_COL = "request_id"
RESULT_COLUMNS = [REQUEST_ID_COL, "record_idx", "proba", "threshold", "pred", "message"]

_ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def parse_requests(
    requests_df: DataFrame,
    features: Sequence[str] = SENSOR_FEATURES,
    default_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Deduplicate and parse requests, adding a ``status`` and, if it is 'ok', ``threshold`` and ``records``.

    The rejection reasons, in order of precedence, are 'bad_json', 'bad_records', 'bad_value', 'bad_threshold' and
    'empty_records'. A rejected request keeps its ``body``. Each record is an array of feature values.
    """
    allow_duplicate_json_keys(requests_df.sparkSession)
    # Spark stops parsing after the first JSON value. Wrap the body in an array, followed by its own hash,
    # to detect trailing content.
    wrapped_df = requests_df.dropDuplicates([REQUEST_ID_COL]).selectExpr(
        REQUEST_ID_COL,
        "received_at",
        "body",
        "try_parse_json('[' || body || ',' || xxhash64(body) || ']') AS document",
    )
    records_schema = (
        f"array<struct<{', '.join(f'{quoted(name)}: variant' for name in features)}>>"
    )
    values_expr = array(
        _parse_number_expr(f"record.{quoted(name)}") for name in features
    )
    parsed_df = wrapped_df.selectExpr(
        "* EXCEPT (document)",
        """try_variant_get(document, '$[1]', 'bigint') <=> xxhash64(body)
           AND try_variant_get(document, '$[0]', 'struct<threshold: variant>') IS NOT NULL AS is_object""",
        f"""transform(try_variant_get(document, '$[0].records', {literal(records_schema)}),
                      record -> if(record IS NULL, NULL, {values_expr})) AS records""",
        _parse_number_expr("variant_get(document, '$[0].threshold')") + " AS threshold",
    )
    status_expr = """CASE WHEN NOT is_object THEN 'bad_json'
                     WHEN flatten(records) IS NULL THEN 'bad_records'
                     WHEN array_contains(flatten(records), double('nan')) THEN 'bad_value'
                     WHEN threshold < 0 OR threshold > 1 OR isnan(threshold) THEN 'bad_threshold'
                     WHEN size(records) = 0 THEN 'empty_records' ELSE 'ok' END"""
    return parsed_df.selectExpr("*", f"{status_expr} AS status").selectExpr(
        REQUEST_ID_COL,
        "received_at",
        "status",
        f"if(status = 'ok', coalesce(threshold, {literal(default_threshold)}), NULL) AS threshold",
        "if(status = 'ok', records, NULL) AS records",
        "if(status = 'ok', NULL, body) AS body",
    )


def allow_duplicate_json_keys(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value. Spark exposes this only as a session-level setting."""
    if spark.conf.get(_ALLOW_DUPLICATE_KEYS_CONF, "true").lower() != "true":
        raise SettingError(
            f"Valid requests would be refused while {_ALLOW_DUPLICATE_KEYS_CONF} is false"
        )
    spark.conf.set(_ALLOW_DUPLICATE_KEYS_CONF, "true")


def _parse_number_expr(field: str) -> str:
    """Build a SQL expression that parses a variant field as a double.

    Missing and null fields yield null. Non-numeric values yield NaN, a safe sentinel because JSON cannot represent it.
    """
    is_numeric = f"{matches_type_pattern(f'string({field})', 'double')} OR schema_of_variant({field}) = 'DOUBLE'"
    return f"""CASE WHEN {field} IS NULL OR is_variant_null({field}) THEN NULL
                    WHEN {is_numeric} THEN double({field}) ELSE double('nan') END"""


def get_rejected_requests(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected requests with their ``reason`` and body."""
    return parsed_df.where("status != 'ok'").selectExpr(
        REQUEST_ID_COL, "received_at", "status AS reason", "body"
    )


def explode_request_records(
    parsed_df: DataFrame, features: Sequence[str] = SENSOR_FEATURES
) -> DataFrame:
    """Return one row per record with a zero-based ``record_idx``. A rejected request gets one row with a null index."""
    exploded_df = parsed_df.selectExpr(
        "* EXCEPT (records, body)", "posexplode_outer(records) AS (record_idx, record)"
    )
    feature_exprs = [
        f"record[{idx}] AS {quoted(name)}" for idx, name in enumerate(features)
    ]
    return exploded_df.selectExpr("* EXCEPT (record)", *feature_exprs)


def answer_requests(
    parsed_df: DataFrame, model: RiskModel, features: Sequence[str] | None = None
) -> DataFrame:
    """Score each record of the valid requests, which must have been parsed with `features` (default: the model's)."""
    records_df = explode_request_records(parsed_df, features or model.features).where(
        "record_idx IS NOT NULL"
    )
    return with_message(predict(records_df, model, "threshold")).selectExpr(
        *RESULT_COLUMNS
    )


def build_responses(results_df: DataFrame) -> DataFrame:
    """Collect each request's ``results`` in record order. They came from a single body, so they fit in one row."""
    sorted_results = "sort_array(collect_list(struct(record_idx, struct(proba, pred, message) AS result))).result"
    return aggregate(results_df, [REQUEST_ID_COL], {"results": sorted_results})
