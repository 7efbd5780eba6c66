"""Streaming jobs for scoring requests, which a queue delivers at least once and in any order.

The queries are stateless. A file-based ID store deduplicates redelivered requests, however late they arrive.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wearline.functions.temporal import hour_start
from wearline.operators.columns import aggregate
from wearline.operators.model import SERVED_MODEL, RiskModel, predict
from wearline.session import cached, run_concurrently
from wearline.sources import requests
from wearline.sources.incremental import AppendTable, UpsertTable
from wearline.sources.models import load_model
from wearline.streaming.ledger import SeenIdStore
from wearline.streaming.runtime import (
    StreamingJob,
    StreamOptions,
    start_foreach_batch,
    read_landing_stream,
)

__all__ = ["score_stream", "stream_request_monitor"]

_HOURLY_COUNTS = {
    "n_requests": "count_if(status != 'ok' OR record_idx = 0)",
    "n_refused": "count_if(status != 'ok')",
    "n_records": "count(record_idx)",
    "n_alerts": "count_if(pred = 1)",
}


def score_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    model_dir: str,
    model_name: str = SERVED_MODEL,
    options: StreamOptions = StreamOptions(),
) -> StreamingJob:
    """Score requests as they arrive, each exactly once, into ``results``; refusals go to ``quarantine/requests``."""
    model = load_model(spark, model_dir, model_name)
    results_table = AppendTable(spark, f"{output_dir}/results")
    quarantine_table = AppendTable(spark, f"{output_dir}/quarantine/requests")

    def write_results(parsed_df: DataFrame, batch_id: int) -> None:
        results_table.append(requests.answer_requests(parsed_df, model), batch_id)
        results_table.compact(batch_id)

    def write_rejected(parsed_df: DataFrame, batch_id: int) -> None:
        quarantine_table.append(requests.get_rejected_requests(parsed_df), batch_id)

    requests_df = read_landing_stream(spark, landing_dir, "predict_requests", options)
    return StreamingJob(
        [
            _start_deduplicated_query(
                requests_df,
                model,
                [write_results, write_rejected],
                output_dir,
                "results",
                options,
            )
        ],
        results_table,
    )


def stream_request_monitor(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    *,
    model_dir: str,
    model_name: str = SERVED_MODEL,
    options: StreamOptions = StreamOptions(),
) -> StreamingJob:
    """Maintain ``hourly_requests``: request, rejection, scored record and alert counts, and mean risk per hour."""
    model = load_model(spark, model_dir, model_name)
    keys = ["hour_start"]
    merge_exprs = {name: f"sum({name})" for name in _HOURLY_COUNTS}
    merge_exprs["mean_proba"] = (
        "try_divide(sum(mean_proba * n_records), sum(n_records))"
    )
    hourly_table = UpsertTable(
        spark,
        f"{output_dir}/hourly_requests",
        keys,
        options.batches_per_snapshot,
        merge=merge_exprs,
    )

    def upsert_metrics(parsed_df: DataFrame, batch_id: int) -> None:
        scored_df = predict(
            requests.explode_request_records(parsed_df, model.features),
            model,
            "threshold",
        )
        with_hour_df = scored_df.selectExpr(
            "*", f"{hour_start('received_at')} AS hour_start"
        )
        agg_exprs = _HOURLY_COUNTS | {
            "mean_proba": "avg(if(status = 'ok', proba, NULL))"
        }
        hourly_table.upsert(aggregate(with_hour_df, keys, agg_exprs), batch_id)

    requests_df = read_landing_stream(spark, landing_dir, "predict_requests", options)
    return StreamingJob(
        [
            _start_deduplicated_query(
                requests_df,
                model,
                [upsert_metrics],
                output_dir,
                "hourly_requests",
                options,
            )
        ],
        hourly_table,
    )


def _start_deduplicated_query(
    requests_df: DataFrame,
    model: RiskModel,
    handlers: Sequence[Callable[[DataFrame, int], None]],
    output_dir: str,
    name: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Start a query that parses previously unseen requests and passes them to each handler with the batch ID."""
    spark = requests_df.sparkSession
    path = f"{output_dir}/ledgers/{name}"
    id_store = SeenIdStore(
        spark,
        path,
        requests.REQUEST_ID_COL,
        "received_at",
        options.batches_per_snapshot,
    )
    requests.allow_duplicate_json_keys(spark)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            requests.parse_requests(
                id_store.unseen(batch_df, batch_id), model.features, model.threshold
            )
        ) as parsed_df:
            run_concurrently(
                spark,
                *(
                    partial(handler, parsed_df, batch_id)
                    for handler in [*handlers, id_store.record]
                ),
            )

    return start_foreach_batch(requests_df, process_batch, output_dir, name, options)
