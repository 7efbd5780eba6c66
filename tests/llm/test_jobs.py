"""Tests for the jobs on full and empty tables."""

import os
import zlib

import pandas as pd
import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_rows, run_sql
from wearline.errors import MissingInputError
from wearline.llm import jobs, jobs_sql

EQUIVALENT_SQL = {
    jobs.benchmark_contamination: jobs_sql.CONTAMINATION,
    jobs.document_likelihoods: jobs_sql.WORD_COUNT_SCORES,
    jobs.license_findings: jobs_sql.KEY_PHRASE_POSITIONS,
    jobs.archive_round_trip: jobs_sql.ARCHIVED_RECORDS,
    jobs.nearest_embeddings: jobs_sql.TOP_INNER_PRODUCTS,
    jobs.source_mix_usage: jobs_sql.SOURCE_SIZES,
    jobs.url_verdicts: jobs_sql.MATCHING_URL_RULES,
    jobs.near_duplicate_components: jobs_sql.JACCARD_COMPONENTS,
}


@pytest.fixture(scope="module", params=["whole", "empty"])
def corpus_dir(request, tmp_path_factory, medium_dir):
    """Write the input tables, precomputing ``held_out`` on the documents because DuckDB has no CRC-32 function."""
    output_dir = tmp_path_factory.mktemp(request.param)
    for name in jobs.REQUIRED_COLUMNS:
        table = pq.read_table(f"{medium_dir}/{name}.parquet")
        if name == "documents":
            held_out = [
                zlib.crc32(str(doc_id).encode()) % 10 == 0
                for doc_id in table["doc_id"].to_pylist()
            ]
            table = table.append_column("held_out", [held_out])
        pq.write_table(
            table if request.param == "whole" else table[:0],
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


@pytest.mark.parametrize("job", EQUIVALENT_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, corpus_dir, job):
    if job is jobs.document_likelihoods and "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a SentencePiece file in TOKENIZER_DIR")
    expected = run_sql(corpus_dir, EQUIVALENT_SQL[job])
    assert_same_rows(job(spark, corpus_dir).select(expected.column_names), expected)


def test_language_predictions_are_accurate_on_held_out_docs(spark, medium_dir):
    predictions = jobs.language_predictions(spark, medium_dir).toPandas()
    held_out = predictions[predictions.held_out].merge(
        pd.read_parquet(f"{medium_dir}/documents.parquet")
    )
    assert (
        0.15 < len(held_out) / len(predictions) < 0.25
        and (held_out.lang == held_out.lang_pred).mean() > 0.98
    )


def test_missing_input_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingInputError, match="'documents' is not in"):
        jobs.texts_without_repeats(spark, str(tmp_path))
