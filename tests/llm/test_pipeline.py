import pytest

import corpus_pipeline
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    assert_conflicting_columns_preserved,
    random_text,
    table,
    with_conflicting_columns,
    random_words,
)
from wearline.llm.frames import materialize

ITEM = " ".join(random_words(15, "item"))
PASSAGE = random_text(6, "passage")
ORIGINAL = random_text(30, "original")
TEXTS = {
    **{doc_id: random_text(20, doc_id) for doc_id in range(10)},
    10: ORIGINAL,
    11: ORIGINAL,
    12: ORIGINAL.replace(" ", " kato ", 1),
    20: f"{random_text(20, 'a')}\n{PASSAGE}",
    21: f"{PASSAGE}\n{random_text(20, 'b')}",
    30: f"{random_text(5, 'c')} {ITEM}",
    31: f"{random_text(10_000, 'd')} {ITEM}",
    **{40: None, 41: "", 42: "123 456", 43: "Совсем другой язык"},
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [
        (
            doc_id,
            text,
            "xa" if doc_id < 10 else None,
            "ab"[doc_id % 2] if doc_id else None,
            len(text or ""),
        )
        for doc_id, text in TEXTS.items()
    ]
    return with_conflicting_columns(table(spark, [*rows, rows[1]], DOCUMENTS_SCHEMA))


@pytest.fixture
def folder(spark, tmp_path):
    table(spark, [(1, ITEM)], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    return str(tmp_path)


def test_each_stage_takes_effect_and_preserves_clean_documents(spark, docs, folder):
    removed_ids_by_stage = {
        "language_id": {40, 41, 42, 43},
        "near_duplicates": {11, 12},
        "decontamination": {30},
    }
    *cleaning_stages, (_, mix_stage) = corpus_pipeline.STAGES
    expected, current_df = dict(TEXTS), docs
    for name, stage in cleaning_stages:
        current_df = materialize(stage(spark, current_df, folder))
        expected = {
            doc_id: text
            for doc_id, text in expected.items()
            if doc_id not in removed_ids_by_stage.get(name, ())
        }
        if name == "substring_dedup":
            expected[21] = random_text(20, "b")
        assert current_df.dtypes == docs.dtypes
        assert dict(current_df.select("doc_id", "text").collect()) == expected
    assert current_df.count() == len(expected)

    mixed = mix_stage(spark, current_df, folder).collect()
    total_words = sum(len(text.split()) for text in expected.values())
    assert sum(len(row.text.split()) for row in mixed) == pytest.approx(
        total_words, rel=0.001
    )
    assert all(
        row.text in expected[row.doc_id] and row.n_chars == len(row.text)
        for row in mixed
    )
    assert_conflicting_columns_preserved(mixed)


def test_empty_input_produces_empty_output(spark, docs, folder):
    docs.limit(0).write.parquet(f"{folder}/documents.parquet")
    assert corpus_pipeline.run_pipeline(spark, folder).isEmpty()
