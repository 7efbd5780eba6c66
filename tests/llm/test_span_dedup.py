import random

from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    random_text,
    sentences,
    make_texts_df,
    with_conflicting_columns,
    random_words,
)
from tests.support import column
from wearline.llm.jobs import texts_without_repeats
from wearline.llm.span_dedup import SpanRule, remove_duplicate_spans, deduplicate_spans


def brute_force_span_dedup(documents, rule):
    """Remove previously seen sentence spans that meet the rule's thresholds, checking spans of every length."""
    seen = set()
    for doc_sentences in documents:
        removed = set()
        for start in range(len(doc_sentences)):
            for stop in range(start + 1, len(doc_sentences) + 1):
                span = tuple(doc_sentences[start:stop])
                n_words = len(" ".join(doc_sentences[start:stop]).split())
                if span in seen and (
                    n_words >= rule.long_words
                    or (len(span) >= rule.sentences and n_words >= rule.min_words)
                ):
                    removed.update(range(start, stop))
                seen.add(span)
        yield " ".join(
            sentence
            for index, sentence in enumerate(doc_sentences)
            if index not in removed
        )


def collect_deduplicated_texts(spark, texts, rule=SpanRule()):
    return column(
        remove_duplicate_spans(make_texts_df(spark, texts), rule), "text", "doc_id"
    )


def test_removed_sentences_match_brute_force_for_all_span_lengths(spark):
    rng = random.Random(3)
    rule = SpanRule(sentences=3, min_words=8, long_words=14)
    sentence_pool = [
        sentences(1, seed, length=length)[0]
        for seed, length in enumerate([1, 1, 2, 3, 4, 6, 9, 15])
    ]
    documents = [rng.choices(sentence_pool, k=rng.randrange(15)) for _ in range(60)]
    actual = collect_deduplicated_texts(spark, list(map(" ".join, documents)), rule)
    assert [text.strip() for text in actual] == list(
        brute_force_span_dedup(documents, rule)
    )


def test_keeps_first_occurrence_and_preserves_surrounding_bytes(spark):
    passage = random_text(6, "passage", "yo")
    unpunctuated = " ".join(random_words(51, "list"))
    texts = [
        f"Début.\n{passage}\n{unpunctuated}",
        f"  Süß! {passage.replace(' ', '  ').replace('s', 'S')}\n终。",
        f"Top\n{unpunctuated}\nBottom",
        "Yes. No. Maybe. Yes. No. Maybe.",
    ]
    assert collect_deduplicated_texts(spark, texts) == [
        texts[0],
        "  Süß! \n终。",
        "Top\nBottom",
        texts[3],
    ]


def test_deduplicates_long_passages_regardless_of_sentence_alignment(spark):
    rng, passages, texts = random.Random(5), [], []
    for i in range(200):
        weighted_delimiters = ["", ".", "\n"], [rng.choice([3, 15, 40, 1000]), 1, 0.2]
        passages.append(
            " ".join(
                word + rng.choices(*weighted_delimiters)[0]
                for word in random_words(51, f"passage{i}")
            )
        )
        for copy in range(2):
            before, after = (
                [f"{side}{i}.{copy}.{n}" for n in range(rng.randrange(70))]
                for side in "<>"
            )
            texts.append(" ".join([*before, passages[-1], *after]))
    actual = collect_deduplicated_texts(spark, texts)
    assert actual[::2] == texts[::2]
    for passage, text, deduplicated in zip(passages, texts[1::2], actual[1::2]):
        before, after = text.split(passage)
        assert deduplicated.startswith(before) and deduplicated.endswith(after.lstrip())
        assert len(deduplicated.split()) <= len(text.split()) - 20


def test_keeps_short_quotation_inside_long_sentence(spark):
    texts = [
        " ".join(
            [
                *random_words(80, f"a{n}"),
                f"<{n}",
                *random_words(39, "q"),
                f">{n}",
                *random_words(80, f"b{n}"),
            ]
        )
        for n in range(9)
    ]
    assert collect_deduplicated_texts(spark, texts) == texts


def test_repeated_word_run_is_shortened_independently_of_partitioning(spark):
    docs = make_texts_df(
        spark, [f"Start{n} {f'ha{n} ' * (300 + n)}end" for n in range(12)]
    )
    single_partition, multi_partition = (
        column(remove_duplicate_spans(docs.repartition(n)), "text", "doc_id")
        for n in (1, 5)
    )
    assert single_partition == multi_partition and all(
        3 <= len(text.split()) < 40 for text in single_partition
    )


def test_handles_duplicate_null_blank_and_long_rows(spark):
    passage = random_text(3, "passage")
    long_text = random_text(20_000, "long")
    rows = [
        (2, passage),
        (2, passage),
        (None, passage),
        (3, f"{long_text} {passage}"),
        (4, None),
        (5, ""),
        (6, " \n"),
    ]
    docs = with_conflicting_columns(make_texts_df(spark, rows))
    actual = remove_duplicate_spans(docs).orderBy("doc_id").collect()
    assert [row.text for row in actual] == [
        "",
        passage,
        passage,
        f"{long_text} ",
        None,
        "",
        " \n",
    ]
    assert [row.removed_bytes for row in actual] == [
        len(passage),
        0,
        0,
        len(passage),
        0,
        0,
        0,
    ]
    assert_conflicting_columns_preserved(actual)
    deduplicated_df = deduplicate_spans(docs)
    assert deduplicated_df.columns == docs.columns and column(
        deduplicated_df, "doc_id", "doc_id"
    ) == [2, 2, 3, 4, 5, 6]


def test_removes_same_spans_from_every_copy_of_heavily_duplicated_row(spark):
    first = random_text(5, "first")
    second = random_text(4, "second")
    unique_text = random_text(3, "own")
    rows = [(1, first), (2, second), *[(3, f"{first} {unique_text} {second}")] * 2_000]
    result_df = remove_duplicate_spans(make_texts_df(spark, rows)).selectExpr(
        "text", "size(removed_spans) AS n_cuts"
    )
    counts = result_df.groupBy("text", "n_cuts").count().collect()
    assert set(counts) == {(first, 0, 1), (second, 0, 1), (f"{unique_text} ", 2, 2_000)}


def test_removes_duplicate_cjk_passage_but_keeps_short_common_phrase(spark):
    rng = random.Random(9)

    def random_cjk_text(n_sentences, length=35):
        return "".join(
            "".join(map(chr, rng.sample(range(0x4E00, 0xA000), length))) + "。"
            for _ in range(n_sentences)
        )

    passage = random_cjk_text(15)
    greeting = random_cjk_text(3, 4)
    unique_parts = [(random_cjk_text(3), random_cjk_text(3)) for _ in range(3)]
    texts = [greeting + before + passage + after for before, after in unique_parts]
    actual = column(
        remove_duplicate_spans(make_texts_df(spark, texts)), "text", "doc_id"
    )
    assert actual == [
        texts[0],
        *(greeting + before + after for before, after in unique_parts[1:]),
    ]


def test_keeps_passage_once_across_duplicate_ids_and_handles_empty_input(
    spark, tmp_path
):
    passage = random_text(4, "shared")
    docs = make_texts_df(
        spark, [(1, f"{random_text(3, seed)} {passage}") for seed in "ab"]
    )
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    result_df = texts_without_repeats(spark, str(tmp_path)).orderBy("removed_bytes")
    assert result_df.columns == ["doc_id", "text", "n_removed_spans", "removed_bytes"]
    assert [(passage in row.text, *row[2:]) for row in result_df.collect()] == [
        (True, 0, 0),
        (False, 1, len(passage)),
    ]
    assert remove_duplicate_spans(docs.limit(0)).isEmpty()
