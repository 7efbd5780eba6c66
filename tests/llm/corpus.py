"""Helpers for building small test corpora. All texts are synthetic."""

import random

from wearline.operators.columns import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use internally for columns and lambda variables.
INTERNAL_COLUMN_NAMES = "key words hash start stop size spans span gap bytes digest node root count chars i x a.b".split()

_SYLLABLES = {
    "xa": "ka ki ko ta ti to ma mi mo ra".split(),
    "yo": "bre sche wend ulf gru zel öd ün pfe ls".split(),
}


def random_words(count, seed, lang="xa"):
    rng = random.Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 5)))
        for _ in range(count)
    ]


def sentences(count, seed, lang="xa", length=10):
    return [
        " ".join(random_words(length, f"{seed} {i}", lang)).capitalize() + "."
        for i in range(count)
    ]


def random_text(count, seed, lang="xa"):
    return " ".join(sentences(count, seed, lang))


def make_texts_df(spark, texts, schema="doc_id long, text string"):
    """Create a DataFrame from (id, text) tuples or plain texts, which use their zero-based index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return table(spark, rows, schema)


def table(spark, rows, schema):
    return create_small_df(spark, rows, schema).coalesce(3)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *(f"'mine' AS `{name}`" for name in INTERNAL_COLUMN_NAMES)
    )


def assert_conflicting_columns_preserved(rows):
    assert rows and all(
        row[name] == "mine" for row in rows for name in INTERNAL_COLUMN_NAMES
    )
