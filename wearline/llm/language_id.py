"""Language identification with rank-order n-gram profiles (Cavnar and Trenkle, 1994).

A profile lists the most frequent character n-grams of length one to three. A text is assigned the language whose
profile has the smallest out-of-place distance to its own. Training is a single pass that aggregates partial
counts; prediction needs no shuffle.

A text's score against its own language depends on the size of the script and the length of the text. The threshold
for rejecting a text as none of the known languages is therefore also fitted, from the scores of all labelled texts.

Edge cases: a null text, or one with no letters, is `UNDETERMINED` with score 0, as is every text if no language was
fitted. Training ignores rows with a null text or language and counts every duplicate row. N-gram frequency ties
are broken by length (shortest first) and then by code point; language ties are broken by name. Very long texts are
processed in chunks, not truncated. Empty input gives empty output. Added columns overwrite input columns of the
same name.
"""

import sys
import unicodedata
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import cache, partial

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wearline.errors import TrainingError
from wearline.llm.frames import FACTS
from wearline.llm.kernels.profiles import closeness, count_by_language

UNDETERMINED = "und"

_TOP_NGRAMS = 300
_NUM_LENGTH_BUCKETS = 64
_HAS_LETTER = r"(text RLIKE r'\p{L}') IS TRUE"

# The profiles are serialised with every task, so the number of languages is capped.
_MAX_LANGUAGES = 500

# A threshold is at most this fraction of the median score, and at least this many deviations below the median.
_THRESHOLD_RATIO = 0.6
_THRESHOLD_DEVIATIONS = 6


@dataclass(frozen=True)
class LanguageProfiles:
    """Fitted n-gram profiles and rejection thresholds.

    `ranks` holds the rank (less than `size`) of each of the sorted `grams` in each of the `languages`, or -1 if absent.

    `floors` maps (language, length bucket) to the threshold a score must exceed. The length bucket is the bit length
    of a text's letter count. A bucket with no labelled texts falls back to the nearest shorter bucket that has some,
    or to 0.
    """

    languages: tuple[str, ...]
    grams: np.ndarray
    ranks: np.ndarray
    size: int
    floors: Mapping[tuple[str, int], float] = field(default_factory=dict)


def fit_language_profiles(
    labelled_df: DataFrame, size: int = 1000, with_floors: bool = True
) -> LanguageProfiles:
    """Fit a profile of the `size` most frequent n-grams per ``lang``, counted over the full ``text`` of every row.

    Fitting the thresholds (`with_floors`) takes a second pass and is only needed for rejecting texts.
    """
    counts = (
        labelled_df.select(F.col("lang").cast("string"), "text")
        .dropna()
        .mapInArrow(
            partial(count_by_language, in_word=_word_character_mask()),
            "lang string, gram long, n long",
        )
        .groupBy("lang", "gram")
        .agg(F.sum("n").alias("n"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    top_ngrams = counts.select("lang", "gram", rank.alias("rank")).where(
        F.col("rank") <= size
    )
    top_ngrams_pdf = top_ngrams.limit(_MAX_LANGUAGES * size + 1).toArrow().to_pandas()
    languages, language_indices = np.unique(
        top_ngrams_pdf["lang"].to_numpy(), return_inverse=True
    )
    if len(languages) > _MAX_LANGUAGES:
        raise TrainingError(f"The labels name more than {_MAX_LANGUAGES} languages")
    ngrams, ngram_indices = np.unique(
        top_ngrams_pdf["gram"].to_numpy(), return_inverse=True
    )
    ranks = np.full((len(ngrams), len(languages)), -1, np.min_scalar_type(-size))
    ranks[ngram_indices, language_indices] = top_ngrams_pdf["rank"] - 1
    profiles = LanguageProfiles(tuple(languages), ngrams, ranks, size)
    return (
        replace(profiles, floors=_fit_thresholds(labelled_df, profiles))
        if with_floors
        else profiles
    )


def identify_language(
    docs: DataFrame, profiles: LanguageProfiles, top: int = _TOP_NGRAMS
) -> DataFrame:
    """Add the predicted language (lang_pred) and its score to every row.

    The score ranges from 0 (none of the text's `top` n-grams are in the profile) to 1 (all have matching ranks).
    """
    prediction = _predict_language(profiles, top)
    return docs.withColumns(
        {"lang_pred": prediction["lang"], "score": prediction["score"]}
    )


def filter_recognised_texts(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Keep rows whose text has letters and scores above the threshold for its predicted language and length.

    Rows are returned unchanged. If no language was fitted there is nothing to compare against, so every text with
    letters is kept.
    """
    return (
        docs.withColumn(FACTS, _predict_language(profiles))
        .where(_is_recognised(profiles))
        .drop(FACTS)
    )


def get_rejected_texts(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """Return the rows that `filter_recognised_texts` drops, with lang_pred, score and the threshold (``floor``)."""
    rejected_df = docs.withColumn(FACTS, _predict_language(profiles)).where(
        ~_is_recognised(profiles)
    )
    pred = F.col(FACTS)
    return rejected_df.withColumns(
        {"lang_pred": pred["lang"], "score": pred["score"], "floor": pred["floor"]}
    ).drop(FACTS)


def _is_recognised(profiles: LanguageProfiles) -> Column:
    return F.expr(
        f"{FACTS}.score > {FACTS}.floor" if profiles.languages else _HAS_LETTER
    )


def _fit_thresholds(
    labelled_df: DataFrame, profiles: LanguageProfiles
) -> dict[tuple[str, int], float]:
    """Fit a rejection threshold for each language and length bucket.

    Uses the median and 16th percentile scores of correctly classified texts, which are robust to a few wrong labels.
    Scores are quantised to thousandths, so a task holds at most a thousand distinct values per group.
    """
    scored_df = (
        labelled_df.select(F.col("lang").cast("string"), "text")
        .dropna()
        .withColumn("best", _predict_language(profiles))
    )
    grouped = scored_df.where("lang = best.lang").groupBy("lang", "best.length_class")
    percentiles = grouped.agg(
        F.expr("percentile(floor(best.score * 1000), array(0.16, 0.5))")
    ).collect()
    return {
        (lang, bucket): max(
            min(
                _THRESHOLD_RATIO * median,
                median - _THRESHOLD_DEVIATIONS * (median - p16),
            ),
            0,
        )
        / 1000
        for lang, bucket, (p16, median) in percentiles
    }


def _threshold_matrix(profiles: LanguageProfiles) -> np.ndarray:
    """Return the thresholds as a matrix with one row per language and one column per length bucket."""
    matrix = np.zeros((len(profiles.languages), _NUM_LENGTH_BUCKETS))
    for (lang, bucket), threshold in sorted(profiles.floors.items()):
        matrix[profiles.languages.index(lang), bucket:] = threshold
    return matrix


def _predict_language(profiles: LanguageProfiles, top: int = _TOP_NGRAMS) -> Column:
    languages = np.array(profiles.languages, object)
    thresholds = _threshold_matrix(profiles)
    defaults = {"lang": UNDETERMINED, "score": 0.0, "length_class": 0, "floor": 0.0}
    score_texts = partial(
        closeness,
        in_word=_word_character_mask(),
        known=profiles.grams,
        ranks=profiles.ranks,
        top=min(top, profiles.size),
        size=profiles.size,
    )

    @F.pandas_udf("lang string, score double, length_class int, floor double")
    def predict(texts: pd.Series, has_letter: pd.Series) -> pd.DataFrame:
        result = pd.DataFrame(defaults, texts.index)
        if len(languages) and has_letter.any():
            scores, n_letters = score_texts(texts[has_letter].tolist())
            best_indices = scores.argmax(axis=1)
            buckets = np.frexp(n_letters)[1]
            predictions = (
                languages[best_indices],
                scores.max(axis=1),
                buckets,
                thresholds[best_indices, buckets],
            )
            for name, values in zip(defaults, predictions):
                result.loc[has_letter, name] = values
        return result

    # Mark the UDF nondeterministic so Spark does not evaluate it twice when filtering on its result.
    return predict.asNondeterministic()("text", F.expr(_HAS_LETTER))


@cache
def _word_character_mask() -> np.ndarray:
    """Return a boolean mask, indexed by code point, of Unicode letters and combining marks."""
    return np.array(
        [
            unicodedata.category(chr(code))[0] in "LM"
            for code in range(sys.maxunicode + 1)
        ]
    )
