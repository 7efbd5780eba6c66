"""Detect license notices by n-gram matching and diagonal voting.

Each rolling n-gram of a document is joined to the template n-grams on its hash. Every joined pair votes for a
diagonal: its document position minus its template position. A verbatim notice puts all its votes on one diagonal.
Inserted or deleted words shift the remaining votes to a nearby diagonal, so adjacent partial diagonals are merged.
The resulting span is then verified against the actual words and their order.

Edge cases: a null or empty text has no words and no matches. Documents with null or duplicate ids are each matched on
their own text. A match is suppressed when one with higher similarity overlaps more than half of it, so a notice is not
also reported as a related license; exact matches and ties are always kept. Very long texts are not truncated, and
empty input gives empty output. Added columns overwrite input columns of the same name.
"""

import re
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wearline.llm.frames import (
    FACTS,
    join_facts,
    broadcast_within,
    document_key,
    create_lookup_table,
    materialize,
)
from wearline.llm.text import (
    WORD_PATTERN,
    tokenize_words,
    word_count,
    build_word_ngrams,
)


@dataclass(frozen=True)
class LicenseTemplate:
    """Reference text that identifies the license named by `label`."""

    label: str
    text: str


# The shortest phrases that unambiguously identify three common licenses.
KEY_PHRASES = (
    LicenseTemplate("mit", "under the MIT license"),
    LicenseTemplate("apache-2", "Apache License, Version 2"),
    LicenseTemplate("cc-by-nc", "CC BY-NC"),
)

# SPDX identifiers of widely used licenses, mapped to their labels.
_SPDX_LABELS = {
    "MIT": "mit",
    "Apache-2.0": "apache-2",
    "BSD-2-Clause": "bsd",
    "BSD-3-Clause": "bsd",
    "ISC": "isc",
    "MPL-2.0": "mpl-2",
    "GPL-2.0": "gpl-2",
    "GPL-3.0": "gpl-3",
    "LGPL-2.1": "lgpl",
    "LGPL-3.0": "lgpl",
    "AGPL-3.0": "agpl",
    "CC0-1.0": "cc0",
    "Unlicense": "unlicense",
}

# The notice shared by the GNU licenses, and the variant names that fill its placeholder.
_GNU_NOTICE = (
    "is free software: you can redistribute it and/or modify it under the terms of the GNU {} General Public License "
    "as published by the Free Software Foundation"
)
_GNU_LABELS = {"": "gpl", "Lesser": "lgpl", "Library": "lgpl", "Affero": "agpl"}

# Names and standard notices of widely used licenses, as officially published.
NOTICES = (
    LicenseTemplate("all-rights-reserved", "All rights reserved"),
    LicenseTemplate("agpl", "GNU Affero General Public License"),
    LicenseTemplate("lgpl", "GNU Lesser General Public License"),
    LicenseTemplate("gpl-2", "GNU General Public License, version 2"),
    LicenseTemplate("gpl-3", "GNU General Public License, version 3"),
    LicenseTemplate("cc-by", "CC BY 4.0"),
    LicenseTemplate("cc-by", "Creative Commons Attribution 4.0"),
    LicenseTemplate("cc-by-sa", "CC BY-SA"),
    LicenseTemplate("cc-by-nd", "CC BY-ND"),
    LicenseTemplate("cc-by-nc", "Creative Commons Attribution-NonCommercial"),
    LicenseTemplate("cc-by-sa", "Creative Commons Attribution-ShareAlike"),
    LicenseTemplate("cc0", "CC0 1.0 Universal"),
    LicenseTemplate(
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    LicenseTemplate(
        "apache-2",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    LicenseTemplate(
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    LicenseTemplate(
        "isc",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    LicenseTemplate(
        "mpl-2",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
    ),
    LicenseTemplate(
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
    *(
        LicenseTemplate(label, _GNU_NOTICE.format(variant))
        for variant, label in _GNU_LABELS.items()
    ),
    *(
        LicenseTemplate(label, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, label in _SPDX_LABELS.items()
    ),
)


@dataclass(frozen=True)
class VotingRule:
    """Settings for diagonal voting. `gram` is the n-gram size, and diagonals up to `max_drift` apart are merged.

    A span matches if its in-order matching words make up at least `min_similarity` of the span or the template,
    whichever is longer. At the default, templates of up to six words must match in full, so license versions are not
    confused. Up to `max_broadcast_grams` template n-grams are broadcast; larger sets use a shuffle join, with the same
    result.
    """

    gram: int = 3
    max_drift: int = 6
    min_similarity: float = 0.85
    max_broadcast_grams: int = 1_000_000


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = (*KEY_PHRASES, *NOTICES),
    rule: VotingRule = VotingRule(),
) -> DataFrame:
    """Add n_words, matches, labels (distinct and sorted) and score (the highest similarity) to every document.

    Each match has start and stop (zero-based word offsets, stop exclusive), template (its index in `templates`),
    label, similarity and an exact flag. Raises ValueError if a template has fewer than `rule.gram` words.
    """
    ngrams = _template_ngrams(docs.sparkSession, templates, rule)
    spans = _verify_bands(
        _merge_adjacent_diagonals(_count_diagonal_votes(docs, ngrams, rule), rule), rule
    )
    match = F.struct("start", "stop", "template", "label", "similarity", "exact")
    matches_df = materialize(
        _suppress_overlapping_matches(spans)
        .groupBy("key")
        .agg(F.sort_array(F.collect_list(match)).alias("matches"))
    )
    matches_sql = f"coalesce({FACTS}.matches, array())"
    output_columns = {
        "matches": F.expr(matches_sql),
        "labels": F.expr(f"sort_array(array_distinct({matches_sql}.label))"),
        "score": F.expr(f"coalesce(array_max({FACTS}.matches.similarity), 0)"),
    }
    with_word_counts = docs.withColumn(
        "n_words", F.expr(word_count("text", WORD_PATTERN))
    )
    return (
        join_facts(with_word_counts, matches_df, document_key())
        .withColumns(output_columns)
        .drop(FACTS)
    )


def _template_ngrams(
    spark: SparkSession, templates: Sequence[LicenseTemplate], rule: VotingRule
) -> DataFrame:
    """Return one row per template n-gram.

    The columns are template, label, length (of the template), place (word offset), expected (the words) and hash.
    """
    lengths = [
        len(re.findall(r"[0-9A-Za-z\x80-\U0010FFFF]+", template.text))
        for template in templates
    ]
    if too_short := [
        template.text
        for template, length in zip(templates, lengths)
        if length < rule.gram
    ]:
        raise ValueError(f"Templates need at least {rule.gram} words: {too_short}")
    template_rows = (
        {"template": index, **asdict(template)}
        for index, template in enumerate(templates)
    )
    ngrams_sql = f"transform(sequence(1, size(words) - {rule.gram - 1}), i -> slice(words, i, {rule.gram}))"
    ngrams = (
        create_lookup_table(
            spark, template_rows, "template int, label string, text string"
        )
        .selectExpr("template", "label", f"{tokenize_words('text')} AS words")
        .selectExpr(
            "template",
            "label",
            "size(words) AS length",
            f"posexplode({ngrams_sql}) AS (place, expected)",
        )
        .withColumn("hash", F.xxhash64("expected"))
    )
    return broadcast_within(ngrams, sum(lengths), rule.max_broadcast_grams)


def _count_diagonal_votes(
    docs: DataFrame, template_ngrams: DataFrame, rule: VotingRule
) -> DataFrame:
    """Collect the votes on each diagonal and flag diagonals that match the whole template exactly.

    Votes from duplicate rows are deduplicated, so the data a task collects per document is bounded by its text length.
    """
    return (
        build_word_ngrams(docs, rule.gram)
        .join(template_ngrams, "hash")
        .selectExpr(
            "key",
            "template",
            "label",
            "length",
            "struct(start, place, words = expected AS agrees) AS vote",
        )
        .distinct()
        .repartition("key")
        .groupBy(
            "key",
            "template",
            "label",
            "length",
            F.expr("vote.start - vote.place AS diagonal"),
        )
        .agg(F.collect_list("vote").alias("votes"))
        .withColumn(
            "exact",
            F.expr(
                f"size(filter(votes, vote -> vote.agrees)) = length - {rule.gram - 1}"
            ),
        )
    )


def _merge_adjacent_diagonals(diagonals: DataFrame, rule: VotingRule) -> DataFrame:
    """Merge adjacent diagonals into bands, with votes in document order. Each exact diagonal forms its own band."""
    window = Window.partitionBy("key", "template", "exact").orderBy("diagonal")
    drift = F.col("diagonal") - F.lag("diagonal").over(window)
    return (
        diagonals.withColumn("opens_band", F.col("exact") | (drift > rule.max_drift))
        .withColumn("band", F.count_if("opens_band").over(window))
        .groupBy("key", "template", "label", "length", "exact", "band")
        .agg(F.expr("sort_array(flatten(collect_list(votes))) AS votes"))
    )


def _verify_bands(bands: DataFrame, rule: VotingRule) -> DataFrame:
    """Return the spans of the bands that meet the similarity threshold.

    A vote counts only if its words match and it advances the position in both the document and the template.
    """
    gain_sql = f"least({rule.gram}, vote.start + {rule.gram} - span.stop, vote.place + {rule.gram} - span.reached)"
    span_sql = f"""aggregate(
        votes,
        named_struct('start', int(NULL), 'stop', 0, 'reached', 0, 'agreed', 0),
        (span, vote) -> if(
            vote.agrees AND {gain_sql} > 0,
            named_struct(
                'start', coalesce(span.start, vote.start),
                'stop', vote.start + {rule.gram},
                'reached', vote.place + {rule.gram},
                'agreed', span.agreed + {gain_sql}),
            span))"""
    return (
        bands.selectExpr(
            "key", "template", "label", "length", "exact", f"inline(array({span_sql}))"
        )
        .withColumn("similarity", F.expr("agreed / greatest(length, stop - start)"))
        .where((F.col("agreed") > 0) & (F.col("similarity") >= rule.min_similarity))
    )


def _suppress_overlapping_matches(spans: DataFrame) -> DataFrame:
    """Drop a match if one with higher similarity overlaps more than half of it.

    Any such overlap includes the match's middle word, so matches are only compared at that position.
    """
    word_window = Window.partitionBy("key", "word")
    overlap_sql = (
        "2 * (least(stop, rival.stop) - greatest(start, rival.start)) > stop - start"
    )
    return (
        spans.withColumn("word", F.explode(F.expr("sequence(start, stop - 1)")))
        .withColumn(
            "rivals",
            F.collect_list(F.struct("start", "stop", "similarity")).over(word_window),
        )
        .where("word = (start + stop) DIV 2")
        .where(
            f"NOT exists(rivals, rival -> rival.similarity > similarity AND {overlap_sql})"
        )
    )
