"""Licence detection by exact phrase matching and by template containment within blocks of text.

Template matching is an exact set-similarity join using the filters from Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection" (2008). Words are ordered by corpus frequency, and blocks are joined to a template
only on its few rarest words (prefix filtering). The template list is small and is broadcast, so each text is
read once and never shuffled.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tunemart.llm.columns import (
    extract_all_matches,
    collection_literal,
    evaluate_once,
    text_or_empty,
)
from tunemart.operators.joins import disable_broadcast
from tunemart.session import create_literal_df, materialize

# Matches runs of ASCII letters, digits and non-ASCII characters. Expects lowercased text.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Split only on a newline after a sentence or an empty line, so that a line-wrapped notice stays in one block.
BLOCK_BREAK_PATTERN = r"\n(?<=[.!?\n]\r?\n)"

# Maps each exact phrase to its licence label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Maps each template (the usual name or opening words of a common licence) to its label.
TEMPLATES = {
    "under the MIT License": "mit",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software": "mit",
    "Apache License, Version 2.0": "apache-2",
    "GNU General Public License": "gpl",
    "Mozilla Public License": "mpl",
    "Redistribution and use in source and binary forms, with or without modification, are permitted": "bsd",
    "This is free and unencumbered software released into the public domain": "unlicense",
    "CC BY-NC": "cc-by-nc",
    "Creative Commons Attribution-NonCommercial": "cc-by-nc",
    "CC BY-SA": "cc-by-sa",
    "Creative Commons Attribution-ShareAlike": "cc-by-sa",
    "CC0 1.0 Universal": "cc0",
    "All rights reserved": "all-rights-reserved",
}

# Requires every word of a short name, but lets longer templates miss one word in seven.
MIN_CONTAINMENT = 0.85

_INDEX_SCHEMA = "word int, template_place int, template string, label string, template_words array<int>, needed int"


def scan_licenses(
    docs: DataFrame,
    phrases: Mapping[str, str] = PHRASES,
    templates: Mapping[str, str] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
) -> DataFrame:
    """Return one row per document with the licences detected in its full text and its word count, `n_words`.

    `n_base` counts exact phrase matches, and `first_word` and `last_word` are the start positions of the first
    and last match, or null. `base_labels` holds the phrase labels, and `labels` adds those from `match_templates`;
    both are deduplicated, sorted and comma-separated. `score` is 1 if a phrase matches, otherwise the highest
    containment of a matched template, or 0 if nothing matches.

    Null text is treated as empty. Duplicate rows are preserved, and rows with the same or a null id are distinguished
    by their text. Empty input gives an empty result. Columns other than `doc_id` and `text` are ignored.
    """
    words = F.col("words")
    matches = [
        _find_phrase_matches(words, tokens, label)
        for phrase, label in phrases.items()
        if (tokens := _split_words(phrase))
    ]
    scanned = materialize(
        _tokenize_blocks(
            docs, BLOCK_BREAK_PATTERN, _build_vocabulary([*phrases, *templates])
        )
        .withColumn("words", evaluate_once(F.flatten("blocks")))
        .withColumn(
            "places",
            evaluate_once(
                F.concat(
                    collection_literal([], "array<struct<start: int, label: string>>"),
                    *matches,
                )
            ),
        )
        .select(
            "doc_id",
            "text_hash",
            _filter_to_template_words(templates),
            F.size(words).cast("long").alias("n_words"),
            F.size("places").cast("long").alias("n_base"),
            F.array_min("places.start").cast("long").alias("first_word"),
            F.array_max("places.start").cast("long").alias("last_word"),
            F.sort_array(F.array_distinct("places.label")).alias("base_labels"),
        )
    )
    template_matches = (
        _join_templates(scanned, templates, min_containment)
        .groupBy(
            F.col("doc_id").alias("matched_id"),
            F.col("text_hash").alias("matched_hash"),
        )
        .agg(
            F.collect_set("label").alias("matched"),
            F.max("containment").alias("containment"),
        )
    )
    join_condition = F.col("doc_id").eqNullSafe(F.col("matched_id")) & (
        F.col("text_hash") == F.col("matched_hash")
    )
    joined = scanned.join(disable_broadcast(template_matches), join_condition, "left")
    labels = F.array_union("base_labels", F.coalesce("matched", "base_labels"))
    return joined.select(
        "doc_id",
        "n_words",
        "n_base",
        "first_word",
        "last_word",
        F.array_join("base_labels", ",").alias("base_labels"),
        F.array_join(F.sort_array(labels), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0)
        .otherwise(F.coalesce("containment", F.lit(0.0)))
        .alias("score"),
    )


def match_templates(
    docs: DataFrame,
    templates: Mapping[str, str] = TEMPLATES,
    min_containment: float = MIN_CONTAINMENT,
    block_break: str = BLOCK_BREAK_PATTERN,
) -> DataFrame:
    """Return (`block`, `template`) pairs where the block has at least `min_containment` of the template's distinct words.

    Blocks are numbered from 0 within their document. A template without words matches nothing.
    """
    tokenized = _tokenize_blocks(docs, block_break, _build_vocabulary(templates))
    return _join_templates(
        materialize(
            tokenized.withColumn("blocks", _filter_to_template_words(templates))
        ),
        templates,
        min_containment,
    )


def _join_templates(
    tokenized: DataFrame, templates: Mapping[str, str], min_containment: float
) -> DataFrame:
    if not 0 < min_containment <= 1:
        raise ValueError("min_containment must be above 0 and at most 1")
    word_sets = {
        template: words
        for template in templates
        if (words := set(_split_words(template)))
    }
    threshold = Fraction(min_containment).limit_denominator()
    required_overlap = {
        template: math.ceil(threshold * len(words))
        for template, words in word_sets.items()
    }
    min_overlap = min(required_overlap.values(), default=1)

    blocks = tokenized.select(
        "doc_id", "text_hash", F.posexplode("blocks").alias("block", "words")
    )
    frequency = dict(
        blocks.select(F.explode("words").alias("word"))
        .groupBy("word")
        .count()
        .collect()
    )
    rarest_first = sorted(
        _build_vocabulary(templates), key=lambda word: frequency.get(word, 0)
    )
    ranks = {word: rank for rank, word in enumerate(rarest_first)}

    # Prefix filter: two sets that share k words must share one that is not among the last k - 1 of either.
    index = []
    for template, words in word_sets.items():
        word_ranks = sorted(ranks[word] for word in words)
        for position, word in enumerate(
            word_ranks[: len(word_ranks) - required_overlap[template] + 1]
        ):
            index.append(
                (
                    word,
                    position,
                    template,
                    templates[template],
                    word_ranks,
                    required_overlap[template],
                )
            )
    rank_map = collection_literal(ranks, "map<string, int>")
    probes = (
        blocks.filter(F.size("words") >= min_overlap)
        .withColumn(
            "words",
            evaluate_once(
                F.sort_array(F.transform("words", lambda word: rank_map[word]))
            ),
        )
        .select(
            "*",
            F.posexplode(F.slice("words", 1, F.size("words") - min_overlap + 1)).alias(
                "place", "word"
            ),
        )
    )
    candidates = (
        probes.join(
            F.broadcast(
                create_literal_df(
                    tokenized.sparkSession, index, StructType.fromDDL(_INDEX_SCHEMA)
                )
            ),
            "word",
        )
        .filter("size(words) >= needed")
        .filter(
            "least(size(words) - place, size(template_words) - template_place) >= needed"
        )
        .withColumn("shared", F.array_intersect("words", "template_words"))
    )
    # A pair can join on several words, so deduplicate by keeping only the row for its rarest shared word.
    return candidates.filter(
        "size(shared) >= needed AND word = array_min(shared)"
    ).selectExpr(
        "doc_id",
        "text_hash",
        "block",
        "template",
        "label",
        "size(shared) / size(template_words) AS containment",
    )


def _tokenize_blocks(
    docs: DataFrame, block_break: str, vocabulary: Sequence[str]
) -> DataFrame:
    """Split each document into `blocks` of words, normalized so that vocabulary matching ignores ASCII case only."""
    if all(map(str.isascii, vocabulary)):
        # Much faster than `translate`. The Kelvin sign is the only non-ASCII letter that lowercases to plain ASCII,
        # and this collation is locale-independent.
        sanitized = F.replace(
            text_or_empty(),
            F.lit("\N{KELVIN SIGN}"),
            F.lit("\N{REPLACEMENT CHARACTER}"),
        )
        lowercased = F.collate(F.lower(F.collate(sanitized, "UNICODE")), "UTF8_BINARY")
    else:
        lowercased = F.translate(
            text_or_empty(), string.ascii_uppercase, string.ascii_lowercase
        )
    blocks = F.transform(
        F.split(lowercased, block_break),
        lambda block: extract_all_matches(block, WORD_PATTERN),
    )
    return docs.select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        evaluate_once(blocks).alias("blocks"),
    )


def _filter_to_template_words(templates: Iterable[str]) -> Column:
    """Deduplicate each block's words and drop those not in any template, since they cannot add to an overlap."""
    vocabulary = _build_vocabulary(templates)
    word_sets = F.transform(
        "blocks",
        lambda words: F.array_distinct(
            F.filter(words, lambda word: word.isin(vocabulary))
        ),
    )
    return word_sets.alias("blocks")


def _build_vocabulary(texts: Iterable[str]) -> list[str]:
    return sorted({word for text in texts for word in _split_words(text)})


def _split_words(text: str) -> list[str]:
    return re.findall(
        WORD_PATTERN,
        text.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)),
    )


def _find_phrase_matches(words: Column, phrase: Sequence[str], label: str) -> Column:
    def match_at(word: Column, start: Column) -> Column:
        is_match = (word == phrase[0]) & (
            F.slice(words, start + 1, len(phrase)) == F.lit(list(phrase))
        )
        return F.when(
            is_match, F.struct(start.alias("start"), F.lit(label).alias("label"))
        )

    candidate_words = F.when(F.array_contains(words, phrase[0]), words).otherwise(
        F.array()
    )
    return F.array_compact(F.transform(candidate_words, match_at))
