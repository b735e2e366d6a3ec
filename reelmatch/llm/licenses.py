"""License notice detection using an exact set-similarity join of text blocks and templates.

Uses the PPJoin filters (Xiao et al., 2008), adapted for containment. Pure Spark SQL.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    array_intersect,
    array_position,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    flatten,
    get,
    least,
    length,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from reelmatch.functions.lists import bind
from reelmatch.llm.tables import indices, materialize_step, text_or_empty

THRESHOLD = 0.9
# Split at blank lines and lines that end a sentence, so a line-wrapped notice stays in one block.
BLOCK_BREAK = r"\n(?:(?<=[.!?]\r?\n)|(?=[ \t\r]*\n))"
# Templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARACTERS = 2**22

# (label, phrase) pairs. A phrase matches wherever its words appear consecutively.
PHRASES = (
    ("cc-by", "cc by"),
    ("gpl", "general public license"),
    ("reserved", "all rights reserved"),
)
# (label, standard notice text) pairs.
TEMPLATES = (
    ("agpl", "GNU Affero General Public License"),
    ("apache-2.0", "Licensed under the Apache License, Version 2.0"),
    ("apache-2.0", "SPDX-License-Identifier: Apache-2.0"),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by", "Licensed under a Creative Commons Attribution License"),
    ("cc-by-nc", "Licensed under CC BY-NC"),
    ("cc-by-nc", "Creative Commons Attribution-NonCommercial License"),
    ("cc-by-nd", "Licensed under CC BY-ND"),
    ("cc-by-nd", "Creative Commons Attribution-NoDerivatives License"),
    ("cc-by-sa", "Licensed under CC BY-SA"),
    ("cc-by-sa", "Creative Commons Attribution-ShareAlike License"),
    ("cc0", "CC0 1.0 Universal Public Domain Dedication"),
    ("gpl", "Licensed under the GNU General Public License"),
    (
        "gpl",
        "This program is free software: you can redistribute it and/or modify it under the terms "
        "of the GNU General Public License as published by the Free Software Foundation",
    ),
    ("lgpl", "GNU Lesser General Public License"),
    ("mit", "Licensed under the MIT License"),
    ("mit", "Released under the MIT License"),
    ("mit", "SPDX-License-Identifier: MIT"),
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    ("mpl-2.0", "Subject to the terms of the Mozilla Public License, v. 2.0"),
    ("reserved", "Copyright. All rights reserved"),
    (
        "unlicense",
        "This is free and unencumbered software released into the public domain",
    ),
)

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = THRESHOLD,
    phrases: Sequence[tuple[str, str]] = PHRASES,
    block_break: str = BLOCK_BREAK,
) -> DataFrame:
    """Return `doc_id, n_words, phrase_places, matches` for every input row.

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased.
    `phrase_places` lists the starting `word` (0-based) and `label` of each phrase occurrence;
    phrases must be lowercase. `matches` lists the `block` (0-based), `template` (index into
    `templates`), `label` and `containment` of every block that contains at least a `threshold`
    fraction of a template's distinct words. Both arrays are sorted.

    Null or empty texts get a word count of 0 and empty arrays. Texts are never truncated. Duplicate
    rows and rows with null ids each get their own result. Word frequency ties are broken
    alphabetically, which does not affect the output. Empty input returns no rows.
    """
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1.")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"Templates may hold {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    template_sets = _build_template_word_sets(docs.sparkSession, templates, threshold)
    vocabulary = [
        word for (word,) in template_sets.select(explode("words")).distinct().collect()
    ]

    # Scan the texts once. Drop words outside the template vocabulary, as they can't add to an overlap.
    def extract_features(blocks: Column) -> Column:
        def filter_to_vocabulary(words: Column) -> Column:
            return array_distinct(F.filter(words, lambda word: word.isin(vocabulary)))

        doc_stats = bind(flatten(blocks), lambda words: _count_phrases(words, phrases))
        return doc_stats.withField("blocks", transform(blocks, filter_to_vocabulary))

    features = bind(
        transform(split(text_or_empty(), block_break), _words), extract_features
    )
    scanned = docs.select(
        monotonically_increasing_id().alias("row"), "doc_id", features.alias("found")
    )
    scanned = materialize_step(scanned, "license-words").select(
        "row", "doc_id", "found.*"
    )
    blocks = scanned.select("row", posexplode("blocks").alias("block", "words"))
    match = struct("block", "template", "label", "containment")
    matches = _containment_join(blocks, template_sets, vocabulary).groupBy("row")
    matches = matches.agg(sort_array(collect_list(match)).alias("matches"))
    return scanned.join(matches, "row", "left").select(
        "doc_id",
        "n_words",
        "phrase_places",
        coalesce("matches", array()).alias("matches"),
    )


def _words(text: Column) -> Column:
    # `lower` is much faster than `translate`, but would also lowercase non-ASCII letters.
    is_ascii = length(text) == octet_length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = when(is_ascii, lower(text)).otherwise(translated)
    return regexp_extract_all(lowercased, lit(_WORD_PATTERN), 0)


def _count_phrases(words: Column, phrases: Sequence[tuple[str, str]]) -> Column:
    def find_occurrences(label: str, tokens: list[str]) -> Column:
        def matches_at(idx: Column) -> Column:
            return reduce(
                and_,
                (
                    get(words, idx + offset) == token
                    for offset, token in enumerate(tokens)
                ),
            )

        starts = when(
            array_contains(words, tokens[0]), F.filter(indices(words), matches_at)
        )
        return transform(starts.otherwise(array()), lambda idx: struct(idx, lit(label)))

    schema = "array<struct<word: long, label: string>>"
    occurrences = [
        find_occurrences(label, phrase.split()).cast(schema)
        for label, phrase in phrases
    ]
    return struct(
        size(words).cast("long").alias("n_words"),
        sort_array(concat(array().cast(schema), *occurrences)).alias("phrase_places"),
    )


def _build_template_word_sets(
    spark: SparkSession, templates: Sequence[tuple[str, str]], threshold: float
) -> DataFrame:
    """Return each `template` with its `label`, distinct `words` and minimum overlap (`needs`)."""
    template_array = lit([list(template) for template in templates]).cast(
        "array<array<string>>"
    )
    indexed = spark.range(1, numPartitions=1).select(
        posexplode(template_array).alias("template", "pair")
    )
    template_sets = indexed.select(
        "template",
        col("pair")[0].alias("label"),
        array_distinct(_words(col("pair")[1])).alias("words"),
    )
    min_overlap = ceil(size("words") * lit(threshold).cast("decimal(10, 9)")).cast(
        "int"
    )
    return template_sets.filter(size("words") > 0).withColumn("needs", min_overlap)


def _containment_join(
    blocks: DataFrame, templates: DataFrame, vocabulary: list[str]
) -> DataFrame:
    """Return all (block, template) pairs that meet the template's minimum word overlap."""
    frequencies = dict(blocks.select(explode("words")).groupBy("col").count().collect())
    words_by_frequency = sorted(
        vocabulary, key=lambda word: (-frequencies.get(word, 0), word)
    )
    token_order = split(lit(" ".join(words_by_frequency)), " ")
    rarest_first = sort_array(
        transform("words", lambda word: -array_position(token_order, word))
    )
    global_min_overlap = templates.agg(F.min("needs")).first()[0] or 1

    # Prefix filter: sets sharing n tokens still share one after each drops its n - 1 most frequent.
    def explode_prefix(
        tokens_col: str, min_overlap: Column | int, position_col: str
    ) -> Column:
        return posexplode(
            F.slice(tokens_col, 1, size(tokens_col) - min_overlap + 1)
        ).alias(position_col, "token")

    index = templates.select("template", "label", "needs", rarest_first.alias("wanted"))
    index = index.select("*", explode_prefix("wanted", col("needs"), "wanted_at"))
    # Length filter: the overlap can't exceed the block's token count.
    probes = blocks.filter(size("words") >= global_min_overlap)
    probes = probes.select("row", "block", rarest_first.alias("held"))
    probes = probes.select("*", explode_prefix("held", global_min_overlap, "held_at"))
    hits = probes.join(broadcast(index), "token").filter(
        "size(held) - held_at >= needs"
    )

    # Positional filter: the overlap after the last hit is bounded by the shorter remaining suffix.
    max_suffix_overlap = (
        least(size("held") - F.max("held_at"), size("wanted") - F.max("wanted_at")) - 1
    )
    pairs = hits.groupBy("row", "block", "held", "template", "label", "wanted", "needs")
    candidates = pairs.agg((count("*") + max_suffix_overlap).alias("at_most")).filter(
        "at_most >= needs"
    )

    overlap = size(array_intersect("held", "wanted"))
    return candidates.filter(overlap >= col("needs")).select(
        "row",
        "block",
        "template",
        "label",
        (overlap / size("wanted")).alias("containment"),
    )
