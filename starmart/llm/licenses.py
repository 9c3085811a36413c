"""Find license notices in documents by an exact set-similarity search against templates.

A block matches a template when it holds at least ``MIN_CONTAINED`` of the template's distinct
words, and among them those that name the license, as notices of different licenses can differ in
little else. Blocks are all lines and, as notices are often wrapped, all runs of words a quarter
longer than the template, across lines. Templates are ordered by how often each word occurs in the
corpus, rarest first. That order gives three exact filters before the sets are compared: a matching
block must hold one of the template's few rarest words (prefix), have enough words (length), and
have enough words left after the first common one (position). Runs are compared only in texts that
hold enough of a template's words, and only from one of these words on.

Next to that, exact phrases are counted. Words are runs of ASCII digits, ASCII letters (A-Z
lower-cased) and all characters beyond ASCII.
"""

from __future__ import annotations

import math
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.expressions import let, listed, quoted

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MIN_CONTAINED = 0.8
# Notices as projects put them into files: label, the words that name the license, text.
TEMPLATES = [
    ("mit", "mit", "Released under the MIT License."),
    ("mit", "", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "apache", "Licensed under the Apache License, Version 2.0."),
    ("apache", "", "You may not use this file except in compliance with the License."),
    ("gpl", "gnu general public", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl", "", "This program is free software: you can redistribute it and/or modify it"),
    ("gpl", "gnu general public", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("lgpl", "gnu lesser", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl", "gnu affero", "under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("bsd", "", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("mpl", "mozilla", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("epl", "eclipse", "made available under the terms of the Eclipse Public License"),
    ("isc", "", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"),
    ("unlicense", "", "This is free and unencumbered software released into the public domain."),
    ("cc", "cc by", "Licensed under CC BY 4.0."),
]
_BREAK = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
_WORD = "[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: str) -> str:
    return f"filter(split(translate({text}, '{_UPPER}', '{_LOWER}'), {quoted(_BREAK)}), w -> w <> '')"


def template_words(text: str) -> list[str]:
    """Distinct words of a template."""
    return sorted(set(re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text.lower())))


def word_frequencies(docs: DataFrame, words: list[str]) -> dict[str, int]:
    """How often each of a few words occurs in all texts."""
    found = f"filter({_words('text')}, w -> w IN ({listed(words)}))"
    rows = docs.select(F.explode(F.expr(found)).alias("word")).groupBy("word").count().collect()
    return {r["word"]: r["count"] for r in rows}


def _template_array(templates: list[tuple[str, str, str]], frequencies: dict[str, int]) -> str:
    """SQL array of the templates: words rarest first, the prefix to look for, the words needed, a run's length."""
    rows = []
    for label, name, text in templates:
        words = sorted(template_words(text), key=lambda w: (frequencies.get(w, 0), w))
        need = math.ceil(MIN_CONTAINED * len(words) - 1e-9)
        span = math.ceil(1.25 * len(re.findall(_WORD, text)))
        rows.append(f"named_struct('label', {quoted(label)}, 'name', cast(array({listed(name.split())}) AS array<string>), "
                    f"'words', array({listed(words)}), "
                    f"'prefix', array({listed(words[:len(words) - need + 1])}), 'need', {need}, 'span', {span})")
    return f"array({', '.join(rows)})"


def _matches(templates: str, order: list[str]) -> str:
    """SQL of the (label, containment) pairs that the blocks of text ``t`` reach."""
    after = ("least(size(x.words) - array_position(x.words, element_at(c, 1)), "
             "size(b) - array_position(b, element_at(c, 1)))")
    one = let("c", "array_intersect(x.words, b)",
              f"IF(size(c) = 0 OR 1 + {after} < x.need OR size(c) < x.need OR size(array_except(x.name, c)) > 0, null, "
              "named_struct('label', x.label, 'share', size(c) / size(x.words)))")
    in_order = f"filter(array({listed(order)}), w -> array_contains(a, w))"
    of_block = let("b", in_order, (
        f"filter(transform(filter({templates}, x -> size(a) >= x.need AND arrays_overlap(a, x.prefix)), x -> {one}), "
        "m -> m IS NOT NULL)"))
    return f"flatten(transform(split(t, '\\n'), l -> {let('a', f'array_distinct({_words("l")})', of_block)}))"


def _wrapped_matches(templates: str) -> str:
    """SQL of the (label, containment) pairs that runs of the words ``v`` reach."""
    starts = "filter(sequence(1, size(v)), i -> array_contains(x.words, v[i - 1]))"
    held = let("c", "array_intersect(x.words, slice(v, i, x.span))", "IF(size(array_except(x.name, c)) = 0, size(c), 0)")
    most = f"array_max(transform({starts}, i -> {held}))"
    one = let("n", most, "IF(n < x.need, null, named_struct('label', x.label, 'share', n / size(x.words)))")
    return (f"filter(transform(filter({templates}, x -> size(array_intersect(x.words, v)) >= x.need), x -> {one}), "
            "m -> m IS NOT NULL)")


def license_notices(docs: DataFrame, templates: list[tuple[str, str, str]] | None = None,
                    phrases: dict[str, str] | None = None) -> DataFrame:
    """License labels of every document.

    ``docs`` needs doc_id and text (null: empty). Returns doc_id; n_words; n_base (places of all phrases);
    first_word and last_word (their smallest and largest start in words, else null); base_labels
    (of the phrases) and labels (of phrases and templates), distinct, sorted and comma-joined;
    score (largest share of a template found in one block, 0 if none matches).
    """
    templates, phrases = templates or TEMPLATES, phrases or PHRASES
    vocabulary = sorted({w for _, _, text in templates for w in template_words(text)})
    frequencies = word_frequencies(docs, vocabulary)
    order = sorted(vocabulary, key=lambda w: (frequencies.get(w, 0), w))
    array = _template_array(templates, frequencies)
    prefixes = sorted({w for _, _, text in templates for w in sorted(
        template_words(text), key=lambda w: (frequencies.get(w, 0), w))[
            :len(template_words(text)) - math.ceil(MIN_CONTAINED * len(template_words(text)) - 1e-9) + 1]})

    tests = []
    for phrase, label in phrases.items():
        words = phrase.split()
        same = " AND ".join(f"try_element_at(v, i + {k + 1}) = {quoted(w)}" for k, w in enumerate(words))
        tests.append(f"WHEN {same} THEN {quoted(label)}")
    ends = sorted({p.split()[0] for p in phrases})
    places = ("filter(transform(filter(transform(v, (w, i) -> IF(w IN (" + listed(ends) + "), i, null)), i -> i IS NOT NULL), "
              f"i -> named_struct('at', i, 'label', CASE {' '.join(tests)} END)), p -> p.label IS NOT NULL)")
    none = "cast(array() AS array<struct<label:string,share:double>>)"
    found = f"IF(arrays_overlap(v, array({listed(prefixes)})), concat({_matches(array, order)}, {_wrapped_matches(array)}), {none})"
    fields = (
        "named_struct('n_words', cast(size(v) AS bigint), 'n_base', cast(size(p) AS bigint), "
        "'first_word', cast(array_min(p.at) AS bigint), 'last_word', cast(array_max(p.at) AS bigint), "
        "'base_labels', array_join(sort_array(array_distinct(p.label)), ','), "
        "'labels', array_join(sort_array(array_union(p.label, m.label)), ','), "
        "'score', coalesce(array_max(m.share), 0D))")
    found = let("t", "coalesce(text, '')", let("v", _words("t"), let("p", places, let("m", found, fields))))
    return docs.select("doc_id", F.expr(found).alias("license")).select("doc_id", "license.*")
