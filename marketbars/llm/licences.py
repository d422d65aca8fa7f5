"""Licences of files: notices and licence texts matched to templates, and licence files that hold for their directories.

A notice may be a line, a sentence or a paragraph of a header that runs over
several lines; a licence file is also compared as a whole with the texts in
``licence_texts``.  All are compared as sets of words by the cosine of their
weights, where rare words weigh more.  The closest template only gives the
family of the licence.  Its member follows from the terms that set near
licences apart: version, affero, lesser, noncommercial and the like.  A file
without a notice of its own takes the licence of the nearest directory above it
that has a licence file.  Everything is computed with DataFrame expressions.
"""

from __future__ import annotations

import re
from collections import Counter
from functools import cache
from math import log, sqrt
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketbars.llm.storage import stored

#: Families of licences and the wording of their usual notices, headers and titles.
TEMPLATES = {
    "GPL": [
        "This work is licensed under the GNU General Public License, version",
        "Licensed under the GNU Lesser General Public License, version",
        "Licensed under the GNU Affero General Public License, version",
        "Released under the GPL version", "Released under the LGPL version", "Released under the AGPL version",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version of the License, or (at your option) any later version.",
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation; either version of the License, or (at your option) any later version.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation, either version of the License, or (at your option) any later version.",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "version as published by the Free Software Foundation.",
        "GNU General Public License Version June", "GNU Lesser General Public License Version June",
        "GNU Library General Public License Version June", "GNU Affero General Public License Version November",
    ],
    "Apache": [
        "Licensed under the Apache License, Version",
        'Licensed under the Apache License, Version (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at",
        "Apache License Version January http://www.apache.org/licenses/",
    ],
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v.",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. If a copy of the MPL was not distributed "
        "with this file, You can obtain one at https://mozilla.org/MPL/",
        "The contents of this file are subject to the Mozilla Public License Version (the \"License\"); you may not use this file "
        "except in compliance with the License. You may obtain a copy of the License at http://www.mozilla.org/MPL/",
        "Mozilla Public License Version",
    ],
    "CC-BY": [
        "Licensed under CC BY", "Licensed under CC BY-SA", "Licensed under CC BY-NC", "Licensed under CC BY-ND",
        "Licensed under CC BY-NC-SA", "Licensed under CC BY-NC-ND",
        *(
            start + kind + end
            for kind in ("", "-ShareAlike", "-NonCommercial", "-NoDerivatives", "-NonCommercial-ShareAlike", "-NonCommercial-NoDerivatives")
            for start, end in (
                ("This work is licensed under a Creative Commons Attribution", " International License"),
                ("Creative Commons Attribution", " International Public License"),
                (
                    "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions "
                    "of this Creative Commons Attribution",
                    ' International Public License ("Public License").',
                ),
            )
        ),
    ],
    "GFDL": [
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free Documentation License, "
        "Version or any later version published by the Free Software Foundation",
        "GNU Free Documentation License Version November",
    ],
    "BSD": [
        "Use of this source code is governed by a BSD-style license",
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:",
    ],
    "MIT": [
        "Released under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation "
        'files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, '
        "modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the "
        "Software is furnished to do so, subject to the following conditions:",
    ],
    "ISC": [
        "Released under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "CC0-1.0": ["Creative Commons CC0 1.0 Universal License"],
    "Artistic": ["The Artistic License"],
}
#: The family of each whole text; the texts of one family differ in version and kind.
TEXTS = Path(__file__).parent / "licence_texts"
WORD = r"[a-z]+"
NOTICE = r"(?i)licen[cs]e|spdx|\b[al]?gpl|permission is hereby granted|permission to use|redistribution and use"
DECLARED = r"SPDX-License-Identifier:[ \t]*(\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[A-Za-z0-9][A-Za-z0-9.+-]*\)*)*)"
LICENCE_FILE = r"(?i)(^|/)(licen[cs]es?|copying|unlicen[cs]e)([.-][^/]*)?$"
#: A line without words, or with a copyright notice, ends a paragraph.
PARAGRAPH_END = r"(?im)^[^\p{L}\p{N}\n]*(?:(?:copyright\s+(?:\(c\)|©|[0-9]{4})|c\)\s*[0-9]|all rights reserved)[^\n]*)?$"
#: Where a notice begins inside a paragraph that says other things first.
OPENING = (
    r"(?i)(?=\b(?:this (?:program|library|file|software|work|source code form) is|licensed under|released under|permission (?:is|to use)"
    r"|redistribution and use|the contents of this file are|use of this source)\b)"
)
#: The name of a family, after which its version stands.
NAMES = {
    "GPL": r"general public licen[cs]e|\b[al]?gpl",
    "Apache": r"apache",
    "MPL": r"mozilla public licen[cs]e|\bmpl",
    "CC-BY": r"creative ?commons|\bcc by|licenses by|attribution",
    "GFDL": r"free documentation licen[cs]e|\bgfdl",
}
LEAST = 0.75


def _words(text: str) -> set[str]:
    return set(re.findall(WORD, text.lower()))


@cache
def _weights(whole: bool) -> tuple[list[tuple[str, dict[str, float]]], dict[str, float], float]:
    """Each template's family and unit vector, the squared weight of each word, and that of other words."""
    if whole:
        families = {"GPL": "GPL", "LGPL": "GPL", "CC0": "CC0-1.0"}
        texts = [(path.name.removesuffix(".txt").split("-")[0], path.read_text("utf-8")) for path in sorted(TEXTS.glob("*.txt"))]
        templates = [(families.get(name, name), _words(text)) for name, text in texts]
    else:
        templates = [(family, _words(text)) for family, texts in TEMPLATES.items() for text in texts]
    # A word counts once for each family, however many notices the family has.
    often = Counter(word for name in {name for name, _ in templates} for word in set().union(*(w for n, w in templates if n == name)))
    families = len({name for name, _ in templates})
    squares = {word: log(1 + families / count) ** 2 for word, count in often.items()}
    vectors = []
    for name, words in templates:
        length = sqrt(sum(squares[word] for word in words))
        vectors.append((name, {word: squares[word] / length for word in sorted(words)}))
    return vectors, squares, log(1 + families) ** 2


def _map(values: dict[str, float]) -> Column:
    """``values`` as a constant that is read from one string, so that a plan with thousands of words stays small."""
    text = ",".join(f"{word}:{value!r}" for word, value in values.items())
    return F.str_to_map(F.lit(text), F.lit(","), F.lit(":")).cast("map<string,double>")


def _closest(part: Column, whole: bool) -> Column:
    """The template closest to ``part``: ``similarity`` and ``family``."""
    vectors, squares, rare = _weights(whole)
    templates = F.array(*(F.struct(F.lit(name).alias("family"), _map(vector).alias("words")) for name, vector in vectors))
    longest = max(sum(squares[word] for word in vector) for _, vector in vectors)
    total = lambda words, weight: F.aggregate(words, F.lit(0.0), lambda so_far, word: so_far + weight(word))

    def compared(words: Column) -> Column:
        known = F.array_intersect(words, F.split(F.lit(" ".join(squares)), " "))
        return F.transform(F.array(F.struct(known.alias("known"), (F.size(words) - F.size(known)).alias("others"))), weighed)[0]

    def weighed(words: Column) -> Column:
        square = total(words["known"], lambda word: _map(squares)[word]) + words["others"] * rare

        def best(square: Column) -> Column:
            matches = F.transform(
                templates,
                lambda template: F.struct(
                    (total(words["known"], lambda word: F.coalesce(template["words"][word], F.lit(0.0))) / F.sqrt(square)).alias("similarity"),
                    template["family"].alias("family"),
                ),
            )
            # A part that weighs more than this can't come close enough to any template.
            return F.when((square > 0) & (square <= longest / LEAST**2 * 1.001), F.array_max(matches))

        return F.transform(F.array(square), best)[0]

    words = F.array_distinct(F.regexp_extract_all(F.lower(part), F.lit(WORD), F.lit(0)))
    return F.transform(F.array(words), compared)[0]


def _member(part: Column, family: Column, text: Column) -> Column:
    """``stated`` and ``licence``: the member of ``family`` that ``part`` of ``text`` names, without a version if it states none."""
    plain = F.regexp_replace(F.lower(part), r"[^a-z0-9.]+", " ")
    version = F.lit("")
    for name, pattern in NAMES.items():
        number = F.regexp_extract(plain, rf"(?:{pattern})(?:[^0-9]{{0,200}}?\bv(?:ersion)?\.? ?|[^0-9.]{{0,60}})([1-9](?:\.[0-9]+)?)(?![0-9])", 1)
        version = F.when(family == name, number).otherwise(version)
    version = F.when(version.rlike(r"^[0-9]$"), F.concat(version, F.lit(".0"))).otherwise(version)
    gnu = F.substring(F.regexp_extract(plain, r"(?:affero|lesser|library|gnu) general public|\b[al]?gpl", 0), 1, 1)
    kind = lambda pattern, name: F.when(plain.rlike(pattern), F.lit(name)).otherwise("")
    commons = F.concat(
        F.lit("CC-BY"), kind(r"\bnc\b|non ?commercial", "-NC"), kind(r"\bnd\b|no ?deriv", "-ND"), kind(r"\bsa\b|share ?alike", "-SA")
    )
    clauses = (
        F.when(text.rlike(r"(?i)advertising\W+materials"), "BSD-4-Clause")
        .when(text.rlike(r"(?i)\bendorse\b") | ~text.rlike(r"(?i)must\W+reproduce"), "BSD-3-Clause")
        .otherwise("BSD-2-Clause")
    )
    base = (
        F.when(family == "GPL", F.when(gnu == "a", "AGPL").when(gnu == "l", "LGPL").otherwise("GPL"))
        .when(family == "CC-BY", commons)
        .when(family == "BSD", clauses)
        .otherwise(family)
    )
    return F.struct(
        (~family.isin(*NAMES) | (version != "")).alias("stated"),
        F.when(version == "", base).otherwise(F.concat(base, F.lit("-"), version)).alias("licence"),
    )


def best_notice(text: Column, licence_file: Column) -> Column:
    """The licence whose template is closest to a part of ``text``: ``stated``, ``similarity`` and ``licence``, or null.

    Parts are lines, sentences and paragraphs, and the whole text of a
    ``licence_file``.  A notice that states its version comes before one that
    doesn't (``stated``).  An SPDX tag is taken at its word, but for "-only" and
    "-or-later", which licences here don't tell apart.
    """
    item = "struct<stated:boolean,similarity:double,licence:string>"
    paragraphs = F.filter(F.split(text, PARAGRAPH_END), lambda part: part.rlike(NOTICE))
    openings = F.flatten(F.transform(paragraphs, lambda part: F.split(part, OPENING)))
    lines = F.flatten(F.transform(paragraphs, lambda part: F.split(part, r"\n|(?<=[.!?;])\s")))
    parts = F.array_distinct(F.filter(F.concat(lines, openings, paragraphs), lambda part: part.rlike(NOTICE)))

    def matched(whole: bool):
        def match(part: Column) -> Column:
            def named(close: Column) -> Column:
                member = _member(part, close["family"], text)
                return F.when(close["similarity"] >= LEAST, F.struct(member["stated"], close["similarity"], member["licence"]).cast(item))

            return F.transform(F.array(_closest(part, whole)), named)[0]

        return match

    tag = F.regexp_replace(F.regexp_extract(text, DECLARED, 1), r"(?<=[0-9])(?:-only|-or-later|\+)", "")
    declared = F.when(tag != "", F.struct(F.lit(True), F.lit(1.0), tag).cast(item))
    whole = F.transform(F.filter(F.array(text), lambda _: licence_file), matched(True))
    return F.when(text.rlike(NOTICE), F.coalesce(declared, F.array_max(F.concat(F.transform(parts, matched(False)), whole))))


def file_licences(files: DataFrame) -> DataFrame:
    """``path``, ``licence``, ``similarity`` and ``origin`` of every file (``path``, ``text``).

    ``origin`` is "notice" for the file's own notice, "directory" for the
    licence file of the nearest directory above it (its own first), and null
    for files without a licence.  If a directory has several licence files, the
    closest match to a template holds.  A null path has no directory, a null
    text no notice.  Repeated rows get equal results; an empty table gives an
    empty result; other columns are ignored.
    """
    folder = F.regexp_replace("path", r"/?[^/]*$", "")
    named = F.coalesce(F.col("path").rlike(LICENCE_FILE), F.lit(False))
    matches = files.select("path", folder.alias("folder"), best_notice(F.coalesce("text", F.lit("")), named).alias("match"))
    # Read three times below; stored, so that every text is matched once.
    own = stored(matches, "licence-matches")
    licensed = (
        own.where(F.col("match").isNotNull() & F.col("path").rlike(LICENCE_FILE))
        .groupBy(F.col("folder").alias("ancestor"))
        .agg(F.max("match").alias("inherited"))
    )
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    folders = own.where(F.col("match").isNull() & F.col("folder").isNotNull()).select("folder").distinct()
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(F.concat(F.array(F.lit("")), above))).alias("ancestor"))
        .join(licensed, "ancestor")
        .groupBy("folder")
        .agg(F.max_by("inherited", F.length("ancestor")).alias("inherited"))
    )
    found = F.coalesce("match", "inherited")
    origin = F.when(F.col("match").isNotNull(), "notice").when(F.col("inherited").isNotNull(), "directory")
    return own.join(nearest, "folder", "left").select(
        "path", found["licence"].alias("licence"), found["similarity"].alias("similarity"), origin.alias("origin")
    )
