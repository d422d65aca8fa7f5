"""Notices and inheritance in a made-up tree of files."""

from __future__ import annotations

from marketbars.llm.licences import TEXTS, file_licences

APACHE, MIT, GPL = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License.", "This work is licensed under the GNU General Public License, version 3."


def test_notices_and_inheritance(spark):
    files = {
        "LICENSE": MIT,
        "a/b/LICENSE.txt": f"Some words.\n{APACHE}\nMore words.",
        "a/b/c/d/x.py": "print()",
        "a/b/y.py": f"# Text before. {GPL} Text after.",
        "a/z.py": None,
        "a/licensed.txt": "Drivers need a driving licence, which everyone knows.",
        "top.txt": "",
        "/abs/COPYING": GPL,
        "/abs/q": "long " * 20_000,
    }
    rows = [(path, text, None) for path, text in files.items()] + [(None, APACHE, None), (None, "x", None), ("a/z.py", None, None)]
    result = file_licences(spark.createDataFrame(rows, "path string, text string, folder string")).collect()
    assert len(result) == len(rows)
    found = {row["path"]: (row["licence"], row["origin"]) for row in result if row["path"]}
    assert found == {
        "LICENSE": ("MIT", "notice"), "a/b/LICENSE.txt": ("Apache-2.0", "notice"), "a/b/c/d/x.py": ("Apache-2.0", "directory"),
        "a/b/y.py": ("GPL-3.0", "notice"), "a/z.py": ("MIT", "directory"), "a/licensed.txt": ("MIT", "directory"),
        "top.txt": ("MIT", "directory"), "/abs/COPYING": ("GPL-3.0", "notice"), "/abs/q": ("GPL-3.0", "directory"),
    }
    assert sorted(str(row["licence"]) for row in result if row["path"] is None) == ["Apache-2.0", "None"]


def test_empty_table(spark):
    assert file_licences(spark.createDataFrame([], "path string, text string")).collect() == []


GNU_HEADER = """/*
 * frob.c - frobnicates
 *
 * Copyright (C) 2020 Some One <one@example.org>
 *
 * This {what} is free software; you can redistribute it and/or modify
 * it under the terms of the GNU {name} as published by
 * the Free Software Foundation; either version {version} of the License, or
 * (at your option) any later version.
 *
 * You should have received a copy of the GNU {name}
 * along with this program.  If not, see <https://www.gnu.org/licenses/>.
 */
int main;"""
BSD = """Copyright 2020 Some One
Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
1. Redistributions of source code must retain the above copyright notice.
2. Redistributions in binary form must reproduce the above copyright notice.
"""


def test_headers_whole_texts_and_near_variants(spark):
    texts = {path.name.removesuffix(".txt"): path.read_text("utf-8") for path in TEXTS.glob("*.txt")}
    untitled = texts["GPL-2"].split("Preamble", 1)[1].split("END OF TERMS", 1)[0]
    general = "General Public License"
    expected = {
        "gpl2.c": (GNU_HEADER.format(what="program", name=general, version="2"), "GPL-2.0"),
        "gpl3.c": (GNU_HEADER.format(what="program", name=general, version="3"), "GPL-3.0"),
        "lgpl.c": (GNU_HEADER.format(what="library", name=f"Lesser {general}", version="2.1"), "LGPL-2.1"),
        "agpl.c": (GNU_HEADER.format(what="program", name=f"Affero {general}", version="3"), "AGPL-3.0"),
        "agpl.txt": (f"This work is licensed under the GNU Affero {general}, version 3.", "AGPL-3.0"),
        "lgpl.txt": (f"Licensed under the GNU Lesser {general}, version 2.1", "LGPL-2.1"),
        "nd.txt": ("This work is licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License.", "CC-BY-ND-4.0"),
        "ncsa.txt": ("Licensed under CC BY-NC-SA 3.0", "CC-BY-NC-SA-3.0"),
        "spdx.py": ("# SPDX-License-Identifier: MIT OR Apache-2.0\n", "MIT OR Apache-2.0"),
        "two.txt": (BSD, "BSD-2-Clause"),
        "gpl1/COPYING": (texts["GPL-1"], "GPL-1.0"), "gpl2/COPYING": (texts["GPL-2"], "GPL-2.0"), "gpl3/COPYING": (texts["GPL-3"], "GPL-3.0"),
        "lgpl2/COPYING": (texts["LGPL-2"], "LGPL-2.0"), "lgpl21/COPYING": (texts["LGPL-2.1"], "LGPL-2.1"),
        "lgpl3/COPYING": (texts["LGPL-3"], "LGPL-3.0"), "apache/LICENSE": (texts["Apache-2.0"], "Apache-2.0"),
        "mpl1/LICENSE": (texts["MPL-1.1"], "MPL-1.1"), "mpl2/LICENSE": (texts["MPL-2.0"], "MPL-2.0"), "bsd/LICENSE": (texts["BSD"], "BSD-3-Clause"),
        "cc0/LICENSE": (texts["CC0-1.0"], "CC0-1.0"), "fdl/LICENSE": (texts["GFDL-1.3"], "GFDL-1.3"), "art/LICENSE": (texts["Artistic"], "Artistic"),
        "title/COPYING": (f"GNU {general.upper()}\n   Version 3, 29 June 2007\n", "GPL-3.0"),
        "untitled/COPYING": (untitled, "GPL"),
    }
    rows = [(path, text) for path, (text, _) in expected.items()] + [("title/a.c", "int a;")]
    found = {row["path"]: row["licence"] for row in file_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {path: licence for path, (_, licence) in expected.items()} | {"title/a.c": "GPL-3.0"}
