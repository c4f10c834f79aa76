"""Licence notices: known wordings are found in running text, other paragraphs are left alone."""

import os
import re

from urna.llm import licences

FILLER = "the quick brown fox jumps over the lazy dog and runs along the river"


def test_known_wordings_and_odd_rows(spark):
    rows = [(i, f"{FILLER} {i}\n{FILLER}\nplain words number {i}") for i in range(200)]
    rows += [(1000, f"{FILLER}\nReleased under the MIT License.\n{FILLER}"), (1001, "All rights reserved."),
             (1002, "he had a license to drive a car under the bridge"), (1003, None), (1004, ""), (1005, "\n \n"),
             (1006, f"Note: this work is LICENSED under the GNU General Public License, version 3, see below; {FILLER}")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows + rows[200:202]], "doc_id long, text string, family string")
    found = {(r.doc_id, r.paragraph, r.family) for r in licences.scan_licences(docs).collect()}
    assert found == {(1000, 1, "MIT"), (1001, 0, "proprietary"), (1006, 0, "GPL")}
    assert licences.scan_licences(docs.limit(0)).count() == 0


def test_wrapped_headers(spark):
    # The usual headers of source files, with made-up lines around them.
    gpl = """ * This program is free software: you can redistribute it and/or modify
 * it under the terms of the GNU General Public License as published by
 * the Free Software Foundation, either version 3 of the License, or
 * (at your option) any later version."""
    bsd = """# Redistribution and use in source and binary forms, with or without
# modification, are permitted provided that the following conditions
# are met:"""
    mpl = """// This Source Code Form is subject to the terms of the Mozilla Public
// License, v. 2.0. If a copy of the MPL was not distributed with this
// file, You can obtain one at https://mozilla.org/MPL/2.0/."""
    narrow = "\n".join("Redistribution and use|in source and binary|forms, with or|without modification,|are permitted".split("|"))
    texts = {1000: f"{FILLER}\n{gpl}\n{FILLER}", 1001: bsd, 1002: f"{FILLER}\n\n{mpl}", 1003: f"{bsd}\n{bsd}\nMIT\n{gpl}",
             1004: f"{FILLER}\n{narrow}", 1005: "with or without\nmodification, are permitted"}
    rows = [(i, f"{FILLER} {i}\n{FILLER}\nplain words number {i}") for i in range(200)] + list(texts.items())
    found = licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {
        (1000, 1, "GPL"), (1001, 0, "BSD"), (1002, 2, "MPL-2.0"), (1003, 0, "BSD"), (1003, 3, "BSD"), (1003, 7, "GPL"), (1004, 1, "BSD")}
    assert [r.text for r in found if r.doc_id == 1001] == ["\n".join(bsd.split("\n")[:2])]


def test_related_licences_and_denials(spark):
    # Made-up sentences around the usual wordings.
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published"
    texts = {
        1000: ("LGPL", gnu.format("Lesser General Public License")), 1001: ("AGPL", gnu.format("Affero General Public License")),
        1002: ("GPL", gnu.format("General Public License")), 1003: ("CC-BY-SA", "Text licensed under CC BY-SA 4.0."),
        1004: ("CC-BY-ND", "Photos are licensed under CC BY-ND 4.0"), 1005: ("CC-BY", "licensed under CC BY 4.0, see below"),
        1006: ("CC-BY-NC-ND", "This work is licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
        1007: ("CC-BY-SA", "This work is licensed under a Creative Commons Attribution-ShareAlike 3.0 License"),
        1008: (None, "This work is not licensed under the MIT License"), 1009: (None, "The tool was never released under the MIT license."),
        1010: ("LGPL", gnu.format("Lesser General Public License").replace(" ", "\n * ")),
        1011: ("MIT", "The parser is licensed under the MIT License, which is not long."),
        1012: (None, "It is no longer licensed under the GNU General Public License"),
    }
    rows = [(i, f"{FILLER} {i}\n{FILLER}\nplain words number {i}") for i in range(200)] + [(i, t) for i, (_, t) in texts.items()]
    found = {r.doc_id: r.family for r in licences.scan_licences(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {i: family for i, (family, _) in texts.items() if family}


def test_many_notices_in_a_long_text(spark):
    text = f"{FILLER}\nReleased under\nthe MIT License.\n" * 5_000
    docs = spark.createDataFrame([(None, text), (2, FILLER)], "doc_id long, text string")
    found = licences.scan_licences(docs).collect()
    assert sorted(r.paragraph for r in found) == list(range(1, 15_000, 3))
    assert {(r.doc_id, r.family, r.text) for r in found} == {(None, "MIT", "Released under\nthe MIT License.")}


def test_documents_table(spark, sf01):
    docs = spark.read.parquet(os.path.join(sf01, "documents.parquet"))
    found = {(r.doc_id, r.paragraph) for r in licences.scan_licences(docs).collect()}
    marked = {(r.doc_id, n) for r in docs.collect() for n, line in enumerate((r.text or "").split("\n"))
              if re.search("licensed under|license|rights reserved", line, re.I)}
    assert found == marked != set()
