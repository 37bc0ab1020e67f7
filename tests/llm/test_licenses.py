"""Template automata against regular expressions; phrases against a plain scan."""

import re

import pytest

from tillroll.llm.licenses import PHRASES, TEMPLATES, LicenseScanner, TemplateAutomaton, scan_licenses

TEXTS = [
    None, "", "no statement here", "Licensed under the Apache License, Version 2.0.",
    "été MIT LICENSE, the mit\nlicense and cc-by; CC BY-NC 4.0", "Licensed under CC BY-NC 4.0.",
    "This work is licensed under the GNU General Public License, version 3.", "released under the MIT License",
    "Licensed under the Apache License, Version 3.0", "mit licenses accby cc by",
    "under the terms of it: licensed under the terms of the GNU General Public License version 2",
] + ["filler " * 3000 + "apache license"]


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())


def test_optional_and_replaceable_wording():
    automaton = TemplateAutomaton("under <<beginOptional>>the terms <<beginOptional>>and rules<<endOptional>> of<<endOptional>> law <<var;2>> ends")
    pattern = re.compile(r"under (the terms (and rules )?of )?law (\w+ ){0,2}ends\b")
    for text in ("under law ends", "under law a ends", "under law a b ends", "under law a b c ends", "under the terms of law ends",
                 "under the terms and rules of law x ends now", "under the terms law ends", "under terms of law ends", "law ends", "under"):
        assert automaton.accepts([w.encode() for w in text.split()], 0) == bool(pattern.match(text)), text


def test_places_and_labels(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id int, text string, named string")
    rows = {r.doc_id: r for r in scan_licenses(docs).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        own = words(text)
        hits = [(k, label) for phrase, label in PHRASES.items() for k in range(len(own)) if own[k : k + len(phrase.split())] == phrase.split()]
        starts = [k for k, _ in hits]
        assert (rows[i].n_named, rows[i].first_word, rows[i].last_word) == (len(hits), min(starts, default=None), max(starts, default=None))
        assert rows[i].named == sorted({label for _, label in hits})
    assert [rows[i].fitting for i in (3, 5, 6, 7, 8, 10)] == [["apache-2.0"], ["cc-by-nc-4.0"], ["gpl-3.0"], ["mit-notice"], [], ["gpl-2.0"]]
    assert scan_licenses(docs.limit(0)).count() == 0


# Standard notices, each with the same notice changed so that it no longer puts the text under that licence.
NOTICES = [
    ("gpl-3.0", "it under the terms of the GNU General Public License as published by\n# the Free Software Foundation, either version 3 of the License",
     "it under the terms of the GNU General Public License as amended by the Free Software Foundation, either version 3"),
    ("gpl-2.0", "This work is licensed under the GNU General Public License; version 2", "We dislike the GNU General Public License version 2"),
    ("lgpl-2.1", "under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of",
     "under the terms of the GNU Lesser General Public License; either version 2.0"),
    ("agpl-3.0", "under the terms of the GNU Affero General Public License, version 3", "under the terms of the Affero licence, version 3"),
    ("mpl-2.0", "This Source Code Form is subject to the terms of the Mozilla Public\n * License, v. 2.0.", "the Mozilla Public License, v. 2.0"),
    ("epl-2.0", "are made available under the terms of the Eclipse Public License 2.0", "see the Eclipse Public License v 2.0"),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
     "following conditions are met:", "Redistribution and use in source and binary forms are permitted"),
    ("unlicense", "This is free and unencumbered software released into the public domain.", "This is free software in the public domain"),
    ("apache-2.0", "// SPDX-License-Identifier: Apache-2.0", "License-Identifier: Apache-2.0"),
    ("mit", "SPDX-License-Identifier: MIT", "SPDX-License: MIT"),
    ("gpl-2.0", "/* SPDX-License-Identifier: GPL-2.0-or-later */", "SPDX-License-Identifier: GPL-4.0"),
]


@pytest.mark.parametrize(("label", "fits", "differs"), NOTICES)
def test_standard_notices(label, fits, differs):
    scanner = LicenseScanner(PHRASES, TEMPLATES)
    assert scanner.scan(f"Some words first. {fits} and more".encode())[4] == [label]
    assert label not in scanner.scan(f"Some words first. {differs} and more".encode())[4]
