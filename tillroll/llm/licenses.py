"""Find licence statements by templates with optional and replaceable wording.

A template is ordinary text with two kinds of markup: what stands between
``<<beginOptional>>`` and ``<<endOptional>>`` may be missing, and
``<<var;N>>`` stands for up to N words of any kind.  Each template becomes a
small automaton over words, which accepts only if all other wording is there.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.tables import table

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARKUP = re.compile(r"<<(beginOptional|endOptional|var;\d+)>>")

# Phrases that name a licence, and the label each one gives.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

_PUBLISHED = "<<beginOptional>> as published by the Free Software Foundation<<endOptional>><<beginOptional>>, either<<endOptional>>"


def _gnu_notice(name: str, version: str) -> str:
    """Notice of a GNU licence, in the long wording of source files or in one sentence."""
    return f"under the <<beginOptional>>terms of the<<endOptional>> GNU {name} General Public License{_PUBLISHED} version {version}"


# Notices by which a text is put under a licence, labelled by the licence's short identifier.
NOTICES = {
    "apache-2.0": "Licensed under the Apache License, Version 2.0 <<beginOptional>>(the \"License\"); you may not use "
                  "this <<var;3>> except in compliance with the License<<endOptional>>",
    "gpl-2.0": _gnu_notice("", "2"),
    "gpl-3.0": _gnu_notice("", "3"),
    "lgpl-2.1": _gnu_notice("Lesser", "2.1"),
    "lgpl-3.0": _gnu_notice("Lesser", "3"),
    "agpl-3.0": _gnu_notice("Affero", "3"),
    "mpl-2.0": "subject to the terms of the Mozilla Public License, "
               "<<beginOptional>>v.<<endOptional>> <<beginOptional>>version<<endOptional>> 2.0",
    "epl-2.0": "made available under the terms of the Eclipse Public License <<beginOptional>>v.<<endOptional>> 2.0",
    "mit-notice": "<<beginOptional>>Released<<endOptional>> <<beginOptional>>Licensed<<endOptional>> under the MIT License",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this <<var;2>> and "
                 "associated documentation files (the <<var;2>>), to deal in the <<var;2>> without restriction",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted "
                 "provided that the following conditions are met",
    "isc-grant": "Permission to use, copy, modify, and<<beginOptional>>/or<<endOptional>> distribute this software for any "
                 "purpose with or without fee is hereby granted",
    "unlicense": "This is free and unencumbered software released into the public domain",
    "cc-by-4.0": "Licensed under <<beginOptional>>a<<endOptional>> CC BY 4.0",
    "cc-by-nc-4.0": "Licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0",
    "cc-by-sa-4.0": "Licensed under <<beginOptional>>a<<endOptional>> CC BY-SA 4.0",
}

# Licences that a source file may name in a line of its own, by the identifiers of the SPDX list.
IDENTIFIERS = ("apache-2.0", "gpl-2.0", "gpl-3.0", "lgpl-2.1", "lgpl-3.0", "agpl-3.0", "mpl-2.0", "epl-2.0", "mit", "bsd-2-clause",
               "bsd-3-clause", "isc", "unlicense", "cc0-1.0", "cc-by-4.0", "cc-by-nc-4.0", "cc-by-sa-4.0")

TEMPLATES = [*((text, label) for label, text in NOTICES.items()),
             *((f"SPDX-License-Identifier: {name}", name) for name in IDENTIFIERS)]


def _words(text: str) -> list[bytes]:
    return _WORD.findall(text.encode().lower())


class TemplateAutomaton:
    """States 0 to n in reading order; from state k the word ``step[k]`` (None: any) leads to k + 1."""

    def __init__(self, template: str) -> None:
        self.step: list[bytes | None] = []
        self.skip: dict[int, set[int]] = {}
        self.needed: list[bytes] = []
        opened: list[int] = []
        for k, part in enumerate(_MARKUP.split(template)):
            if not k % 2:
                words = _words(part)
                self.step += words
                self.needed += words if not opened else []
            elif part == "beginOptional":
                opened.append(len(self.step))
            elif part == "endOptional":
                self.skip.setdefault(opened.pop(), set()).add(len(self.step))
            else:
                most = int(part.split(";")[1])
                end = len(self.step) + most
                for state in range(len(self.step), end):
                    self.skip.setdefault(state, set()).add(end)
                self.step += [None] * most
        self.start = self._reach({0})

    def _reach(self, states: set[int]) -> set[int]:
        """The states and all that follow from them by leaving out optional wording."""
        todo = list(states)
        while todo:
            new = self.skip.get(todo.pop(), set()) - states
            states |= new
            todo += new
        return states

    def accepts(self, words: list[bytes], at: int) -> bool:
        """Whether a statement that fits the template begins at word ``at``."""
        states = self.start
        while states and len(self.step) not in states:
            if at >= len(words):
                return False
            states = self._reach({k + 1 for k in states if self.step[k] in (None, words[at])})
            at += 1
        return bool(states)

    def found(self, words: list[bytes], places: dict[bytes, list[int]]) -> bool:
        """Whether a statement begins anywhere; only starts that a needed word allows are tried."""
        if not self.needed:
            return False
        first = self.needed[0]
        position = self.step.index(first)
        return any(self.accepts(words, at) for place in places.get(first, ()) for at in range(max(0, place - position), place + 1))


class LicenseScanner:
    """Looks for phrases and templates in one text at a time."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]]) -> None:
        self.phrases = [(_words(p), label) for p, label in phrases.items()]
        self.templates = [(TemplateAutomaton(t), label) for t, label in templates]
        # A text without the longest word of any of them is passed over; short words are looked up as a phrase.
        needed = [p for p, _ in self.phrases] + [a.needed for a, _ in self.templates if a.needed]
        longest = {max(words, key=lambda w: (len(w), w)): words for words in needed}
        self.rare = sorted(w for w in longest if len(w) > 3)
        short = [rb"[^0-9a-z\x80-\xff]+".join(words) for w, words in longest.items() if len(w) <= 3]
        self.short = re.compile(b"|".join(short)) if short else None

    def scan(self, text: bytes) -> tuple[int, int | None, int | None, list[str], list[str]]:
        text = text.lower()
        if not (any(w in text for w in self.rare) or self.short and self.short.search(text)):
            return 0, None, None, [], []
        words = _WORD.findall(text)
        wanted = {p[0] for p, _ in self.phrases} | {a.needed[0] for a, _ in self.templates if a.needed}
        places: dict[bytes, list[int]] = {}
        for k, word in enumerate(words):
            if word in wanted:
                places.setdefault(word, []).append(k)
        hits = [(at, label) for phrase, label in self.phrases for at in places.get(phrase[0], ())
                if words[at : at + len(phrase)] == phrase]
        named = sorted({label for _, label in hits})
        fitting = sorted({label for automaton, label in self.templates if automaton.found(words, places)})
        starts = [at for at, _ in hits]
        return len(hits), min(starts, default=None), max(starts, default=None), named, fitting


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", phrases: dict[str, str] | None = None,
                  templates: list[tuple[str, str]] | None = None) -> DataFrame:
    """Licence phrases and fitting templates of every document.

    Gives the id, ``n_named`` (places where a phrase's words stand
    consecutively), ``first_word`` and ``last_word`` (the first and last such
    place, words counted from 0, else null), ``named`` (labels of the phrases
    found) and ``fitting`` (labels of the templates that accept a passage).
    ``phrases`` maps each phrase to its label; ``templates`` are pairs of a
    template and its label, and several may share one.
    A-Z are lower-cased; punctuation only parts words.  Null and empty texts
    have no places; repeated rows are kept.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    scanner = LicenseScanner(phrases or PHRASES, templates or TEMPLATES)
    columns = {"n_named": pa.int64(), "first_word": pa.int64(), "last_word": pa.int64(),
               "named": pa.list_(pa.string()), "fitting": pa.list_(pa.string())}

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [scanner.scan(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(1)]
            rows = zip(*found, strict=True) if found else [[]] * len(columns)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(list(r), t) for r, t in zip(rows, columns.values(), strict=True))], [id_col, *columns])

    return docs.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {kind}, n_named bigint, first_word bigint, last_word bigint, named array<string>, fitting array<string>")


def licensed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The licences each document names or is put under.

    ``score`` is 1 if a whole licence notice fits a template, 0.5 if a licence
    is only named, else 0.
    """
    found = scan_licenses(table(spark, folder, "documents"))
    score = F.when(F.size("fitting") > 0, 1.0).when(F.col("n_named") > 0, 0.5).otherwise(0.0)
    return found.select("doc_id", F.col("n_named").alias("n_base"), "first_word", "last_word",
                        F.array_join("named", ",").alias("base_labels"),
                        F.array_join(F.array_sort(F.array_union("named", "fitting")), ",").alias("labels"), score.alias("score"))
