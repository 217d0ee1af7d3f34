"""License notices found by matching template markup.

License texts are published as templates: mandatory wording, optional
regions and replaceable regions. Each template is compiled into an automaton
over words, and a document matches where the automaton accepts, that is,
where all mandatory wording stands exactly and only the marked regions vary.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from enerlake.llm.texts import ALPHANUMERIC, byte_table, packed, text_slices, words

#: Names of licenses in running text.
MENTIONS = {
    "mit": ["MIT license"],
    "apache": ["Apache license"],
    "gpl": ["General Public License"],
}

#: Short notices that put a text under a license.
NOTICES = {
    "mit-notice": [
        '<<var;name="verb";original="Released";match="released|licensed|distributed|available">> under the '
        "<<beginOptional>>terms of the<<endOptional>> MIT License"],
    "apache-2.0": [
        "Licensed under the Apache License <<beginOptional>>Version<<endOptional>> 2.0",
        "SPDX-License-Identifier: Apache-2.0"],
    "gpl-3.0": [
        "licensed under the <<beginOptional>>terms of the<<endOptional>> <<beginOptional>>GNU<<endOptional>> General "
        "Public License <<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 3"],
    "gpl-2.0": [
        "licensed under the <<beginOptional>>terms of the<<endOptional>> <<beginOptional>>GNU<<endOptional>> General "
        "Public License <<beginOptional>>as published by the Free Software Foundation either<<endOptional>> version 2"],
    "cc-by-nc-4.0": [
        "Licensed under <<beginOptional>>a<<endOptional>> CC BY-NC 4.0 <<beginOptional>>license<<endOptional>>",
        "Creative Commons Attribution-NonCommercial 4.0"],
    "bsd-notice": [
        "Redistribution and use in source and binary forms with or without modification are permitted provided that "
        "the following conditions are met"],
    "copyright": [
        'Copyright <<beginOptional>>c<<endOptional>> <<var;name="holder";original="year and name";match=".{1,12}">> '
        "All rights reserved"],
}

_ITEM = '<<var;name="bullet";original="1.";match=".{0,1}">>'
_BSD = ("Redistribution and use in source and binary forms with or without modification are permitted provided that the following "
        f"conditions are met {_ITEM} Redistributions of source code must retain the above copyright notice this list of conditions "
        f"and the following disclaimer {_ITEM} Redistributions in binary form must reproduce the above copyright notice this list "
        "of conditions and the following disclaimer in the documentation and or other materials provided with the distribution ")


def _gnu(name: str, version: str) -> list[str]:
    """The notice in source files and the head of the full text."""
    return [f"free software you can redistribute it and or modify it under the terms of the GNU {name} as published by the Free "
            f"Software Foundation <<beginOptional>>either<<endOptional>> version {version} of the License",
            f'GNU {name} Version {version} <<var;name="month";original="June";match="29 June|19 November|June|February">>']


#: The wording of common licenses, or the notice that their authors ask for in each file.
TEXTS = {
    "mit-text": [
        "Permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation "
        "files the Software to deal in the Software without restriction including without limitation the rights to use copy modify "
        "merge publish distribute sublicense and or sell copies of the Software and to permit persons to whom the Software is "
        "furnished to do so subject to the following conditions The above copyright notice and this permission notice "
        "<<beginOptional>>including the next paragraph<<endOptional>> shall be included in all copies or substantial portions of "
        "the Software"],
    "isc": [
        "Permission to use copy modify and <<beginOptional>>or<<endOptional>> distribute this software for any purpose with or "
        "without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies"],
    "bsd-2-clause": [_BSD + "This software is provided by"],
    "bsd-3-clause": [
        _BSD + _ITEM + ' Neither the name of <<var;name="holder";original="the copyright holder";match=".{1,20}">> nor the names of '
        '<<var;name="whose";original="its";match=".{1,3}">> contributors may be used to endorse or promote products derived from '
        "this software without specific prior written permission"],
    "apache-2.0": ["Apache License Version 2.0 January 2004"],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License v 2.0",
        "Mozilla Public License Version 2.0"],
    "gpl-2.0": _gnu("General Public License", "2"),
    "gpl-3.0": _gnu("General Public License", "3"),
    "lgpl-2.1": _gnu("Lesser General Public License", "2.1"),
    "lgpl-3.0": _gnu("Lesser General Public License", "3"),
    "agpl-3.0": _gnu("Affero General Public License", "3"),
    "unlicense": ["This is free and unencumbered software released into the public domain"],
    "cc0-1.0": ["CC0 1.0 Universal"],
}

_NC = '<<var;name="nc";original="NonCommercial";match="NonCommercial|Non Commercial">>'
_SA = '<<var;name="sa";original="ShareAlike";match="ShareAlike|Share Alike">>'
_ND = '<<var;name="nd";original="NoDerivatives";match="NoDerivatives|NoDerivs|No Derivatives|No Derivs">>'
for _kind, _terms in {"by": "", "by-sa": _SA, "by-nd": _ND, "by-nc": _NC, "by-nc-sa": f"{_NC} {_SA}", "by-nc-nd": f"{_NC} {_ND}"}.items():
    for _version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
        if f"cc-{_kind}-{_version}" not in NOTICES:
            TEXTS[f"cc-{_kind}-{_version}"] = [
                f"Licensed under <<beginOptional>>a<<endOptional>> CC {_kind} {_version} <<beginOptional>>license<<endOptional>>",
                f"Creative Commons Attribution {_terms} {_version}"]

_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_MARK = re.compile(r'<<(beginOptional|endOptional|var)(?:;(?:(?!>>).)*?match="([^"]*)")?[^>]*>>')
_MEMBER, _ = byte_table(ALPHANUMERIC)


def _tokens(text: str) -> list[bytes]:
    return _WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text).encode())


@dataclass
class Automaton:
    """Words lead from state to state; ``free`` edges need no word. The last state accepts."""

    label: str
    words: list[dict[bytes | None, set[int]]] = field(default_factory=lambda: [{}])
    free: dict[int, set[int]] = field(default_factory=dict)
    mandatory: list[bytes] = field(default_factory=list)

    def add(self, choices: list[bytes | None], at: int) -> int:
        """A step from state ``at`` on any of the words (None: every word) to a new state."""
        self.words.append({})
        for word in choices:
            self.words[at].setdefault(word, set()).add(len(self.words) - 1)
        return len(self.words) - 1

    def closed(self, states: set[int]) -> frozenset[int]:
        todo, seen = list(states), set(states)
        while todo:
            for nxt in self.free.get(todo.pop(), ()):
                if nxt not in seen:
                    seen.add(nxt)
                    todo.append(nxt)
        return frozenset(seen)

    def match(self, text: list[bytes], at: int) -> int | None:
        """End of the longest accepted run of words from ``at`` on, or None."""
        states, found = self.closed({0}), None
        while states:
            if len(self.words) - 1 in states:
                found = at
            if at == len(text):
                break
            word = text[at]
            states = self.closed({n for s in states for key in (word, None) for n in self.words[s].get(key, ())})
            at += 1
        return found


def compile_template(label: str, template: str) -> Automaton:
    """Compile template markup into an automaton.

    ``<<beginOptional>>...<<endOptional>>`` may be left out. A
    ``<<var;...;match="...">>`` region takes one of the words or phrases
    listed as ``a|b``, or any ``.{m,n}`` words (``.+``: 1 to 20).
    """
    out, at, opened, here = Automaton(label), 0, [], 0
    for mark in [*_MARK.finditer(template), None]:
        for word in _tokens(template[here:mark.start() if mark else len(template)]):
            at = out.add([word], at)
            if not opened:
                out.mandatory.append(word)
        if mark is None:
            break
        here = mark.end()
        if mark[1] == "beginOptional":
            opened.append(at)
        elif mark[1] == "endOptional":
            out.free.setdefault(opened.pop(), set()).add(at)
        elif gap := re.fullmatch(r"\.(?:\+|\{(\d+),(\d+)\})", mark[2] or ".+"):
            least, most = int(gap[1] or 1), int(gap[2] or 20)
            skips = []
            for i in range(most):
                if i >= least:
                    skips.append(at)
                at = out.add([None], at)
            for state in skips:
                out.free.setdefault(state, set()).add(at)
        else:
            ends = []
            for phrase in mark[2].split("|"):
                state = at
                for word in _tokens(phrase):
                    state = out.add([word], state)
                ends.append(state)
            out.words.append({})
            at = len(out.words) - 1
            for state in ends:
                out.free.setdefault(state, set()).add(at)
    if opened or not out.mandatory:
        raise ValueError(f"template of {label} has an open region or no mandatory wording")
    return out


@lru_cache(maxsize=4)
def _compiled(templates: tuple[tuple[str, str], ...]):
    """Automata by the word they can start with, and a pattern that any match contains."""
    by_start: dict[bytes | None, list[Automaton]] = {}
    needed = set()
    for label, template in templates:
        automaton = compile_template(label, template)
        for word in {w for s in automaton.closed({0}) for w in automaton.words[s]}:
            by_start.setdefault(word, []).append(automaton)
        needed.add(max(automaton.mandatory, key=len))
    return by_start, re.compile(b"|".join(re.escape(x) for x in sorted(needed, key=len)), re.IGNORECASE)


def scan_licenses(docs: DataFrame, templates: dict[str, list[str]] | None = None) -> DataFrame:
    """Adds ``n_words`` and ``matches`` to every document.

    ``matches`` lists ``label``, ``start`` and ``end`` (word numbers from 0,
    end exclusive) of every accepted place, in order; for each template and
    start the longest. A-Z is lower-cased, and words are runs of ASCII
    letters, digits and non-ASCII characters, so punctuation and line breaks
    do not matter. Null and empty texts have no words and no matches. Input
    columns of the new names are replaced.
    """
    chosen = tuple((k, t) for k, ts in templates.items() for t in ts) if templates else tuple(
        (k, t) for group in (MENTIONS, NOTICES, TEXTS) for k, ts in group.items() for t in ts)
    docs = docs.drop("n_words", "matches")
    kept = docs.columns
    kind = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_start, needed = _compiled(chosen)
        for part in text_slices(batches):
            data, offsets = packed(part.column("text"))
            _, _, held = words(data, offsets, _MEMBER)
            buffer = data.tobytes()
            found = []
            for first, last in zip(offsets[:-1], offsets[1:]):
                spans = []
                if needed.search(buffer, first, last):
                    text = _WORD.findall(buffer[first:last].lower())
                    for at, word in enumerate(text):
                        for automaton in (*by_start.get(word, ()), *by_start.get(None, ())):
                            if (end := automaton.match(text, at)) is not None:
                                spans.append({"label": automaton.label, "start": at, "end": end})
                found.append(spans)
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(np.diff(held)), pa.array(found, kind)],
                                             names=[*kept, "n_words", "matches"])

    schema = docs.limit(0).withColumns({
        "n_words": F.lit(0).cast("long"),
        "matches": F.expr("cast(array() as array<struct<label: string, start: bigint, end: bigint>>)")}).schema
    return docs.mapInArrow(scan, schema)
