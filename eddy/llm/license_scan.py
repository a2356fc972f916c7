"""Find licence texts and notices by matching marked-up templates.

A template is a licence text with markup: ``<<optional>> ... <<end>>`` encloses
wording that may be missing, and ``<<any 0-12>>`` stands for that many words of
any kind, such as a name.  Templates are compiled into one automaton over words.
It accepts a stretch of text only if all other wording matches word for word;
case and punctuation do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eddy.llm.words import slices, utf8

# Words are ASCII letters and digits and all characters beyond ASCII, as bytes.
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}


def _spellings(text: str, *pairs: tuple[str, str]) -> list[str]:
    """The template in all combinations of two spellings of some of its wording."""
    texts = [text]
    for usual, other in pairs:
        texts += [t.replace(usual, other) for t in texts]
    return texts


_DISCLAIMER = """
THIS SOFTWARE IS PROVIDED BY <<any 1-12>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
SHALL <<any 1-12>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
(INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
DAMAGE."""
_EXPRESS = ("ANY EXPRESS OR", "ANY EXPRESSED OR")
_BSD_START = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: <<optional>>1.<<end>> Redistributions of source code must retain the
above copyright notice, this list of conditions and the following disclaimer. <<optional>>2.<<end>> Redistributions in
binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution. """

# Public licence texts and the notices that commonly refer to them.
TEMPLATES = {
    "mit": [*_spellings("""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including without
        limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
        Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
        The above copyright notice and this permission notice <<optional>>(including the next paragraph)<<end>> shall
        be included in all copies or substantial portions of the Software.
        THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO
        THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL
        <<any 1-12>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE
        SOFTWARE.""", ("NONINFRINGEMENT", "NON-INFRINGEMENT")),
        "<<optional>>This <<any 1-4>> is<<end>> <<optional>>released<<end>> <<optional>>licensed<<end>> under the "
        "<<optional>>terms of the<<end>> MIT License"],
    "isc": _spellings("""Permission to use, copy, modify, and<<optional>>/or<<end>> distribute this software for any
        purpose with or without fee is hereby granted, provided that the above copyright notice and this permission
        notice appear in all copies.
        THE SOFTWARE IS PROVIDED "AS IS" AND <<any 1-12>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 1-12>> BE LIABLE FOR
        ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE,
        DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN
        CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE.""", ("DISCLAIMS", "DISCLAIM")),
    "bsd-2-clause": _spellings(_BSD_START + _DISCLAIMER, _EXPRESS),
    "bsd-3-clause": _spellings(_BSD_START + """<<optional>>3.<<end>> Neither the name of <<any 1-12>> nor the names of its
        contributors may be used to endorse or promote products derived from this software without specific prior
        written permission. """ + _DISCLAIMER, _EXPRESS),
    "apache-2.0": ["Licensed under the Apache License, Version 2.0 <<optional>>(the \"License\"); you may not use this "
                   "file except in compliance with the License<<end>>"],
    "gpl-2.0": ["under the <<optional>>terms of the<<end>> GNU General Public License <<optional>>as published by the "
                "Free Software Foundation; either<<end>> version 2"],
    "gpl-3.0": ["under the <<optional>>terms of the<<end>> GNU General Public License <<optional>>as published by the "
                "Free Software Foundation; either<<end>> version 3"],
    "cc-by-4.0": ["licensed under <<optional>>a<<end>> <<optional>>the<<end>> CC BY 4.0",
                  "Creative Commons Attribution 4.0 International <<optional>>Public<<end>> License"],
    "cc-by-nc-4.0": ["licensed under <<optional>>a<<end>> <<optional>>the<<end>> CC BY-NC 4.0",
                     "Creative Commons Attribution-NonCommercial 4.0 International <<optional>>Public<<end>> License"],
    "copyright-notice": ["Copyright <<optional>>(c)<<end>> <<any 1-12>> All rights reserved"],
}

_MARKUP = re.compile(r"<<\s*(optional|end|any)\s*(?:(\d+)-(\d+))?\s*>>")


class TemplateAutomaton:
    """All templates as one automaton over words; its states are built when first met."""

    def __init__(self, templates: dict[str, list[str]]):
        self.nodes: list[tuple] = []  # ("word", w) | ("any",) | ("skip", target) | ("accept", label)
        begins = []
        for label, texts in templates.items():
            for text in texts:
                begins.append(len(self.nodes))
                self._compile(text)
                self.nodes.append(("accept", label))
        self.states: dict[frozenset, int] = {}
        self.members: list[frozenset] = []
        self.accepts: list[frozenset] = []
        self.moves: list[dict[bytes, int]] = []
        self.other: list[int | None] = []
        self.start = self._state(begins)
        self.heads = {self.nodes[n][1] for n in self.members[self.start] if self.nodes[n][0] == "word"}
        if any(self.nodes[n][0] != "word" for n in self.members[self.start]):
            raise ValueError("a template must begin with wording, not with free words")

    def _compile(self, text: str) -> None:
        """Append the template's nodes; each leads to the next, ``skip`` also to its target."""
        opened, at = [], 0
        for mark in [*_MARKUP.finditer(text), None]:
            for word in WORD.findall(text[at:mark.start() if mark else None].lower().encode()):
                self.nodes.append(("word", word))
            if mark is None:
                break
            at = mark.end()
            if mark[1] == "optional":
                opened.append(len(self.nodes))
                self.nodes.append(("skip", None))
            elif mark[1] == "end":
                self.nodes[opened.pop()] = ("skip", len(self.nodes))
            else:
                least, most = int(mark[2]), int(mark[3])
                self.nodes += [("any",)] * least
                after = len(self.nodes) + 2 * (most - least)
                self.nodes += [("skip", after), ("any",)] * (most - least)
        if opened:
            raise ValueError("an optional part of a template is not closed")

    def _state(self, nodes) -> int:
        reached, todo = set(), list(nodes)
        while todo:
            n = todo.pop()
            if n not in reached:
                reached.add(n)
                if self.nodes[n][0] == "skip":
                    todo += [n + 1, self.nodes[n][1]]
        key = frozenset(n for n in reached if self.nodes[n][0] != "skip")
        if key not in self.states:
            self.states[key] = len(self.members)
            self.members.append(key)
            self.accepts.append(frozenset(self.nodes[n][1] for n in key if self.nodes[n][0] == "accept"))
            self.moves.append({self.nodes[n][1]: -1 for n in key if self.nodes[n][0] == "word"})
            self.other.append(None)
        return self.states[key]

    def _next(self, state: int, word: bytes) -> int:
        named = word in self.moves[state]
        found = self.moves[state][word] if named else self.other[state]
        if found is None or found == -1:
            found = self._state([n + 1 for n in self.members[state]
                                 if self.nodes[n][0] == "any" or self.nodes[n] == ("word", word)])
            if named:
                self.moves[state][word] = found
            else:
                self.other[state] = found
        return found

    def match(self, words: list[bytes], begin: int) -> list[tuple[str, int]]:
        """(label, end) of every template that fits from ``begin``, with its longest fit."""
        state, ends = self.start, {}
        for i in range(begin, len(words)):
            state = self._next(state, words[i])
            if not self.members[state]:
                break
            for label in self.accepts[state]:
                ends[label] = i + 1
        return list(ends.items())


def _scan(templates: dict[str, list[str]], phrases: dict[str, str]):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = TemplateAutomaton(templates)
        known: dict[bytes, list[tuple[list[bytes], str]]] = {}
        for phrase, label in phrases.items():
            parts = phrase.encode().split()
            known.setdefault(parts[0], []).append((parts, label))
        heads = automaton.heads | set(known)
        for batch in slices(batches):
            rows = []
            for text in utf8(batch.column(1)):
                words = WORD.findall(text.lower())  # bytes: only A-Z change
                places, base, spans = [], set(), []
                if not heads.isdisjoint(words):
                    for i in [i for i, w in enumerate(words) if w in heads]:
                        for parts, label in known.get(words[i], ()):
                            if words[i:i + len(parts)] == parts:
                                places.append(i)
                                base.add(label)
                        if words[i] in automaton.heads:
                            spans += [(label, i, end) for label, end in automaton.match(words, i)]
                rows.append((len(words), len(places), min(places, default=None), max(places, default=None),
                             ",".join(sorted(base)), ",".join(sorted(base | {s[0] for s in spans})),
                             1.0 if spans else 0.5 if places else 0.0,
                             [{"label": s[0], "first_word": s[1], "end_word": s[2]} for s in spans]))
            columns = list(zip(*rows)) or [()] * 8
            span = pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("end_word", pa.int64())])
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(span)]
            yield pa.record_batch([batch.column(0), *(pa.array(c, t) for c, t in zip(columns, kinds))],
                                  names=["doc_id", "n_words", "n_base", "first_word", "last_word",
                                         "base_labels", "labels", "score", "templates"])
    return scan


def licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
             templates: dict[str, list[str]] = TEMPLATES, phrases: dict[str, str] = PHRASES) -> DataFrame:
    """Licence wording of every text: one row per row of ``docs``.

    ``n_base`` counts the places of the plain ``phrases``, ``first_word`` and
    ``last_word`` are their smallest and largest start (words from 0) and
    ``base_labels`` their labels.  ``labels`` adds those of matching templates,
    ``templates`` says where each was found.  ``score`` is 1 if a template matches,
    0.5 if only phrases occur, else 0.

    Null texts count as empty, with no words and empty labels.  Repeated rows are
    scanned each, ids may be null, and other columns of ``docs`` are ignored.
    """
    return docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column)).mapInArrow(
        _scan(templates, phrases),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, templates array<struct<label string, first_word long, end_word long>>")
