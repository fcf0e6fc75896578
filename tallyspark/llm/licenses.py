"""Licence scans: template markup compiled to token automata.

A template is the wording of a licence notice with two kinds of markup:

* ``[[ words ]]`` is an optional region: present in full or left out;
* ``{{name:2-5}}`` is a replaceable region: any 2 to 5 words stand there.

Everything else is mandatory wording and must match word for word. Case (A-Z),
punctuation and white space carry no meaning: texts and templates are compared
as sequences of words, a word being a run of letters a-z, digits and non-ASCII
characters.
"""

from __future__ import annotations

import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.texts import per_text, read_table, text_bytes

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
MARKUP = re.compile(r"\[\[|\]\]|\{\{\w+:\d+-\d+\}\}|[^\[\]{}]+")

# Plain names of licence families; each place where one stands is counted.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

BSD_START = ("redistribution and use in source and binary forms with or without modification are permitted provided "
             "that the following conditions are met [[1]] redistributions of source code must retain the above copyright "
             "notice this list of conditions and the following disclaimer [[2]] redistributions in binary form must "
             "reproduce the above copyright notice this list of conditions and the following disclaimer in the "
             "documentation and or other materials provided with the distribution ")
BSD_END = ("this software is provided by {{holder:1-12}} as is and any express or implied warranties including but not "
           "limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no "
           "event shall {{holder:1-12}} be liable for any direct indirect incidental special exemplary or consequential "
           "damages including but not limited to procurement of substitute goods or services loss of use data or profits "
           "or business interruption however caused and on any theory of liability whether in contract strict liability "
           "or tort including negligence or otherwise arising in any way out of the use of this software even if advised "
           "of the possibility of such damage")


def spelled_out(*terms: str) -> tuple[str, ...]:
    """Creative Commons notices with the name in full, for versions x.0 and x.5."""
    return tuple(f"licensed under [[a]] [[the]] creative commons attribution {term} {{{{version:1-1}}}} {minor}"
                 for term in terms for minor in (0, 5))


# Notices, opening clauses and whole texts of public licences, by SPDX-like label.
# A changed text still has its opening clause, but not the label of the whole text.
NOTICES = {
    "mit-whole": "permission is hereby granted free of charge to any person obtaining a copy of this software and "
                 "associated documentation files the software to deal in the software without restriction including "
                 "without limitation the rights to use copy modify merge publish distribute sublicense and or sell "
                 "copies of the software and to permit persons to whom the software is furnished to do so subject to "
                 "the following conditions the above copyright notice and this permission notice [[including the next "
                 "paragraph]] shall be included in all copies or substantial portions of the software the software is "
                 "provided as is without warranty of any kind express or implied including but not limited to the "
                 "warranties of merchantability fitness for a particular purpose and noninfringement in no event shall "
                 "the authors or copyright holders be liable for any claim damages or other liability whether in an "
                 "action of contract tort or otherwise arising from out of or in connection with the software or the "
                 "use or other dealings in the software",
    "bsd-2-clause": BSD_START + BSD_END,
    "bsd-3-clause": BSD_START + "[[3]] neither the name of {{holder:1-12}} nor the names of its contributors may be used "
                    "to endorse or promote products derived from this software without specific prior written "
                    "permission " + BSD_END,
    "isc-whole": "permission to use copy modify and or distribute this software for any purpose with or without fee is "
                 "hereby granted provided that the above copyright notice and this permission notice appear in all "
                 "copies the software is provided as is and the author disclaims all warranties with regard to this "
                 "software including all implied warranties of merchantability and fitness in no event shall the author "
                 "be liable for any special direct indirect or consequential damages or any damages whatsoever resulting "
                 "from loss of use data or profits whether in an action of contract negligence or other tortious action "
                 "arising out of or in connection with the use or performance of this software",
    "lgpl-2.0": "library general public license [[as published by the free software foundation either]] version 2",
    "lgpl-2.1": "lesser general public license [[as published by the free software foundation either]] version 2 1",
    "lgpl-3.0": "lesser general public license [[as published by the free software foundation either]] version 3",
    "agpl-3.0": "affero general public license [[as published by the free software foundation either]] version 3",
    "mit-text": "permission is hereby granted free of charge to any person obtaining a copy of "
                "{{work:1-12}} to deal in {{work:1-4}} without restriction [[including without "
                "limitation the rights to use copy modify merge publish distribute sublicense "
                "and or sell copies]]",
    "mit-notice": "[[this work is]] released under the [[terms of the]] mit license",
    "apache-2.0": "licensed under the apache license version 2 0",
    "gpl-2.0": "[[gnu]] general public license [[as published by the free software foundation "
               "either]] version 2",
    "gpl-3.0": "[[gnu]] general public license [[as published by the free software foundation "
               "either]] version 3",
    "cc-by": ("licensed under [[a]] [[creative commons]] cc by [[sa]] {{version:1-1}} 0",
              *spelled_out("[[sharealike]]", "share alike")),
    "cc-by-nc": ("licensed under [[a]] [[creative commons]] cc by nc [[sa]] [[nd]] {{version:1-1}} 0",
                 *spelled_out(*(f"{nc} [[sharealike]] [[share alike]] [[noderivatives]] [[noderivs]] [[no derivatives]]"
                                for nc in ("noncommercial", "non commercial")))),
    "cc-by-nd": spelled_out("noderivatives", "noderivs", "no derivatives"),
    "bsd": "redistribution and use in source and binary forms with or without modification are "
           "permitted provided that the following conditions are met",
    "isc": "permission to use copy modify and or distribute this software for any purpose with "
           "or without fee is hereby granted",
    "mpl-2.0": "this source code form is subject to the terms of the mozilla public license v 2 0",
    "unlicense": "this is free and unencumbered software released into the public domain",
}


@dataclass
class Automaton:
    """States 0..n; ``steps[s]`` maps a word to the next state, ``anything``
    holds states that any word leaves, ``free`` moves that take no word."""

    label: str
    steps: list[dict[bytes, int]] = field(default_factory=lambda: [{}])
    anything: set[int] = field(default_factory=set)
    free: dict[int, list[int]] = field(default_factory=dict)
    mandatory: int = 0

    def reach(self, states: set[int]) -> set[int]:
        """The states, and those that free moves lead to."""
        todo, seen = list(states), set(states)
        while todo:
            for target in self.free.get(todo.pop(), ()):
                if target not in seen:
                    seen.add(target)
                    todo.append(target)
        return seen

    def add(self, word: bytes | None) -> None:
        """Append a state that ``word`` leads to, or any word if None."""
        if word is None:
            self.anything.add(len(self.steps) - 1)
        else:
            self.steps[-1][word] = len(self.steps)
        self.steps.append({})

    def first_words(self) -> set[bytes]:
        return {word for state in self.reach({0}) for word in self.steps[state]}

    def accepts(self, words: list[bytes], start: int) -> bool:
        """Whether the template stands at word ``start``."""
        return self.end(words, start) is not None

    def end(self, words: list[bytes], start: int) -> int | None:
        """The word behind the template if it stands at word ``start``."""
        final, states = len(self.steps) - 1, self.reach({0})
        while final not in states:
            if start == len(words) or not states:
                return None
            word = words[start]
            states = self.reach({self.steps[s][word] for s in states if word in self.steps[s]}
                                | {s + 1 for s in states & self.anything})
            start += 1
        return start


def compile_template(label: str, markup: str) -> Automaton:
    """Build the automaton of one template. It must start with a word, not
    with a replaceable region; regions don't nest."""
    made, opened = Automaton(label), None
    for piece in MARKUP.findall(markup):
        if piece == "[[":
            opened = len(made.steps) - 1
        elif piece == "]]":
            made.free.setdefault(opened, []).append(len(made.steps) - 1)
            # A state of its own after the region, so regions can follow each other.
            opened = None
        elif piece.startswith("{{"):
            least, most = map(int, piece[2:-2].split(":")[1].split("-"))
            for _ in range(least):
                made.add(None)
            skips = []
            for _ in range(most - least):
                skips.append(len(made.steps) - 1)
                made.add(None)
            for state in skips:
                made.free.setdefault(state, []).append(len(made.steps) - 1)
        else:
            for word in WORD.findall(piece.lower().encode()):
                made.add(word)
                made.mandatory += opened is None
    if 0 in made.anything or not made.first_words():
        raise ValueError(f"template {label!r} must start with a word")
    return made


def scanner(phrases: dict[str, str], templates: dict[str, str | tuple[str, ...]]):
    """A function from a text's bytes to its licence findings. A template that stands
    inside another's match, behind its first word, doesn't count: the name of the
    Lesser GPL holds that of the GPL."""
    compiled = [(compile_template(label, phrase), True) for phrase, label in phrases.items()]
    compiled += [(compile_template(label, markup), False) for label, markups in templates.items()
                 for markup in ([markups] if isinstance(markups, str) else markups)]
    by_word: dict[bytes, list] = {}
    for automaton, is_phrase in compiled:
        for word in automaton.first_words():
            by_word.setdefault(word, []).append((automaton, is_phrase))
    anchors = set(by_word)

    def scan(text: bytes) -> tuple:
        words = WORD.findall(text.lower())
        places, names, labels, most, covered = [], set(), set(), 0, 0
        if not anchors.isdisjoint(words):
            for at, word in enumerate(words):
                if word in anchors:
                    before = covered
                    for automaton, is_phrase in by_word[word]:
                        end = automaton.end(words, at)
                        if end is not None and (is_phrase or end > before):
                            labels.add(automaton.label)
                            most = max(most, automaton.mandatory)
                            if is_phrase:
                                places.append(at)
                                names.add(automaton.label)
                            else:
                                covered = max(covered, end)
        return (len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(names)), ",".join(sorted(labels)), 1 - 0.5 ** (most / 2))
    return scan


def scan_licenses(docs: DataFrame, phrases: dict[str, str] | None = None,
                  templates: dict[str, str | tuple[str, ...]] | None = None) -> DataFrame:
    """Add a ``licenses`` struct to every row of ``docs`` (column ``text``).

    Its fields: ``n_words``; ``n_base``, the places of plain licence names, with
    the smallest and largest (``first_word``, ``last_word``, counted in words
    from 0, null if there are none); ``base_labels`` and ``labels``, distinct,
    sorted and comma-joined; ``score``, which grows towards 1 with the number of
    mandatory words in the longest matching template and is 0 without a match.
    A null text counts as empty: no words, no labels.
    """
    find = per_text("n_words long, n_base long, first_word long, last_word long, "
                    "base_labels string, labels string, score double")(
        scanner(PHRASES if phrases is None else phrases, NOTICES if templates is None else templates))
    return docs.withColumn("licenses", find(text_bytes()))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence names and notices in every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).select("doc_id", "licenses.*")
