"""Find licence notices in texts by their sentences.

Texts are cut into sentences, each is normalised (small letters and digits only) and looked
up among the sentences of known notices. The identifiers found, in order, are then matched against
ordered rules: a licence applies where the sentences of one of its notices occur in sequence.
A sentence may run over several lines, also in comments, and may begin and end with any line.

Defined cases: a null or empty text holds no licence; a document names each licence once,
with its first place; repeated rows give repeated findings of one id, reported once; an empty
table gives an empty result.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from exposcape.llm.common import by_batch

RESERVED = "All rights reserved."
BSD_TERMS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the "
    "following conditions are met:\nRedistributions of source code must retain the above copyright notice, this list of "
    "conditions and the following disclaimer.\nRedistributions in binary form must reproduce the above copyright notice, this "
    "list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
BSD_ADVERTISING = "All advertising materials mentioning features or use of this software must display the following acknowledgement:"
BSD_NAMES = ("Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products "
             "derived from this software without specific prior written permission.")


def gnu_notices(identifier: str, name: str, version: str) -> list[tuple[str, str]]:
    """The usual notices of a GNU licence, for one version only and for later ones too; the program's name may precede them."""
    terms = f"You can redistribute it and/or modify it under the terms of the {name}"
    published = "as published by the Free Software Foundation"
    only = [f"{terms} {published}{mark} version {version}{end}." for mark in ",;" for end in ("", " of the License")]
    only += [f"{terms} version {version} {published}.", f"{terms}, version {version}, {published}."]
    later = [f"{terms} {published}{mark} either version {version} of the License, or (at your option) any later version." for mark in ",;"]
    return [*((f"{identifier}-only", notice) for notice in only), *((f"{identifier}-or-later", notice) for notice in later)]


#: Public licence notices: SPDX identifier, and the wordings that grant it, sentence by sentence.
NOTICES = (
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License").\n'
                   "You may not use this file except in compliance with the License."),
    ("Apache-2.0", 'The ASF licenses this file to you under the Apache License, Version 2.0 (the "License").\n'
                   "You may not use this file except in compliance with the License."),
    ("MIT", "Released under the MIT License."),
    ("MIT", "Licensed under the MIT License."),
    ("MIT", "This project is licensed under the MIT License."),
    ("MIT", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
            'documentation files (the "Software"), to deal in the Software without restriction, including without limitation '
            "the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and "
            "to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n"
            "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."),
    ("GPL-3.0-only", "This work is licensed under the GNU General Public License, version 3."),
    ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
    ("GPL-2.0-only", "Licensed under the GNU General Public License, version 2."),
    *gnu_notices("GPL-2.0", "GNU General Public License", "2"),
    *gnu_notices("GPL-3.0", "GNU General Public License", "3"),
    *gnu_notices("LGPL-2.0", "GNU Library General Public License", "2"),
    *gnu_notices("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    *gnu_notices("LGPL-3.0", "GNU Lesser General Public License", "3"),
    *gnu_notices("AGPL-3.0", "GNU Affero General Public License", "3"),
    ("BSD-2-Clause", BSD_TERMS),
    ("BSD-3-Clause", f"{BSD_TERMS}\n{BSD_NAMES}"),
    ("BSD-4-Clause", f"{BSD_TERMS}\n{BSD_ADVERTISING}\n{BSD_NAMES}"),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("ISC", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("ISC", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
            "provided that the above copyright notice and this permission notice appear in all copies."),
    ("0BSD", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0."),
    ("CC0-1.0", "Licensed under CC0 1.0."),
    ("CC0-1.0", "This work is licensed under a Creative Commons Zero 1.0 Universal License."),
    ("CC0-1.0", "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring rights to this "
                "software to the public domain worldwide."),
    ("CC-BY-4.0", "Licensed under CC BY 4.0."),
    ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    ("CC-BY-SA-4.0", "Licensed under CC BY-SA 4.0."),
    ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    ("CC-BY-NC-4.0", "Licensed under CC BY-NC 4.0."),
    ("CC-BY-NC-4.0", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    ("LicenseRef-All-Rights-Reserved", RESERVED),
)
#: Licences whose notice begins with the whole notice of others, which then do not apply.
EXTENDS = {"BSD-3-Clause": ("BSD-2-Clause",), "BSD-4-Clause": ("BSD-2-Clause", "BSD-3-Clause")}

#: Sentences end at lines without a word and at marks followed by white space, so version numbers stay whole.
SENTENCE_END = re.compile(r"\n(?:[^\w\n]*\n)+|(?<=[.:;!?])\s+")
#: Marks such as "a)" or "(2)" before the items of a list.
LIST_MARK = re.compile(r"^\W*(?:\d{1,2}|[A-Za-z])\)\s+(?=\w)")
NOT_PLAIN = re.compile(r"[\W_]+")
#: Unknown sentences allowed between two sentences of a notice, such as list marks and copyright lines.
MAX_GAP = 3


def normalised(sentence: str) -> str:
    return NOT_PLAIN.sub(" ", sentence.lower().replace("©", " copyright ")).strip()


#: Normalised sentences that name a holder, by their possible first words, and the known sentence each stands for.
#: A name such as "Company, Inc." ends a sentence early; what follows it then begins with "nor".
NAMING = (
    (("neither", "nor", "the"), re.compile(r"(neither|nor|the names?) .+ may (not )?be used to endorse or promote products derived from this software "
                                    r"without (specific )?prior written permission"), normalised(BSD_NAMES)),
    (("copyright", "c"), re.compile(r"(c|copyright) .+ all rights reserved"), normalised(RESERVED)),
)
#: Characters in the longest sentence that names a holder.
MAX_NAMING = 500


class LicenceRules:
    """Known sentences by identifier, and licences as ordered sequences of identifiers."""

    def __init__(self, notices=NOTICES):
        self.sentences: dict[str, int] = {}
        self.rules: dict[int, list[tuple[str, list[int]]]] = {}
        for licence, notice in notices:
            parts = [s for part in SENTENCE_END.split(notice) for s in map(normalised, part.split("\n")) if s]
            ids = [self.sentences.setdefault(s, len(self.sentences)) for s in parts]
            self.rules.setdefault(ids[0], []).append((licence, ids))
        #: The length of the longest known sentence by its first word.
        self.longest: dict[str, int] = {}
        for sentence in self.sentences:
            first = sentence.partition(" ")[0]
            self.longest[first] = max(self.longest.get(first, 0), len(sentence))
        self.naming = {first: (pattern, self.sentences[sentence]) for words, pattern, sentence in NAMING if sentence in self.sentences for first in words}
        self.longest |= dict.fromkeys(self.naming, MAX_NAMING)

    def known(self, lines: list[str], begin: int) -> int | None:
        """The longest known sentence that line ``begin``, or several lines from there on, make up; no line is empty."""
        first = lines[begin].partition(" ")[0]
        found, joined, longest = None, "", self.longest.get(first, 0)
        pattern, named = self.naming.get(first, (None, None))
        for at in range(begin, len(lines) if longest else begin):
            joined = f"{joined} {lines[at]}".strip()
            if len(joined) > longest:
                break
            found = named if pattern and pattern.fullmatch(joined) else self.sentences.get(joined, found)
        return found

    def recognise(self, text: str) -> list[tuple[int, int]]:
        """``(sentence number, identifier)`` of the known sentences of a whole text."""
        found = []
        for number, sentence in enumerate(SENTENCE_END.split(text)):
            lines = [line for line in (normalised(LIST_MARK.sub("", line)) for line in sentence.split("\n")) if line]
            found += [(number, known) for i in range(len(lines)) if (known := self.known(lines, i)) is not None]
        return found

    def licences(self, text: str) -> dict[str, tuple[int, int]]:
        """Each licence in a text with the number of its first sentence and of sentences matched."""
        found, known = {}, self.recognise(text)
        for at, (number, first) in enumerate(known):
            here: dict[str, int] = {}
            for licence, rule in self.rules.get(first, ()):
                last, matched = number, 1
                for i in range(at + 1, len(known)):
                    later, identifier = known[i]
                    if matched == len(rule) or later - last > MAX_GAP + 1:
                        break
                    if identifier == rule[matched]:
                        last, matched = later, matched + 1
                if matched == len(rule):
                    here[licence] = max(matched, here.get(licence, 0))
            contained = {other for licence in here for other in EXTENDS.get(licence, ())}
            for licence, matched in here.items():
                if licence not in contained and matched > found.get(licence, (0, 0))[1]:
                    found[licence] = (number, matched)
        return found


def find_licences(docs: DataFrame, notices=NOTICES) -> DataFrame:
    """``(doc_id, licence, first_sentence, n_sentences)`` for every licence notice in every document."""

    def work(batches):
        rules = LicenceRules(notices)
        for batch in batches:
            rows = [(doc_id, licence, *place) for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True)
                    for licence, place in rules.licences(text.as_py() or "").items()]
            kinds = (pa.int64(), pa.string(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], type=t) for i, t in enumerate(kinds)],
                                             names=["doc_id", "licence", "first_sentence", "n_sentences"])

    ids = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = by_batch(ids, work, "doc_id long, licence string, first_sentence long, n_sentences long")
    return found.groupBy("doc_id", "licence").agg(F.min("first_sentence").alias("first_sentence"), F.max("n_sentences").alias("n_sentences"))
