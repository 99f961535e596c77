"""Licences recognised by their sentences.

Each sentence of a text is normalised and looked up among known licence
sentences. The identifiers found, in text order, are matched against ordered
rules: a licence is recognised where all sentences of one of its rules follow
each other, with no other licence sentence between them.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clickcredit.llm.common import read_table

def normalised(sentence: str) -> str:
    """Lower-case words and numbers with single spaces."""
    return " ".join(re.findall(r"\w+", sentence.lower()))


#: Known licence sentences by identifier, as published with each licence. A * stands for a name.
SENTENCES = {
    "apache-2-notice": "Licensed under the Apache License, Version 2.0.",
    "apache-2-the-license": 'Licensed under the Apache License, Version 2.0 (the "License");'
    " you may not use this file except in compliance with the License.",
    "apache-2-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "mit-notice": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and"
    ' associated documentation files (the "Software"), to deal in the Software without restriction, including'
    " without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies"
    " of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following"
    " conditions:",
    "mit-condition": "The above copyright notice and this permission notice shall be included in all copies or"
    " substantial portions of the Software.",
    "gpl-3-notice": "This work is licensed under the GNU General Public License, version 3.",
    "gpl-free-software": "This program is free software: you can redistribute it and/or modify it under the terms of"
    " the GNU General Public License as published by the Free Software Foundation, either version 3 of the License,"
    " or (at your option) any later version.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and"
    " the following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions"
    " and the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of * nor the names of its contributors may be used to endorse or promote"
    " products derived from this software without specific prior written permission.",
    "cc-by-nc-4-notice": "Licensed under CC BY-NC 4.0.",
    "cc-by-4-notice": "Licensed under CC BY 4.0.",
    "cc-by-4-work": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "mpl-2-terms": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "mpl-2-title": "Mozilla Public License Version 2.0",
    "apache-2-title": "Apache License Version 2.0, January 2004",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    " is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-grant-and": "Permission to use, copy, modify, and distribute this software for any purpose with or without fee"
    " is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "isc-notice": "Released under the ISC License.",
    "isc-licensed": "Licensed under the ISC License.",
    "0bsd-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee"
    " is hereby granted.",
    "unlicense-release": "This is free and unencumbered software released into the public domain.",
    "unlicense-notice": "Released under the Unlicense.",
    "unlicense-licensed": "Licensed under the Unlicense.",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial"
    " applications, and to alter it and redistribute it freely, subject to the following restrictions:",
    "bsl-1-title": "Boost Software License - Version 1.0 - August 17th, 2003",
    "bsl-1-notice": "Distributed under the Boost Software License, Version 1.0.",
    "epl-2-title": "Eclipse Public License - v 2.0",
    "cc0-1-title": "CC0 1.0 Universal",
    "cc-by-sa-4-notice": "Licensed under CC BY-SA 4.0.",
    "cc-by-sa-4-work": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc-4-work": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International"
    " License.",
}
#: Sequences of sentence identifiers that prove a licence; where several fit, the first wins.
RULES = [
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-2-the-license", "apache-2-copy"]),
    ("Apache-2.0", ["apache-2-notice"]),
    ("MIT", ["mit-notice"]),
    ("MIT", ["mit-licensed"]),
    ("GPL-3.0-only", ["gpl-3-notice"]),
    ("GPL-3.0-or-later", ["gpl-free-software"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-notice"]),
    ("CC-BY-4.0", ["cc-by-4-work"]),
    ("MPL-2.0", ["mpl-2-terms"]),
    ("MPL-2.0", ["mpl-2-title"]),
    ("Apache-2.0", ["apache-2-title"]),
    ("ISC", ["isc-grant"]),
    ("ISC", ["isc-grant-and"]),
    ("ISC", ["isc-notice"]),
    ("ISC", ["isc-licensed"]),
    ("0BSD", ["0bsd-grant"]),
    ("Unlicense", ["unlicense-release"]),
    ("Unlicense", ["unlicense-notice"]),
    ("Unlicense", ["unlicense-licensed"]),
    ("Zlib", ["zlib-grant"]),
    ("BSL-1.0", ["bsl-1-title"]),
    ("BSL-1.0", ["bsl-1-notice"]),
    ("EPL-2.0", ["epl-2-title"]),
    ("CC0-1.0", ["cc0-1-title"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-notice"]),
    ("CC-BY-SA-4.0", ["cc-by-sa-4-work"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4-work"]),
]

#: GNU licences: identifier, name, version as written, and the date in the title of the full text.
GNU_LICENCES = [
    ("GPL-2.0", "General Public License", "2", "June 1991"),
    ("GPL-3.0", "General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "Affero General Public License", "3", "19 November 2007"),
]


def _add_gnu_licences() -> None:
    """Add the notices of the GNU licences, which differ in name and version only, and the titles of their texts."""
    for licence, name, version, date in GNU_LICENCES:
        only, later = [f"GNU {name} Version {version}, {date}"], []
        for start in ("This work is licensed", "Licensed", "Released"):
            only.append(f"{start} under the GNU {name}, version {version}.")
            later.append(f"{start} under the GNU {name}, version {version} or later.")
        for work in ("program", "library", "software"):
            terms = f"This {work} is free software: you can redistribute it and/or modify it under the terms of the GNU {name}"
            founded = "as published by the Free Software Foundation"
            only += [f"{terms} version {version} {founded}.", f"{terms}, version {version}, {founded}."]
            only += [f"{terms} {founded}, version {version}{end}." for end in ("", " of the License")]
            later.append(f"{terms} {founded}, either version {version} of the License, or (at your option) any later version.")
        known = {normalised(text): key for key, text in SENTENCES.items()}
        for kind, texts in (("only", only), ("or-later", later)):
            for i, text in enumerate(texts):
                if normalised(text) not in known:
                    key = f"{licence.lower()}-{kind}-{i}"
                    known[normalised(text)] = key
                    SENTENCES[key] = text
                    RULES.append((f"{licence}-{kind}", [key]))
        # The full text ends with a sample notice, which says nothing about later versions of the text's own licence.
        samples = [known[normalised(t)] for t in later if "free software" in t]
        RULES[:0] = [(f"{licence}-only", [known[normalised(only[0])], sample]) for sample in samples]


#: Places where a sentence can end: marks before white space, and line breaks.
SENTENCE_END = re.compile(r"(?<=[.!?:;])\s+|\n\s*")
#: Most words of a name within a licence sentence.
NAME_WORDS = 40
FOUND = "array<struct<licence:string,start:int,end:int>>"
Rules = Sequence[tuple[str, Sequence[str]]]


_add_gnu_licences()


@dataclass
class Sentence:
    """A known sentence: its words, up to and after the name that it leaves open, if any."""

    name: str
    head: list[str]
    tail: list[str]
    opens: bool

    @staticmethod
    def of(name: str, text: str) -> Sentence:
        head, mark, tail = text.partition("*")
        return Sentence(name, normalised(head).split(), normalised(tail).split(), bool(mark))

    def fits(self, words: list[str]) -> bool:
        if not self.opens:
            return words == self.head
        ends = words[len(words) - len(self.tail) :] == self.tail
        return ends and len(words) > len(self.head) + len(self.tail) and words[: len(self.head)] == self.head

    def goes_on(self, words: list[str]) -> bool:
        """Whether more words can still complete the sentence."""
        most = len(self.head) + self.opens * (len(self.tail) + NAME_WORDS)
        return len(words) < most and words[: len(self.head)] == self.head[: len(words)]


def by_first_words(sentences: Mapping[str, str]) -> dict[str, list[Sentence]]:
    """Known sentences by their first word."""
    found: dict[str, list[Sentence]] = {}
    for name, text in sentences.items():
        sentence = Sentence.of(name, text)
        found.setdefault(sentence.head[0], []).append(sentence)
    return found


def licence_sentences(text: str, known: Mapping[str, list[Sentence]]) -> list[tuple[str, int, int]]:
    """(identifier, start, end) of each known sentence, in text order.

    A line break can end a sentence or wrap it, and some sentences contain marks,
    so words are added from one such place to the next for as long as a known
    sentence can still follow, however short the lines are.
    """
    cuts = sorted({0, len(text), *(m.end() for m in SENTENCE_END.finditer(text))})
    found, i = [], 0
    while i < len(cuts) - 1:
        first = re.search(r"\w+", text[cuts[i] : cuts[i] + 60].lower())
        possible, words = known.get(first[0], []) if first else [], []
        for j in range(i + 1, len(cuts)):
            if not possible:
                break
            words += normalised(text[cuts[j - 1] : cuts[j]]).split()
            whole = next((s for s in possible if s.fits(words)), None)
            if whole:
                found.append((whole.name, cuts[i], cuts[i] + len(text[cuts[i] : cuts[j]].rstrip())))
                i = j - 1
                break
            possible = [s for s in possible if s.goes_on(words)]
        i += 1
    return found


def recognise(text: str, known: Mapping[str, list[Sentence]], rules: Rules) -> list[tuple[str, int, int]]:
    """(licence, start, end) in code points for every match of a rule, left to right."""
    sentences, found, i = licence_sentences(text, known), [], 0
    names = [s[0] for s in sentences]
    while i < len(names):
        rule = next((r for r in rules if names[i : i + len(r[1])] == r[1]), None)
        if rule:
            found.append((rule[0], sentences[i][1], sentences[i + len(rule[1]) - 1][2]))
        i += len(rule[1]) if rule else 1
    return found


def scan_licences(docs: DataFrame, sentences: Mapping[str, str] = SENTENCES, rules: Rules = RULES) -> DataFrame:
    """(doc_id, licences, matches) for ``docs`` (doc_id, text): distinct licences by name, and each match's place.

    ``sentences`` and ``rules`` say which licences are known; add to ``SENTENCES``
    and ``RULES`` to find more; a * in a sentence stands for any name. Repeated
    rows are scanned alike. Null and empty texts have empty lists.
    """
    known = by_first_words(sentences)
    rules = [(licence, list(names)) for licence, names in rules]

    def recognised(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("licence", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        keys = ("licence", "start", "end")
        rows = (recognise(t.as_py() or "", known, rules) for t in texts)
        return pa.array([[dict(zip(keys, x, strict=True)) for x in row] for row in rows], kind)

    matches = F.arrow_udf(recognised, FOUND)("text").alias("matches")
    found = docs.select("doc_id", matches)
    names = F.array_sort(F.array_distinct(F.transform("matches", lambda x: x["licence"])))
    return found.select("doc_id", names.alias("licences"), "matches")


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licences that every document states."""
    return scan_licences(read_table(spark, folder, "documents"))
