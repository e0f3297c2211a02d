"""Licences in texts, recognised by their sentences.

A text is split into sentences, and each is normalised to lower-case words, so
line breaks, punctuation and comment marks don't matter.  Known licence
sentences have identifiers, with room for a holder's name; so have phrases that
name a licence, also inside a longer sentence.  A text becomes the sequence of
these identifiers, and ordered rules name the licence that a sequence stands
for; the first rule that fits at a place wins.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Sentences of public licences, in lower case without punctuation.  HOLDER stands for a name of 1 to 15 words.
SENTENCES = {
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so subject to the following conditions",
    "mit-free-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files the software to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit persons to whom the software is furnished to do so",
    "mit-notice": "the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software",
    "as-is": "the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and noninfringement",
    "isc-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies",
    "0bsd-grant": "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted",
    "postgresql-grant": "permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met",
    "bsd-source": "redistributions of source code must retain the above copyright notice this list of conditions and the following disclaimer",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice this list of conditions and the following disclaimer in the documentation and or other materials provided with the distribution",
    "bsd-advertising": "all advertising materials mentioning features or use of this software must display the following acknowledgement",
    "bsd-names": "neither the name of HOLDER nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission",
    "bsd-name": "the name of HOLDER may not be used to endorse or promote products derived from this software without specific prior written permission",
    "zlib-grant": "permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely subject to the following restrictions",
    "boost-grant": "permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license",
    "unlicense-grant": "this is free and unencumbered software released into the public domain",
    "wtfpl-grant": "everyone is permitted to copy and distribute verbatim or modified copies of this license document and changing it is allowed as long as the name is changed",
    "apache-use": "you may not use this file except in compliance with the license",
}

# Licence and the sentences it takes, in order; longer rules stand before those they contain.
RULES = (
    ("MIT", ("mit-grant", "mit-notice", "as-is")),
    ("MIT", ("mit-grant", "mit-notice")),
    ("MIT", ("mit-grant",)),
    ("MIT-0", ("mit-free-grant", "as-is")),
    ("MIT-0", ("mit-free-grant",)),
    ("ISC", ("isc-grant",)),
    ("0BSD", ("0bsd-grant",)),
    ("PostgreSQL", ("postgresql-grant",)),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")),
    ("BSD-4-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-name")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-names")),
    ("BSD-3-Clause", ("bsd-grant", "bsd-source", "bsd-binary", "bsd-name")),
    ("BSD-2-Clause", ("bsd-grant", "bsd-source", "bsd-binary")),
    ("Zlib", ("zlib-grant",)),
    ("BSL-1.0", ("boost-grant",)),
    ("Unlicense", ("unlicense-grant",)),
    ("WTFPL", ("wtfpl-grant",)),
)

_VERSION = "(?:version |v ?)?"
# How notices name a licence, as patterns over lower-case words; the first that fits is taken.
NAMES = {
    "MIT-0": "mit 0|mit no attribution",
    "MIT": "mit|expat",
    "ISC": "isc",
    "Apache-2.0": f"apache(?: software)?(?: license)? {_VERSION}2(?: 0)?",
    "0BSD": "0bsd|zero clause bsd|bsd zero clause",
    "BSD-2-Clause": "bsd 2 clause|2 clause bsd|simplified bsd",
    "BSD-3-Clause": "bsd 3 clause|3 clause bsd|(?:new|modified|revised) bsd",
    "BSD-4-Clause": "bsd 4 clause|4 clause bsd|original bsd",
    "MPL-2.0": f"(?:mozilla public license|mpl) {_VERSION}2 0",
    "MPL-1.1": f"(?:mozilla public license|mpl) {_VERSION}1 1",
    "EPL-2.0": f"(?:eclipse public license|epl) {_VERSION}2 0",
    "EPL-1.0": f"(?:eclipse public license|epl) {_VERSION}1 0",
    "EUPL-1.2": f"(?:european union public licence|eupl) {_VERSION}1 2",
    "CDDL-1.0": f"(?:common development and distribution license|cddl)(?: cddl)? {_VERSION}1 0",
    "BSL-1.0": f"(?:boost software license|bsl) {_VERSION}1 0",
    "OFL-1.1": f"(?:sil open font license|ofl) {_VERSION}1 1",
    "Artistic-2.0": f"artistic(?: license)? {_VERSION}2 0",
    "CC0-1.0": f"(?:creative commons )?(?:cc0|zero) {_VERSION}1 0(?: universal)?",
    "Zlib": "zlib",
    "PostgreSQL": "postgresql",
    "Unlicense": "unlicense",
    "WTFPL": "wtfpl",
    "NCSA": "(?:university of illinois )?ncsa(?: open source)?",
    "MS-PL": "microsoft public|ms pl",
}
# The GNU and Creative Commons licences are named by their parts.
_GNU = (
    "(?:(?:gnu )?(?P<gnu>lesser |library |affero )?general public license(?: as published by the free software foundation)?(?: either)? |(?:gnu )?(?P<short>[al]?)gpl ?)"
    + f"{_VERSION}(?P<major>[1-3])(?: (?P<minor>[01]))?(?: of the license| only)?(?P<later>(?: or| or at your option)(?: any)? later(?: version)?)?"
)
_COMMONS = (
    "(?:cc by|creative commons attribution)(?P<nc> nc| non ?commercial)?(?:(?P<sa> sa| share ?alike)|(?P<nd> nd| no ?deriv(?:ative)?s))?"
    f" {_VERSION}(?P<cc>[1-4] [05])(?: international| unported)?"
)
_NAME = "(?:" + "|".join([*(f"(?P<n{i}>{pattern})" for i, pattern in enumerate(NAMES.values())), _GNU, _COMMONS]) + ")(?: licen[sc]e)?"
_LEAD = (
    "(?:this (?:program|library) is free software you can redistribute it and or modify it under|(?:this work is )?(?:licen[sc]ed|released|distributed|published|available|provided) under"
    "|(?:this source code form is )?subject to|spdx license identifier)(?: the terms of)?(?: either(?: of)?)?(?: (?:the|a))?"
)
_DATE = "(?: (?:[0-9]+ )?(?:january|february|march|april|may|june|july|august|september|october|november|december)(?: [0-9]+(?:th)?)? [0-9]{4})?"

#: Every known sentence and phrase holds one of these, so a text without them holds no licence.
MARKS = r"permi|licen|software|redistribution|advertising|subject\W+to|the\W+name\W+of|(?:ed|able)\W+under"
_STOP = re.compile(r"""[.!?]["')\]]*\s+(?=[\W_]*[A-Z])|:[^\S\n]*\n|\n[^\w\n]*\n""")
_WORD = re.compile(r"[^\W_]+")
_BY_LENGTH = sorted(SENTENCES, key=lambda name: -len(SENTENCES[name]))
_SENTENCE = "|".join(f"(?P<s{i}>{SENTENCES[name].replace('HOLDER', '[^ ]+(?: [^ ]+){0,14}?')})" for i, name in enumerate(_BY_LENGTH))
_KNOWN = re.compile(f"(?<![^ ])(?:{_SENTENCE}|{_LEAD} {_NAME})(?![^ ])")
_FURTHER = re.compile(f" (?:and|or|and or)(?: under)?(?: the)? {_NAME}(?![^ ])")
_TITLE = re.compile(f"(?:the )?{_NAME}{_DATE}")
_DENIED = re.compile("(?<![^ ])(?:not|never|no longer|isn t|aren t)(?: [^ ]+)? $")


def _named(found: re.Match) -> str:
    """The licence that a matched name stands for."""
    part = {k: v for k, v in found.groupdict().items() if v is not None}
    if "major" in part:
        kind = {"lesser ": "L", "library ": "L", "affero ": "A"}.get(part.get("gnu"), part.get("short", "").upper())
        return f"{kind}GPL-{part['major']}.{part.get('minor', 0)}-{'or-later' if 'later' in part else 'only'}"
    if "cc" in part:
        return "-".join(["CC-BY", *(k.upper() for k in ("nc", "sa", "nd") if k in part), part["cc"].replace(" ", ".")])
    return next(name for i, name in enumerate(NAMES) if f"n{i}" in part)


def _identified(words: str) -> Iterator[tuple[str, int, int]]:
    """Identifier, start and end of what is known in a normalised sentence."""
    title = _TITLE.fullmatch(words)
    if title and "licen" in words:
        yield f"title {_named(title)}", 0, len(words)
        return
    for found in _KNOWN.finditer(words):
        sentence = next((name for i, name in enumerate(_BY_LENGTH) if found[f"s{i}"]), None)
        if sentence:
            yield sentence, *found.span()
        elif not _DENIED.search(words, max(0, found.start() - 40), found.start()):
            while found:
                yield f"names {_named(found)}", *found.span()
                found = _FURTHER.match(words, found.end())


def known_sentences(text: str) -> Iterator[tuple[str, int, int]]:
    """Identifier, start and end of each known sentence or licence name, in order."""
    start = 0
    for stop in [*(m.end() for m in _STOP.finditer(text)), len(text)]:
        places = [m.span() for m in _WORD.finditer(text, start, stop)]
        start = stop
        # A capital I with a dot becomes an i and a dot of its own.
        words = [text[a:b].lower().replace("\u0307", "") for a, b in places]
        sentence = " ".join(words)
        if not re.search(MARKS, sentence):
            continue
        begins = [0]
        for word in words:
            begins.append(begins[-1] + len(word) + 1)
        for name, a, b in _identified(sentence):
            first = bisect_right(begins, a + (sentence[a] == " ")) - 1
            yield name, places[first][0], places[bisect_right(begins, b - 1) - 1][1]


def licences_in(text: str) -> list[tuple[str, int, int, list[str]]]:
    """Licence, start, end and sentences of each rule that fits, from front to back.

    A name stands for its licence.  A title belongs to the licence text that follows it.
    """
    known, found, at = list(known_sentences(text)), [], 0
    names = tuple(name for name, _, _ in known)
    while at < len(known):
        kind, _, licence = names[at].partition(" ")
        size = 1 + (names[at + 1 : at + 2] == ("apache-use",)) if licence else 0
        if kind == "title" or not licence:
            body = at + (kind == "title")
            fits = next(((of, len(rule)) for of, rule in RULES if names[body : body + len(rule)] == rule), None)
            if fits and licence in ("", fits[0]):
                licence, size = fits[0], body - at + fits[1]
        if licence:
            found.append((licence, known[at][1], known[at + size - 1][2], list(names[at : at + size])))
        at += size or 1
    return found


def licence_notices(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Rows (id, licence, start, end, sentences), one for each licence found in a text.

    `start` and `end` (exclusive) count characters.  Texts that are NULL,
    empty or without a known sentence give no row.  Repeated rows give
    repeated results.
    """

    def find(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows = [(i.as_py(), *found) for i, text in zip(batch.column("id"), batch.column("text")) for found in licences_in(text.as_py())]
            columns = list(zip(*rows)) or [()] * 5
            types = (batch.schema.field("id").type, pa.string(), pa.int64(), pa.int64(), pa.list_(pa.string()))
            yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], ["id", "licence", "start", "end", "sentences"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    likely = rows.where(F.col("text").rlike(f"(?i){MARKS}"))
    return likely.mapInArrow(find, "id long, licence string, start long, end long, sentences array<string>")
