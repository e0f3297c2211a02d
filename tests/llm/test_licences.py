"""Licence recognition on public licence texts, wrapped and bare, and on texts without any."""

import re
import textwrap

from orderlake.llm.licences import MARKS, RULES, SENTENCES, licence_notices, licences_in

BSD = """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:
 * Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.
 * Redistributions in binary form must reproduce the above copyright notice, this
   list of conditions and the following disclaimer in the documentation and/or
   other materials provided with the distribution."""
NAMES = " Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission."

GPL = """# This program is free software{} you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version."""
MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software."""
APACHE = """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License."""
ISC = """Permission to use, copy, modify, and/or distribute this software for any
purpose with or without fee is hereby granted, provided that the above
copyright notice and this permission notice appear in all copies."""
MPL = """/* This Source Code Form is subject to the terms of the Mozilla Public
 * License, v. 2.0. If a copy of the MPL was not distributed with this
 * file, You can obtain one at https://mozilla.org/MPL/2.0/. */"""


def test_original_notices():
    notices = {
        GPL.format(":", ",", 3): "GPL-3.0-or-later",
        GPL.format(";", ";", 2): "GPL-2.0-or-later",
        MPL: "MPL-2.0",
        MIT: "MIT",
        APACHE: "Apache-2.0",
        ISC: "ISC",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.": "CC-BY-4.0",
        "The photos are licensed under CC BY-SA 4.0, see below.": "CC-BY-SA-4.0",
        "This project is licensed under the MIT License.": "MIT",
        # Made up for the test: a capital I with a dot.
        "RELEASED UNDER THE MİT LICENSE": "MIT",
        "This work is licensed under the GNU General Public License, version 3 or later.": "GPL-3.0-or-later",
    }
    assert {text: [x[0] for x in licences_in(text)] for text in notices} == {text: [name] for text, name in notices.items()}


def _as_comment(text):
    return "/*\n" + "".join(f" * {line}\n" for line in textwrap.wrap(text, 60)) + " */"


def test_names_and_notices_of_common_licences():
    gnu = "This {} is free software; you can redistribute it and/or modify it under the terms of the GNU {} Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    notices = {
        gnu.format("library", "Lesser General", "2.1"): "LGPL-2.1-or-later",
        gnu.format("library", "Library General", "2"): "LGPL-2.0-or-later",
        gnu.format("program", "Affero General", "3"): "AGPL-3.0-or-later",
        "This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License version 2 as published by the Free Software Foundation.": "GPL-2.0-only",
        "SPDX-License-Identifier: LGPL-3.0-only": "LGPL-3.0-only",
        "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)": "BSL-1.0",
        "This is free and unencumbered software released into the public domain.": "Unlicense",
        "Permission is granted to anyone to use this software for any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following restrictions:": "Zlib",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.": "OFL-1.1",
        "Licensed under the EUPL, Version 1.2": "EUPL-1.2",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0": "EPL-2.0",
        "SPDX-License-Identifier: EPL-1.0": "EPL-1.0",
        "The contents of this file are subject to the Mozilla Public License Version 1.1 (the \"License\")": "MPL-1.1",
        "The contents of this file are subject to the terms of the Common Development and Distribution License, Version 1.0 only": "CDDL-1.0",
        "Released under CC0 1.0 Universal.": "CC0-1.0",
        "This package is distributed under the Artistic License 2.0.": "Artistic-2.0",
        "Licensed under the Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License": "CC-BY-NC-ND-4.0",
        "licensed under a Creative Commons Attribution-ShareAlike 3.0 Unported License": "CC-BY-SA-3.0",
        "Permission to use, copy, modify, and distribute this software and its documentation for any purpose, without fee, and without a written agreement is hereby granted, provided that": "PostgreSQL",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.": "0BSD",
        "Everyone is permitted to copy and distribute verbatim or modified copies of this license document, and changing it is allowed as long as the name is changed.": "WTFPL",
        "SPDX-License-Identifier: MIT-0": "MIT-0",
        "Distributed under the University of Illinois/NCSA Open Source License.": "NCSA",
        "Released under the Microsoft Public License (Ms-PL).": "MS-PL",
        "Licensed under the 3-clause BSD license": "BSD-3-Clause",
        "It is available under GPLv3 or later.": "GPL-3.0-or-later",
    }
    for write in (str, _as_comment, str.upper):
        assert {text: [x[0] for x in licences_in(write(text))] for text in notices} == {text: [name] for text, name in notices.items()}
    assert [x[0] for x in licences_in("Licensed under either of Apache License, Version 2.0 or MIT license at your option.")] == ["Apache-2.0", "MIT"]
    assert [x[0] for x in licences_in("MIT License\n\nCopyright (c) 2020 Someone\n\n" + MIT)] == ["MIT"]
    assert [x[0] for x in licences_in("Apache License\nVersion 2.0, January 2004\n\nTERMS")] == ["Apache-2.0"]
    for other in ("Not licensed under the MIT License.", "It works with the MIT License and with GPLv3.", "This code is no longer released under the MIT License"):
        assert licences_in(other) == []


def test_holders_have_room():
    for holder in ("the University", "Example Networks, Inc.", "the Regents of the University of Somewhere"):
        assert [x[0] for x in licences_in(BSD + NAMES.replace("the copyright holder", holder))] == ["BSD-3-Clause"]
    advertising = "\n 3. All advertising materials mentioning features or use of this software must display the following acknowledgement:\n This product includes software developed by the University.\n"
    assert [x[0] for x in licences_in(BSD + advertising + NAMES)] == ["BSD-4-Clause"]


def test_longest_ordered_rule_wins():
    assert [x[0] for x in licences_in(BSD)] == ["BSD-2-Clause"]
    assert [x[0] for x in licences_in(BSD + NAMES)] == ["BSD-3-Clause"]
    assert licences_in(NAMES) == []


def test_tables_agree():
    assert {name for _, rule in RULES for name in rule} <= SENTENCES.keys()
    assert all(re.search(MARKS, s) for s in SENTENCES.values())
    order = [rule for _, rule in RULES]
    assert all(b[: len(a)] != a for i, a in enumerate(order) for b in order[i + 1 :])


def test_every_notice_is_found_where_it_stands(spark, sf01):
    documents = spark.read.parquet(f"{sf01}/documents.parquet")
    notices = {"Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0", "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only", "Licensed under the Apache License, Version 2.0.": "Apache-2.0", "Released under the MIT License.": "MIT"}
    texts = {r.doc_id: r.text for r in documents.collect()}
    found = {(r.id, r.licence, texts[r.id][r.start : r.end] + ".") for r in licence_notices(documents).collect()}
    assert found == {(i, licence, notice) for i, text in texts.items() for notice, licence in notices.items() if notice in text}
    assert found


def test_odd_rows(spark):
    rows = [(None, "Released under the MIT License", 1), (1, None, 2), (2, "", 3), (3, "a license. " * 20000, 4), (4, "subject to the name of " * 100000, 5)]
    assert [(r.id, r.licence) for r in licence_notices(spark.createDataFrame(rows, "doc_id long, text string, start int")).collect()] == [(None, "MIT")]
