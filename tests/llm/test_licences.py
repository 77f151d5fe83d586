"""Tests for licence detection on well-known notices. All copyright holders are fictitious."""

from __future__ import annotations

import random
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from lexivote.llm import licences, queries
from lexivote.llm.licence_rules import RULES, SENTENCES
from lexivote.llm.licences import scan_licences
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    corpus,
    preserves_conflicting_columns,
    random_text,
    table,
    add_conflicting_columns,
)

BSD = """/* Copyright (c) 2001 Nobody. All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice.
 * 2. Redistributions in binary form must reproduce the above copyright notice.
"""
BSD_ADVERTISING_CLAUSE = (
    " * 3. All advertising materials mentioning features must say so.\n"
)
BSD_ENDORSEMENT_CLAUSE = " * 3. Its name may not be used to endorse or promote\n *    products derived from it.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any person obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in all copies. "
AS_IS_DISCLAIMER = 'THE SOFTWARE IS PROVIDED "AS IS".'
GNU_TEMPLATE = """# This is free software; you can redistribute it and/or modify it under the terms of the
# GNU {}General Public License as published by the Free Software Foundation; either version {} of
# the License, or (at your option) any later version."""
ZLIB = """Permission is granted to anyone to use this software for any purpose, subject to these:
1. The origin of this software must not be misrepresented. An acknowledgment is appreciated.
2. Altered source versions must be plainly marked as such.
3. This notice may not be removed or altered from any source distribution."""
BOOST = """Permission is hereby granted, free of charge, to any person or organization, subject to:

The copyright notices in the Software and this entire statement must be included in all copies."""
GFDL = """Permission is granted to copy, distribute and/or modify this document under the terms of
the GNU Free Documentation License, Version 1.3 or any later version."""
ALL_RIGHTS_RESERVED = "Copyright 2020 Foo Inc. All rights reserved."

EXPECTED_BY_NOTICE = {
    BSD: (["BSD-2-Clause"], "permissive"),
    BSD + BSD_ENDORSEMENT_CLAUSE: (["BSD-3-Clause"], "permissive"),
    BSD
    + BSD_ADVERTISING_CLAUSE
    + BSD_ENDORSEMENT_CLAUSE: (["BSD-4-Clause"], "permissive"),
    MIT_GRANT + MIT_NOTICE + AS_IS_DISCLAIMER: (["MIT"], "permissive"),
    MIT_GRANT + AS_IS_DISCLAIMER: (["MIT-0"], "permissive"),
    MIT_NOTICE + MIT_GRANT: ([], "unknown"),
    MIT_GRANT + "Only on Sundays. " + MIT_NOTICE: ([], "unknown"),
    GNU_TEMPLATE.format("", 2): (["GPL-2.0-or-later"], "copyleft"),
    GNU_TEMPLATE.format("Lesser ", 2.1): (["LGPL-2.1-or-later"], "copyleft"),
    ZLIB: (["Zlib"], "permissive"),
    ZLIB.rpartition("3.")[0]: ([], "unknown"),
    BOOST: (["BSL-1.0"], "permissive"),
    GFDL: (["GFDL-1.3-or-later"], "copyleft"),
    "Made available under the terms of the Eclipse Public License v2.0": (
        ["EPL-2.0"],
        "copyleft",
    ),
    "Licensed under the EUPL, Version 1.2.": (["EUPL-1.2"], "copyleft"),
    "Licensed under BSL 1.1.": ([], "unknown"),
    "SPDX-License-Identifier: SSPL-1.0": ([], "unknown"),
    "Distributed under GPLv3+.": (["GPL-3.0-or-later"], "copyleft"),
    "// SPDX-License-Identifier: AGPL-3.0-only": (["AGPL-3.0-only"], "copyleft"),
    "It is subject to the terms of the Mozilla Public License, v. 2.0.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "LICENCED UNDER THE APACHE LICENCE, VERSION 2.0": (["Apache-2.0"], "permissive"),
    "Available under the Creative Commons Attribution-ShareAlike 3.0 licence.": (
        ["CC-BY-SA-3.0"],
        "copyleft",
    ),
    "Released under MIT. Text. Licensed under CC BY-NC-SA 4.0. Released under MIT.": (
        ["MIT", "CC-BY-NC-SA-4.0"],
        "non-commercial",
    ),
    "It is released into the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public-domain",
    ),
    "© 2020 Nobody. All rights reserved.": (
        ["LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    "This is not licensed under the MIT License.": ([], "unknown"),
    "The MIT License is short.": ([], "unknown"),
    "The cat is under the table.": ([], "none"),
    "This file is subject to the terms of the MPL 2.0.": (["MPL-2.0"], "copyleft"),
    "It comes with no warranty.": ([], "unknown"),
    "In no event shall the authors be liable.": ([], "unknown"),
    "For ages 18+ only. Come at 9 or later.": ([], "none"),
    "Police obtained a search warrant.": ([], "none"),
    "SPDX-License-Identifier: MIT AND GPL-3.0-only": (
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    "/* SPDX-License-Identifier: (GPL-2.0+ WITH Linux-syscall-note) OR (LGPL-2.1+ AND ISC) */": (
        ["GPL-2.0-or-later", "LGPL-2.1-or-later", "ISC"],
        "copyleft",
    ),
    "# SPDX-License-Identifier: MIT AND SSPL-1.0": (["MIT"], "unknown"),
    "# SPDX-License-Identifier: MIT\nif this and that: pass": (["MIT"], "permissive"),
    "Licensed under either the Apache License 2.0 or the MIT license.": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Licensed under the MIT License and provided as is.": (["MIT"], "permissive"),
    "Name: tool\nLicense: MIT\nVersion: 2": (["MIT"], "permissive"),
    '{"name": "tool", "license": "BSD-3-Clause"}': (["BSD-3-Clause"], "permissive"),
    f"Licensed under the MIT License.\n{ALL_RIGHTS_RESERVED}": (["MIT"], "permissive"),
    f"{ALL_RIGHTS_RESERVED}\nLicensed under the MIT License.": (["MIT"], "permissive"),
    "Released under MIT. Copyright 2020 A. Nobody. All rights reserved.": (
        ["MIT"],
        "permissive",
    ),
    f"Released under MIT. Here is a photo. {ALL_RIGHTS_RESERVED}": (
        ["MIT", "LicenseRef-All-Rights-Reserved"],
        "reserved",
    ),
    "   GNU LESSER GENERAL PUBLIC LICENSE\n   Version 3, 29 June 2007\n\nPreamble.": (
        ["LGPL-3.0-only"],
        "copyleft",
    ),
    "Apache License 2.0 was written in 2004.": ([], "unknown"),
}
# Minimal synthetic examples for the sentence patterns that are regexes rather than literals.
LICENCE_PHRASES = [
    *(
        f"{verb} under MIT"
        for verb in "licenced released distributed available published".split()
    ),
    *(f"{verb} to the public domain" for verb in ("released", "placed", "dedicated")),
    "modify it under MIT",
    "SPDX-License-Identifier: MIT",
    "Copyright 2020",
    "© 2020",
    "provided as is",
    "distributed as is",
    "in no event will",
    "subject to the terms of the MPL 2.0",
    "subject to the MPL 1.1",
    "or any later version",
    "2+",
    "see the GNU General Public License for more details",
    "free and unencumbered software",
    "warranted",
    "redistributable",
]
LICENCE_BY_LINE = {
    "Released under the MIT License.": "MIT",
    "Licensed under the Apache License, Version 2.0.": "Apache-2.0",
    "This work is licensed under the GNU General Public License, version 3.": "GPL-3.0-only",
    "Licensed under CC BY-NC 4.0.": "CC-BY-NC-4.0",
    "All rights reserved.": "LicenseRef-All-Rights-Reserved",
}


def test_classifies_notices_by_sentence_content_and_order(spark):
    actual = scan_licences(corpus(spark, enumerate(EXPECTED_BY_NOTICE))).collect()
    assert {row.text: (row.licences, row.usage) for row in actual} == EXPECTED_BY_NOTICE
    sentences = " ".join(actual[0].licence_sentences)
    assert sentences == "COPYRIGHT RESERVED BSD_GRANT BSD_SOURCE BSD_BINARY"


def test_keyword_prefilter_skips_no_known_sentence(spark, monkeypatch):
    literals = [
        pattern for pattern in SENTENCES.values() if pattern.replace(" ", "").isalpha()
    ]
    docs = corpus(spark, enumerate([*literals, *LICENCE_PHRASES, *EXPECTED_BY_NOTICE]))
    filtered = scan_licences(docs).collect()
    monkeypatch.setattr(licences, "_CUES", [""])
    assert filtered == scan_licences(docs).collect()
    # Licence names only match after a grant phrase, and every grant phrase is tested with MIT.
    unmatched = SENTENCES.keys() - {
        name for row in filtered for name in row.licence_sentences
    }
    assert all(SENTENCES[name].startswith("UNDER ") for name in unmatched)


def test_detects_full_licence_texts_installed_on_system(spark):
    expected = {
        "Apache-2.0": ("Apache-2.0", "permissive"),
        "BSD": ("BSD-3-Clause", "permissive"),
        "GFDL-1.3": ("GFDL-1.3-only", "copyleft"),
        "GPL-2": ("GPL-2.0-only", "copyleft"),
        "GPL-3": ("GPL-3.0-only", "copyleft"),
        "LGPL-2.1": ("LGPL-2.1-only", "copyleft"),
        "LGPL-3": ("LGPL-3.0-only", "copyleft"),
        "MPL-1.1": ("MPL-1.1", "copyleft"),
        "MPL-2.0": ("MPL-2.0", "copyleft"),
    }
    files = [Path("/usr/share/common-licenses", name) for name in expected]
    if not all(file.exists() for file in files):
        pytest.skip("this system ships no licence texts")
    actual = scan_licences(
        corpus(spark, enumerate(file.read_text() for file in files))
    ).collect()
    assert [(*row.licences[:1], row.usage) for row in actual] == list(expected.values())


def match_rule_at(sentence_ids: list[str], start: int) -> tuple | None:
    for rule in RULES:
        stop = start
        for token in rule.sentences.split():
            if sentence_ids[stop : stop + 1] == [token.rstrip("?")]:
                stop += 1
            elif not token.endswith("?"):
                break
        else:
            return rule, stop
    return None


def reference_match(sentence_ids: list[str]) -> list[str]:
    notices = [[]]
    for previous, name in zip([None, *sentence_ids], sentence_ids):
        notices[-1].append(name)
        if name == "OTHER" and previous != "COPYRIGHT":
            notices.append([])
    remaining = []
    for notice in notices:
        has_grant = any(
            name != "RESERVED" and match_rule_at(notice, i)
            for i, name in enumerate(notice)
        )
        remaining += [name for name in notice if name != "RESERVED" or not has_grant]
    matches, start = [], 0
    while start < len(remaining):
        rule, start = match_rule_at(remaining, start) or (None, start + 1)
        matches += [rule.licence] if rule else []
    return matches


def test_rule_matching_agrees_with_reference_implementation(spark):
    rng = random.Random(2)
    full_rules = [rule.sentences.replace("?", "").split() for rule in RULES]
    fragments = [
        *full_rules,
        *full_rules[:20] * 3,
        *[["RESERVED"], ["OTHER"], ["COPYRIGHT"], ["UNKNOWN"]] * 30,
    ]
    sequences = [
        (
            [
                name
                for fragment in rng.choices(fragments, k=8)
                for name in fragment
                if rng.random() < 0.9
            ],
        )
        for _ in range(500)
    ]
    licence_col = licences._match_rules(col("names"))["licence"]
    for names, actual in (
        spark.createDataFrame(sequences, ["names"]).select("*", licence_col).collect()
    ):
        assert actual == reference_match(names)


def test_query_detects_exactly_the_expected_licences(spark, medium_dir):
    expected = {
        doc_id: {licence for line, licence in LICENCE_BY_LINE.items() if line in text}
        for doc_id, text in table(medium_dir, "documents", "doc_id", "text")
    }
    actual = queries.licence_scan(spark, medium_dir).collect()
    assert {row.doc_id: set(row.licences) for row in actual} == expected and any(
        expected.values()
    )


def test_handles_edge_case_long_and_duplicate_rows(spark):
    long_text = (
        f"{random_text(random.Random(1), 100_000)}\nReleased under the MIT License"
    )
    docs = corpus(
        spark, [(None, text) for text in [*EDGE_CASE_TEXTS, long_text, long_text]]
    )
    actual = scan_licences(add_conflicting_columns(docs, "usage", "licences")).collect()
    expected = [([], "none")] * len(EDGE_CASE_TEXTS) + [(["MIT"], "permissive")] * 2
    assert [
        (row.licences, row.usage) for row in actual
    ] == expected and preserves_conflicting_columns(actual)
    assert scan_licences(corpus(spark, [])).collect() == []
