"""Test sentence-based license detection. The copyright holders in the notices are fictional."""

import re
from textwrap import fill, indent

import pytest

from lotledger.llm.license_rules import RULES, SENTENCE_PATTERNS
from lotledger.llm.license_scan import scan_licenses
from lotledger.llm.queries import document_licenses
from tests.llm.corpus import LONG_TEXT, EDGE_CASE_ROWS, read_document_texts
from tests.support import rows_of

MIT = (
    "Copyright (c) 2020 Example Yards. All rights reserved. "
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software."
    " The above copyright notice and this permission notice shall be included in all copies. "
    'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'
)
BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met:\n\n"
    "1. Redistributions of source code must retain the above copyright notice.\n"
    "2. Redistributions in binary form must reproduce the above copyright notice.\n{}\n"
    'THIS SOFTWARE IS PROVIDED BY THE AUTHORS "AS IS" AND ANY WARRANTIES ARE DISCLAIMED.'
)
ENDORSEMENT_CLAUSE = (
    "3. Names may not be used to endorse or promote products derived from this software without "
    "specific prior written permission."
)
GNU = (
    "You can redistribute it and/or modify it under the terms of the GNU {}General Public License "
    "as published by the Free Software Foundation; {}."
)
OR_LATER_CLAUSE = (
    "either version 2.1 of the License, or (at your option) any later version"
)

NOTICES = {
    MIT: (["MIT"], "permissive"),
    indent(fill(MIT.upper(), 37), " * "): (["MIT"], "permissive"),
    BSD.format(""): (["BSD-2-Clause"], "permissive"),
    BSD.format(ENDORSEMENT_CLAUSE): (["BSD-3-Clause"], "permissive"),
    BSD.format("3. Redistribution for money is forbidden."): ([], "unknown"),
    "\n".join(reversed(BSD.format("").splitlines())): ([], "unknown"),
    GNU.format("", "version 2"): (["GPL-2.0-only"], "copyleft"),
    GNU.format("Lesser ", OR_LATER_CLAUSE): (["LGPL-2.1-or-later"], "copyleft"),
    "// SPDX-License-Identifier: Apache-2.0": (["Apache-2.0"], "permissive"),
    "// SPDX-License-Identifier: MIT OR GPL-3.0-only": (
        ["MIT", "GPL-3.0-only"],
        "copyleft",
    ),
    "Released under the MIT Licence. Photos licensed under CC BY-NC-SA 4.0.": (
        ["MIT", "CC-BY-NC-SA-4.0"],
        "restricted",
    ),
    "This work is in the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    "All rights reserved.": (["LicenseRef-All-Rights-Reserved"], "restricted"),
    "This is not licensed under the MIT License.": ([], "none"),
    "They studied at MIT and lost their driving license.": ([], "none"),
    f"{LONG_TEXT} Licensed under the Apache License, Version 2.0.": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Released under the ISC license.\n" * 2000: (["ISC"], "permissive"),
}


@pytest.fixture(scope="module")
def scanned(documents) -> list[tuple]:
    return rows_of(scan_licenses(documents([*enumerate(NOTICES), *EDGE_CASE_ROWS])))


def test_detects_licenses_only_when_sentences_are_in_order(scanned):
    actual = [row[2:] for row in scanned if row[0] in range(len(NOTICES))]
    assert actual == list(NOTICES.values())


def test_lists_matched_sentences_in_order(scanned):
    (names,) = (row[1] for row in scanned if row[0] == 0)
    assert names == [
        "copyright",
        "all_rights_reserved",
        "mit_permission",
        "mit_notice",
        "as_is",
    ]


def test_edge_case_rows_have_no_license(scanned):
    actual = [row[1:] for row in scanned if row[0] not in range(len(NOTICES))]
    assert actual == [([], [], "none")] * len(EDGE_CASE_ROWS)


def test_rules_reference_only_defined_sentence_patterns():
    assert {name.rstrip("?") for rule in RULES for name in rule.sentences.split()} <= {
        *SENTENCE_PATTERNS
    }


def test_sample_corpus_licenses_match_regex_search(spark, sample_dirs):
    phrases = {
        "MIT": "under the mit license",
        "Apache-2.0": "under the apache license version 2",
        "GPL-3.0-only": "under the gnu general public license version 3",
        "CC-BY-NC-4.0": "under cc by nc 4 0",
    }
    expected = {
        (doc_id, name)
        for doc_id, text in read_document_texts(sample_dirs["medium"])
        for name, phrase in phrases.items()
        if re.search(f"(licensed|released) {phrase}".replace(" ", r"\W+"), text.lower())
    }
    rows = rows_of(
        document_licenses(spark, sample_dirs["medium"]).select("doc_id", "licenses")
    )
    assert expected
    assert {
        (doc, name) for doc, names in rows for name in names if name in phrases
    } == expected
