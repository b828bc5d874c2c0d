"""Sentence patterns for the licence scanner, and rules mapping sentence sequences to licences.

Sentence patterns expect normalised text: lower case, the spelling "license", and a single space
for each run of non-alphanumeric characters. Licences are named by their SPDX identifiers.
"""

import re
from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Ordered from least to most restrictive.
CATEGORIES = [PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED]

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

# Every known sentence contains one of these. Sentences without any are skipped as irrelevant.
LICENSE_KEYWORDS = [
    "licen",
    "copyright",
    "reserved",
    "permission",
    "warrant",
    "distribut",
    "advertising",
    "domain",
    "commons",
    "gpl",
    r"cc\W?(?:by|0)",
]


class LicenseRule(NamedTuple):
    """A licence and the sequence of sentence ids that identifies it. ``?`` marks an optional id."""

    license: str
    category: str
    sentences: str


# Matches a non-negated grant phrase, such as "licensed under", that precedes a licence name.
_GRANT_PATTERN = (
    r"(?<!not )(?<!never )(?<!no longer )(?<!n t )(?<!not be )"
    r"\b(?:(?:licensed|released|distributed|published|available|provided|offered|modify it) under"
    r"|governed by|covered by|subject to) (?:\w+ ){0,10}?"
)
_SPDX_TAG_PATTERN = r"spdx license identifier (?:(?:\w+ ){1,6}(?:or|and) )?"
_GNU_VERSION_PATTERN = (
    r" ?(?:as published by the free software foundation )?(?:either )?(?:version |v ?)?"
)

# Patterns for the sentences in standard notices and licence texts, keyed by sentence id.
_STANDARD_SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:c |\d{4})",
    "all_rights_reserved": r"\ball rights reserved\b",
    "or_later": r"\b(?:any later version|or later)\b",
    "mit_permission": r"permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": r"the above copyright notice and this permission notice .{0,40}shall be included",
    "as_is": r"is provided (?:by .{1,120} )?as is\b",
    "isc_permission": r"permission to use copy modify and (?:or )?distribute this software for any"
    r" purpose with or without fee is hereby granted provided",
    "bsd_permission": r"redistribution and use in source and binary forms with or without",
    "bsd_source": r"redistributions of source code must retain",
    "bsd_binary": r"redistributions in binary form must reproduce",
    "bsd_advertising": r"all advertising materials mentioning features or use of this software",
    "bsd_endorsement": r"used to endorse or promote products derived from this software",
    "zlib_permission": r"permission is granted to anyone to use this software for any purpose",
    "apache_copy": r"you may obtain a copy of the license at",
    "apache_as_is": r"distributed under the license is distributed on an as is basis",
    "apache_see": r"see the license for the specific language governing permissions",
    "gnu_no_warranty": r"is distributed in the hope that it will be useful"
    r" but without any warranty",
    "gnu_see": r"see the gnu (?:\w+ )?general public license for more details",
    "gnu_copy": r"you should have received a copy of the gnu",
    "unlicense": r"free and unencumbered software released into the public domain",
    "public_domain": r"(?<!not )(?<!software )\b"
    r"(?:dedicated to|released into|placed in|work is in) the public domain",
}

# Licences that a single sentence can grant by name: SPDX id -> (name pattern, category).
_NAMED_LICENSES = {
    "MIT": (r"(?:mit|expat) license", PERMISSIVE),
    "ISC": (r"isc license", PERMISSIVE),
    "Zlib": (r"zlib license", PERMISSIVE),
    "BSL-1.0": (r"boost software license", PERMISSIVE),
    "BSD-2-Clause": (r"(?:bsd 2 clause|2 clause bsd|simplified bsd)", PERMISSIVE),
    "BSD-3-Clause": (r"(?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)", PERMISSIVE),
    "Apache-2.0": (
        r"apache (?:software )?(?:license )?(?:version |v ?)?2\b",
        PERMISSIVE,
    ),
    "MPL-2.0": (r"(?:mozilla public license|mpl) (?:version |v ?)?2\b", COPYLEFT),
    "EPL-1.0": (r"(?:eclipse public license|epl) (?:version |v ?)?1\b", COPYLEFT),
    "EPL-2.0": (r"(?:eclipse public license|epl) (?:version |v ?)?2\b", COPYLEFT),
    "CC0-1.0": (r"(?:cc ?0|creative commons zero)\b", PUBLIC_DOMAIN),
    "Unlicense": (r"unlicense\b", PUBLIC_DOMAIN),
}

# GNU licences: family -> (name pattern, {version: version pattern}).
_GNU_LICENSES = {
    "GPL": (r"(?:gnu general public license|gpl)", {"2.0": "2", "3.0": "3"}),
    "LGPL": (
        r"(?:gnu (?:lesser|library) general public license|lgpl)",
        {"2.0": "2(?! 1)", "2.1": "2 1", "3.0": "3"},
    ),
    "AGPL": (r"(?:gnu affero general public license|agpl)", {"3.0": "3"}),
    "GFDL": (r"(?:gnu free documentation license|gfdl)", {"1.2": "1 2", "1.3": "1 3"}),
}

# Patterns for the Creative Commons elements, and the category of each valid combination.
_CC_ELEMENTS = {
    "BY": r"(?:cc by|creative commons attribution)",
    "NC": r"(?:nc|non ?commercial)",
    "ND": r"(?:nd|no ?deriv(?:ative)?s)",
    "SA": r"(?:sa|share ?alike)",
}
_CC_CATEGORIES = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CC_LICENSES = {
    f"CC-{elements}-{major}.0": (
        " ".join(
            [*map(_CC_ELEMENTS.get, elements.split("-")), f"(?:license )?{major} 0"]
        ),
        category,
    )
    for elements, category in _CC_CATEGORIES.items()
    for major in (3, 4)
}

_GNU_NAME_PATTERNS = {
    f"{family}-{version}": rf"{name_pattern}{_GNU_VERSION_PATTERN}{version_pattern}\b"
    for family, (name_pattern, versions) in _GNU_LICENSES.items()
    for version, version_pattern in versions.items()
}
_LICENSE_NAME_PATTERNS = {
    license_id: pattern
    for license_id, (pattern, _) in (_NAMED_LICENSES | _CC_LICENSES).items()
} | _GNU_NAME_PATTERNS


def _grant_sentence_id(license_id: str) -> str:
    return "grant_" + re.sub(r"\W", "_", license_id.lower())


def _build_grant_pattern(license_id: str, name_pattern: str) -> str:
    """Build a regex that matches either a grant of the licence by name or its SPDX tag."""
    normalised_id = re.sub(r"\W", " ", license_id.lower())
    return rf"{_GRANT_PATTERN}{name_pattern}|{_SPDX_TAG_PATTERN}{normalised_id}\b"


SENTENCE_PATTERNS = _STANDARD_SENTENCE_PATTERNS | {
    _grant_sentence_id(license_id): _build_grant_pattern(license_id, pattern)
    for license_id, pattern in _LICENSE_NAME_PATTERNS.items()
}

_BSD_OPENING = "bsd_permission bsd_source bsd_binary"
_GNU_CLOSING = "gnu_no_warranty? gnu_see? gnu_copy?"

# A rule consumes the sentences it matches, so longer sequences must come before their prefixes.
RULES = [
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        f"{_BSD_OPENING} bsd_advertising bsd_endorsement as_is",
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, f"{_BSD_OPENING} bsd_endorsement as_is"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, f"{_BSD_OPENING} as_is"),
    LicenseRule("MIT", PERMISSIVE, "mit_permission mit_notice as_is?"),
    LicenseRule("MIT-0", PERMISSIVE, "mit_permission as_is"),
    LicenseRule("ISC", PERMISSIVE, "isc_permission as_is?"),
    LicenseRule("Zlib", PERMISSIVE, "as_is zlib_permission"),
    LicenseRule(
        "Apache-2.0",
        PERMISSIVE,
        "grant_apache_2_0 apache_copy apache_as_is? apache_see?",
    ),
    *(
        LicenseRule(
            f"{license_id}-{suffix}",
            COPYLEFT,
            f"{_grant_sentence_id(license_id)} {later_clause} {_GNU_CLOSING}",
        )
        for suffix, later_clause in (("or-later", "or_later"), ("only", ""))
        for license_id in _GNU_NAME_PATTERNS
    ),
    *(
        LicenseRule(license_id, category, _grant_sentence_id(license_id))
        for license_id, (_, category) in (_NAMED_LICENSES | _CC_LICENSES).items()
    ),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense"),
    LicenseRule("LicenseRef-Public-Domain", PUBLIC_DOMAIN, "public_domain"),
    LicenseRule(ALL_RIGHTS_RESERVED, RESTRICTED, "all_rights_reserved"),
]
