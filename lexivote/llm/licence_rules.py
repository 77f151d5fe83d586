"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Patterns apply to normalised sentences: lowercase, American spelling, single spaces instead of
punctuation, and bare version numbers, so that "Version 2.0," and "v2" both become "2".
"""

from __future__ import annotations

from typing import NamedTuple

# Usage categories, ordered from most to least restrictive.
USAGE_CATEGORIES = "reserved non-commercial no-derivatives unknown copyleft permissive public-domain".split()


class LicenceRule(NamedTuple):
    """A rule for an SPDX licence. In ``sentences``, a trailing ``?`` marks an id as optional."""

    licence: str | None
    usage: str
    sentences: str


# Phrases that grant a licence, unless negated. Normalisation appends an "UNDER" marker to each.
GRANTING_PHRASES = (
    r"\b(?<!not )(?<!not be )(?<!never )(?<!no longer )"
    r"(?:(?:licensed|released|distributed|available|published|modify (?:it|this \w+)) under"
    r"(?: either(?: of)?)?(?: the terms of)?(?: the| an?)?|spdx license identifier)\b"
)
# Each additional licence listed after a granting phrase also gets an "UNDER" marker.
ADDITIONAL_GRANTS = (
    r"(?:UNDER|\G(?!\A))(?: [\w.]++){1,8}? (?:and or|and|or)\b"
    r"(?! later| at your option| any later)(?: under)?(?: the| an?)?\b"
)
# The heading of a full licence text (title, version and optional date) also gets the marker.
HEADING = r"^(?= ?(?:\p{L}++ ){1,4}license [\d.]++(?:(?: \d\d?)? \p{L}++ \d{4}(?: http.*)?)? ?$)"
# Sentence id for an SPDX tag whose licence is not covered by any rule.
UNLISTED = "UNLISTED"

SENTENCES = {
    "COPYRIGHT": r"copyright(?: c| copyright)? (?:19|20)\d\d",
    "RESERVED": "all rights reserved",
    "AS_IS": r"(?:provided|distributed)(?: by [a-z0-9 ]{1,80}| on an)? as is",
    "NO_LIABILITY": "in no event (?:shall|will)",
    "NO_WARRANTY": "in the hope that it will be useful but without any warranty",
    "MIT_NAME": "UNDER (?:mit|expat)(?! 0)",
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy",
    "MIT_NOTICE": "above copyright notice and this permission notice shall be included",
    "ISC_NAME": "UNDER isc",
    "ISC_GRANT": "distribute this software for any purpose with or without fee is hereby granted",
    "ISC_NOTICE": "above copyright notice and this permission notice appear in all copies",
    "BSD_2_NAME": "UNDER (?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    "BSD_3_NAME": "UNDER (?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    "BSD_GRANT": "redistribution and use in source and binary forms",
    "BSD_SOURCE": "redistributions of source code must retain",
    "BSD_BINARY": "redistributions in binary form must reproduce",
    "BSD_ADVERTISING": "all advertising materials mentioning features",
    "BSD_ENDORSE": "used to endorse or promote products derived",
    "ZLIB_NAME": "UNDER zlib",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose",
    "ZLIB_ORIGIN": "origin of this software must not be misrepresented",
    "ZLIB_ALTERED": "altered source versions must be plainly marked",
    "ZLIB_NOTICE": "this notice may not be removed or altered",
    "BOOST_GRANT": "permission is hereby granted free of charge to any person or organization",
    "BOOST_NOTICE": "copyright notices in the software and this entire statement",
    "APACHE_2_NAME": "UNDER apache(?: software)?(?: license)? 2",
    "APACHE_COMPLY": "may not use this file except in compliance with the license",
    "APACHE_OBTAIN": "you may obtain a copy of the license at",
    "APACHE_SEE": "see the license for the specific language governing",
    "MPL_1_1_NAME": r"(?:UNDER|subject to the) (?:mozilla public license|mpl) 1\.1",
    "MPL_2_NAME": "(?:UNDER|subject to the terms of the) (?:mozilla public license|mpl) 2",
    "MPL_ORIGIN": "the original code is",
    "GNU_LATER": r"or (?:at your option )?any later version|\d or later",
    "GNU_DETAILS": r"see the gnu (?:\w+ )?general public license for more details",
    "GNU_COPY": "you should have received a copy of the gnu",
    "UNLICENSE": "UNDER unlicense|free and unencumbered software",
    "CC0_NAME": "UNDER (?:cc0|creative commons (?:cc0|zero))",
    "DEDICATION": "(?<!not )(?:released|placed|dedicated) (?:into|in|to) the public domain",
}

_BSD_CLAUSES = "BSD_GRANT BSD_SOURCE BSD_BINARY"

# The first rule to match at a position wins, so a rule must precede any rule that is its prefix.
RULES = [
    LicenceRule("MIT", "permissive", "MIT_GRANT MIT_NOTICE"),
    LicenceRule("MIT-0", "permissive", "MIT_GRANT AS_IS"),
    LicenceRule("MIT", "permissive", "MIT_NAME"),
    LicenceRule("ISC", "permissive", "ISC_GRANT ISC_NOTICE"),
    LicenceRule("0BSD", "permissive", "ISC_GRANT AS_IS"),
    LicenceRule("ISC", "permissive", "ISC_NAME"),
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_CLAUSES} BSD_ADVERTISING OTHER? BSD_ENDORSE",
    ),
    LicenceRule("BSD-3-Clause", "permissive", f"{_BSD_CLAUSES} OTHER? BSD_ENDORSE"),
    LicenceRule("BSD-2-Clause", "permissive", _BSD_CLAUSES),
    LicenceRule("BSD-3-Clause", "permissive", "BSD_3_NAME"),
    LicenceRule("BSD-2-Clause", "permissive", "BSD_2_NAME"),
    LicenceRule(
        "Zlib", "permissive", "ZLIB_GRANT ZLIB_ORIGIN OTHER? ZLIB_ALTERED ZLIB_NOTICE"
    ),
    LicenceRule("Zlib", "permissive", "ZLIB_NAME"),
    LicenceRule("BSL-1.0", "permissive", "BOOST_GRANT BOOST_NOTICE"),
    LicenceRule("Apache-2.0", "permissive", "APACHE_2_NAME"),
    LicenceRule("MPL-1.1", "copyleft", "MPL_1_1_NAME"),
    LicenceRule("MPL-2.0", "copyleft", "MPL_2_NAME"),
    LicenceRule("Unlicense", "public-domain", "UNLICENSE DEDICATION?"),
    LicenceRule("CC0-1.0", "public-domain", "DEDICATION? CC0_NAME"),
    LicenceRule("LicenseRef-Public-Domain", "public-domain", "DEDICATION"),
    LicenceRule(None, "unknown", UNLISTED),
]

# GNU licences: family -> (title pattern, published versions).
_GNU_LICENCES = {
    "GPL": ("general public license", ("1.0", "2.0", "3.0")),
    "LGPL": ("(?:lesser|library) general public license", ("2.0", "2.1", "3.0")),
    "AGPL": ("affero general public license", ("3.0",)),
    "GFDL": ("free documentation license", ("1.1", "1.2", "1.3")),
}
# Other licences that notices refer to by name only: family -> (title, usage category, versions).
_NAMED_LICENCES = {
    "Artistic": ("artistic license", "permissive", ("1.0", "2.0")),
    "BSL": ("boost software license", "permissive", ("1.0",)),
    "CDDL": ("common development and distribution license", "copyleft", ("1.0", "1.1")),
    "EPL": ("eclipse public license", "copyleft", ("1.0", "2.0")),
    "EUPL": ("european union public license", "copyleft", ("1.1", "1.2")),
    "ODbL": ("open database license", "copyleft", ("1.0",)),
}
# Creative Commons licences: long-form condition patterns, usage categories and published versions.
_CC_CONDITIONS = {
    "BY": "attribution",
    "NC": "non ?commercial",
    "ND": "no ?deriv(?:s|atives|ative works)",
    "SA": "share ?alike",
}
_CC_USAGES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "no-derivatives",
    "BY-NC": "non-commercial",
    "BY-NC-SA": "non-commercial",
    "BY-NC-ND": "non-commercial",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")


def _register_licence_sentence(licence: str, name_pattern: str, version: str) -> str:
    """Add the grant pattern for a licence version to ``SENTENCES`` and return its id."""
    sentence_id = f"{licence}_{version}_NAME".replace("-", "_").replace(".", "_")
    version_pattern = version.removesuffix(".0").replace(".", r"\.")
    SENTENCES[sentence_id] = rf"UNDER {name_pattern} {version_pattern}(?!\.)"
    return sentence_id


def _register_licence_families() -> None:
    for family, (title, versions) in _GNU_LICENCES.items():
        name_pattern = (
            f"(?:gnu )?(?:{title}(?: {family.lower()})?|{family.lower()})"
            "(?: as published by the free software foundation)?(?: either)?"
        )
        for version in versions:
            sentence_id = _register_licence_sentence(family, name_pattern, version)
            RULES.append(
                LicenceRule(
                    f"{family}-{version}-or-later",
                    "copyleft",
                    f"{sentence_id} GNU_LATER",
                )
            )
            RULES.append(
                LicenceRule(f"{family}-{version}-only", "copyleft", sentence_id)
            )
    for family, (title, usage, versions) in _NAMED_LICENCES.items():
        name_pattern = f"(?:{title}(?: {family.lower()})?|{family.lower()})"
        for version in versions:
            RULES.append(
                LicenceRule(
                    f"{family}-{version}",
                    usage,
                    _register_licence_sentence(family, name_pattern, version),
                )
            )
    for conditions, usage in _CC_USAGES.items():
        condition_patterns = (
            f"(?:{code.lower()}|{_CC_CONDITIONS[code]})"
            for code in conditions.split("-")
        )
        name_pattern = f"(?:cc|creative commons(?: cc)?) {' '.join(condition_patterns)}(?: license)?"
        for version in _CC_VERSIONS:
            sentence_id = _register_licence_sentence(
                f"CC-{conditions}", name_pattern, version
            )
            RULES.append(LicenceRule(f"CC-{conditions}-{version}", usage, sentence_id))
    RULES.append(LicenceRule("LicenseRef-All-Rights-Reserved", "reserved", "RESERVED"))


_register_licence_families()
