"""Sentence patterns for licence notices, and rules that map sentence sequences to licences.

Patterns expect normalised sentences: lower case, single spaces, the spelling "license", and no
punctuation except the dot in a version number. Licences are named by their SPDX identifiers.
"""

from __future__ import annotations

from typing import NamedTuple

PERMISSIVE = "permissive"
PUBLIC_DOMAIN = "public_domain"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PROPRIETARY = "proprietary"
UNKNOWN = "unknown"


class LicenseRule(NamedTuple):
    """Consecutive sentence ids that identify a licence. An id ending in ``?`` is optional."""

    license: str
    category: str
    sentences: str


# Case-insensitive prefilter: every relevant sentence contains one of these. "Or later" needs no
# keyword because it only qualifies a grant in the same sentence.
KEYWORDS = (
    "licen",
    "right",
    "permission",
    "redistribut",
    "warrant",
    "endorse",
    "advertising",
    "domain",
    "commons",
    "under",
    "subject",
    "governed",
    "provided",
    "misrepresent",
)

# Matches a licence grant up to the licence name.
_GRANT_PREFIX = (
    r"(?:(?<!not )(?<!never )(?<!no longer )"
    r"(?:licensed|released|distributed|published|available|provided|modify it) under"
    r"|subject to|governed by|license identifier|^license)"
    r"(?: the terms of)?(?: an?| the)? "
)

# Name patterns and versions for each GNU licence family.
_GNU_FAMILIES = {
    "AGPL": ("(?:gnu )?(?:affero general public license|agpl)", ["3.0"]),
    "LGPL": (
        "(?:gnu )?(?:(?:lesser|library) general public license|lgpl)",
        ["3.0", "2.1", "2.0"],
    ),
    "GPL": ("(?:gnu )?(?:general public license|gpl)", ["3.0", "2.0"]),
}

# Creative Commons licence categories, term patterns and versions.
_CC_CATEGORIES = {
    "BY-NC-ND": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-ND": RESTRICTED,
    "BY-SA": COPYLEFT,
    "BY": PERMISSIVE,
}
_CC_TERM_PATTERNS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "ND": r"(?:nd|no ?deriv\w+)",
    "SA": "(?:sa|share ?alike)",
}
_CC_VERSIONS = ["4.0", "3.0", "2.5", "2.0"]

# Name patterns, versions and categories for other licences granted by name and version.
_VERSIONED_FAMILIES = {
    "Apache": ("apache(?: software)?(?: license)?", ["2.0", "1.1"], PERMISSIVE),
    "Artistic": ("artistic(?: license)?", ["2.0"], PERMISSIVE),
    "BSL": ("(?:boost software license|bsl)", ["1.0"], PERMISSIVE),
    "BUSL": ("(?:business source license|busl)", ["1.1"], RESTRICTED),
    "CDDL": (
        "(?:common development and distribution license|cddl)",
        ["1.1", "1.0"],
        COPYLEFT,
    ),
    "EPL": ("(?:eclipse public license|epl)", ["2.0", "1.0"], COPYLEFT),
    "EUPL": ("(?:european union public license|eupl)", ["1.2", "1.1"], COPYLEFT),
    "MPL": ("(?:mozilla public license|mpl)", ["2.0", "1.1"], COPYLEFT),
    "SSPL": ("(?:server side public license|sspl)", ["1.0"], RESTRICTED),
}

# Optional text between a GNU licence name and its version, and the prefix of a version number.
_GNU_NAME_SUFFIX = "(?: [al]?gpl)?(?: as published by [a-z ]+?)?"
_VERSION_PREFIX = " ?(?:version |v ?)?"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return rf"{_VERSION_PREFIX}{major}(?:\.{minor}){'?' * (minor == '0')}(?![.\d])"


def _cc_name_pattern(terms: str) -> str:
    return "(?:cc|creative commons) " + " ".join(
        map(_CC_TERM_PATTERNS.get, terms.split("-"))
    )


_GNU_GRANTS = {
    f"{family}-{version}": f"{_GRANT_PREFIX}{name}{_GNU_NAME_SUFFIX}{_version_pattern(version)}"
    for family, (name, versions) in _GNU_FAMILIES.items()
    for version in versions
}
_UNVERSIONED_GNU_GRANTS = {
    family: rf"{_GRANT_PREFIX}{name}\b(?!{_GNU_NAME_SUFFIX}{_VERSION_PREFIX}\d)"
    for family, (name, _) in _GNU_FAMILIES.items()
}
_VERSIONED_GRANTS = {
    f"{family}-{version}": f"{_GRANT_PREFIX}{name}{_version_pattern(version)}"
    for family, (name, versions, _) in _VERSIONED_FAMILIES.items()
    for version in versions
}
_CC_GRANTS = {
    f"CC-{terms}-{version}": f"{_GRANT_PREFIX}{_cc_name_pattern(terms)}{_version_pattern(version)}"
    for terms in _CC_CATEGORIES
    for version in _CC_VERSIONS
}

# Patterns for known sentences, keyed by sentence id.
SENTENCE_PATTERNS = {
    "copyright": r"\bcopyright (?:c )?\d{4}\b",
    "all-rights-reserved": r"\ball rights reserved\b",
    "mit-named": rf"{_GRANT_PREFIX}(?:mit|expat)\b",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "isc-named": rf"{_GRANT_PREFIX}isc\b",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd-2-named": rf"{_GRANT_PREFIX}(?:bsd 2 clause|2 clause bsd|simplified bsd)\b",
    "bsd-3-named": rf"{_GRANT_PREFIX}(?:bsd 3 clause|3 clause bsd|new bsd)\b",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "zlib-permission": "permission is granted to anyone to use this software for any purpose",
    "zlib-origin": "the origin of this software must not be misrepresented",
    "as-is": r"software is provided (?:by .{1,80} )?as is\b",
    **{f"{name.lower()}-named": pattern for name, pattern in _VERSIONED_GRANTS.items()},
    **{
        f"{name.lower()}-named": pattern
        for name, pattern in _UNVERSIONED_GNU_GRANTS.items()
    },
    **{f"{name.lower()}-named": pattern for name, pattern in _GNU_GRANTS.items()},
    "or-later": r"\d (?:of the license )?or (?:at your option )?(?:any )?later\b",
    **{f"{name.lower()}-named": pattern for name, pattern in _CC_GRANTS.items()},
    "cc0-named": rf"{_GRANT_PREFIX}(?:creative commons )?(?:cc0|zero)\b",
    "unlicense-release": "this is free and unencumbered software released into the public domain",
    "public-domain": r"(?<!not )(?:dedicated to|released into|placed in|is in) the public domain",
}

# Fallback for sentences that refer to a licence but match none of the patterns above.
UNKNOWN_SENTENCE_PATTERN = (
    r"\blicensed under\b|\bunder\b.{1,80}\blicense\b|\blicense identifier\b"
)

# Order matters: each rule consumes the sentences it matches. Full licence texts precede name-only
# grants, and "all rights reserved" in an open licence's header does not make a work proprietary.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd-permission bsd-source bsd-binary bsd-advertising bsd-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        "bsd-permission bsd-source bsd-binary bsd-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-2-Clause", PERMISSIVE, "bsd-permission bsd-source bsd-binary as-is?"
    ),
    LicenseRule("MIT", PERMISSIVE, "mit-permission mit-notice as-is?"),
    LicenseRule("MIT-0", PERMISSIVE, "mit-permission as-is"),
    LicenseRule("ISC", PERMISSIVE, "isc-permission as-is"),
    LicenseRule("Zlib", PERMISSIVE, "as-is? zlib-permission zlib-origin"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense-release public-domain"),
    *[
        LicenseRule(f"{name}-or-later", COPYLEFT, f"{name.lower()}-named or-later")
        for name in _GNU_GRANTS
    ],
    *[
        LicenseRule(f"{name}-only", COPYLEFT, f"{name.lower()}-named")
        for name in _GNU_GRANTS
    ],
    *[
        LicenseRule(f"LicenseRef-{family}", COPYLEFT, f"{family.lower()}-named")
        for family in _GNU_FAMILIES
    ],
    *[
        LicenseRule(name, _CC_CATEGORIES[name[3:-4]], f"{name.lower()}-named")
        for name in _CC_GRANTS
    ],
    *[
        LicenseRule(
            f"{family}-{version}", category, f"{family.lower()}-{version}-named"
        )
        for family, (_, versions, category) in _VERSIONED_FAMILIES.items()
        for version in versions
    ],
    LicenseRule("BSD-3-Clause", PERMISSIVE, "bsd-3-named"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd-2-named"),
    LicenseRule("MIT", PERMISSIVE, "mit-named"),
    LicenseRule("ISC", PERMISSIVE, "isc-named"),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, "cc0-named"),
    LicenseRule("LicenseRef-Public-Domain", PUBLIC_DOMAIN, "public-domain"),
    LicenseRule("LicenseRef-Unknown", UNKNOWN, UNKNOWN),
    LicenseRule("LicenseRef-All-Rights-Reserved", PROPRIETARY, "all-rights-reserved"),
)

# Optional header sentences that can precede any notice.
HEADER_SENTENCE_IDS = "copyright all-rights-reserved"

# Categories ordered from most to least restrictive.
CATEGORY_PRECEDENCE = (
    PROPRIETARY,
    RESTRICTED,
    UNKNOWN,
    COPYLEFT,
    PERMISSIVE,
    PUBLIC_DOMAIN,
)
