"""Sentence patterns for licence notices, and the rules that map sentence sequences to licences.

Patterns match normalised text: lowercased, with each run of non-alphanumeric characters collapsed to one space and
`licence` spelled `license`. For example, `Licence, Version 2.0` becomes `license version 2 0`. Licences are named by
their SPDX identifiers.
"""

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A licence, its category (`terms`), and the sequence of sentence ids that identifies it.

    A trailing `?` marks a sentence, or a group of sentences joined by `+`, as optional.
    """

    license: str
    terms: str
    sentences: str


# Ordered from least to most restrictive.
LICENSE_CATEGORIES = (
    "public-domain",
    "permissive",
    "copyleft",
    "no-derivatives",
    "non-commercial",
    "proprietary",
)

# Legal keyword prefilter for lowercased text. Only sentences that contain a keyword are matched against the patterns.
LEGAL_STEMS = (
    "licen[cs]",
    "copyright",
    r"rights\W+reserved",
    "warrant[yi]",
    r"liable\W+for",
    "redistribut",
    "permission",
    r"public\W+domain",
    r"creative\W+commons",
    r"under\W+(?:the\W+|an?\W+)?(?:mit|apache|bsd|isc|mpl|gnu|[al]?gpl|cc)(?:\b|v?\d)",
)

_NOT_NEGATED = r"(?<!(?:not|never|longer|n t) (?:be |been )?)"
_GRANT = (
    rf"{_NOT_NEGATED}(?:(?:licensed|released|distributed|available|published|provided|shared) under"
    r"|governed by|subject to|spdx license identifier|license)"
)
# An additional licence in the same grant, as in "MIT or Apache-2.0". Anchored to the end of the previous match.
_GRANT_CONTINUATION = r"\G(?: license| only)? (?:and or|and|or)(?: under)?"
_GRANT_PREFIX = rf"(?:{_GRANT}|{_GRANT_CONTINUATION})(?: the terms of)?(?: the| an?)? "
_VERSION = r"(?: license)?(?: as published by the free software foundation)?(?: either)? ?(?:version |v ?)?"
_FREE_SOFTWARE = (
    rf"(?:{_GRANT_PREFIX}|redistribute it and or modify it under the terms of the )"
)
_GPL = rf"{_FREE_SOFTWARE}(?:gnu )?(?:general public license(?: gpl)?|gpl)"
_LGPL = rf"{_FREE_SOFTWARE}(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
_AGPL = rf"{_FREE_SOFTWARE}(?:gnu )?(?:affero general public license(?: agpl)?|agpl)"
_ATTRIBUTION = rf"{_GRANT_PREFIX}(?:cc by|creative commons attribution)"

# Creative Commons licence variants and their published versions.
_NON_COMMERCIAL = " (?:nc|non ?commercial)"
_SHARE_ALIKE = " (?:sa|share ?alike)"
_NO_DERIVATIVES = " (?:nd|no ?deriv(?:ative)?s)"
_CC_VARIANTS = (
    ("CC-BY-NC-ND", _NON_COMMERCIAL + _NO_DERIVATIVES, "non-commercial"),
    ("CC-BY-NC-SA", _NON_COMMERCIAL + _SHARE_ALIKE, "non-commercial"),
    ("CC-BY-NC", _NON_COMMERCIAL, "non-commercial"),
    ("CC-BY-ND", _NO_DERIVATIVES, "no-derivatives"),
    ("CC-BY-SA", _SHARE_ALIKE, "copyleft"),
    ("CC-BY", "", "permissive"),
)
_CC_VERSIONS = (
    ("-4.0", " 4 0"),
    ("-3.0", " 3 0"),
    ("-2.5", " 2 5"),
    ("-2.0", " 2 0"),
    ("", ""),
)

# (name, category, pattern) for sentences that name a licence explicitly. More specific patterns come first.
_NAMED_LICENSES = (
    ("MIT", "permissive", rf"{_GRANT_PREFIX}mit"),
    (
        "Apache-2.0",
        "permissive",
        rf"{_GRANT_PREFIX}apache(?: software)?{_VERSION}2(?: 0)?",
    ),
    (
        "BSD-3-Clause",
        "permissive",
        rf"{_GRANT_PREFIX}(?:bsd 3 clause|(?:3 clause|new|modified) bsd)",
    ),
    (
        "BSD-2-Clause",
        "permissive",
        rf"{_GRANT_PREFIX}(?:bsd 2 clause|(?:2 clause|simplified) bsd)",
    ),
    ("ISC", "permissive", rf"{_GRANT_PREFIX}isc"),
    (
        "MPL-2.0",
        "copyleft",
        rf"{_GRANT_PREFIX}(?:mozilla public|mpl){_VERSION}2(?: 0)?",
    ),
    ("AGPL-3.0", "copyleft", rf"{_AGPL}{_VERSION}3(?: 0)?"),
    ("LGPL-3.0", "copyleft", rf"{_LGPL}{_VERSION}3(?: 0)?"),
    ("LGPL-2.1", "copyleft", rf"{_LGPL}{_VERSION}2 1"),
    ("GPL-3.0", "copyleft", rf"{_GPL}{_VERSION}3(?: 0)?"),
    ("GPL-2.0", "copyleft", rf"{_GPL}{_VERSION}2(?: 0)?"),
    ("AGPL", "copyleft", _AGPL),
    ("LGPL", "copyleft", _LGPL),
    ("GPL", "copyleft", _GPL),
    (
        "CC0-1.0",
        "public-domain",
        rf"{_GRANT_PREFIX}(?:cc0|creative commons (?:cc0|zero))",
    ),
    *(
        (name + version, category, _ATTRIBUTION + conditions + version_pattern)
        for name, conditions, category in _CC_VARIANTS
        for version, version_pattern in _CC_VERSIONS
    ),
)

# Maps sentence ids to patterns. If several patterns match the same text, the first takes precedence.
SENTENCE_PATTERNS = {
    **{f"names-{name}": pattern for name, _, pattern in _NAMED_LICENSES},
    "or-later": r"or (?:at your option )?(?:any later version|later)",
    "mit-grant": r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mit-notice": r"the above copyright notice and this permission notice(?: \w+){0,4} shall be included in all copies",
    "isc-grant": r"permission to use copy modify and(?: or)? distribute this software for any purpose with or without",
    "isc-notice": r"provided that the above copyright notice and this permission notice appear in all copies",
    "bsd-grant": r"redistribution and use in source and binary forms with or without modification are permitted",
    "bsd-source": r"redistributions of source code must retain the above copyright notice",
    "bsd-binary": r"redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": r"be used to endorse or promote products derived from this software without specific prior",
    "zlib-grant": r"permission is granted to anyone to use this software for any purpose including commercial",
    "unlicense-grant": r"this is free and unencumbered software released into the public domain",
    "public-domain": rf"{_NOT_NEGATED}(?:is in|released into|placed in|dedicated to) the public domain",
    "as-is": r"(?:is provided(?: by(?: \w+){1,8}?)?|distributed on an) as is",
    "no-liability": r"in no event (?:shall|will)(?: \w+){1,8}? be (?:held )?liable for any",
    "copyright": r"copyright (?:c )?\d{4}",
    "rights-reserved": r"all rights reserved",
}

# Many notices say "all rights reserved" in the copyright line and then grant a licence on the next line.
_COPYRIGHT_NOTICE = "copyright+rights-reserved?"

# Rules are applied in order. A matching rule consumes its sentences, so later rules cannot match them.
RULES = (
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "rights-reserved? bsd-grant bsd-source bsd-binary bsd-endorsement",
    ),
    LicenseRule(
        "BSD-2-Clause", "permissive", "rights-reserved? bsd-grant bsd-source bsd-binary"
    ),
    LicenseRule("MIT", "permissive", "rights-reserved? mit-grant mit-notice"),
    LicenseRule("MIT-0", "permissive", "rights-reserved? mit-grant as-is"),
    LicenseRule("ISC", "permissive", "rights-reserved? isc-grant isc-notice"),
    LicenseRule("0BSD", "permissive", "rights-reserved? isc-grant as-is"),
    LicenseRule("Zlib", "permissive", "as-is no-liability zlib-grant"),
    LicenseRule("Unlicense", "public-domain", "unlicense-grant"),
    *(
        LicenseRule(
            f"{name}-or-later", category, f"{_COPYRIGHT_NOTICE} names-{name} or-later"
        )
        for name, category, _ in _NAMED_LICENSES
        if "GPL-" in name
    ),
    *(
        LicenseRule(name, category, f"{_COPYRIGHT_NOTICE} names-{name}")
        for name, category, _ in _NAMED_LICENSES
    ),
    LicenseRule("LicenseRef-Public-Domain", "public-domain", "public-domain"),
    LicenseRule("LicenseRef-All-Rights-Reserved", "proprietary", "rights-reserved"),
)
