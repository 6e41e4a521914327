"""Sentence patterns and ordered matching rules for licence detection.

Each sentence pattern is a regular expression over normalised text: lower-case words with
punctuation replaced by a single space. For example, `2.0` becomes `2 0`.
"""

from typing import NamedTuple

PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED, RESERVED = CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "restricted",
    "reserved",
)


class LicenseRule(NamedTuple):
    """A licence rule. `sentences` lists pattern names in order; a `?` suffix marks one as optional."""

    license: str
    category: str
    sentences: str


_FEW_WORDS = r"(?:\S+ ){0,12}?"
_REST_OF_LINE = r"[^\n]*"
_GRANT = (
    r"(?:spdx license identifier|licen[cs]e"
    r"|(?:(?:\S+ ){1,4}?(?:is|are) )?(?:licen[cs]ed|released|distributed|published|available) under"
    r"(?: the terms of)?)(?: the| an?)?"
)


def _version_pattern(version: int | str) -> str:
    return rf"(?: version | ?v ?| )?{version}(?: 0)?"


def _notice_pattern(*aliases: str) -> str:
    """Build the pattern for a sentence that grants a licence under any of the given aliases."""
    # Unlike a plain space, \x20 never matches a line break, so the next sentence's first word is not consumed.
    suffix = r"(?:\x20only| or (?:any )?later(?: version)?)?(?:\x20licen[cs]e)?"
    return f"{_GRANT} (?:{'|'.join(aliases)}){suffix}"


def _gnu_grant_pattern(name: str, version: str) -> str:
    return (
        f"you can redistribute it and or modify it under the terms of the gnu {name} as published "
        f"by the free software foundation (?:either )?version {version}{_REST_OF_LINE}"
    )


# GNU licences: SPDX ID -> (full name, short name, version).
_GNU_LICENSES = {
    "AGPL-3.0": ("affero general public license", "agpl", "3"),
    "LGPL-3.0": ("lesser general public license", "lgpl", "3"),
    "LGPL-2.1": ("lesser general public license", "lgpl", "2 1"),
    "GPL-3.0": ("general public license", "gpl", "3"),
    "GPL-2.0": ("general public license", "gpl", "2"),
}
# Creative Commons licences: unversioned SPDX ID -> (conditions pattern, category).
_CREATIVE_COMMONS_LICENSES = {
    "CC-BY-NC-ND": ("attribution non ?commercial no ?deriv(?:ative)?s", RESTRICTED),
    "CC-BY-NC-SA": ("attribution non ?commercial share ?alike", RESTRICTED),
    "CC-BY-NC": ("attribution non ?commercial", RESTRICTED),
    "CC-BY-ND": ("attribution no ?deriv(?:ative)?s", RESTRICTED),
    "CC-BY-SA": ("attribution share ?alike", COPYLEFT),
    "CC-BY": ("attribution", PERMISSIVE),
}
# Licences that a one-sentence notice can grant: SPDX ID -> (category, *alias patterns).
_NAMED_LICENSES = {
    "MIT": (PERMISSIVE, "mit", "expat"),
    "ISC": (PERMISSIVE, "isc"),
    "Apache-2.0": (
        PERMISSIVE,
        f"apache(?: software)?(?: licen[cs]e)?{_version_pattern(2)}",
    ),
    "BSD-3-Clause": (
        PERMISSIVE,
        "bsd 3 clause",
        "(?:3 clause|new|modified|revised) bsd",
    ),
    "BSD-2-Clause": (PERMISSIVE, "bsd 2 clause", "(?:2 clause|simplified) bsd"),
    "BSL-1.0": (PERMISSIVE, f"(?:boost software license|bsl){_version_pattern(1)}"),
    "MPL-2.0": (COPYLEFT, f"(?:mozilla public license|mpl){_version_pattern(2)}"),
    "EPL-2.0": (COPYLEFT, f"(?:eclipse public license|epl){_version_pattern(2)}"),
    "Unlicense": (PUBLIC_DOMAIN, "unlicense"),
    "CC0-1.0": (
        PUBLIC_DOMAIN,
        "(?:creative commons )?(?:cc0|zero)(?: 1 0)?(?: universal)?",
    ),
    **{
        spdx: (COPYLEFT, f"(?:gnu )?(?:{name}|{short_name}){_version_pattern(version)}")
        for spdx, (name, short_name, version) in _GNU_LICENSES.items()
    },
    **{
        f"{spdx}-{version}.0": (
            category,
            f"(?:{spdx.lower().replace('-', ' ')}|creative commons {conditions})"
            f"{_version_pattern(version)}(?: international| unported)?",
        )
        for spdx, (conditions, category) in _CREATIVE_COMMONS_LICENSES.items()
        for version in (3, 4)
    },
}

# Sentences from licence texts and their standard headers. Order matters: the first match wins.
SENTENCE_PATTERNS = {
    "mit_grant": (
        "permission is hereby granted free of charge to any person obtaining a copy of this "
        "software and associated documentation files the software to deal in the software without "
        "restriction including without limitation the rights to use copy modify merge publish "
        "distribute sublicense and or sell copies of the software and to permit persons to whom "
        "the software is furnished to do so subject to the following conditions"
    ),
    "mit_keep_notice": (
        "the above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the software"
    ),
    "no_warranty": f"the software is provided as is without warranty of any kind{_REST_OF_LINE}",
    "isc_grant": (
        "permission to use copy modify and (?:or )?distribute this software for any purpose with "
        "or without fee is hereby granted provided that the above copyright notice and this "
        "permission notice appear in all copies"
    ),
    "isc_no_warranty": f"the software is provided as is and {_FEW_WORDS}disclaims? all{_REST_OF_LINE}",
    "bsd_grant": (
        "redistribution and use in source and binary forms with or without modification are "
        "permitted provided that the following conditions are met"
    ),
    "bsd_source": (
        "redistributions of source code must retain the above copyright notice this list of "
        "conditions and the following disclaimer"
    ),
    "bsd_binary": (
        "redistributions in binary form must reproduce the above copyright notice this list of "
        "conditions and the following disclaimer in the documentation and or other materials "
        "provided with the distribution"
    ),
    "bsd_advertising": (
        "all advertising materials mentioning features or use of this software must display the "
        "following acknowledge?ment"
    ),
    "bsd_no_endorsement": (
        f"(?:neither )?the names? of {_FEW_WORDS}may (?:not )?be used to endorse or promote "
        "products derived from this software without specific prior written permission"
    ),
    "apache_grant": "licensed under the apache license version 2 0 the license",
    "apache_comply": "you may not use this file except in compliance with the license",
    "apache_title": "apache license version 2 0 january 2004",
    "apache_terms": "terms and conditions for use reproduction and distribution",
    "mpl_grant": (
        "this source code form is subject to the terms of the mozilla public license v 2 0"
    ),
    "unlicense_release": "this is free and unencumbered software released into the public domain",
    "unlicense_grant": (
        f"anyone is free to copy modify publish use compile sell or distribute{_REST_OF_LINE}"
    ),
    "gnu_free_software": r"(?:\S+ ){1,3}?is free software",
    "gnu_verbatim": (
        "everyone is permitted to copy and distribute verbatim copies of this license document but "
        "changing it is not allowed"
    ),
    **{
        f"{spdx}_grant": _gnu_grant_pattern(name, version)
        for spdx, (name, _, version) in _GNU_LICENSES.items()
    },
    **{
        f"{spdx}_title": f"gnu {name} version {version}{_REST_OF_LINE}"
        for spdx, (name, _, version) in _GNU_LICENSES.items()
    },
    **{
        f"{spdx}_notice": _notice_pattern(*aliases)
        for spdx, (_, *aliases) in _NAMED_LICENSES.items()
    },
    "rights_reserved": r"(?:(?:copyright|c|©) [^\n]{0,120}?)?all rights reserved",
}

# Order matters: if several rules match the same sentences, the first one wins.
RULES = (
    LicenseRule("MIT", PERMISSIVE, "mit_grant mit_keep_notice no_warranty?"),
    LicenseRule("ISC", PERMISSIVE, "isc_grant isc_no_warranty?"),
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "bsd_grant bsd_source bsd_binary bsd_advertising bsd_no_endorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary bsd_no_endorsement"
    ),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "bsd_grant bsd_source bsd_binary"),
    LicenseRule("Apache-2.0", PERMISSIVE, "apache_grant apache_comply?"),
    LicenseRule("Apache-2.0", PERMISSIVE, "apache_title apache_terms"),
    LicenseRule("MPL-2.0", COPYLEFT, "mpl_grant"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "unlicense_release unlicense_grant?"),
    *(
        LicenseRule(spdx, COPYLEFT, f"gnu_free_software {spdx}_grant")
        for spdx in _GNU_LICENSES
    ),
    *(
        LicenseRule(spdx, COPYLEFT, f"{spdx}_title gnu_verbatim")
        for spdx in _GNU_LICENSES
    ),
    *(
        LicenseRule(spdx, category, f"{spdx}_notice")
        for spdx, (category, *_) in _NAMED_LICENSES.items()
    ),
    LicenseRule("All-Rights-Reserved", RESERVED, "rights_reserved"),
)

# Every rule requires a sentence containing one of these keywords, so texts with none can be skipped.
PREFILTER_KEYWORDS = ("licen", "permi", "reserved", "under", "unencumbered")
