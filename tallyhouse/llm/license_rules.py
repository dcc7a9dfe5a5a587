"""Sentence patterns for common licence notices, and the rules that identify a licence from them."""

from typing import NamedTuple

# Ordered from most to least restrictive. A document gets the first category that applies.
CATEGORIES = (
    "proprietary",
    "noncommercial",
    "no-derivatives",
    "copyleft",
    "permissive",
)


class Rule(NamedTuple):
    """Maps a sequence of consecutive sentence ids to a licence; `id?` marks an optional one."""

    license: str
    category: str
    sentences: str


# A sentence whose raw text contains one of these (case-insensitive) counts as legal text, even if
# it matches no known pattern.
LEGAL_WORDS = (
    *(
        "licen",
        "copyright",
        "©",
        "rights",
        "permission",
        "permitted",
        "warrant",
        "redistribut",
    ),
    *("endorse", "liable", "domain", "commons", "gpl", "cc by", "cc-by", " cc0"),
)

_LICENSED_UNDER = (
    "(?:licensed|released|distributed|published|available|provided|modify it) under"
)

# Every known sentence without a legal word matches one of these. They are also common in prose.
KEY_PHRASES = (_LICENSED_UNDER, "subject to", "in no event")

# Replacements for equivalent spellings, applied in order to lower-case, single-spaced text.
NORMALIZATIONS = {
    r"licenc": "licens",
    r"\b(?:version |ver |v ?)(?=\d)": "",
    r"(?<=gpl)v(?=\d)": " ",
    r"(?<=\b\d) 0\b": "",
    r"\b(?:gnu )?(?:lesser|library) general public license\b": "lgpl",
    r"\b(?:gnu )?affero general public license\b": "agpl",
    r"\b(?:gnu )?general public license\b": "gpl",
    r"\bgnu (?=[al]?gpl)": "",
    r"\bmozilla public license\b": "mpl",
    r"\bcreative commons attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}

# Licences that a single sentence can grant, mapped to (category, normalised name pattern).
_NAMED_LICENSES = {
    "AGPL-3.0": ("copyleft", "agpl 3"),
    "LGPL-2.1": ("copyleft", "lgpl 2 1"),
    "LGPL-3.0": ("copyleft", "lgpl 3"),
    "GPL-2.0": ("copyleft", "gpl 2"),
    "GPL-3.0": ("copyleft", "gpl 3"),
    "GPL": ("copyleft", "gpl"),
    "MPL-2.0": ("copyleft", "mpl 2"),
    "CC-BY-NC-SA-4.0": ("noncommercial", "cc by nc sa 4"),
    "CC-BY-NC-ND-4.0": ("noncommercial", "cc by nc nd 4"),
    "CC-BY-NC-4.0": ("noncommercial", "cc by nc 4"),
    "CC-BY-ND-4.0": ("no-derivatives", "cc by nd 4"),
    "CC-BY-SA-3.0": ("copyleft", "cc by sa 3"),
    "CC-BY-SA-4.0": ("copyleft", "cc by sa 4"),
    "CC-BY-4.0": ("permissive", "cc by 4"),
    "CC0-1.0": ("permissive", "cc0"),
    "Apache-2.0": ("permissive", "apache (?:software )?(?:license )?2"),
    "MIT": ("permissive", "mit"),
    "ISC": ("permissive", "isc"),
    "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
    "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
}
_GNU_LICENSES = [name for name in _NAMED_LICENSES if "GPL-" in name]

_GRANT = f"(?:{_LICENSED_UNDER}|subject to|spdx license identifier) (?:the terms of )?(?:the |an? )?"
_PUBLISHER = "(?: as published by the free software foundation)?(?: either)?"
_OR_LATER = "(?: of the license)? or (?:at your option )?(?:any )?later"


def _build_grant_pattern(license_id: str) -> str:
    return _GRANT + _NAMED_LICENSES[license_id][1].replace("gpl ", f"gpl{_PUBLISHER} ")


# Maps each known sentence id to a regex over normalised text. The first match takes precedence.
SENTENCE_PATTERNS = {
    "denial": f"(?:not|never|no longer) (?:be |been )?{_LICENSED_UNDER}",
    **{
        f"grant:{name}-or-later": _build_grant_pattern(name) + _OR_LATER
        for name in _GNU_LICENSES
    },
    **{f"grant:{name}": _build_grant_pattern(name) for name in _NAMED_LICENSES},
    "copyright": r"copyright (?:c |copyright )?\d{4}",
    "all-rights-reserved": "all rights reserved",
    "public-domain": "(?:released into|dedicated to|placed in) the public domain",
    "mit-permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-notice": "the above copyright notice and this permission notice shall be included",
    "mit-as-is": "the software is provided as is without warranty of any kind",
    "isc-permission": "permission to use copy modify and (?:or )?distribute this software for any",
    "isc-as-is": "the software is provided as is and the authors? disclaims? all warranties",
    "bsd-permission": "redistribution and use in source and binary forms with or without",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-endorsement": "be used to endorse or promote products derived from this software",
    "apache-compliance": "you may not use this file except in compliance with the license",
    "apache-copy": "you may obtain a copy of the license at",
    "apache-as-is": "software distributed under the license is distributed on an as is basis",
    "apache-see": "see the license for the specific language governing permissions",
    "gnu-no-warranty": "in the hope that it will be useful but without any warranty",
    "gnu-see": "see the [al]?gpl for more details",
    "gnu-copy": "you should have received a copy of the [al]?gpl",
    "no-liability": "in no event shall the (?:authors?|copyright)",
}

# Rules are applied in order, and each consumes the sentences that it matches.
RULES = (
    Rule(
        "BSD-3-Clause",
        "permissive",
        "bsd-permission bsd-source bsd-binary bsd-endorsement",
    ),
    Rule("BSD-2-Clause", "permissive", "bsd-permission bsd-source bsd-binary"),
    Rule("MIT", "permissive", "mit-permission mit-notice mit-as-is?"),
    Rule("ISC", "permissive", "isc-permission isc-as-is"),
    Rule("Apache-2.0", "permissive", "grant:Apache-2.0? apache-compliance apache-copy"),
    *[
        Rule(f"{name}-or-later", "copyleft", f"grant:{name}-or-later")
        for name in _GNU_LICENSES
    ],
    *[
        Rule(name, category, f"grant:{name}")
        for name, (category, _) in _NAMED_LICENSES.items()
    ],
    Rule("Public-Domain", "permissive", "public-domain"),
    Rule("All-Rights-Reserved", "proprietary", "all-rights-reserved"),
)

# Many notices start with these sentences. They count as part of a licence they directly precede.
PREAMBLE = "copyright all-rights-reserved"
