"""Sentence patterns for license notices, and rules that map sentence sequences to licenses.

Sentence patterns are regular expressions over normalised text: lowercase words and version numbers,
separated by single spaces, with "licence" spelt "license". Their wording is taken from the public notices.
"""

from dataclasses import dataclass

# License categories, from least to most restrictive for reuse.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "unknown",
    "restricted",
    "proprietary",
)


@dataclass(frozen=True)
class LicenseRule:
    """Rule that detects ``license`` when the space-separated sentence IDs in ``sentences`` match in sequence.

    A ``fallback`` license is reported only if no other rule matched the text.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False


@dataclass(frozen=True)
class LicenseRuleSet:
    """Patterns keyed by sentence ID, rules in priority order, and lowercase prefilter keywords (``cues``).

    Every known sentence must contain a keyword, which may be part of a word. Texts without any are skipped.
    """

    sentences: dict[str, str]
    rules: tuple[LicenseRule, ...]
    cues: tuple[str, ...]


_NOT_NEGATED = "(?<!not |never |no longer )"
_LICENSED_UNDER = "(?:licensed|released|distributed|available|provided|published|modify it|licenses this file to you) under"
# Matches the first half of a dual license, as in "MIT or Apache-2.0", so it can be skipped to find the second.
_DUAL_LICENSE_PREFIX = r"(?:mit|isc|apache|bsd|gnu|[al]?gpl\S*|mozilla|mpl|cc)(?: \S+){0,6}? (?:or|and)(?: the)? "
_GRANT = (
    f"{_NOT_NEGATED}(?:{_LICENSED_UNDER}|spdx license identifier)(?: either)?(?: the terms(?: and conditions)? of)?"
    f"(?: the| an?)? (?:{_DUAL_LICENSE_PREFIX})?"
)
_PUBLISHED_BY_FSF = "(?: as published by the free software foundation)?"
_GNU_NAMES = {
    "GPL": "(?:(?:gnu )?general public license|(?:gnu )?gpl)",
    "LGPL": "(?:(?:gnu )?(?:lesser|library) general public license|(?:gnu )?lgpl)",
    "AGPL": "(?:(?:gnu )?affero general public license|(?:gnu )?agpl)",
}
_GNU_VERSIONS = {"GPL": ("2.0", "3.0"), "LGPL": ("2.0", "2.1", "3.0"), "AGPL": ("3.0",)}
_GNU_DATE = r"(?:\d+ )?\w+ (?:1991|1999|2007)"
_MPL_LICENSES = ("MPL-1.1", "MPL-2.0")
_CC_TERMS = {
    "BY": "(?:by|attribution)",
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}
_CC_CATEGORIES = {
    "BY": "permissive",
    "BY-SA": "copyleft",
    "BY-ND": "restricted",
    "BY-NC": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC-ND": "restricted",
}
_CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

# Sentence patterns for the longer notices.
_CLAUSES = {
    "mit_permission": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_notice": "the above copyright notice and this permission notice shall be included in all copies",
    "isc_permission": "permission to use copy modify and (?:or )?distribute this software for any purpose",
    "bsd_permission": "redistribution and use in source and binary forms with or without modification are permitted",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software must display",
    "bsd_endorsement": "be used to endorse or promote products derived from this software",
    "bsd_style": "source code is governed by a bsd style license",
    "zlib_permission": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "boost_permission": "permission is hereby granted free of charge to any person or organization obtaining a copy",
    "apache_title": r"apache license version 2\.0 january 2004",
    "gfdl_title": r"gnu free documentation license version 1\.\d (?:\d+ )?\w+ 200\d",
    "gnu_verbatim": "everyone is permitted to copy and distribute verbatim copies of this license document",
    "dedication": f"{_NOT_NEGATED}(?:dedicated to|released into|placed in(?:to)?) the public domain",
    "unlicense": "this is free and unencumbered software released into the public domain",
    "either_2.0_or_later": "either version 2 of the license or (?:at your option )?any later version",
    "either_2.1_or_later": r"either version 2\.1 of the license or (?:at your option )?any later version",
    "either_3.0_or_later": "either version 3 of the license or (?:at your option )?any later version",
    "rights_reserved": "all rights reserved",
}
_KEYWORDS = (
    "licen",
    "under",
    "permission",
    "redistribution",
    "advertising",
    "endorse",
    "misrepr",
    "domain",
    "reserved",
)


def _build_version_pattern(number: str) -> str:
    major, minor = number.split(".")
    return rf" ?(?:version |v ?)?{major}(?:\.{minor}){'?' if minor == '0' else ''}"


def _build_named_license_patterns() -> dict[str, tuple[str, str]]:
    """Map SPDX IDs to (category, name pattern) for licenses that can be granted in a single sentence."""
    patterns = {
        "MIT": ("permissive", "(?:mit|expat)"),
        "ISC": ("permissive", "isc"),
        "Apache-2.0": (
            "permissive",
            "apache(?: software)?(?: license)?" + _build_version_pattern("2.0"),
        ),
        "BSD-2-Clause": ("permissive", "(?:bsd 2 clause|2 clause bsd|simplified bsd)"),
        "BSD-3-Clause": ("permissive", "(?:bsd 3 clause|3 clause bsd|new bsd)"),
        "BSL-1.0": (
            "permissive",
            "(?:boost software license|bsl)" + _build_version_pattern("1.0"),
        ),
        "Zlib": ("permissive", "zlib"),
        "Artistic-2.0": (
            "permissive",
            "artistic(?: license)?" + _build_version_pattern("2.0"),
        ),
        "MPL-1.1": (
            "copyleft",
            "(?:mozilla public license|mpl)" + _build_version_pattern("1.1"),
        ),
        "MPL-2.0": (
            "copyleft",
            "(?:mozilla public license|mpl)" + _build_version_pattern("2.0"),
        ),
        "EPL-1.0": (
            "copyleft",
            "(?:eclipse public license|epl)" + _build_version_pattern("1.0"),
        ),
        "EPL-2.0": (
            "copyleft",
            "(?:eclipse public license|epl)" + _build_version_pattern("2.0"),
        ),
        "ODbL-1.0": (
            "copyleft",
            "(?:(?:open data commons )?open database license|odbl)",
        ),
        "LicenseRef-GFDL": ("copyleft", "(?:gnu free documentation license|gfdl)"),
        "CC0-1.0": ("public_domain", "(?:cc0|creative commons zero)"),
        "Unlicense": ("public_domain", "unlicense"),
    }
    for family, versions in _GNU_VERSIONS.items():
        for version in versions:
            name = (
                _GNU_NAMES[family] + _PUBLISHED_BY_FSF + _build_version_pattern(version)
            )
            or_later = " or (?:any )?later"
            patterns[f"{family}-{version}-only"] = ("copyleft", f"{name}(?!{or_later})")
            patterns[f"{family}-{version}-or-later"] = ("copyleft", name + or_later)
    return patterns


def _build_cc_license_patterns() -> dict[str, tuple[str, str]]:
    """Map each Creative Commons license to (category, sentence pattern), matching either its name or its URL."""
    any_version = "|".join(map(_build_version_pattern, _CC_VERSIONS))
    patterns = {}
    suffix = f"(?: (?:{'|'.join(_CC_TERMS.values())})|(?: license)?(?:{any_version})) "
    for terms, category in _CC_CATEGORIES.items():
        terms_pattern = " ".join(_CC_TERMS[term] for term in terms.split("-"))
        base_pattern = f"(?:{_GRANT}(?:cc|creative commons(?: cc)?)|creativecommons org licenses) {terms_pattern}"
        for version in _CC_VERSIONS:
            patterns[f"CC-{terms}-{version}"] = (
                category,
                f"{base_pattern}(?: license)?{_build_version_pattern(version)}",
            )
        patterns[f"LicenseRef-CC-{terms}"] = (category, f"{base_pattern}(?!{suffix})")
    return patterns


def build_default_rule_set() -> LicenseRuleSet:
    """Build the rules for common software and content licenses. Longer sequences precede their subsequences."""
    name_patterns = _build_named_license_patterns()
    grants = {
        spdx: (category, _GRANT + name)
        for spdx, (category, name) in name_patterns.items()
    } | _build_cc_license_patterns()
    gnu_versions = [
        (family, version)
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
    ]
    cc_name = f"(?:cc|creative commons) {_CC_TERMS['BY']}"
    known_name = "|".join(
        [*(name for _, name in name_patterns.values()), *_GNU_NAMES.values(), cc_name]
    )
    no_version = rf"(?!{_PUBLISHED_BY_FSF} (?:version |v ?)?\d)"
    sentences = {
        **_CLAUSES,
        **{f"grants_{spdx}": sentence for spdx, (_, sentence) in grants.items()},
        **{
            f"{family}_{version}_title": f"(?=gnu ){_GNU_NAMES[family]}{_build_version_pattern(version)} {_GNU_DATE}"
            for family, version in gnu_versions
        },
        **{
            f"grants_{family}": _GRANT + name + no_version
            for family, name in _GNU_NAMES.items()
        },
        **{
            f"subject_to_{spdx}": f"subject to (?:the terms of )?the {name_patterns[spdx][1]}"
            for spdx in _MPL_LICENSES
        },
        "grants_other": f"{_NOT_NEGATED}(?:licensed under|spdx license identifier)(?!.{{0,40}} (?:{known_name}) )",
    }
    rules = (
        LicenseRule(
            "BSD-4-Clause",
            "permissive",
            "bsd_permission bsd_source bsd_binary bsd_advertising bsd_endorsement",
        ),
        LicenseRule(
            "BSD-3-Clause",
            "permissive",
            "bsd_permission bsd_source bsd_binary bsd_endorsement",
        ),
        LicenseRule(
            "BSD-2-Clause", "permissive", "bsd_permission bsd_source bsd_binary"
        ),
        LicenseRule("MIT", "permissive", "mit_permission mit_notice"),
        LicenseRule("ISC", "permissive", "isc_permission"),
        LicenseRule("Zlib", "permissive", "zlib_permission zlib_origin"),
        LicenseRule("BSL-1.0", "permissive", "boost_permission"),
        LicenseRule("Apache-2.0", "permissive", "apache_title"),
        LicenseRule("LicenseRef-BSD", "permissive", "bsd_style"),
        *(
            LicenseRule(spdx, "copyleft", f"subject_to_{spdx}")
            for spdx in _MPL_LICENSES
        ),
        LicenseRule("LicenseRef-GFDL", "copyleft", "gfdl_title gnu_verbatim"),
        LicenseRule("Unlicense", "public_domain", "unlicense dedication"),
        *(
            LicenseRule(
                f"{family}-{version}-or-later",
                "copyleft",
                f"grants_{family} either_{version}_or_later",
            )
            for family, version in gnu_versions
        ),
        *(
            LicenseRule(
                f"{family}-{version}-only",
                "copyleft",
                f"{family}_{version}_title gnu_verbatim",
            )
            for family, version in gnu_versions
        ),
        *(
            LicenseRule(spdx, category, f"grants_{spdx}")
            for spdx, (category, _) in grants.items()
        ),
        *(
            LicenseRule(f"LicenseRef-{family}", "copyleft", f"grants_{family}")
            for family in _GNU_NAMES
        ),
        LicenseRule("LicenseRef-Public-Domain", "public_domain", "dedication"),
        LicenseRule("LicenseRef-Unknown", "unknown", "grants_other"),
        LicenseRule(
            "LicenseRef-All-Rights-Reserved",
            "proprietary",
            "rights_reserved",
            fallback=True,
        ),
    )
    return LicenseRuleSet(sentences, rules, _KEYWORDS)
