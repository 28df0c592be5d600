"""Tests for license detection on common notice formats. The text around the notices is synthetic."""

import re

from homeledger.llm.license_rules import (
    LicenseRule,
    LicenseRuleSet,
    build_default_rule_set,
)
from homeledger.llm.licenses import scan_licenses
from homeledger.llm.queries import document_licenses, read_corpus_table
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_colliding_columns_preserved,
    make_documents,
    with_colliding_columns,
)
from tests.support import get_physical_plan, rows

BSD_PERMISSION = """
 * Copyright (c) 2020 Example Author. All rights reserved.
 * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
"""
BSD_SOURCE = " * 1. Redistributions of source code must retain the above copyright\n *    notice.\n"
BSD_BINARY = (
    " * 2. Redistributions in binary form must reproduce the above copyright notice.\n"
)
BSD_NO_ENDORSEMENT = " * 3. No name may be used to endorse or promote products\n *    derived from this software.\n"
GPL_HEADER = """
# This program is free software: you can redistribute it and/or modify
# it under the terms of the GNU General Public License as published by
# the Free Software Foundation{} either version {} of the License, or
# (at your option) any later version.
"""
ZLIB_NOTICE = """
Permission is granted to anyone to use this software for any purpose, subject to the following restrictions:
1. The origin of this software must not be misrepresented; you must not claim that you wrote it.
"""
LGPL_TITLE = "GNU LESSER GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007\n\n"
GNU_VERBATIM = "Everyone is permitted to copy and distribute verbatim copies\n of this license document."
NOTICES = {
    "Released under the MIT License.": (["MIT"], "permissive"),
    "noise*** \nLICENCED UNDER THE APACHE LICENCE, VERSION 2.0!! more": (
        ["Apache-2.0"],
        "permissive",
    ),
    "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": (
        ["GPL-2.0-or-later"],
        "copyleft",
    ),
    "Distributed under the GNU Lesser General Public License v2.1": (
        ["LGPL-2.1-only"],
        "copyleft",
    ),
    "It is subject to the terms of the Mozilla Public\n * License, v. 2.0. Fine.": (
        ["MPL-2.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC-SA 4.0\nReleased under the MIT License": (
        ["CC-BY-NC-SA-4.0", "MIT"],
        "restricted",
    ),
    "Available under a Creative Commons Attribution 4.0 International licence.": (
        ["CC-BY-4.0"],
        "permissive",
    ),
    "Released under CC0. Released under CC0.": (["CC0-1.0"], "public_domain"),
    "Name: demo\nLicense: BSD-3-Clause\nVersion: 1": (["BSD-3-Clause"], "permissive"),
    "Bring your driving license: MIT asks for it.": ([], None),
    "// SPDX-License-Identifier: Apache-2.0 OR MIT": (
        ["Apache-2.0", "MIT"],
        "permissive",
    ),
    "Dual licensed under the MIT and GPL licenses.": (
        ["LicenseRef-GPL", "MIT"],
        "copyleft",
    ),
    "# The owner licenses this file to You under the Apache License, Version 2.0": (
        ["Apache-2.0"],
        "permissive",
    ),
    "Apache License\n  Version 2.0, January 2004": (["Apache-2.0"], "permissive"),
    "// Use of this source code is governed by a BSD-style\n// license.": (
        ["LicenseRef-BSD"],
        "permissive",
    ),
    "See https://creativecommons.org/licenses/by-nc-nd/2.5/ for terms": (
        ["CC-BY-NC-ND-2.5"],
        "restricted",
    ),
    "Available under the Creative Commons Attribution-ShareAlike License 4.0;": (
        ["CC-BY-SA-4.0"],
        "copyleft",
    ),
    "Licensed under CC BY-NC.": (["LicenseRef-CC-BY-NC"], "restricted"),
    "This text is dedicated to the public domain.": (
        ["LicenseRef-Public-Domain"],
        "public_domain",
    ),
    "It was never placed in the public domain.": ([], None),
    "This is free and unencumbered software released into the public domain.": (
        ["Unlicense"],
        "public_domain",
    ),
    "This file is subject to the Mozilla Public License Version 1.1. All Rights Reserved.": (
        ["MPL-1.1"],
        "copyleft",
    ),
    "GNU Free Documentation License\nVersion 1.3, 3 November 2008\n"
    + GNU_VERBATIM: (["LicenseRef-GFDL"], "copyleft"),
    ZLIB_NOTICE: (["Zlib"], "permissive"),
    LGPL_TITLE + GNU_VERBATIM: (["LGPL-3.0-only"], "copyleft"),
    LGPL_TITLE: ([], None),
    "Released under the GPL.": (["LicenseRef-GPL"], "copyleft"),
    "Licensed under the Example Company Agreement.": (
        ["LicenseRef-Unknown"],
        "unknown",
    ),
    "All rights reserved.": (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    GPL_HEADER.format(",", 3): (["GPL-3.0-or-later"], "copyleft"),
    GPL_HEADER.format(";", 2): (["GPL-2.0-or-later"], "copyleft"),
    BSD_PERMISSION + BSD_SOURCE + BSD_BINARY: (["BSD-2-Clause"], "permissive"),
    BSD_PERMISSION
    + BSD_SOURCE
    + BSD_BINARY
    + BSD_NO_ENDORSEMENT: (["BSD-3-Clause"], "permissive"),
    BSD_BINARY
    + BSD_SOURCE
    + BSD_PERMISSION: (["LicenseRef-All-Rights-Reserved"], "proprietary"),
    "Filler under a tree. " * 20_000
    + "Released under the ISC license.": (["ISC"], "permissive"),
    "This is not licensed under the MIT License.": ([], None),
    "They studied at MIT and lost their driving license under an Apache helicopter.": (
        [],
        None,
    ),
    **dict.fromkeys(EDGE_CASE_TEXTS, ([], None)),
}


def test_detects_licenses_from_ordered_sentences(spark):
    texts = [*NOTICES, "All rights reserved."]
    result_df = scan_licenses(
        with_colliding_columns(make_documents(spark, texts, [None] * len(texts)))
    )
    assert [(row.licenses, row.license_category) for row in result_df.collect()] == [
        NOTICES[text] for text in texts
    ]
    assert_colliding_columns_preserved(result_df, "licenses")


def test_default_rules_reference_exactly_the_defined_sentences():
    rule_set = build_default_rule_set()
    assert {name for rule in rule_set.rules for name in rule.sentences.split()} == set(
        rule_set.sentences
    )


def test_custom_rule_set_respects_max_gap(spark):
    sentences = {"may": "you may share", "must": "share alike"}
    rule_set = LicenseRuleSet(
        sentences, (LicenseRule("House", "copyleft", "may must"),), cues=("share",)
    )
    texts = [f"You may share. {'Well. ' * gap}Share alike!" for gap in (0, 1, 2)]
    result_df = scan_licenses(make_documents(spark, texts), rule_set, max_gap=1)
    assert rows(result_df, "doc_id", "licenses") == [
        (0, ["House"]),
        (1, ["House"]),
        (2, []),
    ]
    assert rows(result_df, "license_sentences") == [(["may", "must"],)] * 3
    assert scan_licenses(make_documents(spark, []), rule_set).collect() == []


def test_sample_corpus_matches_substring_search_without_shuffle_or_udfs(
    spark, sample_dir
):
    phrases = {
        "MIT License": "MIT",
        "Apache License, Version 2.0": "Apache-2.0",
        "General Public License, version 3": "GPL-3.0-only",
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "All rights reserved": "LicenseRef-All-Rights-Reserved",
    }
    documents = rows(
        read_corpus_table(spark, sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (doc_id, [name for phrase, name in phrases.items() if phrase in text])
        for doc_id, text in documents
    ]
    result_df = document_licenses(spark, sample_dir)
    assert rows(result_df, "doc_id", "licenses") == expected
    assert not re.search(
        "Exchange|Python|Pandas|Arrow|RDD", get_physical_plan(result_df)
    )
