"""Tests for license detection. Notices quote public license texts with fictitious holders."""

from __future__ import annotations

from pyspark.sql.functions import lit

from adweir.llm import license_rules
from adweir.llm.licenses import scan_licenses
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, generate_text

BSD_HEAD = """/* Copyright (c) 2020 Example Ltd
 * All rights reserved.
 *
 * Redistribution and use in source and binary forms, with or
 * without modification, are permitted provided that these conditions are met:
"""
BSD_SOURCE = (
    " * 1. Redistributions of source code must retain the above copyright notice.\n"
)
BSD_BINARY = " * 2. Redistributions in binary form must reproduce the above\n * copyright notice.\n"
BSD_NAME = " * 3. No name may be used to endorse or promote products derived from this software.\n"
MIT_GRANT = "Permission is hereby granted, free of charge, to any\nperson obtaining a copy of it. "
MIT_NOTICE = "The above copyright notice and this permission notice shall be included in copies. "
AS_IS = 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND.'

NOTICES = {
    BSD_HEAD + BSD_SOURCE + BSD_BINARY: ["BSD-2-Clause"],
    BSD_HEAD + BSD_SOURCE + BSD_BINARY + BSD_NAME + AS_IS: ["BSD-3-Clause"],
    BSD_HEAD + BSD_BINARY + BSD_SOURCE: ["LicenseRef-All-Rights-Reserved"],
    MIT_GRANT + MIT_NOTICE + AS_IS: ["MIT"],
    MIT_GRANT + AS_IS: ["MIT-0"],
    "Released under the MIT Licence.": ["MIT"],
    "// SPDX-License-Identifier: GPL-2.0-or-later": ["GPL-2.0-or-later"],
    """# You can redistribute it and/or modify it under the terms of the GNU Lesser General
    # Public License as published by the Free Software Foundation; either version 2.1 of the
    # License, or (at your option) any later version.""": [
        "LGPL-2.1-or-later"
    ],
    "This work is licensed under the GNU General Public License, version 3.": [
        "GPL-3.0-only"
    ],
    "Released under the GNU General Public License (GPL), version 2.": ["GPL-2.0-only"],
    "Licensed under GPLv3.": ["GPL-3.0-only"],
    "Released under the GNU GPL.": ["LicenseRef-GPL"],
    "Distributed under the LGPL, like its predecessor.": ["LicenseRef-LGPL"],
    "Made available under the terms of the Eclipse Public License 2.0.": ["EPL-2.0"],
    "Distributed under the Boost Software License, Version 1.0.": ["BSL-1.0"],
    "# SPDX-License-Identifier: BUSL-1.1": ["BUSL-1.1"],
    "This photo is licensed under CC BY-SA 2.0.": ["CC-BY-SA-2.0"],
    "Licensed under the Apache License, Version 2.0.": ["Apache-2.0"],
    "This form is subject to the terms of the Mozilla Public License, v. 2.0.": [
        "MPL-2.0"
    ],
    "Licensed under CC BY-NC 4.0.": ["CC-BY-NC-4.0"],
    "Available under a Creative Commons Attribution-ShareAlike 3.0 License.": [
        "CC-BY-SA-3.0"
    ],
    "menu | home | about\nALL RIGHTS RESERVED": ["LicenseRef-All-Rights-Reserved"],
    "Distributed under the Example Sharing License.": ["LicenseRef-Unknown"],
    "This is not licensed under the MIT License.": ["LicenseRef-Unknown"],
    "They got a driving licence at MIT. All seats are reserved, right?": [],
}


def test_detects_notices_embedded_in_text(spark):
    texts = [
        f"{generate_text(30, 1)}\n{notice}\n{generate_text(30, 2)}."
        for notice in NOTICES
    ]
    texts += [
        f"{generate_text(100_000, 3)}. Released under the MIT License.",
        *EDGE_CASE_TEXTS,
    ]
    expected = [*NOTICES.values(), ["MIT"], *[[]] * len(EDGE_CASE_TEXTS)]
    result_df = scan_licenses(make_documents_df(spark, texts))
    assert sorted(collect_rows(result_df.select("doc_id", "licenses"))) == list(
        enumerate(expected)
    )


def test_keyword_prefilter_does_not_drop_notices(spark, monkeypatch):
    verbs = (
        "licensed,released,distributed,published,available,provided,modify it".split(
            ","
        )
    )
    prefixes = [f"{verb} under" for verb in verbs]
    prefixes += [
        "Use is subject to",
        "It is governed by",
        "SPDX-License-Identifier:",
        "License:",
    ]
    spdx_by_name = {
        "CC BY-NC 4.0": "CC-BY-NC-4.0",
        "the GPL v3": "GPL-3.0-only",
        "MIT": "MIT",
    }
    notices = {
        f"{prefix} {name}.": [spdx]
        for prefix in prefixes
        for name, spdx in spdx_by_name.items()
    }
    notices[MIT_GRANT + 'The software is provided "as is".'] = ["MIT-0"]

    def scan_notices() -> list[tuple]:
        result_df = scan_licenses(make_documents_df(spark, list(notices)))
        return sorted(
            collect_rows(result_df.select("doc_id", "sentence_ids", "licenses"))
        )

    prefiltered_rows = scan_notices()
    assert [licenses for *_, licenses in prefiltered_rows] == list(notices.values())
    monkeypatch.setattr(license_rules, "KEYWORDS", ("",))
    assert scan_notices() == prefiltered_rows


def test_selects_most_restrictive_license_for_each_duplicate_row(spark):
    text = "Released under the MIT License. Licensed under CC BY-NC 4.0. Released under MIT."
    df = make_documents_df(spark, [text, text, None], [1, 1, None]).withColumn(
        "license", lit(0)
    )
    result_df = scan_licenses(df.withColumn("found", lit("x")))
    sentence_ids = ["mit-named", "cc-by-nc-4.0-named", "mit-named"]
    assert_same_rows(
        result_df.select("found", "sentence_ids", "licenses", "license", "category"),
        [("x", sentence_ids, ["CC-BY-NC-4.0", "MIT"], "CC-BY-NC-4.0", "restricted")] * 2
        + [("x", [], [], None, None)],
    )


def test_scan_handles_empty_input_and_uses_no_python_udf_or_shuffle(spark, capsys):
    assert scan_licenses(make_documents_df(spark, [])).isEmpty()
    scan_licenses(make_documents_df(spark, ["a"])).explain()
    plan = capsys.readouterr().out
    assert "Python" not in plan and "Exchange" not in plan


def test_rules_reference_only_known_sentence_ids():
    referenced_ids = {
        name.rstrip("?")
        for rule in license_rules.RULES
        for name in rule.sentences.split()
    }
    assert referenced_ids - license_rules.SENTENCE_PATTERNS.keys() == {
        license_rules.UNKNOWN
    }
