"""Licence notices in made-up texts."""

from __future__ import annotations

import pytest

from tidewater.llm.licenses import TEMPLATES, LicenseScanner, find_licenses


def test_every_wording_is_found_where_it_stands():
    scanner = LicenseScanner(TEMPLATES)
    for name, wordings in TEMPLATES.items():
        for wording in wordings:
            text = f"Some prose first. {wording}. " + "More prose follows. " * 80
            found = scanner.scan(text)
            assert found and found[0]["license"] == name, wording
            assert not found[0]["missing"] and not found[0]["added"]


def test_other_uses_of_the_words_are_not_notices(spark):
    rows = [(1, "A driving licence needs permission."), (2, None), (3, ""), (4, "licensed under the Apache License, Version 3.0"), (5, "X\nAll rights reserved.\nReleased under the MIT License.")]
    got = {r.doc_id: [n.license for n in r.notices] for r in find_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert got == {1: [], 2: [], 3: [], 4: [], 5: ["All-rights-reserved", "MIT"]}


GNU = "you can redistribute it and/or modify it under the terms of the GNU {}General Public License as published by the Free Software Foundation, either version {} of the License, or later."


@pytest.mark.parametrize(
    ("text", "expected"),
    [
        ("Distributed under the MIT License.", ["MIT"]),
        ("# SPDX-License-Identifier: MIT\nimport os", ["MIT"]),
        ("SPDX-License-Identifier: (GPL-2.0-or-later WITH Classpath-exception-2.0 OR Apache-2.0)", ["GPL-2.0", "Apache-2.0"]),
        ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
        ("Available under Creative Commons Attribution-ShareAlike 3.0 Unported", ["CC-BY-SA-3.0"]),
        ("are made available under the terms of the Eclipse Public License v2.0", ["EPL-2.0"]),
        ("Released under the GNU Lesser General Public License, version 2.1", ["LGPL-2.1"]),
        ("Distributed under the Apache License, Version 2.5", []),
        ("We walked under the bridge; the MIT License is short.", []),
        (GNU.format("", 3), ["GPL-3.0"]),
        (GNU.format("", 2), ["GPL-2.0"]),
        (GNU.format("Affero ", 3), ["AGPL-3.0"]),
        (GNU.format("Lesser ", 3), ["LGPL-3.0"]),
        (GNU.format("Lesser ", "2.1"), ["LGPL-2.1"]),
    ],
)
def test_notices_by_name_version_and_tag(text, expected):
    assert [n["license"] for n in LicenseScanner(TEMPLATES).scan(text)] == expected
