"""Related licenses are told apart, by notice and by the head of their full text."""

import pytest

from widthwise.llm import licenses

GNU = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version."

NOTICES = [
    (GNU.format("General Public License", 2), ["GPL-2.0"]),
    (GNU.format("General Public License", 3), ["GPL-3.0"]),
    (GNU.format("Lesser General Public License", 2.1), ["LGPL-2.1"]),
    (GNU.format("Affero General Public License", 3), ["AGPL-3.0"]),
    ("Licensed under the GNU General Public License, version 2.", ["GPL-2.0"]),
    ("GNU LESSER GENERAL PUBLIC LICENSE\n  Version 3, 29 June 2007\n\nCopyright (C) 2007", ["LGPL-3.0"]),
    ("Distributed under the BSD 3-Clause License", ["BSD-3-Clause"]),
    ("Distributed under the BSD 2-Clause License", ["BSD-2-Clause"]),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.", ["MPL-2.0"]),
    ('1.12. "Secondary License" means either the GNU General Public License, Version 2.0, the GNU Lesser General Public License, Version 2.1, the GNU Affero General Public License, Version 3.0, or any later versions of those licenses.', []),
    ("Eclipse Public License - v 2.0", ["EPL-2.0"]),
    ("This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, in any form, for any purpose, commercial or non-commercial, and by any means.", ["Unlicense"]),
    ("This work is licensed under a Creative Commons Attribution 4.0 International License.", ["CC-BY-4.0"]),
    ("This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.", ["CC-BY-NC-4.0"]),
    ("Licensed under CC BY-NC-SA 3.0", ["CC-BY-NC-SA-3.0"]),
    ("https://creativecommons.org/licenses/by-nd/4.0/", ["CC-BY-ND-4.0"]),
    ("SPDX-License-Identifier: MIT\nSPDX-License-Identifier: Apache-2.0", ["MIT", "Apache-2.0"]),
    ("Released under the MIT License. Parts are licensed under the Apache License, Version 2.0.", ["MIT", "Apache-2.0"]),
    ("Sie kam mit der License under dem Arm; the general public was there.", []),
]


@pytest.fixture(scope="module")
def scanner():
    return licenses.Scanner(licenses.load_templates(), licenses.LEAST_COVERAGE)


@pytest.mark.parametrize("text,wanted", NOTICES)
def test_notices_name_their_own_license(scanner, text, wanted):
    for before in ("", "Some words of the work. " * 40):
        hits = scanner.scan(before + text + " More words follow." * 40)
        assert [h[0] for h in hits] == wanted
        assert all(h[2] >= len(before) and h[3] <= len(before + text) for h in hits)


def test_every_template_finds_itself(scanner):
    for name, notice in licenses.load_templates():
        plain = notice.translate({ord("{"): None, ord("}"): None})
        assert {h[0] for h in scanner.scan(plain)} == ({name} - {licenses.MENTION})


def test_the_third_clause_decides_between_bsd_licenses(scanner):
    two, three = (next(t for n, t in licenses.load_templates() if n == name and len(t) > 99) for name in ("BSD-2-Clause", "BSD-3-Clause"))
    assert [h[0] for h in scanner.scan(two)] == ["BSD-2-Clause"]
    assert [h[0] for h in scanner.scan(three.replace("copyright holder", "Example Society"))] == ["BSD-3-Clause"]


def test_ties_and_repeated_notices_are_listed_once(spark):
    text = "Released under the MIT License. " * 3 + "Licensed under CC BY 4.0. "
    docs = spark.createDataFrame([(1, text), (1, text), (2, None), (3, "")], "doc_id long, text string")
    found = sorted((r["doc_id"], [(x["license"], x["start"]) for x in r["licenses"]]) for r in licenses.scan_licenses(docs).collect())
    both = [("MIT", 9), ("CC-BY-4.0", 105)]
    assert found == [(1, both), (1, both), (2, []), (3, [])]


def test_a_notice_without_a_deciding_word_is_refused():
    with pytest.raises(ValueError, match="no word in braces"):
        licenses.Scanner([("X", "some notice")], 0.8)
