import math
import re
from collections import Counter

import pytest

from newsdesk.llm import licenses

# Files made up for the test.
FILES = [
    ("LICENSE", "Apache License\nVersion 2.0, January 2004\nhttp://www.apache.org/licenses/"),
    ("readme.txt", "No word on terms."),
    ("a/COPYING", "GNU General Public License\nVersion 3, 29 June 2007"),
    ("a/b/c.txt", None),
    ("a/b/d.txt", "prose first\nreleased under the MIT license\nmore prose"),
    ("ab/e.txt", ""),
    ("a/b/f/LICENSE.md", "All about our new licence plates and where to buy them for cars"),
    ("a/b/f/g.txt", "text"),
    (None, "Released under the MIT License."),
    ("x/nc.txt", "Licensed under CC BY-NC 4.0."),
    ("x/nc.txt", "Licensed under CC BY-NC 4.0."),
]


def test_notices_and_inheritance(spark):
    files = spark.createDataFrame([(p, t, "own") for p, t in FILES], "path string, text string, license string")
    got = {r.path: tuple(r)[1:] for r in licenses.file_licenses(files).collect()}
    assert got == {
        "LICENSE": ("Apache-2.0", "notice", None),
        "readme.txt": ("Apache-2.0", "folder", ""),
        "a/COPYING": ("GPL-3.0", "notice", None),
        "a/b/c.txt": ("GPL-3.0", "folder", "a"),
        "a/b/d.txt": ("MIT", "notice", None),
        "ab/e.txt": ("Apache-2.0", "folder", ""),
        "a/b/f/LICENSE.md": ("GPL-3.0", "folder", "a"),
        "a/b/f/g.txt": ("GPL-3.0", "folder", "a"),
        "x/nc.txt": ("CC-BY-NC-4.0", "notice", None),
    }


def test_reserved_rights_are_a_notice_unless_a_licence_is_granted(spark):
    # Files made up for the test.
    files = [("LICENSE", "Released under the MIT License."), ("a.txt", "prose\nAll rights reserved."), ("b.txt", "ein Text mit Worten"),
             ("c.txt", "All rights reserved.\nLicensed under the Apache License, Version 2.0.")]
    got = licenses.file_licenses(spark.createDataFrame(files, "path string, text string")).collect()
    assert {r.path: (r.license, r.found_by) for r in got} == {
        "LICENSE": ("MIT", "notice"), "a.txt": ("All-Rights-Reserved", "notice"), "b.txt": ("MIT", "folder"), "c.txt": ("Apache-2.0", "notice"),
    }


def test_versions_and_variants_are_told_apart():
    # Notices made up for the test.
    for notice, license in {
        "GNU General Public License, version 2": "GPL-2.0", "GNU Lesser General Public License, version 3": "LGPL-3.0",
        "BSD with two conditions": None, "Licensed under CC BY-ND 4.0": "CC-BY-ND-4.0", "GNU General Public License": None,
        "Creative Commons Attribution Non-Commercial 4.0": "CC-BY-NC-4.0", "GNU General Public License version 7": None, "": None,
    }.items():
        assert (licenses.score_notice(notice) or (None,))[0] == license, notice
    for license, own in licenses.TEMPLATES.items():
        assert {licenses.score_notice(t)[0] for t in own} == {license}


def test_cosines_equal_a_plain_version():
    texts = [Counter(re.findall(r"[a-z]+[0-9]*|[0-9]+(?:\.[0-9]+)*", t.lower().replace(".0", "").replace("v3", "v 3").replace("v2", "v 2"))) for own in licenses.TEMPLATES.values() for t in own]

    def vector(words):
        return {w: n * math.log((len(texts) + 1) / max(1, sum(w in t for t in texts))) for w, n in words.items()}

    notice = vector(Counter("licensed under the gnu gpl version 3".split()))
    best = max(
        sum(x * vector(t).get(w, 0) for w, x in notice.items()) / math.hypot(*notice.values()) / math.hypot(*vector(t).values())
        for t in texts if "3" in t and not set(t) & licenses.VARIANTS
    )
    assert licenses.score_notice("Licensed under the GNU GPL version 3")[1] == pytest.approx(best)


def test_no_notice_anywhere_and_empty_table(spark):
    files = spark.createDataFrame([("a/b", "text")], "path string, text string")
    assert [tuple(r) for r in licenses.file_licenses(files).collect()] == [("a/b", None, None, None)]
    assert licenses.file_licenses(files.limit(0)).collect() == []
