"""Licence sentences and rules on headers in their usual and unusual shapes."""

from __future__ import annotations

from riskfold.llm.licenses import SENTENCES, scan_licenses


def commented(*names: str, width: int = 60) -> str:
    """The named sentences as a wrapped comment block."""
    found, line = [], "#"
    for word in " ".join(SENTENCES[name] for name in names).split():
        if len(line) + len(word) > width:
            found.append(line)
            line = "#"
        line += " " + word
    return "\n".join([*found, line])


CASES = {
    "Some text\nLicensed under the Apache Licence, version 2.0.\nmore | text": ["Apache-2.0"],
    "A. Released under the MIT License. B. Licensed under CC BY-NC 4.0. C. Released under the MIT License.": [
        "MIT",
        "CC-BY-NC-4.0",
    ],
    "import os\n\n" + commented("mit-grant", "mit-notice", "mit-as-is"): ["MIT"],
    commented("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"): ["BSD-3-Clause"],
    commented("bsd-grant") + "\n# 1. " + SENTENCES["bsd-source"] + "\n# 2. " + SENTENCES["bsd-binary"]: ["BSD-2-Clause"],
    commented("bsd-grant", "bsd-source", "bsd-binary")
    + "\n#    * Neither the name of Google Inc. nor the names of its\n# contributors may be used to endorse or promote products "
    "derived from\n# this software without specific prior written permission.": ["BSD-3-Clause"],
    "To the extent possible under law, J. Doe has waived all copyright and\nrelated or neighboring rights to tool.js. More.": [
        "CC0-1.0"
    ],
    commented("lgpl2.1-later-library"): ["LGPL-2.1-or-later"],
    commented("agpl3-later-program"): ["AGPL-3.0-or-later"],
    commented("epl2") + "\n#\n# More.": ["EPL-2.0"],
    commented("boost-short") + "\n# (See accompanying file LICENSE_1_0.txt)": ["BSL-1.0"],
    commented("zlib-grant") + "\n# 1. The origin of this software must not be misrepresented.": ["Zlib"],
    commented("bsd-source", "bsd-grant"): [],
    "All licenses expire. You need a license to drive.": [],
    "": [],
    "nothing to see": [],
}


def test_headers_give_their_licences(spark):
    texts = [*CASES, None]
    documents = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, known string")
    found = {row.doc_id: row for row in scan_licenses(documents).collect()}
    assert len(found) == len(texts)
    for number, text in enumerate(texts):
        assert found[number].licenses == CASES.get(text, []), text
    assert found[texts.index("All licenses expire. You need a license to drive.")].unknown_mentions == 1


def test_every_known_sentence_is_found_alone(spark):
    rows = [(name, f"Before it.\n{text}\nAfter it.") for name, text in SENTENCES.items()]
    documents = spark.createDataFrame(rows, "doc_id string, text string")
    for row in scan_licenses(documents).collect():
        assert row.sentences == [row.doc_id]


def test_licences_that_add_a_sentence_to_a_shorter_one(spark):
    def text(*names: str) -> str:
        return "\n".join(SENTENCES[name] for name in names)

    four = text("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names")
    rows = [
        (1, four.replace("the copyright holder", "the Example Organization"), ["BSD-4-Clause"]),
        (2, text("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), ["BSD-3-Clause"]),
        (3, text("mit-grant", "mit-notice", "json-good", "mit-as-is"), ["JSON"]),
        (4, text("mit-grant", "mit-notice", "mit-as-is"), ["MIT"]),
        (5, "# SPDX-License-Identifier: MIT\nimport made_up\n", ["MIT"]),
        (6, "/* SPDX-License-Identifier: Apache-2.0 */", ["Apache-2.0"]),
        (7, "words " * 200_000 + "\nSPDX-License-Identifier: BSD-3-Clause", ["BSD-3-Clause"]),
    ]
    documents = spark.createDataFrame([row[:2] for row in rows], "doc_id long, text string")
    found = {r.doc_id: r for r in scan_licenses(documents).collect()}
    assert {k: r.licenses for k, r in found.items()} == {row[0]: row[2] for row in rows}
    assert all(r.unknown_mentions == 0 for r in found.values())
    assert scan_licenses(documents.limit(0)).count() == 0
