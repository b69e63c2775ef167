"""Licences that a text states, recognised sentence by sentence.

A text is split into sentences; those that are known licence sentences become
identifiers, and the row of identifiers is matched against rules in order.
"""

from __future__ import annotations

from functools import reduce
from itertools import chain
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Known sentences by identifier, in their usual wording.
SENTENCES = {
    "apache-short": "Licensed under the Apache License, Version 2.0.",
    "apache-may-not": 'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
    "compliance with the License.",
    "apache-copy": "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    "apache-as-is": "Unless required by applicable law or agreed to in writing, software distributed under the License is "
    'distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.',
    "apache-see": "See the License for the specific language governing permissions and limitations under the License.",
    "mit-short": "Released under the MIT License.",
    "mit-licensed": "Licensed under the MIT License.",
    "mit-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
    'associated documentation files (the "Software"), to deal in the Software without restriction, including without '
    "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
    "Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    "mit-notice": "The above copyright notice and this permission notice shall be included in all copies or substantial "
    "portions of the Software.",
    "mit-as-is": 'THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT '
    "LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT.",
    "isc-grant": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
    "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    "bsd-grant": "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
    "that the following conditions are met:",
    "bsd-source": "Redistributions of source code must retain the above copyright notice, this list of conditions and the "
    "following disclaimer.",
    "bsd-binary": "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and "
    "the following disclaimer in the documentation and/or other materials provided with the distribution.",
    "bsd-names": "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
    "promote products derived from this software without specific prior written permission.",
    "bsd-advertising": "All advertising materials mentioning features or use of this software must display the following "
    "acknowledgement: This product includes software developed by the copyright holder.",
    "json-good": "The Software shall be used for Good, not Evil.",
    "gpl3-work": "This work is licensed under the GNU General Public License, version 3.",
    "gpl2-work": "This work is licensed under the GNU General Public License, version 2.",
    "gpl3-later": "This program is free software: you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your "
    "option) any later version.",
    "gpl2-later": "This program is free software; you can redistribute it and/or modify it under the terms of the GNU "
    "General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your "
    "option) any later version.",
    **{
        f"{name}-later-{subject}": f"This {subject} is free software: you can redistribute it and/or modify it under the terms of "
        f"the GNU {title} as published by the Free Software Foundation, either version {version} of the License, or (at your "
        "option) any later version."
        for name, title, version in (
            ("lgpl2", "Library General Public License", "2"),
            ("lgpl2.1", "Lesser General Public License", "2.1"),
            ("lgpl3", "Lesser General Public License", "3"),
            ("agpl3", "Affero General Public License", "3"),
        )
        for subject in ("program", "library")
    },
    "lgpl2.1-work": "This work is licensed under the GNU Lesser General Public License, version 2.1.",
    "lgpl3-work": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "agpl3-work": "This work is licensed under the GNU Affero General Public License, version 3.",
    "epl1": "This program and the accompanying materials are made available under the terms of the Eclipse Public License v1.0 "
    "which accompanies this distribution, and is available at http://www.eclipse.org/legal/epl-v10.html",
    "epl2": "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 "
    "which is available at https://www.eclipse.org/legal/epl-2.0/",
    "epl2-accompanies": "This program and the accompanying materials are made available under the terms of the Eclipse Public "
    "License v2.0 which accompanies this distribution, and is available at https://www.eclipse.org/legal/epl-v20.html",
    "boost-short": "Distributed under the Boost Software License, Version 1.0.",
    "boost-grant": "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software "
    'and accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute, '
    "and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the "
    "Software is furnished to do so, all subject to the following:",
    "zlib-grant": "Permission is granted to anyone to use this software for any purpose, including commercial applications, and "
    "to alter it and redistribute it freely, subject to the following restrictions:",
    "cc0-waiver": "To the extent possible under law, the author has waived all copyright and related or neighboring rights to "
    "this work.",
    "cc0-dedication": "To the extent possible under law, the author(s) have dedicated all copyright and related and neighboring "
    "rights to this software to the public domain worldwide.",
    "cc0-short": "Licensed under CC0 1.0.",
    "mpl2": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "cc-by-nc-short": "Licensed under CC BY-NC 4.0.",
    "cc-by-short": "Licensed under CC BY 4.0.",
    "cc-by-sa-short": "Licensed under CC BY-SA 4.0.",
    "cc-by": "This work is licensed under a Creative Commons Attribution 4.0 International License.",
    "cc-by-sa": "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
    "cc-by-nc": "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
    "unlicense": "This is free and unencumbered software released into the public domain.",
}
#: Rows of identifiers and the licence they state. Earlier rules use up their sentences first.
RULES = (
    (("apache-may-not", "apache-copy", "apache-as-is", "apache-see"), "Apache-2.0"),
    (("apache-may-not",), "Apache-2.0"),
    (("apache-short",), "Apache-2.0"),
    (("mit-grant", "mit-notice", "json-good", "mit-as-is"), "JSON"),
    (("mit-grant", "mit-notice", "json-good"), "JSON"),
    (("mit-grant", "mit-notice", "mit-as-is"), "MIT"),
    (("mit-grant", "mit-notice"), "MIT"),
    (("mit-short",), "MIT"),
    (("mit-licensed",), "MIT"),
    (("isc-grant",), "ISC"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"), "BSD-4-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary", "bsd-names"), "BSD-3-Clause"),
    (("bsd-grant", "bsd-source", "bsd-binary"), "BSD-2-Clause"),
    (("gpl3-work",), "GPL-3.0-only"),
    (("gpl2-work",), "GPL-2.0-only"),
    (("gpl3-later",), "GPL-3.0-or-later"),
    (("gpl2-later",), "GPL-2.0-or-later"),
    *(
        ((f"{name}-later-{subject}",), f"{found}-or-later")
        for name, found in (("lgpl2", "LGPL-2.0"), ("lgpl2.1", "LGPL-2.1"), ("lgpl3", "LGPL-3.0"), ("agpl3", "AGPL-3.0"))
        for subject in ("program", "library")
    ),
    (("lgpl2.1-work",), "LGPL-2.1-only"),
    (("lgpl3-work",), "LGPL-3.0-only"),
    (("agpl3-work",), "AGPL-3.0-only"),
    (("epl1",), "EPL-1.0"),
    (("epl2",), "EPL-2.0"),
    (("epl2-accompanies",), "EPL-2.0"),
    (("boost-short",), "BSL-1.0"),
    (("boost-grant",), "BSL-1.0"),
    (("zlib-grant",), "Zlib"),
    (("cc0-waiver",), "CC0-1.0"),
    (("cc0-dedication",), "CC0-1.0"),
    (("cc0-short",), "CC0-1.0"),
    (("mpl2",), "MPL-2.0"),
    (("cc-by-nc-short",), "CC-BY-NC-4.0"),
    (("cc-by-nc",), "CC-BY-NC-4.0"),
    (("cc-by-sa-short",), "CC-BY-SA-4.0"),
    (("cc-by-sa",), "CC-BY-SA-4.0"),
    (("cc-by-short",), "CC-BY-4.0"),
    (("cc-by",), "CC-BY-4.0"),
    (("unlicense",), "Unlicense"),
)
#: Each of these licences can also be stated by its identifier alone.
IDENTIFIED = tuple(dict.fromkeys(found for _, found in RULES))
SENTENCES |= {f"spdx-{found}": f"SPDX-License-Identifier: {found}" for found in IDENTIFIED}
RULES += tuple(((f"spdx-{found}",), found) for found in IDENTIFIED)
#: Every known sentence and every mention has one of these; texts without them are not split.
CUES = ("licen", "permi", "redistribut", "warrant", "public domain", "waived", "advertising materials", "good, not evil")
MENTION = r"\blicen[cs]ed? "
#: Sentences that name a holder or a work, and what stands in for the name, which may itself hold an end mark.
NAMED = (
    (r"(neither the names? of) .{1,300}? (nor the names? of) (?:its|their|his|her|the|any|other) (contributors)",
     "$1 the copyright holder $2 its $3"),
    (r"(this product includes software developed by) .{1,300}?(?=[.](?:\s|\z))", "$1 the copyright holder"),
    (r"(to the extent possible under law),? .{1,300}? ha(?:s|ve) (waived all copyright and related or neighbou?ring rights to) "
     r".{1,300}?(?=[.]?(?:\s*\z|\s*\n\s*\n)|[.] )", "$1, the author has $2 this work"),
)
#: A sentence ends at an end mark before white space, but for "v." before a number, or where a list of conditions starts.
END = r"(?<=[.!?]|conditions:|restrictions:|met:)(?<! v\.)\s+"
#: It also ends at a blank line, or in the second reading at every line end.
WRAPPED = END + r"|\n\s*\n"
BY_LINE = END + r"|\n"


def _normal(sentence: Column) -> Column:
    """Lower-case letters and digits with single spaces, one spelling of licence, no list numbers."""
    plain = F.regexp_replace(F.lower(sentence), "[^\\p{L}\\p{N}]+", " ")
    return F.trim(F.regexp_replace(F.regexp_replace(plain, "licence", "license"), "^ ?[0-9]{1,2} (?=[a-z])", ""))


def _known_sentences() -> Column:
    """A map from each known sentence in its normal form to its identifier."""
    return F.create_map(*chain.from_iterable((_normal(F.lit(text)), F.lit(name)) for name, text in SENTENCES.items()))


def scan_licenses(documents: DataFrame, text: str = "text") -> DataFrame:
    """``doc_id``, ``sentences``, ``licenses`` and ``unknown_mentions`` of each document.

    ``sentences`` has the identifiers in text order, ``licenses`` the stated
    licences in rule order without repeats, and ``unknown_mentions`` the number
    of sentences that speak of a licence but are not known. All are empty for a
    null or empty text. Lines may be wrapped or hold comment marks.
    """
    rules = F.array(*(F.struct(F.lit(f" {' '.join(names)} ").alias("row"), F.lit(found).alias("license")) for names, found in RULES))
    nothing = F.array().cast("array<string>")

    cued = reduce(or_, (F.contains(F.lower(F.col(text)), F.lit(cue)) for cue in CUES))

    def split(pattern: str) -> Column:
        joined = F.regexp_replace(text, r"(?m)^[ \t]*(?://|#|\*|--|;)+[ \t]?", "")
        for named, general in NAMED:
            joined = F.regexp_replace(joined, "(?is)" + named.replace(" ", r"\s+"), general)
        return F.when(F.col("cued"), F.transform(F.split(joined, pattern), _normal)).otherwise(nothing)

    def identifiers(sentences: Column) -> Column:
        return F.filter(F.transform(sentences, lambda s: F.try_element_at("known", s)), lambda name: name.isNotNull())

    def stated(names: Column) -> Column:
        start = F.struct(F.concat(F.lit(" "), F.array_join(names, "  "), F.lit(" ")).alias("left"), nothing.alias("found"))

        def apply(state: Column, rule: Column) -> Column:
            row = F.replace(F.trim(rule["row"]), F.lit(" "), F.lit("  "))
            row = F.concat(F.lit(" "), row, F.lit(" "))
            hit = F.contains(state["left"], row)
            left = F.when(hit, F.replace(state["left"], row, F.lit(" . "))).otherwise(state["left"])
            found = F.when(hit, F.array_append(state["found"], rule["license"])).otherwise(state["found"])
            return F.struct(left.alias("left"), found.alias("found"))

        return F.aggregate(rules, start, apply, lambda state: state["found"])

    marked = documents.select("doc_id", F.col(text).alias(text), cued.alias("cued"))
    split_texts = marked.select(
        "doc_id", _known_sentences().alias("known"), split(WRAPPED).alias("wrapped"), split(BY_LINE).alias("by_line")
    )
    named = split_texts.select(
        "doc_id", "known", "by_line", identifiers(F.col("wrapped")).alias("whole"), identifiers(F.col("by_line")).alias("lines")
    )
    unknown = F.filter("by_line", lambda s: s.rlike(MENTION) & F.try_element_at("known", s).isNull())
    return named.select(
        "doc_id",
        F.when(F.size("whole") >= F.size("lines"), F.col("whole")).otherwise(F.col("lines")).alias("sentences"),
        F.array_distinct(F.concat(stated(F.col("whole")), stated(F.col("lines")))).alias("licenses"),
        F.size(unknown).cast("long").alias("unknown_mentions"),
    )
