"""Finding licence notices in texts.

Runs of words are compared with licence templates by the Dice coefficient of
their word pairs: twice the shared pairs over all pairs of both.  Line breaks,
comment marks and punctuation don't matter, so a notice is found wherever it
stands.  A run can only reach a threshold t if it holds t / (2 - t) of a
template's pairs, so texts that don't are passed over.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BSD = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met: "
    "1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer. "
    "2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution."
)
# Usual notices of well-known licences, by SPDX identifier.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"AS IS\" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations under the License.",
    ],
    "MIT": [
        "Released under the MIT License.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:",
    ],
    "BSD-2-Clause": [_BSD],
    "BSD-3-Clause": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        _BSD + " 3. Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.",
    ],
    "ISC": ["Released under the ISC License.", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."],
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
}
for _code, _name, _program, _version in [
    ("GPL-2.0", "General", "program", "2"),
    ("GPL-3.0", "General", "program", "3"),
    ("LGPL-2.1", "Lesser General", "library", "2.1"),
    ("LGPL-3.0", "Lesser General", "program", "3"),
    ("AGPL-3.0", "Affero General", "program", "3"),
]:
    TEMPLATES[_code] = [
        f"This work is licensed under the GNU {_name} Public License, version {_version}.",
        f"This {_program} is free software: you can redistribute it and/or modify it under the terms of the GNU {_name} Public License as published by the Free Software Foundation, either version {_version} of the License, or (at your option) any later version.",
    ]
for _code, _name in [
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
]:
    TEMPLATES[f"CC-{_code}-4.0"] = [f"Licensed under CC {_code} 4.0.", f"This work is licensed under a Creative Commons {_name} 4.0 International License."]


def _pairs(text: str) -> list[str]:
    words = re.findall(r"[^\W_]+", text.lower())
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _word_pairs(words: Column) -> Column:
    """All pairs of neighbouring words, in order."""
    n = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, F.lit(1), n), F.slice(words, F.lit(2), n), lambda a, b: F.concat_ws(" ", a, b))


def _runs(pairs: Column, hits: Column, template: Column, threshold: float) -> Column:
    """For each word that a notice may begin with, the run from there that resembles the template most."""
    wanted = template["size"]
    reach = F.floor(wanted * (2 - threshold) / threshold).cast("int")

    def best(near: Column) -> Column:
        start = F.get(near, F.lit(0))["at"]

        def run(hit: Column, i: Column) -> Column:
            shared = F.size(F.array_distinct(F.slice(near["pair"], F.lit(1), i + 1)))
            both = wanted + F.size(F.array_distinct(F.slice(pairs, start + 1, hit["at"] - start + 1)))
            # Pairs shared beyond those that the threshold asks for: a long notice outweighs a short one within it.
            return F.struct(F.round(threshold * both - 2 * shared, 6).alias("lack"), template["order"].alias("order"), start.alias("start"), (hit["at"] + 1).alias("end"), (2 * shared / both).alias("similarity"), template["license"].alias("license"))

        return F.array_min(F.transform(near, run))

    own = F.filter(hits, lambda h: F.array_contains(template["pairs"], h["pair"]))
    near = _let(own, lambda own: F.transform(own, lambda h, i: F.filter(F.slice(own, i + 1, reach), lambda g: g["at"] < h["at"] + reach)))
    near = F.filter(near, lambda n: F.size(F.array_distinct(n["pair"])) >= template["least"])
    return F.filter(F.transform(near, best), lambda b: b["similarity"] >= threshold)


def _apart(runs: Column) -> Column:
    """The best of all runs, then the best of those that don't overlap it, and so on."""
    overlaps = lambda a, b: (a["start"] <= b["end"]) & (b["start"] <= a["end"])
    add = lambda kept, run: F.when(F.exists(kept, lambda k: overlaps(k, run)), kept).otherwise(F.concat(kept, F.array(run)))
    return _let(F.array_sort(runs), lambda runs: F.aggregate(runs, F.slice(runs, 1, 0), add))


def find_licenses(docs: DataFrame, text: str = "text", key: str = "doc_id", threshold: float = 0.8, templates: Mapping[str, list[str]] = TEMPLATES) -> DataFrame:
    """Passages that resemble a licence notice: ``key``, ``license``, ``similarity`` and ``passage``.

    A passage is any run of words.  Passages don't overlap: of several that
    reach the threshold, the one that shares most with its template is reported,
    and of equals the first licence by name.  Null and empty texts hold none.
    """
    known = [(name, pairs) for name, notices in sorted(templates.items()) for pairs in map(_pairs, notices) if pairs]
    listed = lambda pairs: F.split(F.lit(",".join(pairs)), ",")
    every = listed(sorted({p for _, pairs in known for p in pairs}))
    table = F.array(*[
        F.struct(F.lit(i).alias("order"), F.lit(name).alias("license"), F.lit(len(pairs)).alias("size"), F.lit(math.ceil(len(pairs) * threshold / (2 - threshold) - 1e-9)).alias("least"), listed(pairs).alias("pairs"))
        for i, (name, pairs) in enumerate(known)
    ])
    likely = lambda shared: F.filter(table, lambda t: (F.size(shared) >= t["least"]) & (F.size(F.array_intersect(shared, t["pairs"])) >= t["least"]))
    plain = F.split(F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")), " ")
    shared = _let(plain, lambda words: F.array_intersect(_word_pairs(words), every))
    some = docs.select(key, text, _let(shared, likely).alias("__likely")).filter(F.size("__likely") > 0)

    # Each part is a word and what follows it up to the next one.
    parts = F.split(F.regexp_replace(text, r"^[^\p{L}\p{N}]+", ""), r"(?<![\p{L}\p{N}])(?=[\p{L}\p{N}])")
    words = lambda parts: F.transform(parts, lambda p: F.regexp_replace(F.lower(p), r"[^\p{L}\p{N}]+", ""))

    def notices(parts: Column) -> Column:
        def runs(pairs: Column) -> Column:
            hits = _let(F.array_intersect(pairs, every), lambda shared: F.filter(F.transform(pairs, lambda p, i: F.struct(i.alias("at"), p.alias("pair"))), lambda h: F.array_contains(shared, h["pair"])))
            return _let(hits, lambda hits: F.flatten(F.transform("__likely", lambda t: _runs(pairs, hits, t, threshold))))

        passage = lambda run: F.regexp_replace(F.array_join(F.slice(parts, run["start"] + 1, run["end"] - run["start"] + 1), ""), r"[\s*/#;%<>-]+$", "")
        found = _apart(_let(_let(words(parts), _word_pairs), runs))
        return F.transform(found, lambda run: F.struct(run["license"].alias("license"), run["similarity"].alias("similarity"), passage(run).alias("passage")))

    return some.select(key, F.inline(_let(parts, notices)))
