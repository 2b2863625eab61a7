"""License notices in documents, by their words and by conditional compression.

A notice may be wrapped over several lines, stand in a comment or within a longer paragraph.
So the words of a whole document are compared, without line ends and comment signs.  Places
that hold enough words of a license's wording are aligned with it, which gives the stretch
that differs from it in the fewest words.

A text compresses well next to one it resembles.  Each stretch is compressed with zstandard,
once alone and once with the license's wording as a raw dictionary; of licenses whose words
fit equally well, the one that shrinks the stretch most wins.

A version that a wording names must stand in the notice as well.  ``BSD`` means one of the BSD
licenses: only the third clause, where there is one, tells them apart.  Lines with an SPDX
identifier count as notices too.

Null and empty texts have no notices.
"""

from __future__ import annotations

import difflib
import functools
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routeseq.llm.arrays import add_columns
from routeseq.llm.decontamination import distances

#: Usual wordings of notices by SPDX identifier, one per line.
WORDINGS = {
    "MIT": """Released under the MIT License.
Licensed under the MIT License. See the LICENSE file in the project root for license information.
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software.""",
    "Apache-2.0": """Licensed under the Apache License, Version 2.0.
Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "GPL-2.0": """This work is licensed under the GNU General Public License, version 2.
This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.""",
    "GPL-3.0": """This work is licensed under the GNU General Public License, version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL-3.0": """This work is licensed under the GNU Lesser General Public License, version 3.
This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "LGPL-2.1": """This work is licensed under the GNU Lesser General Public License, version 2.1.
This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License, or (at your option) any later version.""",
    "AGPL-3.0": """This work is licensed under the GNU Affero General Public License, version 3.
This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.""",
    "BSD-3-Clause": """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote products derived from this software without specific prior written permission.""",
    "ISC": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "BSD": """Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.
If a copy of the MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.""",
    "CC-BY-4.0": """Licensed under CC BY 4.0.
This work is licensed under a Creative Commons Attribution 4.0 International License.""",
    "CC-BY-SA-4.0": """Licensed under CC BY-SA 4.0.
This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.""",
    "CC-BY-NC-4.0": """Licensed under CC BY-NC 4.0.
This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.""",
    "CC0-1.0": """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.""",
    "Unlicense": """This is free and unencumbered software released into the public domain.""",
}
#: A document is looked at if it has one of these; each wording above has.
HINT = r"(?i)licen[sc]|copyright|permission|redistribut|public\W+domain|\bmpl\b|warrant"
#: Words that name a license.  A stretch with other names than the wording speaks of another license, however alike the rest is.
NAMES = set(
    "affero apache apsl artistic attribution attribution-noncommercial attribution-sharealike boost bsd by-nc by-nc-nd by-nc-sa by-nd by-sa "
    "cddl eclipse gpl isc lesser lgpl mit mozilla mpl noncommercial sharealike zlib".split()
)
_WORD = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
_VERSION = re.compile(r"(?:^v?|-)([0-9](?:\.[0-9]+)?)$")
_STOPS = re.compile(r"""[.,;:!?)"']*""")


@functools.cache
def wordings() -> tuple[list[tuple[str, list[str]]], dict[str, int]]:
    """Each wording's license and words, and for each word a bit for every wording that has it."""
    found = [(name, _WORD.findall(w.lower())) for name, lines in WORDINGS.items() for w in lines.split("\n")]
    for name in WORDINGS:
        endings = ["", "-only", "-or-later"] if "GPL" in name else [""] if name != "BSD" else []
        found += [(name, ["spdx-license-identifier", f"{name}{ending}".lower()]) for ending in endings]
    bits: dict[str, int] = {}
    for k, (_, wording) in enumerate(found):
        for w in wording:
            bits[w] = bits.get(w, 0) | 1 << k
    return found, bits


@functools.cache
def compressors() -> dict:
    """A compressor for each license, primed with its wordings, and one for none."""
    import zstandard

    def primed(lines: str) -> zstandard.ZstdCompressor:
        words = zstandard.ZstdCompressionDict(lines.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return zstandard.ZstdCompressor(level=3, dict_data=words)

    return {None: zstandard.ZstdCompressor(level=3)} | {name: primed(lines) for name, lines in WORDINGS.items()}


def wording_differences(words: list[str], wording: list[str]) -> list[str]:
    """Where words differ from the wording, as ``-missing +added``."""
    changes = [c for c in difflib.SequenceMatcher(None, wording, words, autojunk=False).get_opcodes() if c[0] != "equal"]
    return [" ".join([*(f"-{w}" for w in wording[a1:a2]), *(f"+{w}" for w in words[b1:b2])]) for _, a1, a2, b1, b2 in changes]


def named(words: list[str]) -> set[str]:
    return {w.removesuffix("-style") for w in words} & NAMES


def versions(words: list[str]) -> set[str]:
    """The version numbers among words; 3 and 3.0 are the same."""
    return {m[1].removesuffix(".0") for w in words if (m := _VERSION.search(w))}


def stretches(words: list[str], has: np.ndarray, wording: list[str], most_different: float) -> list[tuple[int, int, int]]:
    """(first word, end, differing words) of each stretch of ``words`` like the wording; ``has`` says which words the wording has."""
    n = len(wording)
    # A stretch that fits has at most so many words, and at least so many of them are the wording's.
    width, least = int(n / (1 - most_different) + 1e-9), (1 - most_different) * n - 1e-9
    sums = np.concatenate([[0], np.cumsum(has)])
    first = np.arange(max(1, len(words) - width + 1))
    dense = first[sums[np.minimum(first + width, len(words))] - sums[first] >= least]
    found = []
    for places in np.split(dense, np.flatnonzero(np.diff(dense) > width) + 1) if len(dense) else []:
        begin, end = int(places[0]), min(int(places[-1]) + width, len(words))
        best: tuple[int, int] | None = None
        for at, distance in enumerate([*distances(wording, words[begin:end]), n], begin + 1):
            if distance <= width - n or distance <= most_different * n:
                best = min(best or (distance, at), (distance, at))
            elif best:
                differing, until = best
                back = list(distances(wording[::-1], words[max(begin, until - width) : until][::-1]))
                since = until - 1 - back.index(min(back))
                if differing <= most_different * max(n, until - since) + 1e-9:
                    found.append((since, until, differing))
                best = None
    return found


def notices(text: str | None, most_different: float = 0.2) -> list[dict]:
    """The notices of a text in order: ``line_number`` where each begins, ``license``, ``saved``, ``differences`` and the ``line``."""
    text = text or ""
    places = [m.span() for m in _WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in places]
    known, bits = wordings()
    has = np.fromiter((bits.get(w, 0) for w in words), dtype=np.int64, count=len(words))
    found = []
    for k, (name, wording) in enumerate(known):
        for a, b, differing in stretches(words, has >> k & 1, wording, most_different):
            if named(words[a:b]) != named(wording) or not versions(wording) <= versions(words[a:b]):
                continue
            line = text[places[a][0] : _STOPS.match(text, places[b - 1][1]).end()]
            data = line.encode("utf-8", "replace")
            saved = 1 - len(compressors()[name].compress(data)) / len(compressors()[None].compress(data))
            found.append((differing - len(wording), differing, -saved, a, b, k, line))
    taken, kept = np.zeros(len(words), dtype=bool), []
    # Where stretches overlap, the one that shares most words with its wording stays.
    for _, _, saved, a, b, k, line in sorted(found):
        if not taken[a:b].any():
            taken[a:b] = True
            kept.append((a, {"license": known[k][0], "saved": -saved, "differences": wording_differences(words[a:b], known[k][1]), "line": line}))
    out, number, at = [], 0, 0
    for a, notice in sorted(kept, key=lambda x: x[0]):
        number, at = number + text.count("\n", at, places[a][0]), places[a][0]
        out.append({"line_number": number} | notice)
    return out


def find_licenses(docs: DataFrame, key: str = "doc_id", text: str = "text", most_different: float = 0.2) -> DataFrame:
    """One row per license notice: ``key``, ``line_number`` (from 0) where it begins, ``license``, ``saved``, ``differences`` and its text as ``line``.

    At most the share ``most_different`` of a notice's words differs from the wording.
    """
    kinds = [("line_number", pa.int32()), ("license", pa.string()), ("saved", pa.float64()), ("differences", pa.list_(pa.string())), ("line", pa.string())]

    def make(batch: pa.RecordBatch) -> list[pa.Array]:
        return [pa.array([notices(t, most_different) for t in batch.column(1).to_pylist()], pa.list_(pa.struct(kinds)))]

    hinted = docs.select(key, F.col(text).alias("found")).filter(F.col("found").rlike(HINT))
    added = "found array<struct<line_number int, license string, saved double, differences array<string>, line string>>"
    return add_columns(hinted, added, make).select(key, F.explode("found").alias("notice")).select(key, "notice.*")
