"""Licence notices in texts, ranked by how well each known notice helps to compress them, confirmed by wording.

Wherever a word such as "licensed" stands, the words around it are compressed plainly and once with each known
notice as raw dictionary. The notices are tried from the one that saves most. The first that stands there but for a
few words, none of which tells licences apart, is reported with its differences.
"""

from __future__ import annotations

import functools
import math
import re
from collections.abc import Iterable, Iterator, Mapping
from difflib import SequenceMatcher

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from procurelake.llm.arrow_text import slices

# The whole texts of short licences, without title and copyright line.
BSD_TEXT = """
Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
following conditions are met:
1. Redistributions of source code must retain the above copyright notice, this list of conditions and the following
disclaimer.
2. Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following
disclaimer in the documentation and/or other materials provided with the distribution.
THIS SOFTWARE IS PROVIDED BY THE COPYRIGHT HOLDERS AND CONTRIBUTORS "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES,
INCLUDING, BUT NOT LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE
DISCLAIMED. IN NO EVENT SHALL THE COPYRIGHT HOLDER OR CONTRIBUTORS BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL,
SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR
SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY,
WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF
THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH DAMAGE.
"""
ISC_TEXT = """
Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted,
provided that the above copyright notice and this permission notice appear in all copies.
THE SOFTWARE IS PROVIDED "AS IS" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL
IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT,
INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN
ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION WITH THE USE OR PERFORMANCE OF
THIS SOFTWARE.
"""
MIT_TEXT = """
Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions:
The above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software.
THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE
WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR
COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.
"""
# Notices by which texts and files are put under a licence.
NOTICES: Mapping[str, tuple[str, ...]] = {
    "AGPL": ("under the terms of the GNU Affero General Public License", "licensed under the GNU Affero General Public "
             "License", "licensed under the AGPL", "SPDX-License-Identifier: AGPL-3.0"),
    "Apache": ("Licensed under the Apache License, Version 2.0", "licensed under Apache 2.0",
               "SPDX-License-Identifier: Apache-2.0"),
    "BSD": (BSD_TEXT, "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
            "that the following conditions are met", "licensed under the BSD License", "SPDX-License-Identifier: BSD"),
    "BSL": ("Distributed under the Boost Software License, Version 1.0", "SPDX-License-Identifier: BSL-1.0"),
    "CC BY": ("Licensed under CC BY 4.0", "licensed under a Creative Commons Attribution 4.0 International License"),
    "CC BY-NC": ("Licensed under CC BY-NC 4.0",
                 "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    "CC BY-NC-ND": ("Licensed under CC BY-NC-ND 4.0",
                    "licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 International License"),
    "CC BY-NC-SA": ("Licensed under CC BY-NC-SA 4.0",
                    "licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License"),
    "CC BY-ND": ("Licensed under CC BY-ND 4.0",
                 "licensed under a Creative Commons Attribution-NoDerivatives 4.0 International License"),
    "CC BY-SA": ("Licensed under CC BY-SA 4.0",
                 "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    "CC0": ("Licensed under CC0 1.0", "released under the CC0 1.0 Universal License", "SPDX-License-Identifier: CC0-1.0"),
    "EPL": ("under the terms of the Eclipse Public License 2.0", "SPDX-License-Identifier: EPL-2.0"),
    "GPL": ("This work is licensed under the GNU General Public License, version 3", "under the terms of the GNU General "
            "Public License", "licensed under the GNU General Public License", "licensed under the GPL",
            "SPDX-License-Identifier: GPL-3.0"),
    "ISC": (ISC_TEXT, "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
            "hereby granted", "licensed under the ISC License", "SPDX-License-Identifier: ISC"),
    "LGPL": ("under the terms of the GNU Lesser General Public License", "licensed under the GNU Lesser General Public "
             "License", "licensed under the LGPL", "SPDX-License-Identifier: LGPL-3.0"),
    "MIT": (MIT_TEXT, "Released under the MIT License", "licensed under the MIT License", "licensed under MIT",
            "SPDX-License-Identifier: MIT"),
    "MIT grant": ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files",),
    "MPL": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0",
            "licensed under the Mozilla Public License 2.0", "SPDX-License-Identifier: MPL-2.0"),
    "Unlicense": ("released into the public domain under the Unlicense", "SPDX-License-Identifier: Unlicense"),
}
CUE = r"(?:un)?licen[cs]e|permission|redistribution"
WORD = re.compile(r"\w+(?:\.\w+)*")
LEAST_SAVING = 0.1  # notices that help less are not compared word by word
NUMBER = re.compile(r"v?\d[\d.]*")
# Words that tell licences apart. A notice has all of its own and no others.
NAMING = frozenset(
    "affero agpl apache attribution boost bsd bsl cc cc0 commons eclipse epl general gpl isc lesser lgpl mit mozilla mpl "
    "nc nd noncommercial noderivatives noderivs sa sharealike unlicense".split()
)


@functools.cache
def _compressor(notice: bytes) -> zstandard.ZstdCompressor:
    kept = zstandard.ZstdCompressionDict(notice, dict_type=zstandard.DICT_TYPE_RAWCONTENT) if notice else None
    return zstandard.ZstdCompressor(dict_data=kept, write_content_size=False, write_dict_id=False)


def _saving(block: bytes, notice: bytes) -> float:
    """The part of the compressed size of ``block`` that ``notice`` saves as a dictionary."""
    return 1 - len(_compressor(notice).compress(block)) / len(_compressor(b"").compress(block))


def _plain(words: list[str]) -> list[str]:
    """Words as they are compared: any number is like another, and so are two names of the Lesser GPL."""
    return [
        "0" if NUMBER.fullmatch(word) else "lesser" if (word, after) == ("library", "general")
        else word.replace("licence", "license")
        for word, after in zip(words, [*words[1:], ""])
    ]


def _reach(want: list[str], have: list[str]) -> tuple[float, int]:
    """How many words differ between ``want`` and the best beginning of ``have``, and that beginning's length."""
    price = lambda word: math.inf if word in NAMING else 1
    have = have[: len(want) + len(want) // 2 + 2]
    costs, whole = [0.0], [True] * (len(have) + 1)
    for word in have:
        costs.append(costs[-1] + price(word))
    for word in want:
        above, costs = costs, [costs[0] + price(word)]
        whole = [False]
        for at, other in enumerate(have):
            same = above[at] if word == other else above[at] + max(price(word), price(other))
            costs.append(min(same, above[at + 1] + price(word), costs[at] + price(other)))
            whole.append(word == other and costs[-1] == same)
    # A notice that breaks off before a naming word is another licence's.
    ends = [(cost, at) for at, cost in enumerate(costs) if whole[at] or at == len(have) or have[at] not in NAMING]
    return min(ends, default=(math.inf, 0))


def find_notice(notice: list[str], words: list[str], at: int) -> tuple[int, int] | None:
    """Where the notice stands around the cue word ``at`` (first word, word after the last), if it does.

    Both are plain words. Up to a third of the notice's words may be missing, added or changed, but none that
    tells licences apart.
    """
    reach = 2 * len(notice) + 2
    if not NAMING.intersection(notice) <= set(words[max(0, at - reach) : at + reach]):
        return None
    best = (math.inf, 0, 0)
    for cue in (i for i, word in enumerate(notice) if word == words[at] and re.match(CUE, word)):
        left, before = _reach(notice[:cue][::-1], words[max(0, at - reach) : at][::-1])
        right, after = _reach(notice[cue + 1 :], words[at + 1 : at + 1 + reach])
        best = min(best, (left + right, at - before, at + 1 + after))
    return best[1:] if 3 * best[0] <= len(notice) else None


def _differences(notice: list[str], found: list[str]) -> list[str]:
    return [
        f"{' '.join(notice[a:b])} -> {' '.join(found[c:d])}".strip()
        for kind, a, b, c, d in SequenceMatcher(None, notice, found, False).get_opcodes() if kind != "equal"
    ]


def scan_text(text: str, notices: Mapping[str, tuple[str, ...]] = NOTICES) -> list[dict]:
    """Every notice in one text: its licence, place in characters, saving and wording differences."""
    known = _known(tuple((name, wording.lower()) for name, wordings in notices.items() for wording in wordings))
    words = list(WORD.finditer(text))
    lower = [w[0].lower() for w in words]
    plain = _plain(lower)
    found, done = [], 0
    for at in (i for i, word in enumerate(plain) if re.match(CUE, word)):
        if at < done:
            continue  # the cue word belongs to the notice before
        ranked = []
        for name, notice, wording, compared in known:
            for cue in (i for i, word in enumerate(compared) if word == plain[at]):  # the notice, laid over the words
                first, last = max(0, at - cue), min(len(words), at - cue + len(wording)) - 1
                block = text[words[first].start() : words[last].end()].lower().encode()
                ranked.append((_saving(block, notice), name, wording, compared))
        for saving, name, wording, compared in sorted(ranked, reverse=True):
            if saving < LEAST_SAVING:
                break
            if place := find_notice(compared, plain, at):
                start, done = max(place[0], done), place[1]
                begin, end = words[start].start(), words[done - 1].end()
                found.append({
                    "license": name, "start": begin, "length": end - begin, "saving": saving,
                    "differences": _differences(wording, lower[start:done]),
                })
                break
    return found


@functools.cache
def _known(notices: tuple[tuple[str, str], ...]) -> list[tuple[str, bytes, list[str], list[str]]]:
    return [(name, text.encode(), WORD.findall(text), _plain(WORD.findall(text))) for name, text in notices]


def scan_licenses(
    docs: DataFrame, notices: Mapping[str, tuple[str, ...]] = NOTICES, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """A row for each notice in each text of ``docs``.

    (id, license, start, length, saving, differences): ``start`` and ``length`` in characters, ``saving`` the
    part of the compressed size that the notice saves, ``differences`` the words that are missing, added or
    changed ("notice -> text"). Every notice must contain a cue word, and a cue word in a text counts for one notice.
    Null and empty texts have no notices; rows that repeat
    an id are scanned each; other columns are ignored.
    """
    for name, wordings in notices.items():
        if not all(re.search(CUE, wording.lower()) for wording in wordings):
            raise ValueError(f"the notice {name} has no word to look for")
    kind = docs.schema[id_col].dataType.simpleString()

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            batch = batch.filter(pc.match_substring_regex(batch["text"], CUE, ignore_case=True).fill_null(False))
            rows = [
                {"id": doc} | notice
                for doc, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist())
                for notice in scan_text(text, notices)
            ]
            yield pa.RecordBatch.from_pylist(rows, schema)

    places = {"start": pa.int32(), "length": pa.int32(), "saving": pa.float64(), "differences": pa.list_(pa.string())}
    ids = docs.select(id_col).limit(0).toArrow().schema.field(0).type
    schema = pa.schema({"id": ids, "license": pa.string()} | places)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    found = rows.mapInArrow(
        work, f"id {kind}, license string, start int, length int, saving double, differences array<string>"
    )
    return found.withColumnRenamed("id", id_col)
