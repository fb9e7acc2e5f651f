"""License notices, standard headers and full license texts, found by their wording.

Every run of three words that a text shares with a known notice points to a place where the notice may
stand. The places are ranked by how many bytes knowing the notice saves when they are compressed. In that
order each is compared with its notice word by word, over line ends and comment marks, and confirmed only when
it holds the notice's every version and almost every word. Of notices that overlap, the first confirmed stays.
"""

from __future__ import annotations

from collections import defaultdict
from difflib import SequenceMatcher
from functools import lru_cache
from pathlib import Path

import pandas as pd
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Standard wordings of license notices.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "CC-BY-4.0": "Licensed under CC BY 4.0.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "CC-BY-SA-4.0": "Licensed under CC BY-SA 4.0.",
    "GPL-2.0": "This work is licensed under the GNU General Public License, version 2.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "LGPL-3.0": "This work is licensed under the GNU Lesser General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "reserved": "All rights reserved.",
}

#: What the headers of the GNU licenses say after naming the program.
GNU_HEADER = ("is free software: you can redistribute it and/or modify it under the terms of the GNU {}General Public License"
              " as published by the Free Software Foundation, either version {} of the License, or (at your option) any later version.")

#: Standard headers of source files.
HEADERS = {
    "AGPL-3.0": GNU_HEADER.format("Affero ", "3"),
    "Apache-2.0": "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
    "GPL-2.0": GNU_HEADER.format("", "2"),
    "GPL-3.0": GNU_HEADER.format("", "3"),
    "LGPL-2.1": GNU_HEADER.format("Lesser ", "2.1"),
    "LGPL-3.0": GNU_HEADER.format("Lesser ", "3"),
}

WORD = regex.compile(r"[\p{L}\p{N}]+(?:[.\-][\p{L}\p{N}]+)*")

#: Words that tell one license from another, so none may be missing or added.
DECIDING = regex.compile(r"\d|^(by|nc|sa|nd)\b|^(lesser|library|affero)$")

#: From so many words on, a notice is a full text, known by its wording: its numbers are list marks and addresses.
FULL_TEXT = 60

#: Share of a notice's words that a text must hold in order.
COVERAGE = 0.9

#: Words that may stand between those of a notice, or as many as a tenth of its own.
SLACK = 10


def standard_notices() -> tuple[tuple[str, str], ...]:
    """(license, wording) of all known notices, headers and full texts."""
    texts = {f.stem: f.read_text("utf-8") for f in sorted(Path(__file__).with_name("licenses").glob("*.txt"))}
    return (*NOTICES.items(), *HEADERS.items(), *texts.items())


@lru_cache(maxsize=4)
def _index(notices: tuple[tuple[str, str], ...]) -> tuple[list[list[str]], dict[tuple[str, ...], list[tuple[int, int]]]]:
    """The words of every notice, and for each run of three words the notices and places that have it."""
    wanted, runs = [WORD.findall(text.lower()) for _, text in notices], defaultdict(list)
    for k, words in enumerate(wanted):
        for at, run in enumerate(zip(words, words[1:], words[2:])):
            runs[run].append((k, at))
    return wanted, dict(runs)


@lru_cache(maxsize=256)
def _compressor(notice: str) -> zstandard.ZstdCompressor:
    if not notice:
        return zstandard.ZstdCompressor()
    return zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT))


def compressed_sizes(block: str, notice: str) -> tuple[int, int]:
    """Bytes of the compressed block, without and with knowing the notice."""
    data = block.encode("utf-8", "replace")
    return len(_compressor("").compress(data)), len(_compressor(notice).compress(data))


def compare(wanted: list[str], words: list[str]) -> tuple[int, int, int, list[str], list[str]] | None:
    """Words held, first and end place, and the words missing and added, when ``words`` hold the notice."""
    same = [m for m in SequenceMatcher(None, wanted, words, autojunk=False).get_matching_blocks() if m.size]
    held = sum(m.size for m in same)
    if held < COVERAGE * len(wanted):
        return None
    there, inside = ({i for m in same for i in range(m[k], m[k] + m.size)} for k in (0, 1))
    first, end = same[0].b, same[-1].b + same[-1].size
    missing = [w for i, w in enumerate(wanted) if i not in there]
    added = [words[i] for i in range(first, end) if i not in inside]
    if len(wanted) < FULL_TEXT and any(map(DECIDING.search, missing + added)):
        return None
    return held, first, end, missing, added


def find_notices(text: str, notices: tuple[tuple[str, str], ...]) -> list[tuple[int, str, float, list[str], list[str]]]:
    """Line, license, saved share, missing and added words of every notice in a text, in order."""
    wanted, runs = _index(notices)
    spans = [m.span() for m in WORD.finditer(text)]
    words = [text[a:b].lower() for a, b in spans]
    starts = defaultdict(lambda: defaultdict(int))
    for at, run in enumerate(zip(words, words[1:], words[2:])):
        for k, place in runs.get(run, ()):
            starts[k][at - place] += 1
    ranked = []
    for k, places in starts.items():
        size, groups = len(wanted[k]), []
        for start in sorted(places):
            if groups and start - groups[-1][1] <= size // 10:
                groups[-1][1:] = start, groups[-1][2] + places[start]
            else:
                groups.append([start, start, places[start]])
        slack = max(SLACK, size // 10)
        for low, high, hits in groups:
            low, high = max(0, low - slack), min(len(words), high + size + slack)
            if hits >= (size - 2) // 10:
                plain, known = compressed_sizes(text[spans[low][0]:spans[high - 1][1]], notices[k][1])
                ranked.append((known - plain, k, low, high))
    kept = []
    for _, k, low, high in sorted(ranked):
        if same := compare(wanted[k], words[low:high]):
            _, first, end, missing, added = same
            a, b = low + first, low + end
            if all(b <= x[0] or a >= x[1] for x in kept):
                plain, known = compressed_sizes(text[spans[a][0]:spans[b - 1][1]], notices[k][1])
                kept.append((a, b, text.count("\n", 0, spans[a][0]), notices[k][0], 1 - known / plain, missing, added))
    return [x[2:] for x in sorted(kept)]


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per license notice found: doc_id, line_no (from 0), license, saved, missing, added.

    ``line_no`` is the line where the notice begins; it may go on over the next ones. Without ``notices``
    (license: wording) all standard ones are looked for. Null and empty texts have no notice; a notice
    repeated in a text or in repeated rows is reported each time.
    """
    known = tuple(notices.items()) if notices else standard_notices()
    found = "array<struct<line_no: int, license: string, saved: double, missing: array<string>, added: array<string>>>"

    @F.pandas_udf(found)
    def scan(texts: pd.Series) -> pd.Series:
        names = ("line_no", "license", "saved", "missing", "added")
        return pd.Series([[dict(zip(names, x)) for x in find_notices(text or "", known)] for text in texts], dtype=object)

    return docs.select("doc_id", F.explode(scan("text")).alias("found")).select("doc_id", "found.*")
