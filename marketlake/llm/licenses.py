"""License notices in texts: fingerprints pick candidates, banded alignment confirms and measures them.

Fingerprints are the lowest hashes of neighbouring word windows of each template, kept in an inverted index. Wherever a
document shares one, the template is aligned with the words around it inside a narrow band, which allows for changed,
missing and added words, and the covered share of the template and the matched span are reported. Words that tell licenses
apart must match, and where several templates fit the same words, the one with most matches is reported.

Templates are whole license texts, kept as files that can be replaced, notices, and short names with a version. Lines with
an SPDX-License-Identifier are read by their own rules.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from marketlake.llm.arrays import LOWER, span_hashes, spans, text_slices, window_hashes
from marketlake.llm.stored import text_rows

GNU = {
    "GPL-1.0": "General Public License, version 1", "GPL-2.0": "General Public License, version 2", "GPL-3.0": "General Public License, version 3",
    "LGPL-2.0": "Library General Public License, version 2", "LGPL-2.1": "Lesser General Public License, version 2.1",
    "LGPL-3.0": "Lesser General Public License, version 3", "AGPL-3.0": "Affero General Public License, version 3",
    "GFDL-1.2": "Free Documentation License, version 1.2", "GFDL-1.3": "Free Documentation License, version 1.3",
}
GNU_SHORT = {"General Public License": "GPL", "Library General Public License": "LGPL", "Lesser General Public License": "LGPL", "Affero General Public License": "AGPL", "Free Documentation License": "GFDL"}
CREATIVE_COMMONS = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives", "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
GNU_TEXT = (
    "This {} is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software "
    "Foundation, either version {} of the License, or (at your option) any later version."
)


def gnu_wordings(title: str) -> tuple[str, ...]:
    """A notice, and the short forms in use for a title like 'General Public License, version 3'."""
    name, version = title.split(", version ")
    short = GNU_SHORT[name]
    full = version if "." in version else f"{version}.0"
    return f"This work is licensed under the GNU {title}.", f"GNU {name} v{version}", f"{short}v{version}", f"{short} v{version}", f"{short} version {version}", f"{short} {full}"


#: Widely used license notices; a license may have several wordings.
TEMPLATES: dict[str, str | tuple[str, ...]] = {
    "MIT": ("Released under the MIT License.", "MIT License"),
    "MIT-text": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions:"
    ),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.", "Apache License, Version 2.0"),
    "Apache-2.0-text": (
        "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an "
        '"AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.'
    ),
    "Apache-1.1": ("Licensed under the Apache License, Version 1.1.", "Apache License, Version 1.1"),
    "MPL-1.1": ("Licensed under the Mozilla Public License, Version 1.1.", "Mozilla Public License, Version 1.1"),
    "MPL-2.0": ("Licensed under the Mozilla Public License, Version 2.0.", "Mozilla Public License, Version 2.0"),
    "EPL-1.0": ("Licensed under the Eclipse Public License, Version 1.0.", "Eclipse Public License, Version 1.0"),
    "EPL-2.0": ("Licensed under the Eclipse Public License, Version 2.0.", "Eclipse Public License, Version 2.0"),
    "BSD": ("Released under the BSD License.", "BSD License"),
    "ISC": ("Released under the ISC License.", "ISC License"),
    **{name: gnu_wordings(title) for name, title in GNU.items()},
    "GPL-text": GNU_TEXT.format("program", "General Public License", "3"),
    "GPL-2.0-text": GNU_TEXT.format("program", "General Public License", "2"),
    "LGPL-2.1-text": GNU_TEXT.format("library", "Lesser General Public License", "2.1"),
    "LGPL-3.0-text": GNU_TEXT.format("library", "Lesser General Public License", "3"),
    "AGPL-3.0-text": GNU_TEXT.format("program", "Affero General Public License", "3"),
    **{
        f"CC-{short}-{version}": (f"Licensed under CC {short} {version}.", f"This work is licensed under a Creative Commons {title} {version} International License.")
        for short, title in CREATIVE_COMMONS.items() for version in ("2.0", "2.5", "3.0", "4.0")
    },
    "BSD-text": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met:"
    ),
    "ISC-text": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided "
        "that the above copyright notice and this permission notice appear in all copies."
    ),
}
#: Words that must be found if the template has them. A version's 0 may be left out.
NAMES = "mit apache gnu general library documentation mozilla eclipse bsd isc cc creative 1 2 3 4 5 6 7 8 9 v1 v2 v3"
#: Words that must be found too, and that make it another license if only the text has them.
VARIANTS = "lesser affero nc sa nd noncommercial sharealike noderivatives noderivs"
#: In a whole text of more words than this, coverage alone tells licenses apart.
WHOLE_TEXT = 100
#: License ids joined by AND and OR; the exception after a WITH is no license.
IDENTIFIER = rb"\(*[A-Za-z0-9]+(?:[.-][A-Za-z0-9]+)*\+?\)*"
DECLARED = re.compile(rb"[ \t]*(%b(?:[ \t]+(?:AND|OR|WITH)[ \t]+%b)*)" % (IDENTIFIER, IDENTIFIER), re.IGNORECASE)
DECLARED_PART = re.compile(rb"(WITH[ \t]+)?([A-Za-z0-9.+-]+)", re.IGNORECASE)
MARK = b"spdx-license-identifier:"
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True


def read_templates(folder: str = os.path.join(os.path.dirname(__file__), "license_texts")) -> dict[str, tuple[str, ...]]:
    """The built-in notices and the license texts of a folder, whose files are named for their license (.txt may follow)."""
    out = {name: (texts,) if isinstance(texts, str) else texts for name, texts in TEMPLATES.items()}
    for file in sorted(os.listdir(folder)):
        with open(os.path.join(folder, file), encoding="utf-8") as text:
            name = file.removesuffix(".txt")
            out[name] = (*out.get(name, ()), text.read())
    return out


def declared(lowered: bytes, raw: bytes, offsets: np.ndarray) -> Iterator[tuple[int, str, int, int]]:
    """(row, license id, start, end) for each id in an SPDX-License-Identifier line, in bytes."""
    at = lowered.find(MARK)
    while at >= 0:
        row = int(np.searchsorted(offsets, at, "right")) - 1
        begin, limit = at + len(MARK), int(offsets[row + 1])
        found = DECLARED.match(raw, begin, limit) if begin <= limit else None
        for part in DECLARED_PART.finditer(raw, *found.span(1)) if found else ():
            if not part[1] and part[2].upper() not in (b"AND", b"OR"):
                yield row, part[2].decode(), *part.span(2)
        at = lowered.find(MARK, begin)


def fingerprints(words: np.ndarray, width: int, window: int) -> np.ndarray:
    """Places of the lowest hash among so many neighbouring windows of words, the last one of equals."""
    hashes = window_hashes(words, width)
    if len(hashes) <= window:
        return np.array([len(hashes) - 1 - np.argmin(hashes[::-1])])
    near = np.lib.stride_tricks.sliding_window_view(hashes, window)
    return np.unique(np.arange(len(near)) + window - 1 - near[:, ::-1].argmin(1))


def aligned(template: np.ndarray, words: np.ndarray, shift: int, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Matched words of the best alignment in the band: their places in the template and in the text, in order.

    Word i of the template may meet the words from i + shift - band to i + shift + band. A match counts 2, and a word
    left out on either side costs 1.
    """
    width = 2 * band + 1
    steps = np.arange(width)
    place = np.arange(len(template))[:, None] + shift - band + steps
    inside = (place >= 0) & (place < len(words))
    match = inside & (words[np.clip(place, 0, len(words) - 1)] == template[:, None])
    score = np.zeros((len(template) + 1, width), np.int64)
    for i in range(len(template)):
        up = np.append(score[i, 1:], 0) - 1  # the template's word is left out
        best = np.maximum(np.where(match[i], score[i] + 2, up), 0)
        score[i + 1] = np.maximum.accumulate(best + steps) - steps  # words of the text are left out
    i, j = np.unravel_index(int(score.argmax()), score.shape)
    found = []
    while i > 0 and score[i, j] > 0:
        if match[i - 1, j] and score[i, j] == score[i - 1, j] + 2:
            found.append((i - 1, int(place[i - 1, j])))
            i -= 1
        elif j > 0 and score[i, j] == score[i, j - 1] - 1:
            j -= 1
        else:
            i, j = i - 1, j + 1
            if j == width:
                break
    inside, places = np.array(found[::-1], np.int64).reshape(-1, 2).T
    return inside, places


def best_apart(found: list[tuple]) -> list[tuple]:
    """Of alignments (places that tell the license, matches, coverage, ...) that share such a place, the one with most matches."""
    taken: set[int] = set()
    out = []
    for x in sorted(found, key=lambda x: (-x[1], -x[2])):
        if taken.isdisjoint(x[0]):
            taken.update(x[0])
            out.append(x)
    return out


def find_licenses(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", templates: dict[str, str | tuple[str, ...]] = TEMPLATES,
    coverage: float = 0.8, width: int = 3, window: int = 2, band: int = 6,
) -> DataFrame:
    """One row per notice found: id, license, coverage (share of the template's words matched), start, end.

    start and end are code points. A template can be found several times in a text, at places that don't overlap. The ids
    of an SPDX-License-Identifier line are reported as they stand, with coverage 1. Null and empty texts have no notice;
    repeated rows are reported once each. Templates are held in every task. Alignment keeps within band words of the place
    that a fingerprint shows, or a twentieth of the template if that is more.
    """
    wordings = [(name, x) for name, texts in templates.items() for x in ([texts] if isinstance(texts, str) else texts)]
    known = {name.lower(): name for name in templates}

    def words_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        starts, ends = spans(WORD[data], offsets)
        return span_hashes(LOWER[data], starts, ends), starts, ends

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = [np.frombuffer(x.encode(), np.uint8) for x in (*(x for _, x in wordings), NAMES, VARIANTS, "1 2 3 4 5 6 7 8 9", "0 v1 v2 v3")]
        *parts, title, variants, digits, other_numbers = [words_of(x, np.array([0, len(x)]))[0] for x in texts]
        telling_words = np.concatenate([title, variants])
        # every word of a short name counts, and none in particular of a whole text
        needed = [np.full(len(x), len(x) <= width) if len(x) <= width or len(x) > WHOLE_TEXT else np.isin(x, telling_words) for x in parts]
        picks = [fingerprints(x, width, window) for x in parts]
        postings: dict[int, list[tuple[int, int, int]]] = defaultdict(list)  # by the number of words in a window
        for number, x in enumerate(parts):
            hashes = window_hashes(x, width)
            postings[min(width, len(x))] += [(int(hashes[at]), number, int(at)) for at in picks[number]]
        indexes = {size: (np.array([x[0] for x in sorted(found)], np.uint64), sorted(found)) for size, found in postings.items()}
        for batch in batches:
            out = []
            for first, data, offsets in text_slices(batch.column("text")):
                words, starts, ends = words_of(data, offsets)
                if not len(words):
                    continue
                bounds = np.searchsorted(starts, offsets)
                hits: dict[tuple[int, int], list[tuple[int, int]]] = defaultdict(list)
                for size, (index, posted) in indexes.items():
                    if len(words) < size:
                        continue
                    hashes = window_hashes(words, size)
                    low = np.searchsorted(index, hashes)
                    shared = np.flatnonzero(index[np.minimum(low, len(index) - 1)] == hashes)
                    high = np.searchsorted(index, hashes[shared], "right")
                    rows = np.searchsorted(bounds, shared, "right") - 1
                    for at, row, a, b in zip(shared.tolist(), rows.tolist(), low[shared].tolist(), high.tolist(), strict=True):
                        for _, number, place in posted[a:b]:
                            hits[row, number].append((at, place))
                found: dict[int, list[tuple]] = defaultdict(list)

                def other_version(places: np.ndarray) -> bool:
                    """Whether a matched number is joined by a dot to one that the template lacks; all places count from the slice's start."""
                    for at in places[np.isin(words[places], np.append(digits, other_numbers))]:
                        for left, other in ((at - 1, at - 1), (at, at + 1)):
                            if 0 <= left < len(words) - 1 and starts[left + 1] == ends[left] + 1 and data[ends[left]] == ord(".") and words[other] in digits and other not in places:
                                return True
                    return False

                for (row, number), near in hits.items():
                    part, own = parts[number], words[bounds[row] : bounds[row + 1]]
                    reach = max(band, len(part) // 20)
                    shifts = np.sort([at - place for at, place in near])
                    tried, done = set(), 0
                    for at, place in near:
                        shift = at - place
                        # a long template needs a tenth of its fingerprints near this place
                        support = np.searchsorted(shifts, shift + reach, "right") - np.searchsorted(shifts, shift - reach)
                        if at < done or shift in tried or 10 * support < len(picks[number]):
                            continue
                        tried.add(shift)
                        inside, places = aligned(part, own, int(shift - bounds[row]), reach)
                        if len(inside) < coverage * len(part) or not len(inside) or needed[number][inside].sum() < needed[number].sum():
                            continue
                        places += bounds[row]
                        begin, end = int(places[0]), int(places[-1])
                        if len(part) <= WHOLE_TEXT and (np.isin(words[begin : end + 1], variants).sum() > np.isin(words[places], variants).sum() or other_version(places)):
                            continue
                        done = end + 1
                        telling = places[needed[number][inside]] if needed[number].any() else places
                        found[row].append((telling.tolist(), len(inside), len(inside) / len(part), begin, end, wordings[number][0]))
                for row, name, a, b in declared(LOWER[data].tobytes(), data.tobytes(), offsets):
                    begin, end = int(np.searchsorted(starts, a)), int(np.searchsorted(starts, b)) - 1
                    found[row].append((list(range(begin, end + 1)), len(words) + 1, 1.0, begin, end, known.get(name.lower(), name)))
                for row, near in sorted(found.items()):
                    text = offsets[row]
                    for _, _, share, begin, end, name in sorted(best_apart(near), key=lambda x: x[3:]):
                        a, b = starts[begin], ends[end]
                        chars = (data[text:b] & 0xC0) != 0x80
                        out.append((first + row, name, share, int(chars[: a - text].sum()), int(chars.sum())))
            rows, *columns = zip(*out, strict=True) if out else ([], [], [], [], [])
            kinds = [pa.string(), pa.float64(), pa.int32(), pa.int32()]
            yield pa.RecordBatch.from_arrays([batch.column("id").take(pa.array(rows, pa.int64())), *(pa.array(x, kind) for x, kind in zip(columns, kinds, strict=True))], ["id", "license", "coverage", "start", "end"])

    return text_rows(documents, id_column, text_column).mapInArrow(run, "id long, license string, coverage double, start int, end int").withColumnRenamed("id", id_column)
