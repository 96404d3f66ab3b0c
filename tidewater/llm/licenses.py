"""Licence notices in documents, ranked by how well each known wording compresses them."""

from __future__ import annotations

import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.common import slices
from tidewater.sources.tables import load

# Known wordings by licence.  Each is compared as lower-case words.
TEMPLATES = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License. '
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "MIT": [
        "Released under the MIT License",
        "Licensed under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        '(the "Software"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, '
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "subject to the following conditions: The above copyright notice and this permission notice shall be included in all copies or "
        "substantial portions of the Software.",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that "
        "the above copyright notice and this permission notice appear in all copies.",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
    ],
    "GPL-3.0": [
        "This work is licensed under the GNU General Public License, version 3",
        "Licensed under the GNU General Public License, version 3",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License",
    ],
    "GPL-2.0": [
        "This work is licensed under the GNU General Public License, version 2",
        "it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License",
    ],
    "AGPL-3.0": ["it under the terms of the GNU Affero General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-3.0": ["it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation, either version 3 of the License"],
    "LGPL-2.1": ["modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation; either version 2.1 of the License"],
    "LGPL-2.0": ["modify it under the terms of the GNU Library General Public License as published by the Free Software Foundation; either version 2 of the License"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
    **{f"CC-{terms}-4.0": [f"Licensed under CC {terms} 4.0"] for terms in ("BY", "BY-SA", "BY-NC", "BY-ND", "BY-NC-SA", "BY-NC-ND")},
    "CC0-1.0": ["Licensed under CC0 1.0"],
    "Unlicense": ["This is free and unencumbered software released into the public domain"],
    "All-rights-reserved": ["All rights reserved"],
}
_CC = {
    "BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
# Names that make a notice after words such as "distributed under the terms of".
NAMES = {
    "Apache-2.0": ["Apache License 2.0", "Apache 2.0", "Apache Software License 2.0", "Apache Public License 2.0"],
    "Apache-1.1": ["Apache License 1.1", "Apache Software License 1.1"],
    "MIT": ["MIT License", "MIT Licence", "MIT/X11 License", "Expat License"],
    "ISC": ["ISC License", "ISC Licence"],
    "BSD": ["BSD License", "BSD Licence", "BSD 2-Clause", "BSD 3-Clause", "2-Clause BSD", "3-Clause BSD", "New BSD License", "Modified BSD License", "Simplified BSD License"],
    **{f"{short}-{v}": [f"{name} {v}", f"{short} {v}", f"{short}{v[0]}"] for short, name, v in (
        ("GPL", "General Public License", "3.0"), ("GPL", "General Public License", "2.0"), ("AGPL", "Affero General Public License", "3.0"),
        ("LGPL", "Lesser General Public License", "3.0"))},
    "LGPL-2.1": ["Lesser General Public License 2.1", "LGPL 2.1"],
    "LGPL-2.0": ["Library General Public License 2.0", "LGPL 2.0"],
    "MPL-2.0": ["Mozilla Public License 2.0", "MPL 2.0"],
    "MPL-1.1": ["Mozilla Public License 1.1", "MPL 1.1"],
    "EPL-2.0": ["Eclipse Public License 2.0", "EPL 2.0"],
    "EPL-1.0": ["Eclipse Public License 1.0", "EPL 1.0"],
    "BSL-1.0": ["Boost Software License 1.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero 1.0", "Creative Commons CC0 1.0"],
    **{f"CC-{terms}-{v}": [f"Creative Commons {name} {v}", f"Creative Commons {terms} {v}", f"CC {terms} {v}"]
       for terms, name in _CC.items() for v in ("4.0", "3.0", "2.5", "2.0")},
    "Unlicense": ["Unlicense"],
}
_LEAD_IN = set("licensed licenced released distributed redistributed available provided published shared covered governed offered".split())
_LINKS = set("under by the a an terms and conditions of gnu to you is are it as".split())
_UNSAID = set("version v".split())  # words that a name may have before its number
# Words that tell licences apart; a notice must agree with its wording in them.
_TELLING = set("affero lesser library".split())

# Changed words allowed for each whole stretch of this many words of a wording.
WORDS_PER_CHANGE = 20

FINDINGS = "array<struct<license: string, start: int, end: int, saved_bytes: int, missing: array<string>, added: array<string>>>"
_SIGNAL = re.compile(r"licen[sc]|rights\s+reserved|permission|redistribution|public\s+domain|general\s+public|creative\s+commons|under\s", re.I)
_SPDX = re.compile(r"(?<=SPDX-)License-Identifier:[ \t]*([(]*[A-Za-z0-9.+-]+[)]*(?:[ \t]+(?:AND|OR|WITH)[ \t]+[(]*[A-Za-z0-9.+-]+[)]*)*)")
_SPDX_NAME = re.compile(r"(?<![A-Za-z0-9.+-])(?:WITH[ \t]+\S+|AND\b|OR\b|([A-Za-z0-9.+-]+))")
_WORD = re.compile(r"[^\W_]+")
_WORDS_BEFORE = 20
_SLICE_BYTES = 16_000_000


class LicenseScanner:
    """Finds the notices of a text; build one per process."""

    def __init__(self, templates: dict[str, list[str]], names: dict[str, list[str]] = NAMES):
        self._plain = zstandard.ZstdCompressor(level=3)
        self._known = []
        for name, wordings in templates.items():
            for wording in wordings:
                words = _WORD.findall(wording.lower())
                raw = zstandard.ZstdCompressionDict(" ".join(words).encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                self._known.append((name, words, zstandard.ZstdCompressor(level=3, dict_data=raw)))
        self._names: dict[str, list[tuple[list[str], str]]] = {}
        for name, called in names.items():
            for words in (_WORD.findall(c.lower()) for c in called):
                self._names.setdefault(words[0], []).append((words[:-1] if words[-1] == "0" else words, name))
        for known in self._names.values():
            known.sort(key=lambda k: -len(k[0]))
        self._longest = max((len(words) for _, words, _ in self._known), default=0)

    def _block(self, text: str, signal: int, done: int) -> list[re.Match]:
        """Words around a signal: a few before it and as many after as the longest wording has."""
        start = max(done, signal - 16 * _WORDS_BEFORE)
        before = list(_WORD.finditer(text, start, signal))
        if before and before[0].start() == start > 0 and text[start - 1].isalnum():
            del before[0]  # the end of a longer word
        before = before[-_WORDS_BEFORE:]
        after = []
        for word in _WORD.finditer(text, signal):
            after.append(word)
            if len(after) > self._longest + self._longest // WORDS_PER_CHANGE:
                break
        return before + after

    def _best(self, block: list[re.Match], signal: int) -> dict | None:
        """The notice around ``signal`` whose wording saves most."""
        words = [w[0].lower() for w in block]
        content = " ".join(words).encode()
        present = set(words)
        fitting = [k for k in self._known if len(set(k[1]) - present) <= len(k[1]) // WORDS_PER_CHANGE]
        if not fitting:
            return None
        plain = len(self._plain.compress(content))
        ranked = sorted(((plain - len(packer.compress(content)), name, known) for name, known, packer in fitting), key=lambda r: (-r[0], -len(r[2]), r[1]))
        for saved, name, known in ranked:
            found = self._differences(known, words)
            if found:
                first, last, missing, added = found
                start, end = block[first].start(), block[last].end()
                if start <= signal < end:
                    return {"license": name, "start": start, "end": end, "saved_bytes": saved, "missing": missing, "added": added}
        return None

    @staticmethod
    def _differences(known: list[str], words: list[str]) -> tuple[int, int, list[str], list[str]] | None:
        """Where the wording stands in ``words`` and which words differ; None if too many do."""
        allowed = len(known) // WORDS_PER_CHANGE
        if len(set(known) - set(words)) > allowed:
            return None
        same = [m for m in SequenceMatcher(None, known, words, autojunk=False).get_matching_blocks() if m.size]
        first, last = same[0].b, same[-1].b + same[-1].size - 1
        kept_known = {i for m in same for i in range(m.a, m.a + m.size)}
        kept_words = {i for m in same for i in range(m.b, m.b + m.size)}
        missing = [w for i, w in enumerate(known) if i not in kept_known]
        added = [words[i] for i in range(first, last + 1) if i not in kept_words]
        versioned = any(w.isdigit() for w in known)
        if any(w in _TELLING or versioned and w.isdigit() for w in missing + added):
            return None
        return (first, last, missing, added) if len(missing) + len(added) <= 2 * allowed else None

    def _saved(self, known: str, notice: str) -> int:
        raw = zstandard.ZstdCompressionDict(known.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        return len(self._plain.compress(notice.encode())) - len(zstandard.ZstdCompressor(level=3, dict_data=raw).compress(notice.encode()))

    def _named(self, text: str, block: list[re.Match], signal: int) -> dict | None:
        """A notice around ``signal`` made of lead-in words and the name and version of a licence."""
        words = [(re.sub(r"^v(?=\d)", "", w[0].lower()), w) for w in block]
        words = [(word, w) for word, w in words if word not in _UNSAID]
        plain = [word for word, _ in words]
        for at, word in enumerate(plain):
            lead = at - 1
            while lead >= 0 and plain[lead] in _LINKS:
                lead -= 1
            if word not in self._names or lead < 0 or lead == at - 1 or plain[lead] not in _LEAD_IN:
                continue
            for known, name in self._names[word]:
                last = at + len(known) - 1
                if plain[at : last + 1] != known:
                    continue
                if known[-1][-1].isdigit() and last + 1 < len(words) and plain[last + 1].isdigit() and text[words[last][1].end() : words[last + 1][1].start()] == ".":
                    if plain[last + 1] != "0":
                        continue  # another version
                    last += 1
                start, end = words[lead][1].start(), words[last][1].end()
                if start <= signal < end:
                    return {"license": name, "start": start, "end": end, "saved_bytes": self._saved(" ".join(known), text[start:end].lower()), "missing": [], "added": []}
        return None

    def _tagged(self, text: str, signal: int) -> list[dict]:
        """The licences of an SPDX tag; exceptions after WITH are not licences."""
        tag = _SPDX.match(text, signal)
        found = []
        for part in _SPDX_NAME.finditer(text, tag.start(1), tag.end(1)) if tag else ():
            if part[1]:
                name = re.sub(r"(?:-only|-or-later|\+)$", "", part[1])
                name = "BSD" if re.fullmatch(r"BSD-[23]-Clause", name) else name
                start = part.start() if found else signal
                found.append({"license": name, "start": start, "end": part.end(), "saved_bytes": self._saved(part[1], text[start : part.end()]), "missing": [], "added": []})
        return found

    def scan(self, text: str | None) -> list[dict]:
        """All notices in order; offsets count code points."""
        text, found, done = text or "", [], 0
        signal = _SIGNAL.search(text)
        while signal:
            notices = self._tagged(text, signal.start())
            if not notices:
                block = self._block(text, signal.start(), done)
                best = self._best(block, signal.start()) or self._named(text, block, signal.start())
                notices = [best] if best else []
            found += notices
            done = max(signal.end(), notices[-1]["end"] if notices else 0)
            signal = _SIGNAL.search(text, done)
        return found


@lru_cache(maxsize=2)
def _scanner(templates: tuple[tuple[str, tuple[str, ...]], ...]) -> LicenseScanner:
    return LicenseScanner({name: list(wordings) for name, wordings in templates})


def find_licenses(documents: DataFrame, templates: dict[str, list[str]] = TEMPLATES) -> DataFrame:
    """``doc_id`` and the licence ``notices`` in each whole text.

    Blocks of words around signal words such as "licensed" are compressed with
    each known wording as a raw dictionary; the wordings are tried in the order
    of the bytes they save, and the first whose words all stand in the block
    wins.  Long wordings may differ in one word of twenty; the differences are
    listed as ``missing`` and ``added``, and never concern the licence's name or
    version.  Where no wording fits, lead-in words such as "distributed under the
    terms of" before a name and version in ``NAMES`` make a notice, as does an
    SPDX tag, whose identifiers are reported as they stand.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored.  Null
    and empty texts have no notices; repeated rows are each reported.
    """
    fixed = tuple((name, tuple(wordings)) for name, wordings in templates.items())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = _scanner(fixed)
        words = pa.list_(pa.string())
        kind = pa.list_(pa.struct([("license", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("saved_bytes", pa.int32()), ("missing", words), ("added", words)]))
        for batch in slices(batches, "text", _SLICE_BYTES):
            notices = [scanner.scan(t.as_py()) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(notices, kind)], names=["doc_id", "notices"])

    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, notices {FINDINGS}")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named in each text of the whole ``documents`` table, with the notices found."""
    found = find_licenses(load(spark, data_dir, "documents"))
    return found.select("doc_id", F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
