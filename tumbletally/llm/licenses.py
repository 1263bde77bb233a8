"""License notices in texts, found by ordered signature rules.

Hundreds of regular expressions are built from a table of licenses and the
ways a text refers to one. A rule runs only on texts that hold its keyword.
Detections that overlap are settled by priority: one that lies inside a
detection of a stronger rule is dropped.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Plain mentions that always count: the phrase, as consecutive words, and its label.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}

# Licenses: label, keyword that a text must hold, SPDX identifiers, names as patterns.
LICENSES = [
    ("agpl", "affero", r"agpl-[123]\.0", r"(?:gnu )?affero general public license"),
    ("lgpl", "lesser", r"lgpl-[23]\.[01]", r"(?:gnu )?lesser general public license"),
    ("gpl", "general public", r"gpl-[123]\.0", r"(?:gnu )?general public license"),
    ("gfdl", "free documentation", r"gfdl-1\.[123]", r"(?:gnu )?free documentation license"),
    ("apache-2.0", "apache", r"apache-2\.0", r"apache license,? (?:version )?2\.0"),
    ("apache-1.1", "apache", r"apache-1\.1", r"apache (?:software )?license,? (?:version )?1\.1"),
    ("mit", "mit", r"mit", r"mit(?:/x11)? licen[sc]e"),
    ("mit-0", "mit", r"mit-0", r"mit no attribution license"),
    ("bsd-2-clause", "bsd", r"bsd-2-clause", r"(?:simplified|2-clause|two-clause) bsd license"),
    ("bsd-3-clause", "bsd", r"bsd-3-clause", r"(?:new|modified|3-clause|three-clause|revised) bsd license"),
    ("bsd-4-clause", "bsd", r"bsd-4-clause", r"(?:original|4-clause|four-clause) bsd license"),
    ("isc", "isc", r"isc", r"isc license"),
    ("mpl-1.1", "mozilla", r"mpl-1\.1", r"mozilla public license,? (?:version |v\. ?)?1\.1"),
    ("mpl-2.0", "mozilla", r"mpl-2\.0", r"mozilla public license,? (?:version |v\. ?)?2\.0"),
    ("epl-1.0", "eclipse", r"epl-1\.0", r"eclipse public license(?:,? (?:version |v ?)?1\.0)"),
    ("epl-2.0", "eclipse", r"epl-2\.0", r"eclipse public license(?:,? (?:version |v ?)?2\.0)"),
    ("cddl", "development and distribution", r"cddl-1\.[01]", r"common development and distribution license"),
    ("cpl", "common public", r"cpl-1\.0", r"common public license"),
    ("artistic", "artistic", r"artistic-[12]\.0", r"artistic license(?: [12]\.0)?"),
    ("zlib", "zlib", r"zlib", r"zlib(?:/libpng)? license"),
    ("boost", "boost", r"bsl-1\.0", r"boost software license"),
    ("unlicense", "unlicense", r"unlicense", r"the unlicense"),
    ("wtfpl", "what the fuck", r"wtfpl", r"do what the fuck you want to public license"),
    ("eupl", "european union public", r"eupl-1\.[012]", r"european union public licen[cs]e"),
    ("osl", "open software license", r"osl-[123]\.0", r"open software license"),
    ("afl", "academic free", r"afl-[123]\.[012]", r"academic free license"),
    ("ms-pl", "microsoft public", r"ms-pl", r"microsoft public license"),
    ("ms-rl", "microsoft reciprocal", r"ms-rl", r"microsoft reciprocal license"),
    ("ofl", "open font", r"ofl-1\.[01]", r"(?:sil )?open font license"),
    ("openssl", "openssl", r"openssl", r"openssl license"),
    ("php", "php", r"php-3\.0[1]?", r"php license"),
    ("python", "python", r"psf-2\.0", r"python software foundation license"),
    ("ruby", "ruby", r"ruby", r"ruby license"),
    ("postgresql", "postgresql", r"postgresql", r"postgresql license"),
    ("ncsa", "ncsa", r"ncsa", r"university of illinois/ncsa open source license"),
    ("w3c", "w3c", r"w3c", r"w3c software (?:notice and )?license"),
    ("odbl", "open database", r"odbl-1\.0", r"open database license"),
    ("odc-by", "open data commons attribution", r"odc-by-1\.0", r"open data commons attribution license"),
    ("pddl", "public domain dedication", r"pddl-1\.0", r"public domain dedication and license"),
    ("cc0", "cc0", r"cc0-1\.0", r"cc0(?: 1\.0)?(?: universal)?"),
    ("cc-by-nc-nd", "noncommercial-noderiv", r"cc-by-nc-nd-[1234]\.0",
     r"creative commons attribution-noncommercial-noderiv(?:ative)?s"),
    ("cc-by-nc-sa", "noncommercial-sharealike", r"cc-by-nc-sa-[1234]\.0",
     r"creative commons attribution-noncommercial-sharealike"),
    ("cc-by-nc", "attribution-noncommercial", r"cc-by-nc-[1234]\.0", r"creative commons attribution-noncommercial"),
    ("cc-by-nd", "attribution-noderiv", r"cc-by-nd-[1234]\.0", r"creative commons attribution-noderiv(?:ative)?s"),
    ("cc-by-sa", "attribution-sharealike", r"cc-by-sa-[1234]\.0", r"creative commons attribution-sharealike"),
    ("cc-by", "creative commons attribution", r"cc-by-[1234]\.0", r"creative commons attribution"),
]

# Ways to refer to a license: priority (stronger first), whether the keyword gates it, pattern.
REFERENCES = [
    (1, "spdx", r"spdx-license-identifier:\s*(?:{id})(?![\w.-])"),
    (2, "name", r"(?:released|licensed|distributed|available|provided|published) under (?:the )?(?:terms of )?(?:the )?"
                r"{name}"),
    (3, "name", r"(?:permission|redistribution|use)[^.\n]{{0,80}} under (?:the )?{name}"),
    (4, "name", r"subject to (?:the )?(?:terms (?:and conditions )?of )?(?:the )?{name}"),
    (5, "name", r"license:\s*(?:the )?{name}"),
    (6, "name", r"(?<!\w){name}(?!\w)"),
]

# Notices that name no license.
NOTICES = [
    (7, "all-rights-reserved", "all rights reserved", r"(?<!\w)all rights reserved(?!\w)"),
    (7, "public-domain", "public domain", r"(?:dedicated to|released into|in) the public domain"),
    (7, "proprietary", "proprietary and confidential", r"proprietary and confidential"),
    (3, "bsd", "redistribution and use in source", r"redistribution and use in source and binary forms"),
    (3, "mit", "permission is hereby granted", r"permission is hereby granted, free of charge, to any person"),
    (3, "isc", "permission to use, copy", r"permission to use, copy, modify, and(?:/or)? distribute this software"),
    (3, "gpl", "free software foundation", r"redistribute it and/or modify it under the terms of the gnu"),
]


@dataclass(frozen=True)
class Rule:
    priority: int
    label: str
    keyword: str
    pattern: re.Pattern[str]


def build_rules() -> list[Rule]:
    """All signature rules, strongest first."""
    rules = [Rule(priority, label, "spdx-license" if kind == "spdx" else keyword,
                  re.compile(pattern.format(id=spdx, name=name.replace(" ", r"\s+"))))
             for label, keyword, spdx, name in LICENSES for priority, kind, pattern in REFERENCES]
    rules += [Rule(p, label, keyword, re.compile(pattern.replace(" ", r"\s+"))) for p, label, keyword, pattern in NOTICES]
    return sorted(rules, key=lambda r: r.priority)


RULES = build_rules()
KEYWORDS = sorted({r.keyword for r in RULES})
# Every license keyword of a text stands near one of these words.
HINT = re.compile(r"licen[sc]e|cc0|rights|domain|proprietary|permission|redistribut|affero|creative\s+commons|unlicense")

_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
_GAP = rb"[\x00-\x2f\x3a-\x60\x7b-\x7f]+"
_IN_WORD = np.array([chr(b) in "0123456789abcdefghijklmnopqrstuvwxyz" or b >= 128 for b in range(256)])
_PHRASES = [(label, phrase.split()[0].encode(), re.compile(
    rb"(?<![0-9a-z\x80-\xff])" + _GAP.join(w.encode() for w in phrase.split()) + rb"(?![0-9a-z\x80-\xff])"))
    for phrase, label in PHRASES.items()]


def detect(lowered: str) -> list[tuple[int, int, str, int]]:
    """``(start, end, label, priority)`` of the rules that hold in a lower-case text.

    A detection inside one of equal or stronger priority is suppressed.
    """
    if not HINT.search(lowered):
        return []
    spaced = " ".join(lowered.split())
    present = {k for k in KEYWORDS if k in spaced}
    kept: list[tuple[int, int, str, int]] = []
    for rule in RULES:
        if rule.keyword in present:
            for m in rule.pattern.finditer(lowered):
                if not any(s <= m.start() and m.end() <= e for s, e, _, _ in kept):
                    kept.append((m.start(), m.end(), rule.label, rule.priority))
    return sorted(kept)


def scan(text: str | None) -> tuple:
    """Word count, phrase places and labels of one text; null counts as empty."""
    lowered = (text or "").translate(_LOWER) if text and not text.isascii() else (text or "").lower()
    raw = lowered.encode("utf-8", "surrogatepass")
    inside = _IN_WORD[np.frombuffer(raw, dtype=np.uint8)]
    starts = np.flatnonzero(inside & ~np.concatenate([[False], inside[:-1]])) if len(raw) else np.zeros(0, dtype=int)
    places, base = [], set()
    for label, opening, pattern in _PHRASES:
        if opening in raw:
            found = [m.start() for m in pattern.finditer(raw)]
            places += np.searchsorted(starts, found).tolist()
            base |= {label} if found else set()
    rules = detect(lowered)
    labels = base | {label for _, _, label, _ in rules}
    best = min([p for _, _, _, p in rules], default=6 if base else None)
    return (len(starts), len(places), min(places, default=None), max(places, default=None),
            ",".join(sorted(base)), ",".join(sorted(labels)), 0.0 if best is None else 1 - (best - 1) / 10)


COLUMNS = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]


def scan_licenses(documents: DataFrame) -> DataFrame:
    """License findings of every document, one row each.

    ``n_base``, ``first_word`` and ``last_word`` count and place the plain
    phrases by word number; ``labels`` adds what the signature rules find, and
    ``score`` is the confidence of the strongest finding (0 without any).
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found = pd.DataFrame([scan(t) for t in frame["text"]], columns=COLUMNS, index=frame.index)
            for c in ("first_word", "last_word"):
                found[c] = found[c].astype("Int64")
            yield pd.concat([frame[["doc_id"]], found], axis=1)

    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInPandas(
        run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, n_base long, "
             "first_word long, last_word long, base_labels string, labels string, score double")
