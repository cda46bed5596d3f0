"""Licence notices in texts, found by ordered signature rules with SQL functions only.

Texts without any keyword are passed over.  The rest are reduced to their words, and every rule
whose own keyword occurs runs its regular expression over them.  Overlapping detections are
resolved in text order: one inside another is dropped (of equal ones the higher in the rules
stays), and of two that overlap partly the higher stays.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII characters that separate words; all others, letters beyond ASCII included, belong to words.
BREAK = "\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F"

PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Label, keyword, name as a regular expression over words, versions.
FAMILIES = [
    ("agpl", "affero general public licen", "(?:gnu )?affero general public licen[cs]e", ("1.0", "3.0")),
    ("agpl", "agpl", "(?:gnu )?agpl", ("1.0", "3.0")),
    ("lgpl", "lesser general public licen", "(?:gnu )?lesser general public licen[cs]e", ("2.1", "3.0")),
    ("lgpl", "library general public licen", "(?:gnu )?library general public licen[cs]e", ("2.0",)),
    ("lgpl", "lgpl", "(?:gnu )?lgpl", ("2.0", "2.1", "3.0")),
    ("gfdl", "documentation licen", "(?:gnu )?free documentation licen[cs]e", ("1.1", "1.2", "1.3")),
    ("gpl", "general public licen", "(?:gnu )?general public licen[cs]e", ("1.0", "2.0", "3.0")),
    ("gpl", "gpl", "(?:gnu )?gpl", ("1.0", "2.0", "3.0")),
    ("apache", "apache", "apache(?: software)? licen[cs]e", ("1.0", "1.1", "2.0")),
    ("mpl", "mozilla public licen", "mozilla public licen[cs]e", ("1.0", "1.1", "2.0")),
    ("epl", "eclipse public licen", "eclipse public licen[cs]e", ("1.0", "2.0")),
    ("cddl", "distribution licen", "common development and distribution licen[cs]e", ("1.0", "1.1")),
    ("eupl", "union public licen", "european union public licen[cs]e", ("1.0", "1.1", "1.2")),
    ("osl", "open software licen", "open software licen[cs]e", ("1.0", "2.0", "2.1", "3.0")),
    ("afl", "academic free licen", "academic free licen[cs]e", ("1.1", "1.2", "2.0", "2.1", "3.0")),
    ("artistic", "artistic licen", "artistic licen[cs]e", ("1.0", "2.0")),
    ("bsl", "boost software licen", "boost software licen[cs]e", ("1.0",)),
    ("ofl", "font licen", "(?:sil )?open font licen[cs]e", ("1.0", "1.1")),
    ("zpl", "zope public licen", "zope public licen[cs]e", ("1.1", "2.0", "2.1")),
    ("odbl", "database licen", "open database licen[cs]e", ("1.0",)),
    ("mit", "mit licen", "mit licen[cs]e", ()),
    ("isc", "isc licen", "isc licen[cs]e", ()),
    ("zlib", "zlib licen", "zlib licen[cs]e", ()),
    ("unlicense", "unlicense", "(?:the )?unlicense", ()),
    ("bsd-2-clause", "bsd", "(?:simplified|2 clause|two clause) bsd licen[cs]e|bsd 2 clause", ()),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised|3 clause|three clause) bsd licen[cs]e|bsd 3 clause", ()),
    ("bsd", "bsd", "bsd licen[cs]e", ()),
    ("public-domain", "domain", "(?:dedicated to|released into|in) the public domain", ()),
    ("cc0", "cc0", "cc0", ("1.0",)),
    ("proprietary", "rights reserved", "all rights reserved", ()),
]
CC_TERMS = {"by nc nd": "noncommercial no ?deriv[a-z]*", "by nc sa": "noncommercial share ?alike", "by nc": "noncommercial",
            "by nd": "no ?deriv[a-z]*", "by sa": "share ?alike", "by": ""}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

#: Identifiers of the SPDX licence list; in lower case they are the labels.
SPDX = """
0BSD AAL AFL-1.1 AFL-1.2 AFL-2.0 AFL-2.1 AFL-3.0 AGPL-1.0 AGPL-3.0 Apache-1.0 Apache-1.1 Apache-2.0 APL-1.0 APSL-1.0 APSL-1.1
APSL-1.2 APSL-2.0 Artistic-1.0 Artistic-1.0-Perl Artistic-2.0 Beerware BlueOak-1.0.0 BSD-1-Clause BSD-2-Clause BSD-2-Clause-Patent
BSD-3-Clause BSD-3-Clause-Clear BSD-3-Clause-LBNL BSD-4-Clause BSL-1.0 BUSL-1.1 bzip2-1.0.6 CATOSL-1.1 CC0-1.0 CC-BY-1.0 CC-BY-2.0
CC-BY-2.5 CC-BY-3.0 CC-BY-4.0 CC-BY-NC-1.0 CC-BY-NC-2.0 CC-BY-NC-2.5 CC-BY-NC-3.0 CC-BY-NC-4.0 CC-BY-NC-ND-1.0 CC-BY-NC-ND-2.0
CC-BY-NC-ND-2.5 CC-BY-NC-ND-3.0 CC-BY-NC-ND-4.0 CC-BY-NC-SA-1.0 CC-BY-NC-SA-2.0 CC-BY-NC-SA-2.5 CC-BY-NC-SA-3.0 CC-BY-NC-SA-4.0
CC-BY-ND-1.0 CC-BY-ND-2.0 CC-BY-ND-2.5 CC-BY-ND-3.0 CC-BY-ND-4.0 CC-BY-SA-1.0 CC-BY-SA-2.0 CC-BY-SA-2.5 CC-BY-SA-3.0 CC-BY-SA-4.0
CDDL-1.0 CDDL-1.1 CDLA-Permissive-1.0 CDLA-Permissive-2.0 CDLA-Sharing-1.0 CECILL-2.0 CECILL-2.1 CECILL-B CECILL-C CPAL-1.0 CPL-1.0
curl ECL-1.0 ECL-2.0 EFL-1.0 EFL-2.0 Elastic-2.0 EPL-1.0 EPL-2.0 EUPL-1.0 EUPL-1.1 EUPL-1.2 FSFAP FTL GFDL-1.1 GFDL-1.2 GFDL-1.3
GPL-1.0 GPL-2.0 GPL-3.0 HPND ICU IJG IPL-1.0 ISC JSON LGPL-2.0 LGPL-2.1 LGPL-3.0 Libpng LPL-1.02 LPPL-1.3c MIT MIT-0 MPL-1.0 MPL-1.1
MPL-2.0 MPL-2.0-no-copyleft-exception MS-PL MS-RL MulanPSL-2.0 NCSA NPL-1.1 ODbL-1.0 ODC-By-1.0 OFL-1.0 OFL-1.1 OpenSSL OSL-1.0
OSL-2.0 OSL-2.1 OSL-3.0 PDDL-1.0 PHP-3.0 PHP-3.01 PostgreSQL PSF-2.0 Python-2.0 QPL-1.0 Ruby Sleepycat SSPL-1.0 TCL Unicode-3.0
Unicode-DFS-2016 Unlicense UPL-1.0 Vim W3C WTFPL X11 Zlib ZPL-1.1 ZPL-2.0 ZPL-2.1
""".split()

#: Label, keyword, words of a licence's address.
ADDRESSES = [
    ("cc0-1.0", "creativecommons org publicdomain zero", "creativecommons org publicdomain zero 1 0"),
    ("public-domain", "creativecommons org publicdomain mark", "creativecommons org publicdomain mark 1 0"),
    ("apache-2.0", "apache org licenses", "apache org licenses license 2 0"),
    ("apache-1.1", "apache org licenses", "apache org licenses license 1 1"),
    ("gpl-2.0", "gnu org licenses", "gnu org licenses old licenses gpl 2 0"),
    ("lgpl-2.1", "gnu org licenses", "gnu org licenses old licenses lgpl 2 1"),
    ("gfdl", "gnu org licenses", "gnu org licenses fdl"),
    ("gfdl-1.3", "gnu org licenses", "gnu org licenses fdl 1 3"),
    ("gpl", "gnu org licenses", "gnu org licenses gpl"),
    ("lgpl", "gnu org licenses", "gnu org licenses lgpl"),
    ("agpl", "gnu org licenses", "gnu org licenses agpl"),
    ("mpl-2.0", "mozilla org", "mozilla org (?:en us )?mpl 2 0"),
    ("bsl-1.0", "boost org license", "boost org license 1 0(?: txt)?"),
    ("epl-1.0", "eclipse org legal", "eclipse org legal epl (?:v10|1 0)"),
    ("epl-2.0", "eclipse org legal", "eclipse org legal epl (?:v20|2 0)"),
    ("ofl", "scripts sil org", "scripts sil org ofl"),
    ("unlicense", "unlicense org", "unlicense org"),
]

#: Label, keyword, key sentence of a licence's own text.
BODIES = [
    ("mit", "permission is hereby granted", "permission is hereby granted free of charge(?: to any person obtaining a copy of this software)?"),
    ("bsl-1.0", "permission is hereby granted", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("ofl-1.1", "permission is hereby granted", "permission is hereby granted free of charge to any person obtaining a copy of the font software"),
    ("bsd", "redistribution and use", "redistribution and use in source and binary forms(?: with or without modification are permitted)?"),
    ("bsd-3-clause", "endorse or promote products", "neither the name of (?:[^ ]+ ){1,20}may be used to endorse or promote products"),
    ("bsd-4-clause", "advertising materials mentioning", "all advertising materials mentioning features or use of this software"),
    ("isc", "permission to use copy modify", "permission to use copy modify and(?: or)? distribute this software for any purpose with or without fee"),
    ("postgresql", "permission to use copy modify", "permission to use copy modify and distribute this software and its documentation for any purpose "
     "without fee and without a written agreement"),
    ("zlib", "altered source versions", "altered source versions must be plainly marked as such"),
    ("unlicense", "free and unencumbered software", "this is free and unencumbered software(?: released into the public domain)?"),
    ("apache-2.0", "except in compliance with the license", "you may not use this file except in compliance with the license"),
    ("cc0-1.0", "neighboring rights", "waived all copyright and related or neighboring rights"),
    ("json", "used for good not evil", "the software shall be used for good not evil"),
    ("beerware", "you retain this notice", "as long as you retain this notice you can do whatever you want with this stuff"),
    ("wtfpl", "you want to public licen", "do what the [^ ]+ you want to public licen[cs]e"),
    ("artistic", "conditions under which a package", "state the conditions under which a package may be copied"),
]

GRANT = "(?:licensed|released|distributed|available|published|covered) under (?:the )?(?:terms of )?(?:the )?"


def rules() -> list[tuple[str, str, str, float]]:
    """``label, keyword, regular expression, confidence`` in order of priority.

    Identifiers, addresses and key sentences come first.  Then each licence name gives a grant and a
    mention for every version, and last both without a version.
    """
    written = []
    for label in map(str.lower, SPDX):
        words = re.sub("[-.]", " ", label)
        later = "(?: only| or later)?(?! [0-9])"
        for place in ("spdx license identifier", "spdx org licenses", "opensource org licenses", "opensource org license"):
            written.append((label, f"{place} {words}", f"{place} {words}{later}", 1.0))
        among = "(?<=spdx license identifier [a-z0-9 ]{1,80} (?:or|and) )"
        written.append((label, "spdx license identifier", f"(?={words} ){among}{words}{later}", 1.0))
    for terms in CC_TERMS:
        for version in CC_VERSIONS:
            address = f"creativecommons org licenses {terms} {version.replace('.', ' ')}"
            written.append((f"cc-{terms.replace(' ', '-')}-{version}", address, address, 1.0))
    written += [(label, keyword, words, 1.0) for label, keyword, words in ADDRESSES]
    written += [(label, keyword, words, 0.9) for label, keyword, words in BODIES]
    named = [(label, keyword, f"(?:{name})", versions) for label, keyword, name, versions in FAMILIES]
    for terms, words in CC_TERMS.items():
        named.append((f"cc-{terms.replace(' ', '-')}", "cc by", f"cc {terms}", CC_VERSIONS))
        named.append((f"cc-{terms.replace(' ', '-')}", "creative commons", f"creative commons attribution {words}".strip(), CC_VERSIONS))
    exact, loose = [], []
    for label, keyword, name, versions in named:
        for version in versions:
            number = version.removesuffix(".0").replace(".", " ") + ("(?: 0)?" if version.endswith(".0") else "")
            published = " as published by the free software foundation(?: either)?"
            tail = f"(?: licen[cs]e)?(?: international| unported|{published})?(?: (?:version |v ?)?|v ?|){number}(?! [0-9])"
            exact.append((f"{label}-{version}", keyword, f"{GRANT}{name}{tail}", 1.0))
            exact.append((f"{label}-{version}", keyword, f"{name}{tail}", 0.8))
        loose.append((label, keyword, f"{GRANT}{name}", 0.9))
        loose.append((label, keyword, name, 0.6))
    return written + exact + loose


def _roots(keywords: list[str]) -> tuple[list[str], list[str]]:
    """Parts of words, and whole keywords of very short words, one of which every keyword holds."""
    roots, short = [], []
    for keyword in sorted(set(keywords), key=lambda k: (len(k), k)):
        if not any(root in keyword for root in roots + short):
            longest = max(keyword.split(), key=len)
            (roots if len(longest) > 2 else short).append(longest if len(longest) > 2 else keyword)
    return roots, short


def _count(text: Column) -> Column:
    return F.size(F.filter(F.split(text, " "), lambda w: w != ""))


def _places(words: Column, pattern: Column) -> Column:
    """``from, to`` of every match, in words from 0, of a pattern that covers whole words."""
    whole = F.concat(F.lit("(?<= )(?:"), pattern, F.lit(")(?= )"))
    hits = F.regexp_extract_all(words, whole, F.lit(0))
    sizes = F.zip_with(F.split(words, whole, -1), hits, lambda gap, hit: F.struct(
        _count(gap).alias("gap"), _count(hit).alias("hit"), hit.isNotNull().alias("real")))
    place = F.struct(F.lit(0).alias("from"), F.lit(0).alias("to"))
    found = F.aggregate(
        F.filter(sizes, lambda x: x["real"]),
        F.struct(F.lit(0).alias("at"), F.filter(F.array(place), lambda x: F.lit(False)).alias("places")),
        lambda a, x: F.struct((a["at"] + x["gap"] + x["hit"]).alias("at"), F.concat(a["places"], F.array(F.struct(
            (a["at"] + x["gap"]).alias("from"), (a["at"] + x["gap"] + x["hit"]).alias("to")))).alias("places")))
    return found["places"]


def _resolved(found: Column) -> Column:
    """Detections left after suppression; ``found`` is sorted by start, falling end and rule."""
    def step(kept: Column, x: Column) -> Column:
        apart = (F.size(kept) == 0) | (x["from"] >= F.try_element_at(kept, F.lit(-1))["to"])
        inside = x["to"] <= F.try_element_at(kept, F.lit(-1))["to"]
        better = x["rule"] < F.try_element_at(kept, F.lit(-1))["rule"]
        return F.when(apart, F.concat(kept, F.array(x))).when(inside | ~better, kept).otherwise(
            F.concat(F.slice(kept, F.lit(1), F.size(kept) - 1), F.array(x)))

    return F.aggregate(found, F.filter(found, lambda x: F.lit(False)), step)


#: What the scan adds to a table.
RESULTS = ("n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def scan(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words, n_base, first_word, last_word`` (long), ``base_labels, labels``
    (comma-joined) and ``score``.

    ``n_base`` counts the places where one of the fixed phrases stands; ``first_word`` and
    ``last_word`` are the first and last of these (null without one).  ``labels`` adds what the
    rules find, and ``score`` is the confidence of the surest rule (0 without one).  A null text
    is empty.  Works within each row, so repeated rows and ties need no care.  Columns of the names
    above are replaced.
    """
    table = rules()
    # Numbers stand in for the names of the given columns, which may be anything.
    names = [c for c in docs.columns if c not in RESULTS]
    docs = docs.select(F.col(f"`{text}`").alias("_text"), *[F.col(f"`{c}`").alias(f"{i}") for i, c in enumerate(names)])
    body = F.coalesce("_text", F.lit(""))
    lower = F.translate(F.regexp_replace(body, f"[{BREAK}]+", " "), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    df = docs.withColumn("n_words", F.size(F.filter(F.split(body, f"[{BREAK}]+", -1), lambda w: w != "")).cast("long"))
    df = df.withColumn("_lower", F.lower(body))
    roots, short = _roots([keyword for _, keyword, _, _ in table] + list(PHRASES))
    worth = F.col("_lower").rlike("|".join(k.replace(" ", f"[{BREAK}]+") for k in short))
    for root in roots:
        worth = worth | F.col("_lower").contains(root)
    df = df.withColumn("_words", F.when(worth, F.concat(F.lit(" "), F.btrim(lower), F.lit(" "))))

    base = F.array(*[F.struct(F.lit(p).alias("p"), F.lit(label).alias("label")) for p, label in PHRASES.items()])
    df = df.withColumn("_base", F.flatten(F.transform(base, lambda b: F.transform(
        _places(F.col("_words"), b["p"]), lambda x: F.struct(x["from"].alias("at"), b["label"].alias("label"))))))
    signatures = F.from_json(F.lit(json.dumps([{"rule": i, "label": label, "keyword": k, "p": p, "sure": c} for i, (label, k, p, c) in enumerate(table)])),
                             "array<struct<rule: int, label: string, keyword: string, p: string, sure: double>>")
    df = df.withColumn("_tried", F.when(F.col("_words").isNotNull(), F.filter(signatures, lambda r: F.col("_words").contains(r["keyword"]))))
    df = df.withColumn("_found", F.flatten(F.transform("_tried", lambda r: F.transform(
        _places(F.col("_words"), r["p"]), lambda x: F.struct(
            x["from"].alias("from"), (-x["to"]).alias("order"), r["rule"].alias("rule"), x["to"].alias("to"), r["label"].alias("label"),
            r["sure"].alias("sure"))))))
    df = df.withColumn("_found", _resolved(F.sort_array("_found")))

    labels = lambda c: F.coalesce(F.transform(c, lambda x: x["label"]), F.array().cast("array<string>"))
    joined = lambda a: F.array_join(F.array_sort(F.array_distinct(a)), ",")
    return df.withColumns({
        "n_base": F.greatest(F.coalesce(F.size("_base"), F.lit(0)), F.lit(0)).cast("long"),
        "first_word": F.array_min(F.transform("_base", lambda x: x["at"])).cast("long"),
        "last_word": F.array_max(F.transform("_base", lambda x: x["at"])).cast("long"),
        "base_labels": joined(labels("_base")),
        "labels": joined(F.concat(labels("_base"), labels("_found"))),
        "score": F.coalesce(F.array_max(F.transform("_found", lambda x: x["sure"])), F.lit(0.0)),
    }).select(*[F.col(f"`{i}`").alias(c) for i, c in enumerate(names)], *RESULTS)
