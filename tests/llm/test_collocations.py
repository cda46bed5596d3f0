"""Collocations against a plain count over small invented texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.llm import collocations

SCHEMA = "text string, lang string, n long, word string, key string"


def plain(rows, longest, least, top):
    """The same lists, by counting every phrase of every text in memory."""
    lower = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    counts = defaultdict(Counter)
    for text, lang, *_ in rows:
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", (text or "").translate(lower)):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, longest + 1):
                counts["und" if lang is None else lang].update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, c in counts.items():
        found = []
        for phrase, a in c.items():
            if len(phrase) == 1 or a < least:
                continue
            longer = (p for p in c if len(p) > len(phrase) and any(p[i:i + len(phrase)] == phrase for i in range(len(p))))
            if any(100 * c[p] >= 50 * a for p in longer if c[p] >= least):
                continue
            score, k = min((10**6 * a * a // (c[phrase[:k]] * c[phrase[k:]]), k) for k in range(1, len(phrase)))
            found.append((-score, -a, " ".join(phrase).encode(), c[phrase[:k]], c[phrase[k:]]))
        n = sum(a for p, a in c.items() if len(p) == 1)
        out += [(lang, i, p.decode(), -a, l, r, n, -s) for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1)]
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    """Made-up texts with fixed phrases, breaks, other alphabets, a very long text and repeated rows."""
    rng = random.Random(8)
    phrases = ["New York", "new york city", "à la carte", "Зимний сад", "of the", "in spite of the"] + [f"w{i}" for i in range(12)]
    text = lambda n: "".join(rng.choice(phrases) + rng.choice([" ", " ", "\t", "  ", ". ", ",", "\n", "  "]) for _ in range(n))
    out = [(text(rng.randint(0, 60)), rng.choice(["en", "fr", None, ""]), 1, "x", "y") for _ in range(60)]
    return out + [(text(5000), "en", None, None, None), (None, "en", 1, "", ""), ("", None, 1, "", ""), (" .,", "fr", 1, "", ""), *out[:5]]


@pytest.mark.parametrize("longest, least, top, shards", [(3, 10, 2000, 2), (4, 5, 25, 3), (2, 3, 10, 1), (3, 4, 50, 6)])
def test_equals_a_plain_count(spark, rows, longest, least, top, shards):
    docs = spark.createDataFrame(rows, SCHEMA)
    got = collocations.collocations(docs, longest, least, top, shards, places=1 << 14)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, longest, least, top)


def test_a_crowded_table_changes_nothing(spark, rows):
    """With 16 places nearly every phrase joins in too early."""
    got = collocations.collocations(spark.createDataFrame(rows, SCHEMA), 3, 5, places=16)
    assert sorted(tuple(r) for r in got.collect()) == plain(rows, 3, 5, 2000)


def test_texts_without_phrases(spark):
    assert collocations.collocations(spark.createDataFrame([], SCHEMA)).count() == 0
    assert collocations.collocations(spark.createDataFrame([("a b", "en", 1, "", "")], SCHEMA)).count() == 0


def test_phrase_keys_are_those_of_spark(spark):
    pairs = [(1, -5), (2**63 - 1, -2**63), (0, 0), (123456789, 987654321)]
    want = [r[0] for r in spark.createDataFrame(pairs, "a long, b long").select(F.xxhash64("a", "b")).collect()]
    head, tail = (np.array(x, dtype=np.int64).view(np.uint64) for x in zip(*pairs))
    assert collocations.pair_key(head, tail).view(np.int64).tolist() == want
