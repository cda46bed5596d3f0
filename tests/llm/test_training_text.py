"""Operators for training text against brute force on small invented rows, odd ones included."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tessera.llm import decontaminate, license_scan, line_dedup, lm_scoring, quality_rules, simhash_dedup, source_mix, token_files, url_rules
from tessera.llm.tool_calls import linked_calls
from tessera.operators.graph import connected_components
from tessera.runtime import fresh_path

SCHEMA = "doc_id long, text string, lang string, source string, size string, passes string, row string"
WORDS = [f"w{i}x" for i in range(400)]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: ordinary, copied, near-copied, empty, blank, null, very long, repeated rows."""
    rng = random.Random(5)
    texts = [sentence(rng, rng.randint(3, 120)) for _ in range(60)]
    texts += [texts[0], texts[1] + " tail", "", "   \n\t", None, "É " * 3000, sentence(rng, 30000)]
    out = [(i, t, "en", None if i % 9 == 0 else f"s{i % 3}", "x", "y", "z") for i, t in enumerate(texts)]
    return out + [out[3], (None, texts[5], None, None, None, None, None), (None, None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_fingerprints_and_groups(docs, empty, rows):
    got = simhash_dedup.near_duplicates(docs, 3).collect()
    assert len(got) == len(rows)
    prints = {simhash_dedup.fingerprint((r[1] or "").encode(), 3) for r in rows}
    assert {r["fp"] % 2**64 for r in got} == prints
    for a in got:
        for b in got:
            if ((a["fp"] ^ b["fp"]) % 2**64).bit_count() <= 3:
                assert a["component"] == b["component"]
    kept = simhash_dedup.keep_one_each(docs, 3)
    assert kept.columns == docs.columns
    assert kept.count() == len({r["component"] for r in got})
    assert simhash_dedup.near_duplicates(empty, 3).count() == 0


def test_long_index_lists_link_the_same_groups(spark):
    rng = random.Random(1)
    prints = [rng.getrandbits(64) for _ in range(30)]
    for p in list(prints):
        prints += [p ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(5)]
    nodes = spark.createDataFrame([(p - 2**64 if p >> 63 else p,) for p in set(prints)], "fp long")
    groups = lambda n: {tuple(r) for r in connected_components(simhash_dedup.links(nodes, 3, long_list=n)).collect()}
    assert groups(2) == groups(20_000) and groups(2)


def test_quality_measures(docs, empty, rows):
    got = quality_rules.judge(docs).collect()
    assert len(got) == len(rows)
    by_id = {r["doc_id"]: r for r in got if r["doc_id"] is not None}
    for doc_id, text, *_ in rows:
        if doc_id is None:
            continue
        words = (text or "").encode().split()
        windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(windows)
        covered = {j for i, w in enumerate(windows) if seen[w] > 1 for j in range(i, i + 5)}
        assert (by_id[doc_id]["n_words"], by_id[doc_id]["n_repeat_words"]) == (len(words), len(covered))
        assert by_id[doc_id]["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words))
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert quality_rules.judge(empty).count() == 0


def test_token_files_round_trip(docs, empty, rows):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    plain = Tokenizer.from_file(path)
    got = token_files.with_checksums(token_files.token_table(docs, path, 1)).orderBy("start").collect()
    ids = {r[0]: plain.encode(r[1] or "", add_special_tokens=False).ids + [1] for r in rows if r[0] is not None}
    place = 0
    for r in got:
        assert r["start"] == place
        place += r["n_tokens"]
        if r["doc_id"] is not None:
            assert r["ids_crc32"] == zlib.crc32(np.array(ids[r["doc_id"]], dtype="<u4").tobytes())
    known = [r["doc_id"] for r in got if r["doc_id"] is not None]
    assert known == sorted(known) and len(got) == len(rows)
    assert token_files.token_table(empty, path, 1).count() == 0


def test_token_files_can_be_read_selectively(spark, docs):
    """Ids are dictionary or delta encoded, row groups and pages are bounded, and every page is indexed."""
    path = fresh_path(spark, "token-files")
    token_files.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), 1, keep=("lang",))
    files = [os.path.join(path, f) for f in os.listdir(path) if f.endswith(".parquet")]
    for file in files:
        meta = pq.ParquetFile(file).metadata
        for group in (meta.row_group(i) for i in range(meta.num_row_groups)):
            columns = {group.column(i).path_in_schema: group.column(i) for i in range(group.num_columns)}
            ids = next(c for name, c in columns.items() if name.startswith("tokens"))
            assert {"RLE_DICTIONARY", "PLAIN_DICTIONARY", "DELTA_BINARY_PACKED"} & set(ids.encodings)
            assert group.total_byte_size <= 2 * token_files.ROW_GROUP_BYTES
            assert all(c.has_offset_index and c.has_column_index for c in columns.values())
    plan = spark.read.parquet(path).select("doc_id", "n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "tokens:array" not in plan


def test_model_beats_the_base_on_held_out_texts(spark, empty):
    rng = random.Random(2)
    follows = {w: rng.choices(WORDS, k=3) for w in WORDS}

    def chain():
        words = [rng.choice(WORDS)]
        while len(words) < 60:
            words.append(rng.choice(follows[words[-1]]))
        return " ".join(words)

    table = spark.createDataFrame([(i, chain()) for i in range(400)] + [(400, None)], "doc_id long, text string")
    scored = lm_scoring.score(table, table["doc_id"] % 5 != 0).collect()
    held = [r for r in scored if not r["trained"]]
    assert len(scored) == 401 and sum(r["score"] for r in held) > 0.7 * sum(r["base_score"] for r in held)
    # After "a" come "b" and "c" in the training texts, never "zz".
    tiny = spark.createDataFrame([(i, "a b") for i in range(40)] + [(i, "a c") for i in range(40, 80)] + [
        (100, "a"), (101, "a a"), (102, "a b"), (103, "a c"), (104, "a zz"), (105, None)], "doc_id long, text string")
    p = {r["doc_id"]: 10 ** r["score"] for r in lm_scoring.score(tiny, tiny["doc_id"] < 80).collect()}
    assert p[102] > 20 * p[104] and all(0 < x < 1 for x in p.values())
    assert lm_scoring.score(empty, empty["doc_id"] > 0).count() == 0


def test_leaks_are_found_where_they_stand(spark, empty):
    rng = random.Random(3)
    items = [(i, sentence(rng, 20 + i)) for i in range(10)] + [(90, "too short"), (91, None)]
    texts = [(i, f"{sentence(rng, 30)}\n{items[i][1].upper()}, {sentence(rng, 10)}") for i in range(10)]
    texts += [(20 + i, sentence(rng, 80)) for i in range(10)] + [(None, None), (40, ""), (41, items[2][1])]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {(r["doc_id"], r["item_id"], r["first_word"]) for r in decontaminate.matches(docs, bench).collect()}
    assert got == {(i, i, 30) for i in range(10)} | {(41, 2, 0)}
    assert decontaminate.without_leaks(docs, bench).count() == 12
    assert decontaminate.without_leaks(empty, bench).count() == 0


def test_repeated_passages_are_cut_once(spark, empty):
    rng = random.Random(4)
    passage = sentence(rng, 60)
    own = [(sentence(rng, 20), sentence(rng, 20)) for _ in range(5)]
    docs = spark.createDataFrame([(i, f"{a}\n{passage}\n{b}") for i, (a, b) in enumerate(own)] + [(9, None), (10, ""), (11, "x")],
                                 "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(docs).collect()}
    assert got[0] == f"{own[0][0]}\n{passage}\n{own[0][1]}"
    assert all(got[i] == f"{own[i][0]}\n{own[i][1]}" for i in range(1, 5))
    assert (got[9], got[10], got[11]) == (None, "", "x")
    assert line_dedup.without_repeats(empty).count() == 0


def _without_repeated_lines(texts):
    """Texts, in order, without the lines that a repeated run of three lines covers."""
    seen, out = set(), []
    for text in texts:
        lines = text.split("\n")
        covered, new = set(), []
        for i in range(len(lines) - 2):
            run = tuple(lines[i:i + 3])
            if run in seen:
                covered |= {i, i + 1, i + 2}
            seen.add(run)
        out.append("\n".join(x for i, x in enumerate(lines) if i not in covered))
    return out


@pytest.mark.parametrize("length", [5, 9, 16, 17, 25, 30, 45, 100])
def test_three_equal_lines_are_cut_whole(spark, length):
    """Passages of three to five lines of one length, at random places in 60 texts."""
    rng = random.Random(length)
    own = lambda n: " ".join(f"o{rng.getrandbits(60)}" for _ in range(n))
    passages = [[own(length) for _ in range(rng.randint(3, 5))] for _ in range(6)]
    texts = []
    for i in range(60):
        lines = [own(rng.randint(3, 60)) for _ in range(6)]
        at = rng.randint(0, 6)
        texts.append("\n".join(lines[:at] + passages[i % 6] + lines[at:]))
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in line_dedup.without_repeats(docs).collect()}
    assert [got[i].rstrip("\n") for i in range(60)] == [t.rstrip("\n") for t in _without_repeated_lines(texts)]


def test_passages_within_lines_are_found_at_any_offset(spark):
    """Passages of 51 words that start at word 0, 1, 2, ... of one long line, between words of their own."""
    rng = random.Random(6)
    passages = [[f"p{i}n{rng.randrange(10**6)}" for _ in range(51)] for i in range(8)]
    own = lambda n: [f"o{rng.getrandbits(60)}" for _ in range(n)]
    lines = [(own(n), passages[n % 8], own(40 - n)) for n in range(40)]
    docs = spark.createDataFrame([(i, " ".join(a + p + b)) for i, (a, p, b) in enumerate(lines)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"].split() for r in line_dedup.without_repeats(docs).collect()}
    for i, (a, p, b) in enumerate(lines):
        left = [w for w in got[i] if w in set(p)]
        assert [w for w in got[i] if w not in set(p)] == a + b
        assert left == p if i < 8 else len(left) <= 27


def test_short_phrases_stay(spark):
    """A phrase of 23 words within long lines is no repeated passage."""
    rng = random.Random(7)
    own = lambda n: " ".join(f"o{rng.getrandbits(60)}" for _ in range(n))
    phrase = own(23)
    texts = [f"{own(n)} {phrase} {own(30)}" for n in range(1, 30)]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    assert {r["text"] for r in line_dedup.without_repeats(docs).collect()} == set(texts)


def test_mix_meets_targets_within_limits(spark, docs, empty, rows):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 10)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in source_mix.targets(sizes).collect()}
    left = 2110 - 300 - 30
    assert got == pytest.approx({"a": 300, None: 30, "b": left * 2 / 3, "c": left / 3})
    mixed = source_mix.mix(docs).collect()
    assert len(mixed) == len(rows) and all(0 <= r["passes"] <= 3 for r in mixed)
    assert sum(r["size"] * r["passes"] for r in mixed) <= sum(r["size"] for r in mixed)
    assert sorted(map(str, mixed)) == sorted(map(str, source_mix.mix(docs.repartition(5)).collect()))
    assert source_mix.mixed_rows(docs).columns == docs.columns
    assert source_mix.mix(empty).count() == 0


def test_longest_url_rule_decides(spark):
    pages = spark.createDataFrame(enumerate([
        "http://A.x.NET/en/1", "http://x.net/en", "http://net", "http://fonet/", "ftp://a.x.net/de?q=://b", None, "no address"]),
        "page_id long, url string")
    got = {r["page_id"]: (r["host"], r["rule"], r["verdict"]) for r in url_rules.judge(
        pages, {"net/": "block", "x.net/en/": "allow"}).collect()}
    assert got == {0: ("a.x.net", "x.net/en/", "allow"), 1: ("x.net", "net/", "block"), 2: ("net", None, "allow"), 3: ("fonet", None, "allow"),
                   4: ("a.x.net", "net/", "block"), 5: ("", None, "allow"), 6: ("", None, "allow")}


def test_licence_phrases_and_suppression(spark):
    docs = spark.createDataFrame(enumerate([
        "x MIT License, MIT-license!", "Licensed under CC BY-NC 4.0.", "under the GNU General Public License, version 3.", None, "nothing"]),
        "doc_id long, text string")
    got = {r["doc_id"]: (r["n_base"], r["first_word"], r["last_word"], r["base_labels"], r["labels"]) for r in license_scan.scan(docs).collect()}
    assert got == {0: (2, 1, 3, "mit", "mit"), 1: (1, 2, 2, "cc-by", "cc-by,cc-by-nc-4.0"), 2: (1, 2, 2, "gpl", "gpl,gpl-3.0"),
                   3: (0, None, None, "", ""), 4: (0, None, None, "", "")}


def test_licence_identifiers_addresses_and_bodies(spark):
    """Notices that don't spell out a licence's name."""
    notices = {
        "under GPLv3.": "gpl-3.0", "LGPLv2.1+": "lgpl-2.1", "AGPL3": "agpl-3.0", "SPDX-License-Identifier: MIT": "mit",
        "SPDX-License-Identifier: Apache-2.0": "apache-2.0", "SPDX-License-Identifier: (MIT OR GPL-2.0-or-later)": "gpl-2.0,mit",
        "see https://creativecommons.org/licenses/by/4.0/": "cc-by-4.0", "https://opensource.org/licenses/BSD-3-Clause": "bsd-3-clause",
        "Permission is hereby granted, free of charge": "mit", "Redistribution and use in source and binary forms": "bsd",
        "GNU Affero General Public License as published by the Free Software Foundation, either version 3 of it": "agpl-3.0",
        "Redistribution of goods, and use of permits by committee": ""}
    docs = spark.createDataFrame(enumerate(notices), "doc_id long, text string")
    assert {r["text"]: r["labels"] for r in license_scan.scan(docs).collect()} == notices


def test_tool_calls_are_ordered_and_checked(spark):
    """The calls are made up for the test."""
    calls = spark.createDataFrame([
        (1, "a", 0, "add", '{"y": 2, "x": 1}', None), (1, "b", 2, "add", '{"x": "1", "y": 2}', "a"), (1, "c", 4, "add", '{"x": 1}', "b"),
        (1, "d", 6, "none", "{}", "c"), (1, "e", 8, "add", "[1]", "f"), (1, "f", 9, "add", '{"x": 1, "y": 2}', "e"), (1, None, 1, "add", "{}", None)],
        "conv_id long, call_id string, turn int, name string, arguments string, after string")
    results = spark.createDataFrame([(1, x, 1, "ok") for x in "abcde"] + [(1, "a", 5, "late")], "conv_id long, call_id string, turn int, content string")
    schemas = spark.createDataFrame([("add", "x", "integer", True), ("add", "y", "integer", True)], "name string, parameter string, type string, required boolean")
    got = {r["call_id"]: r for r in linked_calls(calls, results, schemas).collect()}
    assert {k: (r["level"], r["problem"]) for k, r in got.items()} == {
        "a": (0, None), "b": (1, "wrong_type"), "c": (2, "missing_argument"), "d": (3, "unknown_tool"), "e": (None, "not_an_object"), "f": (None, "cycle")}
    assert got["a"]["json"] == '{"arguments":{"x":1,"y":2},"id":"a","name":"add","result":"ok"}'
