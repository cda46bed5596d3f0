"""The corpus pipeline on made-up texts with planted faults, and columns of any name through every operator."""

import random

import pytest

import corpus_pipeline
from tessera.llm import collocations, decontaminate, license_scan, line_dedup, quality_rules, simhash_dedup, source_mix

#: Names that operators might use for themselves.
ODD_NAMES = ["rows", "_row", "_key", "_words", "row", "at", "key", "0", "window", "n", "a b"]
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, " + ", ".join(f"`{c}` string" for c in ODD_NAMES)
WORDS = [f"word{i}" for i in range(3000)]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def planted(spark, tmp_path_factory):
    """A folder with 300 clean texts, 10 copies, 10 texts of symbols, and 10 with a benchmark item."""
    rng, folder = random.Random(12), str(tmp_path_factory.mktemp("corpus"))
    items = [(i, sentence(rng, 40)) for i in range(10)]
    texts = [sentence(rng, rng.randint(60, 120)) for _ in range(300)]
    texts += texts[:10] + ["# $ % & | " * 20 + sentence(rng, 3) for _ in range(10)] + [f"{sentence(rng, 30)} {t} {sentence(rng, 30)}" for _, t in items]
    rows = [(i, t, "en", "s", len(t), *(f"{c}{i}" for c in ODD_NAMES)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def test_faults_are_gone_and_clean_texts_stay(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, kept, planted)
        assert kept.columns == docs.columns
    assert {r["doc_id"] for r in kept.collect()} == set(range(300))
    got = corpus_pipeline.run(spark, planted).collect()
    # The mix takes whole texts until the words of the source are used up.
    assert {r["doc_id"] for r in got} <= set(range(300)) and len(got) >= 290
    assert all(len(r["tokens"]) == r["n_tokens"] for r in got)


def test_columns_of_any_name_come_back(spark, planted):
    docs = spark.read.parquet(f"{planted}/documents.parquet")
    items = spark.read.parquet(f"{planted}/benchmark.parquet")
    want = {r["doc_id"]: tuple(r[c] for c in ODD_NAMES) for r in docs.collect()}
    results = [line_dedup.without_repeats(docs), simhash_dedup.keep_one_each(docs, 3), decontaminate.without_leaks(docs, items),
               source_mix.mix(docs), source_mix.mixed_rows(docs), license_scan.scan(docs), quality_rules.keep_good(docs)]
    for result in results:
        rows = result.collect()
        assert rows and all(tuple(r[c] for c in ODD_NAMES) == want[r["doc_id"]] for r in rows)


def test_empty_documents(spark, planted):
    empty = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, empty, planted).count() == 0
    assert collocations.collocations(empty, places=16).count() == 0
