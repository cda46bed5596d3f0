"""Property tests of shared rules against plain-Python statements of them."""

import math
import re
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tessera.operators import sampling, text


@given(st.dictionaries(st.integers(0, 5), st.integers(0, 500), min_size=1, max_size=4),
       st.sampled_from([0.1, 0.2, 0.3, 0.5, 0.7]))
def test_quotas_are_largest_remainder(counts, fraction):
    quotas = sampling.stratified_quotas(counts, fraction)
    n = sum(counts.values())
    test = math.ceil(Fraction(str(fraction)) * n) if n else 0
    assert sum(quotas.values()) == test
    for c, k in counts.items():
        exact = Fraction(test * k, n) if n else 0
        assert math.floor(exact) <= quotas[c] <= math.ceil(exact) and quotas[c] <= k
    if n:
        extra = sorted((c for c in counts if quotas[c] > (test * counts[c]) // n),
                       key=lambda c: (-((test * counts[c]) % n), c))
        ranked = sorted(counts, key=lambda c: (-((test * counts[c]) % n), c))
        assert extra == ranked[:len(extra)]


WORD_CHARS = st.sampled_from(["a", "B", "\u00e9", ",", ".", "\u00a0", "\u2003", "x", "1"])
PIECE = st.lists(WORD_CHARS, min_size=1, max_size=4).map("".join)
GAP = st.sampled_from([" ", "\t", "  ", " \t ", "\t\t"])
LINE = st.tuples(st.booleans(), st.lists(PIECE, max_size=6), st.booleans(), GAP).map(
    lambda t: (t[3] if t[0] else "") + t[3].join(t[1]) + (t[3] if t[2] else ""))


def _tokens_by_rule(path, line):
    doc = path.rsplit("/", 1)[-1]
    return [(doc, i, w) for i, w in enumerate(re.split("[ \t]+", line)) if w != ""]


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(LINE, min_size=1, max_size=30))
def test_tokens_follow_the_rule(spark, lines):
    rows = [(f"/d{i % 3}/f{i % 2}.txt", i, line) for i, line in enumerate(lines)]
    df = spark.createDataFrame(rows, "file_path string, byte_offset long, line string")
    got = sorted((r.byte_offset, r.doc, r.pos, r.word) for r in text.tokenize(df).collect())
    want = sorted((off, *t) for path, off, line in rows for t in _tokens_by_rule(path, line))
    assert got == want


def test_results_do_not_depend_on_partitioning(spark, odd):
    from tessera.operators import graph, ratings, records
    from tests.oracle import assert_rows_equal, spark_rows

    def both(build, table):
        df = spark.read.parquet(f"{odd}/{table}.parquet")
        return spark_rows(build(df.repartition(1))), spark_rows(build(df.repartition(13)))

    for a, b in [
        both(lambda d: text.inverted_index(text.tokenize(d)), "text_lines"),
        both(lambda d: graph.degree_profile(graph.parse_links(d)[0].select("src", "dst").distinct()), "link_lines"),
        both(lambda d: records.change_outcomes(spark.read.parquet(f"{odd}/books.parquet"), d)
             .select("change_seq", "op", "outcome"), "book_changes"),
        both(lambda d: ratings.genre_summary(ratings.split_valid(d)[0], spark.read.parquet(f"{odd}/movies.parquet")),
             "ratings"),
    ]:
        assert_rows_equal(a, b, rel=1e-12)
