import pytest

from tessera.operators import graph as ops
from tessera.plans import graph as plans
from tests.oracle import assert_rows_equal, duckdb_rows, spark_rows


def _edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


def test_small_graph_rounds(spark):
    edges = _edges(spark, [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A")])
    one = {r.node: r.rank for r in ops.pagerank(edges, 1).collect()}
    assert one == pytest.approx({"A": 1.0, "B": 0.575, "C": 1.425})
    two = {r.node: r.rank for r in ops.pagerank(edges, 2).collect()}
    assert two == pytest.approx({"A": 1.36125, "B": 0.575, "C": 1.06375})
    ten = {r.node: r.rank for r in ops.pagerank(edges, 10).collect()}
    assert ten == pytest.approx({"A": 1.166739176, "B": 0.643249412, "C": 1.190011412}, rel=1e-8)


def test_vanishing_nodes(spark):
    edges = _edges(spark, [("A", "B"), ("A", "B"), ("B", "C")]).distinct()
    assert {r.node: r.rank for r in ops.pagerank(edges, 1).collect()} == pytest.approx({"B": 1.0, "C": 1.0})
    assert {r.node: r.rank for r in ops.pagerank(edges, 2).collect()} == pytest.approx({"C": 1.0})
    assert ops.pagerank(edges, 3).count() == 0


def test_parse_links_dirty_lines(spark):
    lines = spark.createDataFrame(
        [("f", 0, "a\tb 3"), ("f", 1, "  a   b  "), ("f", 2, "# c d"), ("f", 3, ""), ("f", 4, "solo"),
         ("f", 5, "#x y"), ("f", 6, "x #y")],
        "file_path string, byte_offset long, line string")
    good, bad = ops.parse_links(lines)
    assert sorted(spark_rows(good)) == [("f", 0, "a", "b"), ("f", 1, "a", "b"), ("f", 6, "x", "#y")]
    assert sorted((r.byte_offset, r.reason) for r in bad.collect()) == [
        (2, "comment"), (3, "empty"), (4, "one_field"), (5, "comment")]


@pytest.mark.parametrize("query,sql", [
    ("parse_link_lines", "PARSED_LINKS_SQL"),
    ("distinct_links", "DISTINCT_LINKS_SQL"),
    ("link_adjacency", "ADJACENCY_SQL"),
    ("link_degree_profile", "DEGREE_PROFILE_SQL"),
    ("pagerank_first_round", "PAGERANK_FIRST_ROUND_SQL"),
    ("pagerank_job", "PAGERANK_SQL"),
    ("pagerank_top_nodes", "PAGERANK_TOP_NODES_SQL"),
    ("pagerank_mass_leak", "PAGERANK_MASS_LEAK_SQL"),
])
def test_graph_queries_match_sql(spark, sf, query, sql):
    got = spark_rows(getattr(plans, query)(spark, sf))
    assert_rows_equal(got, duckdb_rows(getattr(plans, sql), sf), rel=1e-9)


def test_pagerank_survives_repartitioning(spark, sf):
    edges = plans._edges(spark, sf)
    a = spark_rows(ops.pagerank(edges.repartition(3), 4))
    b = spark_rows(ops.pagerank(edges.repartition(11), 4))
    assert_rows_equal(a, b, rel=1e-12)


def _python_pagerank(edges, rounds, d=0.85):
    edges = sorted(set(edges))
    out = {}
    for s, t in edges:
        out.setdefault(s, []).append(t)
    ranks = {s: 1.0 for s in out}
    for _ in range(rounds):
        got = {}
        for s, r in ranks.items():
            for t in out.get(s, []):
                got[t] = got.get(t, 0.0) + r / len(out[s])
        ranks = {n: (1 - d) + d * v for n, v in got.items()}
    return ranks


def test_hub_source_is_salted_and_exact(spark):
    edges = [("hub", f"n{i}") for i in range(1500)] + [(f"n{i}", "hub") for i in range(0, 1500, 3)]
    edges += [(f"n{i}", f"n{(i * 7) % 1500}") for i in range(1500)]
    df = _edges(spark, edges).distinct()
    links = ops.weighted_links(df)
    assert links.hot == ["hub"]
    assert links.table.filter("src = 'hub'").select("salt").distinct().count() > 1
    got = {r.node: r.rank for r in ops.pagerank(df, 4).collect()}
    assert got == pytest.approx(_python_pagerank(edges, 4), rel=1e-9)


def test_rejected_link_lines_match_sql(spark, odd):
    assert_rows_equal(spark_rows(plans.rejected_link_lines(spark, odd)), duckdb_rows(plans.REJECTED_LINK_LINES_SQL, odd))


def test_rank_totals_follow_python(spark):
    edges = [("A", "B"), ("A", "C"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "A")]
    totals = {r["round"]: (r.n_nodes, r.total_rank) for r in ops.rank_totals(_edges(spark, edges), 4).collect()}
    assert totals[0] == (4, 4.0)
    for k in range(1, 5):
        ranks = _python_pagerank(edges, k)
        assert totals[k][0] == len(ranks) and totals[k][1] == pytest.approx(sum(ranks.values()), rel=1e-12)


@pytest.mark.parametrize("folder", ["sf", "odd"])
def test_reciprocity_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_rows_equal(spark_rows(plans.link_reciprocity(spark, path)), duckdb_rows(plans.LINK_RECIPROCITY_SQL, path))


def test_components_of_a_long_chain_and_loose_pairs(spark):
    from tessera.operators.graph import connected_components

    links = [(f"n{i:03}", f"n{i + 1:03}") for i in range(60)] + [("z2", "z1"), ("z1", "z1"), ("y", "y")]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a string, b string")).collect()}
    assert got == {f"n{i:03}": "n000" for i in range(61)} | {"z1": "z1", "z2": "z1"}
