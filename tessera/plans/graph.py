"""Link-graph queries over ``link_lines`` (``file_path, byte_offset, line``: 'SRC DST' per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import graph as ops
from tessera.sources.tables import read_table


def _links(spark: SparkSession, folder: str) -> DataFrame:
    good, _ = ops.parse_links(read_table(spark, folder, "link_lines"))
    return good


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return _links(spark, folder).select("src", "dst").distinct()


def parse_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, byte_offset, src, dst``: one row per valid link line, repeats kept."""
    return _links(spark, folder)


def rejected_link_lines(spark: SparkSession, folder: str) -> DataFrame:
    """``file_path, byte_offset, line, reason`` of lines that are not links."""
    _, bad = ops.parse_links(read_table(spark, folder, "link_lines"))
    return bad


def distinct_links(spark: SparkSession, folder: str) -> DataFrame:
    return ops.distinct_links(_links(spark, folder))


def link_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return ops.adjacency(_edges(spark, folder))


def link_degree_profile(spark: SparkSession, folder: str) -> DataFrame:
    return ops.degree_profile(_edges(spark, folder))


def link_reciprocity(spark: SparkSession, folder: str) -> DataFrame:
    """``src, out_degree, reciprocated, share`` of every page with a distinct link."""
    return ops.reciprocity(_edges(spark, folder))


def pagerank_first_round(spark: SparkSession, folder: str) -> DataFrame:
    """``node, received, rank`` after one round."""
    links = ops.weighted_links(_edges(spark, folder))
    return ops.rank_round(links, ops.initial_ranks(links), 0.85)


def pagerank_job(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    return ops.pagerank(_edges(spark, folder), iterations)


def pagerank_mass_leak(spark: SparkSession, folder: str, iterations: int = 10) -> DataFrame:
    """``round, n_nodes, total_rank`` of the damped variant, rounds 0..10."""
    return ops.rank_totals(_edges(spark, folder), iterations)


def pagerank_top_nodes(spark: SparkSession, folder: str, n: int = 100) -> DataFrame:
    return ops.top_ranked(ops.pagerank(_edges(spark, folder), 10), n)


LINKS_SQL = """
WITH fields AS (
    SELECT file_path, byte_offset, regexp_extract_all(line, '[^ \t]+') AS f FROM link_lines
)
SELECT file_path, byte_offset, f[1] AS src, f[2] AS dst
FROM fields WHERE len(f) >= 2 AND NOT starts_with(f[1], '#')
"""

PARSED_LINKS_SQL = LINKS_SQL

REJECTED_LINK_LINES_SQL = """
WITH fields AS (
    SELECT file_path, byte_offset, line, regexp_extract_all(line, '[^ 	]+') AS f FROM link_lines
)
SELECT file_path, byte_offset, line,
       CASE WHEN len(f) = 0 THEN 'empty' WHEN starts_with(f[1], '#') THEN 'comment' ELSE 'one_field' END AS reason
FROM fields WHERE len(f) < 2 OR starts_with(f[1], '#')
"""

DISTINCT_LINKS_SQL = f"""
WITH links AS ({LINKS_SQL})
SELECT src, dst, count(*)::BIGINT AS n_lines FROM links GROUP BY src, dst
"""

ADJACENCY_SQL = f"""
WITH edges AS (SELECT DISTINCT src, dst FROM ({LINKS_SQL}))
SELECT src, count(*)::BIGINT AS out_degree, list_sort(list(dst)) AS neighbors
FROM edges GROUP BY src
"""

DEGREE_PROFILE_SQL = f"""
WITH edges AS (SELECT DISTINCT src, dst FROM ({LINKS_SQL})),
sides AS (SELECT src AS node, 1 AS o, 0 AS i FROM edges UNION ALL SELECT dst, 0, 1 FROM edges)
SELECT node, sum(o)::BIGINT AS out_degree, sum(i)::BIGINT AS in_degree FROM sides GROUP BY node
"""


LINK_RECIPROCITY_SQL = f"""
WITH edges AS (SELECT DISTINCT src, dst FROM ({LINKS_SQL}))
SELECT e.src, count(*)::BIGINT AS out_degree, count(r.src)::BIGINT AS reciprocated, count(r.src) / count(*) AS share
FROM edges e LEFT JOIN edges r ON r.src = e.dst AND r.dst = e.src
GROUP BY e.src
"""


def _ranks_sql(rounds: int) -> str:
    """Unrolled rounds of the PageRank variant, one CTE per round, ending in ``r{rounds}``."""
    parts = [
        f"edges AS (SELECT DISTINCT src, dst FROM ({LINKS_SQL}))",
        "deg AS (SELECT src, count(*) AS d FROM edges GROUP BY src)",
        "links AS (SELECT e.src, e.dst, g.d FROM edges e JOIN deg g USING (src))",
        "r0 AS (SELECT src AS node, 1.0::DOUBLE AS rank, NULL::DOUBLE AS received FROM deg)",
    ]
    for i in range(1, rounds + 1):
        parts.append(
            f"r{i} AS (SELECT node, 0.15 + 0.85 * received AS rank, received FROM ("
            f"SELECT l.dst AS node, sum(r.rank / l.d) AS received "
            f"FROM links l JOIN r{i - 1} r ON l.src = r.node GROUP BY l.dst))"
        )
    return "WITH " + ",\n".join(parts)


PAGERANK_FIRST_ROUND_SQL = _ranks_sql(1) + "\nSELECT node, received, rank FROM r1"

PAGERANK_SQL = _ranks_sql(10) + "\nSELECT node, rank FROM r10"

PAGERANK_TOP_NODES_SQL = (
    _ranks_sql(10)
    + "\nSELECT CAST(row_number() OVER (ORDER BY rank DESC, node) AS INTEGER) AS position, node, rank"
    " FROM r10 ORDER BY rank DESC, node LIMIT 100"
)

PAGERANK_MASS_LEAK_SQL = _ranks_sql(10) + "\n" + "\nUNION ALL\n".join(
    f"SELECT CAST({i} AS INTEGER) AS round, count(*)::BIGINT AS n_nodes, coalesce(sum(rank), 0.0) AS total_rank FROM r{i}"
    for i in range(11)
)


def link_islands(spark: SparkSession, folder: str) -> DataFrame:
    """``node, island, n_pages``: pages joined by links in either direction, named by the
    smallest page of their island."""
    edges = _edges(spark, folder)
    nodes = edges.select(F.col("src").alias("node")).unionByName(edges.select(F.col("dst").alias("node"))).distinct()
    placed = nodes.join(ops.connected_components(edges, "src", "dst"), "node", "left").select(
        "node", F.coalesce("component", "node").alias("island"))
    return placed.join(placed.groupBy("island").agg(F.count(F.lit(1)).alias("n_pages")), "island").select("node", "island", "n_pages")


def click_depth_job(spark: SparkSession, folder: str, start: str | None = None) -> DataFrame:
    """``node, clicks``: how many clicks each page is away from the page ``start``, null if out of reach.
    By default that is the page with links to the most other pages."""
    return ops.click_depths(_links(spark, folder), start)


CLICK_DEPTH_SQL = f"""
WITH RECURSIVE edges AS (SELECT DISTINCT src, dst FROM ({LINKS_SQL})),
nodes AS (SELECT node, sum(o) AS o FROM (SELECT src AS node, (src <> dst)::INTEGER AS o FROM edges UNION ALL SELECT dst, 0 FROM edges)
          GROUP BY node),
depth(node, clicks) USING KEY (node) AS (
    SELECT * FROM (SELECT node, 0 AS clicks FROM nodes ORDER BY o DESC, node LIMIT 1)
    UNION
    SELECT DISTINCT e.dst, d.clicks + 1 FROM depth d JOIN edges e ON e.src = d.node
    WHERE e.dst NOT IN (SELECT node FROM recurring.depth))
SELECT node, clicks FROM nodes LEFT JOIN depth USING (node)
"""
