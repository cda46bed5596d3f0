"""Link-graph operators and the damped, unnormalised PageRank variant.

PageRank semantics kept on purpose (a textbook PageRank gives different numbers):

* edges are de-duplicated; self-links stay;
* round 0 gives rank 1.0 to every node with an out-edge;
* each round a node with rank r sends r / out_degree along each of its edges, and only nodes
  that receive something get a new rank ``(1 - d) + d * received``;
* nodes with no out-edge send nothing and nodes that receive nothing drop out, so mass leaks
  and an acyclic graph ends up empty; there is no normalisation and no convergence test.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.runtime import cut_lineage, fresh_path

FIELD = "[^ \t]+"


def parse_links(lines: DataFrame, line: str = "line",
                keep: tuple[str, ...] = ("file_path", "byte_offset")) -> tuple[DataFrame, DataFrame]:
    """Split link lines into ``(keep..., src, dst)`` rows and rejected ``(keep..., line, reason)``.

    Fields are runs of characters other than space and tab.  A line is a link if it has at
    least two fields and the first does not start with '#'; further fields are ignored.
    """
    fields = lines.select(*keep, F.col(line).alias("line"),
                          F.regexp_extract_all(F.col(line), F.lit(FIELD), 0).alias("f"))
    n = F.size("f")
    reason = (
        F.when(n == 0, F.lit("empty"))
        .when(F.get("f", 0).startswith("#"), F.lit("comment"))
        .when(n < 2, F.lit("one_field"))
    )
    tagged = fields.withColumn("reason", reason)
    good = tagged.filter(F.col("reason").isNull()).select(
        *keep, F.get("f", 0).alias("src"), F.get("f", 1).alias("dst"))
    bad = tagged.filter(F.col("reason").isNotNull()).select(*keep, "line", "reason")
    return good, bad


def distinct_links(links: DataFrame) -> DataFrame:
    """``src, dst, n_lines``: each distinct link with the number of lines that gave it."""
    return links.groupBy("src", "dst").agg(F.count(F.lit(1)).alias("n_lines"))


def adjacency(edges: DataFrame) -> DataFrame:
    """``src, out_degree, neighbors``: each source's distinct targets in binary order."""
    return edges.groupBy("src").agg(
        F.count(F.lit(1)).alias("out_degree"),
        F.array_sort(F.collect_list("dst")).alias("neighbors"),
    )


def degree_profile(edges: DataFrame) -> DataFrame:
    """``node, out_degree, in_degree`` of every node touching a distinct edge.

    One union and one aggregation (combined map-side), instead of two aggregations and a full
    outer join; a page that receives a large share of all links costs one row per map task.
    """
    out_side = edges.select(F.col("src").alias("node"), F.lit(1).alias("o"), F.lit(0).alias("i"))
    in_side = edges.select(F.col("dst").alias("node"), F.lit(0).alias("o"), F.lit(1).alias("i"))
    return out_side.unionByName(in_side).groupBy("node").agg(
        F.sum("o").cast("long").alias("out_degree"), F.sum("i").cast("long").alias("in_degree"))


@dataclass
class Links:
    """Flat weighted links ``src, dst, out_degree, salt`` and the salted (hot) sources.

    A source whose out-degree exceeds a share of all edges is split over ``salts`` sub-keys by
    a hash of the target, so a page linking to a large share of the graph is spread over
    several tasks; only those few sources' ranks are replicated per sub-key.
    """

    table: DataFrame
    hot: list
    salts: int


def reciprocity(edges: DataFrame) -> DataFrame:
    """``src, out_degree, reciprocated, share``: how many of each page's distinct links are
    answered by a link back.  One join of the edges with their reverses on the full pair, so
    a page with many links is spread by its targets rather than sent to one task."""
    pairs = edges.select("src", "dst").distinct()
    back = pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst"), F.lit(1).alias("back"))
    joined = pairs.join(back, ["src", "dst"], "left")
    return joined.groupBy("src").agg(
        F.count(F.lit(1)).alias("out_degree"), F.count("back").alias("reciprocated")).withColumn(
        "share", F.col("reciprocated") / F.col("out_degree"))


def weighted_links(edges: DataFrame, salts: int = 16) -> Links:
    """Distinct ``edges`` with each source's out-degree, hash-partitioned by (src, salt).

    Out-degrees are one aggregation combined map-side.  Sources above
    max(edges / (4 x partitions), 1000) are salted; there are at most 4 x partitions of them,
    so the list is bounded whatever the graph size.
    """
    spark = edges.sparkSession
    degrees = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree")).persist(StorageLevel.MEMORY_AND_DISK)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    total = degrees.agg(F.sum("out_degree")).first()[0] or 0
    limit = max(total / (4 * partitions), 1000)
    hot = [r[0] for r in degrees.filter(F.col("out_degree") > limit).select("src").collect()]
    salt = F.when(F.col("src").isin(hot), F.pmod(F.xxhash64("dst"), F.lit(salts))).otherwise(F.lit(0))
    table = (edges.select("src", "dst").join(degrees, "src")
             .withColumn("salt", salt.cast("int")).repartition("src", "salt"))
    return Links(table, hot, salts)


def rank_round(links: Links, ranks: DataFrame, damping: float) -> DataFrame:
    """One round: ``node, received, rank`` for every node that receives a share."""
    fan = F.when(F.col("node").isin(links.hot), F.sequence(F.lit(0), F.lit(links.salts - 1))).otherwise(
        F.array(F.lit(0)))
    salted = ranks.select("node", "rank", F.explode(fan).alias("rsalt"))
    t = links.table
    shares = t.join(salted, (t["src"] == salted["node"]) & (t["salt"] == salted["rsalt"]), "inner").select(
        F.col("dst"), (F.col("rank") / F.col("out_degree")).alias("share"))
    return shares.groupBy("dst").agg(F.sum("share").alias("received")).select(
        F.col("dst").alias("node"),
        "received",
        (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"),
    )


def initial_ranks(links: Links) -> DataFrame:
    return links.table.select(F.col("src").alias("node")).distinct().select("node", F.lit(1.0).alias("rank"))


def pagerank(edges: DataFrame, iterations: int = 10, damping: float = 0.85,
             cut_every: int = 4) -> DataFrame:
    """``node, rank`` after ``iterations`` rounds over distinct ``edges(src, dst)``.

    The links are cached once with their (src, salt) partitioning, so each round's join
    shuffles only the rank table, never the edges; cached blocks lost with an executor are
    rebuilt from their lineage.  Ranks are materialised every ``cut_every`` rounds (a
    reliable checkpoint when the session has a checkpoint folder), so the plan does not grow
    with the number of rounds.
    """
    if iterations < 0:
        raise ValueError("iterations must be >= 0")
    # Degrees and links both read the edges, which are parsed and made distinct only once.
    edges = edges.select("src", "dst").persist(StorageLevel.MEMORY_AND_DISK)
    links = weighted_links(edges)
    links.table.persist(StorageLevel.MEMORY_AND_DISK)
    links.table.count()
    edges.unpersist()
    ranks = initial_ranks(links)
    for i in range(1, iterations + 1):
        ranks = rank_round(links, ranks, damping).select("node", "rank")
        if i % cut_every == 0 and i < iterations:
            ranks = cut_lineage(ranks)
    return ranks


def rank_totals(edges: DataFrame, iterations: int = 10, damping: float = 0.85) -> DataFrame:
    """``round, n_nodes, total_rank`` after each round 0..iterations.

    Shows how much rank the variant loses through pages without out-links.  Each round's
    ranks are materialised (checkpointed when possible) before its one-row total is taken, so
    no round is computed twice."""
    spark = edges.sparkSession
    links = weighted_links(edges)
    links.table.persist(StorageLevel.MEMORY_AND_DISK)
    ranks = initial_ranks(links)
    totals = []
    for i in range(iterations + 1):
        if i > 0:
            ranks = rank_round(links, ranks, damping).select("node", "rank")
        ranks = cut_lineage(ranks)
        row = ranks.agg(F.count(F.lit(1)), F.sum("rank")).first()
        totals.append((i, int(row[0]), float(row[1] or 0.0)))
    return spark.createDataFrame(totals, "round int, n_nodes long, total_rank double")


def top_ranked(ranks: DataFrame, n: int = 100) -> DataFrame:
    """``position, node, rank``: the ``n`` highest ranks, ties by node ascending."""
    best = ranks.orderBy(F.col("rank").desc(), F.col("node").asc()).limit(n)
    order = Window.orderBy(F.col("rank").desc(), F.col("node").asc())
    return best.select(F.row_number().over(order).alias("position"), "node", "rank")


def connected_components(links: DataFrame, a: str = "a", b: str = "b", max_rounds: int = 60) -> DataFrame:
    """``node, component`` for every node of the undirected ``links``; a component is named by
    its smallest node.

    Alternates two star steps: each node hands its larger neighbours to its smallest one, then
    its smaller neighbours.  The links shrink to one star per component in a number of rounds
    that grows with the logarithm of the longest path.  Every round is written to the shared
    checkpoint folder.  Minima are combined map-side, and a node with very many links is only
    ever met through a join, which adaptive execution can split.
    """
    def hand_over(pairs: DataFrame, larger: bool) -> DataFrame:
        """pairs(u, v): u's neighbours v go to u's smallest neighbour (u itself included)."""
        low = pairs.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        joined = pairs.join(low, "u")
        moved = joined.filter(F.col("v") > F.col("u")) if larger else joined
        out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
        if not larger:
            out = out.unionByName(low.select("u", F.col("m").alias("v")))
        return out.filter("u <> v").distinct()

    def state(pairs: DataFrame):
        return tuple(pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first())

    pairs = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v").distinct()
    pairs = cut_lineage(pairs)
    before = state(pairs)
    for _ in range(max_rounds):
        both = pairs.unionByName(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        pairs = cut_lineage(hand_over(hand_over(both, True), False))
        now = state(pairs)
        if now == before:
            break
        before = now
    else:
        raise RuntimeError(f"components not found after {max_rounds} rounds")
    roots = pairs.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def click_depths(links: DataFrame, start: str | None = None) -> DataFrame:
    """``node, clicks``: the fewest ``links(src, dst)`` to follow from ``start`` to each page, null if
    no chain leads there.

    Without ``start`` it is the page that links to the most other pages, ties by the smallest name.
    Each round follows the links of the pages found last, which stay partitioned by their source, and
    writes the new pages to the shared folder; there are as many rounds as clicks to the farthest page.
    """
    spark = links.sparkSession
    pairs = cut_lineage(links.select("src", "dst").distinct().repartition("src"))
    nodes = pairs.select(F.col("src").alias("node"), (F.col("src") != F.col("dst")).cast("int").alias("out")).unionByName(
        pairs.select(F.col("dst").alias("node"), F.lit(0).alias("out"))).groupBy("node").agg(F.sum("out").alias("out"))
    if start is None:
        first = nodes.orderBy(F.col("out").desc(), "node").first()
        start = first["node"] if first else ""
    folder, clicks = fresh_path(spark, "click-depths"), 0
    found = spark.createDataFrame([(start,)], "node string")
    while True:
        found.write.parquet(f"{folder}/clicks={clicks}")
        last = spark.read.parquet(f"{folder}/clicks={clicks}")
        reached = spark.read.schema("node string, clicks int").parquet(folder)
        if last.isEmpty():
            return nodes.select("node").join(reached, "node", "left")
        ahead = pairs.join(last, F.col("src") == F.col("node"), "left_semi").select(F.col("dst").alias("node")).distinct()
        found, clicks = ahead.join(reached, "node", "left_anti"), clicks + 1
