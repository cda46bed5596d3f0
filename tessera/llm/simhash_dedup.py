"""Near-duplicate texts by 64-bit SimHash fingerprints.

Two fingerprints that differ in at most ``r`` bits agree in at least ``8 - r`` of their eight
bytes at the same positions.  The index is an inverted one over positional bytes.  Its entries
are sets of four positions, chosen so that every way to miss three positions leaves one entry
whole; a single positional byte would put 1/256 of all texts into one list.  Members of a list
are compared in place: the shared positional bytes are counted, pairs below the guaranteed
minimum are left out, and the rest are verified by their bit distance.

Texts with equal fingerprints are one node, so exact copies never meet as pairs, and a task
returns a spanning star of what it has linked, never all pairs.
"""

from __future__ import annotations

from itertools import combinations
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tessera.operators.graph import connected_components
from tessera.runtime import cut_lineage

HASH_SEED = 42
MAX_DISTANCE = 3
#: The 14 sets of four byte positions whose numbers cancel under xor.  Any three positions lie
#: in exactly one set, and the positions outside a set are a set again.
POSITION_SETS = [c for c in combinations(range(8), 4) if c[0] ^ c[1] ^ c[2] ^ c[3] == 0]
#: Index entries a task compares at once, and the longest list compared member by member.
TASK_ENTRIES = 400_000
LONG_LIST = 20_000


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of the word shingles of ``text`` (A-Z lower-cased, repeats counted)."""
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
    k = min(shingle, len(words))
    starts = np.concatenate(([0], ends[:len(words) - k] + 1))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[k - 1:].tolist())],
                      dtype=np.uint64)
    counts = np.zeros(64, dtype=np.int64)
    for i in range(0, len(hashes), 4096):
        part = hashes[i:i + 4096].astype(">u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1).sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(2 * counts > len(hashes)).tobytes(), "big")


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` and ``fp``, the 64 bits of the fingerprint as a signed long."""
    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(0).cast(pa.large_binary())
            values = np.fromiter((fingerprint(x.as_py() or b"", shingle) for x in texts), dtype=np.uint64, count=len(texts))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(values.view(np.int64))], names=[*keep, "fp"])

    rows = docs.select(F.col(text), *[F.col(c) for c in keep])
    return rows.mapInArrow(compute, StructType([*rows.schema.fields[1:], StructField("fp", LongType())]))


def _roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest linked node of each of ``n`` nodes, for the links ``a, b``."""
    root = np.arange(n)
    while len(a):
        low = np.minimum(root[a], root[b])
        np.minimum.at(root, root[a], low)
        np.minimum.at(root, root[b], low)
        while not np.array_equal(root, root[root]):
            root = root[root]
        open_ = root[a] != root[b]
        a, b = a[open_], b[open_]
    return root


def _linked_in_lists(key: np.ndarray, fp: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Spanning stars among the fingerprints that share a key and lie within ``distance``."""
    order = np.lexsort((fp, key))
    key, fp = key[order], fp[order]
    nodes, node = np.unique(fp, return_inverse=True)
    found_a, found_b, held = [], [], 0
    here, step = np.arange(len(key)), 1
    while True:
        here = here[here + step < len(key)]
        here = here[key[here] == key[here + step]]
        if not len(here):
            break
        apart = fp[here] ^ fp[here + step]
        shared = (apart.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
        near = shared >= 8 - distance
        near[near] = np.bitwise_count(apart[near]) <= distance
        found_a.append(node[here[near]])
        found_b.append(node[here[near] + step])
        held += int(near.sum())
        if held > 1_000_000:
            root = _roots(len(nodes), np.concatenate(found_a), np.concatenate(found_b))
            own = np.flatnonzero(root != np.arange(len(root)))
            found_a, found_b, held = [own], [root[own]], 0
        step += 1
    if not found_a:
        return nodes[:0], nodes[:0]
    root = _roots(len(nodes), np.concatenate(found_a), np.concatenate(found_b))
    own = np.flatnonzero(root != np.arange(len(root)))
    return nodes[own], nodes[root[own]]


def _masks() -> list[int]:
    return [sum(0xFF << (8 * p) for p in c) for c in POSITION_SETS]


def links(nodes: DataFrame, distance: int = MAX_DISTANCE, long_list: int = LONG_LIST) -> DataFrame:
    """``a, b``: links between distinct fingerprints ``nodes(fp)`` that connect exactly those
    reachable through steps of at most ``distance`` bits (three at most).

    Lists of over ``long_list`` members aren't compared member by member: each member is filed
    under every value one and two bits away within the list's free bytes.  Whoever is one bit
    from a value is within three bits of all that are two bits from it, so one link each to the
    smallest such member connects them, and the work stays in proportion to the members.
    """
    if not 0 <= distance <= 3:
        raise ValueError("the position sets cover distances of 0 to 3 bits")
    signed = [m - (1 << 64) if m >> 63 else m for m in _masks()]
    entries = nodes.select("fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m)) for m in signed])).alias("set", "bits"))
    lists = entries.groupBy("set", "bits").agg(F.count(F.lit(1)).alias("members")).filter("members > 1")
    lists = cut_lineage(lists)
    total, longest = lists.agg(F.sum("members"), F.max("members")).first()
    tasks = max(1, -(-int(total or 0) // TASK_ENTRIES))

    def compare(table: pa.Table) -> pa.Table:
        key = table.column("bits").to_numpy().view(np.uint64) ^ (table.column("set").to_numpy().astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        a, b = _linked_in_lists(key, table.column("fp").to_numpy().view(np.uint64).copy(), distance)
        return pa.table({"a": a.view(np.int64), "b": b.view(np.int64)})

    short = entries.join(lists.filter(F.col("members") <= long_list), ["set", "bits"]).select(
        "set", "bits", "fp", F.pmod(F.xxhash64("set", "bits"), F.lit(tasks)).alias("task"))
    out = short.groupBy("task").applyInArrow(compare, "a long, b long")
    if (longest or 0) > long_list:
        out = out.unionByName(_long_list_links(entries.join(lists.filter(F.col("members") > long_list), ["set", "bits"]), signed, distance))
    return out


def _long_list_links(entries: DataFrame, masks: list[int], distance: int) -> DataFrame:
    near = distance // 2
    free = np.array([[i for i in range(64) if not (m & (2**64 - 1)) >> i & 1] for m in masks], dtype=np.uint64)

    def file(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 2000):
                part = batch.iloc[start:start + 2000]
                fp, bit = part["fp"].to_numpy().view(np.uint64), np.uint64(1) << free[part["set"].to_numpy()]
                for flips in range(distance - near + 1):
                    for chosen in combinations(range(bit.shape[1]), flips):
                        value = fp.copy()
                        for c in chosen:
                            value ^= bit[:, c]
                        yield pd.DataFrame({"value": value.view(np.int64), "fp": fp.view(np.int64), "near": flips <= near})

    filed = entries.select("set", "fp").mapInPandas(file, "value long, fp long, near boolean")
    centre = filed.groupBy("value").agg(F.min(F.when(F.col("near"), F.col("fp"))).alias("a"), F.count(F.lit(1)).alias("n")).filter("a is not null and n > 1")
    return filed.join(centre, "value").filter("a <> fp").select("a", F.col("fp").alias("b")).distinct()


def near_duplicates(docs: DataFrame, shingle: int, distance: int = MAX_DISTANCE,
                    text: str = "text", keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep``, ``fp`` and ``component``: one row per row of ``docs``.

    ``component`` is equal for texts connected over links of at most ``distance`` bits; it is
    one of their fingerprints.  Texts without words, nulls included, have fingerprint zero and
    link like any other.  Repeated rows give repeated rows; an empty table gives an empty one.
    """
    prints = cut_lineage(fingerprints(docs, shingle, text, keep))
    joined = connected_components(links(prints.select("fp").distinct(), distance))
    return prints.join(joined.withColumnRenamed("node", "fp"), "fp", "left").select(
        *keep, "fp", F.coalesce("component", "fp").alias("component"))


def with_smallest_id(groups: DataFrame) -> DataFrame:
    """``doc_id, fp, component_id``: each row's group named by its smallest doc_id; null ids
    don't count unless a group has no other."""
    smallest = groups.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return groups.join(smallest, "component").select("doc_id", "fp", "component_id")


def keep_one_each(docs: DataFrame, shingle: int, distance: int = MAX_DISTANCE) -> DataFrame:
    """``docs`` with one row of each group of near-duplicates: that of the smallest doc_id.

    Null ids come last.  If an id is repeated with other texts, the smallest text hash decides;
    of wholly repeated rows one stays.  An empty table gives an empty one.
    """
    at = F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    rows = docs.select(at.alias("at"), "text", F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    groups = near_duplicates(rows, shingle, distance, keep=("at",))
    chosen = groups.groupBy("component").agg(F.min("at").alias("at")).select("at")
    return rows.select("at", "row").join(chosen, "at", "left_semi").dropDuplicates(["at"]).select("row.*")
