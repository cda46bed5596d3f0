"""Verdicts on URLs from a list of host and path rules.

The rules' strings are hashed into one sorted array of 64-bit XXH64 digests.  It lies in a file
that Spark copies to every executor, where all tasks map the same pages into memory.  A URL asks
for its host and every parent domain with every path prefix as long as some rule's path; a
vectorised binary search answers a whole batch, and the stored strings confirm each hit.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
from pyspark import SparkFiles
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.runtime import fresh_path, qualified

VERDICTS = ("allow", "block")


def host_of(url: Column) -> Column:
    """Text between the first '://' and the next '/', '?' or '#', with A-Z in lower case."""
    host = F.regexp_extract(url, "^(?s:.*?)://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """Text after the host up to '?' or '#'."""
    return F.coalesce(F.regexp_extract(url, "^(?s:.*?)://[^/?#]*([^?#]*)", 1), F.lit(""))


class RuleArray:
    """Digests, string bounds, verdicts and strings of the rules in one file, memory-mapped."""

    def __init__(self, path: str):
        head = np.memmap(path, dtype=np.int64, mode="r", shape=(2,))
        n, longest = int(head[0]), int(head[1])
        self.digests = np.memmap(path, dtype=np.uint64, mode="r", offset=16, shape=(n,))
        self.bounds = np.memmap(path, dtype=np.int64, mode="r", offset=16 + 8 * n, shape=(n + 1,))
        self.verdicts = np.memmap(path, dtype=np.uint8, mode="r", offset=24 + 16 * n, shape=(n,))
        self.lengths = np.memmap(path, dtype=np.int64, mode="r", offset=24 + 16 * n + n + (-n % 8), shape=(longest,)).tolist()
        start = 24 + 16 * n + n + (-n % 8) + 8 * longest
        self.strings = np.memmap(path, dtype=np.uint8, mode="r", offset=start, shape=(int(self.bounds[-1]),))

    @staticmethod
    def pack(rules: Mapping[str, str]) -> bytes:
        keys = sorted((xxhash.xxh64_intdigest(k.encode()), k.encode(), VERDICTS.index(v)) for k, v in rules.items())
        lengths = sorted({len(k.encode().partition(b"/")[2]) for k in rules}, reverse=True)
        bounds = np.concatenate(([0], np.cumsum([len(k) for _, k, _ in keys]))).astype(np.int64)
        return b"".join((
            np.array([len(keys), len(lengths)], dtype=np.int64).tobytes(), np.array([d for d, _, _ in keys], dtype=np.uint64).tobytes(),
            bounds.tobytes(), bytes(v for _, _, v in keys), b"\0" * (-len(keys) % 8), np.array(lengths, dtype=np.int64).tobytes(),
            b"".join(k for _, k, _ in keys)))

    def find(self, keys: list[bytes]) -> np.ndarray:
        """The rule with each key, or -1."""
        asked = np.fromiter(map(xxhash.xxh64_intdigest, keys), dtype=np.uint64, count=len(keys))
        at = np.searchsorted(self.digests, asked)
        found = np.full(len(keys), -1)
        if not len(self.digests):
            return found
        for i in np.flatnonzero(self.digests[np.minimum(at, len(self.digests) - 1)] == asked).tolist():
            j = int(at[i])
            while j < len(self.digests) and self.digests[j] == asked[i]:
                if self.strings[self.bounds[j]:self.bounds[j + 1]].tobytes() == keys[i]:
                    found[i] = j
                    break
                j += 1
        return found


def share_rules(spark: SparkSession, rules: Mapping[str, str]) -> str:
    """Write the rules to the shared folder and have Spark copy them to every executor; returns
    the file's name.  Keys are ``host/path`` with a slash between the two."""
    for key, verdict in rules.items():
        if "/" not in key or verdict not in VERDICTS:
            raise ValueError(f"not a rule: {key!r}: {verdict!r}")
    folder = qualified(spark, fresh_path(spark, "url-rules"))
    store, path = pa.fs.FileSystem.from_uri(folder)
    store.create_dir(path, recursive=True)
    name = f"url-rules-{uuid.uuid4().hex}.bin"
    with store.open_output_stream(f"{path}/{name}") as out:
        out.write(RuleArray.pack(rules))
    spark.sparkContext.addFile(f"{folder}/{name}")
    return name


def judge(pages: DataFrame, rules: Mapping[str, str], otherwise: str = "allow", url: str = "url",
          keep: tuple[str, ...] = ("page_id",)) -> DataFrame:
    """The columns ``keep``, ``host, path, rule, verdict``.

    A rule fits its host and all subdomains where the path, without its leading slash, starts
    with the rule's path; the longest rule that fits decides, and without one ``otherwise``.
    Null URLs and those without '://' have an empty host and path.  Repeated rows are judged
    alike; an empty table gives an empty one.
    """
    name = share_rules(pages.sparkSession, rules)
    rows = pages.select(host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"), *keep)

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = RuleArray(SparkFiles.get(name))
        for batch in batches:
            keys, owner = [], []
            for i, (host, path) in enumerate(zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())):
                host, path = host.encode(), path.encode()
                while host:
                    for n in known.lengths:
                        if len(path) > n:
                            keys.append(host + b"/" + path[1:n + 1])
                            owner.append(i)
                    host = host.partition(b".")[2]
            best = np.full(len(batch), -1)
            found = known.find(keys)
            for k in np.flatnonzero(found >= 0).tolist():
                i, size = owner[k], lambda j: known.bounds[j + 1] - known.bounds[j]
                if best[i] < 0 or size(found[k]) > size(best[i]):
                    best[i] = found[k]
            text = lambda j: known.strings[known.bounds[j]:known.bounds[j + 1]].tobytes().decode()
            yield pa.RecordBatch.from_arrays([
                *batch.columns[2:], batch.column(0), batch.column(1), pa.array([text(j) if j >= 0 else None for j in best], pa.string()),
                pa.array([VERDICTS[known.verdicts[j]] if j >= 0 else otherwise for j in best], pa.string())],
                names=[*keep, "host", "path", "rule", "verdict"])

    kinds = "".join(f"`{c}` {rows.schema[c].dataType.simpleString()}, " for c in keep)
    return rows.mapInArrow(probe, f"{kinds}host string, path string, rule string, verdict string")
