"""Text quality learned from labelled texts: a kernel ridge model over document statistics.

Every text is described by a few statistics of its characters, words and lines.  Random Fourier
features turn them into a space where a linear model acts like one with a Gaussian kernel.  Tasks
add up the normal equations of the labelled rows by fold, so the fit sees every labelled row in one
pass.  Each row is then scored by the model that left its fold out, and an isotonic curve through
those scores turns the final model's scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.matrix_sums import summed
from tessera.llm.text_batches import mixed, slices, span_hashes, words_of
from tessera.runtime import fresh_path

FEATURES = 300
#: Width of the Gaussian kernel, in standard deviations of a statistic.
WIDTH = 4.0
RIDGE = 1e-4
FOLDS = 5
#: Scores enter the isotonic fit in steps of this size, so its table is bounded.
STEP = 1 / 1000
#: What the uncalibrated score adds, so that texts stay ordered where the isotonic curve is flat.
SLOPE = 0.02
#: Features, labels and coefficients are multiples of 1 / GRID.  Sums of their products are exact, so scores don't depend on
#: how rows are dealt to tasks and batches.
GRID = 2.0 ** 18


def _on_grid(x: np.ndarray) -> np.ndarray:
    return np.rint(x * GRID) / GRID


def _set(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, dtype=bool)
    for a, b in ranges:
        out[a:b + 1] = True
    return out


_UPPER, _LETTER = _set((0x41, 0x5A)), _set((0x41, 0x5A), (0x61, 0x7A), (0x80, 0xFF))
_DIGIT, _LINE = _set((0x30, 0x39)), _set((0x0A, 0x0A))
_STOP = _set(*((ord(c), ord(c)) for c in ".,;:!?'\"()-"))
_SYMBOL = _set((0x21, 0x7E)) & ~_LETTER & ~_DIGIT & ~_STOP


def statistics(texts: pa.Array) -> np.ndarray:
    """One row of statistics per text; an empty text has zeros."""
    words = words_of(texts)
    n_texts, text = len(words.offsets) - 1, words.text

    def share(mask: np.ndarray) -> np.ndarray:
        """Which part of each text's bytes the mask holds."""
        total = np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))
        return (total[words.offsets[1:]] - total[words.offsets[:-1]]) / np.maximum(np.diff(words.offsets), 1)

    n = words.per_text()
    per_word = lambda x: np.bincount(text, weights=x, minlength=n_texts) / np.maximum(n, 1)
    data, size = words.data, words.ends - words.starts
    hashes = span_hashes(data, words.starts, words.ends)
    own = mixed(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    pairs = mixed(own[:-1] * np.uint64(0x2545F4914F6CDD1D) + own[1:])[text[1:] == text[:-1]]

    def distinct(keys: np.ndarray, of: np.ndarray) -> np.ndarray:
        """Distinct keys of each text over all of its keys."""
        first = np.unique(keys, return_index=True)[1]
        return np.bincount(of[first], minlength=n_texts) / np.maximum(np.bincount(of, minlength=n_texts), 1)

    first, last = (data[words.starts], data[words.ends - 1]) if len(size) else (data[:0], data[:0])
    lines = share(_LINE[data]) * np.diff(words.offsets) + 1
    mean = per_word(size)
    return np.stack([
        np.log1p(n), mean, np.sqrt(np.maximum(per_word(size.astype(float) ** 2) - mean ** 2, 0)), np.log1p(n / lines),
        share(_UPPER[data]), share(_DIGIT[data]), share(_STOP[data]), share(_SYMBOL[data]), share(_LETTER[data]),
        per_word(_UPPER[first]), per_word(_UPPER[last]), per_word(_STOP[last]), per_word(_SYMBOL[last]), per_word(_SYMBOL[first]),
        per_word(size <= 3), per_word(size > 12), distinct(own, text), distinct(pairs, text[1:][text[1:] == text[:-1]]),
    ], axis=1) * (n > 0)[:, None]


@dataclass
class Waves:
    """Random Fourier features of standardised statistics, and a constant."""

    mean: np.ndarray
    spread: np.ndarray
    features: int = FEATURES

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        rng = np.random.default_rng(0)
        wave = rng.normal(size=(len(self.mean), self.features)) / WIDTH
        phase = rng.uniform(0, 2 * np.pi, self.features)
        waves = np.cos((stats - self.mean) / self.spread @ wave + phase) * np.sqrt(2 / self.features)
        return np.concatenate((_on_grid(waves), np.ones((len(stats), 1))), axis=1)


def solve(equations: np.ndarray) -> np.ndarray:
    """Ridge coefficients from normal equations (the last column is the right-hand side).  The last
    coefficient is the constant, which isn't shrunk; its cell on the diagonal counts the rows."""
    left, right = equations[:, :-1], equations[:, -1]
    shrink = np.full(len(left), RIDGE * max(left[-1, -1], 1))
    shrink[-1] = 0 if left[-1, -1] else 1
    return _on_grid(np.linalg.solve(left + np.diag(shrink), right))


def _rows(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1).astype(np.float64)


def score(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, score`` for every row of ``docs(doc_id, text)``: the probability of label 1.

    ``labels(doc_id, label)`` holds what to learn from, 0 or 1.  Null labels and ids teach nothing,
    repeated labels of an id are averaged.  Null texts count as empty and are scored like others, as
    are null ids and repeated rows.  Without any label every score is 0.5.  Equal texts are always
    in one fold, so copies don't flatter the calibration.  Other columns aren't read.
    """
    spark = docs.sparkSession
    kind = docs.schema["doc_id"].dataType.simpleString()

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole, 0):
                stats = statistics(batch.column(0)).astype(np.float32)
                bounds = np.arange(len(batch) + 1, dtype=np.int32) * stats.shape[1]
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.ListArray.from_arrays(bounds, stats.ravel())], names=["doc_id", "stats"])

    path = fresh_path(spark, "text-statistics")
    docs.select("text", "doc_id").mapInArrow(describe, f"doc_id {kind}, stats array<float>").write.parquet(path)
    described = spark.read.parquet(path)
    taught = labels.filter("label is not null").groupBy("doc_id").agg(F.avg("label").alias("label"))
    path = fresh_path(spark, "labelled-statistics")
    described.join(taught, "doc_id").select(
        "stats", "label", F.pmod(F.xxhash64("stats"), F.lit(FOLDS)).cast("int").alias("fold")).write.parquet(path)
    labelled = spark.read.parquet(path)

    def moments(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x = _rows(batch.column(0))
        yield 0, np.stack([np.full(x.shape[1], len(x)), x.sum(axis=0), (x ** 2).sum(axis=0)])

    found = summed(labelled.select("stats"), moments)
    if not found:
        return described.select("doc_id", F.lit(0.5).alias("score"))
    n, first, second = found[0]
    spread = np.sqrt(np.maximum(second / n - (first / n) ** 2, 1e-12))
    # Single precision hides the order in which these were added up.
    waves = Waves(*(x.astype(np.float32).astype(np.float64) for x in (first / n, spread)))

    def equations(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        x, label, fold = waves(_rows(batch.column(0))), _on_grid(batch.column(1).to_numpy()), batch.column(2).to_numpy()
        for f in np.unique(fold):
            own = x[fold == f]
            yield int(f), own.T @ np.column_stack((own, label[fold == f]))

    by_fold = summed(labelled, equations)
    everything = sum(by_fold.values())
    without = np.stack([solve(everything - by_fold.get(f, 0)) for f in range(FOLDS)])
    final = solve(everything)

    def left_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = np.einsum("ij,ij->i", waves(_rows(batch.column(0))), without[batch.column(2).to_numpy()])
            steps = np.rint(np.clip(raw, -1, 2) / STEP).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(steps), batch.column(1)], names=["step", "label"])

    steps = labelled.mapInArrow(left_out, "step long, label double").groupBy("step").agg(
        F.avg("label").alias("label"), F.count(F.lit(1)).cast("double").alias("n")).withColumn("raw", F.col("step") * STEP)
    curve = IsotonicRegression(featuresCol="raw", labelCol="label", weightCol="n").fit(steps)
    at, probability = curve.boundaries.toArray(), _on_grid(np.clip(curve.predictions.toArray(), 0, 1))

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = waves(_rows(batch.column(1))) @ final
            found = (1 - SLOPE) * np.interp(raw, at, probability) + SLOPE * np.clip(raw, 0, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found)], names=["doc_id", "score"])

    return described.select("doc_id", "stats").mapInArrow(judge, f"doc_id {kind}, score double")
