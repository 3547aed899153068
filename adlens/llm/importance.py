"""Choose documents that resemble a target, by importance resampling.

Two bags of hashed words and pairs of neighbouring words describe the target and the raw corpus. A document's weight is how much
likelier the first makes it; adding Gumbel noise to the logarithm and taking the largest values
draws documents without replacement in proportion to their weights.
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adlens.llm.documents import id_and_text, map_rows
from adlens.llm.pretokens import Memo
from adlens.session import stored

BUCKETS = 1 << 16
TARGET_ROWS = 20_000  # labelled documents that describe the target, at most
HELD_ROWS = 20_000  # labelled documents that set the cut, at most
SMOOTHING = 5.0  # imagined occurrences of each bucket in either bag, at the size of the target
SEED = 42
PAIR_FACTOR = np.uint64(0x9E3779B97F4A7C15)  # odd, so that a pair in the other order is another one

COUNTS = pa.schema([("bucket", pa.int32()), ("n", pa.int64())])
WEIGHTS = pa.schema([("doc_id", pa.int64()), ("log_weight", pa.float64())])


@functools.cache
def _word_hashes() -> Memo:
    """Kept by each Python worker for its next tasks."""
    return Memo(xxhash.xxh64_intdigest)


def features(text: str) -> np.ndarray:
    """The buckets of a text's words and of its pairs of neighbouring words."""
    words = np.fromiter(map(_word_hashes().__getitem__, text.split()), np.uint64)
    pairs = words[:-1] * PAIR_FACTOR + words[1:]
    return (np.concatenate([words, pairs]) >> np.uint64(20)).astype(np.int64) % BUCKETS


def bag(docs: DataFrame) -> np.ndarray:
    """How often the words of each bucket occur in all documents."""

    def count(batches):
        counts = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(1).to_pylist():
                counts += np.bincount(features(text), minlength=BUCKETS)
        buckets = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(buckets.astype(np.int32)), pa.array(counts[buckets])], schema=COUNTS)

    parts = id_and_text(docs).mapInArrow(count, "bucket int, n long")
    total = parts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()  # at most a row per bucket
    counts = np.zeros(BUCKETS)
    counts[total.column("bucket").to_numpy()] = total.column("n").to_numpy()
    return counts


def gains(target: np.ndarray, raw: np.ndarray) -> np.ndarray:
    """What each bucket adds to a log-weight.

    The raw counts are scaled to the size of the target before both are smoothed alike, so that a
    word which the target is too small to show says little, however large the corpus is.
    """
    expected = raw * (target.sum() / max(raw.sum(), 1))
    return np.log((target + SMOOTHING) / (expected + SMOOTHING))


def kth_largest(values: DataFrame, k: int, small: int = 10_000) -> float:
    """The ``k``-th largest number in the column ``key``, found by counting ever narrower intervals."""
    low, high = values.agg(F.min("key"), F.max("key")).first()
    above = 0
    while True:
        inside = values.where(F.col("key").between(low, high))
        step = (high - low) / 1000
        if step == 0 or low + step == low:
            return low
        part = F.least(F.floor((F.col("key") - low) / step), F.lit(999)).alias("part")
        for row in inside.groupBy(part).agg(F.count("*").alias("n"), F.min("key"), F.max("key")).orderBy(F.desc("part")).collect():
            if above + row["n"] >= k:
                low, high = row[2], row[3]
                break
            above += row["n"]
        if row["n"] <= small:
            rest = values.where(F.col("key").between(low, high)).orderBy(F.desc("key")).limit(k - above)
            return rest.agg(F.min("key")).first()[0]


def weigh(docs: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Per document: its log-weight and the key with noise, as a stored table.

    At most ``TARGET_ROWS`` of the documents that ``target_ids`` names, chosen by a hash, describe the target.
    """
    spark = docs.sparkSession
    chosen = target_ids.select("doc_id").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_ROWS)
    target = bag(docs.join(F.broadcast(chosen), "doc_id", "left_semi"))
    gain = spark.sparkContext.broadcast(gains(target, bag(docs)))

    def start():
        return lambda doc_id, text: (doc_id, float(gain.value[features(text)].sum()))

    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = map_rows(id_and_text(docs), start, WEIGHTS)
    return stored(weighed.withColumn("key", F.col("log_weight") - F.log(-F.log(uniform))), "importance")


def resample(docs: DataFrame, target_ids: DataFrame, share: float) -> DataFrame:
    """Per document: its log-weight, the key with noise, and whether it is among the ``share`` of largest keys.

    ``target_ids`` names documents like those wanted. Null and empty texts have weight 1. The noise
    depends on ``doc_id`` only, so a repeated row is kept or left with the other. An empty table
    gives an empty result.
    """
    weighed = weigh(docs, target_ids)
    k = round(share * weighed.count())
    least = kth_largest(weighed, k) if k else float("inf")
    return weighed.withColumn("kept", F.col("key") >= least)


def best_cut(keys: np.ndarray, wanted: np.ndarray) -> float:
    """The key from which on to keep, with the least sum of the shares of wanted ones lost and others kept."""
    order = np.argsort(keys, kind="stable")
    keys, wanted = keys[order], wanted[order]
    lost = np.concatenate([[0], np.cumsum(wanted)]) / max(wanted.sum(), 1)
    left = (~wanted).sum() - np.concatenate([[0], np.cumsum(~wanted)])
    cuts = np.append(keys, np.inf)
    first = np.append(True, cuts[1:] != cuts[:-1])  # equal keys are kept or left together
    errors = np.where(first, lost + left / max((~wanted).sum(), 1), np.inf)
    return float(cuts[errors.argmin()]) if wanted.any() else float("inf")


def resample_by_labels(docs: DataFrame, labelled: DataFrame) -> DataFrame:
    """Like ``resample``, with the cut that best parts wanted documents from others.

    ``labelled`` has a ``doc_id`` and whether the document is ``wanted``. A fifth of the wanted ones
    stays out of the target; together with the others they set the cut, at most ``HELD_ROWS`` of
    them, chosen by a hash. So the cut depends neither on how many documents are labelled nor on
    how many of those are wanted. Without wanted documents nothing is kept.
    """
    in_target = F.col("wanted") & (F.pmod(F.xxhash64("doc_id", F.lit(SEED + 1)), F.lit(5)) != 0)
    weighed = weigh(docs, labelled.where(in_target))
    held = labelled.where(~in_target).select("doc_id", "wanted").distinct()
    held = held.orderBy(F.xxhash64("doc_id"), "doc_id").limit(HELD_ROWS)
    known = weighed.join(F.broadcast(held), "doc_id").select("doc_id", "key", "wanted").distinct().toArrow()
    cut = best_cut(known.column("key").to_numpy(), known.column("wanted").to_numpy().astype(bool))
    return weighed.withColumn("kept", F.col("key") >= cut)
