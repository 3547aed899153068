"""Judge web addresses by rules for hosts and paths, and the rest by how their characters read.

Two models of characters, one of addresses that the rules allow and one of those that they block,
give each remaining address a likelihood. Each predicts a character from up to five before it and
falls back smoothly to fewer where it has seen little.
"""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER = 5  # characters that a prediction looks back
COUNTERS = 8  # of each model for every distinct sequence, so that few share one
LEAST_BITS = 18  # of the number of counters
SMOOTHING = 2.0  # weight of the prediction from a shorter context, in observations
START, END = b"\x02", b"\x03"

COUNTS = pa.schema([("allowed", pa.bool_()), ("bucket", pa.int32()), ("n", pa.int64())])


def split_url(url: Column) -> tuple[Column, Column]:
    """Host in lower case, and path without query and fragment; both empty without ``://``."""
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(text, parts, 1), string.ascii_uppercase, string.ascii_lowercase)
    return host, F.regexp_extract(text, parts, 2)


def matching_rule(rules: dict[str, str]) -> Column:
    """The longest rule that fits the columns ``host`` and ``path``, or null."""

    def fits(rule: str) -> Column:
        host, path = rule.split("/", 1)
        here = (F.col("host") == host) | F.col("host").endswith(f".{host}")
        return here & F.col("path").startswith(f"/{path}")

    return F.coalesce(*(F.when(fits(rule), F.lit(rule)) for rule in sorted(rules, key=len, reverse=True)), F.lit(None))


def sequences(text: str) -> np.ndarray:
    """Hashes of the sequences of 1 to ``ORDER`` + 1 characters that end at each place, one row per length."""
    data = np.frombuffer(START * ORDER + text.encode() + END, np.uint8).astype(np.uint64)
    n, rows, hashed = len(data) - ORDER + 1, [], np.uint64(0)
    for back in range(ORDER + 1):
        padded = np.concatenate([np.full(1, START[0], np.uint64), data])
        hashed = (hashed + padded[ORDER - back : ORDER - back + n] + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
        hashed ^= hashed >> np.uint64(29)
        rows.append(hashed)
    return np.array(rows)


def counters_for(decided: DataFrame) -> int:
    """How many counters a model needs: a power of two that grows with the distinct sequences."""

    def distinct(batches):
        for batch in batches:
            found = [sequences(address).ravel() for address in batch.column(0).to_pylist()]
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(np.concatenate(found)).view(np.int64))], ["sequence"])

    seen = decided.select("address").mapInArrow(distinct, "sequence long").agg(F.approx_count_distinct("sequence")).first()[0]
    return 1 << max(LEAST_BITS, (COUNTERS * seen).bit_length())


def log_likelihood(counts: np.ndarray, found: np.ndarray) -> float:
    """The mean log-probability of a text's characters, each given those before it; ``found`` are its sequences."""
    seen = counts[found % np.uint64(len(counts))]
    p = np.full(found.shape[1] - 1, 1 / 256)
    for length in range(ORDER + 1):
        # What a context was followed by in total is how often it occurred at the place before.
        context = seen[length - 1, :-1] if length else counts.sum() / (ORDER + 1)
        p = (np.minimum(seen[length, 1:], context) + SMOOTHING * p) / (context + SMOOTHING)
    return float(np.log(p).mean())


def count_sequences(decided: DataFrame, size: int) -> dict[bool, np.ndarray]:
    """The counters of both models, from columns ``allowed`` and ``address``; each task adds up its own first."""

    def count(batches):
        counts = np.zeros((2, size), np.int64)
        for batch in batches:
            for allowed, address in zip(*(c.to_pylist() for c in batch.columns)):
                np.add.at(counts[int(allowed)], sequences(address).ravel() % np.uint64(size), 1)
        for allowed in (False, True):
            buckets = np.flatnonzero(counts[int(allowed)])
            columns = [np.full(len(buckets), allowed), buckets.astype(np.int32), counts[int(allowed)][buckets]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], schema=COUNTS)

    parts = decided.select("allowed", "address").mapInArrow(count, "allowed boolean, bucket int, n long")
    total = parts.groupBy("allowed", "bucket").agg(F.sum("n").alias("n")).toArrow()  # at most two rows per bucket
    models = {False: np.zeros(size), True: np.zeros(size)}
    allowed, bucket, n = (total.column(c).to_numpy() for c in ("allowed", "bucket", "n"))
    for side in models:
        models[side][bucket[allowed == side]] = n[allowed == side]
    return models


def best_threshold(scored: DataFrame) -> float:
    """The score from which on to allow, with the least sum of both error rates, to a hundredth."""
    rows = scored.groupBy(F.round("score", 2).alias("score"), "allowed").count().orderBy("score").collect()
    total = {side: sum(r["count"] for r in rows if r["allowed"] == side) for side in (False, True)}
    if not total[False] or not total[True]:
        return 0.0
    errors = {r["score"]: 0.0 for r in rows}
    for at in errors:
        errors[at] = sum(r["count"] / total[r["allowed"]] for r in rows if (r["score"] >= at) != r["allowed"])
    return min(errors, key=errors.get)


def judge(pages: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Per page: host, path, the rule that fits, the score where none does, and the verdict.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``; each holds for subdomains and for all
    paths that begin alike, and the longest one wins. A tenth of the addresses that rules decide is
    kept from the models and sets the threshold. Without such addresses every score is 0 and the
    page is allowed. Null addresses have an empty host and path. Repeated rows are judged each.
    """
    host, path = split_url(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("rule", matching_rule(rules))
    by_rule = F.coalesce(*(F.when(F.col("rule") == r, F.lit(v)) for r, v in rules.items()), F.lit(None))
    address = F.concat("host", "path")
    split = split.withColumn("by_rule", by_rule)
    decided = split.where("rule is not null").select((F.col("by_rule") == "allow").alias("allowed"), address.alias("address"))
    held_out = F.pmod(F.xxhash64("address"), F.lit(10)) == 0
    learnt = decided.where(~held_out)
    models = pages.sparkSession.sparkContext.broadcast(count_sequences(learnt, counters_for(learnt)))

    @F.pandas_udf("double")
    def score(addresses):
        def difference(address):
            found = sequences(address)
            return log_likelihood(models.value[True], found) - log_likelihood(models.value[False], found)

        return addresses.map(difference)

    threshold = best_threshold(decided.where(held_out).withColumn("score", score("address")))
    scored = split.withColumn("score", score(address))
    by_model = F.when(F.round("score", 2) >= threshold, "allow").otherwise("block")
    return scored.select("page_id", "host", "path", "rule", F.coalesce("by_rule", by_model).alias("verdict"), "score")
