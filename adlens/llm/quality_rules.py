"""Judge documents by rules that vote for or against them, or abstain.

No rule has to be right alone. From how the rules agree over the whole corpus,
expectation-maximisation estimates how often each votes rightly on good and on bad documents;
these accuracies turn the votes on a document into the probability that it is good. Everything
per document is built-in Spark SQL; what reaches the Spark driver is two numbers per rule.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adlens.session import scratch_path

SPACES = " \t\n\x0b\x0c\r"
WINDOW = 5

BASE = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


# Each rule looks at the ratio of two counts. At most the first bound speaks for a document,
# above the second bound speaks against it; in between, or without a ratio, the rule abstains.
RULES = {
    "symbols_per_word": ("n_symbols", "n_words", 0.02, 0.15),
    "symbol_share": ("n_symbols", "word_chars", 0.005, 0.03),
    "other_than_letters": ("n_others", "word_chars", 0.1, 0.15),
    "exclamations": ("n_exclamations", "n_words", 0.03, 0.15),
    "capitals": ("n_capitals", "word_chars", 0.15, 0.35),
    "repeated_words": ("n_repeat_words", "n_words", 0.05, 0.15),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.1, 0.3),
    "word_length": ("word_chars", "n_words", 10.0, 15.0),
}


def _length_of(text: Column, pattern: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def measure(docs: DataFrame) -> DataFrame:
    """Replace the column ``text`` by the counts that the rules look at; other columns stay.

    Words are runs of anything but ASCII white space. ``n_repeat_words`` counts the words inside
    five-word windows that occur at least twice in the text, the first occurrence included.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    rest = [c for c in docs.columns if c != "text"]
    counted = docs.select(
        *rest,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \t-\r]+")).alias("words"),
        lines.alias("lines"),
        _length_of(text, "[#*$%&|<>]+").cast("long").alias("n_symbols"),
        _length_of(text, "!+").alias("n_exclamations"),
        _length_of(text, "\\p{Lu}+").alias("n_capitals"),
        (F.length(text) - _length_of(text, "[\\p{L}\\p{M} \t-\r]+")).alias("n_others"),
    )
    n_words = F.size("words").cast("long")
    starts = F.when(F.size("words") >= WINDOW, F.sequence(F.lit(0), F.size("words") - WINDOW))
    windows = F.transform(
        F.coalesce(starts, F.array().cast("array<int>")),
        lambda i: F.xxhash64(*(F.get("words", i + k) for k in range(WINDOW))),
    )
    hashed = counted.select(
        *rest, "n_symbols", "n_exclamations", "n_capitals", "n_others",
        n_words.alias("n_words"),
        F.length(F.concat_ws("", "words")).cast("long").alias("word_chars"),
        F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        windows.alias("windows"),
    )
    # Sorted with their places, equal windows are neighbours. Most texts repeat none and skip the sort.
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    hashed = hashed.withColumn("sorted", F.when(repeats, placed)).drop("windows")
    same = lambda w, k: F.get("sorted", k)["h"].eqNullSafe(w["h"])
    twice = F.filter("sorted", lambda w, k: same(w, k + 1) | same(w, k - 1))
    hashed = hashed.withColumn("repeated", F.sort_array(F.transform(twice, lambda w: w["i"]))).drop("sorted")
    # A window adds five words, or fewer where the next repeated window overlaps it.
    added = F.transform("repeated", lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get("repeated", k + 1) - i, F.lit(WINDOW))))
    covered = F.aggregate(added, F.lit(0), lambda total, n: total + n)
    return hashed.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("repeated")


def base_failed() -> Column:
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def votes() -> dict[str, Column]:
    """Per rule 1 for a good document, -1 for a bad one, 0 for an abstention."""
    found = {}
    for name, (count, of, good, bad) in RULES.items():
        ratio = F.try_divide(count, of)
        found[name] = F.when(ratio > bad, -1).when(ratio <= good, 1).otherwise(0)
    return found


@dataclass(frozen=True)
class Accuracies:
    """What the rules' agreement says: the share of good documents, and how often each rule is right."""

    good: float
    on_good: dict[str, float]
    on_bad: dict[str, float]

    def weights(self) -> dict[str, tuple[float, float]]:
        """How far each rule's vote for and vote against a document moves the log-odds that it is good."""
        return {
            r: (
                math.log(self.on_good[r] / (1 - self.on_bad[r])),
                math.log((1 - self.on_good[r]) / self.on_bad[r]),
            )
            for r in RULES
        }

    def prior(self) -> float:
        return math.log(self.good / (1 - self.good))

    def probability(self) -> Column:
        """The probability that a document is good, from the vote columns."""
        odds = F.lit(self.prior())
        for rule, (for_it, against) in self.weights().items():
            odds += F.when(F.col(rule) > 0, for_it).when(F.col(rule) < 0, against).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate(voted: DataFrame, rounds: int = 200, tolerance: float = 1e-9) -> Accuracies:
    """Expectation-maximisation over the distinct combinations of votes.

    Spark counts the combinations; there are at most 3 to the number of rules, however many
    documents there are. The estimate starts from the view that most documents are good and that
    a vote against one is usually right. An empty table leaves that view nearly unchanged.
    """
    patterns = voted.groupBy(*RULES).count().orderBy(*RULES).collect()
    now = Accuracies(0.8, dict.fromkeys(RULES, 0.95), dict.fromkeys(RULES, 0.5))
    for _ in range(rounds):
        weights, prior = now.weights(), now.prior()
        # One imagined vote of each kind keeps every estimate away from 0 and 1.
        good, total = 1.0, 2.0
        right = {True: dict.fromkeys(RULES, 1.0), False: dict.fromkeys(RULES, 1.0)}
        cast = {True: dict.fromkeys(RULES, 2.0), False: dict.fromkeys(RULES, 2.0)}
        for row in patterns:
            odds = prior + sum(weights[r][row[r] < 0] for r in RULES if row[r])
            p = 1 / (1 + math.exp(-odds))
            good, total = good + row["count"] * p, total + row["count"]
            for rule in (r for r in RULES if row[r]):
                for is_good, share in ((True, p), (False, 1 - p)):
                    cast[is_good][rule] += row["count"] * share
                    right[is_good][rule] += row["count"] * share * ((row[rule] > 0) == is_good)
        before, now = now, Accuracies(
            good / total,
            {r: right[True][r] / cast[True][r] for r in RULES},
            {r: right[False][r] / cast[False][r] for r in RULES},
        )
        if abs(now.good - before.good) < tolerance:
            break
    return now


def rate(docs: DataFrame) -> DataFrame:
    """Add the measures, ``base_failed``, ``p_good`` and ``kept`` to the columns given beside ``text``.

    A document is kept if it has at least ten words, at most a fifth of them in repeated windows,
    and is more probably good than bad. Null and empty texts have no words and are not kept.
    Repeated rows are judged alike, each row once.
    """
    spark = docs.sparkSession
    path = scratch_path(spark, "quality-votes")
    measure(docs).withColumns(votes()).write.parquet(path)  # the texts are measured once
    voted = spark.read.parquet(path)
    p_good = estimate(voted.where(~base_failed())).probability()
    return (
        voted.withColumn("base_failed", base_failed())
        .withColumn("p_good", p_good)
        .withColumn("kept", ~F.col("base_failed") & (F.col("p_good") > 0.5))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of the documents that ``rate`` keeps, all columns unchanged."""
    whole = docs.select(F.struct("*").alias("document"), "text")
    return rate(whole).where("kept").select("document.*")
