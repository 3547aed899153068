"""AdaBoost.R2 regression (Drucker, 1997) on Spark ML decision trees.

Each round fits a weighted ``DecisionTreeRegressor`` on the whole table, then
one aggregation gives the largest absolute error ``D``, the weighted error sum
and the weight total, hence the weighted linear loss ``L = Σ w|e| / (D Σw)``.
With ``β = L / (1 - L)`` the round's weight is ``lr · ln(1/β)`` and every row
weight is multiplied by ``β ** ((1 - |e|/D) · lr)``. Boosting stops early when
a tree fits perfectly or ``L ≥ 0.5``. Row weights stay in a column of the
training frame, which is persisted per round and checkpointed every few rounds
so that lineage stays short and a lost executor recomputes little.

A prediction is the weighted median of the trees' predictions: the smallest
prediction whose cumulative weight reaches half of the total, computed per
row with array functions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.session import work_dir

VECTOR = "_ab_features"
WEIGHT = "_ab_w"
CHECKPOINT_EVERY = 5


@dataclass
class AdaBoostModel:
    features: list[str]
    trees: list[DecisionTreeRegressionModel]
    weights: list[float]

    def _with_tree_predictions(self, df: DataFrame) -> DataFrame:
        out = VectorAssembler(inputCols=self.features, outputCol=VECTOR, handleInvalid="keep").transform(df)
        for i, t in enumerate(self.trees):
            out = t.copy().setFeaturesCol(VECTOR).setPredictionCol(f"_ab_p{i}").transform(out)
        return out

    def median_expr(self) -> Column:
        pairs = F.array(*[F.struct(F.col(f"_ab_p{i}").alias("p"), F.lit(float(w)).alias("w"))
                          for i, w in enumerate(self.weights)])
        half = 0.5 * sum(self.weights)
        start = F.struct(F.lit(0.0).alias("cum"), F.lit(None).cast("double").alias("med"))
        return F.aggregate(
            F.array_sort(pairs), start,
            lambda acc, x: F.struct((acc["cum"] + x["w"]).alias("cum"),
                                    F.coalesce(acc["med"], F.when(acc["cum"] + x["w"] >= half, x["p"])).alias("med")),
            lambda acc: acc["med"])

    def predict(self, df: DataFrame) -> DataFrame:
        scored = self._with_tree_predictions(df).withColumn("prediction", self.median_expr())
        return scored.drop(VECTOR, *[f"_ab_p{i}" for i in range(len(self.trees))])

    def save(self, path: str) -> None:
        """Write each tree under ``path``, and a table of their weights."""
        for i, tree in enumerate(self.trees):
            tree.save(f"{path}/tree-{i}")
        weights = SparkSession.active().createDataFrame(list(enumerate(map(float, self.weights))), "tree int, weight double")
        weights.write.parquet(f"{path}/weights")

    def importance(self) -> list[tuple[str, float]]:
        total = sum(self.weights) or 1.0
        acc = [0.0] * len(self.features)
        for t, w in zip(self.trees, self.weights):
            for j, v in enumerate(t.featureImportances.toArray()):
                acc[j] += w * float(v) / total
        return list(zip(self.features, acc))


def fit(train: DataFrame, features: list[str], label: str, n_estimators: int = 50, max_depth: int = 3,
        learning_rate: float = 1.0, seed: int = 42) -> AdaBoostModel:
    """Fit AdaBoost.R2 with linear loss on rows with finite features and label."""
    spark = train.sparkSession
    work_dir(spark)
    y = F.col(label).cast("double")
    state = (VectorAssembler(inputCols=features, outputCol=VECTOR).transform(train)
             .select(VECTOR, y.alias("_ab_y"), F.lit(1.0).alias(WEIGHT)).persist())
    trees, weights = [], []
    for t in range(n_estimators):
        tree = DecisionTreeRegressor(maxDepth=max_depth, seed=seed + t, featuresCol=VECTOR, labelCol="_ab_y",
                                     weightCol=WEIGHT, predictionCol="_ab_p").fit(state)
        scored = tree.transform(state).withColumn("_ab_e", F.abs(F.col("_ab_y") - F.col("_ab_p")))
        s = scored.agg(F.max("_ab_e").alias("d"), F.sum(F.col(WEIGHT) * F.col("_ab_e")).alias("we"),
                       F.sum(WEIGHT).alias("w"), F.count(F.lit(1)).alias("n")).first()
        if not s["n"]:
            raise ValueError("no training rows")
        if s["d"] == 0.0:
            trees.append(tree)
            weights.append(1.0)
            break
        loss = s["we"] / (s["d"] * s["w"])
        if loss >= 0.5:
            if not trees:
                trees.append(tree)
                weights.append(1.0)
            break
        beta = loss / (1.0 - loss)
        trees.append(tree)
        weights.append(learning_rate * math.log(1.0 / beta))
        if t == n_estimators - 1:
            break
        # Rescale so the weights sum to the row count, which keeps them in range.
        scale = s["n"] / s["w"]
        factor = F.pow(F.lit(beta), (1.0 - F.col("_ab_e") / F.lit(s["d"])) * learning_rate)
        nxt = scored.select(VECTOR, "_ab_y", (F.col(WEIGHT) * factor * F.lit(scale)).alias(WEIGHT))
        nxt = nxt.checkpoint(eager=True) if (t + 1) % CHECKPOINT_EVERY == 0 else nxt.persist()
        nxt.count()
        state.unpersist()
        state = nxt
    state.unpersist()
    return AdaBoostModel(features, trees, weights)
