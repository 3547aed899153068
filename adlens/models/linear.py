"""Linear regression family fitted from distributed sufficient statistics.

Every estimator runs one aggregation pass over the training rows
(``gram.moments``) and then solves a p x p problem on the Spark driver:

* ordinary least squares and ridge (``RSS + alpha * |w|²``) in closed form;
* lasso and elastic net (``RSS / 2n + alpha * rho * |w|_1 + alpha * (1 - rho) / 2 * |w|²``)
  by cyclic coordinate descent on the covariance form, which needs only the
  Gram matrix;
* Bayesian ridge by MacKay's evidence fixed point (Gamma(1e-6, 1e-6)
  priors on both precisions), iterated to convergence on the eigenbasis;
* Huber regression through Spark ML's ``LinearRegression(loss="huber")``,
  which jointly estimates the scale as in Owen (2007).

The intercept is never penalised: features and label are centred first.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.functions.columns import all_finite, clean
from adlens.models.gram import Moments, moments, product_sums
from adlens.operators.scoring import LinearPredictor


@dataclass
class LinearFit:
    features: list[str]
    coef: np.ndarray
    intercept: float
    extra: dict[str, float]

    def predictor(self) -> LinearPredictor:
        return LinearPredictor(dict(zip(self.features, map(float, self.coef))), float(self.intercept))

    def terms(self) -> list[tuple[str, float]]:
        rows = [("intercept", float(self.intercept))]
        rows += [(f, float(c)) for f, c in zip(self.features, self.coef)]
        rows += [(k, float(v)) for k, v in self.extra.items()]
        return rows

    def to_frame(self, spark) -> DataFrame:
        return spark.createDataFrame(self.terms(), "term string, coefficient double")

    def save(self, path: str) -> None:
        self.to_frame(SparkSession.active()).write.parquet(path)


def training_rows(df: DataFrame, features: list[str], label: str) -> DataFrame:
    """Rows where the label and every feature are present and finite."""
    return df.where(all_finite([*features, label]))


def _split(m: Moments, features: list[str], label: str):
    names = [*features, label]
    S, mean = m.sub(names)
    p = len(features)
    return S[:p, :p], S[:p, p], S[p, p], mean[:p], mean[p]


def _solve(A: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Solve ``A w = b`` after scaling ``A`` to unit diagonal (features span
    several orders of magnitude)."""
    d = np.sqrt(np.where(np.diag(A) > 0, np.diag(A), 1.0))
    As = A / np.outer(d, d)
    ws = np.linalg.lstsq(As, b / d, rcond=None)[0]
    return ws / d


def ols_from_moments(m: Moments, features: list[str], label: str, alpha: float = 0.0) -> LinearFit:
    Sxx, Sxy, _, mx, my = _split(m, features, label)
    w = _solve(Sxx + alpha * np.eye(len(features)), Sxy)
    return LinearFit(features, w, float(my - mx @ w), {})


def fit_ols(df: DataFrame, features: list[str], label: str) -> LinearFit:
    """Least squares with an unpenalised intercept."""
    return ols_from_moments(moments(training_rows(df, features, label), [*features, label]), features, label)


def fit_ridge(df: DataFrame, features: list[str], label: str, alpha: float = 1.0) -> LinearFit:
    """Minimises ``RSS + alpha * sum(w²)`` (summed, not averaged)."""
    m = moments(training_rows(df, features, label), [*features, label])
    return ols_from_moments(m, features, label, alpha)


SWEEPS_PER_TRY = 20


def _minimum_with_signs(Sxx: np.ndarray, Sxy: np.ndarray, signs: np.ndarray, l1: float, l2: float) -> np.ndarray | None:
    """The elastic-net minimum if its coefficients have these signs, else None."""
    used = signs != 0
    w = np.zeros(len(signs))
    w[used] = _solve(Sxx[np.ix_(used, used)] + l2 * np.eye(used.sum()), Sxy[used] - l1 * signs[used])
    slope = Sxy - Sxx @ w - l2 * w
    rounding = 1e-9 * max(1.0, float(np.max(np.abs(Sxy))))
    optimal = (np.sign(w) == signs).all() and (np.abs(slope - l1 * signs)[used] <= rounding).all() \
        and (np.abs(slope[~used]) <= l1 + rounding).all()
    return w if optimal else None


def elastic_net_from_moments(m: Moments, features: list[str], label: str, alpha: float = 1.0,
                             l1_ratio: float = 0.5, tol: float = 1e-13, max_iter: int = 200_000) -> LinearFit:
    """Minimise ``RSS/2n + alpha*rho*|w|_1 + alpha*(1-rho)/2*|w|²``.

    Coordinate descent finds which coefficients are zero and the signs of the others. Given
    these, the minimum solves a linear system, which spares the slow last steps of the descent.
    """
    Sxx, Sxy, _, mx, my = _split(m, features, label)
    n, p = m.n, len(features)
    l1 = n * alpha * l1_ratio
    l2 = n * alpha * (1.0 - l1_ratio)
    w = np.zeros(p)
    diag = np.diag(Sxx)
    scale = max(1.0, float(np.max(np.abs(Sxy))))
    for sweep in range(1, max_iter + 1):
        biggest = 0.0
        for j in range(p):
            if diag[j] <= 0:
                continue
            rho = Sxy[j] - Sxx[j] @ w + Sxx[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - l1, 0.0) / (diag[j] + l2)
            biggest = max(biggest, abs(new - w[j]) * diag[j])
            w[j] = new
        if biggest <= tol * scale:
            break
        if sweep % SWEEPS_PER_TRY == 0:
            solved = _minimum_with_signs(Sxx, Sxy, np.sign(w), l1, l2)
            if solved is not None:
                w = solved
                break
    w = np.where(w == 0.0, 0.0, w)
    return LinearFit(features, w, float(my - mx @ w), {})


def fit_elastic_net(df: DataFrame, features: list[str], label: str, alpha: float = 1.0,
                    l1_ratio: float = 0.5) -> LinearFit:
    m = moments(training_rows(df, features, label), [*features, label])
    return elastic_net_from_moments(m, features, label, alpha, l1_ratio)


def fit_lasso(df: DataFrame, features: list[str], label: str, alpha: float = 1.0) -> LinearFit:
    return fit_elastic_net(df, features, label, alpha, 1.0)


def bayesian_ridge_from_moments(m: Moments, features: list[str], label: str, a1: float = 1e-6,
                                a2: float = 1e-6, l1: float = 1e-6, l2: float = 1e-6,
                                max_iter: int = 100_000, tol: float = 1e-12) -> LinearFit:
    """Evidence maximisation for ``y = Xw + e``, ``e ~ N(0, 1/alpha)``,
    ``w ~ N(0, I/lambda)``, starting from ``alpha = 1/var(y)``, ``lambda = 1``."""
    Sxx, Sxy, Syy, mx, my = _split(m, features, label)
    n = m.n
    eig, V = np.linalg.eigh(Sxx)
    eig = np.clip(eig, 0.0, None)
    Vty = V.T @ Sxy
    alpha = 1.0 / (Syy / n) if Syy > 0 else 1.0
    lam = 1.0

    def coef(a, lm):
        return V @ (Vty / (eig + lm / a))

    for _ in range(max_iter):
        w = coef(alpha, lam)
        rss = Syy - 2.0 * w @ Sxy + w @ Sxx @ w
        gamma = float(np.sum(alpha * eig / (lam + alpha * eig)))
        new_lam = (gamma + 2.0 * l1) / (float(w @ w) + 2.0 * l2)
        new_alpha = (n - gamma + 2.0 * a1) / (max(rss, 0.0) + 2.0 * a2)
        done = abs(new_lam - lam) <= tol * lam and abs(new_alpha - alpha) <= tol * alpha
        alpha, lam = new_alpha, new_lam
        if done:
            break
    w = coef(alpha, lam)
    return LinearFit(features, w, float(my - mx @ w), {"alpha": alpha, "lambda": lam})


def fit_bayesian_ridge(df: DataFrame, features: list[str], label: str) -> LinearFit:
    m = moments(training_rows(df, features, label), [*features, label])
    return bayesian_ridge_from_moments(m, features, label)


def fit_huber(df: DataFrame, features: list[str], label: str, epsilon: float = 1.35,
              alpha: float = 1e-4, max_iter: int = 1000, tol: float = 1e-10) -> LinearFit:
    """Minimises ``sum(sigma + H(r / sigma) * sigma) + alpha * |w|²`` over ``w``,
    the intercept and ``sigma > 0`` with Spark ML's distributed L-BFGS, then
    Newton steps. Spark's objective is this one divided by ``2n``, hence
    ``regParam = alpha / n``."""
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    rows = training_rows(df, features, label)
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        rows.select(*[clean(f).alias(f) for f in features], clean(label).alias("_label")))
    n = rows.count()
    lr = LinearRegression(featuresCol="_features", labelCol="_label", loss="huber", epsilon=epsilon,
                          regParam=alpha / max(n, 1), elasticNetParam=0.0, standardization=False,
                          fitIntercept=True, maxIter=max_iter, tol=tol)
    model = lr.fit(assembled)
    at = np.array([model.intercept, *model.coefficients.toArray(), model.scale])
    at = _refine_huber(assembled.select(*[clean(f).alias(f) for f in features], "_label"), features, at, epsilon, alpha)
    return LinearFit(features, at[1:-1], float(at[0]), {"scale": float(at[-1])})


def _refine_huber(rows: DataFrame, features: list[str], at: np.ndarray, epsilon: float, alpha: float,
                  steps: int = 20) -> np.ndarray:
    """Newton steps from a point near the minimum to the minimum itself.

    ``at`` holds intercept, weights and scale. Each step is one aggregation of
    products of columns over the rows within ``epsilon`` scales, and of signs
    over the rest.
    """
    p = len(features) + 1
    for _ in range(steps):
        columns = [F.lit(1.0), *[F.col(f) for f in features]]
        residual = F.col("_label") - sum((c * float(w) for c, w in zip(columns, at[:-1])), F.lit(0.0))
        near = F.abs("_r") < epsilon * float(at[-1])
        columns.append(F.col("_r"))
        pairs = [(i, j) for i in range(p + 1) for j in range(i, p + 1)]
        sums = [F.sum(F.when(near, columns[i] * columns[j]).otherwise(0.0)) for i, j in pairs]
        sums += [F.sum(F.when(near, 0.0).otherwise(F.signum("_r") * c)) for c in columns[:p]]
        found = rows.withColumn("_r", residual).agg(*sums, F.sum(F.when(near, 0.0).otherwise(1.0))).first()
        inner, (*signs, far) = np.zeros((p + 1, p + 1)), found[len(pairs):]
        for (i, j), value in zip(pairs, found):
            inner[i, j] = inner[j, i] = value
        s, penalty = at[-1], 2.0 * alpha * np.r_[0.0, np.ones(p - 1)]
        gradient = np.r_[-2.0 * inner[:p, p] / s - 2.0 * epsilon * np.array(signs) + penalty * at[:-1],
                         inner[0, 0] - inner[p, p] / s ** 2 + far * (1.0 - epsilon ** 2)]
        curvature = np.block([[2.0 * inner[:p, :p] / s + np.diag(penalty), 2.0 * inner[:p, p:] / s ** 2],
                              [2.0 * inner[p:, :p] / s ** 2, 2.0 * inner[p:, p:] / s ** 3]])
        unit = 1.0 / np.sqrt(np.maximum(np.diag(curvature), 1e-300))  # features differ by orders of magnitude
        move = unit * np.linalg.lstsq(curvature * np.outer(unit, unit), -gradient * unit, rcond=None)[0]
        if s + move[-1] <= 0:
            break
        at = at + move
        if np.max(np.abs(move) / unit) < 1e-9 * np.sqrt(max(inner[0, 0], 1.0)):
            break
    return at


def score(df: DataFrame, fit: LinearFit, key: str = "stat_id") -> DataFrame:
    """Predict for every row whose features are present and finite."""
    return df.where(all_finite(fit.features)).select(key, fit.predictor().expr().alias("prediction"))


def fold_moments(df: DataFrame, names: list[str], fold_col: str = "fold") -> tuple[np.ndarray, dict[int, dict]]:
    """Per-fold count, sums and sums of products of ``names`` shifted by their
    overall means (so per-fold Gram matrices can be combined without loss)."""
    return product_sums(df, names, fold_col)


def training_moments(names: list[str], shift: np.ndarray, per: dict[int, dict], held_out) -> Moments:
    """Moments of every fold except ``held_out``, from per-fold sums."""
    n = sum(v["n"] for k, v in per.items() if k != held_out)
    s = sum(v["s"] for k, v in per.items() if k != held_out)
    q = sum(v["q"] for k, v in per.items() if k != held_out)
    mean_shifted = s / n
    S = q - n * np.outer(mean_shifted, mean_shifted)
    return Moments(list(names), n, mean_shifted + shift, S, np.zeros_like(S))
