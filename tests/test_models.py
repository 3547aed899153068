"""Linear models, cross-validation and selection against brute-force NumPy."""

import math

import numpy as np
import pytest

from adlens.plans import modeling
from adlens.plans.reference_sql import CURRENT_CLEAN_CTE
from tests.helpers import assert_matches_sql, data_dir, duck

FEATURES = ["impressions", "clicks", "cost", "engagements", "reach"]
FINITE = " AND ".join(f"{c} IS NOT NULL AND isfinite(CAST({c} AS DOUBLE))" for c in FEATURES + ["conversions"])


def training_arrays(folder, extra_where="", order=""):
    rows = duck(folder).sql(CURRENT_CLEAN_CTE + f" SELECT stat_id, {', '.join(FEATURES)}, conversions FROM curc "
                            f"WHERE {FINITE} {extra_where} {order}").fetchall()
    arr = np.array([r[1:] for r in rows], dtype=float)
    return [r[0] for r in rows], arr[:, :5], arr[:, 5]


def terms(df):
    return {r["term"]: r["coefficient"] for r in df.collect()}


def design(X):
    return np.column_stack([np.ones(len(X)), X])


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_fit_linear_and_ridge_match_closed_form(spark, scale):
    folder = data_dir(scale)
    _, X, y = training_arrays(folder)
    beta = np.linalg.lstsq(design(X), y, rcond=None)[0]
    got = terms(modeling.fit_linear(spark, folder))
    np.testing.assert_allclose([got["intercept"]] + [got[f] for f in FEATURES], beta, rtol=1e-6, atol=1e-8)
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + np.eye(5), Xc.T @ yc)
    got = terms(modeling.fit_ridge(spark, folder))
    np.testing.assert_allclose([got[f] for f in FEATURES], w, rtol=1e-6, atol=1e-9)
    assert math.isclose(got["intercept"], y.mean() - X.mean(0) @ w, rel_tol=1e-6, abs_tol=1e-8)


def _kkt(X, y, b, w, alpha, rho):
    n = len(y)
    r = y - b - X @ w
    g = -(X.T @ r) / n + alpha * (1 - rho) * w
    scale = np.abs(X.T @ (y - y.mean())).max() / n
    for j in range(len(w)):
        if w[j] != 0:
            assert abs(g[j] + alpha * rho * np.sign(w[j])) <= 1e-6 * scale
        else:
            assert abs(g[j]) <= alpha * rho + 1e-6 * scale
    assert abs(r.mean()) <= 1e-6 * max(1.0, abs(y.mean()))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lasso_and_elasticnet_satisfy_optimality(spark, scale):
    folder = data_dir(scale)
    _, X, y = training_arrays(folder)
    got = terms(modeling.fit_lasso(spark, folder))
    _kkt(X, y, got["intercept"], np.array([got[f] for f in FEATURES]), 1.0, 1.0)
    got = terms(modeling.fit_elasticnet(spark, folder))
    _kkt(X, y, got["intercept"], np.array([got[f] for f in FEATURES]), 1.0, 0.5)


def test_huber_is_a_local_minimum(spark):
    folder = data_dir("sf0.001")
    _, X, y = training_arrays(folder)
    got = terms(modeling.fit_huber(spark, folder))
    eps, alpha = 1.35, 1e-4

    def objective(v):
        b, w, s = v[0], v[1:6], v[6]
        z = (y - b - X @ w) / s
        h = np.where(np.abs(z) < eps, z ** 2, 2 * eps * np.abs(z) - eps ** 2)
        return np.sum(s + h * s) + alpha * np.sum(w ** 2)

    v0 = np.array([got["intercept"]] + [got[f] for f in FEATURES] + [got["scale"]])
    base = objective(v0)
    rng = np.random.default_rng(0)
    for _ in range(50):
        step = rng.normal(size=7) * 1e-3 * np.maximum(np.abs(v0), 1e-3)
        assert objective(v0 + step) >= base - 1e-6 * abs(base)


def test_huber_gradient_is_zero(spark):
    folder = data_dir("sf0.001")
    _, X, y = training_arrays(folder)
    got = terms(modeling.fit_huber(spark, folder))
    w, s = np.array([got[f] for f in FEATURES]), got["scale"]
    r = y - got["intercept"] - X @ w
    near = np.abs(r) < 1.35 * s
    pull = np.where(near, 2 * r / s, 2 * 1.35 * np.sign(r))
    for column in [np.ones(len(y)), *X.T]:
        assert abs(pull @ column) <= 1e-6 * np.abs(pull * column).sum()
    assert abs(np.where(near, 1 - (r / s) ** 2, 1 - 1.35 ** 2).sum()) <= 1e-6 * len(y)


def test_bayesian_ridge_is_a_fixed_point(spark):
    folder = data_dir("sf0.001")
    _, X, y = training_arrays(folder)
    got = terms(modeling.fit_bayesian_ridge(spark, folder))
    a, lam = got["alpha"], got["lambda"]
    Xc, yc = X - X.mean(0), y - y.mean()
    w = np.linalg.solve(Xc.T @ Xc + (lam / a) * np.eye(5), Xc.T @ yc)
    np.testing.assert_allclose([got[f] for f in FEATURES], w, rtol=1e-5, atol=1e-9)
    eig = np.linalg.eigvalsh(Xc.T @ Xc)
    gamma = np.sum(a * eig / (lam + a * eig))
    rss = np.sum((yc - Xc @ w) ** 2)
    assert math.isclose(lam, (gamma + 2e-6) / (w @ w + 2e-6), rel_tol=1e-6)
    assert math.isclose(a, (len(y) - gamma + 2e-6) / (rss + 2e-6), rel_tol=1e-6)


def test_bayesian_ridge_maximises_the_evidence(spark):
    """Both precisions are at a maximum of the marginal likelihood with weak priors over their logarithms."""
    folder = data_dir("sf0.001")
    _, X, y = training_arrays(folder)
    got = terms(modeling.fit_bayesian_ridge(spark, folder))
    Xc, yc = X - X.mean(0), y - y.mean()
    eig, V = np.linalg.eigh(Xc.T @ Xc)
    along = V.T @ Xc.T @ yc

    def evidence(a, lam):
        misfit = a * (yc @ yc - np.sum(a * along**2 / (lam + a * eig)))
        likelihood = 0.5 * (len(y) * math.log(a) + len(eig) * math.log(lam) - np.sum(np.log(lam + a * eig)) - misfit)
        return likelihood + 1e-6 * (math.log(a) - a + math.log(lam) - lam)

    top = evidence(got["alpha"], got["lambda"])
    for up in (0.9, 1.1):
        assert evidence(got["alpha"] * up, got["lambda"]) < top
        assert evidence(got["alpha"], got["lambda"] * up) < top


def test_score_rows_uses_least_squares_fit(spark):
    folder = data_dir("sf0.001")
    _, X, y = training_arrays(folder)
    beta = np.linalg.lstsq(design(X), y, rcond=None)[0]
    feats = " AND ".join(f"{c} IS NOT NULL AND isfinite(CAST({c} AS DOUBLE))" for c in FEATURES)
    rows = duck(folder).sql(CURRENT_CLEAN_CTE + f" SELECT stat_id, {', '.join(FEATURES)} FROM curc WHERE {feats}"
                            ).fetchall()
    expected = {r[0]: beta[0] + np.dot(beta[1:], r[1:]) for r in rows}
    got = {r["stat_id"]: r["prediction"] for r in modeling.score_rows(spark, folder).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert math.isclose(got[k], v, rel_tol=1e-6, abs_tol=1e-6)


def _folds(n):
    q, r = divmod(n, 5)
    sizes = [q + 1 if i < r else q for i in range(5)]
    out = []
    for i, s in enumerate(sizes):
        out += [i] * s
    return np.array(out)


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_cv_scores_and_tune_grid_match_brute_force(spark, scale):
    folder = data_dir(scale)
    _, X, y = training_arrays(folder, "AND date IS NOT NULL", "ORDER BY date, stat_id")
    fold = _folds(len(y))
    r2s, rmses, mses = [], [], {a: [] for a in modeling.RIDGE_GRID}
    for k in range(5):
        tr, te = fold != k, fold == k
        beta = np.linalg.lstsq(design(X[tr]), y[tr], rcond=None)[0]
        e = y[te] - design(X[te]) @ beta
        r2s.append(1 - np.sum(e ** 2) / np.sum((y[te] - y[te].mean()) ** 2))
        rmses.append(np.sqrt(np.mean(e ** 2)))
        Xc, yc = X[tr] - X[tr].mean(0), y[tr] - y[tr].mean()
        for a in modeling.RIDGE_GRID:
            w = np.linalg.solve(Xc.T @ Xc + a * np.eye(5), Xc.T @ yc)
            b = y[tr].mean() - X[tr].mean(0) @ w
            mses[a].append(np.mean((y[te] - b - X[te] @ w) ** 2))
    got = modeling.cv_scores(spark, folder).first()
    assert math.isclose(got["cv_r2_mean"], np.mean(r2s), rel_tol=1e-6)
    assert math.isclose(got["cv_r2_std"], np.std(r2s), rel_tol=1e-5, abs_tol=1e-9)
    assert math.isclose(got["cv_rmse_mean"], np.mean(rmses), rel_tol=1e-6)
    grid = {r["alpha"]: r for r in modeling.tune_grid(spark, folder).collect()}
    best = min(mses, key=lambda a: np.mean(mses[a]))
    for a in modeling.RIDGE_GRID:
        assert math.isclose(grid[a]["mean_mse"], np.mean(mses[a]), rel_tol=1e-6)
    assert grid[best]["chosen"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_correlation_jobs_match_sql(spark, scale):
    folder = data_dir(scale)
    assert_matches_sql(modeling.correlation_matrix(spark, folder), modeling.CORRELATION_MATRIX_SQL, folder,
                       ["col_a", "col_b"])
    assert_matches_sql(modeling.prune_correlated(spark, folder), modeling.PRUNE_CORRELATED_SQL, folder, ["feature"])


def _vifs(X):
    out = []
    for j in range(X.shape[1]):
        others = np.delete(X, j, axis=1)
        w = np.linalg.lstsq(others, X[:, j], rcond=None)[0]
        r2 = 1 - np.sum((X[:, j] - others @ w) ** 2) / np.sum(X[:, j] ** 2)
        out.append(1 / (1 - r2))
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_vif_and_prune_vif_match_brute_force(spark, scale):
    folder = data_dir(scale)
    feats = " AND ".join(f"{c} IS NOT NULL AND isfinite(CAST({c} AS DOUBLE))" for c in FEATURES)
    X = np.array(duck(folder).sql(CURRENT_CLEAN_CTE + f" SELECT {', '.join(FEATURES)} FROM curc WHERE {feats}"
                                  ).fetchall(), dtype=float)
    got = {r["feature"]: r for r in modeling.vif(spark, folder).collect()}
    for f, v in zip(FEATURES, _vifs(X)):
        assert math.isclose(got[f]["vif"], v, rel_tol=1e-6)
        assert got[f]["high_multicollinearity"] == (v > 5)
    remaining, dropped, rnd = list(range(5)), {}, 0
    while len(remaining) > 1:
        v = _vifs(X[:, remaining])
        k = max(range(len(remaining)), key=lambda i: (v[i], -i))
        if not v[k] > 5:
            break
        rnd += 1
        dropped[FEATURES[remaining[k]]] = rnd
        remaining.pop(k)
    got = {r["feature"]: r for r in modeling.prune_vif(spark, folder).collect()}
    for f in FEATURES:
        assert got[f]["dropped"] == (f in dropped)
        assert got[f]["drop_round"] == dropped.get(f)


def test_split_and_sample_are_stable_under_repartitioning(spark):
    folder = data_dir("sf0.01")
    split = modeling.train_test_split(spark, folder)
    n = split.count()
    tests = split.where("is_test").count()
    assert abs(tests - 0.2 * n) <= 0.005 * n + 50
    again = modeling.split_flags(split.select("stat_id").repartition(5)).where("is_test").select("stat_id")
    assert {r[0] for r in again.collect()} == {r[0] for r in split.where("is_test").select("stat_id").collect()}
    sample = [r[0] for r in modeling.sample_rows(spark, folder).collect()]
    assert len(sample) == len(set(sample)) == 100
    resampled = modeling.seeded_sample(split.select("stat_id").repartition(3), 100).collect()
    assert sorted(sample) == sorted(r[0] for r in resampled)
