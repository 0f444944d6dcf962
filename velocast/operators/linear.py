"""Linear models solved from Gram statistics.

The distributed work is the Gram pass (``operators.gram``); the solves here
are p-by-p and run on the driver.  Supported:

- ordinary least squares with aliased (linearly dependent) terms dropped in
  term order, as a QR with column pivoting would;
- elastic net on the standardised design,
  ``RSS/(2n) + penalty * (mixture * |b|_1 + (1 - mixture) * |b|^2 / 2)``, with
  an unpenalised intercept, by coordinate descent vectorised over many
  (penalty, mixture, fold) problems at once and polished by an exact
  active-set solve;
- non-negative lasso with intercept, used to blend stacked predictions.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F

from velocast.operators.gram import GramStats

# A term is aliased when, after projecting it on the earlier kept terms, less
# than this share of its centred sum of squares is left.
ALIAS_TOL = 1e-9


@dataclass
class LinearFit:
    """``prediction = intercept + sum_j coef_j * x_j`` over kept terms.

    ``center`` holds a reference value per term; scoring uses the centred form
    ``base + sum_j coef_j * (x_j - center_j)``, which avoids cancellation for
    large-valued terms.
    """

    terms: list[str]
    coef: np.ndarray
    aliased: np.ndarray
    center: np.ndarray
    base: float

    @property
    def intercept(self) -> float:
        keep = ~self.aliased
        return float(self.base - np.sum(self.coef[keep] * self.center[keep]))

    def predict(self, columns: list[Column]) -> Column:
        out = F.lit(float(self.base))
        for c, b, m, a in zip(columns, self.coef, self.center, self.aliased):
            if not a and b != 0.0:
                out = out + F.lit(float(b)) * (c - F.lit(float(m)))
        return out

    def estimates(self) -> list[tuple[str, float | None, bool]]:
        rows: list[tuple[str, float | None, bool]] = [("intercept", self.intercept, False)]
        for t, b, a in zip(self.terms, self.coef, self.aliased):
            rows.append((t, None if a else float(b), bool(a)))
        return rows


def centred(stats: GramStats):
    """Means, centred cross-products and centred x-y products."""
    n = stats.n
    m = stats.sx / n
    ybar = stats.sy / n
    cxx = stats.sxx - n * np.outer(m, m)
    cxy = stats.sxy - n * m * ybar
    syy = stats.syy - n * ybar * ybar
    return m, ybar, cxx, cxy, syy


def alias_pattern(cxx: np.ndarray, tol: float = ALIAS_TOL) -> np.ndarray:
    """Sequential (unpivoted) Cholesky in term order; a term whose residual
    share falls below ``tol`` is marked aliased and skipped."""
    p = cxx.shape[0]
    d = np.sqrt(np.clip(np.diag(cxx), 0.0, None))
    aliased = np.zeros(p, dtype=bool)
    keep: list[int] = []
    chol = np.zeros((p, p))
    for j in range(p):
        if d[j] <= 0.0 or not np.isfinite(d[j]):
            aliased[j] = True
            continue
        rj = cxx[j, :] / (d * d[j] + (d == 0))
        if keep:
            lk = chol[np.ix_(range(len(keep)), range(len(keep)))]
            z = np.linalg.solve(lk, rj[keep])
            resid = 1.0 - float(z @ z)
        else:
            z = np.zeros(0)
            resid = 1.0
        if resid < tol:
            aliased[j] = True
            continue
        k = len(keep)
        chol[k, :k] = z
        chol[k, k] = np.sqrt(resid)
        keep.append(j)
    return aliased


def ols(stats: GramStats, terms: list[str], shift: np.ndarray | None = None,
        aliased: np.ndarray | None = None) -> LinearFit:
    """Least squares with an intercept from (shifted, possibly weighted) Gram
    statistics.  ``aliased`` fixes the dropped terms; by default they are
    found from the statistics themselves."""
    p = len(terms)
    shift = np.zeros(p) if shift is None else np.asarray(shift, dtype=float)
    m, ybar, cxx, cxy, _ = centred(stats)
    if aliased is None:
        aliased = alias_pattern(cxx)
    keep = np.where(~aliased)[0]
    coef = np.zeros(p)
    if len(keep):
        d = np.sqrt(np.diag(cxx)[keep])
        sub = cxx[np.ix_(keep, keep)] / np.outer(d, d)
        coef[keep] = np.linalg.solve(sub, cxy[keep] / d) / d
    # Centre at the training means (in original units).
    return LinearFit(terms, coef, np.asarray(aliased, dtype=bool), m + shift, float(ybar))


def sse(stats: GramStats, fit: LinearFit, shift: np.ndarray) -> float:
    """Sum of squared errors of ``fit`` over the rows summarised by ``stats``
    (Gram sums of ``x - shift``), without another pass over the rows."""
    keep = ~fit.aliased
    b = np.where(keep, fit.coef, 0.0)
    # prediction = base + b'(x - center) = c + b'(x - shift)
    c = fit.base - float(b @ (fit.center - shift))
    return float(stats.syy - 2 * c * stats.sy - 2 * b @ stats.sxy + c * c * stats.n
                 + 2 * c * (b @ stats.sx) + b @ stats.sxx @ b)


# ---------------------------------------------------------------- elastic net

@dataclass
class StandardProblem:
    """Elastic-net inputs on the standardised design: G = Z'Z, c = Z'(y - ybar)."""

    n: float
    ybar: float
    mean: np.ndarray
    sd: np.ndarray
    g: np.ndarray
    c: np.ndarray


def standardise(stats: GramStats, shift: np.ndarray | None = None) -> StandardProblem:
    """Standardise by the rows' own mean and sample sd; constant terms become 0."""
    m, ybar, cxx, cxy, _ = centred(stats)
    n = stats.n
    p = len(m)
    shift = np.zeros(p) if shift is None else np.asarray(shift, dtype=float)
    var = np.clip(np.diag(cxx), 0.0, None) / max(n - 1.0, 1.0)
    sd = np.sqrt(var)
    inv = np.where(sd > 0, 1.0 / np.where(sd > 0, sd, 1.0), 0.0)
    g = cxx * np.outer(inv, inv)
    c = cxy * inv
    return StandardProblem(n, ybar, m + shift, sd, g, c)


def _soft(x: np.ndarray, t: np.ndarray) -> np.ndarray:
    return np.sign(x) * np.maximum(np.abs(x) - t, 0.0)


def elastic_net_many(problems: list[StandardProblem], penalties: np.ndarray,
                     mixtures: np.ndarray, max_sweeps: int = 2000,
                     tol: float = 1e-13) -> np.ndarray:
    """Solve K elastic-net problems; returns standardised slopes (K, p).

    ``problems[k]`` pairs with ``penalties[k]`` and ``mixtures[k]``.  Pure
    ridge problems (mixture 0) are solved directly; the others by
    coordinate descent and an exact active-set polish.
    """
    penalties = np.asarray(penalties, dtype=float)
    mixtures = np.asarray(mixtures, dtype=float)
    out = np.zeros((len(problems), problems[0].g.shape[0] if problems else 0))
    ridge = np.where(mixtures == 0.0)[0]
    other = np.where(mixtures != 0.0)[0]
    for i in ridge:
        pr = problems[i]
        h = pr.g / pr.n + penalties[i] * np.eye(pr.g.shape[0])
        out[i], *_ = np.linalg.lstsq(h, pr.c / pr.n, rcond=None)
    # Problems sharing data and mixture are solved from the largest penalty
    # down, each warm-started at the previous solution.
    paths: dict[tuple[int, float], list[int]] = {}
    for i in other:
        paths.setdefault((id(problems[i]), float(mixtures[i])), []).append(int(i))
    for members in paths.values():
        members.sort(key=lambda i: -penalties[i])
        start = None
        for i in members:
            pr = problems[i]
            lam, alpha = penalties[i], mixtures[i]
            h = pr.g / pr.n + lam * (1.0 - alpha) * np.eye(pr.g.shape[0])
            out[i] = feature_sign(h, pr.c / pr.n, lam * alpha, start=start)
            start = out[i]
    return out


def _solve_sym(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    try:
        x = np.linalg.solve(a, b)
        if np.all(np.isfinite(x)) and np.allclose(a @ x, b, rtol=1e-8, atol=1e-10):
            return x
    except np.linalg.LinAlgError:
        pass
    return np.linalg.lstsq(a, b, rcond=None)[0]


def feature_sign(h: np.ndarray, r: np.ndarray, l1: float, max_iter: int = 1000,
                 tol: float = 1e-10, start: np.ndarray | None = None) -> np.ndarray:
    """Exact minimiser of ``b'Hb/2 - r'b + l1 * |b|_1`` (H positive
    semi-definite) by feature-sign search (Lee, Battle, Raina and Ng, 2006):
    grow the active set by the most violating zero coefficient, solve the
    quadratic on the active set with fixed signs, and line-search to the
    best sign change on the segment."""
    p = len(r)
    b = np.zeros(p) if start is None else np.asarray(start, dtype=float).copy()
    theta = np.sign(b)
    scale = max(1.0, float(np.max(np.abs(r))))

    def objective(v):
        return 0.5 * v @ h @ v - r @ v + l1 * np.abs(v).sum()

    for _ in range(max_iter):
        g = h @ b - r
        zero = b == 0
        active = ~zero
        if np.all(np.abs(g[active] + l1 * theta[active]) <= tol * scale):
            viol = np.where(zero, np.abs(g) - l1, -np.inf)
            j = int(np.argmax(viol))
            if viol[j] <= tol * scale:
                break
            theta[j] = -np.sign(g[j])
            active[j] = True
        for _inner in range(max_iter):
            idx = np.where(active)[0]
            new = _solve_sym(h[np.ix_(idx, idx)], r[idx] - l1 * theta[idx])
            old = b[idx]
            d = new - old
            points = [1.0]
            with np.errstate(divide="ignore", invalid="ignore"):
                t = -old / d
            cross = (np.sign(new) != np.sign(old)) & (d != 0) & (t > 0) & (t < 1)
            points += list(t[cross])
            best, best_val = None, np.inf
            for tt in points:
                v = b.copy()
                v[idx] = old + tt * d
                if tt < 1.0:
                    v[idx][np.abs(v[idx]) < 1e-15] = 0.0
                val = objective(v)
                if val < best_val:
                    best, best_val = v, val
            # Coefficients that reached zero at the chosen point leave the set.
            best[np.abs(best) < 1e-14 * scale] = 0.0
            b = best
            active = b != 0
            theta = np.sign(b)
            g = h @ b - r
            if not active.any() or np.all(np.abs(g[active] + l1 * theta[active]) <= tol * scale):
                break
    return b


def _elastic_net_cd(problems: list[StandardProblem], penalties: np.ndarray,
                    mixtures: np.ndarray, max_sweeps: int, tol: float,
                    chunk: int = 25) -> np.ndarray:
    """Coordinate descent vectorised over problems.  Every ``chunk`` sweeps,
    each unfinished problem tries an exact solve on its current active set
    and signs; problems whose exact solve meets the optimality conditions,
    or whose updates have stalled, leave the batch."""
    k = len(problems)
    g_all = np.stack([pr.g for pr in problems])
    c_all = np.stack([pr.c for pr in problems])
    n_all = np.array([pr.n for pr in problems])
    lam = np.asarray(penalties, dtype=float)
    alpha = np.asarray(mixtures, dtype=float)
    p = g_all.shape[1]
    b_all = np.zeros((k, p))
    done = np.zeros(k, dtype=bool)
    sweeps = 0
    while sweeps < max_sweeps and not done.all():
        idx = np.where(~done)[0]
        g, c, n, b = g_all[idx], c_all[idx], n_all[idx], b_all[idx]
        l1 = lam[idx] * alpha[idx]
        l2 = lam[idx] * (1.0 - alpha[idx])
        diag = np.einsum("kjj->kj", g) / n[:, None]
        denom = diag + l2[:, None]
        safe = np.where(denom > 0, denom, 1.0)
        worst = np.zeros(len(idx))
        for _ in range(chunk):
            worst[:] = 0.0
            for j in range(p):
                rho = (c[:, j] - np.einsum("kp,kp->k", g[:, j, :], b)) / n + diag[:, j] * b[:, j]
                new = np.where(denom[:, j] > 0, _soft(rho, l1) / safe[:, j], 0.0)
                delta = new - b[:, j]
                b[:, j] = new
                worst = np.maximum(worst, delta * delta * diag[:, j])
        sweeps += chunk
        b_all[idx] = b
        # Optimality conditions, vectorised: subgradient residual per problem.
        grad = (np.einsum("kjp,kp->kj", g, b) - c) / n[:, None] + l2[:, None] * b
        act = b != 0
        viol = np.where(act, np.abs(grad + l1[:, None] * np.sign(b)),
                        np.maximum(np.abs(grad) - l1[:, None], 0.0))
        scale = np.maximum(1.0, np.max(np.abs(c), axis=1) / n)
        ok_kkt = np.max(viol, axis=1) <= 1e-9 * scale
        for pos, i in enumerate(idx):
            if ok_kkt[pos] or worst[pos] < tol:
                done[i] = True
            elif sweeps % (4 * chunk) == 0:
                cand, ok = _polish(problems[i], lam[i], alpha[i], b_all[i])
                if ok:
                    b_all[i] = cand
                    done[i] = True
    return b_all


def _objective(pr: StandardProblem, lam: float, alpha: float, b: np.ndarray) -> float:
    quad = 0.5 * (b @ pr.g @ b) / pr.n - (pr.c @ b) / pr.n
    return quad + lam * (alpha * np.abs(b).sum() + 0.5 * (1 - alpha) * (b @ b))


def _polish(pr: StandardProblem, lam: float, alpha: float,
            b: np.ndarray) -> tuple[np.ndarray, bool]:
    """Exact solve on the active set and signs found by coordinate descent.
    Returns the solution and True when it satisfies the optimality
    conditions and does not raise the objective, else ``b`` and False."""
    active = np.abs(b) > 0
    if not active.any():
        grad = -pr.c / pr.n
        return b, bool(np.all(np.abs(grad) <= lam * alpha * (1 + 1e-9) + 1e-12))
    idx = np.where(active)[0]
    s = np.sign(b[idx])
    h = pr.g[np.ix_(idx, idx)] / pr.n + lam * (1 - alpha) * np.eye(len(idx))
    rhs = pr.c[idx] / pr.n - lam * alpha * s
    sol, *_ = np.linalg.lstsq(h, rhs, rcond=None)
    if np.any(np.sign(sol) != s):
        return b, False
    cand = np.zeros_like(b)
    cand[idx] = sol
    grad = (pr.g @ cand - pr.c) / pr.n + lam * (1 - alpha) * cand
    inactive = ~active
    scale = max(1.0, float(np.max(np.abs(pr.c / pr.n))))
    if np.any(np.abs(grad[inactive]) > lam * alpha + 1e-10 * scale):
        return b, False
    resid = grad[idx] + lam * alpha * s
    if np.any(np.abs(resid) > 1e-8 * scale):
        return b, False
    if _objective(pr, lam, alpha, cand) <= _objective(pr, lam, alpha, b) + 1e-12 * scale:
        return cand, True
    return b, False


def standard_fit(pr: StandardProblem, slopes: np.ndarray, terms: list[str]) -> LinearFit:
    """Turn standardised slopes into a fit scored on raw terms."""
    inv = np.where(pr.sd > 0, 1.0 / np.where(pr.sd > 0, pr.sd, 1.0), 0.0)
    coef = slopes * inv
    return LinearFit(terms, coef, np.zeros(len(terms), dtype=bool), pr.mean.copy(), float(pr.ybar))


# ----------------------------------------------------- non-negative lasso blend

def nonneg_lasso(stats: GramStats, penalty: float, max_sweeps: int = 30,
                 tol: float = 1e-16) -> tuple[float, np.ndarray]:
    """min sum((y - b0 - P w)^2)/(2n) + penalty * sum(w), w >= 0, b0 free.

    Projected coordinate descent followed by an active-set refinement
    (Lawson-Hanson on the centred quadratic).  Returns (b0, w).
    """
    m, ybar, cxx, cxy, _ = centred(stats)
    n = stats.n
    q = cxx / n
    r = cxy / n - penalty
    p = len(r)
    w = np.zeros(p)
    d = np.diag(q)
    for _ in range(max_sweeps):
        worst = 0.0
        for j in range(p):
            if d[j] <= 0:
                continue
            g = r[j] - q[j] @ w + d[j] * w[j]
            new = max(0.0, g / d[j])
            delta = new - w[j]
            if delta:
                w[j] = new
                worst = max(worst, delta * delta * d[j])
        if worst < tol:
            break
    w = _active_set_nnqp(q, r, w)
    b0 = float(ybar - m @ w)
    return b0, w


def _active_set_nnqp(q: np.ndarray, r: np.ndarray, w0: np.ndarray,
                     max_iter: int = 500) -> np.ndarray:
    """min 0.5 w'Qw - r'w subject to w >= 0, warm-started at ``w0``."""
    p = len(r)
    w = w0.copy()
    passive = w > 0
    for _ in range(max_iter):
        # Solve on the passive set, stepping back while any weight goes negative.
        for _inner in range(p + 1):
            idx = np.where(passive)[0]
            z = np.zeros(p)
            if len(idx):
                z[idx], *_ = np.linalg.lstsq(q[np.ix_(idx, idx)], r[idx], rcond=None)
            if np.all(z[idx] > 0):
                w = z
                break
            neg = idx[z[idx] <= 0]
            ratios = w[neg] / np.maximum(w[neg] - z[neg], 1e-300)
            t = float(np.clip(np.min(ratios), 0.0, 1.0))
            w = w + t * (z - w)
            passive &= w > 1e-15
            w[~passive] = 0.0
        grad = r - q @ w
        cand = np.where(~passive & (grad > 1e-13))[0]
        if len(cand) == 0:
            break
        passive[cand[np.argmax(grad[cand])]] = True
    return np.maximum(w, 0.0)
