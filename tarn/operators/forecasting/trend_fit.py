"""Fit trend and seasonality models within a task, following Taylor and Letham (2018).

The fit is the maximum a posteriori (MAP) estimate under normal errors, with y scaled by its maximum
absolute value and the observed time span scaled to 1. Slope changes have a Laplace prior, which
makes most of them exactly zero; all other coefficients have normal priors.

A fit takes hundreds of small steps, so series of similar length are batched into vectorised NumPy
calls. Padding depends only on a series' own length, so its fit is independent of its batch.
"""

import math
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

YEAR_DAYS, WEEK_DAYS = 365.25, 7.0
INTERVAL_QUANTILES = (0.1, 0.9)
# Prior standard deviations for the initial level and slope, the regressors and the noise scale.
TREND_PRIOR = 5.0
REGRESSOR_PRIOR = 10.0
NOISE_PRIOR = 0.5
# Keeps the priors effective when a very short series could be fitted exactly.
MIN_VARIANCE = 1e-6
MIN_RECENT_RESIDUALS = 10
MAX_STEPS = 200
CONVERGENCE_TOLERANCE = 1e-5
# Series are padded to a multiple of ROW_STEP rows and fitted in batches of about STACK_ROWS rows.
ROW_STEP, STACK_ROWS = 32, 16_384

# Ascending days since the Unix epoch, their values, and a row of regressors for each.
Series = tuple[np.ndarray, np.ndarray, np.ndarray]


@dataclass(frozen=True)
class TrendModel:
    """Model specification: `trend + effects`, or `trend * (1 + effects)` if `multiplicative`.

    The effects are Fourier series of the given orders and standardised `regressors`, which are
    SQL expressions over the series. A `logistic` trend saturates at the maximum observed value.
    """

    yearly_order: int = 5
    weekly_order: int = 0
    regressors: tuple[str, ...] = ()
    multiplicative: bool = False
    logistic: bool = False
    max_changes: int = 25
    change_prior: float = 0.05
    # Lakes are sampled only in summer, so a wider prior leaves winter seasonality unconstrained.
    cycle_prior: float = 0.5


def changepoint_indices(n_rows: int, max_changes: int) -> np.ndarray:
    """Return the indices of candidate changepoints, evenly spaced over the first 80% of rows."""
    last_idx = 4 * n_rows // 5 - 1
    count = min(max_changes, last_idx)
    return (2 * last_idx * np.arange(1, count + 1) + count) // (2 * max(count, 1))


def _fourier_features(days: np.ndarray, period: float, order: int) -> np.ndarray:
    """Return a sine column followed by a cosine column for each harmonic."""
    angles = np.outer(days * (2 * np.pi / period), np.arange(1, order + 1))
    return np.stack([np.sin(angles), np.cos(angles)], axis=2).reshape(
        len(days), 2 * order
    )


def _batch_weighted_sum(weights: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Return the weighted sum of `rows` for each matrix in a batch, using its own `weights`."""
    return (weights[:, None] @ rows)[:, 0]


def _solve_active_set(
    gram: np.ndarray, problem_idx: np.ndarray, pull: np.ndarray, active: np.ndarray
) -> np.ndarray:
    """Solve `gram[problem_idx] @ b = pull` for the `active` coefficients, fixing the rest at 0."""
    solution = np.zeros(pull.shape)
    active_counts = active.sum(axis=1)
    n_coefs = pull.shape[1]
    for n_active in set(active_counts.tolist()):
        group_idx = (active_counts == n_active).nonzero()[0][:, None]
        coef_idx = (
            active[group_idx[:, 0]].nonzero()[1].reshape(len(group_idx), n_active)
        )
        flat_idx = ((problem_idx[group_idx] * n_coefs + coef_idx) * n_coefs)[
            :, :, None
        ] + coef_idx[:, None]
        solution[group_idx, coef_idx] = np.linalg.solve(
            gram.take(flat_idx), pull[group_idx, coef_idx, None]
        )[..., 0]
    return solution


def solve_lasso(
    gram: np.ndarray, pull: np.ndarray, penalty: np.ndarray, start: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Minimise `b'(gram)b / 2 - pull'b + penalty'|b|` with an active-set method.

    Return the solution and whether the exact minimum was reached within `MAX_STEPS`. Accepts a
    single problem or a batch.
    """
    shape, n_coefs = start.shape, start.shape[-1]
    gram = gram.reshape(-1, n_coefs, n_coefs)
    pull, penalty, coefs = (
        values.reshape(-1, n_coefs) for values in (pull, penalty, start)
    )
    solution, is_optimal, pending = (
        coefs.copy(),
        np.zeros(len(coefs), bool),
        np.arange(len(coefs)),
    )
    signs = np.sign(coefs) * (penalty != 0)
    for _ in range(MAX_STEPS):
        active = (penalty == 0) | (signs != 0)
        candidate = _solve_active_set(gram, pending, pull - penalty * signs, active)
        sign_flips = signs * candidate < 0
        is_pending = sign_flips.any(axis=1)
        (blocked,), (feasible,) = is_pending.nonzero(), (~is_pending).nonzero()
        if len(blocked):
            previous = coefs[blocked]
            direction = candidate[blocked] - coefs[blocked]
            step_sizes = np.divide(
                previous,
                -direction,
                out=np.full(previous.shape, np.inf),
                where=sign_flips[blocked],
            )
            candidate[blocked] = (
                previous + step_sizes.min(axis=1, keepdims=True) * direction
            )
            leaving_idx = step_sizes.argmin(axis=1)
            candidate[blocked, leaving_idx] = signs[blocked, leaving_idx] = 0
        solution[pending] = coefs = candidate

        neg_gradient = pull[feasible] - _batch_weighted_sum(
            coefs[feasible], gram[pending[feasible]]
        )
        kkt_violation = np.where(
            active[feasible], 0, np.abs(neg_gradient) - penalty[feasible]
        )
        (suboptimal,) = (~(kkt_violation.max(axis=1) <= 1e-10)).nonzero()
        entering_idx = kkt_violation[suboptimal].argmax(axis=1)
        signs[feasible[suboptimal], entering_idx] = np.sign(
            neg_gradient[suboptimal, entering_idx]
        )
        is_pending[feasible[suboptimal]] = True
        is_optimal[pending] = ~is_pending
        if not is_pending.any():
            break
        pending, pull, penalty, coefs, signs = (
            values[is_pending] for values in (pending, pull, penalty, coefs, signs)
        )
    return solution.reshape(shape), is_optimal.reshape(shape[:-1])


def _fit_map_estimate(
    model: TrendModel, design: np.ndarray, y: np.ndarray, n: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each series' coefficients, residuals, and whether it converged within `MAX_STEPS`.

    `design` has shape (series, coefficient, row); like `y` it is zero-padded after `n` rows.
    Damped Gauss-Newton steps for the coefficients alternate with exact noise variance updates.
    """
    n_coefs = design.shape[1]
    n_trend = 2 + model.max_changes
    n_regressors = len(model.regressors)
    group_sizes = [2, n_trend - 2, n_coefs - n_trend - n_regressors, n_regressors]
    ridge = np.repeat(
        [TREND_PRIOR**-2, 1e-6, model.cycle_prior**-2, REGRESSOR_PRIOR**-2], group_sizes
    )
    laplace = np.repeat([0, 1 / model.change_prior, 0, 0], group_sizes)
    caps = y.max(axis=1, keepdims=True)

    def evaluate(series: np.ndarray, coefs: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the residuals and the prediction's derivatives w.r.t. linear trend and effect."""
        sub_design = design if len(series) == len(design) else design[series]
        trend = _batch_weighted_sum(coefs[:, :n_trend], sub_design[:, :n_trend])
        effect = _batch_weighted_sum(coefs[:, n_trend:], sub_design[:, n_trend:])
        trend_grad = effect_grad = row_mask = sub_design[:, 0]
        if model.logistic:
            trend = caps[series] * (row_mask + np.tanh(trend / 2)) / 2
            trend_grad = trend * (1 - trend / caps[series])
        if model.multiplicative:
            trend_grad = trend_grad * (1 + effect)
            effect_grad = trend
        return y[series] - trend - effect_grad * effect, trend_grad, effect_grad

    def compute_cost(
        series: np.ndarray, coefs: np.ndarray, errors: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the negative log posterior at the optimal noise variance, and that variance."""
        n_rows = n[series]
        sse = np.square(errors).sum(axis=1)
        optimal_variance = (
            2 * sse / (n_rows + np.sqrt(n_rows * n_rows + 4 * sse / NOISE_PRIOR**2))
        )
        variance = np.fmax(MIN_VARIANCE, optimal_variance)
        noise_cost = (
            n_rows * np.log(variance) + sse / variance + variance / NOISE_PRIOR**2
        )
        return (
            noise_cost / 2
            + (ridge * coefs**2 / 2 + laplace * np.abs(coefs)).sum(axis=1),
            variance,
        )

    coefs = np.zeros((len(y), n_coefs))
    pending = np.arange(len(y))
    coefs[:, 0] = y.sum(axis=1) / n
    if model.logistic:
        coefs[:, :1] = 2 * np.arctanh(np.clip(2 * coefs[:, :1] / caps - 1, -0.9, 0.9))
    residuals, trend_grad, effect_grad = state = np.array(evaluate(pending, coefs))
    cost, variance = compute_cost(pending, coefs, residuals)
    converged = np.zeros(len(y), bool)
    for _ in range(MAX_STEPS):
        jacobian = design[pending]
        start = coefs[pending]
        old_cost = cost[pending]
        noise_variance = variance[pending, None]
        if model.logistic or model.multiplicative:
            jacobian[:, :n_trend] *= trend_grad[pending, None]
            jacobian[:, n_trend:] *= effect_grad[pending, None]
        gram = jacobian @ jacobian.mT
        rhs = _batch_weighted_sum(
            residuals[pending], jacobian.mT
        ) + _batch_weighted_sum(start, gram)
        gram.reshape(len(pending), -1)[:, :: n_coefs + 1] += noise_variance * ridge
        candidate, is_optimal = solve_lasso(gram, rhs, noise_variance * laplace, start)
        backtrack_idx = np.arange(len(pending))
        for step_size in (1, 0.5, 0.2, 0.05, 0.01, 0):
            series = pending[backtrack_idx]
            coefs[series] = trial = start[backtrack_idx] + step_size * (
                candidate[backtrack_idx] - start[backtrack_idx]
            )
            state[:, series] = evaluate(series, trial)
            cost[series], variance[series] = compute_cost(
                series, trial, residuals[series]
            )
            backtrack_idx = backtrack_idx[~(cost[series] <= old_cost[backtrack_idx])]
            if not len(backtrack_idx):
                break
        is_done = old_cost - cost[pending] < CONVERGENCE_TOLERANCE
        converged[pending] = is_done & is_optimal
        pending = pending[~is_done]
        if not len(pending):
            break
    return coefs, residuals, converged


def _forecast_std_error(residuals: np.ndarray, n_coefs: int) -> float:
    """Estimate the out-of-sample standard error.

    Errors scale with a lake's level, so only the latest 20% of residuals are used. They are
    inflated by Akaike's final prediction error factor, as in-sample errors are optimistic.
    """
    n = len(residuals)
    recent = residuals[-max(n // 5, MIN_RECENT_RESIDUALS) :]
    return math.sqrt(
        recent @ recent / len(recent) * (n + n_coefs) / max(n - n_coefs, 1)
    )


def _fit_padded_batch(
    model: TrendModel, batch: Sequence[Series], length: int
) -> list[dict]:
    """Fit a batch of series with 2 to `length` rows each and return their parameters."""
    n = np.array([len(series[0]) for series in batch])
    row_mask = np.arange(length) < n[:, None]
    series_idx = np.arange(len(batch))[:, None]
    # Pad by repeating each series' last row, which preserves its min and max.
    row_idx = (n.cumsum() - n)[:, None] + np.minimum(np.arange(length), n[:, None] - 1)
    days, y, regressors = (np.concatenate(arrays)[row_idx] for arrays in zip(*batch))
    scales = np.abs(y).max(axis=1)
    span_days = (days[:, -1] - days[:, 0]).astype(float)
    scales[scales == 0] = 1
    scaled_time = (days - days[:, :1]) / span_days[:, None]

    # A short series' unused changepoints are placed on its last row, where they have no effect.
    changepoints_by_size = {
        size: changepoint_indices(size, model.max_changes) for size in set(n.tolist())
    }
    knots = np.full((len(batch), model.max_changes), length - 1)
    for size, indices in changepoints_by_size.items():
        knots[n == size, : len(indices)] = indices
    regressors = np.ascontiguousarray(regressors.mT)
    weight = row_mask[:, None].astype(float)
    means = (regressors * weight).sum(axis=2) / n[:, None]
    centred = (regressors - means[..., None]) * weight
    has_variance = np.ptp(regressors, axis=2) > 1e-9 * np.maximum(1, np.abs(means))
    std_devs = np.where(
        has_variance, np.sqrt(np.square(centred).sum(axis=2) / n[:, None]), np.inf
    )
    unique_days, day_idx = np.unique(days.ravel(), return_inverse=True)
    seasonalities = ((YEAR_DAYS, model.yearly_order), (WEEK_DAYS, model.weekly_order))
    fourier = np.hstack(
        [_fourier_features(unique_days, *seasonality) for seasonality in seasonalities]
    )[day_idx.reshape(days.shape)]
    linear = scaled_time[:, None] * weight
    hinges = np.maximum(linear - scaled_time[series_idx, knots, None], 0)
    features = [
        weight,
        linear,
        hinges,
        fourier.mT * weight,
        centred / std_devs[..., None],
    ]
    design = np.ascontiguousarray(np.concatenate(features, axis=1))

    coefs, residuals, converged = _fit_map_estimate(
        model, design, y / scales[:, None] * row_mask, n
    )
    split_idx = np.cumsum(
        [2, model.max_changes, 2 * model.yearly_order, 2 * model.weekly_order]
    )
    trend_coefs, slope_deltas, yearly, weekly, regressor_coefs = np.split(
        coefs, split_idx, axis=1
    )

    def extract_parameters(i: int, size: int) -> dict:
        errors = residuals[i, :size]
        change_days = days[i, changepoints_by_size[size]].tolist()
        lower, upper = np.interp(
            INTERVAL_QUANTILES, (np.arange(size) + 0.5) / size, np.sort(errors)
        ).tolist()
        nonzero_changes = [
            change for change in zip(change_days, slope_deltas[i].tolist()) if change[1]
        ]
        return {
            "converged": converged.item(i),
            "first_day": days.item(i, 0),
            "span_days": span_days.item(i),
            "scale": scales.item(i),
            "cap": y[i].max() if model.logistic else None,
            "multiplicative": model.multiplicative,
            "level": trend_coefs.item(i, 0),
            "slope": trend_coefs.item(i, 1),
            "change_days": change_days,
            "turns": nonzero_changes,
            "yearly": yearly[i].tolist(),
            "weekly": weekly[i].tolist(),
            "regressor_centres": means[i].tolist(),
            "regressor_weights": (regressor_coefs[i] / std_devs[i]).tolist(),
            "below": min(lower, 0.0),
            "above": max(upper, 0.0),
            "forecast_error": _forecast_std_error(errors, np.count_nonzero(coefs[i])),
            # The trend's standard deviation one time span ahead, if similar slope changes continue.
            "drift": sum(abs(delta) for _, delta in nonzero_changes)
            * math.sqrt(2 / 3 / max(len(change_days), 1)),
        }

    return [extract_parameters(*entry) for entry in enumerate(n.tolist())]


def fit_many(model: TrendModel, series: Sequence[Series]) -> list[dict | None]:
    """Return the fitted parameters for each of `series`, or None for any that cannot be fitted."""
    fits = [None] * len(series)
    indices_by_length = defaultdict(list)
    for idx, (_, y, _) in enumerate(series):
        if len(y) >= 2 and not (model.logistic and y.max() <= 0):
            indices_by_length[math.ceil(len(y) / ROW_STEP) * ROW_STEP].append(idx)
    for length, indices in indices_by_length.items():
        n_batches = min(math.ceil(len(indices) * length / STACK_ROWS), len(indices))
        for batch in np.array_split(indices, n_batches):
            for idx, fit in zip(
                batch, _fit_padded_batch(model, [series[i] for i in batch], length)
            ):
                fits[idx] = fit
    return fits
