"""Check that batched trend fitting matches fitting each series individually."""

from unittest.mock import patch

import numpy as np
import pytest

from tarn.operators.forecasting import trend_fit
from tarn.plans.forecasts import MONTHLY_MODELS


@pytest.mark.parametrize("name", MONTHLY_MODELS)
def test_batched_fits_match_individual_fits_with_fewer_solver_calls(name):
    model = MONTHLY_MODELS[name]
    rng = np.random.default_rng(4)
    days = 30 * np.arange(100)
    x = rng.normal(size=(100, len(model.regressors)))
    y = 5 + np.abs(days - 1200) / 300 + np.sin(days / 58) + rng.normal(size=100) / 4
    series = [(days[:n], y[:n], x[:n]) for n in (0, 1, 2, 9, *range(33, 100))]
    with patch.object(
        trend_fit, "solve_lasso", wraps=trend_fit.solve_lasso
    ) as solver_spy:
        batched_fits = trend_fit.fit_many(model, series)
        n_batched_calls = solver_spy.call_count
        individual_fits = [trend_fit.fit_many(model, [s])[0] for s in series]
    assert (
        batched_fits == individual_fits
        and batched_fits[:2] == [None, None]
        and all(batched_fits[2:])
    )
    assert n_batched_calls < (solver_spy.call_count - n_batched_calls) / 2
