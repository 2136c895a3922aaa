"""Exact Gaussian ARIMA(1,1,1) fitting and forecasting, vectorized over many short series.

The model for the differences ``z`` of a series is ``z[t] = phi * z[t-1] + e[t] + theta * e[t-1]``. For a fixed
``theta`` its likelihood depends on the data only through three polynomials in ``theta``. A whole grid of thetas
therefore costs three matrix products, which makes a global search cheap enough to repeat at every event.

Series are the rows of a matrix, oldest value first. Shorter ones are right-padded with NaN.
"""

from typing import NamedTuple

import numpy as np

# Coefficients are searched as LIMIT * sin(angle), which is densest near -1 and 1, where the likelihood changes fastest.
LIMIT = 0.9999
_ANGLES, _ANGLE_STEP = np.linspace(-np.pi / 2, np.pi / 2, 41, retstep=True)
_SERIES_BATCH_SIZE = 512
_PHI_STEPS = (0.1, 0.04, 0.01)
# When phi and theta cancel, all thetas fit equally well; this penalty selects the one closest to zero.
_TIE_BREAK = 1e-6 * _ANGLES**2


class _Profile(NamedTuple):
    """Sufficient statistics of ``u[t] = z[t] - theta * u[t-1]`` and the initial-state response ``(-theta)**t``."""

    size: np.ndarray
    theta: np.ndarray
    energy: np.ndarray
    lagged_energy: np.ndarray
    cross: np.ndarray
    startup: np.ndarray
    lagged_startup: np.ndarray
    startup_energy: np.ndarray

    def deviance(self, phi: np.ndarray) -> np.ndarray:
        """Return -2 * log-likelihood, up to a constant, with the unknown initial state integrated out."""
        state_variance = (phi + self.theta) ** 2 / (1 - phi * phi)
        determinant = 1 + state_variance * self.startup_energy
        rss = self.energy + phi * (phi * self.lagged_energy - 2 * self.cross)
        rss -= (
            (self.startup - phi * self.lagged_startup) ** 2
            * state_variance
            / determinant
        )
        return self.size * np.log(np.maximum(rss, np.finfo(float).tiny)) + np.log(
            determinant
        )

    def guess_phi(self) -> tuple[np.ndarray, np.ndarray]:
        """Return an approximate maximum-likelihood ``phi`` and its deviance.

        Least squares with an unconstrained initial state is usually enough. It misses slow drift, which the initial
        state absorbs, so a ``phi`` that decays slightly more slowly than ``-theta`` is also evaluated.
        """
        slope = self.lagged_startup / self.startup_energy
        lagged_rss = np.maximum(
            self.lagged_energy - slope * self.lagged_startup, 1e-6 * self.energy
        )
        ols_phi = np.clip(
            (self.cross - slope * self.startup) / lagged_rss, -LIMIT, LIMIT
        )
        drift_phi = -0.2 * self.theta - 0.8 * LIMIT * np.sign(self.theta)
        ols_deviance = self.deviance(ols_phi)
        drift_deviance = self.deviance(drift_phi)
        return np.where(ols_deviance <= drift_deviance, ols_phi, drift_phi), np.minimum(
            ols_deviance, drift_deviance
        )


def _polynomial_coefficients(steps: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Return the coefficients of the three polynomials: differences, reversed differences and lagged products."""
    width = steps.shape[1]
    reversed_steps = steps[:, ::-1].copy()
    padded_rows = np.flatnonzero(size < width)
    reversed_steps[padded_rows] = np.take_along_axis(
        steps[padded_rows], size[padded_rows] - 1 - np.arange(width), axis=1
    )
    spectrum = np.fft.rfft(steps, 1 << (2 * width).bit_length())
    lagged_products = np.fft.irfft(spectrum.real**2 + spectrum.imag**2)[
        :, 1 : width + 1
    ]
    return np.stack([steps, reversed_steps, lagged_products])


def _compute_profile(
    poly_values: np.ndarray,
    sum_squares: np.ndarray,
    size: np.ndarray,
    theta: np.ndarray,
    faded: np.ndarray,
) -> _Profile:
    """Compute the filtered series' sums from the three polynomials at ``-theta`` and ``faded = (-theta)**size``."""
    forward, last, lagged = poly_values
    decay, scale = -theta, 1 / (1 - theta * theta)
    energy = (sum_squares + 2 * decay * lagged - (decay * last) ** 2) * scale
    lagged_energy = energy - last * last
    startup = (forward - decay * faded * last) * scale
    return _Profile(
        size=size,
        theta=theta,
        energy=energy,
        lagged_energy=lagged_energy,
        cross=lagged + decay * lagged_energy,
        startup=startup,
        lagged_startup=decay * startup - faded * last,
        startup_energy=(1 - faded * faded) * scale,
    )


def _interpolate_argmin(values: np.ndarray) -> np.ndarray:
    """Return each row's fractional argmin, by parabolic interpolation through the minimum and its neighbours."""
    padded = np.pad(values, ((0, 0), (1, 1)), mode="reflect")
    min_index = values.argmin(axis=1, keepdims=True)
    left, middle, right = (
        np.take_along_axis(padded, min_index + shift, axis=1) for shift in range(3)
    )
    return min_index + (left - right) / np.maximum(
        2 * (left + right - 2 * middle), 1e-6
    )


def _fit_differences(steps: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Fit zero-padded differences and return ``phi`` and ``theta`` as two rows. No input row may be all zeros."""
    sum_squares = np.einsum("ij,ij->i", steps, steps)[:, None]
    polynomials = _polynomial_coefficients(steps, size)

    thetas = LIMIT * np.sin(_ANGLES)
    powers = np.vander(-thetas, steps.shape[1] + 1, increasing=True).T
    grid = _compute_profile(
        polynomials @ powers[:-1], sum_squares, size, thetas, faded=powers[size[:, 0]]
    )
    theta = LIMIT * np.sin(
        _ANGLES[0] + _ANGLE_STEP * _interpolate_argmin(grid.guess_phi()[1] + _TIE_BREAK)
    )

    poly_values = np.einsum(
        "kij,ij->ki",
        polynomials,
        np.vander(-theta[:, 0], steps.shape[1], increasing=True),
    )
    best = _compute_profile(
        poly_values[..., None], sum_squares, size, theta, faded=(-theta) ** size
    )
    angle = np.arcsin(np.clip(best.guess_phi()[0] / LIMIT, -1, 1))
    for step in _PHI_STEPS:
        angle += step * (
            _interpolate_argmin(
                best.deviance(LIMIT * np.sin(angle + step * np.arange(-2, 3)))
            )
            - 2
        )
    return np.hstack([LIMIT * np.sin(angle), theta]).T


def fit(series: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the maximum-likelihood ``(phi, theta)`` per series, strictly inside (-1, 1). Constant series get zeros."""
    coefficients = np.zeros((2, len(series)))
    for start in range(0, len(series), _SERIES_BATCH_SIZE):
        steps = np.diff(series[start : start + _SERIES_BATCH_SIZE], axis=1)
        is_padding = np.isnan(steps)
        steps[is_padding] = 0
        nonconstant_rows = np.flatnonzero(steps.any(axis=1))
        size = steps.shape[1] - np.count_nonzero(
            is_padding[nonconstant_rows], axis=1, keepdims=True
        )
        coefficients[:, start + nonconstant_rows] = _fit_differences(
            steps[nonconstant_rows], size
        )
    return coefficients[0], coefficients[1]


def forecast(
    series: np.ndarray, phi: np.ndarray, theta: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each series' one-step-ahead forecast and the population standard deviation of its residuals.

    Uses the innovations algorithm (Brockwell and Davis). The first value has no forecast, so it is its own residual.
    """
    values = np.ascontiguousarray(series.T)
    forecasts = np.zeros((len(values) + 1, len(series)))
    forecasts[1] = values[0]
    variance = 1 + (phi + theta) ** 2 / (1 - phi * phi)
    for t in range(1, len(values)):
        gain = theta / variance
        forecasts[t + 1] = (
            values[t]
            + phi * (values[t] - values[t - 1])
            + gain * (values[t] - forecasts[t])
        )
        variance = 1 + theta * (theta - gain)
    observed = ~np.isnan(values)
    return forecasts[observed.sum(axis=0), np.arange(len(series))], np.std(
        values - forecasts[:-1], axis=0, where=observed
    )
