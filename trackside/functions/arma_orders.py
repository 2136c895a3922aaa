"""Exact Gaussian log-likelihoods of every ARMA(p, q) model up to (2, 2), vectorized over many differenced series.

A model is parameterized by four angles: two autoregressive and two moving-average. Their sines are partial
autocorrelations, so every model is stationary and invertible, and a zero angle drops a term.
"""

from itertools import product

import numpy as np

from trackside.functions import arima

ORDERS = tuple(product(range(3), repeat=2))
_SEARCH_STEPS = 12
_SEARCH_ANGLES = np.arange(-9, 10) * np.pi / 18


def log_likelihood(diffs: np.ndarray, angles: np.ndarray) -> np.ndarray:
    """Return the log-likelihood of each model ``(series, model, 4)`` for NaN-padded differences ``(series, time)``."""
    ar1, ar2, ma1, ma2 = np.moveaxis(arima.LIMIT * np.sin(angles), -1, 0)
    ar1, ma1 = ar1 * (1 - ar2), ma1 * (1 + ma2)

    # Row 0 holds the residuals for a zero initial state; rows 1 and 2 their response to the two unknown initial states.
    observed = ~np.isnan(diffs.T)[..., None]
    z = np.pad(np.nan_to_num(diffs.T), ((2, 0), (0, 0)))[..., None]
    responses = np.zeros((len(z), 3, *ar1.shape))
    responses[2:, 0] = z[2:] - ar1 * z[1:-1] - ar2 * z[:-2]
    responses[2, 1] = responses[3, 2] = 1
    for t in range(2, len(z)):
        responses[t] -= ma1 * responses[t - 1] + ma2 * responses[t - 2]
    responses = responses[2:] * observed[:, None]
    gram = np.einsum("ti...,tj...->...ij", responses, responses)

    # The initial states follow the stationary distribution and are integrated out.
    transition = np.stack(
        [ar1, np.ones_like(ar1), ar2, np.zeros_like(ar1)], axis=-1
    ).reshape(*ar1.shape, 2, 2)
    noise_loading = np.stack([ar1 + ma1, ar2 + ma2], axis=-1)
    transition_kron = np.einsum("...ij,...kl->...ikjl", transition, transition).reshape(
        *ar1.shape, 4, 4
    )
    noise_cov = np.einsum("...i,...j->...ij", noise_loading, noise_loading).reshape(
        *ar1.shape, 4, 1
    )
    state_cov = np.linalg.solve(np.eye(4) - transition_kron, noise_cov).reshape(
        *ar1.shape, 2, 2
    )
    correction = np.eye(2) + state_cov @ gram[..., 1:, 1:]
    cross = gram[..., 1:, :1]
    explained_ss = (cross * np.linalg.solve(correction, state_cov @ cross)).sum(
        axis=(-2, -1)
    )
    rss = np.maximum(gram[..., 0, 0] - explained_ss, 1e-12 * gram[..., 0, 0])
    n_obs = observed.sum(axis=0)
    return (
        -(
            n_obs * (np.log(2 * np.pi * rss / n_obs) + 1)
            + np.linalg.slogdet(correction).logabsdet
        )
        / 2
    )


def fitted_likelihoods(series: np.ndarray) -> np.ndarray:
    """Return the best log-likelihood found for each of ``ORDERS``, one row per series. No series may be constant.

    Each order is warm-started from its nested models, with a grid search over the new term's full range, including
    zero. Hill climbing from there guarantees that it never fits worse than those models.
    """
    diffs = np.diff(series, axis=1)
    rows = np.arange(len(series))
    zero_angles = np.zeros((len(series), 1, 4))
    fits = {(1, 1): zero_angles.copy()}
    log_likelihoods = []
    fits[1, 1][:, 0, [0, 2]] = np.arcsin(
        np.column_stack(arima.fit(series)) / arima.LIMIT
    )
    for p, q in ORDERS:
        new_terms = {(p - 1, q): p - 1, (p, q - 1): q + 1}
        grids = (
            fits[order] + np.outer(_SEARCH_ANGLES, np.eye(4)[term])
            for order, term in new_terms.items()
            if order in fits
        )
        candidates = np.concatenate([fits.get((p, q), zero_angles), *grids], axis=1)
        directions = np.array(
            list(
                product(
                    *[
                        (0, -1, 1) if free else (0,)
                        for free in (p > 0, p > 1, q > 0, q > 1)
                    ]
                )
            )
        )
        step_size = np.full(len(series), 0.25)
        for _ in range(_SEARCH_STEPS if p or q else 1):
            scores = log_likelihood(diffs, candidates)
            best_index = scores.argmax(axis=1)
            fits[p, q] = candidates[rows, best_index, None]
            step_size[best_index == 0] /= 2
            candidates = fits[p, q] + step_size[:, None, None] * directions
        log_likelihoods.append(scores[rows, best_index])
    return np.column_stack(log_likelihoods)
