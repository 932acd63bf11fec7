"""Vectorised Gibbs sampling for the Pitman-Yor Chinese restaurant process (Teh, 2006).

A seating arrangement is stored as a table count per dish (Buntine and Hutter, 2010). Dishes are
conditionally independent given one auxiliary Gamma variable per restaurant: ``c`` customers occupy
``t`` tables with probability proportional to ``S(c, t) * weight ** t``, where S is a generalised
Stirling number.
"""

from dataclasses import dataclass
from functools import cache

import numpy as np

# Above this, table counts are sampled approximately, using the saddle-point mean and variance.
MAX_EXACT_CUSTOMERS = 256


@dataclass(frozen=True)
class Prior:
    discount: float
    strength: float

    def __post_init__(self):
        if not (0 < self.discount < 1 and self.strength > 0):
            raise ValueError(
                "the discount must lie between 0 and 1, and the strength above 0"
            )


@dataclass(frozen=True)
class Seating:
    """Customer and table counts per dish, with restaurant totals and parent probabilities."""

    customers: np.ndarray
    tables: np.ndarray
    all_customers: np.ndarray | int
    all_tables: np.ndarray | int
    parent: np.ndarray | float

    def predict(self, prior: Prior) -> np.ndarray:
        """Return the predictive probability of each dish in its restaurant."""
        existing_table_mass = self.customers - prior.discount * self.tables
        new_table_mass = (
            prior.strength + prior.discount * self.all_tables
        ) * self.parent
        return (existing_table_mass + new_table_mass) / (
            prior.strength + self.all_customers
        )

    def less(
        self, removed_customers: np.ndarray | float, parent: np.ndarray | float
    ) -> "Seating":
        """Return the expected seating without ``removed_customers``, for each dish separately."""
        removed_tables = removed_customers * self.tables / np.maximum(self.customers, 1)
        remaining = self.customers - removed_customers, self.tables - removed_tables
        return Seating(
            *remaining,
            self.all_customers - removed_customers,
            self.all_tables - removed_tables,
            parent
        )


def sample_table_weights(
    all_tables: np.ndarray | int, prior: Prior, rng: np.random.Generator
) -> np.ndarray:
    """Sample each restaurant's auxiliary variable.

    Multiplying it by a dish's parent probability gives that dish's weight.
    """
    return prior.discount * rng.gamma(prior.strength / prior.discount + all_tables)


def sample_table_counts(
    customers: np.ndarray,
    weights: np.ndarray,
    discount: float,
    rng: np.random.Generator,
) -> np.ndarray:
    """Resample each dish's table count given its customer count and weight."""
    tables = np.minimum(customers, 1)
    exact_idx = np.flatnonzero((customers > 1) & (customers <= MAX_EXACT_CUSTOMERS))
    exact_idx = exact_idx[
        np.argsort(customers[exact_idx].astype(np.uint16), kind="stable")
    ]
    sizes, group_starts = np.unique(customers[exact_idx], return_index=True)
    for size, dish_idx in zip(sizes, np.split(exact_idx, group_starts[1:])):
        cumulative = table_odds(size, weights[dish_idx], discount).cumsum(axis=0)
        tables[dish_idx] = 1 + (
            cumulative < rng.random(len(dish_idx)) * cumulative[-1]
        ).sum(axis=0)
    approx_idx = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
    mean, variance = extra_table_moments(
        customers[approx_idx], weights[approx_idx], discount
    )
    tables[approx_idx] = 1 + _sample_counts(
        mean, variance, customers[approx_idx] - 1, rng
    )
    return tables


def table_odds(customers: int, weights: np.ndarray, discount: float) -> np.ndarray:
    """Return unnormalised probabilities of 1 to ``customers`` tables (rows) by weight (columns)."""
    log_counts = _log_stirling(discount, max(customers, MAX_EXACT_CUSTOMERS))[customers]
    tables = np.arange(1, customers + 1)
    log_probs = log_counts[tables, None] + tables[:, None] * np.log(weights)
    return np.exp(log_probs - log_probs.max(axis=0))


def extra_table_moments(
    customers: np.ndarray, weights: np.ndarray, discount: float
) -> tuple[np.ndarray, np.ndarray]:
    """Approximate the mean and variance of the table count minus one, for large customer counts.

    The unnormalised probabilities have the generating function
    exp(weight / discount * (1 - (1 - z) ** discount)). Its saddle point z is found by bisection on
    logit(z).
    """
    low = np.full(len(customers), -700.0)
    high = np.full(len(customers), 700.0)
    for _ in range(40):
        mid = (low + high) / 2
        log_z = -np.logaddexp(0, -mid)
        log_one_minus_z = -np.logaddexp(0, mid)
        is_low = log_z + (discount - 1) * log_one_minus_z < np.log(
            (customers - 1) / weights
        )
        low = np.where(is_low, mid, low)
        high = np.where(is_low, high, mid)
    mean = weights / discount * -np.expm1(discount * log_one_minus_z)
    return mean, mean - (customers - 1) / (1 + (1 - discount) * np.exp(mid))


def _sample_counts(
    mean: np.ndarray,
    variance: np.ndarray,
    max_count: np.ndarray,
    rng: np.random.Generator,
) -> np.ndarray:
    """Sample from a binomial, or a normal near ``max_count`` where binomial variance is too low."""
    trials = np.ceil(mean / np.maximum(1 - variance / mean, 1e-9)).clip(1, max_count)
    binomial = rng.binomial(trials.astype(np.int64), np.minimum(mean / trials, 1))
    normal = (
        rng.normal(mean, np.sqrt(np.maximum(variance, 0))).round().clip(0, max_count)
    )
    return np.where((trials == max_count) & (2 * mean > max_count), normal, binomial)


@cache
def _log_stirling(discount: float, size: int) -> np.ndarray:
    log_stirling = np.full((size + 1, size + 1), -np.inf)
    np.fill_diagonal(log_stirling, 0)
    for customers in range(1, size):
        tables = np.arange(1, customers + 1)
        existing_table_term = log_stirling[customers, tables] + np.log(
            customers - discount * tables
        )
        log_stirling[customers + 1, tables] = np.logaddexp(
            log_stirling[customers, tables - 1], existing_table_term
        )
    return log_stirling
