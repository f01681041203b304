"""Vectorized Gibbs sampling for the Pitman-Yor Chinese restaurant process (CRP).

Follows Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes" (2006). In CRP
terms, a restaurant is a context, a dish is a word type, and a customer is an occurrence of a word.
Predictions depend on the seating arrangement only through each dish's table count, so only those
counts are sampled. They are conditionally independent given one auxiliary gamma variable per
restaurant.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from commerce_marts.llm.arrays import find_equal_runs

# Table counts are sampled exactly for dishes with up to this many customers. Larger dishes use a
# saddle-point approximation.
MAX_EXACT_CUSTOMERS = 128


@dataclass(frozen=True)
class Restaurants:
    """One level of the Pitman-Yor hierarchy. Arrays have one value per dish unless noted."""

    discount: float
    strength: float

    def __post_init__(self):
        if not 0 < self.discount < 1 or self.strength <= 0:
            raise ValueError(
                "The discount must lie between 0 and 1, and the strength above 0."
            )

    def predict(
        self, customers, tables, total_customers, total_tables, parent_prob
    ) -> np.ndarray:
        """Return each dish's predictive probability, given its probability at the parent level."""
        new_table_weight = self.strength + self.discount * total_tables
        weights = customers - self.discount * tables + new_table_weight * parent_prob
        return weights / (self.strength + total_customers)

    def draw_openness(self, total_tables, rng: np.random.Generator) -> np.ndarray:
        """Sample each restaurant's auxiliary gamma weight for new tables, given its table total."""
        return self.discount * rng.standard_gamma(
            self.strength / self.discount + total_tables
        )

    def draw_tables(
        self,
        customers: np.ndarray,
        new_table_weight: np.ndarray,
        rng: np.random.Generator,
    ) -> np.ndarray:
        """Resample the table count of each dish, given its customer count.

        ``new_table_weight`` is the restaurant's auxiliary weight from :meth:`draw_openness` times
        the dish's parent probability. The probability of t tables is proportional to
        ``new_table_weight ** t`` times a generalized Stirling number.
        """
        tables = np.minimum(customers, 1)
        exact_dishes = np.flatnonzero(
            (customers > 1) & (customers <= MAX_EXACT_CUSTOMERS)
        )
        exact_dishes = exact_dishes[
            np.argsort(customers[exact_dishes].astype(np.int16), kind="stable")
        ]
        log_stirling = self._log_stirling_numbers()
        for start, length in zip(*find_equal_runs(customers[exact_dishes])):
            dishes = exact_dishes[start : start + length]
            table_counts = np.arange(1, customers[dishes[0]] + 1)[:, None]
            log_weights = log_stirling[
                len(table_counts), table_counts
            ] + table_counts * np.log(new_table_weight[dishes])
            cumulative = np.exp(log_weights - log_weights.max(axis=0)).cumsum(axis=0)
            tables[dishes] += (cumulative < rng.random(length) * cumulative[-1]).sum(
                axis=0
            )

        approx_dishes = np.flatnonzero(customers > MAX_EXACT_CUSTOMERS)
        remaining_customers = customers[approx_dishes] - 1
        new_table_prob = (
            self._expected_openings(
                remaining_customers, new_table_weight[approx_dishes]
            )
            / remaining_customers
        )
        tables[approx_dishes] += rng.binomial(
            remaining_customers, np.minimum(new_table_prob, 1)
        )
        return tables

    def _log_stirling_numbers(self) -> np.ndarray:
        log_stirling = np.full(
            (MAX_EXACT_CUSTOMERS + 1, MAX_EXACT_CUSTOMERS + 1), -np.inf
        )
        log_stirling[1, 1] = 0
        for n in range(1, MAX_EXACT_CUSTOMERS):
            tables = np.arange(1, n + 1)
            existing_table_term = log_stirling[n, tables] + np.log(
                n - self.discount * tables
            )
            log_stirling[n + 1, tables] = np.logaddexp(
                existing_table_term, log_stirling[n, tables - 1]
            )
            log_stirling[n + 1, n + 1] = 0
        return log_stirling

    def _expected_openings(
        self, customers: np.ndarray, new_table_weight: np.ndarray
    ) -> np.ndarray:
        """Approximate the expected number of new tables at the saddle point.

        Solves ``customers = new_table_weight * (1 - r) * r ** (discount - 1)`` by bisecting log r.
        """
        log_r = np.full(len(customers), -256.0)
        step = 128.0
        while step > 1e-9:
            implied_customers = (
                new_table_weight
                * -np.expm1(log_r)
                * np.exp((self.discount - 1) * log_r)
            )
            log_r += np.where(implied_customers > customers, step, -step)
            step /= 2
        return new_table_weight / self.discount * -np.expm1(self.discount * log_r)


@dataclass(frozen=True)
class PitmanYorModel:
    """Parameters of a hierarchical Pitman-Yor bigram model and its Gibbs sampler.

    Each context (previous word) has a restaurant that backs off to a shared root with a uniform
    base distribution. Every table in a context's restaurant is a customer of the root. The chain
    starts with one table per dish, runs ``burn_in`` sweeps, and averages predictions over the next
    ``samples`` sweeps.
    """

    contexts: Restaurants = Restaurants(discount=0.8, strength=10.0)
    root: Restaurants = Restaurants(discount=0.5, strength=1.0)
    burn_in: int = 3
    samples: int = 3
    seed: int = 0

    def __post_init__(self):
        if self.burn_in < 0 or self.samples < 1 or self.seed < 0:
            raise ValueError(
                "A model needs a sample, and neither burn-in nor seed is negative."
            )
