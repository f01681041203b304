"""Quality gate that runs the declared data quality assertions against the stored models."""

from __future__ import annotations

import logging
from collections.abc import Collection

from pyspark.sql import DataFrame

from commerce_marts.operators.assertions import check_table, with_overall_status
from commerce_marts.plans.models import ALL_MODELS, MODELS
from commerce_marts.sources.warehouse import Warehouse

# Table holding the result of each assertion from the latest run.
ASSERTION_RESULTS = "assertion_results"

logger = logging.getLogger(__name__)


class QualityGateError(Exception):
    """Raised when assertions fail. The message lists every failure."""


def check_models(
    warehouse: Warehouse,
    model_names: Collection[str] = ALL_MODELS,
    enforce: bool = False,
) -> DataFrame:
    """Run all assertions for the given models, then store and return the results.

    All assertions run even if some fail, and each failure is logged. With ``enforce``, failures
    then raise :class:`QualityGateError` so that the scheduler marks the run as failed.
    """
    checks = (
        check_table(name, warehouse.read(name), model.not_null, model.unique)
        for name, model in MODELS.items()
        if name in model_names and (model.not_null or model.unique)
    )
    warehouse.recover()
    results_df = warehouse.store(ASSERTION_RESULTS, with_overall_status(checks))
    failures = sorted(
        f"{row.assertion}({row.model}.{row.column_name}) has {row.violations} violations"
        for row in results_df.filter("NOT passed").collect()
    )
    for failure in failures:
        logger.warning("Assertion %s.", failure)
    if failures and enforce:
        raise QualityGateError("; ".join(failures))
    return results_df
