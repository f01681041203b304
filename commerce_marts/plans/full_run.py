"""The end-to-end pipeline: landed files, facts, staging, marts, assertions and headline metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame

from commerce_marts.plans import models
from commerce_marts.plans.loading import (
    ALL_FIELDS_OPTIONS,
    LoadOptions,
    load_order_files,
)
from commerce_marts.plans.pages import read_page
from commerce_marts.plans.quality import check_models
from commerce_marts.plans.refresh import rebuild_models
from commerce_marts.sources.warehouse import Warehouse


def run_full_pipeline(
    warehouse: Warehouse,
    files: DataFrame,
    load_id: str | None = None,
    options: LoadOptions = ALL_FIELDS_OPTIONS,
) -> DataFrame:
    """Load the files, rebuild and check the models, and return headline metrics per month.

    Invalid files are recorded in the load log and failed assertions in their own table; neither
    blocks the result. If the warehouse has a database, the facts and models are registered in it.
    """
    load_order_files(warehouse, files, load_id, options)
    rebuild_models(warehouse, models.BUSINESS_MODELS)
    check_models(warehouse, models.BUSINESS_MODELS)
    return read_page(warehouse, "headlines")
