"""Build the star schema in a warehouse, or open an existing build."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit

from wicketlake.models.registry import (
    MARTS,
    MODELS,
    Models,
    register_staging_views,
    store,
    table_name,
)
from wicketlake.operators.combine import union_by_name
from wicketlake.sources.tables import TableSource
from wicketlake.storage.warehouse import Warehouse


def build(warehouse: Warehouse, source: TableSource) -> Models:
    """Rebuild every table and view in the staging, intermediate and analytics layers.

    A failed model and its downstream models keep their existing tables. All other models are
    still built before the error is raised.
    """
    persisted_names = [name for name, model in MODELS.items() if model.layer]
    models = Models(source).keeping(*persisted_names, keep=partial(store, warehouse))
    return models.using(**register_staging_views(warehouse))


def open_models(warehouse: Warehouse, source: TableSource) -> Models:
    """Open the latest build's models and register their tables and views in the session catalog."""
    layers = {name: model.layer for name, model in MODELS.items() if model.layer}
    tables = {
        name: warehouse.open(layer, table_name(name)) for name, layer in layers.items()
    }
    return Models(source, tables | register_staging_views(warehouse))


def count_mart_rows(models: Models) -> DataFrame:
    """Return ``table_name`` and ``row_count`` for every mart."""
    return union_by_name(
        models[mart].agg(lit(mart).alias("table_name"), count("*").alias("row_count"))
        for mart in MARTS
    )
