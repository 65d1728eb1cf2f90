"""Flattening items into connection inventory rows.

Each item becomes an array of connection structs chosen by its lower-cased
type, and one ``inline`` turns the arrays into rows:

* ``semanticmodel``/``dataset``: one row per ``datasources`` element;
* ``dataflow``: one per element of ``sources`` when non-empty, else ``entities``;
* ``pipeline``: one per ``activities`` element, with or without a linked service;
* ``lakehouse``/``notebook``: one per element of ``connections`` then ``lineage``;
* any other or missing type: exactly one placeholder row.

A connection-bearing item with no sources gives no row. ``a ?? b`` below means
``a`` unless it is NULL, missing or ``""``, else ``b`` as it is.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope import schemas
from tenantscope.functions import (
    as_array, build_target, capitalize_first, count_elements, first_nonempty, is_falsy, is_nonempty, lower_or,
    vtext,
)
from tenantscope.operators.payloads import item_elements, item_fields

SEMANTIC_TYPES = ("semanticmodel", "dataset")
DATAFLOW_TYPES = ("dataflow",)
PIPELINE_TYPES = ("pipeline",)
LAKEHOUSE_NOTEBOOK_TYPES = ("lakehouse", "notebook")
BRANCH_TYPES = SEMANTIC_TYPES + DATAFLOW_TYPES + PIPELINE_TYPES + LAKEHOUSE_NOTEBOOK_TYPES

def _null_text() -> Column:
    return F.lit(None).cast("string")


def _connection(label: Column, connector: Column, server: Column, database: Column, endpoint: Column,
                on_prem: Column, generation: Column) -> Column:
    return F.struct(
        label.alias("item_type"),
        connector.alias("connector"),
        server.alias("server"),
        database.alias("database"),
        endpoint.alias("endpoint"),
        F.coalesce(on_prem, F.lit(False)).alias("on_prem"),
        generation.alias("generation"),
        F.lit(False).alias("is_marker"),
    )


def _semantic_model(item: Column) -> Column:
    def one(ds: Column) -> Column:
        return _connection(
            F.lit("SemanticModel"),
            lower_or(vtext(ds, "$.connectionDetails.datasourceType")),
            first_nonempty(vtext(ds, "$.connectionDetails.server"), vtext(ds, "$.connectionDetails.host")),
            first_nonempty(vtext(ds, "$.connectionDetails.database"), vtext(ds, "$.connectionDetails.db")),
            _null_text(),
            is_nonempty(vtext(ds, "$.gatewayId")),
            _null_text(),
        )
    return F.transform(as_array(item, "$.datasources"), one)


def _generation(item: Column) -> Column:
    """``generation ?? properties.generation`` as text, where ``0`` (any falsy value) also falls through."""
    own = F.try_variant_get(item, "$.generation", "variant")
    fallback = vtext(item, "$.properties.generation")
    return F.when(F.coalesce(~is_falsy(own), F.lit(False)), F.try_variant_get(own, "$", "string")).otherwise(fallback)


def _dataflow(item: Column, generation: Column | None = None) -> Column:
    sources = as_array(item, "$.sources")
    chosen = F.when(count_elements(sources) > 0, sources).otherwise(as_array(item, "$.entities"))
    generation = _generation(item) if generation is None else generation

    def one(src: Column) -> Column:
        return _connection(
            F.lit("Dataflow"),
            lower_or(first_nonempty(vtext(src, "$.type"), vtext(src, "$.provider"))),
            _null_text(), _null_text(),
            first_nonempty(vtext(src, "$.url"), vtext(src, "$.path")),
            F.lit(False),
            generation,
        )
    return F.transform(chosen, one)


def _pipeline(item: Column) -> Column:
    def one(activity: Column) -> Column:
        return _connection(
            F.lit("Pipeline"),
            lower_or(first_nonempty(vtext(activity, "$.linkedService.type"), vtext(activity, "$.type"))),
            _null_text(), _null_text(),
            first_nonempty(vtext(activity, "$.linkedService.url"), vtext(activity, "$.linkedService.endpoint")),
            is_nonempty(vtext(activity, "$.linkedService.gatewayId")),
            _null_text(),
        )
    return F.transform(as_array(item, "$.activities"), one)


def _lakehouse_notebook(item: Column, item_type: Column) -> Column:
    empty = F.array().cast("array<variant>")
    refs = F.concat(F.coalesce(as_array(item, "$.connections"), empty),
                    F.coalesce(as_array(item, "$.lineage"), empty))
    label = capitalize_first(item_type)

    def one(ref: Column) -> Column:
        # A missing isCloud means cloud; a present but falsy one (null included) means on-premises.
        flag = F.try_variant_get(ref, "$.isCloud", "variant")
        return _connection(
            label,
            lower_or(vtext(ref, "$.type")),
            _null_text(), _null_text(),
            first_nonempty(vtext(ref, "$.url"), vtext(ref, "$.endpoint")),
            F.coalesce(is_falsy(flag), F.lit(False)),
            _null_text(),
        )
    return F.transform(refs, one)


def _placeholder(item_type: Column) -> Column:
    return F.array(_connection(capitalize_first(item_type), F.lit("unknown"), _null_text(), _null_text(),
                               _null_text(), F.lit(False), _null_text()))


def item_connections(item: Column, item_type: Column, generation: Column | None = None) -> Column:
    """The connection structs of one item, chosen by its lower-cased type.

    ``generation`` may carry a dataflow's generation already computed per item,
    so it is not recomputed for every source.
    """
    return (F.when(item_type.isin(*SEMANTIC_TYPES), _semantic_model(item))
            .when(item_type.isin(*DATAFLOW_TYPES), _dataflow(item, generation))
            .when(item_type.isin(*PIPELINE_TYPES), _pipeline(item))
            .when(item_type.isin(*LAKEHOUSE_NOTEBOOK_TYPES), _lakehouse_notebook(item, item_type))
            .otherwise(_placeholder(item_type)))


def connection_columns(cloud_connectors: Iterable[str] = schemas.CLOUD_CONNECTORS) -> list[Column]:
    """The 18 inventory columns from an exploded connection struct ``c``."""
    scope = F.when(F.col("c.on_prem"), F.lit("OnPremViaGateway")).otherwise(F.lit("Cloud"))
    return [
        F.col("workspace_id"), F.col("workspace_name"), F.col("workspace_kind"), F.col("workspace_users"),
        F.col("item_id"), F.col("item_name"), F.col("c.item_type").alias("item_type"),
        F.col("item_creator"), F.col("item_modified_by"), F.col("item_modified_date"),
        F.col("c.connector").alias("connector"),
        build_target(F.col("c.server"), F.col("c.database"), F.col("c.endpoint")).alias("target"),
        F.col("c.server").alias("server"), F.col("c.database").alias("database"),
        F.col("c.endpoint").alias("endpoint"),
        scope.alias("connection_scope"),
        ((scope == F.lit("Cloud")) | F.col("c.connector").isin(list(cloud_connectors))).alias("cloud"),
        F.col("c.generation").alias("generation"),
    ]


def flatten_workspaces(workspaces: DataFrame, item_types: Iterable[str] | None = None,
                       placeholders: bool = True, extra_columns: Iterable[str] = (),
                       cloud_connectors: Iterable[str] = schemas.CLOUD_CONNECTORS,
                       workspace_markers: bool = False) -> DataFrame:
    """Connection rows for workspace elements that already carry workspace_name/kind/users.

    ``item_types`` keeps only items of those lower-cased types; ``placeholders``
    false drops items without a connection branch. ``extra_columns`` are carried
    through (for example payload coordinates used to choose survivors). With
    ``workspace_markers`` every workspace element also yields one row with
    ``is_marker`` true and NULL item and connection columns, so a job that needs
    both the scanned workspaces and their connections reads the payloads once.
    """
    extra = list(extra_columns)
    elements = workspaces
    if workspace_markers:
        no_items = F.array().cast("array<variant>")
        items = F.concat(F.coalesce(as_array(F.col("ws"), "$.items"), no_items),
                         F.array(F.lit(None).cast("variant")))
        exploded_items = elements.select("*", F.posexplode(items).alias("item_index", "item"))
    else:
        exploded_items = item_elements(elements)
    items = exploded_items.select(
        "workspace_id", "workspace_name", "workspace_kind", "workspace_users", "item", *extra,
        *item_fields(F.col("item")))
    # Computed here, once per item, below the generator that expands its sources.
    items = items.withColumn("_generation", F.when(F.col("item_type").isin(*DATAFLOW_TYPES), _generation(F.col("item"))))
    if item_types is not None:
        items = items.where(F.col("item_type").isin(list(item_types)) | F.col("item").isNull())
    if not placeholders:
        items = items.where(F.col("item_type").isin(*BRANCH_TYPES) | F.col("item").isNull())
    connections = F.when(F.col("item").isNull(), F.array(_marker())).otherwise(
        item_connections(F.col("item"), F.col("item_type"), F.col("_generation")))
    exploded = items.select("*", F.explode(connections).alias("c"))
    marker = [F.coalesce(F.col("c.is_marker"), F.lit(False)).alias("is_marker")] if workspace_markers else []
    return exploded.select(*connection_columns(cloud_connectors), *extra, *marker)


def _marker() -> Column:
    return F.struct(
        _null_text().alias("item_type"), _null_text().alias("connector"), _null_text().alias("server"),
        _null_text().alias("database"), _null_text().alias("endpoint"), F.lit(False).alias("on_prem"),
        _null_text().alias("generation"), F.lit(True).alias("is_marker"))


def placeholder_rows(workspaces: DataFrame) -> DataFrame:
    """One row per item whose type has no connection branch (reports, dashboards, untyped items)."""
    items = item_elements(workspaces).select(
        "workspace_id", "workspace_name", "workspace_kind", "workspace_users", "item", *item_fields(F.col("item")))
    items = items.where(~F.col("item_type").isin(*BRANCH_TYPES))
    exploded = items.select("*", F.explode(_placeholder(F.col("item_type"))).alias("c"))
    return exploded.select(*connection_columns())
