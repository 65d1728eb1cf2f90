"""Scan payloads: from landed file bodies to workspace and item elements.

A landed body is parsed once into a VARIANT. An object root is one payload
(``root_index`` NULL); an array root gives one payload per object element
(``root_index`` = its position); scalars, non-object elements and invalid JSON
give none. A payload whose ``workspaces`` array, or some workspace's ``items``
array, holds a non-object is rejected as a whole; its sibling payloads are kept.

A body that is too large for one VARIANT is taken apart at its outer levels
instead, so that only single workspaces have to fit. ``payload`` is NULL for its
payloads, and ``parts`` holds their fields; :func:`payload_array` reads either.

Everything here is a per-row expression or a generator, so files are parsed in
parallel, one task per group of files, and no payload passes through Python.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tenantscope import schemas
from tenantscope.functions import (
    as_array, bind, first_nonempty, is_nonempty, is_object, lower_or, parse_json_text, vtext,
)
from tenantscope.functions.variant import repeated_keys_allowed

FILE_COLUMNS = ["file_path", "scan_id", "mode", "landed_at"]
PAYLOAD_KEY = ["file_path", "root_index"]

REASON_INVALID_JSON = "invalid_json"
REASON_NESTED_NON_OBJECT = "nested_non_object"

# A VARIANT holds 128 MiB and takes at most a few times the room of its text, so shorter bodies always fit.
LONG_BODY = 16 * 1024 * 1024
_BROKEN = "_broken"
_LISTS = ("workspaces", "datasourceInstances", "dataflows", "datasets")
_OUTER = ", ".join([*[f"{name} array<string>" for name in _LISTS], "workspace_sidecar map<string, string>", f"{_BROKEN} string"])
_FIELDS = ", ".join([*[f"{name} array<variant>" for name in _LISTS], "workspace_sidecar map<string, variant>", f"{_BROKEN} boolean"])
_PARTS = f"struct<text string, fields struct<{_FIELDS}>>"


def payload_array(name: str) -> Column:
    """The payload's top-level array ``name``; NULL when missing or not an array."""
    return F.coalesce(as_array(F.col("payload"), f"$.{name}"), F.col(f"parts.fields.{name}"))


def payload_text() -> Column:
    """The payload as JSON text."""
    return F.coalesce(F.to_json(F.col("payload")), F.col("parts.text"))


def _parsed_roots(doc: Column) -> Column:
    """Payloads of a parsed body."""
    entry = lambda index, payload: F.struct(index.cast("int").alias("root_index"), payload.alias("payload"),
                                            F.lit(None).cast(_PARTS).alias("parts"))
    roots = as_array(doc)
    from_array = F.filter(F.transform(roots, lambda value, index: entry(index, value)), lambda x: is_object(x["payload"]))
    return F.when(roots.isNotNull(), from_array).when(is_object(doc), F.array(entry(F.lit(None), doc)))


def _split_roots(body: Column, with_text: bool) -> Column:
    """Payloads of a long body, each as its top-level fields and, if wanted, its text."""
    begins = lambda text, sign: F.ltrim(F.substring(text, 1, 1000), F.lit(" \t\r\n")).startswith(sign)
    in_list = F.filter(
        F.transform(F.from_json(body, "array<string>"), lambda text, index: F.struct(index.cast("int").alias("at"), text.alias("text"))),
        lambda x: begins(x["text"], "{"))
    alone = F.array(F.struct(F.lit(None).cast("int").alias("at"), body.alias("text")))
    options = {"columnNameOfCorruptRecord": _BROKEN, "allowSingleQuotes": "false"}
    split = F.transform(F.coalesce(in_list, alone), lambda x: F.struct(
        x["at"].alias("at"), x["text"].alias("text"), F.from_json(x["text"], _OUTER, options).alias("outer")))
    fields = lambda outer: F.struct(
        *[F.transform(outer[name], parse_json_text).alias(name) for name in _LISTS],
        F.transform_values(outer["workspace_sidecar"], lambda _, text: parse_json_text(text)).alias("workspace_sidecar"),
        outer[_BROKEN].isNotNull().alias(_BROKEN))
    return F.transform(split, lambda x: F.struct(
        x["at"].alias("root_index"), F.lit(None).cast("variant").alias("payload"),
        F.struct((x["text"] if with_text else F.lit(None).cast("string")).alias("text"), fields(x["outer"]).alias("fields")).alias("parts")))


def judged_payloads(files: DataFrame, with_text: bool = False) -> DataFrame:
    """Every payload with the ``reason`` to reject it, if any, from one parse of each file.

    ``invalid_json`` stands for a whole file (or for one payload of a long file) and has
    no payload; ``nested_non_object`` payloads are there, but cannot be flattened. Scalar
    roots and non-object root elements are skipped silently.
    """
    nothing = F.array(F.struct(F.lit(None).cast("int").alias("root_index"), F.lit(None).cast("variant").alias("payload"),
                               F.lit(None).cast(_PARTS).alias("parts")))
    roots = (F.when(F.col("doc").isNotNull(), _parsed_roots(F.col("doc")))
             .when(F.col("long_body").isNotNull(), _split_roots(F.col("long_body"), with_text)).otherwise(nothing))
    with repeated_keys_allowed(files.sparkSession):
        found = files.select(
            *FILE_COLUMNS, parse_json_text(F.col("body")).alias("doc"),
            F.when(F.octet_length("body") > LONG_BODY, F.col("body")).alias("long_body"),
        ).select(*FILE_COLUMNS, F.inline(roots))
    unread = F.col("payload").isNull() & F.coalesce(F.col(f"parts.fields.{_BROKEN}"), F.lit(True))
    return found.withColumn("reason", F.when(unread, REASON_INVALID_JSON).when(
        ~nested_objects_ok(payload_array("workspaces")), REASON_NESTED_NON_OBJECT))


def nested_objects_ok(workspaces: Column) -> Column:
    """False when ``workspaces`` or some workspace's ``items`` holds a non-object element."""
    check = F.forall(workspaces, lambda ws: is_object(ws) & F.coalesce(
        F.forall(as_array(ws, "$.items"), is_object), F.lit(True)))
    return F.coalesce(check, F.lit(True))


def all_payloads(files: DataFrame, with_text: bool = False) -> DataFrame:
    """Every payload of every valid body, with ``accepted`` telling rejected ones apart.

    :func:`payload_text` needs ``with_text``, which keeps the text of payloads that no VARIANT can hold.
    """
    judged = judged_payloads(files, with_text).where(~F.col("reason").eqNullSafe(REASON_INVALID_JSON))
    return judged.withColumn("accepted", F.col("reason").isNull()).drop("reason")


def accepted_payloads(files: DataFrame) -> DataFrame:
    """Payloads that can be processed: valid JSON, objects all the way to the items."""
    return judged_payloads(files).where(F.col("reason").isNull()).drop("reason")


def rejects(judged: DataFrame) -> DataFrame:
    """What could not be processed among rows with a ``reason``: the file, the place in it and the reason."""
    return judged.where(F.col("reason").isNotNull()).select("file_path", "root_index", "reason")


def quarantine(files: DataFrame) -> DataFrame:
    """Rejects with a reason: ``invalid_json`` per file, ``nested_non_object`` per payload."""
    return rejects(judged_payloads(files))


# ---------------------------------------------------------------- workspaces

def _sidecar_entry_fields(entry: Column) -> list[Column]:
    return [
        F.coalesce(vtext(entry, "$.name"), F.lit("")).alias("sidecar_name"),
        F.coalesce(vtext(entry, "$.kind"), F.lit("unknown")).alias("sidecar_kind"),
        vtext(entry, "$.users").alias("sidecar_users"),
    ]


_PLACED = "array<struct<id: string, is_key: boolean, place: int>>"


def _matches(workspaces: Column, keys: Column) -> Column:
    """Per workspace, ``last``, the place of the last one with its id, and ``entry``, that of its sidecar key.

    Sorted together, equal ids and keys are neighbours, so one pass over them serves all workspaces.
    """
    ids = F.transform(workspaces, lambda ws, i: F.struct(
        vtext(ws, "$.id").alias("id"), F.lit(False).alias("is_key"), i.cast("int").alias("place")))
    named = F.transform(keys, lambda key, i: F.struct(key.alias("id"), F.lit(True).alias("is_key"), i.cast("int").alias("place")))

    def group(ordered: Column, ends: Column, end: Column, number: Column) -> Column:
        start = F.when(number == 0, 0).otherwise(F.get(ends, number - 1) + 1)
        same = F.slice(ordered, start + 1, end - start + 1)
        last = F.get(ordered, end)
        return bind(F.transform(F.filter(same, lambda x: ~x["is_key"]), lambda x: x["place"]), lambda places: bind(
            F.array_max(places), lambda latest: F.transform(places, lambda place: F.struct(
                place.alias("place"), latest.alias("last"), F.when(last["is_key"], last["place"]).alias("entry")))))

    def match(ordered: Column) -> Column:
        is_end = lambda i: (i == F.size(ordered) - 1) | ~F.get(ordered, i)["id"].eqNullSafe(F.get(ordered, i + 1)["id"])
        return bind(F.filter(F.transform(ordered, lambda x, i: i), is_end), lambda ends: F.sort_array(F.flatten(
            F.transform(ends, lambda end, number: group(ordered, ends, end, number)))))

    return bind(F.sort_array(F.concat(ids, F.coalesce(named, F.array().cast(_PLACED)))), match)


def workspace_elements(payloads: DataFrame, objects_only: bool = True, derive_sidecar: bool = False) -> DataFrame:
    """One row per workspace element: payload coordinates, ``ws_index`` and ``ws``.

    Also looks each id up in the payload's own ``workspace_sidecar`` once, giving
    ``matched`` and the entry's name, kind and users. With ``derive_sidecar``,
    each element also gets ``last_index`` and the ``derived_*`` fields: the
    position and the name, kind and group-right owners of the last element of
    the same payload with the same id, which is what a sidecar derived from the
    payload holds. All of it is per-payload work with no shuffle: one sort of the
    payload's ids serves all its elements. Payloads that still have a ``reason`` to
    reject them give one row without a workspace each.
    """
    judged = ["reason"] if "reason" in payloads.columns else []
    workspaces, sidecar = F.col("_workspaces"), F.col("_sidecar")
    found = payload_array("workspaces")
    if judged:
        found = F.when(F.col("reason").isNull(), found).otherwise(F.array(F.lit(None).cast("variant")))
    # Each column is computed once per payload, below the generator, so that every element's lookup reuses it.
    prepared = payloads.select(
        *FILE_COLUMNS, "root_index", *judged, found.alias("_workspaces"),
        F.coalesce(F.try_variant_get(F.col("payload"), "$.workspace_sidecar", "map<string,variant>"),
                   F.col("parts.fields.workspace_sidecar")).alias("_sidecar"))
    prepared = prepared.withColumn("_places", _matches(workspaces, F.map_keys(sidecar)))

    def element(ws: Column, index: Column) -> Column:
        ws_id = vtext(ws, "$.id")
        place = F.get(F.col("_places"), index)
        fields = [
            index.cast("int").alias("ws_index"),
            ws.alias("ws"),
            F.get(F.map_values(sidecar), place["entry"]).alias("entry"),
            place["entry"].isNotNull().alias("matched"),
        ]
        if derive_sidecar:
            last = F.get(workspaces, place["last"])
            fields += [
                F.when(ws_id.isNotNull(), place["last"]).alias("last_index"),
                F.coalesce(vtext(last, "$.name"), F.lit("")).alias("derived_name"),
                F.coalesce(F.nullif(F.lower(vtext(last, "$.type")), F.lit("")), F.lit("unknown")).alias("derived_kind"),
                owner_names(last, "groupUserAccessRight").alias("derived_users"),
            ]
        return F.struct(*fields)

    rows = prepared.select(*FILE_COLUMNS, "root_index", *judged, F.inline(F.transform(workspaces, element)))
    if objects_only:
        rows = rows.where(is_object(F.col("ws")) | F.col("reason").isNotNull() if judged else is_object(F.col("ws")))
    derived = ["last_index", "derived_name", "derived_kind", "derived_users"] if derive_sidecar else []
    return rows.select(
        *FILE_COLUMNS, "root_index", *judged, "ws_index", "ws", *derived,
        vtext(F.col("ws"), "$.id").alias("workspace_id"),
        "matched",
        *_sidecar_entry_fields(F.col("entry")),
    )


def with_embedded_sidecar(workspaces: DataFrame) -> DataFrame:
    """workspace_name/kind/users from the payload's sidecar entry as a whole, else from the payload.

    A matched entry wins even when its name is ``""`` or its kind ``unknown``.
    """
    ws = F.col("ws")
    return workspaces.select(
        "*",
        F.when(F.col("matched"), F.col("sidecar_name")).otherwise(F.coalesce(vtext(ws, "$.name"), F.lit(""))).alias("workspace_name"),
        F.when(F.col("matched"), F.col("sidecar_kind")).otherwise(lower_or(vtext(ws, "$.type"))).alias("workspace_kind"),
        F.when(F.col("matched"), F.col("sidecar_users")).alias("workspace_users"),
    )


def owner_names(ws: Column, right_field: Column | str) -> Column:
    """First five admins/members of a workspace by e-mail, else identifier, joined by ``", "``.

    Non-object users and users with neither name are skipped; order is the
    array order; NULL when there are none. ``right_field`` names the access-right
    key, as a string or a per-row column.
    """
    right_field = F.lit(right_field) if isinstance(right_field, str) else right_field
    users = as_array(ws, "$.users")

    def right_of(user: Column) -> Column:
        return F.when(right_field == F.lit("groupUserAccessRight"), vtext(user, "$.groupUserAccessRight")) \
            .otherwise(vtext(user, "$.workspaceUserAccessRight"))

    owners = F.filter(users, lambda u: is_object(u) & right_of(u).isin(list(schemas.OWNER_RIGHTS)))
    names = F.filter(
        F.transform(owners, lambda u: first_nonempty(vtext(u, "$.emailAddress"), vtext(u, "$.identifier"))),
        lambda name: is_nonempty(name))
    return F.nullif(F.array_join(F.slice(names, 1, schemas.OWNER_LIMIT), ", "), F.lit(""))


def access_right_field_for_mode(mode: Column) -> Column:
    """Scan-id retrievals report group rights; batch scans report workspace rights."""
    return F.when(mode == F.lit("from_scan_id"), F.lit("groupUserAccessRight")).otherwise(F.lit("workspaceUserAccessRight"))


def with_owners(workspaces: DataFrame, right_field: Column | str | None = None) -> DataFrame:
    """Add ``owners``; by default the access-right key follows the file's scan mode."""
    field = access_right_field_for_mode(F.col("mode")) if right_field is None else right_field
    return workspaces.withColumn("owners", owner_names(F.col("ws"), field))


def sidecar_from_payload(workspaces: DataFrame) -> DataFrame:
    """The sidecar a payload implies: per non-empty id, name, kind and group-right owners.

    ``workspaces`` comes from :func:`workspace_elements` with ``derive_sidecar``.
    When an id repeats within a payload, the last element wins, so only that
    element is kept; no aggregation or shuffle is needed.
    """
    last = workspaces.where(is_nonempty(F.col("workspace_id")) & (F.col("ws_index") == F.col("last_index")))
    return last.select(*PAYLOAD_KEY, "workspace_id", F.col("derived_name").alias("name"),
                       F.col("derived_kind").alias("kind"), F.col("derived_users").alias("users"))


# ---------------------------------------------------------------- items

def item_elements(workspaces: DataFrame) -> DataFrame:
    """One row per item element with ``item_index`` and ``item``; workspaces without items give none."""
    return workspaces.select("*", F.posexplode(as_array(F.col("ws"), "$.items")).alias("item_index", "item"))


def item_fields(item: Column) -> list[Column]:
    """Item id, name, lower-cased type, creator (createdBy ?? configuredBy), modifier, date text."""
    return [
        vtext(item, "$.id").alias("item_id"),
        vtext(item, "$.name").alias("item_name"),
        lower_or(vtext(item, "$.type")).alias("item_type"),
        first_nonempty(vtext(item, "$.createdBy"), vtext(item, "$.configuredBy")).alias("item_creator"),
        vtext(item, "$.modifiedBy").alias("item_modified_by"),
        vtext(item, "$.modifiedDateTime").alias("item_modified_date"),
    ]


ITEM_ROW_COLUMNS = [
    "file_path", "root_index", "ws_index", "item_index", "workspace_id", "workspace_name",
    "workspace_kind", "workspace_users", "item_id", "item_name", "item_type", "item_creator",
    "item_modified_by", "item_modified_date",
]


def item_rows(payloads: DataFrame) -> DataFrame:
    """One row per item with its workspace fields (payload sidecar, else payload fields)."""
    items = item_elements(with_embedded_sidecar(workspace_elements(payloads)))
    return items.select(
        "file_path", F.col("root_index").cast("int"), F.col("ws_index").cast("int"),
        F.col("item_index").cast("int"), "workspace_id", "workspace_name", "workspace_kind",
        "workspace_users", *item_fields(F.col("item")))


def latest_elements(workspaces: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Per workspace id, the element from the latest payload containing it.

    Latest means greatest landed_at, then file_path, root_index and ws_index.
    With ``ids`` (a one-column DataFrame of workspace_id) only those ids are
    considered, and they are filtered before the aggregation. ``max_by`` runs
    map-side first, so a workspace repeated in many files costs one row per task
    in the shuffle.
    """
    candidates = workspaces.where(F.col("workspace_id").isNotNull())
    if ids is not None:
        candidates = candidates.join(ids.select("workspace_id").distinct(), "workspace_id", "left_semi")
    order = F.struct("landed_at", "file_path", F.coalesce("root_index", F.lit(-1)), "ws_index")
    value_columns = [c for c in candidates.columns if c != "workspace_id"]
    return (candidates.groupBy("workspace_id")
            .agg(F.max_by(F.struct(*value_columns), order).alias("r"))
            .select("workspace_id", *[F.col(f"r.{c}").alias(c) for c in value_columns]))


def restrict_to_ids(workspaces: DataFrame, ids: DataFrame) -> DataFrame:
    """Keep workspace elements whose id equals one of ``ids`` (a semi-join; ids may repeat)."""
    return workspaces.join(ids.select("workspace_id"), "workspace_id", "left_semi")


def filter_mode(files: DataFrame, modes: Iterable[str]) -> DataFrame:
    return files.where(F.col("mode").isin(list(modes)))
