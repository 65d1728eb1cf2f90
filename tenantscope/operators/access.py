"""Who has rights in a workspace, how that changes between scans, and whether it is used.

All functions take the workspace elements of accepted scan payloads. Each element is
first cut down to its id, its place and its users, so no workspace document is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tenantscope import schemas
from tenantscope.functions import as_array, first_nonempty, is_nonempty, is_object, vtext
from tenantscope.operators.payloads import access_right_field_for_mode, latest_elements

_PLACE = ["landed_at", "file_path", "root_index", "ws_index"]


def workspace_users(workspaces: DataFrame) -> DataFrame:
    """Per element with an id: its place and ``users``, an array of (identifier, email, right)."""
    group_rights = access_right_field_for_mode(F.col("mode")) == F.lit("groupUserAccessRight")

    def user(entry: Column) -> Column:
        right = F.when(group_rights, vtext(entry, "$.groupUserAccessRight")).otherwise(
            vtext(entry, "$.workspaceUserAccessRight"))
        return F.struct(vtext(entry, "$.identifier").alias("identifier"), vtext(entry, "$.emailAddress").alias("email"),
                        right.alias("right"))

    users = F.transform(F.filter(as_array(F.col("ws"), "$.users"), is_object), user)
    return workspaces.where(is_nonempty(F.col("workspace_id"))).select("workspace_id", *_PLACE, users.alias("users"))


def _sorted_set(value: Column) -> Column:
    return F.sort_array(F.collect_set(value))


def access_changes(workspaces: DataFrame) -> DataFrame:
    """Per workspace, file and principal: the rights before and after, where a scan shows a change.

    A file shows a workspace by its last element with that id, and is compared with
    the file before it that shows the same workspace. Principals are identifiers,
    else e-mails, in lower case.

    Each file's users are sent to their own file as new rights and to the next one
    as old rights, so one aggregate compares them and a workspace that is scanned
    often is spread over its files and principals.
    """
    shown = workspace_users(workspaces).groupBy("workspace_id", "file_path", "landed_at").agg(
        F.max_by("users", F.struct(F.coalesce("root_index", F.lit(-1)), "ws_index")).alias("users"))
    in_turn = Window.partitionBy("workspace_id").orderBy("landed_at", "file_path")
    own = F.struct("file_path", "landed_at", F.lit(True).alias("is_new"))
    following = F.struct(F.lead("file_path").over(in_turn).alias("file_path"),
                         F.lead("landed_at").over(in_turn).alias("landed_at"), F.lit(False).alias("is_new"))
    sides = shown.select(
        "workspace_id", "users",
        F.array(F.when(F.lag("file_path").over(in_turn).isNotNull(), own),
                F.when(F.lead("file_path").over(in_turn).isNotNull(), following)).alias("sides"))
    rights = (sides.select("workspace_id", "users", F.explode(F.array_compact("sides")).alias("side"))
              .select("workspace_id", "side.*", F.explode("users").alias("user"))
              .withColumn("principal", F.lower(first_nonempty(F.col("user.identifier"), F.col("user.email")))))
    compared = rights.where(is_nonempty(F.col("principal"))).groupBy(
        "workspace_id", "principal", "file_path", "landed_at",
    ).agg(_sorted_set(F.when(~F.col("is_new"), F.col("user.right"))).alias("old_rights"),
          _sorted_set(F.when(F.col("is_new"), F.col("user.right"))).alias("new_rights"))
    return compared.where(F.col("old_rights") != F.col("new_rights"))


def access_review(workspaces: DataFrame, activity: DataFrame) -> DataFrame:
    """Everyone in each workspace's latest scan, with their rights and their use of the workspace.

    People are e-mails, else identifiers; case and surrounding spaces don't matter.
    ``event_count`` is 0 and ``last_event`` NULL for people who never used it.
    """
    people = latest_elements(workspace_users(workspaces)).select("workspace_id", F.explode("users").alias("user"))
    people = people.select("workspace_id", F.col("user.right").alias("right"),
                           _person(first_nonempty(F.col("user.email"), F.col("user.identifier"))).alias("person"))
    people = people.where(is_nonempty(F.col("person"))).groupBy("workspace_id", "person").agg(
        _sorted_set(F.col("right")).alias("rights"))
    use = activity.groupBy("workspace_id", _person(F.col("actor")).alias("person")).agg(
        F.count_distinct("event_id").alias("event_count"), F.max("event_time").alias("last_event"))
    return people.join(use, ["workspace_id", "person"], "left").select(
        "workspace_id", "person", "rights", F.coalesce("event_count", F.lit(0)).cast("bigint").alias("event_count"),
        "last_event")


def _person(name: Column) -> Column:
    return F.trim(F.lower(name))


def stale_owners(workspaces: DataFrame, inventory: DataFrame) -> DataFrame:
    """Workspaces whose stored owner list names people who are not owners in the latest scan.

    All current owners count, not only the five that an owner list holds, each under
    both e-mail and identifier. Workspaces that were never scanned give no row.
    """
    def names(owner_list: Column) -> Column:
        return F.filter(F.split(F.lower(owner_list), ", "), is_nonempty)

    owners = F.filter("users", lambda user: user["right"].isin(*schemas.OWNER_RIGHTS))
    known_as = F.flatten(F.transform(owners, lambda user: F.array_compact(F.array(user["email"], user["identifier"]))))
    current = latest_elements(workspace_users(workspaces)).select(
        "workspace_id", F.coalesce(F.flatten(F.transform(known_as, names)), F.array().cast("array<string>")).alias("current"))
    stored = inventory.select("workspace_id", F.explode(names(F.col("workspace_users"))).alias("name")).groupBy(
        "workspace_id").agg(F.collect_set("name").alias("stored"))
    stale = F.array_sort(F.array_except("stored", "current"))
    return stored.join(current, "workspace_id").select("workspace_id", stale.alias("stale_owners")).where(
        F.size("stale_owners") > 0)
