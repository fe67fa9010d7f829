"""Dimension builders: extend components, parts and users with unseen members.

Each builder is insert-only: rows of the existing dimension pass through
unchanged, existing keys never change, and new members are numbered from the
greatest existing key plus one in natural-key order (see :mod:`keys`). Loading
the same feeds again adds nothing, because every candidate then matches.

Candidates that would break a warehouse rule are not added but returned in a
quarantine frame with a reason, so a load can report them instead of failing.

Candidates come from the conformed events of both feeds (names already cleaned,
``comp_priority`` telling the feed). Plans: candidates are reduced with ``distinct``/``groupBy`` (partial aggregation
before the shuffle), matched against the dimension with a ``left_anti`` join, and
only the new members go through key assignment.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.functions.cleaning import fits_int32, trimmed_length
from partledger.operators.keys import assign_keys, next_key

COMPONENT_NAME_LIMIT = 64
USER_NAME_LIMIT = 32


@dataclass
class DimensionBuild:
    """A built dimension (existing plus added rows) and the candidates it refused."""

    table: DataFrame
    added: DataFrame
    quarantine: DataFrame


def _component_candidates(events: DataFrame) -> DataFrame:
    """Distinct (cleaned name, system_name, feed); feed 0 is the messages, 1 the status log."""
    return (events.where(F.col("component_name").isNotNull())
            .select("component_name", "system_name",
                    F.when(F.col("comp_priority"), 0).otherwise(1).alias("feed"))
            .distinct())


def build_component_dim(events: DataFrame, known_components: DataFrame) -> DimensionBuild:
    """Add every unseen cleaned component name, its system taken from the messages first.

    The deciding feed for a new name is the messages if they hold it, else the
    status log. If the deciding feed files the name under two or more systems
    (null counting as one value), or the name exceeds 64 characters ignoring
    trailing spaces, it is quarantined.
    """
    pairs = _component_candidates(events)
    per_feed = pairs.groupBy("component_name", "feed").agg(
        F.count(F.lit(1)).alias("systems"), F.min("system_name").alias("system_name"))
    decided = per_feed.groupBy("component_name").agg(
        F.min_by(F.struct("systems", "system_name"), F.col("feed")).alias("d"))
    unseen = decided.join(known_components.select("component_name"), "component_name", "left_anti")
    reason = (F.when(F.col("d.systems") > 1, F.lit("system_conflict"))
              .when(trimmed_length("component_name") > COMPONENT_NAME_LIMIT, F.lit("too_long")))
    checked = unseen.select("component_name", F.col("d.system_name").alias("system_name"),
                            reason.alias("reason"))
    accepted = checked.where(F.col("reason").isNull()).drop("reason")
    start = next_key(known_components, "component_id")
    added = assign_keys(accepted, [F.col("component_name").asc()], "component_id", start).select(
        "component_id", "component_name", "system_name")
    table = known_components.select("component_id", "component_name", "system_name").unionByName(added)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        F.col("component_name").alias("member"), "reason")
    return DimensionBuild(table, added, quarantine)


def build_part_dim(events: DataFrame, known_parts: DataFrame) -> DimensionBuild:
    """Add every unseen (manufacturer_id, part number) pair with a manufacturer.

    A pair equal on both columns to a known or already added pair adds nothing.
    A pair with a null part number never equals anything, so it is added once for
    each feed that holds it. Values outside the 32-bit range are quarantined.
    """
    both = events.where(F.col("manufacturer_id").isNotNull()).select(
        "manufacturer_id", "part_no", F.col("comp_priority").alias("feed"))
    keyed = both.where(F.col("part_no").isNotNull()).select("manufacturer_id", "part_no").distinct()
    unkeyed = both.where(F.col("part_no").isNull()).distinct()
    known = known_parts.select("manufacturer_id", "part_no")
    new_keyed = keyed.join(known, ["manufacturer_id", "part_no"], "left_anti")
    candidates = new_keyed.unionByName(unkeyed.drop("feed"))
    in_range = fits_int32("manufacturer_id") & fits_int32("part_no")
    accepted = candidates.where(in_range)
    start = next_key(known_parts, "part_id")
    added = assign_keys(
        accepted, [F.col("manufacturer_id").asc(), F.col("part_no").asc_nulls_last()], "part_id", start,
    ).select("part_id", F.col("manufacturer_id").cast("int"), F.col("part_no").cast("int"))
    table = known_parts.select(
        "part_id", F.col("manufacturer_id").cast("int"), F.col("part_no").cast("int")).unionByName(added)
    quarantine = candidates.where(~in_range).select(
        F.concat_ws(",", F.col("manufacturer_id").cast("string"),
                    F.coalesce(F.col("part_no").cast("string"), F.lit("null"))).alias("member"),
        F.lit("out_of_range").alias("reason"))
    return DimensionBuild(table, added, quarantine)


def user_name_candidates(events: DataFrame) -> DataFrame:
    """Distinct cleaned requester names of both feeds, rows of any status."""
    return (events.where(F.col("ordered_by").isNotNull())
            .select(F.col("ordered_by").alias("user_name")).distinct())


def build_user_dim(events: DataFrame, known_users: DataFrame) -> DimensionBuild:
    """Add every unseen cleaned requester name; names over 32 characters are quarantined."""
    unseen = user_name_candidates(events).join(
        known_users.select("user_name"), "user_name", "left_anti")
    too_long = trimmed_length("user_name") > USER_NAME_LIMIT
    start = next_key(known_users, "user_id")
    added = assign_keys(unseen.where(~too_long), [F.col("user_name").asc()], "user_id", start).select(
        "user_id", "user_name")
    table = known_users.select("user_id", "user_name").unionByName(added)
    quarantine = unseen.where(too_long).select(F.col("user_name").alias("member"),
                                               F.lit("too_long").alias("reason"))
    return DimensionBuild(table, added, quarantine)
