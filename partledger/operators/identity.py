"""Requester identity clusters: names that likely denote one person.

Two cleaned names are linked when they split into the same multiset of letter
tokens (``mary jo.van dyke`` and ``mary.jo.van.dyke``), or when one order lists
both as requesters. Clusters are the connected components of these links; each
is labelled by its smallest name.

Links are built as stars, never as all pairs: every name in a token group, and
every requester of an order, links to the group's smallest member. Components
are then found in rounds whose number grows with the logarithm of a cluster's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from partledger.operators.components import component_roots
from partledger.operators.fold import requester_names


def token_signature(c: str) -> F.Column:
    """Sorted multiset of letter tokens, joined by spaces; null when there is none."""
    tokens = F.filter(F.split(F.lower(F.col(c)), r"[^\p{L}]+", -1), lambda t: t != F.lit(""))
    return F.when(F.size(tokens) > 0, F.array_join(F.sort_array(tokens), " "))


def _star_edges(groups: DataFrame, group_cols: list[str]) -> DataFrame:
    """Edges from each member of a group to the group's smallest member."""
    smallest = groups.groupBy(*group_cols).agg(F.min("name").alias("hub"))
    return groups.join(smallest, group_cols).where(F.col("name") != F.col("hub")).select(
        F.col("name").alias("src"), F.col("hub").alias("dst"))


def user_identity_clusters(events: DataFrame) -> DataFrame:
    """Each distinct cleaned requester name with the smallest name of its cluster."""
    names = events.where(F.col("ordered_by").isNotNull()).select(F.col("ordered_by").alias("name")).distinct()
    by_tokens = names.withColumn("sig", token_signature("name")).where(F.col("sig").isNotNull())
    shared_orders = requester_names(events).select("comp_priority", "order_uuid", F.col("requester").alias("name"))
    edges = _star_edges(by_tokens, ["sig"]).unionByName(
        _star_edges(shared_orders, ["comp_priority", "order_uuid"]))
    roots = component_roots(edges).withColumnRenamed("node", "name")
    return names.join(roots, "name", "left").select("name", F.coalesce("root", "name").alias("cluster"))
