"""Cardholders linked through shared addresses or shared real card numbers.

Each user is linked to the smallest user_id that shares an address (normalised, with its zip code) or a card
number, which leaves one link per user and key; connected components of these links are the groups. Only user
ids are written to the work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.functions.cards import is_all_digits
from cardledger.operators.components import connected_components


def link_edges(users: DataFrame, card_register: DataFrame) -> DataFrame:
    """(user_id, link) pairs: a normalised address plus zip code, or an all-digit card number."""
    address = F.lower(F.regexp_replace(F.trim(F.col("address")), r"\s+", " "))
    by_address = users.where(F.col("address").isNotNull() & F.col("zipcode").isNotNull()).select(
        "user_id", F.concat(F.lit("a|"), address, F.lit("|"), F.col("zipcode").cast("string")).alias("link")
    )
    nodes = users.select("user_id").distinct()
    by_card = (
        card_register.where(is_all_digits(F.col("card_number")))
        .select("user_id", F.concat(F.lit("c|"), F.col("card_number")).alias("link"))
        .join(nodes, "user_id", "left_semi")
    )
    return by_address.unionByName(by_card).distinct()


def connected_groups(edges: DataFrame) -> DataFrame:
    """Each linked user's component label (the smallest user_id reachable through shared links)."""
    first = edges.groupBy("link").agg(F.min("user_id").alias("first_user"))
    return connected_components(edges.join(first, "link").select("user_id", "first_user")).toDF("user_id", "label")


def linked_groups(users: DataFrame, card_register: DataFrame) -> DataFrame:
    """Users in a component of two or more users, with the component's smallest user_id and size."""
    labels = connected_groups(link_edges(users, card_register))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size"))
    return (
        labels.join(sizes, "label")
        .where(F.col("group_size") > 1)
        .select("user_id", F.col("label").alias("group_id"), "group_size")
    )
