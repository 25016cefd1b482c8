"""Connected components of links, and of members that share keys, without building pairs.

Members that share a key value are linked; chains of links form groups. Every
member is linked only with the smallest member of each of its keys, so a key
held by a million members costs a million links rather than a trillion pairs.
All steps are joins and min-aggregates over links, and each round is written to
the shared folder to keep the lineage short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path


def connected_components(members: DataFrame, memberships: DataFrame, member: str = "member",
                         key: str = "key") -> DataFrame:
    """(member, component) with component = the smallest member of its group.

    ``members`` lists every member once; ``memberships`` has (member, key)
    rows, key being any comparable column (a struct for composite keys).
    A member without keys is its own group.
    """
    rows = memberships.select(F.col(member).alias("a"), F.col(key).alias("k"))
    links = rows.join(rows.groupBy("k").agg(F.min("a").alias("b")), "k").select("a", "b")
    groups = linked_groups(links).withColumnRenamed("node", member)
    return members.select(member).join(groups, member, "left").select(
        member, F.coalesce("component", member).alias("component"))


def linked_groups(links: DataFrame, purpose: str = "links") -> DataFrame:
    """Connected components of undirected links (columns a and b): `node` and `component`, the smallest node of its group.

    Alternates two steps that only move links: every node passes its larger
    neighbours on to the smallest node it knows (large star), then its smaller
    ones (small star). The links never grow in number, a node with many links
    costs one row per link, and the rounds grow with the logarithm of the
    longest chain. Nodes without links, or linked with themselves only, are not
    in the result. Null ends are ignored.
    """
    spark = links.sparkSession
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(least, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array(
            F.struct("u", F.col("m").alias("v")), F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        path = scratch_path(spark, purpose)
        small.select("e.*").where("u <> v").distinct().write.parquet(path)
        edges = spark.read.parquet(path)
        # Done when every node has one link and leads to a node that leads nowhere.
        ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
            edges.select(F.col("v").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into")))
        if ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1").isEmpty():
            break
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
