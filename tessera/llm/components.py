"""Connected components of a graph given as a table of links, by repeated random contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.tables import stored


def connected(links: DataFrame, name: str = "links") -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a`` and ``b``).

    In each round every node takes over the name that comes first in a random order among those at
    most two links away; links are rewritten to the new names and those inside one name disappear.
    A star of any size goes in one round and a constant share of any other shape, so even long
    chains need few rounds.  Each round is stored, so a lost executor costs one round at most.
    ``component`` is one of its nodes.
    """
    left = stored(links.select("a", "b").filter("a <> b"), name)
    names = left.select(F.col("a").alias("node")).union(left.select("b")).distinct().withColumn("component", F.col("node"))
    turn = 0
    while not left.isEmpty():
        turn += 1
        rank = lambda c: F.struct(F.xxhash64(c, F.lit(turn)).alias("rank"), F.col(c).alias("name"))
        both = left.union(left.select("b", "a"))
        near = both.groupBy("a").agg(F.least(F.min(rank("b")), F.first(rank("a"))).alias("first"))
        # A node's own first name is its neighbours' second-hand one; each node also hears its own.
        heard = both.join(near, "a").select(F.col("b").alias("from"), "first").union(near)
        first = stored(heard.groupBy("from").agg(F.min("first")["name"].alias("to")), name)
        left = (
            left.join(first, F.col("a") == F.col("from"))
            .select(F.col("to").alias("a"), "b")
            .join(first, F.col("b") == F.col("from"))
            .select(F.least("a", "to").alias("a"), F.greatest("a", "to").alias("b"))
            .filter("a <> b")
            .distinct()
        )
        left = stored(left, name)
        names = names.join(first, F.col("component") == F.col("from"), "left").select(
            "node", F.coalesce("to", "component").alias("component")
        )
    return stored(names, name)
