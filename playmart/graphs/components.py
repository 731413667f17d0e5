"""Connected components, and grouping of artist ids that are connected by shared names."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.operators.filters import filter_not_null
from playmart.operators.joins import join_lookup
from playmart.storage.scratch import IterationCheckpointer, materialize


def group_artist_ids(catalog: DataFrame, artists: DataFrame) -> DataFrame:
    """Group artist ids by shared names, returning each id with its group's minimum id and size.

    Ids that share a name each get an edge to the smallest of them, rather than to one another.
    """
    staged = catalog.select("artist_id", F.rtrim("artist_name").alias("name"))
    stored = artists.select("artist_id", F.rtrim("name").alias("name"))
    names = materialize(
        filter_not_null(staged.unionByName(stored), "artist_id").distinct()
    )
    non_empty_names = names.filter("name <> ''").withColumnRenamed("artist_id", "high")
    min_ids = non_empty_names.groupBy("name").agg(F.min("high").alias("low"))
    edges = (
        join_lookup(non_empty_names, min_ids, ["name"])
        .filter("low < high")
        .select("low", "high")
    )

    components = connected_components(edges).toDF("group_id", "artist_id")
    group_sizes = components.groupBy("group_id").agg(
        F.expr("count(*) + 1 AS group_size")
    )
    grouped = (
        names.select("artist_id")
        .distinct()
        .join(components, "artist_id", "left")
        .withColumn("group_id", F.coalesce("group_id", "artist_id"))
    )
    with_sizes = join_lookup(
        grouped, group_sizes, ["group_id"], "left", skew_of=components
    )
    return with_sizes.fillna({"group_size": 1}).select(
        "artist_id", "group_id", "group_size"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges ``low < high`` until each node links directly to its component's minimum node.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step adds edges, and the number of iterations is
    logarithmic in the path length.
    """
    checkpointer = IterationCheckpointer()
    edges = checkpointer.advance(edges.distinct())
    while not _is_star_forest(edges):
        edges = checkpointer.advance(
            _small_star(checkpointer.advance(_large_star(edges)))
        )
    return edges.select("low", "high")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("high").alias("node")).agg(
        F.min("low").alias("smallest")
    )
    joined = join_lookup(
        edges, min_neighbours.withColumnRenamed("node", "low"), ["low"], "left"
    )
    return joined.select(F.coalesce("smallest", "low").alias("low"), "high").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = join_lookup(edges, min_neighbours, ["high"])
    return joined.selectExpr(
        "smallest AS low", "if(low = smallest, high, low) AS high"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    return (
        edges.selectExpr("stack(2, low, false, high, true) AS (node, is_high)")
        .groupBy("node")
        .agg(F.expr("max(is_high) AND count(*) > 1 AS is_unsettled"))
        .filter("is_unsettled")
        .isEmpty()
    )
