"""Detection of impressions logged under multiple keys because of retries.

Keys that share an impression id are joined by edges, and each connected component is a cluster.
Components are found by randomised contraction (Bögeholz, Brand and Todor, "In-database connected
component analysis", ICDE 2020). Each iteration shrinks the graph by a constant factor on average,
so a chain of n retries takes about log n iterations, and no cluster has to fit in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    struct,
    xxhash64,
)

from adweir.functions.keys import has_non_null_key
from adweir.operators.joins import join_group_summary
from adweir.schema import KEY
from adweir.sources.scratch import materialize

_EDGE_COLUMNS = ["node", "neighbour"]


def find_retry_clusters(df: DataFrame) -> DataFrame:
    """Return every key linked to another key, with its cluster's minimum key and size."""
    id_key_pairs = (
        df.filter(has_non_null_key() & (col("impressionid") != ""))
        .select("impressionid", *KEY)
        .distinct()
        .select("impressionid", struct(*KEY).alias("node"))
    )
    # Link each key to the minimum key of its impression id to avoid generating all pairs.
    edges = join_group_summary(
        id_key_pairs,
        group=["impressionid"],
        summary=[F.min("node").alias("neighbour"), count("*").alias("keys")],
        having=col("keys") > 1,
        spread_by=["node"],
    )
    clusters = join_group_summary(
        connected_components(edges.select(_EDGE_COLUMNS)),
        group=["component"],
        summary=[F.min("node").alias("smallest"), count("*").alias("cluster_size")],
        spread_by=["node"],
    )
    cluster_key_columns = [
        col(f"smallest.{name}").alias(f"cluster_{name}") for name in KEY
    ]
    return clusters.select("node.*", *cluster_key_columns, "cluster_size")


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Assign a ``component`` to each node in a (``node``, ``neighbour``) edge list.

    Self-loops are ignored. Each iteration is materialized to shared storage to truncate the
    lineage and give Spark accurate size statistics.
    """
    edges = materialize(input_edges.filter(col("node") != col("neighbour")), "edges")
    endpoints = _assign_endpoint_leaders(edges, 0)
    leader_mappings = []
    while not leader_mappings or not endpoints.isEmpty():
        leader_mappings.append(
            endpoints.select(col("end").alias("node"), "leader").distinct()
        )
        endpoints = _assign_endpoint_leaders(
            _edges_between_leaders(endpoints), len(leader_mappings)
        )
    # Spark can split a join skewed on a leader only if neither side ends in an aggregation.
    components = leader_mappings.pop().hint("rebalance")
    for leaders in reversed(leader_mappings):
        joined = leaders.join(components.toDF("leader", "last"), "leader", "left")
        components = joined.select("node", coalesce("last", "leader").alias("leader"))
    return materialize(components.toDF("node", "component"), "components")


def _assign_endpoint_leaders(edges: DataFrame, iteration: int) -> DataFrame:
    """Assign each edge endpoint a leader: the lowest-ranked of the node and its neighbours.

    The first iteration ranks nodes in natural order, so a star centred on its minimum node
    contracts in one step. Each later iteration uses a new pseudorandom order.
    """
    ranked = [
        struct(
            (xxhash64(lit(iteration), endpoint) if iteration else lit(0)).alias("rank"),
            col(endpoint).alias("node"),
        )
        for endpoint in _EDGE_COLUMNS
    ]
    endpoints = join_group_summary(
        edges.withColumn("end", explode(array(*_EDGE_COLUMNS))),
        group=["end"],
        summary=[F.min(least(*ranked))["node"].alias("leader")],
        spread_by=_EDGE_COLUMNS,
    )
    return materialize(endpoints, "edge-ends")


def _edges_between_leaders(ends: DataFrame) -> DataFrame:
    leaders = ends.groupBy(*_EDGE_COLUMNS).agg(
        F.max("leader").alias("high"), F.min("leader").alias("low")
    )
    return (
        leaders.filter("high <> low")
        .select("high", "low")
        .distinct()
        .toDF(*_EDGE_COLUMNS)
    )
