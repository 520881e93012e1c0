"""Analyze dependencies between policies that share tables.

Dependency chains can be of any length, so both operators iterate until convergence, in a number of
iterations logarithmic in that length. Each iteration is checkpointed to the shared directory, which
keeps query plans short and limits recomputation after executor loss to part of one iteration.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from ebbline.model import RUN_ORDER_COLUMNS
from ebbline.operators.estate import with_table_keys
from ebbline.operators.skew import (
    SlicedWindow,
    lookup_join,
    salted_join,
    sum_before,
    sum_of_all,
)
from ebbline.sources.scratch import pin


def compute_shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` from each ``start`` to every other reachable ``end``.

    ``edges`` must be distinct. Uses path doubling: once all paths of up to n hops are known, each
    new shortest path of up to 2n hops is a path of exactly n hops followed by a known path. Only
    the n-hop paths are extended, which avoids rediscovering paths.
    """
    paths = pin(edges.filter("start != end").withColumn("hops", lit(1)))
    new_paths, max_hops = paths, 1
    while not (frontier := new_paths.filter(col("hops") == max_hops)).isEmpty():
        prefixes = frontier.selectExpr("start", "end AS via")
        suffixes = paths.withColumnRenamed("start", "via")
        extended_paths = (
            salted_join(prefixes, suffixes, ["via"])
            .filter("start != end")
            .selectExpr("start", "end", f"hops + {max_hops} AS hops")
        )
        shortest_paths = (
            extended_paths.union(paths)
            .groupBy("start", "end")
            .agg(F.min("hops").alias("hops"))
        )
        new_paths = pin(shortest_paths.filter(col("hops") > max_hops))
        paths = paths.union(new_paths)
        max_hops = 2 * max_hops
    return paths


def compute_archive_lineage(policies: DataFrame) -> DataFrame:
    """Return all direct and transitive archive tables downstream of each archiving policy."""
    policy_edges = (
        with_table_keys(policies)
        .filter("archive_enabled AND archive_key IS NOT NULL")
        .select("policy_id", "source_key", "archive_key")
    )
    # After the first hop, only edges that start at an archive table matter, and most edges do not.
    edges = policy_edges.selectExpr("source_key AS start", "archive_key AS end")
    archives = edges.selectExpr("end AS start").distinct()
    archive_paths = compute_shortest_paths(
        lookup_join(edges, archives, ["start"], "semi").distinct()
    )

    direct = policy_edges.selectExpr(
        "policy_id", "source_key", "archive_key AS end", "1 AS hops"
    )
    policy_paths = salted_join(
        policy_edges,
        archive_paths.withColumnRenamed("start", "archive_key"),
        ["archive_key"],
    )
    transitive = policy_paths.selectExpr("policy_id", "source_key", "end", "hops + 1")
    sources = edges.selectExpr("start AS end", "true AS is_left").distinct()
    return lookup_join(direct.union(transitive), sources, ["end"]).selectExpr(
        "policy_id",
        "end.catalog AS target_catalog",
        "end.schema AS target_schema",
        "end.table AS target_table",
        "hops",
        "is_left IS NULL AS is_final",
        "end = source_key AS is_loop",
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a lower-id neighbour has exactly one neighbour."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    node_flags = endpoints.groupBy("node").agg(
        expr("any(is_high) AND count(*) > 1 AS tangled")
    )
    return node_flags.filter("tangled").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Given distinct ``high``-to-``low`` edges, map each non-root node to its component's minimum id.

    This alternates the small-star and large-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neighbours are aggregated to their minimum and never collected
    into a list, so a node may have any degree.
    """
    edges = pin(edges)
    while not _is_star_forest(edges):
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
        small_star = pin(
            lookup_join(edges, min_neighbours, ["high"]).selectExpr(
                "if(low = least, high, low) AS high", "least AS low"
            )
        )
        min_neighbours = small_star.groupBy(col("high").alias("low")).agg(
            F.min("low").alias("least")
        )
        large_star = lookup_join(small_star, min_neighbours, ["low"]).selectExpr(
            "high", "coalesce(least, low) AS low"
        )
        edges = pin(large_star.distinct())
    return edges


def assign_run_groups(policies: DataFrame) -> DataFrame:
    """Split active policies into groups that share no table, and rank each group's members by run order."""
    active_policies = with_table_keys(policies).filter("active")
    table_refs = active_policies.selectExpr(
        "policy_id",
        "explode(array(source_key, if(archive_enabled, archive_key, NULL))) AS key",
    ).filter("key IS NOT NULL")
    shared_tables = (
        table_refs.groupBy("key")
        .agg(F.min("policy_id").alias("low"), count("*").alias("users"))
        .filter("users > 1")
    )
    edges = lookup_join(table_refs, shared_tables, ["key"], "inner").selectExpr(
        "policy_id AS high", "low"
    )
    components = connected_components(edges.filter("high > low").distinct())

    members = pin(
        active_policies.join(
            components.withColumnRenamed("high", "policy_id"), "policy_id", "left"
        ).select(*RUN_ORDER_COLUMNS, coalesce("low", "policy_id").alias("group_id"))
    )
    window = SlicedWindow.measure(members, ["group_id"], RUN_ORDER_COLUMNS)
    counts = {"group_size": sum_of_all(lit(1)), "earlier": sum_before(lit(1))}
    return window.scan(members, counts).selectExpr(
        "policy_id", "group_id", "group_size", "earlier + 1 AS group_position"
    )
