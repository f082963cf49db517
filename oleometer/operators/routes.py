"""All-pairs shortest and widest paths over multiple directed graphs."""

from pyspark.sql import DataFrame

from oleometer.functions.columns import alias_expressions
from oleometer.operators.joins import salted_join
from oleometer.runtime import materialize

ROUTE_KEYS = ["network", "origin", "destination"]


def find_widest_paths(edges_df: DataFrame) -> DataFrame:
    """Return one row per network and pair of distinct nodes connected by a path of any length.

    `edges_df` has one positive `width` per `network`, `origin` and `destination`. A path's width is its minimum
    edge width. The result has the shortest path length (`fewest_legs`), the `width` of the widest path, which may
    be longer, and the width of the direct edge (`direct_width`) if one exists.

    Each iteration extends the newly improved paths by one edge, using a salted join, until no path improves.
    """
    edges_df = materialize(edges_df, "legs")
    next_edges_df = edges_df.selectExpr(
        "network",
        "origin AS destination",
        "destination AS next_stop",
        "width AS next_width",
    )
    paths_df = edges_df.selectExpr(
        *ROUTE_KEYS,
        "1 AS fewest_legs",
        "width",
        "width AS direct_width",
        "true AS improved",
    )
    while not (frontier_df := paths_df.filter("improved")).isEmpty():
        extended_df = salted_join(
            frontier_df, next_edges_df, ["network", "destination"], "origin"
        ).filter("next_stop != origin")
        candidates_df = extended_df.selectExpr(
            "network",
            "origin",
            "next_stop AS destination",
            "fewest_legs + 1 AS fewest_legs",
            "least(width, next_width) AS width",
        )
        known_paths_df = paths_df.drop("improved").selectExpr(
            "*", "width AS known_width"
        )
        grouped_paths = known_paths_df.unionByName(
            candidates_df, allowMissingColumns=True
        ).groupBy(ROUTE_KEYS)
        agg_exprs = alias_expressions(
            fewest_legs="min(fewest_legs)",
            width="max(width)",
            direct_width="max(direct_width)",
            improved="max(width) > coalesce(max(known_width), 0)",
        )
        paths_df = materialize(grouped_paths.agg(*agg_exprs), "routes")
    return paths_df.drop("improved")
