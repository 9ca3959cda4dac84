"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each node's minimum neighbour is computed with map-side partial aggregation and attached to its edges with a salted
join. This avoids skew: even the hub of a component containing most of the graph is spread across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from featureline.functions.arrays import named_struct
from featureline.operators.slicing import shuffle_partitions
from featureline.scratch import materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each `node` to its `root`, the minimum node of its component, given edges in columns `a` and `b`.

    Roots have no row of their own. Iteration continues until all components are stars, checkpointing every step.
    """
    non_loop_edges = input_edges.filter(F.col("a") != F.col("b"))
    edges = materialize(
        non_loop_edges.select(
            F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
        ).distinct()
    )
    while not _has_converged(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def with_group_min(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Add `least`, the minimum of `value_col` per `key_col`, using a salted join to spread hot keys across tasks."""
    salted_df = df.withColumn("salt", salt_column(df, value_col))
    min_df = salted_df.groupBy(key_col).agg(
        F.min(value_col).alias("least"), F.collect_set("salt").alias("salts")
    )
    return salted_df.join(
        min_df.select(key_col, "least", F.explode("salts").alias("salt")),
        [key_col, "salt"],
    ).drop("salt")


def salt_column(df: DataFrame, column: str) -> Column:
    """Derive a salt by hashing `column` modulo the number of shuffle partitions."""
    return F.pmod(F.hash(column), F.lit(shuffle_partitions(df.sparkSession)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    edges_to_larger = with_group_min(_symmetrize_edges(edges), "node", "other").filter(
        F.col("other") > F.col("node")
    )
    return edges_to_larger.select(
        F.col("other").alias("node"), F.least("node", "least").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    source_node = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return (
        with_group_min(edges, "node", "root")
        .select(source_node.alias("node"), F.col("least").alias("root"))
        .distinct()
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether all components are stars, meaning every node with a smaller neighbour has degree 1."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(F.min("other").alias("least"), F.count("*").alias("degree"))
    )
    return node_stats.filter(
        (F.col("least") < F.col("node")) & (F.col("degree") > 1)
    ).isEmpty()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    node, root = F.col("node"), F.col("root")
    return edges.select(
        F.inline(
            F.array(
                named_struct(node=node, other=root), named_struct(node=root, other=node)
            )
        )
    )
