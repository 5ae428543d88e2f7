"""Resolve parent-child hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, when

from tradeloom.functions.columns import null_to_zero
from tradeloom.operators.joins import lookup_join
from tradeloom.sources.scratch import materialize_to_parquet


def resolve_hierarchy(nodes: DataFrame, node_col: str, parent_col: str) -> DataFrame:
    """Return each node's ``root_id``, its ``depth`` below that root, and its number of ``descendants``.

    A root is a node whose parent is null or not in ``nodes``. Nodes in or below a cycle have no root and get nulls.

    Uses pointer jumping: each iteration doubles the distance to the ancestor that a node points to, so
    a chain of a million nodes takes 20 iterations, and each iteration holds at most one row per node.
    """
    edges = nodes.select(col(node_col).alias("node"), col(parent_col).alias("ancestor"))
    known_nodes = nodes.select(
        col(node_col).alias("ancestor"), lit(True).alias("known")
    )
    is_root = col("known").isNull()
    state, unresolved_count = _checkpoint_and_count_unresolved(
        lookup_join(edges, known_nodes, "ancestor").select(
            "node",
            when(~is_root, col("ancestor")).alias("ancestor"),
            when(is_root, col("node")).alias("root_id"),
            (~is_root).cast("bigint").alias("depth"),
            lit(1).cast("bigint").alias("size"),
        )
    )
    while unresolved_count:
        state, new_unresolved_count = _checkpoint_and_count_unresolved(
            _pointer_jump(state)
        )
        # Each iteration resolves the shallowest unresolved node under any root, so no progress means only cycles remain.
        if new_unresolved_count == unresolved_count:
            break
        unresolved_count = new_unresolved_count
    has_root = col("root_id").isNotNull()
    return state.select(
        col("node").alias(node_col),
        "root_id",
        when(has_root, col("depth")).cast("int").alias("depth"),
        when(has_root, col("size") - 1).alias("descendants"),
    )


def _pointer_jump(state: DataFrame) -> DataFrame:
    """Run one pointer-jumping iteration, doubling the stride.

    Invariant for stride s: ``ancestor`` is exactly s levels up, or null if the root is closer than that,
    and ``size`` counts the nodes fewer than s levels below, including the node itself.
    """
    ancestor_state = state.select(
        col("node").alias("ancestor"),
        struct("ancestor", "root_id", "depth").alias("above"),
    )
    descendant_counts = state.groupBy(col("ancestor").alias("node")).agg(
        F.sum("size").alias("size_below")
    )
    return (
        lookup_join(state, ancestor_state, "ancestor")
        .join(descendant_counts, "node", "left")
        .select(
            "node",
            "above.ancestor",
            coalesce("root_id", "above.root_id").alias("root_id"),
            (col("depth") + null_to_zero("above.depth")).alias("depth"),
            (col("size") + null_to_zero("size_below")).alias("size"),
        )
    )


def _checkpoint_and_count_unresolved(state: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``state`` to truncate its lineage, counting the nodes not yet resolved to a root in the same pass."""
    observation = Observation()
    checkpointed = materialize_to_parquet(
        state.observe(observation, count("ancestor").alias("climbing"))
    )
    return checkpointed, observation.get["climbing"]
