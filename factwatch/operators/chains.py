"""Hierarchical rollups over the register's lineage graph, in which each table feeds its parent.

Pointer jumping avoids copying a row to all of its ancestors. Each pass sends it to a fixed number
of ancestors and aggregates the copies, and the next pass uses a longer stride. Total work is
O(result size * log(depth)) for both chains and cycles.
"""

from collections.abc import Iterator, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, least, lit, struct, when

from factwatch.sources.workspace import materialize

# Factor by which the stride grows on each pass.
GROWTH = 6


def get_parent_links(register: DataFrame) -> DataFrame:
    """Return the `source_id` and `parent_id` of every table whose parent is registered."""
    parents = register.select(col("source_id").alias("parent_id"))
    return register.join(parents, "parent_id", "left_semi").select(
        "source_id", "parent_id"
    )


def find_cycles(register: DataFrame) -> DataFrame:
    """Return the `source_id` of every table in a cycle, with the cycle's minimum id as `head`.

    Each table tracks an ancestor pointer (`ahead`) and the minimum id on the path to it. Pointers
    that move past a root are dropped; the rest end up pointing at exactly the tables in cycles.
    """
    pointers = register.select(
        "source_id", col("parent_id").alias("ahead"), col("source_id").alias("head")
    ).dropna()
    stride, prev_state = 1, None
    while True:
        next_pointers = pointers.toDF("ahead", "beyond", "onward_head")
        for _ in range(GROWTH - 1):
            min_id = least("head", "onward_head").alias("head")
            joined = pointers.join(next_pointers, "ahead")
            pointers = joined.select("source_id", col("beyond").alias("ahead"), min_id)
        pointers = materialize(pointers, "pointers")
        stride = stride * GROWTH
        # These aggregates never increase, so an unchanged state implies convergence.
        head_sum = F.sum(col("head").cast("decimal(20,0)"))
        state = pointers.agg(count("*"), count_distinct("ahead"), head_sum).first()
        if state == prev_state or state[0] <= stride:
            cycle_nodes = pointers.select(col("ahead").alias("source_id"))
            return pointers.join(cycle_nodes.distinct(), "source_id").select(
                "source_id", "head"
            )
        prev_state = state


def roll_up(
    rows: DataFrame,
    register: DataFrame,
    cycles: DataFrame,
    sum_cols: Sequence[str],
    min_cols: Sequence[str] = (),
) -> DataFrame:
    """Aggregate each registered `source_id` with all of its upstream tables, counting each once.

    `cycles` is the output of `find_cycles(register)`. Columns not in `sum_cols` or `min_cols` are
    grouping keys. `min_cols` are structs whose `distance` field grows by the edges traversed.
    """
    keys = [
        name for name in rows.columns if name not in ("source_id", *sum_cols, *min_cols)
    ]
    dtypes = dict(rows.dtypes)
    target, steps = col("target"), col("steps")

    def aggregate_by_target(
        expanded: DataFrame, group_keys: Sequence[str], include_in_sum: Column
    ) -> DataFrame:
        target_cols = target["id"].alias("source_id"), target.alias("node")
        sum_inputs = (when(include_in_sum, col(x)).alias(x) for x in sum_cols)
        min_inputs = (
            col(x).withField("distance", col(x)["distance"] + steps).alias(x)
            for x in min_cols
        )
        # Map-side aggregation would make a task hold up to GROWTH times its input rows.
        # Repartitioning first lets Spark size the tasks from the shuffle statistics.
        shuffled = expanded.select(
            *target_cols, *keys, *sum_inputs, *min_inputs
        ).repartition(*group_keys)
        totals = (F.sum(x).cast(dtypes[x]).alias(x) for x in sum_cols)
        return shuffled.groupBy(*group_keys).agg(
            *totals, *(F.min(x).alias(x) for x in min_cols)
        )

    forest = _unroll_cycles(register, cycles)
    start_nodes = forest.filter("holds_rows").select(
        col("node.id").alias("source_id"), "node"
    )
    rows = rows.join(start_nodes, "source_id")
    *passes, last_pass = _hops(forest)
    for hops in passes:
        # `source_id` is redundant with `node`, but a numeric key sorts much faster than a struct.
        rows = aggregate_by_target(
            rows.join(hops, "node"), ["source_id", "node", *keys], lit(True)
        )
    return aggregate_by_target(
        rows.join(last_pass, "node"), ["source_id", *keys], ~target["is_first_lap"]
    )


def _unroll_cycles(register: DataFrame, cycles: DataFrame) -> DataFrame:
    """Convert the register to a forest of `node` and `parent` by traversing each cycle twice.

    The first traversal ends at the cycle's head and accumulates all rows, so each node in the
    second receives every row exactly once. The shortest path to a table ends in one of the two.
    """

    def build_node(id_col: str, is_first_traversal: Column) -> Column:
        fields = col(id_col).alias("id"), is_first_traversal.alias("is_first_lap")
        return when(col(id_col).isNotNull(), struct(*fields))

    tables = register.select("source_id", "parent_id").join(cycles, "source_id", "left")
    parents = tables.select(
        col("source_id").alias("known"), col("head").alias("parents_head")
    )
    tables_with_parents = tables.join(parents, col("parent_id") == col("known"), "left")
    is_in_cycle = col("head").isNotNull()
    is_head = col("head").eqNullSafe(col("source_id"))
    base_nodes = tables_with_parents.select(
        build_node("source_id", is_in_cycle).alias("node"),
        build_node("known", col("parents_head").isNotNull() & ~is_head).alias("parent"),
        lit(True).alias("holds_rows"),
    )
    false_lit = lit(False)
    second_traversal_nodes = tables.filter(is_in_cycle).select(
        build_node("source_id", false_lit),
        when(~is_head, build_node("parent_id", false_lit)),
        false_lit,
    )
    return materialize(base_nodes.union(second_traversal_nodes), "forest")


def _hops(forest: DataFrame) -> Iterator[DataFrame]:
    """Yield one jump table per pass.

    Each maps a `node` to itself and to its next ancestors at that pass's stride, as `target`.
    """
    self_edges = forest.select("node", col("node").alias("target"))
    edges, stride = forest.select("node", "parent").dropna().toDF("node", "target"), 1
    while True:
        next_edges, hops = edges.toDF("target", "beyond"), [self_edges, edges]
        while len(hops) <= GROWTH:
            joined = hops[-1].join(next_edges, "target")
            hops.append(joined.select("node", col("beyond").alias("target")))
        hops_with_steps = (
            hop.withColumn("steps", lit(n * stride)) for n, hop in enumerate(hops)
        )
        jump_table, stride = (
            materialize(reduce(DataFrame.union, hops_with_steps), "hops"),
            stride * GROWTH,
        )
        yield jump_table.filter(col("steps") < stride)
        edges = jump_table.filter(col("steps") == stride).drop("steps")
        if edges.isEmpty():
            return
