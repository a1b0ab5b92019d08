"""Traverse the dependency graph formed by foreign keys and view definitions in the source catalog.

Edges never cross databases, so a database within the size threshold is traversed by a single task in one pass,
regardless of depth. Larger databases use a distributed breadth-first traversal: each iteration follows only the
edges from the current frontier and materializes only the tables it reaches.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.functions.flags import all_flags_set
from tableferry.operators import skew
from tableferry.operators.catalog import catalog_tables
from tableferry.schemas import TABLE_KEY
from tableferry.session import ScratchSpace, checkpoint_to_parquet, written

# Databases whose combined table and edge count exceeds this threshold use the distributed traversal.
LINKS_PER_TASK = 50_000

# Compact the accumulated results into one table after this many iterations to keep query plans small.
_PASSES_PER_FOLD = 8

_PARENT_KEY = ["schema_name", "parent"]
_LEVELS = "schema_name string, table_name string, dependencies long, import_level int"
_AFFECTED = "schema_name string, table_name string, hops int, failed_table string"

_AdjacencyMap = dict[str, set[str]]


def import_levels(catalog: DataFrame) -> DataFrame:
    """Compute each table's topological import level, or null if it is part of a cycle or depends on one."""

    def compute_levels_locally(
        parents: _AdjacencyMap, children: _AdjacencyMap, failed_tables: list[str]
    ) -> list[tuple]:
        in_degree = {
            table: len(dependencies) for table, dependencies in parents.items()
        }
        levels = {table: 0 for table, count in in_degree.items() if not count}
        queue = list(levels)
        for table in queue:
            for child in children[table]:
                in_degree[child] -= 1
                if not in_degree[child]:
                    levels[child] = levels[table] + 1
                    queue.append(child)
        return [
            (table, len(dependencies), levels.get(table))
            for table, dependencies in parents.items()
        ]

    tables = catalog_tables(catalog, "refers_to").withColumn("failed", F.lit(False))
    return _run_graph_search(
        tables, compute_levels_locally, _compute_levels_iteratively, _LEVELS
    )


def affected_by_errors(catalog: DataFrame, status: DataFrame) -> DataFrame:
    """Find failed tables and their transitive dependents, with the nearest failed table and distance in ``hops``."""

    def find_affected_locally(
        parents: _AdjacencyMap, children: _AdjacencyMap, failed_tables: list[str]
    ) -> list[tuple]:
        # Seed the BFS in name order so ties between equidistant failed tables resolve to the smallest name.
        affected, visited = [(table, 0, table) for table in sorted(failed_tables)], set(
            failed_tables
        )
        for table, hops, origin in affected:
            affected += [
                (child, hops + 1, origin) for child in children[table] - visited
            ]
            visited |= children[table]
        return affected

    errors = (
        status.where(all_flags_set("error"))
        .select(*TABLE_KEY, F.lit(True).alias("failed"))
        .distinct()
    )
    tables = catalog_tables(catalog, "refers_to").join(errors, TABLE_KEY, "left")
    return _run_graph_search(
        tables, find_affected_locally, _find_affected_iteratively, _AFFECTED
    )


def _run_graph_search(
    tables: DataFrame,
    local_search: Callable[[_AdjacencyMap, _AdjacencyMap, list[str]], list[tuple]],
    distributed_search: Callable[[DataFrame, ScratchSpace], DataFrame],
    schema: str,
) -> DataFrame:
    output_schema = to_arrow_schema(StructType.fromDDL(schema))

    def search_database(database: pa.Table) -> pa.Table:
        rows = database.to_pylist()
        children = defaultdict(set)
        table_names = {row["table_name"] for row in rows}
        parents = {
            row["table_name"]: table_names.intersection(row["refers_to"] or ())
            - {row["table_name"]}
            for row in rows
        }
        for table, dependencies in parents.items():
            for parent in dependencies:
                children[parent].add(table)
        results = local_search(
            parents, children, [row["table_name"] for row in rows if row["failed"]]
        )
        records = [
            dict(zip(output_schema.names, (rows[0]["schema_name"], *row), strict=True))
            for row in results
        ]
        return pa.Table.from_pylist(records, output_schema)

    def search_each_database(df: DataFrame) -> DataFrame:
        return df.groupBy("schema_name").applyInArrow(search_database, schema)

    sizes = tables.groupBy("schema_name").agg(
        F.sum(F.greatest(F.size("refers_to"), F.lit(0)) + 1).alias("size")
    )
    large_dbs = checkpoint_to_parquet(sizes.where(F.col("size") > LINKS_PER_TASK))
    if large_dbs.count() == 0:
        return search_each_database(tables)
    small_db_tables, large_db_tables = (
        skew.salted_join(tables, large_dbs, ["schema_name"], TABLE_KEY, how)
        for how in ("anti", "semi")
    )
    with ScratchSpace(tables.sparkSession) as scratch:
        return search_each_database(small_db_tables).unionByName(
            written(distributed_search(scratch.written(large_db_tables), scratch))
        )


def _compute_levels_iteratively(tables: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Run a distributed topological sort, assigning each table a level once all its parents have been visited."""
    edges = scratch.written(
        skew.with_group_aggregates(
            _links(tables, scratch), TABLE_KEY, dependencies=F.count("*")
        )
    )
    in_degrees = edges.select(*TABLE_KEY, "dependencies").distinct()
    traversal = _GraphTraversal(edges, scratch)
    frontier = scratch.written(
        tables.join(in_degrees, TABLE_KEY, "left_anti").select(*TABLE_KEY)
    )
    pending = in_degrees.withColumn("heard", F.lit(0).cast("long")).limit(0)
    level = 0
    while (
        child_edges := traversal.on_from(
            frontier.withColumn("import_level", F.lit(level))
        )
    ) is not None:
        partial_counts = pending.union(
            child_edges.select(*in_degrees.columns, F.lit(1))
        )
        resolved_counts = scratch.written(
            partial_counts.groupBy(*in_degrees.columns).agg(
                F.sum("heard").alias("heard")
            )
        )
        frontier = resolved_counts.where("heard = dependencies").select(*TABLE_KEY)
        pending = resolved_counts.where("heard < dependencies")
        level = level + 1
    dependency_counts = (
        tables.select(*TABLE_KEY)
        .join(in_degrees, TABLE_KEY, "left")
        .fillna(0, "dependencies")
    )
    return dependency_counts.join(traversal.found(), TABLE_KEY, "left")


def _find_affected_iteratively(tables: DataFrame, scratch: ScratchSpace) -> DataFrame:
    traversal = _GraphTraversal(_links(tables, scratch), scratch)
    frontier = tables.where("failed").selectExpr(
        *TABLE_KEY, "0 AS hops", "table_name AS failed_table"
    )
    while (child_edges := traversal.on_from(frontier)) is not None:
        candidates = child_edges.groupBy(*TABLE_KEY, (F.col("hops") + 1).alias("hops"))
        candidates = candidates.agg(F.min("failed_table").alias("failed_table"))
        frontier = scratch.written(
            candidates.join(traversal.found(), TABLE_KEY, "left_anti")
        )
    return traversal.found()


def _links(tables: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Build the table-to-``parent`` edge list, excluding self-references and parents not in the same database."""
    references = tables.select(
        *TABLE_KEY, F.explode(F.array_distinct("refers_to")).alias("parent")
    )
    edges = references.where(F.col("parent") != F.col("table_name"))
    valid_parents = tables.selectExpr("schema_name", "table_name AS parent")
    return scratch.written(
        skew.hot_key_join(
            edges, valid_parents, _PARENT_KEY, ["table_name"], "left_semi"
        )
    )


class _GraphTraversal:
    """Parent-to-child traversal over an edge list that is materialized and checked for hot parent keys only once."""

    def __init__(self, edges: DataFrame, scratch: ScratchSpace) -> None:
        self._links = edges
        self._scratch = scratch
        self._hot = skew.HotKeys.of(edges, _PARENT_KEY)
        self._findings: list[DataFrame] = []

    def on_from(self, frontier: DataFrame) -> DataFrame | None:
        """Mark ``frontier`` as visited and return it joined to its child edges, or None if the frontier is empty."""
        self._findings.append(frontier)
        if len(self._findings) > _PASSES_PER_FOLD:
            self._findings = [self._scratch.written(self.found().hint("rebalance"))]
        parents = frontier.withColumnRenamed("table_name", "parent")
        frontier_size = frontier.count()
        if frontier_size > skew.BROADCAST_ROWS:
            return self._hot.join(self._links, parents, ["table_name"])
        return (
            self._links.join(F.broadcast(parents), _PARENT_KEY)
            if frontier_size
            else None
        )

    def found(self) -> DataFrame:
        """Return all tables visited so far."""
        return reduce(DataFrame.unionByName, self._findings)
