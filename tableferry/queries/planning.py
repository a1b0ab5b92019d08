"""Import planning queries: dependency order, downstream impact of failures, and duration and risk predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.operators import dependencies, forecasts
from tableferry.queries.common import CATALOG_SQL, read_imports
from tableferry.sources.tables import read_table, read_tables

# Dependency graph CTEs: `links` holds each table's direct dependencies and `reach` is their transitive closure.
_LINKS_SQL = f"""
links AS (
    SELECT DISTINCT l.* FROM (SELECT schema_name, table_name, unnest(refers_to) AS parent FROM {CATALOG_SQL}) l
    JOIN source_catalog c ON c.table_schema = l.schema_name AND c.table_name = l.parent WHERE l.parent <> l.table_name),
reach AS (
    FROM links
    UNION SELECT r.schema_name, r.table_name, l.parent
    FROM reach r JOIN links l ON l.schema_name = r.schema_name AND l.table_name = r.parent)"""


def import_dependency_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table or view a topological level so that it is imported after its dependencies."""
    return dependencies.import_levels(read_table(spark, data_dir, "source_catalog"))


IMPORT_DEPENDENCY_LEVELS_SQL = f"""
WITH RECURSIVE {_LINKS_SQL},
sound AS (FROM links ANTI JOIN (
    FROM reach SEMI JOIN (FROM reach WHERE table_name = parent) USING (schema_name, parent)
) USING (schema_name, table_name)),
depths AS (
    SELECT schema_name, table_name, 0 AS depth FROM {CATALOG_SQL} ANTI JOIN links USING (schema_name, table_name)
    UNION SELECT l.schema_name, l.table_name, depth + 1
    FROM depths d JOIN sound l ON l.schema_name = d.schema_name AND l.parent = d.table_name)
SELECT schema_name, table_name, count(DISTINCT parent) AS dependencies, max(depth) AS import_level
FROM {CATALOG_SQL} LEFT JOIN links USING (schema_name, table_name) LEFT JOIN depths USING (schema_name, table_name)
GROUP BY ALL"""


def tables_affected_by_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables and views that failed to migrate, along with their direct and transitive dependents."""
    return dependencies.affected_by_errors(
        *read_tables(spark, data_dir, "source_catalog", "migration_status")
    )


TABLES_AFFECTED_BY_ERRORS_SQL = f"""
WITH RECURSIVE {_LINKS_SQL},
paths AS (
    SELECT schema_name, table_name, 0 AS hops, table_name AS failed_table
    FROM {CATALOG_SQL} JOIN migration_status USING (schema_name, table_name) WHERE error = 'Y'
    UNION SELECT l.schema_name, l.table_name, hops + 1, failed_table
    FROM paths p JOIN links l ON l.schema_name = p.schema_name AND l.parent = p.table_name
    WHERE hops < (SELECT max(n) FROM (SELECT count(*) AS n FROM reach GROUP BY schema_name, table_name)))
FROM paths QUALIFY row_number() OVER (PARTITION BY schema_name, table_name ORDER BY hops, failed_table) = 1"""


def predict_import_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict import duration for tables not yet imported and for a 20% holdout set of imported tables."""
    status, catalog = read_tables(spark, data_dir, "migration_status", "source_catalog")
    return forecasts.predict_seconds(
        read_imports(spark, data_dir), status, catalog, forecasts.default_holdout()
    )


def predict_import_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict first-import failure risk for tables not yet attempted and for a 20% holdout set of attempted tables."""
    exits, status, catalog = read_tables(
        spark, data_dir, "command_exits", "migration_status", "source_catalog"
    )
    return forecasts.predict_failure(
        exits, status, catalog, forecasts.default_holdout()
    )
