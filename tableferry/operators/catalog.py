"""Select tables to migrate from the source catalog and register them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.columns import any_of, first_label, explode_labels
from tableferry.operators.ordering import with_row_number
from tableferry.operators.skew import disable_broadcast, salted_join
from tableferry.schemas import FLAGS, LOCAL, TABLE_KEY, TARGET_CHARSET, TARGET_COLLATION


@dataclass(frozen=True)
class TableSelector:
    """Selects table names that match any ``include`` pattern and no ``exclude`` pattern (SQL LIKE syntax)."""

    include: tuple[str, ...] = ("%",)
    exclude: tuple[str, ...] = ()

    def accepts(self) -> Column:
        """Return a predicate that is true when ``table_name`` matches this selector."""
        table_name = F.col("table_name")
        return any_of(map(table_name.like, self.include)) & ~any_of(
            map(table_name.like, self.exclude)
        )


# Built-in selectors: all tables, all except the BLOB tables, and two tables for a test run.
SELECTORS = {
    "full": TableSelector(),
    "noblob": TableSelector(exclude=("attachment_body", "image_body", "message_body")),
    "test": TableSelector(include=("image_body", "site_user")),
}


def catalog_tables(catalog: DataFrame, *columns: str) -> DataFrame:
    """Select the catalog's table key, renamed to match the status table, plus any additional ``columns``."""
    return catalog.select(
        F.col("table_schema").alias("schema_name"), "table_name", *columns
    )


def tables_by_selector(catalog: DataFrame) -> DataFrame:
    """Return one row per built-in selector and matching table or view."""
    predicates = {name: selector.accepts() for name, selector in SELECTORS.items()}
    return explode_labels(catalog_tables(catalog, "table_type"), "selector", predicates)


def drift(catalog: DataFrame, status: DataFrame) -> DataFrame:
    """Find 'unregistered' tables and 'dropped' registered tables in databases whose migration has started."""
    source_tables = catalog_tables(catalog, "table_type", "table_rows").withColumn(
        "listed", F.lit(True)
    )
    unmatched = (
        source_tables.join(
            status.select("id", *TABLE_KEY, "imported"), TABLE_KEY, "full"
        )
        .withColumn(
            "drift",
            first_label(
                {"unregistered": F.isnull("id"), "dropped": F.isnull("listed")}
            ),
        )
        .filter(F.isnotnull("drift"))
    )
    started_databases = status.select("schema_name").distinct()
    return salted_join(
        unmatched, started_databases, ["schema_name"], ["table_name"], "left_semi"
    ).select(
        *TABLE_KEY,
        "drift",
        "table_type",
        F.col("table_rows").alias("estimated_rows"),
        "imported",
    )


def preparation_outcomes(
    catalog: DataFrame, target_databases: DataFrame, dump_files: DataFrame
) -> DataFrame:
    """Determine for each source database whether its target is 'created' or 'kept', or the migration is 'refused'.

    A database that already has a dump folder is refused to avoid overwriting an earlier migration.
    """
    databases = (
        catalog_tables(catalog)
        .groupBy("schema_name")
        .agg(F.count("*").alias("table_count"))
    )
    targets = target_databases.withColumn("schema_name", F.col("database_name"))
    folders = _list_parent_folders(
        dump_files.filter(F.col("store") == LOCAL)
    ).withColumn("schema_name", F.col("folder"))
    outcome = first_label(
        {"refused": F.isnotnull("folder"), "kept": F.isnotnull("database_name")},
        "created",
    )
    defaults = {"charset_name": TARGET_CHARSET, "collation_name": TARGET_COLLATION}
    return (
        databases.join(folders, "schema_name", "left")
        .join(targets, "schema_name", "left")
        .select(
            *databases.columns,
            outcome.alias("outcome"),
            *(
                F.when(outcome == "created", default).otherwise(F.col(name)).alias(name)
                for name, default in defaults.items()
            ),
        )
    )


def duplicate_keys(tables: DataFrame, status: DataFrame) -> DataFrame:
    """Return the tables that already have a status row."""
    return tables.join(status, TABLE_KEY, "left_semi")


def unregistered(tables: DataFrame, status: DataFrame) -> DataFrame:
    """Return the tables that have no status row."""
    return tables.join(disable_broadcast(status), TABLE_KEY, "left_anti")


def exclude_databases(tables: DataFrame, excluded: DataFrame) -> DataFrame:
    """Filter out tables whose database appears in ``excluded``."""
    return salted_join(
        tables,
        excluded.select("schema_name").distinct(),
        ["schema_name"],
        ["table_name"],
        "left_anti",
    )


def new_status_rows(tables: DataFrame, last_id: int) -> DataFrame:
    """Build status rows for newly registered tables, assigning sequential IDs after ``last_id`` in name order."""
    numbered = with_row_number(tables.select(*TABLE_KEY), [], TABLE_KEY, "id")
    return with_initial_status(numbered.withColumn("id", F.col("id") + last_id))


def with_initial_status(tables: DataFrame) -> DataFrame:
    """Build initial status rows from IDs and table keys, with all flags set to 'N' and a row count of zero."""
    return tables.selectExpr(
        "id", *TABLE_KEY, *(f"'N' AS {flag}" for flag in FLAGS), "0L AS row_count"
    )


def _list_parent_folders(files: DataFrame) -> DataFrame:
    """Return the distinct ancestor folders of the listed files, at every depth."""
    parents = files.filter(F.col("path").contains("/")).select(
        F.regexp_replace("path", r"/[^/]*\z", "").alias("parent")
    )
    depths = F.sequence(F.lit(1), F.size(F.split("parent", "/")))
    ancestors = F.transform(
        depths,
        lambda depth: F.array_join(F.slice(F.split("parent", "/"), 1, depth), "/"),
    )
    return parents.distinct().select(F.explode(ancestors).alias("folder")).distinct()
