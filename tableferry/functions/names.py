"""Column expressions for table names, file paths and string keys."""

from __future__ import annotations

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.columns import as_column

DUMP_SUFFIX = ".sql.gz"


def is_blank(name: Column | str) -> Column:
    """Return true if the name is empty or only spaces. A blank table name marks a database-level log row."""
    return F.trim(as_column(name)) == ""


def blank_to_empty(name: Column | str) -> Column:
    """Normalize blank names to the empty string, leaving other names unchanged."""
    return F.when(is_blank(name), "").otherwise(as_column(name))


def dump_path() -> Column:
    """Build the SQL dump path for the row's table, as it appears in a file listing."""
    return F.concat("schema_name", F.lit("/"), "table_name", F.lit(DUMP_SUFFIX))


def database_from_path(path: Column | str) -> Column:
    """Extract the database name, which is the first segment of a listed dump path."""
    return F.substring_index(as_column(path), "/", 1)


def collation_key(text: Column | str) -> Column:
    """Build a comparison key for a collation that ignores ASCII case and trailing spaces."""
    return F.translate(
        F.rtrim(as_column(text)), string.ascii_uppercase, string.ascii_lowercase
    )
