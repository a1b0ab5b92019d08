"""Map MySQL column types to Spark types, and validate and convert their literals.

Types are read from the rows rather than compiled into the plan, so one pass handles any number of table definitions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.sql_literals import (
    TIME_PATTERN,
    DATE_PATTERN,
    FLOAT_PATTERN,
    HEX_PATTERN,
)
from tableferry.functions.sql_syntax import unquote_literal

_MAX_DECIMAL_DIGITS = 38

# MySQL integer type -> (bit width, Spark type when signed, Spark type when unsigned).
_INTEGER_TYPES = {
    "tinyint": (8, "tinyint", "smallint"),
    "smallint": (16, "smallint", "int"),
    "year": (16, "smallint", "int"),
    "mediumint": (24, "int", "int"),
    "int": (32, "int", "bigint"),
    "integer": (32, "int", "bigint"),
    "bigint": (64, "bigint", "decimal(20,0)"),
}
_DECIMAL_TYPES = ("decimal", "numeric")

# Spark types for the remaining MySQL types.
_OTHER_TYPES = {
    "float": "float",
    **dict.fromkeys(["double", "real"], "double"),
    **dict.fromkeys(["bool", "boolean"], "boolean"),
    "date": "date",
    **dict.fromkeys(["datetime", "timestamp"], "timestamp_ntz"),
    **dict.fromkeys(
        ["char", "varchar", "tinytext", "text", "mediumtext", "longtext"], "string"
    ),
    **dict.fromkeys(["enum", "set", "json", "time"], "string"),
    **dict.fromkeys(
        ["bit", "binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob"],
        "binary",
    ),
}


def resolve_storage_type(sql_type: Column) -> Column:
    """Resolve a declared MySQL type to a struct of its ``spark_type`` (null if unsupported) and value limits.

    Decimals that exceed Spark's maximum precision are stored losslessly as strings.
    """
    declared_type = F.lower(sql_type)
    type_name = F.regexp_extract(declared_type, "[a-z]+", 0)
    unsigned = declared_type.rlike(r"(unsigned|zerofill)\z")
    precision, scale = (
        F.coalesce(
            F.regexp_extract(declared_type, r"\(\s*(\d+)\s*,?\s*(\d*)", group).try_cast(
                "int"
            ),
            F.lit(default),
        )
        for group, default in ((1, 10), (2, 0))
    )
    is_decimal = type_name.isin(*_DECIMAL_TYPES)
    decimal_type = F.when(precision > _MAX_DECIMAL_DIGITS, "string").otherwise(
        F.format_string("decimal(%d,%d)", precision, scale)
    )
    signed_type, unsigned_type = (
        _lookup_by_name(type_name, {n: spec[i] for n, spec in _INTEGER_TYPES.items()})
        for i in (1, 2)
    )
    spark_type = F.coalesce(
        F.when(is_decimal & (precision >= F.greatest(scale, F.lit(1))), decimal_type),
        F.when(unsigned, unsigned_type).otherwise(signed_type),
        _lookup_by_name(type_name, _OTHER_TYPES),
    )
    half_range = _lookup_by_name(
        type_name, {n: str(1 << bits - 1) for n, (bits, *_) in _INTEGER_TYPES.items()}
    )
    return F.struct(
        spark_type.alias("spark_type"),
        unsigned.alias("unsigned"),
        half_range.cast("decimal(20,0)").alias("half_range"),
        F.when(is_decimal, precision - scale).alias("whole_digits"),
        scale.alias("scale"),
    )


def fits_storage_type(literal: Column, storage: Column) -> Column:
    """Return true if the literal can be stored losslessly. NULL always fits, as the target enforces no constraints."""
    spark_type = storage["spark_type"]
    half_range = storage["half_range"]
    number, (integer_part, fraction) = literal.try_cast(
        "decimal(21,0)"
    ), _split_significant_digits(literal)
    in_range = F.when(
        storage["unsigned"], number.between(0, 2 * half_range - 1)
    ).otherwise(number.between(-half_range, half_range - 1))
    fits_precision = (F.length(integer_part) <= storage["whole_digits"]) & (
        F.length(fraction) <= storage["scale"]
    )
    float_value = F.when(spark_type == "float", literal.try_cast("float")).otherwise(
        literal.try_cast("double")
    )
    is_valid = (
        F.when(literal.isin("NULL", "null"), True)
        .when(half_range.isNotNull(), literal.rlike(r"\A-?[0-9]++\z") & in_range)
        .when(
            storage["whole_digits"].isNotNull(),
            literal.rlike(r"\A-?[0-9]++(?:\.[0-9]++)?+\z") & fits_precision,
        )
        .when(spark_type == "string", literal.startswith("'"))
        .when(
            spark_type == "timestamp_ntz",
            literal.rlike(rf"\A'{DATE_PATTERN} {TIME_PATTERN}(?:\.[0-9]{{1,6}}+)?+'\z"),
        )
        .when(spark_type == "date", literal.rlike(rf"\A'{DATE_PATTERN}'\z"))
        .when(spark_type == "binary", literal.rlike(rf"\A(?:{HEX_PATTERN})\z"))
        .when(spark_type == "boolean", literal.isin("0", "1"))
        .otherwise(
            literal.rlike(rf"\A(?:{FLOAT_PATTERN})\z")
            & ~F.abs(float_value).eqNullSafe(float("inf"))
        )
    )
    return F.coalesce(is_valid, F.lit(False))


def normalize_literal(literal: Column, storage: Column) -> Column:
    """Convert a literal that fits its storage type to a canonical string. NULL and invalid dates become null."""
    spark_type, (integer_part, fraction) = storage[
        "spark_type"
    ], _split_significant_digits(literal)
    sign = F.when(
        literal.startswith("-") & (F.concat(integer_part, fraction) != ""), "-"
    )
    decimal_point = F.when(
        storage["whole_digits"].isNotNull() & (storage["scale"] > 0), "."
    )
    padded_fraction = F.concat(decimal_point, F.rpad(fraction, storage["scale"], "0"))
    canonical_number = F.concat_ws(
        "",
        sign,
        F.when(integer_part == "", "0").otherwise(integer_part),
        padded_fraction,
    )
    unquoted = F.btrim(literal, F.lit("'"))
    date_text = F.when(~unquoted.startswith("0000"), unquoted)
    value = (
        F.when(literal.isin("NULL", "null"), None)
        .when(
            storage["half_range"].isNotNull() | storage["whole_digits"].isNotNull(),
            canonical_number,
        )
        .when(spark_type == "string", unquote_literal(literal))
        # Both the prefix 0x and the empty value '' are two characters long.
        .when(spark_type == "binary", F.upper(F.substr(literal, F.lit(3))))
    )
    for type_name, text in {
        "timestamp_ntz": date_text,
        "date": date_text,
        "double": unquoted,
        "float": unquoted,
    }.items():
        value = value.when(
            spark_type == type_name, text.try_cast(type_name).cast("string")
        )
    return value.otherwise(literal)


def cast_normalized_value(normalized: Column, spark_type: str) -> Column:
    """Cast a string produced by ``normalize_literal`` to ``spark_type``."""
    return (
        F.unhex(normalized) if spark_type == "binary" else normalized.cast(spark_type)
    )


def default_literal(default: Column, storage: Column, now: str) -> Column:
    """Return the default literal for a column omitted from a statement.

    Quotes are stripped from numeric defaults: table definitions may quote numbers, but row literals do not.
    """
    keep_quotes = (
        storage["spark_type"].isin("string", "binary", "date", "timestamp_ntz")
        & storage["whole_digits"].isNull()
    )
    return (
        F.when(default.isNull(), "NULL")
        .when(default.rlike(r"(?i)\A(CURRENT_TIMESTAMP|NOW)\b"), f"'{now}'")
        .when(keep_quotes, default)
        .otherwise(F.btrim(default, F.lit("'")))
    )


def _lookup_by_name(name: Column, mapping: Mapping[str, str]) -> Column:
    return F.expr(
        f"map({', '.join(f'{key!r}, {value!r}' for key, value in mapping.items())})"
    )[name]


def _split_significant_digits(number: Column) -> tuple[Column, Column]:
    """Split a number into integer and fractional digits, stripping the sign and leading and trailing zeros."""
    fraction = F.when(
        number.contains("."), F.rtrim(F.substring_index(number, ".", -1), F.lit("0"))
    ).otherwise("")
    return F.ltrim(F.substring_index(number, ".", 1), F.lit("-0")), fraction
