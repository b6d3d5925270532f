"""Pre-load validation and type inference for CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, explode, when

from shelfclock.functions.csv_text import (
    FIELD_KINDS,
    field_kind,
    field_problem,
    parse_field,
)
from shelfclock.functions.labels import first_matching_label
from shelfclock.loading.parsing import explode_fields, split_lines
from shelfclock.quality.constraints import find_key_violations
from shelfclock.schema import DOMAINS, ID, STORED_TABLES, Domain

# The non-empty field kinds that each inferred type accepts, narrowest type first.
INFERRED_TYPES = {
    "empty": (),
    "integer": ("integer",),
    "decimal": ("integer", "decimal"),
    "date": ("date",),
    "time": ("date", "time"),
    "text": ("integer", "decimal", "date", "time", "text"),
}


def check_primary_keys(lines_df: DataFrame) -> DataFrame:
    """Find duplicate and empty primary keys among each table's well-formed lines.

    Keys are compared numerically, so ``12`` equals ``12.0``. Lines with an invalid key are skipped.
    """
    keys_df = (
        split_lines(lines_df)
        .select(
            "target_table",
            "line_id",
            explode(F.slice("fields", 1, 1)).alias("key_text"),
        )
        .withColumn("key_value", parse_field(col("key_text"), ID.type))
        .filter((col("key_text") == "") | col("key_value").isNotNull())
    )
    line_id_range = F.min("line_id").alias("first_line_id"), F.max("line_id").alias(
        "last_line_id"
    )
    violations_df = find_key_violations(
        keys_df, "key_value", *line_id_range, within=("target_table",)
    )
    return violations_df.withColumnRenamed("rows", "line_count")


def check_field_values(lines_df: DataFrame) -> DataFrame:
    """Return the fields of well-formed lines that fail validation, with the ``problem``."""
    columns_by_domain: dict[Domain, set[str]] = {}
    for table in STORED_TABLES:
        for name in table.columns:
            columns_by_domain.setdefault(DOMAINS[name], set()).add(name)
    field_text = col("field_text")
    checks = [
        when(
            col("column_name").isin(sorted(column_names)),
            field_problem(field_text, domain),
        )
        for domain, column_names in columns_by_domain.items()
    ]
    return (
        explode_fields(lines_df)
        .filter(field_text != "")
        .withColumn("problem", coalesce(*checks))
        .filter(col("problem").isNotNull())
    )


def infer_csv_types(lines_df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each column, with field counts by kind."""
    type_conditions = {
        type_name: sum((col(f"{kind}_fields") for kind in kinds), col("empty_fields"))
        == col("fields")
        for type_name, kinds in INFERRED_TYPES.items()
    }
    return (
        explode_fields(lines_df)
        .withColumn("kind", field_kind(col("field_text")))
        .groupBy("target_table", "column_name")
        .agg(
            count("*").alias("fields"),
            *(
                count_if(col("kind") == kind).alias(f"{kind}_fields")
                for kind in FIELD_KINDS
            ),
        )
        .withColumn("inferred_type", first_matching_label(type_conditions))
        .drop("fields")
    )
