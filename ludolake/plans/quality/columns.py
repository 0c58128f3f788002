"""Column profiling for tables of any schema. Each profile takes a single pass over the table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    hll_sketch_estimate,
    length,
    lit,
    when,
)
from pyspark.sql.types import DoubleType, FloatType, StringType, StructField

from ludolake.functions.cleaning import is_blank, nan_to_null
from ludolake.functions.sketches import distinct_sketch
from ludolake.operators.frames import explode_labelled_rows
from ludolake.schemas import UNUSED_FIELDS
from ludolake.sources.lake import Lake
from ludolake.sources.scratch import materialize

PRUNED_BRONZE_TABLE = "bronze_games_pruned"


def classify_columns(bronze: DataFrame) -> DataFrame:
    """Count each column's ``filled_rows`` and set its ``fate``: 'all_null', 'unused' or 'kept'."""
    counts = {
        field.name: {"filled_rows": count(_nan_to_null(field))}
        for field in bronze.schema
    }
    classification = (
        when(col("filled_rows") == 0, "all_null")
        .when(col("column_name").isin(*UNUSED_FIELDS), "unused")
        .otherwise("kept")
    )
    return bronze.select(explode_labelled_rows("column_name", counts)).withColumn(
        "fate", classification
    )


def prune_columns(bronze: DataFrame, lake: Lake) -> DataFrame:
    """Write all rows with only the 'kept' columns; return the :func:`classify_columns` result."""
    classifications = materialize(classify_columns(bronze))
    columns_to_drop = [
        row.column_name
        for row in classifications.filter(col("fate") != "kept").collect()
    ]
    # An empty table would lose every column, and Parquet cannot store an empty schema.
    pruned = (
        bronze
        if len(columns_to_drop) == len(bronze.columns)
        else bronze.drop(*columns_to_drop)
    )
    lake.table("bronze", PRUNED_BRONZE_TABLE).write(pruned)
    return classifications


def profile(df: DataFrame) -> DataFrame:
    """Return each column's exact null and blank counts, max length and estimated distinct count."""

    def build_stats(field: StructField) -> dict[str, Column]:
        value = _nan_to_null(field)
        text = (
            value
            if isinstance(field.dataType, StringType)
            else lit(None).cast("string")
        )
        return {
            "null_rows": count_if(value.isNull()),
            "blank_rows": count_if(is_blank(text)),
            "max_length": F.max(length(text)),
            "distinct_values": hll_sketch_estimate(distinct_sketch(value)),
        }

    return df.select(
        explode_labelled_rows(
            "column_name", {f.name: build_stats(f) for f in df.schema}
        )
    )


def _nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    column = col("`" + field.name.replace("`", "``") + "`")
    return (
        nan_to_null(column)
        if isinstance(field.dataType, DoubleType | FloatType)
        else column
    )
