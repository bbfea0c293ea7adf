"""Keep the missing-value audit of a table current while its files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hedonic.operators.profiling import cells, is_empty_cell, is_nan_cell, is_null_cell
from hedonic.sources.runs import KeyedTable
from hedonic.streaming.feed import StreamSource, read_stream, run_to_end

AUDIT_COLUMNS = ["column_name", "rows", "nulls", "nans", "empty"]


def audit_incoming(spark: SparkSession, source: StreamSource, schema: T.StructType,
                   target: str) -> DataFrame:
    """Rows, nulls, NaN (text by its numeric reading) and empty strings per column.

    A streaming aggregation keeps running totals per column in the state
    store; each batch's updated totals are merged into a table keyed by
    column. The file source's checkpoint records processed files, so a
    restart never counts a file twice, and sums do not depend on file order.
    """
    table = KeyedTable(spark, f"{target}/audit", key="column_name")
    counted = cells(read_stream(spark, source, schema)).groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(is_null_cell()).alias("nulls"),
        F.count_if(is_nan_cell(read_text=True)).alias("nans"),
        F.count_if(is_empty_cell()).alias("empty"))

    def handle(df: DataFrame, batch_id: int) -> None:
        table.merge(df, version=f"batch-{batch_id:012d}", sequence=batch_id)

    query = (counted.writeStream.outputMode("update").foreachBatch(handle)
             .option("checkpointLocation", f"{target}/_checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    names = spark.createDataFrame([(f.name, i) for i, f in enumerate(schema.fields)],
                                  "column_name string, position int")
    try:
        current = table.current()
    except FileNotFoundError:
        current = spark.createDataFrame([], "column_name string, rows bigint, nulls bigint, "
                                            "nans bigint, empty bigint")
    # One row per column on both sides: bounded by the schema.
    return (names.join(F.broadcast(current), "column_name", "left")
            .select("column_name", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                                     for c in AUDIT_COLUMNS[1:]]))
