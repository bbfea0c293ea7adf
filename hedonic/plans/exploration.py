"""Exploration and data-quality jobs over the raw sales and scoring tables.

Each job takes a session and the data folder and returns a DataFrame; the
caller decides whether to show, write or collect it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hedonic.functions.columns import (
    clean_number, col, is_numeric, is_string, numeric_columns, string_columns, trimmed)
from hedonic.operators import association, cleaning, profiling, rows
from hedonic.plans.common import Inputs, training_part, with_split
from hedonic.session import work_folder
from hedonic.sources import csv, tables
from hedonic.sources.tables import KEY, LABEL


def _raw_tables(inp: Inputs) -> dict[str, DataFrame]:
    return {tables.SALES: inp.sales, tables.SCORING: inp.homes}


def clean_training_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned sales: drop-listed columns removed, exact copies removed, null
    fills applied, rows missing a required attribute dropped."""
    return Inputs(spark, data_dir).clean_sales()


def align_scoring_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Homes to score, every row, with the training table's column types."""
    inp = Inputs(spark, data_dir)
    return cleaning.align_scoring_schema(inp.homes, inp.spec)


def prepare_scoring_homes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring rows: aligned types, the same drops and fills, one row per home."""
    return Inputs(spark, data_dir).scoring_homes()


def scan_sales_csv(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Export the sales as headed CSV and scan them back with the declared schema.

    The scan uses the dictionary's training types, so it reads the files
    once with no inference pass; the rows come back as exported.
    """
    inp = Inputs(spark, data_dir)
    target = output or f"{work_folder(spark, 'sales_csv')}/home_sales"
    csv.write_csv(inp.sales, target)
    return csv.read_csv(spark, target, schema=inp.spec.training_schema())


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and column counts of the raw training and scoring tables."""
    return profiling.table_shape(_raw_tables(Inputs(spark, data_dir)))


def audit_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """SQL nulls per column of both raw tables."""
    return profiling.audit_tables(_raw_tables(Inputs(spark, data_dir)), "nulls",
                                  profiling.null_test)


def audit_empty_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Empty strings per column of both raw tables (0 for non-text columns)."""
    return profiling.audit_tables(_raw_tables(Inputs(spark, data_dir)), "empty",
                                  profiling.empty_test)


def audit_nans(spark: SparkSession, data_dir: str) -> DataFrame:
    """NaN per column of both raw tables; text columns by their numeric reading."""
    return profiling.audit_tables(_raw_tables(Inputs(spark, data_dir)), "nans",
                                  profiling.nan_test(read_text=True))


def audit_null_tokens(spark: SparkSession, data_dir: str,
                      tokens: tuple[str, ...] = profiling.MISSING_TOKENS) -> DataFrame:
    """Values containing each missing-value token, per sales column."""
    return profiling.audit_null_tokens(Inputs(spark, data_dir).sales, tokens)


def profile_raw_sales(spark: SparkSession, data_dir: str, output: str | None = None) -> DataFrame:
    """Load sales with the dictionary's declared types and profile every column.

    Reads with the declared schema (no inference pass), computes all
    measures in one scan, writes the profile as a Parquet table and returns
    it read back from there.
    """
    inp = Inputs(spark, data_dir)
    schema = inp.spec.training_schema()
    sales = tables.read_table(spark, data_dir, tables.SALES, schema=schema, balance=True)
    profile = profiling.profile_columns(sales)
    target = output or f"{work_folder(spark, 'profile_raw_sales')}/profile"
    profile.coalesce(1).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def summary_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed summary of every sales column with exact quartiles."""
    return profiling.summary_stats(tables.balanced(Inputs(spark, data_dir).sales))


def scoring_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summary of every column of the homes to score as delivered, numbers in text included."""
    return profiling.delivered_summary(Inputs(spark, data_dir).homes)


def describe_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, min and max on the training part of cleaned sales."""
    return profiling.describe_numeric(training_part(Inputs(spark, data_dir).clean_sales()))


def distinct_values(spark: SparkSession, data_dir: str, column: str = "LotFrontage") -> DataFrame:
    """The distinct stored values of one sales column (null included)."""
    return Inputs(spark, data_dir).sales.select(col(column).alias("value")).distinct()


def approx_summary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of every numeric sales column, rank error 0.001."""
    return profiling.approx_quantiles(Inputs(spark, data_dir).sales)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog distinct estimates of every sales column."""
    return profiling.approx_distinct(tables.balanced(Inputs(spark, data_dir).sales))


def split_columns_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Modelling role of every raw column from the table's own types."""
    inp = Inputs(spark, data_dir)
    return (profiling.column_roles(inp.sales, tables.SALES, KEY, LABEL)
            .unionByName(profiling.column_roles(inp.homes, tables.SCORING, KEY, LABEL)))


def validation_report(inp: Inputs) -> DataFrame:
    spec = inp.table(tables.SPEC)
    expected = (spec.select(F.lit(tables.SALES).alias("table_name"), "column_name",
                            F.col("training_type").alias("expected_type"))
                .unionByName(spec.filter(F.col("scoring_type").isNotNull())
                             .select(F.lit(tables.SCORING).alias("table_name"), "column_name",
                                     F.col("scoring_type").alias("expected_type"))))
    actual = (rows.schema_rows(inp.sales, tables.SALES)
              .unionByName(rows.schema_rows(inp.homes, tables.SCORING)))
    return rows.compare_schema(expected, actual)


def validate_against_column_spec(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both raw tables against the data dictionary: missing, unexpected, mistyped."""
    return validation_report(Inputs(spark, data_dir))


def sort_by_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales by price, highest first, nulls last, ties by Id, with positions."""
    sales = Inputs(spark, data_dir).sales.select(KEY, LABEL)
    return rows.with_positions(sales, [F.col(LABEL).desc_nulls_last(), F.col(KEY).asc()]
                               ).select("position", KEY, LABEL)


def transpose_sample(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Integer attributes of the n smallest scoring Ids, one row per (Id, column)."""
    homes = Inputs(spark, data_dir).homes
    ints = [f.name for f in homes.schema.fields if f.dataType.simpleString() == "int"]
    positions = {f.name: i + 1 for i, f in enumerate(homes.schema.fields)}
    # The n smallest keys (a top-k, n values) become a literal filter that
    # the Parquet scan can use to skip row groups.
    keys = [r[KEY] for r in rows.smallest_keys(homes, n).collect()]
    sample = homes.filter(F.col(KEY).isin(keys)).dropDuplicates([KEY])
    return rows.transpose(sample, KEY, ints, positions)


def hash_split(spark: SparkSession, data_dir: str, seed: int = 42,
               fraction: float = 0.7) -> DataFrame:
    """Training or holdout part of every cleaned sale Id by a seeded key hash."""
    ids = Inputs(spark, data_dir).clean_sales().select(KEY).distinct()
    return with_split(ids, seed, fraction).select(KEY, "h", "part")


def conflicting_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sale Ids delivered with differing contents."""
    return cleaning.conflicting_resends(Inputs(spark, data_dir).sales)


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring category values that never occur in the sales, per column."""
    inp = Inputs(spark, data_dir)
    return cleaning.unseen_categories(inp.sales, inp.homes)


def template_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids listed by only one of the price template and the homes to score."""
    inp = Inputs(spark, data_dir)
    return cleaning.template_coverage(inp.homes, inp.template)


def text_delivered_numbers(inp: Inputs, table: str) -> list[str]:
    """Quantitative columns that ``table`` delivers as text."""
    spec = inp.spec
    types = spec.training_types if table == tables.SALES else spec.scoring_types
    return [c for c in spec.names if spec.roles[c] == "quantitative" and types.get(c) == "string"]


def retyped_scoring_columns(inp: Inputs) -> list[str]:
    """Columns the scoring table delivers as text but training as numbers."""
    spec = inp.spec
    return [c for c in spec.names
            if spec.scoring_types.get(c) == "string" and spec.training_types[c] in ("int", "bigint")]


# The numeric columns homes to score deliver as text, in report order.
TEXT_DELIVERED_NUMBERS = ("BsmtFinSF1", "BsmtFinSF2", "BsmtUnfSF", "TotalBsmtSF", "GarageCars",
                          "GarageArea", "BsmtFullBath", "BsmtHalfBath")


def cast_text_to_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """The text-delivered numeric columns of homes to score, converted to int.

    The columns are the scoring table's text columns that the dictionary
    types as integers in training, reported in ``TEXT_DELIVERED_NUMBERS``
    order (any others follow in table order).
    """
    inp = Inputs(spark, data_dir)
    retyped = retyped_scoring_columns(inp)
    cols = [c for c in TEXT_DELIVERED_NUMBERS if c in retyped]
    cols += [c for c in retyped if c not in cols]
    return cleaning.cast_text_to_int(inp.homes.select(KEY, *cols), cols)


def quarantine_unparsable_values(spark: SparkSession, data_dir: str,
                                 output: str | None = None, converted: str | None = None) -> DataFrame:
    """Numeric fields delivered as text that do not read as integers.

    Writes the quarantine table to ``output`` and returns it read back. The rows of both
    tables go on with integers, and null in place of each bad value: they are written
    under ``converted``, which is a data folder as well.
    """
    inp = Inputs(spark, data_dir)
    converted = converted or work_folder(spark, "converted")
    for name, table in ((tables.SALES, inp.sales), (tables.SCORING, inp.homes)):
        (cleaning.cast_text_to_int(table, text_delivered_numbers(inp, name))
         .write.mode("errorifexists").parquet(tables.table_path(converted, name)))
    parts = [cleaning.quarantine_unparsable(inp.sales, tables.SALES,
                                            text_delivered_numbers(inp, tables.SALES)),
             cleaning.quarantine_unparsable(inp.homes, tables.SCORING,
                                            text_delivered_numbers(inp, tables.SCORING))]
    out = parts[0].unionByName(parts[1])
    target = output or f"{work_folder(spark, 'quarantine')}/quarantine"
    out.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def train_score_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per shared column: rows, missing values, means or unseen-text share,
    sales against homes to score after aligning types."""
    inp = Inputs(spark, data_dir)
    train = inp.sales
    score = cleaning.align_scoring_schema(inp.homes, inp.spec)
    shared = [f for f in score.schema.fields if f.name != KEY and f.name in train.columns]

    def stats(df: DataFrame, prefix: str) -> DataFrame:
        aggs = [F.count(F.lit(1)).alias("rows")]
        for i, f in enumerate(shared):
            dt = df.schema[f.name].dataType
            v = clean_number(col(f.name), dt) if is_numeric(dt) else col(f.name)
            aggs += [F.count_if(v.isNull()).alias(f"c{i}_missing"),
                     (F.avg(v) if is_numeric(dt) else F.lit(None).cast("double")).alias(f"c{i}_mean")]
        one = df.agg(*aggs)
        structs = [F.struct(F.lit(f.name).alias("column_name"),
                            F.col("rows").alias(f"{prefix}_rows"),
                            F.col(f"c{i}_missing").alias(f"{prefix}_missing"),
                            F.col(f"c{i}_mean").alias(f"{prefix}_mean"))
                   for i, f in enumerate(shared)]
        return one.select(F.explode(F.array(*structs)).alias("r")).select("r.*")

    text = [f.name for f in shared if is_string(f.dataType) and is_string(train.schema[f.name].dataType)]
    unseen = _unseen_share(train, score, text)
    return (stats(train, "train").join(stats(score, "score"), "column_name")
            .join(unseen, "column_name", "left")
            .select("column_name", "train_rows", "score_rows", "train_missing", "score_missing",
                    "train_mean", "score_mean", "unseen_share"))


def _unseen_share(train: DataFrame, score: DataFrame, columns: list[str]) -> DataFrame:
    """Share of non-null scoring values absent from the same training column."""
    if not columns:
        return train.sparkSession.createDataFrame([], "column_name string, unseen_share double")
    seen = cleaning.unpivot_text(train, columns).distinct().withColumn("_seen", F.lit(True))
    counted = cleaning.unpivot_text(score, columns).groupBy("column_name", "value").agg(
        F.count(F.lit(1)).alias("n"))
    return (counted.join(seen, ["column_name", "value"], "left")
            .groupBy("column_name")
            .agg((F.sum(F.when(F.col("_seen").isNull(), F.col("n")).otherwise(0))
                  / F.sum("n")).alias("unseen_share")))


def label_covariance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample covariance of each numeric sales attribute with SalePrice, ranked."""
    return association.label_covariance(Inputs(spark, data_dir).sales)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric sales columns."""
    return association.correlation_matrix(Inputs(spark, data_dir).sales)


def label_correlation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric sales attributes ranked by signed correlation with SalePrice."""
    return association.label_correlation_rank(Inputs(spark, data_dir).sales)


def rank_sale_price_drivers(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Covariance, correlation, rank and keep flag of every numeric attribute."""
    return association.rank_drivers(Inputs(spark, data_dir).sales, threshold=threshold)


def select_by_correlation(spark: SparkSession, data_dir: str, threshold: float = 0.1) -> DataFrame:
    """Keep or drop decision for every sales column at a correlation threshold."""
    return selection(spark, data_dir, threshold)[0]


def selection(spark: SparkSession, data_dir: str,
              threshold: float = 0.1) -> tuple[DataFrame, DataFrame]:
    """The decisions and the sales with the dropped columns removed.

    The decisions have one row per column, so they are computed once and
    held as a small table; applying them is a projection of the sales.
    """
    sales = Inputs(spark, data_dir).sales
    decided = association.select_by_correlation(sales, threshold=threshold).drop("position")
    decisions = spark.createDataFrame(decided.collect(), decided.schema)
    return decisions, association.apply_selection(sales, decisions)


def neighborhood_price_summary(spark: SparkSession, data_dir: str,
                               rank_error: float = 0.001) -> DataFrame:
    """Sales and prices per neighbourhood, with spelling variants merged.

    Names are compared trimmed and case-folded, so rare variants of one place
    count with it; ``spellings`` reports how many stored forms were merged.
    Exact copies of a sale count once. The median is approximate (rank
    error ``rank_error``), so one very large neighbourhood never has to be
    held whole in one task.
    """
    sales = Inputs(spark, data_dir).sales.select(KEY, "Neighborhood", LABEL).distinct()
    named = sales.withColumn("neighborhood", F.lower(trimmed(F.col("Neighborhood"))))
    accuracy = int(round(10 / rank_error))
    return (named.groupBy("neighborhood")
            .agg(F.count(F.lit(1)).alias("sales"),
                 F.countDistinct("Neighborhood").alias("spellings"),
                 F.count(LABEL).alias("priced"),
                 F.avg(LABEL).alias("mean_price"),
                 F.percentile_approx(LABEL, 0.5, accuracy).cast("double").alias("median_price"),
                 F.min(LABEL).alias("min_price"), F.max(LABEL).alias("max_price")))
