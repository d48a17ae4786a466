"""Retail sales jobs: profiling, three imputations, label merging, indicator encoding
and a least-squares sales model.

The imputation statistics (mean weight, mean visibility) are one-row
aggregates broadcast to every task; the outlet-size fill is a literal map
from outlet type.  Every step keeps every row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import canonical_label, prefix_category, years_since
from quarry.models import classifiers as M
from quarry.models import metrics as V
from quarry.operators import aggregates as A
from quarry.operators import cleaning as C
from quarry.session import cut_lineage, scratch_path
from quarry.sources.database import export_delimited
from quarry.sources.files import read_lines
from quarry.sources.tables import read_table

KEYS = ["item_identifier", "outlet_identifier"]
NUMERIC = ["item_weight", "item_visibility", "item_mrp", "outlet_establishment_year",
           "item_outlet_sales"]
CATEGORICAL = ["item_fat_content", "item_type", "outlet_identifier", "outlet_size",
               "outlet_location_type", "outlet_type"]
# Missing outlet sizes by outlet type.
SIZE_BY_TYPE = {"Grocery Store": "Small", "Supermarket Type1": "Small",
                "Supermarket Type2": "Medium", "Supermarket Type3": "Medium"}
# Item class by the first two letters of the identifier.
ITEM_CLASS = {"FD": "Food", "NC": "Non-Consumable", "DR": "Drinks"}
# Fat-content spellings and their canonical label.
FAT_LABELS = {"Low Fat": "Low Fat", "LF": "Low Fat", "low fat": "Low Fat",
              "Regular": "Regular", "reg": "Regular"}
OUTLET_TYPES = ["Grocery Store", "Supermarket Type1", "Supermarket Type2", "Supermarket Type3"]
OUTLET_SIZES = ["Small", "Medium", "High"]
LOCATIONS = ["Tier 1", "Tier 2", "Tier 3"]
CLASSES = ["Food", "Non-Consumable", "Drinks"]
FATS = ["Low Fat", "Regular"]
AGE_AS_OF = 2013
FEATURE_NAMES = (["weight", "visibility", "item_mrp", "outlet_age"]
                 + [f"type_{v}" for v in OUTLET_TYPES] + [f"size_{v}" for v in OUTLET_SIZES]
                 + [f"location_{v}" for v in LOCATIONS] + [f"class_{v}" for v in CLASSES]
                 + [f"fat_{v}" for v in FATS])


def _sales(spark, root) -> DataFrame:
    return read_table(spark, root, "outlet_sales")


def impute_weight(df: DataFrame) -> DataFrame:
    """Missing item weights replaced by the mean weight, with a flag."""
    return C.impute_mean(df, ["item_weight"], flag_suffix="_imputed")


def impute_size(df: DataFrame) -> DataFrame:
    """Missing (NULL or empty) outlet sizes filled from the outlet type."""
    return C.impute_by_group(df, "outlet_size", "outlet_type", SIZE_BY_TYPE)


def replace_zero_visibility(df: DataFrame) -> DataFrame:
    """Zero item visibility replaced by the mean visibility (zeros included in the mean)."""
    return C.replace_with_mean(df, "item_visibility", 0.0)


def merge_labels(df: DataFrame) -> DataFrame:
    """Item class from the identifier prefix and the canonical fat-content label."""
    return df.withColumns({"item_class": prefix_category("item_identifier", ITEM_CLASS),
                           "fat": canonical_label("item_fat_content", FAT_LABELS)})


def prepared(df: DataFrame) -> DataFrame:
    """All rows after the three imputations and the label merges."""
    return merge_labels(replace_zero_visibility(impute_size(impute_weight(df))))


def _indicators(col: str, values) -> list:
    return [F.when(F.col(col) == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0)) for v in values]


def feature_array(df: DataFrame) -> DataFrame:
    """The 19 features, in order, as one array column ``features``."""
    feats = ([F.col("item_weight").cast("double"), F.col("item_visibility").cast("double"),
              F.col("item_mrp").cast("double"),
              years_since("outlet_establishment_year", AGE_AS_OF).cast("double")]
             + _indicators("outlet_type", OUTLET_TYPES) + _indicators("outlet_size", OUTLET_SIZES)
             + _indicators("outlet_location_type", LOCATIONS) + _indicators("item_class", CLASSES)
             + _indicators("fat", FATS))
    return df.withColumn("features", F.array(*feats))


def sales_features(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row with its label and 19 prepared features."""
    rows = feature_array(prepared(_sales(spark, root)))
    return rows.select(*KEYS, F.col("item_outlet_sales").alias("label"), "features")


@dataclass
class SalesRun:
    """The sales job's predictions and its reports."""
    predictions: DataFrame
    missing_before: DataFrame
    missing_after: DataFrame
    sales_by_type: DataFrame
    training_metrics: DataFrame
    model: object


def run_sales_model(sales: DataFrame, reg: float = 0.0) -> SalesRun:
    """Clean and encode all rows, fit least squares on rows with known sales, score the rest."""
    before = C.missing_counts(sales)
    rows = cut_lineage(feature_array(prepared(sales)))
    after = C.missing_counts(rows.select(*sales.columns))
    train = rows.where(F.col("item_outlet_sales").isNotNull())
    model = M.linear_regression(train, "features", "item_outlet_sales", reg)
    fitted = M.regression_predictions(model, train, "features")
    metrics = V.regression_metrics(fitted, "prediction", "item_outlet_sales")
    to_score = rows.where(F.col("item_outlet_sales").isNull())
    preds = M.regression_predictions(model, to_score, "features").select(*KEYS, "prediction")
    by_type = A.mean_by_key(sales, "outlet_type", "item_outlet_sales")
    return SalesRun(preds, before, after, by_type, metrics, model)


def sales_regression(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Whole sales job: predicted sales of every row whose sales are unknown.

    Its reports are written below ``output``: missing values before and after cleaning, mean
    sales per outlet type and how well the model fits the rows it learned from.
    """
    output = output or scratch_path(spark, "sales-reports")
    run = run_sales_model(_sales(spark, root))
    for name in ("missing_before", "missing_after", "sales_by_type", "training_metrics"):
        getattr(run, name).write.json(f"{output}/{name}")
    return run.predictions


def sales_describe(spark: SparkSession, root: str) -> DataFrame:
    """Count, mean, sample deviation and extremes of each numeric sales column."""
    return A.describe(_sales(spark, root), NUMERIC)


def sales_missing_counts(spark: SparkSession, root: str) -> DataFrame:
    """NULL, empty and zero values per sales column."""
    return C.missing_counts(_sales(spark, root))


def sales_frequency_tables(spark: SparkSession, root: str) -> DataFrame:
    """Value frequencies of every categorical sales column."""
    return A.frequency_tables(_sales(spark, root), CATEGORICAL, "rows")


def sales_weight_impute(spark: SparkSession, root: str) -> DataFrame:
    """Item weights with missing ones imputed, and which were."""
    out = impute_weight(_sales(spark, root))
    return out.select(*KEYS, "item_weight", F.col("item_weight_imputed").alias("imputed"))


def outlet_size_impute(spark: SparkSession, root: str) -> DataFrame:
    """Outlet sizes with missing ones filled from the outlet type."""
    return impute_size(_sales(spark, root)).select(*KEYS, "outlet_type", "outlet_size")


def visibility_zero_replace(spark: SparkSession, root: str) -> DataFrame:
    """Item visibility with the zero sentinel replaced by the mean."""
    return replace_zero_visibility(_sales(spark, root)).select(*KEYS, "item_visibility")


def sales_label_merge(spark: SparkSession, root: str) -> DataFrame:
    """Item class and canonical fat-content label of every row."""
    return merge_labels(_sales(spark, root)).select(*KEYS, "item_class", "fat")


def sales_by_outlet_type(spark: SparkSession, root: str) -> DataFrame:
    """Count, total and mean of the known sales per outlet type."""
    out = A.mean_by_key(_sales(spark, root), "outlet_type", "item_outlet_sales")
    return out.select("outlet_type", F.col("count").alias("sales_rows"),
                      F.col("total").alias("total_sales"), F.col("mean").alias("mean_sales"))


def sales_labeled_split(spark: SparkSession, root: str) -> DataFrame:
    """Every sales row marked train (known sales) or score."""
    sales = _sales(spark, root)
    part = F.when(F.col("item_outlet_sales").isNotNull(), "train").otherwise("score")
    return sales.select(*KEYS, "item_outlet_sales", part.alias("part"))


def sales_null_token_export(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Write delimited landing files with a NULL token for non-text columns; read them back."""
    output = output or scratch_path(spark, "sales_export")
    export_delimited(_sales(spark, root), output)
    return read_lines(spark, output).select("value")


def sales_by_item_class(spark: SparkSession, root: str) -> DataFrame:
    """Rows, rows with known sales and mean known sales per item class and fat label."""
    merged = merge_labels(_sales(spark, root))
    return merged.groupBy("item_class", "fat").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count("item_outlet_sales").alias("sales_rows"),
        F.avg("item_outlet_sales").alias("mean_sales"))


# ------------------------------------------------------------ reference SQL

_KEYS_SQL = "item_identifier, outlet_identifier"

SALES_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count({c}) AS BIGINT) AS count, avg({c}::DOUBLE) AS mean, "
    f"stddev_samp({c}::DOUBLE) AS stddev, min({c})::DOUBLE AS min, max({c})::DOUBLE AS max FROM outlet_sales"
    for c in NUMERIC)

_TEXT_COLS = {"item_identifier", "item_fat_content", "item_type", "outlet_identifier", "outlet_size",
              "outlet_location_type", "outlet_type"}
_ALL_COLS = ["item_identifier", "item_weight", "item_fat_content", "item_visibility", "item_type",
             "item_mrp", "outlet_identifier", "outlet_establishment_year", "outlet_size",
             "outlet_location_type", "outlet_type", "item_outlet_sales"]

SALES_MISSING_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls, "
    + (f"CAST(count(*) FILTER (WHERE trim({c}) = '') AS BIGINT) AS empties, 0::BIGINT AS zeros"
       if c in _TEXT_COLS else
       f"0::BIGINT AS empties, CAST(count(*) FILTER (WHERE {c} = 0) AS BIGINT) AS zeros")
    + " FROM outlet_sales"
    for c in _ALL_COLS)

SALES_FREQUENCY_TABLES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS value, CAST(count(*) AS BIGINT) AS rows "
    f"FROM outlet_sales GROUP BY {c}" for c in CATEGORICAL)

SALES_WEIGHT_IMPUTE_SQL = f"""
    SELECT {_KEYS_SQL}, coalesce(item_weight, (SELECT avg(item_weight) FROM outlet_sales)) AS item_weight,
           item_weight IS NULL AS imputed FROM outlet_sales
"""

OUTLET_SIZE_IMPUTE_SQL = f"""
    SELECT {_KEYS_SQL}, outlet_type,
           CASE WHEN outlet_size IS NULL OR outlet_size = '' THEN
                CASE outlet_type WHEN 'Grocery Store' THEN 'Small' WHEN 'Supermarket Type1' THEN 'Small'
                     WHEN 'Supermarket Type2' THEN 'Medium' WHEN 'Supermarket Type3' THEN 'Medium' END
                ELSE outlet_size END AS outlet_size
    FROM outlet_sales
"""

VISIBILITY_ZERO_REPLACE_SQL = f"""
    SELECT {_KEYS_SQL}, CASE WHEN item_visibility = 0 THEN (SELECT avg(item_visibility) FROM outlet_sales)
                             ELSE item_visibility END AS item_visibility
    FROM outlet_sales
"""

SALES_LABEL_MERGE_SQL = f"""
    SELECT {_KEYS_SQL},
           CASE substr(item_identifier, 1, 2) WHEN 'FD' THEN 'Food' WHEN 'NC' THEN 'Non-Consumable'
                WHEN 'DR' THEN 'Drinks' END AS item_class,
           CASE WHEN item_fat_content IN ('Low Fat', 'LF', 'low fat') THEN 'Low Fat'
                WHEN item_fat_content IN ('Regular', 'reg') THEN 'Regular' END AS fat
    FROM outlet_sales
"""

SALES_BY_OUTLET_TYPE_SQL = """
    SELECT outlet_type, CAST(count(item_outlet_sales) AS BIGINT) AS sales_rows,
           sum(item_outlet_sales) AS total_sales, avg(item_outlet_sales) AS mean_sales
    FROM outlet_sales GROUP BY outlet_type
"""

SALES_LABELED_SPLIT_SQL = f"""
    SELECT {_KEYS_SQL}, item_outlet_sales,
           CASE WHEN item_outlet_sales IS NOT NULL THEN 'train' ELSE 'score' END AS part
    FROM outlet_sales
"""

SALES_FEATURES_SQL = f"""
    WITH m AS (SELECT avg(item_weight) AS mw, avg(item_visibility) AS mv FROM outlet_sales),
    p AS (SELECT s.*, coalesce(item_weight, m.mw) AS w,
                 CASE WHEN item_visibility = 0 THEN m.mv ELSE item_visibility END AS v,
                 CASE WHEN outlet_size IS NULL OR outlet_size = '' THEN
                      CASE outlet_type WHEN 'Grocery Store' THEN 'Small' WHEN 'Supermarket Type1' THEN 'Small'
                           WHEN 'Supermarket Type2' THEN 'Medium' WHEN 'Supermarket Type3' THEN 'Medium' END
                      ELSE outlet_size END AS sz,
                 CASE substr(item_identifier, 1, 2) WHEN 'FD' THEN 'Food' WHEN 'NC' THEN 'Non-Consumable'
                      WHEN 'DR' THEN 'Drinks' END AS cls,
                 CASE WHEN item_fat_content IN ('Low Fat', 'LF', 'low fat') THEN 'Low Fat'
                      WHEN item_fat_content IN ('Regular', 'reg') THEN 'Regular' END AS fat
          FROM outlet_sales s, m)
    SELECT {_KEYS_SQL}, item_outlet_sales AS label,
           [w, v, item_mrp, (2013 - outlet_establishment_year)::DOUBLE,
            {", ".join(f"(outlet_type = '{t}')::INT::DOUBLE" for t in OUTLET_TYPES)},
            {", ".join(f"coalesce((sz = '{t}')::INT, 0)::DOUBLE" for t in OUTLET_SIZES)},
            {", ".join(f"(outlet_location_type = '{t}')::INT::DOUBLE" for t in LOCATIONS)},
            {", ".join(f"coalesce((cls = '{t}')::INT, 0)::DOUBLE" for t in CLASSES)},
            {", ".join(f"coalesce((fat = '{t}')::INT, 0)::DOUBLE" for t in FATS)}] AS features
    FROM p
"""

SALES_BY_ITEM_CLASS_SQL = f"""
    SELECT item_class, fat, CAST(count(*) AS BIGINT) AS rows,
           CAST(count(item_outlet_sales) AS BIGINT) AS sales_rows, avg(item_outlet_sales) AS mean_sales
    FROM (SELECT m.*, s.item_outlet_sales FROM ({SALES_LABEL_MERGE_SQL}) m
          JOIN outlet_sales s USING (item_identifier, outlet_identifier))
    GROUP BY 1, 2
"""
