"""Profiling jobs over the month's eligible extract (epoch dates decoded).

The extract is every eligible snapshot row of the month whose customer level
is not staff or test, repeats kept.  Jobs that pass over it several times write
it once and derive every measure from that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import decode_epoch_columns
from ..operators import eligibility, profile
from ..operators.checks import combine_single_rows
from ..settings import IDENTIFIER_COLUMNS, KS_FEATURES, ProfileSettings
from ..sources import workspace, writers
from . import common
from .common import REPORT_MONTH, month_of

ID = "subs_id"


def extract(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """The eligible extract as stored: eligible ids, month rows, customer-level filter."""
    month = month_of(report_month)
    base = eligibility.eligible_base(common.snapshot(spark, tables_dir), month)
    return eligibility.restrict_to_eligible(base, common.eligible_ids(spark, tables_dir, month))


def population(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """The extract with epoch-coded dates decoded."""
    return decode_epoch_columns(extract(spark, tables_dir, report_month))


def staged_population(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """The decoded extract, written once for jobs that pass over it several times."""
    return workspace.materialize(population(spark, tables_dir, report_month), "extract")


def _kinds(df: DataFrame):
    dates = profile.date_columns(df)
    return dates, profile.numeric_columns(df, ID, dates), profile.categorical_columns(df, ID, dates)


def profile_overview(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """Rows, columns by kind, the id column and repeated ids."""
    pop = population(spark, tables_dir, report_month)
    dates, numeric, categorical = _kinds(pop)
    shape = pop.agg(F.count(F.lit(1)).cast("bigint").alias("rows"), F.count_distinct(ID).alias("_ids"))
    stats = profile.column_stats(pop, categorical) if categorical else None
    moderate = (
        stats.agg(F.count_if(F.col("unique_values") <= settings.high_cardinality_levels).cast("int").alias("moderate_categorical_columns"))
        if stats is not None
        else spark.createDataFrame([(0,)], "moderate_categorical_columns int")
    )
    merged = combine_single_rows(shape, moderate)
    return merged.select(
        "rows",
        F.lit(len(pop.columns)).cast("int").alias("columns"),
        F.lit(ID).alias("id_column"),
        F.lit(len(numeric)).cast("int").alias("numeric_columns"),
        F.lit(len(categorical)).cast("int").alias("categorical_columns"),
        "moderate_categorical_columns",
        F.lit(len(dates)).cast("int").alias("date_columns"),
        (F.col("rows") - F.col("_ids")).cast("bigint").alias("duplicate_ids"),
    )


def missing_report(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Type, percent missing, distinct values and constancy per column."""
    return profile.missing_report(population(spark, tables_dir, report_month))


def high_cardinality_columns(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """Categorical columns with more levels than level profiling takes."""
    pop = population(spark, tables_dir, report_month)
    _, _, categorical = _kinds(pop)
    stats = profile.column_stats(pop, categorical)
    return stats.where(F.col("unique_values") > settings.high_cardinality_levels).select("feature", "unique_values")


def numeric_profile(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Distribution summary of each numeric column (exact quantiles)."""
    pop = staged_population(spark, tables_dir, report_month)
    return profile.numeric_profile(pop, _kinds(pop)[1])


def numeric_profile_approx(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """The numeric profile with approximate quantiles, for very large extracts."""
    pop = staged_population(spark, tables_dir, report_month)
    return profile.numeric_profile(pop, _kinds(pop)[1], approx=True)


def outlier_stats(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Percent of IQR and 3-sigma outliers per numeric column."""
    pop = staged_population(spark, tables_dir, report_month)
    return profile.outlier_stats(pop, _kinds(pop)[1])


def date_placeholder_stats(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Placeholder share and date range per date column."""
    pop = population(spark, tables_dir, report_month)
    return profile.date_placeholder_stats(pop, _kinds(pop)[0])


def _moderate_categoricals(pop: DataFrame, categorical, settings: ProfileSettings) -> list[str]:
    stats = profile.column_stats(pop, categorical).where(F.col("unique_values") <= settings.high_cardinality_levels)
    keep = {r["feature"] for r in stats.select("feature").collect()}
    return [c for c in categorical if c in keep]


def top_levels(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """The five most frequent levels of each moderate-cardinality categorical column."""
    pop = staged_population(spark, tables_dir, report_month)
    columns = _moderate_categoricals(pop, _kinds(pop)[2], settings)
    return profile.top_levels(pop, columns, settings.top_levels)


def clipped_histogram(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """Fifty-bin histogram of each balance feature clipped to its 1st and 99th percentiles."""
    pop = staged_population(spark, tables_dir, report_month)
    return profile.clipped_histogram(pop, [c for c in KS_FEATURES if c in pop.columns], settings.histogram_bins)


def describe_all(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Summary statistics of every extract column, before date decoding."""
    return profile.describe_all(workspace.materialize(extract(spark, tables_dir, report_month), "extract"))


def passport_from(pop: DataFrame, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """One row per column: domain, family, missingness and the profile of its kind."""
    spark = pop.sparkSession
    dates, numeric, categorical = _kinds(pop)
    stats = profile.column_stats(pop).select(
        "feature", (F.col("missing") * 100.0 / F.col("rows")).alias("missing_pct"), "unique_values"
    )
    order = spark.createDataFrame([(c, i) for i, c in enumerate(pop.columns)], "feature string, _order int")
    base = order.join(stats, "feature").withColumns(
        {"domain": profile.domain_expr(dates), "family": profile.family_expr(dates, numeric)}
    )
    # one exact-quantile pass feeds both the profile and the outlier fences
    quant = workspace.materialize(profile.numeric_quantiles(pop, numeric).coalesce(1), "quantiles") if numeric else None
    num = profile.numeric_profile(pop, numeric, quantiles=quant).join(
        profile.outlier_stats(pop, numeric, quantiles=quant), "feature"
    )
    dat = profile.date_placeholder_stats(pop, dates)
    text_cols = [c for c in categorical if c not in IDENTIFIER_COLUMNS]
    levels = profile.top_levels(pop, text_cols, settings.top_levels)
    level_text = levels.groupBy("feature").agg(
        F.array_join(
            F.transform(
                F.sort_array(F.collect_list(F.struct("rank", F.format_string("%s:%.2f%%", F.col("level"), F.col("share") * 100.0).alias("t")))),
                lambda s: s["t"],
            ),
            "; ",
        ).alias("top_levels_text")
    )
    joined = base.join(num, "feature", "left").join(dat, "feature", "left").join(level_text, "feature", "left")
    fam = F.col("family")
    numeric_fields = ["pct_zero", "mean", "std", "p01", "p50", "p99", "min", "max", "skew", "kurtosis", "iqr_outlier_pct", "z_outlier_pct"]
    out = joined.select(
        "feature",
        "domain",
        "family",
        "missing_pct",
        "unique_values",
        *[F.when(fam.isin("numeric", "binary_numeric"), F.col(c)).alias(c) for c in numeric_fields],
        *[F.when(fam == "date", F.col(c)).alias(c) for c in ("pct_1970", "min_date", "max_date")],
        F.when(fam == "categorical", F.col("top_levels_text")).alias("top_levels_text"),
        "_order",
    )
    return out.orderBy("_order").drop("_order")


def feature_passport(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH, out_dir: str | None = None) -> DataFrame:
    """Profiling job: build the passport from one materialized extract and write it as CSV.

    Returns the passport as written.
    """
    month = month_of(report_month)
    pop = staged_population(spark, tables_dir, report_month)
    passport = workspace.materialize(passport_from(pop))
    folder = out_dir or workspace.new_work_dir(spark, "passport")
    writers.write_csv(passport, f"{folder}/feature_passport_{month.start.isoformat()}.csv")
    return passport


def quality_risks(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Columns with high missingness, many outliers, strong skew or placeholder dates."""
    return profile.quality_risks(passport_from(staged_population(spark, tables_dir, report_month)))


def modeling_actions(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Suggested action and usage code per column."""
    return profile.modeling_actions(passport_from(staged_population(spark, tables_dir, report_month)))


def top_features(spark: SparkSession, tables_dir: str, report_month=REPORT_MONTH) -> DataFrame:
    """Worst ten columns per quality metric."""
    return profile.top_features(passport_from(staged_population(spark, tables_dir, report_month)))
