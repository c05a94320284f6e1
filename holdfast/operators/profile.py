"""Data-quality profile of an extract.

Every measure is computed for all columns of a kind in one pass: the columns
are unpivoted to (feature, value) rows and aggregated by feature, so the
number of scans does not grow with the number of columns.  Only per-column
result rows (a few dozen) ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, FloatType, NumericType, TimestampType

from .ordering import exact_quantiles
from .sketches import quantile_sketches, sketched_quantiles
from ..settings import DATE_COLUMNS, HEAVY_TAILED_COLUMNS, IDENTIFIER_COLUMNS, SENSITIVE_COLUMNS, ProfileSettings

MISSING = "MISSING"


# ---------------------------------------------------------------- column kinds


def date_columns(df: DataFrame, names: Sequence[str] = DATE_COLUMNS) -> list[str]:
    return [c for c in names if c in df.columns]


def numeric_columns(df: DataFrame, id_col: str = "subs_id", dates: Sequence[str] = DATE_COLUMNS) -> list[str]:
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, NumericType) and f.name != id_col and f.name not in dates
    ]


def categorical_columns(df: DataFrame, id_col: str = "subs_id", dates: Sequence[str] = DATE_COLUMNS) -> list[str]:
    numeric = set(numeric_columns(df, id_col, dates))
    return [c for c in df.columns if c != id_col and c not in dates and c not in numeric]


def _missing_aware_text(df: DataFrame, c: str) -> Column:
    """Value as text with NaN as NULL and -0.0 as 0.0; dates and timestamps in ISO form."""
    dtype = df.schema[c].dataType
    col = F.col(c)
    if isinstance(dtype, (DoubleType, FloatType)):
        col = F.when(F.isnan(col), F.lit(None)).when(col == 0, F.lit(0.0).cast(dtype)).otherwise(col)
    return col.cast("string")


def _as_double(df: DataFrame, c: str) -> Column:
    col = F.col(c).cast("double")
    return F.when(F.isnan(col), F.lit(None).cast("double")).otherwise(col)


def long_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    prepared = df.select(*[_missing_aware_text(df, c).alias(c) for c in columns])
    return prepared.unpivot([], list(columns), "feature", "value")


def long_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    prepared = df.select(*[_as_double(df, c).alias(c) for c in columns])
    return prepared.unpivot([], list(columns), "feature", "value")


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


# ---------------------------------------------------------------- per-column quality


def column_stats(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Per column: rows, missing rows (NULL or NaN) and distinct non-missing values."""
    columns = list(columns if columns is not None else df.columns)
    if not columns:
        return _empty(df, "feature string, rows bigint, missing bigint, unique_values bigint")
    long = long_text(df, columns)
    return long.groupBy("feature").agg(
        F.count(F.lit(1)).cast("bigint").alias("rows"),
        F.count_if(F.col("value").isNull()).cast("bigint").alias("missing"),
        F.count_distinct("value").cast("bigint").alias("unique_values"),
    )


def missing_report(df: DataFrame) -> DataFrame:
    """Type, percent missing, distinct values and constancy per column."""
    spark = df.sparkSession
    types = spark.createDataFrame(
        [(f.name, f.dataType.simpleString()) for f in df.schema.fields], "feature string, dtype string"
    )
    stats = column_stats(df)
    return types.join(stats, "feature").select(
        "feature",
        "dtype",
        (F.col("missing") * 100.0 / F.col("rows")).alias("missing_pct"),
        "unique_values",
        (F.col("unique_values") <= 1).alias("is_constant"),
    )


def numeric_profile(
    df: DataFrame,
    columns: Sequence[str],
    approx: bool = False,
    quantiles: DataFrame | None = None,
) -> DataFrame:
    """Distribution summary per numeric column, with bias-corrected skew and excess kurtosis.

    Quantiles interpolate linearly between order statistics, which come from
    sketches when ``approx``.  Spark's ``skewness`` and
    ``kurtosis`` are the population moments g1 and g2; they are corrected
    for sample size as spreadsheet SKEW and KURT are.  ``quantiles`` (feature,
    _p01, _p50, _p99) may be passed when already computed.
    """
    if not columns:
        return _empty(df, "feature string, pct_zero double, mean double, std double, p01 double, p50 double, p99 double, min double, max double, skew double, kurtosis double")
    long = long_numeric(df, columns)
    v = F.col("value")
    qs = {"_p01": 0.01, "_p50": 0.5, "_p99": 0.99}
    if quantiles is not None:
        quant = quantiles.select("feature", *qs)
    elif approx:
        quant = sketched_quantiles(quantile_sketches(long), qs)
    else:
        quant = exact_quantiles(long, ["feature"], "value", qs)
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(v).alias("_n"),
        F.count_if(v == 0).alias("_zeros"),
        F.avg(v).alias("mean"),
        F.stddev_samp(v).alias("std"),
        F.min(v).alias("min"),
        F.max(v).alias("max"),
        F.skewness(v).alias("_g1"),
        F.kurtosis(v).alias("_g2"),
        F.stddev_pop(v).alias("_sd"),
    )
    n = F.col("_n").cast("double")
    constant = F.col("_sd") == 0
    skew = F.when(F.col("_n") <= 3, F.lit(None)).when(constant, F.lit(0.0)).otherwise(
        F.col("_g1") * F.sqrt(n * (n - 1)) / (n - 2)
    )
    kurt = F.when(F.col("_n") <= 3, F.lit(None)).when(constant, F.lit(0.0)).otherwise(
        ((n + 1) * F.col("_g2") + 6) * (n - 1) / ((n - 2) * (n - 3))
    )
    return agg.join(quant, "feature", "left").select(
        "feature",
        (F.col("_zeros") * 100.0 / F.col("_rows")).alias("pct_zero"),
        "mean",
        "std",
        F.col("_p01").alias("p01"),
        F.col("_p50").alias("p50"),
        F.col("_p99").alias("p99"),
        "min",
        "max",
        skew.cast("double").alias("skew"),
        kurt.cast("double").alias("kurtosis"),
    )


def outlier_stats(
    df: DataFrame, columns: Sequence[str], min_values: int = 20, quantiles: DataFrame | None = None
) -> DataFrame:
    """Percent outside the 1.5 IQR fences and beyond 3 population standard deviations.

    Fences come from one aggregate per feature; they are joined back (a
    broadcast of one row per feature) for the counting pass.  ``quantiles``
    (feature, _q1, _q3) may be passed when already computed.
    """
    if not columns:
        return _empty(df, "feature string, iqr_outlier_pct double, z_outlier_pct double")
    long = long_numeric(df, columns).where(F.col("value").isNotNull())
    v = F.col("value")
    moments = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_n"),
        F.avg(v).alias("_mean"),
        F.stddev_pop(v).alias("_sd"),
    )
    quartiles = (
        quantiles.select("feature", "_q1", "_q3")
        if quantiles is not None
        else exact_quantiles(long, ["feature"], "value", {"_q1": 0.25, "_q3": 0.75})
    )
    fences = moments.join(quartiles, "feature").withColumn("_iqr", F.col("_q3") - F.col("_q1"))
    all_features = long.sparkSession.createDataFrame([(c,) for c in columns], "feature string")
    joined = long.join(F.broadcast(fences), "feature")
    out = F.when(F.col("_iqr") > 0, (v < F.col("_q1") - 1.5 * F.col("_iqr")) | (v > F.col("_q3") + 1.5 * F.col("_iqr")))
    z = F.when(F.col("_sd") > 0, F.abs(v - F.col("_mean")) > 3 * F.col("_sd"))
    counted = joined.groupBy("feature", "_n").agg(
        F.count_if(F.coalesce(out, F.lit(False))).alias("_iqr_out"), F.count_if(F.coalesce(z, F.lit(False))).alias("_z_out")
    )
    enough = F.col("_n") >= min_values
    return all_features.join(counted, "feature", "left").select(
        "feature",
        F.when(enough, F.col("_iqr_out") * 100.0 / F.col("_n")).alias("iqr_outlier_pct"),
        F.when(enough, F.col("_z_out") * 100.0 / F.col("_n")).alias("z_outlier_pct"),
    )


def utc_date(df: DataFrame, c: str) -> Column:
    """Calendar date of a date or timestamp column, timestamps taken in UTC."""
    dtype = df.schema[c].dataType
    if isinstance(dtype, TimestampType):
        return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(c)) / 86400).cast("int"))
    if isinstance(dtype, DateType):
        return F.col(c)
    return F.to_date(F.col(c))


PASSPORT_QUANTILES = {"_p01": 0.01, "_q1": 0.25, "_p50": 0.5, "_q3": 0.75, "_p99": 0.99}


def numeric_quantiles(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The five quantiles the profile and the outlier fences use, in one computation."""
    return exact_quantiles(long_numeric(df, columns), ["feature"], "value", PASSPORT_QUANTILES)


def date_placeholder_stats(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Share of 1970-01-01 placeholders and the date range per date column."""
    if not columns:
        return _empty(df, "feature string, pct_1970 double, min_date string, max_date string")
    prepared = df.select(*[utc_date(df, c).alias(c) for c in columns])
    long = prepared.unpivot([], list(columns), "feature", "value")
    v = F.col("value")
    agg = long.groupBy("feature").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(v).alias("_n"),
        F.count_if(v == F.lit("1970-01-01").cast("date")).alias("_ph"),
        F.min(v).alias("_min"),
        F.max(v).alias("_max"),
    )
    has = F.col("_n") > 0
    return agg.select(
        "feature",
        F.when(has, F.col("_ph") * 100.0 / F.col("_rows")).alias("pct_1970"),
        F.coalesce(F.date_format("_min", "yyyy-MM-dd"), F.lit("")).alias("min_date"),
        F.coalesce(F.date_format("_max", "yyyy-MM-dd"), F.lit("")).alias("max_date"),
    )


def top_levels(df: DataFrame, columns: Sequence[str], n: int = 5) -> DataFrame:
    """The ``n`` most frequent levels per column (NULL as MISSING), ties by level; a top-k report."""
    if not columns:
        return _empty(df, "feature string, rank int, level string, count bigint, share double")
    prepared = df.select(*[F.coalesce(F.col(c).cast("string"), F.lit(MISSING)).alias(c) for c in columns])
    long = prepared.unpivot([], list(columns), "feature", "level")
    counts = long.groupBy("feature", "level").agg(F.count(F.lit(1)).cast("bigint").alias("count"))
    totals = counts.groupBy("feature").agg(F.sum("count").alias("_total"))
    # row_number alone in its window, filtered by rank: planned as a partial
    # group limit, so each task forwards at most n levels per column
    w = Window.partitionBy("feature").orderBy(F.col("count").desc(), F.col("level").asc())
    top = counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= n)
    return top.join(F.broadcast(totals), "feature").select(
        "feature", "rank", "level", "count", (F.col("count") / F.col("_total")).alias("share")
    )


def clipped_histogram(df: DataFrame, columns: Sequence[str], bins: int = 50) -> DataFrame:
    """Equal-width bins over [p01, p99] after clipping; every bin listed, empty ones too."""
    long = long_numeric(df, columns).where(F.col("value").isNotNull())
    bounds = exact_quantiles(long, ["feature"], "value", {"lo": 0.01, "hi": 0.99})
    v = F.least(F.greatest(F.col("value"), F.col("lo")), F.col("hi"))
    width = (F.col("hi") - F.col("lo")) / bins
    guess = F.least(F.floor((v - F.col("lo")) / width).cast("int") + 1, F.lit(bins))
    # division may round across an edge, so the guess is held against the edges as reported
    edge = lambda n: F.col("lo") + n * width
    exact = F.when(v < edge(guess - 1), guess - 1).when((guess < bins) & (v >= edge(guess)), guess + 1).otherwise(guess)
    b = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(exact)
    counts = long.join(F.broadcast(bounds), "feature").groupBy("feature", b.alias("bin")).agg(
        F.count(F.lit(1)).cast("bigint").alias("count")
    )
    n_bins = F.when(F.col("hi") == F.col("lo"), F.lit(1)).otherwise(F.lit(bins))
    grid = bounds.select("feature", "lo", "hi", F.explode(F.sequence(F.lit(1), n_bins)).alias("bin"))
    w = (F.col("hi") - F.col("lo")) / n_bins
    return grid.join(counts, ["feature", "bin"], "left").select(
        "feature",
        F.col("bin").cast("int"),
        (F.col("lo") + (F.col("bin") - 1) * w).alias("lower"),
        F.when(F.col("bin") == n_bins, F.col("hi")).otherwise(F.col("lo") + F.col("bin") * w).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def describe_all(df: DataFrame) -> DataFrame:
    """Summary statistics of every column: text columns get counts and the mode, numbers a summary."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NumericType)]
    text = [c for c in df.columns if c not in numeric]
    parts = []
    if numeric:
        long = long_numeric(df, numeric)
        v = F.col("value")
        parts.append(
            long.groupBy("feature").agg(
                F.count(v).cast("bigint").alias("count"),
                F.avg(v).alias("mean"),
                F.stddev_samp(v).alias("std"),
                F.min(v).alias("min"),
                F.max(v).alias("max"),
            ).join(exact_quantiles(long, ["feature"], "value", {"_p25": 0.25, "_p50": 0.5, "_p75": 0.75}), "feature", "left").select(
                "feature",
                "count",
                F.lit(None).cast("bigint").alias("unique"),
                F.lit(None).cast("string").alias("top"),
                F.lit(None).cast("bigint").alias("freq"),
                "mean",
                "std",
                "min",
                F.col("_p25").alias("p25"),
                F.col("_p50").alias("p50"),
                F.col("_p75").alias("p75"),
                "max",
            )
        )
    if text:
        long = long_text(df, text).where(F.col("value").isNotNull())
        counts = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("_c"))
        sizes = counts.groupBy("feature").agg(
            F.sum("_c").cast("bigint").alias("count"), F.count(F.lit(1)).cast("bigint").alias("unique")
        )
        # row_number() == 1 alone in its window plans as a partial group limit,
        # so each task forwards one candidate per feature, not every value
        w = Window.partitionBy("feature").orderBy(F.col("_c").desc(), F.col("value").asc())
        mode = counts.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).select(
            "feature", F.col("value").alias("top"), F.col("_c").cast("bigint").alias("freq")
        )
        top = sizes.join(mode, "feature")
        all_text = df.sparkSession.createDataFrame([(c,) for c in text], "feature string")
        text_rows = all_text.join(top, "feature", "left").select(
            "feature",
            F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
            F.coalesce("unique", F.lit(0)).cast("bigint").alias("unique"),
            "top",
            "freq",
            *[F.lit(None).cast("double").alias(c) for c in ("mean", "std", "min", "p25", "p50", "p75", "max")],
        )
        parts.append(text_rows)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ---------------------------------------------------------------- passport rules


def family_expr(dates: Sequence[str], numeric: Sequence[str], identifiers: Sequence[str] = IDENTIFIER_COLUMNS) -> Column:
    f = F.col("feature")
    return (
        F.when(f.isin(*identifiers), F.lit("identifier"))
        .when(f.isin(*dates) if dates else F.lit(False), F.lit("date"))
        .when(f.isin(*numeric) & (F.col("unique_values") <= 2) if numeric else F.lit(False), F.lit("binary_numeric"))
        .when(f.isin(*numeric) if numeric else F.lit(False), F.lit("numeric"))
        .otherwise(F.lit("categorical"))
    )


# Name rules assigning each column to a business domain, first match wins.
CUSTOMER_AND_TARIFF = ("status", "cust_level", "region", "region_cell", "price_plan", "price_plan_label", "periodicity")
TECHNOLOGY = ("dev_type", "os_name", "flag_4g")
FLAGS = ("active_ind", "flag_abonka", "tranz_flag", "first_sim", "app_user", "balance_user", "multiplay", "m2m_flag")


def domain_expr(dates: Sequence[str], identifiers: Sequence[str] = IDENTIFIER_COLUMNS) -> Column:
    f = F.col("feature")
    finance = (
        f.startswith("revenue") | f.startswith("gm") | f.startswith("interconnect") | f.endswith("charge") | (f == "balance_end")
    )
    usage = f.startswith("usage") | f.isin("count_sms", "total_mou")
    return (
        F.when(f.isin(*identifiers), F.lit("id_and_device"))
        .when(f.isin(*dates) if dates else F.lit(False), F.lit("dates"))
        .when(finance, F.lit("finance"))
        .when(usage, F.lit("usage"))
        .when(f.isin(*CUSTOMER_AND_TARIFF), F.lit("customer_and_tariff"))
        .when(f.isin(*TECHNOLOGY), F.lit("technology"))
        .when(f.isin(*FLAGS), F.lit("flags"))
        .otherwise(F.lit("other"))
    )


def modeling_actions(passport: DataFrame, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """Suggested action and usage code per column from its measured profile."""
    fam = F.col("family")
    card = F.col("unique_values")
    miss = F.col("missing_pct")
    action = (
        F.when(F.col("feature").isin(*SENSITIVE_COLUMNS), F.lit("exclude_sensitive"))
        .when(fam == "identifier", F.lit("exclude_identifier"))
        .when(fam == "date", F.lit("transform_to_recency"))
        .when(card <= 1, F.lit("exclude_constant"))
        .when((fam == "categorical") & (card > settings.high_cardinality_levels), F.lit("transform_high_cardinality"))
        .when(miss >= settings.high_missing_pct, F.lit("use_with_missing_flag"))
        .when(fam.isin("numeric", "binary_numeric", "categorical"), F.lit("use_in_model"))
        .otherwise(F.lit("review_manually"))
    )
    usage = (
        F.when(fam == "identifier", F.lit("identifier"))
        .when(fam == "date", F.lit("date"))
        .when(fam == "binary_numeric", F.lit("binary"))
        .when(fam == "categorical", F.when(card > settings.high_cardinality_levels, F.lit("categorical_high")).otherwise(F.lit("categorical")))
        .when(miss > settings.high_missing_pct, F.lit("high_missing"))
        .when(F.col("feature").isin(*HEAVY_TAILED_COLUMNS), F.lit("heavy_tailed"))
        .otherwise(F.lit("numeric"))
    )
    return passport.select("feature", "family", action.alias("action"), usage.alias("usage_code"))


def quality_risks(passport: DataFrame, settings: ProfileSettings = ProfileSettings()) -> DataFrame:
    """Counts and sorted lists of columns per risk; NULL measures never qualify."""
    risks = [
        ("missing_ge_30", F.col("missing_pct") >= settings.report_missing_pct),
        ("iqr_outliers_ge_5", F.col("iqr_outlier_pct") >= settings.report_outlier_pct),
        ("abs_skew_ge_2", F.abs(F.col("skew")) >= settings.report_abs_skew),
        ("placeholder_dates", F.col("pct_1970") > 0),
    ]
    rows = passport.select(
        F.explode(
            F.array(*[F.struct(F.lit(name).alias("risk"), F.when(F.coalesce(cond, F.lit(False)), F.col("feature")).alias("f")) for name, cond in risks])
        ).alias("r")
    ).select("r.*")
    spark = passport.sparkSession
    names = spark.createDataFrame([(name, i) for i, (name, _) in enumerate(risks)], "risk string, _order int")
    agg = rows.groupBy("risk").agg(F.sort_array(F.collect_list("f")).alias("features"))
    return names.join(agg, "risk", "left").select(
        "risk",
        F.size(F.coalesce("features", F.array())).cast("bigint").alias("n_features"),
        F.coalesce("features", F.array().cast("array<string>")).alias("features"),
    )


def top_features(passport: DataFrame, n: int = 10) -> DataFrame:
    """Worst ``n`` columns per metric, ties by name; a top-k report."""
    metrics = [
        ("missing_pct", F.col("missing_pct")),
        ("iqr_outlier_pct", F.col("iqr_outlier_pct")),
        ("abs_skew", F.abs(F.col("skew"))),
        ("pct_1970", F.col("pct_1970")),
    ]
    long = passport.select(
        "feature",
        F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), e.cast("double").alias("value")) for m, e in metrics])).alias("m"),
    ).select("m.metric", "feature", "m.value")
    w = Window.partitionBy("metric").orderBy(F.col("value").desc(), F.col("feature").asc())
    return (
        long.where(F.col("value").isNotNull())
        .withColumn("rank", F.row_number().over(w).cast("int"))
        .where(F.col("rank") <= n)
        .select("metric", "rank", "feature", "value")
    )
