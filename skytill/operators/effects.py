"""Statistical analyses of weather effects on daily store sales, beyond a simple comparison of means."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    exists,
    isnull,
    lit,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    unix_date,
    var_samp,
    weekday,
    when,
)

from skytill import schemas
from skytill.functions import money
from skytill.functions.statistics import safe_corr, is_non_constant
from skytill.functions.weather import is_rainy
from skytill.operators.comparisons import rain_fractions
from skytill.operators.ordering import add_running_total
from skytill.operators.relational import LOW_SALT_FACTOR, join_lookup
from skytill.session import materialize


def rain_impact_by_weekday(store_days: DataFrame) -> DataFrame:
    """Compare each store's rainy-day sales with its dry-day baseline for the same weekday."""
    weekday_means = store_days.groupBy("store_id", weekday("date")).agg(
        *rain_fractions("daily_sales")
    )
    totals = (
        weekday_means.filter((col("rainy.rows") > 0) & (col("dry.rows") > 0))
        .groupBy("store_id")
        .agg(
            F.sum("rainy.rows").alias("rainy_days"),
            (F.sum("rainy.cents") / 100).alias("actual_sales"),
            money.sum_of_means(money.mean_value("dry") * col("rainy.rows")).alias(
                "expected_sales"
            ),
        )
    )
    expected = col("expected_sales")
    return totals.withColumn(
        "change_pct", money.percentage(col("actual_sales") - expected, expected)
    )


def idle_days(
    store_days: DataFrame, stores: DataFrame, weather: DataFrame, periods: DataFrame
) -> DataFrame:
    """Return open days, days without sales and mean sales per open day, by store and rain flag.

    A store closed by rain has no store-day row for that date, so means over store-days miss the loss.
    A store counts as open during its registered ``periods`` and on any day with sales. A store with
    no valid period is treated as always open.
    """
    valid_periods = periods.filter(
        col("opened_on") <= coalesce("closed_on", "opened_on")
    )
    # The collected set is bounded: each distinct period is a pair of calendar days.
    periods_by_store = valid_periods.groupBy("store_id").agg(
        collect_set(struct("opened_on", "closed_on")).alias("periods")
    )
    # Force sort-merge joins: periods and store-days compress so well that Spark would broadcast millions of rows.
    store_periods = stores.select("store_id", "location").join(
        periods_by_store.hint("merge"), "store_id", "left"
    )
    city_days = weather.select(
        "date", col("city").alias("location"), is_rainy().alias("is_rainy")
    )
    date = col("date")
    is_open = exists(
        "periods",
        lambda period: date.between(period.opened_on, coalesce(period.closed_on, date)),
    )
    return (
        join_lookup(
            store_periods,
            city_days,
            ["location"],
            spread_by=["store_id"],
            copies=LOW_SALT_FACTOR,
        )
        .select(
            "store_id",
            "date",
            "is_rainy",
            coalesce(is_open, lit(True)).alias("is_open"),
        )
        .join(
            store_days.select("store_id", "date", "daily_sales").hint("merge"),
            ["store_id", "date"],
            "left",
        )
        .filter("is_open OR daily_sales IS NOT NULL")
        .groupBy("store_id", "is_rainy")
        .agg(
            count("*").alias("days"),
            count_if(isnull("daily_sales")).alias("idle_days"),
            (money.exact_sum("daily_sales") / count("*")).alias("average_daily_sales"),
        )
    )


def rain_significance(category_days: DataFrame) -> DataFrame:
    """Run Welch's t-test on rainy versus dry store-day sales for each region and category."""

    def squared_std_error(condition: Column) -> Column:
        sales = when(condition, col("total_sales"))
        return when(
            is_non_constant(sales), try_divide(var_samp(sales), count(sales))
        ).otherwise(0.0)

    group_stats = (
        category_days.dropna(subset=["region", "category", "is_rainy"])
        .groupBy("region", "category")
        .agg(
            *rain_fractions("total_sales"),
            squared_std_error(col("is_rainy")).alias("rainy_error"),
            squared_std_error(~col("is_rainy")).alias("dry_error"),
        )
    )
    n_rainy, n_dry, rainy_error, dry_error = map(
        col, ("rainy.rows", "dry.rows", "rainy_error", "dry_error")
    )
    difference = money.mean_difference("rainy", "dry")
    variance = rainy_error + dry_error
    degrees_of_freedom = try_divide(
        variance**2, rainy_error**2 / (n_rainy - 1) + dry_error**2 / (n_dry - 1)
    )
    return group_stats.filter((n_rainy >= 2) & (n_dry >= 2)).select(
        "region",
        "category",
        n_rainy.alias("n_rainy"),
        n_dry.alias("n_dry"),
        difference.alias("mean_difference"),
        sqrt(variance).alias("std_error"),
        try_divide(difference, sqrt(variance)).alias("t_statistic"),
        degrees_of_freedom.alias("degrees_of_freedom"),
    )


def rain_rebound(store_days: DataFrame, weather: DataFrame) -> DataFrame:
    """Compare mean sales by previous-day and same-day rain with the region's baseline of both days dry."""
    lagged_rain = weather.select(
        date_add("date", 1).alias("date"),
        col("city").alias("location"),
        is_rainy().alias("rained_day_before"),
    )
    valid_days = store_days.dropna(subset=["region", "is_rainy"])
    means = (
        join_lookup(
            valid_days,
            lagged_rain,
            ["date", "location"],
            spread_by=["store_id"],
            copies=LOW_SALT_FACTOR,
        )
        .groupBy("region", "rained_day_before", "is_rainy")
        .agg(money.mean_fraction("daily_sales").alias("mean"))
    )
    # Window partitions are small: each region has at most four rows here.
    dry_baseline = when(~col("rained_day_before") & ~col("is_rainy"), col("mean"))
    return means.withColumn(
        "base", F.max(dry_baseline).over(Window.partitionBy("region"))
    ).select(
        "region",
        "rained_day_before",
        "is_rainy",
        col("mean.rows").alias("store_days"),
        money.mean_value("mean").alias("average_daily_sales"),
        money.change_pct("mean", "base").alias("change_pct"),
    )


def detect_sales_anomalies(
    store_days: DataFrame,
    lookback_days: int = 28,
    min_history: int = 7,
    max_z_score: float = 3.0,
) -> DataFrame:
    """Return store-days that are z-score outliers relative to the store's recent days with the same rain flag."""
    # Window partitions are bounded: a store has at most one row per calendar day.
    lookback_window = (
        Window.partitionBy("store_id", "is_rainy")
        .orderBy(unix_date("date"))
        .rangeBetween(-lookback_days, -1)
    )
    cents = money.cents("daily_sales")
    rolling_stats = {
        "history": money.mean_fraction("daily_sales", over=lookback_window),
        "deviation": stddev_samp(cents).over(lookback_window),
    }
    n_days = col("history.rows")
    scored = (
        store_days.dropna(subset="is_rainy")
        .withColumns(rolling_stats)
        .select(
            "store_id",
            "date",
            "is_rainy",
            "daily_sales",
            n_days.alias("history_days"),
            money.mean_value("history").alias("expected_sales"),
            try_divide(
                cents * n_days - col("history.cents"), col("deviation") * n_days
            ).alias("z_score"),
        )
    )
    # The epsilon excludes scores exactly at the threshold, regardless of floating-point rounding.
    return scored.filter(
        (col("history_days") >= min_history) & (F.abs("z_score") > max_z_score + 1e-12)
    )


def weather_correlations(store_days: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between store-day sales and each weather measure, per region."""
    key_cols = ["store_id", "date"]
    observations = materialize(
        store_days.dropna(subset="region").select(
            *key_cols, "region", "daily_sales", *schemas.MEASURES
        )
    )
    pairs = observations.unpivot(
        [*key_cols, "region", "daily_sales"],
        list(schemas.MEASURES),
        "measure",
        "reading",
    )
    pairs = pairs.dropna(subset="reading")

    group_cols = ["region", "measure"]
    value_cols = ["daily_sales", "reading"]
    ranks = _mean_ranks(
        pairs.unpivot(group_cols, value_cols, "side", "value"), [*group_cols, "side"]
    )
    for value_col in value_cols:
        aliased_cols = col("value").alias(value_col), col("rank").alias(
            f"{value_col}_rank"
        )
        value_ranks = ranks.filter(col("side") == value_col).select(
            *group_cols, *aliased_cols
        )
        pairs = join_lookup(
            pairs,
            value_ranks,
            [*group_cols, value_col],
            spread_by=key_cols,
            copies=LOW_SALT_FACTOR,
        )
    return pairs.groupBy(*group_cols).agg(
        count("*").alias("store_days"),
        safe_corr("daily_sales", "reading").alias("pearson"),
        safe_corr("daily_sales_rank", "reading_rank").alias("spearman"),
    )


def _mean_ranks(df: DataFrame, group_cols: list[str]) -> DataFrame:
    """Return the ``rank`` of each distinct ``value`` within its group, assigning ties their average rank.

    One group may cover a third of all stores, so ranking is distributed across tasks instead of
    using a per-group window.
    """
    value_counts = add_running_total(
        df.groupBy(*group_cols, "value").count(),
        [*group_cols, "value"],
        "count",
        "last_place",
    )
    offsets = value_counts.groupBy(*group_cols).agg(
        F.min(col("last_place") - col("count")).alias("start")
    )
    rank = col("last_place") - col("start") - (col("count") - 1) / 2
    return materialize(
        join_lookup(value_counts, offsets, group_cols, spread_by=["value"]).withColumn(
            "rank", rank
        )
    )
