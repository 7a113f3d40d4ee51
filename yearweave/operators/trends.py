"""Per-country emissions trends: rankings, peaks, decoupling, Kaya factors and forecasts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from yearweave.functions.numbers import is_positive, present, safe_ratio
from yearweave.operators.balance import top_n_per_key
from yearweave.operators.formulas import PERCENT, TONNES_PER_MEGATONNE
from yearweave.operators.indicators import cumulative_sum
from yearweave.operators.layout import country_year_window, previous_year_value
from yearweave.schema import ENERGY_COLUMN, KEY_COLUMNS


def co2_per_capita() -> Column:
    """Return tonnes of CO2 per person, or null unless the population is positive."""
    population = F.col("population")
    return F.when(
        population > 0, safe_ratio(present("co2"), population, TONNES_PER_MEGATONNE)
    )


def top_emitters(panel: DataFrame, top_n: int = 10) -> DataFrame:
    """Rank each year's `top_n` emitters by total, per-capita and cumulative CO2."""
    metrics = panel.filter(present("co2").isNotNull()).select(
        *KEY_COLUMNS,
        "co2",
        co2_per_capita().alias("co2_per_capita"),
        cumulative_sum(F.col("co2")).alias("cumulative_co2"),
    )
    values = metrics.unpivot(list(KEY_COLUMNS), None, "metric", "value").filter(
        F.col("value").isNotNull()
    )
    ranked = top_n_per_key(
        values, ("year", "metric"), (F.desc("value"), "country"), top_n
    )
    return ranked.select("metric", "year", "place", "country", "value")


def find_peak_emissions(panel: DataFrame) -> DataFrame:
    """Find the first year of each country's peak emissions and compare its latest value to the peak."""
    peak = F.col("peak_co2")
    latest = F.col("latest_co2")
    return (
        panel.filter(present("co2").isNotNull())
        .groupBy("country")
        .agg(
            F.min_by("year", F.struct(-F.col("co2"), "year")).alias("peak_year"),
            F.max("co2").alias("peak_co2"),
            F.max("year").alias("latest_year"),
            F.max_by("co2", "year").alias("latest_co2"),
        )
        .withColumn("years_since_peak", F.col("latest_year") - F.col("peak_year"))
        .withColumn(
            "percent_of_peak", F.when(peak > 0, safe_ratio(latest, peak, PERCENT))
        )
    )


def compute_decoupling(panel: DataFrame, years: int = 10) -> DataFrame:
    """Compute GDP and emissions growth factors over `years` and classify their decoupling status."""
    baseline_window = country_year_window().rangeBetween(-years, -years)

    def growth_factor(col_name: str) -> Column:
        positive_value = F.when(is_positive(col_name), F.col(col_name))
        return positive_value / F.max(positive_value).over(baseline_window)

    def classify_decoupling(emissions_factor: Column) -> Column:
        gdp_factor = F.col("gdp_factor")
        return (
            F.when(emissions_factor.isNull(), None)
            .when(gdp_factor <= 1, "no_growth")
            .when(emissions_factor < 1, "absolute")
            .when(emissions_factor < gdp_factor, "relative")
            .otherwise("coupled")
        )

    return (
        panel.filter(is_positive("gdp", "co2"))
        .select(
            *KEY_COLUMNS,
            growth_factor("gdp").alias("gdp_factor"),
            growth_factor("co2").alias("co2_factor"),
            growth_factor("consumption_co2").alias("consumption_factor"),
        )
        .filter(F.col("gdp_factor").isNotNull())
        .withColumn("status", classify_decoupling(F.col("co2_factor")))
        .withColumn(
            "consumption_status", classify_decoupling(F.col("consumption_factor"))
        )
    )


def compute_kaya_factors(panel: DataFrame) -> DataFrame:
    """Decompose the year-over-year change in emissions into the four Kaya identity factors."""
    co2, population, gdp, energy = map(
        F.col, ("co2", "population", "gdp", ENERGY_COLUMN)
    )
    quantities = {
        "co2_factor": co2,
        "population_factor": population,
        "income_factor": gdp / population,
        "energy_factor": energy / gdp,
        "carbon_factor": co2 / energy,
    }
    factors = [
        F.try_divide(col, previous_year_value(col)).alias(name)
        for name, col in quantities.items()
    ]
    return (
        panel.filter(is_positive(co2, population, gdp, energy))
        .select(*KEY_COLUMNS, *factors)
        .filter(F.col("co2_factor").isNotNull())
    )


def forecast_trend(
    panel: DataFrame, lookback: int = 10, min_points: int = 5, horizon: int = 5
) -> DataFrame:
    """Fit an exponential trend to each country's last `lookback` years and forecast `horizon` years."""
    year_offset = F.col("year") - F.col("base_year")
    log_co2 = F.log("co2")
    years_ahead = F.col("ahead")
    return (
        panel.filter(is_positive("co2"))
        .withColumn("base_year", F.max("year").over(Window.partitionBy("country")))
        .filter(year_offset > -lookback)
        .groupBy("country", "base_year")
        .agg(
            F.count("*").cast("int").alias("points"),
            F.regr_slope(log_co2, year_offset).alias("slope"),
            F.regr_intercept(log_co2, year_offset).alias("intercept"),
        )
        .filter(F.col("points") >= min_points)
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .select(
            "country",
            (F.col("base_year") + years_ahead).alias("year"),
            "base_year",
            "points",
            F.exp("slope").alias("yearly_factor"),
            F.exp(F.col("intercept") + F.col("slope") * years_ahead).alias(
                "forecast_co2"
            ),
        )
    )
