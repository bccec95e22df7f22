"""Climate classes of stations by the Köppen-Geiger system."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def climate_normals(days: DataFrame) -> DataFrame:
    """Mean temperature (degC) and precipitation (mm) of each station and calendar month
    over all years, from ``valid_days``. A month's precipitation is its mean daily amount
    times its days, so missing days don't make it drier."""
    month = F.month("date")
    length = F.when(month == 2, 28.25).when(month.isin(4, 6, 9, 11), 30.0).otherwise(31.0)
    return days.groupBy("station_id", month.alias("month"), length.alias("length")).agg(
        ((F.avg("tmax") + F.avg("tmin")) / 20).alias("temp"), (F.avg("prcp") / 10).alias("daily")
    ).select("station_id", "month", "temp", (F.col("daily") * F.col("length")).alias("rain"))


def koppen_climate_classes(normals: DataFrame) -> DataFrame:
    """Each station's class, such as ``Cfb``, one of thirty, by the criteria of Peel,
    Finlayson and McMahon (2007), with its mean temperature and yearly precipitation.

    Dry climates (B) are told first, then the others by temperature. Summer is the warmer
    of the half-years April to September and October to March. Where both a dry summer
    and a dry winter fit, the wetter half decides. Stations need temperature and
    precipitation normals for all twelve months.
    """
    t, p, half = F.col("temp"), F.col("rain"), F.col("month").between(4, 9)
    of = lambda f, x, side: f(F.when(half == side, x))
    year = normals.where("temp is not null and rain is not null").groupBy("station_id").agg(
        F.count("*").alias("months"), F.avg(t).alias("mean"), F.min(t).alias("cold"), F.max(t).alias("hot"),
        F.sum((t > 10).cast("int")).alias("warm_months"), F.sum(p).alias("total"), F.min(p).alias("driest"),
        (of(F.avg, t, True) >= of(F.avg, t, False)).alias("north"),
        *[F.struct(of(F.sum, p, side).alias("sum"), of(F.min, p, side).alias("min"), of(F.max, p, side).alias("max")).alias(name)
          for side, name in ((True, "april"), (False, "october"))],
    ).where("months = 12")
    year = year.select(
        "*", F.when(F.col("north"), F.col("april")).otherwise(F.col("october")).alias("summer"),
        F.when(F.col("north"), F.col("october")).otherwise(F.col("april")).alias("winter"),
    )
    c = F.col
    # The precipitation, in mm, below which a climate is dry.
    limit = 10 * (2 * c("mean") + F.when(c("winter.sum") >= 0.7 * c("total"), 0).when(c("summer.sum") >= 0.7 * c("total"), 28).otherwise(14))
    dry = F.concat(F.when(c("total") < limit / 2, "W").otherwise("S"), F.when(c("mean") >= 18, "h").otherwise("k"))
    tropical = F.when(c("driest") >= 60, "f").when(c("driest") >= 100 - c("total") / 25, "m").otherwise("w")
    dry_summer = (c("summer.min") < 40) & (c("summer.min") < c("winter.max") / 3)
    dry_winter = c("winter.min") < c("summer.max") / 10
    season = (
        F.when(dry_summer & (~dry_winter | (c("winter.sum") > c("summer.sum"))), "s").when(dry_winter, "w").otherwise("f")
    )

    def heat(severe: Column) -> Column:
        return F.when(c("hot") >= 22, "a").when(c("warm_months") >= 4, "b").when(severe, "d").otherwise("c")

    found = (
        F.when(c("total") < limit, F.concat(F.lit("B"), dry))
        .when(c("cold") >= 18, F.concat(F.lit("A"), tropical))
        .when((c("hot") > 10) & (c("cold") > 0), F.concat(F.lit("C"), season, heat(F.lit(False))))
        .when(c("hot") > 10, F.concat(F.lit("D"), season, heat(c("cold") < -38)))
        .otherwise(F.when(c("hot") > 0, "ET").otherwise("EF"))
    )
    return year.select(
        "station_id", found.alias("climate_class"), c("mean").alias("mean_temp_c"), c("total").alias("annual_precip_mm")
    )
