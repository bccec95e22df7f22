"""Climate clusters of stations from their monthly climatology."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONTHS = range(1, 13)


def station_climate_features(monthly: DataFrame) -> DataFrame:
    """Per station, 24 features: for each calendar month the mean of its monthly
    ``avg_temp`` and the mean of its monthly precipitation totals over all years.
    Missing months are null."""
    rows = monthly.where(F.col("month").isNotNull())
    aggs = []
    for m in MONTHS:
        aggs.append(F.avg(F.when(F.col("month") == m, F.col("avg_temp"))).alias(f"temp_{m:02d}"))
        aggs.append(F.avg(F.when(F.col("month") == m, F.col("total_precip"))).alias(f"precip_{m:02d}"))
    feats = rows.groupBy("station_id").agg(*aggs)
    cols = [c for c in feats.columns if c != "station_id"]
    has_any = F.greatest(*[F.col(c).isNotNull() for c in cols])
    return feats.where(has_any)


def station_climate_clusters(monthly: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Assign each station with any temperature or precipitation month to one of
    ``k`` clusters by k-means on its standardised 24 climatology features.
    A missing feature takes that feature's mean over all stations (a 24-number
    summary fetched once; 0 where no station has the feature).

    Returns ``station_id``, ``cluster``, the station's mean monthly temperature,
    its annual precipitation (sum of its monthly means) and ``months_observed``,
    the number of non-null features before filling.
    """
    # One row per station: small, and read by several fitting passes, so its
    # lineage is cut with a reliable checkpoint in the shared folder.
    feats = station_climate_features(monthly).checkpoint()
    cols = [c for c in feats.columns if c != "station_id"]
    if feats.isEmpty():
        types = "station_id string, cluster int, mean_temp double, annual_precip double, months_observed int"
        return feats.sparkSession.createDataFrame([], types)
    means = feats.agg(*[F.avg(c).alias(c) for c in cols]).first()
    filled = feats.select(
        "station_id",
        *[F.col(c).alias(f"{c}_raw") for c in cols],
        *[F.coalesce(F.col(c), F.lit(float(means[c] or 0.0))).alias(c) for c in cols],
    )
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=cols, outputCol="_raw"),
            StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True),
            KMeans(featuresCol="_features", predictionCol="cluster", k=k, seed=seed),
        ]
    )
    model = pipeline.fit(filled)
    temps = [F.col(f"temp_{m:02d}_raw") for m in MONTHS]
    precs = [F.col(f"precip_{m:02d}_raw") for m in MONTHS]
    n_temps = sum((t.isNotNull().cast("int") for t in temps), F.lit(0))
    observed = sum((F.col(f"{c}_raw").isNotNull().cast("int") for c in cols), F.lit(0))
    return model.transform(filled).select(
        "station_id",
        F.col("cluster").cast("int").alias("cluster"),
        (sum((F.coalesce(t, F.lit(0.0)) for t in temps), F.lit(0.0)) / F.when(n_temps > 0, n_temps)).alias(
            "mean_temp"
        ),
        sum((F.coalesce(p, F.lit(0.0)) for p in precs), F.lit(0.0)).alias("annual_precip"),
        observed.alias("months_observed"),
    )
