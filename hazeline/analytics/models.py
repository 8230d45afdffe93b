"""Lightweight models: regression of AOD on weather, station clustering and particle classification from spectra."""

import pyarrow as pa
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, col, get, lit

from hazeline.analytics.star import Star
from hazeline.operators.moments import compute_moments
from hazeline.runtime.scratch import materialize
from hazeline.schemas import CLIMATE_MEASURES

SEED = 7

NUM_REGIMES = 4
REGIME_FEATURES = {
    "aod_mean": "aod_value",
    "angstrom_mean": "angstrom_exponent",
    "temperature_mean": "temperature_2m_mean",
    "humidity_mean": "relative_humidity_2m_mean",
    "wind_mean": "wind_speed_10m_max",
}
MIN_PARTITIONS = 4
STATIONS_PER_PARTITION = 250_000

PARTICLE_TYPES = ("fine", "mixed", "coarse")


def fit_weather_regression(
    fine: Star, predictors: tuple[str, ...] = CLIMATE_MEASURES
) -> DataFrame:
    """Fit an OLS regression of AOD on the predictors. Returns one row per term, with nulls if the fit is not unique."""
    columns = ["aod_value", *predictors]
    moments = compute_moments(fine.rows(*columns), columns)
    terms = ["intercept", *predictors]
    coefficients, r_squared = moments.least_squares() or ([None] * len(terms), None)
    fit_results = {
        "term": terms,
        "coefficient": pa.array(coefficients, pa.float64()),
        "n_obs": [moments.n_rows] * len(terms),
        "r_squared": pa.array([r_squared] * len(terms), pa.float64()),
    }
    return fine.facts.sparkSession.createDataFrame(pa.table(fit_results))


def cluster_site_regimes(star: Star, n_regimes: int = NUM_REGIMES) -> DataFrame:
    """Cluster stations with k-means on standardized features, excluding stations missing any of the five features."""
    stations = materialize(
        star.means(["id_site"], **REGIME_FEATURES).drop("n_obs").dropna()
    )
    moments = compute_moments(stations, list(REGIME_FEATURES))
    scaled_features = list(
        map(
            _standardize,
            REGIME_FEATURES,
            moments.means.tolist(),
            moments.deviations().tolist(),
        )
    )
    features_df = stations.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    n_regimes = min(
        n_regimes, stations.select(array(*scaled_features)).distinct().count()
    )
    if n_regimes < 2:
        return stations.withColumn("cluster_id", lit(0))
    # Seeded initialization picks centroids by row position, so partitioning and order must depend only on the stations.
    repartitioned = features_df.repartition(
        MIN_PARTITIONS + moments.n_rows // STATIONS_PER_PARTITION, "id_site"
    )
    kmeans = KMeans(
        k=n_regimes, seed=SEED, maxIter=200, tol=1e-3, predictionCol="cluster_id"
    )
    return (
        kmeans.fit(repartitioned.sortWithinPartitions("id_site"))
        .transform(features_df)
        .drop("features")
    )


def classify_particles(readings: DataFrame) -> DataFrame:
    """Predict the particle type of every reading with at least two bands, using only spectral features.

    Labeled readings from every fifth day of the month are held out as the 'test' split. Features are binned coarsely
    enough that the 'train' split aggregates to a few thousand weighted rows, so training scans the readings once
    and is independent of row order.
    """
    split_expr = """
        CASE WHEN particle_type IS NULL THEN 'unlabelled'
             WHEN day(obs_date) % 5 = 0 THEN 'test'
             ELSE 'train' END AS split_name"""
    features_df = _with_spectral_features(readings).selectExpr(
        "line_no",
        "particle_type",
        split_expr,
        "spectrum",
        "array_size(bands) AS n_measured",
    )
    examples = materialize(features_df).where("n_measured >= 2").drop("n_measured")
    labels = lit(list(PARTICLE_TYPES))
    features = array_to_vector(col("spectrum")).alias("features")
    train_df = materialize(
        examples.where("split_name = 'train'")
        .groupBy("spectrum", "particle_type")
        .count()
    )
    if train_df.isEmpty():
        return examples.drop("spectrum").withColumn(
            "predicted_type", lit(None).cast("string")
        )
    model = DecisionTreeClassifier(
        weightCol="count", maxDepth=5, maxBins=256, seed=SEED
    ).fit(
        train_df.select(
            features,
            (array_position(labels, col("particle_type")) - 1).alias("label"),
            "count",
        )
    )
    return model.transform(
        examples.select("*", features),
        {model.probabilityCol: "", model.rawPredictionCol: ""},
    ).select(
        "line_no",
        "particle_type",
        "split_name",
        get(labels, col("prediction").cast("int")).alias("predicted_type"),
    )


def _standardize(feature: str, center: float, spread: float) -> Column:
    """Return the z-score, rounded to 6 decimals to remove summation-order noise. A constant feature maps to 0."""
    if spread <= 1e-12 * max(abs(center), 1):
        return lit(0.0)
    return F.round((col(feature) - center) / spread, 6)


def _with_spectral_features(readings: DataFrame) -> DataFrame:
    """Add `spectrum`: the negated log-log slope of AOD against wavelength and the log of mean AOD, both binned.

    The slope fit weights each band by its AOD, because the logarithm of a small value is dominated by noise.
    """
    weighted_sums_expr = """aggregate(
        transform(filter(bands, band -> band.aod_value > 0 AND band.wavelength_nm > 0),
                  band -> struct(band.aod_value AS w, ln(band.wavelength_nm / 500) AS x, ln(band.aod_value) AS y)),
        struct(0D AS n, 0D AS w, 0D AS x, 0D AS y, 0D AS xx, 0D AS xy),
        (s, p) -> struct(s.n + 1 AS n, s.w + p.w AS w, s.x + p.w * p.x AS x, s.y + p.w * p.y AS y,
                         s.xx + p.w * p.x * p.x AS xx, s.xy + p.w * p.x * p.y AS xy))"""
    neg_slope_expr = (
        "IF(s.n < 2, NULL, try_divide(s.x * s.y - s.w * s.xy, s.w * s.xx - s.x * s.x))"
    )
    return readings.selectExpr("*", f"{weighted_sums_expr} AS s").selectExpr(
        "*",
        f"""array(rint(50 * least(greatest(coalesce({neg_slope_expr}, -1), -1), 3)),
                  rint(least(greatest(coalesce(log2(try_divide(s.w, s.n)), -9), -9), 2))) AS spectrum""",
    )
