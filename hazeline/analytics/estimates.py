"""Single-pass approximate aggregations using mergeable sketches, for when exact results need too costly a shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    expr,
    hll_sketch_agg,
    percentile_approx,
    trunc,
    xxhash64,
)

from hazeline.analytics.star import Star, n_obs

PERCENTILES = (25, 50, 75, 90)
# The relative rank error of an approximate quantile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000
# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
HLL_LG_CONFIG_K = 14


def estimate_aod_quantiles(
    star: Star, accuracy: int = PERCENTILE_ACCURACY
) -> DataFrame:
    """Estimate the quartiles and 90th percentile of AOD per wavelength and particle group."""
    probabilities = [percentile / 100 for percentile in PERCENTILES]
    return (
        star.rows("wavelength_nm", "particle_group", "aod_value")
        .where("wavelength_nm IS NOT NULL")
        .groupBy("wavelength_nm", "particle_group")
        .agg(
            expr("count(*) AS n_obs"),
            percentile_approx("aod_value", probabilities, accuracy).alias("estimates"),
        )
        .selectExpr(
            "* EXCEPT (estimates)",
            *(
                f"estimates[{index}] AS p{percentile}"
                for index, percentile in enumerate(PERCENTILES)
            ),
        )
    )


def estimate_network_coverage(
    star: Star, lg_config_k: int = HLL_LG_CONFIG_K
) -> DataFrame:
    """Estimate distinct reporting stations and station-days per year, merging the yearly sketches for the 'all' row."""
    return (
        star.tallies(["obs_date", "site_name"])
        .dropna()
        .groupBy(trunc("obs_date", "year").alias("year"))
        .agg(
            n_obs(),
            hll_sketch_agg(xxhash64("site_name"), lg_config_k).alias("sites"),
            hll_sketch_agg(xxhash64("site_name", "obs_date"), lg_config_k).alias(
                "site_days"
            ),
        )
        .selectExpr("*", "explode(array(date_format(year, 'yyyy'), 'all')) AS time_key")
        .groupBy("time_key")
        .agg(
            expr("sum(n_obs) AS n_obs"),
            expr("hll_sketch_estimate(hll_union_agg(sites)) AS approx_sites"),
            expr("hll_sketch_estimate(hll_union_agg(site_days)) AS approx_site_days"),
        )
    )
