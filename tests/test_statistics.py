"""Check quantiles, moments, samples, estimates and models against brute-force results or error bounds."""

import numpy as np
import pytest

from hazeline.analytics.climate import correlation_matrix
from hazeline.analytics.models import fit_weather_regression
from hazeline.analytics.star import Star
from hazeline.operators import quantiles
from hazeline.operators.moments import compute_moments
from hazeline.operators.quantiles import box_summary, exact_quantile
from hazeline.operators.sampling import find_batch_cutoff, sample_per_group
from hazeline.plans import dashboard, insights
from hazeline.plans.inputs_sql import FILE_LINES, PARTICLE_TYPE, STORED_STAR
from hazeline.schemas import CLIMATE_MEASURES
from tests.builders import make_df, settings, make_star_tables, collect_sorted
from tests.comparison import assert_same_rows, run_sql

ALTERNATE_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def query_star_schema(sql, data_dir):
    return run_sql(f"WITH {STORED_STAR} {sql}", data_dir).to_pandas()


def compute_matrix_moments(spark, matrix):
    columns = [f"c{index}" for index in range(matrix.shape[1])]
    df = make_df(
        spark, ", ".join(f"{name} double" for name in columns), matrix.tolist()
    )
    return compute_moments(df, columns)


@pytest.mark.parametrize(
    ("sample", "q", "expected"),
    [
        ([1, 2, 3, 4, None], 0.9, 3.7),
        ([5], 0.9, 5),
        ([1, 2, 2, 2, 9], 0.5, 2),
        ([3, -1], 1.0, 3),
        ([None], 0.5, None),
    ],
)
def test_exact_quantile(spark, sample, q, expected):
    assert exact_quantile(
        make_df(spark, "x double", zip(sample)), "x", q
    ) == pytest.approx(expected)


def test_box_summary_handles_groups_spanning_partitions(spark, many_partitions):
    rng = np.random.default_rng(0)
    groups = {
        "skewed": rng.lognormal(size=4001),
        "one hot value": np.concatenate([np.zeros(2000), rng.normal(size=1502)]),
        "on the fence": np.array([0.1, 0.1, 0.2, 0.3, 0.6]),
        "single": np.array([7.0]),
    }
    df = make_df(
        spark,
        "name string, x double",
        [(name, x) for name, sample in groups.items() for x in sample],
    )
    for name, *summary in box_summary(df, ["name"], "x").collect():
        sample = groups.pop(name)
        q1, median, q3 = np.quantile(sample, [0.25, 0.5, 0.75])
        inliers = sample[np.maximum(q1 - sample, sample - q3) <= 1.5 * (q3 - q1) + 1e-9]
        n_outliers = len(sample) - len(inliers)
        assert summary == pytest.approx(
            [len(sample), q1, median, q3, inliers.min(), inliers.max(), n_outliers]
        )
    assert not groups


def test_quartiles_refine_buckets_that_exceed_rank_limit(
    spark, monkeypatch, no_broadcast
):
    monkeypatch.setattr(quantiles, "MAX_ROWS_TO_RANK", 20)
    monkeypatch.setattr(quantiles, "PARTS_PER_CELL", 16)
    sample = np.concatenate(
        [
            1e9 + np.random.default_rng(3).normal(size=2000),
            [1e9] * 500,
            [-1e308, -0.0, 5e-324],
        ]
    )
    quartiles_df = quantiles.compute_quartiles(
        make_df(spark, "name string, x double", [(None, x) for x in sample]),
        ["name"],
        "x",
    )
    assert list(quartiles_df.first()[1:]) == pytest.approx(
        [len(sample), *np.quantile(sample, [0.25, 0.5, 0.75])], abs=1e-6
    )


@pytest.mark.parametrize("fill_value", [1e12, 9.96921e36])
def test_unreferenced_weather_rows_do_not_affect_correlation_or_regression(
    spark, fill_value
):
    matrix = np.random.default_rng(4).normal(size=(60, 7))
    matrix[:, 0] += matrix[:, 1]
    measures = [*matrix[:, 1:].tolist(), [fill_value] * 6]
    weather = [
        dict(zip(CLIMATE_MEASURES, row, strict=True), id_weather=n)
        for n, row in enumerate(measures)
    ]
    facts = [
        {"id_weather": n, "aod_value": aod}
        for n, aod in enumerate(matrix[:, 0].tolist())
    ]
    star = Star.of(make_star_tables(spark, fact_aod=facts, dim_weather=weather))
    correlations = correlation_matrix(star).toPandas().correlation
    np.testing.assert_allclose(
        correlations, np.corrcoef(matrix.T).ravel(), rtol=0, atol=1e-9
    )
    coefficients = np.linalg.lstsq(
        np.column_stack([np.ones(60), matrix[:, 1:]]), matrix[:, 0]
    )[0]
    np.testing.assert_allclose(
        fit_weather_regression(star).toPandas().coefficient,
        coefficients,
        rtol=0,
        atol=1e-9,
    )


def test_moments_are_numerically_stable_with_large_offsets(spark):
    matrix = np.random.default_rng(1).normal(size=(500, 3)) + [0, 1e9, -1e9]
    np.testing.assert_allclose(
        compute_matrix_moments(spark, matrix).correlation(),
        np.corrcoef(matrix.T),
        atol=1e-9,
    )


def test_constant_and_collinear_columns_have_no_unique_fit(spark):
    x, y = np.random.default_rng(2).normal(size=(2, 50))
    constant = np.full(50, 0.1)
    nan_mask = np.isnan(
        compute_matrix_moments(spark, np.column_stack([y, constant])).correlation()
    )
    assert nan_mask.tolist() == [[False, True], [True, True]]
    assert (
        compute_matrix_moments(spark, np.column_stack([y, x, constant])).least_squares()
        is None
    )
    assert (
        compute_matrix_moments(
            spark, np.column_stack([y, x, 3 * x + 0.7])
        ).least_squares()
        is None
    )
    assert compute_matrix_moments(
        spark, np.column_stack([constant, x])
    ).least_squares() == (pytest.approx([0.1, 0]), None)


def test_regression_matches_numpy_least_squares(spark, tables_dir):
    facts = (
        query_star_schema(
            f"SELECT aod_value, {', '.join(CLIMATE_MEASURES)} FROM fine", tables_dir
        )
        .dropna()
        .to_numpy()
    )
    design_matrix = np.column_stack([np.ones(len(facts)), facts[:, 1:]])
    coefficients, (residual_ss,), *_ = np.linalg.lstsq(design_matrix, facts[:, 0])
    fit = (
        insights.aod_weather_regression(spark, tables_dir).toPandas().set_index("term")
    )
    np.testing.assert_allclose(
        fit.coefficient[["intercept", *CLIMATE_MEASURES]], coefficients, rtol=1e-7
    )
    np.testing.assert_allclose(
        fit.r_squared, 1 - residual_ss / (len(facts) * facts[:, 0].var())
    )
    assert set(fit.n_obs) == {len(facts)}


@pytest.mark.parametrize(
    ("target", "held", "cut"),
    [(5, 0, (20, 6)), (6, 0, (20, 6)), (99, 0, (30, 9)), (5, 5, (None, 5))],
)
def test_batch_cutoff_falls_on_batch_boundary(spark, target, held, cut):
    assert (
        find_batch_cutoff(
            make_df(spark, "batch_id bigint", zip([30, 10, 20] * 3)), target, held
        )
        == cut
    )


def test_sample_per_group_deduplicates_and_keeps_small_groups_in_full(spark):
    df = spark.range(30_000).selectExpr(
        "IF(id < 20000, 'large', 'small') AS name", "IF(id < 20000, id, id % 3) AS x"
    )
    sample_df = sample_per_group(df, "name", 10, "n_points")
    assert collect_sorted(sample_df.groupBy("name", "n_points").count()) == [
        ("large", 20_000, 10),
        ("small", 3, 3),
    ]


def test_scatter_sample_is_representative_and_deterministic(spark, medium_dir):
    columns = ["particle_group", "fact_id", "angstrom_exponent", "aod_value"]
    points = query_star_schema(
        f"SELECT DISTINCT {', '.join(columns)} FROM star", medium_dir
    ).dropna()
    sample_df = dashboard.scatter_sample(spark, medium_dir)
    for group, sample in sample_df.toPandas().groupby("particle_group"):
        population = points[points.particle_group == group]
        assert len(sample) == len(sample.drop_duplicates().merge(population)) == 2000
        assert set(sample.n_points) == {len(population)}
        for column in columns[1:]:
            thresholds = population[column]
            ecdfs = [
                np.sort(pdf[column]).searchsorted(thresholds, "right") / len(pdf)
                for pdf in (sample, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.06
    with settings(spark, ALTERNATE_PARTITION_SETTINGS):
        assert collect_sorted(
            dashboard.scatter_sample(spark, medium_dir)
        ) == collect_sorted(sample_df)


def test_approx_quantiles_are_within_rank_error(spark, tables_dir):
    facts = query_star_schema(
        "SELECT wavelength_nm, particle_group, aod_value FROM star", tables_dir
    )
    groups = dict(list(facts.groupby(["wavelength_nm", "particle_group"]).aod_value))
    for wavelength, group, n_obs, *estimates in insights.approx_aod_quantiles(
        spark, tables_dir
    ).collect():
        sample = groups.pop((wavelength, group))
        assert n_obs == len(sample) and estimates == sorted(estimates)
        for q, estimate in zip((0.25, 0.5, 0.75, 0.9), estimates, strict=True):
            assert (sample < estimate).sum() <= (q + 0.001) * n_obs + 1
            assert (sample <= estimate).sum() >= (q - 0.001) * n_obs - 1
    assert not groups


def test_approx_coverage_is_within_five_percent(spark, tables_dir):
    exact_counts = query_star_schema(
        """SELECT coalesce(year(obs_date)::VARCHAR, 'all'), count(*), count(DISTINCT site_name),
                  count(DISTINCT (site_name, obs_date))
           FROM star WHERE obs_date IS NOT NULL AND site_name IS NOT NULL
           GROUP BY ROLLUP (year(obs_date)) ORDER BY 1""",
        tables_dir,
    )
    assert collect_sorted(insights.approx_network_coverage(spark, tables_dir)) == [
        (period, n_obs, *(pytest.approx(count, rel=0.05, abs=2) for count in counts))
        for period, n_obs, *counts in exact_counts.itertuples(index=False)
    ]


def test_regime_clustering_converges_and_is_deterministic(spark, medium_dir):
    clusters_df = insights.site_regime_clusters(spark, medium_dir)
    expected = query_star_schema(
        """SELECT id_site, avg(aod_value), avg(angstrom_exponent), avg(temperature_2m_mean),
                  avg(relative_humidity_2m_mean), avg(wind_speed_10m_max) FROM star GROUP BY 1 ORDER BY 1""",
        medium_dir,
    ).dropna()
    sites = np.array(collect_sorted(clusters_df))
    np.testing.assert_allclose(sites[:, :-1], expected.to_numpy())
    features = sites[:, 1:-1]
    labels = sites[:, -1].astype(int)
    scaled = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(labels) == {0, 1, 2, 3}
    distances = np.array(
        [
            ((scaled - scaled[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(4)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.98
    assert distances[labels, np.arange(len(labels))].sum() <= 0.75 * (scaled**2).sum()
    with settings(spark, ALTERNATE_PARTITION_SETTINGS):
        rerun_df = insights.site_regime_clusters(spark, medium_dir)
        assert collect_sorted(rerun_df, "id_site", "cluster_id") == collect_sorted(
            clusters_df, "id_site", "cluster_id"
        )


def test_classifier_is_accurate_on_test_split_and_deterministic(spark, medium_dir):
    predictions_df = insights.particle_type_classifier(spark, medium_dir)
    labels_sql = f"""
        WITH {FILE_LINES}
        SELECT line_no, {PARTICLE_TYPE} AS particle_type,
               CASE WHEN particle_type IS NULL THEN 'unlabelled' WHEN day(obs_date) % 5 = 0 THEN 'test'
                    ELSE 'train' END AS split_name
        FROM lines SEMI JOIN (SELECT line_no FROM cells GROUP BY 1 HAVING count(*) >= 2) USING (line_no)"""
    assert_same_rows(
        predictions_df.drop("predicted_type").toArrow(), run_sql(labels_sql, medium_dir)
    )
    predictions_pdf = predictions_df.toPandas()
    test_pdf = predictions_pdf[predictions_pdf.split_name == "test"]
    assert set(predictions_pdf.predicted_type) == {"fine", "mixed", "coarse"}
    assert (
        len(test_pdf) >= 500
        and (test_pdf.predicted_type == test_pdf.particle_type).mean() >= 0.85
    )
    with settings(spark, ALTERNATE_PARTITION_SETTINGS):
        assert collect_sorted(
            insights.particle_type_classifier(spark, medium_dir)
        ) == collect_sorted(predictions_df)
