"""Test PCA, clustering and nearest neighbors against NumPy, and predictions against held-out rows."""

import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fundtrail.codes import EXCLUDED_CODES, VALID_CYCLES
from fundtrail.operators.frames import create_local_df
from fundtrail.operators.matrix import pivot_to_matrices
from fundtrail.operators.neighbors import nearest_by_cosine
from fundtrail.operators.pca import fit_pca, project
from fundtrail.plans import funding_profiles, predictions
from fundtrail.plans.reports import candidate_industry_matrix
from fundtrail.plans.similarity import approx_similar_candidates
from fundtrail.sources.tables import read_table
from tests.compare import assert_rows, run_reference_sql
from tests.tables import make_df, read_rows, make_records, write_tables


def read_totals(data_dir):
    return pd.DataFrame(run_reference_sql("candidate_industry_totals", data_dir))


def pivot_to_matrix(totals):
    return totals.pivot_table(
        "amount", ["cycle_year", "candidate_id"], "industry", "sum", fill_value=0.0
    )


@pytest.fixture(scope="module")
def decompositions(any_dir):
    """Return the centered matrix, top three sign-normalized axes and explained variance ratios per valid cycle."""
    totals, pca_by_cycle = read_totals(any_dir), {}
    for year, cycle_totals in totals[totals.cycle_year.isin(VALID_CYCLES)].groupby(
        "cycle_year"
    ):
        centered = pivot_to_matrix(cycle_totals) - pivot_to_matrix(cycle_totals).mean()
        _, singular_values, axes = np.linalg.svd(centered, full_matrices=False)
        oriented_axes = np.array(
            [axis * np.sign(axis[np.abs(axis).argmax()]) for axis in axes[:3]]
        )
        pca_by_cycle[year] = (
            centered,
            oriented_axes,
            singular_values[:3] ** 2 / (singular_values**2).sum(),
        )
    return pca_by_cycle


def test_pca_loadings(spark, any_dir, decompositions):
    expected = [
        (year, component + 1, industry, loading, ratios[component])
        for year, (centered, axes, ratios) in decompositions.items()
        for component in range(3)
        for industry, loading in zip(centered.columns, axes[component])
    ]
    assert_rows(funding_profiles.funding_pca_loadings(spark, any_dir), expected)


def test_pca_scores(spark, any_dir, decompositions):
    actual = {
        row[:2]: row[2:]
        for row in funding_profiles.funding_pca_scores(spark, any_dir).collect()
    }
    assert len(actual) == sum(
        len(centered) for centered, _, _ in decompositions.values()
    )
    for centered, axes, _ in decompositions.values():
        scores = centered.to_numpy() @ axes.T
        expected = np.column_stack(
            [scores, np.linalg.norm(centered - scores @ axes, axis=1)]
        )
        np.testing.assert_allclose(
            [actual[key] for key in centered.index], expected, atol=1e-5
        )


def test_pca_skips_small_matrices_and_returns_null_ratios_for_zero_variance(spark):
    cells = [
        (group, row, label, 0.1)
        for group, num_rows in ((1, 7), (2, 3))
        for row in range(num_rows)
        for label in "abc"
    ]
    matrices = pivot_to_matrices(
        create_local_df(spark, cells, "g int, r int, label string, v double"),
        "g",
        ["r"],
        "label",
        "v",
    )
    [(group, components)] = fit_pca(matrices, 3).items()
    assert (group, components.explained_ratios) == (1, [None, None, None])
    np.testing.assert_allclose(
        components.axes @ components.axes.T, np.eye(3), atol=1e-12
    )


def test_pca_task_memory_is_bounded_for_tall_matrix(spark, monkeypatch):
    cells_df = spark.range(1_500_000).selectExpr(
        "0 AS g",
        "id div 300 AS r",
        "string(id % 300) AS label",
        "(id div 300) % 7 * (id % 300) AS v",
    )
    matrices = pivot_to_matrices(cells_df, "g", ["r"], "label", "v")
    matrices = replace(matrices, sparse=matrices.sparse.coalesce(1))
    map_in_arrow = type(cells_df).mapInArrow

    def map_with_memory_checks(df, func, schema):
        def run_with_memory_tracing(batches):
            def check_batch_size(batch):
                assert batch.nbytes < 8 * 2**20
                return batch

            tracemalloc.start()
            try:
                yield from func(map(check_batch_size, batches))
                assert tracemalloc.get_traced_memory()[1] < 16 * 2**20
            finally:
                tracemalloc.stop()

        return map_in_arrow(df, run_with_memory_tracing, schema)

    monkeypatch.setattr(type(cells_df), "mapInArrow", map_with_memory_checks)
    scores = project(matrices, fit_pca(matrices, 1)).collect()
    assert len(scores) == 5000 and max(row.residual for row in scores) < 1e-6


def test_matrix_and_models_handle_thousands_of_unknown_codes(spark, tmp_path):
    rng = np.random.default_rng(2)
    contributions = [
        (f"N{code % 150:03}", f"X{code:04}", int(rng.integers(1, 30)))
        for code in range(6000)
    ]
    contributions += [(f"N{i:03}", "AB"[i % 2], 400) for i in range(150)]
    data_dir = write_tables(
        tmp_path,
        individual_gifts=make_records(
            "recip_id real_code amount", *contributions, trans_type="15 "
        ),
        candidates=make_records(
            "cid party", *((f"N{i:03}", "DR"[i % 2]) for i in range(150))
        ),
    )
    matrix = pivot_to_matrix(
        pd.DataFrame(
            contributions, columns=["candidate_id", "industry", "amount"]
        ).assign(cycle_year=2016)
    )
    dense_rows = sorted(candidate_industry_matrix(spark, data_dir).collect())
    np.testing.assert_allclose([row.amounts for row in dense_rows], matrix)

    centered = (matrix - matrix.mean()).to_numpy()
    axes = [
        axis * np.sign(axis[np.abs(axis).round(9).argmax()])
        for axis in np.linalg.svd(centered, False).Vh[:3]
    ]
    loadings = sorted(funding_profiles.funding_pca_loadings(spark, data_dir).collect())
    np.testing.assert_allclose(
        [row.loading for row in loadings], np.ravel(axes), atol=1e-7
    )
    scores = sorted(funding_profiles.funding_pca_scores(spark, data_dir).collect())
    np.testing.assert_allclose(
        [row[2:5] for row in scores], centered @ np.transpose(axes), atol=1e-5
    )
    assert (
        predictions.predict_candidate_party(spark, data_dir)
        .where("predicted_party = known_party")
        .count()
        == 150
    )


def k_means_cost(points, rng):
    centroids = points[rng.choice(len(points), 8, replace=False)]
    for _ in range(100):
        sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
        centroids = np.array(
            [
                points[sq_distances.argmin(axis=1) == k].mean(axis=0)
                for k in set(sq_distances.argmin(axis=1))
            ]
        )
    return sq_distances.min(axis=1).sum()


def test_funding_clusters_converge_with_low_cost_and_are_deterministic(
    spark, data_dir, configure
):
    totals = read_totals(data_dir)
    codes = {
        row["catcode"]
        for row in read_rows(data_dir, "industry_codes")
        if row["catcode"][0] != "Z"
    }
    industry_totals = totals[totals.industry.str.upper().isin(codes)]
    sector_totals = pivot_to_matrix(
        industry_totals.assign(industry=industry_totals.industry.str.upper().str[0])
    )
    sector_totals = sector_totals.where(sector_totals >= 0.005, 0)
    profiles = sector_totals.div(sector_totals.sum(axis=1), axis=0).dropna()

    rows = funding_profiles.candidate_funding_clusters(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(profiles.index)
    points = profiles.loc[[row[:2] for row in rows]].to_numpy()
    clusters = np.array([row.cluster_id for row in rows])
    distances = np.linalg.norm(
        points[:, None] - [points[clusters == k].mean(axis=0) for k in range(8)], axis=2
    )
    assigned_distances = distances[np.arange(len(rows)), clusters]
    np.testing.assert_allclose(
        [row.distance for row in rows], assigned_distances, atol=1e-9
    )
    assert np.mean(assigned_distances <= distances.min(axis=1)) >= 0.98
    assert (assigned_distances**2).sum() <= 1.25 * min(
        k_means_cost(points, np.random.default_rng(seed)) for seed in range(10)
    )

    configure({"spark.sql.shuffle.partitions": 3})
    assert_rows(funding_profiles.candidate_funding_clusters(spark, data_dir), rows)


def assert_neighbor_quality(rows, matrix):
    """Assert that ranks and cosine similarities are correct and total similarity is at least 95% of the optimum."""
    normalized = matrix.div(np.linalg.norm(matrix, axis=1), axis=0)
    optimal_total = 0.0
    for _, vectors in normalized.groupby(level=0):
        similarities = vectors.to_numpy() @ vectors.to_numpy().T
        np.fill_diagonal(similarities, 0)
        optimal_total += np.sort(similarities)[:, -5:].sum()
    actual = pd.DataFrame(
        sorted(rows), columns=["scope", "owner", "place", "neighbor", "cosine"]
    )
    for (scope, owner), group in actual.groupby(["scope", "owner"]):
        assert list(group.place) == list(range(1, len(group) + 1)) and len(group) <= 5
        assert (
            group.cosine.is_monotonic_decreasing
            and group.neighbor.is_unique
            and owner not in set(group.neighbor)
        )
        np.testing.assert_allclose(
            group.cosine,
            normalized.loc[scope].loc[group.neighbor] @ normalized.loc[scope, owner],
        )
    assert actual.cosine.min() > 0 and actual.cosine.sum() >= 0.95 * optimal_total


def test_similar_candidates(spark, any_dir):
    totals = read_totals(any_dir)
    matrix = pivot_to_matrix(totals.assign(industry=totals.industry.str.upper()))
    matrix = matrix.where(matrix >= 0.005, 0).drop(
        columns=["NAN", *EXCLUDED_CODES], errors="ignore"
    )
    assert_neighbor_quality(
        approx_similar_candidates(spark, any_dir).collect(),
        matrix[matrix.sum(axis=1) > 0],
    )


def test_neighbor_quality_when_one_dimension_spans_many_blocks(spark):
    rng = np.random.default_rng(5)
    cells = [
        (2016, f"N{owner}", f"I{industry}", rng.lognormal())
        for owner in range(1500)
        for industry in sorted({0, *rng.integers(1, 25, rng.integers(1, 6))})
    ]
    cells_df = create_local_df(
        spark, cells, "scope int, owner string, dimension string, value double"
    )
    matrix = pivot_to_matrix(
        pd.DataFrame(
            cells, columns=["cycle_year", "candidate_id", "industry", "amount"]
        )
    )
    assert_neighbor_quality(
        nearest_by_cosine(cells_df, count=5, block_size=128).collect(), matrix
    )


def test_party_prediction_beats_majority_baseline_without_label_leakage(
    spark, data_dir, reported
):
    totals = read_totals(data_dir)
    rows = predictions.predict_candidate_party(spark, data_dir).collect()
    assert {row[:2] for row in rows} == set(pivot_to_matrix(totals).index)
    held_out = [row for row in rows if row.held_out and row.known_party]
    correct_count = sum(row.known_party == row.predicted_party for row in held_out)
    majority_count = max(
        sum(row.known_party == party for row in held_out) for party in "DR"
    )
    assert correct_count >= majority_count + 0.15 * len(held_out)
    assert f"{correct_count} of {len(held_out)}" in reported.text

    party = F.when(F.substring("cid", -1, 1).isin("0", "5"), "R").otherwise(
        F.col("party")
    )
    relabeled_df = read_table(spark, data_dir, "candidates").withColumn("party", party)
    perturbed_totals = (
        totals.assign(industry=totals.industry.str.upper())
        .groupby(list(totals.columns[:3]), as_index=False)
        .sum()
    )
    perturbed_totals.loc[perturbed_totals.industry.str.startswith("Z"), "amount"] = 1e6
    rerun_rows = predictions.predict_party(
        spark.createDataFrame(perturbed_totals), relabeled_df
    ).collect()
    assert {r[:2]: r.d_probability for r in rerun_rows} == pytest.approx(
        {r[:2]: r.d_probability for r in rows}, abs=1e-6
    )


def test_party_prediction_scores_candidates_without_usable_features(spark):
    cells = [
        ("N1", "A", 90),
        ("N2", "A", 5),
        ("N3", "B", 70),
        ("N4", "B", 1),
        ("N10", "A", 3),
        ("N15", "B", 8),
    ]
    cells += [("N6", "z5100", 500), ("N7", "A", -20)]
    totals_df = create_local_df(
        spark,
        [(2016, *cell) for cell in cells],
        "cycle_year int, candidate_id string, industry string, amount double",
    )
    parties = make_records(
        "cid party",
        ("N1", "D"),
        ("N2", "D"),
        ("N3", "R"),
        ("N4", "R"),
        ("N10", "R"),
        ("N6", "I"),
    )

    rows = predictions.predict_party(
        totals_df, make_df(spark, "candidates", parties)
    ).collect()
    probabilities = {row.candidate_id: row.d_probability for row in rows}
    assert probabilities["N10"] > 0.5 > probabilities["N15"]
    assert probabilities["N6"] == probabilities["N7"] == pytest.approx(0.5)


def test_industry_imputation_meets_accuracy_threshold(spark, data_dir):
    rows = predictions.impute_gift_industry(spark, data_dir).collect()
    held_out = [row for row in rows if row.known_code]
    assert len(held_out) >= 1000 and all(row.row_no % 10 == 0 for row in held_out)
    assert sum(row.known_code == row.predicted_code for row in held_out) >= 0.75 * len(
        held_out
    )
    unlabeled_ids = {
        row["row_no"]
        for row in read_rows(data_dir, "individual_gifts")
        if row["real_code"] is None
    }
    assert {row.row_no for row in rows if row.known_code is None} == unlabeled_ids


def test_imputation_falls_back_from_employer_to_occupation_to_most_frequent_code(spark):
    # Employer names are fictional.
    contributions = make_records(
        "row_no employer occupation real_code",
        (1, "Acme Oil", "Driller", "e1"),
        (2, "Acme Oil", "Clerk", "E1"),
        (3, None, None, "E1"),
        (4, "Clinic", "Nurse", "H1"),
        (5, "Party Hall", "Aide", "Z1"),
        (
            10,
            " ACME OIL ",
            "Nurse",
            "H1",
        ),  # Held out, so its label must be excluded from training
        (11, "Acme", None, None),
        (12, "Elsewhere", "nurse", None),
        (13, "Party Hall", "Aide", None),
    )
    codes_df = make_df(
        spark, "industry_codes", make_records("catcode", ["E1"], ["E1"], ["H1"], ["Z1"])
    )
    assert_rows(
        predictions.impute_industry(
            make_df(spark, "individual_gifts", contributions), codes_df
        ),
        [(10, "H1", "E1"), (11, None, "E1"), (12, None, "H1"), (13, None, "E1")],
    )
