"""Test join-based ridge regression against the normal equations and the centralized solver."""

import numpy as np
import pytest

from matchlake.operators.ridge import fit_ridge_with_joins
from matchlake.plans.learning.effects import placement_effects
from matchlake.plans.learning.features import ASSET_FIELDS
from matchlake.sources.inputs import read_match_files
from tests.comparing import assert_same_rows
from tests.made_up import make_board, make_match_file, unit

BOARDS = [("ab", 1), ("abc", 2), ("a", 3), ("bc", 5), ("", 6), ("c", 8)]


def make_labelled_df(spark, boards):
    return spark.createDataFrame(
        [(list(tokens), float(y)) for tokens, y in boards],
        "tokens array<string>, label double",
    )


def test_coefficients_solve_normal_equations(spark):
    design = np.array(
        [[token in tokens for token in "abc"] for tokens, _ in BOARDS], float
    )
    centred = design - design.mean(axis=0)
    labels = np.array([label for _, label in BOARDS])
    coefficients = np.linalg.solve(
        centred.T @ centred / len(BOARDS) + 0.1 * np.eye(3),
        centred.T @ labels / len(BOARDS),
    )
    expected = list(zip("abc", coefficients.tolist(), design.mean(axis=0).tolist()))
    assert_same_rows(
        fit_ridge_with_joins(make_labelled_df(spark, BOARDS), 0.1),
        expected,
        tolerance=1e-6,
    )


def test_constant_labels_give_zero_coefficients_and_non_convergence_raises(spark):
    assert_same_rows(
        fit_ridge_with_joins(make_labelled_df(spark, [("a", 4), ("", 4)]), 0.1),
        [("a", 0.0, 0.5)],
    )
    with pytest.raises(ArithmeticError):
        fit_ridge_with_joins(make_labelled_df(spark, BOARDS), 0.1, max_steps=1)


def test_distributed_placement_effects_match_centralized_fit(spark, given):
    boards = [make_board(placement, *map(unit, names)) for names, placement in BOARDS]
    files_df = read_match_files(
        spark,
        given(match_files=[make_match_file("NA1_1", *boards)]),
        "placement",
        *ASSET_FIELDS
    )
    centralized_rows = [tuple(row) for row in placement_effects(files_df).collect()]
    assert len(centralized_rows) == 4
    assert_same_rows(
        placement_effects(files_df, max_central=0), centralized_rows, tolerance=1e-5
    )
