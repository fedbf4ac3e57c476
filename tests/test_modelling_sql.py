"""Model-input queries (tidy documents, hold-out split, training and test rows, summaries,
design matrix) against their reference SQL (DuckDB).

At sf0.01 every counter is held out (fewer than 250), so sf0.1 is used as well, where
the training rows carry counts."""

import os

import pytest

from linkflow.plans import modelling as MD
from tests.compare import assert_same
from tests.conftest import data_dir

CASES = [
    (MD.unnest_link_fields, MD.UNNEST_LINK_FIELDS_SQL),
    (MD.tidy_directed_links, MD.TIDY_DIRECTED_LINKS_SQL),
    (MD.directed_link_combinations, MD.DIRECTED_LINK_COMBINATIONS_SQL),
    (MD.links_with_latest_aadt, MD.LINKS_WITH_LATEST_AADT_SQL),
    (MD.holdout_counter_sample, MD.HOLDOUT_COUNTER_SAMPLE_SQL),
    (MD.test_set, MD.TEST_SET_SQL),
    (MD.training_set, MD.TRAINING_SET_SQL),
    (MD.split_balance_check, MD.SPLIT_BALANCE_CHECK_SQL),
    (MD.representativeness, MD.REPRESENTATIVENESS_SQL),
    (MD.factor_level_summary, MD.FACTOR_LEVEL_SUMMARY_SQL),
    (MD.level_crosstab, MD.LEVEL_CROSSTAB_SQL),
    (MD.design_matrix, MD.DESIGN_MATRIX_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_model_query_matches_reference_sql(spark, sf001, odd, query, sql):
    for root in (sf001, odd, os.path.join(data_dir(), "sf0.1")):
        assert_same(query(spark, root), root, sql)


def test_split_is_balanced_and_holdout_is_exact(spark):
    root = os.path.join(data_dir(), "sf0.1")
    row = MD.split_balance_check(spark, root).first()
    assert row["gap"] == 0 and row["test"] > 0 and row["training"] > 0
    assert MD.holdout_counter_sample(spark, root).count() == MD.HOLDOUT_N
