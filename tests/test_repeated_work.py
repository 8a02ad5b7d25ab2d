"""Test that training jobs avoid recomputing expensive steps and shuffling unneeded rows."""

from __future__ import annotations

import pytest
from demandgrid.operators.features import build_training_matrix
from demandgrid.plans.batch_chain import BatchPipeline
from demandgrid.queries.inputs import Inputs
from tests import made_up
from tests.support import assert_same_rows


@pytest.fixture(scope="module")
def tables(tmp_path_factory):
    return made_up.write_tables(
        tmp_path_factory.mktemp("learnable"), made_up.make_learnable_tables()
    )


def test_pipeline_builds_matrix_from_stored_features_without_shuffle(
    spark, rough_tables, tmp_path, capsys
):
    inputs = Inputs(spark, rough_tables)
    pipeline = BatchPipeline(inputs.zones, str(tmp_path))
    pipeline.features.build(inputs.path_of("zone_counts"))
    matrix_df = pipeline.matrix()
    matrix_df.explain()
    plan = capsys.readouterr().out
    assert "Window" not in plan and "hashpartitioning" not in plan
    assert_same_rows(
        matrix_df.toArrow(), build_training_matrix(inputs.zone_counts).toArrow()
    )
