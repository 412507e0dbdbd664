"""Tests that the seasonal matrix uses the saved daily matrix without checkpointing a second copy."""

from unittest.mock import patch

from pyspark.sql.classic.dataframe import DataFrame

from tarn.plans.seasonal import seasonal_matrix


def test_seasonal_matrix_does_not_checkpoint_daily_rows(spark, awkward_dir):
    original_checkpoint = DataFrame.checkpoint
    with patch.object(
        DataFrame, "checkpoint", autospec=True, side_effect=original_checkpoint
    ) as checkpoint_spy:
        assert seasonal_matrix(spark, awkward_dir).count()
    assert not any(
        "obs_date" in call.args[0].columns for call in checkpoint_spy.call_args_list
    )
