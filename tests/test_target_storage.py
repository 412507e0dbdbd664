"""Check that intermediate output for the monthly training matrices omits unused rows and columns."""

from tarn.plans import training
from tarn.sources.store import OutputFolder


def test_only_sampled_months_and_used_columns_are_materialized(
    spark, awkward_dir, tmp_path, monkeypatch
):
    out = OutputFolder(spark, str(tmp_path))
    monkeypatch.setattr(training, "OutputFolder", lambda *_: out)
    training.monthly_target_matrices(spark, awkward_dir)
    stored_df = out.read("sampled_months")
    assert not {"pti", "biovolume_lag1m", "status_tp"} & set(stored_df.columns)
    targets_df = stored_df.select(*training.MONTHLY_EXCLUDED_FEATURES)
    assert targets_df.count() == targets_df.dropna(how="all").count() > 0
