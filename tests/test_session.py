from depotlens.session import checkpoint_root


def test_session_settings(spark):
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
    assert spark.conf.get("spark.ui.enabled") == "false"


def test_checkpoint_root_is_stable(spark):
    root = checkpoint_root(spark)
    assert root and checkpoint_root(spark) == root
