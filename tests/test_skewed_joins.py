"""One recipient with a large share of all emails must not end up in one task."""

import pytest

from tabprop.plans import click

SPLIT_EARLY = {
    "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k", "spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.fixture
def eager_splits(spark):
    before = {k: spark.conf.get(k, None) for k in SPLIT_EARLY}
    for k, v in SPLIT_EARLY.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


@pytest.mark.parametrize("query", ["click_user_rate_scores", "click_bayes_item_scores", "leave_one_out_user_click_rates",
                                   "click_user_rate_auc", "pending_user_history_flag"])
def test_user_join_is_split(spark, sf001, eager_splits, query, capsys):
    out = getattr(click, query)(spark, sf001)
    out.collect()
    out.explain()
    final = capsys.readouterr().out.split("Initial Plan")[0]
    assert "SortMergeJoin(skew=true) [user_id" in final
