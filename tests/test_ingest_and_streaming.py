import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tabprop.plans import click, click_export, ingest
from tabprop.sources.sinks import read_committed
from tabprop.streaming import sends
from tests.compare import check_query, duck, rows_match


def _fresh():
    return tempfile.mkdtemp(prefix="tabprop-job-")


@pytest.mark.parametrize("name", ["ingest_email_sends", "ingest_pending_sends", "ingest_campaigns"])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_ingest_matches_sql(spark, request, name, where):
    data_dir = request.getfixturevalue(where)
    out = _fresh()
    fn = getattr(ingest, name)
    check_query(spark, lambda s, d: fn(s, d, out), getattr(ingest, name.upper() + "_SQL"), data_dir)


def test_ingest_rerun_leaves_exactly_one_output(spark, odd_dir):
    out = _fresh()
    first = ingest.ingest_email_sends(spark, odd_dir, out).collect()
    second = ingest.ingest_email_sends(spark, odd_dir, out).collect()
    assert sorted(map(tuple, first)) == sorted(map(tuple, second))
    commits = os.listdir(os.path.join(out, "clean", "_commits"))
    assert len(commits) == 1


def test_ingest_ignores_a_partial_attempt(spark, odd_dir):
    out = _fresh()
    # A folder left by a run that stopped before committing: part files without a commit record.
    partial = os.path.join(out, "clean", "attempt-stopped")
    spark.createDataFrame([("S1",)], "id string").write.parquet(partial)
    clean = ingest.ingest_email_sends(spark, odd_dir, out)
    assert clean.where(F.col("id") == "S1").count() == 0
    assert clean.count() == clean.select("id").distinct().count()


def test_quarantine_holds_each_failing_id_once_with_a_reason(spark, odd_dir):
    out = _fresh()
    clean = ingest.ingest_email_sends(spark, odd_dir, out)
    bad = ingest.quarantine(spark, "email_sends", out)
    assert bad.where(F.col("reason").isNull()).count() == 0
    assert bad.count() == bad.select("id").distinct().count()
    total = click.ClickData.load(spark, odd_dir).history.count()
    assert clean.count() + bad.count() == total
    assert bad.join(clean, "id").count() == 0


def test_conflicting_campaigns_are_flagged(spark, odd_dir):
    out = _fresh()
    rows = ingest.ingest_campaigns(spark, odd_dir, out)
    per_id = rows.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("n"), F.max("conflicting").alias("c"))
    assert per_id.where((F.col("n") > 1) != F.col("c")).count() == 0


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_streaming_user_rates_equal_batch_rates(spark, request, where):
    data_dir = request.getfixturevalue(where)
    out = _fresh()
    check_query(spark, lambda s, d: sends.streaming_user_click_rates(s, d, out), click.USER_TARGET_RATES_SQL,
                data_dir)


def test_streaming_hourly_activity_matches_sql(spark, odd_dir):
    out = _fresh()
    check_query(spark, lambda s, d: sends.streaming_campaign_hourly_activity(s, d, out),
                sends.STREAMING_CAMPAIGN_HOURLY_ACTIVITY_SQL, odd_dir)


def test_streaming_restart_does_not_double_count(spark, tmp_path, odd_dir):
    # Feed the stream in two files that share some send ids, restarting in between.
    src = tmp_path / "src"
    history = spark.read.parquet(f"{odd_dir}/email_sends.parquet")
    first, second = history.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(str(src / "email_sends.parquet"))
    out = str(tmp_path / "job")
    sends.streaming_user_click_rates(spark, str(src), out).collect()
    second.unionByName(first.limit(200)).write.mode("append").parquet(str(src / "email_sends.parquet"))
    after = sends.streaming_user_click_rates(spark, str(src), out).collect()
    again = sends.streaming_user_click_rates(spark, str(src), out).collect()
    con = duck(odd_dir)
    want = con.sql(click.USER_TARGET_RATES_SQL).fetchall()
    ok, why = rows_match([tuple(r) for r in after], want)
    assert ok, why
    assert sorted(map(tuple, after)) == sorted(map(tuple, again))


def test_campaign_bins_match_sql(spark, odd_dir, sf001):
    for d in (odd_dir, sf001):
        check_query(spark, click_export.campaign_equal_width_bins, click_export.CAMPAIGN_EQUAL_WIDTH_BINS_SQL, d)


def test_null_and_incomplete_profiles_match_sql(spark, odd_dir):
    check_query(spark, ingest.null_profile_report, ingest.NULL_PROFILE_SQL, odd_dir)
    check_query(spark, ingest.incomplete_row_share, ingest.INCOMPLETE_ROW_SHARE_SQL, odd_dir)


def test_history_shuffle_is_a_seeded_permutation(spark, odd_dir):
    a = {r["id"]: r["position"] for r in click_export.history_shuffle(spark, odd_dir, 0).collect()}
    n = len(a)
    assert sorted(a.values()) == list(range(1, n + 1))
    b = {r["id"]: r["position"] for r in click_export.history_shuffle(spark, odd_dir, 1).collect()}
    assert a != b
    by_id = [a[k] for k in sorted(a)]
    assert by_id != sorted(by_id)


def test_ffm_lines_round_trip(spark, odd_dir, tmp_path):
    out = str(tmp_path / "ffm")
    click_export.export_ffm(spark, odd_dir, out)
    lines = [r.value for r in click_export.read_ffm(spark, out).collect()]
    expected = click_export.ffm_export(spark, odd_dir)
    assert sorted(lines) == sorted(r.line for r in expected.collect())
    dictionary = click_export.ffm_field_dictionary(spark, odd_dir).collect()
    codes = sorted(r.code for r in dictionary)
    assert codes == list(range(1, len(codes) + 1))
    by_code = {r.code: (r.field_index, r.value) for r in dictionary}
    for line in lines[:500]:
        tokens = line.split(" ")
        assert len(tokens) == 10 and tokens[0] in ("0", "1")
        for i, tok in enumerate(tokens[1:]):
            field, code, one = tok.split(":")
            assert int(field) == i and one == "1" and by_code[int(code)][0] == i


def test_one_job_folder_keeps_each_inputs_result_apart(spark, odd_dir, sf0001):
    out = _fresh()
    small = ingest.ingest_email_sends(spark, sf0001, out).count()
    odd = ingest.ingest_email_sends(spark, odd_dir, out).count()
    assert ingest.ingest_email_sends(spark, sf0001, out).count() == small
    assert ingest.ingest_email_sends(spark, odd_dir, out).count() == odd
