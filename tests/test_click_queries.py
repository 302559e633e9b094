import pytest

from tabprop.plans import click, drift, recipients
from tests.compare import check_query

CASES = [
    (click.user_target_rates, click.USER_TARGET_RATES_SQL),
    (click.open_click_rates_by_type, click.OPEN_CLICK_RATES_BY_TYPE_SQL),
    (click.open_click_rates_by_hour, click.OPEN_CLICK_RATES_BY_HOUR_SQL),
    (click.open_click_rates_by_weekday, click.OPEN_CLICK_RATES_BY_WEEKDAY_SQL),
    (click.first_types_by_name, click.FIRST_TYPES_BY_NAME_SQL),
    (click.campaign_performance, click.CAMPAIGN_PERFORMANCE_SQL),
    (click.campaign_send_share, click.CAMPAIGN_SEND_SHARE_SQL),
    (click.click_attribute_likelihoods, click.CLICK_ATTRIBUTE_LIKELIHOODS_SQL),
    (click.user_campaign_click_matrix, click.USER_CAMPAIGN_CLICK_MATRIX_SQL),
    (click.pending_user_history_flag, click.PENDING_USER_HISTORY_FLAG_SQL),
    (click.pending_unseen_types, click.PENDING_UNSEEN_TYPES_SQL),
    (click.click_user_rate_scores, click.CLICK_USER_RATE_SCORES_SQL),
    (click.click_open_rate_scores, click.CLICK_OPEN_RATE_SCORES_SQL),
    (click.click_bayes_attribute_scores, click.CLICK_BAYES_ATTRIBUTE_SCORES_SQL),
    (click.click_bayes_item_scores, click.CLICK_BAYES_ITEM_SCORES_SQL),
    (click.leave_one_out_user_click_rates, click.LEAVE_ONE_OUT_USER_CLICK_RATES_SQL),
    (click.click_user_rate_auc, click.CLICK_USER_RATE_AUC_SQL),
    (click.send_feature_derivation, click.SEND_FEATURE_DERIVATION_SQL),
    (click.send_campaign_enrich, click.SEND_CAMPAIGN_ENRICH_SQL),
    (click.late_arrival_report, click.LATE_ARRIVAL_REPORT_SQL),
    (recipients.email_recency_features, recipients.EMAIL_RECENCY_FEATURES_SQL),
    (recipients.subject_word_response, recipients.SUBJECT_WORD_RESPONSE_SQL),
    (recipients.email_text_affinity, recipients.EMAIL_TEXT_AFFINITY_SQL),
    (drift.scoring_drift_report, drift.SCORING_DRIFT_REPORT_SQL),
]


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf001, fn, sql):
    check_query(spark, fn, sql, sf001)


@pytest.mark.parametrize("fn,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd_dir, fn, sql):
    check_query(spark, fn, sql, odd_dir)
