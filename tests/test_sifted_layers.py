"""Check that Bloom filtering does not change opponent event lookup or account erasure results."""

from matchlytics.operators.cleaning import drop_unrecoverable, valid_events
from matchlytics.operators.sieve import SMALL_TABLE_SETTING
from matchlytics.plans.erasure import exclude_accounts
from matchlytics.sources.scratch import materialize
from tests.comparison import assert_same_rows
from tests.conftest import settings
from tests.events import generate_dense_events, make_df, make_maps_df


def assert_same_with_bloom_filter(spark, job):
    with settings(spark, {SMALL_TABLE_SETTING: str(2**64)}):
        expected = job().collect()
    with settings(spark, {SMALL_TABLE_SETTING: "0"}):
        assert_same_rows(job(), expected)


def test_drop_unrecoverable_is_unaffected_by_bloom_filter(spark):
    events = materialize(
        valid_events(make_df(spark, generate_dense_events(seed=3, size=1200)))
    )
    assert_same_with_bloom_filter(
        spark, lambda: drop_unrecoverable(events, make_maps_df(spark))
    )


def test_erasure_handles_account_list_too_large_to_broadcast(spark):
    raw_df = make_df(spark, generate_dense_events(seed=3, size=600))
    accounts_df = materialize(
        raw_df.select("user_id").distinct().orderBy("user_id").limit(3)
    )
    assert_same_with_bloom_filter(spark, lambda: exclude_accounts(raw_df, accounts_df))
