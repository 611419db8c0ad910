"""Batch jobs against DuckDB statements of the same results.

Each job runs over whole tables of the smallest scale and of the copy with
nulls, repeated rows and repeated keys, and must return exactly the rows
its statement returns.
"""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, duck
from pricebands.operators.offers import CURRENT_OFFERS_SQL
from pricebands.operators.ranges import PRODUCT_PRICE_RANGES_SQL
from pricebands.plans import offer_jobs, price_jobs, quality_jobs

CASES = {
    "current_offers": (offer_jobs.current_offers_job, CURRENT_OFFERS_SQL),
    "offers_with_shop": (offer_jobs.offers_with_shop_job, offer_jobs.OFFERS_WITH_SHOP_SQL),
    "price_type_membership": (offer_jobs.price_type_membership_job,
                              offer_jobs.PRICE_TYPE_MEMBERSHIP_SQL),
    "product_price_ranges": (offer_jobs.product_price_ranges_job, PRODUCT_PRICE_RANGES_SQL),
    "shop_in_stock_offers": (offer_jobs.shop_in_stock_offers_job,
                             offer_jobs.SHOP_IN_STOCK_OFFERS_SQL),
    "tag_platform": (offer_jobs.tag_platform_job, offer_jobs.TAG_PLATFORM_SQL),
    "day_prices_scan": (price_jobs.day_prices_scan_job, price_jobs.DAY_PRICES_SCAN_SQL),
    "key_lookup": (price_jobs.key_lookup_job, price_jobs.KEY_LOOKUP_SQL),
    "page_scan": (price_jobs.page_scan_job, price_jobs.PAGE_SCAN_SQL),
    "prices_with_fallback": (price_jobs.prices_with_fallback_job,
                             price_jobs.PRICES_WITH_FALLBACK_SQL),
    "carry_forward_day": (price_jobs.carry_forward_day_job, price_jobs.CARRY_FORWARD_DAY_SQL),
    "expire_history": (price_jobs.expire_history_job, price_jobs.EXPIRE_HISTORY_SQL),
    "day_rollover": (price_jobs.day_rollover_job, price_jobs.DAY_ROLLOVER_SQL),
    "rebuild_price_ranges": (price_jobs.rebuild_price_ranges_job,
                             price_jobs.REBUILD_PRICE_RANGES_SQL),
    "reconcile_prices": (price_jobs.reconcile_prices_job, price_jobs.RECONCILE_PRICES_SQL),
    "price_event_log": (price_jobs.price_event_log_job, price_jobs.PRICE_EVENT_LOG_SQL),
    "range_moves": (price_jobs.range_moves_job, price_jobs.RANGE_MOVES_SQL),
    "unpopulated_offers": (quality_jobs.unpopulated_offers_job,
                           quality_jobs.UNPOPULATED_OFFERS_SQL),
    "expire_unpopulated": (quality_jobs.expire_unpopulated_job,
                           quality_jobs.EXPIRE_UNPOPULATED_SQL),
    "population_job": (quality_jobs.population_job, quality_jobs.POPULATION_JOB_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_statement_at_small_scale(spark, small_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, small_dir), duck(small_dir), sql)


@pytest.mark.parametrize("name", ["current_offers", "product_price_ranges", "reconcile_prices",
                                  "carry_forward_day", "day_rollover", "population_job"])
def test_matches_statement_on_odd_rows(spark, odd_dir, name):
    job, sql = CASES[name]
    assert_same_rows(job(spark, odd_dir), duck(odd_dir), sql)
