"""Mended offers and price documents brought in line.

All offers, documents and feed messages are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pricebands.operators.ranges import document_changes, price_documents
from pricebands.plans.offer_jobs import product_price_ranges_job
from pricebands.plans.price_jobs import price_documents_job
from pricebands.plans.repair_jobs import sync_price_documents_job

T0 = dt.datetime(2026, 12, 1)


def test_document_changes(spark):
    def documents(*rows):
        return price_documents(spark.createDataFrame(
            [(p, t, Decimal(low), Decimal(9), "CZ", "CZK") for p, t, low in rows],
            "product_id string, price_type string, min_price decimal(12,2), max_price decimal(12,2),"
            " country_code string, currency_code string"), 7)

    held = documents(("same", "ALL_OFFERS", 1), ("same", "IN_STOCK", 2), ("moved", "ALL_OFFERS", 1),
                     ("gone", "ALL_OFFERS", 1))
    right = documents(("same", "IN_STOCK", 2), ("same", "ALL_OFFERS", 1), ("moved", "ALL_OFFERS", 3),
                      ("new", "ALL_OFFERS", 4), ("silent", "IN_STOCK", 1))
    changes = {r.product_id: (r.action, r.country_code, r.version, [p.min for p in r.prices])
               for r in document_changes(held, right).collect()}
    assert changes == {"moved": ("update", "CZ", 7, [3.0]), "new": ("update", "CZ", 7, [4.0]),
                       "gone": ("delete", "CZ", 7, [])}


def test_held_documents_and_changes_give_the_right_ones(spark, odd_dir):
    def content(docs):
        return {r.product_id: (r.country_code, r.currency_code, tuple(r.prices)) for r in docs.collect()}

    held = content(price_documents_job(spark, odd_dir))
    changes = sync_price_documents_job(spark, odd_dir)
    before = len(held)
    sent = content(changes.where("action = 'update'"))
    gone = {r.product_id for r in changes.where("action = 'delete'").collect()}
    assert all(held.get(p) != doc for p, doc in sent.items()) and gone <= set(held) and before
    held = {p: doc for p, doc in (held | sent).items() if p not in gone}
    assert held == content(price_documents(product_price_ranges_job(spark, odd_dir), 0))
