"""Decoding, the version gate and merges over small made-up feeds."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal

from pyspark.sql import functions as F

from pricebands.operators.decode import decode_messages
from pricebands.plans.ingest import run_batch
from pricebands.schemas import OFFERS, SHOPS
from pricebands.session import new_run_dir
from pricebands.sources.tables import Workspace

T0 = dt.datetime(2026, 12, 1, 1, 0)
FEED = "entity string, seq bigint, received_at timestamp, body string"


def uid(n: int) -> str:
    return f"00000000-0000-0000-0000-{n:012d}"


def offer_msg(n, version, price="249.9", product=1, action="update", **extra):
    body = {"action": action, "version": version, "id": uid(n), "productId": uid(product),
            "shopId": uid(500), "legacy": {"countryCode": "CZ"},
            "prices": [{"type": "discount", "amount": "1.00", "currencyCode": "CZK"},
                       {"type": "regular", "amount": price, "currencyCode": "CZK"}]}
    body.update(extra)
    return json.dumps(body)


def shop_msg(n, version, certified, country="CZ", action="update"):
    return json.dumps({"action": action, "version": version,
                       "shop": {"id": uid(n), "legacy": {"countryCode": country},
                                "state": {"verified": True, "paying": None, "enabled": True},
                                "certificate": {"enabled": certified}}})


def stock_msg(n, version, state="IN_STOCK", action="update"):
    body = {"action": action, "version": version, "offerId": uid(n)}
    if action != "delete":
        body["availability"] = {"legacy": {"countryCode": "CZ"}, "stockInfo": state}
    return json.dumps(body)


def feed(spark, rows):
    return spark.createDataFrame([(e, i, T0 + dt.timedelta(seconds=i), b)
                                  for i, (e, b) in enumerate(rows)], FEED)


def stored_offer(n, version=2, price="1.00", in_stock=None, av=-1):
    return (uid(n), uid(1), uid(500), "CZ", "CZK", Decimal(price), version, in_stock, av,
            None, -1, T0 - dt.timedelta(days=3), T0 - dt.timedelta(days=3))


def test_prices_round_half_up_and_must_fit(spark):
    # Made-up amounts around half a cent and around the largest price.
    amounts = {"10.005": "10.01", "10.00499": "10.00", "9999999999.994": "9999999999.99",
               "9999999999.995": None}
    raw = feed(spark, [("offer", offer_msg(k, 3, amount)) for k, amount in enumerate(amounts)])
    out = {r["seq"]: r for r in decode_messages(raw).collect()}
    for k, price in enumerate(amounts.values()):
        assert out[k]["valid"] == (price is not None)
        assert price is None or out[k]["price"] == Decimal(price)


def test_envelope_clauses(spark):
    # Made-up messages, most of them deliberately broken.
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    good = stock_msg(5, 4, action="delete")
    cases = [(good, None), (good + " garbage", "not_json"), (good + good, "not_json"),
             (good[:-1] + ', "note": 1, "note": 2}', None), (good[:20], "not_json"), ("", "not_json"),
             ("[]", "not_object"), (good.replace(uid(5), uid(5) + "\\n"), "bad_id"),
             ('{"action": "delete", "version": 3.0, "offerId": "%s"}' % uid(5), "bad_version"),
             ('{"action": "delete", "version": 30.0, "offerId": "%s"}' % uid(5), "bad_version")]
    raw = feed(spark, [("availability", body) for body, _ in cases])
    out = {r["seq"]: r["reason"] for r in decode_messages(raw).collect()}
    assert [out[k] for k in range(len(cases))] == [reason for _, reason in cases]


def _batch(spark, rows, offers=(), shops=()):
    ws = Workspace(spark, new_run_dir(spark, "test_ingest"))
    return run_batch(ws, feed(spark, rows), spark.createDataFrame(list(shops), SHOPS),
                     spark.createDataFrame(list(offers), OFFERS), as_of=T0)


def test_version_gate_for_flags(spark):
    stored = [stored_offer(n, in_stock=False, av=2) for n in range(1, 6)]
    batch = _batch(spark, [("availability", stock_msg(1, 1)), ("availability", stock_msg(2, 2)),
                           ("availability", stock_msg(3, 3)),
                           ("availability", stock_msg(4, 3, state="OUT_OF_STOCK")),
                           ("availability", stock_msg(99, 3)),
                           ("availability", stock_msg(5, 3, action="delete"))], offers=stored)
    verdicts = {r["id"][-2:].lstrip("0"): r["verdict"] for r in batch.verdicts().collect()}
    assert verdicts["1"] == "stale" and verdicts["2"] == "updated" and verdicts["3"] == "updated"
    assert verdicts["4"] == "noop" and verdicts["99"] == "orphan" and verdicts["5"] == "deleted"
    rows = {r["id"][-1]: r for r in batch.offers.collect()}
    assert rows["5"]["in_stock"] is None and rows["5"]["availability_version"] == 3
    assert rows["1"]["in_stock"] is False and rows["2"]["in_stock"] is True


def test_flags_and_offer_versions_are_independent(spark):
    batch = _batch(spark, [("offer", offer_msg(1, 1, "10.00")), ("availability", stock_msg(1, 2))])
    batch2 = run_batch(batch.ws, feed(spark, [("offer", offer_msg(1, 3, "123.45"))]),
                       batch.shops, batch.offers, as_of=T0, prefix="second/")
    row = batch2.offers.collect()[0]
    assert (row["version"], row["price"], row["in_stock"], row["availability_version"]) == (
        3, Decimal("123.45"), True, 2)


def test_offer_without_product_leaves_stored_row(spark):
    batch = _batch(spark, [("offer", offer_msg(1, 3, productId=""))],
                   offers=[stored_offer(1, version=2)])
    row = batch.offers.collect()[0]
    assert row["version"] == 2 and row["price"] == Decimal("1.00")


def test_highest_version_wins_compaction_and_events_follow(spark):
    batch = _batch(spark, [("offer", offer_msg(1, 5, "7.00")), ("offer", offer_msg(1, 4, "8.00")),
                           ("shop", shop_msg(500, 1, True))])
    assert batch.offers.collect()[0]["price"] == Decimal("7.00")
    # An inserted offer announces its product with its own price.
    events = batch.stage_events().collect()
    assert [(e["type"], e["action"], e["price"]) for e in events] == [
        ("ALL_OFFERS", "upsert", Decimal("7.00"))]
    with_cert = batch.offers_with_certification().collect()[0]
    assert with_cert["certified_shop"] is True


def test_certification_gain_emits_events_for_in_stock_offers(spark):
    offers = [stored_offer(1, in_stock=True, av=1), stored_offer(2, in_stock=True, av=1),
              stored_offer(3, in_stock=False, av=1)]
    shops = [(uid(500), "CZ", False, True, True, True, 1, T0, T0)]
    batch = _batch(spark, [("shop", shop_msg(500, 2, True))], offers=offers, shops=shops)
    events = batch.stage_events().where(F.col("stage") == "shop").collect()
    assert sorted((e["type"], e["action"]) for e in events) == [
        ("IN_STOCK_CERTIFIED", "upsert")] * 2


def test_resync_writes_the_last_message_even_when_nothing_differs(spark):
    stored = [stored_offer(n, version=5, price="249.90") for n in (1, 2, 3)]
    rows = [("offer", offer_msg(1, 9)),   # overtaken by a later, older message
            ("offer", offer_msg(1, 6)),   # nothing differs, but the version is new
            ("offer", offer_msg(2, 4)),   # stale
            ("availability", stock_msg(3, 8)), ("availability", stock_msg(3, 9))]
    ws = Workspace(spark, new_run_dir(spark, "test_resync"))
    shops = spark.createDataFrame([], SHOPS)

    def applied(resync):
        batch = run_batch(ws, feed(spark, rows), shops, spark.createDataFrame(stored, OFFERS),
                          as_of=T0, prefix=f"{resync}/", resync=resync)
        return {r.id: r for r in batch.offers.collect()}

    forced = applied(True)
    assert [forced[uid(n)].version for n in (1, 2, 3)] == [6, 5, 5]
    assert forced[uid(1)].updated_at == T0 and forced[uid(2)].updated_at < T0
    assert (forced[uid(3)].in_stock, forced[uid(3)].availability_version) == (True, 9)
    assert applied(False)[uid(1)].version == 5


def test_filters_on_decoded_columns_do_not_repeat_the_decoding(spark, capsys):
    decoded = decode_messages(feed(spark, [("offer", offer_msg(1, 1)), ("buyable", "no json")]))

    def steps(df) -> int:
        df.explain()
        return capsys.readouterr().out.count("variant_get(")

    upserts = decoded.where("reason is null and action != 'delete' and valid").select("seq", "valid")
    assert [tuple(row) for row in upserts.collect()] == [(0, True)]
    assert 0 < steps(upserts) <= steps(decoded)
