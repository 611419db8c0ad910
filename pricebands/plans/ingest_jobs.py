"""Batch jobs over the four change feeds.

Each job reads the raw feeds and the stored tables from one folder and runs
one step, or the whole batch, of the ingest pipeline.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.config import AVAILABILITY, BUYABLE, ENTITIES, FLAG_NEVER_RECEIVED, OFFER, SHOP
from pricebands.operators import events as ev
from pricebands.operators.decode import decode_messages, split_actions
from pricebands.plans.context import Tables
from pricebands.plans.ingest import (CDC_EVENT_COLUMNS, Batch, decode_batch, rejected, run_batch,
                                     stage_seq, winners_of)
from pricebands.schemas import OFFER_COLUMNS, SHOP_COLUMNS
from pricebands.sources.feeds import read_feeds
from pricebands.sources.sinks import write_event_log

EVENT_OUT = ["id", "type", "action", "product_id", "price", "old_price", "country_code",
             "currency_code"]


def _batch(spark: SparkSession, base_dir: str, job: str, stages=ENTITIES, deny=None,
           as_of: dt.datetime | None = None,
           resync: bool = False) -> tuple[Tables, Batch, DataFrame]:
    t = Tables(spark, base_dir, job)
    raw = read_feeds(spark, base_dir, entities=stages)
    batch = run_batch(t.workspace, raw, t.shops, t.current_offers(), deny=deny, as_of=as_of,
                      stages=stages, resync=resync)
    return t, batch, raw


def _finish(t: Tables, batch: Batch, raw: DataFrame) -> None:
    """Write the batch's side outputs: quarantine, counts and the event log."""
    t.workspace.write(batch.quarantine(), "quarantine")
    t.workspace.write(batch.counts(), "counts")
    events = batch.stage_events().withColumn("seq", stage_seq(F.col("stage")))
    write_event_log(events.withColumn("price", F.col("price").cast("double"))
                    .withColumn("old_price", F.col("old_price").cast("double")),
                    t.workspace.path("price_events"), mode="overwrite")


# ----- the feeds and their decoding ---------------------------------------------

def change_feed_source_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four raw feeds as one frame (entity, seq, received_at, body)."""
    return read_feeds(spark, base_dir)


def decode_envelopes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Action, version, id and country of every message, or why it is malformed."""
    decoded = decode_messages(read_feeds(spark, base_dir))
    return decoded.select("entity", "seq", "action", "version", "id", "country_code", "reason")


def _decoded(spark: SparkSession, base_dir: str, deny=None) -> DataFrame:
    return decode_batch(read_feeds(spark, base_dir), deny)


def country_denylist_job(spark: SparkSession, base_dir: str, deny=None) -> DataFrame:
    """Well-formed messages that pass their entity's country deny list."""
    d = _decoded(spark, base_dir, deny)
    return d.where(F.col("reason").isNull() & ~F.col("denied")).select("entity", "seq")


def compact_changes_job(spark: SparkSession, base_dir: str, deny=None) -> DataFrame:
    """The winning message of each (entity, id)."""
    return winners_of(_decoded(spark, base_dir, deny)).select("entity", "id", "seq", "action", "version")


def split_actions_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delete or upsert path of every well-formed message."""
    return split_actions(decode_messages(read_feeds(spark, base_dir)))


def _upserts(spark: SparkSession, base_dir: str) -> DataFrame:
    d = decode_messages(read_feeds(spark, base_dir))
    return d.where(F.col("reason").isNull() & (F.col("action") != "delete"))


def validate_payloads_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether each well-formed upsert's payload matches its entity's schema."""
    return _upserts(spark, base_dir).select("entity", "seq", "valid")


def filter_matched_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid offer upserts, kept when they name a product."""
    return (_upserts(spark, base_dir).where((F.col("entity") == OFFER) & F.col("valid"))
            .select("seq", "kept"))


def filter_active_shops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid shop upserts, kept when one of their flags is true."""
    return (_upserts(spark, base_dir).where((F.col("entity") == SHOP) & F.col("valid"))
            .select("seq", "kept"))


def normalize_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept offer upserts as offer rows priced by their first regular price."""
    rows = _upserts(spark, base_dir).where((F.col("entity") == OFFER) & F.col("valid") & F.col("kept"))
    return rows.select("seq", "id", "version", "country_code", "product_id", "shop_id", "price",
                       "currency_code", F.lit(None).cast("boolean").alias("in_stock"),
                       F.lit(FLAG_NEVER_RECEIVED).cast("bigint").alias("availability_version"),
                       F.lit(None).cast("boolean").alias("buyable"),
                       F.lit(FLAG_NEVER_RECEIVED).cast("bigint").alias("buyable_version"))


def normalize_shops_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Kept shop upserts as shop rows, null flags read as false."""
    rows = _upserts(spark, base_dir).where((F.col("entity") == SHOP) & F.col("valid") & F.col("kept"))
    return rows.select("seq", "id", "version", "country_code", "certified", "verified",
                       "paying", "enabled")


def normalize_availability_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid availability upserts as (id, version, country, in_stock)."""
    rows = _upserts(spark, base_dir).where((F.col("entity") == AVAILABILITY) & F.col("valid"))
    return rows.select("seq", "id", "version", "country_code", "in_stock")


def normalize_buyable_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valid buyable upserts as (id, version, country, buyable)."""
    rows = _upserts(spark, base_dir).where((F.col("entity") == BUYABLE) & F.col("valid"))
    return rows.select("seq", "id", "version", "country_code", "buyable")


# ----- verdicts and merges, each feed judged alone against the stored tables ----

def _judged_alone(spark: SparkSession, base_dir: str, job: str,
                  as_of: dt.datetime | None = None) -> tuple[Tables, Batch, Batch]:
    """Offer and shop feeds judged on their own, and both flag feeds judged
    against the stored offers (flag stages are independent of each other)."""
    t = Tables(spark, base_dir, job)
    raw = read_feeds(spark, base_dir)
    main = run_batch(t.workspace, raw, t.shops, t.current_offers(), as_of=as_of,
                     stages=(SHOP, OFFER), prefix="main_")
    flags = run_batch(t.workspace, raw, t.shops, t.current_offers(), as_of=as_of,
                      stages=(AVAILABILITY, BUYABLE), prefix="flags_")
    return t, main, flags


def detect_changes_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of each winning message against the stored tables."""
    _, main, flags = _judged_alone(spark, base_dir, "detect_changes")
    verdicts = main.verdicts().unionByName(flags.verdicts())
    # Verdicts name what the message asks for; the merge records what it did.
    asked = F.create_map(F.lit("inserted"), F.lit("insert"), F.lit("updated"), F.lit("update"),
                         F.lit("deleted"), F.lit("delete"))
    verdict = F.coalesce(F.try_element_at(asked, F.col("verdict")), F.col("verdict"))
    return verdicts.where(~F.col("verdict").isin("invalid", "filtered")).select(
        "entity", "id", "seq", verdict.alias("verdict"))


def merge_offers_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Offer rows inserted or updated by the offer feed, after the merge."""
    _, batch, _ = _batch(spark, base_dir, "merge_offers", stages=(OFFER,), as_of=as_of)
    return (batch.offers_judged.where(F.col("offer_verdict").isin("inserted", "updated"))
            .select(OFFER_COLUMNS))


def merge_shops_job(spark: SparkSession, base_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Shop rows inserted or updated by the shop feed, after the merge."""
    _, batch, _ = _batch(spark, base_dir, "merge_shops", stages=(SHOP,), as_of=as_of)
    return batch.shops_judged.where(F.col("verdict").isin("inserted", "updated")).select(SHOP_COLUMNS)


def versioned_delete_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers and shops removed by delete messages, with their stored version."""
    _, main, _ = _judged_alone(spark, base_dir, "versioned_delete")
    shops = main.shops_judged.where(F.col("verdict") == "deleted").select(
        F.lit(SHOP).alias("entity"), "id", F.col("b.version").alias("stored_version"))
    offers = main.offers_judged.where(F.col("offer_verdict") == "deleted").select(
        F.lit(OFFER).alias("entity"), "id", F.col("b.version").alias("stored_version"))
    return shops.unionByName(offers)


def merge_offer_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags written on existing offers by flag upserts."""
    _, _, flags = _judged_alone(spark, base_dir, "merge_offer_flags")
    j = flags.offers_judged
    avail = j.where(F.col("availability_verdict") == "updated").select(
        F.lit(AVAILABILITY).alias("entity"), "id", F.col("in_stock").alias("flag"),
        F.col("availability_version").alias("flag_version"))
    buy = j.where(F.col("buyable_verdict") == "updated").select(
        F.lit(BUYABLE).alias("entity"), "id", F.col("buyable").alias("flag"),
        F.col("buyable_version").alias("flag_version"))
    return avail.unionByName(buy)


def clear_offer_flags_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flags cleared on existing offers by flag deletes."""
    _, _, flags = _judged_alone(spark, base_dir, "clear_offer_flags")
    j = flags.offers_judged
    avail = j.where(F.col("availability_verdict") == "deleted").select(
        F.lit(AVAILABILITY).alias("entity"), "id", F.col("availability_version").alias("flag_version"))
    buy = j.where(F.col("buyable_verdict") == "deleted").select(
        F.lit(BUYABLE).alias("entity"), "id", F.col("buyable_version").alias("flag_version"))
    return avail.unionByName(buy)


# ----- whole ingest batches ---------------------------------------------------------

def shop_ingest_job(spark: SparkSession, base_dir: str, deny=None,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """Apply the shop feed to the shops table; returns the new shops table."""
    t, batch, raw = _batch(spark, base_dir, "shop_ingest", stages=(SHOP,), deny=deny, as_of=as_of)
    _finish(t, batch, raw)
    return batch.shops


def offer_ingest_job(spark: SparkSession, base_dir: str, deny=None,
                     as_of: dt.datetime | None = None) -> DataFrame:
    """Apply the offer feed to the offers table; returns the new offers table."""
    t, batch, raw = _batch(spark, base_dir, "offer_ingest", stages=(OFFER,), deny=deny, as_of=as_of)
    _finish(t, batch, raw)
    return batch.offers


def availability_ingest_job(spark: SparkSession, base_dir: str, deny=None) -> DataFrame:
    """Apply the availability feed to the in-stock flags of the stored offers."""
    t, batch, raw = _batch(spark, base_dir, "availability_ingest", stages=(AVAILABILITY,), deny=deny)
    _finish(t, batch, raw)
    return batch.offers


def buyable_ingest_job(spark: SparkSession, base_dir: str, deny=None) -> DataFrame:
    """Apply the buyable feed to the buyable flags of the stored offers."""
    t, batch, raw = _batch(spark, base_dir, "buyable_ingest", stages=(BUYABLE,), deny=deny)
    _finish(t, batch, raw)
    return batch.offers


def entity_cdc_job(spark: SparkSession, base_dir: str, deny=None) -> DataFrame:
    """Apply all four feeds as one batch; the final offers with certification."""
    t, batch, raw = _batch(spark, base_dir, "entity_cdc", deny=deny)
    _finish(t, batch, raw)
    return batch.offers_with_certification()


def forced_resync_job(spark: SparkSession, base_dir: str, deny=None,
                      as_of: dt.datetime | None = None) -> DataFrame:
    """Bring shops and offers in line with resent feeds; the final offers.

    The last message received for an id counts, and it is written even when
    only its version is new.
    """
    t, batch, raw = _batch(spark, base_dir, "forced_resync", deny=deny, as_of=as_of, resync=True)
    _finish(t, batch, raw)
    return batch.offers_with_certification()


def cdc_price_events_job(spark: SparkSession, base_dir: str, deny=None) -> DataFrame:
    """The price events one batch of all four feeds emits, tagged by stage."""
    t, batch, raw = _batch(spark, base_dir, "cdc_price_events", deny=deny)
    _finish(t, batch, raw)
    return batch.stage_events().select(CDC_EVENT_COLUMNS)


def ingest_counts_job(spark: SparkSession, base_dir: str, deny=None) -> DataFrame:
    """Messages per entity and disposition after one batch of all four feeds."""
    t, batch, raw = _batch(spark, base_dir, "ingest_counts", deny=deny)
    return t.workspace.write(batch.counts(), "counts")


def feed_quarantine_job(spark: SparkSession, base_dir: str, deny=None) -> DataFrame:
    """Every message rejected before reaching the tables, with its reason."""
    t = Tables(spark, base_dir, "feed_quarantine")
    messages = t.workspace.write(decode_batch(read_feeds(spark, base_dir), deny), "messages")
    return t.workspace.write(rejected(messages, winners_of(messages)), "quarantine")


# ----- events of single stages ------------------------------------------------------

def offer_insert_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """ALL_OFFERS upserts of the offers the offer feed inserts."""
    _, batch, _ = _batch(spark, base_dir, "offer_insert_events", stages=(OFFER,))
    return ev.offer_insert_events(batch.offers_judged.where("touched")).select(
        "id", "product_id", "type", "action", "price", "old_price", "country_code", "currency_code")


def offer_update_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of the offers the offer feed updates."""
    t, batch, _ = _batch(spark, base_dir, "offer_update_events", stages=(OFFER,))
    return ev.offer_update_events(batch.offers_judged.where("touched"), t.shops).select(
        "id", "type", "action", "product_id", "price", "old_price", "country_code", "currency_code")


def offer_delete_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Delete events of the offers the offer feed removes."""
    t, batch, _ = _batch(spark, base_dir, "offer_delete_events", stages=(OFFER,))
    return ev.offer_delete_events(batch.offers_judged.where("touched"), t.shops).select(
        "id", "type", "product_id", "action", "price", "old_price", "country_code", "currency_code")


def availability_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """In-stock events of the availability feed."""
    t, batch, _ = _batch(spark, base_dir, "availability_events", stages=(AVAILABILITY,))
    return ev.availability_events(batch.offers_judged.where("touched"), t.shops).select(
        "id", "type", "product_id", "action", "price", "old_price", "country_code", "currency_code")


def buyable_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """MARKETPLACE events of the buyable feed."""
    _, batch, _ = _batch(spark, base_dir, "buyable_events", stages=(BUYABLE,))
    return ev.buyable_events(batch.offers_judged.where("touched")).select(
        "id", "type", "product_id", "action", "price", "old_price", "country_code", "currency_code")


def shop_certification_events_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """IN_STOCK_CERTIFIED events of shops whose certification flips."""
    _, batch, _ = _batch(spark, base_dir, "shop_certification_events", stages=(SHOP,))
    return ev.shop_certification_events(batch.shops_judged, batch.offers_before).select(
        "shop_id", "id", "type", "product_id", "action", "price", "old_price", "country_code",
        "currency_code")
