"""One batch of change messages applied to the shops and offers tables.

Order within a batch: decode every message and drop denied countries; keep
one message per (entity, id), the highest (version, seq); then apply the
stages shop, offer, availability, buyable, each judged against the tables
the previous stage left. Every intermediate that is read more than once is
written to the run's workspace, so a lost executor recomputes at most one
step and the lineage of the next batch starts from files.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.config import AVAILABILITY, BUYABLE, ENTITIES, OFFER, SHOP, STAGE_ORDER
from pricebands.operators import events as ev
from pricebands.operators.decode import compact_changes, decode_messages, deny_column
from pricebands.operators.merge import judge_offers, judge_shops
from pricebands.operators.offers import offers_with_shop
from pricebands.operators.replay import fold_offers, fold_shops
from pricebands.schemas import OFFER_COLUMNS, SHOP_COLUMNS
from pricebands.sources.tables import Workspace

VERDICT_COLUMNS = {SHOP: "verdict", OFFER: "offer_verdict",
                   AVAILABILITY: "availability_verdict", BUYABLE: "buyable_verdict"}
SEQ_COLUMNS = {SHOP: "seq", OFFER: "offer_seq",
               AVAILABILITY: "availability_seq", BUYABLE: "buyable_seq"}

CDC_EVENT_COLUMNS = ["stage", "product_id", "type", "action", "price", "old_price",
                     "country_code", "currency_code"]


def decode_batch(raw: DataFrame, deny=None) -> DataFrame:
    """Decoded messages with a ``denied`` flag; only rejected ones keep their body."""
    decoded = decode_messages(raw, keep_rejected=True)
    return decoded.withColumn("denied", F.col("reason").isNull() & deny_column(deny))


def rejected(messages: DataFrame, winners: DataFrame) -> DataFrame:
    """Malformed messages, and winners whose payload fails its checks."""
    columns = ["entity", "seq", "reason", "body"]
    return (messages.where(F.col("reason").isNotNull()).select(columns)
            .unionByName(winners.where(~F.col("valid"))
                         .withColumn("reason", F.lit("bad_payload")).select(columns)))


def winners_of(messages: DataFrame, order: tuple[str, str] = ("version", "seq")) -> DataFrame:
    """The message kept for each (entity, id) among the well-formed, allowed ones."""
    kept = messages.where(F.col("reason").isNull() & ~F.col("denied")).drop("denied")
    return compact_changes(kept, order=order)


def apply_batches(ws: Workspace, messages: DataFrame, times: DataFrame, shops: DataFrame,
                  offers: DataFrame, name: str = "", ttl: dt.timedelta | None = None
                  ) -> tuple[DataFrame, DataFrame]:
    """Apply decoded messages of several batches in one pass; the folded shops and offers.

    ``times`` are the ``batch_times`` of the messages. Writes the winning
    messages, the quarantine and the folded tables, each in a folder ``name``.
    """
    allowed = messages.where(F.col("reason").isNull() & ~F.col("denied")).drop("denied")
    winners = ws.write(compact_changes(allowed, batch_keys=("batch",)).join(times, "batch"),
                       f"winners{name}")
    ws.write(rejected(messages, winners), f"quarantine{name}")
    return (ws.write(fold_shops(shops, winners), f"folded_shops{name}"),
            ws.write(fold_offers(offers, winners, ttl), f"folded_offers{name}"))


def latest_received(messages: DataFrame) -> dict[str, dt.datetime]:
    """Greatest received_at per entity (four values, read with one aggregate)."""
    from pricebands.plans.context import from_micros
    rows = messages.groupBy("entity").agg(F.unix_micros(F.max("received_at")).alias("t")).collect()
    return {r["entity"]: from_micros(r["t"]) for r in rows if r["t"] is not None}


@dataclass
class Batch:
    """The written results of one batch."""

    ws: Workspace
    messages: DataFrame
    winners: DataFrame
    shops_judged: DataFrame | None = None
    offers_judged: DataFrame | None = None
    shops_before: DataFrame | None = None
    offers_before: DataFrame | None = None
    stages: tuple[str, ...] = ENTITIES
    extras: dict = field(default_factory=dict)

    @property
    def shops(self) -> DataFrame:
        if self.shops_judged is None:
            return self.shops_before
        return self.shops_judged.where("present").select(SHOP_COLUMNS)

    @property
    def offers(self) -> DataFrame:
        if self.offers_judged is None:
            return self.offers_before
        return self.offers_judged.where("present").select(OFFER_COLUMNS)

    def offers_with_certification(self) -> DataFrame:
        return offers_with_shop(self.offers, self.shops).select(*OFFER_COLUMNS, "certified_shop")

    # ----- verdicts per message -------------------------------------------------

    def verdicts(self) -> DataFrame:
        """(entity, id, seq, verdict) of every winning message."""
        parts = []
        if self.shops_judged is not None and SHOP in self.stages:
            parts.append(self.shops_judged.where("touched").select(
                F.lit(SHOP).alias("entity"), "id", F.col("seq"), F.col("verdict")))
        if self.offers_judged is not None:
            for entity in (OFFER, AVAILABILITY, BUYABLE):
                if entity in self.stages:
                    parts.append(self.offers_judged.where(F.col(VERDICT_COLUMNS[entity]).isNotNull())
                                 .select(F.lit(entity).alias("entity"), "id",
                                         F.col(SEQ_COLUMNS[entity]).alias("seq"),
                                         F.col(VERDICT_COLUMNS[entity]).alias("verdict")))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    def quarantine(self) -> DataFrame:
        """Rejected messages with their reason and body."""
        return rejected(self.messages, self.winners)

    def counts(self) -> DataFrame:
        """Messages per (entity, disposition); every message counted once."""
        m = self.messages
        early = (m.groupBy("entity").agg(
            F.count_if(F.col("reason").isNotNull()).alias("malformed"),
            F.count_if(F.col("denied")).alias("denied"),
            F.count_if(F.col("reason").isNull() & ~F.col("denied")).alias("allowed")))
        winners = self.winners.groupBy("entity").agg(F.count("*").alias("winners"))
        early = early.join(winners, "entity", "left").select(
            "entity", "malformed", "denied",
            (F.col("allowed") - F.coalesce(F.col("winners"), F.lit(0))).alias("superseded"))
        stacked = early.select("entity", F.expr(
            "stack(3, 'malformed', malformed, 'denied', denied, 'superseded', superseded)"
            " AS (disposition, messages)"))
        verdict = (self.verdicts().groupBy("entity", F.col("verdict").alias("disposition"))
                   .agg(F.count("*").alias("messages")))
        return (stacked.unionByName(verdict).where(F.col("messages") > 0)
                .select("entity", "disposition", F.col("messages").cast("bigint")))

    # ----- events ---------------------------------------------------------------

    def stage_events(self) -> DataFrame:
        """Events of every stage, tagged with the stage, in stage order."""
        return stage_events(self.shops_judged, self.offers_judged, self.offers_before, self.shops,
                            self.stages)


def stage_events(shops_judged: DataFrame | None, offers_judged: DataFrame | None,
                 offers_before: DataFrame, shops: DataFrame,
                 stages: tuple[str, ...] = ENTITIES) -> DataFrame:
    """The price events of the judged frames, tagged with their stage.

    ``shops`` is the table after the shop stage. For several batches at once,
    ``offers_before`` and ``shops`` are the versions of the tables. ``cause``
    tells whether the message behind an event was a delete, and its seq.
    """
    def caused(judged: DataFrame, entity: str) -> DataFrame:
        return judged.withColumn("cause", F.struct(
            F.coalesce(F.col(VERDICT_COLUMNS[entity]) == "deleted", F.lit(False)).alias("deletes"),
            F.col(SEQ_COLUMNS[entity]).alias("message")))

    parts = []
    if shops_judged is not None and SHOP in stages:
        parts.append(ev.shop_certification_events(caused(shops_judged, SHOP), offers_before)
                     .drop("shop_id").withColumn("stage", F.lit(SHOP)))
    if offers_judged is not None:
        touched = offers_judged.where("touched")
        if OFFER in stages:
            j = caused(touched, OFFER)
            offer_events = (ev.offer_insert_events(j)
                            .unionByName(ev.offer_update_events(j, shops))
                            .unionByName(ev.offer_delete_events(j, shops)))
            parts.append(offer_events.withColumn("stage", F.lit(OFFER)))
        if AVAILABILITY in stages:
            parts.append(ev.availability_events(caused(touched, AVAILABILITY), shops)
                         .withColumn("stage", F.lit(AVAILABILITY)))
        if BUYABLE in stages:
            parts.append(ev.buyable_events(caused(touched, BUYABLE))
                         .withColumn("stage", F.lit(BUYABLE)))
    return reduce(DataFrame.unionByName, parts)


def stage_seq(stage: Column) -> Column:
    """An event seq ordered by stage and unique within one batch.

    The stage takes the high bits; the low bits are Spark's partition-and-row
    counter of the frame being written. Across batches, events are ordered
    by their batch column first.
    """
    order = F.create_map(*[x for k, v in STAGE_ORDER.items() for x in (F.lit(k), F.lit(v))])
    return (F.try_element_at(order, stage).cast("bigint") * F.lit(1 << 58)
            + F.monotonically_increasing_id())


def run_batch(ws: Workspace, raw: DataFrame, shops: DataFrame, offers: DataFrame,
              deny=None, as_of: dt.datetime | None = None,
              stages: tuple[str, ...] = ENTITIES, prefix: str = "", resync: bool = False) -> Batch:
    """Apply one batch of raw messages to ``shops`` and ``offers``.

    ``offers`` must hold one row per id (see ``current_offers``). ``as_of``
    stamps inserted and updated rows; by default each entity uses the
    latest received_at of its own messages. Flag stages that run without
    the offer stage are judged against ``offers`` as given. A ``resync`` takes
    the last message of each id to arrive, and writes it if its version is
    accepted, even when nothing differs.
    """
    messages = ws.write(decode_batch(raw.where(F.col("entity").isin(*stages)), deny),
                        f"{prefix}messages")
    winners = ws.write(winners_of(messages, ("seq", "version") if resync else ("version", "seq")),
                       f"{prefix}winners")
    if as_of is None:
        latest = latest_received(messages)
        stamp = {e: latest.get(e) for e in ENTITIES}
    else:
        stamp = {e: as_of for e in ENTITIES}

    def lit_ts(value):
        return F.lit(value) if value is not None else F.lit(None).cast("timestamp")

    batch = Batch(ws, messages, winners, shops_before=shops, offers_before=offers, stages=stages)
    if SHOP in stages:
        batch.shops_judged = ws.write(judge_shops(shops, winners, lit_ts(stamp[SHOP]), resync),
                                      f"{prefix}shops")
    offer_stages = tuple(s for s in (OFFER, AVAILABILITY, BUYABLE) if s in stages)
    if offer_stages:
        judged = judge_offers(offers, winners, lit_ts(stamp[OFFER]), stages=offer_stages, force=resync)
        batch.offers_judged = ws.write(judged, f"{prefix}offers", partition_by="touched")
    return batch
