"""Jobs that bring stored offers and published documents back in line."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.config import AVAILABILITY, BUYABLE, OFFER, SNAPSHOT_END
from pricebands.operators.quality import unpopulated_offers
from pricebands.operators.ranges import document_changes, price_documents, product_price_ranges
from pricebands.operators.repair import judge_repairs, newest_messages, repair_list
from pricebands.plans.context import Tables
from pricebands.plans.ingest import stage_events, stage_seq
from pricebands.plans.stream_jobs import run_feed_stream
from pricebands.schemas import OFFER_COLUMNS
from pricebands.sources.sinks import pack_documents, pack_resend_requests, write_event_log
from pricebands.sources.tables import Workspace


def repair_offers(ws: Workspace, offers: DataFrame, shops: DataFrame, messages: DataFrame) -> DataFrame:
    """Mend ``offers`` from all decoded messages; the list of changes.

    Writes the mended table, the price events of the changes, and requests for
    the flags that no message holds.
    """
    judged = ws.write(judge_repairs(offers, newest_messages(messages)), "judged", partition_by="touched")
    mended = ws.write(judged.where("present").select(OFFER_COLUMNS), "offers")
    events = stage_events(None, judged, offers, shops, (OFFER, AVAILABILITY, BUYABLE))
    write_event_log(events.withColumn("seq", stage_seq(F.col("stage"))), ws.path("price_events"),
                    mode="overwrite")
    ws.write(pack_resend_requests(unpopulated_offers(mended)), "outbox")
    return repair_list(judged)


def repair_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers that late messages brought back, and flags that came before their offer."""
    stream = run_feed_stream(spark, base_dir, with_prices=False)
    ws = Tables(spark, base_dir, "repair_offers").workspace
    return repair_offers(ws, stream.offers(), stream.shops(), stream.messages())


def sync_price_documents_job(spark: SparkSession, base_dir: str, day: dt.date | None = None,
                             as_of: dt.datetime = SNAPSHOT_END) -> DataFrame:
    """Send the documents that differ from the current offers, and the removals."""
    t = Tables(spark, base_dir, "sync_price_documents")
    version = int(as_of.timestamp())
    held = price_documents(t.product_prices.where(F.col("day") == F.lit(day or t.last_day)), version)
    right = price_documents(product_price_ranges(t.current_offers(), t.shops), version)
    changes = t.workspace.write(document_changes(held, right), "documents")
    t.workspace.write(pack_documents(changes), "outbox")
    return changes
