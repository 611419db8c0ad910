"""Offers mended from all messages that were kept.

Messages that arrive out of order leave two kinds of faults. An offer is deleted,
and an older message that comes later inserts it again. Or a flag arrives before
its offer, finds nothing to set, and is never sent again. Both show when each
offer is compared with the newest of all its messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricebands.config import AVAILABILITY, BUYABLE, FLAG_NEVER_RECEIVED, OFFER
from pricebands.operators.merge import FLAG_COLUMNS
from pricebands.schemas import OFFER_COLUMNS


def newest_messages(messages: DataFrame) -> DataFrame:
    """(id, newest_offer, newest_availability, newest_buyable): the newest usable message of each kind.

    ``messages`` are decoded and marked as denied or not. The greatest version
    counts, then the last to arrive. An upsert is usable only if it is valid.
    """
    deletes = F.col("action") == "delete"
    flag = {OFFER: F.lit(None).cast("boolean"), AVAILABILITY: F.col("in_stock"), BUYABLE: F.col("buyable")}
    newest = [F.max(F.when(F.col("entity") == entity, F.struct(
        "version", "seq", deletes.alias("deletes"), F.when(~deletes, value).alias("flag")))).alias(f"newest_{entity}")
        for entity, value in flag.items()]
    usable = F.col("reason").isNull() & ~F.col("denied") & (deletes | F.col("valid"))
    return messages.where(F.col("entity").isin(*flag) & usable).groupBy("id").agg(*newest)


def judge_repairs(offers: DataFrame, newest: DataFrame) -> DataFrame:
    """Every offer with what its newest messages change about it.

    The result has the form of the judged frames of ``pricebands.operators.merge``,
    so price events follow from it as from any batch.
    """
    rows = offers.select("id", F.struct(*OFFER_COLUMNS).alias("b"), *[c for c in OFFER_COLUMNS if c != "id"])
    joined = rows.join(newest, "id", "left")
    removed = F.coalesce(F.col("newest_offer.deletes") & (F.col("newest_offer.version") >= F.col("version")), F.lit(False))
    out = joined.withColumn("present", ~removed).withColumns(
        {"offer_verdict": F.when(~F.col("present"), F.lit("deleted")), "offer_seq": F.col("newest_offer.seq")})
    for entity, (flag, version) in FLAG_COLUMNS.items():
        missing = F.col("present") & (F.col(version) == FLAG_NEVER_RECEIVED)
        found = missing & (F.col(f"newest_{entity}.version") > FLAG_NEVER_RECEIVED)
        out = out.withColumns({f"{entity}_verdict": F.when(found, F.lit("updated")),
                               f"{entity}_seq": F.col(f"newest_{entity}.seq"),
                               flag: F.when(found, F.col(f"newest_{entity}.flag")).otherwise(F.col(flag)),
                               version: F.when(found, F.col(f"newest_{entity}.version")).otherwise(F.col(version))})
    verdicts = [F.col(f"{e}_verdict") for e in (OFFER, AVAILABILITY, BUYABLE)]
    return out.withColumn("touched", F.coalesce(*verdicts).isNotNull())


def repair_list(judged: DataFrame) -> DataFrame:
    """(id, change, version, flag): one row for each change of ``judge_repairs``."""
    def change(entity: str, name: str):
        return F.when(F.col(f"{entity}_verdict").isNotNull(), F.struct(
            F.lit(name).alias("change"), F.col(f"newest_{entity}.version").alias("version"),
            F.col(f"newest_{entity}.flag").alias("flag")))

    changes = F.array_compact(F.array(change(OFFER, "removed"), change(AVAILABILITY, AVAILABILITY),
                                      change(BUYABLE, BUYABLE)))
    return judged.where("touched").select("id", F.inline(changes))
