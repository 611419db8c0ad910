"""Batch jobs that repair missing offer flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricebands.config import POPULATION_TTL_HOURS, SNAPSHOT_END
from pricebands.operators import quality
from pricebands.operators.offers import CURRENT_OFFERS_SQL
from pricebands.plans.context import Tables
from pricebands.schemas import OFFER_COLUMNS
from pricebands.sources.sinks import pack_resend_requests


def unpopulated_offers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Offers whose availability or buyable flag was never received."""
    t = Tables(spark, base_dir, "unpopulated_offers")
    return quality.unpopulated_offers(t.current_offers())


def expire_unpopulated_job(spark: SparkSession, base_dir: str, as_of: dt.datetime = SNAPSHOT_END,
                           ttl: dt.timedelta = dt.timedelta(hours=POPULATION_TTL_HOURS)) -> DataFrame:
    """Give up on flags never received for offers older than the time to live."""
    t = Tables(spark, base_dir, "expire_unpopulated")
    marked = t.workspace.write(quality.expire_unpopulated(t.current_offers(), as_of, ttl), "marked")
    t.workspace.write(marked.select(OFFER_COLUMNS), "offers")
    return marked.where("expired_now").select("id", "availability_version", "buyable_version")


def resend_request_sink_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pack the ids of offers missing a flag into resend requests."""
    t = Tables(spark, base_dir, "resend_request_sink")
    missing = quality.unpopulated_offers(t.current_offers())
    outbox = t.workspace.write(pack_resend_requests(missing), "outbox")
    return outbox.select("entity", "ids", "size")


def population_job(spark: SparkSession, base_dir: str, as_of: dt.datetime = SNAPSHOT_END,
                   ttl: dt.timedelta = dt.timedelta(hours=POPULATION_TTL_HOURS)) -> DataFrame:
    """Request missing flags again and give up on the expired ones.

    Works on one snapshot: every listed offer is requested once more, even
    the ones expiring in this run. Writes the offers with expired flag
    versions set to 0, the resend requests, and counts per entity.
    """
    t = Tables(spark, base_dir, "population_job")
    offers = t.workspace.write(t.current_offers(), "snapshot")
    missing = quality.unpopulated_offers(offers)
    expired_at = F.lit(as_of - ttl)
    listed = t.workspace.write(missing.select("entity", "id",
                                              (F.col("created_at") < expired_at).alias("expired")),
                               "listed")
    t.workspace.write(pack_resend_requests(listed), "outbox")
    t.workspace.write(quality.expire_unpopulated(offers, as_of, ttl).select(OFFER_COLUMNS), "offers")
    t.workspace.write(listed.groupBy("entity").agg(F.count("*").alias("requested"),
                                                   F.count_if("expired").alias("expired")), "report")
    return listed


# DuckDB statements of the jobs above, over views named after the tables.
UNPOPULATED_OFFERS_SQL = f"""
WITH cur AS ({CURRENT_OFFERS_SQL})
SELECT 'availability' AS entity, id, created_at FROM cur WHERE availability_version = -1
UNION ALL
SELECT 'buyable', id, created_at FROM cur WHERE buyable_version = -1
"""

EXPIRE_UNPOPULATED_SQL = f"""
WITH cur AS ({CURRENT_OFFERS_SQL}),
lim AS (SELECT CAST((SELECT max(day) FROM product_prices) + 1 AS TIMESTAMPTZ)
               - INTERVAL 6 HOUR AS t)
SELECT id,
       CASE WHEN availability_version = -1 THEN 0 ELSE availability_version END
           AS availability_version,
       CASE WHEN buyable_version = -1 THEN 0 ELSE buyable_version END AS buyable_version
FROM cur, lim
WHERE created_at < lim.t AND (availability_version = -1 OR buyable_version = -1)
"""

POPULATION_JOB_SQL = f"""
WITH u AS ({UNPOPULATED_OFFERS_SQL}),
lim AS (SELECT CAST((SELECT max(day) FROM product_prices) + 1 AS TIMESTAMPTZ)
               - INTERVAL 6 HOUR AS t)
SELECT entity, id, created_at < lim.t AS expired FROM u, lim
"""
