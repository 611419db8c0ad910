"""Outbound messages and the JSON price event log.

Messages are packed into bounded chunks without a global sort: rows are
spread over shards by a hash of their id, numbered within their shard, and
cut every ``size`` rows. Each shard may end in one short message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricebands.config import DOCUMENTS_PER_MESSAGE, IDS_PER_RESEND_REQUEST
from pricebands.schemas import PRICE_EVENTS

# Microsecond timestamps in the JSON log, so a round trip loses nothing.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _chunked(rows: DataFrame, group: list[str], order: str, size: int, shards: int) -> DataFrame:
    shard = F.pmod(F.xxhash64(F.col(order)), F.lit(shards))
    numbered = rows.withColumn("_shard", shard)
    position = F.row_number().over(Window.partitionBy(*group, "_shard").orderBy(order))
    return numbered.withColumn("_chunk", F.floor((position - 1) / F.lit(size)))


def _shards(spark: SparkSession, shards: int | None) -> int:
    return shards or int(spark.conf.get("spark.sql.shuffle.partitions"))


def pack_documents(docs: DataFrame, size: int = DOCUMENTS_PER_MESSAGE,
                   shards: int | None = None) -> DataFrame:
    """JSON array messages of at most ``size`` price documents.

    Keys are snake_case and price_drop is written as null, never omitted.
    Returns (routing_key, payload, documents).
    """
    doc = F.struct("product_id", "currency_code", "country_code", "prices", "version", "action")
    chunks = _chunked(docs.withColumn("_doc", doc), [], "product_id", size,
                      _shards(docs.sparkSession, shards))
    return (chunks.groupBy("_shard", "_chunk")
            .agg(F.to_json(F.collect_list("_doc"), {"ignoreNullFields": "false"}).alias("payload"),
                 F.count("*").cast("int").alias("documents"))
            .select(F.lit("product_price").alias("routing_key"), "payload", "documents"))


def pack_resend_requests(ids: DataFrame, size: int = IDS_PER_RESEND_REQUEST,
                         shards: int | None = None, by: tuple[str, ...] = ()) -> DataFrame:
    """Resend requests of at most ``size`` sorted offer ids per entity.

    ``ids`` has (entity, id) and the columns of ``by``, which a message never
    mixes and the result keeps. Returns (entity, ids, size, routing_key,
    message) where message is the JSON body ``{"ids": [...], "entity": e}``.
    """
    chunks = _chunked(ids.select(*by, "entity", "id"), [*by, "entity"], "id", size,
                      _shards(ids.sparkSession, shards))
    packed = (chunks.groupBy(*by, "entity", "_shard", "_chunk")
              .agg(F.sort_array(F.collect_list("id")).alias("ids")))
    return packed.select(
        *by, "entity", "ids", F.size("ids").alias("size"),
        F.concat(F.lit("republish."), F.col("entity")).alias("routing_key"),
        F.to_json(F.struct("ids", "entity")).alias("message"))


def write_event_log(events: DataFrame, path: str, mode: str = "append") -> None:
    """Write price events as JSON lines with microsecond timestamps."""
    (events.write.mode(mode).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
     .option("ignoreNullFields", "false").json(path))


def read_event_log(spark: SparkSession, path: str, schema=PRICE_EVENTS) -> DataFrame:
    """Read a JSON event log back with its explicit schema."""
    return spark.read.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path)


def stream_event_log(spark: SparkSession, path: str, schema=PRICE_EVENTS,
                     files_per_trigger: int = 100) -> DataFrame:
    """Read a JSON event log as a stream, a bounded number of files per batch."""
    return (spark.readStream.schema(schema).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .option("maxFilesPerTrigger", files_per_trigger).json(path))
