"""Price events derived from the changes a batch applied.

Every event names a product, a price type and an action (upsert or delete),
with a price, an old price (only on offer updates) and the offer's country
and currency. They are computed from the judged frames of
``pricebands.operators.merge``: only rows a message touched are read. Judged
frames of several batches have a ``batch`` column, which the events keep, as
they do ``cause``, the message behind each event, where a frame names it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.config import ALL_OFFERS, IN_STOCK, IN_STOCK_CERTIFIED, MARKETPLACE
from pricebands.operators.offers import price_types_column, with_certification
from pricebands.schemas import MONEY

CARRIED = ("batch", "cause")
EVENT_COLUMNS = ["id", "type", "action", "product_id", "price", "old_price",
                 "country_code", "currency_code"]


def _events(rows: DataFrame, type_: Column, action: Column, product="product_id", price="price",
            old_price: str | None = None, place: str = "", keep: tuple[str, ...] = ()) -> DataFrame:
    """One event per row; ``place`` prefixes the country and currency columns."""
    def money(name):
        return (F.lit(None) if name is None else F.col(name)).cast(MONEY)

    return rows.select(
        *[c for c in CARRIED if c in rows.columns], *keep, "id", type_.alias("type"),
        action.alias("action"), F.col(product).alias("product_id"), money(price).alias("price"),
        money(old_price).alias("old_price"), F.col(f"{place}country_code").alias("country_code"),
        F.col(f"{place}currency_code").alias("currency_code"))


def _per_stored_type(judged: DataFrame, verdict: str, shops: DataFrame) -> DataFrame:
    """Rows with ``verdict``, once per price type (``_type``) of the stored row."""
    rows = with_certification(judged.where(F.col("offer_verdict") == verdict), "b.shop_id", shops,
                              "_certified")
    types = price_types_column(F.col("b.in_stock"), F.col("b.buyable"), F.col("_certified"))
    return rows.select("*", F.explode(types).alias("_type"))


def offer_insert_events(judged: DataFrame) -> DataFrame:
    """One ALL_OFFERS upsert, carrying the offer's price, per inserted offer."""
    return _events(judged.where(F.col("offer_verdict") == "inserted"), F.lit(ALL_OFFERS),
                   F.lit("upsert"))


def offer_update_events(judged: DataFrame, shops: DataFrame) -> DataFrame:
    """Events of updated offers.

    One upsert per price type of the stored row (its certification taken
    from ``shops`` by the stored shop_id), for the new product at the new
    price with the stored price as old price; when the product changed, a
    delete per type for the stored product at the stored price. Country and
    currency come from the new row.
    """
    rows = _per_stored_type(judged, "updated", shops)
    upserts = _events(rows, F.col("_type"), F.lit("upsert"), old_price="b.price")
    deletes = _events(rows.where(F.col("b.product_id") != F.col("product_id")), F.col("_type"),
                      F.lit("delete"), product="b.product_id", price="b.price")
    return upserts.unionByName(deletes)


def offer_delete_events(judged: DataFrame, shops: DataFrame) -> DataFrame:
    """One delete per price type of each removed offer, at its stored price."""
    return _events(_per_stored_type(judged, "deleted", shops), F.col("_type"), F.lit("delete"),
                   product="b.product_id", price="b.price", place="b.")


def _flips(judged: DataFrame, entity: str, flag: str) -> DataFrame:
    """Rows whose flag changed between set and not set, with the ``_action``
    it means. An offer inserted in the same batch starts with no flag."""
    before = F.when(F.col("offer_verdict") == "inserted", F.lit(False)) \
        .otherwise(F.coalesce(F.col(f"b.{flag}"), F.lit(False)))
    after = F.coalesce(F.col(flag), F.lit(False))
    return (judged.where(F.col(f"{entity}_verdict").isin("updated", "deleted") & (before != after))
            .withColumn("_action", F.when(after, F.lit("upsert")).otherwise(F.lit("delete"))))


def availability_events(judged: DataFrame, shops: DataFrame) -> DataFrame:
    """IN_STOCK (and IN_STOCK_CERTIFIED at certified shops) on a stock flip."""
    flips = with_certification(_flips(judged, "availability", "in_stock"), "shop_id", shops,
                               "_certified")
    types = F.array_compact(F.array(F.lit(IN_STOCK),
                                    F.when(F.col("_certified"), F.lit(IN_STOCK_CERTIFIED))))
    return _events(flips.select("*", F.explode(types).alias("_type")), F.col("_type"),
                   F.col("_action"))


def buyable_events(judged: DataFrame) -> DataFrame:
    """MARKETPLACE events on a buyable flip."""
    return _events(_flips(judged, "buyable", "buyable"), F.lit(MARKETPLACE), F.col("_action"))


def shop_certification_events(shops_judged: DataFrame, offers: DataFrame) -> DataFrame:
    """IN_STOCK_CERTIFIED events for the in-stock offers of shops whose
    certification flipped (a new shop starts uncertified, a deleted shop
    ends uncertified).

    ``offers`` is the table before the batch or, for several batches, its
    versions: the one left by the batch before the flip counts. A hot shop
    that flips yields events for all its offers, so this join is left to
    adaptive execution, which splits the hot shop's partition.
    """
    before = F.coalesce(F.col("b.certified"), F.lit(False))
    after = F.col("present") & F.coalesce(F.col("certified"), F.lit(False))
    flipped = shops_judged.where(F.col("touched") & (before != after)).select(
        *[c for c in CARRIED if c in shops_judged.columns], F.col("id").alias("_shop"),
        F.when(after, F.lit("upsert")).otherwise(F.lit("delete")).alias("_action"))
    match = F.col("shop_id") == F.col("_shop")
    if "since" in offers.columns:
        match = match & (F.col("since") < F.col("batch")) & (F.col("batch") <= F.col("until"))
    rows = offers.where(F.col("in_stock")).join(flipped, match)
    return _events(rows, F.lit(IN_STOCK_CERTIFIED), F.col("_action"), keep=("shop_id",))
