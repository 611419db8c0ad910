"""Version-gated merges of compacted feed messages into shops and offers.

A merge joins the stored table with the winning message of each id (one
shuffle by id), gives every message a verdict and computes the row after the
change. The result, called the judged frame, holds one row per id seen on
either side with:

    id, touched (a message named it), verdict(s), seq(s) of the message(s),
    present (the row exists afterwards), the row's columns afterwards, and
    ``b`` (the stored row before, as a struct).

Verdicts of upserts: invalid, filtered, inserted, orphan, stale, updated,
noop. Verdicts of deletes: deleted, ignored. Equal versions are accepted; a
no-op leaves the stored version as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebands.config import AVAILABILITY, BUYABLE, FLAG_NEVER_RECEIVED, OFFER, SHOP
from pricebands.schemas import OFFER_COLUMNS, OFFERS, SHOP_COLUMNS, SHOPS

SHOP_COMPARED = ["country_code", "certified", "verified", "paying", "enabled"]
OFFER_COMPARED = ["country_code", "product_id", "shop_id", "price", "currency_code"]
FLAG_COLUMNS = {AVAILABILITY: ("in_stock", "availability_version"),
                BUYABLE: ("buyable", "buyable_version")}


MESSAGE_ALIASES = {OFFER: "m", AVAILABILITY: "ma", BUYABLE: "mb"}
MESSAGE_FIELDS = {
    SHOP: ["country_code", "certified", "verified", "paying", "enabled"],
    OFFER: ["country_code", "product_id", "shop_id", "price", "currency_code"],
    AVAILABILITY: ["country_code", "in_stock"],
    BUYABLE: ["country_code", "buyable"],
}


def message_struct(entity: str) -> Column:
    """What a merge needs of one winning message."""
    return F.struct("seq", "action", "version", "valid", "kept", *MESSAGE_FIELDS[entity])


def message_type(entity: str) -> T.StructType:
    stored = {f.name: f.dataType for schema in (SHOPS, OFFERS) for f in schema.fields}
    head = [("seq", T.LongType()), ("action", T.StringType()), ("version", T.LongType()),
            ("valid", T.BooleanType()), ("kept", T.BooleanType())]
    return T.StructType([T.StructField(n, t) for n, t in head]
                        + [T.StructField(c, stored[c]) for c in MESSAGE_FIELDS[entity]])


def messages_of(winners: DataFrame, entity: str, alias: str) -> DataFrame:
    return winners.where(F.col("entity") == entity).select("id", message_struct(entity).alias(alias))


def _differs(pairs: list[tuple[Column, Column]]) -> Column:
    out = F.lit(False)
    for a, b in pairs:
        out = out | ~a.eqNullSafe(b)
    return out


def _upsert_verdict(m: Column, exists: Column, stored_version: Column, differs: Column,
                    unknown: str) -> Column:
    return (F.when(m.isNull(), F.lit(None))
            .when(m["action"] == "delete",
                  F.when(exists & (m["version"] >= stored_version), F.lit("deleted"))
                  .otherwise(F.lit("ignored")))
            .when(~m["valid"], F.lit("invalid"))
            .when(~m["kept"], F.lit("filtered"))
            .when(~exists, F.lit(unknown))
            .when(m["version"] < stored_version, F.lit("stale"))
            .when(differs, F.lit("updated"))
            .otherwise(F.lit("noop"))).cast("string")


def _present(verdict: Column, b: Column) -> Column:
    return (F.coalesce(verdict == "inserted", F.lit(False))
            | (b.isNotNull() & F.coalesce(verdict != "deleted", F.lit(True))))


def shop_verdict(b: Column, m: Column, force: bool = False) -> Column:
    """Verdict of shop message ``m`` against the stored row ``b``."""
    return _upsert_verdict(m, b.isNotNull(), b["version"],
                           F.lit(force) | _differs([(b[c], m[c]) for c in SHOP_COMPARED]), "inserted")


def shop_after(v: Column, b: Column, m: Column, as_of: Column) -> dict[str, Column]:
    """The shop's columns, ``present`` included, after a message with verdict ``v``."""
    ins, written = v == "inserted", v.isin("inserted", "updated")
    return {
        "present": _present(v, b),
        "country_code": F.when(ins, m["country_code"]).otherwise(b["country_code"]),
        **{c: F.when(written, m[c]).otherwise(b[c])
           for c in ("certified", "verified", "paying", "enabled", "version")},
        "created_at": F.when(ins, as_of).otherwise(b["created_at"]),
        "updated_at": F.when(written, as_of).otherwise(b["updated_at"]),
    }


def offer_verdict(b: Column, m: Column, force: bool = False) -> Column:
    """Verdict of offer message ``m`` against the stored row ``b``."""
    differs = (F.lit(force) | _differs([(b[c], m[c]) for c in OFFER_COMPARED])
               | b["in_stock"].isNotNull() | b["buyable"].isNotNull()
               | (b["availability_version"] != FLAG_NEVER_RECEIVED)
               | (b["buyable_version"] != FLAG_NEVER_RECEIVED))
    return _upsert_verdict(m, b.isNotNull(), b["version"], differs, "inserted")


def offer_after(v: Column, b: Column, m: Column, as_of: Column) -> dict[str, Column]:
    """The offer's columns, ``present`` included, after the offer stage."""
    ins, written = v == "inserted", v.isin("inserted", "updated")
    never = F.lit(FLAG_NEVER_RECEIVED).cast("bigint")
    no_flag = F.lit(None).cast("boolean")
    return {
        "present": _present(v, b),
        **{c: F.when(written, m[c]).otherwise(b[c])
           for c in ("product_id", "shop_id", "currency_code", "price", "version")},
        "country_code": F.when(ins, m["country_code"]).otherwise(b["country_code"]),
        **{flag: F.when(ins, no_flag).otherwise(b[flag]) for flag, _ in FLAG_COLUMNS.values()},
        **{version: F.when(ins, never).otherwise(b[version]) for _, version in FLAG_COLUMNS.values()},
        "created_at": F.when(ins, as_of).otherwise(b["created_at"]),
        "updated_at": F.when(written, as_of).otherwise(b["updated_at"]),
    }


def flag_verdict(entity: str, o: Column, m: Column, force: bool = False) -> Column:
    """Verdict of flag message ``m`` against ``o``, the row the offer stage left."""
    flag, version = FLAG_COLUMNS[entity]
    differs = F.lit(force) | _differs([(o[flag], m[flag]), (o["country_code"], m["country_code"])])
    return (F.when(m.isNull(), F.lit(None))
            .when(m["action"] == "delete",
                  F.when(o["present"] & (m["version"] >= o[version]), F.lit("deleted"))
                  .otherwise(F.lit("ignored")))
            .when(~m["valid"], F.lit("invalid"))
            .when(~o["present"], F.lit("orphan"))
            .when(m["version"] < o[version], F.lit("stale"))
            .when(differs, F.lit("updated"))
            .otherwise(F.lit("noop"))).cast("string")


def flag_after(entity: str, v: Column, o: Column, m: Column) -> dict[str, Column]:
    """The flag and its version after a flag message with verdict ``v``."""
    flag, version = FLAG_COLUMNS[entity]
    return {flag: (F.when(v == "updated", m[flag]).when(v == "deleted", F.lit(None).cast("boolean"))
                   .otherwise(o[flag])),
            version: F.when(v.isin("updated", "deleted"), m["version"]).otherwise(o[version])}


def judge_shops(shops: DataFrame, winners: DataFrame, as_of: dt.datetime | Column,
                force: bool = False) -> DataFrame:
    """Apply the shop messages among ``winners`` to ``shops``.

    With ``force``, accepted messages are written even when nothing differs.
    """
    m = messages_of(winners, SHOP, "m")
    j = shops.select("id", F.struct(*SHOP_COLUMNS).alias("b")).join(m, "id", "full")
    b, mc = F.col("b"), F.col("m")
    j = j.withColumn("verdict", shop_verdict(b, mc, force))
    as_of = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    after = shop_after(F.col("verdict"), b, mc, as_of)
    return j.select(
        "id", mc.isNotNull().alias("touched"), "verdict", mc["seq"].alias("seq"),
        after["present"].alias("present"),
        *[after[c].alias(c) for c in SHOP_COLUMNS if c != "id"], "b")


def judge_offers(offers: DataFrame, winners: DataFrame | None, as_of: dt.datetime | Column,
                 stages: tuple[str, ...] = (OFFER, AVAILABILITY, BUYABLE),
                 force: bool = False) -> DataFrame:
    """Apply the offer, availability and buyable messages of one batch.

    The three stages run in that order, each judged against the row the
    previous stage left, in one pass over a single join on offer id: the
    flag stages touch only their own flag and version columns, so the
    offers table is rewritten once per batch rather than once per stage.
    ``offers`` must hold one row per id. ``force`` is that of ``judge_shops``.
    """
    j = offers.select("id", F.struct(*OFFER_COLUMNS).alias("b"))
    for entity, alias in MESSAGE_ALIASES.items():
        if entity in stages:
            j = j.join(messages_of(winners, entity, alias), "id", "full")
        else:
            j = j.withColumn(alias, F.lit(None).cast(message_type(entity)))
    as_of = F.lit(as_of) if not isinstance(as_of, Column) else as_of
    b, m, o = F.col("b"), F.col("m"), F.col("o")
    j = j.withColumn("offer_verdict", offer_verdict(b, m, force))
    first = offer_after(F.col("offer_verdict"), b, m, as_of)
    j = j.withColumn("o", F.struct(*[c.alias(name) for name, c in first.items()]))
    after = {c: o[c] for c in OFFER_COLUMNS if c != "id"}
    for entity in FLAG_COLUMNS:
        message = F.col(MESSAGE_ALIASES[entity])
        j = j.withColumn(f"{entity}_verdict", flag_verdict(entity, o, message, force))
        after.update(flag_after(entity, F.col(f"{entity}_verdict"), o, message))
    touched = m.isNotNull() | F.col("ma").isNotNull() | F.col("mb").isNotNull()
    return j.select(
        "id", touched.alias("touched"),
        *[c for entity, alias in MESSAGE_ALIASES.items()
          for c in (F.col(f"{entity}_verdict"), F.col(alias)["seq"].alias(f"{entity}_seq"))],
        o["present"].alias("present"), *[c.alias(name) for name, c in after.items()], "b")


def merge_product_prices(stored: DataFrame, new: DataFrame) -> DataFrame:
    """Upsert price rows of one day, keyed by (day, product_id, price_type).

    A new key is inserted as given. A stored key is overwritten only when
    the new updated_at is strictly later; then only min_price, max_price
    and updated_at change. Returns every row of the day afterwards.
    """
    key = ["day", "product_id", "price_type"]
    s = stored.select(*key, F.struct(*[c for c in stored.columns if c not in key]).alias("s"))
    n = new.select(*key, F.struct(*[c for c in new.columns if c not in key]).alias("n"))
    j = s.join(n, key, "full")
    s_, n_ = F.col("s"), F.col("n")
    take = n_.isNotNull() & (s_.isNull() | (n_["updated_at"] > s_["updated_at"]))
    keep_s = s_.isNotNull()
    return j.select(
        *key,
        F.when(keep_s, s_["country_code"]).otherwise(n_["country_code"]).alias("country_code"),
        F.when(take, n_["min_price"]).otherwise(s_["min_price"]).alias("min_price"),
        F.when(take, n_["max_price"]).otherwise(s_["max_price"]).alias("max_price"),
        F.when(keep_s, s_["currency_code"]).otherwise(n_["currency_code"]).alias("currency_code"),
        F.when(take, n_["updated_at"]).otherwise(s_["updated_at"]).alias("updated_at"),
    )


def delete_product_prices(day_rows: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Remove (product_id, price_type) keys from one day's rows.

    Returns (rows remaining, keys that existed and were removed).
    """
    key = ["product_id", "price_type"]
    keys = keys.select(*key).distinct()
    return (day_rows.join(keys, key, "left_anti"),
            day_rows.select(*key).join(keys, key, "left_semi"))


def merge_base_prices(stored: DataFrame, new: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Upsert baseline prices without a version gate, keeping created_at."""
    key = ["product_id", "price_type"]
    s = stored.select(*key, F.struct("price", "created_at", "updated_at").alias("s"))
    n = new.select(*key, F.col("price").alias("n_price"))
    j = s.join(n, key, "full")
    hit = F.col("n_price").isNotNull()
    s_ = F.col("s")
    return j.select(
        *key,
        F.when(hit, F.col("n_price")).otherwise(s_["price"]).alias("price"),
        F.coalesce(s_["created_at"], F.lit(as_of)).alias("created_at"),
        F.when(hit, F.lit(as_of)).otherwise(s_["updated_at"]).alias("updated_at"))
