"""Decoding raw change-feed messages.

Each raw message is parsed once, as a VARIANT. One projection pulls out
every JSON leaf the checks need, the next ones turn each into text or an id once;
the checks then extract the envelope (action, version, id, country), validate the
payload and flatten it from those plain columns. Only those narrow typed columns travel through
the later shuffles; the body itself is read again only for the few messages
that are quarantined.

Entities and where their fields live:

    offer         id: id         country: legacy.countryCode
    shop          id: shop.id    country: shop.legacy.countryCode
    availability  id: offerId    country: availability.legacy.countryCode
    buyable       id: offerId    country: legacy.countryCode
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricebands.config import (AVAILABILITY, BUYABLE, COUNTRIES, CURRENCIES, DEFAULT_DENY,
                               MESSAGE_ACTIONS, OFFER, OFFER_PRICE_KINDS, SHOP, STOCK_STATES)
from pricebands.functions.columns import (AMOUNT_TEXT_PATTERN, VERSION_TEXT_PATTERN,
                                          canonical_uuid, to_cents)

ID_PATHS = {OFFER: "$.id", SHOP: "$.shop.id", AVAILABILITY: "$.offerId", BUYABLE: "$.offerId"}
COUNTRY_PATHS = {OFFER: "$.legacy.countryCode", SHOP: "$.shop.legacy.countryCode",
                 AVAILABILITY: "$.availability.legacy.countryCode",
                 BUYABLE: "$.legacy.countryCode"}

INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_KINDS = INTEGER_KINDS + ("FLOAT", "DOUBLE")

# Columns of a decoded message, in order.
DECODED_COLUMNS = [
    "entity", "seq", "received_at", "action", "version", "id", "country_code", "reason",
    "valid", "kept", "product_id", "shop_id", "price", "currency_code",
    "certified", "verified", "paying", "enabled", "in_stock", "buyable",
]


# Every JSON leaf the checks read, by column name. They are pulled out of the
# parsed body once, in a projection of their own, so the checks below read
# plain columns instead of walking the body again for every test.
LEAF_PATHS = {
    "j_action": "$.action", "j_version": "$.version",
    "j_id": "$.id", "j_shop_id": "$.shop.id", "j_offer_id": "$.offerId",
    "j_legacy_country": "$.legacy.countryCode", "j_shop_country": "$.shop.legacy.countryCode",
    "j_stock_country": "$.availability.legacy.countryCode",
    "j_product": "$.productId", "j_shop": "$.shopId",
    "j_verified": "$.shop.state.verified", "j_paying": "$.shop.state.paying",
    "j_enabled": "$.shop.state.enabled", "j_certificate": "$.shop.certificate",
    "j_certified": "$.shop.certificate.enabled",
    "j_stock": "$.availability.stockInfo", "j_buyable": "$.buyable",
}
ID_LEAVES = {OFFER: "j_id", SHOP: "j_shop_id", AVAILABILITY: "j_offer_id", BUYABLE: "j_offer_id"}
COUNTRY_LEAVES = {OFFER: "j_legacy_country", SHOP: "j_shop_country",
                  AVAILABILITY: "j_stock_country", BUYABLE: "j_legacy_country"}


def _leaf(name: str) -> Column:
    """A leaf variant (SQL NULL when its path is absent)."""
    return F.col(name)


def _kind(value: Column) -> Column:
    """Type name of a variant value: STRING, BIGINT, BOOLEAN, VOID, OBJECT<..> ..."""
    return F.schema_of_variant(value)


def _as_text(value: Column) -> Column:
    """The value if it is a JSON string, else NULL."""
    return F.when(_kind(value) == "STRING", F.try_variant_get(value, "$", "string"))


# Leaves read as text, for the entities that have them.
TEXTS = {"t_product": (OFFER, "j_product"), "t_shop": (OFFER, "j_shop"),
         "t_stock": (AVAILABILITY, "j_stock")}


def _texts() -> list[Column]:
    """The text of every leaf that is compared or matched; each conversion is costly."""
    picked = {"t_id": ID_LEAVES, "t_country": COUNTRY_LEAVES}
    return [F.try_variant_get(_leaf("j_action"), "$", "string").alias("t_action"),
            _as_text(_leaf("j_version")).alias("t_version"),
            *[_as_text(_by_entity({e: _leaf(c) for e, c in leaves.items()})).alias(name)
              for name, leaves in picked.items()],
            *[F.when(F.col("entity") == entity, _as_text(_leaf(leaf))).alias(name)
              for name, (entity, leaf) in TEXTS.items()]]


def _ids() -> list[Column]:
    """The ids among the texts in canonical form, NULL for other texts."""
    return [canonical_uuid(F.col(f"t_{name}")).alias(f"u_{name}") for name in ("id", "product", "shop")]


def _is_null_or_absent(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def _by_entity(pick: Mapping[str, Column]) -> Column:
    out = None
    for entity, col in pick.items():
        out = (F.when(F.col("entity") == entity, col) if out is None
               else out.when(F.col("entity") == entity, col))
    return out


def _version() -> tuple[Column, Column]:
    """(version as bigint or NULL, reason if unusable)."""
    value = _leaf("j_version")
    kind = _kind(value)
    # A number written with a fraction, such as 3.0, is kept as a decimal.
    integral = kind.isin(*INTEGER_KINDS)
    text = F.col("t_version")
    parsed = (F.when(integral, F.try_variant_get(value, "$", "bigint"))
              .when(text.rlike(VERSION_TEXT_PATTERN), text.try_cast("bigint")))
    reason = (F.when(_is_null_or_absent(value), F.lit("no_version"))
              .when(parsed.isNull(), F.lit("bad_version")))
    return parsed, reason


def _envelope() -> list[Column]:
    """Envelope columns: action, version, id, country_code, reason."""
    action_value = _leaf("j_action")
    action = F.col("t_action")
    action_ok = F.coalesce(action.isin(*MESSAGE_ACTIONS), F.lit(False))
    version, version_reason = _version()
    id_value = _by_entity({e: _leaf(c) for e, c in ID_LEAVES.items()})
    reason = (F.when(~F.col("j_parsed"), F.lit("not_json"))
              .when(~F.col("j_object"), F.lit("not_object"))
              .when(action_value.isNull(), F.lit("no_action"))
              .when(~action_ok, F.lit("bad_action"))
              .when(version_reason.isNotNull(), version_reason)
              .when(_is_null_or_absent(id_value), F.lit("no_id"))
              .when(F.col("u_id").isNull(), F.lit("bad_id")))
    return [action.alias("action"), version.alias("version"),
            F.col("u_id").alias("id"), F.col("t_country").alias("country_code"),
            reason.alias("reason")]


def _price(x: Column) -> Column:
    """What the checks read of one element of an offer's price list."""
    def kind_of(path):
        return F.schema_of_variant(F.variant_get(x, path, "variant"))

    def text_of(path):
        return F.try_variant_get(x, path, "string")

    return F.struct(F.schema_of_variant(x).startswith("OBJECT").alias("is_object"),
                    text_of("$.type").alias("type"),
                    kind_of("$.amount").alias("amount_kind"), text_of("$.amount").alias("amount"),
                    kind_of("$.currencyCode").alias("currency_kind"),
                    text_of("$.currencyCode").alias("currency"))


def _is_regular(x: Column) -> Column:
    return x["type"] == "regular"


def _price_ok(x: Column) -> Column:
    """One element of an offer's price list is an object with a known kind,
    a numeric amount (number, or numeric text) and a known currency."""
    amount_kind = x["amount_kind"]
    amount_ok = (amount_kind.isin(*NUMBER_KINDS) | amount_kind.startswith("DECIMAL(")
                 | ((amount_kind == "STRING") & x["amount"].rlike(AMOUNT_TEXT_PATTERN)))
    return (x["is_object"] & F.coalesce(x["type"].isin(*OFFER_PRICE_KINDS), F.lit(False))
            & F.coalesce(amount_ok, F.lit(False)) & (x["currency_kind"] == "STRING")
            & F.coalesce(x["currency"].isin(*CURRENCIES), F.lit(False)))


def _price_list() -> list[Column]:
    """Checks over an offer's price list, evaluated once per message: every
    element is well formed, some regular price fits in cents, and the first
    regular price."""
    prices = F.col("j_prices")
    return [F.forall(prices, _price_ok).alias("j_prices_ok"),
            F.exists(prices, lambda x: _is_regular(x) & to_cents(x["amount"]).isNotNull())
            .alias("j_regular_ok"),
            F.get(F.filter(prices, _is_regular), 0).alias("j_regular")]


def _offer_payload() -> dict[str, Column]:
    product_value = _leaf("j_product")
    has_product = F.col("u_product").isNotNull()
    product_ok = product_value.isNotNull() & (
        F.is_variant_null(product_value) | (F.col("t_product") == "") | has_product)
    valid = (F.col("j_prices").isNotNull() & F.coalesce(F.col("j_prices_ok"), F.lit(False))
             & F.coalesce(F.col("j_regular_ok"), F.lit(False))
             & product_ok & F.col("u_shop").isNotNull())
    first_regular = F.col("j_regular")
    return {
        "valid": valid,
        "kept": has_product,
        "product_id": F.col("u_product"),
        "shop_id": F.col("u_shop"),
        "price": to_cents(first_regular["amount"]),
        "currency_code": first_regular["currency"],
    }


def _shop_payload() -> dict[str, Column]:
    flags = {name: _leaf(f"j_{name}") for name in ("verified", "paying", "enabled")}
    certificate = _leaf("j_certificate")
    cert_enabled = _leaf("j_certified")

    def boolean_or_null(value):
        return value.isNotNull() & _kind(value).isin("BOOLEAN", "VOID")

    valid = (boolean_or_null(flags["verified"]) & boolean_or_null(flags["paying"])
             & boolean_or_null(flags["enabled"])
             & (certificate.isNull() | boolean_or_null(cert_enabled)))

    def flag(value):
        return F.coalesce(F.when(_kind(value) == "BOOLEAN",
                                 F.try_variant_get(value, "$", "boolean")), F.lit(False))

    out = {"certified": flag(cert_enabled)}
    out.update({name: flag(value) for name, value in flags.items()})
    out["valid"] = F.coalesce(valid, F.lit(False))
    out["kept"] = out["certified"] | out["verified"] | out["paying"] | out["enabled"]
    return out


def _availability_payload() -> dict[str, Column]:
    stock = F.col("t_stock")
    return {"valid": F.coalesce(stock.isin(*STOCK_STATES), F.lit(False)),
            "kept": F.lit(True), "in_stock": stock == "IN_STOCK"}


def _buyable_payload() -> dict[str, Column]:
    value = _leaf("j_buyable")
    ok = value.isNotNull() & (_kind(value) == "BOOLEAN")
    return {"valid": F.coalesce(ok, F.lit(False)), "kept": F.lit(True),
            "buyable": F.when(ok, F.try_variant_get(value, "$", "boolean"))}


PAYLOAD_TYPES = {
    "valid": "boolean", "kept": "boolean", "product_id": "string", "shop_id": "string",
    "price": "decimal(12,2)", "currency_code": "string", "certified": "boolean",
    "verified": "boolean", "paying": "boolean", "enabled": "boolean",
    "in_stock": "boolean", "buyable": "boolean",
}


def spread_splits(raw: DataFrame) -> DataFrame:
    """Spread an input read as fewer splits than the cluster has cores.

    Decoding is CPU work per message. A feed stored as a few large row
    groups would otherwise decode on a few cores while the rest idle. A feed
    that already arrives in enough splits, as any large one does, is left
    as it is and never shuffled here.
    """
    cores = raw.sparkSession.sparkContext.defaultParallelism
    if raw.rdd.getNumPartitions() < cores:
        return raw.repartition(cores)
    return raw


def decode_messages(raw: DataFrame, keep_rejected: bool = False) -> DataFrame:
    """Decode raw feed rows (entity, seq, received_at, body) in one pass.

    Adds the envelope (action, version, id, country_code, reason) and, for
    well-formed upserts, ``valid`` (payload check), ``kept`` (names a product
    / has an active flag) and the flattened payload columns. Rows with a
    reason carry NULL in every other decoded column; deletes carry no payload.
    ``keep_rejected`` adds ``body``, filled for malformed and invalid messages
    only, so that no later step has to look it up in the feed.
    """
    text = ["body"] if keep_rejected else []
    payloads = {OFFER: _offer_payload(), SHOP: _shop_payload(),
                AVAILABILITY: _availability_payload(), BUYABLE: _buyable_payload()}
    base = ["entity", "seq", "received_at"]
    parsed = spread_splits(raw).select(*base, *text, F.col("body").rlike(r"^\s*\{").alias("j_object"),
                        # The parser stops after the first value, whatever follows it.
                        F.coalesce(F.json_array_length(F.concat(F.lit("["), "body", F.lit("]"))) == 1,
                                   F.lit(False)).alias("j_single"),
                        F.try_parse_json(F.col("body")).alias("_v"))
    leaves = parsed.select(
        *base, *text, "j_object", (F.col("_v").isNotNull() & F.col("j_single")).alias("j_parsed"),
        *[F.variant_get(F.col("_v"), path, "variant").alias(name)
          for name, path in LEAF_PATHS.items()],
        F.when(F.col("entity") == OFFER,
               F.transform(F.try_variant_get(F.col("_v"), "$.prices", "array<variant>"), _price))
        .alias("j_prices"))
    enveloped = (leaves.select("*", *_texts()).select("*", *_ids(), *_price_list())
                 .select("*", *_envelope()))
    good = F.col("reason").isNull()
    upsert = good & (F.col("action") != "delete")
    cols = [F.col(c) for c in base]
    cols += [F.when(good, F.col(c)).alias(c) for c in ("action", "version", "id", "country_code")]
    cols.append(F.col("reason"))
    for name, dtype in PAYLOAD_TYPES.items():
        per_entity = {e: p[name] for e, p in payloads.items() if name in p}
        cols.append(F.when(upsert, _by_entity(per_entity)).cast(dtype).alias(name))
    # Validation also needs the country to be one of the platform's countries.
    decoded = (enveloped.select(*cols, *text)
               .withColumn("valid", F.when(upsert, F.col("valid")
                                           & F.coalesce(F.col("country_code").isin(*COUNTRIES),
                                                        F.lit(False)))))
    rejected = F.col("reason").isNotNull() | ~F.col("valid")
    result = [F.col(c) for c in DECODED_COLUMNS if c not in base]
    result += [F.when(rejected, F.col(c)).alias(c) for c in text]
    # Spark would repeat the parsing for each use of a column in a later filter. It does
    # not look into a generator, so every message is decoded once. A filter on the
    # columns of the feed still comes first.
    return decoded.select(*base, F.inline(F.array(F.struct(*result))))


def deny_column(deny: Mapping[str, tuple[str, ...]] | None = None) -> Column:
    """True when a decoded message's country is on its entity's deny list.

    Exact, case-sensitive comparison; a message without a country passes.
    """
    deny = DEFAULT_DENY if deny is None else deny
    out = F.lit(False)
    for entity, codes in deny.items():
        if codes:
            out = F.when(F.col("entity") == entity,
                         F.coalesce(F.col("country_code").isin(*codes), F.lit(False))
                         ).otherwise(out)
    return out


def country_denylist(decoded: DataFrame, deny=None) -> DataFrame:
    """Well-formed messages whose country is not denied for their entity."""
    return decoded.where(F.col("reason").isNull() & ~deny_column(deny))


def compact_changes(kept: DataFrame, batch_keys: tuple[str, ...] = (),
                    order: tuple[str, str] = ("version", "seq")) -> DataFrame:
    """One message per (entity, id): greatest version, ties to greatest seq.

    With ``order`` ("seq", "version") it is the last one to arrive.
    ``batch_keys`` name extra columns that split the input into batches
    compacted separately. A max over a struct led by ``order``: the choice is combined
    map-side, so an id with very many messages costs one partial row per
    map task in the shuffle.
    """
    payload = [c for c in [*DECODED_COLUMNS, "body"]
               if c in kept.columns and c not in ("entity", "id", "version", "seq")]
    best = F.max(F.struct(*order, *payload)).alias("w")
    return (kept.groupBy(*batch_keys, "entity", "id").agg(best)
            .select(*batch_keys, "entity", "id", *[F.col(f"w.{c}").alias(c)
                                                   for c in ["version", "seq", *payload]]))


def split_actions(decoded: DataFrame) -> DataFrame:
    """Route well-formed messages to the 'delete' or 'upsert' path."""
    return decoded.where(F.col("reason").isNull()).select(
        "entity", "seq",
        F.when(F.col("action") == "delete", F.lit("delete")).otherwise(F.lit("upsert")).alias("path"))
