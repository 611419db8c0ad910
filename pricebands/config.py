"""Fixed vocabularies and defaults of the price pipeline.

The enumerations below are the values the upstream feeds and downstream
consumers agree on; they are stated here once and used as literal sets by the
column expressions.
"""

from __future__ import annotations

import datetime as dt

# Countries the platform sells in.
COUNTRIES = ("CZ", "SK", "HU", "RO", "BG", "HR", "SI", "RS", "BA")

# Currencies an offer price may carry.
CURRENCIES = ("BAM", "EUR", "BGN", "HRK", "CZK", "HUF", "RON", "RSD")

# Kinds of price an offer message lists; only "regular" prices an offer.
OFFER_PRICE_KINDS = ("regular", "discount", "membership")

# Stock states of the availability feed; only IN_STOCK counts as in stock.
STOCK_STATES = ("IN_STOCK", "PREORDER", "OUT_OF_STOCK")

# The four price types a product range is kept for.
ALL_OFFERS = "ALL_OFFERS"
MARKETPLACE = "MARKETPLACE"
IN_STOCK = "IN_STOCK"
IN_STOCK_CERTIFIED = "IN_STOCK_CERTIFIED"
PRICE_TYPES = (ALL_OFFERS, MARKETPLACE, IN_STOCK, IN_STOCK_CERTIFIED)

# Feed entities, in the order one batch applies them.
SHOP = "shop"
OFFER = "offer"
AVAILABILITY = "availability"
BUYABLE = "buyable"
ENTITIES = (SHOP, OFFER, AVAILABILITY, BUYABLE)
STAGE_ORDER = {SHOP: 0, OFFER: 1, AVAILABILITY: 2, BUYABLE: 3}

# Message actions; create and update are handled alike.
MESSAGE_ACTIONS = ("create", "update", "delete")

# Sales platform of each country.
PLATFORMS = {
    "CZ": "heu", "SK": "heu",
    "BG": "ocs", "HU": "ocs", "RO": "ocs",
    "BA": "cen", "HR": "cen", "RS": "cen", "SI": "cen",
}

# Countries whose messages are dropped before processing, per entity.
DEFAULT_DENY = {
    SHOP: (),
    OFFER: ("BA", "HR", "HU", "RO", "RS", "SI"),
    AVAILABILITY: ("BA", "HR", "HU", "RO", "RS", "SI"),
    BUYABLE: ("BA", "HR", "HU", "RO", "RS", "SI"),
}

# Flag versions with a special meaning: never received, and given up on.
FLAG_NEVER_RECEIVED = -1
FLAG_GIVEN_UP = 0

# Days of price history kept, today included.
HISTORY_DAYS = 35

# Sampling defaults of the hourly validation: a percentage and a row cap.
VALIDATION_PCT = 0.005
VALIDATION_LIMIT = 1000

# Time to live of a missing flag before it is given up on, in hours.
POPULATION_TTL_HOURS = 6

# Message size limits of the outbound sinks.
DOCUMENTS_PER_MESSAGE = 200
IDS_PER_RESEND_REQUEST = 1000

# Price outcome labels of the incremental fold.
CREATED = "CREATED"
UPDATED = "UPDATED"
DELETED = "DELETED"
UNCHANGED = "UNCHANGED"
OBSOLETE = "OBSOLETE"

# The moment that the stored tables describe; the change feeds begin here.
SNAPSHOT_END = dt.datetime(2026, 12, 1, tzinfo=dt.timezone.utc)
