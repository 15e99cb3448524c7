"""Declared schemas for every input and stored table.

Inputs are read with these schemas rather than inferred ones so that a change
in the landed data fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, D, B = T.StringType(), T.LongType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS, DATE = T.TimestampType(), T.DateType()
MONEY = T.DecimalType(18, 6)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Police incident reports, one row per offense within an incident.
INCIDENTS = _struct(
    ("incident_number", S), ("offense_code", I), ("offense_code_group", S),
    ("offense_description", S), ("district", S), ("reporting_area", S),
    ("shooting", S), ("occurred_on_date", TS), ("year", I), ("month", I),
    ("day_of_week", S), ("hour", I), ("ucr_part", S), ("street", S),
    ("lat", D), ("long", D), ("location", S))

OFFENSE_CODES = _struct(("code", I), ("name", S))

# The columns a message-broker source delivers.
MESSAGES = _struct(
    ("key", T.BinaryType()), ("value", T.BinaryType()), ("topic", S),
    ("partition", I), ("offset", L), ("timestamp", TS), ("timestampType", I))

_REVISION = _struct(("new", L), ("old", L))
_META = _struct(
    ("domain", S), ("dt", S), ("id", S), ("offset", L), ("partition", L),
    ("request_id", S), ("stream", S), ("topic", S), ("uri", S))

# One wiki recent-change event; ``timestamp`` is in epoch seconds.
EDIT_EVENT = _struct(
    ("bot", B), ("comment", S), ("id", L), ("length", _REVISION), ("meta", _META),
    ("minor", B), ("namespace", L), ("parsedcomment", S), ("patrolled", B),
    ("revision", _REVISION), ("server_name", S), ("server_script_path", S),
    ("server_url", S), ("timestamp", L), ("title", S), ("type", S),
    ("user", S), ("wiki", S))

EDIT_EVENT_FIELDS = EDIT_EVENT.names

# Customers as stored by the shop database.
CUSTOMER_ROW = _struct(("id", L), ("first_name", S), ("last_name", S), ("email", S))

CHANGE_SOURCE = _struct(
    ("version", S), ("connector", S), ("name", S), ("db", S), ("ts_usec", L),
    ("txId", L), ("lsn", L), ("schema", S), ("table", S), ("snapshot", B),
    ("last_snapshot_record", B), ("xmin", L))


def change_envelope(row_schema: T.StructType) -> T.StructType:
    """The change-capture message value for rows of ``row_schema``."""
    payload = _struct(("before", row_schema), ("after", row_schema),
                      ("source", CHANGE_SOURCE), ("op", S), ("ts_ms", L))
    return _struct(("payload", payload))


CHANGE_KEY = _struct(("payload", _struct(("id", L))))

SHOP_CUSTOMERS = CUSTOMER_ROW
SHOP_ORDERS = _struct(("id", L), ("order_date", DATE), ("purchaser", L),
                      ("quantity", I), ("product_id", L))
SHOP_PRODUCTS = _struct(("id", L), ("name", S), ("description", S), ("weight", D))

# A wine review record inside a JSON-lines file.
WINE_RECORD = _struct(("id", L), ("country", S), ("points", I), ("price", T.FloatType()),
                      ("title", S), ("variety", S), ("winery", S))
WINE_LINES = _struct(("file_name", S), ("line_no", L), ("line", S))

# Raw daily coin quotes as delivered: text except the delivery day.
COIN_QUOTE_LINES = _struct(
    ("delivery_date", DATE), ("currency", S), ("date", S), ("open", S),
    ("high", S), ("low", S), ("close", S), ("volume", S), ("market_cap", S))
# Raw rows that the stage load could not convert, with the reason.
REJECTED_QUOTES = T.StructType(COIN_QUOTE_LINES.fields + [T.StructField("reason", S)])

MEASURES = ["price_open", "price_max", "price_min", "price_close",
            "market_vol_usd", "market_cap_usd"]

STAGE = _struct(("business_dt", DATE), ("dt", DATE), ("cur_id", S),
                *[(m, MONEY) for m in MEASURES])
REGISTRY = _struct(("file_id", L), ("source", S), ("file_name", S),
                   ("business_dt", DATE), ("load_ts", TS))
ODS = _struct(("file_id", L), ("load_ts", TS), ("business_dt", DATE), ("dt", DATE),
              ("cur_id", S), *[(m, MONEY) for m in MEASURES])
HUB = _struct(("hk_cur_id", S), ("file_id", L), ("load_ts", TS), ("cur_id", S))
SATELLITE = _struct(("hk_cur_id", S), ("file_id", L), ("load_ts", TS), ("hashdiff", S),
                    ("dt", DATE), *[(m, MONEY) for m in MEASURES])
