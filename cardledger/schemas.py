"""Table layouts, column groups and fixed values of the card-transaction warehouse.

Every timestamp is ``timestamp_ntz`` in whole seconds: a day is always 24 hours and no
session time zone can shift a transaction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The transaction key: one card used at one second.
KEY = ["transaction_time", "user_id", "card_index"]

# Everything a transaction carries besides its key.
PAYLOAD = [
    "amount",
    "use_chip",
    "merchant_name",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "err",
]

CARD_KEY = ["user_id", "card_index"]

# Spellings that a source system uses for "no value".
MISSING_TOKENS = ["", "nan", "NaN", "NA", "N/A", "NULL", "null"]

# Mark used before the first load: older than any transaction.
SEED_MARK = dt.datetime(1800, 1, 1, 0, 0, 0)

# Facts before this moment share one storage bucket; later facts get one bucket per month.
MONTH_BUCKET_FLOOR = dt.datetime(2018, 1, 1, 0, 0, 0)
EARLY_BUCKET = "0000-00"

# Fraud report labels.
DIFFERENT_CITIES = "different cities"
EXPIRED_CARD = "expired card"
ONLINE_CITY = "ONLINE"

# History operation label; deletions are archived with the same label as updates.
HISTORY_UPDATE = "upd"
HISTORY_DELETE = "del"

# Columns a stored fact must carry.
FACT_REQUIRED = [
    "transaction_time",
    "user_id",
    "card_index",
    "amount",
    "use_chip",
    "merchant_name",
    "merchant_city",
]

# Text limits of the warehouse columns, in characters.
TXN_TEXT_LIMITS = {"merchant_city": 40, "merchant_state": 40, "use_chip": 100, "err": 100}
USER_TEXT_LIMITS = {
    c: 100
    for c in [
        "person",
        "gender",
        "address",
        "city",
        "state",
        "per_capita_income_zipcode",
        "yearly_income_person",
        "total_debt",
    ]
}
CARD_TEXT_LIMITS = {
    "card_brand": 100,
    "card_type": 100,
    "card_number": 20,
    "expires": 100,
    "has_chip": 100,
    "credit_limit": 100,
    "acct_open_date": 100,
    "year_pin_last_changed": 100,
}

_TS = T.TimestampNTZType()

PAYLOAD_FIELDS = [
    T.StructField("amount", T.DoubleType()),
    T.StructField("use_chip", T.StringType()),
    T.StructField("merchant_name", T.LongType()),
    T.StructField("merchant_city", T.StringType()),
    T.StructField("merchant_state", T.StringType()),
    T.StructField("zip", T.IntegerType()),
    T.StructField("mcc", T.IntegerType()),
    T.StructField("err", T.StringType()),
]

KEY_FIELDS = [
    T.StructField("transaction_time", _TS),
    T.StructField("user_id", T.LongType()),
    T.StructField("card_index", T.IntegerType()),
]

FACTS = T.StructType(
    KEY_FIELDS
    + PAYLOAD_FIELDS
    + [T.StructField("ins_time", _TS), T.StructField("upd_time", _TS)]
)

HISTORY = T.StructType(
    [T.StructField("operation", T.StringType())]
    + KEY_FIELDS
    + PAYLOAD_FIELDS
    + [T.StructField("start_time", _TS), T.StructField("finish_time", _TS)]
)

QUARANTINE = T.StructType([T.StructField("batch_no", T.IntegerType())] + KEY_FIELDS + PAYLOAD_FIELDS)

STAGED = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("source_file", T.StringType()),
    ]
    + KEY_FIELDS
    + PAYLOAD_FIELDS
)

MARKS = T.StructType(
    [
        T.StructField("batch_no", T.IntegerType()),
        T.StructField("mark_before", _TS),
        T.StructField("mark_after", _TS),
        T.StructField("moved_back", T.BooleanType()),
    ]
)

REPORT = T.StructType(
    [
        T.StructField("fraud_dt", _TS),
        T.StructField("client_id", T.LongType()),
        T.StructField("fraud_type", T.StringType()),
        T.StructField("report_dt", _TS),
    ]
)

USERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("person", T.StringType()),
        T.StructField("current_age", T.IntegerType()),
        T.StructField("retirement_age", T.IntegerType()),
        T.StructField("birth_year", T.DateType()),
        T.StructField("birth_month", T.DateType()),
        T.StructField("gender", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("apartment", T.DoubleType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("zipcode", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("per_capita_income_zipcode", T.StringType()),
        T.StructField("yearly_income_person", T.StringType()),
        T.StructField("total_debt", T.StringType()),
        T.StructField("fico_score", T.IntegerType()),
        T.StructField("num_credit_cards", T.IntegerType()),
        T.StructField("data_ins", _TS),
        T.StructField("data_upd", _TS),
    ]
)

CARDS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("card_index", T.IntegerType()),
        T.StructField("card_brand", T.StringType()),
        T.StructField("card_type", T.StringType()),
        T.StructField("card_number", T.StringType()),
        T.StructField("expires", T.DateType()),
        T.StructField("cvv", T.IntegerType()),
        T.StructField("has_chip", T.StringType()),
        T.StructField("cards_issued", T.IntegerType()),
        T.StructField("credit_limit", T.StringType()),
        T.StructField("acct_open_date", T.DateType()),
        T.StructField("year_pin_last_changed", T.DateType()),
        T.StructField("data_ins", _TS),
        T.StructField("data_upd", _TS),
    ]
)

VAULT = T.StructType(
    [
        T.StructField("card_number_dpan", T.StringType()),
        T.StructField("card_number_pan", T.DecimalType(38, 0)),
    ]
)

# Field order of a repaired export row, after the id.
EXPORT_FIELDS = [
    "transaction_time",
    "user_id",
    "card_index",
    "amount",
    "use_chip",
    "merchant_name",
    "merchant_city",
    "merchant_state",
    "zip",
    "mcc",
    "err",
]
