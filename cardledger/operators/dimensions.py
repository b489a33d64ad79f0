"""Cardholder and card dimensions, the card vault, and their change feeds.

Cards store only the masked number; the vault keeps each masked number with the real one, so
reports and joins never touch real numbers and the vault can live behind its own permissions.
Rejected rows are returned with the first rule they break, so a load never fails on one bad line.
"""

from __future__ import annotations

import datetime as dt
import secrets

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardledger.functions.cards import is_all_digits, mask_by_position, mask_card_number, parse_card_number
from cardledger.functions.dates import parse_month, parse_month_year, parse_year
from cardledger.functions.values import missing_to_nan_text, missing_to_null, parse_int_lenient
from cardledger.schemas import CARD_KEY, CARD_TEXT_LIMITS, CARDS, KEY, USER_TEXT_LIMITS, USERS
from cardledger.session import materialize
from cardledger.sources.csv_files import number_in_order

USER_CONTENT = [
    "user_id",
    "person",
    "current_age",
    "retirement_age",
    "birth_year",
    "birth_month",
    "gender",
    "address",
    "apartment",
    "city",
    "state",
    "zipcode",
    "latitude",
    "longitude",
    "per_capita_income_zipcode",
    "yearly_income_person",
    "total_debt",
    "fico_score",
    "num_credit_cards",
]
USER_TEXT = list(USER_TEXT_LIMITS)

DUPLICATE_USER = "duplicate user_id"
MISSING_VALUE = "missing value"
TOO_LONG = "too long"

BAD_NUMBER = "bad number"
UNKNOWN_USER = "unknown user"
DUPLICATE_CARD = "duplicate card"
NUMBER_REUSE = "number reuse"
MASK_COLLISION = "mask collision"
BAD_DATE = "bad date"


def _ts(value: dt.datetime) -> Column:
    return F.lit(value).cast("timestamp_ntz")


def _first_rule(rules: list[tuple[str, Column]]) -> Column:
    out = F.lit(None).cast("string")
    for name, cond in reversed(rules):
        out = F.when(cond, F.lit(name)).otherwise(out)
    return out


# ---------------------------------------------------------------------------
# Cardholders
# ---------------------------------------------------------------------------


def numbered_cardholders(cardholders: DataFrame) -> DataFrame:
    """Export lines with equal content merged (earliest line kept) and new sign-ups numbered.

    Lines without ``user_id`` take ``max(user_id) + 1, + 2, ...`` in (source_file, line_no)
    order and are never merged with each other.
    """
    known = cardholders.where(F.col("user_id").isNotNull())
    earliest = known.groupBy(*USER_CONTENT).agg(F.min(F.struct("source_file", "line_no")).alias("_first"))
    merged = earliest.select(*USER_CONTENT, "_first.source_file", "_first.line_no")
    top = cardholders.agg(F.max("user_id").alias("m")).collect()[0]["m"]
    base = -1 if top is None else int(top)
    new = cardholders.where(F.col("user_id").isNull())
    numbered = number_in_order(new, ["source_file", "line_no"], "_n").withColumn(
        "user_id", (F.lit(base) + F.col("_n") + 1).cast("long")
    )
    return merged.unionByName(numbered.select(*USER_CONTENT, "source_file", "line_no"))


def parsed_cardholders(lines: DataFrame, now: dt.datetime) -> DataFrame:
    """Typed cardholder rows plus ``_unparsed``: a required value is missing or does not parse."""
    apt_text = missing_to_null(F.col("apartment"))
    apartment = apt_text.try_cast("double")
    zipcode = parse_int_lenient(missing_to_null(F.col("zipcode")), "int")
    birth_year = parse_year(missing_to_null(F.col("birth_year")), _ts(now))
    birth_month = parse_month(missing_to_null(F.col("birth_month")), _ts(now))
    cols = {
        "user_id": F.col("user_id"),
        "person": missing_to_nan_text(F.col("person")),
        "current_age": F.col("current_age"),
        "retirement_age": F.col("retirement_age"),
        "birth_year": birth_year,
        "birth_month": birth_month,
        "gender": missing_to_nan_text(F.col("gender")),
        "address": missing_to_nan_text(F.col("address")),
        "apartment": apartment,
        "city": missing_to_nan_text(F.col("city")),
        "state": missing_to_nan_text(F.col("state")),
        "zipcode": zipcode,
        "latitude": F.col("latitude"),
        "longitude": F.col("longitude"),
        "per_capita_income_zipcode": missing_to_nan_text(F.col("per_capita_income_zipcode")),
        "yearly_income_person": missing_to_nan_text(F.col("yearly_income_person")),
        "total_debt": missing_to_nan_text(F.col("total_debt")),
        "fico_score": F.col("fico_score"),
        "num_credit_cards": F.col("num_credit_cards"),
    }
    unparsed = apt_text.isNotNull() & apartment.isNull()
    for name, expr in cols.items():
        if name != "apartment":
            unparsed = unparsed | expr.isNull()
    too_long = F.lit(False)
    for name in USER_TEXT:
        too_long = too_long | (F.length(cols[name]) > USER_TEXT_LIMITS[name])
    return lines.select(
        "source_file",
        "line_no",
        *[expr.alias(name) for name, expr in cols.items()],
        unparsed.alias("_unparsed"),
        too_long.alias("_too_long"),
    )


def cardholder_rejects_and_users(cardholders: DataFrame, now: dt.datetime) -> DataFrame:
    """Every considered line with ``reason`` (NULL when loaded) and its typed values."""
    parsed = parsed_cardholders(numbered_cardholders(cardholders), now)
    per_id = parsed.groupBy("user_id").agg(F.count(F.lit(1)).alias("_lines"))
    tagged = parsed.join(per_id, "user_id", "left")
    reason = _first_rule(
        [
            (DUPLICATE_USER, F.col("_lines") > 1),
            (MISSING_VALUE, F.col("_unparsed")),
            (TOO_LONG, F.col("_too_long")),
        ]
    )
    return tagged.withColumn("reason", reason)


def load_cardholders(cardholders: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """``(users, rejects)``: loaded cardholders stamped ``data_ins = now``, and refused lines."""
    return split_cardholders(cardholder_rejects_and_users(cardholders, now), now)


def split_cardholders(tagged: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Loaded users and refused lines from tagged cardholder lines."""
    users = tagged.where(F.col("reason").isNull()).select(
        *[F.col(f.name) for f in USERS.fields if f.name not in ("data_ins", "data_upd")],
        _ts(now).alias("data_ins"),
        F.lit(None).cast("timestamp_ntz").alias("data_upd"),
    )
    rejects = tagged.where(F.col("reason").isNotNull()).select("source_file", "line_no", "reason")
    return users, rejects


# ---------------------------------------------------------------------------
# Cards and the vault
# ---------------------------------------------------------------------------

CARD_COLUMNS = [
    "user_id",
    "card_index",
    "card_brand",
    "card_type",
    "card_number",
    "expires",
    "cvv",
    "has_chip",
    "cards_issued",
    "credit_limit",
    "acct_open_date",
    "year_pin_last_changed",
]


def _count_over(df: DataFrame, keys: list[str], name: str, eligible: Column) -> DataFrame:
    """Add ``name``: rows sharing ``keys`` among the eligible rows (NULL for others)."""
    counts = df.where(eligible).groupBy(*keys).agg(F.count(F.lit(1)).alias(name))
    return df.join(counts, keys, "left")


def card_rejects_and_cards(card_register: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct card rows, each with ``reason`` (first rule broken, NULL when loaded) and its mask."""
    rows = card_register.select(*CARD_COLUMNS).distinct().withColumn("_masked", mask_card_number(F.col("card_number")))
    known = users.select("user_id").distinct().withColumn("_user", F.lit(True))
    rows = rows.join(known, "user_id", "left")
    bad_number = ~F.coalesce(is_all_digits(F.col("card_number")), F.lit(False))
    unknown = F.col("_user").isNull()
    ok12 = ~bad_number & ~unknown
    rows = _count_over(rows, CARD_KEY, "_same_card", ok12)
    ok123 = ok12 & ~(F.col("_same_card") > 1)
    rows = _count_over(rows, ["card_number"], "_same_number", ok123)
    ok1234 = ok123 & ~(F.col("_same_number") > 1)
    rows = _count_over(rows, ["_masked"], "_same_mask", ok1234)
    bad_date = (
        parse_month_year(F.col("expires")).isNull()
        | parse_month_year(F.col("acct_open_date")).isNull()
        | ~F.coalesce(F.col("year_pin_last_changed").rlike(r"^[0-9]{4}\z"), F.lit(False))
    )
    too_long = F.lit(False)
    for name, limit in CARD_TEXT_LIMITS.items():
        too_long = too_long | F.coalesce(F.length(name) > limit, F.lit(False))
    reason = _first_rule(
        [
            (BAD_NUMBER, bad_number),
            (UNKNOWN_USER, unknown),
            (DUPLICATE_CARD, F.col("_same_card") > 1),
            (NUMBER_REUSE, F.col("_same_number") > 1),
            (MASK_COLLISION, F.col("_same_mask") > 1),
            (BAD_DATE, bad_date),
            (TOO_LONG, too_long),
        ]
    )
    return rows.withColumn("reason", reason)


def load_cards(card_register: DataFrame, users: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(cards, vault, rejects)``: masked cards, (masked, real) pairs, and refused rows.

    Rejects hold real card numbers; write them only where the vault may be read.
    """
    return split_cards(card_rejects_and_cards(card_register, users), now)


def split_cards(tagged: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Cards, vault pairs and refused rows from tagged card rows."""
    loaded = tagged.where(F.col("reason").isNull())
    cards = loaded.select(
        "user_id",
        "card_index",
        "card_brand",
        "card_type",
        F.col("_masked").alias("card_number"),
        parse_month_year(F.col("expires")).alias("expires"),
        "cvv",
        "has_chip",
        "cards_issued",
        "credit_limit",
        parse_month_year(F.col("acct_open_date")).alias("acct_open_date"),
        parse_year(F.col("year_pin_last_changed"), _ts(now)).alias("year_pin_last_changed"),
        _ts(now).alias("data_ins"),
        F.lit(None).cast("timestamp_ntz").alias("data_upd"),
    )
    vault = loaded.select(
        F.col("_masked").alias("card_number_dpan"),
        parse_card_number(F.col("card_number")).alias("card_number_pan"),
    )
    rejects = tagged.where(F.col("reason").isNotNull()).select("user_id", "card_index", "card_number", "reason")
    return cards, vault, rejects


def masked_numbers(card_register: DataFrame) -> DataFrame:
    """Each distinct card number as written, with its masked form (holds real numbers)."""
    return (
        card_register.select("card_number")
        .where(F.col("card_number").isNotNull())
        .distinct()
        .select("card_number", mask_card_number(F.col("card_number")).alias("masked"))
    )


def mask_collisions(card_register: DataFrame) -> DataFrame:
    """Masked values shared by two or more different all-digit numbers, with the cards involved."""
    digits = card_register.where(is_all_digits(F.col("card_number"))).select(
        *CARD_KEY, "card_number", mask_card_number(F.col("card_number")).alias("masked")
    )
    per_number = digits.groupBy("masked").agg(F.count_distinct("card_number").alias("numbers"))
    per_card = digits.select("masked", *CARD_KEY).distinct().groupBy("masked").agg(F.count(F.lit(1)).alias("cards"))
    return per_number.where(F.col("numbers") > 1).join(per_card, "masked").select("masked", "numbers", "cards")


# ---------------------------------------------------------------------------
# Change feeds
# ---------------------------------------------------------------------------

USER_CHANGE_FIELDS = [
    "address",
    "city",
    "state",
    "zipcode",
    "yearly_income_person",
    "total_debt",
    "fico_score",
    "num_credit_cards",
]
USER_CHANGE_TEXT = ["address", "city", "state", "zipcode", "yearly_income_person", "total_debt"]

NOT_LOADED = "user not loaded"
CARD_NOT_LOADED = "unknown card"
BAD_REISSUE_NUMBER = "bad number"
NUMBER_TAKEN = "number taken"


def classify_user_changes(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct changes with ``outcome``: applied, ignored (unknown user) or rejected (text too long)."""
    distinct = changes.dropDuplicates(["change_id"])
    known = users.select("user_id").withColumn("_known", F.lit(True))
    too_long = F.lit(False)
    for c in USER_CHANGE_TEXT:
        too_long = too_long | F.coalesce(F.length(c) > 100, F.lit(False))
    tagged = distinct.join(known, "user_id", "left")
    outcome = F.when(F.col("_known").isNull(), F.lit("ignored")).when(too_long, F.lit("rejected")).otherwise(F.lit("applied"))
    reason = F.when(F.col("_known").isNull(), F.lit(NOT_LOADED)).when(too_long, F.lit(TOO_LONG))
    return tagged.withColumn("outcome", outcome).withColumn("reason", reason).drop("_known")


def apply_user_changes(users: DataFrame, changes: DataFrame, now: dt.datetime) -> DataFrame:
    """Users after their applied changes: each column takes its last supplied value in
    (changed_at, change_id) order; a changed user gets ``data_upd = now``."""
    applied = classify_user_changes(users, changes).where(F.col("outcome") == "applied")
    applied = applied.withColumn("zipcode", parse_int_lenient(F.col("zipcode"), "int"))
    order = F.struct("changed_at", "change_id")
    latest = applied.groupBy("user_id").agg(
        *[F.max_by(F.col(c), F.when(F.col(c).isNotNull(), order)).alias(f"_new_{c}") for c in USER_CHANGE_FIELDS],
        F.lit(True).alias("_changed"),
    )
    joined = users.join(latest, "user_id", "left")
    out = []
    for f in USERS.fields:
        if f.name in USER_CHANGE_FIELDS:
            out.append(F.coalesce(F.col(f"_new_{f.name}"), F.col(f.name)).alias(f.name))
        elif f.name == "data_upd":
            out.append(F.when(F.col("_changed"), _ts(now)).otherwise(F.col("data_upd")).alias("data_upd"))
        else:
            out.append(F.col(f.name))
    return joined.select(*out)


def user_profiles(users: DataFrame, changes: DataFrame) -> DataFrame:
    """Each user's changeable columns over time, valid from ``valid_from`` until before ``valid_to`` (null: open).

    Follows ``apply_user_changes``: a column keeps the last value supplied. Changes without a time are left out.
    """
    applied = classify_user_changes(users, changes).where((F.col("outcome") == "applied") & F.col("changed_at").isNotNull())
    applied = applied.withColumn("zipcode", parse_int_lenient(F.col("zipcode"), "int"))
    loaded = users.select("user_id", *USER_CHANGE_FIELDS)
    steps = loaded.unionByName(applied.select("user_id", *USER_CHANGE_FIELDS, "changed_at", "change_id"), allowMissingColumns=True)
    in_order = Window.partitionBy("user_id").orderBy("changed_at", "change_id")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.select(
        "user_id",
        *[F.last(c, ignorenulls=True).over(so_far).alias(c) for c in USER_CHANGE_FIELDS],
        F.col("changed_at").alias("valid_from"),
        F.lead("changed_at").over(in_order).alias("valid_to"),
    ).where("valid_from is null or valid_to is null or valid_from < valid_to")


def profile_at_time(facts: DataFrame, profiles: DataFrame) -> DataFrame:
    """Each fact's KEY and amount with its user's profile at that moment (nulls for a user not loaded)."""
    f, p = facts.select(*KEY, "amount").alias("f"), profiles.alias("p")
    valid = (F.col("p.valid_from").isNull() | (F.col("p.valid_from") <= F.col("f.transaction_time"))) & (
        F.col("p.valid_to").isNull() | (F.col("f.transaction_time") < F.col("p.valid_to"))
    )
    fields = [c for c in USER_CHANGE_FIELDS if c != "address"]
    return f.join(p, (F.col("f.user_id") == F.col("p.user_id")) & valid, "left").select("f.*", *[f"p.{c}" for c in fields])


def settle_claims(claims: DataFrame, cards: DataFrame, vault: DataFrame, salt: str) -> DataFrame:
    """(change_id, _taken): whether each reissue asks for a number that another card holds at that moment.

    ``claims`` has change_id, the card, ``_order``, ``_mask`` and ``_pan``, the salted hash of the new number. An
    applied reissue frees the number its card had, and a refused one claims nothing, so a decision depends on earlier ones.
    All claims are taken as granted at first and judged again until no decision changes: each pass settles at
    least the earliest open ones, and most feeds need two passes. Masks and salted hashes are all that is written.
    """
    loaded = cards.select(*CARD_KEY, F.col("card_number").alias("card_number_dpan")).join(vault, "card_number_dpan", "left")
    loaded = loaded.select(*CARD_KEY, F.col("card_number_dpan").alias("_mask"), _salted("card_number_pan", salt).alias("_pan"))
    first = loaded.select(*CARD_KEY, F.struct("_mask", "_pan").alias("_first"))
    claims = materialize(claims.join(first, CARD_KEY).withColumn("_taken", F.lit(False)), "card-claims")

    def values(number: Column, change: int, check: Column) -> list[Column]:
        return [
            F.struct(number[c].alias("value"), F.lit(change).alias("change"), check.alias("check")) for c in ("_mask", "_pan")
        ]

    no_check = F.lit(None).cast("long")
    wanted = claims.select(F.explode(F.array("_mask", "_pan")).alias("value")).where("value is not null").distinct()
    held_at_first = (
        loaded.select(*CARD_KEY, F.explode(F.array("_mask", "_pan")).alias("value"))
        .join(wanted, "value", "left_semi")
        .select(*CARD_KEY, F.lit(None).cast(claims.schema["_order"].dataType).alias("_order"), "value", F.lit(1).alias("change"))
    )
    held_at_first = materialize(held_at_first.withColumn("check", no_check), "card-claims")
    earlier = Window.partitionBy(*CARD_KEY).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    by_value = Window.partitionBy("value").orderBy("_order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    by_card = Window.partitionBy("value", *CARD_KEY).orderBy("_order").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    while True:
        number = F.struct("_mask", "_pan")
        given_up = F.coalesce(F.last(F.when(~F.col("_taken"), number), ignorenulls=True).over(earlier), F.col("_first"))
        moves = claims.withColumn("_old", given_up).select(
            *CARD_KEY,
            "_order",
            F.explode(
                F.when(F.col("_taken"), F.array(*values(number, 0, F.col("change_id")))).otherwise(
                    F.array(*values(number, 1, F.col("change_id")), *values(F.col("_old"), -1, no_check))
                )
            ).alias("_move"),
        )
        events = moves.select(*CARD_KEY, "_order", "_move.*").where("value is not null").unionByName(held_at_first)
        others = F.sum("change").over(by_value) - F.sum("change").over(by_card)
        refused = events.withColumn("_others", others).where("check is not null and _others > 0")
        refused = refused.select(F.col("check").alias("change_id"), F.lit(True).alias("_now_taken")).distinct()
        judged = claims.withColumnRenamed("_taken", "_before").join(refused, "change_id", "left")
        judged = judged.withColumn("_taken", F.coalesce("_now_taken", F.lit(False))).drop("_now_taken")
        judged = materialize(judged, "card-claims")
        claims = judged.drop("_before")
        if judged.where("_taken != _before").isEmpty():
            return claims.select("change_id", "_taken")


def _salted(number: str, salt: str) -> Column:
    return F.sha2(F.concat(F.lit(salt), F.col(number).cast("string")), 256)


def classify_card_changes(cards: DataFrame, vault: DataFrame, changes: DataFrame) -> DataFrame:
    """Distinct update and reissue changes, each with ``outcome`` (applied or rejected) and ``reason``.

    Changes take effect in (changed_at, change_id) order over all cards. A reissue to an all-digit number is
    applied unless another card holds its mask or number at that moment. A reissue naming the card's current masked
    number keeps the number; any other text is rejected. If rows that share a change_id differ, the smallest counts.
    """
    rest = [c for c in changes.columns if c != "change_id"]
    known = cards.select(*CARD_KEY, F.col("card_number").alias("_current"), F.lit(True).alias("_known"))
    digits = F.coalesce(is_all_digits(F.col("card_number")), F.lit(False))
    is_reissue = F.col("action") == "reissue"
    ch = (
        changes.groupBy("change_id")
        .agg(F.min(F.struct(*rest)).alias("_row"))
        .select("change_id", "_row.*")
        .where(F.col("action").isin("update", "reissue"))
        .withColumn("_order", F.struct("changed_at", "change_id"))
        .withColumn("_new_mask", F.when(digits, mask_card_number(F.col("card_number"))))
        .withColumn("_new_pan", parse_card_number(F.col("card_number")))
        .join(known, CARD_KEY, "left")
    )
    # The salt lives only as long as this call, so the written hashes cannot be tried out against card numbers.
    salt = secrets.token_hex(16)
    claims = ch.where(is_reissue & digits & F.col("_known")).select(
        "change_id", *CARD_KEY, "_order", F.col("_new_mask").alias("_mask"), _salted("_new_pan", salt).alias("_pan")
    )
    ch = ch.join(settle_claims(claims, cards, vault, salt), "change_id", "left")
    earlier = Window.partitionBy(*CARD_KEY).orderBy("_order").rowsBetween(Window.unboundedPreceding, -1)
    mask_then = F.coalesce(F.last(F.when(~F.col("_taken"), F.col("_new_mask")), ignorenulls=True).over(earlier), "_current")
    ch = ch.withColumn("_mask_then", mask_then)
    reason = (
        F.when(F.col("_known").isNull(), F.lit(CARD_NOT_LOADED))
        .when(is_reissue & ~digits & ~F.col("card_number").eqNullSafe(F.col("_mask_then")), F.lit(BAD_REISSUE_NUMBER))
        .when(F.col("_taken"), F.lit(NUMBER_TAKEN))
    )
    return ch.withColumn("reason", reason).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("applied")).otherwise(F.lit("rejected"))
    )


def apply_card_changes(
    cards: DataFrame, vault: DataFrame, changes: DataFrame, now: dt.datetime
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(cards, vault, rejected changes)`` after applying updates and reissues in order."""
    ch = classify_card_changes(cards, vault, changes)
    applied = ch.where(F.col("outcome") == "applied")
    digits = F.col("_new_mask").isNotNull()
    is_reissue = F.col("action") == "reissue"
    latest = applied.groupBy(*CARD_KEY).agg(
        F.max_by("credit_limit", F.when((F.col("action") == "update") & F.col("credit_limit").isNotNull(), F.col("_order"))).alias(
            "_limit"
        ),
        F.max_by(parse_month_year(F.col("expires")), F.when(is_reissue & parse_month_year(F.col("expires")).isNotNull(), F.col("_order"))).alias(
            "_expires"
        ),
        F.max_by(F.struct("_new_mask", "_new_pan"), F.when(is_reissue & digits, F.col("_order"))).alias("_number"),
        F.lit(True).alias("_changed"),
    )
    joined = cards.join(latest, CARD_KEY, "left")
    out = []
    for f in CARDS.fields:
        name = f.name
        if name == "credit_limit":
            out.append(F.coalesce("_limit", "credit_limit").alias(name))
        elif name == "expires":
            out.append(F.coalesce("_expires", "expires").alias(name))
        elif name == "card_number":
            out.append(F.coalesce("_number._new_mask", "card_number").alias(name))
        elif name == "data_upd":
            out.append(F.when(F.col("_changed"), _ts(now)).otherwise(F.col("data_upd")).alias(name))
        else:
            out.append(F.col(name))
    new_cards = joined.select(*out)
    replaced = joined.where(F.col("_number._new_mask").isNotNull())
    kept_pairs = vault.join(
        replaced.select(F.col("card_number").alias("card_number_dpan")), "card_number_dpan", "left_anti"
    )
    new_pairs = replaced.select(
        F.col("_number._new_mask").alias("card_number_dpan"), F.col("_number._new_pan").alias("card_number_pan")
    )
    rejected = ch.where(F.col("outcome") == "rejected").select("change_id", *CARD_KEY, "action", "reason")
    return new_cards, kept_pairs.unionByName(new_pairs), rejected


def close_requests(cards: DataFrame, facts: DataFrame, changes: DataFrame) -> DataFrame:
    """Each requested close: ``closed``, ``blocked`` (stored facts use the card) or ``unknown``."""
    req = changes.where(F.col("action") == "close").select(*CARD_KEY).distinct()
    loaded = cards.select(*CARD_KEY).withColumn("_loaded", F.lit(True))
    used = facts.select(*CARD_KEY).distinct().withColumn("_used", F.lit(True))
    tagged = req.join(loaded, CARD_KEY, "left").join(used, CARD_KEY, "left")
    outcome = F.when(F.col("_loaded").isNull(), F.lit("unknown")).when(F.col("_used").isNotNull(), F.lit("blocked")).otherwise(
        F.lit("closed")
    )
    return tagged.select(*CARD_KEY, outcome.alias("outcome"))


def close_cards(cards: DataFrame, vault: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cards and vault without the closed cards and their pairs."""
    closed = outcomes.where(F.col("outcome") == "closed").select(*CARD_KEY)
    gone = cards.join(closed, CARD_KEY, "left_semi").select(F.col("card_number").alias("card_number_dpan"))
    return cards.join(closed, CARD_KEY, "left_anti"), vault.join(gone, "card_number_dpan", "left_anti")


def positional_masks(cards: DataFrame, vault: DataFrame, card_register: DataFrame) -> DataFrame:
    """Each card's mask by position beside its present one: (user_id, card_index, old_mask, new_mask, outcome).

    Numbers are taken as written in the register, or from the vault for a card reissued since. Cards whose new masks
    would be equal keep their old ones (``collision``); other cards are ``changed`` or the ``same``.
    """
    written = (
        card_register.where(is_all_digits(F.col("card_number")))
        .select(*CARD_KEY, "card_number", mask_card_number(F.col("card_number")).alias("old_mask"))
        .distinct()
    )
    stored = cards.select(*CARD_KEY, F.col("card_number").alias("old_mask"))
    stored = stored.join(vault.withColumnRenamed("card_number_dpan", "old_mask"), "old_mask")
    numbers = stored.join(
        written.withColumn("card_number_pan", parse_card_number(F.col("card_number"))),
        [*CARD_KEY, "old_mask", "card_number_pan"],
        "left",
    )
    number = F.coalesce(F.col("card_number"), F.col("card_number_pan").cast("string"))
    masks = numbers.select(*CARD_KEY, "old_mask", mask_by_position(number).alias("_mask"))
    shared = F.count(F.lit(1)).over(Window.partitionBy("_mask")) > 1
    outcome = F.when(shared, F.lit("collision")).when(F.col("_mask") == F.col("old_mask"), F.lit("same")).otherwise(F.lit("changed"))
    return masks.withColumn("outcome", outcome).select(
        *CARD_KEY, "old_mask", F.when(F.col("outcome") == "changed", F.col("_mask")).otherwise(F.col("old_mask")).alias("new_mask"), "outcome"
    )


def replace_masks(table: DataFrame, column: str, masks: DataFrame) -> DataFrame:
    """``table`` with each old mask in ``column`` replaced by the new one."""
    new = masks.select(F.col("old_mask").alias(column), "new_mask")
    replaced = table.join(new, column, "left").withColumn(column, F.coalesce("new_mask", column))
    return replaced.select(table.columns)


def unmask_cards(cards: DataFrame, vault: DataFrame, clients: DataFrame) -> DataFrame:
    """Real numbers of every loaded card of the given clients (for authorised investigators only)."""
    chosen = cards.join(clients.select(F.col("client_id").alias("user_id")).distinct(), "user_id", "left_semi")
    return (
        chosen.select("user_id", "card_index", F.col("card_number").alias("card_number_dpan"))
        .join(vault, "card_number_dpan", "left")
        .select("user_id", "card_index", "card_number_dpan", "card_number_pan")
    )


def vault_mismatches(cards: DataFrame, vault: DataFrame) -> DataFrame:
    """Cards whose masked number has no vault pair, vault pairs with no card, and masks held twice."""
    card_masks = cards.select(*CARD_KEY, F.col("card_number").alias("card_number_dpan"))
    no_pair = card_masks.join(vault, "card_number_dpan", "left_anti").select(
        F.lit("card without vault pair").alias("check_name"), *CARD_KEY, "card_number_dpan"
    )
    no_card = vault.join(card_masks, "card_number_dpan", "left_anti").select(
        F.lit("vault pair without card").alias("check_name"),
        F.lit(None).cast("long").alias("user_id"),
        F.lit(None).cast("int").alias("card_index"),
        "card_number_dpan",
    )
    twice = (
        vault.groupBy("card_number_dpan")
        .agg(F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
        .select(
            F.lit("mask held twice in the vault").alias("check_name"),
            F.lit(None).cast("long").alias("user_id"),
            F.lit(None).cast("int").alias("card_index"),
            "card_number_dpan",
        )
    )
    return no_pair.unionByName(no_card).unionByName(twice)
