"""Validating and decoding the JSON payloads of the three topics.

Every check is a column expression over Spark's VARIANT type, so decoding runs
inside whole-stage code generation with no Python in the data path. A message is
valid only when it passes every check below; otherwise ``error`` names the first
failing one, in this order:

``tombstone``      the payload is null
``bad_json``       the payload is not one complete JSON object
``unknown_type``   ``type`` is not exactly one of the topic's tags
``missing_field``  a field of the variant is absent or JSON null (only ``userSessionId`` may be)
``wrong_type``     a field has the wrong JSON type, or a number too large for its column
``bad_uuid``       ``id``, ``userId`` or a present ``userSessionId`` is not 8-4-4-4-12 hex digits
``bad_time``       ``processedAt`` is neither ISO-8601 with 'T' and a zone, nor integer epoch milliseconds

Extra fields never matter.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Payload fields every event carries, with the JSON kind each must have.
COMMON_FIELDS = {"id": "uuid", "userId": "uuid", "processedAt": "time"}

# Event tags of each topic and the fields each tag requires, with their JSON kind.
VARIANTS = {
    "wallet": {
        "PaymentEvent": {
            "userSessionId": "optional_uuid",
            "amount": "number",
            "currency": "string",
            "openingBalance": "number",
            "closingBalance": "number",
            "moneyType": "string",
            "paymentRelatedThing": "string",
            "isOldMoneyEvent": "boolean",
        },
        "TransactionEvent": {
            "userSessionId": "optional_uuid",
            "amount": "number",
            "currency": "string",
            "openingBalance": "number",
            "closingBalance": "number",
            "moneyType": "string",
            "transactionRelatedThing": "string",
            "isOldMoneyEvent": "boolean",
        },
        "KindOfWalletEvent": {"somethingInteresting": "string"},
    },
    "user": {
        "ChangeBirthDateEvent": {"birthYear": "string", "birthCityPlace": "string"},
        "ChangeAddressEvent": {"address": "string", "residentCountryCode": "string", "postalCode": "string"},
        "OtherUserEvent": {"somethingUtil": "string"},
    },
    "session": {
        "UserSessionCreatedEvent": {"clientCountryCode": "string"},
        "UserSessionClosedEvent": {"reason": "string"},
    },
}

# Decoded column of each payload field, in output order per topic. Session ids of
# the session topic are the event's own id.
DECODED_COLUMNS = {
    "wallet": [
        ("id", "id"), ("userId", "user_id"), ("processedAt", "processed_at"),
        ("userSessionId", "user_session_id"), ("amount", "amount"), ("currency", "currency"),
        ("openingBalance", "opening_balance"), ("closingBalance", "closing_balance"),
        ("moneyType", "money_type"), ("isOldMoneyEvent", "is_old_money_event"),
        ("paymentRelatedThing", "payment_related_thing"),
        ("transactionRelatedThing", "transaction_related_thing"),
        ("somethingInteresting", "something_interesting"),
    ],
    "user": [
        ("id", "id"), ("userId", "user_id"), ("processedAt", "processed_at"),
        ("birthYear", "birth_year"), ("birthCityPlace", "birth_city_place"), ("address", "address"),
        ("residentCountryCode", "resident_country_code"), ("postalCode", "postal_code"),
        ("somethingUtil", "something_util"),
    ],
    "session": [
        ("id", "session_id"), ("userId", "user_id"), ("processedAt", "processed_at"),
        ("clientCountryCode", "client_country_code"), ("reason", "reason"),
    ],
}

ERROR_CODES = ["tombstone", "bad_json", "unknown_type", "missing_field", "wrong_type", "bad_uuid", "bad_time"]

MONEY_DECIMAL = "decimal(38,9)"
# Years 1 to 9999; a greater number, such as a time in nanoseconds, is not a time in milliseconds.
EPOCH_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)
UUID_PATTERN = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})\z"
ISO_UTC_ZONE_PATTERN = r"(Z|\+00:00)\z"
_INTEGER_KINDS = ["TINYINT", "SMALLINT", "INT", "BIGINT"]
_FLOAT_KINDS = ["FLOAT", "DOUBLE"]


def with_parsed(messages: DataFrame) -> DataFrame:
    """Adds ``_v``: the payload as VARIANT when it is one complete JSON object, else null.

    The parser ignores what follows the first value. So the payload is parsed as the
    first of two elements of an array: anything after the object spoils the array or
    moves its end.
    """
    wrapped = messages.withColumn("_w", F.try_parse_json(F.concat(F.lit("["), F.col("payload"), F.lit(",0]"))))
    alone = F.expr("try_variant_get(_w, '$[1]', 'int') = 0 AND try_variant_get(_w, '$[2]', 'variant') IS NULL")
    is_object = F.col("payload").rlike(r"^\s*\{")
    return wrapped.withColumn("_v", F.when(is_object & alone, F.expr("try_variant_get(_w, '$[0]', 'variant')"))).drop("_w")


def field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def kind(v: Column, name: str) -> Column:
    """JSON kind of a field: STRING, BOOLEAN, BIGINT, DECIMAL(p,s), DOUBLE, VOID (null) ... or null when absent."""
    if v is _PREPARED:
        return F.col(f"_k_{name}")
    return F.schema_of_variant(field(v, name))


def text(v: Column, name: str) -> Column:
    if v is _PREPARED:
        return F.col(f"_t_{name}")
    return F.try_variant_get(v, f"$.{name}", "string")


class _Prepared:
    """Marker: read field kinds and texts from columns computed once per row."""


_PREPARED = _Prepared()


def _all_fields(topic: str) -> list[str]:
    names = ["type", *COMMON_FIELDS]
    for fields in VARIANTS[topic].values():
        names += [f for f in fields if f not in names]
    return names


def _field_kinds(topic: str) -> dict[str, str]:
    """The JSON kind each field of a topic must have (the same in every variant that has it)."""
    kinds = dict(COMMON_FIELDS)
    for fields in VARIANTS[topic].values():
        kinds.update(fields)
    return kinds


def _prepare(messages: DataFrame, topic: str) -> DataFrame:
    """Parses each payload once and extracts every field's JSON kind, text and checks once."""
    df = with_parsed(messages)
    names = _all_fields(topic)
    cols = [f"schema_of_variant(try_variant_get(_v, '$.{f}', 'variant')) AS _k_{f}" for f in names]
    cols += [f"try_variant_get(_v, '$.{f}', 'string') AS _t_{f}" for f in names]
    prepared = df.selectExpr("*", *cols)
    checks = []
    for f, expected in _field_kinds(topic).items():
        checks.append(f"{_sql_absent(f)} AS _a_{f}")
        if expected == "optional_uuid":
            checks.append(f"coalesce(_k_{f} = 'STRING', false) AS _ok_{f}")
        else:
            checks.append(f"coalesce({_sql_kind_ok(f, expected)}, false) AS _ok_{f}")
    prepared = prepared.selectExpr("*", *checks)
    p = _PREPARED
    uuids = [f for f in ("id", "userId", "userSessionId") if f in names]
    prepared = prepared.select(
        "*",
        event_time(p).alias("_event_time"),
        F.when(kind(p, "type") == F.lit("STRING"), text(p, "type")).alias("_tag"),
        *[F.coalesce(uuid_ok(text(p, f)), F.lit(False)).alias(f"_u_{f}") for f in uuids],
    )
    # A one-row generator per message keeps the parse and the checks below it: the
    # optimizer cannot push later filters on these columns underneath (which would
    # re-parse the payload once per use), and the rules above it stay small.
    return prepared.select(F.inline(F.array(F.struct(*[F.col(c) for c in prepared.columns]))))


def _is_number(k: Column) -> Column:
    return k.isin(*_INTEGER_KINDS, *_FLOAT_KINDS) | k.startswith("DECIMAL")


def time_form(v) -> Column:
    """How ``processedAt`` is written: iso_utc, iso_offset, epoch_ms or invalid (null when not a string or number)."""
    k = kind(v, "processedAt")
    raw = text(v, "processedAt")
    iso_instant = raw.try_cast("timestamp")
    return (
        F.when(k == F.lit("STRING"),
               F.when(raw.rlike(ISO_TIME_PATTERN) & iso_instant.isNotNull(),
                      F.when(raw.rlike(ISO_UTC_ZONE_PATTERN), F.lit("iso_utc")).otherwise(F.lit("iso_offset")))
               .otherwise(F.lit("invalid")))
        .when(k.isin(*_INTEGER_KINDS), F.lit("epoch_ms"))
        .when(_is_number(k), F.lit("invalid"))
    )


def event_time(v) -> Column:
    """The instant ``processedAt`` names, in UTC, truncated to the millisecond; null when invalid."""
    k = kind(v, "processedAt")
    raw = text(v, "processedAt")
    from_iso = F.when(raw.rlike(ISO_TIME_PATTERN), raw.try_cast("timestamp"))
    epoch = F.when(k.isin(*_INTEGER_KINDS), raw).try_cast("bigint")
    from_epoch = F.timestamp_millis(F.when(epoch.between(*EPOCH_MILLIS), epoch))
    instant = F.when(k == F.lit("STRING"), from_iso).when(k.isin(*_INTEGER_KINDS), from_epoch)
    return F.date_trunc("MILLISECOND", instant)


def uuid_ok(c: Column) -> Column:
    return c.rlike(UUID_PATTERN)


# The checks below are written as SQL text over the prepared columns (``_k_<field>``
# kinds, ``_t_<field>`` texts, ``_u_<field>`` UUID shape), so a whole rule is one
# expression handed to Spark at once.

_SQL_NUMBER = "({k} IN ('TINYINT', 'SMALLINT', 'INT', 'BIGINT', 'FLOAT', 'DOUBLE') OR {k} LIKE 'DECIMAL%')"


def _sql_absent(f: str) -> str:
    return f"(_k_{f} IS NULL OR _k_{f} = 'VOID')"


def _sql_kind_ok(f: str, expected: str) -> str:
    k = f"_k_{f}"
    if expected == "number":  # that the decoded column can hold
        return f"({_SQL_NUMBER.format(k=k)} AND try_variant_get(_v, '$.{f}', '{MONEY_DECIMAL}') IS NOT NULL)"
    if expected == "boolean":
        return f"{k} = 'BOOLEAN'"
    if expected == "time":
        return f"({k} = 'STRING' OR {_SQL_NUMBER.format(k=k)})"
    return f"coalesce({k} = 'STRING', false)"


def _sql_any(conds: list[str]) -> str:
    return "(" + " OR ".join(conds) + ")" if conds else "false"


def error_sql(topic: str) -> str:
    """SQL for the first failing check of a message, or null when it is valid.

    It reads the per-field flags of ``_prepare``: ``_a_<f>`` (absent or null),
    ``_ok_<f>`` (JSON kind as required) and ``_u_<f>`` (UUID shape).
    """
    tags = VARIANTS[topic]
    common = list(COMMON_FIELDS)

    def per_tag(rule) -> str:
        branches = " ".join(f"WHEN '{name}' THEN {rule(list(fields.items()))}" for name, fields in tags.items())
        return f"CASE _tag {branches} ELSE false END"

    missing_common = _sql_any([f"_a_{f}" for f in common])
    missing = per_tag(lambda fs: _sql_any([f"_a_{f}" for f, e in fs if e != "optional_uuid"]))
    wrong_common = _sql_any([f"NOT _ok_{f}" for f in common])
    wrong = per_tag(lambda fs: _sql_any(
        [f"(NOT _a_{f} AND NOT _ok_{f})" if e == "optional_uuid" else f"NOT _ok_{f}" for f, e in fs]))
    uuid_common = _sql_any([f"NOT _u_{f}" for f, e in COMMON_FIELDS.items() if e == "uuid"])
    uuid = per_tag(lambda fs: _sql_any([f"(NOT _a_{f} AND NOT _u_{f})" for f, e in fs if e == "optional_uuid"]))
    tag_list = ", ".join(f"'{t}'" for t in tags)
    return (
        "CASE WHEN payload IS NULL THEN 'tombstone' "
        "WHEN _v IS NULL THEN 'bad_json' "
        f"WHEN _tag IS NULL OR _tag NOT IN ({tag_list}) THEN 'unknown_type' "
        f"WHEN {missing_common} OR {missing} THEN 'missing_field' "
        f"WHEN {wrong_common} OR {wrong} THEN 'wrong_type' "
        f"WHEN {uuid_common} OR {uuid} THEN 'bad_uuid' "
        "WHEN _event_time IS NULL THEN 'bad_time' END"
    )


def _decoded_sql(topic: str, json_name: str) -> str:
    """SQL for a field's decoded value: null unless the message is valid and its variant has the field."""
    owners = [t for t, fields in VARIANTS[topic].items() if json_name in fields or json_name in COMMON_FIELDS]
    if json_name == "processedAt":
        value = "_event_time"
    elif json_name in ("id", "userId", "userSessionId"):
        value = f"lower(_t_{json_name})"
    elif json_name in ("amount", "openingBalance", "closingBalance"):
        value = f"try_variant_get(_v, '$.{json_name}', '{MONEY_DECIMAL}')"
    elif json_name == "isOldMoneyEvent":
        value = f"try_variant_get(_v, '$.{json_name}', 'boolean')"
    else:
        value = f"_t_{json_name}"
    owned = ", ".join(f"'{t}'" for t in owners)
    return f"CASE WHEN error IS NULL AND type IN ({owned}) THEN {value} END"


def classify(messages: DataFrame, topic: str) -> DataFrame:
    """Adds ``type`` (the payload's tag when it is a JSON string) and ``error`` to a topic's messages."""
    df = _prepare(messages, topic)
    return df.select("*", F.col("_tag").alias("type"), F.expr(error_sql(topic)).alias("error"))


def decode(messages: DataFrame, topic: str, keep: list[str] | None = None) -> DataFrame:
    """Classifies each message and decodes its fields into snake-case columns.

    Fields of invalid messages are null. ``keep`` lists the input columns to carry.
    """
    keep = keep if keep is not None else [c for c in messages.columns if c not in ("payload", "msg_key")]
    df = classify(messages, topic)
    decoded = [F.expr(_decoded_sql(topic, src)).alias(dst) for src, dst in DECODED_COLUMNS[topic]]
    return df.select(*[F.col(c) for c in keep], "type", "error", *decoded, "payload")


def decoded_valid(messages: DataFrame, topic: str) -> DataFrame:
    """Valid messages only, in the topic's decoded shape (no payload, no error)."""
    df = decode(messages, topic)
    cols = [c for c in df.columns if c not in ("error", "payload", "topic")]
    return df.where(F.col("error").isNull()).select(*cols)
