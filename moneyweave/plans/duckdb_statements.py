"""DuckDB statements that state independently what several jobs return.

They run over the landed tables registered as views under their own names
(``wallet_log``, ``user_log``, ``session_log``, ``session_directory``,
``currency_codes``) with the time zone set to UTC, and serve as test oracles:
the Spark jobs must return the same rows. They use DuckDB's JSON functions,
window functions and ASOF joins instead of the Spark formulation.
"""

from __future__ import annotations

from moneyweave.functions.payload import COMMON_FIELDS, VARIANTS

_NUMBER_KINDS = "('UBIGINT', 'BIGINT', 'HUGEINT', 'DOUBLE', 'INTEGER')"
_INTEGER_KINDS = "('UBIGINT', 'BIGINT', 'HUGEINT', 'INTEGER')"
_UUID_RE = "'[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}'"
_ISO_RE = r"'[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,9})?(Z|[+-][0-9]{2}:[0-9]{2})'"

_SNAKE = {
    "id": "id", "userId": "user_id", "processedAt": "processed_at", "userSessionId": "user_session_id",
    "amount": "amount", "currency": "currency", "openingBalance": "opening_balance",
    "closingBalance": "closing_balance", "moneyType": "money_type", "isOldMoneyEvent": "is_old_money_event",
    "paymentRelatedThing": "payment_related_thing", "transactionRelatedThing": "transaction_related_thing",
    "somethingInteresting": "something_interesting", "birthYear": "birth_year",
    "birthCityPlace": "birth_city_place", "address": "address", "residentCountryCode": "resident_country_code",
    "postalCode": "postal_code", "somethingUtil": "something_util", "clientCountryCode": "client_country_code",
    "reason": "reason",
}


def _fields(topic: str) -> list[str]:
    names = list(COMMON_FIELDS)
    for fields in VARIANTS[topic].values():
        names += [f for f in fields if f not in names]
    return names


def _kind_ok(field: str, expected: str) -> str:
    k = f"k_{field}"
    if expected == "number":
        return f"{k} IN {_NUMBER_KINDS}"
    if expected == "boolean":
        return f"{k} = 'BOOLEAN'"
    if expected == "time":
        return f"({k} = 'VARCHAR' OR {k} IN {_NUMBER_KINDS})"
    return f"{k} = 'VARCHAR'"


def _classify(topic: str) -> str:
    table = f"{topic}_log"
    fields = _fields(topic)
    kinds = ",\n      ".join(f"json_type(j, '$.{f}') AS k_{f}, j->>'$.{f}' AS t_{f}" for f in fields)
    missing, wrong, uuid = [], [], []
    for tag, spec in VARIANTS[topic].items():
        spec = {**COMMON_FIELDS, **spec}
        miss = " OR ".join(f"(k_{f} IS NULL OR k_{f} = 'NULL')" for f, e in spec.items() if e != "optional_uuid")
        bad = " OR ".join(
            f"(k_{f} IS NOT NULL AND k_{f} <> 'NULL' AND k_{f} <> 'VARCHAR')" if e == "optional_uuid"
            else f"NOT ({_kind_ok(f, e)})"
            for f, e in spec.items()
        )
        uu = " OR ".join(
            f"(k_{f} = 'VARCHAR' AND NOT regexp_full_match(t_{f}, {_UUID_RE}))" if e == "optional_uuid"
            else f"NOT regexp_full_match(t_{f}, {_UUID_RE})"
            for f, e in spec.items() if e in ("uuid", "optional_uuid")
        )
        missing.append(f"(tag = '{tag}' AND ({miss}))")
        wrong.append(f"(tag = '{tag}' AND ({bad}))")
        uuid.append(f"(tag = '{tag}' AND ({uu}))")
    tags = ", ".join(f"'{t}'" for t in VARIANTS[topic])
    decoded = []
    for f in fields:
        owners = [t for t, spec in VARIANTS[topic].items() if f in spec or f in COMMON_FIELDS]
        if f == "processedAt":
            value = "event_time"
        elif f in ("id", "userId", "userSessionId"):
            value = f"lower(t_{f})"
        elif f in ("amount", "openingBalance", "closingBalance"):
            value = f"TRY_CAST(json_extract(j, '$.{f}') AS DECIMAL(38,9))"
        elif f == "isOldMoneyEvent":
            value = f"TRY_CAST(json_extract(j, '$.{f}') AS BOOLEAN)"
        else:
            value = f"t_{f}"
        owned = ", ".join(f"'{t}'" for t in owners)
        name = "session_id" if (topic == "session" and f == "id") else _SNAKE[f]
        decoded.append(f"CASE WHEN error IS NULL AND tag IN ({owned}) THEN {value} END AS {name}")
    decoded_sql = ",\n      ".join(decoded)
    return f"""{topic}_deliveries AS (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY kafka_partition, kafka_offset ORDER BY arrived_at) AS rn
      FROM {table}) WHERE rn = 1
  ), {topic}_parsed AS (
    SELECT kafka_partition, kafka_offset, CAST(arrived_at AS TIMESTAMP) AS arrived_at, payload,
      CASE WHEN payload IS NOT NULL AND json_valid(payload) AND json_type(payload) = 'OBJECT' THEN payload END AS j
    FROM {topic}_deliveries
  ), {topic}_kinds AS (
    SELECT *, CASE WHEN json_type(j, '$.type') = 'VARCHAR' THEN j->>'$.type' END AS tag,
      {kinds}
    FROM {topic}_parsed
  ), {topic}_times AS (
    SELECT *,
      CASE WHEN k_processedAt = 'VARCHAR' AND regexp_full_match(t_processedAt, {_ISO_RE})
             THEN date_trunc('millisecond', CAST(TRY_CAST(t_processedAt AS TIMESTAMPTZ) AS TIMESTAMP))
           WHEN k_processedAt IN {_INTEGER_KINDS}
             THEN make_timestamp(TRY_CAST(t_processedAt AS BIGINT) * 1000) END AS event_time
    FROM {topic}_kinds
  ), {topic}_checked AS (
    SELECT *, CASE
      WHEN payload IS NULL THEN 'tombstone'
      WHEN j IS NULL THEN 'bad_json'
      WHEN tag IS NULL OR tag NOT IN ({tags}) THEN 'unknown_type'
      WHEN {' OR '.join(missing)} THEN 'missing_field'
      WHEN {' OR '.join(wrong)} THEN 'wrong_type'
      WHEN {' OR '.join(uuid)} THEN 'bad_uuid'
      WHEN event_time IS NULL THEN 'bad_time'
    END AS error
    FROM {topic}_times
  ), {topic}_all AS (
    SELECT '{topic}' AS topic, kafka_partition, kafka_offset, arrived_at, tag AS type, error, payload,
      {decoded_sql}
    FROM {topic}_checked
  ), {topic}_valid AS (
    SELECT * EXCLUDE (topic, error, payload) FROM {topic}_all WHERE error IS NULL
  )"""


# Decoded deliveries of the three logs: <topic>_all (with error) and <topic>_valid.
DECODED_LOGS_SQL = "WITH " + ",\n  ".join(_classify(t) for t in ("wallet", "user", "session"))

VALIDATE_EVENTS_SQL = DECODED_LOGS_SQL + """
SELECT topic, kafka_partition, kafka_offset, arrived_at, type, error FROM wallet_all
UNION ALL SELECT topic, kafka_partition, kafka_offset, arrived_at, type, error FROM user_all
UNION ALL SELECT topic, kafka_partition, kafka_offset, arrived_at, type, error FROM session_all
"""

# Money, patches and session starts, as further CTEs after DECODED_LOGS_SQL.
_MONEY_CTES = """,
  money AS (
    SELECT kafka_partition, kafka_offset, arrived_at, id, user_id, user_session_id, processed_at, amount,
           currency, closing_balance, money_type, is_old_money_event
    FROM wallet_valid WHERE type IN ('PaymentEvent', 'TransactionEvent')
  ), patches AS (
    SELECT kafka_partition, kafka_offset, arrived_at, id, user_id, processed_at,
      CASE WHEN type = 'ChangeBirthDateEvent' THEN birth_year END AS birth_year,
      CASE WHEN type = 'ChangeAddressEvent' THEN resident_country_code END AS resident_country_code
    FROM user_valid WHERE type IN ('ChangeBirthDateEvent', 'ChangeAddressEvent')
  ), starts AS (
    SELECT kafka_partition, kafka_offset, arrived_at, session_id, user_id, processed_at AS started_at,
           client_country_code
    FROM session_valid WHERE type = 'UserSessionCreatedEvent'
  ), starts_by_instant AS (
    SELECT session_id, started_at, client_country_code FROM (
      SELECT *, row_number() OVER (PARTITION BY session_id, started_at
                                   ORDER BY arrived_at DESC, kafka_partition DESC, kafka_offset DESC) AS rn
      FROM starts) WHERE rn = 1
  )"""

SELECT_MONEY_EVENTS_SQL = DECODED_LOGS_SQL + _MONEY_CTES + "\nSELECT * FROM money\n"

DEDUP_EXACT_SQL = DECODED_LOGS_SQL + _MONEY_CTES + """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, id ORDER BY arrived_at, kafka_partition, kafka_offset) AS rn
  FROM money) WHERE rn = 1
"""

_PASSING_CTE = """,
  passing AS (
    SELECT * EXCLUDE (prev) FROM (
      SELECT *, lag(arrived_at) OVER (PARTITION BY user_id, id
                                      ORDER BY arrived_at, kafka_partition, kafka_offset) AS prev
      FROM money)
    WHERE prev IS NULL OR arrived_at >= prev + INTERVAL 60 SECOND
  )"""

DEDUP_SLIDING_TTL_SQL = DECODED_LOGS_SQL + _MONEY_CTES + _PASSING_CTE + "\nSELECT * FROM passing\n"

_LATE_CTE = """,
  marked AS (
    SELECT m.*,
      CASE WHEN mw IS NOT NULL AND ms IS NOT NULL THEN least(mw, ms) - INTERVAL 20 SECOND END AS watermark
    FROM (
      SELECT m.*,
        (SELECT max(w.processed_at) FROM wallet_valid w WHERE w.arrived_at < m.arrived_at) AS mw,
        (SELECT max(s.processed_at) FROM session_valid s WHERE s.arrived_at < m.arrived_at) AS ms
      FROM money m) m
  ), late AS (
    SELECT * EXCLUDE (mw, ms), coalesce(processed_at < watermark, false) AS is_late FROM marked
  )"""

ROUTE_LATE_SQL = DECODED_LOGS_SQL + _MONEY_CTES + _LATE_CTE + """
SELECT kafka_partition, kafka_offset, id, user_id, processed_at, arrived_at, watermark, is_late FROM late
"""

# The start in force: the latest start at or before the money if it is within a
# day, else the earliest later start. ASOF joins find both neighbours.
_SESSION_CTE = """,
  with_prev AS (
    SELECT m.*, p.started_at AS prev_at, p.client_country_code AS prev_country
    FROM session_input m ASOF LEFT JOIN starts_by_instant p
      ON m.user_session_id = p.session_id AND m.processed_at >= p.started_at
  ), with_next AS (
    SELECT m.*, n.started_at AS next_at, n.client_country_code AS next_country
    FROM with_prev m ASOF LEFT JOIN starts_by_instant n
      ON m.user_session_id = n.session_id AND m.processed_at < n.started_at
  ), resolved AS (
    SELECT *,
      CASE WHEN user_session_id IS NULL THEN 'no_session'
           WHEN prev_at IS NOT NULL AND processed_at <= prev_at + INTERVAL 1 DAY THEN 'matched'
           WHEN next_at IS NOT NULL THEN 'starts_later'
           ELSE 'pending' END AS outcome
    FROM with_next
  ), sessioned AS (
    SELECT * EXCLUDE (prev_at, prev_country, next_at, next_country),
      CASE outcome WHEN 'matched' THEN prev_at WHEN 'starts_later' THEN next_at END AS session_started_at,
      CASE outcome WHEN 'matched' THEN prev_country WHEN 'starts_later' THEN next_country END
        AS client_country_code,
      CASE WHEN outcome = 'pending' THEN CASE WHEN prev_at IS NULL THEN 'unknown' ELSE 'expired' END END
        AS reason
    FROM resolved
  )"""

SESSION_JOIN_SQL = DECODED_LOGS_SQL + _MONEY_CTES + ",\n  session_input AS (SELECT * FROM money)" + _SESSION_CTE + """
SELECT kafka_partition, kafka_offset, id, user_id, user_session_id, processed_at, session_started_at,
       client_country_code, outcome
FROM sessioned WHERE outcome <> 'pending'
"""

SESSION_PENDING_SQL = DECODED_LOGS_SQL + _MONEY_CTES + """,
  session_input AS (SELECT * FROM money WHERE NOT is_old_money_event AND user_session_id IS NOT NULL)""" + \
    _SESSION_CTE + """
SELECT kafka_partition, kafka_offset, id, user_id, user_session_id, processed_at, reason
FROM sessioned WHERE outcome = 'pending'
"""

# Per attribute, the patch with the greatest (processed_at, id) strictly before the money.
_PROFILE_CTE = """,
  birth AS (
    SELECT user_id, processed_at, arg_max(birth_year, id) AS birth_year
    FROM patches WHERE birth_year IS NOT NULL GROUP BY user_id, processed_at
  ), country AS (
    SELECT user_id, processed_at, arg_max(resident_country_code, id) AS resident_country_code
    FROM patches WHERE resident_country_code IS NOT NULL GROUP BY user_id, processed_at
  ), profiled AS (
    SELECT m.*, b.birth_year, c.resident_country_code,
           (b.birth_year IS NOT NULL OR c.resident_country_code IS NOT NULL) AS has_profile
    FROM profile_input m
    ASOF LEFT JOIN birth b ON m.user_id = b.user_id AND m.processed_at > b.processed_at
    ASOF LEFT JOIN country c ON m.user_id = c.user_id AND m.processed_at > c.processed_at
  )"""

PROFILE_ASOF_JOIN_SQL = DECODED_LOGS_SQL + _MONEY_CTES + ",\n  profile_input AS (SELECT * FROM money)" + \
    _PROFILE_CTE + """
SELECT kafka_partition, kafka_offset, id, user_id, processed_at, birth_year, resident_country_code, has_profile
FROM profiled
"""

PROFILE_SNAPSHOT_SQL = DECODED_LOGS_SQL + _MONEY_CTES + """
SELECT user_id,
  arg_max(birth_year, (processed_at, id)) FILTER (WHERE birth_year IS NOT NULL) AS birth_year,
  max(processed_at) FILTER (WHERE birth_year IS NOT NULL) AS birth_year_at,
  arg_max(resident_country_code, (processed_at, id)) FILTER (WHERE resident_country_code IS NOT NULL)
    AS resident_country_code,
  max(processed_at) FILTER (WHERE resident_country_code IS NOT NULL) AS resident_country_at
FROM patches GROUP BY user_id
"""

_DEDUPED_CTE = """,
  deduped AS (
    SELECT * EXCLUDE (rn) FROM (
      SELECT *, row_number() OVER (PARTITION BY user_id, id ORDER BY arrived_at, kafka_partition, kafka_offset) AS rn
      FROM money) WHERE rn = 1
  )"""

FIRST_OCCURRENCE_SQL = DECODED_LOGS_SQL + _MONEY_CTES + _DEDUPED_CTE + """
SELECT user_id, id, kafka_partition, kafka_offset, money_type, processed_at,
  row_number() OVER (PARTITION BY user_id, money_type ORDER BY processed_at, id) = 1 AS first_occurrence
FROM deduped
"""

EVENT_TIME_SEQUENCE_SQL = DECODED_LOGS_SQL + _MONEY_CTES + _DEDUPED_CTE + """
SELECT user_id, id, processed_at, row_number() OVER (PARTITION BY user_id ORDER BY processed_at, id) AS seq
FROM deduped
"""

ENRICH_TRANSACTIONS_SQL = DECODED_LOGS_SQL + _MONEY_CTES + """,
  money_all AS (SELECT * FROM money)""".replace("money_all", "money_src") + _PASSING_CTE.replace(
    "FROM money)", "FROM money_src)") + _LATE_CTE.replace("FROM money m)", "FROM passing m)") + """,
  session_input AS (SELECT * FROM late WHERE NOT (is_old_money_event OR is_late))""" + _SESSION_CTE + """,
  looked_up AS (
    SELECT l.* EXCLUDE (watermark, is_late), 'lookup' AS route, d.client_country_code
    FROM late l LEFT JOIN session_directory d ON l.user_session_id = d.session_id
    WHERE l.is_old_money_event OR l.is_late
  ), emitted AS (
    SELECT kafka_partition, kafka_offset, arrived_at, id, user_id, user_session_id, processed_at, amount,
           currency, closing_balance, money_type, is_old_money_event, route, client_country_code
    FROM looked_up
    UNION ALL
    SELECT kafka_partition, kafka_offset, arrived_at, id, user_id, user_session_id, processed_at, amount,
           currency, closing_balance, money_type, is_old_money_event, outcome AS route, client_country_code
    FROM sessioned WHERE outcome <> 'pending'
  ), profile_input AS (SELECT * FROM emitted)""" + _PROFILE_CTE + """
SELECT kafka_partition, kafka_offset, arrived_at, id, user_id, user_session_id, processed_at, amount, currency,
       closing_balance, money_type, is_old_money_event, route, client_country_code, birth_year,
       resident_country_code, has_profile,
       row_number() OVER (PARTITION BY user_id, money_type ORDER BY processed_at, id, arrived_at) = 1
         AS first_occurrence
FROM profiled
"""
