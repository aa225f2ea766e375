"""The queries' results stated in plain SQL for DuckDB, as an independent check.

Each constant is one self-contained query over the stored tables registered
as views under their own names (payment_messages, payment_files,
sender_stats, receiver_stats, batch_ledger, outcome_counters). They share
nothing with the Spark code but the rules: records are decoded and
validated in SQL, and the stats history is a recursive CTE that applies the
rules one window at a time.
"""

from __future__ import annotations

# Well-formed UTF-8 byte sequences, written as upper-case hex (Unicode
# Standard, table 3-7).
UTF8_WELL_FORMED_HEX = (
    "[0-7][0-9A-F]"
    "|(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]"
    "|E0[AB][0-9A-F][89AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F][89AB][0-9A-F]"
    "|ED[89][0-9A-F][89AB][0-9A-F]"
    "|F0(?:9[0-9A-F]|[AB][0-9A-F])(?:[89AB][0-9A-F]){2}"
    "|F[1-3](?:[89AB][0-9A-F]){3}"
    "|F48[0-9A-F](?:[89AB][0-9A-F]){2}"
)
# Cut-off starts of those sequences; each is replaced by a single U+FFFD.
UTF8_TRUNCATED_HEX = (
    "E0[AB][0-9A-F]"
    "|(?:E[1-9A-C]|E[EF])[89AB][0-9A-F]"
    "|ED[89][0-9A-F]"
    "|F0(?:9[0-9A-F]|[AB][0-9A-F])(?:[89AB][0-9A-F])?"
    "|F[1-3][89AB][0-9A-F](?:[89AB][0-9A-F])?"
    "|F48[0-9A-F](?:[89AB][0-9A-F])?"
)

DECODED_VALUE_SQL = f"""coalesce(try(decode(value)), decode(unhex(array_to_string(
    list_transform(
        string_split(regexp_replace(hex(value), '({UTF8_WELL_FORMED_HEX}|{UTF8_TRUNCATED_HEX}|[0-9A-F]{{2}})', '\\1,', 'g'), ','),
        lambda t: CASE WHEN t = '' OR regexp_full_match(t, '{UTF8_WELL_FORMED_HEX}') THEN t ELSE 'EFBFBD' END),
    ''))))"""

TX_DT_SHAPE = "[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z"


def _utc(col: str) -> str:
    return f"timezone('UTC', CAST({col} AS TIMESTAMPTZ))"


def _tx_id(kind: str) -> str:
    h = f"sha256(concat_ws('|', '{kind}', origin, CAST(part_no AS VARCHAR), CAST(position AS VARCHAR)))"
    return (
        f"concat_ws('-', substr({h}, 1, 8), substr({h}, 9, 4), substr({h}, 13, 4), "
        f"substr({h}, 17, 4), substr({h}, 21, 12))"
    )


def _classified(prepared: str, kind: str, n: int, first: int) -> str:
    i = first + 1  # DuckDB lists are 1-based
    return f"""SELECT *, {_tx_id(kind)} AS tx_id,
        CASE WHEN len(f) <> {n} THEN 'field_count'
             WHEN tx_dt IS NULL THEN 'bad_timestamp'
             WHEN from_party_id = '' OR to_party_id = '' THEN 'missing_party' END AS error
    FROM (SELECT *,
        CASE WHEN regexp_full_match(f[{i}], '{TX_DT_SHAPE}') THEN try_strptime(f[{i}], '%Y-%m-%dT%H:%M:%SZ') END AS tx_dt,
        f[{i + 1}] AS from_party_id, f[{i + 2}] AS from_party_name,
        f[{i + 3}] AS to_party_id, f[{i + 4}] AS to_party_name
        FROM (SELECT *, string_split(text, ';') AS f FROM {prepared}))"""


# Common table expressions: prepared records, their classification, and T.
RECORDS_CTE = f"""msg_text AS (
    SELECT topic AS origin, CAST(part_no AS INTEGER) AS part_no, CAST(msg_offset AS BIGINT) AS position,
           {_utc('publish_ts')} AS publish_ts,
           regexp_replace({DECODED_VALUE_SQL}, '[\\r\\n]+$', '') AS text
    FROM payment_messages),
line_text AS (
    SELECT file_name AS origin, CAST(0 AS INTEGER) AS part_no, CAST(line_no AS BIGINT) AS position,
           regexp_replace(coalesce(line, ''), '\\r$', '') AS text
    FROM payment_files),
msg_class AS ({_classified('msg_text', 'topic', 7, 2)}),
line_class AS ({_classified('line_text', 'file', 5, 0)}),
t AS (
    SELECT origin, part_no, position, tx_id, tx_dt, from_party_id, from_party_name, to_party_id, to_party_name
    FROM msg_class WHERE error IS NULL
    UNION ALL
    SELECT origin, part_no, position, tx_id, tx_dt, from_party_id, from_party_name, to_party_id, to_party_name
    FROM line_class WHERE error IS NULL)"""

TX_COLS = "origin, part_no, position, tx_id, tx_dt, from_party_id, from_party_name, to_party_id, to_party_name"

STORED_CTE = """stored AS (
    SELECT 'sender' AS role, from_party_id AS party_id, CAST(last_cnt AS BIGINT) AS last_cnt,
           CAST(max_cnt AS BIGINT) AS max_cnt, CAST(max_limit AS BIGINT) AS max_limit,
           CAST(chg_limit AS DOUBLE) AS chg_limit, blacklisted, reason
    FROM sender_stats
    UNION ALL
    SELECT 'receiver', to_party_id, CAST(last_cnt AS BIGINT), CAST(max_cnt AS BIGINT),
           CAST(max_limit AS BIGINT), CAST(chg_limit AS DOUBLE), blacklisted, reason
    FROM receiver_stats)"""

ORIGIN_CTE = f"""origin AS (
    SELECT coalesce(max(CASE WHEN process_end_dt IS NOT NULL THEN {_utc('batch_end_dt')} END),
                    CAST(current_date - 1 AS TIMESTAMP)) AS s
    FROM batch_ledger)"""

ACTIVITY_CTE = """activity AS (
    SELECT origin, part_no, position, 'sender' AS role, from_party_id AS party_id, from_party_name AS party_name, tx_dt FROM t
    UNION ALL
    SELECT origin, part_no, position, 'receiver', to_party_id, to_party_name, tx_dt FROM t)"""


def _step(policy: str, ml0: int, cl0: float) -> str:
    """SQL of one history step over a row with cnt and the previous state
    p_ex, p_last, p_mx, p_ml, p_cl, p_bl."""
    upd_vol = "(greatest(coalesce(p_mx, cnt), cnt) > p_ml)"
    upd_acc = "coalesce(p_last <> 0 AND CAST(cnt AS DOUBLE) / p_last > p_cl, false)"
    step = {
        "sticky": "CASE WHEN p_ex AND p_bl THEN 'frozen' WHEN NOT p_ex THEN 'fresh' ELSE 'update' END",
        "reset": "CASE WHEN NOT p_ex OR p_bl THEN 'fresh' ELSE 'update' END",
        "overwrite": f"CASE WHEN NOT p_ex OR p_bl OR {upd_vol} OR {upd_acc} THEN 'fresh' ELSE 'update' END",
    }[policy]
    return f"""SELECT role, party_id, k, window_start, cnt,
        CASE step WHEN 'frozen' THEN p_last ELSE cnt END AS last_cnt,
        CASE step WHEN 'frozen' THEN p_mx WHEN 'fresh' THEN cnt ELSE greatest(p_mx, cnt) END AS max_cnt,
        CASE step WHEN 'fresh' THEN CAST({ml0} AS BIGINT) ELSE p_ml END AS max_limit,
        CASE step WHEN 'fresh' THEN CAST({cl0} AS DOUBLE) ELSE p_cl END AS chg_limit,
        CASE step WHEN 'frozen' THEN p_bl WHEN 'fresh' THEN cnt > {ml0} ELSE upd_vol OR upd_acc END AS blacklisted,
        step,
        CASE step WHEN 'fresh' THEN cnt > {ml0} WHEN 'update' THEN upd_vol END AS volume,
        CASE step WHEN 'fresh' THEN false WHEN 'update' THEN upd_acc END AS acceleration,
        p_ex AS prev_exists, p_bl AS prev_blacklisted, p_last AS prev_cnt, p_mx AS prev_max_cnt
    FROM (SELECT *, {step} AS step FROM (SELECT *, {upd_vol} AS upd_vol, {upd_acc} AS upd_acc FROM prev))"""


def history_ctes(
    policy: str = "sticky", ml0: int = 30, cl0: float = 3.0, days: int = 1, activity: str = ACTIVITY_CTE
) -> str:
    """CTEs up to ``hist``: the state after every active window of every party."""
    width = days * 86400
    step = _step(policy, ml0, cl0)
    return f"""{RECORDS_CTE},
{STORED_CTE},
{ORIGIN_CTE},
{activity},
wcounts AS (
    SELECT role, party_id, window_start, count(*) AS cnt FROM (
        SELECT a.role, a.party_id,
               o.s + to_seconds(CAST(floor(date_diff('second', o.s, a.tx_dt) / {width}) AS BIGINT) * {width}) AS window_start
        FROM activity a, origin o WHERE a.tx_dt >= o.s)
    GROUP BY role, party_id, window_start),
seq AS (SELECT *, row_number() OVER (PARTITION BY role, party_id ORDER BY window_start) AS k FROM wcounts),
hist AS (
    WITH prev AS (
        SELECT c.role, c.party_id, c.k, c.window_start, c.cnt,
               s.party_id IS NOT NULL AS p_ex, s.last_cnt AS p_last, s.max_cnt AS p_mx,
               s.max_limit AS p_ml, s.chg_limit AS p_cl, coalesce(s.blacklisted, false) AS p_bl
        FROM seq c LEFT JOIN stored s ON c.role = s.role AND c.party_id = s.party_id
        WHERE c.k = 1)
    {step}
    UNION ALL
    (WITH prev AS (
        SELECT c.role, c.party_id, c.k, c.window_start, c.cnt,
               true AS p_ex, h.last_cnt AS p_last, h.max_cnt AS p_mx,
               h.max_limit AS p_ml, h.chg_limit AS p_cl, h.blacklisted AS p_bl
        FROM hist h JOIN seq c ON c.role = h.role AND c.party_id = h.party_id AND c.k = h.k + 1)
    {step}))"""


HISTORY_COLS = "role, party_id, window_start, cnt, last_cnt, max_cnt, max_limit, chg_limit, blacklisted"
STATE_COLS = "role, party_id, last_cnt, max_cnt, max_limit, chg_limit, blacklisted"

LATEST_CTE = """latest AS (
    SELECT role, party_id, last_cnt, max_cnt, max_limit, chg_limit, blacklisted FROM (
        SELECT *, row_number() OVER (PARTITION BY role, party_id ORDER BY k DESC) AS rn FROM hist) WHERE rn = 1
    UNION ALL
    SELECT s.role, s.party_id, s.last_cnt, s.max_cnt, s.max_limit, s.chg_limit, s.blacklisted
    FROM stored s WHERE NOT EXISTS (SELECT 1 FROM hist h WHERE h.role = s.role AND h.party_id = s.party_id))"""

BREACH_CTE = """breach AS (
    SELECT role, party_id, window_start, cnt, volume, acceleration FROM (
        SELECT *, row_number() OVER (PARTITION BY role, party_id ORDER BY window_start) AS rn
        FROM hist WHERE NOT prev_blacklisted AND blacklisted) WHERE rn = 1)"""

SCREEN_CTE = """day_state AS (
    SELECT role, party_id, window_start AS day, prev_exists AS known, prev_blacklisted AS bl FROM hist),
tx_days AS (
    SELECT t.*, o.s, date_trunc('day', t.tx_dt) AS day FROM t, origin o),
decided AS (
    SELECT x.origin, x.part_no, x.position, x.tx_id, x.tx_dt, x.from_party_id, x.to_party_id,
           coalesce(fb, false) OR coalesce(tb, false) AS denied,
           NOT coalesce(fk, false) OR NOT coalesce(tk, false) AS unknown,
           CASE WHEN coalesce(fb, false) AND coalesce(tb, false) THEN 'both parties are blacklisted'
                WHEN coalesce(fb, false) THEN 'from party is blacklisted'
                WHEN coalesce(tb, false) THEN 'to party is blacklisted'
                ELSE 'neither party is blacklisted' END AS reason
    FROM (
        SELECT d.*,
            CASE WHEN d.day < d.s THEN ss.party_id IS NOT NULL ELSE fs.known END AS fk,
            CASE WHEN d.day < d.s THEN ss.blacklisted ELSE fs.bl END AS fb,
            CASE WHEN d.day < d.s THEN rs.party_id IS NOT NULL ELSE ts.known END AS tk,
            CASE WHEN d.day < d.s THEN rs.blacklisted ELSE ts.bl END AS tb
        FROM tx_days d
        LEFT JOIN day_state fs ON fs.role = 'sender' AND fs.party_id = d.from_party_id AND fs.day = d.day
        LEFT JOIN day_state ts ON ts.role = 'receiver' AND ts.party_id = d.to_party_id AND ts.day = d.day
        LEFT JOIN stored ss ON ss.role = 'sender' AND ss.party_id = d.from_party_id
        LEFT JOIN stored rs ON rs.role = 'receiver' AND rs.party_id = d.to_party_id) x)"""

DECISION_COLS = "origin, part_no, position, tx_dt, from_party_id, to_party_id, denied, unknown, reason"


def _with(*ctes: str) -> str:
    return "WITH RECURSIVE " + ",\n".join(ctes)


def _hist(policy="sticky", ml0=30, cl0=3.0, days=1) -> str:
    return history_ctes(policy, ml0, cl0, days)


# --- parsing ---------------------------------------------------------------

PARSE_MESSAGES_SQL = f"{_with(RECORDS_CTE)} SELECT {TX_COLS} FROM msg_class WHERE error IS NULL"
PARSE_FILE_LINES_SQL = f"{_with(RECORDS_CTE)} SELECT {TX_COLS} FROM line_class WHERE error IS NULL"
QUARANTINE_SQL = f"""{_with(RECORDS_CTE)}
SELECT origin, part_no, position, text AS raw, error FROM msg_class WHERE error IS NOT NULL
UNION ALL
SELECT origin, part_no, position, text AS raw, error FROM line_class WHERE error IS NOT NULL"""
ASSIGN_TX_ID_SQL = f"""{_with(RECORDS_CTE)}
SELECT origin, part_no, position, tx_id FROM msg_class
UNION ALL SELECT origin, part_no, position, tx_id FROM line_class"""
ERROR_SUMMARY_SQL = f"""{_with(RECORDS_CTE)},
tally AS (
    SELECT 'payment_messages' AS source_table, error FROM msg_class
    UNION ALL SELECT 'payment_files', error FROM line_class),
grid AS (
    SELECT * FROM (VALUES ('payment_messages'), ('payment_files')) a(source_table),
                  (VALUES ('field_count'), ('bad_timestamp'), ('missing_party')) b(error))
SELECT g.source_table, g.error,
       CAST((SELECT count(*) FROM tally x WHERE x.source_table = g.source_table AND x.error = g.error) AS BIGINT) AS records,
       CAST((SELECT count(*) FROM tally x WHERE x.source_table = g.source_table AND x.error = g.error) AS DOUBLE)
         / (SELECT count(*) FROM tally x WHERE x.source_table = g.source_table) AS share
FROM grid g"""
PUBLISH_MESSAGES_SQL = f"""{_with(RECORDS_CTE)}
SELECT origin AS file_name, position AS line_no, '9;2025-06-10T00:00:00Z;' || text AS value
FROM line_text WHERE text <> ''"""

# --- activity --------------------------------------------------------------

PARTY_ACTIVITY_SQL = f"{_with(RECORDS_CTE, ACTIVITY_CTE)} SELECT origin, part_no, position, role, party_id, party_name, tx_dt FROM activity"
DAILY_PARTY_COUNTS_SQL = f"""{_with(RECORDS_CTE, ACTIVITY_CTE)}
SELECT role, party_id, date_trunc('day', tx_dt) AS window_start, count(*) AS cnt FROM activity GROUP BY ALL"""
WINDOW_TRANSACTIONS_SQL = f"""{_with(RECORDS_CTE)}
SELECT origin, part_no, position, tx_dt, from_party_id, to_party_id FROM t
WHERE tx_dt >= TIMESTAMP '2025-03-05 00:00:00' AND tx_dt < TIMESTAMP '2025-03-06 00:00:00'"""
WINDOW_COUNTS_OPEN_BOUNDS_SQL = f"""{_with(RECORDS_CTE, ACTIVITY_CTE)}
SELECT role, party_id, count(*) AS cnt FROM activity
WHERE tx_dt > TIMESTAMP '2025-03-05 00:00:00' AND tx_dt < TIMESTAMP '2025-03-06 00:00:00' GROUP BY ALL"""
SENDER_COUNTS_SQL = f"""{_with(RECORDS_CTE)}
SELECT from_party_id AS party_id, count(*) AS cnt FROM t
WHERE tx_dt >= TIMESTAMP '2025-03-05 00:00:00' AND tx_dt < TIMESTAMP '2025-03-06 00:00:00' GROUP BY ALL"""
RECEIVER_COUNTS_SQL = f"""{_with(RECORDS_CTE)}
SELECT to_party_id AS party_id, count(*) AS cnt FROM t
WHERE tx_dt >= TIMESTAMP '2025-03-05 00:00:00' AND tx_dt < TIMESTAMP '2025-03-06 00:00:00' GROUP BY ALL"""
ACTIVITY_DISTRIBUTION_SQL = f"""{_with(RECORDS_CTE, ACTIVITY_CTE)},
daily AS (SELECT role, party_id, date_trunc('day', tx_dt) AS d, count(*) AS cnt FROM activity GROUP BY ALL),
b AS (SELECT role, party_id, CASE WHEN cnt <= 2 THEN 'under_3' WHEN cnt <= 30 THEN '3_to_30'
                                 WHEN cnt <= 100 THEN '31_to_100' ELSE 'over_100' END AS bucket FROM daily),
grid AS (SELECT * FROM (VALUES ('sender'), ('receiver')) r(role),
         (VALUES ('under_3'), ('3_to_30'), ('31_to_100'), ('over_100')) k(bucket))
SELECT g.role, g.bucket,
       CAST((SELECT count(*) FROM b WHERE b.role = g.role AND b.bucket = g.bucket) AS BIGINT) AS party_days,
       CAST((SELECT count(DISTINCT party_id) FROM b WHERE b.role = g.role AND b.bucket = g.bucket) AS BIGINT) AS parties
FROM grid g"""
DAILY_TOP_PARTIES_SQL = f"""{_with(RECORDS_CTE, ACTIVITY_CTE)},
daily AS (SELECT role, party_id, date_trunc('day', tx_dt) AS window_start, count(*) AS cnt FROM activity GROUP BY ALL)
SELECT role, window_start, CAST(rank AS INTEGER) AS rank, party_id, cnt FROM (
    SELECT *, row_number() OVER (PARTITION BY role, window_start ORDER BY cnt DESC, party_id) AS rank FROM daily)
WHERE rank <= 10"""
PARTY_FIRST_SEEN_SQL = f"""{_with(RECORDS_CTE, ACTIVITY_CTE)}
SELECT role, party_id, min(tx_dt) AS first_tx_dt, max(tx_dt) AS last_tx_dt,
       count(DISTINCT CAST(tx_dt AS DATE)) AS active_days, count(*) AS tx
FROM activity GROUP BY ALL"""
COUNTERPARTY_COUNTS_SQL = f"""{_with(RECORDS_CTE)}
SELECT 'sender' AS role, from_party_id AS party_id, count(DISTINCT to_party_id) AS counterparties, count(*) AS tx FROM t GROUP BY ALL
UNION ALL
SELECT 'receiver', to_party_id, count(DISTINCT from_party_id), count(*) FROM t GROUP BY ALL"""
PARTY_DIRECTORY_SQL = f"""{_with(RECORDS_CTE, ACTIVITY_CTE)}
SELECT party_id, party_name FROM (
    SELECT party_id, party_name,
           row_number() OVER (PARTITION BY party_id ORDER BY tx_dt DESC, party_name DESC) AS rn FROM activity)
WHERE rn = 1"""
LATE_TRANSACTIONS_SQL = f"""{_with(RECORDS_CTE)}
SELECT CAST(tx_dt AS DATE) AS tx_date, count(*) AS total,
       count(*) FILTER (WHERE publish_ts >= date_trunc('day', tx_dt) + INTERVAL 1 DAY) AS late,
       CAST(count(*) FILTER (WHERE publish_ts >= date_trunc('day', tx_dt) + INTERVAL 1 DAY) AS DOUBLE) / count(*) AS late_share
FROM msg_class WHERE error IS NULL GROUP BY ALL"""
SORT_TRANSACTIONS_SQL = f"""{_with(RECORDS_CTE)}
SELECT row_number() OVER (ORDER BY tx_dt, origin, part_no, position) AS seq,
       origin, part_no, position, tx_dt, from_party_id, to_party_id FROM t"""

# --- ledger and statistics -------------------------------------------------

STORED_STATS_SQL = f"{_with(STORED_CTE)} SELECT * FROM stored"
NEXT_WINDOW_SQL = f"{_with(ORIGIN_CTE)} SELECT s AS window_start, s + INTERVAL 1 DAY AS window_end FROM origin"
READY_WINDOWS_SQL = f"""{_with(RECORDS_CTE, ORIGIN_CTE)},
cand AS (
    SELECT unnest(generate_series(o.s, (SELECT max(tx_dt) FROM t) - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS window_start
    FROM origin o WHERE o.s + INTERVAL 1 DAY <= (SELECT max(tx_dt) FROM t))
SELECT window_start, window_start + INTERVAL 1 DAY AS window_end FROM cand c
WHERE NOT EXISTS (SELECT 1 FROM batch_ledger l
                  WHERE {_utc('l.batch_start_dt')} = c.window_start AND l.process_end_dt IS NOT NULL)"""

STATS_HISTORY_SQL = f"{_with(_hist('sticky'))} SELECT {HISTORY_COLS} FROM hist"
STATS_HISTORY_RESET_SQL = f"{_with(_hist('reset'))} SELECT {HISTORY_COLS} FROM hist"
STATS_HISTORY_OVERWRITE_SQL = f"{_with(_hist('overwrite'))} SELECT {HISTORY_COLS} FROM hist"

FIRST_BREACH_SQL = f"{_with(_hist('sticky'), BREACH_CTE)} SELECT * FROM breach"
FIRST_BREACH_CUSTOM_LIMITS_SQL = f"{_with(_hist('sticky', 6, 4.0), BREACH_CTE)} SELECT * FROM breach"
FIRST_BREACH_WEEKLY_SQL = f"{_with(_hist('sticky', days=7), BREACH_CTE)} SELECT * FROM breach"

STATS_AS_OF_SQL = f"""{_with(_hist('sticky'))}
SELECT {STATE_COLS} FROM (
    SELECT *, row_number() OVER (PARTITION BY role, party_id ORDER BY k DESC) AS rn FROM hist
    WHERE window_start + INTERVAL 1 DAY <= TIMESTAMP '2025-04-01 12:00:00') WHERE rn = 1
UNION ALL
SELECT {STATE_COLS} FROM stored s WHERE NOT EXISTS (
    SELECT 1 FROM hist h WHERE h.role = s.role AND h.party_id = s.party_id
      AND h.window_start + INTERVAL 1 DAY <= TIMESTAMP '2025-04-01 12:00:00')"""


def _policy_counts(policy: str) -> str:
    return f"""(WITH RECURSIVE {_hist(policy)}, {LATEST_CTE}
    SELECT '{policy}' AS policy, role, count(*) AS parties, count(*) FILTER (WHERE blacklisted) AS blacklisted
    FROM latest GROUP BY ALL)"""


POLICY_COMPARISON_SQL = (
    f"{_policy_counts('sticky')} UNION ALL {_policy_counts('reset')} UNION ALL {_policy_counts('overwrite')}"
)

DAILY_BLACKLIST_CHANGES_SQL = f"""{_with(_hist('reset'))},
days AS (SELECT unnest(generate_series(o.s, (SELECT max(tx_dt) FROM t), INTERVAL 1 DAY)) AS window_start FROM origin o),
grid AS (SELECT * FROM days, (VALUES ('sender'), ('receiver')) r(role))
SELECT g.window_start, g.role,
       count(*) FILTER (WHERE NOT h.prev_blacklisted AND h.blacklisted) AS newly_flagged,
       count(*) FILTER (WHERE h.prev_blacklisted AND NOT h.blacklisted) AS cleared
FROM grid g LEFT JOIN hist h ON h.window_start = g.window_start AND h.role = g.role
GROUP BY ALL"""

FIRST_WINDOW_CTE = """fw AS (
    SELECT a.role, a.party_id, count(*) AS cnt FROM activity a, origin o
    WHERE a.tx_dt >= o.s AND a.tx_dt < o.s + INTERVAL 1 DAY GROUP BY ALL)"""

RULE_CHECKS_SQL = f"""{_with(RECORDS_CTE, STORED_CTE, ORIGIN_CTE, ACTIVITY_CTE, FIRST_WINDOW_CTE)}
SELECT c.role, c.party_id, c.cnt, s.last_cnt AS prev_cnt, s.max_cnt AS prev_max_cnt, s.max_limit, s.chg_limit,
       greatest(s.max_cnt, c.cnt) > s.max_limit AS volume,
       coalesce(s.last_cnt <> 0 AND CAST(c.cnt AS DOUBLE) / s.last_cnt > s.chg_limit, false) AS acceleration
FROM fw c JOIN stored s ON s.role = c.role AND s.party_id = c.party_id WHERE NOT s.blacklisted"""
NEW_PARTIES_SQL = f"""{_with(RECORDS_CTE, STORED_CTE, ORIGIN_CTE, ACTIVITY_CTE, FIRST_WINDOW_CTE)}
SELECT c.role, c.party_id, c.cnt, coalesce(s.blacklisted, false) AS stored_flagged
FROM fw c LEFT JOIN stored s ON s.role = c.role AND s.party_id = c.party_id
WHERE s.party_id IS NULL OR s.blacklisted"""
EFFECTIVE_LIMITS_SQL = f"""{_with(RECORDS_CTE, STORED_CTE, ORIGIN_CTE, ACTIVITY_CTE, FIRST_WINDOW_CTE)}
SELECT c.role, c.party_id, coalesce(s.max_limit, CAST(30 AS BIGINT)) AS max_limit,
       coalesce(s.chg_limit, 3.0) AS chg_limit, s.party_id IS NULL AS from_default
FROM fw c LEFT JOIN stored s ON s.role = c.role AND s.party_id = c.party_id"""
RULE_EVIDENCE_SQL = f"""{_with(RECORDS_CTE, STORED_CTE, ORIGIN_CTE, ACTIVITY_CTE, FIRST_WINDOW_CTE)}
SELECT role, party_id, is_new, cnt, prev_cnt, prev_max_cnt, max_limit, chg_limit, volume, acceleration,
       volume OR acceleration AS blacklisted
FROM (
    SELECT c.role, c.party_id, s.party_id IS NULL AS is_new, c.cnt, s.last_cnt AS prev_cnt, s.max_cnt AS prev_max_cnt,
           coalesce(s.max_limit, CAST(30 AS BIGINT)) AS max_limit, coalesce(s.chg_limit, 3.0) AS chg_limit,
           CASE WHEN s.party_id IS NULL THEN c.cnt > 30 ELSE greatest(s.max_cnt, c.cnt) > s.max_limit END AS volume,
           CASE WHEN s.party_id IS NULL THEN false
                ELSE coalesce(s.last_cnt <> 0 AND CAST(c.cnt AS DOUBLE) / s.last_cnt > s.chg_limit, false) END AS acceleration
    FROM fw c LEFT JOIN stored s ON s.role = c.role AND s.party_id = c.party_id
    WHERE s.party_id IS NULL OR NOT s.blacklisted)"""


def _merge_first(policy: str) -> str:
    """One window merged into the stored state; the window is the first one,
    so the history restricted to it is exactly that merge."""
    return f"""{_with(_hist(policy))},
one AS (SELECT * FROM hist WHERE k = 1 AND window_start = (SELECT s FROM origin))
SELECT o.role, o.party_id, o.last_cnt, o.max_cnt, o.max_limit, o.chg_limit, o.blacklisted, o.step <> 'frozen' AS changed
FROM one o
UNION ALL
SELECT s.role, s.party_id, s.last_cnt, s.max_cnt, s.max_limit, s.chg_limit, s.blacklisted, false
FROM stored s WHERE NOT EXISTS (SELECT 1 FROM one o WHERE o.role = s.role AND o.party_id = s.party_id)"""


DAILY_STATS_RUN_SQL = _merge_first("sticky")
MERGE_STATS_RESET_SQL = _merge_first("reset")
MERGE_STATS_OVERWRITE_SQL = _merge_first("overwrite")

# --- screening -------------------------------------------------------------


def _screen(policy: str) -> str:
    return f"{_with(_hist(policy), SCREEN_CTE)} SELECT {DECISION_COLS} FROM decided"


SCREEN_HISTORY_SQL = _screen("sticky")
SCREEN_HISTORY_RESET_SQL = _screen("reset")
SCREEN_HISTORY_OVERWRITE_SQL = _screen("overwrite")

SCREEN_AGAINST_STORED_SQL = f"""{_with(RECORDS_CTE, STORED_CTE)}
SELECT origin, part_no, position, tx_dt, from_party_id, to_party_id,
       coalesce(fb, false) OR coalesce(tb, false) AS denied, NOT fk OR NOT tk AS unknown,
       CASE WHEN coalesce(fb, false) AND coalesce(tb, false) THEN 'both parties are blacklisted'
            WHEN coalesce(fb, false) THEN 'from party is blacklisted'
            WHEN coalesce(tb, false) THEN 'to party is blacklisted'
            ELSE 'neither party is blacklisted' END AS reason
FROM (
    SELECT m.*, ss.party_id IS NOT NULL AS fk, ss.blacklisted AS fb, rs.party_id IS NOT NULL AS tk, rs.blacklisted AS tb
    FROM msg_class m
    LEFT JOIN stored ss ON ss.role = 'sender' AND ss.party_id = m.from_party_id
    LEFT JOIN stored rs ON rs.role = 'receiver' AND rs.party_id = m.to_party_id
    WHERE m.error IS NULL)"""

DECISION_SUMMARY_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE)},
reasons AS (SELECT * FROM (VALUES ('both parties are blacklisted'), ('from party is blacklisted'),
                                  ('to party is blacklisted'), ('neither party is blacklisted')) r(reason))
SELECT r.reason, count(d.reason) AS cnt, count(d.reason) FILTER (WHERE d.unknown) AS unknown
FROM reasons r LEFT JOIN decided d ON d.reason = r.reason GROUP BY ALL"""
OUTCOME_COUNTS_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE)}
SELECT 'approved' AS id, count(*) FILTER (WHERE NOT denied) AS cnt FROM decided
UNION ALL SELECT 'denied', count(*) FILTER (WHERE denied) FROM decided
UNION ALL SELECT 'unknown', count(*) FILTER (WHERE unknown) FROM decided"""
DAILY_OUTCOME_COUNTS_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE)}
SELECT CAST(tx_dt AS DATE) AS tx_date, count(*) AS total, count(*) FILTER (WHERE NOT denied) AS approved,
       count(*) FILTER (WHERE denied) AS denied, count(*) FILTER (WHERE unknown) AS unknown
FROM decided GROUP BY ALL"""
SPLIT_DECISIONS_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE)}
SELECT origin, part_no, position, CASE WHEN denied THEN 'denied' ELSE 'approved' END AS decision,
       tx_dt, from_party_id, to_party_id FROM decided"""

CAUSE_CTE = """cause AS (
    SELECT l.role, l.party_id, b.window_start AS since,
           CASE WHEN b.volume AND b.acceleration THEN 'both' WHEN b.volume THEN 'volume'
                WHEN b.acceleration THEN 'acceleration' END AS rule
    FROM latest l LEFT JOIN breach b ON b.role = l.role AND b.party_id = l.party_id
    WHERE l.blacklisted)"""

BLACKLIST_REPORT_SQL = f"""{_with(_hist('sticky'), LATEST_CTE, BREACH_CTE, CAUSE_CTE)}
SELECT CASE role WHEN 'sender' THEN 'Senders' ELSE 'Receivers' END AS type, party_id, since, rule FROM (
    SELECT *, row_number() OVER (PARTITION BY role ORDER BY party_id) AS rn FROM cause) WHERE rn <= 20"""
LIST_BLACKLISTED_SQL = f"""{_with(_hist('sticky'), LATEST_CTE, BREACH_CTE, CAUSE_CTE)}
SELECT party_id, since, rule FROM cause WHERE role = 'receiver' ORDER BY party_id LIMIT 20"""
PARTY_PROFILE_SQL = f"""{_with(_hist('sticky'), LATEST_CTE)}
SELECT coalesce(s.party_id, r.party_id) AS party_id,
       s.last_cnt AS sender_last_cnt, s.max_cnt AS sender_max_cnt, s.blacklisted AS sender_blacklisted,
       r.last_cnt AS receiver_last_cnt, r.max_cnt AS receiver_max_cnt, r.blacklisted AS receiver_blacklisted
FROM (SELECT * FROM latest WHERE role = 'sender') s
FULL OUTER JOIN (SELECT * FROM latest WHERE role = 'receiver') r ON s.party_id = r.party_id"""
BLACKLISTED_PARTIES_SQL = f"""{_with(_hist('sticky'), LATEST_CTE)},
names AS (
    SELECT party_id, party_name FROM (
        SELECT party_id, party_name,
               row_number() OVER (PARTITION BY party_id ORDER BY tx_dt DESC, party_name DESC) AS rn FROM activity)
    WHERE rn = 1)
SELECT l.party_id, n.party_name, bool_or(l.role = 'sender') AS as_sender, bool_or(l.role = 'receiver') AS as_receiver
FROM latest l LEFT JOIN names n ON n.party_id = l.party_id WHERE l.blacklisted GROUP BY ALL"""

CATCH_UP_WINDOWS_SQL = f"""{_with(_hist('sticky'))},
last_day AS (SELECT date_trunc('day', max(tx_dt)) AS d FROM t),
h AS (SELECT * FROM hist WHERE window_start < (SELECT d FROM last_day))
SELECT x.role, x.party_id, x.last_cnt, x.max_cnt, x.max_limit, x.chg_limit, x.blacklisted,
       (SELECT max(window_start) FROM h h2 WHERE h2.role = x.role AND h2.party_id = x.party_id AND h2.step <> 'frozen')
         AS last_window_start
FROM (
    SELECT role, party_id, last_cnt, max_cnt, max_limit, chg_limit, blacklisted FROM (
        SELECT *, row_number() OVER (PARTITION BY role, party_id ORDER BY k DESC) AS rn FROM h) WHERE rn = 1
    UNION ALL
    SELECT s.role, s.party_id, s.last_cnt, s.max_cnt, s.max_limit, s.chg_limit, s.blacklisted
    FROM stored s WHERE NOT EXISTS (SELECT 1 FROM h WHERE h.role = s.role AND h.party_id = s.party_id)) x"""

# --- logs, streams and counters ---------------------------------------------

FILE_LOAD_SQL = f"""{_with(RECORDS_CTE)}
SELECT {TX_COLS}, false AS denied, 'passthru' AS reason, CAST(tx_dt AS DATE) AS tx_date
FROM line_class WHERE error IS NULL"""
INGEST_STREAM_SQL = f"""{_with(RECORDS_CTE)}
SELECT {TX_COLS}, false AS denied, 'passthru' AS reason, CAST(tx_dt AS DATE) AS tx_date
FROM msg_class WHERE error IS NULL"""
SCREEN_STREAM_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE)}
SELECT d.origin, d.part_no, d.position, d.tx_id, d.tx_dt, d.from_party_id, d.to_party_id,
       d.denied, d.unknown, d.reason, CAST(d.tx_dt AS DATE) AS tx_date
FROM decided d JOIN msg_class m ON m.origin = d.origin AND m.part_no = d.part_no AND m.position = d.position"""
RETENTION_VIEW_SQL = f"""{_with(RECORDS_CTE)}
SELECT origin, part_no, position, tx_dt, CAST(NULL AS TIMESTAMP) AS expires_at FROM line_class WHERE error IS NULL
UNION ALL
SELECT origin, part_no, position, tx_dt, publish_ts + INTERVAL 3600 SECOND AS expires_at FROM msg_class
WHERE error IS NULL AND publish_ts <= TIMESTAMP '2025-06-01 00:00:00'
  AND TIMESTAMP '2025-06-01 00:00:00' < publish_ts + INTERVAL 3600 SECOND"""

STREAM_DECISIONS_CTE = """sd AS (
    SELECT d.*, m.publish_ts FROM decided d
    JOIN msg_class m ON m.origin = d.origin AND m.part_no = d.part_no AND m.position = d.position),
seed AS (
    SELECT coalesce(sum(cnt) FILTER (WHERE id = 'approved'), 0) AS a,
           coalesce(sum(cnt) FILTER (WHERE id = 'denied'), 0) AS d,
           coalesce(sum(cnt) FILTER (WHERE id = 'unknown'), 0) AS u FROM outcome_counters)"""

ACCUMULATE_COUNTERS_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE, STREAM_DECISIONS_CTE)}
SELECT 'approved' AS id, CAST((SELECT a FROM seed) + count(*) FILTER (WHERE NOT denied) AS BIGINT) AS cnt FROM sd
UNION ALL SELECT 'denied', CAST((SELECT d FROM seed) + count(*) FILTER (WHERE denied) AS BIGINT) FROM sd
UNION ALL SELECT 'unknown', CAST((SELECT u FROM seed) + count(*) FILTER (WHERE unknown) AS BIGINT) FROM sd"""
COUNTER_SNAPSHOT_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE, STREAM_DECISIONS_CTE)}
SELECT CAST((SELECT a FROM seed) + count(*) FILTER (WHERE NOT denied) AS BIGINT) AS approved,
       CAST((SELECT d FROM seed) + count(*) FILTER (WHERE denied) AS BIGINT) AS denied,
       CAST((SELECT u FROM seed) + count(*) FILTER (WHERE unknown) AS BIGINT) AS unknown FROM sd"""
COUNTER_SERIES_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE, STREAM_DECISIONS_CTE)},
hours AS (SELECT unnest(generate_series(date_trunc('hour', min(publish_ts)), date_trunc('hour', max(publish_ts)),
                                        INTERVAL 1 HOUR)) AS bucket_start FROM sd)
SELECT h.bucket_start,
       CAST((SELECT a FROM seed) + count(sd.origin) FILTER (WHERE NOT sd.denied) AS BIGINT) AS approved,
       CAST((SELECT d FROM seed) + count(sd.origin) FILTER (WHERE sd.denied) AS BIGINT) AS denied,
       CAST((SELECT u FROM seed) + count(sd.origin) FILTER (WHERE sd.unknown) AS BIGINT) AS unknown
FROM hours h LEFT JOIN sd ON sd.publish_ts < h.bucket_start + INTERVAL 1 HOUR
GROUP BY h.bucket_start"""
BATCH_MESSAGE_COUNTS_SQL = "SELECT CAST(part_no AS INTEGER) AS part_no, count(*) AS messages FROM payment_messages GROUP BY ALL"
STREAM_WINDOW_COUNTS_SQL = f"""{_with(RECORDS_CTE)},
latest AS (SELECT max(publish_ts) AS p FROM msg_text),
act AS (
    SELECT 'sender' AS role, from_party_id AS party_id, tx_dt, publish_ts FROM msg_class WHERE error IS NULL
    UNION ALL SELECT 'receiver', to_party_id, tx_dt, publish_ts FROM msg_class WHERE error IS NULL)
SELECT role, party_id, date_trunc('day', tx_dt) AS window_start, count(*) AS cnt
FROM act, latest
WHERE publish_ts < date_trunc('day', tx_dt) + INTERVAL 25 HOUR
  AND date_trunc('day', tx_dt) + INTERVAL 25 HOUR <= latest.p
GROUP BY ALL"""
EARLY_VOLUME_ALERTS_SQL = f"""{_with(RECORDS_CTE, STORED_CTE)},
act AS (
    SELECT 'sender' AS role, from_party_id AS party_id, tx_dt, publish_ts, part_no, position FROM msg_class WHERE error IS NULL
    UNION ALL SELECT 'receiver', to_party_id, tx_dt, publish_ts, part_no, position FROM msg_class WHERE error IS NULL),
numbered AS (
    SELECT a.*, date_trunc('day', a.tx_dt) AS window_start, coalesce(s.max_limit, 30) AS lim,
           row_number() OVER (PARTITION BY a.role, a.party_id, date_trunc('day', a.tx_dt)
                              ORDER BY a.publish_ts, a.part_no, a.position) AS n
    FROM act a LEFT JOIN stored s ON s.role = a.role AND s.party_id = a.party_id)
SELECT role, party_id, window_start, publish_ts AS alert_ts, part_no, position AS msg_offset
FROM numbered WHERE n = lim + 1"""
PAYMENT_GRAPH_COMPONENTS_SQL = f"""WITH RECURSIVE {RECORDS_CTE},
edges AS (
    SELECT from_party_id AS a, to_party_id AS b FROM t WHERE from_party_id <> to_party_id
    UNION SELECT to_party_id, from_party_id FROM t WHERE from_party_id <> to_party_id),
vertices AS (SELECT from_party_id AS v FROM t UNION SELECT to_party_id FROM t),
reach(v, r) USING KEY (v) AS (
    SELECT v, v FROM vertices
    UNION
    SELECT e.b, min(reach.r) FROM reach JOIN edges e ON e.a = reach.v
    GROUP BY e.b HAVING min(reach.r) < (SELECT r FROM recurring.reach x WHERE x.v = e.b))
SELECT v AS party_id, r AS component, count(*) OVER (PARTITION BY r) AS size FROM reach"""

DENIED_BY_PARTY_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE)},
blamed AS (
    SELECT 'sender' AS role, from_party_id AS party_id, to_party_id AS other FROM decided
    WHERE reason IN ('both parties are blacklisted', 'from party is blacklisted')
    UNION ALL
    SELECT 'receiver', to_party_id, from_party_id FROM decided
    WHERE reason IN ('both parties are blacklisted', 'to party is blacklisted'))
SELECT role, party_id, count(*) AS denied_payments, count(DISTINCT other) AS counterparties FROM blamed GROUP BY ALL"""
REPEAT_PAYMENTS_SQL = f"""{_with(RECORDS_CTE)},
tagged AS (
    SELECT tx_dt, from_party_id, from_party_name, to_party_id, to_party_name, true AS topic FROM msg_class WHERE error IS NULL
    UNION ALL
    SELECT tx_dt, from_party_id, from_party_name, to_party_id, to_party_name, false FROM line_class WHERE error IS NULL)
SELECT tx_dt, from_party_id, from_party_name, to_party_id, to_party_name, count(*) AS copies,
       count(*) FILTER (WHERE topic) AS topic_copies, count(*) FILTER (WHERE NOT topic) AS file_copies
FROM tagged GROUP BY ALL HAVING count(*) > 1"""

PAYMENT_LOOPS_SQL = f"""{_with(RECORDS_CTE)}
SELECT a.from_party_id AS party_a, a.to_party_id AS party_b, b.to_party_id AS party_c, min(c.tx_dt) AS first_closed
FROM t a
JOIN t b ON b.from_party_id = a.to_party_id AND b.tx_dt > a.tx_dt
JOIN t c ON c.from_party_id = b.to_party_id AND c.to_party_id = a.from_party_id AND c.tx_dt > b.tx_dt
WHERE a.from_party_id <> a.to_party_id AND b.from_party_id <> b.to_party_id AND a.from_party_id <> b.to_party_id
  AND c.tx_dt <= a.tx_dt + INTERVAL 168 HOUR
GROUP BY ALL"""

HOT_PARTY_SHARE_SQL = f"""{_with(RECORDS_CTE)},
busiest AS (
    SELECT p FROM (SELECT from_party_id AS p FROM t UNION ALL SELECT to_party_id FROM t WHERE to_party_id <> from_party_id)
    GROUP BY p ORDER BY count(*) DESC, p LIMIT 10),
d AS (
    SELECT CAST(tx_dt AS DATE) AS tx_date, count(*) AS payments,
           count(*) FILTER (WHERE from_party_id IN (SELECT p FROM busiest) OR to_party_id IN (SELECT p FROM busiest)) AS hot_payments
    FROM t GROUP BY ALL)
SELECT *, hot_payments / payments AS hot_share FROM d"""
PARTY_NAME_CHANGES_SQL = f"""{_with(RECORDS_CTE, ACTIVITY_CTE)},
a AS (
    SELECT party_id, party_name, tx_dt, lower(trim(regexp_replace(party_name, ' +', ' ', 'g'), ' ')) AS same,
           row_number() OVER (PARTITION BY party_id ORDER BY tx_dt, party_name) AS k FROM activity),
l AS (SELECT party_id, arg_max(same, k) AS last_same, arg_max(party_name, k) AS latest_name,
             arg_min(party_name, k) AS earliest_name FROM a GROUP BY party_id),
o AS (SELECT a.party_id, max(k) AS k FROM a JOIN l USING (party_id) WHERE same <> last_same GROUP BY a.party_id)
SELECT party_id, earliest_name, latest_name, a.tx_dt AS changed_at
FROM o JOIN l USING (party_id) JOIN a USING (party_id) WHERE a.k = o.k + 1"""
SCREENING_LATENCY_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE, STREAM_DECISIONS_CTE)}
SELECT origin, part_no, position, tx_dt, publish_ts, epoch_us(publish_ts) - epoch_us(tx_dt) AS wait_us, denied, unknown, reason
FROM sd"""
PAYMENTS_LET_THROUGH_SQL = f"""{_with(_hist('sticky'), SCREEN_CTE)},
b AS (SELECT * FROM hist WHERE NOT prev_blacklisted AND blacklisted),
r AS (
    SELECT a.*, b.prev_cnt, b.prev_max_cnt, b.max_limit, b.chg_limit,
           row_number() OVER (PARTITION BY a.role, a.party_id ORDER BY a.tx_dt, a.origin, a.part_no, a.position) AS n
    FROM activity a JOIN b ON b.role = a.role AND b.party_id = a.party_id AND b.window_start = date_trunc('day', a.tx_dt)),
p AS (
    SELECT role, party_id, min(n) AS n, arg_min(tx_dt, n) AS limit_dt FROM r
    WHERE greatest(coalesce(prev_max_cnt, n), n) > max_limit OR (prev_cnt <> 0 AND CAST(n AS DOUBLE) / prev_cnt > chg_limit)
    GROUP BY role, party_id)
SELECT r.origin, r.part_no, r.position, r.role, r.party_id, r.tx_dt, p.limit_dt
FROM r JOIN p ON p.role = r.role AND p.party_id = r.party_id AND r.n > p.n
JOIN decided d ON d.origin = r.origin AND d.part_no = r.part_no AND d.position = r.position
WHERE NOT d.denied"""

# Appearances that the run at the end of their day could see.
ON_TIME_ACTIVITY_CTE = """on_time AS (
    SELECT tx_dt, from_party_id, to_party_id FROM msg_class
    WHERE error IS NULL AND publish_ts < date_trunc('day', tx_dt) + INTERVAL 1 DAY
    UNION ALL SELECT tx_dt, from_party_id, to_party_id FROM line_class WHERE error IS NULL),
activity AS (
    SELECT 'sender' AS role, from_party_id AS party_id, tx_dt FROM on_time
    UNION ALL SELECT 'receiver', to_party_id, tx_dt FROM on_time)"""
LIVE_REPLAY_SQL = f"""{_with(history_ctes(activity=ON_TIME_ACTIVITY_CTE))},
states AS (
    SELECT role, party_id, window_start + INTERVAL 1 DAY AS run_at, blacklisted FROM hist
    UNION ALL SELECT role, party_id, TIMESTAMP '0001-01-01 00:00:00', blacklisted FROM stored),
m AS (
    SELECT msg_class.*, s.blacklisted AS s_bl, r.blacklisted AS r_bl
    FROM msg_class
    ASOF LEFT JOIN (FROM states WHERE role = 'sender') s ON s.party_id = from_party_id AND s.run_at <= publish_ts
    ASOF LEFT JOIN (FROM states WHERE role = 'receiver') r ON r.party_id = to_party_id AND r.run_at <= publish_ts
    WHERE error IS NULL)
SELECT origin, part_no, position, publish_ts, coalesce(s_bl, false) OR coalesce(r_bl, false) AS denied,
       s_bl IS NULL OR r_bl IS NULL AS unknown,
       CASE WHEN s_bl AND r_bl THEN 'both parties are blacklisted' WHEN s_bl THEN 'from party is blacklisted'
            WHEN r_bl THEN 'to party is blacklisted' ELSE 'neither party is blacklisted' END AS reason,
       publish_ts >= date_trunc('day', tx_dt) + INTERVAL 1 DAY AS late
FROM m"""

# Query name -> SQL.
ORACLE_SQL = {
    "parse_messages": PARSE_MESSAGES_SQL,
    "parse_file_lines": PARSE_FILE_LINES_SQL,
    "quarantine": QUARANTINE_SQL,
    "assign_tx_id": ASSIGN_TX_ID_SQL,
    "error_summary": ERROR_SUMMARY_SQL,
    "publish_messages": PUBLISH_MESSAGES_SQL,
    "party_activity": PARTY_ACTIVITY_SQL,
    "daily_party_counts": DAILY_PARTY_COUNTS_SQL,
    "window_transactions": WINDOW_TRANSACTIONS_SQL,
    "window_counts_open_bounds": WINDOW_COUNTS_OPEN_BOUNDS_SQL,
    "sender_counts": SENDER_COUNTS_SQL,
    "receiver_counts": RECEIVER_COUNTS_SQL,
    "activity_distribution": ACTIVITY_DISTRIBUTION_SQL,
    "daily_top_parties": DAILY_TOP_PARTIES_SQL,
    "party_first_seen": PARTY_FIRST_SEEN_SQL,
    "counterparty_counts": COUNTERPARTY_COUNTS_SQL,
    "party_directory": PARTY_DIRECTORY_SQL,
    "late_transactions": LATE_TRANSACTIONS_SQL,
    "sort_transactions": SORT_TRANSACTIONS_SQL,
    "stored_stats": STORED_STATS_SQL,
    "next_window": NEXT_WINDOW_SQL,
    "ready_windows": READY_WINDOWS_SQL,
    "stats_history": STATS_HISTORY_SQL,
    "stats_history_reset": STATS_HISTORY_RESET_SQL,
    "stats_history_overwrite": STATS_HISTORY_OVERWRITE_SQL,
    "first_breach": FIRST_BREACH_SQL,
    "first_breach_custom_limits": FIRST_BREACH_CUSTOM_LIMITS_SQL,
    "first_breach_weekly": FIRST_BREACH_WEEKLY_SQL,
    "stats_as_of": STATS_AS_OF_SQL,
    "policy_comparison": POLICY_COMPARISON_SQL,
    "daily_blacklist_changes": DAILY_BLACKLIST_CHANGES_SQL,
    "rule_checks": RULE_CHECKS_SQL,
    "new_parties": NEW_PARTIES_SQL,
    "effective_limits": EFFECTIVE_LIMITS_SQL,
    "rule_evidence": RULE_EVIDENCE_SQL,
    "daily_stats_run": DAILY_STATS_RUN_SQL,
    "merge_stats_reset": MERGE_STATS_RESET_SQL,
    "merge_stats_overwrite": MERGE_STATS_OVERWRITE_SQL,
    "screen_history": SCREEN_HISTORY_SQL,
    "screen_history_reset": SCREEN_HISTORY_RESET_SQL,
    "screen_history_overwrite": SCREEN_HISTORY_OVERWRITE_SQL,
    "screen_against_stored": SCREEN_AGAINST_STORED_SQL,
    "decision_summary": DECISION_SUMMARY_SQL,
    "outcome_counts": OUTCOME_COUNTS_SQL,
    "daily_outcome_counts": DAILY_OUTCOME_COUNTS_SQL,
    "split_decisions": SPLIT_DECISIONS_SQL,
    "blacklist_report": BLACKLIST_REPORT_SQL,
    "list_blacklisted": LIST_BLACKLISTED_SQL,
    "party_profile": PARTY_PROFILE_SQL,
    "blacklisted_parties": BLACKLISTED_PARTIES_SQL,
    "catch_up_windows": CATCH_UP_WINDOWS_SQL,
    "file_load": FILE_LOAD_SQL,
    "ingest_stream": INGEST_STREAM_SQL,
    "screen_stream": SCREEN_STREAM_SQL,
    "retention_view": RETENTION_VIEW_SQL,
    "accumulate_counters": ACCUMULATE_COUNTERS_SQL,
    "counter_snapshot": COUNTER_SNAPSHOT_SQL,
    "counter_series": COUNTER_SERIES_SQL,
    "batch_message_counts": BATCH_MESSAGE_COUNTS_SQL,
    "stream_window_counts": STREAM_WINDOW_COUNTS_SQL,
    "early_volume_alerts": EARLY_VOLUME_ALERTS_SQL,
    "payment_graph_components": PAYMENT_GRAPH_COMPONENTS_SQL,
    "denied_by_party": DENIED_BY_PARTY_SQL,
    "repeat_payments": REPEAT_PAYMENTS_SQL,
    "payment_loops": PAYMENT_LOOPS_SQL,
    "live_replay": LIVE_REPLAY_SQL,
    "hot_party_share": HOT_PARTY_SHARE_SQL,
    "party_name_changes": PARTY_NAME_CHANGES_SQL,
    "screening_latency": SCREENING_LATENCY_SQL,
    "payments_let_through": PAYMENTS_LET_THROUGH_SQL,
}
