"""Reference SQL (DuckDB dialect) stating what the carrier jobs return.

The texts read the raw tables as views named after them and are written
independently of the Spark plans, so tests can compare the two. Snapshot
histories use a closed form of the run-by-run rules:

* timestamp strategy -- a row opens a version when it is its key's first
  appearance or its ``updated_at`` is later than every earlier row of the key
  (rejected rows never exceed the open version's start, so the running maximum
  equals it); a version ends where the key's next version starts;
* check strategy -- a row opens a version when it is the key's first
  appearance or differs, NULL equal to NULL, from the key's previous
  appearance in the compared columns; versions start at the run time.

NULL keys (or keys with a NULL part) open a version for every distinct row of
every run.
"""

from __future__ import annotations

MEMBER_COLUMNS = ["member_id", "account_code", "first_name", "last_name", "email", "tier", "ip_address",
                  "signup_text", "updated_at"]
SHIPMENT_COLUMNS = ["batch_id", "loaded_at", "shipment_id", "line_no", "account_code", "depot_code", "carrier",
                    "status", "weight_kg", "fee", "currency", "updated_at", "service_level", "note"]
_TS = "'%Y-%m-%d %H:%M:%S.%f'"


def _hash(parts: list[str]) -> str:
    texts = []
    for p in parts:
        texts.append(f"coalesce({p}, '')")
    return "md5(" + " || '|' || ".join(texts) + ")"


def _ts_text(c: str) -> str:
    return f"strftime({c}, {_TS})"


def timestamp_history_sql(source: str, run: str, keys: list[str], cols: list[str], updated_at: str) -> str:
    """History of a timestamp snapshot; ``source`` yields ``run`` plus ``cols``."""
    col_list = ", ".join(cols)
    part = ", ".join(keys)
    key_null = " OR ".join(f"{k} IS NULL" for k in keys)
    key_ok = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    scd_id = _hash([f"CAST({k} AS VARCHAR)" for k in keys] + [_ts_text(updated_at)])
    return f"""
WITH src AS (SELECT DISTINCT {run} AS __run, {col_list} FROM ({source}) s0),
keyed AS (
  SELECT *,
    max({updated_at}) OVER (PARTITION BY {part} ORDER BY __run
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS __prev_max,
    min(__run) OVER (PARTITION BY {part}) AS __first_run
  FROM src WHERE {key_ok}),
opened AS (SELECT * FROM keyed WHERE __run = __first_run OR {updated_at} > __prev_max),
versions AS (
  SELECT *, lead({updated_at}) OVER (PARTITION BY {part} ORDER BY __run) AS __valid_to FROM opened
  UNION ALL
  SELECT *, NULL, NULL, CAST(NULL AS TIMESTAMP) FROM src WHERE {key_null})
SELECT {col_list}, {scd_id} AS scd_id, {updated_at} AS scd_updated_at, {updated_at} AS scd_valid_from,
       __valid_to AS scd_valid_to
FROM versions
"""


def check_history_sql(source: str, run: str, run_at: str, keys: list[str], cols: list[str],
                      compared: list[str]) -> str:
    """History of a check snapshot; ``source`` yields ``run``, ``run_at`` and ``cols``."""
    col_list = ", ".join(cols)
    part = ", ".join(keys)
    key_null = " OR ".join(f"{k} IS NULL" for k in keys)
    key_ok = " AND ".join(f"{k} IS NOT NULL" for k in keys)
    lags = ", ".join(f"lag({c}) OVER __w AS __p_{c}" for c in compared)
    changed = " OR ".join(f"{c} IS DISTINCT FROM __p_{c}" for c in compared)
    scd_id = _hash([f"CAST({k} AS VARCHAR)" for k in keys] + [_ts_text("__r")])
    return f"""
WITH src AS (SELECT DISTINCT {run} AS __run, {run_at} AS __r, {col_list} FROM ({source}) s0),
keyed AS (
  SELECT *, {lags}, lag(__run) OVER __w AS __p_run FROM src WHERE {key_ok}
  WINDOW __w AS (PARTITION BY {part} ORDER BY __run)),
opened AS (SELECT __run, __r, {col_list} FROM keyed WHERE __p_run IS NULL OR {changed}),
versions AS (
  SELECT *, lead(__r) OVER (PARTITION BY {part} ORDER BY __run) AS __valid_to FROM opened
  UNION ALL
  SELECT *, CAST(NULL AS TIMESTAMP) FROM src WHERE {key_null})
SELECT {col_list}, {scd_id} AS scd_id, __r AS scd_updated_at, __r AS scd_valid_from, __valid_to AS scd_valid_to
FROM versions
"""


_MEMBER_LIST = ", ".join(MEMBER_COLUMNS)
_SHIPMENT_LIST = ", ".join(SHIPMENT_COLUMNS)

# History of members under the timestamp strategy, one run per extract.
MEMBER_HISTORY_TIMESTAMP_SQL = timestamp_history_sql(
    "SELECT * FROM member_extracts", "extract_no", ["member_id"], MEMBER_COLUMNS, "updated_at")
# History of members when email or tier changes.
MEMBER_HISTORY_CHECK_COLS_SQL = check_history_sql(
    "SELECT * FROM member_extracts", "extract_no", "extracted_at", ["member_id"], MEMBER_COLUMNS,
    ["email", "tier"])
# History of members when any column changes.
MEMBER_HISTORY_CHECK_ALL_SQL = check_history_sql(
    "SELECT * FROM member_extracts", "extract_no", "extracted_at", ["member_id"], MEMBER_COLUMNS,
    MEMBER_COLUMNS)
# History opened from extract 1: one open version per distinct row.
MEMBER_HISTORY_INIT_SQL = f"""
SELECT {_MEMBER_LIST}, {_hash(["CAST(member_id AS VARCHAR)", _ts_text("updated_at")])} AS scd_id,
       updated_at AS scd_updated_at, updated_at AS scd_valid_from, CAST(NULL AS TIMESTAMP) AS scd_valid_to
FROM (SELECT DISTINCT {_MEMBER_LIST} FROM member_extracts WHERE extract_no = 1) s
"""

# The extract-1 history with versions closed by the extract-2 change set.
MEMBER_HISTORY_CLOSED_SQL = f"""
WITH h AS ({MEMBER_HISTORY_INIT_SQL}),
s2 AS (SELECT DISTINCT {_MEMBER_LIST} FROM member_extracts WHERE extract_no = 2)
SELECT h.* REPLACE (
  coalesce(h.scd_valid_to,
           (SELECT min(s2.updated_at) FROM s2 WHERE s2.member_id = h.member_id
              AND s2.updated_at > (SELECT max(o.scd_valid_from) FROM h o WHERE o.member_id = s2.member_id))) AS scd_valid_to)
FROM h
"""

# Change set of extract 2 against the extract-1 history.
MEMBER_CHANGES_SQL = f"""
WITH h AS ({MEMBER_HISTORY_INIT_SQL}),
s2 AS (SELECT DISTINCT {_MEMBER_LIST} FROM member_extracts WHERE extract_no = 2),
o AS (SELECT member_id, scd_id, scd_valid_from FROM h WHERE scd_valid_to IS NULL AND member_id IS NOT NULL),
later AS (SELECT *, row_number() OVER (PARTITION BY member_id ORDER BY updated_at) AS place FROM s2
          WHERE updated_at > (SELECT max(o.scd_valid_from) FROM o WHERE o.member_id = s2.member_id))
SELECT 'insert' AS change_type, {_MEMBER_LIST},
       {_hash(["CAST(member_id AS VARCHAR)", _ts_text("updated_at")])} AS scd_id,
       updated_at AS scd_updated_at, updated_at AS scd_valid_from, CAST(NULL AS TIMESTAMP) AS scd_valid_to
FROM s2
WHERE member_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM o WHERE o.member_id = s2.member_id)
   OR updated_at > (SELECT max(o.scd_valid_from) FROM o WHERE o.member_id = s2.member_id)
UNION ALL
SELECT 'update', {", ".join("s2." + c for c in MEMBER_COLUMNS)}, o.scd_id, s2.updated_at, s2.updated_at, s2.updated_at
FROM later s2 JOIN o ON o.member_id = s2.member_id AND s2.place = 1
"""

# History after the first two extracts: the closed history plus the inserts.
MEMBER_HISTORY_TWO_RUNS_SQL = f"""
SELECT * FROM ({MEMBER_HISTORY_CLOSED_SQL}) c
UNION ALL
SELECT * EXCLUDE (change_type) FROM ({MEMBER_CHANGES_SQL}) x WHERE change_type = 'insert'
"""

# Versions valid at 2024-02-20 00:00.
MEMBERS_AS_OF_SQL = f"""
SELECT * FROM ({MEMBER_HISTORY_TIMESTAMP_SQL}) h
WHERE scd_valid_from <= TIMESTAMP '2024-02-20 00:00:00'
  AND (scd_valid_to IS NULL OR TIMESTAMP '2024-02-20 00:00:00' < scd_valid_to)
"""

# Current members per account and tier.
CURRENT_MEMBERS_PER_ACCOUNT_SQL = f"""
SELECT account_code, tier, CAST(count(DISTINCT member_id) AS BIGINT) AS members
FROM ({MEMBER_HISTORY_TIMESTAMP_SQL}) h
WHERE scd_valid_to IS NULL AND member_id IS NOT NULL
GROUP BY account_code, tier
"""

# Audit of the timestamp history: pairs are enumerated here, as a test may.
HISTORY_AUDIT_SQL = f"""
WITH h AS (SELECT * FROM ({MEMBER_HISTORY_TIMESTAMP_SQL}) x WHERE member_id IS NOT NULL),
c AS (
  SELECT 'one_open_version' AS check_name,
         (SELECT count(*) FROM (SELECT member_id FROM h WHERE scd_valid_to IS NULL
                                GROUP BY member_id HAVING count(*) > 1) o) AS failures
  UNION ALL
  SELECT 'no_overlap',
         (SELECT count(*) FROM (SELECT row_number() OVER () AS i, * FROM h) a
                          JOIN (SELECT row_number() OVER () AS i, * FROM h) b
            ON a.member_id = b.member_id AND a.i < b.i
           AND a.scd_valid_from < coalesce(b.scd_valid_to, TIMESTAMP '9999-12-31')
           AND b.scd_valid_from < coalesce(a.scd_valid_to, TIMESTAMP '9999-12-31'))
  UNION ALL
  SELECT 'no_gap',
         (SELECT count(*) FROM h a WHERE a.scd_valid_to IS NOT NULL AND NOT EXISTS (
            SELECT 1 FROM h b WHERE b.member_id = a.member_id AND b.scd_valid_from = a.scd_valid_to
              AND b.scd_valid_from > a.scd_valid_from)))
SELECT check_name, CAST(failures AS BIGINT) AS failures, failures != 0 AS should_warn,
       failures != 0 AS should_error FROM c
"""

# History of shipment lines, one run per batch.
SHIPMENT_LINE_HISTORY_SQL = timestamp_history_sql(
    "SELECT * FROM shipment_batches", "batch_id", ["shipment_id", "line_no"], SHIPMENT_COLUMNS, "updated_at")

# History of each user's latest event time over three daily states.
EVENT_STATE_HISTORY_SQL = timestamp_history_sql(
    """SELECT s.k AS state, e.user_id, max(e.ts) AS ts
       FROM events e,
            (VALUES (1, TIMESTAMP '2024-01-02'), (2, TIMESTAMP '2024-01-03'), (3, TIMESTAMP '2024-01-04')) s(k, cutoff)
       WHERE e.ts < s.cutoff GROUP BY s.k, e.user_id""",
    "state", ["user_id"], ["user_id", "ts"], "ts")

# Current lines: rows of the greatest batch of each non-NULL line key.
CURRENT_LINES_SQL = """
SELECT s.* FROM shipment_batches s
JOIN (SELECT shipment_id, line_no, max(batch_id) AS batch_id FROM shipment_batches
      WHERE shipment_id IS NOT NULL AND line_no IS NOT NULL GROUP BY shipment_id, line_no) m
  ON s.shipment_id = m.shipment_id AND s.line_no = m.line_no AND s.batch_id = m.batch_id
"""

# The table after every batch is applied by delete-then-insert on the line key.
SHIPMENTS_CURRENT_SQL = CURRENT_LINES_SQL + """
UNION ALL
SELECT * FROM shipment_batches WHERE shipment_id IS NULL OR line_no IS NULL
"""

# The same table, partitioned by update date.
SHIPMENTS_CURRENT_PARTITIONED_SQL = f"""
SELECT *, CAST(updated_at AS DATE) AS updated_date FROM ({SHIPMENTS_CURRENT_SQL}) c
"""

# A second formulation of the current table, by ranking batches per key.
SHIPMENTS_CURRENT_RANKED_SQL = f"""
SELECT {_SHIPMENT_LIST} FROM (
  SELECT *, CASE WHEN shipment_id IS NULL OR line_no IS NULL THEN 1
                 ELSE dense_rank() OVER (PARTITION BY shipment_id, line_no ORDER BY batch_id DESC) END AS r
  FROM shipment_batches) x
WHERE r = 1
"""

# Null-safe diff of the two formulations: both counts are zero.
INCREMENTAL_VS_FULL_REFRESH_SQL = f"""
WITH a AS ({SHIPMENTS_CURRENT_SQL}), b AS ({SHIPMENTS_CURRENT_RANKED_SQL}),
ua AS (SELECT count(*) AS n FROM a WHERE NOT EXISTS (
         SELECT 1 FROM b WHERE {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in SHIPMENT_COLUMNS)})),
ub AS (SELECT count(*) AS n FROM b WHERE NOT EXISTS (
         SELECT 1 FROM a WHERE {" AND ".join(f"a.{c} IS NOT DISTINCT FROM b.{c}" for c in SHIPMENT_COLUMNS)}))
SELECT CAST((SELECT count(*) FROM a) - (SELECT count(*) FROM b) AS BIGINT) AS row_count_difference,
       CAST((SELECT n FROM ua) + (SELECT n FROM ub) AS BIGINT) AS num_mismatched
"""

# Fees of current lines per account, currency and day.
ACCOUNT_DAILY_FEES_SQL = f"""
WITH cur AS (SELECT DISTINCT * FROM ({CURRENT_LINES_SQL}) c)
SELECT account_code, currency, CAST(updated_at AS DATE) AS ship_day,
       CAST(count(DISTINCT CAST(shipment_id AS VARCHAR) || '|' || CAST(line_no AS VARCHAR)) AS BIGINT) AS lines,
       CAST(sum(fee) AS DECIMAL(22,2)) AS total_fee
FROM cur WHERE account_code IS NOT NULL
GROUP BY account_code, currency, CAST(updated_at AS DATE)
"""

# Current lines not yet finished.
OPEN_SHIPMENTS_SQL = f"""
SELECT * FROM ({CURRENT_LINES_SQL}) c WHERE lower(status) NOT IN ('delivered', 'returned', 'lost')
"""

# Every row, as appended batch by batch.
SHIPMENTS_LOG_SQL = "SELECT * FROM shipment_batches"

# Rows newer than everything loaded before their batch.
SHIPMENTS_FEED_SQL = """
WITH bm AS (SELECT batch_id, max(updated_at) AS m FROM shipment_batches GROUP BY batch_id),
w AS (SELECT batch_id, max(m) OVER (ORDER BY batch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS wm
      FROM bm)
SELECT s.* FROM shipment_batches s JOIN w ON s.batch_id = w.batch_id
WHERE w.wm IS NULL OR s.updated_at > w.wm
"""

# Members after the extracts are applied by delete-then-insert on member_id.
MEMBERS_LATEST_SQL = """
SELECT m.* FROM member_extracts m
JOIN (SELECT member_id, max(extract_no) AS e FROM member_extracts WHERE member_id IS NOT NULL GROUP BY member_id) l
  ON m.member_id = l.member_id AND m.extract_no = l.e
UNION ALL
SELECT * FROM member_extracts WHERE member_id IS NULL
"""

_EARLY = "loaded_at < TIMESTAMP '2024-02-15 00:00:00'"
_LATE = "loaded_at >= TIMESTAMP '2024-02-15 00:00:00'"

# Early rows whose line key is in no later row.
DELETE_BY_KEYS_SQL = f"""
SELECT * FROM shipment_batches t WHERE {_EARLY} AND NOT EXISTS (
  SELECT 1 FROM shipment_batches b WHERE b.{_LATE} AND b.shipment_id = t.shipment_id AND b.line_no = t.line_no)
"""

# Early rows with the later rows applied by delete-then-insert.
UPSERT_ONE_BATCH_SQL = DELETE_BY_KEYS_SQL + f"""
UNION ALL SELECT * FROM shipment_batches WHERE {_LATE}
"""

# Extract 6 upserted into extract 5 on the trimmed, lower-cased e-mail.
UPSERT_BY_EMAIL_SQL = """
SELECT * FROM member_extracts t WHERE extract_no = 5 AND NOT EXISTS (
  SELECT 1 FROM member_extracts b WHERE b.extract_no = 6 AND lower(trim(b.email)) = lower(trim(t.email)))
UNION ALL SELECT * FROM member_extracts WHERE extract_no = 6
"""

# Shipment rows projected onto the narrower target.
ALIGN_TO_TARGET_SQL = """
SELECT batch_id, shipment_id, CAST(line_no AS BIGINT) AS line_no, account_code, status, fee, updated_at
FROM shipment_batches
"""

# Stale in-transit rows marked lost.
STALE_IN_TRANSIT_SQL = """
SELECT * REPLACE (CASE WHEN status = 'in_transit' AND updated_at < loaded_at - INTERVAL 14 DAY
                       THEN 'lost' ELSE status END AS status)
FROM shipment_batches
"""

# Review time one calendar month after the update.
REVIEW_TIME_SQL = """
SELECT batch_id, shipment_id, line_no, updated_at, updated_at + INTERVAL 1 MONTH AS review_at
FROM shipment_batches
"""

# Depot codes with fixed text added.
DEPOT_CODE_TEXT_SQL = """
SELECT DISTINCT depot_code, 'EU/' || depot_code AS with_prefix, depot_code || '#1' AS with_suffix
FROM shipment_batches
"""

# Key groups breaking the primary key (batch_id, shipment_id, line_no).
BATCH_LINE_KEY_VIOLATIONS_SQL = """
SELECT batch_id, shipment_id, line_no, count(*) AS rows,
       CASE WHEN batch_id IS NULL OR shipment_id IS NULL OR line_no IS NULL THEN 'null_key'
            ELSE 'duplicate_key' END AS reason
FROM shipment_batches GROUP BY batch_id, shipment_id, line_no
HAVING batch_id IS NULL OR shipment_id IS NULL OR line_no IS NULL OR count(*) > 1
"""

# Line-key violations of the merged current table.
MERGED_LINE_KEY_VIOLATIONS_SQL = f"""
SELECT shipment_id, line_no, count(*) AS rows,
       CASE WHEN shipment_id IS NULL OR line_no IS NULL THEN 'null_key' ELSE 'duplicate_key' END AS reason
FROM ({SHIPMENTS_CURRENT_SQL}) c GROUP BY shipment_id, line_no
HAVING shipment_id IS NULL OR line_no IS NULL OR count(*) > 1
"""

# Shipment account codes with no account.
SHIPMENT_ACCOUNT_ORPHANS_SQL = """
SELECT account_code, count(*) AS rows FROM shipment_batches s
WHERE account_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_code = s.account_code)
GROUP BY account_code
"""

# Exact and case- and accent-insensitive matches of shipment account codes.
COLLATED_ACCOUNT_MATCH_SQL = """
WITH codes AS (SELECT DISTINCT account_code FROM shipment_batches WHERE account_code IS NOT NULL)
SELECT c.account_code,
       (SELECT count(*) FROM accounts a WHERE a.account_code = c.account_code) AS exact_matches,
       (SELECT count(*) FROM accounts a
         WHERE lower(strip_accents(a.account_code)) = lower(strip_accents(c.account_code))) AS collated_matches
FROM codes c
"""

# Delivered rows without a fee, as a verdict.
FEE_MISSING_VERDICT_SQL = """
SELECT count(*) AS failures, count(*) != 0 AS should_warn, count(*) > 50 AS should_error
FROM shipment_batches WHERE status = 'delivered' AND fee IS NULL
"""

# Current lines of non-positive weight, as a verdict.
NON_POSITIVE_WEIGHT_VERDICT_SQL = f"""
SELECT count(*) AS failures, count(*) != 0 AS should_warn, count(*) != 0 AS should_error
FROM ({CURRENT_LINES_SQL}) c WHERE weight_kg <= 0
"""

# Rows with a NULL shipment id, as a verdict.
NULL_SHIPMENT_ID_VERDICT_SQL = """
SELECT count(*) AS failures, count(*) != 0 AS should_warn, count(*) != 0 AS should_error
FROM shipment_batches WHERE shipment_id IS NULL
"""

# Rows with a status outside the accepted list, as a verdict.
STATUS_VALUES_VERDICT_SQL = """
SELECT count(*) AS failures, count(*) != 0 AS should_warn, count(*) != 0 AS should_error
FROM shipment_batches
WHERE status IS NOT NULL AND status NOT IN ('created', 'picked', 'in_transit', 'delivered', 'returned', 'lost')
"""

# Member rows whose account code has no account, as a verdict.
MEMBER_ACCOUNT_VERDICT_SQL = """
SELECT count(*) AS failures, count(*) != 0 AS should_warn, count(*) != 0 AS should_error
FROM member_extracts m
WHERE account_code IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_code = m.account_code)
"""

# Version hash of every extract row.
MEMBER_VERSION_HASH_SQL = f"""
SELECT extract_no, member_id, updated_at,
       {_hash(["CAST(member_id AS VARCHAR)", _ts_text("updated_at")])} AS version_hash
FROM member_extracts
"""

# Sign-up text read as a timestamp when it has exactly the expected form.
SIGNUP_TIME_SQL = r"""
SELECT extract_no, member_id, signup_text,
       CASE WHEN regexp_full_match(signup_text, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
            THEN try_strptime(signup_text, '%Y-%m-%d %H:%M:%S') END AS signup_at
FROM member_extracts
"""

# Member rows with a NULL member_id.
NULL_MEMBER_ID_SQL = "SELECT * FROM member_extracts WHERE member_id IS NULL"

# Rows of extract 5 equal to no row of extract 6.
ROWS_MISSING_SQL = f"""
SELECT {_MEMBER_LIST} FROM member_extracts a WHERE extract_no = 5 AND NOT EXISTS (
  SELECT 1 FROM member_extracts b WHERE b.extract_no = 6 AND {" AND ".join(f"a.{c} = b.{c}" for c in MEMBER_COLUMNS)})
"""


def _extract_diff_sql(op: str) -> str:
    eq = " AND ".join(f"a.{c} {op} b.{c}" for c in MEMBER_COLUMNS)
    return f"""
WITH ex AS (SELECT * FROM member_extracts),
ks AS (SELECT DISTINCT extract_no AS k FROM ex WHERE extract_no < (SELECT max(extract_no) FROM ex))
SELECT CAST(k AS INTEGER) AS extract_no,
  CAST((SELECT count(*) FROM ex WHERE extract_no = k) - (SELECT count(*) FROM ex WHERE extract_no = k + 1) AS BIGINT)
    AS row_count_difference,
  CAST((SELECT count(*) FROM ex a WHERE a.extract_no = k AND NOT EXISTS (
          SELECT 1 FROM ex b WHERE b.extract_no = k + 1 AND {eq}))
     + (SELECT count(*) FROM ex b WHERE b.extract_no = k + 1 AND NOT EXISTS (
          SELECT 1 FROM ex a WHERE a.extract_no = k AND {eq})) AS BIGINT) AS num_mismatched
FROM ks
"""


# Consecutive extract diffs, NULL never equal.
EXTRACT_DIFF_SQL = _extract_diff_sql("=")
# Consecutive extract diffs, NULL equal to NULL.
EXTRACT_DIFF_NULL_SAFE_SQL = _extract_diff_sql("IS NOT DISTINCT FROM")

# Accounts stamped with the fixed run time.
RUN_TIME_COLUMNS_SQL = """
SELECT account_id, TIMESTAMP '2024-04-01 06:00:00' AS run_at, DATE '2024-04-01' AS run_date FROM accounts
"""

# Accounts with typed NULL placeholders.
TYPED_NULL_PLACEHOLDER_SQL = """
SELECT account_id, CAST(NULL AS TIMESTAMP) AS closed_at, CAST(NULL AS DOUBLE) AS risk_score,
       CAST(NULL AS VARCHAR) AS segment FROM accounts
"""

# Accounts in contract order.
ACCOUNTS_CONTRACT_SQL = """
SELECT account_id, account_code, status, credit_limit, country, parent_account_id, created_at, name, email
FROM accounts
"""

# Repeated account codes.
DUPLICATE_ACCOUNT_CODES_SQL = """
SELECT account_code, count(*) AS rows FROM accounts WHERE account_code IS NOT NULL
GROUP BY account_code HAVING count(*) > 1
"""

# Repeated 10-character name prefixes.
DUPLICATE_NAME_PREFIXES_SQL = """
SELECT substring(name, 1, 10) AS name_prefix, count(*) AS rows FROM accounts WHERE name IS NOT NULL
GROUP BY substring(name, 1, 10) HAVING count(*) > 1
"""

# Accounts with a negative credit limit.
NEGATIVE_CREDIT_SQL = "SELECT account_id, credit_limit FROM accounts WHERE credit_limit < 0"

# Accounts whose parent is missing.
ORPHAN_PARENT_SQL = """
SELECT account_id, parent_account_id FROM accounts a
WHERE parent_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = a.parent_account_id)
"""

# Every violating row of every account constraint.
ACCOUNT_VIOLATIONS_SQL = """
SELECT 'pk_account_id' AS constraint_name, account_id FROM accounts
WHERE account_id IS NULL OR account_id IN (SELECT account_id FROM accounts GROUP BY account_id HAVING count(*) > 1)
UNION ALL
SELECT 'unique_account_code', account_id FROM accounts
WHERE account_code IN (SELECT account_code FROM accounts WHERE account_code IS NOT NULL
                       GROUP BY account_code HAVING count(*) > 1)
UNION ALL
SELECT 'check_credit_limit', account_id FROM accounts WHERE credit_limit < 0
UNION ALL
SELECT 'fk_parent_account', account_id FROM accounts a
WHERE parent_account_id IS NOT NULL AND NOT EXISTS (SELECT 1 FROM accounts p WHERE p.account_id = a.parent_account_id)
"""

# Negative credit limits as a verdict.
NEGATIVE_CREDIT_VERDICT_SQL = """
SELECT count(*) AS failures, count(*) != 0 AS should_warn, count(*) > 3 AS should_error
FROM accounts WHERE credit_limit < 0
"""

# Negative credit limits, at most two counted.
NEGATIVE_CREDIT_LIMITED_VERDICT_SQL = """
SELECT count(*) AS failures, count(*) != 0 AS should_warn, count(*) > 3 AS should_error
FROM (SELECT * FROM accounts WHERE credit_limit < 0 LIMIT 2) f
"""

# Total negative credit of closed accounts as a verdict.
CLOSED_NEGATIVE_CREDIT_VERDICT_SQL = """
SELECT CAST(sum(-credit_limit) AS DECIMAL(22,2)) AS failures,
       coalesce(sum(-credit_limit) > 0, false) AS should_warn,
       coalesce(sum(-credit_limit) > 100000, false) AS should_error
FROM accounts WHERE status = 'closed' AND credit_limit < 0
"""

# Repeated account codes as a verdict.
UNIQUE_ACCOUNT_CODE_VERDICT_SQL = f"""
SELECT count(*) AS failures, count(*) != 0 AS should_warn, count(*) != 0 AS should_error
FROM ({DUPLICATE_ACCOUNT_CODES_SQL}) d
"""

# The raw shipment rows, unchanged.
SHIPMENTS_RAW_SQL = "SELECT * FROM shipment_batches"

# Distinct members per tier at the start of every day of the first quarter of 2024.
MEMBERS_PER_TIER_DAILY_SQL = f"""
SELECT CAST(d.day AS DATE) AS day, h.tier, count(DISTINCT h.member_id) AS members
FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2024-03-31', INTERVAL 1 DAY) d(day)
JOIN ({MEMBER_HISTORY_TIMESTAMP_SQL}) h
  ON h.scd_valid_from <= d.day AND (h.scd_valid_to IS NULL OR h.scd_valid_to > d.day)
WHERE h.member_id IS NOT NULL GROUP BY ALL
"""

# Rows older than an earlier extract's row of the member, with the version open before their run.
MEMBER_LATE_ROWS_SQL = f"""
WITH rows AS (SELECT DISTINCT extract_no, {_MEMBER_LIST} FROM member_extracts WHERE member_id IS NOT NULL),
late AS (SELECT r.*, (SELECT max(e.updated_at) FROM rows e WHERE e.member_id = r.member_id AND e.extract_no < r.extract_no) AS newest
         FROM rows r)
SELECT l.extract_no, l.member_id, l.updated_at AS late_updated_at,
       {_hash(["CAST(l.member_id AS VARCHAR)", _ts_text("l.newest")])} AS kept_scd_id, l.newest AS kept_valid_from,
       NOT EXISTS (SELECT 1 FROM ({MEMBER_HISTORY_TIMESTAMP_SQL}) h WHERE h.member_id = l.member_id AND h.scd_valid_from = l.newest
         AND {" AND ".join(f"h.{c} IS NOT DISTINCT FROM l.{c}" for c in MEMBER_COLUMNS if c not in ("member_id", "updated_at"))}) AS values_differ
FROM late l WHERE l.updated_at < l.newest
"""

# Price of every current line by plain lookup in the views "lines" and "rates".
FEE_AUDIT_SQL = """
SELECT *, fee - list_price AS fee_difference FROM (SELECT l.shipment_id, l.line_no, l.fee,
       (SELECT r.price FROM rates r
        WHERE r.depot_code = l.depot_code AND r.carrier = l.carrier AND r.service_level = l.service_level AND r.currency = l.currency
          AND r.weight_from_kg <= l.weight_kg AND (r.weight_to_kg IS NULL OR l.weight_kg < r.weight_to_kg)
          AND r.valid_from <= CAST(l.updated_at AS DATE) AND r.price IS NOT NULL
        ORDER BY r.valid_from DESC, r.price LIMIT 1) AS list_price
FROM (SELECT DISTINCT * FROM lines) l)
"""

# Clean lines of the last batch that has a valid row for them, and all refused rows with their reasons.
QUARANTINE_SQL = """
WITH counted AS (
  SELECT *, count(*) OVER (PARTITION BY batch_id, shipment_id, line_no) AS n FROM (SELECT DISTINCT * FROM shipment_batches)),
judged AS (
  SELECT * EXCLUDE n, nullif(concat_ws(',',
    CASE WHEN shipment_id IS NULL OR line_no IS NULL OR n > 1 THEN 'key' END,
    CASE WHEN weight_kg <= 0 THEN 'weight' END,
    CASE WHEN account_code NOT IN (SELECT account_code FROM accounts) THEN 'account' END), '') AS broken_rules FROM counted)
SELECT * FROM judged WHERE broken_rules IS NOT NULL
UNION ALL
SELECT * FROM (SELECT * FROM judged WHERE broken_rules IS NULL
               QUALIFY batch_id = max(batch_id) OVER (PARTITION BY shipment_id, line_no))
"""

# Current shipment lines as if the last batch but one had never come.
WITHDRAWN_SQL = """
WITH kept AS (
  SELECT * FROM shipment_batches WHERE batch_id NOT IN (
    SELECT batch_id FROM (SELECT DISTINCT batch_id FROM shipment_batches) ORDER BY batch_id DESC LIMIT 1 OFFSET 1))
SELECT * FROM kept
QUALIFY shipment_id IS NULL OR line_no IS NULL OR batch_id = max(batch_id) OVER (PARTITION BY shipment_id, line_no)
"""

# Members and pro members of every line's account at its time, from the views "lines" and "history".
MEMBERS_AT_SQL = """
SELECT l.*, count(DISTINCT h.member_id) AS members, count(DISTINCT CASE WHEN h.tier = 'pro' THEN h.member_id END) AS pro_members
FROM (SELECT row_number() OVER () AS i, * FROM lines) l
LEFT JOIN history h ON h.account_code = l.account_code AND h.scd_valid_from <= l.updated_at
  AND (h.scd_valid_to IS NULL OR h.scd_valid_to > l.updated_at)
GROUP BY ALL
"""

# Versions of every member in order of change time, each with the values that the last extract gives it.
REBUILT_HISTORY_SQL = f"""
WITH rows AS (SELECT DISTINCT extract_no, {_MEMBER_LIST} FROM member_extracts),
versions AS (SELECT * FROM rows WHERE member_id IS NOT NULL QUALIFY extract_no = max(extract_no) OVER (PARTITION BY member_id, updated_at)
             UNION ALL SELECT * FROM rows WHERE member_id IS NULL)
SELECT {_MEMBER_LIST}, {_hash(["CAST(member_id AS VARCHAR)", _ts_text("updated_at")])} AS scd_id, updated_at AS scd_updated_at,
       updated_at AS scd_valid_from,
       (SELECT min(r.updated_at) FROM rows r WHERE r.member_id = v.member_id AND r.updated_at > v.updated_at) AS scd_valid_to
FROM versions v
"""

# The history by change time, without the personal data of members whom the last extract lacks.
ERASED_HISTORY_SQL = f"""
SELECT h.* EXCLUDE gone REPLACE ({", ".join(f"CASE WHEN NOT gone THEN {c} END AS {c}" for c in ("first_name", "last_name", "email", "ip_address", "signup_text"))})
FROM (SELECT *, member_id IS NOT NULL AND member_id NOT IN (
        SELECT member_id FROM member_extracts WHERE member_id IS NOT NULL AND extract_no = (SELECT max(extract_no) FROM member_extracts)) AS gone
      FROM ({MEMBER_HISTORY_TIMESTAMP_SQL})) h
"""

# Last load, age in seconds and state of every source on 1 April 2024.
SOURCE_FRESHNESS_SQL = """
WITH loads AS (
  SELECT 'shipment_batches' AS table_name, max(loaded_at) AS last_loaded_at FROM shipment_batches
  UNION ALL SELECT 'member_extracts', max(extracted_at) FROM member_extracts
  UNION ALL SELECT 'rate_card_files', max(modified_at) FROM rate_card_files)
SELECT *, CAST(trunc((epoch_us(TIMESTAMP '2024-04-01') - epoch_us(last_loaded_at)) / 1000000) AS BIGINT) AS age_seconds,
       CASE WHEN last_loaded_at >= TIMESTAMP '2024-03-29' THEN 'pass' WHEN last_loaded_at >= TIMESTAMP '2024-03-18' THEN 'warn' ELSE 'error' END AS status
FROM loads
"""
