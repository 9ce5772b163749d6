"""Reference SQL for the named queries, written independently in plain SQL (DuckDB dialect)
over the delivered tables registered as views under their own names.

The tests run each statement and compare its rows with the Spark query's. Where a query's
result leaves a choice open (which of several differing rows of a key is kept), the SQL makes
the same documented choice as the library: the smallest remaining row for validation dedup
(NULLs first), the greatest for upserts.
"""

from __future__ import annotations


def _tokens(cols: list[str]) -> str:
    return " OR ".join(f"coalesce({c} IN ('Null', 'null', 'NULL'), false)" for c in cols)


def _not_null(cols: list[str]) -> str:
    return " AND ".join(f"{c} IS NOT NULL" for c in cols)


def _differs(left: str, right: str, cols: list[str]) -> str:
    return "(" + " OR ".join(f"{left}.{c} IS DISTINCT FROM {right}.{c}" for c in cols) + ")"


def _title(x: str) -> str:
    # Trim spaces, then upper-case the first character of each space-separated word.
    return (
        f"array_to_string(list_transform(string_split(lower(trim({x}, ' ')), ' '), "
        f"lambda w: upper(w[1]) || w[2:]), ' ')"
    )


_CUST = ["CustId", "Name", "EmailId", "Region"]
_ORD = ["OrderId", "ItemName", "PricePerUnit", "Qty", "Date", "CustId"]
_ORD_TEXT = ["OrderId", "ItemName", "Date", "CustId"]
_ALL_ORD = _ORD + ["LoadNo", "LoadTs"]
_ALL_CUST = _CUST + ["LoadNo", "LoadTs"]

CLEAN_CUSTOMER_ROWS = f"""
SELECT DISTINCT CustId, Name, EmailId, Region, LoadNo, LoadTs FROM cust_snapshots
WHERE {_not_null(_CUST)} AND NOT ({_tokens(_CUST)})
"""
CLEAN_ORDER_ROWS = f"""
SELECT DISTINCT OrderId, ItemName, PricePerUnit, Qty, Date, CustId, LoadNo, LoadTs FROM order_lines
WHERE {_not_null(_ORD)} AND NOT ({_tokens(_ORD_TEXT)})
"""

DROP_NULL_ROWS = f"SELECT * FROM order_lines WHERE {_not_null(_ALL_ORD)}"
DROP_NULL_TOKENS = f"SELECT * FROM order_lines WHERE NOT ({_tokens(_ORD_TEXT)})"
CLEAN_ORDERS = f"SELECT DISTINCT * FROM order_lines WHERE {_not_null(_ALL_ORD)} AND NOT ({_tokens(_ORD_TEXT)})"
CLEAN_CUSTOMERS = (
    f"SELECT DISTINCT * FROM cust_snapshots WHERE {_not_null(_ALL_CUST)} AND NOT ({_tokens(_CUST)})"
)
DEDUP_ROWS = "SELECT DISTINCT * FROM person_orders"
LINE_TOTAL = "SELECT *, PricePerUnit * Qty AS TotalSpend FROM order_lines"
LOWERCASE_SCAN = (
    "SELECT CustId AS custid, Name AS name, EmailId AS emailid, Region AS region, "
    "LoadNo AS loadno, LoadTs AS loadts FROM cust_snapshots"
)
CSV_EXPORT_ROUNDTRIP = "SELECT * FROM cust_snapshots"
CATALOG_REGISTER = "SELECT * FROM order_lines"

_PERSON_VALID = (
    "cid IS NOT NULL AND cid > 0 AND fname IS NOT NULL AND trim(fname, ' ') <> '' "
    "AND lname IS NOT NULL AND trim(lname, ' ') <> ''"
)
_ORDER_VALID = (
    "oid IS NOT NULL AND oid > 0 AND cid IS NOT NULL AND cid > 0 "
    "AND oname IS NOT NULL AND trim(oname, ' ') <> ''"
)
_VALID_PEOPLE = f"""
SELECT cid, fname, lname FROM people WHERE {_PERSON_VALID}
QUALIFY row_number() OVER (PARTITION BY cid ORDER BY fname NULLS FIRST, lname NULLS FIRST) = 1
"""
_VALID_ORDERS = f"""
SELECT oid, cid, oname FROM person_orders WHERE {_ORDER_VALID}
QUALIFY row_number() OVER (PARTITION BY oid ORDER BY cid NULLS FIRST, oname NULLS FIRST) = 1
"""
VALIDATE_CUSTOMERS = _VALID_PEOPLE
VALIDATE_ORDERS = _VALID_ORDERS
DEDUP_BY_KEY = """
SELECT cid, fname, lname FROM people
QUALIFY row_number() OVER (PARTITION BY cid ORDER BY fname NULLS FIRST, lname NULLS FIRST) = 1
"""
REJECT_ROWS = f"SELECT oid, cid, oname, coalesce({_ORDER_VALID}, false) AS valid FROM person_orders"
FULL_NAME = f"SELECT cid, fname, lname, {_title('fname')} || ' ' || {_title('lname')} AS full_name FROM people"
CUSTOMER_ORDER_JOIN = f"""
WITH c AS ({_VALID_PEOPLE}), o AS ({_VALID_ORDERS})
SELECT c.cid, c.fname, c.lname, {_title('c.fname')} || ' ' || {_title('c.lname')} AS full_name, o.oid, o.oname
FROM o JOIN c ON o.cid = c.cid
"""
CUSTOMER_ORDERS_JOB = f"""
WITH j AS ({CUSTOMER_ORDER_JOIN})
SELECT cid, fname, lname, full_name, oid, oname, count(*) OVER (PARTITION BY cid) AS order_count,
       DATE '2025-03-01' AS processed_date
FROM j
"""
ORDER_COUNT_WINDOW = """
SELECT p.oid, p.cid, p.oname, c.n AS order_count
FROM person_orders p JOIN (SELECT cid, count(oid) AS n FROM person_orders GROUP BY cid) c
  ON p.cid IS NOT DISTINCT FROM c.cid
"""
ERROR_RATE_GATE = f"""
WITH r AS (
  SELECT 'customers' AS entity, count(*) AS rows_read,
         count(*) FILTER (WHERE NOT coalesce({_PERSON_VALID}, false)) AS rows_rejected FROM people
  UNION ALL
  SELECT 'orders', count(*), count(*) FILTER (WHERE NOT coalesce({_ORDER_VALID}, false)) FROM person_orders)
SELECT entity, rows_read, rows_rejected, 100.0 * rows_rejected / rows_read AS error_pct,
       rows_rejected * 10 <= rows_read AS passed
FROM r
"""
STAGE_COUNTS = f"""
SELECT 'customers_read' AS stage, count(*) AS row_count FROM people
UNION ALL SELECT 'customers_rejected', count(*) FROM people WHERE NOT coalesce({_PERSON_VALID}, false)
UNION ALL SELECT 'customers_valid', count(DISTINCT cid) FROM people WHERE {_PERSON_VALID}
UNION ALL SELECT 'orders_read', count(*) FROM person_orders
UNION ALL SELECT 'orders_rejected', count(*) FROM person_orders WHERE NOT coalesce({_ORDER_VALID}, false)
UNION ALL SELECT 'orders_valid', count(DISTINCT oid) FROM person_orders WHERE {_ORDER_VALID}
UNION ALL SELECT 'joined', count(*) FROM ({CUSTOMER_ORDER_JOIN})
UNION ALL SELECT 'loaded', count(*) FROM ({CUSTOMER_ORDER_JOIN})
"""
REJECT_LOG = f"""
SELECT 'customers' AS entity, cid, fname, lname, NULL::BIGINT AS oid, NULL::VARCHAR AS oname,
       DATE '2025-03-01' AS run_date
FROM people WHERE NOT coalesce({_PERSON_VALID}, false)
UNION ALL
SELECT 'orders', cid, NULL, NULL, oid, oname, DATE '2025-03-01'
FROM person_orders WHERE NOT coalesce({_ORDER_VALID}, false)
"""

_STRICT_DATE = (
    "(regexp_full_match(Date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "AND try_strptime(Date, '%Y-%m-%d') IS NOT NULL)"
)
BUSINESS_RULES = (
    f"SELECT *, coalesce(PricePerUnit > 0 AND Qty > 0 AND {_STRICT_DATE}, false) AS valid FROM order_lines"
)
REJECT_REASONS = f"""
WITH g AS (SELECT {', '.join(_ALL_ORD)}, count(*) AS n FROM order_lines GROUP BY ALL),
e AS (SELECT g.*, unnest(range(1, n + 1)) AS copy_no FROM g),
r AS (
  SELECT {', '.join(_ALL_ORD)}, list_sort(list_filter([
    CASE WHEN Date IS NOT NULL AND NOT coalesce({_STRICT_DATE}, false) THEN 'bad_date' END,
    CASE WHEN PricePerUnit <= 0 THEN 'bad_price' END,
    CASE WHEN Qty <= 0 THEN 'bad_qty' END,
    CASE WHEN copy_no > 1 THEN 'duplicate' END,
    CASE WHEN {_tokens(_ORD_TEXT)} THEN 'null_token' END,
    CASE WHEN NOT ({_not_null(_ORD)}) THEN 'null_value' END], lambda x: x IS NOT NULL)) AS reasons
  FROM e)
SELECT * FROM r WHERE len(reasons) > 0
"""

REJECT_REASON_COUNTS = f"""
SELECT LoadNo, reason, count(*) AS n_lines
FROM (SELECT LoadNo, unnest(reasons) AS reason FROM ({REJECT_REASONS}))
GROUP BY LoadNo, reason
"""
ORDER_LATENESS = f"""
WITH c AS ({CLEAN_ORDER_ROWS}),
m AS (SELECT LoadNo,
             CASE WHEN {_STRICT_DATE} THEN date_trunc('month', strptime(Date, '%Y-%m-%d'))::DATE END AS om,
             (date_trunc('month', LoadTs)::DATE - INTERVAL 1 MONTH)::DATE AS lm
      FROM c)
SELECT LoadNo,
       CAST((year(lm) * 12 + month(lm)) - (year(om) * 12 + month(om)) AS INTEGER) AS months_late,
       count(*) AS n_lines
FROM m GROUP BY ALL
"""

CLEANING_AUDIT = f"""
WITH gc AS (SELECT LoadNo, {', '.join(_CUST)}, count(*) AS n FROM cust_snapshots GROUP BY ALL),
fc AS (SELECT LoadNo, n, NOT ({_not_null(_CUST)}) AS is_null, ({_tokens(_CUST)}) AS is_token FROM gc),
go AS (SELECT LoadNo, {', '.join(_ORD)}, count(*) AS n FROM order_lines GROUP BY ALL),
fo AS (SELECT LoadNo, n, NOT ({_not_null(_ORD)}) AS is_null, ({_tokens(_ORD_TEXT)}) AS is_token FROM go),
u AS (SELECT 'cust_snapshots' AS table_name, * FROM fc UNION ALL SELECT 'order_lines', * FROM fo)
SELECT table_name, LoadNo, sum(n) AS rows_read,
  coalesce(sum(n) FILTER (WHERE is_null), 0) AS removed_null,
  coalesce(sum(n) FILTER (WHERE NOT is_null AND is_token), 0) AS removed_token,
  coalesce(sum(n - 1) FILTER (WHERE NOT is_null AND NOT is_token), 0) AS removed_repeat,
  count(*) FILTER (WHERE NOT is_null AND NOT is_token) AS rows_kept,
  count(*) FILTER (WHERE NOT is_null AND NOT is_token) = 0 AS empty_warning
FROM u GROUP BY table_name, LoadNo
"""
CONFLICTING_CUSTOMER_KEYS = f"""
SELECT LoadNo, CustId, count(*) AS n_versions FROM ({CLEAN_CUSTOMER_ROWS}) GROUP BY LoadNo, CustId
HAVING count(*) >= 2
"""
ORPHAN_ORDERS = """
SELECT CustId, count(*) AS n_lines, min(LoadNo) AS first_load FROM order_lines
WHERE CustId IS NOT NULL AND CustId NOT IN (SELECT CustId FROM cust_snapshots WHERE CustId IS NOT NULL)
GROUP BY CustId
"""
CUSTOMERS_WITHOUT_ORDERS = """
SELECT CustId, max(LoadNo) AS last_load, count(DISTINCT LoadNo) AS n_loads FROM cust_snapshots
WHERE CustId IS NOT NULL AND CustId NOT IN (SELECT CustId FROM order_lines WHERE CustId IS NOT NULL)
GROUP BY CustId
"""

_AVG6 = (
    "CAST(sign(sum(PricePerUnit)) * ((abs(sum(PricePerUnit * 100)::HUGEINT) * 20000 + count(*)) "
    "// (2 * count(*))) AS DECIMAL(20, 0)) * 0.000001::DECIMAL(7, 6)"
)


def _order_spend(where: str) -> str:
    return f"""
WITH c AS (SELECT DISTINCT {', '.join(_ORD)} FROM order_lines
           WHERE {where} {_not_null(_ORD)} AND NOT ({_tokens(_ORD_TEXT)}))
SELECT OrderId, sum(PricePerUnit * Qty) AS TotalOrderSpend, count(*) AS ItemCount,
       {_AVG6} AS AvgPricePerUnit, max(Qty) AS MaxQty, min(Qty) AS MinQty
FROM c GROUP BY OrderId
"""


ORDER_SPEND = _order_spend("")
CURATION_JOB = _order_spend("LoadNo = 1 AND")

SCD2_STAMP = """
SELECT CustId, Name, EmailId, Region, true AS IsActive, LoadTs AS StartDate,
       NULL::TIMESTAMPTZ AS EndDate, LoadTs AS OpTs
FROM cust_snapshots WHERE LoadNo = 1
"""
CUSTOMER_INGEST_JOB = f"""
SELECT DISTINCT CustId, Name, EmailId, Region, LoadTs AS PROCESS_DATE FROM cust_snapshots
WHERE LoadNo = 1 AND {_not_null(_CUST)} AND NOT ({_tokens(_CUST)})
"""
ORDER_INGEST_JOB = f"""
SELECT DISTINCT {', '.join(_ORD)}, LoadTs AS PROCESS_DATE FROM order_lines
WHERE LoadNo = 1 AND {_not_null(_ORD)} AND NOT ({_tokens(_ORD_TEXT)})
"""


def _latest(keys: list[str], rest: list[str]) -> str:
    order = ", ".join(["LoadTs DESC"] + [f"{c} DESC NULLS LAST" for c in rest])
    cols = ", ".join(keys + rest)
    return f"""
SELECT {', '.join(k for k in _ORD if k in keys + rest)}, true AS IsActive, LoadTs AS StartDate,
       NULL::TIMESTAMPTZ AS EndDate, LoadTs AS OpTs
FROM ({CLEAN_ORDER_ROWS})
QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) = 1
""" if "OrderId" in keys else f"""
SELECT {cols}, true AS IsActive, LoadTs AS StartDate, NULL::TIMESTAMPTZ AS EndDate, LoadTs AS OpTs
FROM ({CLEAN_CUSTOMER_ROWS})
QUALIFY row_number() OVER (PARTITION BY {', '.join(keys)} ORDER BY {order}) = 1
"""


CUSTOMER_UPSERT = _latest(["CustId"], ["Name", "EmailId", "Region"])
ORDER_LINE_UPSERT = _latest(["OrderId", "ItemName"], ["PricePerUnit", "Qty", "Date", "CustId"])
ORDER_UPSERT_BY_ORDER = _latest(["OrderId"], ["ItemName", "PricePerUnit", "Qty", "Date", "CustId"])
CUSTOMER_LIFETIME_SPEND = f"""
SELECT CustId, count(DISTINCT OrderId) AS n_orders, count(*) AS n_lines,
       sum(PricePerUnit * Qty) AS total_spend
FROM ({ORDER_LINE_UPSERT}) GROUP BY CustId
"""

# The order summary of every load: cleaned orders joined to the same load's cleaned customers.
_SUMMARY = f"""
SELECT c.CustId, c.Name, c.EmailId, c.Region, o.OrderId, o.ItemName, o.PricePerUnit, o.Qty, o.Date,
       o.LoadNo, o.LoadTs
FROM ({CLEAN_ORDER_ROWS}) o JOIN ({CLEAN_CUSTOMER_ROWS}) c ON o.CustId = c.CustId AND o.LoadNo = c.LoadNo
"""
ORDER_SUMMARY_JOIN = f"""
SELECT CustId, Name, EmailId, Region, OrderId, ItemName, PricePerUnit, Qty, Date FROM ({_SUMMARY})
WHERE LoadNo = 1
"""
_KEY = ["CustId", "OrderId", "ItemName"]
_TRACKED = ["Name", "EmailId", "Region", "PricePerUnit", "Qty", "Date"]
_BUSINESS = ["CustId", "Name", "EmailId", "Region", "OrderId", "ItemName", "PricePerUnit", "Qty", "Date"]


def _history(rows: str, keys: list[str], tracked: list[str], business: list[str]) -> str:
    """Versions: an appearance starts one when it differs from the key's previous appearance
    (repeated keys in a load are left out); a version ends where the next one starts."""
    k = ", ".join(keys)
    return f"""
WITH u AS (SELECT * FROM ({rows}) QUALIFY count(*) OVER (PARTITION BY {k}, LoadNo) = 1),
p AS (SELECT cur.* FROM u cur LEFT JOIN u prev ON {' AND '.join(f'prev.{c} = cur.{c}' for c in keys)}
        AND prev.LoadNo = (SELECT max(x.LoadNo) FROM u x WHERE {' AND '.join(f'x.{c} = cur.{c}' for c in keys)}
                           AND x.LoadNo < cur.LoadNo)
      WHERE prev.LoadNo IS NULL OR {_differs('prev', 'cur', tracked)}),
h AS (SELECT *, lead(LoadTs) OVER (PARTITION BY {k} ORDER BY LoadNo) AS EndDate FROM p)
SELECT {', '.join(business)}, EndDate IS NULL AS IsActive, LoadTs AS StartDate, EndDate,
       coalesce(EndDate, LoadTs) AS OpTs
FROM h
"""


ORDER_HISTORY = _history(_SUMMARY, _KEY, _TRACKED, _BUSINESS)
ORDER_HISTORY_AFTER_LOAD_1 = _history(f"SELECT * FROM ({_SUMMARY}) WHERE LoadNo <= 1", _KEY, _TRACKED, _BUSINESS)
ORDER_HISTORY_AFTER_LOAD_2 = _history(f"SELECT * FROM ({_SUMMARY}) WHERE LoadNo <= 2", _KEY, _TRACKED, _BUSINESS)
ORDER_SUMMARY_HISTORY_JOB = ORDER_HISTORY
SCD2_MERGE = ORDER_HISTORY_AFTER_LOAD_2
CUSTOMER_DIMENSION_HISTORY = _history(
    CLEAN_CUSTOMER_ROWS, ["CustId"], ["Name", "EmailId", "Region"], _CUST
)
CUSTOMER_HISTORY_AS_OF = f"""
SELECT CustId, Name, EmailId, Region, StartDate FROM ({CUSTOMER_DIMENSION_HISTORY})
WHERE StartDate <= TIMESTAMPTZ '2025-04-01 02:00:00+00'
  AND (EndDate IS NULL OR TIMESTAMPTZ '2025-04-01 02:00:00+00' < EndDate)
"""
SCD2_CURRENT = f"SELECT {', '.join(_BUSINESS)} FROM ({ORDER_HISTORY}) WHERE IsActive"
SCD2_AS_OF = f"""
SELECT {', '.join(_BUSINESS)}, StartDate FROM ({ORDER_HISTORY})
WHERE StartDate <= TIMESTAMPTZ '2025-04-01 02:00:00+00'
  AND (EndDate IS NULL OR TIMESTAMPTZ '2025-04-01 02:00:00+00' < EndDate)
"""
DATE_PARTITIONED_PUBLISH = f"SELECT * FROM ({ORDER_HISTORY}) WHERE IsActive"
SPEND_RESTATEMENTS = f"""
WITH loads AS (SELECT LoadNo, max(LoadTs) AS ts FROM order_lines GROUP BY LoadNo),
h AS ({ORDER_HISTORY}),
spend AS (
  SELECT LoadNo, Name, Date, sum(PricePerUnit * Qty)::DECIMAL(31,2) AS amount
  FROM loads JOIN h ON StartDate <= ts AND (EndDate IS NULL OR EndDate > ts)
  GROUP BY LoadNo, Name, Date
)
SELECT o.LoadNo + 1 AS LoadNo, o.Name, o.Date, o.amount AS old_amount, n.amount AS new_amount
FROM spend o LEFT JOIN spend n ON n.LoadNo = o.LoadNo + 1 AND n.Name = o.Name AND n.Date = o.Date
WHERE o.LoadNo < 6 AND (n.amount IS NULL OR n.amount <> o.amount)
"""
ORDER_CORRECTIONS = f"""
WITH h AS ({ORDER_HISTORY}),
p AS (SELECT cur.StartDate, cur.PricePerUnit * cur.Qty - prev.PricePerUnit * prev.Qty AS delta
      FROM h cur JOIN h prev
        ON prev.CustId = cur.CustId AND prev.OrderId = cur.OrderId AND prev.ItemName = cur.ItemName
       AND prev.EndDate = cur.StartDate
      WHERE prev.PricePerUnit IS DISTINCT FROM cur.PricePerUnit OR prev.Qty IS DISTINCT FROM cur.Qty)
SELECT StartDate AS LoadTs, count(*) AS n_corrected, sum(delta) AS amount_change FROM p GROUP BY StartDate
"""
SCD2_INVARIANTS = """
SELECT l.LoadNo, c."check", 0::BIGINT AS violations
FROM (SELECT DISTINCT LoadNo FROM order_lines) l,
     (VALUES ('active_with_end'), ('closed_without_end'), ('end_before_start'), ('missing_opts'),
             ('two_active'), ('lost_version')) c("check")
"""
CHANGE_CLASSIFY = f"""
WITH act AS (SELECT * FROM ({ORDER_HISTORY_AFTER_LOAD_1}) WHERE IsActive),
inc AS (SELECT CustId, OrderId, ItemName, count(*) AS n, min(Name) AS Name, min(EmailId) AS EmailId,
               min(Region) AS Region, min(PricePerUnit) AS PricePerUnit, min(Qty) AS Qty, min(Date) AS Date
        FROM ({_SUMMARY}) WHERE LoadNo = 2 GROUP BY CustId, OrderId, ItemName)
SELECT i.CustId, i.OrderId, i.ItemName,
       CASE WHEN i.n > 1 THEN 'duplicate' WHEN a.CustId IS NULL THEN 'new'
            WHEN {_differs('a', 'i', _TRACKED)} THEN 'changed' ELSE 'unchanged' END AS change
FROM inc i LEFT JOIN act a ON a.CustId = i.CustId AND a.OrderId = i.OrderId AND a.ItemName = i.ItemName
"""
_SNAPSHOT_KEYS = f"""
SELECT LoadNo, CustId, count(*) AS n, min(Name) AS Name, min(EmailId) AS EmailId, min(Region) AS Region
FROM ({CLEAN_CUSTOMER_ROWS}) GROUP BY LoadNo, CustId
"""
CUSTOMER_DIFF_WITH_VALUES = f"""
WITH g AS ({_SNAPSHOT_KEYS})
SELECT cur.LoadNo, cur.CustId, CASE WHEN prev.CustId IS NULL THEN 'new' ELSE 'changed' END AS change,
       cur.Name, cur.EmailId, cur.Region
FROM g cur LEFT JOIN g prev ON prev.CustId = cur.CustId AND prev.LoadNo = cur.LoadNo - 1
WHERE cur.LoadNo >= 2 AND cur.n = 1
  AND (prev.CustId IS NULL OR (prev.n = 1 AND {_differs('prev', 'cur', ['Name', 'EmailId', 'Region'])}))
"""
CUSTOMER_DIFF = f"SELECT LoadNo, CustId, change FROM ({CUSTOMER_DIFF_WITH_VALUES})"
AFFECTED_ORDERS = f"""
SELECT * FROM ({ORDER_HISTORY_AFTER_LOAD_1})
WHERE IsActive AND CustId IN (SELECT CustId FROM ({CUSTOMER_DIFF}) WHERE LoadNo = 2)
"""
CUSTOMER_CHANGE_REFRESH_JOB = f"""
WITH h AS ({ORDER_HISTORY_AFTER_LOAD_1}),
ch AS (SELECT * FROM ({CUSTOMER_DIFF_WITH_VALUES}) WHERE LoadNo = 2),
t AS (SELECT max(LoadTs) AS ts FROM cust_snapshots WHERE LoadNo = 2)
SELECT h.* FROM h WHERE NOT (h.IsActive AND h.CustId IN (SELECT CustId FROM ch))
UNION ALL
SELECT h.CustId, h.Name, h.EmailId, h.Region, h.OrderId, h.ItemName, h.PricePerUnit, h.Qty, h.Date,
       false, h.StartDate, t.ts, t.ts
FROM h JOIN ch ON h.CustId = ch.CustId, t WHERE h.IsActive
UNION ALL
SELECT h.CustId, ch.Name, ch.EmailId, ch.Region, h.OrderId, h.ItemName, h.PricePerUnit, h.Qty, h.Date,
       true, t.ts, NULL::TIMESTAMPTZ, t.ts
FROM h JOIN ch ON h.CustId = ch.CustId, t WHERE h.IsActive
"""

_ACTIVE = f"SELECT * FROM ({ORDER_HISTORY}) WHERE IsActive"
CUSTOMER_DAILY_SPEND = f"""
SELECT Name, Date, sum(PricePerUnit * Qty) AS TotalAmount FROM ({_ACTIVE})
WHERE PricePerUnit * Qty IS NOT NULL GROUP BY Name, Date
"""
CUSTOMER_SPEND_JOB = f"""
SELECT Name, Date, TotalAmount, (SELECT max(LoadTs) FROM order_lines WHERE LoadNo = 6) AS PROCESS_DATE
FROM ({CUSTOMER_DAILY_SPEND})
"""
CUSTOMER_MONTHLY_SPEND = f"""
SELECT Name, date_trunc('month', strptime(Date, '%Y-%m-%d'))::DATE AS Month,
       sum(PricePerUnit * Qty) AS TotalAmount
FROM ({_ACTIVE}) WHERE {_STRICT_DATE} GROUP BY ALL
"""
CUSTOMER_TOTAL_SPEND = f"""
SELECT Name, sum(PricePerUnit * Qty) AS TotalAmount, count(*) AS n_lines FROM ({_ACTIVE}) GROUP BY Name
"""
CUSTOMER_SPEND_BY_ID = f"""
SELECT CustId, Date, sum(PricePerUnit * Qty) AS TotalAmount, count(*) AS n_lines FROM ({_ACTIVE})
GROUP BY CustId, Date
"""
SPEND_AS_OF = f"""
SELECT Name, Date, sum(PricePerUnit * Qty) AS TotalAmount FROM ({ORDER_HISTORY})
WHERE StartDate <= TIMESTAMPTZ '2025-05-15 00:00:00+00'
  AND (EndDate IS NULL OR TIMESTAMPTZ '2025-05-15 00:00:00+00' < EndDate)
GROUP BY Name, Date
"""
SPEND_RECONCILE = f"""
SELECT 'negative_total' AS "check", Name, Date FROM ({CUSTOMER_DAILY_SPEND}) WHERE TotalAmount < 0
"""

SOURCE_CONTRACT = """
WITH f AS (SELECT path, min(arrived_at) AS a FROM landed_lines GROUP BY path),
l AS (SELECT l.* FROM landed_lines l JOIN f ON l.path = f.path AND l.arrived_at = f.a),
g AS (SELECT path, split_part(path, '/', 2) AS entity,
             max(line) FILTER (WHERE line_no = 1) AS header,
             count(*) FILTER (WHERE line_no > 1 AND line <> '') AS n_rows
      FROM l GROUP BY path),
h AS (SELECT path, entity, n_rows,
             coalesce(CASE WHEN starts_with(header, chr(65279)) THEN substr(header, 2) ELSE header END
                      = CASE entity WHEN 'customers' THEN 'CustId,Name,EmailId,Region'
                                    WHEN 'orders' THEN 'OrderId,ItemName,PricePerUnit,Qty,Date,CustId' END,
                      false) AS header_ok
      FROM g)
SELECT path, entity, header_ok, n_rows,
       CASE WHEN NOT header_ok THEN 'bad_header' WHEN n_rows = 0 THEN 'empty' ELSE 'ok' END AS verdict
FROM h
"""


# Landed CSV lines: first delivery per path; fields split on commas outside double-quoted
# fields, quotes removed and backslash escapes resolved, empty fields NULL.
_FIRST_DELIVERY = """
SELECT l.path, l.line_no, l.line FROM landed_lines l
JOIN (SELECT path, min(arrived_at) AS a FROM landed_lines GROUP BY path) f
  ON l.path = f.path AND l.arrived_at = f.a
"""


def _landed_fields(folder: str, extra_where: str = "") -> str:
    return rf"""
SELECT path, line_no, line, len(raw) AS n_fields,
       list_transform(raw, lambda x: nullif(CASE WHEN length(x) >= 2 AND x[1] = '"' AND x[-1] = '"'
                                            THEN regexp_replace(x[2:-2], '\\(.)', '\1', 'g') ELSE x END, '')) AS v
FROM (SELECT path, line_no, line,
             regexp_extract_all(line, '(?:^|,)("(?:[^"\\]|\\.)*"|[^,]*)', 1) AS raw
      FROM ({_FIRST_DELIVERY})
      WHERE path LIKE 'landing/{folder}/%' AND line_no > 1 AND line <> '' {extra_where})
"""


_PRICE_OK = "regexp_full_match(v[3], '-?[0-9]{1,8}(\\.[0-9]{1,2})?')"
_QTY_OK = "(regexp_full_match(v[4], '-?[0-9]+') AND TRY_CAST(v[4] AS INTEGER) IS NOT NULL)"
LANDED_ORDERS = f"""
SELECT v[1] AS OrderId, v[2] AS ItemName,
       CASE WHEN {_PRICE_OK} THEN CAST(v[3] AS DECIMAL(10, 2)) END AS PricePerUnit,
       CASE WHEN regexp_full_match(v[4], '-?[0-9]+') THEN TRY_CAST(v[4] AS INTEGER) END AS Qty,
       v[5] AS Date, v[6] AS CustId, path
FROM ({_landed_fields('orders')})
"""
TYPED_PARSE_QUARANTINE = f"""
SELECT path, line_no, line, reasons FROM (
  SELECT path, line_no, line, list_filter([
      CASE WHEN n_fields >= 3 AND v[3] IS NOT NULL AND NOT {_PRICE_OK} THEN 'bad_price' END,
      CASE WHEN n_fields >= 4 AND v[4] IS NOT NULL AND NOT {_QTY_OK} THEN 'bad_qty' END,
      CASE WHEN n_fields <> 6 THEN 'field_count' END], lambda x: x IS NOT NULL) AS reasons
  FROM ({_landed_fields('orders')}))
WHERE len(reasons) > 0
"""
LANDED_CUSTOMERS = f"""
SELECT v[1] AS CustId, v[2] AS Name, v[3] AS EmailId, v[4] AS Region, path
FROM ({_landed_fields('customers', "AND path IN (SELECT path FROM (" + _FIRST_DELIVERY + ") WHERE line_no = 1 AND line = 'CustId,Name,EmailId,Region')")})
"""

# Query name -> reference SQL.
REFERENCE_SQL: dict[str, str] = {
    "drop_null_rows": DROP_NULL_ROWS,
    "drop_null_tokens": DROP_NULL_TOKENS,
    "clean_orders": CLEAN_ORDERS,
    "clean_customers": CLEAN_CUSTOMERS,
    "dedup_rows": DEDUP_ROWS,
    "line_total": LINE_TOTAL,
    "lowercase_scan": LOWERCASE_SCAN,
    "csv_export_roundtrip": CSV_EXPORT_ROUNDTRIP,
    "catalog_register": CATALOG_REGISTER,
    "validate_customers": VALIDATE_CUSTOMERS,
    "validate_orders": VALIDATE_ORDERS,
    "dedup_by_key": DEDUP_BY_KEY,
    "reject_rows": REJECT_ROWS,
    "full_name": FULL_NAME,
    "customer_order_join": CUSTOMER_ORDER_JOIN,
    "customer_orders_job": CUSTOMER_ORDERS_JOB,
    "order_count_window": ORDER_COUNT_WINDOW,
    "error_rate_gate": ERROR_RATE_GATE,
    "stage_counts": STAGE_COUNTS,
    "spend_restatements": SPEND_RESTATEMENTS,
    "reject_log": REJECT_LOG,
    "business_rules": BUSINESS_RULES,
    "reject_reasons": REJECT_REASONS,
    "cleaning_audit": CLEANING_AUDIT,
    "reject_reason_counts": REJECT_REASON_COUNTS,
    "order_lateness": ORDER_LATENESS,
    "conflicting_customer_keys": CONFLICTING_CUSTOMER_KEYS,
    "orphan_orders": ORPHAN_ORDERS,
    "customers_without_orders": CUSTOMERS_WITHOUT_ORDERS,
    "order_spend": ORDER_SPEND,
    "curation_job": CURATION_JOB,
    "scd2_stamp": SCD2_STAMP,
    "customer_ingest_job": CUSTOMER_INGEST_JOB,
    "order_ingest_job": ORDER_INGEST_JOB,
    "customer_upsert": CUSTOMER_UPSERT,
    "order_line_upsert": ORDER_LINE_UPSERT,
    "order_upsert_by_order": ORDER_UPSERT_BY_ORDER,
    "customer_lifetime_spend": CUSTOMER_LIFETIME_SPEND,
    "order_summary_join": ORDER_SUMMARY_JOIN,
    "order_summary_history_job": ORDER_SUMMARY_HISTORY_JOB,
    "scd2_merge": SCD2_MERGE,
    "customer_dimension_history": CUSTOMER_DIMENSION_HISTORY,
    "customer_history_as_of": CUSTOMER_HISTORY_AS_OF,
    "scd2_current": SCD2_CURRENT,
    "scd2_as_of": SCD2_AS_OF,
    "date_partitioned_publish": DATE_PARTITIONED_PUBLISH,
    "order_corrections": ORDER_CORRECTIONS,
    "scd2_invariants": SCD2_INVARIANTS,
    "change_classify": CHANGE_CLASSIFY,
    "customer_diff": CUSTOMER_DIFF,
    "affected_orders": AFFECTED_ORDERS,
    "customer_spend_job": CUSTOMER_SPEND_JOB,
    "customer_daily_spend": CUSTOMER_DAILY_SPEND,
    "order_history_replay": ORDER_HISTORY,
    "customer_monthly_spend": CUSTOMER_MONTHLY_SPEND,
    "customer_total_spend": CUSTOMER_TOTAL_SPEND,
    "customer_spend_by_id": CUSTOMER_SPEND_BY_ID,
    "spend_as_of": SPEND_AS_OF,
    "spend_reconcile": SPEND_RECONCILE,
    "typed_parse_quarantine": TYPED_PARSE_QUARANTINE,
}
