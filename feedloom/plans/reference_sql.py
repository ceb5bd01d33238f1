"""Reference SQL (DuckDB dialect) stating what jobs return.

Each constant is one SELECT over the input tables registered as views under
their names. They restate the rules independently of the Spark code, for
tests that compare a job's output with them. Jobs whose input is raw XML
have no entry: SQL cannot parse the documents.

"One delivery" jobs act on the earliest-arriving delivery of their feed
(earliest ``received_at`` of its files, ties by ``delivery_id``; the feed
is routed by the name of its smallest file).
"""

from __future__ import annotations


def _fold(x: str) -> str:
    return f"lower(regexp_replace({x}, ' +$', ''))"


def _strip(x: str) -> str:
    return rf"regexp_replace({x}, '^\s+|\s+$', '', 'g')"


NUMBER = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
DATE = (
    r"^[0-9]{4}-(0[1-9]|1[0-2])-(0[1-9]|[12][0-9]|3[01])"
    r"([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?"
    r"(Z|[+-]([01][0-9]|2[0-3]):?[0-5][0-9])?)?$"
)


def _date_ok(x: str) -> str:
    s = _strip(x)
    return (
        f"(regexp_matches({s}, '{DATE}') AND substr({s}, 1, 4) <> '0000' "
        f"AND try_strptime(substr({s}, 1, 10), '%Y-%m-%d') IS NOT NULL)"
    )


def _date_code(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN {x} IS NULL OR {s} = '' THEN NULL WHEN {_date_ok(x)} THEN NULL ELSE 'invalid' END)"


def _date_value(x: str) -> str:
    s = _strip(x)
    return f"(CASE WHEN {x} IS NOT NULL AND {s} <> '' AND {_date_ok(x)} THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) END)"


def _bool_code(x: str) -> str:
    s = f"lower({_strip(x)})"
    return f"(CASE WHEN {x} IS NULL OR {x} = '' THEN 'missing' WHEN {s} IN ('true', 'false') THEN NULL ELSE 'invalid' END)"


def _bool_value(x: str) -> str:
    s = f"lower({_strip(x)})"
    return f"(CASE WHEN {x} IS NOT NULL AND {x} <> '' AND {s} = 'true' THEN 1 WHEN {x} IS NOT NULL AND {x} <> '' AND {s} = 'false' THEN 0 END)::TINYINT"


def _dec_code(x: str, scale: int, digits: int, empty_missing: bool = False) -> str:
    s = _strip(x)
    wide = f"try_cast({s} AS DECIMAL(38,{scale}))"
    miss = f"{x} IS NULL OR {x} = ''" if empty_missing else f"{x} IS NULL"
    return (
        f"(CASE WHEN {miss} THEN 'missing' WHEN NOT regexp_matches({s}, '{NUMBER}') THEN 'invalid' "
        f"WHEN {wide} IS NULL OR abs({wide}) >= 1e{digits} THEN 'overflow' END)"
    )


def _dec_value(x: str, scale: int, digits: int) -> str:
    s = _strip(x)
    wide = f"try_cast({s} AS DECIMAL(38,{scale}))"
    return (
        f"(CASE WHEN {x} IS NOT NULL AND regexp_matches({s}, '{NUMBER}') AND {wide} IS NOT NULL "
        f"AND abs({wide}) < 1e{digits} THEN CAST({wide} AS DECIMAL({digits + scale},{scale})) END)"
    )


def _amount_code(arr: str, scale: int, digits: int) -> str:
    first = f"{arr}[1]"
    return f"(CASE WHEN {first} IS NULL OR {first} = '' THEN NULL ELSE {_dec_code(first, scale, digits)} END)"


def _amount_value(arr: str, scale: int, digits: int) -> str:
    first = f"{arr}[1]"
    return f"(CASE WHEN {first} IS NULL OR {first} = '' THEN CAST(0 AS DECIMAL({digits + scale},{scale})) ELSE {_dec_value(first, scale, digits)} END)"


# ------------------------------------------------------------- price records

_PRICE_CODES = f"""
price_codes AS (
  SELECT file_id, line_no, product_id_1c, stock_id_1c, price AS price_raw,
    edit_date AS edit_date_raw, load_price_date AS load_price_date_raw,
    change_price_date AS change_price_date_raw, it_rrc AS it_rrc_raw, arch AS arch_raw,
    CASE WHEN product_id_1c IS NULL OR product_id_1c = '' THEN 'missing' END AS c_product,
    CASE WHEN stock_id_1c IS NULL OR stock_id_1c = '' THEN 'missing' END AS c_stock,
    {_dec_code('price', 2, 13)} AS c_price,
    {_dec_value('price', 2, 13)} AS v_price,
    {_date_code('edit_date')} AS c_edit, {_date_value('edit_date')} AS v_edit,
    {_date_code('load_price_date')} AS c_load, {_date_value('load_price_date')} AS v_load,
    {_date_code('change_price_date')} AS c_change, {_date_value('change_price_date')} AS v_change,
    {_bool_code('it_rrc')} AS c_rrc, {_bool_value('it_rrc')} AS v_rrc,
    {_bool_code('arch')} AS c_arch, {_bool_value('arch')} AS v_arch
  FROM price_feed_lines
),
price_checked AS (
  SELECT *,
    CASE WHEN c_product IS NOT NULL THEN 'product_id_1c' WHEN c_stock IS NOT NULL THEN 'stock_id_1c'
         WHEN c_price IN ('missing', 'invalid') THEN 'price' WHEN c_edit IS NOT NULL THEN 'edit_date'
         WHEN c_load IS NOT NULL THEN 'load_price_date' WHEN c_change IS NOT NULL THEN 'change_price_date'
         WHEN c_rrc IS NOT NULL THEN 'it_rrc' WHEN c_arch IS NOT NULL THEN 'arch' END AS error_field
  FROM price_codes
),
price_valid AS (
  SELECT file_id, line_no, product_id_1c, stock_id_1c,
    CASE WHEN error_field IS NULL THEN v_price END AS price,
    CASE WHEN error_field IS NULL THEN v_edit END AS edit_date,
    CASE WHEN error_field IS NULL THEN v_load END AS load_price_date,
    CASE WHEN error_field IS NULL THEN v_change END AS change_price_date,
    CASE WHEN error_field IS NULL THEN v_rrc END AS it_rrc,
    CASE WHEN error_field IS NULL THEN v_arch END AS arch,
    error_field,
    CASE error_field WHEN 'product_id_1c' THEN c_product WHEN 'stock_id_1c' THEN c_stock WHEN 'price' THEN c_price
      WHEN 'edit_date' THEN c_edit WHEN 'load_price_date' THEN c_load WHEN 'change_price_date' THEN c_change
      WHEN 'it_rrc' THEN c_rrc WHEN 'arch' THEN c_arch END AS error_code,
    CASE WHEN error_field IS NOT NULL THEN line_no + 5 END AS error_line,
    CASE error_field WHEN 'product_id_1c' THEN product_id_1c WHEN 'stock_id_1c' THEN stock_id_1c
      WHEN 'price' THEN price_raw WHEN 'edit_date' THEN edit_date_raw WHEN 'load_price_date' THEN load_price_date_raw
      WHEN 'change_price_date' THEN change_price_date_raw WHEN 'it_rrc' THEN it_rrc_raw WHEN 'arch' THEN arch_raw END AS raw_value,
    (error_field IS NULL AND (length(regexp_replace(product_id_1c, ' +$', '')) > 36 OR c_price = 'overflow')) AS violation
  FROM price_checked
)"""

_DELIVERIES = f"""
deliveries AS (
  SELECT delivery_id, min(received_at) AS arrival, arg_min(file_name, file_id) AS file_name,
    arg_min(flag_text, file_id) AS flag_text,
    bool_and(size_bytes <> 0) AS sized
  FROM feed_files GROUP BY delivery_id
),
xml_sizes AS (SELECT file_id, octet_length(content) AS n FROM feed_xml),
readable AS (
  SELECT f.delivery_id, bool_and(f.size_bytes <> 0 AND coalesce(x.n, 1) > 0) AS readable
  FROM feed_files f LEFT JOIN xml_sizes x USING (file_id) GROUP BY f.delivery_id
)"""

_PRICE_DELIVERY = f"""
{_DELIVERIES},
pvd AS (SELECT p.*, f.delivery_id FROM price_valid p JOIN feed_files f USING (file_id)),
price_dups AS (
  SELECT delivery_id FROM pvd WHERE error_field IS NULL
  GROUP BY delivery_id, {_fold('product_id_1c')}, {_fold('stock_id_1c')} HAVING count(*) > 1
),
price_status AS (
  SELECT d.delivery_id, d.arrival,
    coalesce(lower({_strip('d.flag_text')}) = 'true', false) AS flag,
    r.readable AND d.delivery_id NOT IN (SELECT delivery_id FROM price_dups)
      AND coalesce((SELECT sum(CASE WHEN violation THEN 1 ELSE 0 END) FROM pvd WHERE pvd.delivery_id = d.delivery_id), 0) = 0
      AND coalesce((SELECT count(*) FROM pvd WHERE pvd.delivery_id = d.delivery_id AND error_field IS NULL), 0) > 0 AS applies
  FROM deliveries d JOIN readable r USING (delivery_id) WHERE d.file_name = 'warehouses.xml'
),
d_price AS (SELECT * FROM price_status ORDER BY arrival, delivery_id LIMIT 1),
staged AS (
  SELECT p.*, {_fold('p.product_id_1c')} AS k0, {_fold('p.stock_id_1c')} AS k1 FROM pvd p
  WHERE p.delivery_id = (SELECT delivery_id FROM d_price) AND p.error_field IS NULL AND (SELECT applies FROM d_price)
),
stored AS (SELECT w.*, {_fold('w.product_id_1c')} AS k0, {_fold('w.stock_id_1c')} AS k1 FROM warehouses w),
labelled AS (
  SELECT
    coalesce(s.product_id_1c, n.product_id_1c) AS product_id_1c,
    coalesce(s.stock_id_1c, n.stock_id_1c) AS stock_id_1c,
    CASE WHEN n.k0 IS NOT NULL THEN n.edit_date ELSE s.edit_date END AS edit_date,
    CASE WHEN n.k0 IS NOT NULL THEN n.price ELSE s.price END AS price,
    CASE WHEN n.k0 IS NOT NULL THEN n.it_rrc ELSE s.it_rrc END AS it_rrc,
    CASE WHEN n.k0 IS NOT NULL THEN n.change_price_date ELSE s.change_price_date END AS change_price_date,
    CASE WHEN n.k0 IS NOT NULL THEN n.load_price_date ELSE s.load_price_date END AS load_price_date,
    CASE WHEN n.k0 IS NOT NULL THEN n.arch ELSE s.arch END AS arch,
    s.change_rrc_date,
    CASE
      WHEN s.k0 IS NOT NULL AND n.k0 IS NOT NULL THEN
        CASE WHEN s.edit_date IS NOT DISTINCT FROM n.edit_date AND s.price IS NOT DISTINCT FROM n.price
          AND s.it_rrc IS NOT DISTINCT FROM n.it_rrc AND s.change_price_date IS NOT DISTINCT FROM n.change_price_date
          AND s.load_price_date IS NOT DISTINCT FROM n.load_price_date AND s.arch IS NOT DISTINCT FROM n.arch
        THEN 'unchanged' ELSE 'update' END
      WHEN n.k0 IS NOT NULL THEN 'insert'
      WHEN (SELECT flag AND applies FROM d_price) THEN 'delete'
      ELSE 'retained' END AS label
  FROM stored s FULL OUTER JOIN staged n ON s.k0 = n.k0 AND s.k1 = n.k1
)"""

_PRICE_COLS = "product_id_1c, stock_id_1c, edit_date, price, it_rrc, change_price_date, load_price_date, arch, change_rrc_date"

VALIDATE_PRICE_FEED = f"""
WITH {_PRICE_CODES}
SELECT file_id, line_no, product_id_1c, stock_id_1c, price, edit_date, load_price_date, change_price_date,
  it_rrc, arch, error_field, error_code, error_line, raw_value
FROM price_valid"""

REQUIRED_FIELDS = """
SELECT file_id, line_no,
  CASE WHEN product_id_1c IS NULL OR product_id_1c = '' THEN 'missing' END AS product_code,
  CASE WHEN stock_id_1c IS NULL OR stock_id_1c = '' THEN 'missing' END AS stock_code
FROM price_feed_lines"""

NORMALIZE_BOOLEANS = f"""
SELECT file_id, line_no,
  {_bool_value('it_rrc')} AS it_rrc, {_bool_code('it_rrc')} AS it_rrc_code,
  {_bool_value('arch')} AS arch, {_bool_code('arch')} AS arch_code
FROM price_feed_lines"""

NORMALIZE_DATES = f"""
SELECT file_id, line_no,
  {_date_value('edit_date')} AS edit_date, {_date_code('edit_date')} AS edit_date_code,
  {_date_value('load_price_date')} AS load_price_date, {_date_code('load_price_date')} AS load_price_date_code,
  {_date_value('change_price_date')} AS change_price_date, {_date_code('change_price_date')} AS change_price_date_code
FROM price_feed_lines"""

NORMALIZE_DECIMALS = f"""
SELECT file_id, line_no, {_dec_value('price', 2, 13)} AS price, {_dec_code('price', 2, 13)} AS price_code
FROM price_feed_lines"""

KEY_MATCH_CI = f"""
SELECT p.file_id, p.line_no, w.product_id_1c, w.stock_id_1c
FROM price_feed_lines p JOIN warehouses w
  ON {_fold('p.product_id_1c')} = {_fold('w.product_id_1c')} AND {_fold('p.stock_id_1c')} = {_fold('w.stock_id_1c')}"""

PRICE_FEED_IMPORT = f"""
WITH {_PRICE_CODES}, {_PRICE_DELIVERY}
SELECT {_PRICE_COLS} FROM labelled WHERE label <> 'delete'"""

PRICES_UPDATE_CHANGED = f"""
WITH {_PRICE_CODES}, {_PRICE_DELIVERY}
SELECT {_PRICE_COLS} FROM labelled WHERE label = 'update'"""

PRICES_INSERT_NEW = f"""
WITH {_PRICE_CODES}, {_PRICE_DELIVERY}
SELECT {_PRICE_COLS} FROM labelled WHERE label = 'insert'"""

PRICES_DELETE_MISSING = f"""
WITH {_PRICE_CODES}, {_PRICE_DELIVERY}
SELECT {_PRICE_COLS} FROM labelled WHERE label = 'delete'"""

KEYED_SYNC = f"""
WITH {_PRICE_CODES}, {_PRICE_DELIVERY}
SELECT product_id_1c, stock_id_1c, label FROM labelled"""

BULK_TABLE_LOAD = f"""
WITH {_PRICE_CODES}, {_PRICE_DELIVERY},
d_failed AS (
  SELECT NOT (r.readable AND d.delivery_id NOT IN (SELECT delivery_id FROM price_dups)
    AND coalesce((SELECT sum(CASE WHEN violation THEN 1 ELSE 0 END) FROM pvd WHERE pvd.delivery_id = d.delivery_id), 0) = 0) AS failed
  FROM d_price d JOIN readable r USING (delivery_id)
)
SELECT product_id_1c, stock_id_1c, price, edit_date, load_price_date, change_price_date, it_rrc, arch
FROM pvd WHERE delivery_id = (SELECT delivery_id FROM d_price) AND error_field IS NULL
  AND NOT (SELECT failed FROM d_failed)"""

PRICE_CHANGE_SUMMARY = f"""
WITH {_PRICE_CODES},
pvd AS (SELECT p.*, f.delivery_id FROM price_valid p JOIN feed_files f USING (file_id))
SELECT delivery_id, {_fold('stock_id_1c')} AS stock_key, count(*) AS records,
  count(*) FILTER (WHERE error_field IS NULL) AS valid_records,
  count(*) FILTER (WHERE error_field IS NOT NULL) AS rejected_records,
  count(DISTINCT CASE WHEN error_field IS NULL THEN {_fold('product_id_1c')} END) AS products
FROM pvd GROUP BY 1, 2"""

PRICE_JUMP_OUTLIERS = f"""
WITH {_PRICE_CODES},
pvd AS (SELECT p.*, f.delivery_id FROM price_valid p JOIN feed_files f USING (file_id))
SELECT p.delivery_id, p.file_id, p.line_no, w.product_id_1c, w.stock_id_1c, w.price AS stored_price,
  p.price AS new_price, CAST(p.price AS DOUBLE) / CAST(w.price AS DOUBLE) AS ratio
FROM pvd p JOIN warehouses w
  ON {_fold('p.product_id_1c')} = {_fold('w.product_id_1c')} AND {_fold('p.stock_id_1c')} = {_fold('w.stock_id_1c')}
WHERE p.error_field IS NULL AND p.price IS NOT NULL AND w.price > 0
  AND (p.price <= 0 OR CAST(p.price AS DOUBLE) > 3.0 * CAST(w.price AS DOUBLE)
       OR CAST(p.price AS DOUBLE) < CAST(w.price AS DOUBLE) / 3.0)"""

STREAM_REJECT_COUNTS = f"""
WITH {_PRICE_CODES}
SELECT file_id, count(*) AS records,
  count(*) FILTER (WHERE error_field IS NULL) AS valid_records,
  count(*) FILTER (WHERE error_field IS NOT NULL) AS rejected_records,
  count(*) FILTER (WHERE error_code = 'missing') AS missing,
  count(*) FILTER (WHERE error_code = 'invalid') AS invalid
FROM price_valid GROUP BY file_id"""

# ------------------------------------------------------------- stock records

_ENTRIES_OF = "coalesce(stocks[1].stock, [])"

_STOCK_CODES = f"""
stock_raw AS (
  SELECT file_id, line_no, product_id_1c, price AS price_arr, total_quantity AS total_arr,
    list_filter({_ENTRIES_OF}, lambda e: e.stock_id_1c IS NOT NULL AND e.stock_id_1c <> '' AND e.quantity IS NOT NULL AND e.quantity <> '') AS kept
  FROM stock_feed_lines
),
stock_codes AS (
  SELECT *,
    CASE WHEN product_id_1c IS NULL OR product_id_1c = '' THEN 'missing' END AS c_product,
    {_amount_code('price_arr', 4, 11)} AS c_price, {_amount_value('price_arr', 4, 11)} AS v_price,
    {_amount_code('total_arr', 3, 12)} AS c_total, {_amount_value('total_arr', 3, 12)} AS v_total,
    list_filter(kept, lambda e: NOT regexp_matches({_strip('e.quantity')}, '{NUMBER}'))[1].quantity AS bad_q,
    len(list_filter(kept, lambda e: NOT regexp_matches({_strip('e.quantity')}, '{NUMBER}'))) > 0 AS has_bad_q,
    len(list_filter(kept, lambda e: try_cast({_strip('e.quantity')} AS DECIMAL(38,3)) IS NULL
       OR abs(try_cast({_strip('e.quantity')} AS DECIMAL(38,3))) >= 1e12)) > 0 AS q_overflow,
    len(list_filter(kept, lambda e: length(regexp_replace(e.stock_id_1c, ' +$', '')) > 36)) > 0 AS sid_long
  FROM stock_raw
),
stock_checked AS (
  SELECT *,
    CASE WHEN c_product IS NOT NULL THEN 'product_id_1c' WHEN c_price IN ('missing', 'invalid') THEN 'price'
      WHEN c_total IN ('missing', 'invalid') THEN 'total_quantity' WHEN has_bad_q THEN 'quantity' END AS error_field
  FROM stock_codes
),
stock_valid AS (
  SELECT file_id, line_no, product_id_1c,
    CASE WHEN error_field IS NULL THEN v_price END AS price,
    CASE WHEN error_field IS NULL THEN v_total END AS total_quantity,
    CAST(CASE WHEN error_field IS NULL THEN len(kept) ELSE 0 END AS INTEGER) AS stock_rows,
    error_field,
    CASE error_field WHEN 'product_id_1c' THEN c_product WHEN 'price' THEN c_price
      WHEN 'total_quantity' THEN c_total WHEN 'quantity' THEN 'invalid' END AS error_code,
    CASE WHEN error_field IS NOT NULL THEN line_no + 5 END AS error_line,
    CASE error_field WHEN 'product_id_1c' THEN product_id_1c WHEN 'price' THEN price_arr[1]
      WHEN 'total_quantity' THEN total_arr[1] WHEN 'quantity' THEN bad_q END AS raw_value,
    kept,
    (error_field IS NULL AND (length(regexp_replace(product_id_1c, ' +$', '')) > 36 OR c_price = 'overflow'
      OR c_total = 'overflow' OR q_overflow OR sid_long)) AS violation
  FROM stock_checked
)"""

VALIDATE_STOCK_FEED = f"""
WITH {_STOCK_CODES}
SELECT file_id, line_no, product_id_1c, price, total_quantity, stock_rows, error_field, error_code, error_line, raw_value
FROM stock_valid"""

DEFAULT_ZERO_AMOUNTS = f"""
SELECT file_id, line_no,
  {_amount_value('price', 4, 11)} AS price, {_amount_code('price', 4, 11)} AS price_code,
  {_amount_value('total_quantity', 3, 12)} AS total_quantity, {_amount_code('total_quantity', 3, 12)} AS total_quantity_code
FROM stock_feed_lines"""

XML_NESTED_EXPLODE = f"""
WITH e AS (
  SELECT file_id, line_no, product_id_1c, {_ENTRIES_OF} AS entries FROM stock_feed_lines
),
x AS (
  SELECT file_id, line_no, product_id_1c, entries, unnest(generate_series(1, len(entries))) AS pos
  FROM e WHERE len(entries) > 0
)
SELECT file_id, line_no, CAST(pos AS INTEGER) AS stock_pos, product_id_1c,
  entries[pos].stock_id_1c AS stock_id_1c, entries[pos].quantity AS quantity
FROM x
WHERE entries[pos].stock_id_1c IS NOT NULL AND entries[pos].stock_id_1c <> ''
  AND entries[pos].quantity IS NOT NULL AND entries[pos].quantity <> ''"""

_STOCK_ENTRIES = f"""
svd AS (SELECT s.*, f.delivery_id FROM stock_valid s JOIN feed_files f USING (file_id)),
stock_entries AS (
  SELECT delivery_id, file_id, line_no, product_id_1c, CAST(pos AS INTEGER) AS stock_pos,
    entries[pos].stock_id_1c AS stock_id_1c,
    CAST(try_cast({_strip('entries[pos].quantity')} AS DECIMAL(38,3)) AS DECIMAL(15,3)) AS quantity,
    {_fold('product_id_1c')} AS product_key, {_fold('entries[pos].stock_id_1c')} AS stock_key
  FROM (
    SELECT v.*, x.entries, unnest(generate_series(1, len(x.entries))) AS pos
    FROM svd v JOIN (SELECT file_id, line_no, {_ENTRIES_OF} AS entries FROM stock_feed_lines) x USING (file_id, line_no)
    WHERE v.error_field IS NULL AND len(x.entries) > 0
  )
  WHERE entries[pos].stock_id_1c IS NOT NULL AND entries[pos].stock_id_1c <> ''
    AND entries[pos].quantity IS NOT NULL AND entries[pos].quantity <> ''
)"""

UNRESOLVED_FEED_KEYS = f"""
WITH {_STOCK_CODES}, {_STOCK_ENTRIES},
p AS (SELECT DISTINCT {_fold('id_1c')} AS k FROM shop_product WHERE id_1c IS NOT NULL),
s AS (SELECT DISTINCT {_fold('id_1c')} AS k FROM shop_product_skus WHERE id_1c IS NOT NULL),
w AS (SELECT DISTINCT {_fold('id_1c')} AS k FROM shop_stock WHERE id_1c IS NOT NULL)
SELECT delivery_id, file_id, line_no, stock_pos,
  CASE WHEN product_key NOT IN (SELECT k FROM p) THEN 'product'
       WHEN product_key NOT IN (SELECT k FROM s) THEN 'sku'
       WHEN stock_key NOT IN (SELECT k FROM w) THEN 'warehouse' END AS reason
FROM stock_entries
WHERE product_key NOT IN (SELECT k FROM p) OR product_key NOT IN (SELECT k FROM s) OR stock_key NOT IN (SELECT k FROM w)"""

FEED_TOTAL_MISMATCH = f"""
WITH {_STOCK_CODES},
sums AS (
  SELECT file_id, line_no, product_id_1c, total_quantity,
    CAST(coalesce(list_sum(list_transform(kept, lambda e: try_cast({_strip('e.quantity')} AS DECIMAL(25,3)))), 0) AS DECIMAL(25,3)) AS stock_sum
  FROM stock_valid WHERE error_field IS NULL
)
SELECT * FROM sums WHERE CAST(total_quantity AS DECIMAL(25,3)) <> stock_sum"""

CONFORM_TO_SCHEMA = f"""
WITH {_PRICE_CODES}, {_STOCK_CODES},
v AS (
  SELECT file_id, violation FROM price_valid UNION ALL SELECT file_id, violation FROM stock_valid
)
SELECT f.delivery_id, count(*) FILTER (WHERE v.violation) AS violations,
  count(*) FILTER (WHERE v.violation) > 0 AS fails
FROM v JOIN feed_files f USING (file_id) GROUP BY f.delivery_id"""

DUPLICATE_KEY_CHECK = f"""
WITH {_PRICE_CODES}, {_STOCK_CODES}, {_STOCK_ENTRIES},
pvd AS (SELECT p.*, f.delivery_id FROM price_valid p JOIN feed_files f USING (file_id)),
k AS (
  SELECT delivery_id, 'price' AS kind, {_fold('product_id_1c')} AS product_key, {_fold('stock_id_1c')} AS stock_key
  FROM pvd WHERE error_field IS NULL
  UNION ALL
  SELECT delivery_id, 'stock_product', {_fold('product_id_1c')}, NULL FROM svd WHERE error_field IS NULL
  UNION ALL
  SELECT delivery_id, 'stock_entry', product_key, stock_key FROM stock_entries
)
SELECT delivery_id, kind, product_key, stock_key, count(*) AS occurrences
FROM k GROUP BY ALL HAVING count(*) > 1"""

# ------------------------------------------------------------- one stock delivery

_STOCK_DELIVERY = f"""
{_DELIVERIES},
stock_dups AS (
  SELECT DISTINCT delivery_id FROM (
    SELECT delivery_id FROM svd WHERE error_field IS NULL GROUP BY delivery_id, {_fold('product_id_1c')} HAVING count(*) > 1
    UNION ALL
    SELECT delivery_id FROM stock_entries GROUP BY delivery_id, product_key, stock_key HAVING count(*) > 1)
),
stock_status AS (
  SELECT d.delivery_id, d.arrival,
    coalesce(lower({_strip('d.flag_text')}) = 'true', false) AS reset,
    r.readable AND d.delivery_id NOT IN (SELECT delivery_id FROM stock_dups)
      AND coalesce((SELECT sum(CASE WHEN violation THEN 1 ELSE 0 END) FROM svd WHERE svd.delivery_id = d.delivery_id), 0) = 0
      AND coalesce((SELECT count(*) FROM svd WHERE svd.delivery_id = d.delivery_id AND error_field IS NULL), 0) > 0 AS applies
  FROM deliveries d JOIN readable r USING (delivery_id) WHERE d.file_name = 'stock_prices.xml'
),
d_stock AS (SELECT * FROM stock_status ORDER BY arrival, delivery_id LIMIT 1),
feed AS (
  SELECT {_fold('product_id_1c')} AS product_key, price, total_quantity FROM svd
  WHERE delivery_id = (SELECT delivery_id FROM d_stock) AND error_field IS NULL AND (SELECT applies FROM d_stock)
),
entries AS (
  SELECT product_key, stock_key, quantity FROM stock_entries
  WHERE delivery_id = (SELECT delivery_id FROM d_stock) AND (SELECT applies FROM d_stock)
),
reset_on AS (SELECT reset AND applies AS r FROM d_stock),
k1 AS (
  SELECT p.id, p.id_1c, p.sku_id,
    CASE WHEN f.product_key IS NOT NULL THEN f.price ELSE p.price END AS price,
    CASE WHEN f.product_key IS NOT NULL THEN f.price ELSE p.base_price END AS base_price,
    CASE WHEN f.product_key IS NOT NULL THEN f.price ELSE p.min_price END AS min_price,
    CASE WHEN f.product_key IS NOT NULL THEN f.price ELSE p.max_price END AS max_price,
    CASE WHEN f.product_key IS NOT NULL THEN f.total_quantity ELSE p.count END AS count,
    f.product_key IS NOT NULL AS hit
  FROM shop_product p LEFT JOIN feed f ON {_fold('p.id_1c')} = f.product_key
),
k2 AS (
  SELECT id, product_id, id_1c,
    CASE WHEN hit THEN f_price ELSE price END AS price,
    CASE WHEN hit THEN f_price ELSE primary_price END AS primary_price,
    CASE WHEN hit THEN f_total ELSE count END AS count,
    CASE WHEN hit THEN 1 ELSE available END::TINYINT AS available, hit
  FROM (SELECT s.*, f.price AS f_price, f.total_quantity AS f_total,
          f.product_key IS NOT NULL AND s.product_id IN (SELECT id FROM shop_product) AS hit
        FROM shop_product_skus s LEFT JOIN feed f ON {_fold('s.id_1c')} = f.product_key)
),
missing_products AS (
  SELECT id FROM shop_product WHERE id_1c IS NULL OR {_fold('id_1c')} NOT IN (SELECT product_key FROM feed)
),
resolved AS (
  SELECT s.id AS sku_id, w.id AS stock_id, min(p.id) AS product_id, arg_min(e.quantity, p.id) AS count
  FROM entries e
  JOIN shop_product p ON {_fold('p.id_1c')} = e.product_key
  JOIN shop_product_skus s ON {_fold('s.id_1c')} = e.product_key
  JOIN shop_stock w ON {_fold('w.id_1c')} = e.stock_key
  GROUP BY 1, 2
),
upserted AS (
  SELECT coalesce(s.sku_id, r.sku_id) AS sku_id, coalesce(s.stock_id, r.stock_id) AS stock_id,
    CASE WHEN s.sku_id IS NOT NULL THEN s.product_id ELSE r.product_id END AS product_id,
    CASE WHEN r.sku_id IS NOT NULL THEN r.count ELSE s.count END AS count,
    CASE WHEN s.sku_id IS NULL THEN 'insert' WHEN r.sku_id IS NOT NULL AND s.count IS DISTINCT FROM r.count THEN 'change' END AS op
  FROM shop_product_stocks s FULL OUTER JOIN resolved r ON s.sku_id = r.sku_id AND s.stock_id = r.stock_id
),
prune AS (
  SELECT u.sku_id, u.stock_id FROM upserted u
  JOIN shop_product p ON p.id = u.product_id
  JOIN shop_stock w ON w.id = u.stock_id AND w.id_1c IS NOT NULL
  WHERE {_fold('p.id_1c')} IN (SELECT product_key FROM feed)
    AND NOT EXISTS (SELECT 1 FROM entries e WHERE e.product_key = {_fold('p.id_1c')} AND e.stock_key = {_fold('w.id_1c')})
),
pruned AS (
  SELECT u.* FROM upserted u WHERE NOT EXISTS (SELECT 1 FROM prune x WHERE x.sku_id = u.sku_id AND x.stock_id = u.stock_id)
),
k6 AS (
  SELECT id, id_1c, sku_id,
    CASE WHEN z THEN 0 ELSE price END::DECIMAL(15,4) AS price,
    CASE WHEN z THEN 0 ELSE base_price END::DECIMAL(15,4) AS base_price,
    CASE WHEN z THEN 0 ELSE min_price END::DECIMAL(15,4) AS min_price,
    CASE WHEN z THEN 0 ELSE max_price END::DECIMAL(15,4) AS max_price,
    CASE WHEN z THEN 0 ELSE count END::DECIMAL(15,3) AS count,
    z AND (price <> 0 OR base_price <> 0 OR min_price <> 0 OR max_price <> 0 OR count <> 0) AS changed
  FROM (SELECT k1.*, (SELECT r FROM reset_on) AND NOT hit AS z FROM k1)
),
k7 AS (
  SELECT id, product_id, id_1c,
    CASE WHEN z THEN 0 ELSE price END::DECIMAL(15,4) AS price,
    CASE WHEN z THEN 0 ELSE primary_price END::DECIMAL(15,4) AS primary_price,
    CASE WHEN z THEN 0 ELSE count END::DECIMAL(15,3) AS count,
    available,
    z AND (price <> 0 OR primary_price <> 0 OR count <> 0) AS changed
  FROM (SELECT k2.*, (SELECT r FROM reset_on) AND product_id IN (SELECT id FROM missing_products) AS z FROM k2)
),
k8 AS (
  SELECT * FROM pruned
  WHERE NOT ((SELECT r FROM reset_on) AND product_id IN (SELECT id FROM missing_products))
)"""

_STOCK_WITH = f"WITH {_STOCK_CODES}, {_STOCK_ENTRIES}, {_STOCK_DELIVERY}"

PRODUCT_PRICE_UPDATE = f"""{_STOCK_WITH}
SELECT id, id_1c, sku_id, price, base_price, min_price, max_price, count FROM k1"""

SKU_PRICE_UPDATE = f"""{_STOCK_WITH}
SELECT id, product_id, id_1c, price, primary_price, count, available FROM k2"""

STOCK_KEY_RESOLVE = f"""{_STOCK_WITH}
SELECT sku_id, stock_id, product_id, count FROM resolved"""

STOCK_UPSERT = f"""{_STOCK_WITH}
SELECT sku_id, stock_id, product_id, count FROM upserted"""

STOCK_PRUNE_SCOPED = f"""{_STOCK_WITH}
SELECT sku_id, stock_id, product_id, count FROM pruned"""

PRODUCT_RESET_MISSING = f"""{_STOCK_WITH}
SELECT id, id_1c, sku_id, price, base_price, min_price, max_price, count FROM k6"""

SKU_RESET_MISSING = f"""{_STOCK_WITH}
SELECT id, product_id, id_1c, price, primary_price, count, available FROM k7"""

STOCK_DELETE_MISSING_PRODUCTS = f"""{_STOCK_WITH}
SELECT sku_id, stock_id, product_id, count FROM k8"""

STOCK_SYNC_METRICS = f"""{_STOCK_WITH},
m AS (
  SELECT
    (SELECT count(*) FROM k1 JOIN shop_product p USING (id) WHERE k1.hit AND (
      p.price IS DISTINCT FROM k1.price OR p.base_price IS DISTINCT FROM k1.base_price OR p.min_price IS DISTINCT FROM k1.min_price
      OR p.max_price IS DISTINCT FROM k1.max_price OR p.count IS DISTINCT FROM k1.count)) AS products_updated,
    (SELECT count(*) FROM k2 JOIN shop_product_skus s USING (id) WHERE k2.hit AND (
      s.price IS DISTINCT FROM k2.price OR s.primary_price IS DISTINCT FROM k2.primary_price
      OR s.count IS DISTINCT FROM k2.count OR s.available IS DISTINCT FROM k2.available)) AS skus_updated,
    (SELECT count(*) FROM upserted WHERE op = 'insert') AS stocks_inserted,
    (SELECT count(*) FROM upserted WHERE op = 'change') AS stocks_changed,
    (SELECT count(*) FROM prune) AS stocks_pruned,
    (SELECT count(*) FROM k6 WHERE changed) AS products_reset,
    (SELECT count(*) FROM k7 WHERE changed) AS skus_reset,
    (SELECT count(*) FROM pruned) - (SELECT count(*) FROM k8) AS stocks_deleted
)
SELECT (SELECT delivery_id FROM d_stock) AS delivery_id,
  CASE WHEN a THEN products_updated END AS products_updated, CASE WHEN a THEN skus_updated END AS skus_updated,
  CASE WHEN a THEN stocks_inserted END AS stocks_inserted, CASE WHEN a THEN stocks_changed END AS stocks_changed,
  CASE WHEN a THEN stocks_inserted + 2 * stocks_changed END AS stocks_upserted,
  CASE WHEN a THEN stocks_pruned END AS stocks_pruned, CASE WHEN a THEN products_reset END AS products_reset,
  CASE WHEN a THEN skus_reset END AS skus_reset, CASE WHEN a THEN stocks_deleted END AS stocks_deleted
FROM m, (SELECT applies AS a FROM d_stock)"""

STOCK_MOVEMENT_LOG = f"""{_STOCK_WITH},
as_of AS (SELECT CAST(timezone('UTC', arrival) + INTERVAL 3 HOUR AS TIMESTAMP) AS t FROM d_stock),
j AS (
  SELECT p.id AS product_id, p.sku_id, w.id AS stock_id, w.name AS stock_name,
    coalesce(s.count, 0)::DECIMAL(15,3) AS before_count, e.quantity::DECIMAL(15,3) AS after_count
  FROM entries e
  JOIN shop_product p ON {_fold('p.id_1c')} = e.product_key
  JOIN shop_stock w ON {_fold('w.id_1c')} = e.stock_key
  LEFT JOIN shop_product_stocks s ON s.product_id = p.id AND s.sku_id = p.sku_id AND s.stock_id = w.id
)
SELECT product_id, sku_id, stock_id, stock_name, before_count, after_count,
  (after_count - before_count)::DECIMAL(15,3) AS diff_count, 'import' AS type, 'Update from XML' AS description,
  (SELECT t FROM as_of) AS datetime
FROM j WHERE before_count <> after_count"""

# ------------------------------------------------------------- catalogue

STOCK_TOTALS_BY_WAREHOUSE = """
SELECT s.stock_id, w.name, count(*) AS rows, count(DISTINCT s.sku_id) AS skus,
  count(DISTINCT s.product_id) AS products, CAST(sum(s.count) AS DECIMAL(25,3)) AS total_count
FROM shop_product_stocks s LEFT JOIN shop_stock w ON w.id = s.stock_id
GROUP BY s.stock_id, w.name"""

SKU_AVAILABILITY_AUDIT = """
SELECT id, product_id, count, available,
  CASE WHEN product_id NOT IN (SELECT id FROM shop_product) THEN 'orphan'
       WHEN available = 1 AND count <= 0 THEN 'available_without_stock'
       WHEN available = 0 AND count > 0 THEN 'stock_not_available' END AS issue
FROM shop_product_skus
WHERE product_id NOT IN (SELECT id FROM shop_product)
   OR (available = 1 AND count <= 0) OR (available = 0 AND count > 0)"""

CATALOGUE_INTEGRITY_AUDIT = f"""
SELECT 'product_sku_missing' AS issue, count(*) AS rows FROM shop_product WHERE sku_id NOT IN (SELECT id FROM shop_product_skus)
UNION ALL SELECT 'sku_parent_missing', count(*) FROM shop_product_skus WHERE product_id NOT IN (SELECT id FROM shop_product)
UNION ALL SELECT 'stock_product_missing', count(*) FROM shop_product_stocks WHERE product_id NOT IN (SELECT id FROM shop_product)
UNION ALL SELECT 'stock_sku_missing', count(*) FROM shop_product_stocks WHERE sku_id NOT IN (SELECT id FROM shop_product_skus)
UNION ALL SELECT 'stock_warehouse_missing', count(*) FROM shop_product_stocks WHERE stock_id NOT IN (SELECT id FROM shop_stock)
UNION ALL SELECT 'product_without_external_id', count(*) FROM shop_product WHERE id_1c IS NULL
UNION ALL SELECT 'duplicate_external_id', coalesce(sum(n), 0) FROM (
  SELECT count(*) AS n FROM shop_product WHERE id_1c IS NOT NULL GROUP BY {_fold('id_1c')} HAVING count(*) > 1)"""

SHARED_EXTERNAL_IDS = f"""
WITH o AS (
  SELECT {_fold('id_1c')} AS id_key, id AS owner, 1 AS is_p FROM shop_product WHERE id_1c IS NOT NULL
  UNION ALL
  SELECT {_fold('id_1c')}, product_id, 0 FROM shop_product_skus WHERE id_1c IS NOT NULL
)
SELECT id_key, count(DISTINCT owner) AS products, count(*) FILTER (WHERE is_p = 1) AS product_rows,
  count(*) FILTER (WHERE is_p = 0) AS sku_rows
FROM o GROUP BY id_key HAVING count(DISTINCT owner) >= 2"""

PRODUCT_COUNT_DRIFT = """
SELECT p.id, p.count, CAST(coalesce(s.total, 0) AS DECIMAL(25,3)) AS stock_sum,
  CAST(p.count - coalesce(s.total, 0) AS DECIMAL(26,3)) AS diff
FROM shop_product p LEFT JOIN (SELECT product_id, sum(count) AS total FROM shop_product_stocks GROUP BY 1) s
  ON s.product_id = p.id
WHERE p.count <> coalesce(s.total, 0)"""

PRODUCT_PRICE_SPREAD = f"""
SELECT {_fold('product_id_1c')} AS product_key, count(*) AS warehouses, min(price) AS min_price,
  max(price) AS max_price, CAST(max(price) - min(price) AS DECIMAL(16,2)) AS spread,
  count(*) FILTER (WHERE it_rrc = 1) AS rrc_rows
FROM warehouses WHERE arch = 0 GROUP BY 1"""

# ------------------------------------------------------------- movement log

STOCK_MOVEMENT_DAILY = """
SELECT CAST(datetime AS DATE) AS day, stock_id, count(*) AS movements,
  CAST(coalesce(sum(diff_count) FILTER (WHERE diff_count > 0), 0) AS DECIMAL(25,3)) AS qty_in,
  CAST(coalesce(sum(-diff_count) FILTER (WHERE diff_count < 0), 0) AS DECIMAL(25,3)) AS qty_out,
  CAST(coalesce(sum(diff_count) FILTER (WHERE diff_count > 0), 0)
       - coalesce(sum(-diff_count) FILTER (WHERE diff_count < 0), 0) AS DECIMAL(26,3)) AS net
FROM shop_product_stocks_log WHERE datetime IS NOT NULL GROUP BY 1, 2"""

TOP_MOVED_PRODUCTS = """
SELECT CAST(row_number() OVER (ORDER BY moved DESC, product_id) AS INTEGER) AS rank, product_id, moved, movements
FROM (SELECT product_id, CAST(coalesce(sum(abs(diff_count)), 0) AS DECIMAL(25,3)) AS moved, count(*) AS movements
      FROM shop_product_stocks_log GROUP BY product_id)
ORDER BY moved DESC, product_id LIMIT 100"""

STOCK_LOG_RETENTION = """
SELECT * FROM shop_product_stocks_log
WHERE datetime IS NULL
   OR datetime >= (SELECT max(datetime) FROM shop_product_stocks_log) - INTERVAL 1 YEAR"""

STREAM_STOCK_MOVEMENT_WINDOWS = """
SELECT date_trunc('hour', datetime) AS window_start, stock_id, count(*) AS movements,
  CAST(coalesce(sum(diff_count), 0) AS DECIMAL(25,3)) AS net
FROM shop_product_stocks_log WHERE datetime IS NOT NULL GROUP BY 1, 2"""

# ------------------------------------------------------------- history

_REPORT_COLS = "info_update_date, file, status, started_at, finished_at, products_parsed, metrics, row_errors, error"

RUN_HISTORY_READ = f"""
SELECT {_REPORT_COLS} FROM import_reports
WHERE NOT (info_update_date IS NULL AND file IS NULL AND status IS NULL AND started_at IS NULL
  AND finished_at IS NULL AND products_parsed IS NULL AND metrics IS NULL AND row_errors IS NULL AND error IS NULL)"""

RUN_HISTORY_WRITE = RUN_HISTORY_READ

RUN_HISTORY_SUMMARY = """
SELECT file, status, count(*) AS reports, CAST(coalesce(sum(products_parsed), 0) AS BIGINT) AS products_parsed,
  CAST(coalesce(sum(len(coalesce(row_errors, []))), 0) AS BIGINT) AS row_errors,
  count(DISTINCT CASE WHEN status = 'failed' THEN error.type END) AS failed_types
FROM import_reports GROUP BY file, status"""

REPORT_ERROR_LINES = """
SELECT file, status, started_at, CAST(pos AS INTEGER) AS pos, row_errors[pos].line AS line, row_errors[pos].message AS message
FROM (SELECT *, unnest(generate_series(1, len(row_errors))) AS pos FROM import_reports WHERE len(row_errors) > 0)"""

# ------------------------------------------------------------- inbox files

FEED_ROUTING = """
SELECT file_id, delivery_id, file_name,
  CASE file_name WHEN 'prod_dop.xml' THEN 'flag' WHEN 'warehouses.xml' THEN 'price'
    WHEN 'stock_prices.xml' THEN 'stock' ELSE 'unknown' END AS feed
FROM feed_files WHERE file_name LIKE '%.xml'"""

DELIVERY_SHARD_CONSISTENCY = """
SELECT delivery_id, count(*) AS files,
  count(DISTINCT file_name) + max(CASE WHEN file_name IS NULL THEN 1 ELSE 0 END) AS names,
  count(DISTINCT flag_text) + max(CASE WHEN flag_text IS NULL THEN 1 ELSE 0 END) AS flags,
  count(DISTINCT export_date) + max(CASE WHEN export_date IS NULL THEN 1 ELSE 0 END) AS export_dates,
  (count(DISTINCT file_name) + max(CASE WHEN file_name IS NULL THEN 1 ELSE 0 END)) = 1
    AND (count(DISTINCT flag_text) + max(CASE WHEN flag_text IS NULL THEN 1 ELSE 0 END)) = 1
    AND (count(DISTINCT export_date) + max(CASE WHEN export_date IS NULL THEN 1 ELSE 0 END)) = 1 AS consistent,
  min(received_at) AS first_received, max(received_at) AS last_received
FROM feed_files GROUP BY delivery_id"""

FEED_VOLUME_BY_DAY = """
WITH r AS (
  SELECT file_id, count(*) AS n FROM (SELECT file_id FROM price_feed_lines UNION ALL SELECT file_id FROM stock_feed_lines)
  GROUP BY file_id
)
SELECT CAST(timezone('UTC', f.received_at) AS DATE) AS day,
  CASE f.file_name WHEN 'prod_dop.xml' THEN 'flag' WHEN 'warehouses.xml' THEN 'price'
    WHEN 'stock_prices.xml' THEN 'stock' ELSE 'unknown' END AS feed,
  count(*) AS files, count(DISTINCT f.delivery_id) AS deliveries, CAST(coalesce(sum(f.size_bytes), 0) AS BIGINT) AS bytes,
  CAST(coalesce(sum(r.n), 0) AS BIGINT) AS records
FROM feed_files f LEFT JOIN r USING (file_id) WHERE f.file_name LIKE '%.xml' GROUP BY 1, 2"""

DELIVERY_MANIFEST = """
WITH landed AS (
    SELECT delivery_id, file_id, min(received_at) AS received_at
    FROM (SELECT delivery_id, file_id, received_at FROM feed_files
          UNION ALL SELECT delivery_id, file_id, received_at FROM feed_shards)
    GROUP BY ALL
), per AS (
    SELECT delivery_id,
        (SELECT count(DISTINCT file_id) FROM feed_manifest m WHERE m.delivery_id = d.delivery_id) AS expected_files,
        (SELECT count(*) FROM landed l WHERE l.delivery_id = d.delivery_id
            AND (l.delivery_id, l.file_id) IN (SELECT (delivery_id, file_id) FROM feed_manifest)) AS landed_files,
        (SELECT count(*) FROM landed l WHERE l.delivery_id = d.delivery_id) AS all_landed,
        (SELECT max(received_at) FROM landed l WHERE l.delivery_id = d.delivery_id
            AND (l.delivery_id, l.file_id) IN (SELECT (delivery_id, file_id) FROM feed_manifest)) AS last
    FROM (SELECT delivery_id FROM feed_manifest UNION SELECT delivery_id FROM landed) d
)
SELECT delivery_id, expected_files, landed_files, all_landed - landed_files AS unannounced_files,
    expected_files > 0 AND expected_files = landed_files AS complete,
    CASE WHEN expected_files > 0 AND expected_files = landed_files THEN last END AS complete_at
FROM per
"""

STOCK_AS_OF = """
WITH moment AS (
    SELECT date_trunc('month', max(datetime))::TIMESTAMP AS as_of FROM shop_product_stocks_log
), later AS (
    SELECT sku_id, stock_id, sum(diff_count) AS moved
    FROM (SELECT DISTINCT * FROM shop_product_stocks_log), moment
    WHERE datetime > as_of GROUP BY ALL
), pairs AS (
    SELECT sku_id, stock_id FROM shop_product_stocks
    UNION SELECT sku_id, stock_id FROM shop_product_stocks_log
)
SELECT as_of, sku_id, stock_id,
    (coalesce(s.count, 0) - coalesce(moved, 0))::DECIMAL(26,3) AS count
FROM pairs CROSS JOIN moment
LEFT JOIN shop_product_stocks s USING (sku_id, stock_id)
LEFT JOIN later USING (sku_id, stock_id)
"""

REFERENCE_SQL: dict[str, str] = {
    "validate_price_feed": VALIDATE_PRICE_FEED,
    "required_fields": REQUIRED_FIELDS,
    "normalize_booleans": NORMALIZE_BOOLEANS,
    "normalize_dates": NORMALIZE_DATES,
    "normalize_decimals": NORMALIZE_DECIMALS,
    "key_match_ci": KEY_MATCH_CI,
    "price_feed_import": PRICE_FEED_IMPORT,
    "prices_update_changed": PRICES_UPDATE_CHANGED,
    "prices_insert_new": PRICES_INSERT_NEW,
    "prices_delete_missing": PRICES_DELETE_MISSING,
    "keyed_sync": KEYED_SYNC,
    "bulk_table_load": BULK_TABLE_LOAD,
    "price_change_summary": PRICE_CHANGE_SUMMARY,
    "price_jump_outliers": PRICE_JUMP_OUTLIERS,
    "stream_reject_counts": STREAM_REJECT_COUNTS,
    "validate_stock_feed": VALIDATE_STOCK_FEED,
    "default_zero_amounts": DEFAULT_ZERO_AMOUNTS,
    "xml_nested_explode": XML_NESTED_EXPLODE,
    "unresolved_feed_keys": UNRESOLVED_FEED_KEYS,
    "feed_total_mismatch": FEED_TOTAL_MISMATCH,
    "conform_to_schema": CONFORM_TO_SCHEMA,
    "duplicate_key_check": DUPLICATE_KEY_CHECK,
    "product_price_update": PRODUCT_PRICE_UPDATE,
    "sku_price_update": SKU_PRICE_UPDATE,
    "stock_key_resolve": STOCK_KEY_RESOLVE,
    "stock_upsert": STOCK_UPSERT,
    "stock_prune_scoped": STOCK_PRUNE_SCOPED,
    "product_reset_missing": PRODUCT_RESET_MISSING,
    "sku_reset_missing": SKU_RESET_MISSING,
    "stock_delete_missing_products": STOCK_DELETE_MISSING_PRODUCTS,
    "stock_sync_metrics": STOCK_SYNC_METRICS,
    "stock_movement_log": STOCK_MOVEMENT_LOG,
    "stock_totals_by_warehouse": STOCK_TOTALS_BY_WAREHOUSE,
    "sku_availability_audit": SKU_AVAILABILITY_AUDIT,
    "catalogue_integrity_audit": CATALOGUE_INTEGRITY_AUDIT,
    "shared_external_ids": SHARED_EXTERNAL_IDS,
    "product_count_drift": PRODUCT_COUNT_DRIFT,
    "product_price_spread": PRODUCT_PRICE_SPREAD,
    "stock_movement_daily": STOCK_MOVEMENT_DAILY,
    "top_moved_products": TOP_MOVED_PRODUCTS,
    "stock_log_retention": STOCK_LOG_RETENTION,
    "stream_stock_movement_windows": STREAM_STOCK_MOVEMENT_WINDOWS,
    "run_history_read": RUN_HISTORY_READ,
    "run_history_write": RUN_HISTORY_WRITE,
    "run_history_summary": RUN_HISTORY_SUMMARY,
    "report_error_lines": REPORT_ERROR_LINES,
    "feed_routing": FEED_ROUTING,
    "delivery_shard_consistency": DELIVERY_SHARD_CONSISTENCY,
    "feed_volume_by_day": FEED_VOLUME_BY_DAY,
    "delivery_manifest": DELIVERY_MANIFEST,
    "stock_as_of": STOCK_AS_OF,
}
