r"""DuckDB statements of what the load and report jobs return.

They are written independently of the Spark plans, over views named after
the raw tables (product_file, customer_file, order_file, order_unit_file,
the change sets and txn_rows), and serve as executable specifications: the
tests run each one and compare it with the Spark job's output.
"""

from __future__ import annotations


def _empty(c: str) -> str:
    return f"({c} IS NULL OR {c} = '' OR {c} = '\\N')"


def _text(c: str) -> str:
    return f"CASE WHEN {_empty(c)} THEN NULL ELSE {c} END"


_DIGITS = "replace(trim(price, ' '), '$', '')"
_PRICE_OK = f"({_empty('price')} OR (regexp_matches({_DIGITS}, '^[0-9]+(\\.[0-9]+)?$') AND TRY_CAST({_DIGITS} AS DECIMAL(12,2)) IS NOT NULL))"
_PRICE = f"CASE WHEN NOT {_empty('price')} AND {_PRICE_OK} THEN TRY_CAST({_DIGITS} AS DECIMAL(12,2)) END"
_ZIP_OK = f"({_empty('zip')} OR regexp_matches(trim(zip, ' '), '^[0-9]{{1,5}}$'))"
_ZIP = f"CASE WHEN NOT {_empty('zip')} AND {_ZIP_OK} THEN CAST(trim(zip, ' ') AS INTEGER) END"
_DATE_VALUE = ("CASE WHEN regexp_matches(birth_date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') "
               "THEN CAST(try_strptime(birth_date, '%m/%d/%Y') AS DATE) END")
_DATE_OK = f"({_empty('birth_date')} OR {_DATE_VALUE} IS NOT NULL)"
_DATE = f"CASE WHEN NOT {_empty('birth_date')} THEN {_DATE_VALUE} END"

# The loaded state as common table expressions: products, customers (with
# city and state), orders, lines, zips.
STATE_CTES = f"""
p_parsed AS (
  SELECT product_id, {_text('app')} AS app, {_PRICE} AS price, {_PRICE_OK} AS ok, src_file, line_no
  FROM product_file),
products AS (
  SELECT product_id, app, price FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY src_file, line_no) AS rn
    FROM p_parsed WHERE ok AND product_id IS NOT NULL) WHERE rn = 1),
c_parsed AS (
  SELECT customer_id, {_text('first_name')} AS first_name, {_text('last_name')} AS last_name,
         {_text('email')} AS email, {_text('address')} AS address, {_text('city')} AS city,
         {_text('state')} AS state, {_ZIP} AS zip, {_DATE} AS birth_date,
         {_ZIP_OK} AND {_DATE_OK} AS ok, src_file, line_no
  FROM customer_file),
customers AS (
  SELECT customer_id, first_name, last_name, email, address, city, state, zip, birth_date FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY src_file, line_no) AS rn
    FROM c_parsed WHERE ok AND customer_id IS NOT NULL) WHERE rn = 1),
orders AS (
  SELECT order_id, customer_id FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY src_file, line_no) AS rn
    FROM order_file
    WHERE order_id IS NOT NULL
      AND (customer_id IS NULL OR customer_id IN (SELECT customer_id FROM customers))) WHERE rn = 1),
lines AS (
  SELECT order_id, product_id, CAST(count(*) AS INTEGER) AS quantity FROM order_unit_file
  WHERE order_id IN (SELECT order_id FROM orders) AND product_id IN (SELECT product_id FROM products)
  GROUP BY order_id, product_id),
zips AS (
  SELECT zip, city, state FROM (
    SELECT zip, city, state,
           row_number() OVER (PARTITION BY zip ORDER BY city ASC NULLS LAST, state ASC NULLS LAST) AS rn
    FROM (SELECT DISTINCT zip, city, state FROM customers WHERE zip IS NOT NULL)) WHERE rn = 1),
priced AS (
  SELECT l.order_id, l.product_id, l.quantity, p.price AS unit_price,
         CAST(p.price * l.quantity AS DECIMAL(18,2)) AS total_price
  FROM lines l LEFT JOIN products p USING (product_id)),
totalled AS (
  SELECT o.order_id, o.customer_id, CAST(s.total AS DECIMAL(18,2)) AS total_price
  FROM orders o LEFT JOIN (SELECT order_id, sum(total_price) AS total FROM priced GROUP BY order_id) s
  USING (order_id))
"""


def with_state(body: str) -> str:
    return f"WITH {STATE_CTES}\n{body}"


LOADED_PRODUCTS = with_state("SELECT product_id, app, price FROM products")
LOADED_CUSTOMERS = with_state(
    "SELECT customer_id, first_name, last_name, email, address, city, state, zip, birth_date FROM customers")
LOADED_ORDERS = with_state("SELECT order_id, customer_id FROM orders")
ORDER_LINE_ROLLUP = with_state("SELECT order_id, product_id, quantity FROM lines")
ZIP_TABLE = with_state("SELECT zip, city, state FROM zips")

ZIP_SPELLINGS_LOST = with_state("""
SELECT c.zip, c.city, c.state, count(*) AS customers
FROM customers c JOIN zips z ON c.zip = z.zip
WHERE c.zip IS NOT NULL AND NOT (c.city IS NOT DISTINCT FROM z.city AND c.state IS NOT DISTINCT FROM z.state)
GROUP BY c.zip, c.city, c.state""")

PRICE_TEXT_CHECK = f"""
SELECT src_file, line_no, price AS raw, {_PRICE} AS price, {_PRICE_OK} AS ok,
       coalesce({_PRICE} > 99.99, false) AS over_limit
FROM product_file"""

BIRTH_DATE_TEXT_CHECK = f"""
SELECT src_file, line_no, birth_date AS raw, {_DATE} AS birth_date, {_DATE_OK} AS ok
FROM customer_file"""

REPEATED_KEYS = """
SELECT 'product_file' AS source, product_id AS id, count(*) AS rows,
       count(DISTINCT (product_id, app, price, src_file, line_no)) AS distinct_rows
FROM product_file GROUP BY product_id HAVING count(*) >= 2 OR product_id IS NULL
UNION ALL
SELECT 'customer_file', customer_id, count(*),
       count(DISTINCT (customer_id, first_name, last_name, email, address, city, state, zip, birth_date,
                       src_file, line_no))
FROM customer_file GROUP BY customer_id HAVING count(*) >= 2 OR customer_id IS NULL
UNION ALL
SELECT 'order_file', order_id, count(*), count(DISTINCT (order_id, customer_id, src_file, line_no))
FROM order_file GROUP BY order_id HAVING count(*) >= 2 OR order_id IS NULL"""

ORPHAN_KEYS = with_state("""
SELECT 'order.customer' AS relation, customer_id AS id, count(*) AS rows FROM order_file
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
UNION ALL
SELECT 'unit.order', order_id, count(*) FROM order_unit_file
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM orders) GROUP BY order_id
UNION ALL
SELECT 'unit.product', product_id, count(*) FROM order_unit_file
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM products) GROUP BY product_id""")


def _long(c: str, n: int) -> str:
    return f"(NOT {_empty(c)} AND length({c}) > {n})"


COLUMN_RULE_BREAKS = f"""
SELECT 'product_file' AS source, src_file, line_no, rule FROM (
  SELECT src_file, line_no, unnest(list_filter([
    CASE WHEN product_id IS NULL THEN 'key_missing' END,
    CASE WHEN {_long('app', 200)} THEN 'app_length' END,
    CASE WHEN NOT {_PRICE_OK} THEN 'price_format' END,
    CASE WHEN {_PRICE_OK} AND {_PRICE} > 99.99 THEN 'price_range' END], lambda x: x IS NOT NULL)) AS rule
  FROM product_file)
UNION ALL
SELECT 'customer_file', src_file, line_no, rule FROM (
  SELECT src_file, line_no, unnest(list_filter([
    CASE WHEN customer_id IS NULL THEN 'key_missing' END,
    CASE WHEN {_long('first_name', 200)} THEN 'first_name_length' END,
    CASE WHEN {_long('last_name', 200)} THEN 'last_name_length' END,
    CASE WHEN {_long('email', 100)} THEN 'email_length' END,
    CASE WHEN {_long('address', 1000)} THEN 'address_length' END,
    CASE WHEN {_long('city', 100)} THEN 'city_length' END,
    CASE WHEN {_long('state', 100)} THEN 'state_length' END,
    CASE WHEN NOT {_ZIP_OK} THEN 'zip_format' END,
    CASE WHEN NOT {_DATE_OK} THEN 'birth_date_format' END], lambda x: x IS NOT NULL)) AS rule
  FROM customer_file)"""

# --- reports ---

PRODUCT_BUYER_LISTS = with_state("""
, names AS (
  SELECT DISTINCT l.product_id, c.last_name, c.first_name
  FROM lines l JOIN orders o USING (order_id) JOIN customers c ON c.customer_id = o.customer_id
  WHERE c.first_name IS NOT NULL AND c.last_name IS NOT NULL),
ranked AS (
  SELECT product_id, first_name || ' ' || last_name AS text,
         min(row_number) AS pos FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY last_name, first_name) AS row_number
    FROM names) GROUP BY product_id, text)
SELECT p.app, p.product_id, b.customers
FROM products p LEFT JOIN (
  SELECT product_id, string_agg(text, ',' ORDER BY pos) AS customers FROM ranked GROUP BY product_id) b
USING (product_id)""").replace("WITH \n", "WITH ", 1)

APPS_PER_CUSTOMER_NAME = with_state("""
SELECT c.last_name, c.first_name,
       string_agg(DISTINCT p.app, ',' ORDER BY p.app) FILTER (WHERE p.app IS NOT NULL) AS apps
FROM customers c LEFT JOIN orders o ON o.customer_id = c.customer_id
LEFT JOIN lines l ON l.order_id = o.order_id LEFT JOIN products p ON p.product_id = l.product_id
GROUP BY c.last_name, c.first_name""")

CUSTOMER_DIRECTORY = with_state("""
SELECT c.last_name, c.first_name, c.email, c.address, z.city, z.state, c.zip
FROM customers c JOIN zips z ON c.zip = z.zip""")

CUSTOMER_TO_PRODUCT_PATHS = with_state("""
SELECT c.customer_id, c.last_name, c.first_name, o.order_id, l.product_id, l.quantity, p.app
FROM customers c LEFT JOIN orders o ON o.customer_id = c.customer_id
LEFT JOIN lines l ON l.order_id = o.order_id LEFT JOIN products p ON p.product_id = l.product_id""")

PRODUCT_TO_BUYER_PATHS = with_state("""
SELECT p.product_id, p.app, l.order_id, l.quantity, o.customer_id, c.first_name, c.last_name
FROM products p LEFT JOIN lines l ON l.product_id = p.product_id
LEFT JOIN orders o ON o.order_id = l.order_id LEFT JOIN customers c ON c.customer_id = o.customer_id""")

LINE_DETAIL = with_state("""
SELECT c.customer_id, c.first_name, c.last_name, l.order_id, t.total_price, l.quantity, p.app
FROM lines l JOIN totalled t ON t.order_id = l.order_id JOIN customers c ON c.customer_id = t.customer_id
JOIN products p ON p.product_id = l.product_id""")

PRICED_LINES = with_state("SELECT order_id, product_id, quantity, unit_price, total_price FROM priced")

PER_ORDER_LINE_SUMS = with_state("""
SELECT order_id, CAST(sum(total_price) AS DECIMAL(18,2)) AS total, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS units
FROM priced GROUP BY order_id""")

LINES_WITHOUT_PRICE = with_state("""
SELECT l.order_id, l.product_id, p.app, l.quantity
FROM lines l JOIN products p USING (product_id) WHERE p.price IS NULL""")

ORDER_TOTALS_AFTER_PRICING = with_state("SELECT order_id, customer_id, total_price FROM totalled")

_ITEMS = """
items AS (
  SELECT l.order_id,
         to_json(list({'Quantity': l.quantity, 'Application': p.app} ORDER BY l.product_id)) AS items_json
  FROM lines l LEFT JOIN products p USING (product_id) GROUP BY l.order_id)"""

ORDER_ITEMS_JSON = with_state(f""", {_ITEMS}
SELECT o.order_id, i.items_json FROM orders o LEFT JOIN items i USING (order_id)""")


def _money_text(c: str) -> str:
    return f"CASE WHEN {c} IS NULL THEN 'null' ELSE CAST(CAST({c} AS DECIMAL(18,2)) AS VARCHAR) END"


CUSTOMER_JSON_DOCUMENTS = with_state(f""", {_ITEMS},
order_docs AS (
  SELECT t.customer_id,
         string_agg('{{"Order ID":' || t.order_id || ',"Order Total":' || {_money_text('t.total_price')}
                    || ',"Items":' || coalesce(i.items_json, 'null') || '}}', ',' ORDER BY t.order_id) AS docs
  FROM totalled t LEFT JOIN items i USING (order_id)
  WHERE t.customer_id IS NOT NULL GROUP BY t.customer_id)
SELECT c.customer_id,
       '{{"Customer ID":' || c.customer_id || ',"First Name":' || coalesce(to_json(c.first_name)::VARCHAR, 'null')
       || ',"Last Name":' || coalesce(to_json(c.last_name)::VARCHAR, 'null')
       || ',"Orders":' || coalesce('[' || d.docs || ']', 'null') || '}}' AS document
FROM customers c LEFT JOIN order_docs d USING (customer_id)""")

PRODUCTS_NAMED_LIKE_FIRST = with_state("""
SELECT product_id, app, price FROM products
WHERE app = (SELECT app FROM products ORDER BY product_id LIMIT 1)""")

PRODUCTS_PREFIXED_LIKE_FIRST = with_state("""
SELECT product_id, app, price FROM products
WHERE app IS NOT NULL AND starts_with(app, (SELECT substr(app, 1, 3) FROM products ORDER BY product_id LIMIT 1))""")

_TOKENS = r"regexp_extract_all(lower(nfc_normalize({c})), '[\p{{L}}\p{{Nd}}]+')"

BUYER_WORD_INDEX = (PRODUCT_BUYER_LISTS.replace("SELECT p.app, p.product_id, b.customers", ", summary AS (SELECT p.app, p.product_id, b.customers", 1)
                    + f""")
SELECT token, product_id, count(*) AS occurrences FROM (
  SELECT product_id, unnest({_TOKENS.format(c='customers')}) AS token FROM summary WHERE customers IS NOT NULL)
GROUP BY token, product_id""")

_FIRST_CUSTOMER_TERMS = f"""
terms AS (
  SELECT DISTINCT unnest({_TOKENS.format(c='w')}) AS token FROM (
    SELECT unnest([first_name, last_name]) AS w FROM (
      SELECT first_name, last_name FROM customers ORDER BY customer_id LIMIT 1)) WHERE w IS NOT NULL)"""

_MATCHES = BUYER_WORD_INDEX.replace("SELECT token, product_id, count(*) AS occurrences FROM (", ", idx AS (SELECT token, product_id, count(*) AS occurrences FROM (", 1)

BUYER_SEARCH_ANY = _MATCHES + f"""), {_FIRST_CUSTOMER_TERMS}
SELECT product_id, CAST(count(DISTINCT token) AS INTEGER) AS matched FROM idx JOIN terms USING (token)
GROUP BY product_id"""

BUYER_SEARCH_ALL = _MATCHES + f"""), {_FIRST_CUSTOMER_TERMS}
SELECT product_id FROM idx JOIN terms USING (token) GROUP BY product_id
HAVING count(DISTINCT token) = (SELECT count(*) FROM terms)"""

COMPANIONS_BY_SHARED_ORDERS = with_state("""
, pairs AS (SELECT l.product_id, m.product_id AS companion_id, count(*) AS orders
            FROM lines l JOIN lines m ON l.order_id = m.order_id AND l.product_id <> m.product_id
            GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, companion_id) AS INTEGER)
       AS rank, companion_id, orders
FROM pairs QUALIFY rank <= 10""")

APPS_TO_OFFER = with_state("""
, pairs AS (SELECT l.product_id, m.product_id AS companion_id, count(*) AS orders
            FROM lines l JOIN lines m ON l.order_id = m.order_id AND l.product_id <> m.product_id
            GROUP BY ALL)
, best AS (FROM pairs QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY orders DESC, companion_id) <= 10)
, has AS (SELECT DISTINCT o.customer_id, l.product_id FROM lines l JOIN orders o ON o.order_id = l.order_id
          WHERE o.customer_id IS NOT NULL)
, scored AS (SELECT h.customer_id, b.companion_id, CAST(sum(b.orders) AS BIGINT) AS score
             FROM has h JOIN best b ON b.product_id = h.product_id
             WHERE (h.customer_id, b.companion_id) NOT IN (SELECT (customer_id, product_id) FROM has) GROUP BY ALL)
SELECT customer_id, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, companion_id) AS INTEGER) AS rank,
       companion_id AS product_id, p.app, score
FROM scored LEFT JOIN products p ON p.product_id = companion_id QUALIFY rank <= 5""")

SALES_PER_PLACE = with_state("""
, placed AS (SELECT z.state, z.city, z.zip, t.customer_id, t.total_price
             FROM totalled t LEFT JOIN customers c ON c.customer_id = t.customer_id LEFT JOIN zips z ON z.zip = c.zip)
SELECT CASE grouping(state, city, zip) WHEN 0 THEN 'zip' WHEN 1 THEN 'city' WHEN 3 THEN 'state' ELSE 'all' END AS level,
       state, city, zip, count(*) AS orders, count(DISTINCT customer_id) AS customers,
       CAST(coalesce(sum(total_price), 0) AS DECIMAL(18,2)) AS revenue
FROM placed GROUP BY ROLLUP (state, city, zip)""")
