-- Cleaned lines of the order_lines table, written for DuckDB: an independent
-- statement of what clean_sales computes (fill with exact medians and modes
-- over all raw rows, drop exact copies, parse dates and numbers, postal code
-- to text, then the twelve derived columns).
WITH raw AS (
  SELECT row_id, order_id, order_date, ship_date, ship_mode, customer_id, customer_name,
         segment, country, city, state, postal_code, region, product_id, category,
         sub_category, product_name,
         CASE WHEN isnan(sales) THEN NULL ELSE sales END AS sales,
         quantity, discount,
         CASE WHEN isnan(profit) THEN NULL ELSE profit END AS profit,
         ingested_at
  FROM order_lines
),
med AS (
  SELECT CAST(median(row_id) AS DOUBLE) AS row_id,
         CAST(median(postal_code) AS DOUBLE) AS postal_code,
         CAST(median(sales) AS DOUBLE) AS sales,
         CAST(median(quantity) AS DOUBLE) AS quantity,
         CAST(median(profit) AS DOUBLE) AS profit
  FROM raw
),
text_values AS (
  SELECT 'order_id' AS name, order_id AS value FROM raw
  UNION ALL SELECT 'order_date', order_date FROM raw
  UNION ALL SELECT 'ship_mode', ship_mode FROM raw
  UNION ALL SELECT 'customer_id', customer_id FROM raw
  UNION ALL SELECT 'customer_name', customer_name FROM raw
  UNION ALL SELECT 'segment', segment FROM raw
  UNION ALL SELECT 'country', country FROM raw
  UNION ALL SELECT 'city', city FROM raw
  UNION ALL SELECT 'state', state FROM raw
  UNION ALL SELECT 'region', region FROM raw
  UNION ALL SELECT 'product_id', product_id FROM raw
  UNION ALL SELECT 'category', category FROM raw
  UNION ALL SELECT 'sub_category', sub_category FROM raw
  UNION ALL SELECT 'product_name', product_name FROM raw
  UNION ALL SELECT 'discount', discount FROM raw
),
modes AS (
  SELECT name, value FROM (
    SELECT name, value,
           row_number() OVER (PARTITION BY name ORDER BY cnt DESC, value ASC) AS rn
    FROM (SELECT name, value, count(*) AS cnt FROM text_values
          WHERE value IS NOT NULL GROUP BY name, value) counted
  ) ranked WHERE rn = 1
),
filled AS (
  SELECT
    coalesce(row_id, CAST((SELECT row_id FROM med) AS BIGINT)) AS row_id,
    coalesce(order_id, (SELECT value FROM modes WHERE name = 'order_id')) AS order_id,
    coalesce(order_date, (SELECT value FROM modes WHERE name = 'order_date')) AS order_date,
    ship_date,
    coalesce(ship_mode, (SELECT value FROM modes WHERE name = 'ship_mode')) AS ship_mode,
    coalesce(customer_id, (SELECT value FROM modes WHERE name = 'customer_id')) AS customer_id,
    coalesce(customer_name, (SELECT value FROM modes WHERE name = 'customer_name')) AS customer_name,
    coalesce(segment, (SELECT value FROM modes WHERE name = 'segment')) AS segment,
    coalesce(country, (SELECT value FROM modes WHERE name = 'country')) AS country,
    coalesce(city, (SELECT value FROM modes WHERE name = 'city')) AS city,
    coalesce(state, (SELECT value FROM modes WHERE name = 'state')) AS state,
    coalesce(CAST(postal_code AS DOUBLE), (SELECT postal_code FROM med)) AS postal_code,
    coalesce(region, (SELECT value FROM modes WHERE name = 'region')) AS region,
    coalesce(product_id, (SELECT value FROM modes WHERE name = 'product_id')) AS product_id,
    coalesce(category, (SELECT value FROM modes WHERE name = 'category')) AS category,
    coalesce(sub_category, (SELECT value FROM modes WHERE name = 'sub_category')) AS sub_category,
    coalesce(product_name, (SELECT value FROM modes WHERE name = 'product_name')) AS product_name,
    coalesce(sales, (SELECT sales FROM med)) AS sales,
    coalesce(CAST(quantity AS DOUBLE), (SELECT quantity FROM med)) AS quantity,
    coalesce(discount, (SELECT value FROM modes WHERE name = 'discount')) AS discount,
    coalesce(profit, (SELECT profit FROM med)) AS profit,
    ingested_at
  FROM raw
),
deduped AS (SELECT DISTINCT * FROM filled),
parsed AS (
  SELECT
    row_id, order_id,
    CASE
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
        THEN CAST(try_strptime(order_date, '%Y-%m-%d') AS DATE)
      WHEN regexp_full_match(order_date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
        THEN CAST(try_strptime(order_date, '%Y-%m-%d %H:%M:%S') AS DATE)
      WHEN regexp_full_match(order_date, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
        THEN CAST(try_strptime(order_date, '%m/%d/%Y') AS DATE)
    END AS order_date,
    ship_date, ship_mode, customer_id, customer_name, segment, country, city, state,
    CASE WHEN postal_code = floor(postal_code) THEN CAST(CAST(postal_code AS BIGINT) AS VARCHAR)
         ELSE CAST(postal_code AS VARCHAR) END AS postal_code,
    region, product_id, category, sub_category, product_name,
    sales, quantity,
    CASE WHEN regexp_full_match(trim(discount, E' \t\n\r\x0B\x0C'),
                                '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(discount, E' \t\n\r\x0B\x0C') AS DOUBLE) END AS discount,
    profit, ingested_at
  FROM deduped
)
SELECT
  *,
  CAST(date_diff('day', order_date, CAST(timezone('UTC', ship_date) AS DATE)) AS INTEGER) AS shipping_days,
  sales AS revenue,
  CASE WHEN sales = 0 THEN 0.0 ELSE profit / sales * 100 END AS profit_margin,
  sales - profit AS cost,
  CASE WHEN discount > 0 THEN 1 ELSE 0 END AS has_discount,
  CAST(year(order_date) AS INTEGER) AS order_year,
  CAST(month(order_date) AS INTEGER) AS order_month,
  CAST(quarter(order_date) AS INTEGER) AS order_quarter,
  dayname(order_date) AS order_dayofweek,
  strftime(order_date, '%Y-%m') AS order_yearmonth,
  CASE WHEN quantity IS NULL OR quantity <= 0 THEN NULL
       WHEN quantity <= 2 THEN 'Small'
       WHEN quantity <= 5 THEN 'Medium'
       WHEN quantity <= 10 THEN 'Large'
       ELSE 'Bulk' END AS order_size,
  CASE WHEN profit > 0 THEN 'Profitable' WHEN profit = 0 THEN 'Break-Even' ELSE 'Loss' END
    AS profit_category
FROM parsed
