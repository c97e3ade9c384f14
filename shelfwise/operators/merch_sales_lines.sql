-- Per live-or-not period sales line: merchandise measures, discount rate and decile.
WITH orders AS (
  SELECT * FROM sales_orders
  WHERE order_date BETWEEN DATE '$period_start' AND DATE '$as_of'
  QUALIFY row_number() OVER (PARTITION BY id) = 1
),
lines AS (
  SELECT o.order_id, o.order_date, o.state, l.*,
         o.state IN ('done', 'processing') AS is_live,
         (o.state IN ('done', 'processing') AND l.line_type = 'sale'
          AND (l.product_code IS NULL OR NOT contains(l.product_code, 'SHIPPING'))) AS is_goods_sale
  FROM orders o, unnest(o.lines) AS t(l)
),
m AS (
  SELECT order_id, id AS line_id, order_date, product_code,
         CAST(CASE WHEN is_live AND line_type = 'sale' THEN quantity * list_price ELSE 0 END AS DECIMAL(28,4)) AS gross_sales,
         CAST(CASE WHEN is_goods_sale THEN quantity * list_price ELSE 0 END AS DECIMAL(28,4)) AS product_sales,
         CAST(CASE WHEN is_goods_sale THEN quantity ELSE 0 END AS DECIMAL(18,4)) AS units,
         CAST(CASE WHEN is_goods_sale THEN cost_price_cpny_ccy_cache ELSE 0 END AS DECIMAL(18,4)) AS cogs,
         CAST(CASE WHEN is_goods_sale THEN (list_price - unit_price) * quantity ELSE 0 END AS DECIMAL(28,4)) AS markdown,
         CAST(CASE WHEN is_goods_sale THEN
                CASE WHEN list_price <> 0 THEN round(CAST(list_price - unit_price AS DECIMAL(38,18)) / list_price, 4) END
              ELSE 0 END AS DECIMAL(18,4)) AS discount_rate,
         CAST(CASE WHEN is_live THEN gross_profit_cpny_ccy_cache ELSE 0 END AS DECIMAL(18,4)) AS profit,
         cost_price_cpny_ccy_cache = 0 AS zero_cost
  FROM lines
)
SELECT *,
  CASE WHEN discount_rate IS NULL THEN NULL
       WHEN CAST(round(discount_rate * 100) AS INTEGER) NOT BETWEEN 0 AND 100 THEN NULL
       WHEN CAST(round(discount_rate * 100) AS INTEGER) = 100 THEN '90% - 100%'
       ELSE CAST(10 * (CAST(round(discount_rate * 100) AS INTEGER) // 10) AS BIGINT) || '% - '
            || CAST(10 * (CAST(round(discount_rate * 100) AS INTEGER) // 10) + 10 AS BIGINT) || '%' END AS discount_decile
FROM m
