WITH ${reports_so_far},
${sale_lines},
${week_lines},
${week_kpis},
tot AS (
  SELECT outlet_id, transaction_product_name AS product_name, coalesce(sum(revenue), 0) AS revenue,
         coalesce(sum(product_qty) FILTER (WHERE product_unit = 'кг'), 0) AS quantity,
         count(*) FILTER (WHERE product_unit = 'кг') AS weight_lines
  FROM wk WHERE transaction_product_name IS NOT NULL GROUP BY ALL
), top_rev AS (
  SELECT outlet_id, CAST(row_number() OVER (PARTITION BY outlet_id ORDER BY revenue DESC, product_name) AS INTEGER) AS rank,
         product_name, CAST(round_even(revenue, 2) AS DECIMAL(18,2)) AS revenue
  FROM tot QUALIFY rank <= 5
), top_qty AS (
  SELECT outlet_id, CAST(row_number() OVER (PARTITION BY outlet_id ORDER BY quantity DESC, product_name) AS INTEGER) AS rank,
         product_name, CAST(round_even(quantity, 3) AS DECIMAL(18,3)) AS quantity
  FROM tot WHERE weight_lines > 0 QUALIFY rank <= 5
),
rev_text AS (
  SELECT outlet_id, string_agg(rank || ' ' || replace(replace(replace(product_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
         || ' ' || CAST(revenue AS VARCHAR) || ' руб' || chr(10), '' ORDER BY rank) AS top_revenue
  FROM top_rev GROUP BY outlet_id
), qty_text AS (
  SELECT outlet_id, string_agg(rank || ' ' || replace(replace(replace(product_name, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')
         || ' ' || CAST(quantity AS VARCHAR) || ' кг' || chr(10), '' ORDER BY rank) AS top_quantity
  FROM top_qty GROUP BY outlet_id
), week_outlets AS (
  SELECT DISTINCT outlet_id FROM wk
), texts AS (
  SELECT w.outlet_id, coalesce(top_revenue, '') AS top_revenue, coalesce(top_quantity, '') AS top_quantity
  FROM week_outlets w LEFT JOIN rev_text USING (outlet_id) LEFT JOIN qty_text USING (outlet_id)
)
SELECT k.outlet_id,
  '<b>НЕДЕЛЬНАЯ СВОДКА</b>' || chr(10) || chr(10)
  || '💸 Выручка - <b>' || coalesce(CAST(k.reported_revenue AS VARCHAR), 'n/a') || ' руб</b> (откл. от расчет. <b>' || coalesce(CAST(k.revenue_deviation_pct AS VARCHAR), 'n/a') || '%)</b>' || chr(10) || chr(10)
  || '🧾 Средний чек - <b>' || coalesce(CAST(k.avg_receipt AS VARCHAR), 'n/a') || ' руб</b> (откл. от средненед. <b>' || coalesce(CAST(k.receipt_deviation_pct AS VARCHAR), 'n/a') || '%)</b>' || chr(10) || chr(10)
  || '👤 Количество клиентов - <b>' || coalesce(CAST(k.customers AS VARCHAR), 'n/a') || '</b>' || chr(10) || chr(10)
  || '🥇 <b>Топ 5 товаров по выручке</b>' || chr(10) || coalesce(t.top_revenue, '')
  || chr(10) || ' 🥇 <b>Топ 5 сыров по количеству</b>' || chr(10) || coalesce(t.top_quantity, '') AS caption
FROM kpis k LEFT JOIN texts t USING (outlet_id)
