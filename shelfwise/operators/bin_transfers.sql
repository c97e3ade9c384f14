-- Same-warehouse moves: open ones planned in the period, done ones effective in the period.
SELECT id, product_id, product_code, product_name, state, quantity, planned_date, effective_date,
       from_warehouse_name, from_location_name, to_location_name, create_user_name
FROM inventory_moves
WHERE from_warehouse = to_warehouse
  AND NOT contains(from_location_name, 'input zone') AND NOT contains(to_location_name, 'output zone')
  AND ((state = 'assigned' AND effective_date IS NULL
        AND planned_date BETWEEN DATE '$period_start' AND DATE '$as_of')
       OR (state = 'done' AND effective_date BETWEEN DATE '$period_start' AND DATE '$as_of'))
QUALIFY row_number() OVER (PARTITION BY id) = 1
