-- The move table: each move id once with its columns as stored.
SELECT DISTINCT id, product_id, product_code, product_name, state, shipment_type, quantity, quantity_in_default_uom,
       planned_date, effective_date, from_warehouse, to_warehouse, from_warehouse_name, from_location_name,
       to_location_name, from_location_type, to_location_type, create_user_name
FROM inventory_moves
