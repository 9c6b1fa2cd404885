SELECT product_id, earlier.total_units_sold AS previous_units, later.total_units_sold,
    earlier.lifecycle_stage AS previous_stage, later.lifecycle_stage
FROM {{merge_product_analytics}} AS later LEFT JOIN {{refresh_product_analytics}} AS earlier USING (product_id)
WHERE later.lifecycle_stage IS DISTINCT FROM earlier.lifecycle_stage
