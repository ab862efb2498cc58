SELECT price_unit_id, reference_id, coalesce(reference_id[:5], '?') AS cat_prod_id FROM price_unit
