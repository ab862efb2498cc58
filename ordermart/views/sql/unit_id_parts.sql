SELECT price_unit_id, reference_id[:5] AS catalogue_part, reference_id[6:] AS variant_part FROM price_unit
