WITH bundles AS (
    SELECT string_agg(DISTINCT catalogue_id, '+' ORDER BY catalogue_id) AS product_mix, count(*) AS lines,
           bool_and(upper(status_code) IS NOT DISTINCT FROM 'CNCLED') AS all_lost,
           bool_or(upper(status_code) IS NOT DISTINCT FROM 'CNCLED') AS any_lost
    FROM $live_lines JOIN $live_holdings USING (portfolio_product_id)
    WHERE bundle_id IS NOT NULL AND catalogue_id IS NOT NULL
    GROUP BY bundle_id
)
SELECT product_mix, count(*) AS bundle_count, sum(lines)::BIGINT AS line_count,
       count(*) FILTER (all_lost) AS fully_cancelled,
       count(*) FILTER (any_lost AND NOT all_lost) AS partly_cancelled
FROM bundles
GROUP BY product_mix
