-- Each line of the relation versions: its rows as a bag, and its ranks and accounts as sets.
SELECT version, order_id, order_line_id, count(*) AS row_count, bool_or(rownum = 1) AS wins,
       list_sort(list(row(*COLUMNS(* EXCLUDE (version))))) AS bag,
       list_sort(list(DISTINCT [rownum, rownum2])) AS ranks,
       list_sort(list(DISTINCT [account_number])) AS accounts
FROM versions
GROUP BY version, order_id, order_line_id
