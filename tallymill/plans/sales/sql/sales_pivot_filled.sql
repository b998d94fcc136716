SELECT sale_date, coalesce(COLUMNS(* EXCLUDE sale_date), 0) FROM @sales_pivot
