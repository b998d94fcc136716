SELECT row_number() OVER (ORDER BY view_id)::INT AS place, * FROM @view_star_join QUALIFY place <= 10
