SELECT * FROM @incremental_view_facts
