-- Each distinct arrival as a header and records, without empty lines.
SELECT arrival_id, object_key, landed_at, coalesce(filled[1], []) AS header, filled[2:] AS records
FROM (SELECT *, [line FOR line IN lines IF len(line) > 0] AS filled FROM @landed_lines)
