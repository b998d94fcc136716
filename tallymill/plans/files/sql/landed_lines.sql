-- Each distinct arrival with its lines as lists of fields; an empty line is an empty list.
-- Cut at the quotes, every other piece of a file lies outside them. Only there are commas and line
-- ends turned into the separators chr(31) and chr(30).
WITH marked AS (
    SELECT DISTINCT
        arrival_id,
        object_key,
        landed_at,
        array_to_string(
            list_transform(
                string_split(regexp_replace(csv_text, '^\x{FEFF}', ''), '"'),
                lambda piece, n: CASE
                    WHEN n % 2 = 0 THEN piece
                    ELSE regexp_replace(replace(piece, ',', chr(31)), '\r?\n', chr(30), 'g')
                END
            ),
            '"'
        ) AS text
    FROM landed_files
)
SELECT
    arrival_id,
    object_key,
    landed_at,
    [
        [
            CASE WHEN starts_with(field, '"') THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN string_split(line, chr(31)) IF line <> ''
        ]
        FOR line IN string_split(regexp_replace(text, '\x1E$', ''), chr(30)) IF text <> ''
    ] AS lines
FROM marked
