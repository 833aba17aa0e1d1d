WITH lines AS (
    SELECT page, source, place, line, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id AS page, source, string_split(text, chr(10)) AS parts FROM documents),
        unnest(parts) WITH ORDINALITY AS part(line, place)
),
hosts AS (
    SELECT source, count(*) AS total FROM documents GROUP BY source
),
boilerplate AS (
    SELECT lines.source, content
    FROM lines JOIN hosts ON lines.source IS NOT DISTINCT FROM hosts.source
    WHERE content <> ''
    GROUP BY lines.source, content, total
    HAVING count(DISTINCT page) >= 3 AND count(DISTINCT page) * 100 > total
),
cleaned AS (
    SELECT page,
        coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (WHERE boilerplate.content IS NULL), '') AS text,
        count(boilerplate.content) AS removed_lines
    FROM lines LEFT JOIN boilerplate
        ON lines.source IS NOT DISTINCT FROM boilerplate.source AND lines.content = boilerplate.content
    GROUP BY page
)
SELECT doc_id, source, cleaned.text, CAST(coalesce(removed_lines, 0) AS INTEGER) AS removed_lines
FROM documents LEFT JOIN cleaned ON doc_id = page
