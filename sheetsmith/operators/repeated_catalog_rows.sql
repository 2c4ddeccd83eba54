-- Per table: rows, distinct rows, rows present more than once and their extra copies.
WITH copies AS (
    SELECT 'digital_content' AS tbl, count(*) AS n FROM digital_content GROUP BY contentguid, mediatypeid, url
    UNION ALL
    SELECT 'content_links' AS tbl, count(*) AS n FROM content_links GROUP BY prodid, contentguid
    UNION ALL
    SELECT 'content_meta' AS tbl, count(*) AS n FROM content_meta GROUP BY contentguid, metaatrid, metavalueid
    UNION ALL
    SELECT 'main_specs' AS tbl, count(*) AS n FROM main_specs GROUP BY prodid, hdrid, bodyid, displayorder
    UNION ALL
    SELECT 'ext_specs' AS tbl, count(*) AS n FROM ext_specs GROUP BY prodid, sectid, hdrid, bodyid
)
SELECT tbl AS "table", sum(n) AS rows, count(*) AS distinct_rows,
       count(*) FILTER (WHERE n > 1) AS repeated_rows,
       coalesce(sum(n - 1) FILTER (WHERE n > 1), 0)::BIGINT AS extra_copies
FROM copies
GROUP BY tbl
