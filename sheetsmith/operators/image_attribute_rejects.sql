-- Resolved width, height and weight values that are not 32-bit integer texts.
SELECT DISTINCT m.contentguid, m.metaatrid, v.metavaluename AS value
FROM content_meta m
JOIN meta_values v ON m.metavalueid = v.metavalueid
WHERE m.metaatrid IN (3, 4, 7)
  AND TRY_CAST(regexp_extract(v.metavaluename, '^[ \t\n\r]*([+-]?[0-9]+)[ \t\n\r]*$', 1) AS INTEGER) IS NULL
