-- Downloaded files whose path no manifest row expects.
WITH manifest AS (
    SELECT DISTINCT 'file:/srv/connector/digitalcontent/'
           || CASE mediatypeid WHEN 4 THEN 'MARKETING_TEXT' WHEN 5 THEN 'KEY_SELLING_POINTS'
                               WHEN 10 THEN 'WHATS_IN_THE_BOX' WHEN 14 THEN 'PRODUCT_FEATURES' END
           || '/' || contentguid || '.xml' AS path
    FROM digital_content
    WHERE mediatypeid IN (4, 5, 10, 14) AND contentguid IS NOT NULL
)
SELECT f.path, f.modification_time, f.length
FROM content_files f
WHERE NOT EXISTS (SELECT 1 FROM manifest m WHERE m.path = f.path)
