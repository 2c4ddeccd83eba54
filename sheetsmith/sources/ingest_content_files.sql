-- Each manifest row with the file at exactly its expected path, or 'missing' / 'empty'.
WITH manifest AS (
    SELECT DISTINCT contentguid, mediatypeid,
           'file:/srv/connector/digitalcontent/'
           || CASE mediatypeid WHEN 4 THEN 'MARKETING_TEXT' WHEN 5 THEN 'KEY_SELLING_POINTS'
                               WHEN 10 THEN 'WHATS_IN_THE_BOX' WHEN 14 THEN 'PRODUCT_FEATURES' END
           || '/' || contentguid || '.xml' AS path
    FROM digital_content
    WHERE mediatypeid IN (4, 5, 10, 14)
)
SELECT m.contentguid, m.mediatypeid, m.path,
       CASE WHEN f.path IS NULL THEN 'missing' WHEN f.length = 0 THEN 'empty' ELSE 'found' END AS status,
       f.modification_time, f.length, f.content
FROM manifest m
LEFT JOIN content_files f ON f.path = m.path
