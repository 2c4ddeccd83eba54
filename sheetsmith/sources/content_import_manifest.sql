-- The distinct snippet files to import with their expected download paths.
SELECT DISTINCT contentguid, mediatypeid,
       'file:/srv/connector/digitalcontent/'
       || CASE mediatypeid WHEN 4 THEN 'MARKETING_TEXT' WHEN 5 THEN 'KEY_SELLING_POINTS'
                           WHEN 10 THEN 'WHATS_IN_THE_BOX' WHEN 14 THEN 'PRODUCT_FEATURES' END
       || '/' || contentguid || '.xml' AS path
FROM digital_content
WHERE mediatypeid IN (4, 5, 10, 14)
