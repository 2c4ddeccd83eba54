-- Each product's distinct downloads: data sheets, manuals, quick start guides, each by URL.
SELECT prodid,
       list({'name': CASE mediatypeid WHEN 11 THEN 'Product data sheet' WHEN 12 THEN 'User manual' ELSE 'Quick start guide' END,
             'url': url} ORDER BY mediatypeid, url) AS downloads
FROM (
  SELECT DISTINCT l.prodid, d.mediatypeid, d.url
  FROM content_links l JOIN digital_content d ON l.contentguid = d.contentguid
  WHERE d.mediatypeid IN (11, 12, 13) AND l.prodid IS NOT NULL AND d.url IS NOT NULL
)
GROUP BY prodid
