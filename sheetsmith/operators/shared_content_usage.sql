-- Content ids linked to at least two distinct products: distinct products and link rows.
SELECT contentguid, count(DISTINCT prodid) AS products, count(*) AS links
FROM content_links
WHERE contentguid IS NOT NULL
GROUP BY contentguid
HAVING count(DISTINCT prodid) >= 2
