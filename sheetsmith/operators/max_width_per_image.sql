-- The largest rendition width of each image of each product.
WITH resolved AS (
    SELECT m.contentguid, m.metaatrid, v.metavaluename AS value,
           TRY_CAST(regexp_extract(v.metavaluename, '^[ \t\n\r]*([+-]?[0-9]+)[ \t\n\r]*$', 1) AS INTEGER) AS n
    FROM content_meta m
    JOIN meta_values v ON m.metavalueid = v.metavalueid
    WHERE m.metaatrid IN (3, 4, 7, 8)
), wide AS (
    SELECT w.contentguid, w.n AS width, h.n AS height, g.n AS weight, i.value AS imageid
    FROM resolved w
    JOIN resolved h ON h.contentguid = w.contentguid AND h.metaatrid = 4 AND h.n IS NOT NULL
    JOIN resolved g ON g.contentguid = w.contentguid AND g.metaatrid = 7 AND g.n IS NOT NULL
    JOIN resolved i ON i.contentguid = w.contentguid AND i.metaatrid = 8
    WHERE w.metaatrid = 3 AND w.n IS NOT NULL
), renditions AS (
    SELECT l.prodid, d.contentguid, d.url, p.width, p.height, p.weight, p.imageid
    FROM content_links l
    JOIN digital_content d ON d.contentguid = l.contentguid AND d.mediatypeid = 15
    JOIN wide p ON p.contentguid = d.contentguid
)
SELECT prodid, imageid, max(width) AS max_width FROM renditions GROUP BY prodid, imageid
