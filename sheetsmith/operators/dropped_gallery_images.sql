-- Product images with renditions that lack a 75 or a 200 pixel rendition.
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
), widest AS (
    SELECT r.* FROM renditions r
    JOIN (SELECT prodid, imageid, max(width) AS mw FROM renditions GROUP BY prodid, imageid) m
      ON r.prodid = m.prodid AND r.imageid = m.imageid AND r.width = m.mw
), thumbnails AS (
    SELECT w.prodid, w.imageid, w.weight, w.url AS "full", w.width AS w, w.height AS h,
           s.url AS s200, p.url AS p75
    FROM widest w
    JOIN renditions s ON s.prodid = w.prodid AND s.imageid = w.imageid AND s.width = 200
    JOIN renditions p ON p.prodid = w.prodid AND p.imageid = w.imageid AND p.width = 75
)
SELECT prodid, imageid, bool_or(width = 75) AS has_75, bool_or(width = 200) AS has_200
FROM renditions r
WHERE NOT EXISTS (SELECT 1 FROM thumbnails t WHERE t.prodid = r.prodid AND t.imageid = r.imageid)
GROUP BY prodid, imageid
HAVING NOT coalesce(bool_or(width = 75) AND bool_or(width = 200), false)
