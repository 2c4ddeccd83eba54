-- Per product: its images, those with renditions of each kind, and the share with both thumbnails.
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
), known AS (
    SELECT DISTINCT l.prodid, r.value AS imageid
    FROM content_links l
    JOIN digital_content d ON d.contentguid = l.contentguid AND d.mediatypeid = 15
    JOIN resolved r ON r.contentguid = d.contentguid AND r.metaatrid = 8
    WHERE l.prodid IS NOT NULL AND r.value IS NOT NULL
), images AS (
    SELECT k.prodid, k.imageid, count(r.width) > 0 AS widest,
           count(*) FILTER (r.width = 200) > 0 AS small, count(*) FILTER (r.width = 75) > 0 AS tiny
    FROM known k
    LEFT JOIN renditions r ON r.prodid = k.prodid AND r.imageid = k.imageid
    GROUP BY k.prodid, k.imageid
)
SELECT prodid, count(*) AS images,
       count(*) FILTER (widest) AS with_widest, count(*) FILTER (NOT widest) AS without_widest,
       count(*) FILTER (small) AS with_200, count(*) FILTER (NOT small) AS without_200,
       count(*) FILTER (tiny) AS with_75, count(*) FILTER (NOT tiny) AS without_75,
       count(*) FILTER (small AND tiny) AS in_gallery, count(*) FILTER (small AND tiny) / count(*) AS gallery_share
FROM images
GROUP BY prodid
