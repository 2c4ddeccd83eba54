-- Products per specification name and value, over main and extended specifications.
SELECT name, value, count(DISTINCT prodid) AS products
FROM (
  SELECT m.prodid, h.text AS name, b.text AS value
  FROM main_specs m JOIN main_vocab h ON m.hdrid = h.id JOIN main_vocab b ON m.bodyid = b.id
  UNION ALL
  SELECT e.prodid, h.text, b.text
  FROM ext_specs e JOIN ext_vocab s ON e.sectid = s.id JOIN ext_vocab h ON e.hdrid = h.id JOIN ext_vocab b ON e.bodyid = b.id
)
WHERE prodid IS NOT NULL AND name IS NOT NULL AND value IS NOT NULL
GROUP BY name, value
