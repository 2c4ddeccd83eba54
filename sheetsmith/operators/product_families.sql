-- Families of products that share pictures, by following shared pictures from every product.
WITH RECURSIVE products AS (
  SELECT prodid FROM content_links UNION SELECT prodid FROM std_descriptions
  UNION SELECT prodid FROM main_specs UNION SELECT prodid FROM ext_specs
), shown AS (
  SELECT DISTINCT prodid, contentguid FROM content_links
  WHERE contentguid IN (SELECT contentguid FROM digital_content WHERE mediatypeid = 15 AND contentguid IS NOT NULL)
), pairs AS (
  SELECT DISTINCT a.prodid AS one, b.prodid AS other FROM shown a JOIN shown b USING (contentguid)
), reached AS (
  SELECT prodid, prodid AS other FROM products WHERE prodid IS NOT NULL
  UNION
  SELECT r.prodid, p.other FROM reached r JOIN pairs p ON r.other = p.one
)
SELECT prodid, min(other) AS family, count(*) AS products FROM reached WHERE other IS NOT NULL GROUP BY prodid
