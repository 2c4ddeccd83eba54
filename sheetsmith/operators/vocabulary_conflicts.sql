-- Vocabulary ids holding more than one distinct text (NULL counted as a text).
WITH per_text AS (
    SELECT 'meta_values' AS vocabulary, metavalueid AS id, metavaluename AS text, count(*) AS n
    FROM meta_values WHERE metavalueid IS NOT NULL GROUP BY metavalueid, metavaluename
    UNION ALL
    SELECT 'main_vocab', id, text, count(*) FROM main_vocab WHERE id IS NOT NULL GROUP BY id, text
    UNION ALL
    SELECT 'ext_vocab', id, text, count(*) FROM ext_vocab WHERE id IS NOT NULL GROUP BY id, text
)
SELECT vocabulary, id, count(*) AS texts, sum(n) AS rows
FROM per_text
GROUP BY vocabulary, id
HAVING count(*) >= 2
