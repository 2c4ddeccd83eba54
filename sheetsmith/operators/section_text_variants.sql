-- Extended vocabulary texts that differ only by letter case or surrounding white space.
SELECT lower(trim(text)) AS normalised,
       list_sort(list(DISTINCT text)) AS variants,
       count(DISTINCT id) AS ids
FROM ext_vocab
WHERE text IS NOT NULL
GROUP BY lower(trim(text))
HAVING count(DISTINCT text) >= 2
