-- Each product's main specification items ordered by display order, name and text, NULLs last.
SELECT m.prodid,
       list({'name': h.text, 'lines': b.text}
            ORDER BY m.displayorder ASC NULLS LAST, h.text ASC NULLS LAST, b.text ASC NULLS LAST) AS items
FROM main_specs m
JOIN main_vocab h ON m.hdrid = h.id
JOIN main_vocab b ON m.bodyid = b.id
GROUP BY m.prodid
