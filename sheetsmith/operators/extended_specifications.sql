-- Each product's extended specifications: one block per distinct section text, items ordered.
WITH decoded AS (
    SELECT e.prodid, s.text AS head, h.text AS name, b.text AS lines
    FROM ext_specs e
    JOIN ext_vocab s ON e.sectid = s.id
    JOIN ext_vocab h ON e.hdrid = h.id
    JOIN ext_vocab b ON e.bodyid = b.id
), blocks AS (
    SELECT prodid, head,
           list({'name': name, 'lines': lines} ORDER BY name ASC NULLS LAST, lines ASC NULLS LAST) AS items
    FROM decoded
    GROUP BY prodid, head
)
SELECT prodid, list({'head': head, 'items': items} ORDER BY head ASC NULLS LAST) AS blocks
FROM blocks
GROUP BY prodid
