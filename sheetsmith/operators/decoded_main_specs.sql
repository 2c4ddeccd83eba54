-- Main specification lines with header and body ids replaced by their vocabulary texts.
SELECT m.prodid, m.displayorder, h.text AS name, b.text AS lines
FROM main_specs m
JOIN main_vocab h ON m.hdrid = h.id
JOIN main_vocab b ON m.bodyid = b.id
