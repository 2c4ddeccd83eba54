-- Extended specification lines with section, header and body ids replaced by their texts.
SELECT e.prodid, s.text AS head, h.text AS name, b.text AS lines
FROM ext_specs e
JOIN ext_vocab s ON e.sectid = s.id
JOIN ext_vocab h ON e.hdrid = h.id
JOIN ext_vocab b ON e.bodyid = b.id
