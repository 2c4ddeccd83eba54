-- Specification values that are one number with a unit, converted to common units.
WITH units(written, unit, factor) AS (
  VALUES ('in', 'cm', 2.54::DOUBLE), ('mm', 'cm', 0.1), ('cm', 'cm', 1), ('oz', 'kg', 0.028349523125), ('lbs', 'kg', 0.45359237),
    ('kg', 'kg', 1), ('GHz', 'MHz', 1000), ('MHz', 'MHz', 1), ('Watt', 'W', 1), ('W', 'W', 1), ('V', 'V', 1), ('Wh', 'Wh', 1),
    ('h', 'h', 1), ('GB', 'GB', 1), ('dB', 'dB', 1)
), lines AS (
  SELECT m.prodid, h.text AS name, b.text AS value
  FROM main_specs m JOIN main_vocab h ON m.hdrid = h.id JOIN main_vocab b ON m.bodyid = b.id
  UNION
  SELECT e.prodid, h.text, b.text
  FROM ext_specs e JOIN ext_vocab s ON e.sectid = s.id JOIN ext_vocab h ON e.hdrid = h.id JOIN ext_vocab b ON e.bodyid = b.id
)
SELECT prodid, name, value, regexp_extract(value, '[0-9.]+')::DOUBLE * factor AS amount, unit
FROM lines JOIN units ON regexp_full_match(value, ' *[0-9]+([.][0-9]+)? *' || written || ' *')
WHERE prodid IS NOT NULL AND name IS NOT NULL
