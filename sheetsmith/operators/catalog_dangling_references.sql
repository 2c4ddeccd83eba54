-- Non-NULL ids that reference no target row, per source column, with the rows holding them.
WITH refs AS (
    SELECT 'content_links.contentguid' AS source, contentguid AS id FROM content_links
    WHERE contentguid NOT IN (SELECT contentguid FROM digital_content WHERE contentguid IS NOT NULL)
    UNION ALL
    SELECT 'content_meta.contentguid', contentguid FROM content_meta
    WHERE contentguid NOT IN (SELECT contentguid FROM digital_content WHERE contentguid IS NOT NULL)
    UNION ALL
    SELECT 'content_meta.metavalueid', metavalueid FROM content_meta
    WHERE metavalueid NOT IN (SELECT metavalueid FROM meta_values WHERE metavalueid IS NOT NULL)
    UNION ALL
    SELECT 'main_specs.hdrid', hdrid FROM main_specs
    WHERE hdrid NOT IN (SELECT id FROM main_vocab WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'main_specs.bodyid', bodyid FROM main_specs
    WHERE bodyid NOT IN (SELECT id FROM main_vocab WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'ext_specs.sectid', sectid FROM ext_specs
    WHERE sectid NOT IN (SELECT id FROM ext_vocab WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'ext_specs.hdrid', hdrid FROM ext_specs
    WHERE hdrid NOT IN (SELECT id FROM ext_vocab WHERE id IS NOT NULL)
    UNION ALL
    SELECT 'ext_specs.bodyid', bodyid FROM ext_specs
    WHERE bodyid NOT IN (SELECT id FROM ext_vocab WHERE id IS NOT NULL)
)
SELECT source, id, count(*) AS rows
FROM refs
WHERE id IS NOT NULL
GROUP BY source, id
