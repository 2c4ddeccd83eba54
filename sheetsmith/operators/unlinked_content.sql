-- Stored snippets that no product links to.
SELECT c.contentguid, c.mediatypeid
FROM content_store c
WHERE NOT EXISTS (SELECT 1 FROM content_links l WHERE l.contentguid = c.contentguid)
