-- Stored snippets attached to the products linking them, repeated links kept.
SELECT l.prodid, c.contentguid, c.mediatypeid
FROM content_links l
JOIN content_store c ON c.contentguid = l.contentguid
