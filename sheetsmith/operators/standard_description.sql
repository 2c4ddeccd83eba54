-- Standard description per product: the smallest non-NULL description (NULL when all are NULL).
SELECT prodid, min(description) AS description
FROM std_descriptions
GROUP BY prodid
