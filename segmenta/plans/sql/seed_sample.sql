-- The reproducible ten-percent sample: MD5 of '1:' and the business id, first eight hex digits below 0.1 * 2^32.
SELECT line_id, business_id, rating, popularity, h
FROM (SELECT line_id, business_id, rating, popularity, md5('1:' || business_id) AS h FROM {{valid_points}})
WHERE CAST('0x' || substr(h, 1, 8) AS UBIGINT) / 4294967296.0 < 0.1
