-- One header per demo with the fingerprint of the file named like it (smallest path).
-- CRC-32 (zlib) is computed bit by bit with list_reduce: each byte, then seven zero steps.
WITH named AS (
  SELECT regexp_extract(path, '[^/]*$') AS demo_name, arg_min(content, path) AS content FROM demo_files GROUP BY 1
), crc_bytes AS (
  SELECT *, flatten(list_transform(list_transform(range(octet_length(content)), lambda i: ('0x' || substr(hex(content), 2 * i + 1, 2))::BIGINT), lambda x: [x, 0, 0, 0, 0, 0, 0, 0])) AS bits FROM named
), crc AS (
  SELECT * EXCLUDE (bits), printf('%08x', xor(list_reduce(bits, lambda s, x: xor(xor(s, x) >> 1, (xor(s, x) & 1) * 3988292384),
         4294967295::BIGINT), 4294967295::BIGINT)) AS match_id FROM crc_bytes
), h AS (
  SELECT DISTINCT * FROM match_headers
)
SELECT c.match_id, h.* FROM h LEFT JOIN crc c USING (demo_name)
