-- Fingerprints shared by two or more .dem files, with byte-exact distinct contents.
-- CRC-32 (zlib) is computed bit by bit with list_reduce: each byte, then seven zero steps.
WITH dem AS (SELECT * FROM demo_files WHERE suffix(path, '.dem')), crc_bytes AS (
  SELECT *, flatten(list_transform(list_transform(range(octet_length(content)), lambda i: ('0x' || substr(hex(content), 2 * i + 1, 2))::BIGINT), lambda x: [x, 0, 0, 0, 0, 0, 0, 0])) AS bits FROM dem
), crc AS (
  SELECT * EXCLUDE (bits), printf('%08x', xor(list_reduce(bits, lambda s, x: xor(xor(s, x) >> 1, (xor(s, x) & 1) * 3988292384),
         4294967295::BIGINT), 4294967295::BIGINT)) AS match_id FROM crc_bytes
)
SELECT match_id, count(*)::BIGINT AS n_files, count(DISTINCT content)::BIGINT AS n_contents,
  count(DISTINCT content) > 1 AS collision, list_sort(list(path)) AS paths
FROM crc GROUP BY match_id HAVING count(*) >= 2
