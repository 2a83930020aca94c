-- Manifest of the .dem files: fingerprint, digest, size and the date slice of the path.
-- CRC-32 (zlib) is computed bit by bit with list_reduce: each byte, then seven zero steps.
WITH dem AS (SELECT * FROM demo_files WHERE suffix(path, '.dem')), crc_bytes AS (
  SELECT *, flatten(list_transform(list_transform(range(octet_length(content)), lambda i: ('0x' || substr(hex(content), 2 * i + 1, 2))::BIGINT), lambda x: [x, 0, 0, 0, 0, 0, 0, 0])) AS bits FROM dem
), crc AS (
  SELECT * EXCLUDE (bits), printf('%08x', xor(list_reduce(bits, lambda s, x: xor(xor(s, x) >> 1, (xor(s, x) & 1) * 3988292384),
         4294967295::BIGINT), 4294967295::BIGINT)) AS match_id FROM crc_bytes
), named AS (
  SELECT *, regexp_extract(path, '[^/]*$') AS file_name, path[-17:-8] AS raw FROM crc
)
SELECT path, file_name, CASE WHEN suffix(file_name, '.dem') THEN file_name[1:-5] ELSE file_name END AS stem,
  match_id, sha256(content) AS sha256, length, modification_time, raw AS match_date_raw,
  CASE WHEN regexp_full_match(raw, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(TRY_STRPTIME(raw, '%Y-%m-%d') AS DATE) END AS match_date
FROM named
