-- Distinct names per player, sorted by code point.
SELECT steamid, list_sort(list_distinct(list(name))) AS names,
  CAST(len(list_distinct(list(name))) AS INTEGER) AS n_names, count(DISTINCT demo_name)::BIGINT AS demos
FROM players WHERE steamid <> 0 GROUP BY steamid
