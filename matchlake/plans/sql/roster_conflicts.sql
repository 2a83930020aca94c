-- Players listed more than once in one roster.
SELECT demo_name, steamid, count(*)::BIGINT AS entries, list_sort(list(user_id)) AS user_ids,
  list_sort(list_distinct(list(starting_side))) AS sides, list_sort(list_distinct(list(name))) AS names
FROM players WHERE steamid <> 0 GROUP BY demo_name, steamid HAVING count(*) >= 2
