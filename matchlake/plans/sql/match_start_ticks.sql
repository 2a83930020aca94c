-- First start-marker tick and number of distinct markers per demo.
SELECT demo_name, min(tick) AS start_tick, count(DISTINCT seq)::BIGINT AS n_markers
FROM game_events WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL
GROUP BY demo_name
