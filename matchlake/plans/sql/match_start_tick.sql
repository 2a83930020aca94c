-- First start-marker tick per demo.
SELECT demo_name, min(tick) AS start_tick FROM game_events
WHERE event_name = 'round_announce_match_start' AND tick IS NOT NULL GROUP BY demo_name
