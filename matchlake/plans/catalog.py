"""Name -> job function for every job of the package, for command-line runs and tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from matchlake.plans import analytics, checks, exchange, ingest, players, report, stats, steps, typed_tables
from matchlake.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "kda_scoreboard": stats.kda_scoreboard,
    "match_start_ticks": stats.match_start_ticks,
    "death_events": stats.death_events,
    "hurt_events": stats.hurt_events,
    "damage_health": stats.damage_health,
    "damage_armor": stats.damage_armor,
    "weapon_kills": stats.weapon_kills,
    "weapon_deaths": stats.weapon_deaths,
    "weapon_kills_pivot": stats.weapon_kills_pivot,
    "weapon_deaths_pivot": stats.weapon_deaths_pivot,
    "kill_matrix": stats.kill_matrix,
    "head_to_head": stats.head_to_head,
    "damage_by_weapon": stats.damage_by_weapon,
    "hitgroup_profile": stats.hitgroup_profile,
    "half_scores": stats.half_scores,
    "round_outcomes": stats.round_outcomes,
    "round_win_streaks": stats.round_win_streaks,
    "event_types": stats.event_types,
    "select_event_type": stats.select_event_type,
    "unreadable_records": stats.unreadable_records,
    "damage_per_round": stats.damage_per_round,
    "player_career": analytics.player_career,
    "kd_leaderboard": analytics.kd_leaderboard,
    "player_name_history": analytics.player_name_history,
    "map_round_wins": analytics.map_round_wins,
    "weapon_by_map": analytics.weapon_by_map,
    "top_weapons_per_map": analytics.top_weapons_per_map,
    "grenade_heatmap": analytics.grenade_heatmap,
    "approx_players_per_map": analytics.approx_players_per_map,
    "approx_damage_quantiles": analytics.approx_damage_quantiles,
    "round_multi_kills": analytics.round_multi_kills,
    "opening_kills": analytics.opening_kills,
    "kill_timeline": analytics.kill_timeline,
    "match_summary": analytics.match_summary,
    "mvp_counts": analytics.mvp_counts,
    "grenade_usage": analytics.grenade_usage,
    "bomb_site_outcomes": analytics.bomb_site_outcomes,
    "daily_activity": analytics.daily_activity,
    "duplicate_demos": checks.duplicate_demos,
    "pending_demos": checks.pending_demos,
    "partial_downloads": checks.partial_downloads,
    "duplicate_records": checks.duplicate_records,
    "late_batches": checks.late_batches,
    "demo_coverage": checks.demo_coverage,
    "roster_conflicts": checks.roster_conflicts,
    "event_field_profile": checks.event_field_profile,
    "roster_ingest": ingest.roster_ingest,
    "header_ingest": ingest.header_ingest,
    "event_log_ingest": ingest.event_log_ingest,
    "demo_manifest": ingest.demo_manifest,
    "match_report": report.match_report,
    "report_json_export": report.report_json_export,
    "analyze_matches": report.analyze_matches,
    "incremental_demo_ingest": streaming.incremental_demo_ingest,
    "event_stream_ingest": streaming.event_stream_ingest,
    "live_scoreboard_stream": streaming.live_scoreboard_stream,
    "hourly_event_counts_stream": streaming.hourly_event_counts_stream,
    "player_communities": analytics.player_communities,
    "kill_rank": analytics.kill_rank,
    "csv_export": exchange.csv_export,
    "csv_catalog_scan": exchange.csv_catalog_scan,
    "demo_file_scan": steps.demo_file_scan,
    "incremental_ingest": steps.incremental_ingest,
    "event_table": steps.event_table,
    "roster_table": steps.roster_table,
    "header_table": steps.header_table,
    "csv_sink": steps.csv_sink,
    "split_by_event_type": steps.split_by_event_type,
    "report_json_sink": steps.report_json_sink,
    "drop_null_columns": steps.drop_null_columns,
    "drop_zero_columns": steps.drop_zero_columns,
    "stamp_match_id": steps.stamp_match_id,
    "prefix_columns": steps.prefix_columns,
    "project_sides": steps.project_sides,
    "after_warmup": steps.after_warmup,
    "exclude_nobody": steps.exclude_nobody,
    "headshot_events": steps.headshot_events,
    "same_side_events": steps.same_side_events,
    "fill_missing_counts": steps.fill_missing_counts,
    "attach_attacker_side": steps.attach_attacker_side,
    "attach_victim_side": steps.attach_victim_side,
    "kill_summary": steps.kill_summary,
    "death_summary": steps.death_summary,
    "roster_kills_deaths": steps.roster_kills_deaths,
    "roster_assists": steps.roster_assists,
    "match_start_tick": steps.match_start_tick,
    "gross_kills": steps.gross_kills,
    "headshot_kills": steps.headshot_kills,
    "team_kills": steps.team_kills,
    "deaths": steps.deaths,
    "headshot_deaths": steps.headshot_deaths,
    "assists": steps.assists,
    "score_first_half": steps.score_first_half,
    "score_second_half": steps.score_second_half,
    "match_map": steps.match_map,
    "round_halves": steps.round_halves,
    "match_fingerprint": steps.match_fingerprint,
    "match_date_from_name": steps.match_date_from_name,
    "net_kills": steps.net_kills,
    "cap_damage": steps.cap_damage,
    "side_label": steps.side_labels,
    "file_name_parts": steps.file_name_parts,
    "records_json": steps.records_json,
    "trade_kills": analytics.trade_kills,
    "clutch_rounds": analytics.clutch_rounds,
    "suspicious_players": analytics.suspicious_players,
    "player_style_clusters": analytics.player_style_clusters,
    "player_elo": analytics.player_elo,
    "round_winner_model": analytics.round_winner_model,
    "typed_event_tables": typed_tables.typed_event_tables,
    "player_rounds": players.player_rounds,
    "match_results": players.match_results,
    "advanced_scoreboard": players.advanced_scoreboard,
    "win_probability_added": players.win_probability_added,
    "late_report_corrections": players.late_report_corrections,
}
