"""Physical plans of the query jobs: no Cartesian products, no nested-loop joins, no
Python evaluation, and no exchange that gathers all rows into one partition."""

import pytest

from builders import data_dir
from matchlake.plans import analytics, checks, report, stats, steps

# Jobs whose plans are built without running anything (no writes, no iterations).
PURE = {
    **{n: getattr(stats, n) for n in [
        "kda_scoreboard", "match_start_ticks", "death_events", "hurt_events", "damage_health", "damage_armor",
        "weapon_kills", "weapon_deaths", "kill_matrix", "head_to_head", "damage_by_weapon", "hitgroup_profile",
        "half_scores", "round_outcomes", "round_win_streaks", "event_types", "select_event_type",
        "unreadable_records", "damage_per_round"]},
    **{n: getattr(analytics, n) for n in [
        "player_career", "player_name_history", "map_round_wins", "weapon_by_map", "top_weapons_per_map",
        "grenade_heatmap", "approx_players_per_map", "approx_damage_quantiles", "round_multi_kills",
        "opening_kills", "kill_timeline", "match_summary", "mvp_counts", "grenade_usage", "bomb_site_outcomes",
        "daily_activity", "trade_kills", "clutch_rounds"]},
    **{n: getattr(checks, n) for n in [
        "duplicate_demos", "pending_demos", "partial_downloads", "duplicate_records", "late_batches",
        "demo_coverage", "roster_conflicts", "event_field_profile"]},
    "match_report": report.match_report,
    "attach_attacker_side": steps.attach_attacker_side,
    "kill_summary": steps.kill_summary,
}
# A global top-k: the final window sees the 100 kept rows only.
BOUNDED_SINGLE_PARTITION = {"kd_leaderboard": analytics.kd_leaderboard}

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(PURE))
def test_plan_is_distributed(spark, name):
    plan = plan_text(PURE[name](spark, data_dir("sf0.01")))
    for op in FORBIDDEN:
        assert op not in plan, (name, op)
    assert "SinglePartition" not in plan, name


def test_top_k_gathers_only_its_rows(spark):
    plan = plan_text(BOUNDED_SINGLE_PARTITION["kd_leaderboard"](spark, data_dir("sf0.01")))
    assert "TakeOrderedAndProject" in plan and "limit=100" in plan
    for op in FORBIDDEN:
        assert op not in plan


def test_event_filter_reaches_the_scan(spark):
    plan = plan_text(stats.kda_scoreboard(spark, data_dir("sf0.01")))
    assert "PushedFilters: [IsNotNull(event_name), EqualTo(event_name,player_death)" in plan
    assert "ReadSchema: struct<demo_name:string,seq:bigint,event_name:string,tick:int,attrs:string," in plan
