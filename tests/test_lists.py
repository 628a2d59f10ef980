"""Tests for the user agent rule list (players and bots) and the datacenter IP range list."""

import json
import re

import pytest

from podtally.errors import RuleListError
from podtally.operators.datacenters import DatacenterList
from podtally.operators.joins import BROADCAST_LIMIT_SETTING
from podtally.operators.players import RuleList, with_player, without_bots
from podtally.session import temporary_settings
from podtally.sources.lists import read_agent_rules, read_datacenter_ranges
from tests.support import make_event, get_final_plan, create_df, rows


def create_events_df(spark, agents):
    return create_df(
        spark, "request_events", [make_event(user_agent=agent) for agent in agents]
    )


def test_first_matching_rule_takes_precedence(spark, rules):
    expected = [
        ("Tuner/1 SneakBot", 2, False, "Tuner"),
        ("x SneakBot Tuner/1", 5, True, "Unknown.Unknown"),
        ("AppleCoreMedia/1", 4, False, "watch.wrist"),
        ("tuner/1", None, False, "Unknown.Unknown"),
        ("\xa0", None, False, "Unknown.Unknown"),
        (" \t", None, True, "Unknown.Unknown"),
        ("", None, True, "Unknown.Unknown"),
    ]
    classified_df = rules.classify_agents(
        create_events_df(spark, [row[0] for row in expected])
    )
    assert rows(classified_df.select("user_agent", "rule_no", "bot", "label")) == rows(
        expected
    )


@pytest.mark.parametrize("limit", ["0", "150", "1000000"])
def test_events_are_not_shuffled_at_any_broadcast_limit(spark, rules, limit):
    agents = ["Tuner/1"] * 60 + ["", "SneakBot"] + [f"Wave/{n}" for n in range(20)]
    events_df = create_events_df(spark, agents)
    expected_df = rules.attach(events_df, "app", "device", "os", "bot")
    with temporary_settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        enriched_df = with_player(events_df, rules)
        assert rows(enriched_df) == rows(expected_df)
        assert "Exchange hashpartitioning" not in get_final_plan(enriched_df)
        assert without_bots(events_df, rules).count() == 80


def test_rule_file_order_is_preserved(spark, tmp_path):
    entries = [
        {"user_agents": [f"^App{n}/", "x"], "app": f"App {n}"} for n in range(12, 0, -1)
    ]
    path = tmp_path / "agents.json"
    path.write_text(
        json.dumps([{"user_agents": ["Bot"], "bot": True}, *entries], indent=2)
    )
    patterns_df = (
        RuleList(read_agent_rules(spark, str(path))).patterns().orderBy("try_order")
    )
    assert [tuple(row) for row in patterns_df.take(4)] == [
        (1, 1, "Bot", "Unknown", "Unknown", "Unknown", True),
        (2, None, r"^(|\s+)$", "Unknown", "Unknown", "Unknown", True),
        (3, 2, "^App12/", "App 12", "Unknown", "Unknown", False),
        (4, 2, "x", "App 12", "Unknown", "Unknown", False),
    ]


def test_classifies_agents_with_large_rule_list(spark):
    rule_rows = [
        {"rule_no": n, "user_agents": [f"App{n}/"], "app": f"{n}"}
        for n in range(20_500)
    ]
    classified_df = RuleList(
        create_df(spark, "agent_rules", rule_rows[::-1])
    ).classify_agents(
        create_events_df(
            spark, ["App20499/2", "App20400/1 App1499/1", "App900/1 App7/1", "App"]
        )
    )
    assert rows(classified_df.select("label")) == [
        ("1499",),
        ("20499",),
        ("7",),
        ("Unknown.Unknown",),
    ]


def test_word_boundaries_are_ascii(spark):
    patterns = [r"\bBot\b", r"\BBot", r"t\B", r"[\\b]\b", r"\\b", r"[]x]\b"]
    rule_rows = [
        {"rule_no": n, "user_agents": [pattern]} for n, pattern in enumerate(patterns)
    ]
    agents = [
        "Bot",
        "éBot",
        "ラジオBot/1",
        "aBot",
        "Boté",
        "Bot_",
        "\\b",
        "bé",
        "xé",
        "e\u0301Bot",
    ]
    matches = RuleList(create_df(spark, "agent_rules", rule_rows)).all_matches()
    assert dict(
        create_events_df(spark, agents).select("user_agent", matches).collect()
    ) == {
        agent: [
            n
            for n, pattern in enumerate(patterns)
            if re.search(pattern, agent, re.ASCII)
        ]
        for agent in agents
    }


def test_invalid_regex_error_identifies_rule(spark):
    with pytest.raises(RuleListError, match="Rule 4.*unclosed"):
        RuleList(
            create_df(
                spark,
                "agent_rules",
                [{"rule_no": 4, "user_agents": ["ok", "(unclosed"]}],
            )
        )


def test_loads_and_matches_datacenter_ranges(spark, tmp_path):
    path = tmp_path / "ranges.csv"
    path.write_text(
        '5.0.255.0,5.2.0.9,"Big, ""Cloud""",\n5.2.0.10,5.2.0.10,,\n'
        "9.0.0.2,9.0.0.1,,\n::1,::2,Six,\n"
    )
    datacenters = DatacenterList(read_datacenter_ranges(spark, str(path)))
    assert rows(datacenters.spans()) == [("5.0.255.0", "5.2.0.10", 65_803, 2)]
    assert rows(datacenters.unusable_rows().select("fault")) == [
        ("invalid_start",),
        ("reversed",),
    ]

    listed_ips = ["5.0.255.0", "5.1.7.7", "5.2.0.10"]
    unlisted_ips = [
        "5.0.254.255",
        "5.2.0.11",
        "9.0.0.1",
        "::1",
        "5.1.7.07",
        "junk",
        None,
    ]
    log_df = create_df(
        spark, "access_log", [{"ip_address": ip} for ip in listed_ips + unlisted_ips]
    )
    log_df = log_df.selectExpr("ip_address AS ip")
    assert {row.ip for row in datacenters.drop_listed(log_df).collect()} == set(
        unlisted_ips
    )
    assert rows(datacenters.listed_with_owner(log_df)) == [
        ("5.0.255.0", 'Big, "Cloud"'),
        ("5.1.7.7", 'Big, "Cloud"'),
        ("5.2.0.10", "Unknown"),
    ]
    assert "NestedLoop" not in get_final_plan(datacenters.mark_listed(log_df))
