"""Plan shapes that matter at scale: pruned scans, pushed filters, partial aggregation."""

import re

from accesslens.plans import over_tables


def _plan(df, capsys):
    df.explain(mode="formatted")
    return capsys.readouterr().out


def _tables(test_data_dir):
    return f"{test_data_dir}/sf0.001"


def test_archive_backfill_reads_two_columns(spark, capsys, test_data_dir):
    plan = _plan(over_tables.ip_count_from_archive(spark, _tables(test_data_dir)), capsys)
    assert "ReadSchema: struct<timestamp:timestamp,xff:string>" in plan
    assert "PushedFilters: [IsNotNull(timestamp)]" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1


def test_group_lag_broadcasts_positions_and_aggregates_partially(spark, capsys, test_data_dir):
    plan = _plan(over_tables.group_lag(spark, _tables(test_data_dir)), capsys)
    assert "BroadcastHashJoin" in plan
    assert "ReadSchema: struct<kafka_partition:int,kafka_offset:bigint>" in plan
    assert "partial_count" in plan


def test_status_mix_combines_on_the_map_side(spark, capsys, test_data_dir):
    plan = _plan(over_tables.status_mix(spark, _tables(test_data_dir)), capsys)
    assert "partial_count" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.M)) == 1
    assert "ReadSchema: struct<timestamp:timestamp,status:int,domain:string>" in plan


def test_decoding_reports_parse_each_message_once(spark, capsys, test_data_dir):
    for name in ["decode_access_log", "archive_job", "ip_count_rejects"]:
        plan = _plan(getattr(over_tables, name)(spark, _tables(test_data_dir)), capsys)
        assert plan.count("from_json(") == 1, name
        assert "EvalPython" not in plan, name


def test_group_positions_reach_the_scan(spark, capsys, test_data_dir):
    for name in ["resume_from_group_offsets", "archive_from_group_offsets", "ip_count_from_group_offsets"]:
        plan = _plan(getattr(over_tables, name)(spark, _tables(test_data_dir)), capsys)
        assert re.search(r"PushedFilters: .*GreaterThanOrEqual\(kafka_offset", plan), name
        assert "Join" not in plan, name
