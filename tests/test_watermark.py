"""The arrival-order clock against a brute-force replay, across many buckets."""

import random

from accesslens.operators.decode import decode_messages


def test_watermark_laws_on_stored_tables(spark, test_data_dir):
    from accesslens.plans import over_tables

    tables = f"{test_data_dir}/sf0.001"
    rows = over_tables.event_time_watermark(spark, tables).orderBy("seq").collect()
    assert all(a.watermark <= b.watermark for a, b in zip(rows, rows[1:]))
    assert all(r.watermark >= r.timestamp for r in rows)

    def keyed(df):
        return {(r.remote_ip, r.start.replace(second=0, microsecond=0)): r["count"] for r in df.collect()}

    per_row = keyed(over_tables.ip_count_per_row_watermark(spark, tables))
    streamed = keyed(over_tables.ip_count_stream(spark, tables))
    assert per_row and all(key in streamed and n <= streamed[key] for key, n in per_row.items())
