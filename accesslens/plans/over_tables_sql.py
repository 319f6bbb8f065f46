"""Reference SQL (DuckDB) for the results of :mod:`accesslens.plans.over_tables`.

Each constant computes one result over the stored tables, registered as
views under their names (``log_messages``, ``access_archive``, ...). The SQL
decodes messages with DuckDB's own JSON functions, independently of the
Spark decoder, and is used by the tests to cross-check the Spark plans.
Instants are returned as UTC timestamps without zone.
"""

# Messages decoded as the lenient decoder does: nginx \xHH escapes rewritten,
# raw tabs escaped, bare keys quoted; then typed fields and an error code.
DECODED_MESSAGES = r"""
m AS (
  SELECT seq, value,
         regexp_replace(
           regexp_replace(replace(value, chr(9), '\t'), '\\x([0-9A-Fa-f]{2})', '\\u00\1', 'g'),
           '([{,])\s*(url|status|domain|remote_addr|request_body|request_uri|xff|remoteIp|agent|upstream_response_time)\s*:',
           '\1"\2":', 'g') AS txt
  FROM log_messages
  WHERE value IS NOT NULL AND value <> ''
),
j AS (
  SELECT seq, value, txt,
         coalesce(json_type(CASE WHEN json_valid(txt) THEN txt END) = 'OBJECT' AND rtrim(value) LIKE '%}', false) AS ok
  FROM m
),
k AS (
  SELECT seq, value, ok, CASE WHEN ok THEN txt END AS doc FROM j
),
f AS (
  SELECT seq, value, ok,
         json_extract_string(doc, '$."@timestamp"') AS ts_text,
         json_type(doc, '$."@timestamp"') AS ts_type,
         json_extract_string(doc, '$.status') AS status_text,
         json_extract_string(doc, '$.url') AS url,
         json_extract_string(doc, '$.domain') AS domain,
         json_extract_string(doc, '$.remote_addr') AS remote_addr,
         json_extract_string(doc, '$.request_body') AS request_body,
         json_extract_string(doc, '$.request_uri') AS request_uri,
         json_extract_string(doc, '$.xff') AS xff,
         json_extract_string(doc, '$.remoteIp') AS remote_ip
  FROM k
),
t AS (
  SELECT *,
         CASE
           WHEN regexp_full_match(ts_text, '-?[0-9]+')
                AND (length(replace(ts_text, '-', '')) BETWEEN 9 AND 13 OR ts_type IN ('UBIGINT', 'BIGINT'))
             THEN make_timestamp(try_cast(ts_text AS BIGINT) * 1000)
           WHEN ts_type = 'DOUBLE'
             THEN make_timestamp(CAST(floor(try_cast(ts_text AS DOUBLE)) AS BIGINT) * 1000)
           WHEN regexp_matches(ts_text, '[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]*)?)?\s*([Zz]|[+-][0-9]{1,2}(:?[0-9]{2}){0,2}|[A-Za-z][A-Za-z0-9_/+:-]*)$')
             THEN try_cast(ts_text AS TIMESTAMPTZ) AT TIME ZONE 'UTC'
           ELSE try_cast(ts_text AS TIMESTAMP)
         END AS ts_raw,
         try_cast(status_text AS INTEGER) AS status_int
  FROM f
),
e AS (
  SELECT *,
         CASE
           WHEN NOT ok THEN 'malformed_json'
           WHEN coalesce(ts_text, '') <> '' AND ts_raw IS NULL THEN 'bad_timestamp'
           WHEN coalesce(status_text, '') <> '' AND status_int IS NULL THEN 'bad_status'
         END AS error
  FROM t
),
decoded AS (
  SELECT seq,
         CASE WHEN error IS NULL THEN make_timestamp(epoch_ms(ts_raw) * 1000) END AS timestamp,
         CASE WHEN error IS NULL THEN url END AS url,
         CASE WHEN error IS NULL THEN status_int END AS status,
         CASE WHEN error IS NULL THEN domain END AS domain,
         CASE WHEN error IS NULL THEN remote_addr END AS remote_addr,
         CASE WHEN error IS NULL THEN request_body END AS request_body,
         CASE WHEN error IS NULL THEN request_uri END AS request_uri,
         CASE WHEN error IS NULL THEN xff END AS xff,
         CASE WHEN error IS NULL THEN remote_ip END AS remote_ip,
         error,
         value
  FROM e
)"""

USABLE_XFF = "(xff IS NOT NULL AND (xff = '' OR replace(xff, ',', '') <> ''))"

ELIGIBLE_HITS = f"""
hits AS (
  SELECT seq, split_part(xff, ',', 1) AS remote_ip, timestamp
  FROM decoded
  WHERE error IS NULL AND timestamp IS NOT NULL AND {USABLE_XFF}
)"""

LOG_SOURCE = """
SELECT seq, kafka_partition, kafka_offset, kafka_ts AT TIME ZONE 'UTC' AS kafka_ts, value FROM log_messages
"""

DROP_EMPTY = """
SELECT seq, value FROM log_messages WHERE value IS NOT NULL AND value <> ''
"""

DECODE_ACCESS_LOG = f"""
WITH {DECODED_MESSAGES}
SELECT seq, timestamp, url, status, domain, remote_addr, request_body, request_uri, xff, remote_ip, error
FROM decoded
"""

CLIENT_IP = f"""
WITH {DECODED_MESSAGES}
SELECT seq, xff, split_part(xff, ',', 1) AS remote_ip FROM decoded WHERE error IS NULL AND {USABLE_XFF}
"""

ARCHIVE_JOB = f"""
WITH {DECODED_MESSAGES}
SELECT seq, timestamp, url, status, domain, remote_addr, request_body, request_uri, xff, remote_ip
FROM decoded WHERE error IS NULL
"""

ARCHIVE_REJECTS = f"""
WITH {DECODED_MESSAGES}
SELECT seq, error, value FROM decoded WHERE error IS NOT NULL
"""

IP_COUNT_REJECTS = f"""
WITH {DECODED_MESSAGES}
SELECT seq, coalesce(error, 'missing_timestamp') AS error, value
FROM decoded WHERE error IS NOT NULL OR timestamp IS NULL
"""

REJECT_SUMMARY = f"""
WITH {DECODED_MESSAGES}
SELECT coalesce(error, 'missing_timestamp') AS error, count(*) AS messages
FROM decoded WHERE error IS NOT NULL OR timestamp IS NULL
GROUP BY 1
"""

COUNTS_BY_SEQ = """
SELECT remote_ip, count(*) AS "count", arg_min(timestamp, seq) AS start, arg_max(timestamp, seq) AS "end"
FROM hits
GROUP BY remote_ip, epoch_ms(timestamp) // 60000
"""

IP_COUNT_JOB = f"""
WITH {DECODED_MESSAGES}, {ELIGIBLE_HITS}
{COUNTS_BY_SEQ}
"""

# The whole topic in one micro-batch: windows the final watermark closed.
IP_COUNT_STREAM = f"""
WITH {DECODED_MESSAGES}, {ELIGIBLE_HITS},
w AS (SELECT max(timestamp) AS wm FROM decoded WHERE error IS NULL AND timestamp IS NOT NULL)
SELECT remote_ip, "count", start, "end" FROM (
  SELECT remote_ip, count(*) AS "count", arg_min(timestamp, seq) AS start, arg_max(timestamp, seq) AS "end",
         (epoch_ms(min(timestamp)) // 60000 + 1) * 60000 AS window_end_ms
  FROM hits GROUP BY remote_ip, epoch_ms(timestamp) // 60000
) c, w
WHERE window_end_ms <= epoch_ms(w.wm)
"""

ARCHIVE_STREAM = ARCHIVE_JOB

EVENT_TIME_WATERMARK = f"""
WITH {DECODED_MESSAGES}
SELECT seq, timestamp,
       max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS watermark
FROM decoded WHERE error IS NULL AND timestamp IS NOT NULL
"""

LATENESS = f"""
clock AS (
  SELECT seq, timestamp, xff,
         max(timestamp) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS watermark,
         max(timestamp) OVER () AS final_watermark
  FROM decoded WHERE error IS NULL AND timestamp IS NOT NULL
),
assessed AS (
  SELECT seq, split_part(xff, ',', 1) AS remote_ip, timestamp, watermark, final_watermark,
         (epoch_ms(timestamp) // 60000 + 1) * 60000 AS window_end_ms,
         coalesce((epoch_ms(timestamp) // 60000 + 1) * 60000 <= epoch_ms(watermark), false) AS late
  FROM clock WHERE {USABLE_XFF}
)"""

LATE_ROWS = f"""
WITH {DECODED_MESSAGES}, {LATENESS}
SELECT seq, remote_ip, timestamp, watermark FROM assessed WHERE late
"""

IP_COUNT_PER_ROW_WATERMARK = f"""
WITH {DECODED_MESSAGES}, {LATENESS}
SELECT remote_ip, count(*) AS "count", arg_min(timestamp, seq) AS start, arg_max(timestamp, seq) AS "end"
FROM assessed
WHERE NOT late AND window_end_ms <= epoch_ms(final_watermark)
GROUP BY remote_ip, window_end_ms
"""

ARCHIVE_ROWS = """
SELECT timestamp AT TIME ZONE 'UTC' AS timestamp, url, status, domain, remote_addr, request_body,
       request_uri, xff, remote_ip
FROM access_archive
"""

ACCESS_ENTITY = f"""
SELECT timestamp, url, status, domain, remote_addr, request_body, request_uri, remote_ip,
       0::BIGINT AS "count", 0::BIGINT AS start, 0::BIGINT AS "end"
FROM ({ARCHIVE_ROWS})
"""

ARCHIVE_CLIENT_IP = f"""
SELECT *, CASE WHEN {USABLE_XFF} THEN split_part(xff, ',', 1) END AS client_ip
FROM ({ARCHIVE_ROWS})
"""

IP_COUNT_FROM_ARCHIVE = f"""
SELECT split_part(xff, ',', 1) AS remote_ip, count(*) AS "count", min(timestamp) AS start, max(timestamp) AS "end"
FROM ({ARCHIVE_ROWS})
WHERE timestamp IS NOT NULL AND {USABLE_XFF}
GROUP BY 1, epoch_ms(timestamp) // 60000
"""

NEWEST_COMMITS = """
newest AS (
  SELECT group_id, kafka_partition, committed_offset, committed_at AT TIME ZONE 'UTC' AS committed_at
  FROM (
    SELECT *, row_number() OVER (PARTITION BY group_id, kafka_partition
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM group_offsets
  ) WHERE rn = 1
)"""

GROUP_LAG = f"""
WITH {NEWEST_COMMITS}
SELECT n.group_id, n.kafka_partition, n.committed_offset, n.committed_at,
       (SELECT count(*) FROM log_messages m
        WHERE m.kafka_partition = n.kafka_partition AND m.kafka_offset >= n.committed_offset) AS lag
FROM newest n
"""


def decoded_messages(source: str = "log_messages") -> str:
    """The decoding CTEs over another relation with the message columns."""
    return DECODED_MESSAGES.replace("FROM log_messages", f"FROM {source}")


def unread_messages(group: str) -> str:
    """CTEs ending in ``unread``: messages ``group`` (a trusted literal) has not read yet."""
    return f"""{NEWEST_COMMITS},
pos AS (SELECT kafka_partition, committed_offset FROM newest WHERE group_id = '{group}'),
policy AS (SELECT coalesce(max(auto_offset_reset), '') AS reset FROM consumer_groups WHERE group_id = '{group}'),
unread AS (
  SELECT m.seq, m.kafka_partition, m.kafka_offset, m.kafka_ts AT TIME ZONE 'UTC' AS kafka_ts, m.value
  FROM log_messages m LEFT JOIN pos USING (kafka_partition), policy
  WHERE CASE WHEN pos.committed_offset IS NULL THEN policy.reset = 'earliest'
             ELSE m.kafka_offset >= pos.committed_offset END
)"""


RESUME_FROM_GROUP_OFFSETS = f"""
WITH {unread_messages("log-count-group")}
SELECT * FROM unread
"""

ARCHIVE_FROM_GROUP_OFFSETS = f"""
WITH {unread_messages("log-save-group")}, {decoded_messages("unread")}
SELECT seq, timestamp, url, status, domain, remote_addr, request_body, request_uri, xff, remote_ip
FROM decoded WHERE error IS NULL
"""

IP_COUNT_FROM_GROUP_OFFSETS = f"""
WITH {unread_messages("log-count-group")}, {decoded_messages("unread")}, {ELIGIBLE_HITS}
{COUNTS_BY_SEQ}
"""

REPLY_OUTCOMES = """
outcomes AS (
  SELECT request_id, target_table, sent_at AT TIME ZONE 'UTC' AS sent_at, rows_in_request,
         CASE
           WHEN http_status IS NULL THEN 'no_reply'
           WHEN http_status <> 200 THEN 'http_error'
           WHEN coalesce(json_type(CASE WHEN json_valid(body) THEN body END), '') <> 'OBJECT' THEN 'unreadable'
           WHEN json_type(CASE WHEN json_valid(body) THEN body END, '$.code') IN ('UBIGINT', 'BIGINT')
                AND json_extract_string(CASE WHEN json_valid(body) THEN body END, '$.code') = '200' THEN 'accepted'
           ELSE 'refused'
         END AS outcome
  FROM (SELECT DISTINCT * FROM insert_replies)
)"""

INSERT_RECEIPTS = f"""
WITH {REPLY_OUTCOMES}
SELECT request_id, target_table, sent_at, rows_in_request, outcome = 'accepted' AS accepted, outcome
FROM outcomes
"""

INSERT_OUTCOME_SUMMARY = f"""
WITH {REPLY_OUTCOMES}
SELECT target_table, outcome, count(*) AS requests, sum(rows_in_request)::BIGINT AS "rows"
FROM outcomes GROUP BY 1, 2
"""

TOP_CLIENTS = f"""
WITH {DECODED_MESSAGES}, {ELIGIBLE_HITS},
minutes AS ({COUNTS_BY_SEQ}),
per_hour AS (
  SELECT date_trunc('hour', start) AS hour, remote_ip, sum("count")::BIGINT AS requests,
         max("count") AS peak_per_window, count(*) AS active_windows
  FROM minutes GROUP BY 1, 2
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY hour ORDER BY requests DESC, remote_ip ASC NULLS LAST) AS rank
  FROM per_hour
)
SELECT hour, rank::INTEGER AS rank, remote_ip, requests, peak_per_window, active_windows
FROM ranked WHERE rank <= 10
"""

STATUS_MIX = f"""
SELECT lower(domain) AS domain,
       make_timestamp((epoch_ms(timestamp) // 60000) * 60000 * 1000) AS minute,
       CASE WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx' ELSE 'unknown' END AS status_class,
       count(*) AS requests
FROM ({ARCHIVE_ROWS})
WHERE timestamp IS NOT NULL
GROUP BY 1, 2, 3
"""

LATE_ROWS_BY_DELAY = f"""
WITH {DECODED_MESSAGES}, {LATENESS},
margins AS (SELECT epoch_ms(watermark) - window_end_ms AS margin_ms FROM assessed),
delays AS (SELECT unnest([0, 5, 30, 60, 300, 600, 1800, 3600, 7200]) AS delay_seconds)
SELECT d.delay_seconds::BIGINT AS delay_seconds,
       (SELECT count(*) FROM margins WHERE margin_ms >= d.delay_seconds * 1000) AS late_rows,
       (SELECT count(*) FROM margins) AS eligible_rows
FROM delays d
"""

# Wire JSON: json_merge_patch onto an empty object drops null fields, as the
# Spark encoder does; keys keep the order given.
ENCODE_IP_COUNTS = f"""
SELECT remote_ip, start,
       json_merge_patch('{{}}', json_object('remoteIp', remote_ip, 'count', "count",
                                           'start', epoch_ms(start), 'end', epoch_ms("end")))::VARCHAR AS json
FROM ({IP_COUNT_JOB})
"""

ENCODE_ACCESS_ROWS = f"""
SELECT seq,
       json_merge_patch('{{}}', json_object('@timestamp', epoch_ms(timestamp), 'url', url, 'status', status,
                                           'domain', domain, 'remote_addr', remote_addr,
                                           'request_body', request_body, 'request_uri', request_uri,
                                           'xff', xff, 'remoteIp', remote_ip))::VARCHAR AS json
FROM ({ARCHIVE_JOB})
"""

# One row per envelope (the default): the envelope is the fixed header and the row.
INSERT_ENVELOPES = f"""
SELECT 'log_ip_count_reduce' AS target_table, 1 AS rows,
       '{{"table":"log_ip_count_reduce","table_create_type":"auto","database":"logs","connect":"logs","data":['
         || json || ']}}' AS envelope
FROM ({ENCODE_IP_COUNTS})
"""

HOT_CLIENTS = f"""
WITH {DECODED_MESSAGES}, {ELIGIBLE_HITS},
minutes AS ({COUNTS_BY_SEQ})
SELECT date_trunc('hour', start) AS hour, remote_ip, count(*) AS hot_minutes,
       max("count") AS peak, sum("count" - 2)::BIGINT AS excess
FROM minutes WHERE "count" > 2 GROUP BY 1, 2
"""

CLIENT_ACTIVITY = f"""
SELECT split_part(xff, ',', 1) AS remote_ip,
       make_timestamp((epoch_ms(timestamp) // 86400000) * 86400000 * 1000) AS day,
       count(*) AS requests,
       count(DISTINCT epoch_ms(timestamp) // 60000) AS active_minutes,
       min(timestamp) AS first_seen,
       max(timestamp) AS last_seen,
       count(DISTINCT lower(domain)) AS sites
FROM ({ARCHIVE_ROWS})
WHERE timestamp IS NOT NULL AND {USABLE_XFF}
GROUP BY 1, 2
"""

DELIVERY_BACKLOG = f"""
WITH replies AS ({INSERT_RECEIPTS}),
outputs AS (
  SELECT 'log_nginx_access_app' AS target_table, seq::VARCHAR AS key, NULL::TIMESTAMP AS minute FROM ({ARCHIVE_JOB})
  UNION ALL
  SELECT 'log_ip_count_reduce', remote_ip, date_trunc('minute', start) FROM ({IP_COUNT_JOB})
),
carried AS (
  SELECT target_table, seq::VARCHAR AS key, NULL::TIMESTAMP AS minute, accepted
  FROM archive_request_rows JOIN replies USING (request_id) WHERE target_table = 'log_nginx_access_app'
  UNION ALL
  SELECT target_table, remote_ip, minute AT TIME ZONE 'UTC', accepted
  FROM count_request_rows JOIN replies USING (request_id) WHERE target_table = 'log_ip_count_reduce'
),
best AS (SELECT target_table, key, minute, bool_or(accepted) AS ok FROM carried GROUP BY ALL)
SELECT t.target_table, count(o.key) AS "rows", count(*) FILTER (b.ok) AS delivered,
       count(*) FILTER (NOT b.ok) AS to_resend, count(o.key) FILTER (b.ok IS NULL) AS unsent
FROM (VALUES ('log_nginx_access_app'), ('log_ip_count_reduce')) t(target_table)
LEFT JOIN outputs o ON o.target_table = t.target_table
LEFT JOIN best b ON b.target_table = o.target_table AND b.key = o.key AND b.minute IS NOT DISTINCT FROM o.minute
GROUP BY 1
"""

ARCHIVE_DEDUP = """
SELECT DISTINCT * REPLACE (timestamp AT TIME ZONE 'UTC' AS timestamp) FROM archive_keyed
"""

COUNT_CORRECTIONS = f"""
WITH live AS ({IP_COUNT_PER_ROW_WATERMARK}), complete AS ({IP_COUNT_JOB}),
clock AS (SELECT max(timestamp) AS w FROM ({ARCHIVE_JOB}))
SELECT c.remote_ip, date_trunc('minute', c.start) AS minute, coalesce(l."count", 0) AS live_count,
       c."count", c.start, c."end"
FROM clock, complete c
LEFT JOIN live l ON l.remote_ip = c.remote_ip AND date_trunc('minute', l.start) = date_trunc('minute', c.start)
WHERE date_trunc('minute', c.start) + INTERVAL 1 MINUTE <= w AND coalesce(l."count", 0) < c."count"
"""

CLIENT_VISITS = f"""
WITH {DECODED_MESSAGES},
h AS (
  SELECT split_part(xff, ',', 1) AS remote_ip, timestamp, seq, url
  FROM decoded WHERE error IS NULL AND timestamp IS NOT NULL AND {USABLE_XFF}
),
p AS (
  SELECT *, timestamp - lag(timestamp) OVER (PARTITION BY remote_ip ORDER BY timestamp, seq) > INTERVAL 30 MINUTE AS opens
  FROM h
),
v AS (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY remote_ip ORDER BY timestamp, seq) AS visit FROM p)
SELECT remote_ip, min(timestamp) AS start, max(timestamp) AS "end", count(*) AS requests, count(DISTINCT url) AS pages,
       first(url ORDER BY timestamp, seq) AS entry_url, last(url ORDER BY timestamp, seq) AS exit_url
FROM v GROUP BY remote_ip, visit
"""

SITE_AUDIENCE = f"""
WITH r AS (
  SELECT timestamp, domain, xff FROM ({ARCHIVE_ROWS}) UNION ALL SELECT timestamp, domain, xff FROM ({ARCHIVE_JOB})
),
d AS (
  SELECT DISTINCT lower(domain) AS site, date_trunc('hour', timestamp) AS hour, split_part(xff, ',', 1) AS client
  FROM r WHERE timestamp IS NOT NULL AND domain IS NOT NULL AND {USABLE_XFF}
),
f AS (SELECT *, min(hour) OVER (PARTITION BY site, client) AS first_hour FROM d)
SELECT site, hour, count(*) AS clients, count(*) FILTER (hour = first_hour) AS new_clients FROM f GROUP BY 1, 2
"""

UPSTREAM_LATENCY = f"""
WITH {DECODED_MESSAGES},
s AS (SELECT seq, json_extract_string(doc, '$.upstream_response_time') AS seconds FROM k),
x AS (
  SELECT date_trunc('hour', timestamp) AS hour, lower(domain) AS domain, url,
         floor(CAST(seconds AS DECIMAL(30, 9)) * 1000)::BIGINT AS ms
  FROM decoded JOIN s USING (seq)
  WHERE error IS NULL AND timestamp IS NOT NULL AND regexp_full_match(seconds, '[0-9]+([.][0-9]+)?')
)
SELECT hour, domain, url, count(*) AS requests, quantile_disc(ms, 0.5) AS p50_ms, quantile_disc(ms, 0.95) AS p95_ms,
       quantile_disc(ms, 0.99) AS p99_ms, max(ms) AS max_ms
FROM x GROUP BY 1, 2, 3
"""

BACKLOG_OVER_TIME = """
WITH c AS (SELECT group_id, kafka_partition, committed_offset, committed_at AT TIME ZONE 'UTC' AS done_at FROM group_offsets),
m AS (SELECT kafka_partition, kafka_offset, kafka_ts AT TIME ZONE 'UTC' AS ts FROM log_messages),
t AS (
  SELECT group_id, kafka_partition, date_trunc('minute', done_at) AS minute FROM c
  UNION
  SELECT DISTINCT f.group_id, f.kafka_partition, date_trunc('minute', m.ts)
  FROM (SELECT group_id, kafka_partition, min(done_at) AS first FROM c GROUP BY 1, 2) f JOIN m USING (kafka_partition)
  WHERE date_trunc('minute', m.ts) >= date_trunc('minute', f.first)
),
p AS (
  SELECT t.*, arg_max(committed_offset, (done_at, committed_offset)) AS position
  FROM t JOIN c USING (group_id, kafka_partition) WHERE done_at < minute + INTERVAL 1 MINUTE GROUP BY ALL
)
SELECT p.group_id, p.kafka_partition, p.minute, p.position, count(m.ts) AS backlog, min(m.ts) AS oldest
FROM p LEFT JOIN m ON m.kafka_partition = p.kafka_partition AND m.ts < p.minute + INTERVAL 1 MINUTE AND m.kafka_offset >= p.position
GROUP BY 1, 2, 3, 4
"""

SITE_OUTAGES = f"""
WITH {DECODED_MESSAGES},
r AS (
  SELECT lower(domain) AS site, date_trunc('minute', timestamp) AS minute, status BETWEEN 500 AND 599 AS failed, url,
         CASE WHEN {USABLE_XFF} THEN split_part(xff, ',', 1) END AS client
  FROM decoded WHERE error IS NULL AND timestamp IS NOT NULL AND status IS NOT NULL AND domain IS NOT NULL
),
b AS (
  SELECT site, minute, minute - row_number() OVER (PARTITION BY site ORDER BY minute) * INTERVAL 1 MINUTE AS run
  FROM r GROUP BY 1, 2 HAVING count(*) >= 5 AND count(*) FILTER (failed) * 100 >= count(*) * 35
)
SELECT site, min(minute) AS start, max(minute) AS "end", count(*) AS requests, count(*) FILTER (failed) AS failures,
       count(DISTINCT client) FILTER (failed) AS clients, count(DISTINCT url) FILTER (failed) AS pages
FROM b JOIN r USING (site, minute) GROUP BY site, run
"""
