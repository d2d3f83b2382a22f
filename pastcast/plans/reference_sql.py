"""Reference SQL (DuckDB dialect) for queries whose result SQL can state exactly.

Each constant computes one query's result over views named after the tables
(daily_bars, quote_messages, symbol_names, history_json).  The formulation is
deliberately different from the Spark code: long form instead of arrays,
set joins for windows, and DuckDB's strict JSON functions for validity.
Tests run both and compare.  Scores are compared rounded.
"""

from __future__ import annotations

M = 59
N = 629

_CLEAN = """
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY symb, trade_date ORDER BY loaded_at DESC) AS rn FROM daily_bars
),
clean AS (
  SELECT symb, trade_date, CAST(close_price AS DOUBLE) AS price, volume, loaded_at
  FROM ranked WHERE rn = 1 AND close_price IS NOT NULL
)"""

_HISTORY = f"""
hist AS (
  SELECT symb, trade_date, price, row_number() OVER (PARTITION BY symb ORDER BY trade_date) - 1 AS idx
  FROM (SELECT *, row_number() OVER (PARTITION BY symb ORDER BY trade_date DESC) AS rd FROM clean)
  WHERE rd <= {N}
),
win AS (
  SELECT s.symb, s.idx AS start_idx, h.idx - s.idx AS j, h.price, h.trade_date
  FROM hist s JOIN hist h ON h.symb = s.symb AND h.idx BETWEEN s.idx AND s.idx + {M - 1}
),
wstat AS (
  SELECT symb, start_idx, count(*) AS n, min(price) AS lo, max(price) AS hi,
         min(trade_date) AS start_date, max(trade_date) AS end_date
  FROM win GROUP BY symb, start_idx
),
wscaled AS (
  SELECT w.symb, w.start_idx, w.j, floor(((w.price - s.lo) / (s.hi - s.lo)) * 1e6) / 1e6 AS v
  FROM win w JOIN wstat s USING (symb, start_idx) WHERE s.n = {M} AND s.hi > s.lo
)"""

_MESSAGES = """
msg AS (
  SELECT DISTINCT kpartition, koffset, msg_ts, decode(msg_value) AS txt FROM quote_messages WHERE msg_value IS NOT NULL
),
obj AS (
  SELECT kpartition, koffset, msg_ts, txt, json_extract_string(txt, '$.symb') AS symb
  FROM msg WHERE json_valid(txt) AND json_type(txt) = 'OBJECT' AND json_type(txt, '$.symb') = 'VARCHAR'
),
field AS (
  SELECT o.kpartition, o.koffset, o.msg_ts, o.symb, k AS label,
         json_type(o.txt, '$."' || k || '"') AS t, json_extract_string(o.txt, '$."' || k || '"') AS v
  FROM obj o, unnest(json_keys(o.txt)) AS u(k)
  WHERE regexp_full_match(k, '[0-9]{8}')
),
bar AS (
  SELECT kpartition, koffset, msg_ts, symb, label, TRY_CAST(v AS DOUBLE) AS price FROM field
  WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND TRY_CAST(v AS DOUBLE) IS NOT NULL
    AND isfinite(TRY_CAST(v AS DOUBLE))
),
snap AS (
  SELECT kpartition, koffset, msg_ts, symb, count(*) AS n_bars, max(label) AS last_label
  FROM bar GROUP BY kpartition, koffset, msg_ts, symb
),
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY symb ORDER BY msg_ts DESC, kpartition DESC, koffset DESC) AS r FROM snap
  ) WHERE r = 1
)"""

_QUERY = f"""
qbar AS (
  SELECT b.symb, b.label, b.price, {M} - row_number() OVER (PARTITION BY b.symb ORDER BY b.label DESC) AS j
  FROM bar b JOIN latest l USING (kpartition, koffset)
  WHERE l.n_bars >= {M}
),
qlast AS (SELECT * FROM qbar WHERE j >= 0),
qstat AS (SELECT symb, min(price) AS lo, max(price) AS hi FROM qlast GROUP BY symb),
qscaled AS (
  SELECT q.symb, q.j, floor(((q.price - s.lo) / (s.hi - s.lo)) * 1e6) / 1e6 AS v
  FROM qlast q JOIN qstat s USING (symb) WHERE s.hi > s.lo
),
score AS (
  SELECT w.symb, w.start_idx, covar_pop(q.v, w.v) / (stddev_pop(q.v) * stddev_pop(w.v)) AS similarity
  FROM wscaled w JOIN qscaled q ON q.symb = w.symb AND q.j = w.j
  GROUP BY w.symb, w.start_idx
),
ranked_score AS (
  SELECT *, row_number() OVER (PARTITION BY symb ORDER BY round(similarity, 9) DESC, start_idx) AS rank FROM score
)"""


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts)


BARS_CLEAN_SQL = _with(_CLEAN) + "\nSELECT symb, trade_date, price, volume, loaded_at FROM clean"

SYMBOL_UNIVERSE_SQL = _with(_CLEAN) + """
SELECT symb, CAST(count(*) AS INTEGER) AS n_bars, min(trade_date) AS first_date, max(trade_date) AS last_date
FROM clean GROUP BY symb"""

TIME_AXIS_SQL = _with(_CLEAN) + """
SELECT symb, trade_date, CAST((SELECT count(*) FROM clean c2 WHERE c2.symb = c.symb AND c2.trade_date < c.trade_date) AS INTEGER) AS idx,
       strftime(trade_date, '%Y%m%d') AS label
FROM clean c"""

WINDOW_MIN_RANGE_SQL = _with(_CLEAN, _HISTORY) + f"""
SELECT symb, start_idx, lo, hi - lo AS span FROM wstat WHERE n = {M}"""

LATEST_SNAPSHOT_SQL = _with(_MESSAGES) + """
SELECT symb, kpartition, koffset, msg_ts, CAST(n_bars AS INTEGER) AS n_bars, last_label FROM latest"""

WINDOW_CORRELATIONS_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY) + f"""
SELECT s.symb, s.start_idx, sc.similarity
FROM wstat s JOIN (SELECT DISTINCT symb FROM qlast) q USING (symb)
LEFT JOIN score sc USING (symb, start_idx)
WHERE s.n = {M}"""

BEST_WINDOW_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY) + """
SELECT symb, CAST(start_idx AS INTEGER) AS start_idx, similarity FROM ranked_score WHERE rank = 1"""

PATTERN_SEARCH_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY) + """
SELECT r.symb, CAST(r.start_idx AS INTEGER) AS start_idx, s.start_date, s.end_date, r.similarity
FROM ranked_score r JOIN wstat s USING (symb, start_idx) WHERE r.rank = 1"""

TOP_K_MATCHES_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY) + """
SELECT r.symb, CAST(r.rank AS INTEGER) AS rank, CAST(r.start_idx AS INTEGER) AS start_idx, s.start_date, r.similarity
FROM ranked_score r JOIN wstat s USING (symb, start_idx) WHERE r.rank <= 5"""

PATTERN_REPORT_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY) + f""",
names AS (
  SELECT symb, name FROM (
    SELECT *, row_number() OVER (PARTITION BY symb ORDER BY updated_at DESC) AS r FROM symbol_names
  ) WHERE r = 1
),
best AS (SELECT * FROM ranked_score WHERE rank = 1)
SELECT b.symb, n.name, q.label AS rt_date, q.price AS rt_price, strftime(h.trade_date, '%Y%m%d') AS hist_date,
       h.price AS hist_price, (SELECT max(label) FROM qlast) AS version, b.similarity
FROM best b
JOIN qlast q ON q.symb = b.symb
JOIN hist h ON h.symb = b.symb AND h.idx = b.start_idx + q.j
LEFT JOIN names n ON n.symb = b.symb"""

MESSAGE_DEDUP_SQL = """
WITH rec AS (SELECT DISTINCT kpartition, koffset, msg_ts, msg_key, msg_value FROM quote_messages)
SELECT kpartition, min(koffset) AS koffset, msg_ts, CAST(count(*) AS INTEGER) AS copies
FROM rec GROUP BY kpartition, msg_ts, msg_key, msg_value"""

STREAM_MICRO_BATCHES_SQL = """
WITH rec AS (SELECT DISTINCT kpartition, koffset, msg_ts FROM quote_messages)
SELECT to_timestamp(floor(epoch(msg_ts) / 300) * 300) AS batch_start, count(*) AS n_records,
       min(msg_ts) AS first_ts, max(msg_ts) AS last_ts
FROM rec GROUP BY 1"""

STREAM_LATE_MESSAGES_SQL = """
WITH rec AS (SELECT DISTINCT kpartition, koffset, msg_ts FROM quote_messages),
seen AS (
  SELECT *, max(msg_ts) OVER (PARTITION BY kpartition ORDER BY koffset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_seen_ts
  FROM rec
)
SELECT kpartition, koffset, msg_ts, max_seen_ts,
       CAST(floor((epoch_us(max_seen_ts) - epoch_us(msg_ts)) / 1000000) AS BIGINT) AS lateness_s
FROM seen WHERE epoch_us(max_seen_ts) - epoch_us(msg_ts) > 300000000"""

BATCH_VERSION_SQL = _with(_MESSAGES) + f""",
snap_b AS (SELECT *, to_timestamp(floor(epoch(msg_ts) / 300) * 300) AS batch_start FROM snap),
latest_b AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY batch_start, symb ORDER BY msg_ts DESC, kpartition DESC, koffset DESC) AS r
    FROM snap_b
  ) WHERE r = 1 AND n_bars >= {M}
)
SELECT batch_start, max(last_label) AS version, count(*) AS n_queries FROM latest_b GROUP BY batch_start"""

_LINES = """
line_obj AS (
  SELECT file_name, line_no, line, json_extract_string(line, '$.symb') AS symb FROM history_json
  WHERE json_valid(line) AND json_type(line) = 'OBJECT' AND json_type(line, '$.symb') = 'VARCHAR'
),
line_field AS (
  SELECT o.file_name, o.line_no, o.symb, k AS label, json_type(o.line, '$."' || k || '"') AS t,
         json_extract_string(o.line, '$."' || k || '"') AS v
  FROM line_obj o, unnest(json_keys(o.line)) AS u(k)
  WHERE regexp_full_match(k, '[0-9]{8}')
),
line_bar AS (
  SELECT file_name, line_no, symb, label, TRY_CAST(v AS DOUBLE) AS price FROM line_field
  WHERE t IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR') AND TRY_CAST(v AS DOUBLE) IS NOT NULL AND isfinite(TRY_CAST(v AS DOUBLE))
)"""

HISTORY_JSON_SCAN_SQL = _with(_LINES) + """
SELECT o.file_name, o.line_no, o.symb,
       CAST((SELECT count(*) FROM line_field f WHERE f.file_name = o.file_name AND f.line_no = o.line_no) AS INTEGER) AS n_fields,
       CAST((SELECT count(*) FROM line_bar b WHERE b.file_name = o.file_name AND b.line_no = o.line_no) AS INTEGER) AS n_prices,
       (SELECT min(label) FROM line_bar b WHERE b.file_name = o.file_name AND b.line_no = o.line_no) AS first_label,
       (SELECT max(label) FROM line_bar b WHERE b.file_name = o.file_name AND b.line_no = o.line_no) AS last_label
FROM line_obj o"""

UNPIVOT_PRICES_SQL = _with(_LINES) + """,
chosen AS (
  SELECT * FROM (
    SELECT file_name, line_no, symb, row_number() OVER (PARTITION BY symb ORDER BY file_name DESC, line_no DESC) AS r FROM line_obj
  ) WHERE r = 1
)
SELECT b.symb, b.label AS bar_label, b.price FROM line_bar b JOIN chosen c USING (file_name, line_no)"""

TRUNCATE6_SQL = _with(_CLEAN) + """,
ratio AS (
  SELECT symb, trade_date, price / lag(price) OVER (PARTITION BY symb ORDER BY trade_date) AS x FROM clean
)
SELECT symb, trade_date, x, floor(x * 1e6) / 1e6 AS t FROM ratio WHERE x IS NOT NULL"""

_NAMES = """
names AS (
  SELECT symb, name FROM (
    SELECT *, row_number() OVER (PARTITION BY symb ORDER BY updated_at DESC) AS r FROM symbol_names
  ) WHERE r = 1
)"""

BARS_QUALITY_SQL = """
WITH rowset AS (
  SELECT symb, trade_date, loaded_at, count(*) AS copies, any_value(close_price) AS close_price
  FROM daily_bars GROUP BY symb, trade_date, loaded_at
),
days AS (
  SELECT symb, trade_date, sum(copies) AS n_rows, sum(copies - 1) AS n_repeats, count(*) AS n_versions,
         arg_max(close_price, loaded_at) AS winner,
         sum(CASE WHEN loaded_at > CAST(trade_date AS TIMESTAMP) + INTERVAL 1 DAY THEN 1 ELSE 0 END) AS n_late
  FROM rowset GROUP BY symb, trade_date
)
SELECT symb, CAST(sum(n_rows) AS BIGINT) AS n_rows, CAST(sum(n_repeats) AS BIGINT) AS n_repeats,
       CAST(count(*) FILTER (WHERE n_versions > 1) AS BIGINT) AS n_corrected,
       CAST(count(*) FILTER (WHERE winner IS NULL) AS BIGINT) AS n_null_price,
       CAST(sum(n_late) AS BIGINT) AS n_late,
       CAST(count(*) FILTER (WHERE winner IS NOT NULL) AS BIGINT) AS n_bars
FROM days GROUP BY symb"""

FLAT_STRETCHES_SQL = _with(_CLEAN) + f""",
ordered AS (
  SELECT *, row_number() OVER (PARTITION BY symb ORDER BY trade_date DESC) <= {N} AS in_hist,
         CASE WHEN lag(price) OVER (PARTITION BY symb ORDER BY trade_date) = price THEN 0 ELSE 1 END AS change
  FROM clean
),
runs AS (SELECT *, sum(change) OVER (PARTITION BY symb ORDER BY trade_date ROWS UNBOUNDED PRECEDING) AS run FROM ordered)
SELECT symb, min(trade_date) AS start_date, max(trade_date) AS end_date, CAST(count(*) AS INTEGER) AS n_bars,
       any_value(price) AS price, CAST(greatest(0, sum(CAST(in_hist AS INTEGER)) - {M - 1}) AS INTEGER) AS n_flat_windows
FROM runs GROUP BY symb, run HAVING count(*) >= 5"""

SCORE_DISTRIBUTION_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY) + f""",
all_scores AS (
  SELECT s.symb, sc.similarity FROM wstat s JOIN (SELECT DISTINCT symb FROM qlast) q USING (symb)
  LEFT JOIN score sc USING (symb, start_idx) WHERE s.n = {M}
),
binned AS (
  SELECT symb, CASE WHEN similarity IS NULL THEN -1 ELSE least(CAST(floor((similarity + 1) * 10) AS INTEGER), 19) END AS bin
  FROM all_scores
)
SELECT symb, bin, CASE WHEN bin >= 0 THEN -1 + bin / 10.0 END AS bin_lo, count(*) AS n FROM binned GROUP BY symb, bin"""

MATCHED_PRICES_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY) + f"""
SELECT r.symb, CAST(h.idx - r.start_idx AS INTEGER) AS j, strftime(h.trade_date, '%Y%m%d') AS hist_date, h.price AS hist_price
FROM ranked_score r JOIN hist h ON h.symb = r.symb AND h.idx BETWEEN r.start_idx AND r.start_idx + {M - 1}
WHERE r.rank = 1"""

ALIGN_MATCH_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY) + """
SELECT r.symb, CAST(q.j AS INTEGER) AS j, q.label AS rt_date, q.price AS rt_price,
       strftime(h.trade_date, '%Y%m%d') AS hist_date, h.price AS hist_price
FROM ranked_score r JOIN qlast q ON q.symb = r.symb JOIN hist h ON h.symb = r.symb AND h.idx = r.start_idx + q.j
WHERE r.rank = 1"""

ATTACH_NAMES_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY, _NAMES) + """
SELECT r.symb, CAST(r.start_idx AS INTEGER) AS start_idx, r.similarity, n.name
FROM ranked_score r LEFT JOIN names n USING (symb) WHERE r.rank = 1"""

NAMES_LOAD_SQL = _with(_NAMES) + "\nSELECT symb, name FROM names"

QUERY_OVERLAP_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY) + f""",
shared AS (
  SELECT r.symb, r.start_idx, count(q.label) AS n_shared
  FROM ranked_score r JOIN hist h ON h.symb = r.symb AND h.idx BETWEEN r.start_idx AND r.start_idx + {M - 1}
  LEFT JOIN qlast q ON q.symb = r.symb AND q.label = strftime(h.trade_date, '%Y%m%d')
  WHERE r.rank = 1 GROUP BY r.symb, r.start_idx
)
SELECT symb, CAST(start_idx AS INTEGER) AS start_idx, CAST(n_shared AS INTEGER) AS n_shared, n_shared > 0 AS overlaps FROM shared"""

MATCH_FOLLOWTHROUGH_SQL = _with(_CLEAN, _HISTORY, _MESSAGES, _QUERY) + f"""
SELECT r.symb, CAST(h.idx - (r.start_idx + {M - 1}) AS INTEGER) AS k, strftime(h.trade_date, '%Y%m%d') AS hist_date,
       h.price AS hist_price, h.price / e.price - 1 AS ret
FROM ranked_score r
JOIN hist e ON e.symb = r.symb AND e.idx = r.start_idx + {M - 1}
JOIN hist h ON h.symb = r.symb AND h.idx BETWEEN r.start_idx + {M} AND r.start_idx + {M - 1} + 20
WHERE r.rank = 1"""

FILTER_SYMBOLS_SQL = _with(_CLEAN, _MESSAGES) + """
SELECT l.symb, l.kpartition, l.koffset, l.msg_ts, l.symb IN (SELECT symb FROM clean) AS has_history FROM latest l"""

HISTORY_RECONCILE_SQL = _with(_CLEAN, _LINES) + """,
chosen AS (
  SELECT * FROM (
    SELECT file_name, line_no, symb, row_number() OVER (PARTITION BY symb ORDER BY file_name DESC, line_no DESC) AS r FROM line_obj
  ) WHERE r = 1
),
lft AS (SELECT b.symb, b.label AS bar_label, b.price AS json_price FROM line_bar b JOIN chosen c USING (file_name, line_no)),
rgt AS (
  SELECT symb, strftime(trade_date, '%Y%m%d') AS bar_label, price AS bar_price FROM clean
  WHERE symb IN (SELECT symb FROM lft)
    AND strftime(trade_date, '%Y%m%d') BETWEEN (SELECT min(bar_label) FROM lft) AND (SELECT max(bar_label) FROM lft)
)
SELECT coalesce(l.symb, r.symb) AS symb, coalesce(l.bar_label, r.bar_label) AS bar_label, l.json_price, r.bar_price,
       CASE WHEN r.bar_price IS NULL THEN 'json_only' WHEN l.json_price IS NULL THEN 'bars_only' ELSE 'differs' END AS kind
FROM lft l FULL OUTER JOIN rgt r ON l.symb = r.symb AND l.bar_label = r.bar_label
WHERE l.json_price IS DISTINCT FROM r.bar_price"""

MESSAGE_QUARANTINE_SQL = """
WITH rec AS (SELECT DISTINCT kpartition, koffset, msg_ts, msg_value FROM quote_messages),
txt AS (SELECT *, CASE WHEN msg_value IS NOT NULL THEN decode(msg_value) END AS raw FROM rec),
chk AS (
  SELECT *, CASE WHEN raw IS NOT NULL AND json_valid(raw) THEN json_type(raw) = 'OBJECT' ELSE false END AS is_obj FROM txt
),
chk2 AS (
  SELECT *, CASE WHEN is_obj THEN coalesce(json_type(raw, '$.symb') = 'VARCHAR', false) ELSE false END AS has_symb FROM chk
),
priced AS (
  SELECT c.kpartition, c.koffset, count(*) AS n
  FROM (SELECT * FROM chk2 WHERE has_symb) c, unnest(json_keys(c.raw)) AS u(k)
  WHERE regexp_full_match(k, '[0-9]{8}')
    AND json_type(c.raw, '$."' || k || '"') IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'VARCHAR')
    AND isfinite(TRY_CAST(json_extract_string(c.raw, '$."' || k || '"') AS DOUBLE))
  GROUP BY c.kpartition, c.koffset
)
SELECT c.kpartition, c.koffset, c.msg_ts,
       CASE WHEN c.msg_value IS NULL THEN 'null_value' WHEN NOT c.is_obj THEN 'not_one_object'
            WHEN NOT c.has_symb THEN 'no_symb' ELSE 'no_prices' END AS reason,
       c.raw
FROM chk2 c LEFT JOIN priced p USING (kpartition, koffset)
WHERE c.msg_value IS NULL OR NOT c.is_obj OR NOT c.has_symb OR p.n IS NULL"""

HISTORY_JSON_QUARANTINE_SQL = """
SELECT file_name, line_no,
       CASE WHEN regexp_full_match(line, '\\s*') THEN 'empty'
            WHEN NOT is_obj THEN 'not_one_object'
            ELSE 'no_symb' END AS reason,
       CAST(length(line) AS INTEGER) AS length
FROM (
  SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE false END AS is_obj FROM history_json
) h
WHERE regexp_full_match(line, '\\s*') OR NOT is_obj
   OR CASE WHEN is_obj THEN coalesce(json_type(line, '$.symb'), '') <> 'VARCHAR' ELSE true END"""

BY_QUERY = {
    "bars_clean": BARS_CLEAN_SQL,
    "symbol_universe": SYMBOL_UNIVERSE_SQL,
    "time_axis": TIME_AXIS_SQL,
    "window_min_range": WINDOW_MIN_RANGE_SQL,
    "latest_snapshot": LATEST_SNAPSHOT_SQL,
    "window_correlations": WINDOW_CORRELATIONS_SQL,
    "best_window": BEST_WINDOW_SQL,
    "pattern_search": PATTERN_SEARCH_SQL,
    "top_k_matches": TOP_K_MATCHES_SQL,
    "pattern_report": PATTERN_REPORT_SQL,
    "message_dedup": MESSAGE_DEDUP_SQL,
    "stream_micro_batches": STREAM_MICRO_BATCHES_SQL,
    "stream_late_messages": STREAM_LATE_MESSAGES_SQL,
    "batch_version": BATCH_VERSION_SQL,
    "history_json_scan": HISTORY_JSON_SCAN_SQL,
    "unpivot_prices": UNPIVOT_PRICES_SQL,
    "truncate6": TRUNCATE6_SQL,
    "bars_quality": BARS_QUALITY_SQL,
    "flat_stretches": FLAT_STRETCHES_SQL,
    "score_distribution": SCORE_DISTRIBUTION_SQL,
    "matched_prices": MATCHED_PRICES_SQL,
    "align_match": ALIGN_MATCH_SQL,
    "attach_names": ATTACH_NAMES_SQL,
    "names_load": NAMES_LOAD_SQL,
    "query_overlap": QUERY_OVERLAP_SQL,
    "match_followthrough": MATCH_FOLLOWTHROUGH_SQL,
    "filter_symbols": FILTER_SYMBOLS_SQL,
    "history_reconcile": HISTORY_RECONCILE_SQL,
    "message_quarantine": MESSAGE_QUARANTINE_SQL,
    "history_json_quarantine": HISTORY_JSON_QUARANTINE_SQL,
}
