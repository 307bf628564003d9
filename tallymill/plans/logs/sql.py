"""DuckDB SQL equivalents of the log queries."""

LOGGED_AT = r"""
    CASE WHEN regexp_full_match(date, '\d{1,10}(\.\d+)?') THEN make_timestamp(
        try_cast(split_part(date, '.', 1) AS BIGINT) * 1000000
        + try_cast(left(split_part(date, '.', 2) || '000000', 6) AS BIGINT)) END"""

_DEVICE_AT = r"""
    CASE WHEN sdk_date LIKE '%/0000 %' THEN NULL
         WHEN regexp_full_match(sdk_date, '\d\d?/\d\d?/\d{4} ([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d')
         THEN try(strptime(sdk_date, '%m/%d/%Y %H:%M:%S'))
         WHEN regexp_full_match(sdk_date,
             '\d\d?/\d\d?/\d{4} (0?[1-9]|1[0-2]):[0-5]?\d:[0-5]?\d (AM|PG|SA|PM|CH|PTG)')
         THEN try(strptime(
             regexp_replace(regexp_replace(sdk_date, 'PG|SA', 'AM'), 'CH|PTG', 'PM'),
             '%m/%d/%Y %I:%M:%S %p')) END"""

_TIMESTAMPED_LOGS = f"(SELECT *, {LOGGED_AT} AS ts FROM app_logs WHERE ts IS NOT NULL)"
ERRORS = f"(SELECT * FROM {_TIMESTAMPED_LOGS} WHERE severity = 'Error')"
_DEVICE_ERRORS = f"""
    (SELECT *, {_DEVICE_AT} AS ts FROM app_logs WHERE severity = 'Error' AND ts IS NOT NULL)"""


def _minute_alerts(errors_sql: str) -> str:
    return f"""
    SELECT 'errors_per_time' AS rule_name, 'Detected ' || n || ' fatal errors at ' || t AS message,
           t AS timestamp
    FROM (SELECT date_trunc('minute', ts) AS t, count(*) AS n FROM {errors_sql} GROUP BY 1)
    WHERE n > 10"""


def hours_above_threshold(errors_sql: str) -> str:
    return f"""
    SELECT date_trunc('hour', ts) AS window_start, bundle_id, count(*) AS errors
    FROM {errors_sql} WHERE bundle_id <> '' GROUP BY 1, 2 HAVING count(*) > 10"""


def _bundle_alerts(errors_sql: str) -> str:
    return f"""
    SELECT 'errors_per_time_and_attribute' AS rule_name,
           'Attribute ''' || bundle_id || ''' has ' || errors || ' errors at ' || window_start
               AS message,
           window_start AS timestamp
    FROM ({hours_above_threshold(errors_sql)})"""


PARSED_TIMES = (
    f"SELECT line_no, {LOGGED_AT} AS logged_at, {_DEVICE_AT} AS device_at FROM app_logs"
)

MINUTE_ALERTS = _minute_alerts(ERRORS)

BUNDLE_ALERTS = _bundle_alerts(ERRORS)

STANDARD_ALERTS = f"{MINUTE_ALERTS} UNION ALL {BUNDLE_ALERTS}"

DEVICE_CLOCK_ALERTS = (
    f"{_minute_alerts(_DEVICE_ERRORS)} UNION ALL {_bundle_alerts(_DEVICE_ERRORS)}"
)

OPERATIONS_ALERTS = f"""
SELECT 'errors_per_model' AS rule_name, time_bucket(INTERVAL 10 MINUTE, ts) AS timestamp,
       model AS attribute, count(*) AS count, count(*) || ' errors on ' || model AS message
FROM {ERRORS} WHERE model <> '' GROUP BY 2, 3 HAVING count(*) > 10
UNION ALL
SELECT 'warnings_per_country', time_bucket(INTERVAL 1 DAY, ts), country_code, count(*),
       count(*) || ' warnings in ' || country_code
FROM {_TIMESTAMPED_LOGS} WHERE severity = 'Warning' AND country_code <> '' GROUP BY 2, 3 HAVING count(*) > 5
UNION ALL
SELECT 'live_failures', time_bucket(INTERVAL 15 MINUTE, ts), 'all', count(*),
       count(*) || ' live failures'
FROM {_TIMESTAMPED_LOGS} WHERE severity IN ('Error', 'Exception') AND test_mode IS DISTINCT FROM 'True'
GROUP BY 2 HAVING count(*) > 12"""

SLIDING_BURSTS = f"""
SELECT rule_name, attribute, window_start, max(burst) AS peak_errors
FROM (SELECT 'any_minute' AS rule_name, 'all' AS attribute,
             date_trunc('minute', ts) AS window_start,
             count(*) OVER (ORDER BY epoch_us(ts) RANGE 59999999 PRECEDING) AS burst
      FROM {ERRORS}
      UNION ALL
      SELECT 'any_hour', bundle_id, date_trunc('hour', ts),
             count(*) OVER (PARTITION BY bundle_id ORDER BY epoch_us(ts) RANGE 3599999999 PRECEDING)
      FROM {ERRORS} WHERE bundle_id <> '')
WHERE burst > 10 GROUP BY 1, 2, 3"""

INCIDENTS = f"""
SELECT bundle_id, min(window_start) AS started_at, max(window_start) + INTERVAL 1 HOUR AS ended_at,
       sum(h.errors)::BIGINT AS errors, max(h.errors) AS peak_errors
FROM (SELECT *, sum(begins::INT) OVER (PARTITION BY bundle_id ORDER BY window_start) AS incident
      FROM (SELECT *, window_start - INTERVAL 1 HOUR IS DISTINCT FROM
                lag(window_start) OVER (PARTITION BY bundle_id ORDER BY window_start) AS begins
            FROM ({hours_above_threshold(ERRORS)}))) h
GROUP BY bundle_id, incident"""

ERROR_SHARE_BY_RELEASE = """
SELECT bundle_id, appv, count(*) AS row_count, count(*) FILTER (severity = 'Error') AS errors,
       errors / row_count AS error_share,
       count(DISTINCT session_id) FILTER (severity = 'Error' AND session_id <> '') AS sessions_hit,
       any_value(code) AS top_error_code
FROM app_logs
LEFT JOIN (SELECT bundle_id, appv, error_code AS code FROM app_logs
           WHERE severity = 'Error' AND error_code <> '' GROUP BY 1, 2, 3
           QUALIFY row_number()
               OVER (PARTITION BY bundle_id, appv ORDER BY count(*) DESC, code) = 1)
    USING (bundle_id, appv)
WHERE bundle_id <> '' AND appv <> '' GROUP BY 1, 2"""

SESSION_ERROR_STREAKS = f"""
SELECT session_id, sum(n)::BIGINT AS errors, count(*) AS streaks, max(n) AS longest_streak
FROM (SELECT session_id, count(*) AS n
      FROM (SELECT *, count(*) FILTER (severity IS DISTINCT FROM 'Error')
                      OVER (PARTITION BY session_id ORDER BY ts, line_no) AS breaks
            FROM {_TIMESTAMPED_LOGS} WHERE session_id <> '')
      WHERE severity = 'Error' GROUP BY session_id, breaks)
GROUP BY 1"""

DELAYED_ERRORS = f"""
    (SELECT *, epoch_us(max(ts) OVER (ORDER BY line_no)) - epoch_us(ts) AS late FROM {ERRORS})"""

LATENESS_PROFILE = f"""
SELECT band, count(late) AS errors, count(late) / nullif(sum(count(late)) OVER (), 0) AS share
FROM (VALUES ('none', -1, 0), ('to_10s', 0, 10), ('to_10m', 10, 600), ('to_1h', 600, 3600),
             ('to_1d', 3600, 86400), ('over_1d', 86400, 99999999999)) b(band, low, high)
LEFT JOIN {DELAYED_ERRORS} ON late > low::BIGINT * 1000000 AND late <= high * 1000000
GROUP BY 1"""

AFFECTED_DEVICES_EXACT = f"""
SELECT bundle_id, coalesce(day, 'all') AS period, count(*) AS errors,
       count(DISTINCT adv_id) FILTER (adv_id NOT IN ('', '00000000-0000-0000-0000-000000000000'))
           AS devices
FROM (SELECT *, ts::DATE::VARCHAR AS day FROM {ERRORS} WHERE bundle_id <> '')
GROUP BY GROUPING SETS ((bundle_id, day), (bundle_id))"""

DAILY_SUMMARY = f"""
SELECT coalesce(({LOGGED_AT})::DATE::VARCHAR, 'quarantine') AS day, count(*) AS row_count,
       count(*) FILTER (severity = 'Error') AS errors,
       count(DISTINCT nullif(bundle_id, '')) AS bundles
FROM app_logs GROUP BY 1"""

MINUTE_COUNTS = f"""
SELECT date_trunc('minute', ts) AS window_start, count(*) AS errors, count(*) > 10 AS alert
FROM {ERRORS} GROUP BY 1"""

FIRST_LINES = "SELECT * FROM app_logs ORDER BY line_no LIMIT 20"

ERROR_LINES = """
SELECT line_no, bundle_id, error_code, error_message FROM app_logs WHERE severity = 'Error'"""

SERVER_TIMES = f"SELECT line_no, {LOGGED_AT} AS logged_at FROM app_logs"

DEVICE_TIMES = f"SELECT line_no, {_DEVICE_AT} AS device_at FROM app_logs"

SEVERITY_COUNTS = """
SELECT severity, count(*) AS count FROM app_logs WHERE severity IS NOT NULL
GROUP BY 1 ORDER BY 2 DESC, 1"""

SEVERITY_RUNS = """
SELECT row_number() OVER (ORDER BY min(line_no)) - 1 AS run_pos, severity AS value,
       count(*) AS run_length
FROM (SELECT *, row_number() OVER (ORDER BY line_no)
                - row_number() OVER (PARTITION BY severity ORDER BY line_no) AS others_before
      FROM app_logs)
GROUP BY severity, others_before"""

MOST_COMMON_ERROR_CODE = """
SELECT error_code, count(*) AS count FROM app_logs WHERE severity = 'Error' AND error_code <> ''
GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 1"""

LINES_PER_BUNDLE = """
SELECT bundle_id, count(*) AS lines, count(session_id) AS in_sessions FROM app_logs GROUP BY 1"""

BUNDLES_WITH_MULTIPLE_VERSIONS = """
SELECT bundle_id, count(DISTINCT appv) AS versions FROM app_logs WHERE bundle_id IS NOT NULL
GROUP BY 1 HAVING versions > 1"""

ALERTS_WITH_LOGGER_RULE = f"""{STANDARD_ALERTS}
UNION ALL
SELECT 'exceptions_per_logger', 'Logger ' || sdkv || ' threw ' || n || ' exceptions from ' || t, t
FROM (SELECT time_bucket(INTERVAL 1 DAY, ts) AS t, sdkv, count(*) AS n
      FROM {_TIMESTAMPED_LOGS} WHERE severity = 'Exception' AND sdkv <> '' GROUP BY 1, 2)
WHERE n > 3"""

ALERT_LOG_LINES = f"""
SELECT 'ALERT >>> [' || rule_name || '] - '
       || replace(replace(message, chr(13), '\\r'), chr(10), '\\n') AS line
FROM ({STANDARD_ALERTS})"""
