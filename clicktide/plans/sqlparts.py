"""SQL fragments shared by the reference queries (DuckDB dialect).

The reference SQL states each job's result independently of the Spark code; the
tests run it in DuckDB over the same Parquet tables and compare.  Fragments:
the event-time parse, its UTC date and hour, the event-type allow-list, and
the keep-latest ranking.
"""

# event_ts read as an ISO-8601 instant: text must start with YYYY-MM-DD; a
# missing zone means UTC.
EVENT_TS_PARSE_SQL = (
    "CASE WHEN regexp_matches(event_ts, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') "
    "THEN try_cast(CASE WHEN regexp_matches(event_ts, '(Z|[+-][0-9]{2}:?[0-9]{2})$') "
    "THEN event_ts ELSE event_ts || '+00:00' END AS TIMESTAMPTZ) END"
)

EVENT_TYPES_SQL = "('click', 'search', 'play', 'pause', 'purchase', 'signup', 'logout')"

# event_log with event_ts_ts, event_date (UTC) and event_hour (UTC).
PARSED_EVENT_LOG_CTE = f"""parsed AS (
  SELECT p.*,
         CAST(timezone('UTC', p.event_ts_ts) AS DATE) AS event_date,
         CAST(hour(timezone('UTC', p.event_ts_ts)) AS INTEGER) AS event_hour
  FROM (SELECT event_log.*, {EVENT_TS_PARSE_SQL} AS event_ts_ts FROM event_log) p
)"""

# Every rule a row breaks, in rule order.
REASONS_SQL = f"""list_filter([
    CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
    CASE WHEN event_ts_ts IS NULL THEN 'bad_timestamp' END,
    CASE WHEN user_id IS NULL THEN 'missing_user_id' END,
    CASE WHEN event_type IS NULL OR event_type NOT IN {EVENT_TYPES_SQL} THEN 'bad_event_type' END
  ], lambda x: x IS NOT NULL)"""

# Copies of an event: latest load first, then greatest file, then payload values.
VERSION_ORDER_SQL = ", ".join(
    f"{c} DESC NULLS LAST"
    for c in (
        "ingest_ts", "source_file", "event_ts", "user_id", "session_id", "event_type", "page",
        "device.device_type", "device.os", "device.browser",
        "geo.country", "geo.region", "geo.city", "geo.ip",
        "user_props.plan", "user_props.signup_date", "user_props.referral_source",
        "list_sort(map_entries(props))",
    )
)

# Latest copy per non-NULL event_id; NULL-id rows all kept.
KEPT_CTE = f"""{PARSED_EVENT_LOG_CTE},
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY event_id ORDER BY {VERSION_ORDER_SQL}) AS rn
  FROM parsed
),
kept AS (SELECT * EXCLUDE (rn), {REASONS_SQL} AS reasons FROM ranked WHERE event_id IS NULL OR rn = 1)"""

# Props value read as a number truncated toward zero; NULL when not a 32-bit integer.
def int_prop_sql(key: str) -> str:
    return f"try_cast(trunc(try_cast(props['{key}'] AS DOUBLE)) AS INTEGER)"


FLAT_SELECT_SQL = """event_ts_ts, ingest_ts, event_date, event_hour, event_id, user_id, session_id,
  event_type, page, source_file,
  device.device_type AS device_type, device.os AS device_os, device.browser AS device_browser,
  geo.country AS geo_country, geo.region AS geo_region, geo.city AS geo_city, geo.ip AS geo_ip,
  user_props.plan AS user_plan, user_props.signup_date AS user_signup_date,
  user_props.referral_source AS referral_source"""

PROPS_SELECT_SQL = f"""props['search_query'] AS prop_search_query,
  props['video_id'] AS prop_video_id,
  {int_prop_sql('duration')} AS prop_duration,
  props['clicked_element'] AS prop_clicked_element,
  props['content_category'] AS prop_content_category,
  props['product_id'] AS prop_product_id,
  {int_prop_sql('amount')} AS prop_amount"""
