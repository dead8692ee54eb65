"""Behaviour analytics jobs over normalized events: sessions, users, commerce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clicktide.operators import commerce, recommend, sessions, traffic, users
from clicktide.operators.metrics import active_users_by
from clicktide.session import ensure_checkpoint_dir
from clicktide.sources.tables import normalized_events


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.session_summary(normalized_events(spark, data_dir))


SESSION_SUMMARY_SQL = """SELECT session_id, user_id, min(event_ts_ts) AS start_ts, max(event_ts_ts) AS end_ts,
  (epoch_us(max(event_ts_ts)) - epoch_us(min(event_ts_ts))) / 1000000.0 AS duration_seconds,
  count(*) AS events, count_if(event_type = 'purchase') AS purchases,
  CAST(sum(CASE WHEN event_type = 'purchase' THEN prop_amount END) AS BIGINT) AS revenue
FROM normalized_events WHERE session_id IS NOT NULL GROUP BY session_id, user_id"""


def sessionize_by_inactivity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessionize_by_inactivity(normalized_events(spark, data_dir))


SESSIONIZE_BY_INACTIVITY_SQL = """WITH o AS (
  SELECT event_id, user_id, event_ts_ts,
         lag(event_ts_ts) OVER (PARTITION BY user_id ORDER BY event_ts_ts, event_id) AS prev
  FROM normalized_events
),
r AS (
  SELECT *, sum(CASE WHEN prev IS NULL OR epoch_us(event_ts_ts) - epoch_us(prev) > 1800000000 THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY event_ts_ts, event_id ROWS UNBOUNDED PRECEDING) - 1 AS session_no
  FROM o
)
SELECT event_id, user_id, CAST(session_no AS INTEGER) AS session_no,
  first_value(event_ts_ts) OVER (PARTITION BY user_id, session_no ORDER BY event_ts_ts, event_id) AS session_start
FROM r"""


def sessionize_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.sessionize_by_count(normalized_events(spark, data_dir))


SESSIONIZE_BY_COUNT_SQL = """SELECT event_id, user_id, CAST(seq AS INTEGER) AS event_seq,
  CAST((seq - 1) // 20 AS INTEGER) AS session_no
FROM (SELECT event_id, user_id,
        row_number() OVER (PARTITION BY user_id ORDER BY event_ts_ts, event_id) AS seq
      FROM normalized_events)"""


def user_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.user_daily_activity(normalized_events(spark, data_dir))


USER_DAILY_ACTIVITY_SQL = """SELECT user_id, event_date, count(*) AS events,
  count(DISTINCT session_id) AS sessions, count_if(event_type = 'purchase') AS purchases,
  CAST(sum(CASE WHEN event_type = 'purchase' THEN prop_amount END) AS BIGINT) AS revenue
FROM normalized_events GROUP BY user_id, event_date"""


def page_transition_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return sessions.page_transition_counts(normalized_events(spark, data_dir))


PAGE_TRANSITION_COUNTS_SQL = """SELECT from_page, to_page, count(*) AS transitions FROM (
  SELECT lag(page) OVER w AS from_page, page AS to_page, row_number() OVER w AS rn
  FROM normalized_events WHERE session_id IS NOT NULL
  WINDOW w AS (PARTITION BY session_id ORDER BY event_ts_ts, event_id)
) WHERE rn > 1 GROUP BY from_page, to_page"""


def latest_user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.latest_user_profile(normalized_events(spark, data_dir))


LATEST_USER_PROFILE_SQL = """WITH p AS (
  SELECT user_id, user_plan, user_signup_date, referral_source, event_ts_ts,
    row_number() OVER (PARTITION BY user_id ORDER BY event_ts_ts DESC, event_id DESC) AS rn
  FROM normalized_events WHERE user_plan IS NOT NULL
),
c AS (SELECT user_id, count(*) AS events FROM normalized_events GROUP BY user_id)
SELECT c.user_id, p.user_plan, p.user_signup_date, p.referral_source, p.event_ts_ts AS as_of, c.events
FROM c LEFT JOIN p ON p.user_id = c.user_id AND p.rn = 1"""


def user_plan_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.user_plan_history(normalized_events(spark, data_dir))


USER_PLAN_HISTORY_SQL = """WITH o AS (
  SELECT user_id, user_plan, event_ts_ts, event_id,
    lag(user_plan) OVER (PARTITION BY user_id ORDER BY event_ts_ts, event_id) AS prev_plan
  FROM normalized_events WHERE user_plan IS NOT NULL
),
r AS (
  SELECT *, sum(CASE WHEN prev_plan IS NULL OR prev_plan <> user_plan THEN 1 ELSE 0 END)
    OVER (PARTITION BY user_id ORDER BY event_ts_ts, event_id ROWS UNBOUNDED PRECEDING) AS run
  FROM o
),
p AS (
  SELECT user_id, run, any_value(user_plan) AS user_plan, min(event_ts_ts) AS valid_from, count(*) AS events
  FROM r GROUP BY user_id, run
)
SELECT user_id, user_plan, valid_from,
  lead(valid_from) OVER (PARTITION BY user_id ORDER BY run) AS valid_to, events
FROM p"""


def new_vs_returning_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.new_vs_returning_users(normalized_events(spark, data_dir))


NEW_VS_RETURNING_USERS_SQL = """WITH pairs AS (SELECT DISTINCT user_id, event_date FROM normalized_events),
f AS (SELECT user_id, min(event_date) AS first_date FROM pairs GROUP BY user_id)
SELECT event_date, count(*) AS active_users, count_if(event_date = first_date) AS new_users,
  count(*) - count_if(event_date = first_date) AS returning_users
FROM pairs JOIN f USING (user_id) GROUP BY event_date"""


def retention_by_first_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.retention_by_first_seen(normalized_events(spark, data_dir))


RETENTION_BY_FIRST_SEEN_SQL = """WITH pairs AS (SELECT DISTINCT user_id, event_date FROM normalized_events),
f AS (SELECT user_id, min(event_date) AS cohort_date FROM pairs GROUP BY user_id),
c AS (
  SELECT f.cohort_date, CAST(datediff('day', f.cohort_date, p.event_date) AS INTEGER) AS day_offset,
         count(*) AS active_users
  FROM pairs p JOIN f USING (user_id) GROUP BY 1, 2
)
SELECT c.*, (SELECT count(*) FROM f WHERE f.cohort_date = c.cohort_date) AS cohort_users FROM c"""


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.rolling_active_users(normalized_events(spark, data_dir), 7, "wau")


ROLLING_7DAY_ACTIVE_USERS_SQL = """WITH d AS (SELECT DISTINCT event_date FROM normalized_events)
SELECT d.event_date, count(DISTINCT n.user_id) AS wau
FROM d JOIN normalized_events n ON n.event_date BETWEEN d.event_date - 6 AND d.event_date
GROUP BY d.event_date"""


def ordered_user_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    return users.ordered_user_funnel(normalized_events(spark, data_dir))


ORDERED_USER_FUNNEL_SQL = """WITH e AS (
  SELECT user_id, event_date, event_type, {'ts': event_ts_ts, 'id': event_id} AS pos FROM normalized_events
),
s AS (SELECT user_id, event_date, min(pos) AS p FROM e WHERE event_type = 'search' GROUP BY 1, 2),
c AS (SELECT e.user_id, e.event_date, min(e.pos) AS p FROM e JOIN s USING (user_id, event_date)
      WHERE e.event_type = 'click' AND e.pos > s.p GROUP BY 1, 2),
v AS (SELECT e.user_id, e.event_date, min(e.pos) AS p FROM e JOIN c USING (user_id, event_date)
      WHERE e.event_type = 'play' AND e.pos > c.p GROUP BY 1, 2),
b AS (SELECT e.user_id, e.event_date, min(e.pos) AS p FROM e JOIN v USING (user_id, event_date)
      WHERE e.event_type = 'purchase' AND e.pos > v.p GROUP BY 1, 2)
SELECT s.event_date, count(*) AS searched, count(c.p) AS clicked, count(v.p) AS played, count(b.p) AS purchased
FROM s LEFT JOIN c USING (user_id, event_date) LEFT JOIN v USING (user_id, event_date)
  LEFT JOIN b USING (user_id, event_date)
GROUP BY s.event_date"""


def revenue_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.revenue_by_product(normalized_events(spark, data_dir))


REVENUE_BY_PRODUCT_SQL = """SELECT prop_product_id, count(*) AS purchases, count(prop_amount) AS priced_purchases,
  CAST(sum(prop_amount) AS BIGINT) AS revenue, avg(prop_amount) AS avg_amount,
  count(DISTINCT user_id) AS buyers
FROM normalized_events WHERE event_type = 'purchase' GROUP BY prop_product_id"""


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.top_products_by_revenue(normalized_events(spark, data_dir))


TOP_PRODUCTS_BY_REVENUE_SQL = """SELECT event_date, CAST(rank AS INTEGER) AS rank, prop_product_id, revenue FROM (
  SELECT event_date, prop_product_id, CAST(sum(prop_amount) AS BIGINT) AS revenue,
    row_number() OVER (PARTITION BY event_date ORDER BY sum(prop_amount) DESC, prop_product_id) AS rank
  FROM normalized_events
  WHERE event_type = 'purchase' AND prop_product_id IS NOT NULL AND prop_amount IS NOT NULL
  GROUP BY event_date, prop_product_id
) WHERE rank <= 5"""


def top_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.top_search_queries(normalized_events(spark, data_dir))


TOP_SEARCH_QUERIES_SQL = """WITH q AS (
  SELECT event_date, nullif(lower(trim(nfc_normalize(prop_search_query), ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11))), '') AS query
  FROM normalized_events WHERE event_type = 'search' AND prop_search_query IS NOT NULL
),
c AS (SELECT event_date, query, count(*) AS searches FROM q WHERE query IS NOT NULL GROUP BY 1, 2)
SELECT event_date, CAST(rank AS INTEGER) AS rank, query, searches FROM (
  SELECT *, row_number() OVER (PARTITION BY event_date ORDER BY searches DESC, query) AS rank FROM c
) WHERE rank <= 10"""


def video_play_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.video_play_stats(normalized_events(spark, data_dir))


VIDEO_PLAY_STATS_SQL = """SELECT prop_video_id, count(*) AS plays, count(DISTINCT user_id) AS viewers,
  CAST(sum(prop_duration) AS BIGINT) AS total_duration, avg(prop_duration) AS avg_duration
FROM normalized_events WHERE event_type = 'play' GROUP BY prop_video_id"""


def revenue_by_country_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.revenue_by(normalized_events(spark, data_dir), "geo_country", "device_type")


REVENUE_BY_COUNTRY_DEVICE_SQL = """SELECT geo_country, device_type, count(*) AS purchases,
  CAST(sum(prop_amount) AS BIGINT) AS revenue, count(DISTINCT user_id) AS buyers
FROM normalized_events WHERE event_type = 'purchase' GROUP BY geo_country, device_type"""


def plan_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.revenue_by(normalized_events(spark, data_dir), "event_date", "user_plan")


PLAN_REVENUE_SPLIT_SQL = """SELECT event_date, user_plan, count(*) AS purchases,
  CAST(sum(prop_amount) AS BIGINT) AS revenue, count(DISTINCT user_id) AS buyers
FROM normalized_events WHERE event_type = 'purchase' GROUP BY event_date, user_plan"""


def referral_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.referral_attribution(normalized_events(spark, data_dir))


REFERRAL_ATTRIBUTION_SQL = """SELECT referral_source, count(DISTINCT user_id) AS users,
  count_if(event_type = 'signup') AS signups, count_if(event_type = 'purchase') AS purchases,
  CAST(sum(CASE WHEN event_type = 'purchase' THEN prop_amount END) AS BIGINT) AS revenue
FROM normalized_events GROUP BY referral_source"""


def hourly_volume_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    return commerce.hourly_volume_outliers(normalized_events(spark, data_dir))


HOURLY_VOLUME_OUTLIERS_SQL = """WITH d AS (SELECT DISTINCT event_date FROM normalized_events),
g AS (SELECT d.event_date, CAST(h.range AS INTEGER) AS event_hour FROM d, range(24) h),
c AS (SELECT event_date, event_hour, count(*) AS n FROM normalized_events GROUP BY 1, 2),
cells AS (SELECT g.event_date, g.event_hour, coalesce(c.n, 0) AS events
          FROM g LEFT JOIN c ON c.event_date = g.event_date AND c.event_hour = g.event_hour),
s AS (SELECT *, avg(events) OVER (PARTITION BY event_hour) AS mean,
             stddev_pop(events) OVER (PARTITION BY event_hour) AS stddev FROM cells)
SELECT event_date, event_hour, CAST(events AS BIGINT) AS events, mean, stddev, (events - mean) / stddev AS z
FROM s WHERE stddev > 0 AND abs(events - mean) > 3 * stddev"""


def active_users_by_device(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_users_by(normalized_events(spark, data_dir), "event_date", "device_type")


def active_users_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct active users per event date and country (NULL is a country of its own)."""
    return active_users_by(normalized_events(spark, data_dir), "event_date", "geo_country")


ACTIVE_USERS_BY_COUNTRY_SQL = """SELECT event_date, geo_country, count(DISTINCT user_id) AS active_users
FROM normalized_events GROUP BY event_date, geo_country"""


def crawler_burst_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """User-hours with >= 10 events and over 5x the user's median active hour."""
    return traffic.crawler_bursts(normalized_events(spark, data_dir))


CRAWLER_BURST_REPORT_SQL = """WITH h AS (
  SELECT user_id, event_date, event_hour, count(*) AS events FROM normalized_events GROUP BY ALL
),
m AS (SELECT user_id, median(events) AS median_hourly_events FROM h GROUP BY user_id)
SELECT h.user_id, h.event_date, CAST(h.event_hour AS INTEGER) AS event_hour, h.events,
  CAST(m.median_hourly_events AS DOUBLE) AS median_hourly_events, h.events / m.median_hourly_events AS ratio
FROM h JOIN m USING (user_id)
WHERE h.events >= 10 AND h.events > 5 * m.median_hourly_events"""


def session_length_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions by length and duration, to watch engagement shift and to spot crawlers."""
    return sessions.session_length_distribution(normalized_events(spark, data_dir))


SESSION_LENGTH_DISTRIBUTION_SQL = """WITH s AS (
  SELECT CAST(timezone('UTC', min(event_ts_ts)) AS DATE) AS session_date, count(*) AS n,
         epoch_us(max(event_ts_ts)) - epoch_us(min(event_ts_ts)) AS us
  FROM normalized_events WHERE session_id IS NOT NULL GROUP BY session_id, user_id
)
SELECT session_date, CAST(CASE WHEN n >= 21 THEN 21 WHEN n >= 11 THEN 11 WHEN n >= 6 THEN 6 WHEN n >= 2 THEN 2 ELSE 1 END AS INTEGER) AS min_events,
  CAST(CASE WHEN us >= 604800000000 THEN 604800 WHEN us >= 86400000000 THEN 86400 WHEN us >= 3600000000 THEN 3600
    WHEN us >= 600000000 THEN 600 WHEN us >= 60000000 THEN 60 ELSE 0 END AS INTEGER) AS min_seconds, count(*) AS sessions
FROM s GROUP BY 1, 2, 3"""


def search_revenue_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Searches, purchases, buyers and revenue of every search query; the last search before a purchase sold it."""
    return commerce.search_revenue_attribution(normalized_events(spark, data_dir))


SEARCH_REVENUE_ATTRIBUTION_SQL = r"""WITH e AS (
  SELECT *, nullif(lower(trim(nfc_normalize(CASE WHEN event_type = 'search' THEN prop_search_query END), E' \t\n\r\f\v')), '') AS query
  FROM normalized_events
), credited AS (
  SELECT p.event_id, p.user_id, p.prop_amount, arg_max(s.query, (s.event_ts_ts, s.event_id)) AS query
  FROM e p LEFT JOIN e s ON s.query IS NOT NULL AND s.user_id = p.user_id AND s.session_id = p.session_id AND s.event_ts_ts < p.event_ts_ts
  WHERE p.event_type = 'purchase' GROUP BY 1, 2, 3
), sold AS (
  SELECT query, count(*) AS purchases, count(DISTINCT user_id) AS buyers, CAST(sum(prop_amount) AS BIGINT) AS revenue FROM credited GROUP BY query
), asked AS (SELECT query, count(*) AS searches FROM e WHERE query IS NOT NULL GROUP BY query)
SELECT coalesce(a.query, s.query) AS query, coalesce(searches, 0) AS searches, coalesce(purchases, 0) AS purchases, coalesce(buyers, 0) AS buyers, revenue
FROM asked a FULL JOIN sold s ON a.query = s.query"""


def recommend_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten products for every buyer, learned from what buyers with similar purchases bought."""
    ensure_checkpoint_dir(spark)
    return recommend.recommend_products(normalized_events(spark, data_dir))
