"""Reports on breaker trips, their causes and gaps in detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratebreaker.analytics import blind_spots, device_groups, trips
from ratebreaker.config import DEFAULT_LIMITS, Limits
from ratebreaker.plans.common import WITH_MESSAGES, read_messages
from ratebreaker.sources.tables import read_records


def trip_episodes(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Merge each breaker's consecutive tripped windows into episodes."""
    return trips.trip_episodes(read_messages(spark, data_dir), limits)


TRIP_EPISODES_SQL = f"""{WITH_MESSAGES}
SELECT id, min(window_begin) AS episode_begin, max(window_begin) + 600 AS episode_end,
       count(*) AS tripped_windows, sum(accumulate)::BIGINT AS messages,
       max(accumulate) AS peak_count
FROM (SELECT *, window_begin - 600 * row_number() OVER (PARTITION BY id ORDER BY window_begin)
                    AS episode
      FROM breaker_counts WHERE accumulate > threshold)
GROUP BY id, episode
"""


def overload_top_devices(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the top five devices by message count for each window with a global trip."""
    return trips.overload_top_devices(read_messages(spark, data_dir), limits)


OVERLOAD_TOP_DEVICES_SQL = f"""{WITH_MESSAGES}
SELECT window_begin,
       (row_number() OVER (same_window ORDER BY accumulate DESC, device_token))::INTEGER AS place,
       device_token, accumulate, accumulate / sum(accumulate) OVER same_window AS load_share,
       accumulate > 10 AS is_over_threshold
FROM counts WINDOW same_window AS (PARTITION BY window_begin)
QUALIFY place <= 5 AND sum(accumulate) OVER same_window > 100
"""


def fair_share_limits(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute the per-device cap that would shed 25% of each overloaded window's load."""
    return trips.fair_share_limits(read_messages(spark, data_dir), limits)


FAIR_SHARE_LIMITS_SQL = f"""{WITH_MESSAGES}, caps AS (
    SELECT window_begin, max(cap) AS fair_cap
    FROM (SELECT window_begin,
                 (sum(accumulate) OVER heaviest
                  - sum(accumulate) OVER (PARTITION BY window_begin) / 4)
                 / count(*) OVER heaviest AS cap
          FROM counts WINDOW heaviest AS (PARTITION BY window_begin ORDER BY accumulate DESC))
    GROUP BY window_begin
)
SELECT window_begin, sum(accumulate)::BIGINT AS accumulate, count(*) AS devices, fair_cap,
       count(*) FILTER (counts.accumulate > fair_cap) AS capped_devices
FROM counts JOIN caps USING (window_begin)
GROUP BY window_begin, fair_cap HAVING sum(counts.accumulate) > 100
"""


def backlog_false_trips(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Classify trips as real, caused by backlog catch-up, or hidden by it."""
    return trips.backlog_false_trips(read_messages(spark, data_dir), limits)


BACKLOG_FALSE_TRIPS_SQL = f"""{WITH_MESSAGES}, by_event AS (
    SELECT id, window_begin, count(*) AS accumulate
    FROM (SELECT unnest(['db', 'device#' || device_token]) AS id,
                 coalesce(event_window, window_begin) AS window_begin
          FROM messages)
    GROUP BY ALL
), compared AS (
    SELECT id, window_begin, CASE WHEN id = 'db' THEN 100 ELSE 10 END AS threshold,
           coalesce(breaker_counts.accumulate, 0) AS fetched_count,
           coalesce(by_event.accumulate, 0) AS event_count
    FROM breaker_counts FULL JOIN by_event USING (id, window_begin)
)
SELECT id, window_begin, fetched_count, event_count,
       CASE WHEN event_count <= threshold THEN 'false_trip'
            WHEN fetched_count <= threshold THEN 'hidden' ELSE 'real' END AS verdict
FROM compared WHERE greatest(fetched_count, event_count) > threshold
"""


def retry_loops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect retry loops in which a sender repeatedly sends the same payload."""
    return trips.retry_loops(read_records(spark, data_dir))


RETRY_LOOPS_SQL = """
WITH firsts AS (
    SELECT *, epoch_us(fetched_at) // 1000000 AS second
    FROM stream_records QUALIFY row_number() OVER (PARTITION BY record_id ORDER BY fetched_at) = 1
)
SELECT sender_key, min(record_id) AS first_record_id, max(record_id) AS last_record_id,
       count(*) AS records, min(second) AS first_fetched, max(second) AS last_fetched
FROM (SELECT *, row_number() OVER (PARTITION BY sender_key ORDER BY record_id)
                - row_number() OVER (PARTITION BY sender_key, payload ORDER BY record_id) AS loop
      FROM firsts)
WHERE payload IS NOT NULL GROUP BY sender_key, payload, loop HAVING count(*) >= 5
"""


def trip_evidence_sample(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return a reproducible random sample of three raw messages per device trip."""
    return trips.trip_evidence(read_messages(spark, data_dir), limits)


def boundary_bursts(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute each device's rolling ten-minute peak and flag bursts missed at window boundaries."""
    return blind_spots.boundary_bursts(read_messages(spark, data_dir), limits)


BOUNDARY_BURSTS_SQL = f"""{WITH_MESSAGES}
SELECT device_token, max(rolling) AS peak_rolling,
       first(second ORDER BY rolling DESC, micros) AS peak_begin, max(fixed) AS peak_fixed,
       max(rolling) > 10 AND max(fixed) <= 10 AS escaped
FROM (SELECT *, count(*) OVER (PARTITION BY device_token, window_begin) AS fixed,
             count(*) OVER (PARTITION BY device_token ORDER BY micros
                            RANGE BETWEEN CURRENT ROW AND 599999999 FOLLOWING) AS rolling
      FROM messages)
GROUP BY device_token
"""


def item_volume_breaker(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the device windows whose data item count exceeds the threshold."""
    return blind_spots.item_volume_trips(read_messages(spark, data_dir), limits)


ITEM_VOLUME_BREAKER_SQL = f"""{WITH_MESSAGES}
SELECT device_token, window_begin, sum(data_count)::BIGINT AS data_items,
       max(data_count)::BIGINT AS largest_message, count(*) AS accumulate,
       count(*) <= 10 AS missed_by_count
FROM messages GROUP BY device_token, window_begin HAVING sum(data_count) > 50
"""


def early_expiry_gaps(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Find intervals in which a tripped device is unblocked because its state has expired."""
    return blind_spots.early_expiry_gaps(read_messages(spark, data_dir), limits)


EARLY_EXPIRY_GAPS_SQL = f"""{WITH_MESSAGES}
SELECT device_token, window_begin, second + 300 AS gap_begin,
       coalesce(lead(second) OVER in_time, window_begin + 600) AS gap_end,
       count(*) OVER in_time AS accumulate
FROM messages WINDOW in_time AS (PARTITION BY device_token, window_begin ORDER BY second)
QUALIFY accumulate > 10 AND gap_begin < gap_end
"""


def sender_identity_groups(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Group device tokens by shared senders and count trips hidden by token rotation."""
    return device_groups.sender_identity_groups(read_messages(spark, data_dir), limits)


# Label each connected component with its minimum token. `links` must hold both edge directions.
_GROUPS = """reachable(device_token, other) AS (
    SELECT device_token, device_token FROM nodes
    UNION
    SELECT reachable.device_token, links.other
    FROM reachable JOIN links ON links.device_token = reachable.other
), grouped AS (
    SELECT device_token, min(other) AS group_token FROM reachable GROUP BY device_token
)"""

SENDER_IDENTITY_GROUPS_SQL = f"""{WITH_MESSAGES}, nodes AS (
    SELECT DISTINCT device_token, sender_key FROM messages WHERE device_token NOT IN ('', 'None')
), links AS (
    SELECT one.device_token, two.device_token AS other
    FROM nodes AS one JOIN nodes AS two USING (sender_key)
), {_GROUPS}, sizes AS (
    SELECT group_token, count(DISTINCT device_token) AS group_tokens,
           count(DISTINCT sender_key) AS group_senders
    FROM nodes JOIN grouped USING (device_token) GROUP BY group_token
), hidden AS (
    SELECT group_token, count(*) FILTER (is_hidden) AS hidden_trips
    FROM (SELECT group_token, sum(accumulate) > 10 AND max(accumulate) <= 10 AS is_hidden
          FROM counts JOIN grouped USING (device_token) GROUP BY group_token, window_begin)
    GROUP BY group_token
)
SELECT * FROM grouped JOIN sizes USING (group_token) JOIN hidden USING (group_token)
"""


def co_tripping_groups(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Group devices that repeatedly trip in the same windows."""
    return device_groups.co_tripping_groups(read_messages(spark, data_dir), limits)


CO_TRIPPING_GROUPS_SQL = f"""{WITH_MESSAGES}, trips AS (
    SELECT device_token, window_begin, count(*) OVER (PARTITION BY device_token) AS tripped_windows
    FROM counts WHERE accumulate > 10
), nodes AS (
    SELECT DISTINCT device_token, tripped_windows FROM trips
), links AS (
    SELECT one.device_token, two.device_token AS other
    FROM trips AS one JOIN trips AS two USING (window_begin)
    WHERE one.device_token <> two.device_token
    GROUP BY one.device_token, two.device_token, one.tripped_windows, two.tripped_windows
    HAVING count(*) >= 3 AND 2 * count(*) >= one.tripped_windows + two.tripped_windows - count(*)
), {_GROUPS}
SELECT device_token, tripped_windows,
       (SELECT count(*) FROM links WHERE links.device_token = nodes.device_token) AS links,
       group_token, count(*) OVER (PARTITION BY group_token) AS group_size
FROM nodes JOIN grouped USING (device_token)
"""


def tokenless_traffic_attribution(
    spark: SparkSession, data_dir: str, limits: Limits = DEFAULT_LIMITS
) -> DataFrame:
    """Attribute tokenless messages to devices and flag trips hidden by the missing tokens."""
    return blind_spots.tokenless_attribution(read_records(spark, data_dir), limits)


TOKENLESS_TRAFFIC_ATTRIBUTION_SQL = f"""{WITH_MESSAGES}, named AS (
    SELECT sender_key, micros, max_by(device_token, record_id) AS owner FROM messages GROUP BY ALL
), traced AS (
    SELECT owner AS device_token, window_begin, count(*) AS tokenless
    FROM records ASOF LEFT JOIN named USING (sender_key, micros)
    WHERE records.device_token IS NULL GROUP BY owner, window_begin
)
SELECT 'device#' || coalesce(device_token, 'None') AS id, device_token IS NULL AS no_owner,
       window_begin, tokenless, coalesce(counts.accumulate, 0) AS accumulate,
       NOT no_owner AND coalesce(counts.accumulate, 0) BETWEEN 11 - tokenless AND 10 AS hidden_trip
FROM traced LEFT JOIN counts USING (device_token, window_begin)
"""
