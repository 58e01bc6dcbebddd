"""DuckDB SQL equivalents of the queries in :mod:`flowsurge.queries.lists`."""

from flowsurge.queries.common_sql import FLOWS, SEASON_KICKOFFS, in_kickoff_window
from flowsurge.queries.detection_sql import rising_slots, window_slots
from flowsurge.queries.rollup_sql import DAILY_IP_TRAFFIC

LINES = """
SELECT file_name, timezone('UTC', uploaded_at) AS uploaded_at, line AS ip,
       NOT regexp_full_match(line, 'ip| *') AS is_address
FROM ip_list_lines
"""

IS_IPV4 = r"""
(regexp_full_match(ip, '(0|[1-9][0-9]{0,2})(\.(0|[1-9][0-9]{0,2})){3}')
 AND list_max(try_cast(string_split(ip, '.') AS INT[])) <= 255)
"""

UPLOADS = rf"""
WITH named AS (
    SELECT DISTINCT file_name, uploaded_at,
           regexp_extract(file_name, '^ips_(\d{{8}}_\d{{4}})_(UTC|Z|[+-]\d\d[0-5]\d)\.csv$',
                          ['clock', 'zone']) AS parts
    FROM ({LINES})
), zoned AS (
    SELECT *, coalesce(try_cast(parts.zone AS INT), 0) AS hhmm FROM named
)
SELECT file_name, uploaded_at,
       CASE WHEN abs(hhmm) <= 1800
            THEN try_strptime(parts.clock, '%Y%m%d_%H%M')
                 - to_minutes(hhmm // 100 * 60 + hhmm % 100)
       END AS ko_timestamp
FROM zoned
"""

VERSIONS = f"""
SELECT *, row_number() OVER (PARTITION BY ko_timestamp ORDER BY uploaded_at, file_name) AS version,
       count(*) OVER (PARTITION BY ko_timestamp) AS versions
FROM ({UPLOADS}) WHERE ko_timestamp IS NOT NULL
"""

VERSIONED_ADDRESSES = f"""
SELECT DISTINCT * FROM ({VERSIONS}) JOIN ({LINES}) USING (file_name, uploaded_at) WHERE is_address
"""

CURRENT_LISTS = f"""
SELECT ko_timestamp, ip, file_name FROM ({VERSIONED_ADDRESSES}) WHERE version = versions
"""

LISTED_KICKOFFS = f"""
SELECT ko_timestamp, row_number() OVER in_time AS place,
       lag(ko_timestamp) OVER in_time AS previous_ko
FROM ({VERSIONS}) WHERE version = 1 WINDOW in_time AS (ORDER BY ko_timestamp)
"""

CHECK_LIST_UPLOADS = f"""
SELECT file_name, uploaded_at, ko_timestamp,
       CASE WHEN version = versions THEN 'current' WHEN version < versions THEN 'superseded'
            ELSE 'bad_name' END AS status,
       count(*) AS line_count,
       count(*) FILTER (NOT is_address) AS skipped,
       count(DISTINCT ip) FILTER (is_address) AS addresses,
       line_count - skipped - addresses AS repeats,
       count(DISTINCT ip) FILTER (is_address AND NOT {IS_IPV4}) AS malformed
FROM ({LINES}) LEFT JOIN ({VERSIONS}) USING (file_name, uploaded_at)
GROUP BY file_name, uploaded_at, ko_timestamp, status
"""

LIST_CORRECTIONS = f"""
WITH addresses AS (SELECT ko_timestamp, version, ip FROM ({VERSIONED_ADDRESSES})),
inherited AS (SELECT ko_timestamp, version + 1 AS version, ip FROM addresses),
changes AS (
    SELECT *, 'added' AS change FROM (FROM addresses EXCEPT FROM inherited)
    UNION ALL
    SELECT *, 'removed' FROM (FROM inherited EXCEPT FROM addresses)
)
SELECT ko_timestamp, file_name, uploaded_at, ip, change
FROM changes JOIN ({VERSIONS}) USING (ko_timestamp, version)
WHERE version > 1
"""

LIST_CHURN = f"""
WITH kickoffs AS ({LISTED_KICKOFFS}),
entries AS (SELECT place, ip FROM ({CURRENT_LISTS}) JOIN kickoffs USING (ko_timestamp)),
counts AS (
    SELECT ko_timestamp, previous_ko,
           (SELECT count(*) FROM entries WHERE place = k.place) AS listed,
           (SELECT count(*) FROM entries WHERE place = k.place - 1) AS listed_before,
           (SELECT count(*) FROM entries a JOIN entries b ON a.ip = b.ip AND b.place = a.place - 1
            WHERE a.place = k.place) AS kept,
           (SELECT count(*) FROM (SELECT min(place) AS debut FROM entries GROUP BY ip)
            WHERE debut = k.place) AS first_time
    FROM kickoffs k
)
SELECT ko_timestamp, previous_ko, listed, kept, first_time, listed - kept - first_time AS returned,
       listed_before - kept AS dropped
FROM counts
"""

REPEAT_OFFENDERS = f"""
WITH entries AS (
    SELECT *, place - rank() OVER (PARTITION BY ip ORDER BY place) AS streak
    FROM ({CURRENT_LISTS}) JOIN ({LISTED_KICKOFFS}) USING (ko_timestamp)
)
SELECT ip, count(*) AS kickoffs, count(DISTINCT ko_timestamp::DATE) AS match_days,
       min(ko_timestamp) AS first_ko, max(ko_timestamp) AS last_ko,
       list_max(map_values(histogram(streak)))::BIGINT AS longest_streak,
       match_days >= 2 AS is_repeat
FROM entries GROUP BY ip
"""

BLOCK_LIST_RANGES = f"""
WITH numbered AS (
    SELECT ko_timestamp, try_cast(string_split(ip, '.') AS BIGINT[]) AS o,
           o[1] * 16777216 + o[2] * 65536 + o[3] * 256 + o[4] AS number, unnest(range(33)) AS bits
    FROM ({CURRENT_LISTS}) WHERE {IS_IPV4}
), in_full_block AS (
    SELECT * FROM numbered
    QUALIFY count(*) OVER (PARTITION BY ko_timestamp, bits, number >> bits) = 1::BIGINT << bits
), blocks AS (
    SELECT DISTINCT ko_timestamp, max(bits) AS bits, number >> max(bits) << max(bits) AS base
    FROM in_full_block GROUP BY ko_timestamp, number
)
SELECT ko_timestamp,
       printf('%d.%d.%d.%d/%d', base >> 24, (base >> 16) % 256, (base >> 8) % 256, base % 256,
              32 - bits) AS cidr,
       1::BIGINT << bits AS addresses
FROM blocks
"""

ACTIVITY_AFTER_LISTING = f"""
WITH debuts AS (
    SELECT ip, min(ko_timestamp) AS first_ko, first_ko + INTERVAL 110 MINUTE AS cutoff
    FROM ({CURRENT_LISTS}) GROUP BY ip
), sent AS (
    SELECT * FROM debuts LEFT JOIN ({FLOWS}) ON ipv4_src_addr = ip
), later AS (
    SELECT ip, count(DISTINCT ko_timestamp) AS matches
    FROM sent JOIN ({LISTED_KICKOFFS})
      ON ko_timestamp >= cutoff AND {in_kickoff_window("first_switched", 0, 110)}
    GROUP BY ip
)
SELECT ip, first_ko,
       coalesce(sum(in_bytes) FILTER (first_switched < cutoff), 0)::BIGINT AS bytes_before,
       coalesce(sum(in_bytes) FILTER (first_switched >= cutoff), 0)::BIGINT AS bytes_after,
       max(first_switched) AS last_seen, coalesce(max(matches), 0) AS later_matches
FROM sent LEFT JOIN later USING (ip)
GROUP BY ALL
"""

LEAGUE_WEEKS = """
SELECT ko_timestamp, count(*) AS pairs, max(season) AS season, max(game_week) AS game_week
FROM (
    SELECT DISTINCT timezone('UTC', match_time_utc) AS ko_timestamp, season, game_week
    FROM match_calendar WHERE type = 'PL'
)
GROUP BY ALL
"""

KICKOFF_GAME_WEEKS = f"""
WITH kickoffs AS (
    SELECT ko_timestamp, place IS NOT NULL AS has_list
    FROM ({SEASON_KICKOFFS}) FULL JOIN ({LISTED_KICKOFFS}) USING (ko_timestamp)
)
SELECT ko_timestamp, has_list, coalesce(w.pairs, 0) AS pairs,
       CASE WHEN w.pairs IS NULL THEN 'none' WHEN w.pairs > 1 THEN 'several'
            WHEN w.game_week IS NULL THEN 'no_week' ELSE 'ok' END AS status,
       CASE WHEN status = 'ok' THEN w.season END AS season,
       CASE WHEN status = 'ok' THEN w.game_week END AS game_week
FROM kickoffs LEFT JOIN ({LEAGUE_WEEKS}) w USING (ko_timestamp)
"""

LISTS_AGAINST_DETECTOR = f"""
SELECT ko_timestamp, ip,
       CASE WHEN file_name IS NULL THEN 'detector_only' WHEN rising_slots > 10 THEN 'both'
            ELSE 'list_only' END AS found_in,
       rising_slots
FROM ({CURRENT_LISTS})
FULL JOIN ({rising_slots(window_slots(DAILY_IP_TRAFFIC))}) USING (ko_timestamp, ip)
WHERE (file_name IS NOT NULL OR rising_slots > 10)
  AND ko_timestamp IN (SELECT ko_timestamp FROM ({SEASON_KICKOFFS}))
  AND ko_timestamp IN (SELECT ko_timestamp FROM ({LISTED_KICKOFFS}))
"""

RESTREAM_RINGS = f"""
WITH RECURSIVE listed AS (SELECT * FROM ({CURRENT_LISTS}) WHERE {IS_IPV4}),
members AS (
    SELECT ko_timestamp, ip, string_split(ip, '.')[1:3] AS shared FROM listed
    UNION
    SELECT ko_timestamp, ip, [vpn_service_name] FROM listed JOIN vpn_ips USING (ip)
    WHERE is_vpn_datacenter AND vpn_service_name IS NOT NULL
),
links AS (
    SELECT DISTINCT a.ip, b.ip AS other FROM members a JOIN members b USING (ko_timestamp, shared)
),
reachable AS (
    SELECT ip, ip AS other FROM listed
    UNION
    SELECT r.ip, links.other FROM reachable r JOIN links ON links.ip = r.other
)
SELECT ip, min(other) AS ring, count(*) AS ring_size FROM reachable GROUP BY ip
"""

SUSPICION_SPREAD = rf"""
WITH RECURSIVE sent AS (
    SELECT DISTINCT ipv4_src_addr AS ip, src_asn FROM flows
    WHERE ipv6_src_addr = '::' AND contains(ipv4_src_addr, '.')
), members AS (
    SELECT ip, regexp_replace(ip, '\.[^.]*$', '.') AS shared FROM sent
    UNION
    SELECT ip, src_asn::VARCHAR FROM sent WHERE src_asn IS NOT NULL
), scores AS (
    SELECT DISTINCT ip, ip IN (SELECT ip FROM ({CURRENT_LISTS})) AS listed, 0 AS pass,
           NULL::DOUBLE AS score
    FROM sent
    UNION ALL
    SELECT ip, listed, pass + 1, (listed::DOUBLE + avg(level)) / 2
    FROM (
        SELECT *, avg(coalesce(score, listed::DOUBLE)) OVER (PARTITION BY shared) AS level
        FROM scores JOIN members USING (ip) WHERE pass < 10
    )
    GROUP BY ip, listed, pass
)
SELECT ip, listed, score FROM scores WHERE pass = 10
"""
