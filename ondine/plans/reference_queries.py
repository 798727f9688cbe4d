"""Shared building blocks of the reference SQL (DuckDB dialect) used to test the jobs.

The reference SQL states each query's answer relationally over the raw tables, with no
Spark involved, and the tests compare the Spark result with it. These fragments are the
common table expressions the statements in the plan modules are built from: decoded
topic documents, airings, and observations from grid responses.
"""

# Topic records, distinct by (partition, offset), decoded with the reject reason.
DECODED_RECORDS_CTE = """
recs AS (
  SELECT DISTINCT ON ("partition", "offset") "key", "value", "partition", "offset", "timestamp"
  FROM messages
),
decoded AS (
  SELECT *,
    CASE WHEN value IS NULL THEN 'null_value'
         WHEN NOT json_valid(value) THEN 'invalid_json'
         WHEN json_type(value) <> 'OBJECT' THEN 'invalid_json'
         WHEN json_extract_string(value, '$.station_id') IS NULL
           OR json_extract_string(value, '$.snapshot_time') IS NULL THEN 'missing_keys'
    END AS reason
  FROM recs
)"""

# Accepted records with the index's derived fields.
DOCUMENTS_CTE = DECODED_RECORDS_CTE + """,
raw_docs AS (
  SELECT "partition", "offset", "timestamp", "key", value,
    json_extract_string(value, '$.station_id') AS station_id,
    json_extract_string(value, '$.step_id') AS step_id,
    json_extract_string(value, '$.snapshot_time') AS snapshot_time,
    CAST(json_extract_string(value, '$.snapshot_time') AS TIMESTAMPTZ) AS snapshot_ts,
    json_extract_string(value, '$.broadcast_start') AS broadcast_start,
    TRY_CAST(json_extract_string(value, '$.broadcast_start') AS TIMESTAMPTZ) AS start_time,
    TRY_CAST(json_extract_string(value, '$.broadcast_end') AS TIMESTAMPTZ) AS end_time,
    json_extract_string(value, '$.content_type') AS content_type,
    TRY_CAST(json_extract(value, '$.is_local_station') AS BOOLEAN) AS is_local_station,
    CASE WHEN json_type(json_extract(value, '$.themes')) = 'ARRAY'
         THEN CAST(json_extract(value, '$.themes') AS VARCHAR[]) END AS themes,
    COALESCE(TRY_CAST(json_extract(value, '$.has_podcast') AS BOOLEAN),
             TRY_CAST(json_extract_string(value, '$.current_show.has_podcast') AS BOOLEAN))
      AS has_podcast,
    TRY_CAST(json_extract(value, '$.is_current') AS BOOLEAN) AS is_current,
    json_extract_string(value, '$.current_show.title') AS show_episode_title,
    json_extract_string(value, '$.current_show.show_title') AS raw_show_title,
    json_extract_string(value, '$.current_show.description') AS raw_description,
    json_extract_string(value, '$.current_track.id') AS track_id,
    json_extract_string(value, '$.current_track.title') AS raw_track_title,
    json_extract_string(value, '$.current_track.album') AS raw_album,
    json_extract_string(value, '$.current_track.album_title') AS raw_album_title,
    json_extract_string(value, '$.current_track.musical_group_name') AS raw_group,
    json_extract_string(value, '$.current_track.year') AS raw_year,
    json_type(json_extract(value, '$.current_track.artists')) AS artists_type,
    json_extract(value, '$.current_track.artists') AS artists_json,
    json_extract_string(value, '$.blank_title') AS raw_blank_title,
    json_extract_string(value, '$.podcast_episode.id') AS podcast_id,
    TRY_CAST(json_extract(value, '$.podcast_episode.duration') AS BIGINT) AS podcast_duration,
    TRY_CAST(json_extract(value, '$.podcast_episode.created') AS BIGINT) AS podcast_created,
    json_extract_string(value, '$.podcast_episode.audio_url') AS podcast_audio_url
  FROM decoded WHERE reason IS NULL
),
docs AS (
  SELECT *,
    station_id || '_' || snapshot_time AS doc_id,
    date_trunc('millisecond', snapshot_ts) AS event_time,
    CAST(timezone('UTC', date_trunc('millisecond', snapshot_ts)) AS DATE) AS snapshot_date,
    CASE WHEN start_time IS NULL OR end_time IS NULL THEN NULL
         ELSE start_time <= snapshot_ts AND snapshot_ts <= end_time END AS is_currently_live,
    CASE WHEN artists_type = 'ARRAY' THEN CAST(artists_json AS VARCHAR[])
         WHEN artists_type = 'VARCHAR' THEN [json_extract_string(artists_json, '$')] END
      AS artists,
    CASE WHEN starts_with(show_episode_title, '%{') AND ends_with(show_episode_title, '}')
         THEN NULL ELSE show_episode_title END AS episode_title,
    CASE WHEN starts_with(raw_show_title, '%{') AND ends_with(raw_show_title, '}')
         THEN NULL ELSE raw_show_title END AS show_title,
    CASE WHEN starts_with(raw_description, '%{') AND ends_with(raw_description, '}')
         THEN NULL ELSE raw_description END AS description,
    CASE WHEN starts_with(raw_track_title, '%{') AND ends_with(raw_track_title, '}')
         THEN NULL ELSE raw_track_title END AS track_title,
    CASE WHEN starts_with(raw_blank_title, '%{') AND ends_with(raw_blank_title, '}')
         THEN NULL ELSE raw_blank_title END AS blank_title,
    COALESCE(raw_album_title, raw_album) AS album
  FROM raw_docs
)"""

# One row per airing: values of the latest document, first/last sighting, sightings.
AIRINGS_CTE = DOCUMENTS_CTE + """,
keyed AS (
  SELECT *,
    CASE WHEN step_id IS NOT NULL AND step_id <> '' THEN step_id END AS air_step,
    CASE WHEN step_id IS NULL OR step_id = '' THEN broadcast_start END AS air_start
  FROM docs
),
keyed2 AS (SELECT * FROM keyed WHERE air_step IS NOT NULL OR air_start IS NOT NULL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY station_id, air_step, air_start
                               ORDER BY snapshot_ts DESC, "offset" DESC, "partition" DESC) AS rn,
    min(snapshot_ts) OVER (PARTITION BY station_id, air_step, air_start) AS first_seen,
    max(snapshot_ts) OVER (PARTITION BY station_id, air_step, air_start) AS last_seen,
    count(DISTINCT snapshot_ts) OVER (PARTITION BY station_id, air_step, air_start) AS sightings
  FROM keyed2
),
airings AS (
  SELECT station_id, air_step AS step_id, start_time, end_time, content_type,
    CASE content_type WHEN 'show' THEN episode_title WHEN 'music' THEN track_title
                      WHEN 'blank' THEN blank_title END AS title,
    show_title, description, themes, has_podcast, artists, album, track_id,
    is_local_station, podcast_duration,
    epoch(end_time)::BIGINT - epoch(start_time)::BIGINT AS duration_s,
    first_seen, last_seen, sightings
  FROM ranked WHERE rn = 1
)"""

# Distinct responses with their triage status and grid.
TRIAGED_CTE = """
resp AS (
  SELECT DISTINCT ON (station_id, polled_at) * FROM responses
),
parsed AS (
  SELECT *,
    CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN json_keys(body) END AS body_keys
  FROM resp
),
parsed2 AS (
  SELECT *,
    CASE WHEN list_contains(body_keys, 'data') AND json_type(json_extract(body, '$.data')) = 'OBJECT'
         THEN json_keys(json_extract(body, '$.data')) END AS data_keys
  FROM parsed
),
triaged AS (
  SELECT station_id, polled_at, cycle_id, http_status,
    CASE WHEN http_status IS NULL OR http_status <> 200 THEN 'http_error'
         WHEN list_contains(body_keys, 'errors') THEN 'api_error'
         WHEN body_keys IS NULL THEN 'no_data'
         WHEN NOT list_contains(body_keys, 'data') THEN 'empty'
         WHEN data_keys IS NULL THEN 'no_data'
         WHEN NOT list_contains(data_keys, 'grid') THEN 'empty'
         WHEN json_type(json_extract(body, '$.data.grid')) <> 'ARRAY' THEN 'no_data'
         WHEN json_array_length(json_extract(body, '$.data.grid')) = 0 THEN 'empty'
         ELSE 'ok' END AS status,
    COALESCE(http_status = 200, false) AS counted_request,
    CASE WHEN list_contains(data_keys, 'grid')
         THEN json_extract(body, '$.data.grid') END AS grid
  FROM parsed2
)"""

# Observations: one row per kept grid step of each usable response.
OBSERVATIONS_CTE = TRIAGED_CTE + """,
steps AS (
  SELECT t.cycle_id, t.station_id, t.polled_at,
    pos AS step_pos, json_extract(t.grid, '$[' || pos || ']') AS step
  FROM triaged t, LATERAL (SELECT unnest(range(CAST(json_array_length(t.grid) AS BIGINT))) AS pos)
  WHERE t.status = 'ok'
),
typed AS (
  SELECT *, json_keys(step) AS step_keys,
    CASE WHEN list_contains(json_keys(step), 'diffusion') THEN 'show'
         WHEN list_contains(json_keys(step), 'track') THEN 'music' ELSE 'blank' END AS content_type
  FROM steps
),
kept AS (
  SELECT * FROM typed
  WHERE content_type <> 'show'
     OR (json_type(json_extract(step, '$.diffusion')) = 'OBJECT'
         AND json_array_length(json_keys(json_extract(step, '$.diffusion'))) > 0)
),
obs AS (
  SELECT k.cycle_id, k.station_id, k.polled_at AS snapshot_time, CAST(k.step_pos AS INTEGER) AS step_pos,
    CASE WHEN list_contains(step_keys, 'id') THEN json_extract_string(step, '$.id') ELSE '' END AS step_id,
    CASE WHEN TRY_CAST(json_extract(step, '$.start') AS BIGINT) <> 0
         THEN to_timestamp(TRY_CAST(json_extract(step, '$.start') AS BIGINT)) END AS broadcast_start,
    CASE WHEN TRY_CAST(json_extract(step, '$.end') AS BIGINT) <> 0
         THEN to_timestamp(TRY_CAST(json_extract(step, '$.end') AS BIGINT)) END AS broadcast_end,
    k.content_type,
    s.station_id IS NOT NULL AS is_local_station, s.lat, s.lon,
    CASE WHEN k.content_type = 'show' THEN json_extract_string(step, '$.diffusion.title') END AS episode_title,
    CASE WHEN k.content_type = 'show' THEN json_extract_string(step, '$.diffusion.standFirst') END AS description,
    CASE WHEN k.content_type = 'show' THEN json_extract_string(step, '$.diffusion.show.id') END AS show_id,
    CASE WHEN k.content_type = 'show' THEN json_extract_string(step, '$.diffusion.show.title') END AS show_title,
    CASE WHEN k.content_type = 'music' THEN json_extract_string(step, '$.track.title') END AS track_title,
    CASE WHEN k.content_type = 'music' THEN json_extract_string(step, '$.track.albumTitle') END AS album,
    CASE WHEN k.content_type <> 'music' THEN NULL
         WHEN json_type(json_extract(step, '$.track.mainArtists')) = 'ARRAY'
         THEN CAST(json_extract(step, '$.track.mainArtists') AS VARCHAR[])
         WHEN json_type(json_extract(step, '$.track.mainArtists')) = 'VARCHAR'
         THEN [json_extract_string(step, '$.track.mainArtists')] END AS artists,
    CASE WHEN k.content_type <> 'blank' THEN NULL
         WHEN list_contains(step_keys, 'title') THEN json_extract_string(step, '$.title')
         ELSE 'Unknown' END AS blank_title,
    CASE WHEN k.content_type <> 'show' THEN CAST([] AS VARCHAR[])
         ELSE COALESCE((
           SELECT list(json_extract_string(e, '$.node.path') ORDER BY i)
           FROM (SELECT unnest(CAST(json_extract(step, '$.diffusion.taxonomiesConnection.edges') AS JSON[])) AS e,
                        generate_subscripts(CAST(json_extract(step, '$.diffusion.taxonomiesConnection.edges') AS JSON[]), 1) AS i)
           WHERE json_extract_string(e, '$.node.type') = 'theme'
             AND length(json_extract_string(e, '$.node.path')) > 0), CAST([] AS VARCHAR[])) END AS themes,
    COALESCE(k.content_type = 'show'
             AND json_type(json_extract(step, '$.diffusion.podcastEpisode')) = 'OBJECT'
             AND json_array_length(json_keys(json_extract(step, '$.diffusion.podcastEpisode'))) > 0,
             false) AS has_podcast
  FROM kept k
  LEFT JOIN (SELECT DISTINCT station_id, lat, lon FROM stations WHERE station_group = 'local') s
    ON k.station_id = s.station_id
),
observations AS (
  SELECT *,
    COALESCE(broadcast_start <= snapshot_time AND snapshot_time <= broadcast_end, false) AS is_current
  FROM obs
)"""
