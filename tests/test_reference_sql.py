"""Each job against its DuckDB reference statement, on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from ondine.plans import airings, collector, stations, themes, topic
from tests.compare import duck, duck_rows, spark_rows

CASES = {
    "triage_responses": (collector.triage_responses, collector.TRIAGE_SQL),
    "collect_observations": (collector.collect_observations, collector.OBSERVATIONS_SQL),
    "station_counts": (collector.station_counts, collector.DOCUMENTS_PER_STATION_SQL),
    "theme_coverage": (collector.theme_coverage, collector.THEME_TAGGING_SQL),
    "collection_cycle_report": (collector.collection_cycle_report, collector.CYCLE_COUNTERS_SQL),
    "lookback_grid": (collector.lookback_grid, collector.LOOKBACK_PAIRS_SQL),
    "offline_stations": (collector.offline_stations, collector.OFFLINE_STATIONS_SQL),
    "coverage_gaps": (collector.coverage_gaps, collector.GAPS_SQL),
    "stations_within_radius": (stations.stations_within_radius, stations.NEAR_FIRST_LOCAL_SQL),
    "count_documents": (topic.count_documents, topic.COUNT_DOCUMENTS_SQL),
    "top_terms": (topic.top_terms, topic.TOP_BRANDS_SQL),
    "count_existing": (topic.count_existing, topic.DOCUMENTS_WITH_LOCATION_SQL),
    "index_overview": (topic.index_overview, topic.INDEX_OVERVIEW_SQL),
    "recent_documents": (topic.recent_documents, topic.RECENT_DOCUMENTS_SQL),
    "brand_documents": (topic.brand_documents, topic.BRAND_DOCUMENTS_SQL),
    "latest_documents": (topic.latest_documents, topic.LATEST_DOCUMENTS_SQL),
    "retain_days": (topic.retain_days, topic.RETAINED_DAYS_SQL),
    "index_daily_counts": (topic.index_daily_counts, topic.INDEX_DAILY_COUNTS_SQL),
    "enrich_observations": (topic.enrich_observations, topic.ENRICHED_RECORDS_SQL),
    "rejects_report": (topic.rejects_report, topic.REJECTED_RECORDS_SQL),
    "topic_duplicates": (topic.topic_duplicates, topic.TOPIC_REPEATS_SQL),
    "late_records": (topic.late_records, topic.LATE_RECORDS_SQL),
    "snapshot_loss": (topic.snapshot_loss, topic.SNAPSHOT_LOSS_SQL),
    "unknown_stations": (topic.unknown_stations, topic.UNKNOWN_STATIONS_SQL),
    "new_podcast_episodes": (topic.new_podcast_episodes, topic.FIRST_PODCAST_SIGHTINGS_SQL),
    "distinct_broadcasts": (airings.distinct_broadcasts, airings.AIRINGS_SQL),
    "broadcast_metrics": (airings.broadcast_metrics, airings.AIRING_METRICS_SQL),
    "music_talk_ratio": (airings.music_talk_ratio, airings.MUSIC_TALK_SQL),
    "station_content_mix": (airings.station_content_mix, airings.CONTENT_MIX_SQL),
    "podcast_availability": (airings.podcast_availability, airings.PODCAST_RATES_SQL),
    "artist_plays": (airings.artist_plays, airings.HOURLY_ARTISTS_SQL),
    "top_tracks": (airings.top_tracks, airings.TOP_TRACKS_SQL),
    "theme_cooccurrence": (themes.theme_cooccurrence, airings.THEME_PAIRS_SQL),
    "theme_hierarchy": (themes.theme_hierarchy, airings.THEME_PREFIXES_SQL),
    "theme_evolution": (themes.theme_evolution, airings.THEME_DAILY_CHANGE_SQL),
    "schedule_adherence": (airings.schedule_adherence, airings.PLAN_VS_AIRED_SQL),
    "next_content_transitions": (airings.next_content_transitions, airings.TRANSITION_COUNTS_SQL),
    "live_at": (airings.live_at, airings.ON_AIR_SQL),
    "now_playing": (airings.now_playing, airings.NOW_PLAYING_SQL),
    "music_now": (airings.music_now, airings.MUSIC_NOW_SQL),
    "station_map": (airings.station_map, airings.LOCAL_MAP_SQL),
    "geo_distribution": (airings.geo_distribution, airings.LOCAL_MIX_SQL),
    "station_daily_report": (airings.station_daily_report, airings.DAILY_REPORT_SQL),
    "top_shows_per_station": (airings.top_shows_per_station, airings.TOP_SHOWS_SQL),
    "filter_facets": (airings.filter_facets, airings.FACET_FILTER_SQL),
    "schedule_histogram": (airings.schedule_histogram, airings.HOURLY_HISTOGRAM_SQL),
    "theme_distribution": (themes.theme_distribution, airings.THEME_CLOUD_SQL),
    "theme_trends": (themes.theme_trends, airings.DAILY_TOP_THEMES_SQL),
    "shared_themes": (themes.shared_themes, airings.SHARED_THEMES_SQL),
    "theme_graph": (themes.theme_graph, airings.THEME_LIFT_SQL),
    "special_events": (themes.special_events, airings.SPECIAL_EVENTS_SQL),
    "index_snapshots": (topic.index_snapshots, topic.UPSERTED_INDEX_SQL),
    "reindex_days": (topic.reindex_days, topic.REBUILT_DAYS_SQL),
    "payload_audit": (topic.payload_audit, topic.PAYLOAD_PROFILE_SQL),
    "activity_anomalies": (collector.activity_anomalies, collector.HOUR_ANOMALIES_SQL),
    "export_station_sample": (collector.export_station_sample, collector.FIRST_OBSERVATIONS_SQL),
    "next_content_forecast": (airings.next_content_forecast, airings.FORECAST_ACCURACY_SQL),
}


@pytest.mark.parametrize("scale_fixture", ["small_dir", "odd_dir"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference(spark, request, scale_fixture, name):
    root = request.getfixturevalue(scale_fixture)
    job, sql = CASES[name]
    got = job(spark, root)
    expected = duck(root, sql)
    columns = list(expected.column_names)
    assert set(columns) <= set(got.columns), (columns, got.columns)
    assert spark_rows(got, columns) == duck_rows(expected, columns)
