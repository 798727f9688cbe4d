"""ondine: Spark jobs for a radio network's live programme-grid feed.

Raw grid responses become typed observations; topic records become enriched, day-
partitioned index documents; repeated sightings collapse into airings; and reports answer
what is on air, how stations split music and talk, which themes trend or co-occur,
which shows match a keyword and which local stations lie near a point.
"""
