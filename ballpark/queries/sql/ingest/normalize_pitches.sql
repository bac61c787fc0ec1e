SELECT * EXCLUDE (download, fetched_at, raw) FROM delivered_pitches WHERE download = 'feed'
