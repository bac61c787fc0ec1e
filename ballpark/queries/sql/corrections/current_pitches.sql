SELECT * EXCLUDE (download, in_download, overall) FROM ranked_versions WHERE download = 'feed' AND in_download = 1
