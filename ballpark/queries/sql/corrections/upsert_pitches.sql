SELECT * EXCLUDE (download, in_download, overall) FROM ranked_versions WHERE overall = 1
