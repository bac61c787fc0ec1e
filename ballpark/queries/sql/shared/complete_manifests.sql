SELECT * FROM run_manifests WHERE CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' END
