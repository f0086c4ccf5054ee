SELECT CAST(run_ts AS DATE) AS run_date, * EXCLUDE (body), strlen(body) AS body_bytes, sha256(body) AS body_sha256
FROM responses
