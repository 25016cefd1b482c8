SELECT *, CAST(listened_at_ts AS DATE) AS listen_date FROM listen_log
