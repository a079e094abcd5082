-- uses: feed_pings
SELECT *, (ping_time AT TIME ZONE 'UTC')::DATE AS utc_day FROM feed_pings
