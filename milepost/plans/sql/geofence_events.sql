-- uses: on_time/fixes, area_changes
SELECT
    *,
    CASE
        WHEN old_area IS NULL THEN 'enter' WHEN new_area IS NULL THEN 'leave' ELSE 'move'
    END AS event_type
FROM area_changes
