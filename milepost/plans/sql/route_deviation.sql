-- uses: feasible_plans, fixes
SELECT
    plan_id,
    count(ping_time) AS fixes,
    max(sqrt((north - foot * route_north) ** 2 + (east - foot * route_east) ** 2)) AS max_off_miles
FROM (
    SELECT
        plan_id,
        ping_time,
        69 * (latitude - from_latitude) AS north,
        54 * (longitude - from_longitude) AS east,
        69 * (to_latitude - from_latitude) AS route_north,
        54 * (to_longitude - from_longitude) AS route_east,
        if(
            miles = 0,
            0,
            least(1, greatest(0, (north * route_north + east * route_east) / miles ** 2))
        ) AS foot
    FROM feasible_plans
    LEFT JOIN fixes
        ON fixes.vin = feasible_plans.vin
        AND (epoch_us(ping_time) - epoch_us(leave_at)) / 1e6 BETWEEN 0 AND 3600 * miles / mph
)
GROUP BY plan_id
