-- uses: feasible_plans
SELECT
    plan_id,
    step_no::INT AS step_no,
    make_timestamptz(epoch_us(leave_at) + step_no * 30000000) AS due_at,
    from_latitude + (to_latitude - from_latitude) * step_no / greatest(steps, 1) AS latitude,
    from_longitude + (to_longitude - from_longitude) * step_no / greatest(steps, 1) AS longitude
FROM (
    SELECT *, unnest(range(steps + 1)) AS step_no
    FROM (SELECT *, floor(3600 * miles / (30 * mph))::BIGINT AS steps FROM feasible_plans)
)
