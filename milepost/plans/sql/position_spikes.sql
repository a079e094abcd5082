-- uses: legs
SELECT spike.vin, spike.ping_time, spike.journal_no, spike.leg_m AS in_m, onward.leg_m AS out_m
FROM legs AS spike
JOIN legs AS onward ON onward.vin = spike.vin AND onward.prev_time = spike.ping_time
WHERE spike.leg_m / spike.leg_s > 100
    AND onward.leg_m / onward.leg_s > 100
    AND 2 * 6371000 * asin(sqrt(least(1,
        sin(radians(onward.latitude - spike.prev_latitude) / 2) ** 2
        + cos(radians(spike.prev_latitude)) * cos(radians(onward.latitude))
        * sin(radians(onward.longitude - spike.prev_longitude) / 2) ** 2
    ))) / (spike.leg_s + onward.leg_s) <= 100
