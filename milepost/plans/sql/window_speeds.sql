-- uses: speeds
SELECT vin, window_start, fixes, speed_mps, (speed_mps > 33.528) IS TRUE AS is_speeding FROM speeds
