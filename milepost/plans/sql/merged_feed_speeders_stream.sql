-- uses: from_feeds/fixes, speeds
SELECT vin, window_end, fixes, speed_mps FROM speeds WHERE speed_mps > 33.528
