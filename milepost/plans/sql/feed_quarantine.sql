-- uses: feed_records
SELECT feed, record_id, element_no, reason FROM feed_records WHERE reason IS NOT NULL
