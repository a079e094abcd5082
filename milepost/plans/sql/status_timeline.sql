-- uses: status_changes
SELECT vin, change_no, changed_at, old_status, new_status, writer FROM status_changes
