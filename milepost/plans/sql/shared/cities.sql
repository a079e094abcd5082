-- Each name's last well-formed line of the map file.
-- uses: usable_city_lines
SELECT * FROM usable_city_lines
QUALIFY row_number() OVER (PARTITION BY city_name ORDER BY line_id DESC) = 1
