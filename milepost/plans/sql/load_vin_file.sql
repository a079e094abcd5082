-- uses: usable_vin_lines
WITH loaded AS (
    SELECT vin, model_year, make, model FROM usable_vin_lines
    QUALIFY row_number() OVER (PARTITION BY vin ORDER BY line_id DESC) = 1
)
SELECT
    loaded.*,
    CASE
        WHEN vehicles.vin IS NULL THEN 'inserted'
        WHEN loaded.model_year = vehicles.model_year AND loaded.make = vehicles.make
            AND loaded.model = vehicles.model THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM loaded
LEFT JOIN vehicles ON vehicles.vin = loaded.vin
UNION ALL
SELECT vin, model_year, make, model, 'kept' FROM vehicles ANTI JOIN loaded USING (vin)
