-- The registry with make and model folded, and the type key.
SELECT
    *,
    lower(trim(make, E' \t\r\n')) AS folded_make,
    lower(trim(model, E' \t\r\n')) AS folded_model,
    model_year || '|' || folded_make || '|' || folded_model AS type_key
FROM vehicles
