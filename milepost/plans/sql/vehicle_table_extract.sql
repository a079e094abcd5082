-- uses: typed_vehicles
SELECT vin, model_year, make, model, type_key FROM typed_vehicles
