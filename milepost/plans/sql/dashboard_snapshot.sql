-- uses: dots
SELECT vin, latitude, longitude, colour, dot_size FROM dots
