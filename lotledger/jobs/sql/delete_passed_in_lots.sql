SELECT * FROM lots WHERE (passed_in AND lot_price IS NULL) IS NOT TRUE
