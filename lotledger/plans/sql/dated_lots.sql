-- Every lot as stored, with its breed's compared spelling and its day's date, if any.
SELECT lots.*, upper(rtrim(breed, ' ')) AS breed_key, sale_date
FROM lots LEFT JOIN sale_days USING (day_id)
