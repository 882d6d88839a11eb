-- Rows the cleaning step drops, with the first failing rule.
SELECT CASE WHEN year IS NULL THEN 'missing_year'
            WHEN origin_airport_id IS NULL THEN 'missing_origin'
            WHEN dest_airport_id IS NULL THEN 'missing_dest'
            WHEN fl_date IS NULL THEN 'missing_date'
            ELSE 'bad_date' END AS reason,
       year, month, fl_date, op_unique_carrier, origin_airport_id, dest_airport_id
FROM flights
WHERE year IS NULL OR origin_airport_id IS NULL OR dest_airport_id IS NULL OR fl_date IS NULL
   OR fl_date <> trim(fl_date) OR try_strptime(fl_date, '%m/%d/%Y %I:%M:%S %p') IS NULL
