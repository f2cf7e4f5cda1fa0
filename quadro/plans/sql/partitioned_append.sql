-- Every raw company row, appended in two batches.
SELECT * FROM companies_raw
