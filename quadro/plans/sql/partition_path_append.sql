-- Every raw partner row, appended month by month into partition folders.
SELECT * FROM partners_raw
