-- Raw partner rows of 2024-05.
SELECT * FROM partners_raw WHERE ano_mes = '2024-05'
