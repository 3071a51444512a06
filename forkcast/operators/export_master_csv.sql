-- The master table; the CSV export must read back to exactly these rows.
WITH @master_ctes@
SELECT * FROM master
