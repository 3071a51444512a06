-- Codes 0..k-1 in code-point order of the distinct non-null labels of four columns.
WITH @master_ctes@
SELECT column_name, code, label FROM dictionaries
