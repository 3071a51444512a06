-- The per-restaurant master table of market features and label codes.
WITH @master_ctes@
SELECT * FROM master
