WITH
{{_reduced_scaled}}
SELECT * FROM reduced_scaled
