WITH
{{_reduced_frame}}
SELECT * FROM frame
