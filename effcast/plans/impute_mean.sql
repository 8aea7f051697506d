WITH
{{_filled_frame}}
SELECT * FROM filled
