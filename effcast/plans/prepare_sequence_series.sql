WITH
{{_sequence_series}}
SELECT * FROM seq
