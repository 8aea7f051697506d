WITH
{{_lifecycles}}
SELECT * FROM lifecycles
