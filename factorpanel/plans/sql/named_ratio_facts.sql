-- The distinct ratio facts with the table and column that store them.
SELECT * EXCLUDE (names), 'fin_' || names[1] AS table_name, names[2] AS column_name
FROM (SELECT DISTINCT * FROM ratio_facts)
JOIN (
    SELECT *, [trim(regexp_replace(
                   replace(replace(replace(lower(t), '/', ' per '), '&', ' and '),
                           '%', ' percent '),
                   '[^a-z0-9]+', '_', 'g'), '_') FOR t IN [section_name, row_label]] AS names
    FROM (SELECT DISTINCT section_name, row_label FROM ratio_facts)
) USING (section_name, row_label)
