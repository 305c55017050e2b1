-- Each item with the numbers and titles from its root down to itself.
WITH RECURSIVE items AS (
    SELECT DISTINCT ticker, report_type, item_no, parent_no, title FROM ${latest_reports}
), children AS (
    SELECT *
    FROM items
    SEMI JOIN (SELECT ticker, report_type, item_no AS parent_no FROM items)
         USING (ticker, report_type, parent_no)
    WHERE parent_no < item_no
), paths AS (
    SELECT ticker, report_type, item_no, [item_no] AS numbers, title AS item_path
    FROM items ANTI JOIN children USING (ticker, report_type, item_no)
    UNION ALL
    SELECT ticker, report_type, children.item_no, list_append(numbers, children.item_no),
           item_path || ' > ' || title
    FROM paths JOIN children USING (ticker, report_type)
    WHERE children.parent_no = paths.item_no
)
SELECT *, (ticker, report_type, item_no)
              NOT IN (SELECT ticker, report_type, parent_no FROM children) AS is_leaf
FROM paths
