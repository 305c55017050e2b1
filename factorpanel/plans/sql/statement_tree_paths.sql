-- Root, depth and path of every item.
SELECT ticker, report_type, item_no, numbers[1] AS root_no, (len(numbers) - 1)::INT AS depth,
       item_path, is_leaf
FROM ${item_lineages}
