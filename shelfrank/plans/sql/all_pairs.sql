-- The rows of both pair tables, whatever their label.
SELECT 'train' AS pair_set, id, product_uid, product_title, search_term FROM train_pairs
UNION ALL
SELECT 'test', id, product_uid, product_title, search_term FROM test_pairs
