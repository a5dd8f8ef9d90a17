SELECT DISTINCT id,
       (('0x' || left(md5('42:' || id), 8))::BIGINT % 100)::INTEGER AS draw,
       CASE WHEN draw < 70 THEN 'fit' ELSE 'validation' END AS split
FROM train_pairs
