SELECT field, bucket,
       row_number() OVER (
           PARTITION BY field ORDER BY round(abs(b.idf - a.idf), 9) DESC, bucket
       )::INTEGER AS place,
       a.doc_freq AS train_doc_freq, b.doc_freq AS test_doc_freq,
       a.idf AS train_idf, b.idf AS test_idf, b.idf - a.idf AS shift
FROM fit_idf a JOIN fit_idf b USING (field, bucket)
WHERE a.pair_set = 'train' AND b.pair_set = 'test'
QUALIFY place <= 100
